"""Jobs that run data quality checks, report on the quality log, and export or quarantine failing rows."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.clock import as_utc, to_utc_date
from tillwork.operators import cleanup
from tillwork.operators.joins import lookup_join, union_by_name
from tillwork.plans.standardize import build_standardized_tables
from tillwork.plans.views import register_result_view
from tillwork.quality import catalog, drift, evaluation, log
from tillwork.quality.catalog import CHECKS, Check, select_checks, get_required_tables
from tillwork.quality.history import compute_check_history
from tillwork.quality.profile import profile_table
from tillwork.quality.rules import CheckContext
from tillwork.session import staged
from tillwork.sources.layout import Layout
from tillwork.sources.store import Draft, UsedTargetError, open_snapshot, publishing
from tillwork.sources.tables import BUSINESS_TABLES, ORDER_ITEMS, ORDERS, QUALITY_LOG

RESULTS = "quality_results"
RUN_SUMMARY = "quality_run_summary"
SEVERITY_SUMMARY = "quality_severity_summary"
HISTORY = "quality_history"
VIOLATIONS = "quality_offenders"
QUARANTINED_ORDERS = "quarantined_orders"
QUARANTINED_ORDER_ITEMS = "quarantined_order_items"
ORPHANED_ORDER_ITEMS = "orphaned_order_items"


def log_failures(draft: Draft, now: datetime, checks: Sequence[Check] = CHECKS) -> None:
    """Evaluate the checks in the transaction, upsert results by check name, and append failures to the quality log."""
    results = evaluation.evaluate(CheckContext(draft.read, to_utc_date(now)), checks)
    if draft.has(RESULTS):
        results = results.unionByName(
            draft.read(RESULTS).filter(~_matches_check_names(checks))
        )
    new_results = draft.put(RESULTS, results).filter(_matches_check_names(checks))
    draft.append(
        QUALITY_LOG, log.build_log_entries(new_results, draft.quality_log, now)
    )


def check_everything(draft: Draft, now: datetime) -> None:
    """Run all checks in the transaction, log failures, drop expired log entries, and write today's summaries."""
    log_failures(draft, now)
    retained_log = draft.put(
        QUALITY_LOG, log.drop_expired_entries(draft.quality_log, now)
    )
    draft.put_all(
        {
            RUN_SUMMARY: log.build_run_summary(retained_log, now),
            SEVERITY_SUMMARY: log.summarize_by_severity(retained_log, to_utc_date(now)),
        }
    )


def run_quality_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run all checks, log the failures, drop log entries older than 30 days, and return the full log.

    Also publishes the run and severity summaries for today, and registers the latest report and trends as SQL views.
    """
    now = now or clock.now()
    with publishing(
        "run_quality_checks", spark, source, target, get_required_tables(CHECKS)
    ) as draft:
        if draft.start_run("run_quality_checks", as_utc(now)):
            check_everything(draft, now)
    quality_log = draft.quality_log
    register_result_view(
        log.build_latest_report(quality_log, to_utc_date(now)), "latest_quality_report"
    )
    register_result_view(
        log.compute_failure_trends(quality_log, to_utc_date(now)), "quality_trends"
    )
    return quality_log


def run_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
    checks: Sequence[str] = (),
) -> DataFrame:
    """Run the given checks or categories (all by default), log the failures, and return one row per check."""
    now = now or clock.now()
    selected_checks = select_checks(*checks)
    job_name = f"run_checks {sorted(checks)}"
    with publishing(
        job_name, spark, source, target, get_required_tables(selected_checks)
    ) as draft:
        if draft.start_run(job_name, as_utc(now)):
            log_failures(draft, now, selected_checks)
    return draft.read(RESULTS).filter(_matches_check_names(selected_checks))


def check_missing_data(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Check for missing emails, phones, product categories and ship dates, and log the failures."""
    return run_checks(spark, source, target, now, [catalog.MISSING_DATA])


def check_data_consistency(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Check for negative prices, stock or margins, ship dates before order dates and invalid emails; log failures."""
    return run_checks(spark, source, target, now, [catalog.DATA_CONSISTENCY])


def check_business_rules(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Check for excessive discounts or quantities, non-positive totals and orders without items; log failures."""
    return run_checks(spark, source, target, now, [catalog.BUSINESS_RULES])


def check_referential_integrity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Check the foreign keys from order items to orders and products, and from orders to customers; log failures."""
    return run_checks(spark, source, target, now, [catalog.REFERENTIAL_INTEGRITY])


def check_data_anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Check for order value outliers, duplicate emails and recent orders for out-of-stock products; log failures."""
    return run_checks(spark, source, target, now, [catalog.DATA_ANOMALIES])


def evaluate_checks(
    spark: SparkSession,
    source: str,
    today: date | None = None,
    checks: Sequence[str] = (),
) -> DataFrame:
    """Count the issues for the given checks or categories (all by default) without writing to the quality log."""
    today = today or clock.today()
    return evaluation.evaluate(
        CheckContext(open_snapshot(spark, source).read, today), select_checks(*checks)
    )


def backfill_quality_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Backfill daily results for all checks from the current tables, as a baseline for trends and regressions.

    ``first_day`` defaults to the start of last year. Writes the history to the target and replaces the quality log
    with the unexpired failures, flagged ``in_log`` in the result. The target must therefore differ from the source.
    """
    now = now or clock.now()
    today = to_utc_date(now)
    with publishing(
        "backfill_quality_history", spark, source, target, get_required_tables(CHECKS)
    ) as draft:
        if draft.in_place:
            raise UsedTargetError(
                f"Backfilling would replace the log of {draft.location}. Give it another target."
            )
        history = draft.put(
            HISTORY,
            compute_check_history(
                draft.read, first_day or date(today.year - 1, 1, 1), today
            ),
        )
        draft.put(QUALITY_LOG, log.build_backfill_entries(history, now))
    in_log = (F.col("issues_found") > 0) & (
        F.col("check_date") >= today - timedelta(days=log.RETENTION_DAYS)
    )
    return history.drop("issue_details").withColumn("in_log", in_log)


def estimate_error_rates(
    spark: SparkSession, source: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate order item issue counts from a random sample, as a quick check between full runs."""
    return evaluation.estimate_order_item_checks(
        CheckContext(open_snapshot(spark, source).read, clock.today()), one_in, seed
    )


def latest_quality_report(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Return today's logged failures with error rates, most severe first, and register them as a SQL view."""
    today = today or clock.today()
    report = log.build_latest_report(open_snapshot(spark, source).quality_log, today)
    register_result_view(report, "latest_quality_report")
    return report


def quality_trends(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Aggregate the last 30 days of logged failures by day and category, and register the result as a SQL view."""
    today = today or clock.today()
    trends = log.compute_failure_trends(open_snapshot(spark, source).quality_log, today)
    register_result_view(trends, "quality_trends")
    return trends


def quality_severity_summary(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Count today's logged failures by severity and list the affected areas."""
    today = today or clock.today()
    return log.summarize_by_severity(open_snapshot(spark, source).quality_log, today)


def quality_run_summary(
    spark: SparkSession, source: str, now: datetime | None = None
) -> DataFrame:
    """Return a single-row summary of today's logged failures."""
    now = now or clock.now()
    return log.build_run_summary(open_snapshot(spark, source).quality_log, now)


def get_unexpired_quality_log(
    spark: SparkSession, source: str, now: datetime | None = None
) -> DataFrame:
    """Return the quality log, excluding the expired entries that the next full run would drop."""
    now = now or clock.now()
    return log.drop_expired_entries(open_snapshot(spark, source).quality_log, now)


def detect_quality_regressions(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Flag checks that fail for the first time in 30 days or exceed their highest logged error rate."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    return drift.detect_regressions(
        evaluation.evaluate(CheckContext(snapshot.read, today)),
        snapshot.quality_log,
        today,
    )


def check_daily_order_volume(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Compare each day's order count with its weekday baseline to detect missing or duplicate loads."""
    today = today or clock.today()
    return drift.classify_daily_order_volume(
        open_snapshot(spark, source).orders_until(today), today
    )


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, blanks, whitespace padding and value ranges per column to find issues the checks don't cover."""
    snapshot = open_snapshot(spark, source)
    return union_by_name(
        profile_table(snapshot.read(table), table) for table in BUSINESS_TABLES
    )


def quality_before_after(
    spark: SparkSession,
    source: str,
    now: datetime | None = None,
    days_threshold: int = cleanup.DEAD_ORDER_DAYS,
) -> DataFrame:
    """Compare each check's issue count before and after a dry run of cleanup and standardization."""
    now = now or clock.now()
    snapshot = open_snapshot(spark, source)
    today = to_utc_date(now)
    standardized = build_standardized_tables(snapshot, now, days_threshold)
    # The checks scan the order items twice, so stage only the columns they need.
    standardized[ORDER_ITEMS] = staged(
        standardized[ORDER_ITEMS].select("order_id", "product_id", "quantity")
    )
    before, after = (
        evaluation.evaluate(CheckContext(read_table, today))
        for read_table in (snapshot.read, standardized.get)
    )
    return evaluation.compare_results(before, after)


def list_quality_offenders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date | None = None,
    checks: Sequence[str] = (),
) -> DataFrame:
    """Publish row-level violations for remediation, partitioned by check name."""
    today = today or clock.today()
    selected_checks = select_checks(*checks)
    with publishing(
        "list_quality_offenders",
        spark,
        source,
        target,
        get_required_tables(selected_checks),
    ) as draft:
        draft.put(
            VIOLATIONS,
            evaluation.find_violations(
                CheckContext(draft.read, today), selected_checks
            ),
            Layout(partition_by="check_name"),
        )
    return draft.read(VIOLATIONS)


def quarantine_bad_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Quarantine orders that fail a critical check, along with their items, and return the quarantined orders.

    Only passing orders and their items remain in the target's order tables, so reports can run on it directly.
    Rows quarantined by previous runs on the same store are retained.
    """
    today = today or clock.today()
    critical_checks = [
        check
        for check in CHECKS
        if check.table is ORDERS and check.severity == catalog.CRITICAL
    ]
    has_failures = F.col("failed_checks") != ""
    is_quarantined = F.col("held")
    with publishing(
        "quarantine_bad_orders",
        spark,
        source,
        target,
        get_required_tables(critical_checks),
    ) as draft:
        checked_orders = evaluation.with_failed_checks(
            draft.orders, CheckContext(draft.read, today), critical_checks
        )
        orders_with_reasons = checked_orders.withColumn(
            "failed_checks", F.array_join("failed_checks", ",")
        )
        orders = union_by_name(
            draft.divide(
                ORDERS, orders_with_reasons, {QUARANTINED_ORDERS: has_failures}
            )
        )
        order_items = lookup_join(
            draft.lines,
            orders.select("order_id", has_failures.alias("held")),
            "order_id",
        )
        draft.divide(
            ORDER_ITEMS,
            order_items,
            {
                QUARANTINED_ORDER_ITEMS: is_quarantined,
                ORPHANED_ORDER_ITEMS: is_quarantined.isNull(),
            },
            drop=["held"],
        )

    return (
        draft.read(QUARANTINED_ORDERS)
        .join(
            draft.read(QUARANTINED_ORDER_ITEMS).groupBy("order_id").count(),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            "failed_checks",
            "total_amount",
            F.zeroifnull("count").alias("line_count"),
        )
    )


def _matches_check_names(checks: Sequence[Check]) -> Column:
    return F.col("check_name").isin([check.name for check in checks])
