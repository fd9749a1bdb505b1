"""The data quality log, with one row per failed check per run, and the reports built from it."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwork.clock import to_utc_date
from tillwork.functions.dates import timestamp_literal, utc_date, utc_midnight
from tillwork.functions.logic import label_sort_key
from tillwork.functions.money import mean_count, percentage
from tillwork.operators.intake import apply_defaults
from tillwork.operators.ordering import with_row_number
from tillwork.quality.catalog import CHECKS, SEVERITIES
from tillwork.sources.tables import QUALITY_LOG

RETENTION_DAYS = 30


def drop_expired_entries(
    log: DataFrame, now: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop entries logged more than ``days`` before ``now``. Entries with a null ``checked_at`` are kept."""
    return log.filter(
        F.col("checked_at").isNull()
        | (F.col("checked_at") >= timestamp_literal(now - timedelta(days=days)))
    )


def build_log_entries(results: DataFrame, log: DataFrame, now: datetime) -> DataFrame:
    """Build log entries for the failed checks, in catalog order, with IDs continuing from the maximum in ``log``."""
    catalog_order = label_sort_key("check_name", [check.name for check in CHECKS])
    max_id = log.agg(F.zeroifnull(F.max(QUALITY_LOG.key))).scalar()
    # With one row per check, the results are small enough to collect into an array and number by position.
    failures = (
        results.filter(F.col("issues_found") > 0)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(catalog_order, *results.columns))
            ).alias("failures")
        )
        .select(F.posexplode("failures").alias("position", "failure"))
        .select((max_id + F.col("position") + 1).alias(QUALITY_LOG.key), "failure.*")
    )
    return apply_defaults(failures, QUALITY_LOG, now).select(QUALITY_LOG.columns)


def build_backfill_entries(history: DataFrame, now: datetime) -> DataFrame:
    """Build a new log from unexpired historical failures, timestamped on ``check_date`` at ``now``'s time of day."""
    time_of_day = F.unix_micros(timestamp_literal(now)) - F.unix_micros(
        utc_midnight(to_utc_date(now))
    )
    checked_at = F.timestamp_micros(
        F.unix_micros(utc_midnight(F.col("check_date"))) + time_of_day
    )
    sort_keys = [
        "check_date",
        label_sort_key("check_name", [check.name for check in CHECKS]),
    ]
    failures = drop_expired_entries(
        history.filter(F.col("issues_found") > 0).withColumn("checked_at", checked_at),
        now,
    )
    return with_row_number(failures, sort_keys, QUALITY_LOG.key).select(
        QUALITY_LOG.columns
    )


def build_latest_report(log: DataFrame, today: date | Column) -> DataFrame:
    """List today's failures with their error rates, most severe first, then by descending issue count."""
    return (
        _filter_by_log_date(log, today)
        .orderBy(
            label_sort_key("severity", SEVERITIES), F.desc("issues_found"), "log_id"
        )
        .select(
            "check_name",
            "check_category",
            "records_checked",
            "issues_found",
            "severity",
            percentage(F.col("issues_found"), F.col("records_checked")).alias(
                "error_rate_pct"
            ),
            "issue_details",
            "checked_at",
        )
    )


def compute_failure_trends(
    log: DataFrame, today: date | Column, days: int = RETENTION_DAYS
) -> DataFrame:
    """Aggregate failures by date and category since UTC midnight ``days`` ago, most recent date first."""
    return (
        log.filter(F.col("checked_at") >= utc_midnight(today, -days))
        .groupBy(utc_date("checked_at").alias("check_date"), "check_category")
        .agg(
            F.count("*").alias("total_checks"),
            F.sum("issues_found").alias("total_issues"),
            mean_count("issues_found", DecimalType(24, 4)).alias(
                "avg_issues_per_check"
            ),
        )
        .orderBy(F.desc("check_date"), "check_category")
    )


def summarize_by_severity(log: DataFrame, today: date) -> DataFrame:
    """Count today's log entries by severity and list the affected categories."""
    entries = _filter_by_log_date(log, today)
    return (
        entries.groupBy("severity")
        .agg(
            F.count("*").alias("issue_count"),
            F.sort_array(F.collect_set("check_category")).alias("areas"),
        )
        .select(
            "severity",
            "issue_count",
            F.when(F.size("areas") > 0, F.array_join("areas", ",")).alias(
                "affected_areas"
            ),
            entries.agg(F.count("*")).scalar().alias("total_issues_found"),
        )
        .orderBy(label_sort_key("severity", SEVERITIES), "severity")
    )


def build_run_summary(log: DataFrame, now: datetime) -> DataFrame:
    """Return a single-row summary counting today's log entries, including those from earlier runs."""
    return _filter_by_log_date(log, to_utc_date(now)).agg(
        F.lit("Data Quality Check Complete").alias("status"),
        F.count("*").alias("total_issues_found"),
        timestamp_literal(now).alias("completed_at"),
    )


def _filter_by_log_date(log: DataFrame, log_date: date | Column) -> DataFrame:
    """Filter to one UTC date with a timestamp range, since casting to a date would prevent predicate pushdown."""
    return log.filter(
        (F.col("checked_at") >= utc_midnight(log_date))
        & (F.col("checked_at") < utc_midnight(log_date, 1))
    )
