"""Check evaluation: count issues, find row-level violations, compare results and estimate counts from samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import all_matching_labels
from tillwork.functions.money import percentage
from tillwork.functions.random import uniform
from tillwork.operators.joins import union_by_name
from tillwork.quality.catalog import CHECKS, Check
from tillwork.quality.rules import CheckContext, CheckCounts
from tillwork.sources.tables import ORDER_ITEMS, Table


def evaluate(context: CheckContext, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check, including passing checks, with the result columns stored in the quality log."""
    context = CheckContext(
        context.read,
        context.today,
        planned=[(check.table, check.rule) for check in checks],
    )
    aggregates_by_df: dict[DataFrame, list[Column]] = {}
    for check in checks:
        counts = check.rule.tally(check.table, context)
        aggregates_by_df.setdefault(counts.rows, []).append(
            _build_result_struct(check, counts)
        )
    return union_by_name(
        df.agg(F.array(*aggregates).alias("results")).select(F.inline("results"))
        for df, aggregates in aggregates_by_df.items()
    )


def with_failed_checks(
    df: DataFrame, context: CheckContext, checks: Sequence[Check]
) -> DataFrame:
    """Add a ``failed_checks`` array column with the names of the ``checks`` that each row fails."""
    flag_columns = {
        check.name: f"_offends_{index}" for index, check in enumerate(checks)
    }
    flagged_df = df
    for check in checks:
        flagged_df = check.rule.flag(flagged_df, context, flag_columns[check.name])
    failed_checks = all_matching_labels(
        {name: F.col(flag_column) for name, flag_column in flag_columns.items()}
    )
    return flagged_df.select(*df.columns, failed_checks.alias("failed_checks"))


def find_violations(
    context: CheckContext, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one row per violation, with the check name, severity, table name and row id."""
    severity_map = F.create_map(
        *(F.lit(text) for check in checks for text in (check.name, check.severity))
    )
    violations = union_by_name(
        with_failed_checks(context.read(table), context, table_checks).select(
            F.explode("failed_checks").alias("check_name"),
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
        )
        for table, table_checks in _group_by_table(checks).items()
    )
    return violations.select(
        "check_name",
        severity_map[F.col("check_name")].alias("severity"),
        "table_name",
        "row_id",
    )


def compare_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two evaluation results by check and add ``reduction_pct``, which is negative where issues increased."""

    def rename_count_columns(results: DataFrame, suffix: str) -> DataFrame:
        column_mapping = {
            "records_checked": f"checked_{suffix}",
            "issues_found": f"issues_{suffix}",
        }
        return results.drop("issue_details").withColumnsRenamed(column_mapping)

    reduction = percentage(
        F.col("issues_before") - F.col("issues_after"), F.col("issues_before")
    )
    joined_df = rename_count_columns(before, "before").join(
        rename_count_columns(after, "after"),
        ["check_name", "check_category", "severity"],
    )
    return joined_df.withColumn("reduction_pct", reduction)


def estimate_order_item_checks(
    context: CheckContext, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate issue counts for the order item checks from a random sample. Other tables are read in full.

    Rows are sampled by a hash of their id, so the sample is deterministic across file layouts, partitions and retries.
    """
    order_items = context.read(ORDER_ITEMS)
    sampled_items = order_items.filter(
        uniform(seed, "quality sample", ORDER_ITEMS.key) < 1 / one_in
    )
    sample_context = CheckContext(
        lambda table: sampled_items if table is ORDER_ITEMS else context.read(table),
        context.today,
    )
    return evaluate(sample_context, _group_by_table(CHECKS)[ORDER_ITEMS]).select(
        "check_name",
        order_items.agg(F.count("*")).scalar().alias("records_total"),
        F.col("records_checked").alias("records_sampled"),
        F.col("issues_found").alias("issues_sampled"),
        (F.col("issues_found") * one_in).alias("estimated_issues"),
    )


def _group_by_table(checks: Sequence[Check]) -> dict[Table, list[Check]]:
    return {
        check.table: [other for other in checks if other.table is check.table]
        for check in checks
    }


def _build_result_struct(check: Check, counts: CheckCounts) -> Column:
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.category).alias("check_category"),
        counts.checked.alias("records_checked"),
        counts.issues.alias("issues_found"),
        F.lit(check.severity).alias("severity"),
        F.concat(counts.issues.cast("string"), F.lit(f" {check.phrase}")).alias(
            "issue_details"
        ),
    )
