"""Clean up duplicate orders, expired unsuccessful orders, orphan lines, and pending orders without lines.

`assign_cleanup_actions` classifies all orders at once and is shared by the cleanup job and its dry
run. The four steps are also available as standalone functions.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import timestamp_literal
from tillwork.functions.logic import first_matching_label, holds
from tillwork.functions.money import coalesce_zero, total
from tillwork.functions.statuses import INCOMPLETE, is_unsuccessful, is_pending
from tillwork.operators.joins import flag_matched_keys, lookup_join
from tillwork.operators.standardize import line_totals
from tillwork.sources.tables import ORDER_ITEMS, ORDERS

DEAD_ORDER_DAYS = 90
# Orders are duplicates if all of these columns are equal and non-null.
ORDER_DEDUP_KEYS = ["customer_id", "order_date", "total_amount"]

DELETE_DUPLICATE = "delete_duplicate"
DELETE_DEAD = "delete_dead"
DELETE_ORPHAN = "delete_orphan"
MARK_INCOMPLETE = "mark_incomplete"


def with_kept_order_id(orders: DataFrame) -> DataFrame:
    """Add ``kept_order_id``: for a duplicate, the lowest id in its group regardless of status, otherwise null.

    Uses an aggregation and a lookup join instead of a window, so a heavily skewed duplicate group
    is still spread over many tasks.
    """
    duplicate_groups = (
        orders.dropna(subset=ORDER_DEDUP_KEYS)
        .groupBy(*ORDER_DEDUP_KEYS)
        .agg(F.min("order_id").alias("kept_order_id"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
        .drop("entries")
    )
    return lookup_join(orders, duplicate_groups, ORDER_DEDUP_KEYS).withColumn(
        "kept_order_id", F.nullif("kept_order_id", "order_id")
    )


def assign_cleanup_actions(
    orders: DataFrame,
    lines: DataFrame,
    today: date,
    days_threshold: int = DEAD_ORDER_DAYS,
) -> DataFrame:
    """Assign each order the first matching ``action``, or null, and its status after cleanup.

    The result also includes ``kept_order_id`` and the order's `line_totals`. Order ids that appear only
    in ``lines`` get a row too, so the rows marked for deletion cover every line to delete.
    """
    action_conditions = {
        DELETE_ORPHAN: F.col("stored").isNull(),
        **_deletion_conditions(today, days_threshold),
        MARK_INCOMPLETE: _is_empty_and_pending(),
    }
    return (
        with_kept_order_id(orders)
        .withColumn("stored", F.lit(True))
        .join(
            line_totals(lines.filter(F.col("order_id").isNotNull())), "order_id", "full"
        )
        .withColumn("action", first_matching_label(action_conditions))
        .withColumn(
            "order_status", _mark_incomplete_if(F.col("action") == MARK_INCOMPLETE)
        )
        .drop("stored")
    )


def is_deleted() -> Column:
    """Check whether `assign_cleanup_actions` marked a row, along with its lines, for deletion."""
    return holds(F.col("action") != MARK_INCOMPLETE)


def remaining_lines(lines: DataFrame, deleted: DataFrame) -> DataFrame:
    """Drop the lines of ``deleted`` orders. Uses an anti join because far fewer orders are deleted than kept."""
    return lookup_join(lines, deleted.select("order_id"), "order_id", "anti")


def summary(
    order_actions: DataFrame,
    retained_orders: DataFrame,
    retained_lines: DataFrame,
    now: datetime,
    days_threshold: int,
) -> DataFrame:
    """Return one row counting deleted, updated and remaining records. ``order_actions`` only needs rows with an action."""
    duplicate_count, expired_count, incomplete_count = (
        F.count_if(F.col("action") == action)
        for action in (DELETE_DUPLICATE, DELETE_DEAD, MARK_INCOMPLETE)
    )
    deleted_line_count = F.zeroifnull(F.sum(F.when(is_deleted(), F.col("line_count"))))
    return order_actions.agg(
        F.lit("Order Cleanup Complete").alias("status"),
        duplicate_count.alias("duplicates_deleted"),
        expired_count.alias("dead_orders_deleted"),
        deleted_line_count.alias("lines_deleted"),
        (duplicate_count + expired_count + deleted_line_count).alias("records_deleted"),
        incomplete_count.alias("records_updated"),
    ).select(
        "*",
        retained_orders.agg(F.count("*")).scalar().alias("orders_left"),
        retained_lines.agg(F.count("*")).scalar().alias("lines_left"),
        F.lit(f"Removed orders older than {days_threshold} days").alias(
            "cleanup_criteria"
        ),
        timestamp_literal(now).alias("completed_at"),
    )


def preview_cleanup(order_actions: DataFrame, lines: DataFrame) -> DataFrame:
    """List every order and line that cleanup would delete or change, with the reason."""
    orders = order_actions.filter(F.col("action") != DELETE_ORPHAN).select(
        F.lit(ORDERS.name).alias("table_name"),
        F.col(ORDERS.key).alias("row_id"),
        "action",
        "kept_order_id",
    )
    orphans = lookup_join(
        lines, order_actions.filter(is_deleted()).select("order_id"), "order_id", "semi"
    ).select(
        F.lit(ORDER_ITEMS.name).alias("table_name"),
        F.col(ORDER_ITEMS.key).alias("row_id"),
        F.lit(DELETE_ORPHAN).alias("action"),
    )
    return orders.unionByName(orphans, allowMissingColumns=True)


def deleted_orders(
    orders: DataFrame, today: date, days_threshold: int = DEAD_ORDER_DAYS
) -> DataFrame:
    """Return the orders that cleanup deletes. Deletion doesn't depend on an order's lines."""
    should_delete = first_matching_label(
        _deletion_conditions(today, days_threshold)
    ).isNotNull()
    return with_kept_order_id(orders).filter(should_delete).select(orders.columns)


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the lowest id in each group."""
    return (
        with_kept_order_id(orders)
        .filter(F.col("kept_order_id").isNull())
        .select(orders.columns)
    )


def purge_dead_orders(
    orders: DataFrame, today: date, days_threshold: int = DEAD_ORDER_DAYS
) -> DataFrame:
    """Drop cancelled, failed and refunded orders older than the threshold. Orders with a null date are kept."""
    return orders.filter(~holds(_is_expired_dead_order(today, days_threshold)))


def remove_orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop lines that reference a missing order. Lines with a null ``order_id`` are kept for the checks to report."""
    flagged = flag_matched_keys(lines, orders, "order_id", "has_order")
    return flagged.filter(F.col("has_order") | F.col("order_id").isNull()).select(
        lines.columns
    )


def mark_incomplete_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mark pending orders without lines as incomplete."""
    with_totals = orders.join(line_totals(lines), "order_id", "left")
    return with_totals.withColumn(
        "order_status", _mark_incomplete_if(_is_empty_and_pending())
    ).select(orders.columns)


def repeated_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders with duplicate lines (identical except for their id) and classify them using the order amount.

    The ``verdict`` is ``ordered_twice`` if the order's amount includes the duplicates, ``entered_twice``
    if it only matches without them, and ``unclear`` if it matches in both cases or neither.
    """
    occurrences = F.col("count")
    line_total = F.col("line_total")
    duplicate_totals = (
        lines.groupBy(*ORDER_ITEMS.columns[1:])
        .count()
        .groupBy("order_id")
        .agg(
            F.sum(occurrences - 1).alias("repeated_lines"),
            coalesce_zero(total((occurrences - 1) * line_total)).alias(
                "repeated_total"
            ),
            total(occurrences * line_total).alias("lines_total"),
        )
        .filter(F.col("repeated_lines") > 0)
    )
    excess = F.col("lines_total") - F.col("total_amount")
    repeated_total = F.col("repeated_total")
    conditions = {
        "unclear": repeated_total == 0,
        "ordered_twice": excess == 0,
        "entered_twice": excess == repeated_total,
    }
    amounts = orders.select("order_id", "total_amount")
    return duplicate_totals.join(amounts, "order_id").withColumn(
        "verdict", first_matching_label(conditions, otherwise="unclear")
    )


def _deletion_conditions(today: date, days_threshold: int) -> dict[str, Column]:
    return {
        DELETE_DUPLICATE: F.col("kept_order_id").isNotNull(),
        DELETE_DEAD: _is_expired_dead_order(today, days_threshold),
    }


def _is_expired_dead_order(today: date, days_threshold: int) -> Column:
    return is_unsuccessful() & (
        F.col("order_date") < today - timedelta(days=days_threshold)
    )


def _is_empty_and_pending() -> Column:
    return is_pending() & F.col("line_count").isNull()


def _mark_incomplete_if(condition: Column) -> Column:
    return F.when(condition, INCOMPLETE).otherwise(F.col("order_status"))
