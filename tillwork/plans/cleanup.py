"""The order cleanup job, its dry run and its individual steps."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.clock import as_utc, to_utc_date
from tillwork.functions.dates import format_month
from tillwork.operators import cleanup, customers
from tillwork.operators.cleanup import DEAD_ORDER_DAYS
from tillwork.operators.joins import lookup_join
from tillwork.plans.reports import CUSTOMER_SUMMARY, get_customer_activity
from tillwork.session import run_concurrently, staged
from tillwork.sources.layout import Layout
from tillwork.sources.store import Draft, open_snapshot, publishing
from tillwork.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS

DELETED_ORDERS_TABLE = "deleted_orders"
SUMMARY_TABLE = "cleanup_summary"
REFRESHED_CUSTOMERS_TABLE = "customer_revenue_refreshed"


def clean(
    draft: Draft, now: datetime, days_threshold: int, order_layout: Layout | None = None
) -> None:
    """Clean orders and lines in the transaction, archive deleted orders with their reasons, and write a summary.

    Order lines are rewritten only if any are deleted. Orders keep their layout unless ``order_layout`` is given.
    If they keep a layout partitioned by month, only the partitions with changed orders are rewritten.
    """
    remaining_lines = draft.lines
    orders_with_actions = cleanup.assign_cleanup_actions(
        draft.orders, remaining_lines, to_utc_date(now), days_threshold
    ).drop("lines_total")
    changed_months = None
    archive_conditions = {DELETED_ORDERS_TABLE: cleanup.is_deleted()}
    if draft.has_order_months and order_layout is None:
        changed_months, orders_with_actions = _find_changed_months(
            draft, orders_with_actions
        )
    remaining_orders, deleted_orders = draft.divide(
        ORDERS,
        orders_with_actions,
        archive_conditions,
        layout=order_layout,
        partitions=changed_months,
    )
    if not deleted_orders.filter(F.col("line_count") > 0).isEmpty():
        remaining_lines = draft.put(
            ORDER_ITEMS, cleanup.remaining_lines(remaining_lines, deleted_orders)
        )
    draft.put(
        SUMMARY_TABLE,
        cleanup.summary(
            remaining_orders.unionByName(deleted_orders),
            draft.orders,
            remaining_lines,
            now,
            days_threshold,
        ),
    )


def cleanup_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
    days_threshold: int = DEAD_ORDER_DAYS,
) -> DataFrame:
    """Delete duplicate and old dead orders with their lines, mark empty pending orders, and return a summary.

    Dead orders are cancelled, failed or refunded. Both tables are published atomically, and cleanup is idempotent.
    """
    now = now or clock.now()
    with publishing(
        "cleanup_orders", spark, source, target, [ORDERS, ORDER_ITEMS]
    ) as txn:
        if txn.start_run("cleanup_orders", as_utc(now), days_threshold):
            clean(txn, now, days_threshold)
    return txn.read(SUMMARY_TABLE)


def cleanup_preview(
    spark: SparkSession,
    source: str,
    today: date | None = None,
    days_threshold: int = DEAD_ORDER_DAYS,
) -> DataFrame:
    """List every order and line that `cleanup_orders` would delete or change, with the reason."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    orders_with_actions = cleanup.assign_cleanup_actions(
        snapshot.orders, snapshot.lines, today, days_threshold
    )
    affected_orders = staged(
        orders_with_actions.filter(F.col("action").isNotNull()).select(
            "order_id", "action", "kept_order_id"
        )
    )
    return cleanup.preview_cleanup(affected_orders, snapshot.lines)


def refresh_customer_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date | None = None,
    days_threshold: int = DEAD_ORDER_DAYS,
) -> DataFrame:
    """Write the customer summary, upsert the post-cleanup totals, and return the affected customers.

    Only customers with an order that cleanup would delete are recomputed and rewritten.
    """
    today = today or clock.today()
    with publishing(
        "refresh_customer_revenue", spark, source, target, [CUSTOMERS, ORDERS]
    ) as txn:
        orders = txn.orders
        original_summary, deleted_orders = run_concurrently(
            spark,
            lambda: txn.put(
                CUSTOMER_SUMMARY,
                customers.revenue_summary(get_customer_activity(txn, today)),
            ),
            lambda: staged(
                cleanup.deleted_orders(orders, today, days_threshold).select(
                    "order_id", "customer_id"
                )
            ),
        )
        summary_updates = txn.put(
            REFRESHED_CUSTOMERS_TABLE,
            customers.revenue_after_deletions(
                original_summary, orders, deleted_orders, today
            ),
        )
        txn.merge(CUSTOMER_SUMMARY, summary_updates, ["customer_id"])

    return original_summary.select(
        "customer_id",
        F.col("total_orders").alias("orders_before"),
        F.col("total_revenue").alias("revenue_before"),
    ).join(
        summary_updates.select(
            "customer_id", "total_orders", "total_revenue", "last_order_date"
        ),
        "customer_id",
    )


def repeated_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Find orders with suspected duplicate lines.

    Review them before `standardize_data` overwrites their amounts with line sums that include the duplicates.
    """
    snapshot = open_snapshot(spark, source)
    return cleanup.repeated_lines(snapshot.orders, snapshot.lines)


def dedupe_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated orders."""
    return cleanup.dedupe_orders(open_snapshot(spark, source).orders)


def purge_dead_orders(
    spark: SparkSession,
    source: str,
    today: date | None = None,
    days_threshold: int = DEAD_ORDER_DAYS,
) -> DataFrame:
    """Return the orders, excluding cancelled, failed and refunded ones older than ``days_threshold`` days."""
    today = today or clock.today()
    return cleanup.purge_dead_orders(
        open_snapshot(spark, source).orders, today, days_threshold
    )


def remove_orphan_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the order lines, excluding those that reference a nonexistent order."""
    snapshot = open_snapshot(spark, source)
    return cleanup.remove_orphan_lines(snapshot.lines, snapshot.orders)


def mark_incomplete_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return all orders, marking pending orders that have no lines as incomplete."""
    snapshot = open_snapshot(spark, source)
    return cleanup.mark_incomplete_orders(snapshot.orders, snapshot.lines)


def _find_changed_months(
    draft: Draft, orders_with_actions: DataFrame
) -> tuple[list[str | None], DataFrame]:
    """Return the month partitions with changed orders, and all their rows plus the rows for orphaned order IDs."""
    affected_orders = staged(orders_with_actions.filter(F.col("action").isNotNull()))
    non_orphan_changes = affected_orders.filter(
        F.col("action") != cleanup.DELETE_ORPHAN
    )
    changed_months = [
        month
        for (month,) in non_orphan_changes.select(format_month("order_date"))
        .distinct()
        .collect()
    ]
    unchanged_orders = lookup_join(
        draft.orders_of(changed_months),
        non_orphan_changes.select("order_id"),
        "order_id",
        "anti",
    )
    return changed_months, affected_orders.unionByName(
        unchanged_orders, allowMissingColumns=True
    )
