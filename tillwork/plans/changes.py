"""Jobs that audit pending or committed changes to the business tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwork import clock
from tillwork.operators import discounts
from tillwork.operators.changes import diff_table
from tillwork.operators.cleanup import DEAD_ORDER_DAYS
from tillwork.operators.joins import filter_referenced, union_by_name
from tillwork.plans.discounts import GRANTED_DISCOUNTS_TABLE
from tillwork.plans.standardize import build_standardized_tables
from tillwork.sources.store import Snapshot, open_snapshot
from tillwork.sources.tables import (
    BUSINESS_TABLES,
    CUSTOMERS,
    DISCOUNT_REQUESTS,
    ORDERS,
    Table,
)


def nightly_preview(
    spark: SparkSession,
    source: str,
    now: datetime | None = None,
    days_threshold: int = DEAD_ORDER_DAYS,
) -> DataFrame:
    """List every row that `nightly_maintenance` would delete and every value that it would change.

    The diff is the net effect of all stages: an amount that is reconciled with its lines and then
    discounted appears once, with its final value. This is a dry run; nothing is published.
    """
    now = now or clock.now()
    snapshot = open_snapshot(spark, source)
    updated_tables = build_standardized_tables(snapshot, now, days_threshold)
    if snapshot.has(DISCOUNT_REQUESTS):
        orders = updated_tables[ORDERS]
        requested_orders = filter_referenced(
            orders, snapshot.read(DISCOUNT_REQUESTS), "order_id"
        )
        active_receipts = (
            discounts.filter_active_receipts(
                snapshot.read(GRANTED_DISCOUNTS_TABLE), orders
            )
            if snapshot.has(GRANTED_DISCOUNTS_TABLE)
            else None
        )
        receipts = discounts.issue_receipts_idempotently(
            requested_orders, orders, updated_tables[CUSTOMERS], active_receipts
        )
        updated_tables[ORDERS] = discounts.apply_receipts(orders, receipts)
    return union_by_name(
        diff_table(snapshot.read(table), df, table)
        for table, df in updated_tables.items()
    )


def version_changes(
    spark: SparkSession, source: str, since: int | None = None, until: int | None = None
) -> DataFrame:
    """List the rows and values that differ between two versions of a store, by default the latest two.

    With ``since=0``, the baseline is an empty snapshot.
    """
    after = open_snapshot(spark, source, until)
    since = max(after.version - 1, 0) if since is None else since
    return _diff_business_tables(
        (
            open_snapshot(spark, source, since)
            if since
            else Snapshot(spark, after.location)
        ),
        after,
    )


def _diff_business_tables(before: Snapshot, after: Snapshot) -> DataFrame:
    def read_if_changed(snapshot: Snapshot, table: Table) -> DataFrame:
        # Data files are immutable, so skip reading a table that has the same files in both snapshots.
        is_unchanged = before.files.get(table.name) == after.files.get(table.name)
        return (
            table.empty(snapshot.spark)
            if is_unchanged or not snapshot.has(table)
            else snapshot.read(table)
        )

    return union_by_name(
        diff_table(read_if_changed(before, table), read_if_changed(after, table), table)
        for table in BUSINESS_TABLES
    )
