"""Inventory and purchasing jobs. None of them modifies stock levels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwork import clock
from tillwork.operators import inventory
from tillwork.operators.inventory import ReorderPolicy
from tillwork.sources.store import open_snapshot, publishing
from tillwork.sources.tables import ORDER_ITEMS, ORDERS, PRODUCTS

ALLOCATIONS_TABLE = "stock_allocations"


def allocate_stock(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Allocate stock to pending orders, oldest first, and report which orders can ship.

    The units allocated to each order line are written to ``stock_allocations``.
    """
    with publishing(
        "allocate_stock", spark, source, target, [PRODUCTS, ORDER_ITEMS, ORDERS]
    ) as draft:
        allocations = draft.put(
            ALLOCATIONS_TABLE,
            inventory.allocate_stock(draft.products, draft.lines, draft.orders),
        )
    return inventory.order_readiness(allocations)


def reorder_list(
    spark: SparkSession,
    source: str,
    today: date | None = None,
    lead_days: int = ReorderPolicy.lead_days,
    cover_days: int = ReorderPolicy.cover_days,
    service_level: float = ReorderPolicy.service_level,
) -> DataFrame:
    """List the products at risk of a stockout within the lead time, with their reorder quantities."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    policy = ReorderPolicy(lead_days, cover_days, service_level)
    return inventory.reorder_list(
        snapshot.products, snapshot.lines, snapshot.orders, today, policy
    )


def supplier_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compare the suppliers by delivered revenue, margin, refund rate and products that are sold out."""
    snapshot = open_snapshot(spark, source)
    return inventory.supplier_scorecard(
        snapshot.products, snapshot.lines, snapshot.orders
    )
