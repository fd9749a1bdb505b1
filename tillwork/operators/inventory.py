"""Inventory planning: stock allocation, replenishment and supplier performance."""

from dataclasses import dataclass
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwork.functions.logic import first_matching_label
from tillwork.functions.money import PERCENT, coalesce_zero, percentage, total
from tillwork.functions.statuses import DELIVERED, REFUNDED, is_delivered, is_pending
from tillwork.operators.joins import lookup_join
from tillwork.operators.ordering import with_running_totals
from tillwork.quality.catalog import MAX_QUANTITY
from tillwork.session import staged


@dataclass(frozen=True)
class ReorderPolicy:
    """Stock replenishment parameters.

    Demand is measured over ``history_days``, and a delivery takes ``lead_days``. ``service_level`` is the target
    probability of no stockout during the lead time, and each delivery should cover ``cover_days`` of demand.
    """

    lead_days: int = 14
    cover_days: int = 30
    service_level: float = 0.95
    history_days: int = 90

    def __post_init__(self):
        if not 0.5 <= self.service_level < 1:
            raise ValueError("The service level must be at least 0.5 and below 1")
        if min(self.lead_days, self.cover_days) < 1 or self.history_days < 2:
            raise ValueError(
                "Lead time and cover must be a day or more, and the history two days or more"
            )


def allocate_stock(
    products: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute ``units_allocated`` for each pending order line, in FIFO order.

    Older orders come first, undated ones last, and ties are broken by lowest id. Null or negative stock
    counts as zero, and lines without a positive quantity are excluded. Each line draws on the stock left
    after the running total of earlier demand, so a hot product can be processed by many tasks in parallel.
    """
    pending = orders.filter(is_pending()).select("order_id", "order_date")
    valid_lines = lines.filter(F.col("quantity") > 0).select(
        "order_item_id", "order_id", "product_id", "quantity"
    )
    stock = products.select("product_id", "stock_quantity")
    pending_lines = staged(
        lookup_join(
            lookup_join(valid_lines, pending, "order_id", "inner"), stock, "product_id"
        )
    )

    fifo_order = [F.asc_nulls_last("order_date"), "order_id", "order_item_id"]
    demand = with_running_totals(
        pending_lines, fifo_order, {"claimed": F.col("quantity")}, within=["product_id"]
    )
    remaining_stock = F.zeroifnull("stock_quantity") - (
        F.col("claimed") - F.col("quantity")
    )
    allocated = F.least(F.greatest(remaining_stock, F.lit(0)), "quantity").cast("int")
    return demand.select(
        *valid_lines.columns, "order_date", allocated.alias("units_allocated")
    )


def order_readiness(allocations: DataFrame) -> DataFrame:
    """Aggregate `allocate_stock` output per order and classify each as ``ready``, ``partial`` or ``waiting``."""
    allocated = F.sum("units_allocated")
    states = {"ready": allocated == F.sum("quantity"), "partial": allocated > 0}
    return allocations.groupBy("order_id", "order_date").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("units_allocated") < F.col("quantity")).alias("lines_short"),
        F.sum("quantity").alias("units_wanted"),
        allocated.alias("units_allocated"),
        first_matching_label(states, otherwise="waiting").alias("readiness"),
    )


def reorder_list(
    products: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    today: date,
    policy: ReorderPolicy,
) -> DataFrame:
    """List the products whose ``free_units`` are below their ``reorder_point``, with the units to order.

    Free units are stock minus the units on pending orders. The reorder point is mean lead-time demand
    plus safety stock for its variability. Demand comes from delivered and pending orders on the full
    days before ``today``, and days without orders count as zero. All positive quantities are included,
    and ``doubtful_units`` reports how many units are on lines that the quality checks flag as
    unusually large. Products with null stock are excluded.
    """
    days = policy.history_days
    quantity = F.col("quantity")
    in_history = F.col("order_date").between(
        today - timedelta(days=days), today - timedelta(days=1)
    )
    demand_orders = orders.filter(is_pending() | (is_delivered() & in_history)).select(
        "order_id",
        F.when(in_history, F.col("order_date")).alias("day"),
        is_pending().alias("pending"),
    )
    # Use decimals so a best seller's sum of squared daily units neither overflows nor depends on summation order.
    units_sold = (
        F.when(F.col("day").isNotNull(), F.col("units"))
        .otherwise(0)
        .cast(DecimalType(15, 0))
    )
    demand = (
        lookup_join(lines.filter(quantity > 0), demand_orders, "order_id", "inner")
        .groupBy("product_id", "day")
        .agg(
            F.sum(quantity).alias("units"),
            F.sum(F.when(F.col("pending"), quantity)).alias("claimed"),
            F.sum(F.when(quantity > MAX_QUANTITY, quantity)).alias("doubtful"),
        )
        .groupBy("product_id")
        .agg(
            F.sum(units_sold).cast("bigint").alias("recent_units"),
            (
                F.sum(units_sold * units_sold) * days
                - F.sum(units_sold) * F.sum(units_sold)
            )
            .cast("double")
            .alias("scatter"),
            F.zeroifnull(F.sum("claimed")).alias("pending_units"),
            F.zeroifnull(F.sum("doubtful")).alias("doubtful_units"),
        )
    )
    recent_units = F.col("recent_units")
    daily_variance = F.col("scatter") / (days * (days - 1))
    safety_stock = F.ceil(
        F.sqrt(daily_variance * policy.lead_days)
        * NormalDist().inv_cdf(policy.service_level)
    )
    reorder_point = F.ceil(recent_units * policy.lead_days / days) + safety_stock
    free_units = F.greatest("stock_quantity", F.lit(0)) - F.col("pending_units")
    return (
        products.filter(F.col("stock_quantity").isNotNull())
        .join(demand, "product_id")
        .filter(free_units < reorder_point)
        .select(
            "product_id",
            "supplier",
            "recent_units",
            free_units.alias("free_units"),
            safety_stock.alias("safety_stock"),
            reorder_point.alias("reorder_point"),
            (
                reorder_point
                - free_units
                + F.ceil(recent_units * policy.cover_days / days)
            ).alias("units_to_order"),
            "doubtful_units",
        )
    )


def supplier_scorecard(
    products: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Show per supplier the catalog, delivered revenue, margin and refund rate, highest revenue first.

    Spaces and tabs around a supplier's name don't count. The margin is at today's costs, over the
    products that have one. The refund rate is the refunded share of the delivered and refunded lines.
    """
    settled_orders = orders.filter(F.col("order_status").isin(DELIVERED, REFUNDED))
    delivered = F.col("kept")
    revenue = F.col("revenue")
    sales = (
        lookup_join(
            lines,
            settled_orders.select("order_id", is_delivered().alias("kept")),
            "order_id",
            "inner",
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("settled_lines"),
            F.count_if(~delivered).alias("refunded_lines"),
            F.sum(
                F.when(delivered & F.col("line_total").isNotNull(), F.col("quantity"))
            ).alias("units"),
            total(F.when(delivered, F.col("line_total"))).alias("revenue"),
        )
    )
    profit = revenue - F.col("units") * F.col("cost")
    return (
        products.join(sales, "product_id", "left")
        .groupBy(
            F.nullif(F.btrim("supplier", F.lit(" \t")), F.lit("")).alias("supplier")
        )
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(F.col("stock_quantity") <= 0).alias("sold_out_products"),
            F.count_if(F.col("cost") > F.col("unit_price")).alias(
                "unprofitable_products"
            ),
            coalesce_zero(total(revenue)).alias("delivered_revenue"),
            percentage(total(profit), total(F.when(profit.isNotNull(), revenue))).alias(
                "margin_pct"
            ),
            percentage(F.sum("refunded_lines"), F.sum("settled_lines"), PERCENT).alias(
                "refund_rate_pct"
            ),
        )
        .orderBy(F.desc("delivered_revenue"), "supplier")
    )
