"""Product performance and inventory metrics. Orphaned order lines are included unless stated otherwise."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import first_matching_label
from tillwork.functions.money import (
    PERCENT,
    TOTAL,
    dollars,
    mean,
    coalesce_zero,
    percentage,
    safe_divide,
    total,
)
from tillwork.functions.statuses import is_pending
from tillwork.operators.joins import lookup_join
from tillwork.operators.ordering import with_running_totals
from tillwork.session import materialize

# Maximum order count (inclusive) for each movement level.
MOVEMENT_LEVELS = {"No Sales": 0, "Very Slow": 3, "Slow": 7}
SLOW_ORDERS = MOVEMENT_LEVELS["Slow"]
# Upper bound (exclusive) per ABC class on the cumulative revenue percentage of higher-ranked products.
ABC_CLASSES = {"A": 80, "B": 95}
RECENT_DAYS = 7


def is_recent(today: date) -> Column:
    """Return whether an order is dated within the last week or in the future."""
    return F.col("order_date") > today - timedelta(days=RECENT_DAYS)


def top_products(products: DataFrame, lines: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top products by revenue, with order count, units and margin at current cost.

    Counting distinct orders is expensive, so it is done only for the top products.
    """
    sort_order = [F.desc("revenue"), "product_id"]
    sales = lines.groupBy("product_id").agg(*_sales_measures())
    top_sellers = materialize(
        products.select("product_id", "product_name", "category", "subcategory", "cost")
        .join(sales, "product_id")
        .orderBy(*sort_order)
        .limit(limit)
    )
    order_counts = (
        lines.join(F.broadcast(top_sellers), "product_id", "semi")
        .groupBy("product_id")
        .agg(F.count_distinct("order_id").alias("times_ordered"))
    )
    profit = F.col("revenue") - F.col("units_sold") * F.col("cost")
    return (
        order_counts.join(F.broadcast(top_sellers), "product_id")
        .orderBy(*sort_order)
        .limit(limit)
        .select(
            "product_id",
            "product_name",
            "category",
            "subcategory",
            "times_ordered",
            *_formatted_sales_columns(),
            percentage(profit, F.col("revenue")).alias("profit_margin_pct"),
        )
    )


def category_performance(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate products sold, orders, units and revenue per category, highest revenue first.

    Two distinct counts in one aggregation would expand every line into three rows. Instead, sales are
    pre-aggregated per product before the join, and only the orders are counted at line level.
    """
    categories = products.select("product_id", "category")
    priced_count = F.count("line_total").alias("priced_lines")
    sales = (
        lines.groupBy("product_id")
        .agg(priced_count, *_sales_measures())
        .join(categories, "product_id")
    )
    by_category = lookup_join(lines, categories, "product_id", "inner").groupBy(
        "category"
    )
    return (
        sales.unionByName(
            by_category.agg(F.count_distinct("order_id").alias("total_orders")),
            allowMissingColumns=True,
        )
        .groupBy("category")
        .agg(
            F.count("product_id").alias("product_count"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("units_sold").alias("units_sold"),
            total("revenue").alias("revenue"),
            safe_divide(total("revenue"), F.sum("priced_lines")).alias(
                "revenue_per_line"
            ),
        )
        .orderBy(F.desc("revenue"), "category")
        .select(
            "category", "product_count", "total_orders", *_formatted_sales_columns()
        )
    )


def slow_moving_products(
    products: DataFrame, lines: DataFrame, max_orders: int = SLOW_ORDERS
) -> DataFrame:
    """Return products with at most ``max_orders`` orders, including unsold ones, by fewest orders then most stock."""
    levels = {
        level: F.col("times_ordered") <= upper_bound
        for level, upper_bound in MOVEMENT_LEVELS.items()
    }
    return (
        _find_slow_sellers(products, lines, max_orders)
        .orderBy("times_ordered", F.desc("stock_quantity"), "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            "stock_quantity",
            "times_ordered",
            F.zeroifnull("units_sold").alias("units_sold"),
            dollars(coalesce_zero("revenue")).alias("total_revenue"),
            first_matching_label(levels, otherwise="Normal").alias("movement_status"),
        )
    )


def clearance_candidates(
    products: DataFrame, lines: DataFrame, stale_prices: DataFrame
) -> DataFrame:
    """Rank in-stock slow sellers with stale prices by stock value within each category."""
    candidates = (
        _find_slow_sellers(
            products.filter(F.col("stock_quantity") > 0), lines, SLOW_ORDERS
        )
        .join(stale_prices.select("product_id", "days_since_update"), "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            "stock_quantity",
            "times_ordered",
            "days_since_update",
            (F.col("stock_quantity") * F.col("cost")).cast(TOTAL).alias("stock_value"),
        )
    )
    sort_order = [F.desc("stock_value"), "product_id"]
    return with_running_totals(
        candidates, sort_order, {"category_rank": F.lit(1)}, within=["category"]
    )


def stock_cover(
    products: DataFrame, lines: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Compute days of stock cover and the shortfall on pending orders for products ordered in the last week."""
    recent_or_pending = orders.filter(is_recent(today) | is_pending()).select(
        "order_id", is_recent(today).alias("recent"), is_pending().alias("pending")
    )
    demand = (
        lookup_join(
            lines.filter(F.col("quantity") > 0), recent_or_pending, "order_id", "inner"
        )
        .groupBy("product_id")
        .agg(
            F.sum(F.when(F.col("recent"), F.col("quantity"))).alias("recent_units"),
            F.zeroifnull(F.sum(F.when(F.col("pending"), F.col("quantity")))).alias(
                "pending_units"
            ),
        )
        .filter(F.col("recent_units").isNotNull())
    )
    available = _clip_at_zero(F.col("stock_quantity").cast("bigint"))
    return demand.join(products, "product_id").select(
        "product_id",
        "stock_quantity",
        "recent_units",
        "pending_units",
        safe_divide(available * RECENT_DAYS, F.col("recent_units")).alias(
            "days_of_cover"
        ),
        _clip_at_zero(F.col("pending_units") - available).alias("units_short"),
    )


def abc_classes(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    revenue = F.col("total_revenue")
    sales = materialize(
        lines.groupBy("product_id")
        .agg(total("line_total").alias("total_revenue"))
        .filter(revenue > 0)
        .join(products, "product_id", "semi")
    )
    ranked = with_running_totals(
        sales,
        [revenue.desc(), "product_id"],
        {"revenue_rank": F.lit(1), "so_far": revenue},
    )
    preceding_revenue = F.col("so_far") - revenue
    grand_total = F.col("overall")
    classes = {
        name: preceding_revenue * 100 < grand_total * cutoff_pct
        for name, cutoff_pct in ABC_CLASSES.items()
    }
    return ranked.withColumn("overall", sales.agg(total(revenue)).scalar()).select(
        "product_id",
        "total_revenue",
        "revenue_rank",
        F.col("so_far").cast(TOTAL).alias("cumulative_revenue"),
        percentage(F.col("so_far"), grand_total, PERCENT).alias("cumulative_pct"),
        first_matching_label(classes, otherwise="C").alias("abc_class"),
    )


def _sales_measures() -> list[Column]:
    return [
        F.sum("quantity").alias("units_sold"),
        total("line_total").alias("revenue"),
        mean("line_total").alias("revenue_per_line"),
    ]


def _formatted_sales_columns() -> list[Column]:
    return [
        F.col("units_sold"),
        dollars("revenue").alias("total_revenue"),
        dollars("revenue_per_line").alias("avg_revenue_per_order"),
    ]


def _find_slow_sellers(
    products: DataFrame, lines: DataFrame, max_orders: int
) -> DataFrame:
    sales = lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("times_ordered"), *_sales_measures()
    )
    return (
        products.join(sales, "product_id", "left")
        .fillna(0, ["times_ordered"])
        .filter(F.col("times_ordered") <= max_orders)
    )


def _clip_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)
