"""Revenue aggregations by time period and dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwork.functions.dates import format_month, month_start
from tillwork.functions.logic import first_matching_label
from tillwork.functions.money import (
    dollars,
    from_cents,
    mean,
    coalesce_zero,
    percentage,
    to_cents,
    total,
)
from tillwork.functions.statuses import is_delivered
from tillwork.operators.cleanup import with_kept_order_id
from tillwork.operators.joins import lookup_join
from tillwork.operators.standardize import line_totals, reconciled_amount

# Maps each discount band to its inclusive upper bound, in percent.
DISCOUNT_BANDS = {"1-5%": 5, "6-10%": 10, "11-15%": 15}


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders, distinct customers and revenue by month. Undated orders get a null month."""
    return (
        orders.filter(is_delivered())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            dollars(total("total_amount")).alias("total_revenue"),
            dollars(mean("total_amount")).alias("avg_order_value"),
        )
        .orderBy("month")
        .withColumn("month", format_month("month"))
    )


def discount_effectiveness(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders by discount band, sorted by average order value descending.

    Negative discounts fall into the lowest band, and null discounts into the highest.
    """
    discount = F.col("discount_percent")
    band_conditions = {"No Discount": discount == 0} | {
        band: discount <= upper_bound for band, upper_bound in DISCOUNT_BANDS.items()
    }
    return (
        orders.filter(is_delivered())
        .groupBy(
            first_matching_label(band_conditions, otherwise="16%+").alias(
                "discount_range"
            )
        )
        .agg(
            F.count("*").alias("order_count"),
            mean("total_amount").alias("mean"),
            total("total_amount").alias("sum"),
        )
        .orderBy(F.desc("mean"), "discount_range")
        .select(
            "discount_range",
            "order_count",
            dollars("mean").alias("avg_order_value"),
            dollars("sum").alias("total_revenue"),
        )
    )


def restated_monthly_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare reported monthly revenue with revenue after deduplicating orders and reconciling to line totals."""
    is_duplicate = F.col("kept_order_id").isNotNull()
    reported = F.col("reported_revenue")
    restated = F.col("restated_revenue")
    return (
        with_kept_order_id(orders)
        .filter(is_delivered())
        .join(line_totals(lines), "order_id", "left")
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("reported_orders"),
            coalesce_zero(total("total_amount")).alias("reported_revenue"),
            F.count_if(is_duplicate).alias("duplicate_orders"),
            coalesce_zero(total(F.when(is_duplicate, F.col("total_amount")))).alias(
                "duplicate_revenue"
            ),
            coalesce_zero(total(F.when(~is_duplicate, reconciled_amount()))).alias(
                "restated_revenue"
            ),
        )
        .withColumns(
            {
                "month": format_month("month"),
                "error_pct": percentage(reported - restated, restated),
            }
        )
    )


def revenue_cube(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate delivered lines by month, segment and category, with all subtotals and exact distinct counts.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for segment and 1 for category.

    A single ``cube`` with two distinct counts would expand each line into 24 rows. Instead, dimensions are
    rolled up one at a time at their own grain: category per order, month per customer, then segment.
    Each group then has one row per order or customer, so distinct counts reduce to plain counts and sums.
    """
    delivered_orders = orders.filter(is_delivered()).select(
        "order_id", "customer_id", month_start("order_date").alias("month")
    )
    per_order = (
        lookup_join(lines, products.select("product_id", "category"), "product_id")
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            F.grouping("category").alias("all_categories"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units_sold"),
            F.sum(to_cents("line_total")).alias("cents"),
        )
        .join(delivered_orders, "order_id")
    )
    sum_exprs = [F.sum("units_sold").alias("units_sold"), F.sum("cents").alias("cents")]
    line_count = F.sum("line_count").alias("line_count")
    group_cols = ["customer_id", "all_categories", "category"]
    per_customer = (
        per_order.groupingSets(
            [[*group_cols, "month"], group_cols], *group_cols, "month"
        )
        .agg(
            F.grouping("month").alias("all_months"),
            line_count,
            F.count("*").alias("total_orders"),
            *sum_exprs,
        )
        .join(
            customers.select("customer_id", "customer_segment"), "customer_id", "left"
        )
    )
    group_cols = ["all_months", "month", "all_categories", "category"]
    cube = per_customer.groupingSets(
        [[*group_cols, "customer_segment"], group_cols], *group_cols, "customer_segment"
    ).agg(
        F.grouping("customer_segment").alias("all_segments"),
        line_count,
        F.sum("total_orders").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        *sum_exprs,
    )
    return cube.select(
        (
            F.col("all_months") * 4
            + F.col("all_segments") * 2
            + F.col("all_categories")
        ).alias("rollup_level"),
        format_month("month").alias("month"),
        "customer_segment",
        "category",
        "line_count",
        "total_orders",
        "unique_customers",
        "units_sold",
        from_cents(F.col("cents")).alias("total_revenue"),
    )


def order_line_facts(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich each order line with order, customer and product attributes. Unmatched foreign keys yield nulls."""
    customer_attrs = customers.select("customer_id", "customer_segment", "loyalty_tier")
    order_headers = lookup_join(
        orders.select("order_id", "customer_id", "order_date", "order_status"),
        customer_attrs,
        "customer_id",
    )
    lines_with_cost = lookup_join(
        lines, products.select("product_id", "category", "cost"), "product_id"
    )
    return lookup_join(lines_with_cost, order_headers, "order_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        format_month("order_date").alias("order_month"),
        "order_status",
        "customer_segment",
        "loyalty_tier",
        "category",
        "quantity",
        "line_total",
        (F.col("line_total") - F.col("quantity") * F.col("cost"))
        .cast(DecimalType(22, 2))
        .alias("line_profit"),
    )
