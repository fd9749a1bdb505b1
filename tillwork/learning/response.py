"""Estimate how demand responds to discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.statuses import is_delivered
from tillwork.functions.text import normalize_label
from tillwork.operators.joins import lookup_join
from tillwork.quality.catalog import MAX_DISCOUNT, MAX_QUANTITY


def discount_response(
    lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Fit the least-squares slope of quantity on discount for each category, with customer segment fixed effects.

    The slope is the pooled within-segment covariance divided by the pooled variance, so the order
    lines reduce to five exact sums per category and segment.
    """
    eligible_orders = orders.filter(
        is_delivered() & F.col("discount_percent").between(0, MAX_DISCOUNT)
    )
    sales = lookup_join(
        eligible_orders,
        customers.select("customer_id", "customer_segment"),
        "customer_id",
    ).select(
        "order_id",
        "customer_segment",
        (F.col("discount_percent") * 100).cast("int").alias("basis_points"),
    )
    categories = products.select(
        "product_id", normalize_label(F.col("category")).alias("category")
    )
    sales_lines = lookup_join(
        lines.filter(F.col("quantity").between(1, MAX_QUANTITY)),
        sales,
        "order_id",
        "inner",
    )

    discount_bps = F.col("basis_points")
    quantity = F.col("quantity")
    terms = {
        "x": discount_bps,
        "y": quantity,
        "xx": discount_bps * discount_bps,
        "xy": discount_bps * quantity,
    }
    segment_stats = (
        lookup_join(sales_lines, categories, "product_id", "inner")
        .groupBy("category", "customer_segment")
        .agg(
            F.count("*").alias("n"),
            *(
                F.sum(term.cast("decimal(12,0)")).alias(name)
                for name, term in terms.items()
            )
        )
    )
    n, x, y, xx, xy = (F.col(name) for name in ("n", *terms))
    covariance, variance = (
        F.sum(scaled.cast("double") / n) for scaled in (n * xy - x * y, n * xx - x * x)
    )
    return segment_stats.groupBy("category").agg(
        F.sum(n).alias("line_count"),
        (F.try_divide(covariance, variance) * 100).alias("units_per_point"),
        (F.sum(y).cast("double") / F.sum(n)).alias("mean_quantity"),
        (F.sum(x).cast("double") / (F.sum(n) * 100)).alias("mean_discount"),
    )
