"""Approximate metrics from mergeable, bounded-size sketches, where exact results would need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.dates import format_month, month_index, month_start
from tillwork.functions.money import PERCENT, percentage, total
from tillwork.functions.statuses import is_delivered
from tillwork.operators.customers import is_paying
from tillwork.operators.joins import lookup_join
from tillwork.session import materialize

TOP_PERCENTS = (1, 5, 10, 15, 25, 50)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000
# 2**15 HyperLogLog registers take 16 KB and give a standard error of 0.6%.
REGISTER_BITS = 15
# Each input partition produces a sketch. Pre-merge them in this many buckets so no single task receives them all.
MERGE_BUCKETS = 256


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders by ``month`` into ``total_orders`` and a HyperLogLog sketch of ``customers``."""
    return (
        orders.filter(
            is_delivered()
            & F.col("order_date").isNotNull()
            & F.col("customer_id").isNotNull()
        )
        .withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy(month_start("order_date").alias("month"), "lane")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("customers"),
        )
        .groupBy("month")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.hll_union_agg("customers").alias("customers"),
        )
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct customers from the sketches alone."""
    # Unpartitioned windows are safe here: there is only one row per month.
    month_window = Window.orderBy(month_index("month"))
    windows = {
        "customers_last_3_months": month_window.rangeBetween(-2, Window.currentRow),
        "customers_to_date": month_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg("customers").over(w))
        for name, w in windows.items()
    }
    return sketches.withColumns(estimates).select(
        format_month("month").alias("month"),
        "total_orders",
        F.hll_sketch_estimate("customers").alias("customers_in_month"),
        *windows,
    )


def revenue_cutoffs(
    activity: DataFrame, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Estimate the revenue cutoff for each top-percent customer group and compute exact totals at that cutoff."""
    revenue = F.col("total_revenue")
    paying = materialize(activity.filter(is_paying()).select(revenue))
    negated_revenue = -revenue.cast("double")
    cutoffs = paying.agg(
        F.percentile_approx(
            negated_revenue, [percent / 100 for percent in percents], RANK_ACCURACY
        )
    )

    def summarize_top_group(index: int, percent: int) -> Column:
        top_revenue = F.when(negated_revenue <= F.get("bars", index), revenue)
        return F.struct(
            F.lit(percent).alias("top_percent"),
            F.min(top_revenue).alias("revenue_cutoff"),
            F.count(top_revenue).alias("top_customer_count"),
            total(top_revenue).alias("top_customers_revenue"),
            F.count("*").alias("paying_customers"),
            total(revenue).alias("total_company_revenue"),
            percentage(total(top_revenue), total(revenue), PERCENT).alias(
                "revenue_percentage"
            ),
        )

    groups = F.array(
        *(summarize_top_group(index, percent) for index, percent in enumerate(percents))
    )
    return (
        paying.withColumn("bars", cutoffs.scalar())
        .agg(groups.alias("groups"))
        .select(F.inline("groups"))
        .filter(F.col("paying_customers") > 0)
    )


def order_value_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of delivered order value per month and segment."""
    priced_orders = orders.filter(is_delivered() & F.col("total_amount").isNotNull())
    quantiles = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), RANK_ACCURACY
    )
    return (
        lookup_join(
            priced_orders,
            customers.select("customer_id", "customer_segment"),
            "customer_id",
        )
        .groupBy(month_start("order_date").alias("month"), "customer_segment")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .withColumn("month", format_month("month"))
    )


def best_sellers(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the products on more than ``min_share`` of the order lines, using a frequent-items sketch.

    The sketch is sized to keep its error below 10% of ``min_share``. The threshold is lowered by the same
    amount, so there are no false negatives and no product below 80% of ``min_share`` is returned.
    """
    threshold = min_share * 0.9
    max_items_tracked = int(50 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product_id"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_products = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / min_share))
    )
    return (
        lines.filter(F.col("product_id").isNotNull())
        .withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        # Unlike a global aggregate, grouping by a constant returns no row when there are no sketches to merge.
        .groupBy(F.lit(True))
        .agg(top_products.alias("leaders"), F.sum("lines").alias("total_lines"))
        .select(
            F.inline("leaders").alias("product_id", "estimated_lines"), "total_lines"
        )
        .filter(F.col("estimated_lines") > F.col("total_lines") * threshold)
    )
