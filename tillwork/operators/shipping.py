"""Shipping lead time metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.dates import format_month, month_start
from tillwork.functions.money import safe_divide
from tillwork.functions.statuses import is_delivered

# Maps each output column to the percentile of days to ship that it reports.
SHIPPING_PERCENTILES = {"median_days": 50, "p90_days": 90, "max_days": 100}


def shipping_performance(orders: DataFrame, today: date) -> DataFrame:
    """Compute days-to-ship statistics by order month and ship mode for delivered orders with an order date.

    Ship dates that are null, before the order date or after ``today`` are counted as unusable and excluded
    from the statistics. Percentiles are exact and computed from a histogram of days to ship.
    """
    days = F.col("days")
    valid_order_count = F.when(F.col("days").isNotNull(), F.col("count"))
    days_to_ship = F.when(
        F.col("ship_date").between(F.col("order_date"), today),
        F.datediff("ship_date", "order_date"),
    )
    window = Window.partitionBy("month", "ship_mode")
    histogram = (
        orders.filter(is_delivered() & F.col("order_date").isNotNull())
        .groupBy(
            month_start("order_date").alias("month"),
            "ship_mode",
            days_to_ship.alias("days"),
        )
        .count()
        .withColumn("so_far", F.sum(valid_order_count).over(window.orderBy(days)))
        .withColumn("measured", F.sum(valid_order_count).over(window))
    )
    percentile_exprs = (
        F.min(
            F.when(F.col("so_far") * 100 >= F.col("measured") * percentile, days)
        ).alias(name)
        for name, percentile in SHIPPING_PERCENTILES.items()
    )
    return (
        histogram.groupBy("month", "ship_mode")
        .agg(
            F.sum("count").alias("order_count"),
            (F.sum("count") - F.zeroifnull(F.sum(valid_order_count))).alias(
                "unusable_ship_dates"
            ),
            safe_divide(
                F.sum(days * valid_order_count), F.sum(valid_order_count)
            ).alias("avg_days"),
            *percentile_exprs,
        )
        .withColumn("month", format_month("month"))
    )
