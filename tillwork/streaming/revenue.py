"""Streaming revenue reports, updated incrementally as orders arrive."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.functions.dates import days_since, format_month
from tillwork.functions.money import MONEY, safe_divide, total
from tillwork.functions.statuses import is_delivered
from tillwork.operators.customers import churn_level, order_totals
from tillwork.sources.layout import Layout
from tillwork.sources.store import Draft
from tillwork.sources.tables import ORDERS
from tillwork.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

CUSTOMER_REVENUE = "live_customer_revenue"
LATEST_TOTALS = "live_customer_latest_totals"
MONTHLY_REVENUE = "live_monthly_revenue"
MONTHLY_BUYERS = "live_monthly_buyers"
LATEST_BUYERS = "live_monthly_latest_buyers"
MONTHLY_COUNT_COLUMNS = ("total_orders", "priced_orders", "unique_customers")


def stream_customer_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Keep each customer's order count, revenue, recency and churn risk current as orders arrive.

    Each micro-batch upserts only the customers whose totals changed. Churn risk increases while a
    customer has no new orders, so it is computed at read time rather than stored.
    """
    today = today or clock.today()
    job = StreamJob("customer_revenue", spark, source, target, pace)

    def upsert_batch(txn: Draft, changed_totals_df: DataFrame) -> None:
        # Writing the batch gives Spark its size, so a small batch can be broadcast to avoid shuffling customers.
        updates_df = (
            txn.put(LATEST_TOTALS, changed_totals_df)
            .join(job.shop.customers, "customer_id")
            .select(
                "customer_id",
                "loyalty_tier",
                "total_orders",
                "total_revenue",
                "avg_order_value",
                "last_order_date",
            )
        )
        txn.merge(CUSTOMER_REVENUE, updates_df, ["customer_id"])

    summary_df = job.run(
        order_totals(job.arrivals(ORDERS)), "update", upsert_batch
    ).read(CUSTOMER_REVENUE)
    return summary_df.withColumn(
        "churn_risk", churn_level(days_since("last_order_date", today))
    )


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Keep the monthly revenue report current as orders arrive, updating past months for late-arriving orders.

    Structured Streaming doesn't support exact distinct counts, so the store keeps one row per month and
    customer, partitioned by month. Each micro-batch is pre-aggregated by month and customer, then added to
    the report along with its count of new buyers. The streaming query itself is stateless.
    """
    job = StreamJob("monthly_revenue", spark, source, target, pace)

    def process_batch(txn: Draft, orders_df: DataFrame) -> None:
        buyer_totals_df = orders_df.groupBy(
            format_month("order_date").alias("month"), "customer_id"
        ).agg(
            F.count("*").alias("total_orders"),
            F.count("total_amount").alias("priced_orders"),
            total("total_amount").alias("total_revenue"),
        )
        batch_df = txn.put(LATEST_BUYERS, buyer_totals_df)
        dfs_to_union = [
            batch_df,
            _record_new_buyers(txn, batch_df).withColumn("unique_customers", F.lit(1)),
        ]
        if txn.has(MONTHLY_REVENUE):
            dfs_to_union.append(txn.read(MONTHLY_REVENUE))
        count_exprs = (
            F.zeroifnull(F.sum(column)).alias(column)
            for column in MONTHLY_COUNT_COLUMNS
        )
        grouped_by_month = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs_to_union
        ).groupBy("month")
        avg_order_value = safe_divide(
            total("total_revenue"), F.sum("priced_orders"), MONEY
        ).alias("avg_order_value")
        txn.put(
            MONTHLY_REVENUE,
            grouped_by_month.agg(
                *count_exprs,
                total("total_revenue").alias("total_revenue"),
                avg_order_value
            ),
        )

    snapshot = job.run(
        job.arrivals(ORDERS).filter(is_delivered()), "append", process_batch
    )
    return snapshot.read(MONTHLY_REVENUE).drop("priced_orders")


def _record_new_buyers(txn: Draft, batch_df: DataFrame) -> DataFrame:
    """Append and return the batch's new (customer, month) pairs. Only the batch's month partitions are read."""
    buyers_df = batch_df.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "month"
    )
    if not txn.has(MONTHLY_BUYERS):
        return txn.put(
            MONTHLY_BUYERS,
            buyers_df,
            Layout(partition_by="month", sort_by=["customer_id"]),
        )
    month_col = F.col("month")
    batch_months = [
        row.month for row in buyers_df.select(month_col).distinct().collect()
    ]
    existing_df = txn.read(
        MONTHLY_BUYERS, month_col.isin(batch_months) | month_col.isNull()
    )
    join_key = F.struct("customer_id", "month").alias("buyer")
    # Semi-join the existing buyers with the batch first to avoid shuffling them when the batch is small.
    matched_df = existing_df.select(join_key).join(
        buyers_df.select(join_key), "buyer", "semi"
    )
    return txn.append(
        MONTHLY_BUYERS,
        buyers_df.select(join_key).join(matched_df, "buyer", "anti").select("buyer.*"),
    )
