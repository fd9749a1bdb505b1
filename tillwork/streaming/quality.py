"""Streaming data quality checks for orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.operators.joins import filter_referenced
from tillwork.quality.catalog import select_checks
from tillwork.quality.evaluation import with_failed_checks
from tillwork.quality.rules import CheckContext
from tillwork.sources.store import Draft
from tillwork.sources.tables import CUSTOMERS, ORDERS
from tillwork.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

DAILY_COUNTS = "order_quality_by_date"
FAILING_ORDERS = "failing_orders"

# Row-level checks that can be evaluated as soon as an order arrives, mapped to their count columns.
MONITORED_CHECKS = {
    "Missing/Invalid Ship Dates": "invalid_ship_dates",
    "Invalid Date Sequence": "invalid_date_sequences",
    "Excessive Discounts": "excessive_discounts",
    "Zero Value Orders": "zero_value_orders",
    "Invalid Customer References": "invalid_customer_refs",
}


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run the row-level order checks continuously, count issues per order date, and quarantine failing orders.

    Each micro-batch updates the counts and appends its quarantined orders in a single transaction,
    so the two tables are always consistent.
    """
    today = today or clock.today()
    job = StreamJob("quality_monitor", spark, source, target, pace)
    failure_flags = {
        column: F.array_contains("failed_checks", name).cast("bigint")
        for name, column in MONITORED_CHECKS.items()
    }
    count_columns = ["orders_checked", *failure_flags, "failing_orders"]

    def process_batch(txn: Draft, orders_df: DataFrame) -> None:
        reference_tables = {
            CUSTOMERS: filter_referenced(job.shop.customers, orders_df, "customer_id")
        }
        checked_df = with_failed_checks(
            orders_df,
            CheckContext(reference_tables.get, today),
            select_checks(*MONITORED_CHECKS),
        )
        failing_df = txn.append(
            FAILING_ORDERS, checked_df.filter(F.size("failed_checks") > 0)
        )
        counts_df = orders_df.withColumn("orders_checked", F.lit(1)).unionByName(
            failing_df.withColumns({**failure_flags, "failing_orders": F.lit(1)}),
            allowMissingColumns=True,
        )
        if txn.has(DAILY_COUNTS):
            counts_df = counts_df.unionByName(
                txn.read(DAILY_COUNTS), allowMissingColumns=True
            )
        count_exprs = (
            F.zeroifnull(F.sum(column)).alias(column) for column in count_columns
        )
        txn.put(DAILY_COUNTS, counts_df.groupBy("order_date").agg(*count_exprs))

    return job.run(job.arrivals(ORDERS), "append", process_batch).read(DAILY_COUNTS)
