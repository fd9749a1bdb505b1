"""Approximate reports that trade accuracy for speed."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators import estimates
from tillwork.plans.reports import get_customer_activity
from tillwork.sources.store import open_snapshot, publishing
from tillwork.sources.tables import ORDERS

CUSTOMER_SKETCHES_TABLE = "monthly_customer_sketches"


def approx_unique_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish monthly customer sketches, and merge them to estimate distinct customers over longer periods."""
    with publishing("approx_unique_customers", spark, source, target, [ORDERS]) as txn:
        sketches = txn.put(
            CUSTOMER_SKETCHES_TABLE, estimates.monthly_customer_sketches(txn.orders)
        )
    return estimates.unique_customers(sketches)


def approx_revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the revenue thresholds for the top 1 to 50 percent of customers, and each group's revenue share."""
    return estimates.revenue_cutoffs(
        get_customer_activity(open_snapshot(spark, source))
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month and segment. These are robust to outliers."""
    snapshot = open_snapshot(spark, source)
    return estimates.order_value_quantiles(snapshot.orders, snapshot.customers)


def approx_best_sellers(
    spark: SparkSession, source: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent products in order lines, using a sketch whose size is independent of the catalog."""
    return estimates.best_sellers(open_snapshot(spark, source).lines, share)
