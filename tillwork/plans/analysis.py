"""Read-only customer, product and order analyses that go beyond the standard reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwork import clock
from tillwork.operators import (
    baskets,
    customers,
    growth,
    identity,
    outliers,
    pricing,
    products,
    retention,
    sales,
    shipping,
)
from tillwork.operators.customers import TOP_PERCENT
from tillwork.plans.reports import get_customer_activity
from tillwork.sources.store import open_snapshot


def top_customers_at_risk(
    spark: SparkSession,
    source: str,
    today: date | None = None,
    percent: float = TOP_PERCENT,
) -> DataFrame:
    """List the top customers by revenue who have become inactive, with the share of revenue at risk."""
    return customers.top_customers_at_risk(
        get_customer_activity(open_snapshot(spark, source), today), percent
    )


def churn_risk_history(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Backfill churn risk for every past month end, and count customer transitions between risk levels."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    return retention.churn_risk_history(
        snapshot.customers, snapshot.orders_until(today), today
    )


def churn_risk_calibration(
    spark: SparkSession,
    source: str,
    today: date | None = None,
    days: int = retention.RETURN_DAYS,
) -> DataFrame:
    """Estimate how many customers order again, by segment and churn risk level, to evaluate the risk thresholds."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    return retention.churn_risk_calibration(
        snapshot.customers, snapshot.orders_until(today), today, days
    )


def overdue_customers(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """List customers overdue relative to their usual order interval, which fixed churn thresholds detect too late."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    return retention.overdue_customers(
        snapshot.customers, snapshot.orders_until(today), today
    )


def revenue_bridge(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Break down month-over-month revenue change by new, returning, growing, shrinking and lapsed customers."""
    today = today or clock.today()
    return retention.revenue_bridge(
        open_snapshot(spark, source).orders_until(today), today
    )


def price_volume_mix(
    spark: SparkSession,
    source: str,
    today: date | None = None,
    days: int = growth.PERIOD_DAYS,
) -> DataFrame:
    """Break down each category's year-over-year revenue change into volume, price, discount and mix effects."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    orders = snapshot.orders_until(
        today, since=today - growth.YEAR_OF_WEEKS - timedelta(days=days)
    )
    return growth.price_volume_mix(
        snapshot.products, snapshot.lines, orders, today, days
    )


def loyalty_tier_review(
    spark: SparkSession,
    source: str,
    today: date | None = None,
    days: int = retention.QUALIFYING_DAYS,
) -> DataFrame:
    """List customers whose loyalty tier, and therefore discount, no longer matches their spend."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    orders = snapshot.orders_until(today, since=today - timedelta(days=days))
    return retention.loyalty_tier_review(snapshot.customers, orders, today, days)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute active customers and spend in each subsequent month for every monthly registration cohort."""
    snapshot = open_snapshot(spark, source)
    return retention.cohort_retention(snapshot.customers, snapshot.orders)


def rfm_scores(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Score every paying customer from 1 to 5 on recency, frequency and revenue, relative to all others."""
    return retention.rfm_scores(
        get_customer_activity(open_snapshot(spark, source), today)
    )


def merge_duplicate_customers(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts linked by a shared email or phone number, and compute revenue per group."""
    snapshot = open_snapshot(spark, source)
    return identity.merge_duplicate_customers(snapshot.customers, snapshot.orders)


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Total delivered revenue, units, orders and customers by month, segment and category, with all subtotals."""
    snapshot = open_snapshot(spark, source)
    return sales.revenue_cube(
        snapshot.lines, snapshot.orders, snapshot.customers, snapshot.products
    )


def restated_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Measure the error in reported monthly revenue caused by duplicate orders and incorrect order totals."""
    snapshot = open_snapshot(spark, source)
    return sales.restated_monthly_revenue(snapshot.orders, snapshot.lines)


def shipping_performance(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Report days to ship and unusable ship date counts for delivered orders, by month and ship mode."""
    today = today or clock.today()
    return shipping.shipping_performance(open_snapshot(spark, source).orders, today)


def peel_order_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Run the ten-times-average check iteratively, excluding detected outliers on each pass to find masked ones."""
    return outliers.flag_outliers_iteratively(open_snapshot(spark, source).orders)


def clearance_candidates(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Rank slow-moving, in-stock products with stale prices by inventory value within each category."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    stale_prices = pricing.find_stale_prices(
        snapshot.products, snapshot.price_history, today
    )
    return products.clearance_candidates(
        snapshot.products, snapshot.lines, stale_prices
    )


def stock_cover(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Report stock cover and the shortfall against pending orders for products ordered in the last week."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    return products.stock_cover(
        snapshot.products, snapshot.lines, snapshot.orders, today
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank all products with sales by revenue and classify them as A, B or C by cumulative share."""
    snapshot = open_snapshot(spark, source)
    return products.abc_classes(snapshot.products, snapshot.lines)


def product_pairs(spark: SparkSession, source: str, companions: int = 5) -> DataFrame:
    """List the products most often ordered together with each product, with confidence and lift."""
    return baskets.product_pairs(open_snapshot(spark, source).lines, companions)


def frequent_product_sets(
    spark: SparkSession, source: str, min_orders: int = 10
) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together, as candidates for bundles."""
    return baskets.frequent_product_sets(open_snapshot(spark, source).lines, min_orders)
