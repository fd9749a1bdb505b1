"""Standard customer, product and revenue reports, run individually or published as a batch."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.functions.money import TOTAL, parse_dollars, total
from tillwork.operators import customers, products, sales
from tillwork.operators.customers import TOP_PERCENT
from tillwork.operators.joins import union_by_name
from tillwork.plans.views import register_result_view
from tillwork.session import run_concurrently, staged
from tillwork.sources.store import Snapshot, open_snapshot, publishing
from tillwork.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

CUSTOMER_SUMMARY = "customer_revenue_summary"

# Report builders for a full run, in index order. Each takes a snapshot and its customer activity.
REPORTS: dict[str, Callable[[Snapshot, DataFrame], DataFrame]] = {
    CUSTOMER_SUMMARY: lambda _, activity: customers.revenue_summary(activity),
    "top_customers": lambda _, activity: customers.top_customers(activity),
    "revenue_concentration": lambda _, activity: customers.revenue_concentration(
        activity
    ),
    "top_percent_customers": lambda _, activity: customers.top_percent_customers(
        activity
    ),
    "revenue_by_segment": lambda _, activity: customers.revenue_by_segment(activity),
    "revenue_by_loyalty_tier": lambda _, activity: customers.revenue_by_loyalty_tier(
        activity
    ),
    "top_products": lambda snapshot, _: products.top_products(
        snapshot.products, snapshot.lines
    ),
    "category_performance": lambda snapshot, _: products.category_performance(
        snapshot.products, snapshot.lines
    ),
    "slow_moving_products": lambda snapshot, _: products.slow_moving_products(
        snapshot.products, snapshot.lines
    ),
    "purchase_frequency": lambda _, activity: customers.purchase_frequency(activity),
    "churn_risk": lambda _, activity: customers.churn_risk(activity),
    "monthly_revenue": lambda snapshot, _: sales.monthly_revenue(snapshot.orders),
    "discount_effectiveness": lambda snapshot, _: sales.discount_effectiveness(
        snapshot.orders
    ),
    "executive_summary": lambda snapshot, activity: customers.executive_summary(
        activity, snapshot.orders
    ),
}


def get_customer_activity(snapshot: Snapshot, today: date | None = None) -> DataFrame:
    """Return the per-customer metrics used by the customer reports."""
    today = today or clock.today()
    return customers.customer_activity(snapshot.customers, snapshot.orders, today)


def customer_revenue_summary(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Return order count, revenue, average order value and recency per customer, and register them as a SQL view."""
    summary = customers.revenue_summary(
        get_customer_activity(open_snapshot(spark, source), today)
    )
    register_result_view(summary, CUSTOMER_SUMMARY)
    return summary


def top_customers(
    spark: SparkSession, source: str, today: date | None = None, count: int = 20
) -> DataFrame:
    """Return the top customers by revenue."""
    return customers.top_customers(
        get_customer_activity(open_snapshot(spark, source), today), count
    )


def revenue_concentration(
    spark: SparkSession, source: str, percent: float = TOP_PERCENT
) -> DataFrame:
    """Return the share of revenue from the top paying customers."""
    return customers.revenue_concentration(
        get_customer_activity(open_snapshot(spark, source)), percent
    )


def top_percent_customers(
    spark: SparkSession, source: str, percent: float = TOP_PERCENT
) -> DataFrame:
    """Return the top paying customers with their exact revenue rank and percentile."""
    return customers.top_percent_customers(
        get_customer_activity(open_snapshot(spark, source)), percent
    )


def revenue_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Return customer count, revenue and revenue share per customer segment."""
    return customers.revenue_by_segment(
        get_customer_activity(open_snapshot(spark, source))
    )


def revenue_by_loyalty_tier(spark: SparkSession, source: str) -> DataFrame:
    """Return customer count, revenue and revenue share per loyalty tier."""
    return customers.revenue_by_loyalty_tier(
        get_customer_activity(open_snapshot(spark, source))
    )


def purchase_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate customers and their revenue by purchase frequency."""
    return customers.purchase_frequency(
        get_customer_activity(open_snapshot(spark, source))
    )


def churn_risk(
    spark: SparkSession, source: str, today: date | None = None, count: int = 20
) -> DataFrame:
    """Return the paying customers who have been inactive longest, with their churn risk."""
    return customers.churn_risk(
        get_customer_activity(open_snapshot(spark, source), today), count
    )


def executive_summary(
    spark: SparkSession, source: str, percent: float = TOP_PERCENT
) -> DataFrame:
    """Return an eight-row summary of KPIs for customers, delivered orders, revenue and revenue concentration."""
    snapshot = open_snapshot(spark, source)
    return customers.executive_summary(
        get_customer_activity(snapshot), snapshot.orders, percent
    )


def top_products(spark: SparkSession, source: str, count: int = 15) -> DataFrame:
    """Return the top products by revenue, with order count, units sold and profit margin."""
    snapshot = open_snapshot(spark, source)
    return products.top_products(snapshot.products, snapshot.lines, count)


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return products sold, order count, units sold and revenue per product category."""
    snapshot = open_snapshot(spark, source)
    return products.category_performance(snapshot.products, snapshot.lines)


def slow_moving_products(
    spark: SparkSession, source: str, max_orders: int = products.SLOW_ORDERS
) -> DataFrame:
    """Return the products with few or no orders."""
    snapshot = open_snapshot(spark, source)
    return products.slow_moving_products(snapshot.products, snapshot.lines, max_orders)


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return delivered order count, distinct customers, revenue and average order value per month."""
    return sales.monthly_revenue(open_snapshot(spark, source).orders)


def discount_effectiveness(spark: SparkSession, source: str) -> DataFrame:
    """Return count, average value and revenue of delivered orders per discount band."""
    return sales.discount_effectiveness(open_snapshot(spark, source).orders)


def run_revenue_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Publish all 14 reports together from one snapshot, and return an index of their row counts and revenue totals.

    Orders are aggregated per customer once and reused across the customer reports.
    """
    with publishing(
        "run_revenue_reports",
        spark,
        source,
        target,
        [CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS],
    ) as draft:
        activity = staged(get_customer_activity(draft, today))

        def write_report(name: str) -> None:
            draft.put(name, REPORTS[name](draft, activity))

        run_concurrently(spark, *(partial(write_report, name) for name in REPORTS))

    register_result_view(draft.read(CUSTOMER_SUMMARY), CUSTOMER_SUMMARY)
    return union_by_name(
        _build_index_entry(number, name, draft.read(name))
        for number, name in enumerate(REPORTS, start=1)
    )


def _build_index_entry(number: int, name: str, report: DataFrame) -> DataFrame:
    has_revenue = "total_revenue" in report.columns
    revenue = (
        parse_dollars(F.col("total_revenue").cast("string"))
        if has_revenue
        else F.lit(None).cast(TOTAL)
    )
    return report.agg(
        F.lit(number).alias("report_no"),
        F.lit(name).alias("report_name"),
        F.count("*").alias("row_count"),
        total(revenue).alias("revenue_total"),
    )
