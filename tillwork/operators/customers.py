"""Customer revenue reports: top customers, revenue concentration and churn risk.

The reports build on `customer_activity`, which aggregates the orders to one row per customer before
any join, so even an account with a third of all orders doesn't cause skew.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwork.functions.dates import days_since
from tillwork.functions.logic import first_matching_label, label_sort_key
from tillwork.functions.money import (
    PERCENT,
    dollars,
    mean,
    percentage,
    safe_divide,
    total,
)
from tillwork.functions.statuses import is_delivered
from tillwork.operators.joins import lookup_join
from tillwork.operators.ordering import with_row_number
from tillwork.session import materialize

TOP_PERCENT = 15
TIERS = ("Platinum", "Gold", "Silver", "Bronze")
# Idle days that a customer must exceed to reach each churn level.
CHURN_LEVELS = {"High Risk": 90, "Medium Risk": 60, "Low Risk": 30}
ACTIVE = "Active"
# Minimum order count for each frequency bucket.
FREQUENCY_BUCKETS = {
    "High Frequency (5+)": 5,
    "Medium Frequency (3-4)": 3,
    "Low Frequency (1-2)": 1,
    "No Orders": 0,
}

_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_segment", "loyalty_tier")


def order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders of all statuses by ``customer_id``. Also supports streaming DataFrames."""
    # The mean has four more decimal places than the amounts, whose precision grows when they are reconciled.
    mean_type = DecimalType(orders.schema["total_amount"].dataType.precision + 4, 6)
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.count("total_amount").alias("priced_orders"),
        total("total_amount").alias("total_revenue"),
        mean("total_amount", mean_type).alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_activity(
    customers: DataFrame, orders: DataFrame, today: date | Column
) -> DataFrame:
    """Return every customer with their `order_totals` and days since last order. Revenue is null without orders."""
    return (
        customers.select(*_CUSTOMER_COLUMNS, "city", "state")
        .join(order_totals(orders), "customer_id", "left")
        .fillna(0, ["total_orders", "priced_orders"])
        .withColumn("days_since_last_order", days_since("last_order_date", today))
    )


def is_paying() -> Column:
    """Check whether a customer has positive revenue."""
    return F.col("total_revenue") > 0


def churn_level(idle_days: Column) -> Column:
    """Return the churn risk level for ``idle_days``, or null if it is null."""
    levels = {level: idle_days > days for level, days in CHURN_LEVELS.items()}
    return first_matching_label({**levels, ACTIVE: idle_days.isNotNull()})


def revenue_summary(activity: DataFrame) -> DataFrame:
    """Return order count, revenue, average order value and recency for every customer."""
    return activity.select(
        *_CUSTOMER_COLUMNS,
        "city",
        "state",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "last_order_date",
        "days_since_last_order",
    )


def top_customers(activity: DataFrame, limit: int = 20) -> DataFrame:
    """Return the customers with the highest revenue, sorting nulls last and breaking ties by lowest id."""
    return revenue_summary(
        activity.orderBy(F.desc("total_revenue"), "customer_id").limit(limit)
    )


def rank_by_revenue(activity: DataFrame, *extra_columns: str) -> DataFrame:
    """Assign paying customers an exact ``revenue_rank`` out of ``paying_customers``, breaking ties by lowest id."""
    paying = activity.filter(is_paying()).select(
        "customer_id", "total_revenue", *extra_columns
    )
    return with_row_number(
        paying,
        [F.desc("total_revenue"), "customer_id"],
        "revenue_rank",
        out_of="paying_customers",
    )


def group_size(population: Column, percent: float) -> Column:
    """Return ``percent`` of ``population``, rounded up. Uses decimals because doubles would round 7% of 100 up to 8."""
    return F.ceil(population * F.lit(Decimal(str(percent)) / 100)).cast("bigint")


def revenue_concentration(
    activity: DataFrame, percent: float = TOP_PERCENT
) -> DataFrame:
    """Return a one-row summary of the share of paying customers' revenue that comes from their top ``percent``."""
    top_revenue = F.when(_is_in_top_percent(percent), F.col("total_revenue"))
    return rank_by_revenue(activity).agg(
        F.count(top_revenue).alias("top_customer_count"),
        total(top_revenue).alias("top_customers_revenue"),
        total("total_revenue").alias("total_company_revenue"),
        percentage(total(top_revenue), total("total_revenue"), PERCENT).alias(
            "revenue_percentage"
        ),
        mean(top_revenue).alias("avg_revenue_per_top_customer"),
    )


def top_percent_customers(
    activity: DataFrame, percent: float = TOP_PERCENT
) -> DataFrame:
    """Return the top ``percent`` of paying customers in rank order."""
    return (
        rank_by_revenue(
            activity, *_CUSTOMER_COLUMNS[1:], "total_orders", "priced_orders"
        )
        .filter(_is_in_top_percent(percent))
        .orderBy("revenue_rank")
        .select(
            "revenue_rank",
            *_CUSTOMER_COLUMNS,
            "total_orders",
            dollars("total_revenue").alias("total_revenue"),
            dollars(safe_divide(F.col("total_revenue"), F.col("priced_orders"))).alias(
                "avg_order_value"
            ),
            percentage(F.col("revenue_rank"), F.col("paying_customers"), PERCENT).alias(
                "percentile"
            ),
        )
    )


def top_customers_at_risk(
    activity: DataFrame, percent: float = TOP_PERCENT
) -> DataFrame:
    """Return the top customers at risk of churn, each with their fraction of paying customers' revenue."""
    ranked = rank_by_revenue(
        activity, "customer_name", "loyalty_tier", "days_since_last_order"
    )
    overall_revenue = ranked.agg(total("total_revenue").cast("double")).scalar()
    return (
        ranked.filter(_is_in_top_percent(percent))
        .select(
            "customer_id",
            "customer_name",
            "loyalty_tier",
            "revenue_rank",
            "total_revenue",
            "days_since_last_order",
            churn_level(F.col("days_since_last_order")).alias("churn_risk"),
            (F.col("total_revenue").cast("double") / overall_revenue).alias(
                "revenue_share"
            ),
        )
        .filter(F.col("churn_risk") != ACTIVE)
    )


def revenue_by_segment(activity: DataFrame) -> DataFrame:
    """Return customer count, revenue and revenue share per segment, highest revenue first."""
    return _revenue_by(activity, "customer_segment", F.desc("revenue"))


def revenue_by_loyalty_tier(activity: DataFrame) -> DataFrame:
    """Return customer count, revenue and revenue share per tier: unknown tiers first, then highest tier to lowest."""
    return _revenue_by(activity, "loyalty_tier", label_sort_key("loyalty_tier", TIERS))


def purchase_frequency(activity: DataFrame) -> DataFrame:
    """Aggregate customers by order frequency bucket, highest total revenue first."""
    bucket = first_matching_label(
        {
            label: F.col("total_orders") >= min_orders
            for label, min_orders in FREQUENCY_BUCKETS.items()
        }
    )
    return (
        activity.groupBy(bucket.alias("frequency_bucket"))
        .agg(
            F.count("*").alias("customer_count"),
            mean("total_revenue").alias("avg_revenue"),
            total("total_revenue").alias("bucket_total_revenue"),
        )
        .orderBy(F.desc("bucket_total_revenue"), "frequency_bucket")
    )


def churn_risk(activity: DataFrame, limit: int = 20) -> DataFrame:
    """Return the paying customers who have been idle longest, with their churn level."""
    return (
        activity.withColumn("churn_risk", churn_level(F.col("days_since_last_order")))
        .filter(is_paying() & (F.col("churn_risk") != ACTIVE))
        .orderBy(
            F.desc("days_since_last_order"), F.desc("total_revenue"), "customer_id"
        )
        .limit(limit)
        .select(
            *_CUSTOMER_COLUMNS,
            "total_orders",
            dollars("total_revenue").alias("total_revenue"),
            "last_order_date",
            "days_since_last_order",
            "churn_risk",
        )
    )


def executive_summary(
    activity: DataFrame, orders: DataFrame, percent: float = TOP_PERCENT
) -> DataFrame:
    """Return the key metrics as an eight-line text report.

    Order metrics cover delivered orders only. The top group's share is relative to all customers' revenue,
    including negative revenue, so it can differ from the share in `revenue_concentration`.
    """
    # Paying customers rank first, so a single ranking of all customers serves both the totals and the top group.
    revenue = F.col("total_revenue")
    ranked = with_row_number(
        activity.select("customer_id", revenue),
        [revenue.desc(), "customer_id"],
        "revenue_rank",
    )
    customer_metrics = ranked.withColumn(
        "paying_customers", ranked.agg(F.count_if(is_paying())).scalar()
    ).agg(
        F.struct(
            F.count("*").alias("count"),
            F.count_if(_is_in_top_percent(percent)).alias("top_count"),
            percentage(
                total(F.when(_is_in_top_percent(percent), revenue)), total(revenue)
            ).alias("top_share"),
        )
    )
    metrics = (
        orders.filter(is_delivered())
        .agg(
            F.count("*").alias("orders"),
            total("total_amount").alias("revenue"),
            mean("total_amount").alias("mean"),
        )
        .withColumn("customers", customer_metrics.scalar())
    )
    report_lines = [
        ("EXECUTIVE SUMMARY", "", F.lit("")),
        ("=" * 18, "", F.lit("")),
        ("Total Customers", "", F.col("customers.count")),
        ("Total Orders", "", F.col("orders")),
        ("Total Revenue", "", dollars("revenue")),
        ("Average Order Value", "", dollars("mean")),
        (f"Top {percent:g}% Customers", "Count", F.col("customers.top_count")),
        (
            "",
            "% of Revenue",
            F.concat(F.col("customers.top_share").cast("string"), F.lit("%")),
        ),
    ]
    rows = [
        F.struct(
            F.lit(line_no).alias("line_no"),
            F.lit(section).alias("report_section"),
            F.lit(metric).alias("metric"),
            value.cast("string").alias("value"),
        )
        for line_no, (section, metric, value) in enumerate(report_lines, start=1)
    ]
    return metrics.select(F.inline(F.array(*rows)))


def revenue_after_deletions(
    summary: DataFrame, orders: DataFrame, deleted_orders: DataFrame, today: date
) -> DataFrame:
    """Recompute the `revenue_summary` rows for only the customers affected by ``deleted_orders``.

    Totals are recomputed from the remaining orders rather than by subtraction, so the operation is idempotent.
    """
    affected_customers = deleted_orders.select("customer_id").distinct()
    remaining_orders = lookup_join(
        orders, affected_customers, "customer_id", "semi"
    ).join(deleted_orders, "order_id", "anti")
    return revenue_summary(
        customer_activity(
            summary.join(affected_customers, "customer_id"), remaining_orders, today
        )
    )


def _is_in_top_percent(percent: float) -> Column:
    return F.col("revenue_rank") <= group_size(F.col("paying_customers"), percent)


def _revenue_by(activity: DataFrame, group_column: str, order_by: Column) -> DataFrame:
    groups = materialize(
        activity.groupBy(group_column).agg(
            F.count("*").alias("customer_count"),
            total("total_revenue").alias("revenue"),
            mean("total_revenue").alias("mean_revenue"),
        )
    )
    overall_revenue = groups.agg(total("revenue")).scalar()
    return (
        groups.withColumn(
            "pct_of_total_revenue", percentage(F.col("revenue"), overall_revenue)
        )
        .orderBy(order_by, group_column)
        .select(
            group_column,
            "customer_count",
            dollars("revenue").alias("total_revenue"),
            dollars("mean_revenue").alias("avg_revenue_per_customer"),
            "pct_of_total_revenue",
        )
    )
