"""Customer retention analysis: churn, cohorts, RFM scores and loyalty tiers."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.dates import days_since, format_month, month_index, month_start
from tillwork.functions.logic import (
    is_distinct_from,
    first_matching_label,
    label_sort_key,
)
from tillwork.functions.money import (
    PERCENT,
    TOTAL,
    from_cents,
    mean_count,
    coalesce_zero,
    percentage,
    to_cents,
    total,
)
from tillwork.functions.statuses import is_delivered
from tillwork.operators.customers import (
    ACTIVE,
    CHURN_LEVELS,
    TIERS,
    churn_level,
    is_paying,
)
from tillwork.operators.ordering import with_row_number, with_running_totals
from tillwork.session import materialize

RFM_LEVELS = 5
# Minimum number of distinct order dates needed to establish a customer's order cadence.
MIN_CADENCE_ORDER_DAYS = 4
# A customer is overdue only after this multiple of their average gap between orders.
OVERDUE_FACTOR = 2
# Lookback window, in days, for the delivered revenue that determines loyalty tiers.
QUALIFYING_DAYS = 365
# A customer counts as returning if they order within this many days.
RETURN_DAYS = 90


def churn_risk_history(
    customers: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Count customer transitions between churn levels for every month end before ``today``.

    A customer's last order and revenue change only in months in which they order. Each such month starts
    an interval of month ends up to their next active month. Customers with identical intervals are aggregated
    before the intervals are exploded into month ends, so that step doesn't grow with the customer count.
    A customer's window partition holds one row per month, regardless of their order count.
    """
    last_snapshot = today.replace(day=1) - timedelta(days=1)
    active_months = (
        orders.filter(F.col("order_date") <= last_snapshot)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(
            F.max("order_date").alias("latest"),
            F.sum(to_cents("total_amount")).alias("cents"),
        )
        .join(customers, "customer_id", "semi")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    interval_end = F.coalesce(
        F.add_months(F.lead("month").over(customer_window), -1), F.lit(last_snapshot)
    )
    prior_idle_days = F.datediff(
        F.date_sub("month", 1), F.lag("latest").over(customer_window)
    )
    intervals = (
        active_months.select(
            "latest",
            F.coalesce(churn_level(prior_idle_days), F.lit("New")).alias(
                "level_before"
            ),
            (month_index(interval_end) - month_index("month")).alias("idle_months"),
            F.sum("cents").over(customer_window).alias("cents"),
        )
        .groupBy("latest", "level_before", "idle_months")
        .agg(F.count("*").alias("customer_count"), F.sum("cents").alias("cents"))
    )

    def get_month_end(month_offset: Column) -> Column:
        return F.last_day(F.add_months("latest", month_offset))

    offset = F.col("later")
    level, previous_level = (
        churn_level(F.datediff(get_month_end(months), "latest"))
        for months in (offset, offset - 1)
    )
    return (
        intervals.withColumn("later", F.explode(F.sequence(F.lit(0), "idle_months")))
        .groupBy(
            get_month_end(offset).alias("snapshot_date"),
            F.when(offset == 0, F.col("level_before"))
            .otherwise(previous_level)
            .alias("previous_risk"),
            level.alias("churn_risk"),
        )
        .agg(
            F.sum("customer_count").alias("customer_count"),
            coalesce_zero(from_cents(F.sum("cents"))).alias("revenue_to_date"),
        )
    )


def churn_risk_calibration(
    customers: DataFrame, orders: DataFrame, today: date, days: int = RETURN_DAYS
) -> DataFrame:
    """Estimate, per segment, the probability that a customer orders within ``days`` of reaching a churn level.

    Each day with orders, of any status, starts an inactivity *spell*. Dropping spells that are still open
    ``today`` would bias the estimate upward, and counting them as churned would bias it downward. The Kaplan-Meier
    estimator treats them as right-censored. Both windows hold at most one row per day in each partition.
    """
    duration = F.col("length")
    end_date = F.col("ended_on")
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    at_risk_count = F.sum("spells").over(
        Window.partitionBy("customer_segment").orderBy(duration.desc())
    )
    survival_table = (
        orders.filter(F.col("order_date") <= today)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("ended_on", next_order_date)
        .join(customers, "customer_id")
        .groupBy(
            "customer_segment",
            F.datediff(F.coalesce(end_date, F.lit(today)), "order_date").alias(
                "length"
            ),
        )
        .agg(F.count("*").alias("spells"), F.count(end_date).alias("returns"))
        .withColumn("stay_away", 1 - F.col("returns") / at_risk_count)
    )
    thresholds = {ACTIVE: 0, **CHURN_LEVELS}
    levels = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )
    survival_prob = F.product(
        F.when(duration <= F.col("idle_days") + days, F.col("stay_away")).otherwise(1)
    )
    return (
        survival_table.select("*", F.explode(levels).alias("churn_risk", "idle_days"))
        .filter(duration > F.col("idle_days"))
        .groupBy("customer_segment", "churn_risk", "idle_days")
        .agg(
            F.sum("spells").alias("spells_seen"),
            (1 - survival_prob).alias("return_probability"),
        )
        .orderBy("customer_segment", "idle_days")
    )


def overdue_customers(
    customers: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Return regular customers whose inactivity exceeds both their longest order gap and a multiple of their average.

    Includes orders of all statuses up to ``today``. A customer's window partition holds at most one row per day.
    """
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    cadence = (
        orders.filter(F.col("order_date") <= today)
        .groupBy("customer_id", "order_date")
        .agg(F.sum(to_cents("total_amount")).alias("cents"))
        .withColumn("gap", F.datediff("order_date", previous_order_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            from_cents(F.sum("cents")).alias("total_revenue"),
            mean_count("gap").alias("usual_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            days_since(F.max("order_date"), today).alias("days_since_last_order"),
        )
    )
    threshold = F.greatest("longest_gap_days", F.col("usual_gap_days") * OVERDUE_FACTOR)
    overdue = cadence.filter(
        (F.col("order_days") >= MIN_CADENCE_ORDER_DAYS)
        & (F.col("days_since_last_order") > threshold)
    )
    return customers.select("customer_id", "customer_name", "loyalty_tier").join(
        overdue, "customer_id"
    )


def revenue_bridge(orders: DataFrame, today: date) -> DataFrame:
    """Break down the change from each month's ``opening`` (prior month) revenue to its ``closing`` revenue.

    The movements come from customers who are ``new``, who ``returned`` after a gap, who ``grew``
    or ``shrank``, and who ``lapsed``. Includes delivered orders up to ``today``, treating those without a
    customer as one account. The month of ``today`` is flagged ``is_open``: its customers may still order,
    so ``shrank`` and ``lapsed`` are null for that month.
    """
    month = F.col("month")
    cents = F.col("cents")
    previous = F.col("earlier")
    window = Window.partitionBy("customer_id").orderBy("month")
    is_consecutive = F.add_months(previous["month"], 1) == month
    delta = cents - previous["cents"]
    movements = {
        "new": F.when(previous.isNull(), cents),
        "returned": F.when(~is_consecutive, cents),
        "grew": F.when(is_consecutive & (delta > 0), delta),
        "shrank": F.when(is_consecutive & (delta < 0), delta),
        "closing": cents,
    }
    # These two are computed from a month's own rows but reported in the following month.
    carried_over = {
        "opening": cents,
        "lapsed": F.when(
            is_distinct_from(F.col("later"), F.add_months(month, 1)), -cents
        ),
    }
    report_month = F.add_months(
        month, F.col("movement").isin(*carried_over).cast("int")
    )
    steps = ("opening", "new", "returned", "grew", "shrank", "lapsed", "closing")
    is_open = month == format_month(F.lit(today))
    return (
        orders.filter(is_delivered() & (F.col("order_date") <= today))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.zeroifnull(F.sum(to_cents("total_amount"))).alias("cents"))
        .withColumns(
            {
                "earlier": F.lag(F.struct(month, cents)).over(window),
                "later": F.lead(month).over(window),
            }
        )
        .groupBy(month)
        .agg(
            *(
                F.sum(value).alias(step)
                for step, value in (movements | carried_over).items()
            )
        )
        .unpivot("month", list(steps), "movement", "cents")
        .filter(report_month <= today)
        .groupBy(format_month(report_month).alias("month"))
        .agg(
            *(
                coalesce_zero(
                    from_cents(F.sum(F.when(F.col("movement") == step, cents)))
                ).alias(step)
                for step in steps
            )
        )
        .withColumns(
            {
                "is_open": is_open,
                **{
                    step: F.when(~is_open, F.col(step)) for step in ("shrank", "lapsed")
                },
            }
        )
        .orderBy("month")
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention and revenue from delivered orders, by registration month and months since registration."""
    customer_cohorts = customers.filter(F.col("registration_date").isNotNull()).select(
        "customer_id", month_start("registration_date").alias("cohort")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        orders.filter(is_delivered() & F.col("order_date").isNotNull())
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(total("total_amount").alias("spent"))
        .join(customer_cohorts, "customer_id")
        .groupBy(
            "cohort", (F.col("month") - month_index("cohort")).alias("months_since")
        )
        .agg(
            F.count("*").alias("active_customers"),
            total("spent").alias("total_revenue"),
        )
        .filter(F.col("months_since") >= 0)
        .join(cohort_sizes, "cohort")
        .select(
            format_month("cohort").alias("cohort_month"),
            "months_since",
            "cohort_size",
            "active_customers",
            percentage(F.col("active_customers"), F.col("cohort_size"), PERCENT).alias(
                "retention_pct"
            ),
            "total_revenue",
        )
    )


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Score paying customers from 1 to 5 on recency, frequency and monetary value.

    Each score is a quintile based on the share of customers who rank strictly lower, so ties get
    the same score. Each dimension therefore reduces to a few exact cut points, which are computed
    once from the distinct values and then applied to the customers without a join.
    """
    paying_customers = materialize(
        activity.filter(is_paying() & F.col("last_order_date").isNotNull()).select(
            "customer_id", "days_since_last_order", "total_orders", "total_revenue"
        )
    )
    metrics = {
        "recency_score": -F.col("days_since_last_order"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("total_revenue"),
    }
    value_counts = (
        paying_customers.select(
            *(
                metric.cast(TOTAL).alias(dimension)
                for dimension, metric in metrics.items()
            )
        )
        .unpivot([], list(metrics), "scale", "merit")
        .groupBy("scale", "merit")
        .count()
    )
    count_below = F.col("up_to_here") - F.col("count")
    customer_count = paying_customers.agg(F.count("*")).scalar()
    cut_points = (
        with_running_totals(
            value_counts, ["merit"], {"up_to_here": F.col("count")}, within=["scale"]
        )
        .withColumn(
            "level",
            F.call_function("div", count_below * RFM_LEVELS, customer_count).cast("int")
            + 1,
        )
        .groupBy("scale", "level")
        .agg(F.min("merit").alias("lowest"))
        .take(len(metrics) * RFM_LEVELS)
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for dimension, level, lower_bound in sorted(cut_points):
        scores[dimension] = F.when(metrics[dimension] >= lower_bound, level).otherwise(
            scores[dimension]
        )
    return paying_customers.withColumns(scores)


def loyalty_tier_review(
    customers: DataFrame, orders: DataFrame, today: date, days: int = QUALIFYING_DAYS
) -> DataFrame:
    """Deal the tiers out anew by recent delivered revenue, and list the customers who would move.

    Every tier keeps its size, so the review doesn't hand out more discounts than before. Ties go to
    the better present tier and then to the lower id. Customers without one of the four tiers stay out.
    """
    qualifying = orders.filter(
        is_delivered()
        & F.col("order_date").between(today - timedelta(days=days - 1), today)
    )
    members = (
        customers.filter(F.col("loyalty_tier").isin(*TIERS))
        .join(
            qualifying.groupBy("customer_id").agg(total("total_amount").alias("spent")),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            "loyalty_tier",
            coalesce_zero("spent").alias("qualifying_revenue"),
        )
    )
    current_tier_rank = label_sort_key("loyalty_tier", TIERS)
    ranked = with_row_number(
        members,
        [F.desc("qualifying_revenue"), current_tier_rank, "customer_id"],
        "revenue_rank",
    )
    rank_cutoffs = accumulate(
        customers.agg(
            *(F.count_if(F.col("loyalty_tier") == tier) for tier in TIERS)
        ).first()
    )
    earned_tier = first_matching_label(
        {
            tier: F.col("revenue_rank") <= cutoff
            for tier, cutoff in zip(TIERS, rank_cutoffs, strict=True)
        }
    )
    return (
        ranked.withColumn("earned_tier", earned_tier)
        .filter(F.col("earned_tier") != F.col("loyalty_tier"))
        .withColumn(
            "tiers_gained", current_tier_rank - label_sort_key("earned_tier", TIERS)
        )
    )
