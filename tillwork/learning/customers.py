"""Customer churn and revenue prediction.

Both models are trained on features as of one horizon before the cutoff, with labels from the period up to
the cutoff. They then score customers on their features as of the cutoff. Later orders are used only for
the ground-truth columns that the predictions are evaluated against.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import holds
from tillwork.functions.money import coalesce_zero, percentage, safe_divide, total
from tillwork.functions.statuses import is_delivered
from tillwork.functions.text import normalize_label
from tillwork.learning.linear import FittedModel, fit, deterministic_sum
from tillwork.operators.customers import TIERS, TOP_PERCENT, group_size
from tillwork.operators.joins import lookup_join
from tillwork.operators.ordering import with_running_totals
from tillwork.session import materialize

HORIZON_DAYS = 90
# Half-life of an order's weight in momentum, the customer's exponentially decayed order count.
HALF_LIFE_DAYS = 90
# Number of pseudo-orders used to shrink a customer's average order value toward the global average.
PRIOR_ORDERS = 3
# Pseudo-count added to a segment's actual and predicted outcomes to shrink its effect toward 1.
PRIOR_OUTCOMES = 20
# Downweight training outcomes above roughly this multiple of the baseline, as one mistyped amount would skew the fit.
SURPRISING_FACTOR = 5.0


def build_customer_features(
    customers: DataFrame, orders: DataFrame, as_of_date: date
) -> DataFrame:
    """Build features and next-horizon labels for each known customer who had ordered by ``as_of_date``."""
    age_days = F.datediff(F.lit(as_of_date), "order_date")
    is_past = age_days >= 0
    delivered_amount = F.when(is_delivered(), F.col("total_amount"))
    return (
        orders.filter(F.col("order_date") <= as_of_date + timedelta(days=HORIZON_DAYS))
        .groupBy("customer_id")
        .agg(
            F.min(F.when(is_past, age_days)).alias("idle_days"),
            F.max(age_days).alias("tenure_days"),
            F.count_if(is_past).alias("orders"),
            F.count_if(is_past & (age_days < HORIZON_DAYS)).alias("recent_orders"),
            deterministic_sum(
                F.when(is_past, F.pow(0.5, age_days / HALF_LIFE_DAYS))
            ).alias("momentum"),
            F.count(F.when(is_past, delivered_amount)).alias("deliveries"),
            coalesce_zero(total(F.when(is_past, delivered_amount))).alias(
                "past_revenue"
            ),
            F.bool_and(is_past).alias("churned"),
            coalesce_zero(total(F.when(~is_past, delivered_amount))).alias(
                "actual_revenue"
            ),
        )
        .filter(F.col("orders") > 0)
        .join(
            customers.select("customer_id", "customer_segment", "loyalty_tier"),
            "customer_id",
        )
    )


def predict_churn(customers: DataFrame, orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict each customer's probability of not ordering in the horizon after ``cutoff`` with logistic regression."""
    training_df = _build_training_set(customers, orders, cutoff)
    base_rate = FittedModel(
        training_df.agg((F.count_if("churned") + 1) / (F.count("*") + 2)).scalar(),
        "smoothed base rate",
    )
    probability, method = fit(
        training_df, _log_features(), F.col("churned"), "binomial", prior=base_rate
    )
    return build_customer_features(customers, orders, cutoff).select(
        "customer_id",
        "idle_days",
        probability.alias("churn_probability"),
        "churned",
        F.lit(method).alias("method"),
    )


def predict_value(customers: DataFrame, orders: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each customer's delivered revenue in the horizon after ``cutoff``.

    The starting point is a customer's momentum times their typical order. A Poisson regression
    learns the factor by which that is off, which keeps small and huge accounts on one scale. Every
    segment then has an effect of its own, shrunk toward none as far as the segment is small.
    """
    training_df = materialize(_build_training_set(customers, orders, cutoff))
    past_revenue, actual_revenue = (
        F.greatest(F.col(name).cast("double"), F.lit(0.0))
        for name in ("past_revenue", "actual_revenue")
    )
    global_avg_order_value = training_df.agg(
        F.greatest(safe_divide(F.sum("past_revenue"), F.sum("deliveries")), F.lit(1))
    ).first()[0]
    avg_order_value = (past_revenue + PRIOR_ORDERS * float(global_avg_order_value)) / (
        F.col("deliveries") + PRIOR_ORDERS
    )
    baseline = (1 + F.col("momentum")) * avg_order_value

    label = actual_revenue / baseline
    # An active account's label averages over many orders, so it gets a proportionally higher weight.
    weight = (1 + F.col("momentum")) / F.hypot(F.lit(1.0), label / SURPRISING_FACTOR)
    features = [
        *_log_features(),
        F.log(avg_order_value),
        *(holds(F.col("loyalty_tier") == tier) for tier in TIERS[:-1]),
    ]
    run_rate_model = FittedModel(
        F.col("recent_orders") / (1 + F.col("momentum")), "recent pace carried on"
    )
    multiplier, method = fit(
        training_df, features, label, "poisson", prior=run_rate_model, weight=weight
    )

    segment = normalize_label(F.col("customer_segment")).alias("segment")
    effect = (deterministic_sum(weight * label) + PRIOR_OUTCOMES) / (
        deterministic_sum(weight * multiplier) + PRIOR_OUTCOMES
    )
    segment_effects = training_df.groupBy(segment).agg(effect.alias("effect"))
    predicted = multiplier * baseline * F.coalesce("effect", F.lit(1.0))
    return lookup_join(
        build_customer_features(customers, orders, cutoff).select("*", segment),
        segment_effects,
        "segment",
    ).select(
        "customer_id",
        "past_revenue",
        predicted.alias("predicted_revenue"),
        "actual_revenue",
        F.lit(method).alias("method"),
    )


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the model and of an idle-days baseline, counting ties as half."""
    churned = F.col("churned")
    retained_count = F.col("stayed")
    counts_by_score = (
        predictions.unpivot(
            ["churned"], ["churn_probability", "idle_days"], "predictor", "score"
        )
        .groupBy("predictor", "score")
        .agg(F.count_if(churned).alias("lost"), F.count_if(~churned).alias("stayed"))
    )
    concordant_pairs = F.col("lost") * (F.col("stayed_so_far") - retained_count / 2)
    total_pairs = F.sum("lost").cast("double") * F.sum(retained_count)
    return (
        with_running_totals(
            counts_by_score,
            ["score"],
            {"stayed_so_far": retained_count},
            within=["predictor"],
        )
        .groupBy("predictor")
        .agg(F.try_divide(F.sum(concordant_pairs), total_pairs).alias("area_under_roc"))
    )


def value_quality(predictions: DataFrame, percent: float = TOP_PERCENT) -> DataFrame:
    """Compute the actual revenue captured by the top customers, ranked by predicted and by past revenue."""
    predictors = ["predicted_revenue", "past_revenue"]
    scores = predictions.unpivot(
        ["customer_id", "actual_revenue"], predictors, "predictor", "score"
    )
    in_top = (
        F.col("place") <= predictions.agg(group_size(F.count("*"), percent)).scalar()
    )
    captured = total(F.when(F.col("in_top"), F.col("actual_revenue")))
    return (
        with_running_totals(
            scores,
            [F.desc("score"), "customer_id"],
            {"place": F.lit(1)},
            within=["predictor"],
        )
        .withColumn("in_top", in_top)
        .groupBy("predictor")
        .agg(
            captured.alias("captured_revenue"),
            percentage(captured, total("actual_revenue")).alias("captured_pct"),
        )
    )


def _build_training_set(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    return build_customer_features(
        customers, orders, cutoff - timedelta(days=HORIZON_DAYS)
    )


def _log_features() -> list[Column]:
    return [
        F.log1p(column)
        for column in (
            "idle_days",
            "tenure_days",
            "orders",
            "recent_orders",
            "momentum",
        )
    ]
