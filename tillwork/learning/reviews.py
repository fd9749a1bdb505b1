"""Evaluate anomaly scores against labels from manual order reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import all_matching_labels
from tillwork.functions.text import normalize_text
from tillwork.operators.joins import repartition_by_row_count

WRONG_OUTCOMES = ("mistyped", "fraud")
RIGHT_OUTCOME = "correct"
SCORE_THRESHOLDS = (2, 3, 4, 6, 10)
ALL_ORDERS_LABEL = "every order"


def get_latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return the ``is_wrong`` label for each reviewed ``order_id``.

    Uses the latest review whose normalized outcome is recognized. Null timestamps sort first, and ties
    are broken by the highest ``review_id``.
    """
    outcome = normalize_text(F.col("outcome"))
    label = F.max_by(outcome != RIGHT_OUTCOME, F.struct("reviewed_at", "review_id"))
    return (
        reviews.filter(outcome.isin(RIGHT_OUTCOME, *WRONG_OUTCOMES))
        .groupBy("order_id")
        .agg(label.alias("is_wrong"))
    )


def compute_review_metrics(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the flagged, reviewed and wrong order counts, precision and recall for each detection rule.

    ``precision`` is the fraction of reviewed flagged orders labeled wrong; ``recall`` is relative to all orders labeled
    wrong. Reviews oversample wrong orders, so precision is comparable across rules but optimistic for new reviews.
    """
    rules = {
        ALL_ORDERS_LABEL: F.lit(True),
        "ten times the average": F.col("is_outlier"),
    }
    rules |= {
        f"score above {threshold}": F.col("anomaly_score") > threshold
        for threshold in SCORE_THRESHOLDS
    }
    row_count = scored.count() + reviews.count()
    true_pos = F.col("wrong_orders")
    scored, labels = (
        repartition_by_row_count(df, row_count, "order_id")
        for df in (scored, get_latest_review_labels(reviews))
    )
    total_pos = (
        labels.join(scored, "order_id", "semi").agg(F.count_if("is_wrong")).scalar()
    )
    return (
        scored.join(labels, "order_id", "left")
        .select(F.explode(all_matching_labels(rules)).alias("picked_by"), "is_wrong")
        .groupBy("picked_by")
        .agg(
            F.count("*").alias("picked_orders"),
            F.count("is_wrong").alias("reviewed_orders"),
            F.count_if("is_wrong").alias("wrong_orders"),
        )
        .withColumns(
            {
                "precision": F.try_divide(true_pos, "reviewed_orders"),
                "recall": F.try_divide(true_pos, total_pos),
            }
        )
        .orderBy(F.desc("picked_orders"), "picked_by")
    )
