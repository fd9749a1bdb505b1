"""Outlier detection for orders whose value is far above the average."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwork.functions.logic import holds
from tillwork.functions.money import mean, safe_divide
from tillwork.functions.statuses import is_chargeable
from tillwork.session import materialize

OUTLIER_FACTOR = 10


def is_outlier(orders: DataFrame) -> Column:
    """Return whether an order is chargeable and exceeds ten times the mean of all ``orders``, rounded to cents."""
    return is_chargeable() & (
        F.col("total_amount")
        > orders.agg(mean("total_amount") * OUTLIER_FACTOR).scalar()
    )


def flag_outliers_iteratively(orders: DataFrame) -> DataFrame:
    """Flag outliers, exclude them from the mean, and repeat until no new outliers are found.

    Each iteration needs only the next threshold, which is computed from the counts per distinct amount.
    The orders are scanned once to build these counts and once to produce the result.
    """
    amount = F.col("total_amount")
    counts = materialize(
        orders.filter(amount.isNotNull())
        .groupBy(amount, is_chargeable().alias("chargeable"))
        .count()
    )
    thresholds: list[Decimal] = []
    remaining = counts
    while (threshold := _next_threshold(remaining)) is not None:
        thresholds.append(threshold)
        remaining = counts.filter(~holds(F.col("chargeable") & (amount > threshold)))

    # Thresholds decrease with each iteration, so an order is flagged in the first one whose threshold it exceeds.
    threshold_array = F.array(
        *(
            F.lit(threshold).cast(DecimalType(12, 2))
            for threshold in thresholds or [None]
        )
    )
    round_index = F.size(
        F.filter(threshold_array, lambda threshold: amount <= threshold)
    )
    return orders.filter(
        is_chargeable() & (amount > F.array_min(threshold_array))
    ).select(
        "order_id",
        "customer_id",
        amount,
        (round_index + 1).alias("round_no"),
        F.get(threshold_array, round_index).alias("threshold"),
    )


def _next_threshold(counts: DataFrame) -> Decimal | None:
    """Return the threshold for the remaining amounts, or None if it would flag none of them."""
    amount = F.col("total_amount")
    frequency = F.col("count")
    threshold = (
        safe_divide(F.sum(amount * frequency), F.sum(frequency)) * OUTLIER_FACTOR
    )
    return counts.agg(
        F.when(F.max(F.when(F.col("chargeable"), amount)) > threshold, threshold)
    ).first()[0]
