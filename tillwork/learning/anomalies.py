"""Order anomaly scoring based on z-scores against customer and product history.

The model consists of the count, sum and sum of squares of each measure per customer or product. Orders and
lines are scanned once to compute these moments and once more for scoring.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import first_matching_label, holds
from tillwork.functions.money import total
from tillwork.operators.joins import (
    repartition_by_row_count,
    lookup_join,
    partitioned_lookup_join,
)
from tillwork.operators.outliers import is_outlier
from tillwork.session import run_concurrently, staged

# An order is flagged as suspect when any of its signals exceeds this z-score.
ANOMALY_THRESHOLD = 4.0
# Weight of the prior, in pseudo-observations, when smoothing a customer's or product's statistics.
PRIOR_ROWS = 5
# Relative difference between an order total and the sum of its lines that counts as one standard deviation.
TOTAL_TOLERANCE = 0.05
# Floor on the standard deviation. Without it, a few cents off a fixed price would dominate the scores.
MIN_DEVIATION = 0.05

REASONS = ("amount", "discount", "quantity", "price", "total")


def score_orders(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute five z-score signals per order, their maximum as the anomaly score, and the main reason.

    The signals compare amount and discount with the customer's history, quantity and price with the
    product's history, and the order total with the sum of its lines. A signal that can't be computed
    is null, and an order with only null signals scores 0. ``is_outlier`` holds the result of the
    baseline ten-times-average rule, for comparison.
    """
    order_signals, line_signals = run_concurrently(
        orders.sparkSession,
        lambda: _compute_order_signals(orders, customers),
        lambda: _compute_line_signals(lines, products),
    )
    signals = {reason: F.round(reason, 3) for reason in REASONS}
    score = F.greatest(*signals.values(), F.lit(0.0))
    main_reason = first_matching_label(
        {reason: (signal == score) & (score > 0) for reason, signal in signals.items()}
    )
    estimated_row_count = 2 * orders.count()
    return (
        repartition_by_row_count(order_signals, estimated_row_count, "order_id")
        .join(
            repartition_by_row_count(line_signals, estimated_row_count, "order_id"),
            "order_id",
            "left",
        )
        .withColumn(
            "total",
            F.abs(_signed_log_scale("total_amount") - _signed_log_scale("lines_total"))
            / TOTAL_TOLERANCE,
        )
        .select(
            "order_id",
            "customer_id",
            "total_amount",
            *(signal.alias(f"{reason}_signal") for reason, signal in signals.items()),
            score.alias("anomaly_score"),
            main_reason.alias("main_reason"),
            (score > ANOMALY_THRESHOLD).alias("is_suspect"),
            holds(is_outlier(orders)).alias("is_outlier"),
        )
    )


def count_anomalies_by_reason(scored_orders: DataFrame) -> DataFrame:
    """Count the orders flagged by the model, the ten-times-average rule or both, grouped by main reason."""
    suspect = F.col("is_suspect")
    outlier = F.col("is_outlier")
    conditions = {
        "model_only": suspect & ~outlier,
        "both": suspect & outlier,
        "rule_only": ~suspect & outlier,
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return scored_orders.filter(suspect | outlier).groupBy("main_reason").agg(*counts)


def _compute_order_signals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute amount and discount z-scores, using the customer's segment mean as the prior for the amount."""
    measures = {
        "amount": _signed_log_scale("total_amount"),
        "discount": F.col("discount_percent").cast("double"),
    }
    segments = customers.select("customer_id", "customer_segment")
    moments = staged(
        _aggregate_moments(orders, "customer_id", measures).join(
            segments, "customer_id", "left"
        )
    )
    mean_amount = F.try_divide(F.sum("amount_sum"), F.sum("amount_count"))
    segment_means = staged(
        moments.groupBy("customer_segment").agg(mean_amount.alias("norm"))
    )
    customer_stats = lookup_join(moments, segment_means, "customer_segment")
    return _with_leave_one_out_z_scores(
        orders,
        customer_stats,
        "customer_id",
        "order_id",
        measures,
        expected={"amount": F.col("norm")},
    )


def _compute_line_signals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the maximum quantity and price z-scores per order, using the list price as the prior for the price."""
    measures = {
        "quantity": _signed_log_scale("quantity"),
        "price": _signed_log_scale("unit_price"),
    }
    list_prices = products.select(
        "product_id", _signed_log_scale("unit_price").alias("list_price")
    )
    moments = staged(
        _aggregate_moments(lines, "product_id", measures).join(
            list_prices, "product_id", "left"
        )
    )
    expected = {"price": F.col("list_price")}
    return (
        _with_leave_one_out_z_scores(
            lines, moments, "product_id", "order_item_id", measures, expected
        )
        .groupBy("order_id")
        .agg(
            *(F.max(name).alias(name) for name in measures),
            total("line_total").alias("lines_total"),
        )
    )


def _signed_log_scale(column: str) -> Column:
    """Apply asinh, which compares ratios like a logarithm but also handles anomalous zero and negative values."""
    return F.asinh(column)


def _aggregate_moments(
    df: DataFrame, group_key: str, measures: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(group_key).agg(
        *(
            moment.alias(f"{name}_{suffix}")
            for name, value in measures.items()
            for suffix, moment in {
                "count": F.count(value),
                "sum": F.sum(value),
                "squares": F.sum(value * value),
            }.items()
        )
    )


def _moment_columns(name: str) -> tuple[Column, Column, Column]:
    return F.col(f"{name}_count"), F.col(f"{name}_sum"), F.col(f"{name}_squares")


def _residual_stats(name: str, baseline: Column) -> Column:
    """Aggregate the moments into the mean and variance of a measure's residuals from each group's ``baseline``."""
    count, value_sum, sum_squares = _moment_columns(name)
    row_count = F.sum(F.when(baseline.isNotNull(), count))
    mean = F.try_divide(F.sum(value_sum - count * baseline), row_count)
    mean_square = F.try_divide(
        F.sum(sum_squares - 2 * baseline * value_sum + count * baseline * baseline),
        row_count,
    )
    return F.array(F.zeroifnull(mean), F.zeroifnull(mean_square - mean * mean))


def _with_leave_one_out_z_scores(
    df: DataFrame,
    moments: DataFrame,
    group_key: str,
    row_id: str,
    measures: Mapping[str, Column],
    expected: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's absolute z-score relative to the other rows in the same group.

    Excluding the current row prevents an outlier from masking itself. Small groups are shrunk
    toward their ``expected`` value, or toward the global mean if they have none.
    """
    baselines = {
        name: expected.get(name, F.lit(None).cast("double")) for name in measures
    }
    prior_stats = moments.agg(
        *(
            F.array(
                _residual_stats(name, baseline), _residual_stats(name, F.lit(0.0))
            ).alias(name)
            for name, baseline in baselines.items()
        )
    ).first()

    def z_score(name: str) -> Column:
        (residual_mean, residual_variance), (global_mean, global_variance) = (
            prior_stats[name]
        )
        prior_mean = F.coalesce(baselines[name] + residual_mean, F.lit(global_mean))
        prior_variance = F.when(baselines[name].isNull(), global_variance).otherwise(
            residual_variance
        )

        value, (count, value_sum, sum_squares) = measures[name], _moment_columns(name)
        effective_count = F.zeroifnull(count - 1) + PRIOR_ROWS
        mean = (
            F.zeroifnull(value_sum - value) + PRIOR_ROWS * prior_mean
        ) / effective_count
        smoothed_squares = F.zeroifnull(sum_squares - value * value) + PRIOR_ROWS * (
            prior_variance + prior_mean * prior_mean
        )
        return F.abs(value - mean) / F.sqrt(
            F.greatest(
                smoothed_squares / effective_count - mean * mean,
                F.lit(MIN_DEVIATION**2),
            )
        )

    return partitioned_lookup_join(df, moments, group_key, row_id).withColumns(
        {name: z_score(name) for name in measures}
    )
