"""Machine learning jobs on historical data. Prediction jobs publish a model report alongside their results."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.functions.dates import month_end
from tillwork.learning import (
    anomalies,
    categories,
    clusters,
    customers,
    demand,
    prices,
    recommend,
    response,
)
from tillwork.learning.reviews import compute_review_metrics
from tillwork.operators.pricing import daily_sales, find_stale_prices
from tillwork.plans.reports import get_customer_activity
from tillwork.session import staged
from tillwork.sources.store import Draft, open_snapshot, publishing
from tillwork.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRICE_HISTORY,
    PRODUCTS,
)

# The default cutoff is the latest date with a complete outcome window, so predictions can be backtested.
BACKTEST_AGE = timedelta(days=customers.HORIZON_DAYS + 1)


def predict_churn(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict which customers will place no order in the 90 days after the cutoff, alongside the actual outcomes.

    ``churn_predictions_report`` compares the model's ROC AUC with a baseline that uses only days of inactivity.
    """
    cutoff = cutoff or clock.today() - BACKTEST_AGE
    with publishing(
        "predict_churn", spark, source, target, [CUSTOMERS, ORDERS]
    ) as draft:
        predictions = customers.predict_churn(
            draft.customers, draft.orders_until(cutoff + BACKTEST_AGE), cutoff
        )
        return _write_predictions_with_report(
            draft, "churn_predictions", predictions, customers.churn_quality
        )


def predict_customer_value(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict each customer's delivered revenue in the 90 days after the cutoff, beside what it came to.

    ``value_predictions_report`` shows the revenue captured by the top 15% by prediction and by past revenue.
    """
    cutoff = cutoff or clock.today() - BACKTEST_AGE
    with publishing(
        "predict_customer_value", spark, source, target, [CUSTOMERS, ORDERS]
    ) as draft:
        predictions = customers.predict_value(
            draft.customers, draft.orders_until(cutoff + BACKTEST_AGE), cutoff
        )
        return _write_predictions_with_report(
            draft, "value_predictions", predictions, customers.value_quality
        )


def cluster_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date | None = None,
    count: int = 4,
) -> DataFrame:
    """Cluster customers by recency, order count and revenue (RFM) for comparison with the loyalty tiers.

    ``customer_clusters_report`` contains each cluster's size and feature means.
    """
    with publishing(
        "cluster_customers", spark, source, target, [CUSTOMERS, ORDERS]
    ) as draft:
        clustered = draft.put(
            "customer_clusters",
            clusters.cluster_customers(get_customer_activity(draft, today), count),
        )
        draft.put("customer_clusters_report", clusters.summarize_clusters(clustered))
    return clustered


def predict_missing_categories(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each product's category from the other products, to impute missing values and find likely mislabels.

    ``category_predictions_report`` contains the accuracy on products with a known category.
    """
    with publishing(
        "predict_missing_categories", spark, source, target, [PRODUCTS]
    ) as draft:
        predictions = draft.put(
            "category_predictions", categories.predict_categories(draft.products)
        )
        draft.put(
            "category_predictions_report", categories.category_accuracy(predictions)
        )
    return predictions


def forecast_product_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Forecast each product's delivered units for a month from earlier months, alongside the actual units.

    ``month`` is any date in the forecast month and defaults to the last full month. ``demand_forecast_report``
    compares the forecast error with a naive baseline that repeats the previous month.
    """
    month = month or clock.today().replace(day=1) - timedelta(days=1)
    with publishing(
        "forecast_product_demand",
        spark,
        source,
        target,
        [PRODUCTS, ORDER_ITEMS, ORDERS],
    ) as draft:
        predictions = demand.forecast_demand(
            draft.products, draft.lines, draft.orders_until(month_end(month)), month
        )
        return _write_predictions_with_report(
            draft, "demand_forecast", predictions, demand.forecast_errors
        )


def recommend_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date | None = None,
    offers: int = recommend.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend products each customer has not yet bought, training on purchases up to the cutoff.

    ``recommendations_report`` compares the hit rate on later purchases with a best-seller baseline.
    """
    cutoff = cutoff or clock.today() - BACKTEST_AGE
    with publishing(
        "recommend_products",
        spark,
        source,
        target,
        [ORDER_ITEMS, ORDERS, CUSTOMERS, PRODUCTS],
    ) as draft:
        purchases = staged(
            recommend.get_first_purchases(draft.lines, draft.orders, draft.customers)
        )
        in_training_period = F.col("first_bought") <= cutoff
        model = recommend.Recommender(
            purchases.filter(in_training_period), draft.products, offers
        )
        recommendations = draft.put("recommendations", model.recommendations())
        recommendations_by_method = {
            "taste_groups": recommendations,
            "best_sellers": model.best_sellers(),
        }
        draft.put(
            "recommendations_report",
            recommend.compute_hit_rates(
                recommendations_by_method, purchases.filter(~in_training_period)
            ),
        )
    return recommendations


def suggest_new_prices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    today: date | None = None,
    max_step: float = prices.MAX_PRICE_STEP,
) -> DataFrame:
    """Estimate price elasticity from past price changes, and suggest new prices for products with stale ones.

    ``price_elasticities`` contains the per-category estimates, and ``price_suggestions_report`` cross-validates
    them on held-out products. Suggested price changes are capped at the fraction ``max_step``,
    unless a larger change is needed to cover cost.
    """
    today = today or clock.today()
    with publishing(
        "suggest_new_prices",
        spark,
        source,
        target,
        [PRODUCTS, PRICE_HISTORY, ORDER_ITEMS, ORDERS],
    ) as draft:
        products = draft.products
        history = draft.price_history
        orders = draft.orders_until(today)
        sales = staged(daily_sales(draft.lines, orders).drop("revenue"))
        price_responses = staged(
            prices.compute_price_responses(products, history, sales, orders)
        )
        elasticities = draft.put(
            "price_elasticities", prices.price_elasticities(price_responses)
        )
        draft.put(
            "price_suggestions_report",
            prices.cross_validate_elasticities(price_responses),
        )
        stale_prices = find_stale_prices(products, history, today)
        suggestions = prices.suggest_prices(
            stale_prices,
            products,
            sales,
            price_responses,
            elasticities,
            today,
            max_step,
        )
        return draft.put("price_suggestions", suggestions)


def fit_discount_response(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the extra units sold per order line per discount point, by category and controlling for segment."""
    snapshot = open_snapshot(spark, source)
    return response.discount_response(
        snapshot.lines, snapshot.orders, snapshot.products, snapshot.customers
    )


def score_order_anomalies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Score each order for likely fraud or data entry errors, relative to customer and product baselines.

    ``order_anomalies_report`` compares the flagged orders with those found by the ten-times-average rule.
    """
    with publishing(
        "score_order_anomalies",
        spark,
        source,
        target,
        [ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS],
    ) as draft:
        scores = anomalies.score_orders(
            draft.orders, draft.lines, draft.customers, draft.products
        )
        written_scores = draft.put("order_anomalies", scores)
        draft.put(
            "order_anomalies_report",
            anomalies.count_anomalies_by_reason(written_scores),
        )
    return written_scores


def evaluate_anomaly_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate several anomaly score thresholds against manual review labels, to choose which orders to review."""
    snapshot = open_snapshot(spark, source)
    reviews = snapshot.read(ORDER_REVIEWS)
    scores = anomalies.score_orders(
        snapshot.orders, snapshot.lines, snapshot.customers, snapshot.products
    )
    return compute_review_metrics(
        staged(scores.select("order_id", "anomaly_score", "is_outlier")), reviews
    )


def _write_predictions_with_report(
    draft: Draft,
    table_name: str,
    predictions: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write the predictions and a report that records the ``method`` used, and return the predictions."""
    written = draft.put(table_name, predictions)
    draft.put(
        f"{table_name}_report",
        build_report(written).withColumn(
            "method", written.agg(F.max("method")).scalar()
        ),
    )
    return written.drop("method")
