"""Test that each model performs well on held-out data, avoids data leakage, and handles edge cases and missing rows."""

import random
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_results_equal,
    max_partition_rows,
    run_sql,
    collect_rows,
)
from tests.settings import NO_COALESCE_CONF, session_settings
from tests.shops import days_ago, write_shop
from tillwork.learning import (
    anomalies,
    categories,
    customers,
    demand,
    linear,
    prices,
    recommend,
)
from tillwork.learning.reviews import compute_review_metrics
from tillwork.plans import predictions
from tillwork.sources.store import open_snapshot
from tillwork.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRICE_HISTORY,
    PRODUCTS,
)
from tillwork.statements import render_statement

BACKTEST_CUTOFF = date(2024, 4, 1)
BACKTEST_MONTH = date(2024, 6, 1)
CUSTOMER_FEATURES_SQL = """
    SELECT customer_id, (DATE '2024-04-01' - max(order_date) FILTER (past))::INT AS idle_days,
           bool_and(past) AS churned,
           coalesce(sum(total_amount) FILTER (delivered AND past), 0)::DECIMAL(20, 2) AS past_revenue,
           coalesce(sum(total_amount) FILTER (delivered AND NOT past), 0)::DECIMAL(20, 2) AS actual_revenue
    FROM (SELECT *, order_date <= '2024-04-01' AS past, order_status = 'Delivered' AS delivered FROM shop_orders)
    SEMI JOIN shop_customers USING (customer_id) WHERE order_date <= '2024-06-30' GROUP BY 1 HAVING bool_or(past)
"""
PURCHASES_SQL = """
    SELECT customer_id, product_id, min(order_date) <= '2024-04-01' AS past
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id) WHERE order_date IS NOT NULL GROUP BY ALL
"""


@pytest.fixture
def report(spark, store):
    """Return a function that reads one column of a published model report, keyed by predictor."""

    def read_report_column(name: str, column: str) -> dict:
        return dict(
            open_snapshot(spark, store)
            .read(f"{name}_report")
            .select("predictor", column)
            .collect()
        )

    return read_report_column


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_model_outperforms_recency_baseline(spark, extract, store, report):
    result = predictions.predict_churn(spark, extract, store).toPandas()
    auc_scores = {
        name: area_under_roc(result[name], result.churned)
        for name in ("churn_probability", "idle_days")
    }
    assert auc_scores["churn_probability"] > auc_scores["idle_days"]
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.05
    )
    assert report("churn_predictions", "area_under_roc") == pytest.approx(auc_scores)


def test_value_model_outperforms_past_revenue_baseline_for_top_customers(
    spark, extract, store, report
):
    result = predictions.predict_customer_value(spark, extract, store).toPandas()
    top_k = -(-15 * len(result) // 100)
    captured_revenue = {
        name: result.sort_values([name, "customer_id"], ascending=[False, True])
        .actual_revenue[:top_k]
        .sum()
        for name in ("predicted_revenue", "past_revenue")
    }
    assert captured_revenue["predicted_revenue"] > captured_revenue["past_revenue"]
    assert report("value_predictions", "captured_revenue") == captured_revenue


def test_demand_forecast_outperforms_previous_month_baseline(
    spark, extract, store, report
):
    result = predictions.forecast_product_demand(spark, extract, store).toPandas()
    errors = {
        name: (result[name] - result.actual_units).abs().sum()
        for name in ("forecast_units", "previous_units")
    }
    assert errors["forecast_units"] < errors["previous_units"]
    assert result.forecast_units.sum() == pytest.approx(
        result.actual_units.sum(), rel=0.3
    )
    assert report("demand_forecast", "absolute_error") == pytest.approx(errors)


@pytest.mark.parametrize(
    ("predict", "outcome", "last_day"),
    [
        (
            lambda snapshot, orders_df: customers.predict_churn(
                snapshot.customers, orders_df, BACKTEST_CUTOFF
            ),
            "churned",
            BACKTEST_CUTOFF,
        ),
        (
            lambda snapshot, orders_df: customers.predict_value(
                snapshot.customers, orders_df, BACKTEST_CUTOFF
            ),
            "actual_revenue",
            BACKTEST_CUTOFF,
        ),
        (
            lambda snapshot, orders_df: demand.forecast_demand(
                snapshot.products, snapshot.lines, orders_df, BACKTEST_MONTH
            ),
            "actual_units",
            date(2024, 5, 31),
        ),
    ],
    ids=["churn", "value", "demand"],
)
def test_predictions_do_not_depend_on_future_orders_or_partitioning(
    spark, extract, predict, outcome, last_day
):
    snapshot = open_snapshot(spark, extract)
    past_orders_df = snapshot.orders.where(F.col("order_date") <= last_day).repartition(
        5
    )
    assert collect_rows(
        predict(snapshot, past_orders_df).drop(outcome)
    ) == collect_rows(predict(snapshot, snapshot.orders).drop(outcome))


@pytest.fixture(params=["awkward", "empty", "single"])
def odd_source(request, tmp_path) -> str:
    if request.param != "single":
        return request.getfixturevalue(f"{request.param}_extract")
    order = {
        "order_id": 1,
        "customer_id": 1,
        "order_date": days_ago(100),
        "order_status": "Delivered",
    }
    tables = {
        CUSTOMERS: [{"customer_id": 1, "customer_name": "Made Up"}],
        PRODUCTS: [{"product_id": 1, "product_name": "", "category": "Toys"}],
        ORDERS: [order | {"total_amount": Decimal(5)}],
        ORDER_ITEMS: [
            {"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 2}
        ],
    }
    return write_shop(tmp_path, tables)


def test_customer_models_score_all_eligible_customers(spark, odd_source):
    expected = run_sql(odd_source, CUSTOMER_FEATURES_SQL)
    for job, score_col, max_score in [
        (predictions.predict_churn, "churn_probability", 1),
        (predictions.predict_customer_value, "predicted_revenue", 1e12),
    ]:
        result_df = job(spark, odd_source)
        assert_results_equal(
            result_df.drop(score_col),
            expected.select(result_df.drop(score_col).columns),
        )
        assert result_df.toPandas()[score_col].between(0, max_score).all()


def test_every_product_gets_a_forecast(spark, odd_source):
    result_df = predictions.forecast_product_demand(spark, odd_source)
    expected_sql = """
        SELECT product_id, coalesce(sum(quantity) FILTER (month = '2024-05'), 0)::BIGINT AS previous_units,
               coalesce(sum(quantity) FILTER (month = '2024-06'), 0)::BIGINT AS actual_units
        FROM shop_products LEFT JOIN shop_order_items USING (product_id)
        LEFT JOIN (SELECT *, strftime(order_date, '%Y-%m') AS month FROM shop_orders WHERE order_status = 'Delivered')
            USING (order_id)
        GROUP BY 1
    """
    assert_results_equal(
        result_df.drop("forecast_units"), run_sql(odd_source, expected_sql)
    )
    assert result_df.toPandas().forecast_units.between(0, 1e9).all()


def test_cluster_category_anomaly_and_price_models_preserve_all_rows(spark, odd_source):
    expected_sql_by_job = {
        predictions.cluster_customers: render_statement("rfm_scores"),
        predictions.predict_missing_categories: "FROM shop_products",
        predictions.score_order_anomalies: "FROM shop_orders",
        predictions.suggest_new_prices: render_statement("detect_stale_pricing"),
    }
    for job, expected_sql in expected_sql_by_job.items():
        result = job(spark, odd_source).toArrow()
        assert collect_rows(result.select([0])) == collect_rows(
            run_sql(odd_source, expected_sql).select([0])
        )


def test_clusters_are_compact_and_ordered_by_revenue(spark, extract, store):
    result = predictions.cluster_customers(spark, extract, store).toPandas()
    log_features = np.log1p(
        result[["idle_days", "total_orders", "total_revenue"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.cluster_no).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == result.cluster_no).mean() > 0.97
    assert (
        distances[np.arange(len(result)), result.cluster_no - 1].sum()
        < 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )

    profiles = (
        open_snapshot(spark, store)
        .read("customer_clusters_report")
        .orderBy("cluster_no")
        .toPandas()
    )
    assert profiles.mean_total_revenue.is_monotonic_decreasing
    assert list(profiles.customer_count) == list(result.groupby("cluster_no").size())


def test_clusters_do_not_depend_on_partitioning(spark, small_extract):
    expected = predictions.cluster_customers(spark, small_extract).toArrow()
    with session_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "5"}
    ):
        assert_results_equal(
            predictions.cluster_customers(spark, small_extract), expected
        )


def validate_and_collect_recommendations(
    spark, source: str, store: str
) -> tuple[dict, dict, dict]:
    """Validate recommendations and return them with the best-seller baseline and holdout purchases, keyed by customer."""
    purchases = run_sql(source, PURCHASES_SQL).to_pandas()
    history, holdout = (
        purchases[purchases.past == is_past]
        .groupby("customer_id")
        .product_id.agg(set)
        .to_dict()
        for is_past in (True, False)
    )
    buyer_counts = purchases[purchases.past].groupby("product_id").size()
    best_sellers = sorted(
        buyer_counts.index,
        key=lambda product_id: (-buyer_counts[product_id], product_id),
    )
    baseline = {
        customer_id: set([p for p in best_sellers if p not in purchased][:10])
        for customer_id, purchased in history.items()
    }

    result = (
        predictions.recommend_products(spark, source, store)
        .orderBy("offer_rank")
        .toPandas()
    )
    recommendations = {customer_id: set() for customer_id in history}
    for customer_id, customer_recs in result.groupby("customer_id"):
        recommendations[customer_id] = set(customer_recs.product_id)
        assert list(customer_recs.offer_rank) == list(
            range(1, len(recommendations[customer_id]) + 1)
        )
        assert (
            customer_recs.score.is_monotonic_decreasing
            and np.isfinite(customer_recs.score).all()
        )
        assert recommendations[customer_id] <= set(best_sellers) - history[customer_id]
    assert all(
        len(recommendations[customer_id]) == len(baseline[customer_id])
        for customer_id in history
    )
    return recommendations, baseline, holdout


def test_recommendations_are_personalized_and_outperform_best_sellers(
    spark, extract, store, report
):
    recommendations, baseline, holdout = validate_and_collect_recommendations(
        spark, extract, store
    )
    hits = [
        sum(
            bool(product_ids & holdout.get(customer_id, set()))
            for customer_id, product_ids in recs_by_customer.items()
        )
        for recs_by_customer in (recommendations, baseline)
    ]
    assert hits[0] > hits[1]
    assert sum(
        recommendations[customer_id] != baseline[customer_id]
        for customer_id in recommendations
    ) > 0.8 * len(recommendations)
    assert report("recommendations", "hits") == {
        "taste_groups": hits[0],
        "best_sellers": hits[1],
    }


def test_recommendations_handle_edge_cases(spark, odd_source, store):
    validate_and_collect_recommendations(spark, odd_source, store)


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_are_unchanged_when_top_candidates_are_exhausted(
    spark, small_extract, monkeypatch
):
    expected_df = predictions.recommend_products(spark, small_extract)
    monkeypatch.setattr(recommend, "HEAD_PLACES", 15)
    monkeypatch.setattr(recommend, "_PLACES_PER_CHUNK", 7)
    assert_results_equal(
        predictions.recommend_products(spark, small_extract), expected_df
    )


def test_category_predictions_are_accurate(spark, extract, store):
    result = predictions.predict_missing_categories(spark, extract, store).toPandas()
    labeled = result.dropna(subset="known_category")
    accuracy = (labeled.known_category == labeled.predicted_category).mean()
    assert accuracy > 0.95
    assert open_snapshot(spark, store).read("category_predictions_report").first() == (
        len(labeled),
        pytest.approx(accuracy),
    )
    assert (
        result.confidence.between(0, 1).all()
        and result.predicted_category.isin(labeled.known_category).all()
    )
    assert result.final_category.equals(
        result.known_category.fillna(result.predicted_category)
    )


def test_category_prediction_has_no_label_leakage(spark, small_extract):
    products_df = open_snapshot(spark, small_extract).products
    is_target = F.col("product_id") == products_df.first().product_id
    distinct_predictions = set()
    for label in ("Toys", "One of a kind", None):
        relabeled_df = products_df.withColumn(
            "category", F.when(is_target, label).otherwise(F.col("category"))
        )
        prediction = (
            categories.predict_categories(relabeled_df).where(is_target).first()
        )
        distinct_predictions.add((prediction.predicted_category, prediction.confidence))
    assert len(distinct_predictions) == 1


def test_injected_errors_get_the_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(4)
    orders, lines = [], []
    for i in range(400):
        quantity = rng.randint(2, 4)
        price = Decimal(rng.randint(19, 21))
        discount = rng.randint(4, 6)
        injected_errors = {
            0: (300, price, 5),
            1: (30, Decimal(2), 5),
            2: (3, price, 90),
        }
        quantity, price, discount = injected_errors.get(i, (quantity, price, discount))
        amount = Decimal(60) if i == 0 else quantity * price * (2 if i == 3 else 1)
        order = {"order_id": i, "customer_id": i % 20}
        orders.append(
            order | {"total_amount": amount, "discount_percent": Decimal(discount)}
        )
        line = {"order_item_id": i, "order_id": i, "product_id": i % 5}
        lines.append(
            line
            | {
                "quantity": quantity,
                "unit_price": price,
                "line_total": quantity * price,
            }
        )
    products = [
        {"product_id": i, "product_name": "Rake", "unit_price": Decimal(20)}
        for i in range(5)
    ]
    snapshot = open_snapshot(
        spark,
        write_shop(tmp_path, {ORDERS: orders, ORDER_ITEMS: lines, PRODUCTS: products}),
    )

    scored_df = anomalies.score_orders(
        snapshot.orders, snapshot.lines, snapshot.customers, snapshot.products
    )
    flagged_orders = {
        row.order_id: row for row in scored_df.where("is_suspect").collect()
    }
    assert set(flagged_orders) == {0, 1, 2, 3}
    signals = ["quantity_signal", "price_signal", "discount_signal", "total_signal"]
    assert all(
        flagged_orders[order_id][signal] > anomalies.ANOMALY_THRESHOLD
        for order_id, signal in enumerate(signals)
    )
    assert [flagged_orders[order_id].main_reason for order_id in (1, 2, 3)] == [
        "price",
        "discount",
        "total",
    ]


def test_price_suggestions_reflect_simulated_elasticity(spark, tmp_path):
    """A 1% price increase reduces units sold by 3% for toys and by 0.5% for tools."""
    tables = {PRODUCTS: [], PRICE_HISTORY: [], ORDER_ITEMS: []}
    order_ages = [400, 310, 290, 200]
    tables[ORDERS] = [
        {"order_id": age, "order_date": days_ago(age), "order_status": "Delivered"}
        for age in order_ages
    ]
    for product_id in range(40):
        category, elasticity = [("Toys", -3), ("Tools", -0.5)][product_id % 2]
        price = Decimal(90 + product_id // 2)
        product = {
            "product_id": product_id,
            "product_name": "Rake",
            "category": category,
        }
        tables[PRODUCTS].append(
            product | {"unit_price": price, "cost": Decimal(64) if product_id else None}
        )
        change = {
            "price_id": product_id,
            "product_id": product_id,
            "effective_date": days_ago(300),
        }
        tables[PRICE_HISTORY].append(
            change | {"old_price": Decimal(100), "new_price": price}
        )
        for age in order_ages:
            units = round(60 * (float(price) / 100) ** elasticity) if age < 300 else 60
            line = {
                "order_item_id": product_id * 1000 + age,
                "order_id": age,
                "product_id": product_id,
                "quantity": units,
            }
            tables[ORDER_ITEMS].append(line)

    source = write_shop(tmp_path, tables)
    result = (
        predictions.suggest_new_prices(spark, source, max_step=0.07)
        .toPandas()
        .set_index("product_id")
    )
    assert result.groupby("category").elasticity.mean().to_dict() == pytest.approx(
        {"Toys": -3, "Tools": -0.5}, abs=0.1
    )
    assert list(result.advice[[0, 2, 38, 39]]) == [
        "no usable cost",
        "raise",
        "lower",
        "raise",
    ]
    assert float(result.suggested_price[2]) == pytest.approx(96, abs=1)
    assert list(result.suggested_price[[0, 38, 39]]) == [
        None,
        Decimal("101.37"),
        Decimal("116.63"),
    ]
    # Product 12 is already optimally priced, and product 25's largest historical price change is 2%.
    assert result.advice[12] == "keep" and float(
        result.suggested_price[25]
    ) == pytest.approx(104, abs=0.1)
    assert list(result.limited_by[[2, 25, 39]]) == [None, "evidence", "max_step"]


def test_seasonality_does_not_bias_price_elasticity(spark, tmp_path, store):
    """Order volume triples after a price increase, while each order still contains two units."""
    order_ages = [400, 290, 250, 200]
    change = {"price_id": 1, "product_id": 1, "effective_date": days_ago(300)}
    tables = {
        PRODUCTS: [{"product_id": 1, "product_name": "Rake"}],
        PRICE_HISTORY: [change | {"old_price": Decimal(10), "new_price": Decimal(12)}],
        ORDERS: [
            {"order_id": age, "order_date": days_ago(age), "order_status": "Delivered"}
            for age in order_ages
        ],
        ORDER_ITEMS: [
            {"order_item_id": age, "order_id": age, "product_id": 1, "quantity": 2}
            for age in order_ages
        ],
    }
    predictions.suggest_new_prices(
        spark, write_shop(tmp_path / "extract", tables), store
    )
    assert collect_rows(open_snapshot(spark, store).read("price_elasticities")) == [
        (None, 1, 0, prices.SINGLE_PRODUCT_ERROR)
    ]


def test_suggested_prices_cover_cost_and_do_not_reduce_expected_profit(
    spark, extract, store
):
    result = predictions.suggest_new_prices(spark, extract, store).toPandas()
    global_estimate = (
        open_snapshot(spark, store)
        .read("price_elasticities")
        .where(F.isnull("category"))
        .first()
    )
    assert global_estimate.elasticity < -2 * global_estimate.standard_error
    assert result[result.yearly_units == 0].suggested_price.isna().all()
    suggestions = result.dropna(subset="suggested_price")
    assert (suggestions.suggested_price >= suggestions.cost).all() and (
        suggestions.expected_profit_change >= 0
    ).all()


def test_price_elasticity_generalizes_to_held_out_products(
    spark, extract, store, report
):
    predictions.suggest_new_prices(spark, extract, store)
    errors = report("price_suggestions", "squared_error")
    assert errors["learned_elasticity"] < errors["no_response"]


def test_anomaly_scores_are_unchanged_with_small_partitions(spark, extract, request):
    snapshot = open_snapshot(spark, extract)
    tables = snapshot.orders, snapshot.lines, snapshot.customers, snapshot.products
    expected = anomalies.score_orders(*tables).toArrow()
    rows_per_task = request.getfixturevalue("small_tasks")
    partitioned_df = anomalies.score_orders(*tables)
    assert_results_equal(partitioned_df, expected)
    assert max_partition_rows(partitioned_df) < rows_per_task


def test_anomaly_report_reconciles_with_model_and_rule_counts(spark, extract, store):
    flagged_count = (
        predictions.score_order_anomalies(spark, extract, store)
        .where("is_suspect")
        .count()
    )
    counts = (
        open_snapshot(spark, store)
        .read("order_anomalies_report")
        .toPandas()
        .sum(numeric_only=True)
    )
    checks = (
        run_sql(extract, render_statement("check_data_anomalies"))
        .to_pandas()
        .set_index("check_name")
    )
    assert counts.model_only + counts.both == flagged_count
    assert (
        counts.rule_only + counts.both == checks.issues_found["Anomalous Order Values"]
    )


def test_forecasting_and_pricing_do_not_treat_regular_bulk_sales_as_outliers(
    spark, tmp_path
):
    """Of 1,000 products, 50 sell one or two lots of 120 units per month. One other product has a mistyped quantity."""
    rng = random.Random(7)
    months = [days_ago(15 + round(30.4 * age)) for age in range(18)]
    sales = [
        (age, product_id, 120)
        for age in range(18)
        for product_id in range(50)
        for _ in range(rng.randint(1, 2))
    ]
    sales += [
        (age, product_id, rng.randint(0, 3))
        for age in range(18)
        for product_id in range(50, 1000)
    ] + [(2, 999, 4006)]
    product = {"product_name": "Rake", "unit_price": Decimal(10), "cost": Decimal(6)}
    tables = {
        PRODUCTS: [product | {"product_id": product_id} for product_id in range(1000)],
        ORDERS: [
            {"order_id": age, "order_date": day, "order_status": "Delivered"}
            for age, day in enumerate(months)
        ],
        ORDER_ITEMS: [
            dict(zip(ORDER_ITEMS.columns, (item_id, *sale), strict=False))
            for item_id, sale in enumerate(sales)
        ],
    }
    source = write_shop(tmp_path, tables)

    result = (
        predictions.forecast_product_demand(spark, source)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    errors = {
        name: (result[name] - result.actual_units).abs().sum()
        for name in ("forecast_units", "previous_units")
    }
    assert errors["forecast_units"] < errors["previous_units"]
    assert result.forecast_units.sum() == pytest.approx(
        result.actual_units.sum(), rel=0.1
    )
    assert (
        result.forecast_units[:50].between(110, 250).all()
        and result.forecast_units[999] < 5
    )

    yearly_units = (
        predictions.suggest_new_prices(spark, source)
        .where("product_id = 0")
        .first()
        .yearly_units
    )
    assert yearly_units == sum(
        units for age, product_id, units in sales if product_id == 0 and age < 12
    )


def test_elasticity_excludes_outlier_price_and_uses_remaining_history(
    spark, tmp_path, store
):
    periods = {400: (10, 100), 350: (11, 83), 300: (1100, 83), 250: (10, 100)}
    tables = {
        PRODUCTS: [{"product_id": 1, "product_name": "Rake"}],
        PRICE_HISTORY: [
            {
                "price_id": age,
                "product_id": 1,
                "effective_date": days_ago(age),
                "new_price": Decimal(price),
            }
            for age, (price, _) in periods.items()
        ],
        ORDERS: [
            {"order_id": age, "order_date": days_ago(age), "order_status": "Delivered"}
            for age in periods
        ],
        ORDER_ITEMS: [
            {"order_item_id": age, "order_id": age, "product_id": 1, "quantity": units}
            for age, (_, units) in periods.items()
        ],
    }
    predictions.suggest_new_prices(
        spark, write_shop(tmp_path / "extract", tables), store
    )
    assert open_snapshot(spark, store).read(
        "price_elasticities"
    ).first().elasticity == pytest.approx(-2, abs=0.15)


def test_fit_retries_with_stronger_regularization_when_not_converged(
    spark, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_PASSES", 6)
    separable_df = spark.range(200)
    fallback = linear.FittedModel(F.lit(0.5), "prior")
    model = linear.fit(
        separable_df, [F.col("id")], F.col("id") >= 100, "binomial", fallback
    )
    min_prediction, max_prediction = separable_df.agg(
        F.min(model.prediction), F.max(model.prediction)
    ).first()
    assert (
        min_prediction < 0.5 < max_prediction
        and float(model.method.split()[-1]) > 2 * linear.MIN_REG_PARAM
    )


def test_report_includes_model_method_with_few_customers(
    spark, awkward_extract, store, report
):
    predictions.predict_churn(spark, awkward_extract, store)
    assert report("churn_predictions", "method")["churn_probability"].startswith(
        "binomial regression on"
    )


def reference_naive_bayes(
    products: list[tuple[int, str, str | None]], product_id: int
) -> tuple[str, float]:
    """Return a product's category and confidence using leave-one-out naive Bayes, scoring every category."""
    tokens_by_product = {pid: {"", *name.split()} for pid, name, _ in products}
    smoothing = len(set().union(*tokens_by_product.values())) * categories.SMOOTHING
    docs_by_category = defaultdict(list)
    for pid, _, category in products:
        if category and pid != product_id:
            docs_by_category[category].append(tokens_by_product[pid])
    scores = {category: len(docs) for category, docs in docs_by_category.items()}
    for category, docs in docs_by_category.items():
        for token in tokens_by_product[product_id] - {""}:
            smoothed_count = sum(token in doc for doc in docs) + categories.SMOOTHING
            scores[category] *= smoothed_count / (sum(map(len, docs)) + smoothing)
    best_category = max(scores, key=lambda category: (scores[category], category))
    return best_category, scores[best_category] / sum(scores.values())


def test_high_cardinality_predictions_match_reference_without_scoring_every_category(
    spark, tmp_path, monkeypatch
):
    products = [(n, f"w{n % 5000} v{n % 4999}", f"c{n % 5000}") for n in range(11_000)]
    products += [
        (-1, "", None),
        (-2, "unseen", None),
        (-3, "w1 v7 x", "one of a kind"),
        (-4, "", "c3"),
    ]
    rows = [dict(zip(PRODUCTS.columns, product, strict=False)) for product in products]
    captured_scores = []
    original_scorer = categories._weighed
    monkeypatch.setattr(
        categories,
        "_weighed",
        lambda *tables: captured_scores.append(original_scorer(*tables))
        or captured_scores[0],
    )

    predictions_df = categories.predict_categories(
        open_snapshot(spark, write_shop(tmp_path, {PRODUCTS: rows})).products
    )
    for row in predictions_df.where("product_id < 3").collect():
        category, confidence = reference_naive_bayes(products, row.product_id)
        assert (row.predicted_category, row.confidence) == (
            category,
            pytest.approx(confidence, rel=1e-4),
        )
    assert captured_scores[0].count() < 8 * len(products)


def test_review_metrics_use_latest_conclusive_review(spark):
    scores = [(1, 5.0, True), (2, 4.0, False), (3, 2.0, False), (4, 4.5, False)]
    reviews = [
        (1, 1, 1, "Correct"),
        (2, 1, 2, " fraud"),
        (3, 1, 3, "Unclear"),
        (4, 2, 1, "Fraud"),
        (5, 2, 1, "CORRECT"),
    ]
    reviews += [
        (6, 3, 1, "Mistyped"),
        (7, 3, None, "Correct"),
        (8, 4, 1, None),
        (9, 99, 1, "Fraud"),
    ]
    metrics_df = compute_review_metrics(
        spark.createDataFrame(
            scores, "order_id long, anomaly_score double, is_outlier boolean"
        ),
        spark.createDataFrame(
            reviews, "review_id long, order_id long, reviewed_at long, outcome string"
        ),
    )
    assert collect_rows(metrics_df, ordered=True) == [
        ("every order", 4, 3, 2, 2 / 3, 1),
        ("score above 2", 3, 2, 1, 0.5, 0.5),
        ("score above 3", 3, 2, 1, 0.5, 0.5),
        ("score above 4", 2, 1, 1, 1, 0.5),
        ("ten times the average", 1, 1, 1, 1, 0.5),
    ]


def test_review_join_scales_partition_count_with_input_size(spark, small_tasks, capsys):
    scored_df = spark.range(30_000).selectExpr(
        "id AS order_id", "id % 2 * 2.5D AS anomaly_score", "false AS is_outlier"
    )
    reviews_df = spark.range(2000).selectExpr(
        "id AS review_id", "id AS order_id", "1 AS reviewed_at", "'Fraud' outcome"
    )
    metrics_df = compute_review_metrics(scored_df, reviews_df)
    assert metrics_df.collect() == [
        ("every order", 30_000, 2000, 2000, 1, 1),
        ("score above 2", 15_000, 1000, 1000, 1, 0.5),
    ]
    metrics_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(order_id#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert max(map(int, partition_counts)) == 32_000 / small_tasks


def test_anomaly_model_outperforms_precision_and_recall_baselines(spark, extract):
    metrics = {
        row.picked_by: row
        for row in predictions.evaluate_anomaly_thresholds(spark, extract).collect()
    }
    assert metrics["score above 4"].precision > 2 * metrics["every order"].precision
    assert metrics["score above 4"].recall > metrics["ten times the average"].recall
