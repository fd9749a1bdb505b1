"""Tests that each approximate result is within its error bound of the exact value."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from tillwork.operators.estimates import (
    best_sellers,
    monthly_customer_sketches,
    unique_customers,
)
from tillwork.plans import estimates
from tillwork.statements import render_statement


@pytest.fixture(params=["extract", "awkward_extract", "empty_extract"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_all_true(source: str, check_sql: str, actual) -> None:
    """Assert that ``check_sql`` returns one true value per row of ``actual``, which it queries as ``found``."""
    assert (
        run_sql(source, check_sql, found=actual).column(0).to_pylist()
        == [True] * actual.count()
    )


def test_unique_customers(spark, source):
    check_sql = """
        WITH sales AS (
            SELECT customer_id, date_trunc('month', order_date) AS start FROM shop_orders
            WHERE order_status = 'Delivered' AND order_date IS NOT NULL AND customer_id IS NOT NULL
        ), exact AS (
            SELECT strftime(m.start, '%Y-%m') AS month, count(*) FILTER (s.start = m.start) AS orders,
                   count(DISTINCT customer_id) FILTER (s.start = m.start) AS one,
                   count(DISTINCT customer_id) FILTER (s.start >= m.start - INTERVAL 2 MONTH) AS three,
                   count(DISTINCT customer_id) AS ever
            FROM (SELECT DISTINCT start FROM sales) m JOIN sales s ON s.start <= m.start GROUP BY 1
        )
        SELECT total_orders = orders AND abs(customers_in_month - one) <= greatest(2, 0.05 * one)
           AND abs(customers_last_3_months - three) <= greatest(2, 0.05 * three)
           AND abs(customers_to_date - ever) <= greatest(2, 0.05 * ever)
        FROM found FULL JOIN exact USING (month)
    """
    assert_all_true(source, check_sql, estimates.approx_unique_customers(spark, source))


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    orders = spark.range(2_000_000).select(
        (F.col("id") % 1_200_000).alias("customer_id"),
        F.add_months(F.lit("2024-01-15"), (F.col("id") / 1_000_000).cast("int")).alias(
            "order_date"
        ),
        F.lit("Delivered").alias("order_status"),
    )
    sketches = monthly_customer_sketches(orders)
    assert sketches.agg(F.max(F.length("customers"))).first()[0] < 40_000
    cumulative_counts = dict(
        unique_customers(sketches).select("month", "customers_to_date").collect()
    )
    assert cumulative_counts == pytest.approx(
        {"2024-01": 1_000_000, "2024-02": 1_200_000}, rel=0.03
    )


def test_revenue_cutoffs(spark, source):
    check_sql = f"""
        SELECT bool_or(revenue = revenue_cutoff)
           AND paying_customers = count(*) AND total_company_revenue = sum(revenue)
           AND count(*) FILTER (revenue > revenue_cutoff) <= ceil(count(*) * top_percent / 100) + count(*) / 1000 + 1
           AND top_customer_count >= ceil(count(*) * top_percent / 100) - count(*) / 1000 - 1
           AND top_customer_count = count(*) FILTER (revenue >= revenue_cutoff)
           AND top_customers_revenue = sum(revenue) FILTER (revenue >= revenue_cutoff)
           AND abs(revenue_percentage - 100 * top_customers_revenue / sum(revenue)) <= 0.005
        FROM (SELECT revenue, unnest([1, 5, 10, 15, 25, 50]) AS top_percent FROM ({render_statement("ranked_customers")}))
        LEFT JOIN found USING (top_percent)
        GROUP BY top_percent, revenue_cutoff, top_customer_count, top_customers_revenue, paying_customers,
                 total_company_revenue, revenue_percentage
    """
    assert_all_true(
        source, check_sql, estimates.approx_revenue_concentration(spark, source)
    )


def test_order_value_quantiles(spark, source):
    bounds = " AND ".join(
        f"""bool_or(total_amount = {name})
            AND count(*) FILTER (total_amount < {name}) <= ({quantile} + 0.002) * count(*) + 1
            AND count(*) FILTER (total_amount <= {name}) >= ({quantile} - 0.002) * count(*) - 1"""
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    )
    check_sql = f"""
        SELECT max(order_count) = count(*) AND {bounds}
        FROM shop_orders LEFT JOIN shop_customers c USING (customer_id)
        LEFT JOIN found f ON f.month IS NOT DISTINCT FROM strftime(order_date, '%Y-%m')
                         AND f.customer_segment IS NOT DISTINCT FROM c.customer_segment
        WHERE order_status = 'Delivered' AND total_amount IS NOT NULL
        GROUP BY strftime(order_date, '%Y-%m'), c.customer_segment
    """
    assert_all_true(
        source, check_sql, estimates.approx_order_value_quantiles(spark, source)
    )


def test_best_sellers(spark, source):
    check_sql = """
        SELECT total_lines = n AND lines >= 0.004 * n AND abs(estimated_lines - lines) <= n / 1000
        FROM (
            SELECT product_id, count(*) AS lines, sum(count(*)) OVER () AS n
            FROM shop_order_items WHERE product_id IS NOT NULL GROUP BY 1
        )
        LEFT JOIN found USING (product_id) WHERE estimated_lines IS NOT NULL OR lines > 0.005 * n
    """
    assert_all_true(source, check_sql, estimates.approx_best_sellers(spark, source))


def test_best_sellers_when_cardinality_far_exceeds_sketch_size(spark):
    """Product -1 appears in just over 0.5% of the order lines, and product -2 in just under 0.4%."""
    bucket = F.col("id") % 10_000
    product_id = F.when(bucket < 51, -1).when(bucket < 90, -2).otherwise(F.col("id"))
    (actual,) = best_sellers(
        spark.range(1_000_000).select(product_id.alias("product_id"))
    ).collect()
    assert actual == (-1, pytest.approx(5100, abs=1000), 1_000_000)
