from datetime import date

from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, run_sql, collect_rows
from tests.settings import session_settings
from tillwork.plans import loading
from tillwork.sources import synthetic


def span(df, column: str) -> tuple:
    return tuple(df.agg(F.min(column), F.max(column)).first())


def test_customer_segments_and_tiers_are_assigned_round_robin(spark):
    customers = synthetic.generate_customers(spark, range(21, 26))
    assert collect_rows(
        customers.select("customer_name", "customer_segment", "loyalty_tier", "phone")
    ) == [
        ("Customer_21", "Wholesale", "Gold", None),
        ("Customer_22", "Retail", "Silver", None),
        ("Customer_23", "Retail", "Bronze", None),
        ("Customer_24", "Corporate", "Bronze", None),
        ("Customer_25", "Wholesale", "Platinum", None),
    ]
    assert span(customers, "registration_date") == (
        date(2024, 1, 22),
        date(2024, 1, 26),
    )


def test_random_values_span_expected_ranges(spark):
    products = synthetic.generate_products(spark, range(5000)).withColumn(
        "dollars", F.round("unit_price")
    )
    assert (span(products, "stock_quantity"), span(products, "dollars")) == (
        (10, 209),
        (20, 220),
    )
    orders = synthetic.generate_orders(spark, [synthetic.LOW_SPENDERS.scaled(20)])
    assert span(orders, "order_date") == (date(2024, 1, 1), date(2024, 6, 28))
    assert (span(orders, "discount_percent"), span(orders, "order_id")) == (
        (0, 9),
        (1, 5000),
    )


def test_generated_rows_depend_on_seed_but_not_parallelism(spark):
    orders = synthetic.generate_orders(spark, seed=7).toArrow()
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert_results_equal(synthetic.generate_orders(spark, seed=7), orders)
    assert collect_rows(synthetic.generate_orders(spark, seed=8)) != collect_rows(
        orders
    )


def test_generated_line_items_are_consistent_with_orders_and_products(
    spark, awkward_extract
):
    consistent_items_sql = """
        SELECT DISTINCT order_item_id, order_id
        FROM lines l JOIN shop_orders USING (order_id) JOIN shop_products p USING (product_id)
        WHERE quantity BETWEEN 1 AND 5 AND l.unit_price IS NOT DISTINCT FROM p.unit_price
          AND discount_amount IS NOT DISTINCT FROM round(p.unit_price * discount_percent * 0.01, 2)
          AND line_total IS NOT DISTINCT FROM round(p.unit_price * quantity * (100 - discount_percent) * 0.01, 2)
    """
    line_items = loading.generate_order_items(spark, awkward_extract)
    numbered_orders = run_sql(
        awkward_extract,
        "SELECT row_number() OVER (ORDER BY order_id), order_id FROM shop_orders",
    )
    assert collect_rows(
        run_sql(awkward_extract, consistent_items_sql, lines=line_items)
    ) == collect_rows(numbered_orders)


def test_generated_shop_has_no_constraint_violations(spark, store):
    assert loading.generate_shop(spark, store, scale=3).first()[1:6] == (
        300,
        150,
        1200,
        1200,
        0,
    )
    assert loading.constraint_violations(spark, store).isEmpty()
