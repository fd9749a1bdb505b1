"""Tests for the customer and order analyses against hand-computed results. All customer data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.comparing import collect_rows
from tests.shops import days_ago, write_shop
from tillwork.plans import analysis, cleanup, pricing
from tillwork.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRICE_HISTORY,
    PRODUCTS,
)


def make_delivered_orders(*sales: tuple[int, date, int]) -> list[dict]:
    """Build delivered orders from (customer_id, order_date, amount) tuples."""
    return [
        {
            "order_id": order_id,
            "customer_id": customer_id,
            "order_date": order_date,
            "order_status": "Delivered",
            "total_amount": Decimal(amount),
        }
        for order_id, (customer_id, order_date, amount) in enumerate(sales)
    ]


def customers(*tiers: str) -> list[dict]:
    return [
        {"customer_id": n, "customer_name": "Made Up", "loyalty_tier": tier}
        for n, tier in enumerate(tiers)
    ]


def test_revenue_bridge_classifies_every_movement_type(spark, tmp_path):
    spending = {0: {1: 100, 2: 130}, 1: {1: 50, 2: 45}, 2: {1: 7, 4: 9}, 3: {2: 20}}
    sales = [
        (customer_id, date(2024, month, 9), amount)
        for customer_id, monthly_spend in spending.items()
        for month, amount in monthly_spend.items()
    ]
    bridge_df = analysis.revenue_bridge(
        spark,
        write_shop(tmp_path, {ORDERS: make_delivered_orders(*sales)}),
        today=date(2024, 4, 30),
    )
    assert collect_rows(bridge_df, ordered=True) == [
        ("2024-01", 0, 157, 0, 0, 0, 0, 157, False),
        ("2024-02", 157, 20, 0, 30, -5, -7, 195, False),
        ("2024-03", 195, 0, 0, 0, 0, -195, 0, False),
        ("2024-04", 0, 0, 9, 0, None, None, 9, True),
    ]


def test_revenue_bridge_reports_no_churn_on_first_day_of_month(spark, tmp_path):
    bridge_df = analysis.revenue_bridge(
        spark,
        write_shop(tmp_path, {ORDERS: make_delivered_orders((0, days_ago(5), 80))}),
    )
    assert collect_rows(bridge_df)[-1] == ("2024-07", 80, 0, 0, 0, None, None, 0, True)


def test_revenue_bridge_reconciles_for_every_closed_month(spark, awkward_extract):
    for _, *components, closing, _ in collect_rows(
        analysis.revenue_bridge(spark, awkward_extract).filter("NOT is_open")
    ):
        assert sum(components) == closing


def test_overdue_threshold_depends_on_customer_order_frequency(spark, tmp_path):
    weekly = [15, 22, 29, 36]
    weekly_and_due_today = [14, 21, 28, 35]
    quarterly = [99, 190, 280, 370]
    irregular = [50, 51, 52, 53, 54, 104]
    short_history = [80, 80, 81, 82]
    order_ages = [weekly, weekly_and_due_today, quarterly, irregular, short_history]
    sales = [
        (customer_id, days_ago(age), 10)
        for customer_id, ages in enumerate(order_ages)
        for age in ages
    ]
    source = write_shop(
        tmp_path,
        {CUSTOMERS: customers(*["Gold"] * 5), ORDERS: make_delivered_orders(*sales)},
    )
    assert collect_rows(analysis.overdue_customers(spark, source)) == [
        (0, "Made Up", "Gold", 4, 40, 7, 7, 15)
    ]


def test_tier_review_reassigns_customers_and_preserves_tier_sizes(spark, tmp_path):
    sales = [
        (0, days_ago(365), 9000),
        (1, days_ago(364), 50),
        (2, days_ago(0), 20),
        (4, days_ago(1), 9000),
    ]
    rows_by_table = {
        CUSTOMERS: customers("Platinum", "Bronze", "Gold", "Bronze", "Staff"),
        ORDERS: make_delivered_orders(*sales),
    }
    assert collect_rows(
        analysis.loyalty_tier_review(spark, write_shop(tmp_path, rows_by_table))
    ) == [
        (0, "Platinum", 0, 3, "Bronze", -3),
        (1, "Bronze", 50, 1, "Platinum", 3),
    ]


def test_shipping_times_exclude_invalid_ship_dates(spark, tmp_path):
    order_date = date(2024, 6, 1)
    orders = make_delivered_orders(*[(0, order_date, 1)] * 13)
    for order, days in zip(orders, [*range(9), 30, -1, 31], strict=False):
        order["ship_date"] = order_date + timedelta(days=days)
    result_df = analysis.shipping_performance(
        spark, write_shop(tmp_path, {ORDERS: orders})
    )
    assert collect_rows(result_df) == [
        ("2024-06", None, 13, 3, Decimal("6.60"), 4, 8, 30)
    ]


def test_duplicate_order_lines_are_classified_by_order_total(spark, tmp_path):
    orders = make_delivered_orders(
        *((0, days_ago(1), amount) for amount in (25, 15, 20))
    )
    lines = [
        {
            "order_item_id": 10 * order_id + n,
            "order_id": order_id,
            "product_id": 1,
            "line_total": Decimal(amount),
        }
        for order_id in range(3)
        for n, amount in enumerate([10, 10, 5])
    ]
    result_df = cleanup.repeated_order_lines(
        spark, write_shop(tmp_path, {ORDERS: orders, ORDER_ITEMS: lines})
    )
    assert [row[-1] for row in collect_rows(result_df)] == [
        "ordered_twice",
        "entered_twice",
        "unclear",
    ]


def test_price_audit_handles_outlier_order_dates(spark, tmp_path):
    order_dates = [
        date(1900, 1, 1),
        date(1900, 1, 2),
        date(2999, 1, 1),
        *map(days_ago, range(400)),
    ]
    price_changes = {date(1900, 1, 2): 3, days_ago(500): 5, date(2500, 1, 1): 8}
    rows_by_table = {
        ORDERS: make_delivered_orders(
            *((0, order_date, 5) for order_date in order_dates)
        ),
        ORDER_ITEMS: [
            {
                "order_item_id": n,
                "order_id": n,
                "product_id": 1,
                "unit_price": Decimal(5),
            }
            for n in range(403)
        ],
        PRICE_HISTORY: [
            {
                "price_id": price,
                "product_id": 1,
                "new_price": Decimal(price),
                "effective_date": effective_date,
            }
            for effective_date, price in price_changes.items()
        ],
    }
    mismatches_df = pricing.line_price_audit(spark, write_shop(tmp_path, rows_by_table))
    assert collect_rows(mismatches_df.select("order_item_id", "list_price")) == [
        (1, 3),
        (2, 8),
    ]


def test_line_total_mismatches_are_classified_by_cause(spark, tmp_path):
    """The correct total for seven units at $9.99 with a 15% discount is $59.44."""
    amounts_by_cause = {
        None: ("59.44", "1.50"),
        "discount_not_applied": ("69.93", "1.50"),
        "rounded_per_unit": ("59.43", "1.50"),
        "quantity_ignored": ("8.49", "1.50"),
        "other_discount": ("62.94", "1.00"),
        "unexplained": ("594.40", "1.50"),
        "total_missing": (None, "1.50"),
    }
    base_line = {"order_id": 1, "quantity": 7, "unit_price": Decimal("9.99")}
    lines = [
        base_line
        | {
            "order_item_id": item_id,
            "line_total": total and Decimal(total),
            "discount_amount": Decimal(discount),
        }
        for item_id, (total, discount) in enumerate(amounts_by_cause.values())
    ]
    source = write_shop(
        tmp_path,
        {
            ORDERS: [{"order_id": 1, "discount_percent": Decimal(15)}],
            ORDER_ITEMS: lines,
        },
    )
    result_df = pricing.line_total_audit(spark, source)
    assert (
        collect_rows(result_df.select("order_item_id", "cause"))
        == list(enumerate(amounts_by_cause))[1:]
    )


def test_churn_calibration_treats_open_intervals_as_right_censored(spark, tmp_path):
    """One of four customers reorders on day 10, one is censored on day 20, and one of the other two reorders on day 40."""
    order_ages = [[10, 0], [20], [40, 0], [200]]
    sales = [
        (customer_id, days_ago(age), 10)
        for customer_id, ages in enumerate(order_ages)
        for age in ages
    ]
    source = write_shop(
        tmp_path,
        {CUSTOMERS: customers(*["Gold"] * 4), ORDERS: make_delivered_orders(*sales)},
    )
    assert collect_rows(
        analysis.churn_risk_calibration(spark, source), ordered=True
    ) == [
        (None, "Active", 0, 4, pytest.approx(1 - 3 / 4 * 1 / 2)),
        (None, "Low Risk", 30, 2, 0.5),
        (None, "Medium Risk", 60, 1, 0),
        (None, "High Risk", 90, 1, 0),
    ]


def test_growth_is_decomposed_into_volume_price_discount_and_assortment(
    spark, tmp_path
):
    last_year_order_id, this_year_order_id = range(2)
    lines = [
        (last_year_order_id, 1, 10, 10, 100),
        (this_year_order_id, 1, 12, 11, 120),
        (last_year_order_id, 2, 1, 7, 7),
        (this_year_order_id, 3, 1, 5, 5),
    ]
    rows_by_table = {
        PRODUCTS: [
            {"product_id": n, "product_name": "Rake", "category": " Tools"}
            for n in (1, 2, 3)
        ],
        ORDERS: make_delivered_orders((0, days_ago(365), 107), (0, days_ago(1), 125)),
        ORDER_ITEMS: [
            dict(
                zip(
                    ORDER_ITEMS.columns,
                    (item_id, *leading_values, Decimal(price), None, Decimal(total)),
                    strict=True,
                )
            )
            for item_id, (*leading_values, price, total) in enumerate(lines)
        ],
    }
    result_df = analysis.price_volume_mix(spark, write_shop(tmp_path, rows_by_table))
    assert collect_rows(result_df) == [("tools", 107, 5, -7, 20, 12, -12, 125)]
