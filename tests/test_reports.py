"""Test the reports against hand-calculated results on a small dataset of fictional customers.

Al and Bo tie at $150.01, Cy has $30.00 and an order with a null amount, Di has only a refund, and Ed has no orders.
"""

from datetime import date
from decimal import Decimal as D

import pytest

from tests.comparing import collect_rows
from tests.shops import days_ago, write_shop
from tillwork.plans import analysis, predictions, pricing, quality, reports
from tillwork.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRICE_HISTORY,
    PRODUCTS,
)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


SHOP = {
    CUSTOMERS: table(
        "customer_id customer_name customer_segment loyalty_tier registration_date",
        (1, "Al", "Trade", "Gold", date(2024, 3, 31)),
        (2, "Bo", "Consumer", "Gold", date(2024, 3, 1)),
        (3, "Cy", "Trade", "Bronze", date(2024, 5, 1)),
        (4, "Di", None, None, None),
        (5, "Ed", "Trade", "Platinum", date(2024, 3, 9)),
    ),
    ORDERS: table(
        "order_id customer_id order_date order_status total_amount discount_percent",
        (1, 1, days_ago(30), "Delivered", D("100.00"), D(0)),
        (2, 1, days_ago(100), "Delivered", D("50.01"), D(5)),
        (3, 2, days_ago(31), "Delivered", D("150.01"), D("5.01")),
        (4, 3, days_ago(91), "Cancelled", D(20), D(0)),
        (5, 3, days_ago(91), "Delivered", None, None),
        (6, 3, days_ago(95), "Pending", D(10), D(0)),
        (7, 4, days_ago(90), "Delivered", D(-10), D(15)),
        (8, None, days_ago(6), "Pending", D(1), D(0)),
        (9, None, days_ago(7), "Failed", D(1), D(0)),
    ),
    PRODUCTS: table(
        "product_id product_name category cost stock_quantity",
        (1, "Rake", "Tools", D(5), 10),
        (2, "Hoe", "Tools", None, None),
        (3, "Ball", None, D(1), -1),
        (4, "Kite", "Toys", D(1), 3),
    ),
    ORDER_ITEMS: table(
        "order_item_id order_id product_id quantity line_total",
        (1, 1, 1, 2, D(30)),
        (2, 2, 1, 4, D(50)),
        (3, 8, 1, 3, None),
        (4, 6, 1, 9, None),
        (5, 8, 2, 1, D(5)),
        (6, 8, 2, 1, D(5)),
        (7, 9, 3, 5, D(10)),
        (8, 77, 99, 1, D(1000)),
    ),
    PRICE_HISTORY: table(
        "price_id product_id old_price new_price effective_date",
        (1, 1, D(10), D(11), days_ago(70)),
        (2, 1, D(11), D(12), days_ago(70)),
        (3, 1, D(13), D(15), days_ago(30)),
        (4, 1, D(15), None, days_ago(5)),
    ),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Run a job on the test dataset and collect the selected columns, preserving row order unless ``by`` is given."""
    source = write_shop(tmp_path_factory.mktemp("shop"), SHOP)

    def run_report(job, columns: str = "*", by: str = "", **options) -> list[tuple]:
        df = job(spark, source, **options)
        return collect_rows(
            (df.orderBy(by.split()) if by else df).select(columns.split()), ordered=True
        )

    return run_report


def test_top_customers_break_ties_by_id_and_sort_null_revenue_last(report):
    assert report(
        reports.top_customers, "customer_id total_orders total_revenue avg_order_value"
    ) == [
        (1, 2, D("150.01"), D("75.005")),
        (2, 1, D("150.01"), D("150.01")),
        (3, 3, 30, 15),
        (4, 1, -10, -10),
        (5, 0, None, None),
    ]


def test_top_percent_count_rounds_up_among_paying_customers(report):
    assert report(reports.revenue_concentration) == [
        (1, D("150.01"), D("330.02"), D("45.45"), D("150.01"))
    ]
    assert report(
        reports.top_percent_customers,
        "revenue_rank customer_id avg_order_value percentile",
        percent=34,
    ) == [
        (1, 1, "$75.01", D("33.33")),
        (2, 2, "$150.01", D("66.67")),
    ]


def test_grouped_revenue_includes_customers_without_orders_in_count_but_not_average(
    report,
):
    assert report(reports.revenue_by_segment) == [
        ("Trade", 3, "$180.01", "$90.01", D("56.25")),
        ("Consumer", 1, "$150.01", "$150.01", D("46.88")),
        (None, 1, "$-10.00", "$-10.00", D("-3.12")),
    ]
    assert report(
        reports.revenue_by_loyalty_tier, "loyalty_tier customer_count total_revenue"
    ) == [
        (None, 1, "$-10.00"),
        ("Platinum", 1, None),
        ("Gold", 2, "$300.02"),
        ("Bronze", 1, "$30.00"),
    ]


def test_medium_purchase_frequency_starts_at_three_orders(report):
    assert report(reports.purchase_frequency) == [
        ("Low Frequency (1-2)", 3, D("96.67"), D("290.02")),
        ("Medium Frequency (3-4)", 1, 30, 30),
        ("No Orders", 1, None, None),
    ]


def test_churn_risk_starts_after_thirty_days_and_requires_positive_revenue(report):
    assert report(
        reports.churn_risk, "customer_id days_since_last_order churn_risk"
    ) == [
        (3, 91, "High Risk"),
        (2, 31, "Low Risk"),
    ]


def test_executive_summary_uses_total_revenue_as_denominator(report):
    values = [value for (value,) in report(reports.executive_summary, "value")]
    assert values == ["", "", "5", "5", "$290.02", "$72.51", "1", "46.88%"]


def test_product_reports_count_distinct_orders_and_return_null_margin_for_null_cost(
    report,
):
    columns = "product_id times_ordered units_sold total_revenue avg_revenue_per_order profit_margin_pct"
    assert report(reports.top_products, columns) == [
        (1, 4, 18, "$80.00", "$40.00", D("-12.50")),
        (2, 1, 2, "$10.00", "$5.00", None),
        (3, 1, 5, "$10.00", "$10.00", 50),
    ]
    assert report(reports.category_performance) == [
        ("Tools", 2, 4, 20, "$90.00", "$22.50"),
        (None, 1, 1, 5, "$10.00", "$10.00"),
    ]


def test_movement_status_changes_from_very_slow_to_slow_at_four_orders(report):
    assert report(
        reports.slow_moving_products,
        "product_id times_ordered total_revenue movement_status",
    ) == [
        (4, 0, "$0.00", "No Sales"),
        (3, 1, "$10.00", "Very Slow"),
        (2, 1, "$10.00", "Very Slow"),
        (1, 4, "$80.00", "Slow"),
    ]


def test_monthly_revenue_includes_null_amount_orders_in_count_but_not_average(report):
    assert report(reports.monthly_revenue) == [
        ("2024-03", 1, 1, "$50.01", "$50.01"),
        ("2024-04", 2, 2, "$-10.00", "$-10.00"),
        ("2024-05", 1, 1, "$150.01", "$150.01"),
        ("2024-06", 1, 1, "$100.00", "$100.00"),
    ]


def test_discount_buckets_include_upper_bound_and_assign_null_to_last_bucket(report):
    assert report(
        reports.discount_effectiveness, "discount_range order_count total_revenue"
    ) == [
        ("6-10%", 1, "$150.01"),
        ("No Discount", 1, "$100.00"),
        ("1-5%", 1, "$50.01"),
        ("11-15%", 1, "$-10.00"),
        ("16%+", 1, None),
    ]


def test_revenue_cube_counts_distinct_customers_across_months(report):
    columns = "rollup_level month total_orders unique_customers total_revenue"
    monthly_rows = [
        (level, *month)
        for level in range(4)
        for month in [("2024-03", 1, 1, 50), ("2024-06", 1, 1, 30)]
    ]
    rollup_rows = [(level, None, 2, 1, 80) for level in range(4, 8)]
    assert (
        report(analysis.revenue_cube, columns, by="rollup_level month")
        == monthly_rows + rollup_rows
    )


def test_equal_values_get_equal_rfm_scores(report):
    columns = "customer_id recency_score frequency_score monetary_score"
    assert report(analysis.rfm_scores, columns, by="customer_id") == [
        (1, 4, 2, 2),
        (2, 2, 1, 2),
        (3, 1, 4, 1),
    ]


def test_churn_history_tracks_risk_transitions_between_month_ends(report):
    assert report(
        analysis.churn_risk_history, by="snapshot_date previous_risk churn_risk"
    ) == [
        (date(2024, 3, 31), "New", "Active", 2, D("60.01")),
        (date(2024, 4, 30), "Active", "Active", 1, 30),
        (date(2024, 4, 30), "Active", "Low Risk", 1, D("50.01")),
        (date(2024, 4, 30), "New", "Active", 1, -10),
        (date(2024, 5, 31), "Active", "Low Risk", 2, 20),
        (date(2024, 5, 31), "Low Risk", "Medium Risk", 1, D("50.01")),
        (date(2024, 5, 31), "New", "Active", 1, D("150.01")),
        (date(2024, 6, 30), "Active", "Active", 1, D("150.01")),
        (date(2024, 6, 30), "Low Risk", "Medium Risk", 2, 20),
        (date(2024, 6, 30), "Medium Risk", "Active", 1, D("150.01")),
    ]


def test_cohorts_exclude_null_registration_dates_and_orders_before_registration(report):
    assert report(analysis.cohort_retention, by="months_since") == [
        ("2024-03", 0, 3, 1, D("33.33"), D("50.01")),
        ("2024-03", 2, 3, 1, D("33.33"), D("150.01")),
        ("2024-03", 3, 3, 1, D("33.33"), 100),
    ]


def test_stock_cover_uses_exclusive_seven_day_lookback_and_propagates_null_stock(
    report,
):
    assert report(analysis.stock_cover, by="product_id") == [
        (1, 10, 3, 12, D("23.33"), 2),
        (2, None, 2, 2, None, None),
    ]


def test_class_a_ends_at_exactly_eighty_percent(report):
    assert report(analysis.product_abc_classes, by="revenue_rank") == [
        (1, 80, 1, 80, 80, "A"),
        (2, 10, 2, 90, 90, "B"),
        (3, 10, 3, 100, 100, "B"),
    ]


def test_price_periods_use_latest_change_per_day_and_skip_null_prices(report):
    assert report(pricing.price_periods, by="valid_from") == [
        (1, days_ago(70), days_ago(31), 2, 12, False),
        (1, days_ago(30), None, 3, 15, True),
    ]


def test_price_change_impact_includes_effective_date_and_lookback_start(report):
    columns = "price_id units_before units_after revenue_before revenue_after"
    expected = [(1, 4, 0, 50, 0), (2, 4, 0, 50, 0), (3, 0, 2, 0, 30)]
    assert (
        report(pricing.price_change_impact, columns, by="price_id", days=30) == expected
    )


def test_discount_response_fits_slope_in_units_per_discount_point(report):
    assert report(predictions.fit_discount_response) == [
        ("tools", 2, pytest.approx(0.4), 3, 2.5)
    ]


def test_quality_before_after_reports_resolved_and_remaining_issues(report):
    """Order 4 is purged, the orphaned line is removed, and the negative amount of order 7 is unchanged."""
    columns = "check_name checked_before issues_before checked_after issues_after reduction_pct"
    counts_by_check = {
        name: tuple(counts)
        for name, *counts in report(quality.quality_before_after, columns)
    }
    assert counts_by_check["Orphaned Order Items"] == (8, 1, 7, 0, 100)
    assert counts_by_check["Zero Value Orders"] == (9, 1, 8, 1, 0)
    assert counts_by_check["Excessive Discounts"] == (9, 0, 8, 0, None)
