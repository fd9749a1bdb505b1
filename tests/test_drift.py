"""Tests for drift detection against historical baselines, with hand-computed expected values."""

from datetime import timedelta

from tests.comparing import collect_rows
from tests.shops import EXTRACTED_AT, days_ago, write_shop
from tillwork.plans import quality
from tillwork.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, QUALITY_LOG


def test_volume_check_flags_missing_and_doubled_days_but_not_weekly_seasonality(
    spark, tmp_path
):
    counts = {
        age: 10 if days_ago(age).weekday() == 6 else 100 for age in range(1, 400)
    } | {3: 0, 12: 200}
    order_dates = [days_ago(age) for age, count in counts.items() for _ in range(count)]
    source = write_shop(
        tmp_path,
        {
            ORDERS: [
                {"order_id": n, "order_date": day} for n, day in enumerate(order_dates)
            ]
        },
    )
    results = collect_rows(
        quality.check_daily_order_volume(spark, source), ordered=True
    )
    assert len(results) == 399 and {row[-1] for row in results[-7:]} == {None}
    assert [row for row in results[:-7] if row[-1] != "usual"] == [
        (days_ago(3), 0, 100, "low"),
        (days_ago(12), 200, 100, "high"),
    ]


def test_only_failure_rates_above_baseline_from_previous_days_are_regressions(
    spark, tmp_path
):
    # Half of these synthetic customers have no email or phone, and the only product has no category.
    customers = [
        {"customer_id": 1},
        {"customer_id": 2, "email": "made@up.example", "phone": "555-0100"},
    ]
    log_entries = [
        ("Missing Customer Emails", 500, 30),
        ("Missing Customer Phones", 499, 1),
    ]
    log_entries += [
        ("Missing Customer Phones", 900, 31),
        ("Missing Product Categories", 1000, 0),
    ]
    rows_by_table = {
        CUSTOMERS: customers,
        PRODUCTS: [{"product_id": 1}],
        QUALITY_LOG: [
            {
                "log_id": log_id,
                "check_name": name,
                "records_checked": 1000,
                "issues_found": issues,
                "checked_at": EXTRACTED_AT - timedelta(days=age),
            }
            for log_id, (name, issues, age) in enumerate(log_entries)
        ],
    }
    failures = quality.detect_quality_regressions(
        spark, write_shop(tmp_path, rows_by_table)
    ).filter("verdict <> 'passing'")
    assert collect_rows(failures.select("check_name", "verdict")) == [
        ("Missing Customer Emails", "known"),
        ("Missing Customer Phones", "worse"),
        ("Missing Product Categories", "new"),
    ]
