from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, run_sql, collect_rows, run_named_query
from tests.shops import (
    EXTRACTED_AT,
    generate_edge_case_tables,
    days_ago,
    write_shop,
    write_table,
)
from tillwork.plans import quality
from tillwork.quality.catalog import CHECKS, select_checks
from tillwork.sources.store import UsedTargetError, open_snapshot
from tillwork.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, QUALITY_LOG
from tillwork.statements import render_statement


@pytest.mark.parametrize("name", [check.name for check in CHECKS])
def test_single_check_matches_its_result_in_full_suite(spark, extract, name):
    expected = run_sql(
        extract,
        f"FROM ({render_statement('evaluate_checks')}) WHERE check_name = '{name}' AND issues_found > 0",
    )
    assert_results_equal(
        quality.evaluate_checks(spark, extract, checks=[name]), expected
    )


def test_unknown_check_is_rejected():
    with pytest.raises(ValueError, match="Missing Socks"):
        select_checks("Missing Data", "Missing Socks")


def test_check_category_appends_failures_without_expiring_log_entries(
    spark, tmp_path, store
):
    old_entry = {
        "log_id": 41,
        "check_name": "Old",
        "checked_at": EXTRACTED_AT - timedelta(days=99),
    }
    customer = {"customer_id": 1, "customer_name": "Made Up", "email": " ", "phone": ""}
    source = write_shop(
        tmp_path / "extract", {CUSTOMERS: [customer], QUALITY_LOG: [old_entry]}
    )
    assert quality.check_missing_data(spark, source, store).count() == 4
    log_df = open_snapshot(spark, store).quality_log.select(
        "log_id", "check_name", "issue_details"
    )
    new_entry = (
        42,
        "Missing Customer Phones",
        "1 customers have missing phone numbers",
    )
    assert collect_rows(log_df) == [(41, "Old", None), new_entry]


def test_quality_log_is_created_if_missing(spark, tmp_path, store):
    write_table(
        tmp_path / "shop_orders.parquet",
        ORDERS,
        [{"order_id": 1, "order_status": "Pending"}],
    )
    write_table(tmp_path / "shop_order_items.parquet", ORDER_ITEMS, [])
    quality.check_business_rules(spark, str(tmp_path), store)
    assert collect_rows(
        open_snapshot(spark, store).quality_log.select("log_id", "check_name")
    ) == [(1, "Orders Missing Items")]


def test_quality_checks_log_once_per_run_timestamp(spark, awkward_extract, store):
    for source in (awkward_extract, store):
        log_df = quality.run_quality_checks(spark, source, store)
        assert_results_equal(
            log_df, run_named_query(awkward_extract, "run_quality_checks")
        )
    snapshot = open_snapshot(spark, store)
    assert_results_equal(
        snapshot.read(quality.RUN_SUMMARY), quality.quality_run_summary(spark, store)
    )
    assert_results_equal(
        snapshot.read(quality.SEVERITY_SUMMARY),
        quality.quality_severity_summary(spark, store),
    )
    assert (
        spark.table("latest_quality_report").count()
        == snapshot.read(quality.RUN_SUMMARY).first().total_issues_found
    )
    assert not spark.table("quality_trends").isEmpty()

    next_run_at = EXTRACTED_AT + timedelta(hours=1)
    new_entries_df = quality.run_quality_checks(
        spark, store, store, next_run_at
    ).filter(F.col("checked_at") == next_run_at)
    assert (
        new_entries_df.count()
        == snapshot.read(quality.RESULTS).filter(F.col("issues_found") > 0).count()
    )


def test_violations_are_partitioned_by_check_name(spark, awkward_extract, store):
    violations_df = quality.list_quality_offenders(spark, awkward_extract, store)
    check_name = "Missing/Invalid Ship Dates"
    assert_results_equal(
        open_snapshot(spark, store).read(quality.VIOLATIONS, [check_name]),
        violations_df.filter(F.col("check_name") == check_name),
    )
    partition_dirs = list(Path(store).glob(f"data/{quality.VIOLATIONS}/*/check_name=*"))
    assert len(partition_dirs) == violations_df.select("check_name").distinct().count()


def test_every_order_and_line_is_either_retained_or_quarantined(
    spark, awkward_extract, store
):
    quality.quarantine_bad_orders(spark, awkward_extract, store)
    before = open_snapshot(spark, awkward_extract)
    after = open_snapshot(spark, store)
    quarantined_orders_df, quarantined_lines_df, orphaned_lines_df = map(
        after.read,
        (
            quality.QUARANTINED_ORDERS,
            quality.QUARANTINED_ORDER_ITEMS,
            quality.ORPHANED_ORDER_ITEMS,
        ),
    )
    assert_results_equal(
        after.orders.union(quarantined_orders_df.drop("failed_checks")), before.orders
    )
    assert_results_equal(
        after.lines.union(quarantined_lines_df).union(orphaned_lines_df), before.lines
    )
    assert after.lines.join(after.orders, "order_id", "anti").isEmpty()
    assert quarantined_lines_df.join(
        quarantined_orders_df, "order_id", "anti"
    ).isEmpty()
    assert orphaned_lines_df.join(before.orders, "order_id").isEmpty()


def test_sampled_line_check_estimates_are_within_tolerance_and_deterministic(
    spark, extract
):
    estimates_df = quality.estimate_error_rates(spark, extract)
    within_bounds_sql = f"""
        FROM estimates JOIN ({render_statement("evaluate_checks")}) USING (check_name)
        WHERE records_total = records_checked AND estimated_issues = 10 * issues_sampled
          AND abs(records_sampled - records_checked / 10) <= 1.5 * sqrt(records_checked) + 3
          AND abs(estimated_issues - issues_found) <= 15 * sqrt(issues_found) + 30
    """
    assert run_sql(extract, within_bounds_sql, estimates=estimates_df).num_rows == 3
    assert estimates_df.select("records_sampled").distinct().count() == 1
    assert_results_equal(quality.estimate_error_rates(spark, extract), estimates_df)


def test_quarantine_rerun_preserves_previously_quarantined_orders(
    spark, awkward_extract, store
):
    for source in (awkward_extract, store):
        quarantined_df = quality.quarantine_bad_orders(spark, source, store)
        assert_results_equal(
            quarantined_df, run_named_query(awkward_extract, "quarantine_bad_orders")
        )


def test_check_category_rerun_after_another_returns_own_results_without_logging(
    spark, awkward_extract, store
):
    quality.check_missing_data(spark, awkward_extract, store)
    quality.check_data_consistency(spark, store, store)
    assert_results_equal(
        quality.check_missing_data(spark, store, store),
        run_named_query(awkward_extract, "check_missing_data"),
    )
    assert open_snapshot(spark, store).version == 2


def run_checks_as_of(as_of_date, directory: Path):
    """Filter the edge-case tables to their state on ``as_of_date`` and run the reference checks query on them."""
    tables = generate_edge_case_tables()
    future_order_ids = {
        order["order_id"]
        for order in tables[ORDERS]
        if (order["order_date"] or as_of_date) > as_of_date
    }
    tables[CUSTOMERS] = [
        row
        for row in tables[CUSTOMERS]
        if (row["registration_date"] or as_of_date) <= as_of_date
    ]
    for table in (ORDERS, ORDER_ITEMS):
        tables[table] = [
            row for row in tables[table] if row["order_id"] not in future_order_ids
        ]
    as_of_sql = render_statement("evaluate_checks").replace(
        str(days_ago(7)), str(as_of_date - timedelta(days=7))
    )
    return run_sql(write_shop(directory, tables), as_of_sql)


@pytest.mark.usefixtures("as_if_large", "far_from_utc")
def test_backfill_matches_point_in_time_checks(spark, awkward_extract, tmp_path, store):
    history_df = quality.backfill_quality_history(
        spark, awkward_extract, store, first_day=days_ago(362)
    )
    assert history_df.count() == 363 * len(CHECKS)
    for age in (0, 1, 6, 7, 23, 24, 31, 90, 174, 181, 300, 359, 362):
        actual_df = history_df.filter(F.col("check_date") == days_ago(age)).drop(
            "check_date", "in_log"
        )
        assert_results_equal(
            actual_df,
            run_checks_as_of(days_ago(age), tmp_path / str(age)).select(
                actual_df.columns
            ),
        )

    log_entries = collect_rows(
        open_snapshot(spark, store).quality_log.select(
            "checked_at", "check_name", "log_id"
        )
    )
    expected = collect_rows(
        history_df.filter("in_log").select("check_date", "check_name")
    )
    assert sorted(
        (checked_at.date(), name) for checked_at, name, _ in log_entries
    ) == sorted(expected)
    assert {checked_at.time() for checked_at, *_ in log_entries} == {
        EXTRACTED_AT.time()
    } and min(expected)[0] == days_ago(30)
    assert sorted(log_id for *_, log_id in log_entries) == list(
        range(1, len(log_entries) + 1)
    )


def test_backfill_returns_zeros_for_empty_extract_and_rejects_in_place_overwrite(
    spark, empty_extract, store
):
    history_df = quality.backfill_quality_history(spark, empty_extract, store)
    assert collect_rows(
        history_df.groupBy("records_checked", "issues_found").count()
    ) == [(0, 0, 548 * len(CHECKS))]
    with pytest.raises(UsedTargetError):
        quality.backfill_quality_history(spark, store, store)
