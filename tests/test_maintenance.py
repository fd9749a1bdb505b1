"""Tests for maintenance job output, recovery after interruption and idempotency."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, collect_rows, run_named_query
from tests.shops import EXTRACT_DATE, EXTRACTED_AT, days_ago, write_shop
from tillwork.operators import cleanup as steps
from tillwork.operators.customers import revenue_after_deletions
from tillwork.plans import (
    cleanup,
    discounts,
    intake,
    loading,
    nightly,
    pricing,
    quality,
    reports,
    standardize,
)
from tillwork.sources.store import open_snapshot
from tillwork.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS

TOMORROW = EXTRACTED_AT + timedelta(days=1)


def stop(*_, **__):
    raise InterruptedError


def test_cleanup_output_matches_steps_applied_in_sequence(
    spark, awkward_extract, store
):
    cleanup.cleanup_orders(spark, awkward_extract, store, days_threshold=30)
    before = open_snapshot(spark, awkward_extract)
    after = open_snapshot(spark, store)
    orders_df = steps.purge_dead_orders(
        steps.dedupe_orders(before.orders), EXTRACT_DATE, 30
    )
    lines_df = steps.remove_orphan_lines(before.lines, orders_df)
    assert_results_equal(after.lines, lines_df)
    assert_results_equal(
        after.orders, steps.mark_incomplete_orders(orders_df, lines_df)
    )


def test_deleted_orders_are_archived_with_their_reason(spark, awkward_extract, store):
    cleanup.cleanup_orders(spark, awkward_extract, store)
    archived_df = (
        open_snapshot(spark, store)
        .read(cleanup.DELETED_ORDERS_TABLE)
        .where(F.col("action") != steps.DELETE_ORPHAN)
    )
    orders_df = open_snapshot(spark, awkward_extract).orders
    assert_results_equal(
        archived_df.select(ORDERS.columns),
        steps.deleted_orders(orders_df, EXTRACT_DATE),
    )
    preview_df = cleanup.cleanup_preview(spark, awkward_extract).select(
        "row_id", "action", "kept_order_id"
    )
    assert set(
        collect_rows(archived_df.select("order_id", "action", "kept_order_id"))
    ) < set(collect_rows(preview_df))


def test_cleanup_is_idempotent(spark, awkward_extract, store):
    first_run = cleanup.cleanup_orders(spark, awkward_extract, store).first()
    second_run = cleanup.cleanup_orders(spark, store).first()
    assert (
        first_run.duplicates_deleted
        and first_run.dead_orders_deleted
        and first_run.lines_deleted
        and first_run.records_updated
    )
    assert (
        second_run.records_deleted,
        second_run.records_updated,
        second_run.orders_left,
    ) == (0, 0, first_run.orders_left)
    assert cleanup.cleanup_orders(spark, store, store).first() == first_run


def test_cleanup_interrupted_between_table_writes_publishes_nothing(
    spark, awkward_extract, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(steps, "remaining_lines", stop)
        cleanup.cleanup_orders(spark, awkward_extract, store)
    assert not open_snapshot(spark, store).has(ORDERS)
    assert_results_equal(
        cleanup.cleanup_orders(spark, awkward_extract, store),
        run_named_query(awkward_extract, "cleanup_orders"),
    )


def test_incremental_summary_refresh_matches_full_recompute(
    spark, awkward_extract, tmp_path, store
):
    cleaned_store = str(tmp_path / "cleaned")
    cleanup.cleanup_orders(spark, awkward_extract, cleaned_store)
    cleanup.refresh_customer_revenue(spark, awkward_extract, store)
    snapshot = open_snapshot(spark, store)
    refreshed_df = snapshot.read(reports.CUSTOMER_SUMMARY)
    assert_results_equal(
        refreshed_df, reports.customer_revenue_summary(spark, cleaned_store)
    )

    deleted_df = steps.deleted_orders(snapshot.orders, EXTRACT_DATE)
    rerun_df = revenue_after_deletions(
        refreshed_df, snapshot.orders, deleted_df, EXTRACT_DATE
    )
    assert rerun_df.exceptAll(refreshed_df).isEmpty()


def test_standardization_publishes_three_tables_and_is_idempotent(
    spark, awkward_extract, store
):
    for source in (awkward_extract, store):
        assert_results_equal(
            standardize.standardize_data(spark, source, store),
            run_named_query(awkward_extract, "standardize_data"),
        )
    snapshot = open_snapshot(spark, store)
    assert_results_equal(
        snapshot.customers,
        run_named_query(awkward_extract, "standardize_customers").drop_columns(
            "changed"
        ),
    )
    assert_results_equal(
        snapshot.products,
        run_named_query(awkward_extract, "standardize_products").drop_columns(
            "changed"
        ),
    )
    columns = ["order_id", "total_amount"]
    assert_results_equal(
        snapshot.orders.select(columns),
        run_named_query(awkward_extract, "reconcile_order_totals").select(columns),
    )
    assert standardize.standardize_customers(spark, store).where("changed").isEmpty()
    assert standardize.reconcile_order_totals(spark, store).where("changed").isEmpty()


def test_stale_pricing_publishes_summaries_and_registers_view(
    spark, awkward_extract, store
):
    flagged_df = pricing.detect_stale_pricing(spark, awkward_extract, store)
    assert_results_equal(spark.table("stale_pricing"), flagged_df)
    for name in (pricing.STALE_PRICING_SUMMARY, pricing.STALE_PRICING_BY_CATEGORY):
        assert_results_equal(
            open_snapshot(spark, store).read(name),
            run_named_query(awkward_extract, name),
        )


def test_lower_staleness_threshold_flags_prices_to_monitor(spark, awkward_extract):
    flagged_df = pricing.detect_stale_pricing(spark, awkward_extract, stale_days=90)
    ages = (
        flagged_df.where(F.col("recommended_action") == "Medium - Monitor")
        .select("days_since_update")
        .toPandas()
    )
    assert (ages.days_since_update.min(), ages.days_since_update.max()) == (91, 180)


def test_nightly_run_resumed_after_each_stage_matches_uninterrupted_run(
    spark, awkward_extract, tmp_path, store, monkeypatch
):
    baseline_store = str(tmp_path / "unbroken")
    nightly.nightly_maintenance(spark, awkward_extract, baseline_store)
    stages = [
        (cleanup, "clean"),
        (standardize, "standardize_tables"),
        (discounts, "discount"),
        (pricing, "report_stale_prices"),
        (quality, "check_everything"),
    ]
    for active_stage in stages:
        assert not open_snapshot(spark, store).version
        # All other stages raise, so the run only progresses if it skips completed stages.
        with monkeypatch.context() as patch:
            for stage in stages:
                if stage != active_stage:
                    patch.setattr(*stage, stop)
            if active_stage == stages[-1]:
                nightly.nightly_maintenance(spark, awkward_extract, store)
            else:
                with pytest.raises(InterruptedError):
                    nightly.nightly_maintenance(spark, awkward_extract, store)

    resumed = open_snapshot(spark, store)
    expected = open_snapshot(spark, baseline_store)
    summary_tables = {
        cleanup.SUMMARY_TABLE,
        standardize.SUMMARY,
        discounts.RECEIPTS_TABLE,
        pricing.STALE_PRICING,
        quality.RUN_SUMMARY,
    }
    assert summary_tables < set(resumed.files)
    for name in expected.files:
        assert_results_equal(resumed.read(name), expected.read(name))


def test_interrupted_nightly_run_restarts_if_extract_is_replaced(
    spark, tmp_path, store, monkeypatch
):
    source = write_shop(tmp_path / "extract", {ORDERS: [{"order_id": 1}]})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(standardize, "standardize_tables", stop)
        nightly.nightly_maintenance(spark, source, store)
    write_shop(tmp_path / "extract", {ORDERS: [{"order_id": 2}]})
    assert collect_rows(
        nightly.nightly_maintenance(spark, source, store).select("order_id")
    ) == [(2,)]


def test_consecutive_nightly_runs_apply_discounts_exactly_once(
    spark, small_extract, store
):
    first_run_df = nightly.nightly_maintenance(spark, small_extract, store)
    nightly.nightly_maintenance(spark, store, store)
    assert open_snapshot(spark, store).version == 1

    second_run_df = nightly.nightly_maintenance(spark, store, store, now=TOMORROW)
    same_discount_df = second_run_df.join(
        first_run_df.withColumnRenamed("total_amount", "before"),
        ["order_id", "discount_percent"],
    )
    assert same_discount_df.count() > 0.99 * second_run_df.count()
    assert same_discount_df.where(~F.equal_null("total_amount", "before")).isEmpty()


def test_nightly_run_preserves_store_partitioning(spark, awkward_extract, store):
    loading.load_store(spark, awkward_extract, store)
    orders_df = nightly.nightly_maintenance(spark, store, store)
    assert_results_equal(
        orders_df, run_named_query(awkward_extract, "nightly_maintenance")
    )
    june_df = orders_df.where(F.col("order_date").between("2024-06-01", "2024-06-30"))
    assert_results_equal(
        open_snapshot(spark, store).read(ORDERS, partitions=["2024-06"]), june_df
    )


def test_nightly_run_succeeds_without_discount_requests_or_existing_log(spark, store):
    loading.generate_shop(spark, store)
    assert nightly.nightly_maintenance(spark, store, store).count() == 400
    snapshot = open_snapshot(spark, store)
    assert (
        not snapshot.has(discounts.RECEIPTS_TABLE)
        and not snapshot.quality_log.isEmpty()
    )


def test_cleanup_with_same_settings_reruns_after_tables_change(
    spark, awkward_extract, store
):
    cleanup.cleanup_orders(spark, awkward_extract, store)
    intake.insert_orders(spark, store, store)
    assert not cleanup.cleanup_preview(spark, store).isEmpty()
    cleanup.cleanup_orders(spark, store, store)
    assert cleanup.cleanup_preview(spark, store).isEmpty()


def test_report_handles_order_total_exceeding_declared_precision(
    spark, tmp_path, store
):
    tables = {
        CUSTOMERS: [{"customer_id": 1, "customer_name": "Made Up"}],
        ORDERS: [{"order_id": 1, "customer_id": 1}],
        ORDER_ITEMS: [
            {"order_item_id": line_id, "order_id": 1, "line_total": Decimal(90_000_000)}
            for line_id in range(3)
        ],
    }
    standardize.standardize_data(spark, write_shop(tmp_path / "extract", tables), store)
    assert (
        reports.customer_revenue_summary(spark, store).first().avg_order_value
        == 270_000_000
    )


def test_cleanup_reuses_line_files_when_no_lines_are_deleted(
    spark, small_extract, store
):
    cleanup.cleanup_orders(spark, small_extract, store)
    cleanup.cleanup_orders(spark, store, store, days_threshold=200)
    first_snapshot, second_snapshot = (
        open_snapshot(spark, store, version) for version in (1, 2)
    )
    assert second_snapshot.files_of(ORDER_ITEMS) == first_snapshot.files_of(ORDER_ITEMS)


def test_cleanup_output_matches_for_store_and_extract_sources(
    spark, awkward_extract, store, tmp_path
):
    loading.load_store(spark, awkward_extract, store)
    baseline_store = str(tmp_path / "plain")
    assert_results_equal(
        cleanup.cleanup_orders(spark, store, store),
        cleanup.cleanup_orders(spark, awkward_extract, baseline_store),
    )
    for table in (ORDERS, ORDER_ITEMS, cleanup.DELETED_ORDERS_TABLE):
        assert_results_equal(
            open_snapshot(spark, store).read(table),
            open_snapshot(spark, baseline_store).read(table),
        )


def test_cleanup_rewrites_only_changed_month_partitions(spark, store, tmp_path):
    orders = [
        (1, 200, "Delivered"),
        (2, 100, "Cancelled"),
        (3, 100, "Delivered"),
        (4, 300, "Failed"),
        (5, None, None),
    ]
    tables = {
        ORDERS: [
            {"order_id": order_id, "order_date": days_ago(age), "order_status": status}
            for order_id, age, status in orders
        ],
        ORDER_ITEMS: [{"order_item_id": 1, "order_id": 99}],
    }
    loading.load_store(spark, write_shop(tmp_path / "extract", tables), store)
    original_files = set(open_snapshot(spark, store).orders.inputFiles())
    summary = cleanup.cleanup_orders(spark, store, store).first()
    assert (
        summary.dead_orders_deleted,
        summary.lines_deleted,
        summary.orders_left,
    ) == (2, 1, 3)

    cleaned = open_snapshot(spark, store)
    assert {
        Path(file).parent.name
        for file in set(cleaned.orders.inputFiles()) - original_files
    } == {"order_month=2024-03"}
    assert collect_rows(cleaned.orders.select("order_id")) == [(1,), (3,), (5,)]
    cleanup.cleanup_orders(spark, store, store, days_threshold=30)
    assert open_snapshot(spark, store).files_of(ORDERS) == cleaned.files_of(ORDERS)
