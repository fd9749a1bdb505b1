"""Streaming jobs must produce the same tables regardless of arrival order, micro-batch boundaries and restarts."""

import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, run_sql, collect_rows, run_named_query
from tests.shops import EXTRACTED_AT, generate_edge_case_tables, write_shop, write_table
from tillwork.plans.intake import insert_orders, quarantine_table_name
from tillwork.sources.store import Draft, MissingTableError, open_snapshot
from tillwork.sources.tables import (
    DISCOUNT_REQUESTS,
    ORDER_ITEMS,
    NEW_ORDER_ITEMS,
    NEW_ORDERS,
    ORDERS,
    PRODUCT_CHANGES,
    Table,
)
from tillwork.statements import render_statement
from tillwork.streaming import catalog, lanes, orders, quality, revenue
from tillwork.streaming.runner import STATE_STORE_DEFAULTS, LostBatchError, Pace

NUM_PARTS = 4


@pytest.fixture
def rough_run(spark, tmp_path, store, monkeypatch):
    """Run a job on shuffled edge-case data, injecting failures just before and just after a batch is published."""
    source = tmp_path / "arrivals"
    rows_by_table = generate_edge_case_tables()
    original_publish = Draft.publish

    def fail_before_publish(_):
        raise InterruptedError

    def fail_after_publish(txn):
        original_publish(txn)
        raise InterruptedError

    def write_part(streamed_tables: tuple[Table, ...], part: int) -> None:
        for table in streamed_tables:
            write_table(
                source / f"{table.name}.parquet" / f"{part}.parquet",
                table,
                rows_by_table[table][part::NUM_PARTS],
            )

    def run(job, *streamed_tables: Table):
        for table, rows in rows_by_table.items():
            random.Random(2).shuffle(rows)
            if table not in streamed_tables:
                write_table(source / f"{table.name}.parquet", table, rows)
        write_part(streamed_tables, 0)
        job(spark, str(source), store)
        for part in range(1, NUM_PARTS):
            write_part(streamed_tables, part)
        for failing_publish in (fail_before_publish, fail_after_publish):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(Draft, "publish", failing_publish)
                job(spark, str(source), store, pace=Pace(files_per_batch=1))
        result = job(spark, str(source), store, pace=Pace(files_per_batch=1))
        assert open_snapshot(spark, store).version == NUM_PARTS
        return result

    return run


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (revenue.stream_customer_revenue, [ORDERS]),
        (orders.stream_dedupe_orders, [ORDERS]),
        (orders.stream_order_reconciliation, [ORDERS, ORDER_ITEMS]),
        (catalog.stream_zero_stock_demand, [NEW_ORDER_ITEMS]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_output_is_independent_of_arrival_order_and_restarts(
    rough_run, awkward_extract, job, streamed
):
    assert_results_equal(
        rough_run(job, *streamed), run_named_query(awkward_extract, job.__name__)
    )


def test_monthly_revenue_stores_one_row_per_month_and_customer(
    spark, rough_run, awkward_extract, store
):
    assert_results_equal(
        rough_run(revenue.stream_monthly_revenue, ORDERS),
        run_named_query(awkward_extract, "stream_monthly_revenue"),
    )
    buyers_sql = """
        SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS month FROM shop_orders
        WHERE order_status = 'Delivered' AND customer_id IS NOT NULL
    """
    assert_results_equal(
        open_snapshot(spark, store).read(revenue.MONTHLY_BUYERS),
        run_sql(awkward_extract, buyers_sql),
    )
    assert not (Path(store) / "checkpoints/monthly_revenue/state").exists()


def test_discount_requests_are_processed_or_quarantined_exactly_once(
    spark, rough_run, awkward_extract, store
):
    receipts = rough_run(orders.stream_discount_requests, DISCOUNT_REQUESTS)
    assert_results_equal(
        receipts, run_named_query(awkward_extract, "stream_discount_requests")
    )
    rejected_sql = "SELECT DISTINCT * FROM discount_requests ANTI JOIN shop_orders USING (order_id)"
    assert_results_equal(
        open_snapshot(spark, store).read(quarantine_table_name(DISCOUNT_REQUESTS)),
        run_sql(awkward_extract, rejected_sql),
    )


def test_product_changes_are_upserted_or_quarantined_exactly_once(
    spark, rough_run, awkward_extract, store
):
    products = rough_run(catalog.stream_product_upsert, PRODUCT_CHANGES)
    assert_results_equal(
        products, run_named_query(awkward_extract, "stream_product_upsert")
    )
    rejected_sql = "SELECT DISTINCT * FROM product_changes WHERE product_id IS NULL OR product_name IS NULL"
    assert_results_equal(
        open_snapshot(spark, store).read(quarantine_table_name(PRODUCT_CHANGES)),
        run_sql(awkward_extract, rejected_sql),
    )


def test_failing_orders_are_counted_and_quarantined_exactly_once(
    spark, rough_run, awkward_extract, store
):
    counts = rough_run(quality.stream_quality_monitor, ORDERS)
    assert_results_equal(
        counts, run_named_query(awkward_extract, "stream_quality_monitor")
    )
    failures = (
        open_snapshot(spark, store)
        .read(quality.FAILING_ORDERS)
        .select(F.explode("failed_checks"), "order_id")
    )
    expected_failures = run_sql(
        awkward_extract,
        f"SELECT check_name, row_id FROM ({render_statement('list_quality_offenders')})",
    )
    assert collect_rows(failures) == [
        row
        for row in collect_rows(expected_failures)
        if row[0] in quality.MONITORED_CHECKS
    ]


def test_orders_are_inserted_exactly_once_with_stable_ids(
    spark, rough_run, awkward_extract, store
):
    outcomes = rough_run(orders.stream_order_intake, NEW_ORDERS)
    batch_outcomes = run_named_query(awkward_extract, "insert_orders")
    assert_results_equal(
        outcomes.drop("order_id"), batch_outcomes.drop_columns("order_id")
    )
    assert_results_equal(
        outcomes.select("order_id"), batch_outcomes.select(["order_id"])
    )

    snapshot = open_snapshot(spark, store)
    accepted_orders = outcomes.filter(F.isnull("reject_reason")).select(ORDERS.columns)
    assert_results_equal(
        snapshot.orders,
        open_snapshot(spark, awkward_extract).orders.union(accepted_orders),
    )
    assert (
        open_snapshot(spark, store, version=1)
        .orders.exceptAll(snapshot.orders)
        .isEmpty()
    )
    assert (
        snapshot.read(quarantine_table_name(NEW_ORDERS)).count()
        == outcomes.count() - accepted_orders.count()
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, small_extract, store
):
    revenue.stream_customer_revenue(spark, small_extract, store)
    assert (
        "RocksDB"
        in (Path(store) / "checkpoints/customer_revenue/offsets/0").read_text()
    )
    assert [spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS] == [None] * len(
        STATE_STORE_DEFAULTS
    )


def test_stream_skips_orders_already_inserted_by_batch_job(
    spark, awkward_extract, store
):
    batch_outcomes = insert_orders(spark, awkward_extract, store)
    assert_results_equal(
        orders.stream_order_intake(spark, awkward_extract, store), batch_outcomes
    )
    assert_results_equal(
        open_snapshot(spark, store).orders,
        open_snapshot(spark, store, version=1).orders,
    )


def test_order_keeps_price_from_first_discount_request(spark, tmp_path, store):
    source = str(tmp_path / "source")
    requests_dir = tmp_path / "source" / "discount_requests.parquet"
    for request_id, amount in enumerate([2000, 10]):
        order = {"order_id": 1, "total_amount": Decimal(amount)}
        extract = write_shop(tmp_path / f"extract-{request_id}", {ORDERS: [order]})
        Draft(open_snapshot(spark, extract), source).publish()
        request = {"request_id": request_id, "sent_at": EXTRACTED_AT, "order_id": 1}
        write_table(
            requests_dir / f"{request_id}.parquet", DISCOUNT_REQUESTS, [request]
        )
        receipts = orders.stream_discount_requests(spark, source, store)
    assert collect_rows(receipts.drop("first_requested_at")) == [(1, 2, 2000, 5, 1900)]


def test_zero_stock_alerts_are_unchanged_above_broadcast_threshold(
    spark, awkward_extract, monkeypatch
):
    monkeypatch.setattr(lanes, "BROADCAST_IDS", 0)
    alerts = catalog.stream_zero_stock_demand(spark, awkward_extract)
    assert_results_equal(
        alerts, run_named_query(awkward_extract, "stream_zero_stock_demand")
    )


def test_source_directory_must_exist_but_may_be_empty(spark, tmp_path, store):
    with pytest.raises(MissingTableError):
        orders.stream_dedupe_orders(spark, str(tmp_path), store)
    input_dir = tmp_path / "shop_orders.parquet"
    input_dir.mkdir()
    assert orders.stream_dedupe_orders(spark, str(tmp_path), store).isEmpty()
    write_table(input_dir / "0.parquet", ORDERS, [{"order_id": 1}])
    assert orders.stream_dedupe_orders(spark, str(tmp_path), store).count() == 1


def test_stream_fails_when_target_is_missing_committed_batches(
    spark, empty_extract, tmp_path, store
):
    input_dir = tmp_path / "shop_orders.parquet"
    write_table(input_dir / "0.parquet", ORDERS, [{"order_id": 1}])
    orders.stream_dedupe_orders(spark, str(tmp_path), store)
    Draft(open_snapshot(spark, empty_extract), store).publish()
    write_table(input_dir / "1.parquet", ORDERS, [{"order_id": 2}])
    with pytest.raises(StreamingQueryException, match=LostBatchError.__name__):
        orders.stream_dedupe_orders(spark, str(tmp_path), store)
