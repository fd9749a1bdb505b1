from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, collect_rows
from tests.shops import write_table
from tillwork.plans import intake, loading, pricing, quality
from tillwork.sources import store as stores
from tillwork.sources.layout import LOOKUP_LAYOUTS, Layout
from tillwork.sources.store import (
    Draft,
    MissingTableError,
    UsedTargetError,
    open_snapshot,
    publishing,
)
from tillwork.sources.tables import DISCOUNT_REQUESTS, ORDERS, SchemaMismatchError


@pytest.fixture
def draft(spark, store):
    """Return a factory that starts a transaction on the store's latest snapshot."""
    return lambda: Draft(open_snapshot(spark, store), store)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value long")


def test_publish_is_atomic_across_tables(spark, store, draft, pairs):
    txn = draft()
    txn.put_all({"first": pairs(("a", 1)), "second": pairs(("b", 2))})
    with pytest.raises(MissingTableError):
        open_snapshot(spark, store).read("first")
    txn.publish()
    assert [
        collect_rows(open_snapshot(spark, store).read(name))
        for name in ("first", "second")
    ] == [[("a", 1)], [("b", 2)]]


def test_earlier_versions_stay_readable(spark, store, draft, pairs):
    for value in range(1, 7):
        txn = draft()
        txn.append("table", pairs(("a", value)))
        assert txn.publish().version == open_snapshot(spark, store).version == value
    assert collect_rows(open_snapshot(spark, store, version=2).read("table")) == [
        ("a", 1),
        ("a", 2),
    ]


def test_second_concurrent_publish_is_rejected(spark, store, draft, pairs):
    first_txn, second_txn = draft(), draft()
    first_txn.put("table", pairs(("a", 1)))
    second_txn.put("table", pairs(("a", 2)))
    first_txn.publish()
    with pytest.raises(FileExistsError):
        second_txn.publish()
    assert collect_rows(open_snapshot(spark, store).read("table")) == [("a", 1)]


def test_unmodified_tables_are_not_copied(spark, small_extract, store):
    extract = open_snapshot(spark, small_extract)
    assert (
        Draft(extract, store).publish().orders.inputFiles()
        == extract.orders.inputFiles()
    )
    assert not (Path(store) / "data").exists()


def test_feed_file_in_store_overrides_loaded_feed(spark, small_extract, store):
    Draft(open_snapshot(spark, small_extract), store).publish()
    write_table(
        Path(store) / "discount_requests.parquet",
        DISCOUNT_REQUESTS,
        [{"request_id": 5}],
    )
    write_table(Path(store) / "shop_orders.parquet", ORDERS, [])
    snapshot = open_snapshot(spark, store)
    assert collect_rows(snapshot.read(DISCOUNT_REQUESTS)) == [(5, None, None)]
    assert not snapshot.orders.isEmpty()


def test_deleted_feed_is_absent_from_snapshot(spark, store, draft):
    feed_path = Path(store) / "discount_requests.parquet"
    write_table(feed_path, DISCOUNT_REQUESTS, [])
    assert draft().publish().has(DISCOUNT_REQUESTS)
    feed_path.unlink()
    assert not open_snapshot(spark, store).has(DISCOUNT_REQUESTS)


def test_merge_upserts_and_deletes_across_compactions(
    spark, store, draft, pairs, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 3)
    batches = [
        {"a": 1, "b": 1, None: 1, "x": -1},
        {"a": 2, None: 2},
        {"b": -1},
        {"c": 3},
        {"b": 4, None: -1},
        {},
    ]
    expected = {}
    for batch in batches:
        txn = draft()
        txn.merge("table", pairs(*batch.items()), ["key"], remove=F.col("value") < 0)
        txn.publish()
        expected = {
            key: value for key, value in (expected | batch).items() if value > 0
        }
        snapshot = open_snapshot(spark, store)
        assert sorted(collect_rows(snapshot.read("table")), key=repr) == sorted(
            expected.items(), key=repr
        )
        assert len(snapshot.files_of("table").folders) <= 3


def test_replace_partitions_preserves_other_partitions(spark, store, draft, pairs):
    txn = draft()
    txn.put(
        "table",
        pairs(("a", 1), ("b", 1), ("c/d", 1), (None, 1)),
        Layout(partition_by="key"),
    )
    txn.publish()
    txn = draft()
    txn.replace_partitions(
        "table", pairs(("a", 2), ("c/d", 2), (None, 2)), ["b", "c/d", None]
    )
    txn.publish()
    snapshot = open_snapshot(spark, store)
    assert set(collect_rows(snapshot.read("table"))) == {
        ("a", 1),
        ("c/d", 2),
        (None, 2),
    }
    assert collect_rows(snapshot.read("table", partitions=[None])) == [(None, 2)]


def test_appends_are_compacted_without_rewriting_first_folder(
    spark, store, draft, pairs, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 3)
    folder_history = []
    for value in range(7):
        txn = draft()
        assert collect_rows(txn.append("table", pairs(("a", value)))) == [("a", value)]
        folder_history.append(list(txn.publish().files_of("table").folders))
    assert collect_rows(open_snapshot(spark, store).read("table")) == [
        ("a", value) for value in range(7)
    ]
    assert all(
        len(folders) <= 3 and folders[0] == folder_history[0][0]
        for folders in folder_history
    )


@pytest.mark.parametrize(
    "layout", [None, LOOKUP_LAYOUTS[ORDERS]], ids=["plain", "by month"]
)
def test_divide_routes_each_row_to_exactly_one_table(
    spark, small_extract, store, layout
):
    is_large = F.col("total_amount") > 100
    is_huge = F.col("total_amount") > 200
    with publishing("job", spark, small_extract, store, reads=[ORDERS]) as txn:
        orders = txn.put(ORDERS, txn.orders, layout)
        txn.divide(
            ORDERS,
            orders.withColumn("note", F.lit("seen")),
            {"large": is_large, "huge": is_huge},
        )
    snapshot = open_snapshot(spark, store)
    assert_results_equal(snapshot.orders, orders.exceptAll(orders.filter(is_large)))
    assert_results_equal(
        snapshot.read("large"),
        orders.filter(is_large).withColumn("note", F.lit("seen")),
    )
    assert snapshot.read("huge").isEmpty()

    with publishing("job", spark, store, store, reads=[ORDERS]) as txn:
        widened_orders = txn.orders.withColumn(
            "total_amount", F.col("total_amount").cast("decimal(20,2)")
        )
        txn.divide(ORDERS, widened_orders, {"large": F.lit(True)})
    snapshot = open_snapshot(spark, store)
    assert snapshot.orders.isEmpty()
    assert collect_rows(snapshot.read("large")) == collect_rows(orders)


def test_failed_or_noop_job_creates_no_version(spark, small_extract, store, pairs):
    Draft(open_snapshot(spark, small_extract), store).publish()
    with pytest.raises(InterruptedError), publishing(
        "job", spark, store, store, reads=[ORDERS]
    ) as txn:
        txn.put("table", pairs(("a", 1)))
        raise InterruptedError
    with publishing("job", spark, store, store, reads=[ORDERS]):
        pass
    assert open_snapshot(spark, store).version == 1


def test_verify_rejects_feed_file_with_wrong_schema(spark, small_extract, store):
    Draft(open_snapshot(spark, small_extract), store).publish()
    write_table(Path(store) / "discount_requests.parquet", ORDERS, [])
    with pytest.raises(
        SchemaMismatchError, match="request_id should be bigint but is missing"
    ):
        open_snapshot(spark, store).verify(DISCOUNT_REQUESTS)


def test_reads_partitioned_extract(spark, small_extract, tmp_path):
    orders = open_snapshot(spark, small_extract).orders
    orders.write.partitionBy("order_status").parquet(
        str(tmp_path / "shop_orders.parquet")
    )
    extract = open_snapshot(spark, str(tmp_path))
    extract.verify(ORDERS)
    assert_results_equal(extract.orders, orders)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (intake.insert_orders, pricing.detect_stale_pricing),
        (quality.check_missing_data, quality.check_business_rules),
    ],
    ids=["rows", "log"],
)
def test_second_job_can_update_target_but_not_roll_it_back(
    spark, small_extract, store, first, second
):
    first(spark, small_extract, store)
    before = open_snapshot(spark, store)
    with pytest.raises(UsedTargetError):
        second(spark, small_extract, store)
    second(spark, store, store)
    with pytest.raises(UsedTargetError):
        first(spark, small_extract, store)

    after = open_snapshot(spark, store)
    assert after.version == 2 and after.orders.count() == before.orders.count()
    assert before.quality_log.exceptAll(after.quality_log).isEmpty()
    assert (
        after.quality_log.count()
        == after.quality_log.select("log_id").distinct().count()
    )


def test_reloading_modified_store_requires_replace(
    spark, small_extract, empty_extract, store
):
    pricing.detect_stale_pricing(spark, small_extract, store)
    with pytest.raises(UsedTargetError):
        loading.load_store(spark, empty_extract, store)
    assert (
        loading.load_store(spark, empty_extract, store, replace=True)
        .first()
        .total_orders
        == 0
    )
