from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_results_equal,
    max_partition_rows,
    run_sql,
    run_named_query,
)
from tests.shops import generate_edge_case_tables, write_shop, write_table
from tillwork.plans import loading
from tillwork.sources.store import MissingTableError, open_snapshot
from tillwork.sources.tables import (
    BUSINESS_TABLES,
    ORDER_ITEMS,
    ORDERS,
    SchemaMismatchError,
)


def get_input_files(df) -> set[str]:
    return {row[0] for row in df.select(F.input_file_name()).distinct().collect()}


def test_load_store_is_idempotent_and_preserves_rows(spark, awkward_extract, store):
    for _ in range(2):
        loading.load_store(spark, awkward_extract, store)
    for table in BUSINESS_TABLES:
        stored_df = open_snapshot(spark, store).read(table)
        assert_results_equal(stored_df, run_sql(awkward_extract, f"FROM {table.name}"))
        assert all(store in path for path in stored_df.inputFiles())


@pytest.mark.usefixtures("as_if_large")
def test_lines_are_range_partitioned_by_order_and_sorted_by_product(
    spark, small_extract, store
):
    loading.load_store(spark, small_extract, store)
    partitions = [
        pq.read_table(path).to_pandas()
        for path in sorted(Path(store).glob(f"data/{ORDER_ITEMS.name}/*/*.parquet"))
    ]
    assert len(partitions) > 1
    assert all(
        previous.order_id.max() <= current.order_id.min()
        for previous, current in pairwise(partitions)
    )
    assert all(
        partition.product_id.dropna().is_monotonic_increasing
        for partition in partitions
    )


def test_reading_one_order_month_prunes_partitions(spark, small_extract, store, capsys):
    loading.load_store(spark, small_extract, store)
    march_df = open_snapshot(spark, store).read(ORDERS, partitions=["2024-03"])
    assert_results_equal(
        march_df,
        run_sql(
            small_extract,
            "FROM shop_orders WHERE strftime(order_date, '%Y-%m') = '2024-03'",
        ),
    )
    march_df.explain("formatted")
    assert (
        "2024-03"
        in capsys.readouterr().out.partition("PartitionFilters")[2].splitlines()[0]
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda orders: orders.drop_columns("ship_mode"),
        lambda orders: orders.set_column(0, "order_id", pa.array([], "int32")),
    ],
    ids=["missing column", "wrong type"],
)
def test_schema_mismatch_publishes_nothing(spark, tmp_path, store, damage):
    source = write_shop(tmp_path / "extract", {})
    path = Path(source) / "shop_orders.parquet"
    pq.write_table(damage(pq.read_table(path)), path)
    with pytest.raises(SchemaMismatchError, match="shop_orders"):
        loading.load_store(spark, source, store)
    assert not Path(store).exists()


def test_missing_table_publishes_nothing(spark, tmp_path, store):
    for table in BUSINESS_TABLES[:-1]:
        write_table(tmp_path / f"{table.name}.parquet", table, [])
    with pytest.raises(MissingTableError, match="pricing_history"):
        loading.load_store(spark, str(tmp_path), store)
    assert not Path(store).exists()


def test_fact_rewrite_overwrites_only_selected_month_partitions(
    spark, awkward_extract, tmp_path, store
):
    before_df = loading.write_order_line_facts(spark, awkward_extract, store)
    tables = generate_edge_case_tables()
    for line in tables[ORDER_ITEMS]:
        line["quantity"] = 77
    updated_source = write_shop(tmp_path / "recounted", tables)

    after_df = loading.write_order_line_facts(
        spark, updated_source, store, months=["2024-06", None]
    )
    is_rewritten = F.col("order_month").isNull() | (F.col("order_month") == "2024-06")
    assert_results_equal(after_df.where(~is_rewritten), before_df.where(~is_rewritten))
    assert_results_equal(
        after_df.where(is_rewritten),
        loading.write_order_line_facts(spark, updated_source).where(is_rewritten),
    )
    assert get_input_files(after_df.where(~is_rewritten)) == get_input_files(
        before_df.where(~is_rewritten)
    )


def test_foreign_key_audit_bounds_partition_size_under_skew(
    spark, tmp_path, small_tasks
):
    """A third of the lines reference the same missing order, and about a tenth have a null order_id."""
    order_ids = [
        -1 if line_id % 3 == 0 else None if line_id % 7 == 0 else line_id % 4000
        for line_id in range(24_000)
    ]
    tables = {
        ORDERS: [{"order_id": order_id} for order_id in range(1000)],
        ORDER_ITEMS: [
            {"order_item_id": line_id, "order_id": order_id}
            for line_id, order_id in enumerate(order_ids)
        ],
    }
    extract = write_shop(tmp_path / "extract", tables)
    violations_df = loading.constraint_violations(spark, extract)
    assert_results_equal(
        violations_df, run_named_query(extract, "constraint_violations")
    )
    assert max_partition_rows(violations_df) < 2 * small_tasks
