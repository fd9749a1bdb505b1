"""Jobs must reject a table if any of its files has a missing column or a type mismatch."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.shops import write_table
from tillwork.plans import loading, quality, reports
from tillwork.sources.store import open_snapshot
from tillwork.sources.tables import (
    NEW_ORDERS,
    ORDERS,
    PRODUCTS,
    QUALITY_LOG,
    STORED_TABLES,
    SchemaMismatchError,
)
from tillwork.streaming import revenue


def write_shop_with_corrupt_file(directory: Path, target_table, corrupt_fn) -> str:
    """Write every table as two files, then apply ``corrupt_fn`` to the second file of ``target_table``."""
    for table in (*STORED_TABLES, NEW_ORDERS):
        for file_number in (1, 2):
            write_table(
                directory / f"{table.name}.parquet" / f"{file_number}.parquet",
                table,
                [{table.key: file_number}],
            )
    path = directory / f"{target_table.name}.parquet" / "2.parquet"
    pq.write_table(corrupt_fn(pq.read_table(path)), path)
    return str(directory)


def test_missing_column_in_one_file_fails_load_report_and_stream(
    spark, tmp_path, store
):
    source = write_shop_with_corrupt_file(
        tmp_path / "extract",
        ORDERS,
        lambda arrow_table: arrow_table.drop_columns("total_amount"),
    )
    args_by_job = {
        loading.load_store: [store],
        reports.monthly_revenue: [],
        revenue.stream_monthly_revenue: [store],
    }
    for job, args in args_by_job.items():
        with pytest.raises(
            SchemaMismatchError,
            match="shop_orders: some of its files lack total_amount$",
        ):
            job(spark, source, *args)
    assert not Path(store).exists()


@pytest.mark.parametrize(
    "table", [PRODUCTS, ORDERS, NEW_ORDERS], ids=lambda table: table.name
)
def test_schema_error_lists_missing_columns_of_any_type(spark, tmp_path, table):
    source = write_shop_with_corrupt_file(
        tmp_path / "an extract",
        table,
        lambda arrow_table: arrow_table.select([table.key]),
    )
    with pytest.raises(SchemaMismatchError, match=", ".join(table.columns[1:])):
        open_snapshot(spark, source).read(table)


def test_files_with_conflicting_types_are_rejected(spark, tmp_path):
    source = write_shop_with_corrupt_file(
        tmp_path,
        ORDERS,
        lambda arrow_table: arrow_table.set_column(0, "order_id", pa.array(["2"])),
    )
    with pytest.raises(SchemaMismatchError, match="different types"):
        open_snapshot(spark, source).verify(ORDERS)


def test_max_date_is_not_treated_as_missing_column(spark, tmp_path):
    source = write_shop_with_corrupt_file(
        tmp_path,
        ORDERS,
        lambda arrow_table: arrow_table.set_column(
            3, "ship_date", pa.array([date.max])
        ),
    )
    assert open_snapshot(spark, source).orders.count() == 2


def test_quality_log_with_missing_column_is_not_rewritten(spark, tmp_path, store):
    source = write_shop_with_corrupt_file(
        tmp_path / "extract",
        QUALITY_LOG,
        lambda arrow_table: arrow_table.drop_columns("severity"),
    )
    for job in (loading.load_store, quality.run_quality_checks):
        with pytest.raises(SchemaMismatchError, match="data_quality_log"):
            job(spark, source, store)
    assert not open_snapshot(spark, store).version
