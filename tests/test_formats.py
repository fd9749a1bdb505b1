from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparing import assert_results_equal, run_sql, collect_rows
from tillwork.plans.loading import import_tables
from tillwork.sources.formats import TEXT_FORMATS, write_rows
from tillwork.sources.store import MissingTableError, open_snapshot
from tillwork.sources.tables import BUSINESS_TABLES, PRODUCTS, STORED_TABLES

PRODUCT_HEADER = ",".join(PRODUCTS.columns)


def write_products_csv_export(output_dir, products_csv: str) -> str:
    """Write a CSV export with the given products file and header-only files for the other business tables."""
    for table in BUSINESS_TABLES:
        (output_dir / f"{table.name}.csv").write_text(
            products_csv if table is PRODUCTS else ",".join(table.columns)
        )
    return str(output_dir)


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize("file_format", TEXT_FORMATS)
def test_edge_case_rows_round_trip(
    spark, awkward_extract, tmp_path, store, file_format
):
    snapshot = open_snapshot(spark, awkward_extract)
    for table in STORED_TABLES:
        write_rows(
            snapshot.read(table),
            str(tmp_path / f"{table.name}.{file_format}"),
            file_format,
        )
    import_tables(spark, str(tmp_path), store, file_format)
    for table in STORED_TABLES:
        assert_results_equal(
            open_snapshot(spark, store).read(table),
            run_sql(awkward_extract, f"FROM {table.name}"),
        )


def test_imports_database_csv_export(spark, tmp_path, store):
    product_row = '7,"Rake, 12""","",\\N,9.5,4, Acme ,3,2024-06-01 08:30:00'
    import_tables(
        spark,
        write_products_csv_export(tmp_path, f"{PRODUCT_HEADER}\n{product_row}\n"),
        store,
    )
    assert collect_rows(open_snapshot(spark, store).products) == [
        (
            7,
            'Rake, 12"',
            "",
            None,
            Decimal("9.5"),
            4,
            " Acme ",
            3,
            datetime(2024, 6, 1, 8, 30),
        )
    ]


# These synthetic files are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        f"{PRODUCT_HEADER}\n7,Rake,,,cheap,4,Acme,3,\n",
        PRODUCT_HEADER.replace("unit_price,cost", "cost,unit_price"),
    ],
    ids=["wrong type", "swapped columns"],
)
def test_malformed_export_fails_without_publishing(spark, tmp_path, store, text):
    with pytest.raises(Py4JJavaError, match=r"shop_products\.csv"):
        import_tables(spark, write_products_csv_export(tmp_path, text), store)
    assert not open_snapshot(spark, store).version


def test_export_with_missing_table_raises(spark, tmp_path, store):
    with pytest.raises(MissingTableError, match=r"shop_customers\.json"):
        import_tables(
            spark, write_products_csv_export(tmp_path, PRODUCT_HEADER), store, "json"
        )
