"""Load an extract into a store, and build derived tables and views for SQL users."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.dates import in_months
from tillwork.functions.logic import holds
from tillwork.functions.money import dollars, total
from tillwork.operators import constraints, sales
from tillwork.operators.joins import lookup_join
from tillwork.plans.views import LiveViews
from tillwork.session import run_concurrently
from tillwork.sources import synthetic
from tillwork.sources.files import Folder
from tillwork.sources.formats import read_text_table
from tillwork.sources.layout import LOOKUP_LAYOUTS, ORDER_MONTH, Layout
from tillwork.sources.store import (
    Draft,
    MissingTableError,
    Snapshot,
    open_snapshot,
    publishing,
    begin_transaction,
)
from tillwork.sources.tables import (
    BUSINESS_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRICE_HISTORY,
    PRODUCTS,
    STORED_TABLES,
    Table,
)

LINE_FACTS_TABLE = "order_line_facts"
FACT_TABLE_LAYOUT = Layout(
    ORDER_MONTH,
    spread_by=["product_id", "order_item_id"],
    sort_by=["product_id", "order_date"],
)


def load_store(
    spark: SparkSession, source: str, target: str | None = None, replace: bool = False
) -> DataFrame:
    """Copy the five business tables unchanged into a lookup-optimized store, and return its load summary.

    A missing table or column, a type mismatch or a row count mismatch fails the job before anything is published.
    The quality log is also copied if present. Running the job in place restores the layout of tables
    fragmented by appends. Reloading a store from another source after other jobs have modified it
    requires ``replace``, which overwrites their changes.
    """
    with publishing(
        "load_store", spark, source, target, BUSINESS_TABLES, replace
    ) as draft:
        source_tables = [table for table in STORED_TABLES if draft.has(table)]
        row_counts = run_concurrently(
            spark, *(partial(_load_table, draft, table) for table in source_tables)
        )
    return _build_load_summary(
        draft, counted=dict(zip(source_tables, row_counts, strict=True))
    )


def import_tables(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "csv",
    replace: bool = False,
) -> DataFrame:
    """Load a database export with one ``NAME.csv`` or ``NAME.json`` per table, and return the load summary.

    The five business tables are required; the quality log is optional. As with `load_store`,
    overwriting a modified store requires ``replace``.
    """
    export_dir = Folder(spark, source)
    file_names = {table: f"{table.name}.{file_format}" for table in STORED_TABLES}
    if missing := [
        file_names[table]
        for table in BUSINESS_TABLES
        if not export_dir.holds(file_names[table])
    ]:
        raise MissingTableError(f"{export_dir.uri} has no {', '.join(missing)}")
    draft = begin_transaction(
        "import_tables", Snapshot(spark, export_dir.uri), target, replace
    )

    def import_table(table: Table) -> None:
        df = read_text_table(
            spark, f"{export_dir.uri}/{file_names[table]}", table, file_format
        )
        draft.put(table, df, LOOKUP_LAYOUTS.get(table))

    run_concurrently(
        spark,
        *(
            partial(import_table, table)
            for table, name in file_names.items()
            if export_dir.holds(name)
        ),
    )
    return _build_load_summary(draft.publish())


def get_load_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return one row with the five business tables' row counts and the total order amount across all statuses."""
    return _build_load_summary(open_snapshot(spark, source))


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """List every stored row that violates a declared unique, length or foreign-key constraint."""
    snapshot = open_snapshot(spark, source)
    return constraints.constraint_violations(
        {table: snapshot.read(table) for table in STORED_TABLES if snapshot.has(table)}
    )


def write_order_line_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    months: Sequence[str | None] = (),
) -> DataFrame:
    """Publish a fact table of order lines joined to orders, customers and products, partitioned by order month.

    If ``months`` is given (``yyyy-MM`` values, or None for undated lines), only those partitions of the
    target table are overwritten.
    """
    with publishing(
        "write_order_line_facts",
        spark,
        source,
        target,
        [ORDER_ITEMS, ORDERS, CUSTOMERS, PRODUCTS],
    ) as draft:
        lines, orders = (
            _filter_by_months(draft, months) if months else (draft.lines, draft.orders)
        )
        facts = sales.order_line_facts(lines, orders, draft.customers, draft.products)
        if months:
            draft.link(LINE_FACTS_TABLE, draft.previous.files_of(LINE_FACTS_TABLE))
            draft.replace_partitions(LINE_FACTS_TABLE, facts, months)
        else:
            draft.put(LINE_FACTS_TABLE, facts, FACT_TABLE_LAYOUT)
    return draft.read(LINE_FACTS_TABLE)


def register_views(
    spark: SparkSession, source: str, now: datetime | None = None
) -> LiveViews:
    """Register the source tables and the four standard views for ``spark.sql``, keeping them current until closed."""
    return LiveViews(spark, source, now)


def generate_shop(
    spark: SparkSession, target: str, scale: int = 1, seed: int = 0
) -> DataFrame:
    """Publish and summarize a synthetic dataset with 100 customers, 50 products and 400 orders per unit of scale."""
    draft = begin_transaction(
        "generate_shop", Snapshot(spark, location="generated"), target
    )
    draft.put_all(
        {
            CUSTOMERS: synthetic.generate_customers(spark, range(1, 100 * scale + 1)),
            PRODUCTS: synthetic.generate_products(
                spark, range(1, 50 * scale + 1), seed
            ),
            ORDERS: synthetic.generate_orders(
                spark, [cohort.scaled(scale) for cohort in synthetic.COHORTS], seed
            ),
            PRICE_HISTORY: PRICE_HISTORY.empty(spark),
        }
    )
    draft.put(ORDER_ITEMS, synthetic.generate_lines(draft.orders, draft.products, seed))
    return _build_load_summary(draft.publish())


def generate_order_items(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Generate one synthetic line per order, priced from the catalog, for demos or load tests."""
    snapshot = open_snapshot(spark, source)
    return synthetic.generate_lines(snapshot.orders, snapshot.products, seed)


def _filter_by_months(
    snapshot: Snapshot, months: Sequence[str | None]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines and orders for the given months. Lines with no matching order count as undated."""
    orders = snapshot.orders_of(months)
    if None not in months:
        return (
            lookup_join(snapshot.lines, orders.select("order_id"), "order_id", "semi"),
            orders,
        )
    excluded_orders = snapshot.orders.filter(~holds(in_months("order_date", months)))
    return (
        lookup_join(
            snapshot.lines, excluded_orders.select("order_id"), "order_id", "anti"
        ),
        orders,
    )


def _load_table(draft: Draft, table: Table) -> int:
    """Copy a table and return the written row count. The source count runs concurrently and reads no columns."""
    df = draft.read(table)
    layout = LOOKUP_LAYOUTS.get(table)
    written_count, expected_count = run_concurrently(
        draft.spark, lambda: draft.put(table, df, layout).count(), df.count
    )
    if written_count != expected_count:
        raise RuntimeError(
            f"{table.name}: wrote {written_count} rows instead of {expected_count}"
        )
    return written_count


def _build_load_summary(
    snapshot: Snapshot, counted: Mapping[Table, int] | None = None
) -> DataFrame:
    def row_count(table: Table) -> Column:
        return (
            F.lit(counted[table]).cast("bigint")
            if counted
            else snapshot.read(table).agg(F.count("*")).scalar()
        )

    return snapshot.orders.agg(
        F.count("*").alias("total_orders"), total("total_amount").alias("revenue")
    ).select(
        F.lit("Database Setup Complete!").alias("status"),
        row_count(CUSTOMERS).alias("total_customers"),
        row_count(PRODUCTS).alias("total_products"),
        "total_orders",
        row_count(ORDER_ITEMS).alias("total_order_items"),
        row_count(PRICE_HISTORY).alias("total_price_changes"),
        dollars("revenue").alias("total_revenue"),
    )
