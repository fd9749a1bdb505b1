"""File layouts that speed up lookups through partition pruning and data skipping instead of indexes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwork.functions.dates import format_month
from tillwork.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRICE_HISTORY,
    PRODUCTS,
)

# Any table with an order_date can be partitioned by this column. It is derived on write if missing.
ORDER_MONTH = "order_month"


@dataclass(frozen=True)
class Layout:
    """The partitioning, clustering and sort order of a table's files.

    ``partition_by`` creates a directory per value of a string column. ``spread_by`` range-partitions rows
    across files, so lookups can skip whole files; it ends with the primary key, so a skewed value can
    span multiple files. ``sort_by`` sorts within each file, so lookups can skip row groups and pages.
    """

    partition_by: str | None = None
    spread_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


DEFAULT_LAYOUT = Layout()
LOOKUP_LAYOUTS = {
    CUSTOMERS: Layout(spread_by=["customer_id"], sort_by=["customer_id"]),
    PRODUCTS: Layout(spread_by=["product_id"], sort_by=["product_id"]),
    ORDERS: Layout(
        ORDER_MONTH,
        spread_by=["customer_id", "order_id"],
        sort_by=["customer_id", "order_date"],
    ),
    ORDER_ITEMS: Layout(
        spread_by=["order_id", "order_item_id"], sort_by=["product_id", "order_id"]
    ),
    PRICE_HISTORY: Layout(
        spread_by=["product_id", "price_id"], sort_by=["effective_date", "product_id"]
    ),
}


def write_clustered(
    df: DataFrame, path: str, layout: Layout, divide_by: str | None = None
) -> None:
    """Write ``df`` to ``path`` as Parquet using ``layout``. Fail if the path already exists.

    If given, ``divide_by`` is the top-level partition column, and the layout applies within each of its partitions.
    """
    partition_cols = [column for column in (divide_by, layout.partition_by) if column]
    if layout.partition_by == ORDER_MONTH and ORDER_MONTH not in df.columns:
        df = df.withColumn(ORDER_MONTH, format_month("order_date"))
    if layout.spread_by:
        df = df.repartitionByRange(*partition_cols, *layout.spread_by)
    if layout.sort_by:
        df = df.sortWithinPartitions(*partition_cols, *layout.sort_by)
    df.write.mode("errorifexists").partitionBy(partition_cols).parquet(path)
