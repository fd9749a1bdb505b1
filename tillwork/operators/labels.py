"""Normalize labels to a canonical spelling.

Reports and rules match labels exactly, so they silently exclude an order with the lowercase status
``delivered`` or a customer whose ``Gold`` tier has a trailing space.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import first_matching_label
from tillwork.functions.statuses import STATUSES
from tillwork.functions.text import normalize_label
from tillwork.operators.customers import TIERS
from tillwork.operators.joins import lookup_join
from tillwork.sources.tables import CUSTOMERS, ORDERS, Table

# Each table's label columns, with the canonical spellings that business rules depend on.
LABEL_COLUMNS: Mapping[Table, Mapping[str, Sequence[str]]] = {
    CUSTOMERS: {"customer_segment": (), "loyalty_tier": TIERS},
    ORDERS: {"ship_mode": (), "order_status": STATUSES},
}


def find_variants(df: DataFrame, table: Table) -> DataFrame:
    """List each ``spelling`` that differs from its ``label`` in case or surrounding spaces, per ``column_name``.

    The canonical label comes from `LABEL_COLUMNS`. If none is defined, it is the most common
    spelling, trimmed, with ties broken by sort order. Blank values are ignored.
    """
    columns = LABEL_COLUMNS[table]
    spellings = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("meaning", normalize_label(F.col("spelling")))
    )
    predefined = first_matching_label(
        {
            label: (F.col("column_name") == column)
            & (F.col("meaning") == label.lower())
            for column, labels in columns.items()
            for label in labels
        }
    )
    most_common = F.trim(
        F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    )
    labels = spellings.groupBy("column_name", "meaning").agg(
        F.coalesce(predefined, most_common).alias("label")
    )
    return (
        spellings.join(labels, ["column_name", "meaning"])
        .filter(F.col("spelling") != F.col("label"))
        .select(
            F.lit(table.name).alias("table_name"),
            "column_name",
            "spelling",
            "label",
            "row_count",
        )
    )


def normalize_variants(df: DataFrame, table: Table, variants: DataFrame) -> DataFrame:
    """Replace the spellings returned by `find_variants` with their canonical labels."""
    for column in LABEL_COLUMNS[table]:
        corrections = variants.filter(F.col("column_name") == column).select(
            F.col("spelling").alias(column), "label"
        )
        df = (
            lookup_join(df, corrections, column)
            .withColumn(column, F.coalesce("label", column))
            .drop("label")
        )
    return df
