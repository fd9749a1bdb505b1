"""Diff two snapshots of a table to audit what a job changed or would change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import (
    all_matching_labels,
    is_distinct_from,
    first_matching_label,
)
from tillwork.sources.tables import Table


def diff_table(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Return one record per ``inserted`` or ``deleted`` row and per ``updated`` value, with values cast to strings.

    Values are compared in their native types, so widening a column isn't reported as a change. The table's
    audit timestamp is excluded, since it only reflects changes to the other columns.
    """
    columns = [column for column in table.columns[1:] if column != table.stamp]
    old, new = F.col("old"), F.col("new")

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.col(table.key).alias("row_id"), F.struct(*columns).alias(name)
        )

    def get_string_value(row: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("column_name") == name, row[name].cast("string"))
                for name in columns
            )
        )

    change_type = first_matching_label(
        {"inserted": old.isNull(), "deleted": new.isNull()}, otherwise="updated"
    )
    changed_columns = all_matching_labels(
        {name: is_distinct_from(old[name], new[name]) for name in columns}
    )
    null_placeholder = F.array(F.lit(None).cast("string"))
    return (
        pack_columns(before, "old")
        .join(pack_columns(after, "new"), "row_id", "full")
        .withColumn(
            "column_name",
            F.explode(
                F.when(change_type == "updated", changed_columns).otherwise(
                    null_placeholder
                )
            ),
        )
        .select(
            F.lit(table.name).alias("table_name"),
            "row_id",
            change_type.alias("change"),
            "column_name",
            get_string_value(old).alias("old_value"),
            get_string_value(new).alias("new_value"),
        )
    )
