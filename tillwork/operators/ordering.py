"""Exact ranks, running totals and lag values, without sorting a table or a skewed group in one task.

A plain window sends each group to one task. Here the rows are instead range-partitioned by the sort
order into shuffle partitions of about equal size, so a large group spans many partitions. Each
partition (``_slice``) is processed independently, and its carryover from earlier partitions comes from
a table with one row per partition. Only that table is ever collected, broadcast or processed by a single task.

The sort order must be total, so it should end in a unique key. That also distributes rows with tied values.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwork.session import materialize

type Order = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: Order, number: str, out_of: str | None = None
) -> DataFrame:
    """Add a consecutive, 1-based row number as ``number`` and, optionally, the total row count as ``out_of``."""
    partitioned = _range_partition(df, order_by)
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.count("*"), F.max("_position")).collect()
    )

    # Positions are consecutive within a partition, so one offset per partition converts them to row numbers.
    offset_by_partition, row_count = {}, 0
    for partition_id, size, last_position in sorted(partition_stats):
        row_count += size
        offset_by_partition[partition_id] = row_count - last_position
    offsets = [
        offset_by_partition.get(partition_id)
        for partition_id in range(max(offset_by_partition, default=0) + 1)
    ]
    # Encode the offsets as JSON so the plan has one literal instead of thousands of expressions.
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_slice")

    numbered = partitioned.withColumn(number, F.col("_position") + offset).drop(
        "_slice", "_position"
    )
    return (
        numbered.withColumn(out_of, F.lit(row_count).cast("bigint"))
        if out_of
        else numbered
    )


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total per entry of ``totals``, including the current row and treating nulls as 0.

    Totals reset for each group of the ``within`` columns. Null is a valid grouping value.
    """
    partitioned = _range_partition_groups(df, order_by, within)
    group_totals = partitioned.groupBy("_slice", "_group").agg(
        F.max("_position").alias("_position"),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carryover = _get_last_row_per_partition(group_totals, list(totals)).withColumns(
        {name: F.sum(name).over(group_window) for name in totals}
    )
    running_window = _partition_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.zeroifnull(F.sum(value).over(running_window))
        + F.zeroifnull(_inherited(name))
        for name, value in totals.items()
    }
    return (
        _join_carryover(partitioned, carryover)
        .withColumns(running_totals)
        .select(*df.columns, *totals)
    )


def with_previous(
    df: DataFrame, order_by: Order, columns: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the group's previous row, or null for its first row."""
    partitioned = _range_partition_groups(df, order_by, within).withColumn(
        "_values", F.struct(*columns)
    )
    previous = F.coalesce(
        F.lag("_values").over(_partition_window()), _inherited("_values")
    )
    carryover = _get_last_row_per_partition(partitioned, ["_values"])
    return _join_carryover(partitioned, carryover).select(
        *df.columns, previous.alias("previous")
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    # Spark resamples the range bounds on every action, so materialize to keep the partitions stable.
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_columns))


def _range_partition_groups(
    df: DataFrame, order_by: Order, within: Sequence[str]
) -> DataFrame:
    return _range_partition(df, [*within, *order_by]).withColumn(
        "_group", F.struct(*within) if within else F.lit(0)
    )


def _partition_window() -> WindowSpec:
    return Window.partitionBy("_slice", "_group").orderBy("_position")


def _get_last_row_per_partition(
    partitioned: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each partition's last row, since only its last group can continue into the next partition."""
    last_row = F.max_by(F.struct("_group", *columns), "_position")
    return (
        partitioned.groupBy("_slice")
        .agg(last_row.alias("last"))
        .select("_slice", "last.*")
    )


def _join_carryover(partitioned: DataFrame, carryover: DataFrame) -> DataFrame:
    shifted_carryover = carryover.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
        F.struct("*").alias("_inherited"),
    )
    return partitioned.join(F.broadcast(shifted_carryover), "_slice", "left")


def _inherited(name: str) -> Column:
    return F.when(
        F.col("_inherited._group").eqNullSafe(F.col("_group")),
        F.col("_inherited")[name],
    )
