"""Join and union helpers that handle key skew."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillwork.session import get_shuffle_partitions, staged

# Target number of rows for each task to sort or group after repartitioning by row count.
ROWS_PER_TASK = 1_000_000
# A key is hot above HOT_SHARE of ROWS_PER_TASK. A key at that threshold has about HOT_SAMPLE_ROWS rows in the sample.
HOT_SHARE, HOT_SAMPLE_ROWS = 0.1, 40
# Lookup tables up to this fraction of ROWS_PER_TASK are left for Spark to broadcast.
BROADCAST_FRACTION = 0.05


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one or a few rows per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Neither holds in the
    common case of joining an aggregate back to its source rows, where the walk-in account or the best
    seller would land in one task. Joining on an expression of the key gives the same result but forces
    dedicated shuffles, so skew join optimization always applies. Spark still broadcasts ``lookup_df``
    when it is below the broadcast threshold.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Null keys never match.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_entry_{key}" for key in (first_key, *other_keys)}
    if isinstance(df.schema[first_key].dataType, LongType):
        # The bitwise complement of an id is still a single long, which Spark hashes and sorts fastest.
        conditions = [F.bitwise_not(first_key) == F.bitwise_not(aliases[first_key])]
    else:
        conditions = [
            F.hash(first_key) == F.hash(aliases[first_key]),
            F.col(first_key) == F.col(aliases[first_key]),
        ]
    conditions += [F.col(key) == F.col(aliases[key]) for key in other_keys]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def repartition_by_row_count(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, which must not be skewed, into enough partitions for ``size`` total rows.

    Spark sizes tasks by compressed bytes, but rows of ids and amounts take ten times as much space when sorted.
    This derives the partition count from the row count instead. Use the same ``size`` for both sides of a join.
    """
    if size <= ROWS_PER_TASK:
        return df
    return df.repartition(
        max(math.ceil(size / ROWS_PER_TASK), get_shuffle_partitions(df.sparkSession)),
        *keys,
    )


def partitioned_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, but use `repartition_by_row_count` to keep task memory bounded as the tables grow.

    Both sides are counted first, so they should be stored or staged. Hot keys are salted by ``row_id``, and their
    lookup rows are replicated for each salt value. Rows with a null key are spread across all partitions.
    """
    lookup_count = lookup_df.count()
    if (
        lookup_count <= BROADCAST_FRACTION * ROWS_PER_TASK
        or (size := lookup_count + df.count()) <= ROWS_PER_TASK
    ):
        return lookup_join(df, lookup_df, on, how)
    hot_keys = F.broadcast(_estimate_hot_keys(df, on))
    num_salts = F.coalesce("_parts", F.lit(1))
    row_hash = F.hash(row_id)
    salt = F.when(F.col(on).isNull(), row_hash).otherwise(F.pmod(row_hash, num_salts))
    salted = df.join(hot_keys, on, "left").withColumn("_part", salt)
    replicated = lookup_df.join(hot_keys, on, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    left, right = (
        repartition_by_row_count(side.drop("_parts"), size, on, "_part")
        for side in (salted, replicated)
    )
    joined = left.join(right, [on, "_part"], how)
    return joined.select(*df.columns, *joined.drop("_part", *df.columns).columns)


def find_duplicate_keys(df: DataFrame, on: str) -> DataFrame:
    """Return the duplicated non-null keys of a stored or staged ``df``, using `repartition_by_row_count`."""
    keys, size = df.select(on).dropna(), df.count()

    def find_duplicates(keys_df: DataFrame) -> DataFrame:
        return (
            repartition_by_row_count(keys_df, size, on)
            .groupBy(on)
            .count()
            .filter(F.col("count") > 1)
            .select(on)
        )

    if size <= ROWS_PER_TASK:
        return find_duplicates(keys)
    # Hot keys are already known to be duplicates, so avoid shuffling their rows into one task.
    hot_keys = _estimate_hot_keys(keys, on).select(on)
    return find_duplicates(keys.join(F.broadcast(hot_keys), on, "anti")).union(hot_keys)


def flag_matched_keys(
    df: DataFrame, lookup_df: DataFrame, on: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose key exists in ``lookup_df``, which must have unique keys."""
    joined = lookup_join(df, lookup_df.select(on, F.lit(True).alias(flag_column)), on)
    return joined.withColumn(flag_column, F.col(flag_column).isNotNull())


def filter_referenced(lookup_df: DataFrame, df: DataFrame, on: str) -> DataFrame:
    """Filter ``lookup_df`` to the rows whose unique key appears in ``df``.

    An outer join can't broadcast its preserved side, so joining even a few rows would shuffle the
    whole lookup table. With this prefilter, the table is only scanned.
    """
    return lookup_df.join(df.select(on).distinct(), on)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _estimate_hot_keys(df: DataFrame, on: str) -> DataFrame:
    """Estimate the hot keys (at most about ten per task) and their salt bucket counts (``_parts``) from a sample."""
    sample = (
        df.select(on)
        .dropna()
        .sample(HOT_SAMPLE_ROWS / (HOT_SHARE * ROWS_PER_TASK), seed=0)
    )
    hot_keys = sample.groupBy(on).count().filter(F.col("count") > HOT_SAMPLE_ROWS)
    return staged(
        hot_keys.select(
            on, F.ceil(F.col("count") / HOT_SAMPLE_ROWS).cast("int").alias("_parts")
        )
    )
