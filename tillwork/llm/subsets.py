"""Row selection helpers: bounded samples for fitting, and rows with hot keys or duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup_join
from tillwork.session import staged

SAMPLE_HASH_RANGE = 1 << 53


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key`` hashes. The result is independent of partitioning."""
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(SAMPLE_HASH_RANGE))
    # Pre-filter by hash, otherwise every task would emit its own top ``max_rows`` rows.
    fraction = min(1.0, (2 * max_rows + 50) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * SAMPLE_HASH_RANGE))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def split_hot_keys(
    df: DataFrame, key: str, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows whose ``key`` occurs at most ``limit`` times, and the hot-key rows (None if there are none).

    Null counts as a key. If there are no hot keys, only the key column is scanned and ``df`` is returned unshuffled.
    """
    keyed = df.withColumn("_key", F.struct(key))
    hot_keys = staged(
        keyed.groupBy("_key").count().filter(F.col("count") > limit).select("_key")
    )
    if hot_keys.isEmpty():
        return df, None
    return lookup_join(keyed, hot_keys, "_key", "anti").drop("_key"), lookup_join(
        keyed, hot_keys, "_key", "semi"
    ).drop("_key")


def with_shared_id_links(
    edges: DataFrame, df: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Extend ``edges`` so that all rows sharing an id are connected.

    ``df`` has the columns (id, value). ``nodes`` maps each distinct value to a ``node``, the minimum id with that value.
    """
    id_col, value_col = df.columns
    _, duplicates = split_hot_keys(df, id_col, limit=1)
    return (
        edges
        if duplicates is None
        else edges.union(
            lookup_join(duplicates, nodes, value_col).select(id_col, "node")
        )
    )
