"""Write a corpus as balanced, randomly ordered shards using a two-pass external shuffle.

The first pass partitions rows into buckets that fit in memory, using a seeded hash of their IDs. The second applies
a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniformly random permutation of
the corpus, and each shard is a contiguous range of that permutation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.subsets import split_hot_keys
from tillwork.operators.ordering import with_row_number

BUCKET_BYTES = 32 << 20
RECORD_OVERHEAD = 16
ROWS_PER_BATCH = 1024


def estimate_record_size(text: Column | str) -> Column:
    """Estimate a record's size in bytes as its UTF-8 text length (0 if null) plus a fixed overhead."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + RECORD_OVERHEAD


def write_shuffled_shards(
    documents: DataFrame,
    output_path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows to ``shard=N`` Parquet partitions in the new directory ``output_path`` and read them back.

    Adds or replaces ``shard`` and ``slot`` (the position within the shard), both zero-based and contiguous. Shard row
    counts differ by at most one. The order depends on the rows, ``seed`` and ``bucket_bytes``, not on partitioning.

    Rows with duplicate text or a duplicate or null ``doc_id`` are shuffled like any others and never dropped. Text
    larger than a bucket is not split. With fewer rows than shards, the trailing shards have no partition directory.
    ``documents`` is evaluated more than once, so it must be deterministic.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    total_bytes = documents.agg(F.sum(estimate_record_size("text"))).first()[0] or 0
    num_buckets = max(shards, -(-total_bytes // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "copy"), F.lit(num_buckets)).cast(
        "int"
    )
    bucketed_df = _number_duplicate_ids(documents.drop("shard", "slot")).withColumn(
        "bucket", bucket
    )

    # Per-bucket row counts give each task its offset in the global order.
    counts = np.zeros(num_buckets, np.int64)
    for bucket_id, count in bucketed_df.groupBy("bucket").count().collect():
        counts[bucket_id] = count
    shuffle = partial(
        _shuffle_bucket,
        bucket_starts=np.append(0, np.cumsum(counts)),
        shards=shards,
        seed=seed,
    )
    schema = (
        bucketed_df.select("row")
        .schema.toNullable()
        .add("shard", "integer")
        .add("slot", "long")
    )
    sharded_df = (
        bucketed_df.repartitionById(num_buckets, "bucket")
        .mapInArrow(shuffle, schema)
        .select("row.*", "slot", "shard")
    )

    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path, compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(output_path)


def fisher_yates(size: int, *seeds: int) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``, deterministic for the given ``seeds``."""
    permutation = list(range(size))
    draws = np.random.PCG64([seed % 2**64 for seed in seeds]).random_raw(size).tolist()
    for i in range(size - 1, 0, -1):
        j = draws[i] % (i + 1)
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _number_duplicate_ids(documents: DataFrame) -> DataFrame:
    """Salt duplicate IDs with a row number so that hot keys spread across all buckets."""
    unique_df, duplicates_df = split_hot_keys(
        documents.select("doc_id", F.struct("*").alias("row")), "doc_id", limit=1
    )
    unique_df = unique_df.withColumn("copy", F.lit(0).cast("bigint"))
    if duplicates_df is None:
        return unique_df
    tiebreakers = {
        "content": F.xxhash64(F.to_json("row")),
        "arrival": F.monotonically_increasing_id(),
    }
    return unique_df.unionByName(
        with_row_number(
            duplicates_df.withColumns(tiebreakers), ["doc_id", *tiebreakers], "copy"
        ).drop(*tiebreakers)
    )


def _shuffle_bucket(
    batches: Iterator[pa.RecordBatch], bucket_starts: np.ndarray, shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    table = pa.Table.from_batches(buffered_batches)
    bucket_id = table["bucket"][0].as_py()
    positions = np.arange(bucket_starts[bucket_id], bucket_starts[bucket_id + 1])
    if len(positions) != len(table):
        raise RuntimeError("The rows changed between counting and shuffling them")

    # Input order is nondeterministic, so sort first to ensure that task retries write the same output.
    sorted_indices = pc.sort_indices(
        table, [("doc_id", "ascending"), ("copy", "ascending")]
    ).to_numpy()
    shuffled_indices = sorted_indices[fisher_yates(len(table), seed, bucket_id)]
    rows_per_shard, remainder = divmod(int(bucket_starts[-1]), shards)
    shard_starts = np.arange(shards) * rows_per_shard + np.minimum(
        np.arange(shards), remainder
    )
    shard_ids = np.searchsorted(shard_starts, positions, "right") - 1
    columns = {
        "row": table["row"].take(shuffled_indices),
        "shard": shard_ids.astype(np.int32),
        "slot": positions - shard_starts[shard_ids],
    }
    yield from pa.table(columns).to_batches(ROWS_PER_BATCH)
