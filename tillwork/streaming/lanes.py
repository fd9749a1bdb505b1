"""Key salting for stateful streams, where adaptive query execution is disabled and can't handle skew.

A row's salt (the ``_lane`` column) is derived from its input partition id. Shuffling by key and salt spreads
a hot key's rows across many tasks. The salt value never affects the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.session import staged

# Maximum number of ids to broadcast. Larger sets are replicated per salt bucket and joined with a shuffle.
BROADCAST_IDS = 1_000_000
NUM_SALT_BUCKETS = 64


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key without a watermark. Duplicates are dropped per salt bucket first to limit skew."""
    prededuped_df = stream_df.withColumn(
        "_lane", F.spark_partition_id() % NUM_SALT_BUCKETS
    ).dropDuplicates([*key, "_lane"])
    return prededuped_df.drop("_lane").dropDuplicates(list(key))


def filter_by_ids(stream_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose key is in ``ids``, a static DataFrame with one column of distinct values."""
    (join_key,), ids = ids.columns, staged(ids)
    if ids.count() <= BROADCAST_IDS:
        return stream_df.join(F.broadcast(ids), join_key)
    replicated_ids_df = ids.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    salted_df = stream_df.withColumn("_lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
    return salted_df.join(replicated_ids_df.hint("merge"), [join_key, "_lane"]).drop(
        "_lane"
    )
