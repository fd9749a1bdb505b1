import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, max_partition_rows
from tests.settings import NO_BROADCAST_CONF, session_settings
from tillwork.operators.joins import (
    flag_matched_keys,
    lookup_join,
    filter_referenced,
    find_duplicate_keys,
    partitioned_lookup_join,
)


@pytest.fixture(params=["bigint", "string"])
def key_type(request) -> str:
    return request.param


@pytest.fixture
def rows(spark, key_type):
    """Return a skewed DataFrame in which a third of the rows share one key and a few have null keys."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, 0).when(row_id % 50 != 1, row_id % 5000).cast(key_type)
    )
    return spark.range(60_000, numPartitions=8).select(
        F.xxhash64(row_id).alias("value"), key.alias("key")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_regular_join(spark, rows, key_type, how):
    key = F.nullif("id", F.lit(7)).cast(key_type)
    lookup_df = spark.range(4000).select(
        key.alias("key"), (F.col("id") * 2).alias("found")
    )
    expected_df = rows.join(lookup_df, "key", how)
    assert_results_equal(
        lookup_join(rows, lookup_df, "key", how).select(expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_partitioned_lookup_matches_lookup_join_and_limits_partition_size(
    spark, rows, key_type, how, small_tasks
):
    key = F.nullif(F.col("id") % 3000, F.lit(7)).cast(key_type)
    lookup_df = spark.range(4000).select(
        key.alias("key"), (F.col("id") * 2).alias("found")
    )
    rows = rows.withColumn("key", F.when(F.col("value") % 4 != 0, F.col("key")))
    result_df = partitioned_lookup_join(rows, lookup_df, "key", "value", how)
    assert_results_equal(result_df, lookup_join(rows, lookup_df, "key", how))
    assert max_partition_rows(result_df) < 2 * small_tasks


def test_duplicate_keys_are_listed_once_regardless_of_skew(
    spark, rows, key_type, small_tasks
):
    rows = rows.union(spark.range(4000, 6000).select("id", F.col("id").cast(key_type)))
    assert_results_equal(
        find_duplicate_keys(rows, "key"),
        rows.groupBy("key").count().dropna().filter("count > 1").select("key"),
    )


def test_null_keys_are_flagged_as_unmatched(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key long")
    lookup_df = spark.createDataFrame([(1,), (None,)], "key long")
    assert dict(flag_matched_keys(df, lookup_df, "key", "known").collect()) == {
        1: True,
        2: False,
        None: False,
    }


def test_filter_referenced_returns_each_matched_row_once(spark):
    df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "key long")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key long, label string"
    )
    assert filter_referenced(lookup_df, df, "key").collect() == [(1, "a")]


def test_lookup_join_splits_skewed_partition_when_regular_join_does_not(
    spark, rows, capsys
):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }

    def uses_skew_join(joined_df) -> bool:
        joined_df.collect()
        joined_df.explain()
        return "skew=true" in capsys.readouterr().out

    with session_settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        key_counts_df = rows.groupBy("key").count()
        assert not uses_skew_join(rows.join(key_counts_df, "key", "left"))
        assert uses_skew_join(lookup_join(rows, key_counts_df, "key"))
