import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tillwork.llm.queries import read_table, shuffled_shards
from tillwork.llm.sharding import fisher_yates, write_shuffled_shards


def validate_and_collect_shards(sharded_df, shards):
    """Assert that shards are balanced and slots are contiguous, then return the rows ordered by shard and slot."""
    rows = sharded_df.orderBy("shard", "slot").collect()
    sizes = [len(part) for part in np.array_split(range(len(rows)), shards)]
    assert [(row.shard, row.slot) for row in rows] == [
        (shard, slot) for shard in range(shards) for slot in range(sizes[shard])
    ]
    return rows


def test_fisher_yates_permutations_are_uniformly_distributed():
    counts = Counter(tuple(fisher_yates(4, -1, seed)) for seed in range(12_000))
    assert len(counts) == 24 and all(420 < count < 580 for count in counts.values())


def test_order_is_random_and_depends_on_seed_but_not_partitioning(spark, tmp_path):
    documents_df = create_documents_df(spark, [f"text {i % 3}" for i in range(2000)])

    def write_and_collect_ids(dir_name, df, seed):
        sharded_df = write_shuffled_shards(
            df, str(tmp_path / dir_name), 7, seed, bucket_bytes=4000
        )
        return [row.doc_id for row in validate_and_collect_shards(sharded_df, 7)]

    first_ids = write_and_collect_ids("first", documents_df, 1)
    assert sorted(first_ids) == list(range(2000))
    assert (
        abs(np.corrcoef(first_ids, range(2000))[0, 1]) < 0.08
        and 0.45 < np.mean(np.diff(first_ids) > 0) < 0.55
    )
    assert (
        write_and_collect_ids("again", documents_df.repartition(3), 1)
        == first_ids
        != write_and_collect_ids("other", documents_df, 2)
    )
    for file in (tmp_path / "first").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert (
            slots == list(range(slots[0], slots[0] + len(slots))) and len(slots) < 250
        )


def test_writes_edge_case_texts_skewed_and_null_ids_and_conflicting_columns(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "long " * 400_000),
        *[(7, "again")] * 300,
        (None, "x"),
        (None, None),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    documents_df = with_conflicting_columns(
        documents_df, "row", "bucket", "copy", "shard"
    )
    first_rows, second_rows = (
        validate_and_collect_shards(
            write_shuffled_shards(documents_df.repartition(n), f"{tmp_path}/{n}", 6), 6
        )
        for n in (2, 5)
    )
    assert first_rows == second_rows and Counter(
        row[:2] for row in first_rows
    ) == Counter(rows)
    assert {(row["row"], row["bucket"], row["a.b"]) for row in first_rows} == {
        ("my row", "my bucket", "my a.b")
    }


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, store, count):
    assert (
        len(
            validate_and_collect_shards(
                write_shuffled_shards(
                    create_documents_df(spark, ["a"] * count), store, 5
                ),
                5,
            )
        )
        == count
    )


def test_existing_output_path_is_not_overwritten(spark, tmp_path):
    (tmp_path / "mine").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        write_shuffled_shards(create_documents_df(spark, ["a"]), str(tmp_path), 2)
    assert (tmp_path / "mine").read_text() == "kept"


def test_shuffled_shards_round_trips_every_text_across_forty_shards(
    spark, small_extract
):
    actual = {
        row.doc_id: row[1:4]
        for row in validate_and_collect_shards(
            shuffled_shards(spark, small_extract), 40
        )
    }
    texts = {
        doc_id: row.text.encode()
        for doc_id, row in collect_by_id(
            read_table(spark, small_extract, "documents")
        ).items()
    }
    assert actual == {
        doc_id: (len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
