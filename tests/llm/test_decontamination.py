import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_results_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)
from tillwork.llm.decontamination import drop_contaminated, with_contamination
from tillwork.llm.queries import benchmark_contamination, read_table
from tillwork.llm.wu_manber import PatternSet
from tillwork.statements import render_statement

BENCHMARK_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(texts, items, ngram_size=10):
    """Yield the word count, matched word positions and matched benchmark item ids for each text."""
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                "" if item_id is None else str(item_id)
            )
    widths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        matches = [
            (i, w)
            for w in widths
            for i in range(len(words) - w + 1)
            if tuple(words[i : i + w]) in ngram_index
        ]
        matched_ids = {
            item for i, w in matches for item in ngram_index[tuple(words[i : i + w])]
        }
        yield len(words), sorted(
            {pos for i, w in matches for pos in range(i, i + w)}
        ), sorted(matched_ids)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=1, max_size=80), max_size=8),
    st.lists(st.integers(0, 9), max_size=150),
)
def test_pattern_search_matches_brute_force(patterns, indices):
    text = "".join((patterns + ["a", "b"] * 5)[index] for index in indices)
    lengths = np.array([len(pattern) for pattern in patterns], np.int64)
    pattern_set = PatternSet(
        np.frombuffer("".join(patterns).encode(), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
    )
    expected = [
        (i, n)
        for i in range(len(text))
        for n, pattern in enumerate(patterns)
        if text.startswith(pattern, i)
    ]
    assert (
        sorted(zip(*pattern_set.occurrences(np.frombuffer(text.encode(), np.uint8))))
        == expected
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 250])
def test_edge_cases_match_brute_force_with_single_or_sharded_index(
    spark, max_index_bytes
):
    rng = random.Random(1)
    long_item = generate_words(rng, 30)
    other_item = generate_words(rng, 25)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:18] + other_item)),
        (9, " ".join(other_item)),
        (3, "Straße, ÉTÉ"),
        (4, "same"),
        (4, "same"),
        (None, "日本語のテキスト"),
        (5, None),
        (6, " ?! "),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        ", ".join(long_item).upper(),
        " ".join(long_item[:9]),
        " ".join(long_item[9:18]),
        "x" + " ".join(long_item[:10]),
        " ".join(long_item[:10] + other_item[:10] + ["gap"] + long_item[20:]),
        "straße été samesame",
        "same " * 3000,
        generate_prose(rng, 20_000) + " " + " ".join(other_item[-10:]),
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    rows_by_id = collect_by_id(
        with_contamination(
            create_documents_df(spark, texts).coalesce(1),
            benchmark_df,
            10,
            max_index_bytes,
        )
    )
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        brute_force_contamination(texts, items)
    ):
        actual = rows_by_id[doc_id].contamination
        assert (actual.n_words, actual.n_hit, actual.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for start, end in actual.spans for pos in range(start, end)
        ] == hit_positions


def test_job_matches_brute_force_without_shuffle(spark, extract):
    documents, items = (
        read_table(spark, extract, name).collect()
        for name in ("documents", "benchmark")
    )
    result_df = benchmark_contamination(spark, extract)
    rows_by_id = collect_by_id(result_df)
    for row, (n_words, hit_positions, ids) in zip(
        documents, brute_force_contamination([row.text for row in documents], items)
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert rows_by_id[row.doc_id] == (
            row.doc_id,
            n_words,
            len(hit_positions),
            len(ids),
            digest,
            bool(hit_positions),
        )
    assert any(row.contaminated for row in rows_by_id.values())
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_job_matches_reference_sql(spark, small_extract):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{small_extract}/{name}.parquet").create_view(name)
        expected = conn.sql(
            render_statement("benchmark_contamination")
        ).to_arrow_table()
    assert_results_equal(benchmark_contamination(spark, small_extract), expected)


def test_drop_contaminated_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (None, "also clean"),
        (None, "a leak here"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        "contamination",
        "row",
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, "Leak here")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert clean_df.collect() == [
        row for row in docs_df.collect() if row.text != "a leak here"
    ]


def test_empty_tables(spark):
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_TEXTS),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    ).count() == len(EDGE_CASE_TEXTS)
    assert not with_contamination(
        create_documents_df(spark, []),
        spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA),
    ).collect()
