"""Tests for the corpus pipeline. All texts and personal data defined here are synthetic."""

import random

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_prose,
    with_conflicting_columns,
)
from tillwork.llm.queries import read_table
from tillwork.llm.tokens import decode_tokens
from tillwork.llm.unigram import load_tokenizer

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"


def write_corpus(spark, corpus_dir, texts, labels, benchmark_items):
    documents = [(doc_id, text, None, len(text)) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(16)
    clean = [generate_prose(rng, 25) for _ in range(60)]
    low_quality = [text.upper().replace(" ", "!! ") for text in clean[:30]]
    benchmark_text = generate_prose(rng, 2)
    card = "4111111111111111"
    texts = [
        *clean,
        *low_quality,
        clean[0],
        clean[1].replace("\n", " \n"),
        f"{generate_prose(rng, 25)} {benchmark_text}",
    ]
    texts.append(f"{generate_prose(rng, 25)} Paid with {card}.")
    labels = [
        (doc_id, int(doc_id < len(clean))) for doc_id in range(len(clean + low_quality))
    ]

    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, labels, [(1, benchmark_text)])
    )
    decoded = {
        doc_id: row.text
        for doc_id, row in collect_by_id(
            decode_tokens(encoded_df, load_tokenizer())
        ).items()
    }
    pseudonymized_text = decoded.pop(len(texts) - 1)
    assert decoded == dict(enumerate(clean))
    assert (
        card not in pseudonymized_text and pseudonymized_text[:-17] == texts[-1][:-17]
    )


def test_stages_handle_edge_cases_and_preserve_schema(spark, small_extract):
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "1 May 2020", "en", 10)] * 2
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "row",
        "pseudonyms",
        "contamination",
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, small_extract)
        assert result_df.dtypes == docs_df.dtypes, name
        assert all(
            row.n_chars in (None, len(row.text or "")) for row in result_df.collect()
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [], [], [])
    assert (
        corpus_pipeline.run(spark, corpus_dir).collect()
        == read_table(spark, corpus_dir, "documents").collect()
        == []
    )
