import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tillwork.llm.additive_model import BoostingParams, fit_additive_model
from tillwork.llm.quality import drop_low_quality, quality_score, train_quality_model
from tillwork.llm.queries import is_held_out, quality_scores, read_table
from tillwork.llm.text_features import text_features

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    good_texts = [generate_prose(rng, rng.randint(2, 60)) for _ in range(120)]
    # Synthetic low-quality texts: all uppercase or full of symbols.
    bad_texts = [text.upper().replace(" ", "!! ") for text in good_texts[:30]] + [
        text.replace(" ", "$$ ") for text in good_texts[30:60]
    ]
    labels = [
        (doc_id, int(doc_id < len(good_texts)))
        for doc_id in range(len(good_texts + bad_texts))
    ]
    edge_case_labels = [(None, 1), (0, None), (1, 1), (9999, 0)]
    return train_quality_model(
        create_documents_df(spark, good_texts + bad_texts),
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_text_features_match_hand_computed_values():
    features = text_features(
        pa.array(["go go", "Go go GO go.\n\nGo go GO go.\n#1", None])
    )
    assert not any(values[2] for values in features.values())
    expected = {
        "upper_case_share": 6 / 29,
        "symbol_share": 1 / 29,
        "mean_word_length": 20 / 9,
        "stutter_share": 4 / 9,
        "repeated_word_share": 6 / 9,
        "repeated_triple_share": 2 / 9,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).random((4000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def accuracy(fitted_model):
        return np.mean(
            (fitted_model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    pairwise_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingParams(pairs=1)
    )
    assert (1, 3) in pairwise_model.tables and accuracy(pairwise_model) > 0.95
    assert (
        accuracy(
            fit_additive_model(features[:3000], labels[:3000], BoostingParams(pairs=0))
        )
        < 0.6
    )


def test_held_out_documents_are_classified_accurately(spark, extract):
    scores = collect_by_id(quality_scores(spark, extract))
    assert len(scores) == read_table(spark, extract, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores.values()
    )
    held_out = [
        label
        for label in read_table(spark, extract, "labels").collect()
        if scores[label.doc_id].held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    scores[row.doc_id].predicted == quality
                    for row in held_out
                    if row.quality == quality
                ]
            )
            >= 0.9
        )


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(
    spark, small_extract, tmp_path
):
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, small_extract, "labels")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    projected_df = read_table(spark, small_extract, "documents").select(
        "doc_id", "text"
    )
    projected_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(quality_scores(spark, str(tmp_path))) == collect_by_id(
        quality_scores(spark, small_extract)
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    long_text = generate_prose(random.Random(3), 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:20_000] + long_text.replace(" ", "$$ "),
    ]
    scores = [
        row[0]
        for row in create_documents_df(spark, texts)
        .select(quality_score("text", model))
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[-2] > 0.5 > scores[-1]


def test_null_and_blank_texts_are_dropped(spark, model):
    blank_df = create_documents_df(spark, [None, "", " ", "\n\t\r"])
    assert [
        row[0] for row in blank_df.select(quality_score("text", model)).collect()
    ] == [0.0] * 4
    assert not drop_low_quality(blank_df, model).collect()


def test_drop_low_quality_preserves_duplicate_rows_and_conflicting_columns(
    spark, model
):
    good_text = generate_prose(random.Random(4), 20)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, good_text.replace(" ", "$$ ")),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"), "score", "quality"
    )
    assert drop_low_quality(documents_df, model).collect() == documents_df.collect()[:3]


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = train_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        create_documents_df(spark, ["a"])
        .select(quality_score("text", untrained_model))
        .first()[0]
        == 0.5
    )
    assert not drop_low_quality(
        create_documents_df(spark, []), untrained_model
    ).collect()


def test_training_respects_max_rows(spark):
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(500)], LABELS_SCHEMA
    )
    fitted_model = train_quality_model(
        create_documents_df(spark, ["text"] * 500), labels_df, max_rows=10
    )
    assert fitted_model.intercept == pytest.approx(np.log(10.25 / 0.25))
