"""All credentials in these tests are fake."""

import hashlib
import math
import random
import re
import string

import pyspark.ml.feature
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwork.llm.queries import document_secrets, read_table
from tillwork.llm.secret_scan import (
    ALPHABET,
    SMOOTHING,
    generate_labelled_samples,
    train_secret_model,
    with_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def plain_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    corpus_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *(generate_prose(rng, 30) for _ in range(60))]
    )
    return train_secret_model(generate_labelled_samples(corpus_df))


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(12)
    parts = ["token", "API_Key", "ſecret", "passwd'", "=", " : ", '"', " ", "😀", "\n"]
    parts += ["abc", "AKIA", "Q7" * 8, "0f" * 6]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        f'token = "{"ab" * 12}"',
        "é token=abcdef " * 20_000,
        "f" * 300_000,
    ]
    rows = with_secrets(create_documents_df(spark, texts), model).collect()
    assert [
        [span for span in row.secrets if span.kind != "random"] for row in rows
    ] == list(map(plain_spans, texts))


def test_log_ratio_matches_hand_computed_value(spark):
    samples = [("ab", True), ("a a", False), (None, True), ("zz", None), ("", True)]
    tiny_model = train_secret_model(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )
    prior = SMOOTHING / (2 + len(ALPHABET))
    expected = math.log((1 + 2 * prior) / (1 + 3 * prior)) + math.log(
        (1 + 2 * prior) / prior
    )
    assert spark.range(1).select(tiny_model.log_ratio(F.lit("ab"))).first()[
        0
    ] == pytest.approx(expected, abs=0.002)


def test_flags_unseen_random_strings_but_not_real_identifiers(spark, model):
    rng = random.Random(13)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters + "-_",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 48)))
        for _ in range(300)
    ]
    identifiers = [
        name
        for namespace in (F, DataFrame, pyspark.ml.feature, pytest)
        for name in dir(namespace)
        if len(name) >= 16
    ]
    flagged = [
        bool(row.secrets)
        for row in with_secrets(
            create_documents_df(spark, keys + identifiers), model
        ).collect()
    ]
    assert len(identifiers) > 100
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys) and sum(
        flagged[len(keys) :]
    ) <= 0.03 * len(identifiers)


def test_model_adds_spans_without_duplicating_rule_matches(spark, model):
    text = "é Bearer x9Kq2LmZ7vTb4RwN8pYc, secret=Zk3Qw8Xv1Nb6Lp0Tj5Hs"
    documents_df = spark.createDataFrame(
        [(None, text)] * 2, "doc_id bigint, text string"
    )
    rows = with_secrets(
        with_conflicting_columns(documents_df, "secrets", "start"), model
    ).collect()
    assert [(row.secrets, row["start"]) for row in rows] == [
        ([("random", 9, 29), ("assign", 31, 58)], "my start")
    ] * 2


def test_assignment_span_covers_full_match_but_min_length_applies_to_value(
    spark, tmp_path
):
    expected = {
        "😀 my_Token = 'abcdef'": (1, 0, 0, "assign:5:20"),
        "password = abcde": (0, 0, 0, ""),
        f"apikey={'0' * 24} secret:AKIA{'A' * 16}": (
            2,
            1,
            1,
            "assign:0:31,hex:7:31,assign:32:59,access:39:59",
        ),
        None: (0, 0, 0, ""),
    }
    create_documents_df(spark, expected).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_id(document_secrets(spark, str(tmp_path)))
    for doc_id, (*counts, serialized_spans) in enumerate(expected.values()):
        assert actual[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_training_and_scanning_handle_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert not with_secrets(
        empty_df, train_secret_model(generate_labelled_samples(empty_df))
    ).collect()


def test_document_secrets_matches_reference_without_python_udf_or_shuffle(
    spark, extract
):
    result_df = document_secrets(spark, extract)
    assert not uses_python_udf(result_df) and "Exchange" not in get_executed_plan(
        result_df
    )
    actual = collect_by_id(result_df)
    for row in read_table(spark, extract, "documents").collect():
        spans = plain_spans(row.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, _, _ in REFERENCE_RULES
        ]
        assert actual[row.doc_id] == (
            row.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
