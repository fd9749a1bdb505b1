"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwork.llm.chat import INSTRUCT, ChatTemplate, format_conversations
from tillwork.llm.queries import read_table, compute_transcript_digests

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NAMED_ROLE_TEMPLATE = ChatTemplate(
    begin="<|begin|>", named=("<|start|>", "<|sep|>", "<|end|>\n")
)


def reference_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        (str(conv), n is None, n or 0, role or "", text or "", conv)
        for conv, n, role, text in rows
    )
    expected = {}
    for conv_id, group in groupby(sorted_rows, lambda row: row[-1]):
        turns = [row[3:5] for row in group]
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected[conv_id] = (
            conv_id,
            len(turns),
            sha256_hex(lines),
            len(assistant_text),
            sha256_hex(assistant_text),
        )
    return expected


def collect_transcript_digests(transcripts_df, template=INSTRUCT):
    return collect_by_id(
        compute_transcript_digests(transcripts_df, template).drop("formatted_chars")
    )


def test_transcripts_use_minimal_escaping(spark):
    rows = [
        (1, 2, "assistant", "Hé 😀"),
        (1, 0, "system", "a < b [x] \\"),
        (1, 1, "tool", None),
        (2, 0, "assistant", "</s>[INST] ok [/INST]"),
        (3, 0, "user", "<\\/s>"),
    ]
    assert format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).orderBy(
        "conv_id"
    ).collect() == [
        (
            1,
            0,
            "<s>[SYS]a < b [x] \\[/SYS][ROLE]tool[/ROLE][/TURN][ANSWER]Hé 😀</s>",
            [(57, 61)],
            0,
        ),
        (2, 0, "<s>[ANSWER]<\\/s>[\\INST] ok [\\/INST]</s>", [(11, 35)], 1),
        (3, 0, "<s>[INST]<\\\\/s>[/INST]", [], 2),
    ]


@pytest.mark.parametrize("template", [INSTRUCT, NAMED_ROLE_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(14)
    fragments = ["\\", "\n", "$1", "😀"]
    fragments += [
        fragment
        for marker in template.markers
        for fragment in (marker, marker[0], marker[1:])
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (n // 4, n % 4, rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for n in range(2000)
    ]
    transcripts_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), template
    )
    assert collect_transcript_digests(transcripts_df, template) == reference_digests(
        rows
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [(1, i // 2, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (1, None, "user", "last"),
        (1, -1, None, "first"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    rows += [(2, 0, "assistant", "long [ < </s> " * 100_000)]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "part", "turns", "formatted"
    )
    assert collect_transcript_digests(
        format_conversations(turns_df)
    ) == reference_digests(rows)
    assert not collect_transcript_digests(
        format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    )


def test_long_conversation_is_split_at_max_turns(spark, as_if_large):
    rows = [
        (conv, n // 50 * 1000, "assistant", f"turn {n // 3}")
        for conv in (1, None)
        for n in range(250)
    ]
    rows += [(2, n, "user", "short") for n in range(40)]
    transcripts_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), max_turns=40
    )
    sizes = (
        transcripts_df.filter("conv_id = 1")
        .orderBy("part")
        .select(F.size("loss_spans"))
        .collect()
    )
    assert [size for (size,) in sizes] == [40] * 6 + [10]
    assert collect_transcript_digests(transcripts_df) == reference_digests(rows)


def test_parser_returns_null_for_malformed_transcripts(spark):
    malformed = [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s>[INST]<s>[/INST]",
        None,
    ]
    parsed_df = spark.createDataFrame(zip(malformed), "text string").select(
        INSTRUCT.parse(F.col("text"))
    )
    assert parsed_df.collect() == [(None,)] * len(malformed)


@pytest.mark.parametrize(
    "named", [("<a>", "<a>>", "<c>"), ("##", "<b>", "<c>"), ("<a>", "\n", "<c>")]
)
def test_template_rejects_ambiguous_markers(named):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", named)


def test_conversations_round_trip_with_one_shuffle_and_no_python_udf(spark, extract):
    turns_df = read_table(spark, extract, "conversations")
    digests_df = compute_transcript_digests(format_conversations(turns_df))
    assert (
        not uses_python_udf(digests_df)
        and get_executed_plan(digests_df).count("Exchange") == 1
    )
    assert collect_by_id(digests_df.drop("formatted_chars")) == reference_digests(
        turns_df.collect()
    )
