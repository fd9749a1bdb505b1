import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tillwork.llm import unigram
from tillwork.llm.double_array import BARRIER, DoubleArrayTrie
from tillwork.llm.queries import read_table, tokenized_documents
from tillwork.llm.tokens import decode_tokens, encode_texts
from tillwork.llm.unigram import DEFAULT_MODEL, load_tokenizer

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPECIAL_PIECES = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
BYTE_PIECES = [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]


def write_unigram_model(path, pieces):
    """Write (piece, score, type) tuples as a unigram model protobuf with normalization disabled."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in pieces
    )
    trainer_spec = b"\x18\x01\x98\x02" + bytes([BYTE_PIECES[0] in pieces])
    normalizer_spec = encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )
    return str(path)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.binary(min_size=1, max_size=5), unique=True), st.binary(max_size=20))
def test_trie_finds_every_key_at_every_offset(keys, noise):
    text = noise + b"".join(keys)
    trie = DoubleArrayTrie({key: key_id for key_id, key in enumerate(keys)})
    prefix_matches = trie.prefixes(np.array([*text, BARRIER]), np.arange(len(text)))
    actual = {
        (start, key_id)
        for _, starts, key_ids in prefix_matches
        for start, key_id in zip(starts, key_ids)
    }
    assert actual == {
        (i, key_id)
        for i in range(len(text))
        for key_id, key in enumerate(keys)
        if text.startswith(key, i)
    }


def test_encoding_prefers_best_path_to_longest_match_and_can_span_spaces(tmp_path):
    scores = {
        "▁": -2.5,
        "▁ab": -3.0,
        "▁a": -1.5,
        "bc": -1.5,
        "c": -4.0,
        "c▁d": -0.5,
        "d": -5.0,
    }
    pieces = (
        SPECIAL_PIECES
        + BYTE_PIECES
        + [(piece, score, NORMAL) for piece, score in scores.items()]
    )
    small_tokenizer = load_tokenizer(
        write_unigram_model(tmp_path / "small.model", pieces)
    )
    encoded = small_tokenizer.encode(pa.array(["abc é", "abc d"]))
    assert [
        [pieces[token_id][0] for token_id in ids] for ids in encoded.to_pylist()
    ] == [
        ["▁a", "bc", "▁", "<0xC3>", "<0xA9>"],
        ["▁ab", "c▁d"],
    ]


def test_token_ids_match_sentencepiece_on_unigram_model(tokenizer, library, tmp_path):
    first_normal_id = len(SPECIAL_PIECES + BYTE_PIECES)
    # Multiples of 1/1024 sum exactly even in SentencePiece's single precision, so ties break the same way.
    scores = np.round(tokenizer.scores * 1024) / 1024
    pieces = [
        (library.id_to_piece(token_id), scores[token_id], NORMAL)
        for token_id in range(first_normal_id, len(scores))
    ]
    model_file = write_unigram_model(
        tmp_path / "unigram.model", SPECIAL_PIECES + BYTE_PIECES + pieces
    )
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "  two   spaces ",
        "if (x) {\r\n\treturn 𝔁;\r\n}",
        "=" * 70,
        "Привет, мир",
    ]
    texts += [generate_prose(rng, 8) for _ in range(200)]
    texts += [
        "".join(rng.choices("theQX9+/日本語😀", k=5000)),
        generate_prose(rng, 40).replace(" ", ""),
    ]
    expected = SentencePieceProcessor(model_file=model_file).encode(texts)
    assert load_tokenizer(model_file).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.none() | st.text() | st.text(" ▁a\n")))
def test_encode_decode_round_trips_any_text(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_token_ids_do_not_depend_on_lattice_chunk_size(tokenizer, monkeypatch):
    texts = pa.array(
        [generate_prose(random.Random(8), 10), " " * 500, "😀é" * 99, "=" * 333]
    )
    expected = tokenizer.encode(texts)
    monkeypatch.setattr(unigram, "LATTICE_BYTES", 7)
    assert tokenizer.encode(texts) == expected


def test_model_without_byte_pieces_is_rejected(tmp_path):
    with pytest.raises(ValueError, match="byte pieces"):
        load_tokenizer(
            write_unigram_model(
                tmp_path / "plain.model", [*SPECIAL_PIECES, ("a", -1.5, NORMAL)]
            )
        )


def test_encode_decode_round_trips_edge_case_rows(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s> ▁",
        "a" * 70_000,
        generate_prose(random.Random(7), 70_000),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(
            create_documents_df(spark, texts), "token_ids", "n_tokens"
        ),
        tokenizer,
    )
    rows = decode_tokens(encoded_df.drop("text"), tokenizer).collect()
    assert [row.text for row in rows] == texts and all(row.round_trip for row in rows)
    assert [(row.token_ids, row.n_tokens) for row in rows[:2]] == [(None, 0), ([], 0)]
    assert min(rows[len(EDGE_CASE_TEXTS)].token_ids) >= len(SPECIAL_PIECES)
    assert not decode_tokens(
        encode_texts(create_documents_df(spark, []), tokenizer), tokenizer
    ).collect()


def test_handles_control_tokens_invalid_ids_and_malformed_utf8(
    spark, tokenizer, library
):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        ([1, word_id, word_id, 2],),
        ([word_id, None, -1, 99_999],),
        ([lead_byte_id],),
    ]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>"), tokenizer
    )
    assert [row.text for row in decoded_df.collect()] == [
        "the the",
        "the" + " ⁇ " * 3,
        "\ufffd",
    ]
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61C3")).cast("string").alias("text")
    )
    assert (
        library.decode(encode_texts(malformed_df, tokenizer).first().token_ids)
        == "a\ufffd"
    )


def test_sentencepiece_decodes_tokenized_documents_to_original_text(
    spark, extract, library
):
    result_df = tokenized_documents(spark, extract)
    encoded = collect_by_id(result_df)
    for row in read_table(spark, extract, "documents").collect():
        assert library.decode(encoded[row.doc_id].token_ids) == row.text
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
