"""Encode a corpus as SentencePiece token ids and decode it. Both are narrow transformations with no shuffle."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import chunked_udf
from tillwork.llm.unigram import UnigramTokenizer

# Each distinct word is segmented once per chunk, so larger chunks save work.
ENCODING_CHUNK_BYTES = 4 << 20


def encode_texts(documents: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Tokenize each row's full ``text`` and add the ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if decoding the ids reproduces the text. A null text yields null ids and an empty text
    yields an empty list; both count as 0 tokens. Invalid UTF-8 is read as U+FFFD. Control token strings such as
    ``</s>`` are treated as plain text. Rows are encoded independently, and existing output columns are overwritten.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        round_trip = pc.equal(tokenizer.decode(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    encode_udf = chunked_udf(
        encode_batch, "struct<ids:array<int>,round_trip:boolean>", ENCODING_CHUNK_BYTES
    )
    result = F.col("token_ids")
    return documents.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8("text"))
    ).withColumns(
        {
            "token_ids": result["ids"],
            "n_tokens": F.coalesce(F.array_size(result["ids"]), F.lit(0)).cast(
                "bigint"
            ),
            "round_trip": result["round_trip"],
        }
    )


def decode_tokens(encoded: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column, overwriting it if it exists.

    A null list decodes to null. Control ids are skipped, null or unknown ids decode to SentencePiece's unknown text
    (U+2047 with a space on each side), and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    return encoded.withColumn(
        "text", chunked_udf(tokenizer.decode, "string")("token_ids")
    )
