"""Corpus jobs that each run one operator, with production settings, over the full tables in a directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.additive_model import AdditiveModel
from tillwork.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    format_conversations,
    extract_trained_text,
)
from tillwork.llm.decontamination import with_contamination
from tillwork.llm.embedding_dedup import embedding_components
from tillwork.llm.licences import train_licence_model, with_licences
from tillwork.llm.pii import pseudonymize
from tillwork.llm.quality import MIN_QUALITY_SCORE, quality_score, train_quality_model
from tillwork.llm.secret_scan import (
    MODEL_KIND,
    SECRET_PATTERNS,
    generate_labelled_samples,
    train_secret_model,
    with_secrets,
)
from tillwork.llm.sharding import estimate_record_size, write_shuffled_shards
from tillwork.llm.simhash import simhash_components
from tillwork.llm.tokens import encode_texts
from tillwork.llm.unigram import load_tokenizer
from tillwork.session import new_scratch_path

NUM_SHARDS = 40
HOLDOUT_MODULUS = 5
# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.tillwork.pseudonym.secret"
# For demos only: anyone can reverse pseudonyms generated with this key.
DEMO_KEY = "tillwork demonstration key"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{table_name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key configured in `PSEUDONYM_KEY_SETTING`, falling back to the publicly known `DEMO_KEY`."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return DEMO_KEY


def is_held_out() -> Column:
    """Return whether the row's ``doc_id`` is in the 20% holdout set used to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def train_corpus_quality_model(
    spark: SparkSession, documents: DataFrame, source: str
) -> AdditiveModel:
    """Train the quality model on the corpus labels, excluding the holdout set."""
    return train_quality_model(
        documents, read_table(spark, source, "labels").filter(~is_held_out())
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the matching benchmark items."""
    contamination_df = with_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination_df.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    documents = read_table(spark, source, "documents")
    score = quality_score("text", train_corpus_quality_model(spark, documents, source))
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with PII replaced, along with the pseudonyms used."""
    pseudonymized_df = pseudonymize(
        read_table(spark, source, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("bigint").alias("n_replaced"),
        "pseudonyms",
    )


def tokenized_documents(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to the original text."""
    encoded_df = encode_texts(
        read_table(spark, source, "documents"), load_tokenizer(model_file)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's confirmed licence families and detected licence notices."""
    documents = read_table(spark, source, "documents")
    return with_licences(documents, train_licence_model(documents)).select(
        "doc_id", "licences", "notices"
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.95 and flag one to keep per component."""
    return embedding_components(read_table(spark, source, "embeddings"))


def shuffled_shards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Write shuffled shards balanced by row count, then read back each document's shard and slot."""
    sharded_df = write_shuffled_shards(
        read_table(spark, source, "documents"),
        target or new_scratch_path(spark),
        shards,
    )
    return sharded_df.select(
        "doc_id",
        estimate_record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents into connected components by linking SimHash fingerprints within Hamming distance 4."""
    components = simhash_components(read_table(spark, source, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document counts and a span digest for regex-detected secrets, plus all regex and model spans."""
    documents = read_table(spark, source, "documents")
    scanned_df = with_secrets(
        documents, train_secret_model(generate_labelled_samples(documents))
    )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in SECRET_PATTERNS),
        F.sha2(
            serialize_spans(
                F.filter("secrets", lambda span: span["kind"] != MODEL_KIND)
            ),
            256,
        ).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Return every conversation as verified training text, with its loss mask."""
    return format_conversations(read_table(spark, source, "conversations"))


def compute_transcript_digests(
    transcripts: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse the output of `format_conversations` and hash each conversation's turns and loss-span text.

    Partial SHA-256 digests can't be merged, so unlike formatting, this aggregates each conversation into one row.
    """
    turns = template.parse(F.col("formatted"))
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    trained_text = extract_trained_text(
        F.col("formatted"), F.col("loss_spans"), template
    )
    parsed_part = F.struct("part", lines.alias("lines"), trained_text.alias("trained"))
    conversations = transcripts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    all_lines = F.flatten("parts.lines")
    all_trained_text = F.array_join("parts.trained", "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_trained_text).cast("bigint").alias("loss_chars"),
        F.sha2(all_trained_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
