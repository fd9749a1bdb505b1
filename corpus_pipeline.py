"""From raw documents to token ids: filter, deduplicate, decontaminate, pseudonymize and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. Nulls, empty texts and
duplicate rows are handled as documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.decontamination import drop_contaminated
from tillwork.llm.pii import pseudonymize
from tillwork.llm.quality import drop_low_quality
from tillwork.llm.queries import (
    get_pseudonym_key,
    train_corpus_quality_model,
    read_table,
)
from tillwork.llm.simhash import drop_near_duplicates
from tillwork.llm.tokens import encode_texts
from tillwork.llm.unigram import load_tokenizer
from tillwork.session import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, train_corpus_quality_model(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and adjust ``n_chars``, if present, by the change in length."""
    pseudonymized_df = pseudonymize(
        docs.select(F.struct("*").alias("row"), "text"), get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.col("row.n_chars")
            + F.zeroifnull(F.length("text") - F.length("row.text")),
        )
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, with a round-trip decoding check."""
    return encode_texts(docs, load_tokenizer()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = staged(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
