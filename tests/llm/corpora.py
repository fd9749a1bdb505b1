"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r",
    "a",
    "!!!",
    "ÄÖÜ straße ÉTÉ",
    "日本語のテキスト 😀",
    "a\x00b \x7f",
    "same",
    "same",
]
SYLLABLES = "an ble ea ed en er es ha he in ing ly nd on or ou re sh st th ti".split()
COMMON_WORDS = "the of and to in a is that".split()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own column names, plus one with a dot in its name."""
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in (*names, "a.b"))
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def generate_words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(COMMON_WORDS) if rng.random() < 0.3 else rare_word

    return [generate_word() for _ in range(count)]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    endings = rng.choices([". ", ".\n"], [4, 1], k=n_sentences)
    return "".join(
        " ".join(generate_words(rng, rng.randint(4, 18))).capitalize() + end
        for end in endings
    ).strip()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in get_executed_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
