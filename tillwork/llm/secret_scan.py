"""Secret scanning using only native Spark expressions.

Three regexes detect well-known credential formats. Other long tokens are scored by two character-level Markov models,
one for random strings and one for ordinary identifiers, and flagged when they are much more likely to be random.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.expressions import (
    collection_literal,
    let,
    regex_matches_with_offsets,
    regex_matches,
)
from tillwork.llm.subsets import bounded_sample


class SecretPattern(NamedTuple):
    """A secret detection rule. The value, in the trailing capture ``group``, must be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int
    min_length: int


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_PATTERN, 2, 6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)
MODEL_KIND = "random"
KINDS = [*(rule.kind for rule in SECRET_PATTERNS), MODEL_KIND]

ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
START, CODES = 0, 128
# Pseudocount that smooths each state's transition probabilities toward the overall character frequencies.
SMOOTHING = 20
MIN_LOG_RATIO = 12.0

MAX_TRAINING_DOCUMENTS, MAX_SAMPLES = 500, 10_000
THREE_WORD_PATTERN = r"\b[a-z]{2,14} [a-z]{2,14} [a-z]{2,14}\b"
# Common identifier words, for corpora that contain little code.
PROGRAMMING_WORDS = """
    abstract access account adapter address application array async attribute background batch block buffer build
    button cache callback category change check child class client column command config connection content context
    controller count create current customer data database debug default delete directory display document download
    element enabled engine error event exception execute export factory field file filter format frame function get
    global graph group handler header helper http image index initialize input instance interface item java job json
    key layout length library list listener load local lock logger manager map maximum memory message method module
    name network node null number object offset option order output package page parameter parser partition path
    policy pool process product project property provider proxy public python query queue reader record remove request
    resource response result retry row schema search security server service session set size source state status
    stream string support system table task test thread timeout type update user utils validate value version view
    widget window with worker wrapper write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log-likelihood ratios (random vs. ordinary), indexed by ``previous code * 128 + next code``."""

    log_ratios: list[float]

    def log_ratio(self, token: Column) -> Column:
        """Return the total log-likelihood ratio of an ASCII token. Positive means more likely random than ordinary."""
        lookup_table = collection_literal(self.log_ratios, "array<double>")
        return F.aggregate(
            _steps(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup_table[transition],
        )


def with_secrets(
    documents: DataFrame, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add or replace ``secrets``, an array of (kind, start, end) spans detected in each row's full ``text``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then `KINDS` order.
    Each rule in `SECRET_PATTERNS` runs independently, so spans of different kinds may overlap. A span covers the full
    match, so an assignment span starts at its keyword. The model adds tokens scoring at least ``min_log_ratio``, except
    those that coincide exactly with a value matched by a rule. Null or empty text yields no secrets. Rows are
    processed independently.
    """
    text = F.coalesce("text", F.lit(""))

    def build_span(
        rank: int, end: Column, length: Column, value_length: Column
    ) -> Column:
        start = (end - length).alias("start")
        return F.struct(
            start,
            F.lit(rank).alias("rank"),
            end.alias("end"),
            value_length.alias("value_length"),
        )

    def find_rule_spans(rank: int, rule: SecretPattern) -> Column:
        def match_to_span(match: Column) -> Column:
            value = F.regexp_extract(match["text"], rule.pattern, rule.group)
            return build_span(
                rank, match["end"], F.length(match["text"]), F.length(value)
            )

        spans = F.transform(
            regex_matches_with_offsets(text, rule.pattern), match_to_span
        )
        return F.filter(spans, lambda span: span["value_length"] >= rule.min_length)

    def unpack_span(packed_span: Column) -> Column:
        length = packed_span % 2**32
        return build_span(
            len(SECRET_PATTERNS), F.shiftright(packed_span, 32), length, length
        )

    def add_model_spans(rule_spans: Column) -> Column:
        # Pack each span into one integer so array_except uses a hash set instead of pairwise comparisons.
        tokens = F.filter(
            regex_matches_with_offsets(text, TOKEN_PATTERN),
            lambda token: model.log_ratio(token["text"]) >= min_log_ratio,
        )
        packed_model_spans = F.transform(
            tokens,
            lambda token: F.shiftleft(token["end"], 32) + F.length(token["text"]),
        )
        packed_rule_spans = F.transform(
            rule_spans, lambda span: F.shiftleft(span["end"], 32) + span["value_length"]
        )
        return F.concat(
            rule_spans,
            F.transform(
                F.array_except(packed_model_spans, packed_rule_spans), unpack_span
            ),
        )

    def label_span(span: Column) -> Column:
        kind = F.lit(KINDS)[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = let(
        F.concat(
            *(find_rule_spans(rank, rule) for rank, rule in enumerate(SECRET_PATTERNS))
        ),
        add_model_spans,
    )
    return documents.withColumn("secrets", F.transform(F.sort_array(spans), label_span))


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train the model on the character transitions in ``samples``, which has a ``token`` and an ``is_random`` label.

    Characters outside `ALPHABET` and rows with nulls are ignored. Only the counts are collected to the driver, one per
    class and character pair. A class with no samples falls back to a uniform character distribution.
    """
    token = F.regexp_replace("token", f"[^{ALPHABET}]", "")
    transitions = samples.select("is_random", F.explode(_steps(token)).alias("step"))
    counts = transitions.groupBy("is_random", "step").count().collect()
    random_logp, ordinary_logp = (
        _log_probabilities(
            {transition: n for label, transition, n in counts if label is target}
        )
        for target in (True, False)
    )
    return SecretModel(
        [
            round(random_logp[i] - ordinary_logp[i], 3) if i in random_logp else 0
            for i in range(CODES**2)
        ]
    )


def generate_labelled_samples(
    documents: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_samples: int = MAX_SAMPLES,
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus, up to ``max_samples`` from each of three sources.

    Negative samples are identifiers in common naming styles, built from the words of up to ``max_documents`` documents
    and from `PROGRAMMING_WORDS`. Positive samples are hashes in encodings commonly used for keys.
    """
    sampled_docs = bounded_sample(
        documents.select("doc_id", "text"), max_documents, "doc_id"
    )
    phrases = sampled_docs.select(
        F.explode(regex_matches(F.col("text"), THREE_WORD_PATTERN)).alias("phrase")
    )
    corpus_phrases = phrases.distinct().orderBy(F.xxhash64("phrase")).limit(max_samples)

    ids_df = documents.sparkSession.range(max_samples)
    vocabulary = collection_literal(PROGRAMMING_WORDS, "array<string>")
    code_phrases = ids_df.select(
        F.concat_ws(
            " ", *(_choose_by_hash(vocabulary, "id", F.lit(n)) for n in range(3))
        )
    )
    negative_samples = corpus_phrases.union(code_phrases).select(
        _generate_identifier(F.col("phrase")), F.lit(False)
    )
    return negative_samples.union(
        ids_df.select(_generate_random_string(F.col("id")), F.lit(True))
    ).toDF("token", "is_random")


def _steps(token: Column) -> Column:
    def encode_transitions(codes: Column) -> Column:
        prev_codes = F.slice(F.array_prepend(codes, START), 1, F.size(codes))
        return F.zip_with(
            prev_codes, codes, lambda prev_code, code: prev_code * CODES + code
        )

    return let(
        F.transform(
            F.array_remove(F.split(token, ""), ""), lambda character: F.ascii(character)
        ),
        encode_transitions,
    )


def _log_probabilities(counts: dict[int, int]) -> dict[int, float]:
    codes = list(ALPHABET.encode())
    out_counts = Counter()
    in_counts = Counter()
    for transition, count in counts.items():
        out_counts[transition // CODES] += count
        in_counts[transition % CODES] += count
    unigram_probs = {
        code: (in_counts[code] + 1) / (in_counts.total() + len(codes)) for code in codes
    }
    return {
        prev_code * CODES
        + code: math.log(
            (counts.get(prev_code * CODES + code, 0) + SMOOTHING * unigram_probs[code])
            / (out_counts[prev_code] + SMOOTHING)
        )
        for prev_code in (START, *codes)
        for code in codes
    }


def _choose_by_hash(options: Column, *seeds: Column | str) -> Column:
    return let(
        options, lambda choices: choices[F.pmod(F.xxhash64(*seeds), F.size(choices))]
    )


def _generate_identifier(phrase: Column) -> Column:
    pascal_case = F.replace(F.initcap(phrase), F.lit(" "))
    camel_case = F.concat(F.substring(phrase, 1, 1), F.substr(pascal_case, F.lit(2)))
    lowercase_styles = [
        F.replace(phrase, F.lit(" "), F.lit(separator))
        for separator in ("", "_", "-", "/")
    ]
    title_case_path = F.replace(F.initcap(phrase), F.lit(" "), F.lit("/"))
    styles = F.array(
        pascal_case,
        camel_case,
        *lowercase_styles,
        *map(F.upper, lowercase_styles[:2]),
        title_case_path,
    )
    number = F.pmod(F.hash(phrase), F.lit(2100))
    suffixes = F.array(
        *[F.lit("")] * 9,
        *(F.concat(F.lit(separator), number) for separator in ("", "_", "-")),
    )
    return F.concat(
        _choose_by_hash(styles, phrase, F.lit("style")),
        _choose_by_hash(suffixes, phrase, F.lit("ending")),
    )


def _generate_random_string(seed: Column) -> Column:
    hex_digest = F.sha2(seed.cast("string"), 256)
    base64_digest = F.base64(F.unhex(hex_digest))
    alnum = F.regexp_replace(base64_digest, "[+/=]", "")
    url_safe = F.translate(base64_digest, "+/", "-_")
    styles = [
        hex_digest,
        F.upper(hex_digest),
        base64_digest,
        url_safe,
        alnum,
        F.upper(alnum),
        F.lower(alnum),
    ]
    return F.substring(_choose_by_hash(F.array(*styles), seed), 1, 32)
