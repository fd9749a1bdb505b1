"""Licence notice detection using only native Spark expressions.

A logistic regression over a paragraph's unigrams and bigrams predicts a licence family or ``unknown``. The probability
of ``unknown`` is calibrated on held-out samples. A prediction is *confirmed* when the paragraph also contains most
of one of that family's templates. The n-grams outside that template are then classified again to detect dual
licences. The model is embedded in the query plan as a literal, so the corpus is scanned once with no shuffle.
"""

from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm import licence_templates as wordings
from tillwork.llm.expressions import collection_literal, let, regex_matches
from tillwork.llm.subsets import bounded_sample
from tillwork.session import staged

UNKNOWN = "unknown"
FAMILIES = sorted({*wordings.NAMES, *wordings.SENTENCES})
CONFIRMATION_THRESHOLD = 0.8
# Alongside another licence, "All rights reserved" is boilerplate rather than a separate notice.
PROPRIETARY_FAMILY = "proprietary"
# Two licence names in one paragraph can share this word, so it is not removed with the first match.
LICENCE_KEYWORD = "license"
EXCLUDED_LOG_ODDS = -100.0

# Split at blank lines and at line breaks that follow the end of a sentence, so hard-wrapped notices stay intact.
PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)\s*+|[ \t\r]*+\n\s*+)"
WORD_PATTERN = r"\p{L}++|\d++"
STOP_WORDS = (
    "a an and are as at be for from in is it of on or that the this to was with".split()
)

MAX_BACKGROUND_DOCUMENTS = 300
MAX_BACKGROUND_PARAGRAPHS = 1500
# Each training text is augmented into several variants with n-gram dropout, so that no single n-gram dominates.
VARIANTS, DROPOUT_PERCENT = 4, 10
HOLDOUT_MODULUS = 5
PENALTY = 1e-4
LASSO_SHARE = 0.3
MAX_ITERATIONS = 60
CALIBRATION_GRID = list(
    product(
        [2 ** (step / 3) for step in range(-6, 7)], [step / 2 for step in range(-8, 9)]
    )
)


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier with per-family coefficients (log-odds relative to ``unknown``) and template n-grams.

    ``slope`` and ``shift`` calibrate the log-odds that a paragraph belongs to any known family (Platt, 1999).
    """

    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, ngrams: Column) -> Column:
        """Return each family's log-odds for an array of distinct n-grams."""
        weights = collection_literal(self.weights, "map<string,array<double>>")
        return F.aggregate(
            F.filter(ngrams, lambda ngram: ngram.isin(list(self.weights))),
            collection_literal(self.intercepts, "array<double>"),
            lambda sums, ngram: F.zip_with(
                sums, weights[ngram], lambda acc, weight: acc + weight
            ),
        )

    def verdicts(self, ngrams: Column, confirmation_threshold: float) -> Column:
        """Return (family, probability, similarity to the closest template) for each family detected in a paragraph.

        The most likely family comes first, unless the paragraph is ``unknown``. Further predictions are appended only
        while all of them are confirmed.
        """

        def update_state(state: Column, prediction: Column) -> Column:
            is_confirmed = prediction["similarity"] >= confirmation_threshold
            is_first = F.size(state["found"]) == 0
            appended = F.array_append(state["found"], prediction.dropFields("rest"))
            predictions = F.when(
                is_confirmed | (is_first & prediction.isNotNull()), appended
            ).otherwise(state["found"])
            return F.struct(
                predictions.alias("found"),
                F.when(is_confirmed, prediction["rest"]).alias("rest"),
            )

        def predict_next(state: Column, _: Column) -> Column:
            detected_families = state["found"]["family"]
            excluded_families = F.when(
                F.size(detected_families) > 0,
                F.array_append(detected_families, PROPRIETARY_FAMILY),
            )
            prediction = self._verdict(
                state["rest"], excluded_families, confirmation_threshold
            )
            return F.when(state["rest"].isNull(), state).otherwise(
                let(prediction, lambda bound: update_state(state, bound))
            )

        empty_predictions = collection_literal(
            [], "array<struct<family:string,probability:double,similarity:double>>"
        )
        initial_state = F.struct(empty_predictions.alias("found"), ngrams.alias("rest"))
        return F.aggregate(
            collection_literal(FAMILIES, "array<string>"), initial_state, predict_next
        )["found"]

    def _verdict(
        self, ngrams: Column, excluded_families: Column, confirmation_threshold: float
    ) -> Column:
        """Return the most likely non-excluded family, with the remaining n-grams in ``rest``, or null if ``unknown``."""
        families = collection_literal(FAMILIES, "array<string>")

        def mask_excluded(odds: Column, family: Column) -> Column:
            return F.when(
                F.array_contains(excluded_families, family), EXCLUDED_LOG_ODDS
            ).otherwise(odds)

        def build_prediction(odds: Column, pooled_odds: Column) -> Column:
            known_probability = _sigmoid(self.slope * pooled_odds + self.shift)
            best_index = F.array_position(odds, F.array_max(odds)) - 1
            templates = collection_literal(
                self.templates, "array<array<array<string>>>"
            )[best_index]
            matched_templates = F.filter(
                templates,
                lambda template: _template_similarity(ngrams, F.array(template))
                >= confirmation_threshold,
            )
            fields = {
                "family": families[best_index],
                "probability": known_probability
                * F.exp(F.array_max(odds) - pooled_odds),
                "similarity": _template_similarity(ngrams, templates),
                "rest": F.array_except(
                    ngrams,
                    F.array_remove(F.flatten(matched_templates), LICENCE_KEYWORD),
                ),
            }
            return F.when(
                known_probability > 0.5,
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )

        masked_odds = F.zip_with(self.log_odds(ngrams), families, mask_excluded)
        return let(
            masked_odds,
            lambda odds: let(
                _pool_log_odds(odds),
                lambda pooled_odds: build_prediction(odds, pooled_odds),
            ),
        )


def with_licences(
    documents: DataFrame,
    model: LicenceModel,
    confirmation_threshold: float = CONFIRMATION_THRESHOLD,
) -> DataFrame:
    """Classify every paragraph of each row's full ``text``, adding or replacing ``notices`` and ``licences``.

    ``notices`` contains (family, probability, similarity, paragraph, confirmed) for each paragraph that isn't
    ``unknown``, with zero-based paragraph indices. ``licences`` contains the confirmed families, sorted. A paragraph
    with several families has one notice for each, most likely first, with ties broken by `FAMILIES` order. A paragraph
    with no word in the model's vocabulary is ``unknown``. Both columns are empty for null or empty text, and rows are
    processed independently.
    """
    vocabulary = sorted({word for ngram in model.weights for word in ngram.split()})

    def classify_words(words: Column) -> Column:
        predictions = model.verdicts(_ngrams(words), confirmation_threshold)
        return F.when(F.exists(words, lambda word: word.isin(vocabulary)), predictions)

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        return F.transform(
            let(_tokenize(paragraph), classify_words),
            lambda prediction: prediction.withField("paragraph", index),
        )

    all_predictions = F.flatten(
        F.array_compact(
            F.transform(
                _split_paragraphs(F.coalesce("text", F.lit(""))), classify_paragraph
            )
        )
    )
    notices = F.transform(
        all_predictions,
        lambda notice: notice.withField(
            "confirmed", notice["similarity"] >= confirmation_threshold
        ),
    )
    families = F.filter("notices", lambda notice: notice["confirmed"])["family"]
    return documents.withColumn("notices", notices).withColumn(
        "licences", F.sort_array(F.array_distinct(families))
    )


def train_licence_model(
    documents: DataFrame,
    max_documents: int = MAX_BACKGROUND_DOCUMENTS,
    max_paragraphs: int = MAX_BACKGROUND_PARAGRAPHS,
) -> LicenceModel:
    """Train on each family's standard notices, with hard negatives and corpus paragraphs as the ``unknown`` class.

    At most ``max_paragraphs`` paragraphs from at most ``max_documents`` documents are sampled by hash, excluding
    those that match a template. The corpus may be empty. One fifth of all samples is held out for calibration.
    """
    spark = documents.sparkSession
    templates = _collect_template_ngrams(spark)
    notices_df = _build_notice_samples(spark)
    vocabulary = sorted(
        row[0] for row in notices_df.select(F.explode("grams")).distinct().collect()
    )
    background_df = _build_background_samples(
        documents, templates, max_documents, max_paragraphs
    )
    samples_df = staged(
        notices_df.unionByName(background_df).withColumn(
            "held_out", F.col("draw") % HOLDOUT_MODULUS == 0
        )
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="grams", outputCol="features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=PENALTY,
        elasticNetParam=LASSO_SHARE,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    # There are only a few thousand samples. One sorted partition fixes the summation order for reproducible weights.
    training_df = (
        samples_df.filter(~F.col("held_out"))
        .coalesce(1)
        .sortWithinPartitions("draw", "label")
    )
    fitted_model = estimator.fit(vectorizer.transform(training_df))

    def subtract_unknown_baseline(values: list[float]) -> list[float]:
        return [round(value - values[-1], 3) for value in values[:-1]]

    coefficients = map(
        subtract_unknown_baseline, fitted_model.coefficientMatrix.toArray().T.tolist()
    )
    weights = {
        ngram: ngram_weights
        for ngram, ngram_weights in zip(vocabulary, coefficients)
        if any(ngram_weights)
    }
    model = LicenceModel(
        subtract_unknown_baseline(fitted_model.interceptVector.toArray().tolist()),
        weights,
        templates,
    )
    return _calibrate(model, samples_df.filter("held_out"))


def _split_paragraphs(text: Column) -> Column:
    return F.split(text, PARAGRAPH_BREAK_PATTERN)


def _tokenize(text: Column) -> Column:
    return regex_matches(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), WORD_PATTERN
    )


def _ngrams(words: Column) -> Column:
    def add_bigrams(unigrams: Column) -> Column:
        bigrams = F.zip_with(
            unigrams,
            F.slice(unigrams, 2, F.size(unigrams)),
            lambda word, next_word: F.concat_ws(" ", word, next_word),
        )
        return F.array_union(unigrams, bigrams)

    return let(F.filter(words, lambda word: ~word.isin(STOP_WORDS)), add_bigrams)


def _text_ngrams(text: Column) -> Column:
    return _ngrams(_tokenize(text))


def _template_similarity(ngrams: Column, templates: Column) -> Column:
    """Return the largest fraction of any template's n-grams contained in ``ngrams``."""
    return F.array_max(
        F.transform(
            templates,
            lambda template: F.size(F.array_intersect(ngrams, template))
            / F.size(template),
        )
    )


def _pool_log_odds(odds: Column) -> Column:
    """Return the combined log-odds of all families."""

    def log_sum_exp(max_odds: Column) -> Column:
        return max_odds + F.log(
            F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_odds))
        )

    return let(F.array_max(odds), log_sum_exp)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _collect_template_ngrams(spark: SparkSession) -> list[list[list[str]]]:
    texts = [
        wordings.NAMES.get(family, []) + wordings.SENTENCES.get(family, [])
        for family in FAMILIES
    ]
    ngrams = F.transform(
        collection_literal(texts, "array<array<string>>"),
        lambda family_texts: F.transform(family_texts, _text_ngrams),
    )
    return spark.range(1, numPartitions=1).select(ngrams).first()[0]


def _build_notice_samples(spark: SparkSession) -> DataFrame:
    names = wordings.NAMES | {UNKNOWN: wordings.NEGATIVE_NAMES}
    sentences = wordings.SENTENCES | {UNKNOWN: wordings.NEGATIVE_SENTENCES}
    labelled_samples = []
    for label, family in enumerate([*FAMILIES, UNKNOWN]):
        templates = (
            wordings.NOTICE_TEMPLATES
            if family == UNKNOWN
            else [*wordings.NOTICE_TEMPLATES, wordings.RIGHTS_RESERVED_TEMPLATE]
        )
        texts = [
            template.format(name)
            for name, template in product(names.get(family, []), templates)
        ]
        # Oversample sentences so that each has the same weight as a name across all its templates.
        texts += sentences.get(family, []) * len(templates)
        labelled_samples += [{"label": label, "text": text} for text in texts]

    exploded_samples = F.posexplode(
        collection_literal(labelled_samples, "array<struct<label:int,text:string>>")
    ).alias("number", "sample")
    variants_df = spark.range(VARIANTS).select("id", exploded_samples)
    sample_hash = F.xxhash64("id", "number")
    ngrams = _text_ngrams(F.col("sample.text"))
    retained_ngrams = F.filter(
        ngrams,
        lambda ngram: F.pmod(F.hash(sample_hash, ngram), F.lit(100)) >= DROPOUT_PERCENT,
    )
    notices_df = variants_df.select(
        "sample.label", retained_ngrams.alias("grams"), sample_hash.alias("draw")
    )
    # Synthetic negatives: half of a notice's unigrams and none of its bigrams, simulating incidental use of its words.
    negative_unigrams = F.filter(
        ngrams,
        lambda ngram: ~ngram.contains(" ") & (F.hash(sample_hash, ngram) % 2 == 0),
    )
    return notices_df.union(
        variants_df.filter(F.col("id") == 0).select(
            F.lit(len(FAMILIES)), negative_unigrams, sample_hash
        )
    )


def _build_background_samples(
    documents: DataFrame,
    templates: list[list[list[str]]],
    max_documents: int,
    max_paragraphs: int,
) -> DataFrame:
    texts_df = bounded_sample(
        documents.select("doc_id", "text"), max_documents, "doc_id"
    )
    paragraphs_df = texts_df.select(
        F.explode(_split_paragraphs(F.col("text"))).alias("text")
    )
    selected_df = (
        paragraphs_df.withColumn("draw", F.xxhash64("text"))
        .orderBy("draw")
        .limit(max_paragraphs)
    )
    samples_df = selected_df.select(
        F.lit(len(FAMILIES)).alias("label"),
        _text_ngrams(F.col("text")).alias("grams"),
        "draw",
    )
    all_templates = collection_literal(
        [template for family_templates in templates for template in family_templates],
        "array<array<string>>",
    )
    return samples_df.filter(
        let(F.col("grams"), lambda ngrams: _template_similarity(ngrams, all_templates))
        < CONFIRMATION_THRESHOLD
    )


def _calibrate(model: LicenceModel, holdout_df: DataFrame) -> LicenceModel:
    """Grid-search the slope and shift that minimize the known-versus-unknown log loss on the held-out samples."""
    grid = collection_literal(
        [{"slope": a, "shift": b} for a, b in CALIBRATION_GRID],
        "array<struct<slope:double,shift:double>>",
    )
    scored_df = holdout_df.select(
        "label", let(model.log_odds(F.col("grams")), _pool_log_odds).alias("pooled")
    )
    sign = F.when(F.col("label") == len(FAMILIES), -1).otherwise(1)
    loss = F.log1p(F.exp(-sign * (F.col("slope") * F.col("pooled") + F.col("shift"))))
    losses_df = (
        scored_df.select("*", F.inline(grid))
        .groupBy("slope", "shift")
        .agg(F.round(F.sum(loss), 6).alias("loss"))
    )
    best_params = losses_df.orderBy("loss", "slope", "shift").first()
    return replace(model, slope=best_params.slope, shift=best_params.shift)
