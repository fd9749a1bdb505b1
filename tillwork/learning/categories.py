"""Naive Bayes classification of products into categories by name, subcategory and supplier.

The model is a table of token counts. Subtracting a product's own counts gives exactly the model trained
without that product, so a single training pass yields leave-one-out predictions for all products.

Categories are free text, so their cardinality can be high. A product is scored only against categories that
share a token with it and the two with the highest baseline probability. No other category can rank first, and
their contribution to the normalizing constant depends only on the product's token count, so it is computed
once per distinct token count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.logic import holds
from tillwork.functions.text import normalize_label
from tillwork.learning.linear import deterministic_sum
from tillwork.operators.joins import lookup_join, union_by_name
from tillwork.session import staged

# Additive smoothing pseudo-count, which covers tokens never seen with a category.
SMOOTHING = 0.1
# Every product has this token, so its count per category equals the number of products in the category.
_BIAS_TOKEN = ""
CONFIDENCE_DECIMALS = 9


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category with a confidence score, and impute missing categories."""
    labelled = products.select(
        "product_id",
        normalize_label(F.col("category")).alias("known_category"),
        _extract_tokens(),
    )
    tokenized = staged(labelled.withColumn("length", F.size("clues")))
    tokens = tokenized.select(
        "product_id", "known_category", "length", F.explode("clues").alias("clue")
    )
    counts = staged(
        tokens.groupBy("clue", F.col("known_category").alias("candidate")).count()
    )
    categories = _aggregate_category_stats(counts)
    defaults = _default_candidates(
        categories, tokenized.agg(F.collect_set("length")).first()[0]
    )

    # A product has at most one candidate per category.
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("evidence", "candidate", "plain_prior")), asc=False
    )
    ranked = (
        _weighed(tokens, counts, categories, defaults)
        .groupBy("product_id")
        .agg(sorted_candidates.alias("ranked"))
    )

    best = F.col("ranked")[0]

    def accumulate_odds(acc: Column, candidate: Column) -> Column:
        """Add a candidate's odds relative to the best, subtracting its baseline if ``rest`` already includes it."""
        in_rest = ~F.array_contains("favourites", candidate["candidate"])
        baseline_odds = F.when(
            in_rest, F.exp(candidate["plain_prior"] - best["evidence"])
        ).otherwise(0)
        return (
            acc
            + F.zeroifnull(F.exp(candidate["evidence"] - best["evidence"]))
            - baseline_odds
        )

    total_odds = F.aggregate(
        "ranked", F.zeroifnull(F.exp(F.col("rest") - best["evidence"])), accumulate_odds
    )
    confidence = F.when(
        best["evidence"].isNotNull(), F.round(1 / total_odds, CONFIDENCE_DECIMALS)
    )
    # If only one product is labelled, it has no training data and keeps its category with zero confidence.
    predicted = F.coalesce(best["candidate"], "known_category")
    return lookup_join(
        tokenized.join(ranked, "product_id", "left"), defaults, "length"
    ).select(
        "product_id",
        "known_category",
        predicted.alias("predicted_category"),
        F.when(predicted.isNotNull(), F.zeroifnull(confidence)).alias("confidence"),
        F.coalesce("known_category", predicted).alias("final_category"),
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the prediction accuracy on products that have a known category."""
    correct_count = F.count_if(F.col("predicted_category") == F.col("known_category"))
    labelled_count = F.count("known_category")
    return predictions.agg(
        labelled_count.alias("products_tested"),
        F.try_divide(correct_count, labelled_count).alias("accuracy"),
    )


def _extract_tokens() -> Column:
    name_tokens = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    attribute_tokens = (
        F.concat(F.lit(f"{column}:"), normalize_label(F.col(column)))
        for column in ("subcategory", "supplier")
    )
    base_tokens = F.array_compact(F.array(F.lit(_BIAS_TOKEN), *attribute_tokens))
    return F.array_union(base_tokens, F.coalesce(name_tokens, F.array())).alias("clues")


def _aggregate_category_stats(counts: DataFrame) -> DataFrame:
    """Compute the product count (``size``) and smoothed token count (``volume``) of each ``candidate`` category."""
    vocabulary_size = counts.agg(F.count_distinct("clue")).first()[0]
    product_count = F.sum(F.when(F.col("clue") == _BIAS_TOKEN, F.col("count"))).alias(
        "size"
    )
    by_category = counts.filter(F.col("candidate").isNotNull()).groupBy("candidate")
    return staged(
        by_category.agg(
            product_count,
            (F.sum("count") + vocabulary_size * SMOOTHING).alias("volume"),
        )
    )


def _baseline_log_probability(held_out_count: Column | int = 0) -> Column:
    """Return a category's log probability when no tokens match, excluding ``held_out_count`` products.

    The result is null if no products remain in the category.
    """
    token_count = F.col("length")
    return F.log(F.col("size") - held_out_count) - (token_count - 1) * F.log(
        F.col("volume") - held_out_count * token_count
    )


def _default_candidates(categories: DataFrame, lengths: list[int]) -> DataFrame:
    """Select the top two categories by baseline probability (``favourites``) for each token count (``length``).

    Taking two ensures that at least one isn't the product's own category. ``rest`` is the log-sum-exp of the others.
    """
    prior = F.col("prior")
    priors = categories.withColumn(
        "length", F.explode(F.lit(lengths).cast("array<int>"))
    ).withColumn("prior", _baseline_log_probability())
    rank = F.row_number().over(
        Window.partitionBy("length").orderBy(prior.desc(), F.desc("candidate"))
    )
    top_two_by_length = (
        priors.withColumn("place", rank).filter(F.col("place") <= 2).groupBy("length")
    )
    names = F.sort_array(F.collect_list("candidate"))
    top_candidates = top_two_by_length.agg(
        names.alias("favourites"), F.min(prior).alias("second")
    )
    relative_odds = F.when(
        ~F.array_contains("favourites", F.col("candidate")),
        F.exp(prior - F.col("second")),
    )
    grouped_priors = lookup_join(priors, top_candidates, "length").groupBy(
        "length", "favourites"
    )
    return staged(
        grouped_priors.agg(
            (F.max("second") + F.log(F.sum(relative_odds))).alias("rest")
        )
    )


def _weighed(
    clues: DataFrame, counts: DataFrame, categories: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Score each product's candidate categories with a leave-one-out log probability (``evidence``)."""
    product_columns = ["product_id", "known_category", "length"]
    is_feature_token = F.col("clue") != _BIAS_TOKEN
    held_out_count = holds(F.col("candidate") == F.col("known_category")).cast("int")
    matched_candidates = lookup_join(
        clues.filter(is_feature_token), counts, "clue", "inner"
    ).select(
        *product_columns,
        "candidate",
        F.log1p((F.col("count") - held_out_count) / SMOOTHING).alias("weight"),
    )
    default_category = F.explode(
        F.array_append("favourites", F.col("known_category"))
    ).alias("candidate")
    default_candidates = lookup_join(
        clues.filter(~is_feature_token), defaults, "length"
    ).select(*product_columns, default_category, F.lit(0.0).alias("weight"))
    token_score = deterministic_sum(F.col("weight")).alias("hints")
    candidates = (
        union_by_name([matched_candidates, default_candidates])
        .groupBy(*product_columns, "candidate")
        .agg(token_score)
    )
    return lookup_join(candidates, categories, "candidate", "inner").select(
        "product_id",
        "candidate",
        (_baseline_log_probability(held_out_count) + F.col("hints")).alias("evidence"),
        _baseline_log_probability().alias("plain_prior"),
    )
