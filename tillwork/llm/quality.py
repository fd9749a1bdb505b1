"""Document quality scoring and filtering, using an additive model over text-only features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from tillwork.llm.batches import chunked_udf
from tillwork.llm.subsets import bounded_sample
from tillwork.llm.text_features import FEATURE_NAMES, text_features

MAX_TRAINING_ROWS = 20_000
MIN_QUALITY_SCORE = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a classifier on the binary ``quality`` column of ``labels``, joined to ``documents`` on ``doc_id``.

    At most ``max_rows`` labels are sampled by ID hash, and only their feature rows are collected to the driver.
    Feature indices in the model's terms follow the order of `FEATURE_NAMES`.

    Null labels and labels with a null or unmatched ID are dropped, and rows are deduplicated. With no labels,
    the model scores any text that contains words as 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    ).select("doc_id", "quality")
    sampled_labels = F.broadcast(bounded_sample(valid_labels, max_rows, "doc_id"))
    labelled_df = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    features_udf = chunked_udf(
        lambda texts: pa.array(
            list(_build_feature_matrix(texts)), pa.list_(pa.float64())
        ),
        "array<double>",
    )
    features_df = labelled_df.select(
        "doc_id", "quality", features_udf("text").alias("features")
    ).distinct()
    rows = features_df.orderBy(*features_df.columns).limit(max_rows).collect()
    features = np.array([row.features for row in rows]).reshape(
        len(rows), len(FEATURE_NAMES)
    )
    return fit_additive_model(
        features, np.array([row.quality for row in rows], float), boosting_params
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability, from 0 to 1, that the full text is high quality.

    Null, empty and blank texts always score 0, since they are rarely labelled and trigger no low-quality signals.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _build_feature_matrix(texts)
        has_words = features[:, FEATURE_NAMES.index("log_words")] > 0
        return pa.array(model.probabilities(features) * has_words)

    return chunked_udf(score_batch, "double")(text)


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, unchanged. Rows are scored independently."""
    return documents.filter(quality_score("text", model) >= min_score)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))
