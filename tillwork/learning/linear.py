"""Generalized linear models, fitted by MLlib and applied as plain column expressions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.session import materialize

MIN_REG_PARAM = 1e-3
MAX_PASSES = 50
# A sale gets weight 0.5 when it exceeds the typical quantity by CREDIBLE_MULTIPLE * typical + CREDIBLE_UNITS.
CREDIBLE_MULTIPLE, CREDIBLE_UNITS = 4, 30
# Task completion order affects the last digits of the coefficients. Rounding makes them reproducible.
_COEFFICIENT_DECIMALS = 6
_FIXED_POINT_SCALE = 1e6

_INVERSE_LINKS: dict[str, Callable[[Column], Column]] = {
    "gaussian": lambda score: score,
    "binomial": lambda score: 1 / (1 + F.exp(-score)),
    "poisson": lambda score: F.exp(F.least(score, F.lit(50.0))),
}


class FittedModel(NamedTuple):
    """A ``prediction`` expression over the feature columns, and a description of the ``method`` that produced it."""

    prediction: Column
    method: str


def fit(
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    prior: FittedModel,
    weight: Column | None = None,
    intercept: bool = True,
) -> FittedModel:
    """Fit a GLM of ``label`` on ``features``, with stronger ridge regularization for smaller training sets.

    A fit that doesn't converge is retried with ten times the penalty. This terminates because the coefficients
    tend to zero as the penalty grows. Falls back to ``prior`` only if there are fewer than two distinct labels.
    """
    feature_columns = {
        f"x{index}": feature.cast("double") for index, feature in enumerate(features)
    }
    label_and_weight = {
        "label": label.cast("double"),
        "weight": F.lit(1.0) if weight is None else weight,
    }
    prepared_df = materialize(
        training_df.select(
            *(
                value.alias(name)
                for name, value in (feature_columns | label_and_weight).items()
            )
        )
    )
    row_count, has_distinct_labels = prepared_df.agg(
        F.count("*"), F.min("label") < F.max("label")
    ).first()
    if not has_distinct_labels:
        return prior

    assembled_df = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(prepared_df)
    regression = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        fitIntercept=intercept,
        maxIter=MAX_PASSES,
        tol=1e-4,
    )
    penalty = MIN_REG_PARAM + (len(features) / row_count) ** 2
    while (
        model := regression.setRegParam(penalty).fit(assembled_df)
    ).summary.numIterations >= MAX_PASSES:
        penalty *= 10
    bias, *coefficients = (
        round(float(value), _COEFFICIENT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    terms = (
        feature * coef
        for feature, coef in zip(feature_columns.values(), coefficients, strict=True)
    )
    method = f"{family} regression on {row_count} examples, with penalty {penalty:.3g}"
    return FittedModel(_INVERSE_LINKS[family](sum(terms, F.lit(bias))), method)


def robust_weight(units: Column, typical_units: Column) -> Column:
    """Return a weight that stays near 1 up to a few times the product's ``typical_units``, then decays.

    Products that always sell in bulk keep full weight, while a single mistyped quantity gets almost none.
    """
    excess = F.greatest(F.abs(units) - typical_units, F.lit(0.0))
    return 1 / (
        1 + F.pow(excess / (CREDIBLE_MULTIPLE * typical_units + CREDIBLE_UNITS), 2)
    )


def shrink_outliers(units: Column, typical_units: Column) -> Column:
    """Shrink ``units`` toward ``typical_units`` by scaling their difference by `robust_weight`."""
    return typical_units + robust_weight(units, typical_units) * (units - typical_units)


def deterministic_sum(value: Column) -> Column:
    """Sum doubles in fixed point, so that the result doesn't depend on the order of the rows."""
    return F.sum((value * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE
