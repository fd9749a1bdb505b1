"""Null-safe conditional expressions for building rules. A condition that evaluates to null is treated as false."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true."""
    return holds(reduce(or_, conditions, F.lit(False)))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Check for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def isin_null_safe(value: Column, choices: Iterable[object]) -> Column:
    """Check whether a value is in ``choices``, where None matches null."""
    return reduce(
        or_,
        (value.isNull() if choice is None else value == choice for choice in choices),
        F.lit(False),
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    return F.coalesce(*_labels(conditions), F.lit(otherwise).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, as an array in the order given."""
    # Unlike array_compact, array_remove supports whole-stage codegen.
    return F.array_remove(
        F.array(*(label.otherwise("") for label in _labels(conditions))), ""
    )


def label_sort_key(label: Column | str, label_order: Sequence[str]) -> Column:
    """Return a sort key that follows ``label_order``. Null and unlisted labels sort first."""
    return F.coalesce(F.find_in_set(label, F.lit(",".join(label_order))), F.lit(0))


def _labels(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, label) for label, condition in conditions.items()]
