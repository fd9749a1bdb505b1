"""Exact decimal arithmetic. Results are rounded once, using HALF_UP (ties round away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
PERCENT = DecimalType(5, 2)

# Wide enough for any count or total, and narrow enough that a quotient keeps 17 decimal places.
_OPERAND_TYPE = DecimalType(21, 2)
_HUNDREDTH = Decimal("0.01")


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal amount to integer cents."""
    return ((F.col(amount) if isinstance(amount, str) else amount) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert cents to a decimal amount."""
    return (cents * F.lit(_HUNDREDTH)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none.

    Summing integer cents is as exact as summing decimals, but is faster and shuffles less data.
    """
    return from_cents(F.sum(to_cents(amount)))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def safe_divide(
    dividend: Column, divisor: Column, result_type: DecimalType = TOTAL
) -> Column:
    """Divide counts or amounts and round to the scale of ``result_type``. Division by zero returns null."""
    return F.try_divide(dividend.cast(_OPERAND_TYPE), divisor.cast(_OPERAND_TYPE)).cast(
        result_type
    )


def mean(amount: Column | str, result_type: DecimalType = TOTAL) -> Column:
    """Average the non-null amounts. Spark's built-in ``avg`` uses doubles, which can round ties incorrectly."""
    return safe_divide(total(amount), F.count(amount), result_type)


def mean_count(count: Column | str, result_type: DecimalType = TOTAL) -> Column:
    """Average non-null integers, such as day or issue counts, with the same exact arithmetic as `mean`."""
    return safe_divide(F.sum(count), F.count(count), result_type)


def percentage(part: Column, whole: Column, result_type: DecimalType = TOTAL) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimal places, or null if ``whole`` is zero."""
    return (safe_divide(part, whole, DecimalType(24, 4)) * 100).cast(result_type)


def percent_of(amount: Column, percent: Column) -> Column:
    """Return ``percent`` percent of ``amount``, rounded to cents."""
    return F.round(amount * percent * F.lit(_HUNDREDTH), 2)


def subtract_percent(amount: Column, percent: Column) -> Column:
    """Reduce ``amount`` by ``percent`` percent and round the result to cents."""
    return percent_of(amount, 100 - percent)


def dollars(amount: Column | str) -> Column:
    """Format an amount as ``$1,234.50`` or ``$-5.50``, preserving nulls."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount, 2), 2))


def parse_dollars(text: Column | str) -> Column:
    """Parse a string formatted by `dollars` into a decimal amount."""
    return F.translate(text, "$,", "").cast(TOTAL)
