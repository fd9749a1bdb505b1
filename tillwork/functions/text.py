"""String normalization, validation and strict parsing. Trimming removes only leading and trailing spaces (U+0020)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Anchored with \A and \z, because $ would also match before a trailing newline.
_TWO_WORDS_PATTERN = r"\A[A-Za-z]+ [A-Za-z]+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+([.][0-9]+)?\z"


def is_null_or_empty(text: Column) -> Column:
    """Check whether text is null or empty. Whitespace-only strings do not count as empty."""
    return text.isNull() | (text == "")


def looks_like_email(text: Column) -> Column:
    """Check whether text contains an ``@`` with a ``.`` somewhere after it."""
    return text.like("%@%.%")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text."""
    return F.lower(F.trim(text))


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return F.nullif(normalize_text(text), F.lit(""))


def digits_only(text: Column) -> Column:
    """Remove all characters except the digits 0-9. The result may be an empty string."""
    return F.regexp_replace(text, "[^0-9]+", "")


def proper_name(name: Column) -> Column:
    """Title-case a name of exactly two ASCII words. Other names are unsafe to recase and are left unchanged."""
    return F.when(name.rlike(_TWO_WORDS_PATTERN), F.initcap(name)).otherwise(name)


def capitalized(text: Column) -> Column:
    """Uppercase a leading letter a-z and leave the rest unchanged."""
    first, rest = _split_first_char(text)
    return F.when(first.between("a", "z"), F.concat(F.upper(first), rest)).otherwise(
        text
    )


def sentence_case(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    first, rest = _split_first_char(text)
    return F.concat(F.upper(first), F.lower(rest))


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Return null for malformed input or invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_decimal(text: Column, result_type: DecimalType) -> Column:
    """Parse digits with an optional minus sign and fractional part. Return null for other input or on overflow."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(result_type))


def _split_first_char(text: Column) -> tuple[Column, Column]:
    return F.substring(text, 1, 1), F.substr(text, F.lit(2))
