"""Helpers for operators implemented entirely as native Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In higher-order functions Spark would re-evaluate it at every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def collection_literal(value: object, data_type: str) -> Column:
    """Return a list or mapping as a single literal, whereas `lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in blocks and each block is appended once.
    """

    def append_block_sums(sums: Column, block: Column) -> Column:
        block_sums = F.aggregate(
            block,
            F.slice(sums, -1, 1),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.concat(sums, F.slice(block_sums, 2, F.size(block)))

    def sum_in_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1
        blocks = F.transform(
            F.sequence(F.lit(0), block_size - 1),
            lambda i: F.slice(values, i * block_size + 1, block_size),
        )
        return F.slice(
            F.aggregate(
                blocks, collection_literal([0], "array<bigint>"), append_block_sums
            ),
            2,
            F.size(values),
        )

    return let(numbers, sum_in_blocks)


def regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def regex_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return `regex_matches` as structs of the matched ``text`` and its exclusive ``end`` offset in code points."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = cumulative_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        ends = F.when(F.size(matches) > 0, ends).otherwise(F.array())
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("text"), end.alias("end")),
        )

    return let(regex_matches(text, pattern), add_offsets)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    return F.array_join(segments, "")
