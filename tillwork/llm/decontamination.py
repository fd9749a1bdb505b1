"""Benchmark decontamination: detect evaluation data in a training corpus by word n-gram overlap.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. Every n-gram of
``ngram_size`` words in a benchmark item is a pattern, and a shorter item is a single pattern. Each
task searches its documents for all patterns at once, so the corpus is scanned once with no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import (
    chunked_udf,
    group_into_lists,
    concat_ranges,
    split_words,
    make_translation_table,
)
from tillwork.llm.expressions import collection_literal, total
from tillwork.llm.wu_manber import PatternSet
from tillwork.operators.joins import lookup_join, union_by_name
from tillwork.operators.ordering import with_running_totals
from tillwork.session import staged

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 8 << 20
WORD_TRANSLATION = make_translation_table(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
)
SPANS_SCHEMA = "array<struct<start:bigint,end:bigint>>"
CONTAMINATION_SCHEMA = (
    f"struct<n_words:bigint,spans:{SPANS_SCHEMA},item_ids:array<string>>"
)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add or replace a ``contamination`` struct describing the benchmark matches in each row's full ``text``.

    The struct contains ``n_words``, the matched word ``spans`` (zero-based, end-exclusive, merged when overlapping
    or adjacent), the matched word count ``n_hit``, and the matching ``item_ids``, sorted as strings.

    ``benchmark`` has ``item_id`` and ``text`` columns. Its size is computed first, and at most ``max_index_bytes``
    plus one item is indexed at a time. A larger benchmark needs one scan per chunk and a join, with the same result.

    In either table, null and empty texts have no words. A null item id is reported as the empty string. Duplicate
    items count once, duplicate documents are preserved, and an empty benchmark matches nothing.
    """
    search_exprs = (
        chunked_udf(BenchmarkIndex(items, ngram_size).search, CONTAMINATION_SCHEMA)(
            "text"
        )
        for items in _iter_benchmark_chunks(benchmark, max_index_bytes)
    )
    annotated_df = documents.withColumn("contamination", next(search_exprs))
    if extra_hit_dfs := [
        staged(_find_hits(documents, search_expr)) for search_expr in search_exprs
    ]:
        annotated_df = _merge_hits(annotated_df, union_by_name(extra_hit_dfs))
    contamination = F.col("contamination")
    n_hit = total(
        F.transform(contamination["spans"], lambda span: span["end"] - span["start"])
    )
    return annotated_df.withColumn(
        "contamination", contamination.withField("n_hit", n_hit)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `with_contamination` finds a match, and return the others unchanged."""
    annotated_df = with_contamination(
        documents.select(F.struct("*").alias("row"), "text"), benchmark, ngram_size
    )
    return annotated_df.filter(F.size("contamination.spans") == 0).select("row.*")


class BenchmarkIndex:
    """An inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, items: Sequence[tuple[str, str]], ngram_size: int):
        ids, id_indices = np.unique(
            np.array([item_id for item_id, _ in items], object), return_inverse=True
        )
        self._ids = pa.array(ids, pa.string())
        words = split_words(
            pa.array([text for _, text in items], pa.string()), WORD_TRANSLATION
        )
        item_indices, first_words, widths = words.windows(ngram_size)
        # Include the surrounding spaces so that patterns match whole words only.
        starts = words.gaps[first_words]
        ends = words.gaps[first_words + widths] + 1

        stream, pattern_to_id = words.stream.tobytes(), {}
        pattern_ids = np.fromiter(
            (
                pattern_to_id.setdefault(stream[a:b], len(pattern_to_id))
                for a, b in zip(starts, ends)
            ),
            np.int64,
        )
        _, unique_indices = np.unique(pattern_ids, return_index=True)
        self._patterns = PatternSet(
            words.stream, starts[unique_indices], (ends - starts)[unique_indices]
        )
        self._widths = widths[unique_indices]
        sorted_pattern_ids, self._holders = _distinct_pairs(
            pattern_ids, id_indices[item_indices]
        )
        self._first_holder = np.searchsorted(
            sorted_pattern_ids, np.arange(len(unique_indices) + 1)
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's benchmark matches as a `CONTAMINATION_SCHEMA` struct."""
        words = split_words(texts, WORD_TRANSLATION)
        positions, pattern_ids = self._patterns.occurrences(words.stream)
        starts = np.searchsorted(words.gaps, positions)
        ends = starts + self._widths[pattern_ids]
        text_indices = np.searchsorted(words.first, starts, "right") - 1
        # The texts are concatenated into one stream, so discard matches that cross a text boundary.
        in_bounds = np.flatnonzero(ends <= words.first[text_indices + 1])
        hits = in_bounds[np.argsort(starts[in_bounds])]
        fields = {
            "n_words": pa.array(np.diff(words.first)),
            "spans": _merge_spans(
                text_indices[hits], starts[hits], ends[hits], words.first
            ),
            "item_ids": self._items(text_indices[hits], pattern_ids[hits], len(texts)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _items(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_indices, pattern_ids = _distinct_pairs(text_indices, pattern_ids)
        offsets = self._first_holder[pattern_ids]
        counts = self._first_holder[pattern_ids + 1] - offsets
        text_indices, id_indices = _distinct_pairs(
            np.repeat(text_indices, counts),
            self._holders[concat_ranges(offsets, counts)],
        )
        return group_into_lists(self._ids.take(id_indices), text_indices, n_texts)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _merge_spans(
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    text_offsets: np.ndarray,
) -> pa.Array:
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    base_offsets = text_offsets[text_indices[is_new_span]]
    bounds = [
        starts[is_new_span] - base_offsets,
        max_ends[np.roll(is_new_span, -1)] - base_offsets,
    ]
    return group_into_lists(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        text_indices[is_new_span],
        len(text_offsets) - 1,
    )


def _iter_benchmark_chunks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield the benchmark items in one or more chunks, collecting one chunk to the driver at a time."""
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").fillna("")
    item_bytes = F.octet_length("text") + F.octet_length("item_id") + 1
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items_df.collect()
        return
    cumulative_df = with_running_totals(
        items_df.distinct(), ["item_id", "text"], {"so_far": item_bytes}
    )
    chunked_df = staged(
        cumulative_df.withColumn(
            "part", F.floor((F.col("so_far") - item_bytes) / max_bytes)
        )
    )
    for (chunk_id,) in chunked_df.select("part").distinct().collect():
        yield chunked_df.filter(F.col("part") == chunk_id).select(
            "item_id", "text"
        ).collect()


def _find_hits(documents: DataFrame, search_expr: Column) -> DataFrame:
    results_df = documents.select(
        F.sha2("text", 256).alias("digest"), F.inline(F.array(search_expr))
    )
    return results_df.filter(F.size("spans") > 0).distinct()


def _merge_hits(annotated_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Merge the hits from later benchmark chunks (one row per text and chunk) into the first chunk's results."""
    aggregations = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    ]
    keyed_df = annotated_df.select(
        F.struct("*").alias("row"), F.sha2("text", 256).alias("digest")
    )
    joined_df = lookup_join(
        keyed_df, hits_df.groupBy("digest").agg(*aggregations), "digest"
    )

    def concat_and_sort(name: str) -> Column:
        return F.sort_array(
            F.concat(f"row.contamination.{name}", F.coalesce(name, F.array()))
        )

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["start"] <= last_span["end"], merged_spans).otherwise(
            F.array_append(acc, span)
        )

    row = F.col("row").withField(
        "contamination.spans",
        F.aggregate(
            concat_and_sort("spans"), collection_literal([], SPANS_SCHEMA), merge_span
        ),
    )
    row = row.withField(
        "contamination.item_ids", F.array_distinct(concat_and_sort("item_ids"))
    )
    return joined_df.select(row.alias("row")).select("row.*")
