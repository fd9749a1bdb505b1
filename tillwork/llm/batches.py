"""Vectorized text processing within a task: convert Arrow batches to NumPy arrays of bytes and words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = ord(" ")
# Intermediate arrays are tens of times the chunk size, so this limits worker memory and preserves cache locality.
CHUNK_SIZE = 1 << 20


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int = CHUNK_SIZE
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that runs on chunks of ``chunk_size`` bytes or items, never splitting a value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_nested(batch.type)
                else pc.binary_length(batch)
            )
            for chunk in chunk_slices(sizes.fill_null(0).to_numpy() + 1, chunk_size):
                yield func(batch[chunk])

    return F.arrow_udf(process_batches, return_type)


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. Oversized elements get their own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def unpack_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_into_lists(
    values: pa.Array, list_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists by ``list_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32), values
    )


def make_translation_table(separators: bytes) -> bytes:
    """Return a byte translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TRANSLATION = make_translation_table(b" \t\n\v\f\r")


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts in one byte ``stream``, with a single space before, between and after them.

    Word ``i`` lies between the spaces at ``gaps[i]`` and ``gaps[i + 1]``. Text ``t`` spans the word indices
    ``[first[t], first[t + 1])``.
    """

    stream: np.ndarray
    gaps: np.ndarray
    first: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word and length of each ``width``-word n-gram. A shorter text is one n-gram."""
        lengths = np.diff(self.first)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        text_indices = np.repeat(np.arange(len(lengths)), counts)
        return (
            text_indices,
            concat_ranges(self.first[:-1], counts),
            np.minimum(lengths, width)[text_indices],
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedBatch:
    """Split texts into words using a table from `make_translation_table`. Nulls produce no words."""
    data, offsets = unpack_strings(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets, SPACE).tobytes().translate(translation_table), np.uint8
    )
    in_word = normalized != SPACE
    before_word = ~in_word[:-1] & in_word[1:]
    word_offsets = np.searchsorted(
        np.flatnonzero(before_word), offsets + np.arange(len(offsets))
    )
    stream = normalized[np.append(in_word[:-1] | before_word, True)]
    return TokenizedBatch(stream, np.flatnonzero(stream == SPACE), word_offsets)
