"""Wu-Manber multi-pattern matching over bytes ("A Fast Algorithm for Multi-Pattern Searching", 1994).

A cursor hashes the block of bytes at the end of its window. The *shift table* gives the distance it can advance
without missing a match. When the shift is zero, the block's *bucket* lists the candidate patterns, which are
filtered by prefix hash and then verified by direct comparison.
The text is split into lanes with one cursor each, so numpy can advance thousands of cursors per step.
"""

from collections.abc import Iterator

import numpy as np

from tillwork.llm.batches import chunk_slices, concat_ranges

# The shortest pattern limits every shift, so patterns are split into separate tables at these length thresholds.
LENGTH_CLASSES = (8, 24)
MAX_SPAN = 64
LANE_BYTES = 512
COMPARISON_BATCH_SIZE = 1 << 18
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """A matcher for the patterns ``source[starts[i] : starts[i] + lengths[i]]``, which must be non-empty."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._source = _pad_bytes(source)
        self._starts = starts
        self._lengths = lengths
        class_ids = np.searchsorted(LENGTH_CLASSES, lengths, "right")
        self._tables = [
            ShiftTable(
                _view_uint64_windows(self._source),
                starts,
                lengths,
                np.flatnonzero(class_ids == class_id),
            )
            for class_id in np.unique(class_ids)
        ]

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern id of every match, including overlapping matches."""
        windows = _view_uint64_windows(_pad_bytes(text))
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            for positions, pattern_ids in table.candidates(windows, len(text)):
                is_match = self._compare(windows, len(text), positions, pattern_ids)
                matches.append(np.stack([positions[is_match], pattern_ids[is_match]]))
        positions, pattern_ids = np.concatenate(matches, axis=1)
        return positions, pattern_ids

    def _compare(
        self,
        windows: np.ndarray,
        text_length: int,
        positions: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> np.ndarray:
        source = _view_uint64_windows(self._source)
        starts = self._starts[pattern_ids]
        lengths = self._lengths[pattern_ids]
        is_match = positions + lengths <= text_length
        pending, offset = np.flatnonzero(is_match), 0
        while pending.size:
            remaining = lengths[pending] - offset
            difference = (
                windows[positions[pending] + offset] ^ source[starts[pending] + offset]
            )
            is_match[pending] = (
                _keep_leading_bytes(difference, np.minimum(remaining, 8)) == 0
            )
            pending = pending[is_match[pending] & (remaining > 8)]
            offset = offset + 8
        return is_match


class ShiftTable:
    """Shift table and hash buckets over the first ``span`` bytes of the patterns in ``pattern_ids``."""

    def __init__(
        self,
        source: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        starts = starts[pattern_ids]
        self.span = min(int(lengths[pattern_ids].min()), MAX_SPAN)
        self._block = min(8, (self.span + 1) // 2)
        self._last = self.span - self._block
        self._bits = min(24, max(16, len(pattern_ids).bit_length() + 7))

        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._hash(source[starts + offset], self._bits)] = (
                self._last - offset
            )

        keys = self._bucket_keys(source, starts)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._members = pattern_ids[order]

    def stops(self, windows: np.ndarray, text_length: int) -> np.ndarray:
        """Scan the text and return the candidate start positions, where the shift is zero."""
        cursors = np.arange(0, text_length - self.span + 1, LANE_BYTES)
        ends = np.minimum(cursors + LANE_BYTES, text_length - self.span + 1)
        positions = [cursors[:0]]
        while cursors.size:
            shifts = self._shifts[self._hash(windows[cursors + self._last], self._bits)]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(positions)

    def candidates(
        self, windows: np.ndarray, text_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate positions and pattern ids to verify, in bounded batches."""
        positions = self.stops(windows, text_length)
        keys = self._bucket_keys(windows, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in chunk_slices(counts, COMPARISON_BATCH_SIZE):
            yield np.repeat(positions[batch], counts[batch]), self._members[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]

    def _bucket_keys(self, windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return composite keys: the suffix hash selects the bucket, and the prefix hash orders patterns within it."""
        return self._hash(windows[starts + self._last], self._bits) << 32 | self._hash(
            windows[starts], 32
        )

    def _hash(self, windows: np.ndarray, n_bits: int) -> np.ndarray:
        return (
            _keep_leading_bytes(windows, self._block) * GOLDEN_RATIO
            >> np.uint64(64 - n_bits)
        ).view(np.int64)


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(8, np.uint8)])


def _view_uint64_windows(padded: np.ndarray) -> np.ndarray:
    """Return a view of the sliding 8-byte windows as little-endian uint64 values."""
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def _keep_leading_bytes(windows: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    return windows & ~np.uint64(0) >> np.asarray(64 - 8 * n_bytes, np.uint64)
