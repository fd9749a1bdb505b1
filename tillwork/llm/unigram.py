"""Vectorized SentencePiece unigram segmentation (Kudo, "Subword Regularization", 2018).

Each text is prefixed with a space and segmented into the pieces with the highest total log score. Out-of-vocabulary
characters fall back to one piece per byte. No normalization is applied, so decoding is lossless.
"""

import os
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillwork.llm.batches import SPACE, pack_strings, concat_ranges, unpack_strings
from tillwork.llm.double_array import BARRIER, DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker, its text for an unknown id, and its penalty for an out-of-vocabulary character.
MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
FALLBACK_PENALTY = 10.0
# Offsets within a chunk of this size fit in 16 bits, which numpy sorts in linear time.
LATTICE_BYTES = 60_000
# Check for split points at this byte interval as well as at spaces, to handle scripts and blobs without spaces.
CUT_STRIDE = 97
# UTF-8 character length by leading byte, or 0 for a continuation byte.
CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16]).astype(np.uint8)


class Lattice(NamedTuple):
    """Segmentation lattice with the byte span, id and score of every candidate piece."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class UnigramTokenizer:
    """Unigram tokenizer defined by each piece's bytes and log score, and the ids of the text and byte pieces."""

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Sequence[float],
        text_ids: Sequence[int],
        byte_ids: Sequence[int],
    ):
        self.scores = np.array(scores, float)
        self._surfaces = pa.array([*surfaces, UNKNOWN_TEXT.encode()], pa.large_binary())
        self._byte_ids = np.array(byte_ids, np.int32)
        self._trie = DoubleArrayTrie(
            {surfaces[piece_id]: piece_id for piece_id in text_ids}
        )
        self._fallback_score = self.scores[text_ids].min() - FALLBACK_PENALTY
        # Byte pairs that can be adjacent within a piece. Every segmentation splits between any other pair.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, CHARACTER_BYTES == 0] = True
        for pair in {
            pair for piece_id in text_ids for pair in pairwise(surfaces[piece_id])
        }:
            self._joined[pair] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Nulls are preserved, and an empty text yields an empty list."""
        data, offsets = unpack_strings(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        offsets = offsets + np.append(0, np.cumsum(non_empty))

        # No piece spans a split point, so the words between them can be deduplicated and segmented independently.
        is_split_point = np.zeros(len(data) + 1, bool)
        for positions in (
            np.flatnonzero(data == SPACE),
            np.arange(0, len(data), CUT_STRIDE),
        ):
            is_split_point[positions] = ~self._joined[
                data[positions - 1], data[positions]
            ]
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = pack_strings(data, split_points).dictionary_encode()
        ids = self._best_paths(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.take(np.searchsorted(split_points, offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._surfaces) - 1
        data, piece_offsets = unpack_strings(
            self._surfaces.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        offsets = piece_offsets[
            np.append(
                0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
            )
        ]
        has_prefix = np.diff(offsets) > 0
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == SPACE
        raw = pack_strings(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - np.append(0, np.cumsum(has_prefix)),
        )
        try:
            texts = raw.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
            )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _best_paths(self, words: pa.Array) -> pa.Array:
        """Run vectorized Viterbi over all words, building the lattice in chunks to bound its size."""
        data, offsets = unpack_strings(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], BARRIER)
        char_lengths = np.insert(CHARACTER_BYTES[data], offsets[1:], 0)
        paths = _ViterbiPaths(
            offsets[:-1] + np.arange(len(words)), offsets[1:] + np.arange(len(words))
        )
        for start in range(0, len(labels), LATTICE_BYTES):
            char_starts = start + np.flatnonzero(
                char_lengths[start : start + LATTICE_BYTES]
            )
            paths.extend(self._lattice(labels, char_lengths, char_starts), start)
        return paths.traced_back()

    def _lattice(
        self, labels: np.ndarray, char_lengths: np.ndarray, char_starts: np.ndarray
    ) -> Lattice:
        matches, in_vocab_starts = [], [char_starts[:0]]
        for length, starts, ids in self._trie.prefixes(labels, char_starts):
            matches.append(Lattice(starts, starts + length, ids, self.scores[ids]))
            in_vocab_starts.append(starts[char_lengths[starts] == length])

        # Apply the fallback score once per out-of-vocabulary character, on its first byte.
        oov_starts = char_starts[
            np.isin(char_starts, np.concatenate(in_vocab_starts), invert=True)
        ]
        byte_idx = concat_ranges(oov_starts, char_lengths[oov_starts].astype(np.int64))
        fallback = Lattice(
            byte_idx,
            byte_idx + 1,
            self._byte_ids[labels[byte_idx]],
            (char_lengths[byte_idx] > 0) * self._fallback_score,
        )
        return Lattice(*map(np.concatenate, zip(fallback, *matches)))


class _ViterbiPaths:
    """Viterbi state: the best score, backpointer and piece for each position from ``word_starts`` to ``word_ends``."""

    def __init__(self, word_starts: np.ndarray, word_ends: np.ndarray):
        self._lasts = word_ends
        self._depths = concat_ranges(
            np.zeros_like(word_starts), word_ends - word_starts + 1
        )
        self._best = np.where(self._depths == 0, 0, -np.inf)
        self._origins, self._pieces = np.zeros_like(self._depths), np.zeros(
            len(self._depths), np.int32
        )

    def extend(self, lattice: Lattice, start: int) -> None:
        """Run the forward pass from ``start``. Each step handles the pieces at the same offset within their words."""
        steps = np.minimum(self._depths[lattice.starts], lattice.starts - start).astype(
            np.uint16
        )
        order = np.argsort(steps, kind="stable")
        starts, ends, ids, scores = (column[order] for column in lattice)
        best, previous_best = self._best, self._best[ends]
        for low, high in pairwise([0, *np.cumsum(np.bincount(steps)).tolist()]):
            np.maximum.at(
                best, ends[low:high], best[starts[low:high]] + scores[low:high]
            )

        # Break ties between pieces ending at the same position by choosing the longest.
        best_edges = np.flatnonzero(
            (best[starts] + scores == best[ends]) & (best[ends] > previous_best)
        )
        starts = starts[best_edges]
        ends = ends[best_edges]
        ids = ids[best_edges]
        self._origins[ends] = ends
        np.minimum.at(self._origins, ends, starts)
        is_longest = self._origins[ends] == starts
        self._pieces[ends[is_longest]] = ids[is_longest]

    def traced_back(self) -> pa.Array:
        """Backtrack along the best paths and return each word's token ids."""
        on_path = np.zeros(len(self._depths), bool)
        positions = self._lasts
        while positions.size:
            on_path[positions] = True
            positions = self._origins[positions]
            positions = positions[self._depths[positions] > 0]
        token_offsets = np.append(0, np.cumsum(on_path)[self._lasts]).astype(np.int32)
        return pa.ListArray.from_arrays(token_offsets, self._pieces[on_path])


def load_tokenizer(model_file: str | None = None) -> UnigramTokenizer:
    """Load the vocabulary of a SentencePiece model with byte fallback, by default `DEFAULT_MODEL` in ``TOKENIZER_DIR``.

    A unigram model's scores are log probabilities and are used as is. A BPE model stores integer merge ranks instead,
    so log probabilities are estimated from piece order using Zipf's law. Its ids decode as usual, but the
    segmentation may differ from the one BPE merges would produce.
    """
    model = SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids = list(range(model.get_piece_size()))
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("The model has no byte pieces to fall back on")

    special = {
        piece_id: b""
        for piece_id in ids
        if model.is_control(piece_id) or model.is_unused(piece_id)
    }
    special |= {model.unk_id(): UNKNOWN_TEXT.encode()} | {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
    }
    # Store pieces with plain spaces so that a literal marker in the input falls back to bytes and round-trips.
    surfaces = [
        special.get(piece_id, model.id_to_piece(piece_id).replace(MARKER, " ").encode())
        for piece_id in ids
    ]
    text_ids = [piece_id for piece_id in ids if piece_id not in special]

    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        frequencies = 1 / np.arange(1, len(text_ids) + 1)
        scores[text_ids] = np.log(frequencies / frequencies.sum())
    return UnigramTokenizer(surfaces, scores, text_ids, byte_ids)
