"""Language-agnostic, document-level features for text quality classification."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwork.llm.batches import (
    WHITESPACE_TRANSLATION,
    pack_strings,
    split_words,
    unpack_strings,
)

# Any other byte counts as a symbol.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "digit": string.digits.encode(),
    "whitespace": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
}
CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES.values())
            if byte in members
        ),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HASH_BITS = np.uint64(40)


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return an array of per-text values for each feature. All features are 0 for a null or empty text."""
    return _byte_features(texts) | _word_features(texts) | _line_features(texts)


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = unpack_strings(texts)
    lengths = np.diff(offsets)
    class_names = [*BYTE_CLASSES, "symbol"]
    bin_idx = np.repeat(np.arange(len(texts)) * len(class_names), lengths)
    bin_idx += np.frombuffer(data.tobytes().translate(CLASS_OF_BYTE), np.uint8)
    counts = np.bincount(bin_idx, minlength=len(texts) * len(class_names)).reshape(
        len(texts), len(class_names)
    )
    return {
        f"{name}_share": class_counts / np.maximum(lengths, 1)
        for name, class_counts in zip(class_names, counts.T)
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts, WHITESPACE_TRANSLATION)
    counts = np.diff(words.first)
    lengths = np.diff(words.gaps) - 1
    text_idx = np.repeat(np.arange(len(texts)), counts)
    ids = _ids(pack_strings(words.stream, words.gaps))

    repeats_previous = (ids[1:] == ids[:-1]) & (text_idx[1:] == text_idx[:-1])
    in_same_text = text_idx[2:] == text_idx[:-2]
    trigram_hashes = (
        (ids[:-2] * HASH_MULTIPLIER + ids[1:-1]) * HASH_MULTIPLIER + ids[2:]
    ) * HASH_MULTIPLIER >> np.uint64(64) - HASH_BITS
    totals = {
        "mean_word_length": np.bincount(text_idx, lengths, len(texts)),
        "short_word_share": np.bincount(
            text_idx, lengths <= SHORT_WORD_BYTES, len(texts)
        ),
        "long_word_share": np.bincount(
            text_idx, lengths >= LONG_WORD_BYTES, len(texts)
        ),
        "stutter_share": np.bincount(text_idx[1:], repeats_previous, len(texts)),
        "repeated_word_share": _count_repeats(text_idx, ids, len(texts)),
        "repeated_triple_share": _count_repeats(
            text_idx[2:][in_same_text], trigram_hashes[in_same_text], len(texts)
        ),
    }
    return {"log_words": np.log1p(counts)} | {
        name: total / np.maximum(counts, 1) for name, total in totals.items()
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    non_empty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(non_empty)
    text_idx = pc.list_parent_indices(line_lists).to_numpy()[non_empty]
    data, offsets = unpack_strings(lines)
    totals = {
        "mean_line_length": np.bincount(text_idx, np.diff(offsets), len(texts)),
        "finished_line_share": np.bincount(
            text_idx, np.isin(data[offsets[1:] - 1], list(b'.?"')), len(texts)
        ),
        "repeated_line_share": _count_repeats(text_idx, _ids(lines), len(texts)),
    }
    counts = np.bincount(text_idx, minlength=len(texts))
    return {name: total / np.maximum(counts, 1) for name, total in totals.items()}


def _ids(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.uint64)


def _count_repeats(text_idx: np.ndarray, ids: np.ndarray, n_texts: int) -> np.ndarray:
    """Count the duplicate ``ids`` in each text, excluding first occurrences."""
    keys = np.sort(text_idx.astype(np.uint64) << HASH_BITS | ids)
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        (duplicate_keys >> HASH_BITS).astype(np.int64), minlength=n_texts
    )


FEATURE_NAMES = tuple(text_features(pa.array([""])))
