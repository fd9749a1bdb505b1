"""A double-array trie (Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure", 1989)."""

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

ROOT, NONE = 0, -1
# Sentinel label that occurs in no key, so it ends any traversal that reaches it.
BARRIER = 256


class DoubleArrayTrie:
    """Maps byte strings to ids. State ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``."""

    def __init__(self, key_to_id: Mapping[bytes, int]):
        allocator = _SlotAllocator()
        base, check, values = {}, {}, {}
        stack = [(ROOT, 0, sorted(key_to_id))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[state], keys = key_to_id[keys[0]], keys[1:]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[state] = allocator.claim(list(children))
            for label, group in children.items():
                check[base[state] + label] = state
                stack.append((base[state] + label, depth + 1, group))
        size = max(base.values(), default=0) + BARRIER + 1
        self.base = _to_dense_array(base, size, 0)
        self.check = _to_dense_array(check, size, NONE)
        self.values = _to_dense_array(values, size, NONE)

    def prefixes(
        self, labels: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Run a common-prefix search from all ``starts`` at once, yielding (length, match starts, key ids) per length.

        ``labels`` contains the bytes of the text and must end with `BARRIER`.
        """
        states, length = np.full(len(starts), ROOT), 0
        while starts.size:
            next_states = self.base[states] + labels[starts + length]
            active = np.flatnonzero(self.check[next_states] == states)
            starts = starts[active]
            states = next_states[active]
            length = length + 1
            values = self.values[states]
            matched = np.flatnonzero(values != NONE)
            yield length, starts[matched], values[matched]


class _SlotAllocator:
    """Tracks which slots of the double array are occupied."""

    def __init__(self):
        self._taken = bytearray([1] * BARRIER + [0] * 2 * BARRIER)
        # Single-child nodes fill the gaps left by multi-child nodes, so each kind has its own search cursor.
        self._search_from = {True: BARRIER, False: BARRIER}

    def claim(self, labels: list[int]) -> int:
        """Allocate a free slot for each of the ``labels`` (sorted ascending) and return their common base."""
        is_single_child = len(labels) == 1
        slot = self._taken.index(0, self._search_from[is_single_child])
        while any(self._taken[slot - labels[0] + label] for label in labels):
            slot = self._taken.index(0, slot + 1)
        for label in labels:
            self._taken[slot - labels[0] + label] = 1
        self._search_from[is_single_child] = slot
        self._taken.extend(bytes(max(0, slot + 3 * BARRIER - len(self._taken))))
        return slot - labels[0]


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
