"""Union-find for reducing a task's matching pairs to one link per point, so dense clusters never emit every pair."""

import numpy as np


class UnionFind:
    """Disjoint sets over the points ``0 .. size - 1``, with vectorized unions."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while True:
            left = self._roots[left]
            right = self._roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def lowest(self, ids: np.ndarray) -> np.ndarray:
        """Return the minimum of ``ids`` over each point's set."""
        min_ids = ids.copy()
        np.minimum.at(min_ids, self._roots, ids)
        return min_ids[self._roots]
