"""A vantage-point tree for Hamming distance search over 64-bit fingerprints.

Based on Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces" (1993).
Each branch partitions its fingerprints at their median distance to a vantage point. By the triangle inequality, a
query's distance to that boundary is a lower bound on its distance to any point on the other side.

Unrelated fingerprints are roughly equidistant from any vantage point, so a single bound prunes little. Each branch
therefore measures distance on a *band* of bits that its ancestors have not used. Distances on disjoint bands are
additive, and so are the bounds: a query crosses at most ``reach`` boundaries on its path to a leaf. The number of
leaves visited is then polynomial in the tree's depth rather than in its size. Building one tree for each half of
the bits (see `split_search`) lowers the exponent further.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

ALL_BITS = np.uint64(2**64 - 1)
LOW_BITS = np.uint64(2**32 - 1)
BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
VANTAGE_CANDIDATES, BAND_SAMPLE = 4, 128
COMPARISON_BATCH_SIZE = 1 << 16
PAIR_BATCH_SIZE = 1 << 20


class Branch(NamedTuple):
    """An internal node. Fingerprints within ``radius`` of ``vantage`` on the ``band`` bits belong to ``inside``.

    Each child is a branch or a leaf index. ``afresh`` is set if no unused bit distinguishes the fingerprints. The
    branch then resets to all bits, and its ancestors' bounds are not added to its own.
    """

    vantage: np.uint64
    band: np.uint64
    radius: int
    afresh: bool
    inside: "Branch | int"
    outside: "Branch | int"


class SearchHalf(NamedTuple):
    """A tree's initial ``bits`` mask, and the maximum distance between a query and its neighbours on those bits."""

    bits: np.uint64
    slack: int


class LeafVisit(NamedTuple):
    """The queries that reach a leaf, and each query's remaining distance budget on the leaf's unused bits."""

    leaf: int
    visitors: np.ndarray
    slack: np.ndarray


class VantageTree:
    """An index of distinct fingerprints, partitioned into ``leaves`` of at most ``leaf_size`` indices each.

    ``unused_bits`` holds, for each leaf, a mask of the bits its ancestors have not used. Another tree can extend a
    leaf by taking that mask as its ``bits``. ``levels_below`` reserves bits for that many levels of such a subtree.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        leaf_size: int,
        bits: np.uint64 = ALL_BITS,
        levels_below: int = 0,
    ):
        self._fingerprints = fingerprints.view(np.uint64)
        self._leaf_size = leaf_size
        self._levels_below = levels_below
        self.leaves: list[np.ndarray] = []
        self.unused_bits: list[np.uint64] = []
        self._root = self._grow(np.arange(len(fingerprints)), bits)

    def visits(
        self, queries: np.ndarray, reach: int, slack: ArrayLike | None = None
    ) -> Iterator[LeafVisit]:
        """Yield each leaf with the indices of the ``queries`` that may have a neighbour in it within distance ``reach``.

        ``slack``, a scalar or one value per query, limits the search to neighbours within that distance on the
        tree's ``bits``. With ``reach=0``, every query visits exactly one leaf.
        """
        queries, slack = queries.view(np.uint64), np.full(
            len(queries), reach if slack is None else slack, np.int16
        )
        stack = [(self._root, np.arange(len(queries)), slack)]
        while stack:
            node, query_idx, slack = stack.pop()
            if not query_idx.size:
                continue
            if isinstance(node, int):
                yield LeafVisit(node, query_idx, slack)
                continue
            if node.afresh:
                slack = np.full_like(slack, reach)
            margin = (
                np.bitwise_count(
                    (queries[query_idx] ^ node.vantage) & node.band
                ).astype(np.int16)
                - node.radius
            )
            for child, lower_bound in (
                (node.outside, 1 - margin),
                (node.inside, margin),
            ):
                remaining_slack = slack - np.maximum(lower_bound, 0)
                in_range = np.flatnonzero(remaining_slack >= 0)
                stack.append((child, query_idx[in_range], remaining_slack[in_range]))

    def neighbours(
        self, queries: np.ndarray, reach: int, slack: ArrayLike | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the pairs within ``reach`` across all `visits`, in bounded batches of [query indices, tree indices]."""
        queries = queries.view(np.uint64)
        pairs = []
        n_pairs = 0
        for leaf, query_idx, _ in self.visits(queries, reach, slack):
            member_idx = self.leaves[leaf]
            batch_size = COMPARISON_BATCH_SIZE // max(len(member_idx), 1) + 1
            for batch in (
                query_idx[start : start + batch_size]
                for start in range(0, len(query_idx), batch_size)
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(
                        self._fingerprints[member_idx, None] ^ queries[batch]
                    )
                    <= reach
                )
                if matches.size:
                    pairs.append(
                        np.stack(
                            [
                                batch[matches % len(batch)],
                                member_idx[matches // len(batch)],
                            ]
                        )
                    )
                    n_pairs += matches.size
                if n_pairs >= PAIR_BATCH_SIZE:
                    yield np.concatenate(pairs, axis=1)
                    pairs, n_pairs = [], 0
        if pairs:
            yield np.concatenate(pairs, axis=1)

    def _grow(self, member_idx: np.ndarray, unused_bits: np.uint64) -> Branch | int:
        if len(member_idx) <= self._leaf_size:
            self.leaves.append(member_idx)
            self.unused_bits.append(unused_bits)
            return len(self.leaves) - 1
        points = self._fingerprints[member_idx]
        varying_bits = np.bitwise_or.reduce(points ^ points[0])
        if needs_reset := not varying_bits & unused_bits:
            unused_bits = ALL_BITS
        levels = (
            compute_tree_depth(len(member_idx), self._leaf_size) + self._levels_below
        )
        band = _select_band_bits(points, varying_bits & unused_bits, levels)

        # Pick the candidate with the highest distance variance so that fewer queries have to search both children.
        candidates = _sample_evenly(points, VANTAGE_CANDIDATES)
        vantage = candidates[
            np.bitwise_count((candidates[:, None] ^ points) & band).var(axis=1).argmax()
        ]
        distances = np.bitwise_count((points ^ vantage) & band)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        children = (
            self._grow(member_idx[mask], unused_bits & ~band)
            for mask in (distances <= radius, distances > radius)
        )
        return Branch(vantage, band, radius, needs_reset, *children)


def split_search(reach: int) -> list[SearchHalf]:
    """Split a search into 32-bit halves. Any pair within ``reach`` is within the slack of at least one half."""
    return [
        half
        for half in (
            SearchHalf(LOW_BITS, reach // 2),
            SearchHalf(~LOW_BITS, (reach - 1) // 2),
        )
        if half.slack >= 0
    ]


def compute_tree_depth(n_points: int, leaf_size: int) -> int:
    """Return the depth of a balanced tree with ``n_points`` fingerprints and at most ``leaf_size`` per leaf."""
    return math.ceil(math.log2(max(n_points / leaf_size, 1)))


def _select_band_bits(
    points: np.ndarray, available_bits: np.uint64, levels: int
) -> np.uint64:
    """Select one level's share of ``available_bits``, most balanced first. An odd bit count allows a 50/50 split."""
    bits = BIT_MASKS[BIT_MASKS & available_bits != 0]
    sample = _sample_evenly(points, BAND_SAMPLE)
    imbalance = np.abs(
        2 * np.count_nonzero(sample[:, None] & bits, axis=0) - len(sample)
    )
    return np.bitwise_or.reduce(
        bits[imbalance.argsort(kind="stable")[: len(bits) // levels | 1]]
    )


def _sample_evenly(points: np.ndarray, max_points: int) -> np.ndarray:
    return points[:: -(-len(points) // max_points)]
