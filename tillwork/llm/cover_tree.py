"""Cover trees over unit vectors, with a dual-tree traversal for all-pairs similarity search.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). Each level's centres cover all
points within a radius that halves at each level, and a centre remains a centre on all deeper levels. Points are
stored in tree order: a node is a contiguous range of points starting with its centre. The tree is therefore fully
defined by that order and the level at which each point first becomes a centre.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillwork.llm.batches import concat_ranges

MIN_RADIUS = 2.0**-10
CENTRE_BATCH_SIZE = 128
COSINE_BATCH_SIZE = 1 << 19
# Projected vectors are compared in tiles that fit in the CPU cache.
TILE_ROWS, TILE_COLUMNS = 128, 2048
# Bounds are relaxed by far more than any rounding error, so pruning never drops a matching pair.
TOLERANCE = 1e-9
FLOAT32_TOLERANCE_PER_TERM = 1e-5
# Projections (see `outlines`) reduce the number of coordinates by this factor.
PROJECTION_REDUCTION_FACTOR = 4


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding intermediate overflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def outlines(points: np.ndarray) -> np.ndarray:
    """Project unit vectors to their leading coordinates plus the norm of the rest. This never lowers a cosine."""
    leading, rest = np.hsplit(points, [points.shape[1] // PROJECTION_REDUCTION_FACTOR])
    return np.column_stack([leading, np.linalg.norm(rest, axis=1)]).astype(np.float32)


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(0.0, 2 - 2 * cosine))


def may_be_within(cosines: np.ndarray, distance: np.ndarray | float) -> np.ndarray:
    """Return a mask of ``cosines`` whose unit vectors are within ``distance``, allowing borderline false positives."""
    return cosines >= 1 - distance**2 / 2 - TOLERANCE


def level_radii(threshold: float) -> list[float]:
    """Return the covering radii below the root, halving down to half the match distance. Leaves form one more level."""
    leaf_parent_radius = max(cosine_to_distance(threshold) / 2, MIN_RADIUS)
    return [
        leaf_parent_radius * 2**power
        for power in reversed(range(math.ceil(math.log2(2 / leaf_parent_radius))))
    ]


def build_tree_layout(
    points: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree. Return the point indices in tree order and the level at which each first becomes a centre."""
    radii = level_radii(threshold)
    order = np.arange(len(points))
    centre_levels = np.full(len(points), len(radii) + 1, np.int32)
    centre_levels[0] = 0
    for level, radius in enumerate(radii, 1):
        for start, stop in pairwise(
            [*np.flatnonzero(centre_levels < level).tolist(), len(points)]
        ):
            if stop - start == 1:
                continue
            assignments = _assign_centres(points[order[start:stop]], radius)
            is_centre = assignments == np.arange(stop - start)
            permutation = np.lexsort((~is_centre, assignments))
            order[start:stop] = order[start:stop][permutation]
            centre_levels[start + np.flatnonzero(is_centre[permutation])[1:]] = level
    return order, centre_levels


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a centre within ``radius``. Centres are over ``radius`` apart and include the first point."""
    assignments = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while uncovered.size:
        candidates = uncovered[:CENTRE_BATCH_SIZE]
        too_close = np.triu(
            may_be_within(points[candidates] @ points[candidates].T, radius), 1
        ).any(axis=0)
        centres = candidates[~too_close]
        cosines = points[uncovered] @ points[centres].T
        assignments[uncovered] = centres[cosines.argmax(axis=1)]
        uncovered = uncovered[~may_be_within(cosines.max(axis=1), radius)]
    return assignments


class PointRanges(NamedTuple):
    """Half-open index ranges ``[start, stop)`` into a tree's points."""

    starts: np.ndarray
    stops: np.ndarray


class TreeLevel(NamedTuple):
    """The nodes of one level: each node's centre index, point count, and distance to its furthest point."""

    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    def runs(self, nodes: np.ndarray) -> PointRanges:
        """Return the point ranges covered by ``nodes``."""
        return PointRanges(self.starts[nodes], self.starts[nodes] + self.sizes[nodes])


class CoverTree:
    """A cover tree from the tree-ordered points and ``centre_levels`` of `build_tree_layout` for ``threshold``."""

    def __init__(self, points: np.ndarray, centre_levels: np.ndarray, threshold: float):
        self.points = points
        self.outlines = outlines(points)
        self.levels = []
        for level in range(len(level_radii(threshold)) + 2):
            starts = np.flatnonzero(centre_levels <= level)
            sizes = np.diff(starts, append=len(points))
            members = np.flatnonzero(centre_levels > level)
            distances = np.zeros(len(points))
            distances[members] = np.linalg.norm(
                points[members] - points[np.repeat(starts, sizes - 1)], axis=1
            )
            self.levels.append(
                TreeLevel(starts, sizes, np.maximum.reduceat(distances, starts))
            )

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes`` as indices into the next level."""
        starts = self.levels[level].starts[nodes]
        child_starts = self.levels[level + 1].starts
        first = np.searchsorted(child_starts, starts)
        return concat_ranges(
            first,
            np.searchsorted(child_starts, starts + self.levels[level].sizes[nodes])
            - first,
        )


def find_similar_ranges(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[PointRanges, PointRanges]]:
    """Yield paired ranges whose cross products give all point pairs with cosine similarity of at least ``threshold``.

    Both trees are traversed together. A node pair is pruned, along with its subtrees, when the centres are further
    apart than the match distance plus both radii. It is yielded whole when the centres are closer than that
    distance minus both radii, so dense clusters are never expanded into individual pairs. A self-join yields each
    pair of distinct points once, either across two ranges or within a range paired with itself.
    """
    reach = cosine_to_distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(0, root, root)]
    while stack:
        level, left_node, right_nodes = stack.pop()
        left_level = left.levels[level + 1]
        right_level = right.levels[level + 1]
        for a, b, cosines in _candidate_child_pairs(
            left, right, level, left_node, right_nodes, reach
        ):
            is_leaf_pair = (left_level.sizes[a] == 1) & (right_level.sizes[b] == 1)
            slack = np.maximum(reach - left_level.radii[a] - right_level.radii[b], 0)
            all_match = cosines >= 1 - slack**2 / 2 + TOLERANCE
            is_match = np.where(
                is_leaf_pair,
                (cosines >= threshold) & ((a != b) | (left is not right)),
                all_match,
            )
            if is_match.any():
                yield left_level.runs(a[is_match]), right_level.runs(b[is_match])
            unresolved = ~(is_leaf_pair | all_match)
            nodes, offsets = np.unique(a[unresolved], return_index=True)
            stack += [
                (level + 1, *pair)
                for pair in zip(nodes[:, None], np.split(b[unresolved], offsets[1:]))
            ]


def _candidate_child_pairs(
    left: CoverTree,
    right: CoverTree,
    level: int,
    left_node: np.ndarray,
    right_nodes: np.ndarray,
    reach: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the child pairs that pass the covering-radius bound, with the cosine similarities of their centres.

    The bound is checked on the projected centres (`outlines`) first, which prunes most pairs at a fraction of the cost.
    """
    left_level = left.levels[level + 1]
    right_level = right.levels[level + 1]
    left_children = left.children(level, left_node)
    right_children = right.children(level, right_nodes)
    # Keep pairs where cosine + (r_left + r_right)**2 / 2 - 1 >= 0. Expanded, this is a single matrix product.
    r_left = reach + left_level.radii[left_children]
    r_right = right_level.radii[right_children]
    rows = _append_terms(
        left.outlines[left_level.starts[left_children]], r_left, r_left**2 / 2 - 1, 1
    )
    columns = _append_terms(
        right.outlines[right_level.starts[right_children]], r_right, 1, r_right**2 / 2
    ).T
    tiles = [
        np.ascontiguousarray(columns[:, i : i + TILE_COLUMNS])
        for i in range(0, len(right_children), TILE_COLUMNS)
    ]
    for start in range(0, len(left_children), TILE_ROWS):
        margins = np.concatenate(
            [(rows[start : start + TILE_ROWS] @ tile).max(axis=0) for tile in tiles]
        )
        candidates = right_children[
            margins >= -FLOAT32_TOLERANCE_PER_TERM * len(columns)
        ]
        if candidates.size:
            yield from _prune_node_pairs(
                left,
                right,
                level + 1,
                left_children[start : start + TILE_ROWS],
                candidates,
                reach,
            )


def _append_terms(projections: np.ndarray, *terms: np.ndarray | float) -> np.ndarray:
    return np.hstack(
        [projections, np.column_stack(np.broadcast_arrays(*terms))], dtype=np.float32
    )


def _prune_node_pairs(
    left: CoverTree,
    right: CoverTree,
    level: int,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    reach: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Apply the covering-radius bound to the full-dimensional centres, in double precision."""
    left_level = left.levels[level]
    right_level = right.levels[level]
    centres = right.points[right_level.starts[right_nodes]]
    max_radius = right_level.radii[right_nodes].max()
    batch_size = COSINE_BATCH_SIZE // len(right_nodes) + 1
    for batch in (
        left_nodes[start : start + batch_size]
        for start in range(0, len(left_nodes), batch_size)
    ):
        cosines = left.points[left_level.starts[batch]] @ centres.T
        hits = np.flatnonzero(
            may_be_within(cosines, reach + max_radius + left_level.radii[batch, None])
        )
        a = batch[hits // len(right_nodes)]
        b = right_nodes[hits % len(right_nodes)]
        cosines = cosines.ravel()[hits]
        mask = may_be_within(
            cosines, reach + left_level.radii[a] + right_level.radii[b]
        ) & ((a <= b) | (left is not right))
        yield a[mask], b[mask], cosines[mask]
