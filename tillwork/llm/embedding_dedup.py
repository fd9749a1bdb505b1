"""Exact near-duplicate search over embeddings by cosine similarity, using a distributed cover tree.

Identical vectors are deduplicated first. The top level of the tree is a bounded number of *cells*, each with a centre
and a covering radius. Each cell is partitioned into *blocks* that fit in one task, and each block is a subtree. Two
blocks are compared only if their cells' radii allow a similar pair, and each comparison emits counts and one link per
vector instead of every matching pair.

Pruning efficiency depends on the data. Clustered vectors need few block comparisons. Uniformly distributed
high-dimensional vectors need all of them, which makes the cost quadratic in the number of vectors.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwork.llm.batches import chunked_udf, concat_ranges
from tillwork.llm.cover_tree import (
    CoverTree,
    PointRanges,
    build_tree_layout,
    find_similar_ranges,
    cosine_to_distance,
    may_be_within,
    normalize_vectors,
)
from tillwork.llm.forest import UnionFind
from tillwork.llm.subsets import bounded_sample, with_shared_id_links
from tillwork.operators.components import connected_components
from tillwork.operators.joins import lookup_join
from tillwork.session import staged

SIMILARITY_THRESHOLD = 0.95
# Maximum vector elements per block (32 MB), and the minimum vectors per block when splitting a small table.
BLOCK_NUMBERS, SMALLEST_BLOCK = 1 << 22, 1024
MAX_CELLS = 512
SAMPLE_PER_CELL = 16
# Target cell size as a fraction of a block. The headroom keeps random variation from splitting most cells in two.
CELL_FILL_FACTOR = 0.8


def embedding_components(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    block_size: int | None = None,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Find connected components, linking rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, its number of direct links ``n_links``, the minimum id in its component as
    ``component_id``, and ``kept``, which flags rows with that id. Similarity is computed in double precision.
    ``max_cells`` and ``block_size`` (by default derived from the vector dimension) affect performance only. Cell
    centres are selected from a sample of `SAMPLE_PER_CELL` vectors per cell.

    A vector that is null, empty, all zero or contains a null or non-finite value has no links, and vectors of
    different dimensions are never linked. A row with a null id has no links or component and is kept. Rows that share
    an id count as separate vectors but belong to the same component. Other columns are ignored.
    """
    vectors_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    deduplicated_df = (
        vectors_df.filter(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    points_df = staged(
        deduplicated_df.withColumn("point", F.monotonically_increasing_id())
    )

    matches_df = staged(
        _compare_block_pairs(points_df, threshold, block_size, max_cells)
    )
    link_counts_df = matches_df.groupBy("point").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        with_shared_id_links(
            matches_df.select("node", "lowest"), vectors_df.filter(is_valid), points_df
        )
    )
    annotated_df = points_df.join(link_counts_df, "point", "left").join(
        components_df, "node", "left"
    )

    n_links = F.zeroifnull("links") + F.col("copies") - 1
    valid_df = lookup_join(
        vectors_df.filter(is_valid), annotated_df, "embedding"
    ).select("vec_id", n_links, F.coalesce("root", "node"))
    invalid_df = vectors_df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    result_df = valid_df.union(invalid_df).toDF("vec_id", "n_links", "component_id")
    return result_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare_block_pairs(
    points_df: DataFrame, threshold: float, block_size: int | None, max_cells: int
) -> DataFrame:
    """Return one row per block pair and linked point, with its ``links`` count and ``lowest`` reachable node."""
    n_points, dimension = points_df.agg(
        F.count("*"), F.coalesce(F.mode(F.size("embedding"), True), F.lit(1))
    ).first()
    # Each block is replicated once per comparison, so use the fewest blocks that fit in memory and keep the cores busy.
    target_blocks = math.isqrt(
        4 * points_df.sparkSession.sparkContext.defaultParallelism
    )
    block_size = block_size or min(
        BLOCK_NUMBERS // dimension + 1, max(SMALLEST_BLOCK, n_points // target_blocks)
    )
    centres = _select_centres(
        points_df,
        dimension,
        min(max_cells, max(1, round(n_points / (CELL_FILL_FACTOR * block_size)))),
    )

    assign_cell = chunked_udf(
        lambda vectors: _nearest_centres(vectors, centres),
        "struct<cell:int,distance:double>",
    )
    assigned_df = staged(
        points_df.select("*", F.inline(F.array(assign_cell("embedding"))))
    )
    extents = (
        assigned_df.groupBy("cell")
        .agg(F.count("*").alias("size"), F.max("distance").alias("radius"))
        .collect()
    )

    # Small enough to broadcast: at most ``max_cells`` rows, plus one for each other vector dimension.
    cell_rows = [
        (
            e.cell,
            -(-e.size // block_size),
            _find_neighbour_cells(e, extents, centres, threshold),
        )
        for e in extents
    ]
    cells_df = F.broadcast(
        points_df.sparkSession.createDataFrame(
            cell_rows, "cell int, blocks int, neighbours array<int>"
        )
    )

    def make_block_id(cell_col: str, block_index: Column) -> Column:
        return F.shiftleft(F.col(cell_col).cast("bigint"), 32) + block_index

    block_id = make_block_id("cell", F.pmod(F.xxhash64("point"), "blocks")).alias(
        "block"
    )
    blocks_df = assigned_df.join(cells_df, "cell").select(
        *points_df.columns, "cell", block_id
    )
    tree_schema = (
        blocks_df.schema.toNullable().add("position", "integer").add("debut", "integer")
    )
    trees_df = blocks_df.groupBy("block").applyInArrow(
        lambda table: _build_tree(table, threshold), tree_schema
    )

    neighbours_df = (
        trees_df.join(cells_df, "cell")
        .withColumn("cell", F.explode("neighbours"))
        .drop("blocks", "neighbours")
    )
    replicated_df = neighbours_df.join(cells_df, "cell").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pair_ids = ("block", make_block_id("cell", F.col("part")))
    keyed_df = replicated_df.select(
        *trees_df.drop("cell").columns,
        F.least(*pair_ids).alias("low"),
        F.greatest(*pair_ids).alias("high")
    )
    block_pairs = keyed_df.groupBy("low", "high")
    output_schema = "point bigint, node bigint, links bigint, lowest bigint"
    return block_pairs.applyInArrow(
        lambda table: _compare_blocks(table, threshold), output_schema
    )


def _select_centres(points_df: DataFrame, dimension: int, n_centres: int) -> np.ndarray:
    """Select centres by farthest-first traversal over a sample of the vectors with the given dimension."""
    sample = bounded_sample(
        points_df.filter(F.size("embedding") == dimension),
        n_centres * SAMPLE_PER_CELL,
        "node",
    ).collect()
    candidates = normalize_vectors(
        np.array([row.embedding for row in sample] or [[1.0] * dimension])
    )
    centres = []
    max_similarities = np.full(len(candidates), -np.inf)
    for _ in range(min(n_centres, len(candidates))):
        centres.append(candidates[max_similarities.argmin()])
        max_similarities = np.maximum(max_similarities, candidates @ centres[-1])
    return np.array(centres)


def _nearest_centres(vectors: pa.Array, centres: np.ndarray) -> pa.Array:
    """Return each vector's nearest cell and distance. Vectors of a different dimension go to cell ``-dimension``."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    cells = -dimensions.astype(np.int32)
    distances = np.zeros(len(vectors))
    same_dimension = dimensions == centres.shape[1]
    if same_dimension.any():
        points = _to_unit_vectors(vectors.filter(same_dimension))
        cells[same_dimension] = (points @ centres.T).argmax(axis=1)
        distances[same_dimension] = np.linalg.norm(
            points - centres[cells[same_dimension]], axis=1
        )
    return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])


def _find_neighbour_cells(
    extent: Row, extents: Sequence[Row], centres: np.ndarray, threshold: float
) -> list[int]:
    if extent.cell < 0:
        return [extent.cell]
    cosines = centres @ centres[extent.cell]
    search_radius = extent.radius + cosine_to_distance(threshold)
    return [
        e.cell
        for e in extents
        if e.cell >= 0 and may_be_within(cosines[e.cell], search_radius + e.radius)
    ]


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_vectors(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    )


def _build_tree(block: pa.Table, threshold: float) -> pa.Table:
    # Sort first so that the tree is deterministic across task retries.
    block = block.sort_by("point")
    order, insertion_levels = build_tree_layout(
        _to_unit_vectors(block["embedding"]), threshold
    )
    positions = pa.array(np.arange(len(block), dtype=np.int32))
    return (
        block.take(order)
        .append_column("position", positions)
        .append_column("debut", pa.array(insertion_levels))
    )


def _compare_blocks(table: pa.Table, threshold: float) -> pa.Table:
    table = table.sort_by([("block", "ascending"), ("position", "ascending")])
    block_ids, insertion_levels, nodes, copies = (
        table[name].to_numpy() for name in ("block", "debut", "node", "copies")
    )
    trees = {
        block_id: CoverTree(
            _to_unit_vectors(table["embedding"].filter(block_ids == block_id)),
            insertion_levels[block_ids == block_id],
            threshold,
        )
        for block_id in np.unique(block_ids)
    }
    low_block = table["low"][0].as_py()
    high_block = table["high"][0].as_py()
    accumulator = _LinkAccumulator(copies)
    # Hash partitioning a cell can leave a block empty.
    if low_block in trees and high_block in trees:
        offset = np.searchsorted(block_ids, high_block)
        for left, right in find_similar_ranges(
            trees[low_block], trees[high_block], threshold
        ):
            accumulator.add(
                left, PointRanges(right.starts + offset, right.stops + offset)
            )
    link_counts = accumulator.links()
    columns = {
        "point": table["point"],
        "node": nodes,
        "links": link_counts,
        "lowest": accumulator.forest.lowest(nodes),
    }
    return pa.table(columns).filter(link_counts > 0)


class _LinkAccumulator:
    """Accumulates per-point link counts and connected components from fully linked pairs of point ranges."""

    def __init__(self, copies: np.ndarray):
        self.forest = UnionFind(len(copies))
        self._copies = copies
        self._copies_before = np.append(0, np.cumsum(copies))
        # Difference array: a range's count is added at its start and subtracted at its stop.
        self._steps = np.zeros(len(copies) + 1, np.int64)
        self._counted_itself = np.zeros(len(copies), bool)

    def add(self, left: PointRanges, right: PointRanges) -> None:
        is_distinct = left.starts != right.starts
        for source, target, should_count in (
            (left, right, True),
            (right, left, is_distinct),
        ):
            link_counts = (
                self._copies_before[target.stops] - self._copies_before[target.starts]
            ) * should_count
            np.add.at(self._steps, source.starts, link_counts)
            np.subtract.at(self._steps, source.stops, link_counts)
            is_multi_point = source.stops - source.starts > 1
            starts, unique_indices = np.unique(
                source.starts[is_multi_point], return_index=True
            )
            sizes = source.stops[is_multi_point][unique_indices] - starts
            self.forest.join(concat_ranges(starts, sizes), np.repeat(starts, sizes))
        self._counted_itself[
            concat_ranges(
                left.starts[~is_distinct], (left.stops - left.starts)[~is_distinct]
            )
        ] = True
        self.forest.join(left.starts, right.starts)

    def links(self) -> np.ndarray:
        return np.cumsum(self._steps[:-1]) - self._copies * self._counted_itself
