from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    reference_connected_components,
    with_conflicting_columns,
)
from tillwork.llm.cover_tree import (
    CoverTree,
    build_tree_layout,
    find_similar_ranges,
    level_radii,
    outlines,
    normalize_vectors,
)
from tillwork.llm.embedding_dedup import embedding_components
from tillwork.llm.queries import embedding_duplicates, read_table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count, dimensions, seed=0):
    """Generate clustered vectors with varying noise, so that many pairs fall near any similarity threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[rng.integers(0, 12, count)]
    return centres + rng.normal(size=(count, dimensions)) * rng.uniform(
        0, 0.6, (count, 1)
    )


def build_cover_tree(points, threshold):
    order, insertion_levels = build_tree_layout(points, threshold)
    return CoverTree(points[order], insertion_levels, threshold)


def collect_similar_ranges(left, right, threshold):
    batches = find_similar_ranges(left, right, threshold)
    return [
        pair
        for left_bounds, right_bounds in batches
        for pair in zip(map(range, *left_bounds), map(range, *right_bounds))
    ]


def brute_force_components(ids, vectors, threshold=0.95):
    points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (points @ points.T >= threshold) & ~np.eye(len(ids), dtype=bool)
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return {
        key: (key, degree, component_ids[key], component_ids[key] == key)
        for key, degree in zip(ids, adjacency.sum(axis=1))
    }


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_cover_tree(normalize_vectors(generate_clustered_vectors(600, 4)), 0.99)
    assert len(tree.levels[0].starts) == 1 and len(tree.levels[-1].starts) == 600
    for level, radius in enumerate(level_radii(0.99)):
        parent_level, child_level = tree.levels[level : level + 2]
        assert (
            set(parent_level.starts) <= set(child_level.starts)
            and child_level.radii.max() <= radius + 1e-6
        )
        for node in range(len(parent_level.starts)):
            centres = tree.points[
                child_level.starts[tree.children(level, np.array([node]))]
            ]
            assert (
                np.linalg.norm(centres[:, None] - centres, axis=2) <= radius
            ).sum() == len(centres)


@pytest.mark.parametrize(
    "dimensions, threshold",
    [(1, 0.95), (2, 0.9999), (3, 0.95), (64, 0.95), (16, 0.5), (8, -0.2)],
)
def test_dual_tree_traversal_matches_brute_force(dimensions, threshold):
    points = normalize_vectors(generate_clustered_vectors(700, dimensions))
    left = build_cover_tree(points[:400], threshold)
    right = build_cover_tree(points[400:], threshold)
    for other, pair_mask in (
        (right, np.ones((400, 300), bool)),
        (left, np.triu(np.ones((400, 400), bool), 1)),
    ):
        pairs = (
            pair
            for left_range, other_range in collect_similar_ranges(
                left, other, threshold
            )
            for pair in product(left_range, other_range)
        )
        actual = sorted([a, b] for a, b in pairs if other is right or a < b)
        assert (
            actual
            and actual
            == np.argwhere(
                (left.points @ other.points.T >= threshold) & pair_mask
            ).tolist()
        )


@pytest.mark.parametrize("dimensions", [1, 5, 64])
def test_outlines_give_upper_bound_on_cosine_similarity(dimensions):
    points = normalize_vectors(generate_clustered_vectors(300, dimensions))
    assert (outlines(points) @ outlines(points).T >= points @ points.T - 1e-6).all()


@pytest.mark.parametrize("dimensions", [64, 2048])
def test_near_threshold_pairs_are_compared_in_double_precision(dimensions):
    # Only the coordinates retained by ``outlines`` are nonzero, so its upper bound is tight.
    left, orthogonal = np.random.default_rng(4).normal(size=(2, 200, dimensions)) * (
        np.arange(dimensions) < dimensions // 4
    )
    left = normalize_vectors(left)
    orthogonal = normalize_vectors(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = 0.95 + np.resize([1e-12, -1e-12], (200, 1))
    right = cosines * left + np.sqrt(1 - cosines**2) * orthogonal
    assert (
        len(
            collect_similar_ranges(
                build_cover_tree(left, 0.95), build_cover_tree(right, 0.95), 0.95
            )
        )
        == 100
    )


def test_dense_cluster_yields_single_range_pair():
    tree = build_cover_tree(
        normalize_vectors(1 + np.random.default_rng(3).normal(0, 0.03, (30_000, 64))),
        0.95,
    )
    assert collect_similar_ranges(tree, tree, 0.95) == [(range(30_000), range(30_000))]


@pytest.mark.parametrize(("dimensions", "max_cells"), [(3, 512), (32, 3)])
def test_partitioned_search_matches_brute_force_on_skewed_data(
    spark, as_if_large, dimensions, max_cells
):
    vectors = generate_clustered_vectors(600, dimensions, seed=1)
    vectors[::3] = vectors[1]
    ids = np.random.default_rng(2).permutation(np.arange(-100, 500)).tolist()
    df = spark.createDataFrame(list(zip(ids, vectors.tolist())), EMBEDDINGS_SCHEMA)
    assert collect_by_id(
        embedding_components(df, block_size=40, max_cells=max_cells)
    ) == brute_force_components(ids, vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    similar_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.1]),
        (22, [1.0, 1.1]),
        (None, [1.0, 1.1]),
    ]
    higher_dim_rows = [(30, [1.0, 1.0, 0.0]), (31, [2.0, 2.0, 0.1]), (32, [1.0] * 5000)]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*enumerate(invalid_vectors), *similar_rows, *higher_dim_rows],
            EMBEDDINGS_SCHEMA,
        ),
        "node",
        "kept",
        "cell",
    )
    assert embedding_components(df).orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 22, 22)),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
    ]


def test_vectors_with_same_id_share_component_but_keep_separate_link_counts(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.1]),
        (2, [0.0, 1.0]),
        (2, [-1.0, 0.0]),
        (3, [0.1, 1.0]),
    ]
    result_df = embedding_components(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    ).drop("kept")
    assert sorted(result_df.collect()) == [
        (1, 1, 1),
        (2, 0, 1),
        (2, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
    ]


def test_similarity_threshold_is_inclusive(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0] * 4), (3, [0.0, 0.0, -1e-9, 1.0])],
        EMBEDDINGS_SCHEMA,
    )
    assert [
        row.n_links for row in embedding_components(df, 0.5).orderBy("vec_id").collect()
    ] == [1, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert not embedding_components(
        spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    ).collect()


def test_job_matches_brute_force(spark, extract):
    ids, vectors = zip(
        *read_table(spark, extract, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert collect_by_id(
        embedding_duplicates(spark, extract)
    ) == brute_force_components(ids, np.array(vectors))
