import math
import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    reference_connected_components,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)
from tillwork.llm.forest import UnionFind
from tillwork.llm.queries import read_table, simhash_duplicates
from tillwork.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint,
    simhash_components,
)
from tillwork.llm.vantage_tree import VantageTree, split_search, compute_tree_depth


def plain_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, reach=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= reach
    ]
    return reference_connected_components(fingerprints, edges)


def generate_similar_fingerprints(seed):
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    for _ in range(1500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.7
            else rng.getrandbits(64)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def brute_force_pairs(fingerprints, reach):
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= reach
    ).tolist()


def collect_pairs(batches):
    return sorted(pair for batch in batches for pair in batch.T.tolist())


def mean_leaves_per_query(tree, queries, reach, slack=None):
    return sum(
        len(visit.visitors) for visit in tree.visits(queries, reach, slack)
    ) / len(queries)


@pytest.mark.parametrize("reach", [0, 1, 4, 9])
def test_tree_search_matches_brute_force_and_prunes_leaves(reach):
    fingerprints = generate_similar_fingerprints(reach)
    tree = VantageTree(fingerprints, leaf_size=8)
    assert collect_pairs(tree.neighbours(fingerprints, reach)) == brute_force_pairs(
        fingerprints, reach
    )
    assert mean_leaves_per_query(tree, fingerprints, reach) < 0.9 * len(tree.leaves)


@pytest.mark.parametrize("bits", [0, 0b111, 0xFFFF << 20])
def test_tree_search_is_exact_when_split_bits_are_exhausted(bits):
    dense_cluster = [
        sum(1 << bit for bit in set_bits)
        for set_bits in combinations(range(0, 64, 2), 2)
    ]
    fingerprints = np.union1d(
        generate_similar_fingerprints(5), np.array(dense_cluster, np.uint64)
    )
    tree = VantageTree(fingerprints, leaf_size=1, bits=np.uint64(bits))
    assert collect_pairs(tree.neighbours(fingerprints, 3)) == brute_force_pairs(
        fingerprints, 3
    )


@pytest.mark.parametrize("levels_below", [0, compute_tree_depth(100, 4)])
def test_subtrees_of_sampled_tree_find_all_pairs_with_remaining_slack(levels_below):
    fingerprints = generate_similar_fingerprints(6)
    pair_batches = []
    top_tree = VantageTree(fingerprints[::10], leaf_size=10, levels_below=levels_below)
    indices_by_leaf = {
        visit.leaf: visit.visitors for visit in top_tree.visits(fingerprints, 0)
    }
    for leaf, query_indices, slack in top_tree.visits(fingerprints, 4):
        subtree = VantageTree(
            fingerprints[indices_by_leaf[leaf]],
            leaf_size=4,
            bits=top_tree.unused_bits[leaf],
        )
        pair_batches += [
            np.stack([query_indices[a], indices_by_leaf[leaf][b]])
            for a, b in subtree.neighbours(fingerprints[query_indices], 4, slack)
        ]
    assert collect_pairs(pair_batches) == brute_force_pairs(fingerprints, 4)


@pytest.mark.parametrize("reach", range(8))
def test_split_search_matches_brute_force(reach):
    fingerprints = generate_similar_fingerprints(reach)
    searches = (
        VantageTree(fingerprints, 2, half.bits).neighbours(
            fingerprints, reach, half.slack
        )
        for half in split_search(reach)
    )
    pairs = [pair for search in searches for pair in collect_pairs(search)]
    assert np.unique(pairs, axis=0).tolist() == brute_force_pairs(fingerprints, reach)


@pytest.mark.parametrize("depth", [6, 10, 14])
def test_leaves_visited_per_query_are_bounded_by_depth_and_slack(depth):
    fingerprints = np.random.default_rng(7).integers(0, 2**64, 6 << depth, np.uint64)
    for bits, slack in split_search(4):
        max_leaves = sum(
            math.comb(depth + 1, crossings) for crossings in range(slack + 1)
        )
        assert (
            mean_leaves_per_query(
                VantageTree(fingerprints, 8, bits), fingerprints[:200], 4, slack
            )
            <= max_leaves
        )


def test_union_find_matches_reference_connected_components():
    edges = np.random.default_rng(8).integers(0, 400, (2, 260))
    union_find = UnionFind(400)
    union_find.join(*edges[:, :100])
    union_find.join(*edges[:, 100:])
    assert union_find.lowest(np.arange(400)).tolist() == list(
        reference_connected_components(range(400), edges.T.tolist()).values()
    )


def test_fingerprints_of_edge_case_and_long_texts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two\tTHREE\x0bfour",
        "five words make a tie",
        "a\u00a0b",
        "echo " * 70_000,
    ]
    texts.append(generate_prose(random.Random(9), 7000))
    rows = (
        create_documents_df(spark, texts)
        .coalesce(1)
        .select(fingerprint("text"))
        .collect()
    )
    assert [row[0] % 2**64 for row in rows] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    "settings",
    [SimHash(shard_size=20), SimHash(shingle_words=2, max_distance=7, shard_size=60)],
)
def test_edit_chains_and_skewed_component_match_brute_force_across_shards(
    spark, as_if_large, settings
):
    rng = random.Random(10)
    texts = [*EDGE_CASE_TEXTS, *["a third of all rows"] * 200]
    for _ in range(20):
        words = generate_words(rng, 250)
        for _ in range(20):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = {
        doc_id: plain_fingerprint(text, settings.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    expected = brute_force_components(fingerprints, settings.max_distance)
    actual = collect_by_id(
        simhash_components(create_documents_df(spark, texts), settings)
    )
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    assert 20 < len(set(expected.values())) < len(set(fingerprints.values())) - 100


def test_simhash_duplicates_matches_brute_force(spark, extract):
    fingerprints = {
        row.doc_id: plain_fingerprint(row.text)
        for row in read_table(spark, extract, "documents").collect()
    }
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_components(fingerprints).items()
    }
    assert collect_by_id(simhash_duplicates(spark, extract)) == expected


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (-3, "a b"),
        (-3, "a b"),
        (5, "A  B"),
        (None, "a b"),
        (7, None),
        (6, ""),
        (8, "alone"),
    ]
    rows += [(5, "tied to a copy by its id"), (9, "tied to a copy by its id")]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        "fingerprint",
        "row",
        "node",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[:2] for row in deduplicated_df.orderBy("doc_id").collect()] == [
        (None, "a b"),
        (-3, "a b"),
        (6, ""),
        (8, "alone"),
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert not drop_near_duplicates(create_documents_df(spark, [])).collect()
