"""Near-duplicate detection with SimHash (Charikar, 2002) and exact range search in vantage-point trees.

Fingerprints are deduplicated first, so any number of exact copies is a single point. A small tree built on a sample
partitions the points into shards. Points near a boundary are also sent to adjacent shards as queries, and each shard
searches a local tree that extends its leaf of the partitioning tree. The sample only affects shard balance.
There are two partitioning trees, each starting on one half of the bits, and at least one finds every matching pair.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwork.llm.batches import WHITESPACE_TRANSLATION, chunked_udf, split_words
from tillwork.llm.forest import UnionFind
from tillwork.llm.subsets import bounded_sample, with_shared_id_links
from tillwork.llm.vantage_tree import (
    SearchHalf,
    VantageTree,
    split_search,
    compute_tree_depth,
)
from tillwork.operators.components import connected_components
from tillwork.operators.joins import lookup_join, union_by_name
from tillwork.session import staged

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
SAMPLE_PER_SHARD = 64
LEAF_SIZE = 128
QUERY_BATCHES_PER_SEARCH = 32


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents match if their fingerprints differ in at most ``max_distance`` bits.

    ``shingle_words`` is the number of words per shingle. ``shard_size`` is the approximate number of distinct
    fingerprints per task and does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = 1 << 19


def fingerprint(
    text: Column | str, shingle_words: int = SimHash.shingle_words
) -> Column:
    """Return the 64-bit SimHash of the full text. A bit is set if it is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle is treated as a
    single shingle. A null text or a text without words has fingerprint 0.
    """
    return chunked_udf(partial(_fingerprints, shingle_words=shingle_words), "bigint")(
        text
    )


def simhash_components(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts without words are matched like any other. Rows that share an id count as one document, and each gets an
    output row. A row with a null id matches nothing and has a null component. Other columns are ignored.
    """
    fingerprint_col = fingerprint("text", settings.shingle_words).alias("fingerprint")
    fingerprints = staged(
        documents.select(F.col("doc_id").cast("bigint"), fingerprint_col)
    )
    has_id = F.col("doc_id").isNotNull()
    nodes = staged(
        fingerprints.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(
        with_shared_id_links(
            _links(nodes, settings), fingerprints.filter(has_id), nodes
        )
    )
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("lowest")
    )
    component_id = F.when(has_id, F.col("lowest")).alias("component_id")
    return lookup_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Keep the document with the minimum id in each of the `simhash_components`, leaving its columns unchanged.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    by_id = (
        simhash_components(documents, settings)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = staged(id_stats.filter(~F.col("stays") | (F.col("rows") > 1)))

    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduped = lookup_join(rows, duplicate_ids.select("doc_id"), "doc_id", "anti")
    if not (tied_ids := duplicate_ids.filter("stays")).isEmpty():
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        deduped = deduped.unionByName(
            lookup_join(rows, tied_ids.select("doc_id"), "doc_id", "semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
    return deduped.select("row.*")


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, WHITESPACE_TRANSLATION)
    text_idx, first_word, widths = words.windows(shingle_words)
    stream = words.stream.tobytes()
    starts = words.gaps[first_word] + 1
    ends = words.gaps[first_word + widths]
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(text_idx), SHINGLE_BATCH_SIZE):
        batch = slice(start, start + SHINGLE_BATCH_SIZE)
        bounds = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(stream[a:b], HASH_SEED) for a, b in bounds], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        run_starts = np.flatnonzero(np.diff(text_idx[batch], prepend=-1))
        # Pack four 16-bit counters into each uint64 so that one addition updates all four.
        bit_counts[text_idx[batch][run_starts]] += np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), run_starts
        ).view(np.uint16)
    majority = 2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _links(nodes: DataFrame, settings: SimHash) -> DataFrame:
    """Return edges that yield the same connected components as the full set of matching pairs."""
    n_nodes = nodes.count()
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    target_shards = max(
        1,
        -(-n_nodes // settings.shard_size),
        min(parallelism, n_nodes // (4 * SAMPLE_PER_SHARD)),
    )
    sample_rows = bounded_sample(
        nodes.select("fingerprint"), target_shards * SAMPLE_PER_SHARD, "fingerprint"
    ).collect()
    sample = np.array([row.fingerprint for row in sample_rows], np.int64)
    per_shard = max(1, -(-len(sample) // target_shards))
    levels_below = compute_tree_depth(n_nodes // target_shards, LEAF_SIZE)

    def find_edges(half: SearchHalf) -> DataFrame:
        shard_tree = VantageTree(sample, per_shard, half.bits, levels_below)
        route = partial(
            _route_to_shards,
            shards=shard_tree,
            reach=settings.max_distance,
            slack=half.slack,
        )
        routed = nodes.mapInArrow(
            route,
            "fingerprint bigint, node bigint, shard int, slack short, visiting boolean",
        )
        by_shard = routed.repartitionById(
            len(shard_tree.leaves), "shard"
        ).sortWithinPartitions("visiting")
        search = partial(
            _search_shard,
            unused_bits=shard_tree.unused_bits,
            reach=settings.max_distance,
        )
        return by_shard.mapInArrow(search, "node bigint, other bigint")

    return union_by_name(map(find_edges, split_search(settings.max_distance)))


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], shards: VantageTree, reach: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        nodes = batch["node"].to_numpy()
        primary_shards = np.empty(len(batch), np.int32)
        for shard, member_idx, _ in shards.visits(fingerprints, 0):
            primary_shards[member_idx] = shard
        for shard, query_idx, remaining_slack in shards.visits(
            fingerprints, reach, slack
        ):
            # A pair only needs to be queried from one side. Alternate the direction between shards to balance the load.
            primary = primary_shards[query_idx]
            should_route = (primary == shard) | (
                (primary < shard) == ((primary + shard) % 2 == 0)
            )
            routing_cols = {
                "shard": np.full(len(query_idx), shard, np.int32),
                "slack": remaining_slack,
                "visiting": primary != shard,
            }
            yield pa.record_batch(
                {"fingerprint": fingerprints[query_idx], "node": nodes[query_idx]}
                | routing_cols
            ).filter(should_route)


def _search_shard(
    batches: Iterator[pa.RecordBatch], unused_bits: Sequence[np.uint64], reach: int
) -> Iterator[pa.RecordBatch]:
    """Index and self-join the shard's own rows, which must come first, then stream queries from other shards."""
    indexed_rows = None
    for is_query, group in groupby(
        _split_index_and_query_batches(batches),
        lambda batch: batch["visiting"][0].as_py(),
    ):
        if not is_query:
            indexed_rows = pa.Table.from_batches(group)
            bits = unused_bits[indexed_rows["shard"][0].as_py()]
            tree = VantageTree(indexed_rows["fingerprint"].to_numpy(), LEAF_SIZE, bits)
            yield _build_star_edges(tree, indexed_rows, indexed_rows, reach)
        elif indexed_rows is not None:
            for query_batches in batched(group, QUERY_BATCHES_PER_SEARCH):
                yield _build_star_edges(
                    tree, indexed_rows, pa.Table.from_batches(query_batches), reach
                )


def _split_index_and_query_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_indexed = batch["visiting"].false_count
        yield from (
            part for part in (batch[:n_indexed], batch[n_indexed:]) if len(part)
        )


def _build_star_edges(
    tree: VantageTree, indexed_rows: pa.Table, queries: pa.Table, reach: int
) -> pa.RecordBatch:
    """Find matching pairs and return an edge from each matched node to the minimum node in its local component."""
    all_rows = (
        indexed_rows
        if queries is indexed_rows
        else pa.concat_tables([indexed_rows, queries])
    )
    nodes = all_rows["node"].to_numpy()
    union_find = UnionFind(len(all_rows))
    for query_idx, match_idx in tree.neighbours(
        queries["fingerprint"].to_numpy(), reach, queries["slack"].to_numpy()
    ):
        union_find.join(query_idx + len(all_rows) - len(queries), match_idx)
    min_nodes = union_find.lowest(nodes)
    return pa.record_batch({"node": nodes, "other": min_nodes}).filter(
        nodes != min_nodes
    )
