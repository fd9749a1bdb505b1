"""Market basket analysis. A basket is the set of distinct products on one order.

Co-occurrence counts come from generating the product pairs of each basket, which is only done directly for
orders of bounded size. Oversized orders are counted in full but are never collected in one task. The largest
of them, the *giant* baskets, aren't exploded into pairs at all. Instead, each product gets a bitmask, ``kind``,
with one bit per giant basket that contains it, so a bitwise AND gives the giant baskets that two products
share. Pairs that occur only in giant baskets are found by comparing bitmasks block by block, pruning those
that can't reach the result. An order containing the whole catalog produces a single distinct bitmask.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup_join, union_by_name
from tillwork.operators.ordering import Order
from tillwork.session import materialize, get_shuffle_partitions, staged

# Maximum number of lines an order can have for its pairs to be generated directly.
PAIRING_LIMIT = 500
# Number of the largest oversized baskets to encode as bitmasks. The rest are paired block by block.
MAX_GIANTS = 256
# Approximate number of members per block of an oversized basket.
BLOCK_SIZE = 500


class Baskets:
    """The baskets of ``items``, grouped once and staged so that later counts don't shuffle the lines again.

    ``ordinary`` has one row per basket with its sorted products. The items of ``oversized`` baskets are
    kept separately in ``bulk``, with one row per order and product.
    """

    def __init__(self, items: DataFrame, pairing_limit: int):
        self.oversized = staged(
            items.groupBy("order_id").count().filter(F.col("count") > pairing_limit)
        )
        self.oversized_count = self.oversized.count()
        self.bulk = items.filter(F.lit(False))
        if self.oversized_count:
            self.bulk = staged(
                lookup_join(items, self.oversized, "order_id", "semi").distinct()
            )
            items = lookup_join(items, self.oversized, "order_id", "anti")
        self.ordinary = staged(
            items.groupBy("order_id").agg(
                F.sort_array(F.collect_set("product_id")).alias("basket")
            )
        )

    def count(self) -> int:
        """Count the baskets of all sizes."""
        return self.ordinary.count() + self.oversized_count

    def items(self, set_size: int = 1) -> DataFrame:
        """Return one row per order and product. Baskets with fewer than ``set_size`` products may be omitted."""
        eligible_baskets = self.ordinary.filter(F.size("basket") >= set_size)
        return eligible_baskets.select(
            "order_id", F.explode("basket").alias("product_id")
        ).unionByName(self.bulk)

    def pair_counts(
        self, min_orders: int, max_companions: int | None = None
    ) -> DataFrame:
        """Return the exact ``orders_together`` of each (``product_id``, ``companion_id``) pair that reaches ``min_orders``.

        If ``max_companions`` is set, pairs that can't rank in a product's top ``max_companions`` may be pruned.
        """
        oversized_by_size = self.oversized.orderBy(F.desc("count"), "order_id")
        giant_order_ids = (
            [basket.order_id for basket in oversized_by_size.take(MAX_GIANTS)]
            if self.oversized_count
            else []
        )
        in_giant_basket = F.col("order_id").isin(giant_order_ids)
        pairs = _generate_basket_pairs(self.ordinary)
        if self.oversized_count > len(giant_order_ids):
            pairs = pairs.unionByName(
                _generate_pairs_by_block(self.bulk.filter(~in_giant_basket))
            )
        counts = _count_symmetric_pairs(pairs)
        if giant_order_ids:
            counts = _add_giant_basket_counts(
                counts,
                self.bulk.filter(in_giant_basket),
                giant_order_ids,
                min_orders,
                max_companions,
            )
        return counts.filter(F.col("orders_together") >= min_orders)


def product_pairs(
    lines: DataFrame,
    max_companions: int = 5,
    min_orders: int = 2,
    pairing_limit: int = PAIRING_LIMIT,
) -> DataFrame:
    """Return each product's most frequent companions with confidence and lift, breaking ties by lowest id."""
    baskets = Baskets(_items(lines), pairing_limit)
    order_counts = (
        baskets.items().groupBy("product_id").agg(F.count("*").alias("orders"))
    )
    pairs = baskets.pair_counts(min_orders, max_companions)
    top_pairs = _top_n_per_group(
        pairs, "product_id", [F.desc("orders_together"), "companion_id"], max_companions
    )
    joined = lookup_join(
        top_pairs.join(order_counts, "product_id"),
        order_counts.toDF("companion_id", "companion_orders"),
        "companion_id",
    )
    confidence = F.col("orders_together") / F.col("orders")
    return joined.select(
        "product_id",
        "companion_id",
        F.col("place").alias("companion_rank"),
        "orders_together",
        confidence.alias("confidence"),
        (confidence * baskets.count() / F.col("companion_orders")).alias("lift"),
    )


def frequent_product_sets(
    lines: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 10_000),
    pairing_limit: int = PAIRING_LIMIT,
) -> DataFrame:
    """Return every itemset of two or more products that meets both ``min_orders`` and ``min_support``.

    Itemsets grow by one product per pass, from the rarest product to the most common, so a best seller
    never starts an itemset. Each pass checks an itemset's few candidate extensions only against the
    baskets that contain it, so the subsets of a basket are never enumerated.
    """
    all_items = _items(lines)
    basket_count = all_items.agg(F.count_distinct("order_id")).first()[0]
    min_count = max(min_orders, math.ceil(basket_count * min_support))
    # A product's line count is an upper bound on its basket count and is much cheaper to compute.
    line_counts = staged(
        all_items.groupBy("product_id")
        .agg(F.count("*").alias("lines"))
        .filter(F.col("lines") >= min_count)
    )
    baskets = Baskets(
        lookup_join(all_items, line_counts, "product_id", "semi"), pairing_limit
    )

    pairs = lookup_join(baskets.pair_counts(min_count), line_counts, "product_id")
    rarer_first = F.array("lines", "product_id") < F.array(
        "companion_lines", "companion_id"
    )
    links = staged(
        lookup_join(
            pairs, line_counts.toDF("companion_id", "companion_lines"), "companion_id"
        ).filter(rarer_first)
    )
    itemsets = links.select(
        F.array("product_id").alias("stem"),
        "companion_id",
        F.col("orders_together").alias("count"),
    )

    itemsets_by_level = [itemsets]
    items = baskets.items(set_size=3)
    occurrences = _find_supporting_orders(
        items.select("order_id", F.array("product_id").alias("stem")), itemsets, items
    )
    while not (
        candidates := staged(_extend_itemsets(itemsets_by_level[-1], links))
    ).isEmpty():
        occurrences = materialize(
            _find_supporting_orders(
                occurrences.select("order_id", _members().alias("stem")),
                candidates,
                items,
            )
        )
        itemsets_by_level.append(
            materialize(
                occurrences.groupBy("stem", "companion_id")
                .count()
                .filter(F.col("count") >= min_count)
            )
        )
    return union_by_name(itemsets_by_level).select(
        F.sort_array(_members()).alias("product_ids"),
        F.size(_members()).alias("set_size"),
        F.col("count").alias("order_count"),
        F.try_divide("count", F.lit(basket_count)).alias("support"),
    )


def _items(lines: DataFrame) -> DataFrame:
    return lines.select("order_id", "product_id").filter(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    )


def _top_n_per_group(
    df: DataFrame, group_column: str, order_by: Order, count: int
) -> DataFrame:
    """Keep the first ``count`` rows of each group. Spark already applies the group limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def _generate_basket_pairs(baskets: DataFrame) -> DataFrame:
    later_products = F.slice("basket", F.col("position") + 2, F.size("basket"))
    exploded = baskets.select("basket", F.posexplode("basket").alias("position", "low"))
    return exploded.select("low", F.explode(later_products).alias("high"))


def _generate_pairs_by_block(items: DataFrame) -> DataFrame:
    member_blocks = _join_basket_blocks(items.toDF("order_id", "member"))
    return member_blocks.select(
        F.col("member").alias("low"), F.explode("others").alias("high")
    ).filter("low < high")


def _join_basket_blocks(members: DataFrame) -> DataFrame:
    """Self-join each oversized basket across all tasks, returning one row per ``member`` and block of ``others``."""
    block_counts = members.groupBy("order_id").agg(
        F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks")
    )
    blocks = staged(
        lookup_join(members, block_counts, "order_id")
        .groupBy(
            "order_id", "blocks", F.pmod(F.xxhash64("member"), "blocks").alias("block")
        )
        .agg(F.collect_list("member").alias("others"))
    )
    target_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    replicated = blocks.select(
        "order_id", target_block, F.col("others").alias("visitors")
    )
    repartitioned = replicated.repartition(
        get_shuffle_partitions(members.sparkSession), "order_id", "block"
    )
    return repartitioned.join(blocks, ["order_id", "block"]).select(
        F.explode("visitors").alias("member"), "others"
    )


def _count_symmetric_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "product_id", "companion_id"
    )
    return (
        pairs.groupBy("low", "high")
        .agg(F.count("*").alias("orders_together"))
        .select(both_directions, "orders_together")
    )


def _add_giant_basket_counts(
    counted: DataFrame,
    items: DataFrame,
    giant_order_ids: list[int],
    min_orders: int,
    max_companions: int | None,
) -> DataFrame:
    """Add the giant baskets to the pair counts of all other baskets. ``giant_order_ids`` lists the largest basket first."""
    basket_index = F.col("place")
    word_indices = range(math.ceil(len(giant_order_ids) / 64))
    indexed_items = items.withColumn(
        "place",
        F.array_position(F.lit(giant_order_ids), F.col("order_id")).cast("int") - 1,
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), basket_index % 64)
    bitmask = F.array(
        *(
            F.bit_or(F.when(F.floor(basket_index / 64) == i, bit).otherwise(0))
            for i in word_indices
        )
    )
    product_masks = materialize(
        indexed_items.groupBy("product_id").agg(bitmask.alias("kind"))
    )
    companion_masks = product_masks.toDF("companion_id", "companion_kind")
    shared_giant_count = F.zeroifnull(
        _count_shared_bits(F.col("kind"), F.col("companion_kind"), word_indices)
    )
    updated_counts = lookup_join(
        lookup_join(counted, product_masks, "product_id"),
        companion_masks,
        "companion_id",
    ).select(
        "product_id",
        "companion_id",
        (F.col("orders_together") + shared_giant_count).alias("shared"),
    )

    # Find pairs that occur only in giant baskets. Products with the same bitmask always tie, so keep only
    # the lowest ids, plus one extra because one of them may be the product itself.
    top_n = max_companions and max_companions + 1
    if top_n:
        companion_masks = _top_n_per_group(
            companion_masks, "companion_kind", ["companion_id"], top_n
        )
    # Two bitmasks that share n giant baskets must share one outside the n - 1 largest, so those can be skipped.
    candidate_items = lookup_join(
        indexed_items.filter(basket_index >= min_orders - 1),
        product_masks,
        "product_id",
    )
    matches = lookup_join(
        companion_masks,
        _find_top_overlaps(candidate_items, word_indices, min_orders, top_n),
        "companion_kind",
        "inner",
    )
    if top_n:
        matches = _top_n_per_group(
            matches, "kind", [F.desc("shared"), "companion_id"], top_n
        )
    giant_pairs = lookup_join(product_masks, matches, "kind", "inner").filter(
        F.col("product_id") != F.col("companion_id")
    )
    return (
        updated_counts.unionByName(giant_pairs.select(updated_counts.columns))
        .groupBy("product_id", "companion_id")
        .agg(F.max("shared").alias("orders_together"))
    )


def _count_shared_bits(kind: Column, other: Column, word_indices: range) -> Column:
    return sum(F.bit_count(kind[i].bitwiseAND(other[i])) for i in word_indices)


def _find_top_overlaps(
    items: DataFrame, word_indices: range, min_orders: int, top_n: int | None
) -> DataFrame:
    """Pair bitmasks that co-occur in ``items`` and share at least ``min_orders`` giant baskets, keeping ``top_n`` each."""
    basket_masks = items.groupBy("order_id", "kind").agg(
        F.min("product_id").alias("lowest")
    )
    member_blocks = _join_basket_blocks(
        basket_masks.select("order_id", F.struct("kind", "lowest").alias("member"))
    )

    def score_overlap(other: Column) -> Column:
        sort_key = -_count_shared_bits(
            F.col("member.kind"), other["kind"], word_indices
        )
        return F.struct(
            sort_key.alias("merit"),
            other["lowest"].alias("lowest"),
            other["kind"].alias("companion_kind"),
        )

    frequent = F.filter(
        F.transform("others", score_overlap), lambda pair: -pair["merit"] >= min_orders
    )
    top_in_block = F.slice(F.sort_array(frequent), 1, top_n) if top_n else frequent
    pairs = member_blocks.select("member.kind", F.inline(top_in_block)).distinct()
    top_pairs = (
        _top_n_per_group(pairs, "kind", ["merit", "lowest"], top_n) if top_n else pairs
    )
    return staged(
        top_pairs.select("kind", "companion_kind", (-F.col("merit")).alias("shared"))
    )


def _members() -> Column:
    return F.concat("stem", F.array("companion_id"))


def _extend_itemsets(itemsets: DataFrame, links: DataFrame) -> DataFrame:
    """Generate candidates by adding a product that is frequent with both an itemset's last member and its prefix."""
    extensions = links.select(F.col("product_id").alias("last"), "companion_id")
    prefixes = itemsets.select(
        "stem", _members().alias("members"), F.col("companion_id").alias("last")
    )
    return (
        lookup_join(prefixes, extensions, "last", "inner")
        .join(itemsets, ["stem", "companion_id"], "semi")
        .select(F.col("members").alias("stem"), "companion_id")
    )


def _find_supporting_orders(
    prefix_orders: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Find the orders that contain each candidate itemset, among those known to contain its prefix (``stem``)."""
    candidate_orders = lookup_join(
        prefix_orders, candidates.select("stem", "companion_id"), "stem", "inner"
    )
    return lookup_join(
        candidate_orders,
        items.toDF("order_id", "companion_id"),
        ["order_id", "companion_id"],
        "semi",
    )
