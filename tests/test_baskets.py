import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest

from tests.comparing import assert_results_equal, run_sql, collect_rows, run_named_query
from tests.shops import write_shop
from tillwork.operators import baskets as counting
from tillwork.operators.baskets import frequent_product_sets, product_pairs
from tillwork.plans import analysis
from tillwork.sources.store import open_snapshot
from tillwork.sources.tables import ORDER_ITEMS


def write_basket_shop(output_dir, baskets) -> str:
    items = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    items += [(None, 1), (None, 2), (0, None)]
    lines = [
        dict(zip(ORDER_ITEMS.columns, (line_id, *item), strict=False))
        for line_id, item in enumerate(items)
    ]
    return write_shop(output_dir, {ORDER_ITEMS: lines})


@pytest.fixture
def mixed_baskets(tmp_path) -> str:
    """Write many small baskets, a repeated five-product bundle, overlapping large baskets and two full-catalog ones."""
    rng = random.Random(5)
    small = [rng.choices(range(40), k=rng.randint(1, 4)) for _ in range(150)]
    large = [rng.sample(range(80), 15) for _ in range(6)]
    return write_basket_shop(
        tmp_path, [*small, *[[3, 7, 11, 50, 51]] * 4, *large, range(90), range(90)]
    )


def brute_force_frequent_itemsets(source: str, min_orders: int) -> list[tuple]:
    """Find frequent itemsets by extending each frequent itemset with every candidate product."""
    orders_by_product = defaultdict(set)
    for order_id, product_id in collect_rows(
        run_sql(source, "SELECT order_id, product_id FROM shop_order_items")
    ):
        if None not in (order_id, product_id):
            orders_by_product[product_id].add(order_id)
    all_orders = set().union(*orders_by_product.values())
    frequent_itemsets, stack = [], [([], all_orders)]
    while stack:
        itemset, itemset_orders = stack.pop()
        if len(itemset) >= 2:
            frequent_itemsets.append(
                (
                    itemset,
                    len(itemset),
                    len(itemset_orders),
                    len(itemset_orders) / len(all_orders),
                )
            )
        for product_id, product_orders in orders_by_product.items():
            if [product_id] > itemset[-1:] and len(
                itemset_orders & product_orders
            ) >= min_orders:
                stack.append(([*itemset, product_id], itemset_orders & product_orders))
    return sorted(frequent_itemsets)


@pytest.mark.parametrize("pairing_limit", [0, 10, 50, 500])
def test_product_pairs_are_independent_of_pairing_limit(
    spark, mixed_baskets, pairing_limit
):
    pairs = product_pairs(
        open_snapshot(spark, mixed_baskets).lines, pairing_limit=pairing_limit
    )
    assert_results_equal(pairs, run_named_query(mixed_baskets, "product_pairs"))


@pytest.mark.parametrize("min_orders", [1, 3, 4])
def test_oversized_baskets_are_fully_counted_for_any_min_orders(
    spark, mixed_baskets, min_orders
):
    lines = open_snapshot(spark, mixed_baskets).lines
    expected = product_pairs(lines, min_orders=min_orders)
    assert_results_equal(
        product_pairs(lines, min_orders=min_orders, pairing_limit=10), expected
    )


def test_huge_basket_overlapping_many_oversized_baskets_avoids_pair_explosion(
    spark, tmp_path
):
    """The 20,000 two-product baskets far exceed MAX_GIANTS, and each one overlaps the huge basket."""
    pair_baskets = [(first_id, first_id + 1) for first_id in range(0, 40_000, 2)]
    lines = open_snapshot(
        spark, write_basket_shop(tmp_path, [range(40_000), *pair_baskets])
    ).lines
    pairs = product_pairs(lines, pairing_limit=1).select(
        "product_id", "companion_id", "orders_together"
    )
    assert sorted(collect_rows(pairs)) == [
        (product_id, product_id ^ 1, 2) for product_id in range(40_000)
    ]


def test_huge_baskets_avoid_pair_explosion(spark, tmp_path):
    """Exploding these baskets into all product pairs would produce five billion rows."""
    source = write_basket_shop(
        tmp_path, [range(50_000), range(50_000), [49_998, 49_999]]
    )
    pairs = collect_rows(
        analysis.product_pairs(spark, source).select(
            "product_id", "companion_rank", "companion_id"
        )
    )
    assert set(Counter(pair[0] for pair in pairs).values()) == {5}
    assert [pair[2] for pair in pairs if pair[0] == 49_999] == [49_998, 0, 1, 2, 3]
    assert [pair[2] for pair in pairs if pair[0] == 2] == [0, 1, 3, 4, 5]


@pytest.mark.parametrize(
    "source", ["small_extract", "awkward_extract", "empty_extract"]
)
def test_frequent_itemsets_match_brute_force(spark, request, source):
    source = request.getfixturevalue(source)
    assert sorted(
        collect_rows(analysis.frequent_product_sets(spark, source))
    ) == brute_force_frequent_itemsets(source, 10)


def test_frequent_itemsets_count_oversized_baskets_and_respect_min_support(
    spark, mixed_baskets
):
    lines = open_snapshot(spark, mixed_baskets).lines
    actual = sorted(
        collect_rows(
            frequent_product_sets(
                lines, min_orders=2, min_support=Fraction(3, 100), pairing_limit=10
            )
        )
    )
    assert actual == brute_force_frequent_itemsets(mixed_baskets, 5)
    assert [3, 7, 11, 50, 51] in [itemset for itemset, *_ in actual]


def test_product_pairs_are_unchanged_with_small_max_giants_and_block_size(
    spark, mixed_baskets, monkeypatch
):
    monkeypatch.setattr(counting, "MAX_GIANTS", 4)
    monkeypatch.setattr(counting, "BLOCK_SIZE", 2)
    pairs = product_pairs(open_snapshot(spark, mixed_baskets).lines, pairing_limit=10)
    assert_results_equal(pairs, run_named_query(mixed_baskets, "product_pairs"))


def test_overlapping_huge_baskets_materialize_few_rows_per_product(
    spark, tmp_path, monkeypatch
):
    """Each of 2,048 products is in a distinct subset of 13 huge baskets, giving four million bitmask pairs."""
    masks = np.array(random.Random(6).sample(range(1, 2**13), 2048))
    source = write_basket_shop(
        tmp_path, [np.flatnonzero(masks >> bit & 1).tolist() for bit in range(13)]
    )
    writers = [Mock(wraps=counting.staged), Mock(wraps=counting.materialize)]
    monkeypatch.setattr(counting, "staged", writers[0])
    monkeypatch.setattr(counting, "materialize", writers[1])

    pairs = analysis.product_pairs(spark, source).select(
        "product_id", "companion_rank", "companion_id"
    )
    cooccurrence = np.bitwise_count(masks[:, None] & masks).astype(int) * ~np.eye(
        len(masks), dtype=bool
    )
    top_companions = np.argsort(-cooccurrence, kind="stable")[:, :5]
    expected = [
        (i, rank + 1, j)
        for (i, rank), j in np.ndenumerate(top_companions)
        if cooccurrence[i, j] >= 2
    ]
    assert sorted(collect_rows(pairs)) == expected
    assert max(
        call.args[0].count() for writer in writers for call in writer.call_args_list
    ) < 10 * len(masks)
