import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise, permutations
from unittest.mock import Mock

import pytest

from tests.comparing import assert_results_equal, run_sql, collect_rows, run_named_query
from tests.shops import EXTRACTED_AT, write_shop
from tillwork.operators import replay
from tillwork.operators.discounts import DiscountPolicy
from tillwork.operators.replay import replay_calls
from tillwork.plans import discounts, loading
from tillwork.sources.store import open_snapshot
from tillwork.sources.tables import CUSTOMERS, DISCOUNT_REQUESTS, ORDERS
from tillwork.statements import render_statement


def write_single_customer_shop(
    output_dir, tier: str | None, amounts: list[str], requested_ids: list[int]
) -> str:
    """Write a shop with one customer, delivered orders 0, 1, ... and discount requests in ``requested_ids`` order."""
    orders = [
        {
            "order_id": order_id,
            "customer_id": 1,
            "order_status": "Delivered",
            "total_amount": Decimal(amount),
        }
        for order_id, amount in enumerate(amounts)
    ]
    requests = [
        {
            "request_id": -index,
            "sent_at": EXTRACTED_AT + timedelta(seconds=index),
            "order_id": order_id,
        }
        for index, order_id in enumerate(requested_ids)
    ]
    customer = {"customer_id": 1, "customer_name": "Made Up", "loyalty_tier": tier}
    return write_shop(
        output_dir, {CUSTOMERS: [customer], ORDERS: orders, DISCOUNT_REQUESTS: requests}
    )


def process_requests_sequentially(source: str) -> list[tuple]:
    """Process discount requests one at a time, as a naive reference implementation."""
    orders_with_tiers = run_sql(
        source, "FROM shop_orders LEFT JOIN shop_customers USING (customer_id)"
    )
    orders = {row["order_id"]: row for row in orders_with_tiers.to_pylist()}
    requests_sql = "SELECT DISTINCT * FROM discount_requests SEMI JOIN shop_orders USING (order_id) ORDER BY 2, 1"
    requests = run_sql(source, requests_sql)
    results = []
    for request in requests.to_pylist():
        order = orders[request["order_id"]]
        amount = order["total_amount"]
        lifetime_value = sum(
            other["total_amount"] or 0
            for other in orders.values()
            if other is not order
            and other["order_status"] == "Delivered"
            and other["customer_id"] == order["customer_id"] is not None
        )
        percent = {"Platinum": 15, "Gold": 10, "Silver": 5}.get(
            order["loyalty_tier"], 0
        )
        percent += 5 * ((amount or 0) > 1000) + 3 * (lifetime_value > 5000)
        if amount is not None:
            order["total_amount"] = (amount * (100 - percent) / 100).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        final_amount = order["total_amount"]
        results.append(
            (
                request["request_id"],
                order["order_id"],
                amount,
                lifetime_value,
                percent,
                final_amount,
            )
        )
    return sorted(results)


def collect_replayed_requests(spark, source: str, fold_limit: int) -> list[tuple]:
    snapshot = open_snapshot(spark, source)
    replayed = replay_calls(
        snapshot.read(DISCOUNT_REQUESTS),
        snapshot.orders,
        snapshot.customers,
        fold_limit=fold_limit,
    )
    return sorted(collect_rows(replayed.drop("sent_at")))


def test_bonus_thresholds_are_exclusive(spark, tmp_path):
    for name, amounts, percent in [
        ("at", ["1000", "5000"], 10),
        ("above", ["1000.01", "5000.01"], 18),
    ]:
        source = write_single_customer_shop(tmp_path / name, "Gold", amounts, [0])
        assert (
            discounts.apply_discounts(spark, source).first().discount_applied == percent
        )


def test_single_order_discount_returns_receipt(spark, tmp_path):
    source = write_single_customer_shop(tmp_path, "Platinum", ["3200", "15000"], [1])
    assert collect_rows(discounts.apply_discounts(spark, source, order_ids=0)) == [
        (
            0,
            1,
            "Platinum",
            "$3,200.00",
            23,
            "$2,464.00",
            "$15,000.00",
            "Discount applied successfully",
        )
    ]
    capped = discounts.apply_discounts(
        spark, source, order_ids=0, policy=DiscountPolicy(cap=20)
    )
    assert capped.first().final_amount == "$2,560.00"
    assert discounts.apply_discounts(spark, source, order_ids=99).isEmpty()


def test_policy_rejects_fractional_percentages():
    with pytest.raises(ValueError, match="whole percentages"):
        DiscountPolicy(loyal_bonus=0.5)


def test_apply_discounts_is_idempotent(spark, awkward_extract, store):
    for source in (awkward_extract, store, store):
        assert_results_equal(
            discounts.apply_discounts(spark, source, store),
            run_named_query(awkward_extract, "apply_discounts"),
        )
    expected_sql = f"""
        SELECT o.* REPLACE (coalesce(q.quoted_amount, total_amount) AS total_amount,
                            coalesce(q.quoted_percent, discount_percent) AS discount_percent)
        FROM shop_orders o
        LEFT JOIN (FROM ({render_statement("quote_discounts")}) SEMI JOIN discount_requests USING (order_id))
            q USING (order_id)
    """
    assert_results_equal(
        open_snapshot(spark, store).orders, run_sql(awkward_extract, expected_sql)
    )


def test_orders_discounted_in_previous_runs_are_skipped(spark, tmp_path, store):
    discounts.apply_discounts(
        spark,
        write_single_customer_shop(
            tmp_path / "extract", "Gold", ["100", "200", "300"], []
        ),
        store,
        0,
    )
    discounts.apply_discounts(spark, store, store, 1)
    discounts.apply_discounts(
        spark,
        store,
        store,
        spark.createDataFrame([(0,), (0,), (None,)], "order_id long"),
    )
    assert collect_rows(
        open_snapshot(spark, store).orders.select("order_id", "total_amount")
    ) == [(0, 90), (1, 180), (2, 300)]


@pytest.mark.parametrize("source", ["small_extract", "awkward_extract"])
def test_replay_matches_sequential_processing_and_is_idempotent(
    spark, request, store, source
):
    source = request.getfixturevalue(source)
    expected = process_requests_sequentially(source)
    for location in (source, store):
        replayed = discounts.replay_discount_calls(spark, location, store)
        assert sorted(collect_rows(replayed)) == expected
    final_orders_sql = """
        SELECT o.* REPLACE (coalesce(final_amount, total_amount) AS total_amount,
                            coalesce(discount_applied, discount_percent) AS discount_percent)
        FROM shop_orders o LEFT JOIN (FROM served JOIN discount_requests USING (request_id, order_id)) USING (order_id)
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, request_id DESC) = 1
    """
    assert_results_equal(
        open_snapshot(spark, store).orders,
        run_sql(source, final_orders_sql, served=replayed),
    )


@pytest.mark.usefixtures("as_if_large")
def test_replay_handles_mix_of_high_and_low_volume_customers(spark, awkward_extract):
    assert collect_replayed_requests(
        spark, awkward_extract, fold_limit=5
    ) == process_requests_sequentially(awkward_extract)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tier", ["Silver", None])
def test_replay_handles_high_volume_customer_crossing_loyalty_threshold_both_ways(
    spark, tmp_path, tier
):
    amounts = ["-900", "1500", *["250"] * 20]
    requested_ids = [
        *range(1, 22),
        *[0] * 15,
        *random.Random(3).choices(range(22), k=60),
    ]
    source = write_single_customer_shop(tmp_path, tier, amounts, requested_ids)
    expected = process_requests_sequentially(source)
    assert {row[3] > 5000 for row in expected} == {True, False}
    assert collect_replayed_requests(spark, source, fold_limit=10) == expected


def test_replay_handles_repeated_discounts_until_amount_converges(spark, tmp_path):
    source = write_single_customer_shop(
        tmp_path, None, ["99999999.99", "6000"], [0] * 5000
    )
    assert collect_replayed_requests(
        spark, source, fold_limit=100
    ) == process_requests_sequentially(source)


def test_replay_resolves_burst_of_bonus_eligibility_changes_in_one_pass(
    spark, tmp_path, monkeypatch
):
    """Each discounted refund raises order 0's lifetime value by $8, crossing the threshold; each sale reverses it."""
    amounts = ["0.05", "4519.50", *["-100", "160"] * 8]
    requested_ids = [
        *[0] * 40,
        *(order_id for other_id in range(2, 18) for order_id in (other_id, 0)),
    ]
    source = write_single_customer_shop(tmp_path, "Silver", amounts, requested_ids)
    expected = process_requests_sequentially(source)
    bonus_flags = [row[3] > 5000 for row in expected if row[1] == 0]
    assert sum(previous != current for previous, current in pairwise(bonus_flags)) >= 10
    monkeypatch.setattr(replay, "_guess", guess_spy := Mock(wraps=replay._guess))
    assert collect_replayed_requests(spark, source, fold_limit=35) == expected
    assert guess_spy.call_count == 1


@pytest.mark.parametrize(
    "jobs",
    list(permutations([discounts.apply_discounts, discounts.replay_discount_calls])),
)
def test_request_is_applied_exactly_once_across_both_jobs(spark, tmp_path, store, jobs):
    for job, source in zip(
        jobs,
        [write_single_customer_shop(tmp_path / "extract", "Gold", ["100"], [0]), store],
        strict=True,
    ):
        job(spark, source, store)
        assert open_snapshot(spark, store).orders.first().total_amount == 90


def test_single_discount_rewrites_only_affected_month_partition(
    spark, small_extract, store
):
    loading.load_store(spark, small_extract, store)
    order_id = (
        open_snapshot(spark, store)
        .orders_of(["2024-03"])
        .filter("total_amount > 100")
        .first()
        .order_id
    )
    expected = discounts.apply_discounts(
        spark, small_extract, f"{store}-plain", order_id
    )
    assert_results_equal(
        discounts.apply_discounts(spark, store, store, order_id), expected
    )
    assert_results_equal(
        open_snapshot(spark, store).orders,
        open_snapshot(spark, f"{store}-plain").orders,
    )
    assert list(open_snapshot(spark, store).files_of(ORDERS).folders.values()) == [
        ["2024-03"],
        [],
    ]
