import random
import re
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest

from tests.comparing import assert_results_equal, run_sql, collect_rows
from tests.shops import write_shop
from tillwork.operators.components import connected_components
from tillwork.plans import analysis, standardize
from tillwork.sources.store import open_snapshot
from tillwork.sources.tables import CUSTOMERS


def reference_master_ids(source: str) -> dict[int, int]:
    """Map each customer to the lowest customer ID in its connected component of shared emails and phones."""
    adjacency = defaultdict(list)
    customers = sorted(
        collect_rows(
            run_sql(source, "SELECT customer_id, email, phone FROM shop_customers")
        )
    )
    for customer_id, email, phone in customers:
        email = (email or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", phone or "")
        for contact, is_valid in [
            (email, "." in email.partition("@")[2]),
            (phone, len(phone) >= 7 and int(phone)),
        ]:
            if is_valid:
                adjacency[customer_id].append(contact)
                adjacency[contact].append(customer_id)
    master_ids = {}
    for customer_id, *_ in customers:
        frontier = [customer_id]
        while frontier:
            if (node := frontier.pop()) not in master_ids:
                master_ids[node] = customer_id
                frontier += adjacency[node]
    return {customer_id: master_ids[customer_id] for customer_id, *_ in customers}


@pytest.mark.parametrize("source", ["extract", "awkward_extract", "empty_extract"])
def test_duplicate_customer_groups_match_reference(spark, request, source):
    source = request.getfixturevalue(source)
    merged = analysis.merge_duplicate_customers(spark, source)
    assert dict(
        collect_rows(merged.select("customer_id", "master_id"))
    ) == reference_master_ids(source)
    totals_sql = """
        SELECT DISTINCT customer_id, master_id, count(DISTINCT customer_id) OVER person AS group_size,
               count(order_id) OVER person AS group_orders,
               (sum(total_amount) OVER person)::DECIMAL(20, 2) AS group_revenue
        FROM merged LEFT JOIN shop_orders USING (customer_id) WINDOW person AS (PARTITION BY master_id)
    """
    assert_results_equal(merged, run_sql(source, totals_sql, merged=merged))


def test_connected_components_handles_long_chains_star_graphs_and_cycles(spark):
    shuffled = random.Random(1).sample(range(1000), 1000)
    ascending = range(1000, 1500)
    star = [(4000, leaf) for leaf in range(2000, 4000)]
    cycles = [(7000, 7000), (5000, 5001), (5001, 5000)]
    edges = spark.createDataFrame(
        [*pairwise(shuffled), *pairwise(ascending), *star, *cycles], "a long, b long"
    )
    components = [range(1000), ascending, range(2000, 4001), range(5000, 5002)]
    assert dict(connected_components(edges).collect()) == {
        node: nodes[0] for nodes in components for node in nodes[1:]
    }


def test_master_record_merges_attributes_from_duplicates(spark, tmp_path):
    # The name, email and phone number are synthetic.
    accounts = [
        {
            "customer_id": 1,
            "email": "",
            "phone": "555-0100",
            "loyalty_tier": "Staff",
            "city": "Xa",
        },
        {
            "customer_id": 2,
            "email": "al@shop.example",
            "phone": "5550100",
            "registration_date": date(2023, 5, 1),
        },
        {
            "customer_id": 3,
            "email": "AL@shop.example",
            "loyalty_tier": "Gold",
            "registration_date": date(2022, 1, 1),
        },
        {"customer_id": 4, "loyalty_tier": "Platinum"},
    ]
    source = write_shop(
        tmp_path,
        {CUSTOMERS: [account | {"customer_name": "Al Bo"} for account in accounts]},
    )
    assert collect_rows(standardize.consolidate_customers(spark, source)) == [
        (
            1,
            "Al Bo",
            "al@shop.example",
            "555-0100",
            None,
            date(2022, 1, 1),
            "Xa",
            None,
            "Gold",
            2,
        )
    ]


def test_consolidation_preserves_accounts_and_orders_and_is_idempotent(
    spark, awkward_extract, store
):
    merged = standardize.consolidate_customers(spark, awkward_extract, store)
    assert standardize.consolidate_customers(spark, store, store).isEmpty()

    master_ids = reference_master_ids(awkward_extract)
    before = open_snapshot(spark, awkward_extract)
    after = open_snapshot(spark, store)
    closed = dict(
        collect_rows(
            after.read(standardize.CLOSED_ACCOUNTS).select("customer_id", "master_id")
        )
    )
    assert closed == {
        customer_id: master_id
        for customer_id, master_id in master_ids.items()
        if customer_id != master_id
    }
    assert sorted(row[0] for row in collect_rows(after.customers)) == sorted(
        set(master_ids.values())
    )
    assert (
        after.customers.join(merged, "customer_id", "anti")
        .exceptAll(before.customers)
        .isEmpty()
    )
    expected = [
        (order_id, master_ids.get(customer_id, customer_id), *rest)
        for order_id, customer_id, *rest in collect_rows(before.orders)
    ]
    assert collect_rows(after.orders) == expected
