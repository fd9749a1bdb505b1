"""Jobs that quote, estimate the cost of, and apply tiered discounts.

The two jobs that apply discounts share two state tables, published with the orders: processed requests
and granted discounts. Each request is therefore applied exactly once, whichever job processes it first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.dates import format_month
from tillwork.operators import discounts, replay
from tillwork.operators.discounts import (
    RECEIPT_COLUMNS,
    STANDARD_POLICY,
    DiscountPolicy,
)
from tillwork.operators.joins import lookup_join, filter_referenced
from tillwork.plans.intake import get_unprocessed_messages
from tillwork.session import run_concurrently, staged
from tillwork.sources.layout import ORDER_MONTH
from tillwork.sources.store import Draft, open_snapshot, publishing
from tillwork.sources.tables import CUSTOMERS, DISCOUNT_REQUESTS, ORDERS

# The latest discount per order, and the subset requested in the most recent run.
GRANTED_DISCOUNTS_TABLE = "discounts_granted"
RECEIPTS_TABLE = "discount_receipts"
SERVED_REQUESTS_TABLE = "discount_requests_served"
SERVED_CALLS_TABLE = "discount_calls"
# If discounts affect more month partitions than this, the whole orders table is rewritten instead.
MAX_PARTIAL_REWRITE_MONTHS = 12


def discount(
    txn: Draft, order_ids: int | DataFrame, policy: DiscountPolicy = STANDARD_POLICY
) -> None:
    """Idempotently discount the given orders in the transaction, and write their receipts.

    Orders that already have an active discount are skipped, and their existing receipts are reused.
    """
    orders, customers = txn.orders, txn.customers
    if isinstance(order_ids, int):
        requested_orders = staged(orders.filter(F.col("order_id") == order_ids))
        # A literal customer ID is pushed down to the scans, which can then skip other customers' files.
        customer_filter = F.col("customer_id").isin(
            [order.customer_id for order in requested_orders.take(1)]
        )
        orders = orders.filter(customer_filter)
        customers = customers.filter(customer_filter)
    else:
        requested_orders = staged(filter_referenced(orders, order_ids, "order_id"))

    active_receipts = (
        discounts.filter_active_receipts(
            txn.read(GRANTED_DISCOUNTS_TABLE), requested_orders
        )
        if txn.has(GRANTED_DISCOUNTS_TABLE)
        else None
    )
    receipts = txn.put(
        RECEIPTS_TABLE,
        discounts.issue_receipts_idempotently(
            requested_orders, orders, customers, active_receipts, policy
        ),
    )
    if txn.has(GRANTED_DISCOUNTS_TABLE):
        txn.merge(GRANTED_DISCOUNTS_TABLE, receipts, ["order_id"])
    else:
        txn.link(GRANTED_DISCOUNTS_TABLE, txn.files_of(RECEIPTS_TABLE))
    _update_order_amounts(txn, receipts)


def process_discount_requests(
    txn: Draft, policy: DiscountPolicy = STANDARD_POLICY
) -> None:
    """Discount the orders referenced in the request feed, and mark those requests as processed."""
    requests = txn.read(DISCOUNT_REQUESTS)
    run_concurrently(
        txn.spark,
        lambda: discount(txn, requests, policy),
        lambda: _consume_requests(txn),
    )


def apply_discounts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    order_ids: int | DataFrame | None = None,
    policy: DiscountPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Discount each requested order once, publish the orders table, and return the receipts.

    ``order_ids`` is a single ID or a DataFrame with an ``order_id`` column, and defaults to the discount
    request feed. All orders are priced against the unmodified input. Unknown IDs are ignored.
    """
    input_tables = (
        [ORDERS, CUSTOMERS, DISCOUNT_REQUESTS]
        if order_ids is None
        else [ORDERS, CUSTOMERS]
    )
    job_name = (
        f"apply_discounts to order {order_ids}"
        if isinstance(order_ids, int)
        else "apply_discounts"
    )
    with publishing(job_name, spark, source, target, input_tables) as txn:
        if order_ids is None:
            process_discount_requests(txn, policy)
        else:
            discount(txn, order_ids, policy)
    return discounts.format_receipts(txn.read(RECEIPTS_TABLE))


def replay_discount_calls(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: DiscountPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Process discount requests sequentially, publish the orders table, and return the result of each call.

    Repeated requests compound, and each call lowers the customer lifetime value used by later calls.
    """
    with publishing(
        "replay_discount_calls",
        spark,
        source,
        target,
        [DISCOUNT_REQUESTS, ORDERS, CUSTOMERS],
    ) as txn:
        orders, customers = txn.orders, txn.customers
        processed_calls = txn.append(
            SERVED_CALLS_TABLE,
            replay.replay_calls(_consume_requests(txn), orders, customers, policy),
        )
        latest_calls = replay.get_latest_calls(processed_calls).join(
            orders.select("order_id", "customer_id"), "order_id"
        )
        receipts = staged(
            lookup_join(latest_calls, customers, "customer_id").select(*RECEIPT_COLUMNS)
        )
        txn.merge(GRANTED_DISCOUNTS_TABLE, receipts, ["order_id"])
        _update_order_amounts(txn, receipts)
    return txn.read(SERVED_CALLS_TABLE).drop("sent_at")


def quote_discounts(
    spark: SparkSession, source: str, policy: DiscountPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each order's customer lifetime value and the discount it would receive, broken down by component."""
    snapshot = open_snapshot(spark, source)
    return discounts.quote_discounts(snapshot.orders, snapshot.customers, policy)


def discount_policy_cost(
    spark: SparkSession, source: str, policy: DiscountPolicy = STANDARD_POLICY
) -> DataFrame:
    """Simulate the cost of discounting all pending orders by loyalty tier, under the policy cap and lower caps."""
    snapshot = open_snapshot(spark, source)
    return discounts.simulate_policy_cost(
        snapshot.orders, snapshot.customers, policy=policy
    )


def _consume_requests(txn: Draft) -> DataFrame:
    """Mark new requests in the feed as processed, and return them."""
    return txn.append(
        SERVED_REQUESTS_TABLE,
        get_unprocessed_messages(txn, DISCOUNT_REQUESTS, SERVED_REQUESTS_TABLE),
    )


def _update_order_amounts(txn: Draft, receipts: DataFrame) -> None:
    """Update order amounts from the receipts, rewriting only the affected month partitions where practical."""
    month_col = format_month("order_date").alias(ORDER_MONTH)
    if txn.has_order_months:
        affected_months = (
            txn.orders.join(receipts, "order_id", "semi").select(month_col).distinct()
        )
        if (
            len(
                months := [
                    row[0]
                    for row in affected_months.take(MAX_PARTIAL_REWRITE_MONTHS + 1)
                ]
            )
            <= MAX_PARTIAL_REWRITE_MONTHS
        ):
            discounted_orders = discounts.apply_receipts(
                txn.read(ORDERS, months), receipts
            )
            txn.replace_partitions(
                ORDERS, discounted_orders.select("*", month_col), months
            )
            return
    txn.put(ORDERS, discounts.apply_receipts(txn.orders, receipts))
