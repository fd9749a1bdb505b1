"""Streaming jobs for order ingestion, deduplication, discounting and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.logic import any_of, is_distinct_from, first_matching_label
from tillwork.functions.money import total
from tillwork.functions.statuses import requires_line_items
from tillwork.operators import discounts, intake
from tillwork.operators.cleanup import ORDER_DEDUP_KEYS
from tillwork.operators.discounts import STANDARD_POLICY, DiscountPolicy
from tillwork.operators.joins import lookup_join, filter_referenced
from tillwork.plans.intake import (
    ingest_messages,
    outcomes_table_name,
    quarantine_table_name,
    get_unprocessed_messages,
)
from tillwork.session import staged
from tillwork.sources.store import Draft
from tillwork.sources.tables import DISCOUNT_REQUESTS, ORDER_ITEMS, NEW_ORDERS, ORDERS
from tillwork.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

DISTINCT_ORDERS = "distinct_orders"
DISCOUNT_RECEIPTS = "live_discount_receipts"
LATEST_DISCOUNT_ORDERS = "live_discount_latest_orders"
SEEN_REQUESTS = "discount_requests_seen"
OPEN_FINDINGS = "open_order_findings"


def stream_order_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming orders, insert valid ones exactly once, quarantine the rest, and return the outcomes.

    Accepted orders are appended to the target's orders table. Duplicates are detected using the committed
    outcomes table, which is shared with `insert_orders`, so the two jobs can alternate on the same store.
    """
    job = StreamJob("order_intake", spark, source, target, pace)
    outcomes_table = outcomes_table_name(NEW_ORDERS)

    def ingest_batch(txn: Draft, batch_df: DataFrame) -> None:
        customers_df = filter_referenced(txn.customers, batch_df, "customer_id")
        validated_df = intake.validate_orders(
            get_unprocessed_messages(txn, NEW_ORDERS, outcomes_table, batch_df),
            customers_df,
        )
        ingest_messages(txn, validated_df, NEW_ORDERS, ORDERS)

    return job.run(job.arrivals(NEW_ORDERS), "append", ingest_batch).read(
        outcomes_table
    )


def stream_dedupe_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a deduplicated orders table from records that may arrive out of order.

    The table is keyed by the deduplication columns, so a late-arriving order with a lower id replaces
    the one previously retained for its group.
    """
    job = StreamJob("dedupe_orders", spark, source, target, pace)
    group_keys = [*ORDER_DEDUP_KEYS, "lone_order_id"]
    has_null_key = any_of(F.col(column).isNull() for column in ORDER_DEDUP_KEYS)
    deduped_df = (
        job.arrivals(ORDERS)
        .withColumn("lone_order_id", F.when(has_null_key, F.col("order_id")))
        .groupBy(*group_keys)
        .agg(
            F.min("order_id").alias("order_id"),
            F.min_by("order_status", "order_id").alias("order_status"),
            (F.count("*") - 1).alias("duplicates_dropped"),
        )
    )
    snapshot = job.run(
        deduped_df,
        "update",
        lambda txn, batch_df: txn.merge(DISTINCT_ORDERS, batch_df, group_keys),
    )
    return snapshot.read(DISTINCT_ORDERS).select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "total_amount",
        "duplicates_dropped",
    )


def stream_discount_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: DiscountPolicy = STANDARD_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Process incoming discount requests, keeping one receipt per order even if it is requested repeatedly.

    Customer lifetime values are computed once at job start, and an order keeps the price from its
    first request. Requests with null or unknown order ids are quarantined.
    """
    job = StreamJob("discount_requests", spark, source, target, pace)
    orders_df = job.shop.orders
    profiles_df = staged(
        discounts.build_loyalty_profiles(orders_df, job.shop.customers)
    )

    def process_requests(txn: Draft, batch_df: DataFrame) -> None:
        requests_df = txn.append(
            SEEN_REQUESTS,
            get_unprocessed_messages(txn, DISCOUNT_REQUESTS, SEEN_REQUESTS, batch_df),
        )
        receipts_df = (
            txn.read(DISCOUNT_RECEIPTS) if txn.has(DISCOUNT_RECEIPTS) else None
        )
        matched_df = txn.put(
            LATEST_DISCOUNT_ORDERS,
            discounts.get_requested_orders(requests_df, orders_df),
        )
        txn.merge(
            DISCOUNT_RECEIPTS,
            discounts.update_receipts(matched_df, profiles_df, receipts_df, policy),
            ["order_id"],
        )
        txn.append(
            quarantine_table_name(DISCOUNT_REQUESTS),
            lookup_join(requests_df, matched_df, "order_id", "anti"),
        )

    return job.run(job.arrivals(DISCOUNT_REQUESTS), "append", process_requests).read(
        DISCOUNT_RECEIPTS
    )


def stream_order_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Reconcile the order and line item streams, tracking missing items, orphaned lines and amount mismatches.

    The streams are unioned and aggregated by order instead of joined. This limits state to one row per order,
    regardless of its line count or which side arrives first.
    """
    job = StreamJob("order_reconciliation", spark, source, target, pace)
    headers_df = job.arrivals(ORDERS).select(
        "order_id",
        F.lit(True).alias("is_order"),
        requires_line_items().alias("needs_lines"),
        "total_amount",
    )
    lines_df = job.arrivals(ORDER_ITEMS).select(
        "order_id", F.lit(False).alias("is_order"), "line_total"
    )
    has_lines = F.col("line_count") > 0
    finding_conditions = {
        "orphaned_lines": ~F.col("has_order"),
        "missing_items": ~has_lines & F.col("needs_lines"),
        "amount_mismatch": has_lines
        & is_distinct_from(F.col("total_amount"), F.col("lines_total")),
    }
    reconciled_df = (
        headers_df.unionByName(
            lines_df.filter(F.col("order_id").isNotNull()), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.bool_or("is_order").alias("has_order"),
            F.bool_or("needs_lines").alias("needs_lines"),
            F.max("total_amount").alias("total_amount"),
            F.count_if(~F.col("is_order")).alias("line_count"),
            total("line_total").alias("lines_total"),
        )
        .select(
            "order_id",
            first_matching_label(finding_conditions).alias("finding"),
            "total_amount",
            "line_count",
            "lines_total",
        )
    )

    def merge_findings(txn: Draft, batch_df: DataFrame) -> None:
        txn.merge(
            OPEN_FINDINGS, batch_df, ["order_id"], remove=F.col("finding").isNull()
        )

    return job.run(reconciled_df, "update", merge_findings).read(OPEN_FINDINGS)
