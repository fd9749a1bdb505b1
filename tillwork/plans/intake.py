"""Ingest the customer, order, order line and product change feeds into the stored tables.

Append jobs also publish a log of processed messages and skip those messages on later runs. This makes
them idempotent: neither a rerun nor a feed that overlaps the previous batch inserts duplicates.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.functions.logic import any_of
from tillwork.functions.money import TOTAL, total
from tillwork.operators import catalog, constraints, intake
from tillwork.operators.joins import flag_matched_keys, lookup_join, union_by_name
from tillwork.session import run_concurrently, materialize, new_scratch_path, staged
from tillwork.sources.store import Draft, Snapshot, open_snapshot, publishing
from tillwork.sources.tables import (
    BUSINESS_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    NEW_CUSTOMERS,
    NEW_ORDER_ITEMS,
    NEW_ORDERS,
    ORDERS,
    PRICE_HISTORY,
    PRODUCT_CHANGES,
    PRODUCTS,
    ConstraintError,
    Table,
)

PRICED_CHANGES_TABLE = "price_history_changes"
SEEN_CHANGES_TABLE = "price_history_seen"
MERGED_CHANGES_TABLE = "product_changes_merged"
# Maps each business table to its input feed and the amount column summed for reconciliation.
FEEDS_BY_TABLE = {
    CUSTOMERS: (NEW_CUSTOMERS, None),
    PRODUCTS: (PRODUCT_CHANGES, "unit_price"),
    ORDERS: (NEW_ORDERS, "total_amount"),
    ORDER_ITEMS: (NEW_ORDER_ITEMS, "line_total"),
    PRICE_HISTORY: (PRODUCT_CHANGES, "new_price"),
}


def outcomes_table_name(feed: Table) -> str:
    """Return the name of the table that records the outcome of each message in a feed."""
    return f"{feed.name}_outcomes"


def quarantine_table_name(feed: Table) -> str:
    """Return the name of the table that stores a feed's or table's rejected records unmodified."""
    return f"{feed.name}_quarantine"


def get_unprocessed_messages(
    snapshot: Snapshot, feed: Table, log_table: str, messages: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated messages whose ids are not yet in ``log_table``.

    ``messages`` defaults to the whole feed.
    """
    messages = snapshot.read(feed) if messages is None else messages
    deduplicated = intake.deduplicate_messages(messages, feed)
    if not snapshot.has(log_table):
        return deduplicated
    # Ids mostly increase over time, so this lower bound lets the scan skip the older files of a large log.
    processed = snapshot.read(log_table).filter(
        F.col(feed.key) >= messages.agg(F.min(feed.key)).scalar()
    )
    return deduplicated.join(processed, feed.key, "anti")


def ingest_messages(
    draft: Draft, validated: DataFrame, feed: Table, table: Table
) -> None:
    """Append accepted messages to ``table`` with new ids, quarantine rejected ones, and record all outcomes."""
    last_id = _get_last_id(draft, table)
    keyed = intake.with_new_keys(validated, table, last_id)
    inserted, *_ = draft.append_all(
        {
            table: keyed.filter(intake.is_accepted()).select(table.columns),
            quarantine_table_name(feed): keyed.filter(~intake.is_accepted()).select(
                "sent.*", "reject_reason"
            ),
            outcomes_table_name(feed): keyed.select(
                feed.key, "reject_reason", *table.columns
            ),
        }
    )
    _record_last_id(draft, table, last_id + inserted.count())


def insert_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate and insert new customers with defaults and generated ids, and return each message's outcome."""
    with publishing(
        "insert_customers", spark, source, target, [NEW_CUSTOMERS, CUSTOMERS]
    ) as draft:
        _insert_customers(draft)
    return draft.read(outcomes_table_name(NEW_CUSTOMERS)).drop(
        "phone", "customer_segment", "city", "state"
    )


def insert_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse and insert new orders for known customers with defaults and generated ids, and return the outcomes."""
    with publishing(
        "insert_orders", spark, source, target, [NEW_ORDERS, ORDERS, CUSTOMERS]
    ) as draft:
        _insert_orders(draft)
    return draft.read(outcomes_table_name(NEW_ORDERS))


def insert_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Price new order lines from the catalog and the order's discount, insert them, and return the outcomes."""
    with publishing(
        "insert_order_items",
        spark,
        source,
        target,
        [NEW_ORDER_ITEMS, ORDER_ITEMS, ORDERS, PRODUCTS],
    ) as draft:
        _insert_lines(draft)
    return draft.read(outcomes_table_name(NEW_ORDER_ITEMS))


def insert_rows(
    draft: Draft, table: Table, df: DataFrame, all_or_nothing: bool = False
) -> DataFrame:
    """Append the typed rows that satisfy all table constraints, and quarantine the rest unmodified.

    Returns the rows that were not already stored, each with its ``reject_reason``. With ``all_or_nothing``, any
    rejected row raises `ConstraintError` instead. ``df`` must be deterministic across evaluations.
    """
    validated = staged(constraints.validate_rows(df, table, draft.read_or_empty))
    quarantine_table = quarantine_table_name(table)
    rejected = validated.filter(~intake.is_accepted())
    if all_or_nothing and (first_rejected := rejected.orderBy(table.key).first()):
        raise ConstraintError(
            f"{table.name}: row {first_rejected[table.key]} is rejected as {first_rejected.reject_reason}"
        )
    newly_rejected = (
        rejected.subtract(draft.read(quarantine_table))
        if draft.has(quarantine_table)
        else rejected
    )
    draft.append_all(
        {
            table: validated.filter(intake.is_accepted()).select(table.columns),
            quarantine_table: newly_rejected,
        }
    )
    return validated


def append_rows(
    df: DataFrame,
    table: Table,
    store_path: str,
    now: datetime | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Insert arbitrary rows into a stored table using `insert_rows`, with defaults for missing columns.

    If the id column is missing, ids are assigned in order of the other columns. Rejected rows still consume an id.
    """
    now = now or clock.now()
    with publishing(
        "append_rows", df.sparkSession, store_path, store_path, reads=[]
    ) as draft:
        with_defaults = intake.apply_defaults(df, table, now)
        if table.key in df.columns:
            return insert_rows(draft, table, materialize(with_defaults), all_or_nothing)
        last_id = _get_last_id(draft, table) if draft.has(table) else 0
        keyed = intake.assign_ids(with_defaults, table.key, last_id, table.columns[1:])
        validated = insert_rows(draft, table, keyed, all_or_nothing)
        _record_last_id(draft, table, last_id + validated.count())
        return validated


def insert_with_constraints(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Insert the five source tables into a new or existing store, enforce all constraints, and return the rejects.

    Parent tables are inserted first, so rejecting a customer cascades to its orders and their lines. Those rows are
    flagged ``parent_rejected``. Unlike other jobs, this one appends to the target's existing tables.
    """
    source_snapshot = open_snapshot(spark, source)
    store_path = target or new_scratch_path(spark)
    source_snapshot.verify(*BUSINESS_TABLES)
    with publishing(
        "insert_with_constraints", spark, store_path, store_path, reads=[]
    ) as draft:
        validated = {
            table: insert_rows(
                draft, table, source_snapshot.read(table), all_or_nothing
            )
            for table in BUSINESS_TABLES
        }
    return union_by_name(
        _get_rejected_rows(validated[table], table, source_snapshot)
        for table in BUSINESS_TABLES
    )


def upsert_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert catalog edits into products, update the timestamps of changed rows, and return each product's action.

    Edits without a product id or name are quarantined. Reapplying the same edits is a no-op.
    """
    now = now or clock.now()
    with publishing(
        "upsert_products", spark, source, target, [PRODUCT_CHANGES, PRODUCTS]
    ) as draft:
        changes = draft.read(PRODUCT_CHANGES)
        merged, _ = run_concurrently(
            spark,
            lambda: draft.put(
                PRODUCTS, catalog.upsert_products(draft.products, changes, now)
            ),
            lambda: _quarantine_unusable_edits(draft),
        )
    return merged


def append_price_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append price-changing catalog edits to the price history, and return those rows with their edits.

    Run this before `upsert_products`, because each product's first edit takes its old price from the products table.
    Later batches continue from the edits seen so far. A late-arriving edit gets the old price as of its own
    timestamp, but previously published rows are not restated.
    """
    with publishing(
        "append_price_history",
        spark,
        source,
        target,
        [PRODUCT_CHANGES, PRODUCTS, PRICE_HISTORY],
    ) as draft:
        _record_price_changes(draft)
    return draft.read(PRICED_CHANGES_TABLE)


def apply_feeds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Apply pending customers, catalog edits, orders and lines atomically, and return a per-table reconciliation.

    Each step reads the previous step's output: price changes are based on the old catalog, and new lines are
    priced from the updated one. Later runs apply only unprocessed messages.
    """
    now = now or clock.now()
    feeds = [NEW_CUSTOMERS, PRODUCT_CHANGES, NEW_ORDERS, NEW_ORDER_ITEMS]
    with publishing(
        "apply_feeds", spark, source, target, [*BUSINESS_TABLES, *feeds]
    ) as draft:
        before = {table: draft.read(table) for table in BUSINESS_TABLES}
        run_concurrently(
            spark,
            partial(_insert_customers, draft),
            partial(_record_price_changes, draft),
        )
        updated, _ = run_concurrently(
            spark, partial(_merge_new_edits, draft, now), partial(_insert_orders, draft)
        )
        _insert_lines(draft)
    return union_by_name(
        _build_reconciliation(
            draft, table, before[table], updated if table is PRODUCTS else 0
        )
        for table in before
    )


def _insert_customers(draft: Draft) -> None:
    messages = get_unprocessed_messages(
        draft, NEW_CUSTOMERS, outcomes_table_name(NEW_CUSTOMERS)
    )
    ingest_messages(
        draft,
        intake.validate_customers(messages, draft.customers),
        NEW_CUSTOMERS,
        CUSTOMERS,
    )


def _insert_orders(draft: Draft) -> None:
    messages = get_unprocessed_messages(
        draft, NEW_ORDERS, outcomes_table_name(NEW_ORDERS)
    )
    ingest_messages(
        draft, intake.validate_orders(messages, draft.customers), NEW_ORDERS, ORDERS
    )


def _insert_lines(draft: Draft) -> None:
    messages = get_unprocessed_messages(
        draft, NEW_ORDER_ITEMS, outcomes_table_name(NEW_ORDER_ITEMS)
    )
    ingest_messages(
        draft,
        intake.validate_lines(messages, draft.orders, draft.products),
        NEW_ORDER_ITEMS,
        ORDER_ITEMS,
    )


def _quarantine_unusable_edits(draft: Draft) -> None:
    invalid_edits = draft.read(PRODUCT_CHANGES).filter(~catalog.is_valid_edit())
    quarantine_table = quarantine_table_name(PRODUCT_CHANGES)
    draft.append(
        quarantine_table,
        get_unprocessed_messages(
            draft, PRODUCT_CHANGES, quarantine_table, invalid_edits
        ),
    )


def _merge_new_edits(draft: Draft, now: datetime) -> int:
    """Upsert each product's latest edit across all batches, unless already merged, and return the update count."""
    _quarantine_unusable_edits(draft)
    unmerged = get_unprocessed_messages(
        draft, PRODUCT_CHANGES, MERGED_CHANGES_TABLE, draft.read(SEEN_CHANGES_TABLE)
    )
    new_edit_ids = draft.append(
        MERGED_CHANGES_TABLE, unmerged.select(PRODUCT_CHANGES.key)
    )
    latest_edits = catalog.get_latest_edits(draft.read(SEEN_CHANGES_TABLE)).join(
        new_edit_ids, PRODUCT_CHANGES.key, "semi"
    )
    merged = draft.put(
        PRODUCTS, catalog.upsert_products(draft.products, latest_edits, now)
    )
    return merged.filter(F.col("action") == "updated").count()


def _build_reconciliation(
    snapshot: Snapshot, table: Table, before: DataFrame, updated: int
) -> DataFrame:
    feed, amount_col = FEEDS_BY_TABLE[table]
    rejected = snapshot.read(quarantine_table_name(feed)).join(
        snapshot.read(feed).select(feed.key).distinct(), feed.key
    )
    stats_after = snapshot.read(table).agg(
        F.count("*").alias("rows_after"),
        F.max(table.key).alias("max_id"),
        (total(amount_col) if amount_col else F.lit(None).cast(TOTAL)).alias(
            "amount_total"
        ),
    )
    return stats_after.withColumn(
        "rows_before", before.agg(F.count("*")).scalar()
    ).select(
        F.lit(table.name).alias("table_name"),
        "rows_before",
        (F.col("rows_after") - F.col("rows_before")).alias("rows_inserted"),
        F.lit(updated).cast("bigint").alias("rows_updated"),
        rejected.agg(F.count("*")).scalar().alias("messages_rejected"),
        *stats_after.columns,
    )


def _get_rejected_rows(
    validated: DataFrame, table: Table, source_snapshot: Snapshot
) -> DataFrame:
    rejected = validated.filter(~intake.is_accepted())
    for parent in table.parents:
        rejected = flag_matched_keys(
            rejected, source_snapshot.read(parent), parent.key, f"gives_{parent.name}"
        )
    is_parent_rejected = any_of(
        (F.col("reject_reason") == constraints.unknown_parent_reason(parent))
        & F.col(f"gives_{parent.name}")
        for parent in table.parents
    )
    return rejected.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_id"),
        "reject_reason",
        is_parent_rejected.alias("parent_rejected"),
    )


def _record_price_changes(draft: Draft) -> None:
    new_edits = draft.append(
        SEEN_CHANGES_TABLE,
        get_unprocessed_messages(draft, PRODUCT_CHANGES, SEEN_CHANGES_TABLE),
    )
    changes = lookup_join(
        draft.read(SEEN_CHANGES_TABLE),
        new_edits.select("product_id").distinct(),
        "product_id",
        "semi",
    )
    recorded_changes = (
        draft.read(PRICED_CHANGES_TABLE) if draft.has(PRICED_CHANGES_TABLE) else None
    )
    price_changes = catalog.build_price_history(
        changes, draft.products, _get_last_id(draft, PRICE_HISTORY), recorded_changes
    )
    draft.append_all(
        {PRICE_HISTORY: price_changes, PRICED_CHANGES_TABLE: price_changes}
    )


def _get_last_id(snapshot: Snapshot, table: Table) -> int:
    """Return the highest id stored or assigned by an insert, even if that row has since been deleted.

    The table is scanned only if another job has modified it since the last insert.
    """
    folders, last_assigned_id = snapshot.notes.get(
        f"{table.name} last id", (None, None)
    )
    if folders == list(snapshot.files_of(table).folders):
        return last_assigned_id
    max_stored_id = intake.get_max_id(snapshot.read(table), table)
    return (
        max_stored_id
        if last_assigned_id is None
        else max(max_stored_id, last_assigned_id)
    )


def _record_last_id(draft: Draft, table: Table, last_id: int) -> None:
    draft.notes[f"{table.name} last id"] = (
        list(draft.files_of(table).folders),
        last_id,
    )
