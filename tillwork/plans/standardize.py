"""Jobs that standardize customers, products and order totals, together or per table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.clock import as_utc, to_utc_date
from tillwork.operators import cleanup, identity, labels, standardize
from tillwork.operators.joins import union_by_name
from tillwork.session import run_concurrently, staged
from tillwork.sources.layout import Layout
from tillwork.sources.store import Draft, Snapshot, open_snapshot, publishing
from tillwork.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table

SUMMARY = "standardization_summary"
LABEL_VARIANTS = "label_variants"
CLOSED_ACCOUNTS = "closed_accounts"


def standardize_tables(
    draft: Draft, now: datetime, order_layout: Layout | None = None
) -> None:
    """Standardize customers, products and orders in the transaction, and write a summary of change counts."""
    standardized = {
        CUSTOMERS: standardize.standardize_customers(draft.customers),
        PRODUCTS: standardize.standardize_products(draft.products, now),
        ORDERS: standardize.reconcile_order_totals(draft.orders, draft.lines),
    }

    def write_table(table: Table) -> DataFrame:
        df = standardized[table].select(*table.columns, "changed_by")
        return draft.put(table, df, order_layout if table is ORDERS else None)

    written_dfs = run_concurrently(
        draft.spark, *(partial(write_table, table) for table in standardized)
    )
    draft.put(SUMMARY, standardize.summary(written_dfs, now))


def build_standardized_tables(
    snapshot: Snapshot, now: datetime, days_threshold: int
) -> dict[Table, DataFrame]:
    """Apply cleanup and then standardization to the four business tables, and return them without publishing."""
    # Retained orders keep all their items, so the pre-cleanup totals are still valid for reconciliation.
    orders_with_actions = cleanup.assign_cleanup_actions(
        snapshot.orders, snapshot.lines, to_utc_date(now), days_threshold
    )
    orders = staged(
        standardize.apply_steps(orders_with_actions, standardize.order_steps()).select(
            *ORDERS.columns, "action"
        )
    )
    return {
        CUSTOMERS: standardize.standardize_customers(snapshot.customers),
        PRODUCTS: standardize.standardize_products(snapshot.products, now),
        ORDERS: orders.filter(~cleanup.is_deleted()),
        ORDER_ITEMS: cleanup.remaining_lines(
            snapshot.lines, orders.filter(cleanup.is_deleted())
        ),
    }


def standardize_data(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Standardize customer and product text, reconcile order totals with their items, and count changes per step.

    The three tables are published in one transaction. The orders' ``total_amount`` is widened to
    ``decimal(20,2)`` so that order item sums don't overflow.
    """
    now = now or clock.now()
    with publishing(
        "standardize_data",
        spark,
        source,
        target,
        [CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS],
    ) as draft:
        if draft.start_run("standardize_data", as_utc(now)):
            standardize_tables(draft, now)
    return draft.read(SUMMARY)


def standardization_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the before and after values of every customer and product field that `standardize_data` would change."""
    snapshot = open_snapshot(spark, source)
    return standardize.preview_standardization(snapshot.customers, snapshot.products)


def standardize_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with standardized names, emails, phones, states and cities."""
    return standardize.standardize_customers(
        open_snapshot(spark, source).customers
    ).drop("changed_by")


def standardize_products(
    spark: SparkSession, source: str, now: datetime | None = None
) -> DataFrame:
    """Return products with standardized names, categories and suppliers, updating the timestamp of changed rows."""
    now = now or clock.now()
    return standardize.standardize_products(
        open_snapshot(spark, source).products, now
    ).drop("changed_by")


def reconcile_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Recompute each order's total from its items, and flag the orders whose total changed."""
    snapshot = open_snapshot(spark, source)
    reconciled = standardize.reconcile_order_totals(snapshot.orders, snapshot.lines)
    return reconciled.select(
        "order_id", "line_count", "old_amount", "total_amount", "changed"
    )


def normalize_labels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Normalize statuses, ship modes, segments and tiers to canonical values, and return the replaced variants.

    Reports and rules match labels exactly, so they would otherwise miss rows with different casing or extra whitespace.
    """
    tables = list(labels.LABEL_COLUMNS)
    with publishing("normalize_labels", spark, source, target, tables) as draft:
        detected_variants = union_by_name(
            labels.find_variants(draft.read(table), table) for table in tables
        )
        variants = draft.put(LABEL_VARIANTS, detected_variants)
        draft.put_all(
            {
                table: labels.normalize_variants(draft.read(table), table, variants)
                for table in tables
            }
        )
    return variants


def consolidate_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge duplicate accounts linked by email or phone, reassign their orders, and return the merged master records.

    The lowest id in each group becomes the master. The other accounts are archived unchanged in ``closed_accounts``
    with that ``master_id``. Use `merge_duplicate_customers` to preview the same groups without writing.
    """
    with publishing(
        "consolidate_customers", spark, source, target, [CUSTOMERS, ORDERS]
    ) as draft:
        accounts = draft.customers
        closed_accounts = draft.append(
            CLOSED_ACCOUNTS,
            accounts.join(identity.find_masters(accounts), "customer_id"),
        )
        merged_accounts, _ = draft.put_all(
            {
                CUSTOMERS: identity.merge_accounts(accounts, closed_accounts),
                ORDERS: identity.reassign_orders(draft.orders, closed_accounts),
            }
        )
    return merged_accounts.filter(F.col("accounts_closed") > 0)
