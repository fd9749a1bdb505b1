"""Streaming jobs for catalog updates and demand for out-of-stock products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.dates import utc_date
from tillwork.operators import catalog
from tillwork.operators.joins import filter_referenced
from tillwork.operators.products import RECENT_DAYS
from tillwork.plans.intake import quarantine_table_name, get_unprocessed_messages
from tillwork.sources.store import Draft
from tillwork.sources.tables import NEW_ORDER_ITEMS, PRODUCT_CHANGES, PRODUCTS
from tillwork.streaming.lanes import deduplicate_stream, filter_by_ids
from tillwork.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

LIVE_PRODUCTS = "live_products"
LATEST_PRODUCT_UPDATES = "live_products_latest_edits"
ZERO_STOCK_ALERTS = "zero_stock_alerts"


def stream_product_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert catalog edits into a products table, handling late, out-of-order and duplicate messages.

    The state holds the latest edit per product, so a late-arriving older edit can't overwrite it.
    ``last_updated`` is set to the edit's timestamp, unless the edited product is identical to the source row.
    """
    job = StreamJob("product_upsert", spark, source, target, pace)
    is_valid = catalog.is_valid_edit()
    quarantine_table = quarantine_table_name(PRODUCT_CHANGES)
    # Each invalid edit gets its own group, so one stream can feed both the products and quarantine tables.
    invalid_id = F.when(~is_valid, F.col("change_id")).alias("unusable_edit")
    latest_df = (
        job.arrivals(PRODUCT_CHANGES)
        .groupBy("product_id", invalid_id)
        .agg(catalog.latest_edit().alias("edit"))
    )

    def upsert_products(txn: Draft, batch_df: DataFrame) -> None:
        edits_df = txn.put(LATEST_PRODUCT_UPDATES, batch_df.select("edit.*"))
        existing_df = filter_referenced(job.shop.products, edits_df, PRODUCTS.key)
        updated_df = catalog.apply_edits(
            existing_df, edits_df.filter(is_valid), F.col("edit.sent_at"), "right"
        )
        if not txn.has(LIVE_PRODUCTS):
            txn.link(LIVE_PRODUCTS, job.shop.files_of(PRODUCTS))
        txn.merge(LIVE_PRODUCTS, updated_df.drop("action"), [PRODUCTS.key])
        txn.append(
            quarantine_table,
            get_unprocessed_messages(
                txn, PRODUCT_CHANGES, quarantine_table, edits_df.filter(~is_valid)
            ),
        )

    return job.run(latest_df, "update", upsert_products).read(LIVE_PRODUCTS)


def stream_zero_stock_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: int = RECENT_DAYS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count incoming line items for out-of-stock products, over windows of whole UTC days that slide by one day."""
    job = StreamJob("zero_stock_demand", spark, source, target, pace)
    out_of_stock_df = job.shop.products.filter(F.col("stock_quantity") == 0).select(
        "product_id"
    )
    # Deduplicate after the join to keep other products' messages out of the state store.
    alerts_df = (
        deduplicate_stream(
            filter_by_ids(job.arrivals(NEW_ORDER_ITEMS), out_of_stock_df),
            [NEW_ORDER_ITEMS.key],
        )
        .groupBy("product_id", F.window("sent_at", f"{days} days", "1 day"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units_wanted"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .withColumn("window", F.date_sub(utc_date("window.end"), 1))
        .withColumnRenamed("window", "window_end")
    )

    def upsert_alerts(txn: Draft, batch_df: DataFrame) -> None:
        txn.merge(ZERO_STOCK_ALERTS, batch_df, ["product_id", "window_end"])

    return job.run(alerts_df, "update", upsert_alerts).read(ZERO_STOCK_ALERTS)
