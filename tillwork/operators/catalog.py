"""Upsert catalog edits into the products table and record the resulting price history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import timestamp_literal, utc_date
from tillwork.functions.logic import any_of, is_distinct_from, first_matching_label
from tillwork.operators.intake import assign_ids
from tillwork.operators.joins import lookup_join
from tillwork.operators.ordering import with_previous
from tillwork.operators.standardize import round_prices, touch_last_updated
from tillwork.sources.tables import PRICE_HISTORY, PRODUCT_CHANGES

# An edit contains the full product record, so it overwrites all of these columns, even with nulls.
EDITABLE_COLUMNS = (
    "product_name",
    "category",
    "subcategory",
    "unit_price",
    "cost",
    "supplier",
    "stock_quantity",
)
EDIT_ORDER = ("sent_at", "change_id")
UNCHANGED = "unchanged"


def is_valid_edit() -> Column:
    """Check whether an edit has the product id and name required to apply it."""
    return F.col("product_id").isNotNull() & F.col("product_name").isNotNull()


def latest_edit() -> Column:
    """Return an aggregate expression that selects a product's latest edit, regardless of arrival order."""
    return F.max_by(F.struct(*PRODUCT_CHANGES.columns), F.struct(*EDIT_ORDER))


def get_latest_edits(changes: DataFrame) -> DataFrame:
    """Return the latest valid edit for each product."""
    return (
        changes.filter(is_valid_edit())
        .groupBy("product_id")
        .agg(latest_edit().alias("edit"))
        .select("edit.*")
    )


def apply_edits(
    products: DataFrame, latest_edits: DataFrame, updated_at: Column, how: str = "full"
) -> DataFrame:
    """Apply each product's latest edit, and add the ``action`` taken and the edit's ``change_id``.

    ``last_updated`` is set to ``updated_at``, which may reference the fields of ``edit``, only for products
    whose values change. With ``how="right"``, only the edited products are returned.
    """
    edits = round_prices(latest_edits).select(
        "product_id", F.struct(*EDITABLE_COLUMNS, *EDIT_ORDER).alias("edit")
    )
    edit = F.col("edit")
    has_edit = F.col("edit").isNotNull()
    action_conditions = {
        "inserted": F.col("stored").isNull(),
        "updated": has_edit
        & any_of(
            is_distinct_from(edit[column], F.col(column)) for column in EDITABLE_COLUMNS
        ),
    }
    merged = (
        products.withColumn("stored", F.lit(True))
        .join(edits, "product_id", how)
        .withColumn(
            "action", first_matching_label(action_conditions, otherwise=UNCHANGED)
        )
        .withColumns(
            {
                column: F.when(has_edit, edit[column]).otherwise(F.col(column))
                for column in EDITABLE_COLUMNS
            }
        )
    )
    timestamped = touch_last_updated(merged, F.col("action") != UNCHANGED, updated_at)
    return timestamped.select(*products.columns, "action", "edit.change_id")


def upsert_products(
    products: DataFrame, changes: DataFrame, now: datetime
) -> DataFrame:
    """Upsert the latest valid edits into the products, and add the ``action`` taken for each product."""
    return apply_edits(
        products, get_latest_edits(changes), timestamp_literal(now)
    ).drop("change_id")


def build_price_history(
    changes: DataFrame,
    products: DataFrame,
    last_id: int,
    history: DataFrame | None = None,
) -> DataFrame:
    """Build a history row, with its ``change_id``, for each edit that changes a price and isn't already in ``history``.

    ``changes`` must be deduplicated and contain all edits of its products, including earlier batches. An edit's
    old price is the price set by the product's previous edit. For the first edit it is the earliest old price in
    ``history``, falling back to the stored price. New ids are assigned after ``last_id`` in edit order.
    """
    initial_prices = products.select("product_id", "unit_price")
    if history is not None:
        earliest_prices = history.groupBy("product_id").agg(
            F.min_by("old_price", PRICE_HISTORY.key).alias("unit_price")
        )
        initial_prices = initial_prices.join(
            earliest_prices, "product_id", "anti"
        ).unionByName(earliest_prices)
    valid_edits = round_prices(changes.filter(is_valid_edit())).select(
        *EDIT_ORDER, "product_id", F.col("unit_price").alias("new_price"), "updated_by"
    )
    edits_with_previous = with_previous(
        valid_edits, EDIT_ORDER, ["new_price"], within=["product_id"]
    )
    old_price = F.when(F.col("previous").isNull(), F.col("unit_price")).otherwise(
        F.col("previous.new_price")
    )
    price_changes = (
        lookup_join(edits_with_previous, initial_prices, "product_id")
        .select(
            *valid_edits.columns,
            old_price.alias("old_price"),
            utc_date("sent_at").alias("effective_date")
        )
        .filter(is_distinct_from(F.col("old_price"), F.col("new_price")))
    )
    if history is not None:
        price_changes = price_changes.join(history, "change_id", "anti")
    return assign_ids(price_changes, PRICE_HISTORY.key, last_id, EDIT_ORDER).select(
        "change_id", *PRICE_HISTORY.columns
    )
