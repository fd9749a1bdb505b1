"""Standardization of customer and product text, and reconciliation of order totals with their lines.

Steps are declarative: each maps column names to replacement expressions. No two steps write the same
column, so they all run in a single projection, which also records the steps that changed each row.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions import text
from tillwork.functions.dates import timestamp_literal
from tillwork.functions.logic import all_matching_labels, any_of, is_distinct_from
from tillwork.functions.money import MONEY, total
from tillwork.operators.joins import union_by_name
from tillwork.sources.tables import CUSTOMERS, PRODUCTS, Table

type Steps = Mapping[str, Mapping[str, Column]]


def customer_steps() -> Steps:
    """Return the customer standardization steps, which are idempotent."""
    return {
        "names": {"customer_name": text.proper_name(F.col("customer_name"))},
        "emails": {"email": text.normalize_text(F.col("email"))},
        "phones": {"phone": text.digits_only(F.col("phone"))},
        "states": {"state": F.upper(F.trim("state"))},
        "cities": {"city": F.trim("city")},
    }


def product_steps() -> Steps:
    """Return the standardization steps for product text columns.

    Categories are sentence-cased before trimming, so a value with a leading space comes out lowercase
    and is only capitalized on the next run. The subcategory is unchanged when the category is null.
    """
    has_category = F.col("category").isNotNull()
    return {
        "product_names": {"product_name": text.capitalized(F.col("product_name"))},
        "categories": {
            column: F.when(
                has_category, F.trim(text.sentence_case(F.col(column)))
            ).otherwise(F.col(column))
            for column in ("category", "subcategory")
        },
        "suppliers": {"supplier": F.trim("supplier")},
    }


def order_steps() -> Steps:
    """Return the order reconciliation step. Orders must already be joined with `line_totals`."""
    return {"order_totals": {"total_amount": reconciled_amount()}}


def apply_steps(df: DataFrame, steps: Steps) -> DataFrame:
    """Apply the steps, adding ``changed_by`` (the steps that changed the row) and a boolean ``changed`` flag."""
    column_exprs = {
        column: expr for step in steps.values() for column, expr in step.items()
    }
    changed_by = all_matching_labels(
        {name: _any_value_differs(step) for name, step in steps.items()}
    )
    return df.withColumns({**column_exprs, "changed_by": changed_by}).withColumn(
        "changed", F.size("changed_by") > 0
    )


def round_prices(products: DataFrame) -> DataFrame:
    """Round prices and costs to cents."""
    return products.withColumns(
        {column: F.col(column).cast(MONEY) for column in ("unit_price", "cost")}
    )


def touch_last_updated(
    products: DataFrame, is_changed: Column, updated_at: Column
) -> DataFrame:
    """Set ``last_updated`` to ``updated_at`` only for products where ``is_changed`` is true."""
    return products.withColumn(
        "last_updated", F.when(is_changed, updated_at).otherwise(F.col("last_updated"))
    )


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Standardize names, emails, phones, states and cities using `apply_steps`."""
    return apply_steps(customers, customer_steps())


def standardize_products(products: DataFrame, now: datetime) -> DataFrame:
    """Round prices, standardize text using `apply_steps`, and set ``last_updated`` where the text changed."""
    return touch_last_updated(
        apply_steps(round_prices(products), product_steps()),
        F.col("changed"),
        timestamp_literal(now),
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into ``line_count`` and ``lines_total`` per ``order_id``."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), total("line_total").alias("lines_total")
    )


def reconciled_amount() -> Column:
    """Return an expression for the order amount reconciled with its `line_totals`.

    Orders without lines keep their amount; orders whose line totals are all null get null. The result
    has a wider type than the stored column, because the sum of many lines could overflow that type.
    """
    return F.when(F.col("line_count") > 0, F.col("lines_total")).otherwise(
        F.col("total_amount")
    )


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set order amounts to the sum of their lines using `apply_steps`, and add ``line_count`` and ``old_amount``."""
    orders_with_totals = orders.join(
        line_totals(lines), "order_id", "left"
    ).withColumns(
        {"line_count": F.zeroifnull("line_count"), "old_amount": F.col("total_amount")}
    )
    return apply_steps(orders_with_totals, order_steps()).drop("lines_total")


def summary(standardized_dfs: Sequence[DataFrame], now: datetime) -> DataFrame:
    """Count the rows changed by each step across the standardized customers, products and orders."""
    step_names = [*customer_steps(), *product_steps(), *order_steps()]
    counts = union_by_name(df.select("changed_by") for df in standardized_dfs).agg(
        *(
            F.count_if(F.array_contains("changed_by", step)).alias(step)
            for step in step_names
        )
    )
    # The total has always excluded the cities step; keep it that way so it stays comparable with earlier runs.
    total_updated = sum(F.col(step) for step in step_names if step != "cities")
    return counts.unpivot(
        [total_updated.alias("total_records_updated")],
        step_names,
        "step",
        "rows_changed",
    ).select(
        "step",
        "rows_changed",
        "total_records_updated",
        F.lit("Data Standardization Complete").alias("status"),
        F.lit("All text fields formatted, prices rounded, data cleaned").alias(
            "actions_performed"
        ),
        timestamp_literal(now).alias("completed_at"),
    )


def preview_standardization(customers: DataFrame, products: DataFrame) -> DataFrame:
    """List the old and new value of every text field that standardization would change."""
    return _list_value_changes(customers, CUSTOMERS, customer_steps()).unionByName(
        _list_value_changes(products, PRODUCTS, product_steps())
    )


def _any_value_differs(column_exprs: Mapping[str, Column]) -> Column:
    return any_of(
        is_distinct_from(F.col(column), expr) for column, expr in column_exprs.items()
    )


def _list_value_changes(df: DataFrame, table: Table, steps: Steps) -> DataFrame:
    change_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("old_value"),
            expr.alias("new_value"),
        )
        for step, column_exprs in steps.items()
        for column, expr in column_exprs.items()
    ]
    id_cols = F.lit(table.name).alias("table_name"), F.col(table.key).alias("row_id")
    return df.select(*id_cols, F.inline(F.array(*change_structs))).filter(
        is_distinct_from(F.col("old_value"), F.col("new_value"))
    )
