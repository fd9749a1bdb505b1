"""Convert feed messages into table rows: defaults, parsing, constraints and generated ids.

Each ``validate_*`` function takes deduplicated messages and returns one validation result per message:
its ``intake_id``, a ``reject_reason`` (null if accepted), the table's typed columns and, if rejected,
the original payload in ``sent`` for quarantine.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import timestamp_literal
from tillwork.functions.logic import any_of, first_matching_label
from tillwork.functions.money import MONEY, subtract_percent, percent_of
from tillwork.functions.text import parse_date, parse_decimal
from tillwork.operators.constraints import normalize_unique_key, build_length_checks
from tillwork.operators.joins import flag_matched_keys, lookup_join
from tillwork.operators.ordering import Order, with_row_number
from tillwork.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, Table


def deduplicate_messages(messages: DataFrame, feed: Table) -> DataFrame:
    """Deduplicate messages by the feed's key. Spark partially deduplicates before the shuffle."""
    return messages.dropDuplicates([feed.key])


def apply_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Apply defaults to fields that are missing from the schema or listed in ``omitted``.

    Explicit nulls are preserved. If given, ``now`` is the default for the table's timestamp column.
    """
    defaults = {column: F.lit(value) for column, value in table.defaults.items()}
    if table.stamp and now:
        defaults[table.stamp] = timestamp_literal(now)
    filled_columns = {
        column: defaults.get(column, F.lit(None)).cast(table.type_of(column))
        for column in table.columns[1:]
        if column not in df.columns
    }
    if "omitted" in df.columns:
        for column in defaults.keys() & set(df.columns):
            default = defaults[column].cast(df.schema[column].dataType)
            filled_columns[column] = F.when(
                F.array_contains("omitted", column), default
            ).otherwise(F.col(column))
    return df.withColumns(filled_columns)


def get_max_id(df: DataFrame, table: Table) -> int:
    """Return the highest key in use, or 0 for an empty table."""
    return df.agg(F.max(table.key)).first()[0] or 0


def assign_ids(df: DataFrame, key: str, max_id: int, order_by: Order) -> DataFrame:
    """Assign consecutive keys starting at ``max_id + 1``. ``order_by`` must define a total order."""
    return with_row_number(df, order_by, key).withColumn(key, F.col(key) + max_id)


def is_accepted() -> Column:
    """Return whether a message passed validation."""
    return F.col("reject_reason").isNull()


def with_new_keys(results: DataFrame, table: Table, max_id: int) -> DataFrame:
    """Assign consecutive keys to accepted messages in ``intake_id`` order. Rejected messages consume no keys."""
    keyed = assign_ids(results, table.key, max_id, [~is_accepted(), "intake_id"])
    return keyed.withColumn(table.key, F.when(is_accepted(), F.col(table.key)))


def validate_customers(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate new customers. An email is a duplicate if an existing customer or an earlier valid message has it."""
    dates = {"registration_date": parse_date(F.col("registration_date"))}
    reject_rules = {
        "missing_name": any_of(F.col(column).isNull() for column in CUSTOMERS.required),
        "too_long": any_of(build_length_checks(CUSTOMERS).values()),
        "bad_date": _has_cast_failure(dates),
    }
    candidates = _prepare_messages(messages, CUSTOMERS).withColumn(
        "address", normalize_unique_key("email")
    )
    existing_emails = customers.select(
        normalize_unique_key("email").alias("address"), F.lit(True).alias("taken")
    )
    new_emails = candidates.filter(~any_of(reject_rules.values())).select(
        "address", "intake_id"
    )
    email_owners = (
        existing_emails.unionByName(new_emails, allowMissingColumns=True)
        .groupBy("address")
        .agg(F.bool_or("taken").alias("taken"), F.min("intake_id").alias("first_claim"))
        .filter(F.col("first_claim").isNotNull())
    )
    is_duplicate = F.col("taken") | (F.col("first_claim") < F.col("intake_id"))
    return _build_validation_results(
        lookup_join(candidates, email_owners, "address"),
        CUSTOMERS,
        {**reject_rules, "duplicate_email": is_duplicate},
        dates,
    )


def validate_orders(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate new orders. Dates and numbers are parsed strictly, and nulls pass every check."""
    dates = {
        column: parse_date(F.col(column)) for column in ("order_date", "ship_date")
    }
    numbers = {
        column: parse_decimal(F.col(column), ORDERS.type_of(column))
        for column in ("total_amount", "discount_percent")
    }
    reject_rules = {
        "bad_date": _has_cast_failure(dates),
        "bad_number": _has_cast_failure(numbers),
        "too_long": any_of(build_length_checks(ORDERS).values()),
        "unknown_customer": F.col("customer_id").isNotNull() & ~F.col("has_customer"),
    }
    candidates = flag_matched_keys(
        _prepare_messages(messages, ORDERS), customers, "customer_id", "has_customer"
    )
    return _build_validation_results(candidates, ORDERS, reject_rules, dates | numbers)


def line_prices() -> dict[str, Column]:
    """Price a line from its ``unit_price``, ``quantity`` and its order's ``discount_percent``."""
    price = F.col("unit_price")
    discount = F.col("discount_percent")
    return {
        "discount_amount": percent_of(price, discount),
        "line_total": subtract_percent(price * F.col("quantity"), discount),
    }


def validate_lines(
    messages: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate new order lines and price them from the catalog and their order's discount."""
    discounts = orders.select(
        "order_id", "discount_percent", F.lit(True).alias("has_order")
    )
    catalog = products.select(
        "product_id", "unit_price", F.lit(True).alias("has_product")
    )
    prepared = messages.withColumn("sent", F.struct("*"))
    candidates = lookup_join(
        lookup_join(prepared, discounts, "order_id"), catalog, "product_id"
    )
    amounts = {column: F.col(column).try_cast(MONEY) for column in line_prices()}
    reject_rules = {
        "unknown_order": F.col("has_order").isNull(),
        "unknown_product": F.col("has_product").isNull(),
        "out_of_range": _has_cast_failure(amounts),
    }
    return _build_validation_results(
        candidates.withColumns(line_prices()), ORDER_ITEMS, reject_rules, amounts
    )


def _prepare_messages(messages: DataFrame, table: Table) -> DataFrame:
    return apply_defaults(messages.withColumn("sent", F.struct("*")), table)


def _has_cast_failure(casts: Mapping[str, Column]) -> Column:
    """Return whether any non-null value becomes null when cast."""
    return any_of(
        F.col(column).isNotNull() & value.isNull() for column, value in casts.items()
    )


def _build_validation_results(
    candidates: DataFrame,
    table: Table,
    reject_rules: Mapping[str, Column],
    casts: Mapping[str, Column],
) -> DataFrame:
    values = (
        F.when(is_accepted(), casts.get(column, F.col(column))).alias(column)
        for column in table.columns[1:]
    )
    validated = candidates.withColumn(
        "reject_reason", first_matching_label(reject_rules)
    )
    return validated.select(
        "intake_id",
        "reject_reason",
        *values,
        F.when(~is_accepted(), F.col("sent")).alias("sent")
    )
