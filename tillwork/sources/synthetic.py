"""Synthetic shop tables of any size for demos and load tests. Deterministic per seed, regardless of partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.functions.dates import timestamp_literal
from tillwork.functions.random import random_choice, uniform
from tillwork.functions.statuses import DELIVERED
from tillwork.operators.intake import apply_defaults, assign_ids, line_prices
from tillwork.operators.joins import lookup_join, union_by_name
from tillwork.operators.ordering import with_row_number
from tillwork.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table

# The demo data covers 180 days of sales from this date. Labels are assigned round-robin by id.
START_DATE = date(2024, 1, 1)
SALES_DAY_OFFSETS = range(180)
SEGMENT_CYCLE = ("Corporate", "Wholesale", "Retail", "Retail")
TIER_CYCLE = ("Platinum", "Gold", "Silver", "Bronze", "Bronze")
CATEGORY_CYCLE = ("Electronics", "Furniture", "Office Supplies", "Appliances")


@dataclass(frozen=True)
class Cohort:
    """The order count and sampling ranges for a group of customers with similar spending."""

    orders: int
    customer_ids: range
    amounts: tuple[int, int]
    discounts: range
    ship_modes: Sequence[str]
    shipping_days: int

    def scaled(self, factor: int) -> "Cohort":
        """Return a copy with the order count and customer id range scaled by ``factor``."""
        ids = range(self.customer_ids.start * factor, self.customer_ids.stop * factor)
        return replace(self, orders=self.orders * factor, customer_ids=ids)


MEDIUM_SPENDERS = Cohort(
    150, range(3, 43), (200, 1000), range(15), ("Standard", "Express"), shipping_days=2
)
LOW_SPENDERS = Cohort(
    250, range(40, 100), (50, 350), range(10), ("Standard",), shipping_days=3
)
COHORTS = (MEDIUM_SPENDERS, LOW_SPENDERS)


def generate_customers(spark: SparkSession, ids: range = range(1, 101)) -> DataFrame:
    """Generate customers with null phone numbers and registration dates that cycle through the sales period."""
    id_col = F.col("id")
    return _build_table(
        spark.range(ids.start, ids.stop, ids.step),
        CUSTOMERS,
        customer_name=F.format_string("Customer_%d", id_col),
        email=F.format_string("customer%d@shop.example", id_col),
        customer_segment=_round_robin_label(SEGMENT_CYCLE, id_col),
        registration_date=_date_from_offset(id_col % len(SALES_DAY_OFFSETS)),
        city=F.lit("Houston"),
        state=F.lit("TX"),
        loyalty_tier=_round_robin_label(TIER_CYCLE, id_col),
    )


def generate_products(
    spark: SparkSession,
    ids: range = range(1, 51),
    seed: int = 0,
    now: datetime | None = None,
) -> DataFrame:
    """Generate products. Price and cost are sampled independently, so some margins are negative."""
    now = now or clock.now()
    return _build_table(
        spark.range(ids.start, ids.stop, ids.step),
        PRODUCTS,
        product_name=F.format_string("Product_%d", "id"),
        category=_round_robin_label(CATEGORY_CYCLE, F.col("id")),
        subcategory=F.lit("General"),
        unit_price=_random_between(20, 220, seed, "price"),
        cost=_random_between(10, 110, seed, "cost"),
        supplier=F.lit("Generic Supplier"),
        stock_quantity=random_choice(range(10, 210), seed, "stock", "id"),
        last_updated=timestamp_literal(now),
    )


def generate_orders(
    spark: SparkSession, cohorts: Sequence[Cohort] = COHORTS, seed: int = 0
) -> DataFrame:
    """Generate delivered orders. Ship dates are sampled independently so that some fail the date quality check."""
    start_ids = accumulate((cohort.orders for cohort in cohorts), initial=1)
    return union_by_name(
        _build_table(
            spark.range(start_id, start_id + cohort.orders),
            ORDERS,
            customer_id=random_choice(cohort.customer_ids, seed, "customer", "id"),
            order_date=_date_from_offset(
                random_choice(SALES_DAY_OFFSETS, seed, "ordered", "id")
            ),
            ship_date=_date_from_offset(
                random_choice(SALES_DAY_OFFSETS, seed, "shipped", "id")
                + cohort.shipping_days
            ),
            ship_mode=_round_robin_label(
                cohort.ship_modes,
                random_choice(range(len(cohort.ship_modes)), seed, "mode", "id"),
            ),
            order_status=F.lit(DELIVERED),
            total_amount=_random_between(*cohort.amounts, seed, "amount"),
            discount_percent=random_choice(cohort.discounts, seed, "discount", "id"),
        )
        for cohort, start_id in zip(cohorts, start_ids, strict=False)
    )


def generate_lines(
    orders_df: DataFrame, products_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate one line item per order: one to five units of a random product, priced with the order's discount."""
    catalog_df = with_row_number(
        products_df.select("product_id", "unit_price"), ["product_id"], "slot"
    )
    samples_df = orders_df.select(
        "order_id",
        "discount_percent",
        random_choice(
            range(1, products_df.count() + 1), seed, "product", "order_id"
        ).alias("slot"),
        random_choice(range(1, 6), seed, "quantity", "order_id").alias("quantity"),
    )
    lines_df = assign_ids(
        lookup_join(samples_df, catalog_df, "slot", "inner"),
        ORDER_ITEMS.key,
        0,
        ["order_id"],
    )
    return _cast_to_schema(lines_df.withColumns(line_prices()), ORDER_ITEMS)


def _build_table(ids_df: DataFrame, table: Table, **columns: Column) -> DataFrame:
    return _cast_to_schema(
        apply_defaults(ids_df.withColumns({table.key: F.col("id"), **columns}), table),
        table,
    )


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.select(
        *(
            F.col(column.name).try_cast(column.dataType).alias(column.name)
            for column in table.schema
        )
    )


def _round_robin_label(labels: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(labels)), (index % len(labels)).cast("int"))


def _random_between(low: int, high: int, seed: int, salt: str) -> Column:
    return uniform(seed, salt, "id") * (high - low) + low


def _date_from_offset(offset: Column) -> Column:
    return F.date_add(F.lit(START_DATE), offset.cast("int"))
