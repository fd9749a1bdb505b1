"""Schemas, defaults and constraints for the shop's tables and feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillwork.functions.money import MONEY, PERCENT
from tillwork.functions.statuses import PENDING

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """A declared column is missing from the files or has the wrong type."""


class ConstraintError(ValueError):
    """A row violates a declared constraint during an all-or-nothing insert."""


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a table or feed. The first column is its key.

    Files do not enforce constraints. The insert jobs validate new rows, and ``constraint_violations``
    audits stored rows.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    # Audit timestamp column, which defaults to the run time when omitted.
    stamp: str | None = None
    # Referenced tables. Each foreign key column has the same name as the parent's primary key.
    parents: tuple["Table", ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def type_of(self, column: str) -> DataType:
        return self.schema[column].dataType

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return spark.range(0).select(
            *(
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            )
        )


def validate_columns(name: str, expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or has the wrong type."""
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
        for column in expected
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMERS = Table(
    "shop_customers",
    _build_schema(
        customer_id=BIGINT,
        customer_name=TEXT,
        email=TEXT,
        phone=TEXT,
        customer_segment=TEXT,
        registration_date=DATE,
        city=TEXT,
        state=TEXT,
        loyalty_tier=TEXT,
    ),
    required=("customer_name",),
    unique=("email",),
    lengths={
        "customer_name": 100,
        "email": 100,
        "phone": 20,
        "customer_segment": 50,
        "city": 50,
        "state": 50,
        "loyalty_tier": 20,
    },
    defaults={"loyalty_tier": "Bronze"},
)

PRODUCTS = Table(
    "shop_products",
    _build_schema(
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        unit_price=MONEY,
        cost=MONEY,
        supplier=TEXT,
        stock_quantity=INT,
        last_updated=TIMESTAMP,
    ),
    required=("product_name",),
    lengths={"product_name": 150, "category": 50, "subcategory": 50, "supplier": 100},
    defaults={"stock_quantity": 0},
    stamp="last_updated",
)

ORDERS = Table(
    "shop_orders",
    _build_schema(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_date=DATE,
        ship_date=DATE,
        ship_mode=TEXT,
        order_status=TEXT,
        total_amount=MONEY,
        discount_percent=PERCENT,
    ),
    lengths={"ship_mode": 50, "order_status": 50},
    defaults={"order_status": PENDING, "discount_percent": 0},
    parents=(CUSTOMERS,),
)

ORDER_ITEMS = Table(
    "shop_order_items",
    _build_schema(
        order_item_id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        unit_price=MONEY,
        discount_amount=MONEY,
        line_total=MONEY,
    ),
    defaults={"discount_amount": 0},
    parents=(ORDERS, PRODUCTS),
)

PRICE_HISTORY = Table(
    "pricing_history",
    _build_schema(
        price_id=BIGINT,
        product_id=BIGINT,
        old_price=MONEY,
        new_price=MONEY,
        effective_date=DATE,
        updated_by=TEXT,
    ),
    lengths={"updated_by": 50},
    parents=(PRODUCTS,),
)

QUALITY_LOG = Table(
    "data_quality_log",
    _build_schema(
        log_id=BIGINT,
        check_name=TEXT,
        check_category=TEXT,
        records_checked=BIGINT,
        issues_found=BIGINT,
        severity=TEXT,
        issue_details=TEXT,
        checked_at=TIMESTAMP,
    ),
    lengths={"check_name": 100, "check_category": 50, "severity": 20},
    stamp="checked_at",
)

# Feeds have at-least-once delivery. Rows with the same key are exact duplicates.
NEW_CUSTOMERS = Table(
    "new_customers",
    _build_schema(
        intake_id=BIGINT,
        sent_at=TIMESTAMP,
        customer_name=TEXT,
        email=TEXT,
        phone=TEXT,
        customer_segment=TEXT,
        registration_date=TEXT,
        city=TEXT,
        state=TEXT,
        loyalty_tier=TEXT,
        omitted=ArrayType(TEXT),
    ),
)

NEW_ORDERS = Table(
    "new_orders",
    _build_schema(
        intake_id=BIGINT,
        sent_at=TIMESTAMP,
        customer_id=BIGINT,
        order_date=TEXT,
        ship_date=TEXT,
        ship_mode=TEXT,
        order_status=TEXT,
        total_amount=TEXT,
        discount_percent=TEXT,
        omitted=ArrayType(TEXT),
    ),
)

NEW_ORDER_ITEMS = Table(
    "new_order_items",
    _build_schema(
        intake_id=BIGINT,
        sent_at=TIMESTAMP,
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
    ),
)

PRODUCT_CHANGES = Table(
    "product_changes",
    _build_schema(
        change_id=BIGINT,
        sent_at=TIMESTAMP,
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        unit_price=DecimalType(11, 4),
        cost=DecimalType(11, 4),
        supplier=TEXT,
        stock_quantity=INT,
        updated_by=TEXT,
    ),
)

DISCOUNT_REQUESTS = Table(
    "discount_requests",
    _build_schema(request_id=BIGINT, sent_at=TIMESTAMP, order_id=BIGINT),
)

# Staff reviews of individual orders. They are stored outside the database, so no job loads or modifies them.
ORDER_REVIEWS = Table(
    "order_reviews",
    _build_schema(
        review_id=BIGINT,
        order_id=BIGINT,
        reviewed_at=TIMESTAMP,
        outcome=TEXT,
        reviewed_by=TEXT,
    ),
)

BUSINESS_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PRICE_HISTORY)
STORED_TABLES = (*BUSINESS_TABLES, QUALITY_LOG)
FEED_TABLES = (
    NEW_CUSTOMERS,
    NEW_ORDERS,
    NEW_ORDER_ITEMS,
    PRODUCT_CHANGES,
    DISCOUNT_REQUESTS,
)
# External inputs delivered alongside an extract or store, and always read in place.
INBOUND_TABLES = (*FEED_TABLES, ORDER_REVIEWS)
TABLES_BY_NAME = {table.name: table for table in (*STORED_TABLES, *INBOUND_TABLES)}
