"""Catalog of data quality checks. Their names, severities and phrases are written to the quality log."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.functions import col

from tillwork.functions.statuses import is_chargeable, is_delivered
from tillwork.functions.text import is_null_or_empty, looks_like_email
from tillwork.quality.rules import (
    OrderOutlierRule,
    ForeignKeyRule,
    RowRule,
    Rule,
    DuplicateEmailRule,
    OutOfStockDemandRule,
    MissingOrderItemsRule,
)
from tillwork.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table

SEVERITIES = CRITICAL, HIGH, MEDIUM, LOW = ("Critical", "High", "Medium", "Low")

MISSING_DATA = "Missing Data"
DATA_CONSISTENCY = "Data Consistency"
BUSINESS_RULES = "Business Rules"
REFERENTIAL_INTEGRITY = "Referential Integrity"
DATA_ANOMALIES = "Data Anomalies"

MAX_DISCOUNT = 30
MAX_QUANTITY = 100


@dataclass(frozen=True)
class Check:
    """A named rule applied to one table. The logged failure message is the issue count followed by ``phrase``."""

    name: str
    category: str
    severity: str
    phrase: str
    table: Table
    rule: Rule


CHECKS = (
    Check(
        "Missing Customer Emails",
        MISSING_DATA,
        MEDIUM,
        "customers have missing email addresses",
        CUSTOMERS,
        RowRule(lambda _: is_null_or_empty(col("email"))),
    ),
    Check(
        "Missing Customer Phones",
        MISSING_DATA,
        LOW,
        "customers have missing phone numbers",
        CUSTOMERS,
        RowRule(lambda _: is_null_or_empty(col("phone"))),
    ),
    Check(
        "Missing Product Categories",
        MISSING_DATA,
        HIGH,
        "products have missing categories",
        PRODUCTS,
        RowRule(lambda _: is_null_or_empty(col("category"))),
    ),
    Check(
        "Missing/Invalid Ship Dates",
        MISSING_DATA,
        CRITICAL,
        "delivered orders have invalid ship dates",
        ORDERS,
        RowRule(
            lambda context: col("ship_date").isNull()
            | (col("ship_date") > context.today),
            scope=is_delivered,
        ),
    ),
    Check(
        "Negative Prices",
        DATA_CONSISTENCY,
        CRITICAL,
        "products have negative prices or costs",
        PRODUCTS,
        RowRule(lambda _: (col("unit_price") < 0) | (col("cost") < 0)),
    ),
    Check(
        "Unprofitable Products",
        DATA_CONSISTENCY,
        HIGH,
        "products have cost greater than selling price",
        PRODUCTS,
        RowRule(lambda _: col("cost") > col("unit_price")),
    ),
    Check(
        "Invalid Date Sequence",
        DATA_CONSISTENCY,
        CRITICAL,
        "orders have ship date before order date",
        ORDERS,
        RowRule(lambda _: col("ship_date") < col("order_date")),
    ),
    Check(
        "Negative Stock",
        DATA_CONSISTENCY,
        HIGH,
        "products have negative stock quantities",
        PRODUCTS,
        RowRule(lambda _: col("stock_quantity") < 0),
    ),
    Check(
        "Invalid Email Format",
        DATA_CONSISTENCY,
        MEDIUM,
        "customers have invalid email formats",
        CUSTOMERS,
        RowRule(
            lambda _: ~(
                is_null_or_empty(col("email")) | looks_like_email(col("email"))
            ),
            scope=lambda: col("email").isNotNull(),
        ),
    ),
    Check(
        "Excessive Discounts",
        BUSINESS_RULES,
        HIGH,
        f"orders have discounts exceeding {MAX_DISCOUNT}% threshold",
        ORDERS,
        RowRule(lambda _: col("discount_percent") > MAX_DISCOUNT),
    ),
    Check(
        "Zero Value Orders",
        BUSINESS_RULES,
        CRITICAL,
        "active orders have zero or negative amounts",
        ORDERS,
        RowRule(lambda _: is_chargeable() & (col("total_amount") <= 0)),
    ),
    Check(
        "Orders Missing Items",
        BUSINESS_RULES,
        CRITICAL,
        "orders have no associated items",
        ORDERS,
        MissingOrderItemsRule(),
    ),
    Check(
        "Unusually High Quantities",
        BUSINESS_RULES,
        MEDIUM,
        f"order items have quantities exceeding {MAX_QUANTITY} units",
        ORDER_ITEMS,
        RowRule(lambda _: col("quantity") > MAX_QUANTITY),
    ),
    Check(
        "Orphaned Order Items",
        REFERENTIAL_INTEGRITY,
        CRITICAL,
        "order items reference non-existent orders",
        ORDER_ITEMS,
        ForeignKeyRule(ORDERS),
    ),
    Check(
        "Invalid Product References",
        REFERENTIAL_INTEGRITY,
        CRITICAL,
        "order items reference non-existent products",
        ORDER_ITEMS,
        ForeignKeyRule(PRODUCTS),
    ),
    Check(
        "Invalid Customer References",
        REFERENTIAL_INTEGRITY,
        CRITICAL,
        "orders reference non-existent customers",
        ORDERS,
        ForeignKeyRule(CUSTOMERS),
    ),
    Check(
        "Anomalous Order Values",
        DATA_ANOMALIES,
        MEDIUM,
        "orders have values 10x above average (potential outliers)",
        ORDERS,
        OrderOutlierRule(),
    ),
    Check(
        "Duplicate Customer Emails",
        DATA_ANOMALIES,
        HIGH,
        "email addresses are used by multiple customers",
        CUSTOMERS,
        DuplicateEmailRule(),
    ),
    Check(
        "Zero Stock Active Products",
        DATA_ANOMALIES,
        MEDIUM,
        "products with zero stock have recent orders",
        PRODUCTS,
        OutOfStockDemandRule(),
    ),
)


def select_checks(*names: str) -> tuple[Check, ...]:
    """Return the checks matching the given check or category names, in catalog order. Defaults to all checks."""
    unknown_names = set(names) - {
        label for check in CHECKS for label in (check.name, check.category)
    }
    if unknown_names:
        raise ValueError(
            f"No check or category is called {', '.join(sorted(unknown_names))}"
        )
    return tuple(
        check
        for check in CHECKS
        if not names or check.name in names or check.category in names
    )


def get_required_tables(checks: Iterable[Check]) -> list[Table]:
    """Return the distinct tables required to evaluate the checks."""
    return list(
        dict.fromkeys(
            table
            for check in checks
            for table in (check.table, *check.rule.other_tables)
        )
    )
