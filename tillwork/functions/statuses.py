"""Order status constants and predicates. Matching is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PENDING = "Pending"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
FAILED = "Failed"
REFUNDED = "Refunded"
INCOMPLETE = "Incomplete"
STATUSES = (PENDING, DELIVERED, CANCELLED, FAILED, REFUNDED, INCOMPLETE)


def is_delivered() -> Column:
    """Check whether the order was delivered."""
    return F.col("order_status") == DELIVERED


def is_pending() -> Column:
    """Check whether the order is pending shipment."""
    return F.col("order_status") == PENDING


def is_unsuccessful() -> Column:
    """Check whether the order is cancelled, failed or refunded."""
    return F.col("order_status").isin(CANCELLED, FAILED, REFUNDED)


def is_chargeable() -> Column:
    """Check whether the order is neither cancelled nor refunded. The result is null if the status is null."""
    return ~F.col("order_status").isin(CANCELLED, REFUNDED)


def requires_line_items() -> Column:
    """Check whether the order's status requires line items. The result is null if the status is null."""
    return ~F.col("order_status").isin(CANCELLED, INCOMPLETE)
