"""Tiered discount rules, applied to orders in bulk."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import holds
from tillwork.functions.money import (
    PERCENT,
    TOTAL,
    dollars,
    subtract_percent,
    coalesce_zero,
    total,
)
from tillwork.functions.statuses import is_delivered, is_pending
from tillwork.operators.joins import lookup_join, filter_referenced

SIMULATED_CAPS = (10, 15, 20, 25)
RECEIPT_COLUMNS = (
    "order_id",
    "customer_id",
    "loyalty_tier",
    "original_amount",
    "discount_applied",
    "final_amount",
    "customer_lifetime_value",
)


@dataclass(frozen=True)
class DiscountPolicy:
    """Discount rules, in whole percentage points and dollars.

    An order gets its customer's tier discount, a bonus if its amount exceeds ``large_order``, and a
    bonus if the customer's lifetime value exceeds ``loyal_spend``. The sum is limited to ``cap``.
    """

    tiers: Mapping[str, int] = field(
        default_factory=lambda: {"Platinum": 15, "Gold": 10, "Silver": 5}
    )
    large_order: int = 1000
    large_order_bonus: int = 5
    loyal_spend: int = 5000
    loyal_bonus: int = 3
    cap: int = 25

    def __post_init__(self) -> None:
        percents = (
            *self.tiers.values(),
            self.large_order_bonus,
            self.loyal_bonus,
            self.cap,
        )
        if not all(
            isinstance(percent, int) and 0 <= percent <= 100 for percent in percents
        ):
            raise ValueError("Discounts must be whole percentages from 0 to 100")

    def tier_discount(self, tier: Column) -> Column:
        return F.coalesce(
            *(F.when(tier == name, percent) for name, percent in self.tiers.items()),
            F.lit(0)
        )

    def size_bonus(self, amount: Column) -> Column:
        return F.when(amount > self.large_order, self.large_order_bonus).otherwise(0)

    def loyalty_bonus(self, lifetime_value: Column) -> Column:
        return F.when(lifetime_value > self.loyal_spend, self.loyal_bonus).otherwise(0)

    def uncapped(self, tier: Column, amount: Column, lifetime_value: Column) -> Column:
        return (
            self.tier_discount(tier)
            + self.size_bonus(amount)
            + self.loyalty_bonus(lifetime_value)
        )

    def percent(self, tier: Column, amount: Column, lifetime_value: Column) -> Column:
        return F.least(
            self.uncapped(tier, amount, lifetime_value), F.lit(self.cap)
        ).cast(PERCENT)


STANDARD_POLICY = DiscountPolicy()


def adds_to_lifetime_value() -> Column:
    """Return whether an order counts toward the lifetime value used to price its customer's other orders."""
    return holds(is_delivered() & F.col("customer_id").isNotNull())


def build_loyalty_profiles(
    orders: DataFrame, customers: DataFrame, buyers_of: DataFrame | None = None
) -> DataFrame:
    """Return ``loyalty_tier`` and delivered spend (``spent``) per ``customer_id``, even if not in ``customers``.

    If ``buyers_of`` (a subset of the orders) is given, only its customers are aggregated.
    """
    delivered = orders.filter(adds_to_lifetime_value())
    tiers = customers.select("customer_id", "loyalty_tier")
    total_spend = total("total_amount").alias("spent")
    if buyers_of is None:
        return (
            delivered.groupBy("customer_id")
            .agg(total_spend)
            .join(tiers, "customer_id", "full")
        )
    buyer_ids = buyers_of.select("customer_id").distinct()
    buyer_spend = (
        lookup_join(delivered, buyer_ids, "customer_id", "semi")
        .groupBy("customer_id")
        .agg(total_spend)
    )
    buyer_tiers = lookup_join(tiers, buyer_ids, "customer_id", "semi")
    return buyer_ids.join(buyer_spend, "customer_id", "left").join(
        buyer_tiers, "customer_id", "left"
    )


def with_loyalty_profile(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``loyalty_tier`` and ``customer_lifetime_value``, using `build_loyalty_profiles` output for all orders.

    Lifetime value is the sum of the customer's other delivered orders, earlier or later. It is
    aggregated once per customer, and each order's own contribution is then subtracted.
    """
    order_contribution = coalesce_zero(
        F.when(adds_to_lifetime_value(), F.col("total_amount"))
    )
    return (
        lookup_join(orders, profiles, "customer_id")
        .withColumn(
            "customer_lifetime_value",
            (coalesce_zero("spent") - order_contribution).cast(TOTAL),
        )
        .drop("spent")
    )


def quote_discounts(
    orders: DataFrame, customers: DataFrame, policy: DiscountPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the discount each order would get under the policy, broken down by component."""
    tier, amount, lifetime_value = _discount_inputs()
    percent = policy.percent(tier, amount, lifetime_value)
    return with_loyalty_profile(
        orders, build_loyalty_profiles(orders, customers)
    ).select(
        "order_id",
        "customer_id",
        lifetime_value,
        policy.tier_discount(tier).cast(PERCENT).alias("tier_discount"),
        policy.size_bonus(amount).cast(PERCENT).alias("size_bonus"),
        policy.loyalty_bonus(lifetime_value).cast(PERCENT).alias("loyalty_bonus"),
        percent.alias("quoted_percent"),
        subtract_percent(amount, percent)
        .cast(orders.schema["total_amount"].dataType)
        .alias("quoted_amount"),
    )


def issue_receipts(
    orders: DataFrame, profiles: DataFrame, policy: DiscountPolicy = STANDARD_POLICY
) -> DataFrame:
    """Price ``orders`` against a single `build_loyalty_profiles` snapshot and return one receipt per order."""
    prices = _build_price_columns(orders, policy)
    priced = with_loyalty_profile(orders, profiles).withColumns(prices)
    return priced.select(*RECEIPT_COLUMNS)


def issue_receipts_idempotently(
    selected_orders: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    active_receipts: DataFrame | None,
    policy: DiscountPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Like `issue_receipts`, but reuse the existing receipt for any order in ``active_receipts``."""
    profiles = build_loyalty_profiles(orders, customers, buyers_of=selected_orders)
    if active_receipts is None:
        return issue_receipts(selected_orders, profiles, policy)
    new_receipts = issue_receipts(
        selected_orders.join(active_receipts, "order_id", "anti"), profiles, policy
    )
    return new_receipts.unionByName(
        active_receipts.join(selected_orders, "order_id", "semi")
    )


def get_requested_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the orders referenced by ``requests``, with their ``request_count`` and ``first_requested_at``."""
    request_stats = requests.groupBy("order_id").agg(
        F.count("*").alias("request_count"),
        F.min("sent_at").alias("first_requested_at"),
    )
    return request_stats.join(orders, "order_id")


def update_receipts(
    requested: DataFrame,
    profiles: DataFrame,
    existing: DataFrame | None,
    policy: DiscountPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Price a batch from `get_requested_orders` and return its new or updated receipts.

    An order with an ``existing`` receipt keeps its price, and the new requests are added to its count.
    """
    prices = _build_price_columns(requested, policy)
    priced = with_loyalty_profile(
        requested, filter_referenced(profiles, requested, "customer_id")
    ).withColumns(prices)
    new_receipts = priced.select(
        "order_id", "request_count", "first_requested_at", *prices
    )
    if existing is None:
        return new_receipts

    previous = F.col("before")
    merged_columns = {
        "request_count": F.col("request_count")
        + F.zeroifnull(previous["request_count"]),
        "first_requested_at": F.least(
            "first_requested_at", previous["first_requested_at"]
        ),
        **{
            name: F.when(previous.isNull(), F.col(name)).otherwise(previous[name])
            for name in prices
        },
    }
    matched = filter_referenced(existing, requested, "order_id").select(
        "order_id", F.struct("*").alias("before")
    )
    return (
        new_receipts.join(matched, "order_id", "left")
        .withColumns(merged_columns)
        .drop("before")
    )


def format_receipts(receipts: DataFrame) -> DataFrame:
    """Format `issue_receipts` output for display, with amounts as dollar strings and a status message."""
    amounts = {
        name: dollars(name)
        for name in ("original_amount", "final_amount", "customer_lifetime_value")
    }
    return receipts.withColumns(
        {**amounts, "status": F.lit("Discount applied successfully")}
    )


def filter_active_receipts(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep the receipts whose order still has the discounted amount. Resetting a total voids its receipt."""
    amounts = orders.select("order_id", "total_amount")
    return (
        receipts.join(amounts, "order_id")
        .filter(F.equal_null("final_amount", "total_amount"))
        .drop("total_amount")
    )


def apply_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Update each order with its receipt's discount and final amount. Orders without a receipt are unchanged."""
    has_receipt = F.col("discount_applied").isNotNull()
    return (
        orders.join(
            receipts.select("order_id", "discount_applied", "final_amount"),
            "order_id",
            "left",
        )
        .withColumns(
            {
                "total_amount": F.when(has_receipt, F.col("final_amount")).otherwise(
                    F.col("total_amount")
                ),
                "discount_percent": F.coalesce("discount_applied", "discount_percent"),
            }
        )
        .select(orders.columns)
    )


def simulate_policy_cost(
    orders: DataFrame,
    customers: DataFrame,
    caps: Sequence[int] = SIMULATED_CAPS,
    policy: DiscountPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the cost per tier of discounting all pending orders under each of the ``caps``."""
    amount = F.col("total_amount")
    uncapped_percent = F.col("earned")
    cap = F.col("cap_percent")
    pending = orders.filter(is_pending() & amount.isNotNull())
    return (
        with_loyalty_profile(pending, build_loyalty_profiles(orders, customers))
        .withColumn("earned", policy.uncapped(*_discount_inputs()))
        .withColumn("cap_percent", F.explode(F.lit(sorted(set(caps)))))
        .groupBy("cap_percent", "loyalty_tier")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(uncapped_percent > cap).alias("capped_orders"),
            total(amount).alias("amount_before"),
            total(
                subtract_percent(amount, F.least(uncapped_percent, cap).cast(PERCENT))
            ).alias("amount_after"),
        )
        .withColumn(
            "discount_cost",
            (F.col("amount_before") - F.col("amount_after")).cast(TOTAL),
        )
    )


def _discount_inputs() -> tuple[Column, Column, Column]:
    return (
        F.col("loyalty_tier"),
        F.col("total_amount"),
        F.col("customer_lifetime_value"),
    )


def _build_price_columns(
    orders: DataFrame, policy: DiscountPolicy
) -> dict[str, Column]:
    amount = F.col("total_amount")
    percent = policy.percent(*_discount_inputs())
    final_amount = subtract_percent(amount, percent).cast(
        orders.schema["total_amount"].dataType
    )
    return {
        "original_amount": amount,
        "discount_applied": percent,
        "final_amount": final_amount,
    }
