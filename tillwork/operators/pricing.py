"""Price history analysis: stale prices, validity periods, billing errors and price change impact."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwork.functions.dates import days_since, timestamp_literal
from tillwork.functions.logic import is_distinct_from, first_matching_label, holds
from tillwork.functions.money import subtract_percent, mean_count, coalesce_zero, total
from tillwork.functions.statuses import is_delivered
from tillwork.operators.intake import line_prices
from tillwork.operators.joins import lookup_join

STALE_DAYS = 180
# Default effective date for products with no dated price history.
PRICED_SINCE = date(2023, 1, 1)
# Recommended actions, each with the price age in days that must be exceeded.
REVIEW_ACTIONS = {"Critical - Review immediately": 365, "High - Review this month": 180}
IMPACT_DAYS = 30
AUDIT_BLOCKS = 12


def find_stale_prices(
    products: DataFrame,
    history: DataFrame,
    today: date | Column,
    stale_days: int = STALE_DAYS,
    default_effective_date: date = PRICED_SINCE,
) -> DataFrame:
    """Return the products whose price is more than ``stale_days`` old, with a recommended action."""
    latest_changes = history.groupBy("product_id").agg(
        F.max("effective_date").alias("changed_on")
    )
    last_updated = F.coalesce("changed_on", F.lit(default_effective_date))
    age_days = days_since(last_updated, today)
    actions = {action: age_days > days for action, days in REVIEW_ACTIONS.items()}
    return (
        products.join(latest_changes, "product_id", "left")
        .filter(age_days > stale_days)
        .select(
            "product_id",
            "product_name",
            "category",
            F.col("unit_price").alias("current_price"),
            last_updated.alias("last_price_update"),
            age_days.alias("days_since_update"),
            first_matching_label(actions, otherwise="Medium - Monitor").alias(
                "recommended_action"
            ),
        )
    )


def summarize_stale_prices(stale_prices: DataFrame, now: datetime) -> DataFrame:
    """Return a one-row summary with the number of products flagged by `find_stale_prices`."""
    return stale_prices.agg(
        F.lit("Stale Pricing Detection Complete").alias("status"),
        F.count("*").alias("products_flagged"),
        timestamp_literal(now).alias("report_generated_at"),
    )


def stale_by_category(stale_prices: DataFrame) -> DataFrame:
    """Aggregate `find_stale_prices` output into a count and price ages per category, largest count first."""
    return (
        stale_prices.groupBy("category")
        .agg(
            F.count("*").alias("stale_products"),
            mean_count("days_since_update", DecimalType(14, 4)).alias("avg_days_stale"),
            F.max("days_since_update").alias("max_days_stale"),
        )
        .orderBy(F.desc("stale_products"), "category")
    )


def get_latest_daily_changes(history: DataFrame) -> DataFrame:
    """Return the latest complete change per product and day (``valid_from``), limiting skew from hot products."""
    latest_change = F.max_by(F.struct("price_id", "old_price", "new_price"), "price_id")
    return (
        history.dropna(subset=["product_id", "effective_date", "new_price"])
        .groupBy("product_id", F.col("effective_date").alias("valid_from"))
        .agg(latest_change.alias("change"))
        .select("product_id", "valid_from", "change.*")
    )


def build_price_periods(history: DataFrame) -> DataFrame:
    """Build contiguous validity periods per product from `get_latest_daily_changes`.

    ``chain_break`` flags changes whose ``old_price`` differs from the previous period's price.
    """
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    return get_latest_daily_changes(history).select(
        "product_id",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(product_window), 1).alias("valid_to"),
        "price_id",
        F.col("new_price").alias("price"),
        holds(F.col("old_price") != F.lag("new_price").over(product_window)).alias(
            "chain_break"
        ),
    )


def audit_line_prices(
    lines: DataFrame, orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the order lines whose charged price differs from the list price in effect on the order date.

    The range join is binned: dates are split into a fixed number of bins, and each period is exploded into
    those it overlaps. A line then joins only its product's periods in one bin, not the whole history.
    """
    order_dates = orders.filter(F.col("order_date").isNotNull()).select(
        "order_id", "order_date"
    )
    # Use the 1st to 99th percentile of order dates so that a mistyped year doesn't widen the bins.
    date_bounds = F.percentile_approx(
        F.unix_date("order_date"), [0.01, 0.99], accuracy=200
    )
    first_day, last_day = order_dates.agg(date_bounds).first()[0] or (0, 0)

    def to_bin(date_col: str) -> Column:
        return F.width_bucket(
            F.unix_date(date_col), F.lit(first_day), F.lit(last_day + 1), AUDIT_BLOCKS
        )

    overlapping_bins = F.sequence(
        to_bin("valid_from"), F.coalesce(to_bin("valid_to"), F.lit(AUDIT_BLOCKS + 1))
    )
    # Spark's size estimate ignores the exploded rows, so hint a sort-merge join to prevent a broadcast.
    periods = (
        build_price_periods(history)
        .withColumn("block", F.explode(overlapping_bins))
        .hint("merge")
    )
    binned_lines = lookup_join(lines, order_dates, "order_id", "inner").withColumn(
        "block", to_bin("order_date")
    )
    price_diff = F.col("unit_price") - F.col("price")
    return (
        lookup_join(binned_lines, periods, ["product_id", "block"], "inner")
        .filter(
            F.col("order_date").between(
                F.col("valid_from"), F.coalesce("valid_to", "order_date")
            )
        )
        .filter(F.col("unit_price") != F.col("price"))
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "order_date",
            F.col("unit_price").alias("charged_price"),
            F.col("price").alias("list_price"),
            "price_id",
            (price_diff * F.col("quantity"))
            .cast(DecimalType(22, 2))
            .alias("overcharge"),
        )
    )


def audit_line_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order lines whose total differs from price times quantity less the order's discount.

    The ``cause`` is the first known error that reproduces the stored total. ``other_discount`` means that
    the line is consistent with its own ``discount_amount``, so it is the order's percentage that differs.
    Lines missing a price, a quantity or an order with a discount percentage are skipped.
    """
    price, quantity, percent, actual = map(
        F.col, ("unit_price", "quantity", "discount_percent", "line_total")
    )
    expected_prices = line_prices()
    total_type = DecimalType(22, 2)
    expected = expected_prices["line_total"].cast(total_type)
    # The discount per unit and the total may each have a rounding error of up to half a cent.
    diff_half_cents = (
        F.abs(actual - (price - F.col("discount_amount")) * quantity) * 200
    )
    causes = {
        "total_missing": actual.isNull(),
        "discount_not_applied": actual == price * quantity,
        "rounded_per_unit": actual
        == (price - expected_prices["discount_amount"]) * quantity,
        "quantity_ignored": actual == subtract_percent(price, percent),
        "other_discount": diff_half_cents <= F.abs(quantity.cast("bigint")) + 1,
    }
    return (
        lookup_join(
            lines, orders.select("order_id", "discount_percent"), "order_id", "inner"
        )
        .filter(expected.isNotNull() & is_distinct_from(actual, expected))
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "line_total",
            expected.alias("expected_total"),
            (actual - expected).cast(total_type).alias("overcharge"),
            first_matching_label(causes, otherwise="unexplained").alias("cause"),
        )
    )


def daily_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum the delivered ``units`` and ``revenue`` per ``product_id`` and ``order_date``."""
    delivered = orders.filter(is_delivered() & F.col("order_date").isNotNull()).select(
        "order_id", "order_date"
    )
    return (
        lookup_join(lines, delivered, "order_id", "inner")
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"), total("line_total").alias("revenue"))
    )


def price_change_impact(
    history: DataFrame, sales: DataFrame, days: int = IMPACT_DAYS
) -> DataFrame:
    """Compare a product's `daily_sales` in the ``days`` before each price change with the ``days`` starting on it.

    Dates are split into bins as wide as both windows combined. A change overlaps at most two bins,
    so the range join scales linearly regardless of the length of a product's price or sales history.
    """
    changes = history.dropna(subset=["product_id", "effective_date"]).filter(
        F.col("old_price") != F.col("new_price")
    )

    def to_bin(date_col: Column) -> Column:
        return F.floor(F.unix_date(date_col) / (2 * days))

    bins = F.sequence(
        to_bin(F.date_sub("effective_date", days)),
        to_bin(F.date_add("effective_date", days - 1)),
    )
    change_dates = (
        changes.select("product_id", "effective_date")
        .distinct()
        .withColumn("block", F.explode(bins))
    )
    offset = F.datediff("order_date", "effective_date")
    windows = {
        "before": offset.between(-days, -1),
        "after": offset.between(0, days - 1),
    }
    window_sales = (
        change_dates.join(
            sales.withColumn("block", to_bin(F.col("order_date"))),
            ["product_id", "block"],
        )
        .groupBy("product_id", "effective_date")
        .agg(
            *(
                F.sum(F.when(in_window, F.col(measure))).alias(f"{measure}_{period}")
                for measure in ("units", "revenue")
                for period, in_window in windows.items()
            )
        )
    )
    return lookup_join(changes, window_sales, ["product_id", "effective_date"]).select(
        "price_id",
        "product_id",
        "effective_date",
        "old_price",
        "new_price",
        *(
            F.zeroifnull(f"units_{period}").alias(f"units_{period}")
            for period in windows
        ),
        *(
            coalesce_zero(f"revenue_{period}").alias(f"revenue_{period}")
            for period in windows
        ),
    )
