"""Year-over-year revenue change, decomposed into volume, price, discount and product mix effects."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwork.functions.money import from_cents, coalesce_zero, to_cents
from tillwork.functions.statuses import is_delivered
from tillwork.functions.text import normalize_label
from tillwork.operators.joins import lookup_join

PERIOD_DAYS = 91
# Offset by whole weeks so both periods cover the same weekdays.
YEAR_OF_WEEKS = timedelta(weeks=52)


def price_volume_mix(
    products: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    today: date,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Build a year-over-year revenue bridge per category for the ``days`` before ``today``.

    Products sold in only one period are ``gained`` or ``lost``. For the others, ``volume`` is the
    change in units at last year's net price, ``price`` is the change in price on this year's units,
    and ``discount`` is the residual, so the bridge reconciles to the cent. Only delivered lines with
    a positive quantity, a price and a total are included.
    """
    if not 0 < days <= YEAR_OF_WEEKS.days:
        raise ValueError(f"A period must have 1 to {YEAR_OF_WEEKS.days} days")
    prior_net = F.col("net_then")
    current_net = F.col("net_now")
    volume_effect = _scale_to_current_units(prior_net) - prior_net
    price_effect = F.col("gross_now") - _scale_to_current_units(F.col("gross_then"))
    bridge_steps = {
        "opening": prior_net,
        "gained": F.when(prior_net.isNull(), current_net),
        "lost": F.when(current_net.isNull(), -prior_net),
        "volume": volume_effect,
        "price": price_effect,
        "discount": current_net - prior_net - volume_effect - price_effect,
        "closing": current_net,
    }
    return (
        _aggregate_sales_by_period(lines, orders, today, days)
        .join(products, "product_id", "left")
        .groupBy(normalize_label(F.col("category")).alias("category"))
        .agg(
            *(
                coalesce_zero(from_cents(F.sum(cents))).alias(step)
                for step, cents in bridge_steps.items()
            )
        )
        .orderBy(F.desc("closing"), "category")
    )


def _aggregate_sales_by_period(
    lines: DataFrame, orders: DataFrame, today: date, days: int
) -> DataFrame:
    """Sum each product's units and its gross and net revenue in cents, for the prior and current periods."""

    def in_period_before(end: date) -> Column:
        return F.col("order_date").between(
            end - timedelta(days=days), end - timedelta(days=1)
        )

    is_prior = in_period_before(today - YEAR_OF_WEEKS)
    is_current = in_period_before(today)
    delivered = orders.filter(is_delivered() & (is_prior | is_current)).select(
        "order_id", is_current.alias("is_now")
    )
    valid_lines = lines.filter(F.col("quantity") > 0).dropna(
        subset=["unit_price", "line_total"]
    )
    units = F.col("quantity")
    measures = {
        "units": units,
        "gross": to_cents("unit_price") * units,
        "net": to_cents("line_total"),
    }
    aggregates = (
        F.sum(F.when(in_period, value)).alias(f"{measure}_{period}")
        for measure, value in measures.items()
        for period, in_period in {
            "then": ~F.col("is_now"),
            "now": F.col("is_now"),
        }.items()
    )
    return (
        lookup_join(valid_lines, delivered, "order_id", "inner")
        .groupBy("product_id")
        .agg(*aggregates)
    )


def _scale_to_current_units(prior_cents: Column) -> Column:
    """Scale a prior-period amount to current-period units, truncating to whole cents."""
    return F.call_function(
        "div",
        prior_cents.cast(DecimalType(19, 0)) * F.col("units_now"),
        F.col("units_then"),
    )
