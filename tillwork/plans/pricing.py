"""Jobs that analyze list prices and audit the amounts charged on order lines."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import clock
from tillwork.clock import to_utc_date
from tillwork.operators import pricing
from tillwork.plans.views import register_result_view
from tillwork.sources.store import Draft, open_snapshot, publishing
from tillwork.sources.tables import PRICE_HISTORY, PRODUCTS

STALE_PRICING = "stale_pricing"
STALE_PRICING_SUMMARY = "stale_pricing_summary"
STALE_PRICING_BY_CATEGORY = "stale_pricing_by_category"


def report_stale_prices(
    draft: Draft, now: datetime, stale_days: int = pricing.STALE_DAYS
) -> None:
    """Write the products with stale prices, their count and a per-category summary to the transaction."""
    stale_prices = draft.put(
        STALE_PRICING,
        pricing.find_stale_prices(
            draft.products, draft.price_history, to_utc_date(now), stale_days
        ),
    )
    draft.put_all(
        {
            STALE_PRICING_SUMMARY: pricing.summarize_stale_prices(stale_prices, now),
            STALE_PRICING_BY_CATEGORY: pricing.stale_by_category(stale_prices),
        }
    )


def detect_stale_pricing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
    stale_days: int = pricing.STALE_DAYS,
) -> DataFrame:
    """Return the products with stale prices, oldest first, each with a recommended action.

    The result is published with its two summaries and registered as the SQL view ``stale_pricing``.
    """
    now = now or clock.now()
    with publishing(
        "detect_stale_pricing", spark, source, target, [PRODUCTS, PRICE_HISTORY]
    ) as draft:
        report_stale_prices(draft, now, stale_days)
    stale_prices = draft.read(STALE_PRICING)
    register_result_view(stale_prices, STALE_PRICING)
    return stale_prices.orderBy(F.desc("days_since_update"), "product_id")


def stale_pricing_summary(
    spark: SparkSession, source: str, now: datetime | None = None
) -> DataFrame:
    """Return a single-row summary with the number of products that have stale prices."""
    now = now or clock.now()
    snapshot = open_snapshot(spark, source)
    return pricing.summarize_stale_prices(
        pricing.find_stale_prices(
            snapshot.products, snapshot.price_history, to_utc_date(now)
        ),
        now,
    )


def stale_pricing_by_category(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Summarize the count and age of stale prices by product category."""
    today = today or clock.today()
    snapshot = open_snapshot(spark, source)
    return pricing.stale_by_category(
        pricing.find_stale_prices(snapshot.products, snapshot.price_history, today)
    )


def price_periods(spark: SparkSession, source: str) -> DataFrame:
    """Convert the price history to contiguous validity periods, and flag changes inconsistent with the previous one."""
    return pricing.build_price_periods(open_snapshot(spark, source).price_history)


def line_price_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find order lines whose charged price differs from the list price on the order date."""
    snapshot = open_snapshot(spark, source)
    return pricing.audit_line_prices(
        snapshot.lines, snapshot.orders, snapshot.price_history
    )


def line_total_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find order lines whose total is inconsistent with their price, quantity and discount, with the likely cause.

    Review these before `standardize_data` rolls their totals up into the order amounts.
    """
    snapshot = open_snapshot(spark, source)
    return pricing.audit_line_totals(snapshot.lines, snapshot.orders)


def price_change_impact(
    spark: SparkSession, source: str, days: int = pricing.IMPACT_DAYS
) -> DataFrame:
    """Compare each product's delivered units and revenue before and after every price change."""
    snapshot = open_snapshot(spark, source)
    return pricing.price_change_impact(
        snapshot.price_history,
        pricing.daily_sales(snapshot.lines, snapshot.orders),
        days,
    )
