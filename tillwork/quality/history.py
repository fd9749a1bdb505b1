"""Compute historical daily check results without re-evaluating the checks for each day.

A day's *snapshot* is the current tables, excluding customers who registered later, orders dated later and
those orders' line items. Each row is therefore included from one ``day`` onward, an offset from the start date.
Its effect on a check is a positive delta on one day and possibly a negative delta on another. The deltas are
summed per check and day, and running totals over that small table give the history.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.money import safe_divide, total
from tillwork.functions.statuses import is_chargeable
from tillwork.operators.constraints import normalize_unique_key
from tillwork.operators.joins import lookup_join, union_by_name
from tillwork.operators.outliers import OUTLIER_FACTOR
from tillwork.operators.products import RECENT_DAYS
from tillwork.quality.catalog import CHECKS, Check
from tillwork.quality.evaluation import with_failed_checks
from tillwork.quality.rules import (
    CheckContext,
    OrderOutlierRule,
    ForeignKeyRule,
    RowRule,
    DuplicateEmailRule,
    OutOfStockDemandRule,
)
from tillwork.session import staged
from tillwork.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table


def compute_check_history(
    read_table: Callable[[Table], DataFrame], first_day: date, today: date
) -> DataFrame:
    """Return the `evaluate` results for the snapshot of each ``check_date`` from ``first_day`` to ``today``.

    Products, undated rows and orphaned line items are included in every snapshot. Values and statuses are
    the current ones, so ship dates are always validated against ``today``.
    """
    if first_day > today:
        raise ValueError("The history can't begin after today")
    timeline = _Timeline(CheckContext(read_table, today), first_day)
    time_varying = {
        check: deltas
        for check in CHECKS
        if (deltas := timeline.changing_steps(check)) is not None
    }
    deltas = [timeline.entry_steps(table, time_varying) for table in timeline.rows]
    deltas += [
        df.withColumn("check_name", F.lit(check.name))
        for check, df in time_varying.items()
    ]
    daily_deltas = (
        union_by_name(deltas)
        .groupBy("check_name", "day")
        .agg(*(F.sum(c).alias(c) for c in ("checked", "issues")))
    )

    running_window = Window.partitionBy("check_name").orderBy("day")
    checked, issues = (
        F.zeroifnull(F.sum(name).over(running_window)) for name in ("checked", "issues")
    )
    return (
        timeline.days.select("day", F.inline(_build_check_metadata(CHECKS)))
        .join(daily_deltas, ["check_name", "day"], "left")
        .select(
            F.date_add(F.lit(first_day), "day").alias("check_date"),
            "check_name",
            "check_category",
            "severity",
            checked.alias("records_checked"),
            issues.alias("issues_found"),
            F.concat_ws(" ", issues, "phrase").alias("issue_details"),
        )
    )


class _Timeline:
    """The four checked tables, with the ``day`` each row first appears. Steps are (day, checked, issues) deltas."""

    def __init__(self, context: CheckContext, first_day: date):
        self._audit = context
        self._first_day = F.lit(first_day)
        orders = context.read(ORDERS).withColumn("day", self._entering("order_date"))
        num_days = (context.today - first_day).days + 1
        self.days = orders.sparkSession.range(num_days).select(
            F.col("id").cast("int").alias("day")
        )
        self._last_day = F.lit(num_days - 1)
        self.rows = {
            CUSTOMERS: context.read(CUSTOMERS).withColumn(
                "day", self._entering("registration_date")
            ),
            PRODUCTS: context.read(PRODUCTS).withColumn("day", F.lit(0)),
            ORDERS: orders,
            ORDER_ITEMS: lookup_join(
                context.read(ORDER_ITEMS), orders.select("order_id", "day"), "order_id"
            ).fillna(0, ["day"]),
        }

    def entry_steps(
        self, table: Table, time_varying: Mapping[Check, DataFrame]
    ) -> DataFrame:
        """Count each day's new rows and permanent violations for all of a table's checks in one pass."""
        checks = [
            check
            for check in CHECKS
            if check.table is table and not isinstance(check.rule, DuplicateEmailRule)
        ]
        flagged_df = with_failed_checks(
            self.rows[table],
            self._audit,
            [check for check in checks if check not in time_varying],
        )

        def build_delta(check: Check) -> Column:
            in_scope = (
                check.rule.scope() if isinstance(check.rule, RowRule) else F.lit(True)
            )
            return F.struct(
                F.lit(check.name).alias("check_name"),
                F.count_if(in_scope).alias("checked"),
                F.count_if(F.array_contains("failed_checks", check.name)).alias(
                    "issues"
                ),
            )

        return (
            flagged_df.groupBy("day")
            .agg(F.array(*map(build_delta, checks)).alias("steps"))
            .select("day", F.inline("steps"))
        )

    def changing_steps(self, check: Check) -> DataFrame | None:
        """Return the deltas for a check whose result for a row can change over time, or None for other checks."""
        match check.rule:
            case DuplicateEmailRule():
                return self._shared_emails()
            case OutOfStockDemandRule():
                return self._sold_out_demand()
            case OrderOutlierRule():
                return self._outliers()
            case ForeignKeyRule(parent) if parent is CUSTOMERS:
                registrations = self.rows[CUSTOMERS].select(
                    "customer_id", F.col("day").alias("until")
                )
                return _intervals_to_deltas(
                    lookup_join(self.rows[ORDERS], registrations, "customer_id")
                )
        return None

    def _entering(self, date_col: Column | str) -> Column:
        return F.greatest(F.datediff(date_col, self._first_day), F.lit(0))

    def _shared_emails(self) -> DataFrame:
        """Count an email as checked from its first customer and as a duplicate from its second.

        Each window partition has at most one row per day.
        """
        daily_counts = (
            self.rows[CUSTOMERS]
            .groupBy(normalize_unique_key("email").alias("address"), "day")
            .count()
            .dropna()
        )
        running_count = F.sum("count").over(
            Window.partitionBy("address").orderBy("day")
        )
        previous_count = running_count - F.col("count")
        becomes_duplicate = (
            (previous_count < 2) & (running_count >= 2) & (F.col("address") != "")
        )
        return _steps(
            daily_counts, F.col("day"), becomes_duplicate, checked=previous_count == 0
        )

    def _sold_out_demand(self) -> DataFrame:
        """Count an out-of-stock product as in demand for a week from each order date, or until its next if sooner."""
        out_of_stock_items = lookup_join(
            self._audit.read(ORDER_ITEMS), self._audit.sold_out(), "product_id", "semi"
        )
        dated_items = lookup_join(
            out_of_stock_items,
            self.rows[ORDERS].select("order_id", "order_date"),
            "order_id",
        )
        next_order_date = F.lead("order_date").over(
            Window.partitionBy("product_id").orderBy("order_date")
        )
        end_day = self._entering(
            F.least(F.date_add("order_date", RECENT_DAYS), next_order_date)
        )
        order_dates = dated_items.select("product_id", "order_date").dropna().distinct()
        return _intervals_to_deltas(
            order_dates.select(
                self._entering("order_date").alias("day"), end_day.alias("until")
            )
        )

    def _outliers(self) -> DataFrame:
        """Count outliers against each day's threshold, grouping orders by first day and highest threshold exceeded."""
        orders = self.rows[ORDERS].filter(F.col("day") <= self._last_day)
        amount = F.col("total_amount")
        daily_totals = orders.groupBy("day").agg(
            total(amount).alias("sum"), F.count(amount).alias("count")
        )
        # This unpartitioned window and the array collected below stay small: one entry per day.
        running_window = Window.orderBy("day")
        threshold = (
            safe_divide(
                F.sum("sum").over(running_window), F.sum("count").over(running_window)
            )
            * OUTLIER_FACTOR
        )
        thresholds = staged(
            self.days.join(daily_totals, "day", "left").select(
                "day", threshold.alias("threshold")
            )
        )
        distinct_thresholds = thresholds.agg(F.collect_set("threshold")).scalar()

        max_exceeded = F.array_max(F.filter("ladder", lambda x: amount > x)).alias(
            "passed"
        )
        candidates = orders.filter(
            is_chargeable() & (amount > thresholds.agg(F.min("threshold")).scalar())
        )
        groups = (
            candidates.withColumn("ladder", distinct_thresholds)
            .groupBy("day", max_exceeded)
            .count()
        )
        daily_groups = groups.withColumn(
            "day", F.explode(F.sequence("day", self._last_day))
        ).join(thresholds, "day")
        outlier_counts = (
            daily_groups.filter(F.col("passed") >= F.col("threshold"))
            .groupBy("day")
            .agg(F.sum("count").alias("count"))
        )
        return _intervals_to_deltas(
            outlier_counts.withColumn("until", F.col("day") + 1), F.col("count")
        )


def _steps(
    df: DataFrame, day: Column, issues: Column, checked: Column | int = 0
) -> DataFrame:
    return df.select(day, F.lit(checked).cast("bigint"), issues.cast("bigint")).toDF(
        "day", "checked", "issues"
    )


def _intervals_to_deltas(intervals: DataFrame, issues: Column | int = 1) -> DataFrame:
    """Convert ``[day, until)`` violation intervals to deltas. A null ``until`` means the interval is open-ended."""
    non_empty = intervals.filter(
        F.col("until").isNull() | (F.col("until") > F.col("day"))
    )
    endpoints = non_empty.select(
        F.stack(F.lit(2), "day", F.lit(issues), "until", -F.lit(issues)).alias(
            "day", "issues"
        )
    )
    return _steps(endpoints.dropna(), F.col("day"), F.col("issues"))


def _build_check_metadata(checks: Sequence[Check]) -> Column:
    column_attrs = {
        "check_name": "name",
        "check_category": "category",
        "severity": "severity",
        "phrase": "phrase",
    }
    return F.array(
        *(
            F.struct(
                *(
                    F.lit(getattr(c, attr)).alias(name)
                    for name, attr in column_attrs.items()
                )
            )
            for c in checks
        )
    )
