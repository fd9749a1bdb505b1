"""Rule types for data quality checks.

Every rule can mark the failing rows of its table (`flag`) and count them (`tally`). Rules that depend on
other rows pre-aggregate by join key, so counting never shuffles the raw rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.statuses import requires_line_items
from tillwork.operators.constraints import count_by_unique_key, normalize_unique_key
from tillwork.operators.joins import flag_matched_keys, lookup_join
from tillwork.operators.outliers import is_outlier
from tillwork.operators.products import is_recent
from tillwork.sources.tables import ORDER_ITEMS, ORDERS, PRODUCTS, Table


class CheckContext:
    """Inputs shared by the checks in a run: a table reader and the as-of date.

    Reads are memoized, so checks get the same DataFrame and can share work. Passing the ``planned``
    (table, rule) pairs lets more of those rules share scans of the order items.
    """

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        today: date,
        planned: Sequence[tuple[Table, "Rule"]] = (),
    ):
        self.read, self.links, self.today = cache(read_table), cache(self._links), today
        self.traces_demand = any(
            isinstance(rule, OutOfStockDemandRule) for _, rule in planned
        )
        # Order item row rules that are counted in the per-product aggregation, mapped to their column prefixes.
        item_rules = [
            rule
            for table, rule in planned
            if table is ORDER_ITEMS and isinstance(rule, RowRule)
        ]
        self.riders = {
            rule: f"rule_{index}"
            for index, rule in enumerate(item_rules)
            if self.traces_demand
        }

    def sold_out(self) -> DataFrame:
        """Return the IDs of products with a stock quantity of exactly zero."""
        return (
            self.read(PRODUCTS)
            .filter(F.col("stock_quantity") == 0)
            .select("product_id")
        )

    def recent_orders(self) -> DataFrame:
        """Return the IDs of recent orders, regardless of status."""
        return self.read(ORDERS).filter(is_recent(self.today)).select("order_id")

    def _links(self, child: Table, parent: Table) -> DataFrame:
        """Full outer join ``parent`` rows, marked ``stored``, to the ``child`` row count per key, ``children``."""
        if self.traces_demand and (child, parent) == (ORDER_ITEMS, PRODUCTS):
            counts = self._lines_per_product()
        else:
            counts = (
                self.read(child).groupBy(parent.key).agg(F.count("*").alias("children"))
            )
        return (
            self.read(parent)
            .withColumn("stored", F.lit(True))
            .join(counts, parent.key, "full")
        )

    def _lines_per_product(self) -> DataFrame:
        """Compute each product's line item count, row rule counts and ``sold_out_in_demand`` flag in one scan.

        Only items for out-of-stock products keep their order ID. The rest are combined map-side before the shuffle.
        """
        counts = {"children": F.count("*")}
        for rule, prefix in self.riders.items():
            counts[f"{prefix}_checked"], counts[f"{prefix}_issues"] = rule.counts(self)
        partial_counts = (
            flag_matched_keys(
                self.read(ORDER_ITEMS), self.sold_out(), "product_id", "sold_out"
            )
            .groupBy(
                "product_id",
                F.when(F.col("sold_out"), F.col("order_id")).alias("order_id"),
            )
            .agg(*(count.alias(name) for name, count in counts.items()))
        )
        return (
            flag_matched_keys(
                partial_counts, self.recent_orders(), "order_id", "recent"
            )
            .groupBy("product_id")
            .agg(
                *(F.sum(name).alias(name) for name in counts),
                F.bool_or("recent").alias("sold_out_in_demand"),
            )
        )


@dataclass(frozen=True)
class CheckCounts:
    """A check's record and issue counts as aggregates over ``rows``. Counts over the same DataFrame share one pass."""

    rows: DataFrame
    checked: Column
    issues: Column


class Rule(ABC):
    """Base class for rules that identify the failing rows of a table."""

    @property
    def other_tables(self) -> tuple[Table, ...]:
        """The tables the rule reads in addition to the one it checks."""
        return ()

    @abstractmethod
    def flag(self, df: DataFrame, context: CheckContext, flag_col: str) -> DataFrame:
        """Add a column named ``flag_col`` that is true for rows that violate the rule."""

    def tally(self, table: Table, context: CheckContext) -> CheckCounts:
        """Return the aggregates that count the records checked and the issues found."""
        return CheckCounts(
            self.flag(context.read(table), context, "offends"),
            F.count("*"),
            F.count_if("offends"),
        )


@dataclass(frozen=True)
class RowRule(Rule):
    """A row-level predicate applied to the rows in ``scope``. A table's row rules share one scan."""

    condition: Callable[[CheckContext], Column]
    scope: Callable[[], Column] = lambda: F.lit(True)

    def flag(self, df: DataFrame, context: CheckContext, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, self.scope() & self.condition(context))

    def counts(self, context: CheckContext) -> tuple[Column, Column]:
        """Return the counts of records checked and issues found, as aggregates over the table's rows."""
        return F.count_if(self.scope()), F.count_if(
            self.scope() & self.condition(context)
        )

    def tally(self, table: Table, context: CheckContext) -> CheckCounts:
        if prefix := context.riders.get(self):
            sums = (
                F.zeroifnull(F.sum(f"{prefix}_{metric}"))
                for metric in ("checked", "issues")
            )
            return CheckCounts(context.links(table, PRODUCTS), *sums)
        return CheckCounts(context.read(table), *self.counts(context))


@dataclass(frozen=True)
class OrderOutlierRule(RowRule):
    """Flag orders that are outliers relative to the mean of all orders."""

    condition: Callable[[CheckContext], Column] = lambda context: is_outlier(
        context.read(ORDERS)
    )


@dataclass(frozen=True)
class ForeignKeyRule(Rule):
    """Flag rows whose foreign key is null or has no match in ``parent``."""

    parent: Table

    @property
    def other_tables(self) -> tuple[Table, ...]:
        return (self.parent,)

    def flag(self, df: DataFrame, context: CheckContext, flag_col: str) -> DataFrame:
        return flag_matched_keys(
            df, context.read(self.parent), self.parent.key, flag_col
        ).withColumn(flag_col, ~F.col(flag_col))

    def tally(self, table: Table, context: CheckContext) -> CheckCounts:
        orphan_count = F.when(F.col("stored").isNull(), F.col("children"))
        return CheckCounts(
            context.links(table, self.parent),
            F.zeroifnull(F.sum("children")),
            F.zeroifnull(F.sum(orphan_count)),
        )


class MissingOrderItemsRule(Rule):
    """Flag orders that have no line items although their status requires them."""

    other_tables = (ORDER_ITEMS,)

    def flag(self, df: DataFrame, context: CheckContext, flag_col: str) -> DataFrame:
        orders_with_items = (
            context.read(ORDER_ITEMS)
            .select("order_id")
            .distinct()
            .withColumn(flag_col, F.lit(False))
        )
        return df.join(orders_with_items, "order_id", "left").withColumn(
            flag_col, F.coalesce(flag_col, requires_line_items())
        )

    def tally(self, table: Table, context: CheckContext) -> CheckCounts:
        is_missing_items = F.col("children").isNull() & requires_line_items()
        return CheckCounts(
            context.links(ORDER_ITEMS, table),
            F.count("stored"),
            F.count_if(is_missing_items),
        )


class DuplicateEmailRule(Rule):
    """Flag customers with a duplicate, non-empty email. `tally` counts distinct emails, not customers."""

    def flag(self, df: DataFrame, context: CheckContext, flag_col: str) -> DataFrame:
        duplicates = count_by_unique_key(df, "email").filter(self._is_shared())
        return flag_matched_keys(
            df.withColumn("identity", normalize_unique_key("email")),
            duplicates,
            "identity",
            flag_col,
        ).drop("identity")

    def tally(self, table: Table, context: CheckContext) -> CheckCounts:
        return CheckCounts(
            count_by_unique_key(context.read(table), "email"),
            F.count("*"),
            F.count_if(self._is_shared()),
        )

    @staticmethod
    def _is_shared() -> Column:
        return (F.col("holders") > 1) & (F.col("identity") != "")


class OutOfStockDemandRule(Rule):
    """Flag products with a stock quantity of exactly zero that appear on a recent order of any status."""

    other_tables = (ORDER_ITEMS, ORDERS)

    def flag(self, df: DataFrame, context: CheckContext, flag_col: str) -> DataFrame:
        out_of_stock_items = lookup_join(
            context.read(ORDER_ITEMS), context.sold_out(), "product_id", "semi"
        )
        recent_items = lookup_join(
            out_of_stock_items, context.recent_orders(), "order_id", "semi"
        )
        return df.join(
            recent_items.select("product_id")
            .distinct()
            .withColumn(flag_col, F.lit(True)),
            "product_id",
            "left",
        )

    def tally(self, table: Table, context: CheckContext) -> CheckCounts:
        if not context.traces_demand:
            return super().tally(table, context)
        return CheckCounts(
            context.links(ORDER_ITEMS, table),
            F.count("stored"),
            F.count_if("sold_out_in_demand"),
        )
