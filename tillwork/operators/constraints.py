"""Validate new rows and audit stored rows against the tables' declared constraints."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import (
    all_matching_labels,
    any_of,
    first_matching_label,
    holds,
)
from tillwork.operators.joins import (
    flag_matched_keys,
    lookup_join,
    find_duplicate_keys,
    partitioned_lookup_join,
    union_by_name,
)
from tillwork.session import run_concurrently, staged
from tillwork.sources.tables import Table


def build_length_checks(table: Table) -> dict[str, Column]:
    """Map each length-limited column to a condition that is true when its value has too many code points."""
    return {column: F.length(column) > limit for column, limit in table.lengths.items()}


def normalize_unique_key(column: str) -> Column:
    """Return the comparison key for a unique column. Case is ignored, but whitespace and accents are significant."""
    return F.lower(column)


def count_by_unique_key(rows: DataFrame, column: str) -> DataFrame:
    """Count the rows (``holders``) for each non-null normalized value (``identity``) of a unique column."""
    grouped = rows.filter(F.col(column).isNotNull()).groupBy(
        normalize_unique_key(column).alias("identity")
    )
    return grouped.agg(F.count("*").alias("holders"))


def find_unique_violations(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows that have a duplicated value in a unique column."""
    duplicate_keys = count_by_unique_key(rows, column).filter(F.col("holders") > 1)
    return lookup_join(
        rows.withColumn("identity", normalize_unique_key(column)),
        duplicate_keys,
        "identity",
        "semi",
    ).drop("identity")


def unknown_parent_reason(parent: Table) -> str:
    """Return the reject reason for a row whose foreign key has no match in ``parent``."""
    return f"unknown_{parent.key.removesuffix('_id')}"


def validate_rows(
    rows: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Validate typed rows before insertion, adding the first matching ``reject_reason``, or null.

    ``read_table`` loads the stored tables. Identical rows are deduplicated, and rows already stored with the same id
    and values are dropped. An id is taken if a different row, stored or new, has it. For a unique value, the stored
    row takes precedence, followed by the lowest id among the otherwise valid new rows. Nulls pass all checks
    except those for the id and the name.

    Conflicting ids and unmatched foreign keys are first found from the key columns alone, so full rows are shuffled
    only when a key set is too large to broadcast. ``rows`` must be deterministic, as it is read more than once.
    """
    key, stored = table.key, read_table(table)
    rows = rows.to(stored.schema)

    def find_missing_parent_keys(parent: Table) -> DataFrame:
        return staged(
            _find_orphans(rows, table, read_table(parent), parent)
            .select(parent.key)
            .distinct()
        )

    new_rows, *missing_keys_by_parent = run_concurrently(
        rows.sparkSession,
        partial(_get_new_rows, rows, stored, table),
        *(partial(find_missing_parent_keys, parent) for parent in table.parents),
    )
    for parent, missing_keys in zip(table.parents, missing_keys_by_parent, strict=True):
        new_rows = flag_matched_keys(
            new_rows, missing_keys, parent.key, unknown_parent_reason(parent)
        )
    reject_conditions = {
        "missing_id": F.col(key).isNull(),
        "id_taken": F.col("id_taken"),
        "missing_name": any_of(F.col(column).isNull() for column in table.required),
        "too_long": any_of(build_length_checks(table).values()),
        **{
            unknown_parent_reason(parent): F.col(unknown_parent_reason(parent))
            for parent in table.parents
        },
    }
    for column in table.unique:
        new_rows = new_rows.withColumn("identity", normalize_unique_key(column))
        stored_values = stored.select(
            normalize_unique_key(column).alias("identity"),
            key,
            F.lit(False).alias("is_new"),
        )
        all_values = stored_values.union(
            new_rows.filter(~any_of(reject_conditions.values())).select(
                "identity", key, F.lit(True)
            )
        )
        owner_ids = all_values.groupBy("identity").agg(
            F.min(F.struct("is_new", key))[key].alias(f"{column}_owner")
        )
        new_rows = lookup_join(new_rows, owner_ids, "identity")
        reject_conditions[f"duplicate_{column}"] = F.col(f"{column}_owner") != F.col(
            key
        )
    return new_rows.select(
        *table.columns, first_matching_label(reject_conditions).alias("reject_reason")
    )


def constraint_violations(stored: Mapping[Table, DataFrame]) -> DataFrame:
    """List each stored row once per unique, length or foreign key constraint it violates. Nulls are never violations."""
    return union_by_name(
        rows.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            F.lit(rule).alias("rule"),
            column_name.alias("column_name"),
        )
        for table in stored
        for rule, rows, column_name in _iter_violations(table, stored)
    )


def _iter_violations(
    table: Table, stored: Mapping[Table, DataFrame]
) -> Iterator[tuple[str, DataFrame, Column]]:
    rows = stored[table]
    if table.lengths:
        yield "length", rows, F.explode(all_matching_labels(build_length_checks(table)))
    for column in table.unique:
        yield "unique", find_unique_violations(rows, column), F.lit(column)
    for parent in table.parents:
        yield "foreign_key", _find_orphans(rows, table, stored[parent], parent), F.lit(
            parent.key
        )


def _find_orphans(
    rows: DataFrame, table: Table, parent_rows: DataFrame, parent: Table
) -> DataFrame:
    """Return the rows whose foreign key has no match in ``parent_rows``. Null foreign keys are ignored."""
    unmatched = partitioned_lookup_join(
        rows, parent_rows.select(parent.key), parent.key, table.key, "anti"
    )
    return unmatched.filter(F.col(parent.key).isNotNull())


def _get_new_rows(rows: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Return the distinct rows that aren't stored yet, setting ``id_taken`` if a different row has the same id."""
    key = table.key
    has_id = F.col(table.key).isNotNull()
    existing_ids = stored.select(key).join(rows.select(key), key)
    conflicting_ids = staged(
        find_duplicate_keys(rows, key).union(existing_ids).distinct()
    )
    conflict_free_rows = lookup_join(
        rows.filter(has_id), conflicting_ids, key, "anti"
    ).withColumn("id_taken", F.lit(False))

    rows_to_check = (
        lookup_join(rows, conflicting_ids, key, "semi")
        .union(rows.filter(~has_id))
        .distinct()
    )
    existing_rows = stored.select(key, F.struct("*").alias("stored")).join(
        conflicting_ids, key
    )
    new_rows = lookup_join(rows_to_check, existing_rows, key).filter(
        ~holds(F.col("stored") == F.struct(*table.columns))
    )
    new_rows = flag_matched_keys(
        new_rows,
        rows_to_check.groupBy(key).count().filter(F.col("count") > 1),
        key,
        "shares_id",
    )
    is_id_taken = F.col("shares_id") | F.col("stored").isNotNull()
    return conflict_free_rows.unionByName(
        new_rows.select(*rows.columns, is_id_taken.alias("id_taken"))
    )
