"""Snapshot reads and atomic multi-table commits for the shop's tables.

A job reads an *extract*, a directory with one ``NAME.parquet`` per table, or a *store*, a directory that
earlier jobs committed to::

    data/<table>/<random name>/      immutable Parquet files
    versions/<number>.json           manifest listing each table's directories in that version
    <feed>.parquet                   optional: pending feed messages

A job writes new directories and then adds one manifest, so commits are atomic and a job that fails
midway has no visible effect. Unchanged tables are not copied: the new manifest references their
existing directories.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwork.functions.dates import in_months
from tillwork.functions.logic import isin_null_safe
from tillwork.session import run_concurrently, new_scratch_path
from tillwork.sources import tables
from tillwork.sources.files import Folder
from tillwork.sources.layout import ORDER_MONTH, DEFAULT_LAYOUT, Layout, write_clustered
from tillwork.sources.schemas import validate_input_schema
from tillwork.sources.table_files import TOMBSTONE_COLUMN, Partitions, TableFiles
from tillwork.sources.tables import BUSINESS_TABLES, Table

logger = logging.getLogger(__name__)

# Every append or merge adds a directory to its table. Exceeding this limit triggers compaction.
MAX_FOLDERS = 16
_RUNS_DIR = "runs"
# Metadata key for the job that built a version from another source. Set only while the store has no other changes.
_SOLE_JOB = "sole job"

# Post-commit callbacks, called with the store's location after each commit made by this process.
followers: list[Callable[[str], None]] = []


class MissingTableError(LookupError):
    """The requested table does not exist in the extract or store."""


class MissingVersionError(LookupError):
    """The requested version does not exist in the store."""


class UsedTargetError(RuntimeError):
    """Committing from another source would overwrite existing changes in the target."""


@dataclass
class Snapshot:
    """A point-in-time view of the shop's tables, isolated from later commits."""

    spark: SparkSession
    location: str
    # Versions start at 1. An extract, or a store with no commits, has version 0.
    version: int = 0
    files: dict[str, TableFiles] = field(default_factory=dict)
    # Job metadata that persists between runs, committed together with the tables.
    notes: dict[str, object] = field(default_factory=dict)

    def has(self, table: Table | str) -> bool:
        """Return whether the table exists."""
        return _get_table_name(table) in self.files

    def files_of(self, table: Table | str) -> TableFiles:
        """Return the table's file metadata."""
        if not self.has(table):
            raise MissingTableError(
                f"{self.location} has no table {_get_table_name(table)}"
            )
        return self.files[_get_table_name(table)]

    def read(
        self, table: Table | str, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read a table, or only the given ``partitions``. The schema of external files is validated first."""
        self._verify(table)
        return self.files_of(table).read(self.spark, partitions)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a declared table, or return an empty DataFrame if it doesn't exist yet."""
        return self.read(table) if self.has(table) else table.empty(self.spark)

    def verify(self, *required_tables: Table) -> None:
        """Fail fast if a table is missing or any of its external files has a schema mismatch."""
        run_concurrently(
            self.spark, *(partial(self._verify, table) for table in required_tables)
        )

    def _verify(self, table: Table | str) -> None:
        if (
            self.files_of(table).external
            and _get_table_name(table) in tables.TABLES_BY_NAME
        ):
            external_path, *_ = self.files_of(table).folders
            validate_input_schema(
                self.spark, tables.TABLES_BY_NAME[_get_table_name(table)], external_path
            )

    @property
    def customers(self) -> DataFrame:
        return self.read(tables.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.read(tables.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(tables.ORDERS)

    @property
    def has_order_months(self) -> bool:
        """Whether the orders table is partitioned by month."""
        return self.files_of(tables.ORDERS).layout.partition_by == ORDER_MONTH

    def orders_until(self, until: date, since: date | None = None) -> DataFrame:
        """Read orders dated from ``since`` (if given) through ``until``, pruning other month partitions."""
        date_filter = F.col("order_date") <= until
        partition_filter = F.col(ORDER_MONTH) <= until.isoformat()[:7]
        if since:
            date_filter &= F.col("order_date") >= since
            partition_filter &= F.col(ORDER_MONTH) >= since.isoformat()[:7]
        return self.read(
            tables.ORDERS, partition_filter if self.has_order_months else None
        ).filter(date_filter)

    def orders_of(self, months: Sequence[str | None]) -> DataFrame:
        """Read orders for the given ``yyyy-MM`` months. A None entry selects orders with a null date."""
        orders_df = self.read(tables.ORDERS, months if self.has_order_months else None)
        return orders_df.filter(in_months("order_date", months))

    @property
    def lines(self) -> DataFrame:
        return self.read(tables.ORDER_ITEMS)

    @property
    def price_history(self) -> DataFrame:
        return self.read(tables.PRICE_HISTORY)

    @property
    def quality_log(self) -> DataFrame:
        """The data quality log, which is empty if no checks have run."""
        return self.read_or_empty(tables.QUALITY_LOG)


class Draft(Snapshot):
    """The next version of the store at ``target``: the tables of ``base`` plus a job's changes.

    The job can read its own uncommitted writes. Other readers see them after `publish`.

    Write methods return DataFrames backed by the written files, so a job can reuse them without
    recomputation. These retain any intermediate columns, which are hidden when reading a declared table.

    A transaction based on another source overwrites the whole target. Jobs call `require_no_loss` first.
    """

    def __init__(
        self, base: Snapshot, target: str | None = None, job: str | None = None
    ):
        self.previous = open_snapshot(
            base.spark, target or new_scratch_path(base.spark)
        )
        self.in_place = self.previous.location == base.location
        version = (base if self.in_place else self.previous).version + 1
        super().__init__(
            base.spark,
            self.previous.location,
            version,
            dict(base.files),
            dict(base.notes),
        )
        self._base, self._job, self._runs = base, job, {}

    def require_no_loss(self) -> None:
        """Raise if committing would overwrite a target that holds anything but an earlier run of this job."""
        if (
            self.previous.version
            and not self.in_place
            and self.previous.notes.get(_SOLE_JOB) != self._job
        ):
            raise UsedTargetError(
                f"{self.location} holds changes that {self._job} from {self._base.location} would undo. "
                "Give the store as the source too, or start it afresh with load_store's option to replace it."
            )

    def put(
        self, table: Table | str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Overwrite a table, keeping its current layout unless ``layout`` is given."""
        new_files = self._write(table, df, layout or self._layout_of(table))
        self.link(table, new_files)
        return new_files.read(self.spark)

    def put_all(self, dfs_by_table: Mapping[Table | str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.put, table, df) for table, df in dfs_by_table.items()),
        )

    def divide(
        self,
        table: Table,
        df: DataFrame,
        routes: Mapping[str, Column],
        drop: Sequence[str] = (),
        layout: Layout | None = None,
        partitions: Sequence[str | None] | None = None,
    ) -> list[DataFrame]:
        """Overwrite a table, appending rows that match a condition in ``routes`` to that route's table instead.

        All outputs are written in one pass, omitting the ``drop`` columns, which only the conditions need.
        Returns the retained rows, followed by one DataFrame per route. If ``partitions`` is given, all retained
        rows must belong to those partitions, and the table's other partitions keep their files.
        """
        layout = layout or self._layout_of(table)
        part_ids = range(len(routes) + 1)
        part_col = F.coalesce(*map(F.when, routes.values(), part_ids[1:]), F.lit(0))
        folder = Folder(self.spark, self._new_folder(table))
        write_clustered(
            df.withColumn("part", part_col).drop(*drop),
            folder.uri,
            layout,
            divide_by="part",
        )

        # Spark doesn't create a directory for an empty partition.
        schema = df.drop(*drop).schema.toNullable()
        part_dirs = [f"part={part_id}" for part_id in part_ids]
        retained_files, *routed_files = (
            TableFiles(
                schema, {f"{folder.uri}/{name}": []} if folder.holds(name) else {}
            )
            for name in part_dirs
        )
        if partitions is None:
            self.link(table, replace(retained_files, layout=layout))
        else:
            self._swap_in(table, retained_files, partitions)
        for name, new_files in zip(routes, routed_files, strict=True):
            # Use the latest schema for older directories too, in case a column type has been widened.
            self.link(
                name, replace(self._add(name, new_files), schema=new_files.schema)
            )
        return [
            new_files.read(self.spark) for new_files in (retained_files, *routed_files)
        ]

    def append(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Append rows to a table without rewriting its base files. Creates the table if it doesn't exist."""
        aligned_df = df.to(self.files_of(table).schema) if self.has(table) else df
        new_files = self._write(table, aligned_df, self._layout_of(table))
        files = self._add(table, new_files)
        if len(files.folders) > MAX_FOLDERS:
            base, *appended = files.folders.items()
            compacted = self._write(
                table,
                replace(files, folders=dict(appended)).read(self.spark),
                files.layout,
            )
            self.link(table, replace(files, folders=dict([base]) | compacted.folders))
        return new_files.read(self.spark)

    def append_all(
        self, dfs_by_table: Mapping[Table | str, DataFrame]
    ) -> list[DataFrame]:
        """Append to several tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.append, table, df) for table, df in dfs_by_table.items()),
        )

    def merge(
        self,
        table: Table | str,
        df: DataFrame,
        key: Sequence[str],
        remove: Column | None = None,
    ) -> None:
        """Upsert rows into an unpartitioned table by ``key``, deleting those where ``remove`` is true.

        Only the changes are written, apart from periodic compaction, which rewrites the table.
        """
        changes_df = df.withColumn(
            TOMBSTONE_COLUMN, F.lit(False) if remove is None else remove
        )
        if not self.has(table):
            self.put(
                table,
                changes_df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN),
            )
            return
        if self._layout_of(table).partition_by:
            raise ValueError(
                f"{_get_table_name(table)} is partitioned, so replace its partitions instead"
            )
        self.link(
            table,
            replace(self.files_of(table), schema=df.schema.toNullable(), merge_key=key),
        )
        if (
            len(
                self._add(table, self._write(table, changes_df, DEFAULT_LAYOUT)).folders
            )
            > MAX_FOLDERS
        ):
            self.put(table, self.read(table))

    def replace_partitions(
        self, table: Table | str, df: DataFrame, partitions: Sequence[str | None]
    ) -> None:
        """Overwrite the given partitions with rows from ``df``. Other partitions keep their files until compaction."""
        layout = self.files_of(table).layout
        new_files = self._write(
            table,
            df.filter(isin_null_safe(F.col(layout.partition_by), partitions)),
            layout,
        )
        self._swap_in(table, new_files, partitions)

    def link(self, table: Table | str, files: TableFiles) -> None:
        """Point a table at existing files without copying them."""
        if isinstance(table, Table):
            files = replace(
                files,
                schema=StructType([files.schema[column] for column in table.columns]),
            )
        self.files[_get_table_name(table)] = files

    def start_run(self, job: str, *settings: object) -> bool:
        """Record a job run and return whether it needs to execute.

        Returns False if the job runs in place, has already run with the same settings, and no business
        table has changed since. This prevents a rerun from reprocessing its own output.
        """
        self._runs[job] = [str(setting) for setting in settings]
        return not (
            self.in_place and self.notes.get(_RUNS_DIR, {}).get(job) == self._runs[job]
        )

    def publish(self) -> Snapshot:
        """Commit all changes atomically. Fails if another job has committed in the meantime."""
        changed = any(
            self.files.get(table.name) != self._base.files.get(table.name)
            for table in BUSINESS_TABLES
        )
        self.notes[_RUNS_DIR] = (
            self._runs if changed else self.notes.get(_RUNS_DIR, {}) | self._runs
        )
        self.notes[_SOLE_JOB] = None if self.in_place else self._job
        manifest = {
            "tables": {name: files.to_json() for name, files in self.files.items()},
            "notes": self.notes,
        }
        Folder(self.spark, self.location).create_text(
            _get_version_path(self.version), json.dumps(manifest)
        )
        logger.info("Published version %d of %s", self.version, self.location)
        for callback in tuple(followers):
            callback(self.location)
        return Snapshot(
            self.spark, self.location, self.version, dict(self.files), dict(self.notes)
        )

    def _layout_of(self, table: Table | str) -> Layout:
        return self.files_of(table).layout if self.has(table) else DEFAULT_LAYOUT

    def _new_folder(self, table: Table | str) -> str:
        return f"{self.location}/data/{_get_table_name(table)}/{uuid.uuid4().hex}"

    def _write(self, table: Table | str, df: DataFrame, layout: Layout) -> TableFiles:
        folder = self._new_folder(table)
        write_clustered(df, folder, layout)
        return TableFiles(df.schema.toNullable(), {folder: []}, layout)

    def _swap_in(
        self,
        table: Table | str,
        new_files: TableFiles,
        partitions: Sequence[str | None],
    ) -> None:
        files = self.files_of(table)
        existing = {
            folder: list(dict.fromkeys([*replaced, *partitions]))
            for folder, replaced in files.folders.items()
        }
        self.link(table, replace(files, folders=existing | new_files.folders))
        if len(self.files_of(table).folders) > MAX_FOLDERS:
            self.put(table, self.read(table))

    def _add(self, table: Table | str, new_files: TableFiles) -> TableFiles:
        files = self.files.get(_get_table_name(table), new_files)
        self.link(table, replace(files, folders=files.folders | new_files.folders))
        return self.files_of(table)


def open_snapshot(
    spark: SparkSession, location: str, version: int | None = None
) -> Snapshot:
    """Open an extract, or a store at the given version (the latest by default)."""
    folder = Folder(spark, location)
    if version is not None and not folder.holds(_get_version_path(version)):
        raise MissingVersionError(f"{folder.uri} has no version {version}")
    snapshot = Snapshot(spark, folder.uri, version or _find_latest_version(folder))
    if snapshot.version:
        manifest = json.loads(folder.read_text(_get_version_path(snapshot.version)))
        snapshot.files = {
            name: TableFiles.from_json(entry)
            for name, entry in manifest["tables"].items()
        }
        snapshot.notes = manifest["notes"]
    for table in (
        tables.INBOUND_TABLES if snapshot.version else tables.TABLES_BY_NAME.values()
    ):
        if folder.holds(f"{table.name}.parquet"):
            snapshot.files[table.name] = TableFiles(
                table.schema, {f"{folder.uri}/{table.name}.parquet": []}, external=True
            )
        elif snapshot.has(table) and not any(
            Folder(spark, path).exists() for path in snapshot.files_of(table).folders
        ):
            # The manifest references feed files that have since been deleted.
            del snapshot.files[table.name]
    return snapshot


def begin_transaction(
    job: str, base: Snapshot, target: str | None, replace: bool = False
) -> Draft:
    """Begin a job's transaction. Raises if it would discard changes in the target, unless ``replace`` is set."""
    txn = Draft(base, target, job)
    if not replace:
        txn.require_no_loss()
    return txn


@contextmanager
def publishing(
    job: str,
    spark: SparkSession,
    source: str,
    target: str | None,
    reads: Sequence[Table],
    replace: bool = False,
) -> Iterator[Draft]:
    """Yield a transaction based on ``source``, and commit it to ``target`` if the block succeeds.

    The input tables in ``reads`` are validated first. A target with other changes is rejected, unless it
    is the source or ``replace`` is set. An in-place job that changes no table creates no new version.
    """
    snapshot = open_snapshot(spark, source)
    snapshot.verify(*reads)
    txn = begin_transaction(job, snapshot, target, replace)
    yield txn
    if not txn.in_place or txn.files != snapshot.files:
        txn.publish()


def _find_latest_version(store: Folder) -> int:
    """Find the latest version by binary search, since streaming jobs create too many versions to list."""
    low, high = 0, 1
    while store.holds(_get_version_path(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if store.holds(_get_version_path(mid)) else (low, mid)
    return low


def _get_version_path(version: int) -> str:
    return f"versions/{version:010d}.json"


def _get_table_name(table: Table | str) -> str:
    return table.name if isinstance(table, Table) else table
