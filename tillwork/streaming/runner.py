"""Read a table as a stream and commit each micro-batch to a store exactly once."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwork.session import new_scratch_path
from tillwork.sources.files import Folder
from tillwork.sources.schemas import list_input_files, validate_file_schemas
from tillwork.sources.store import Draft, MissingTableError, Snapshot, open_snapshot
from tillwork.sources.tables import Table

type BatchHandler = Callable[[Draft, DataFrame], object]

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark batch IDs start at 0.
_NO_BATCH_ID = -1
# Starting a query temporarily changes the session config, so query starts are serialized across threads.
_QUERY_START_LOCK = threading.Lock()


class LostBatchError(RuntimeError):
    """Raised when a stream's checkpoint is ahead of its target, so continuing would leave a gap in the tables."""


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    Each micro-batch reads at most ``files_per_batch`` files per table. If ``every`` is set, e.g. to
    ``"1 minute"``, the job polls for new files at that interval until stopped. Otherwise, it processes
    all available files and terminates.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A streaming job from a source to a target store. ``shop`` is the source snapshot, used for static reads."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source: str,
        target: str | None,
        pace: Pace,
    ):
        self.spark, self.pace = spark, pace
        self.shop = open_snapshot(spark, source)
        self.target = open_snapshot(spark, target or new_scratch_path(spark)).location
        self.checkpoint = f"{self.target}/checkpoints/{name}"
        self._verified: dict[Table, set[str]] = {}

    def arrivals(self, table: Table) -> DataFrame:
        """Read a source table as a stream with its declared schema. A schema mismatch in any file fails the job."""
        if not Folder(self.spark, self.shop.location).holds(f"{table.name}.parquet"):
            raise MissingTableError(
                f"{self.shop.location} has no {table.name}.parquet for rows to arrive in"
            )
        self._verify_new_files(table)
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", self.pace.files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # Spark can stream a single file only if the path is a glob. This glob also matches a directory.
        return reader.parquet(f"{self.shop.location}/{{{table.name}.parquet}}")

    def run(
        self, stream_df: DataFrame, output_mode: str, batch_handler: BatchHandler
    ) -> Snapshot:
        """Run ``batch_handler`` on each micro-batch in a transaction and return the target's latest snapshot.

        The batch ID is committed atomically with the batch's changes, so a batch that Spark replays
        after a restart is not applied twice.
        """
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            partial(self._publish, batch_handler)
        )
        with _QUERY_START_LOCK, _apply_state_store_defaults(self.spark):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

        if self.checkpoint not in open_snapshot(self.spark, self.target).notes:
            # No data has arrived yet. Commit an empty batch so that the output tables still exist.
            self._publish(
                batch_handler,
                self.spark.createDataFrame([], stream_df.schema),
                _NO_BATCH_ID,
            )
        return open_snapshot(self.spark, self.target)

    def _verify_new_files(self, table: Table) -> None:
        location = f"{self.shop.location}/{table.name}.parquet"
        current_files = list_input_files(self.spark, table, location)
        if new_files := current_files - self._verified.get(table, set()):
            validate_file_schemas(
                self.spark,
                table,
                location,
                [location] if new_files == current_files else sorted(new_files),
            )
        self._verified[table] = current_files

    def _publish(
        self, batch_handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        snapshot = open_snapshot(self.spark, self.target)
        last_batch_id = snapshot.notes.get(self.checkpoint, _NO_BATCH_ID)
        if batch_id > last_batch_id + 1:
            raise LostBatchError(
                f"{self.target} lacks batch {last_batch_id + 1} of {self.checkpoint}"
            )
        if _NO_BATCH_ID < batch_id <= last_batch_id:
            # The batch is already committed, but it must still be consumed for Spark to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        for table in self._verified:
            self._verify_new_files(table)
        txn = Draft(snapshot if snapshot.version else self.shop, self.target)
        batch_handler(txn, batch_df)
        txn.notes[self.checkpoint] = batch_id
        txn.publish()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
