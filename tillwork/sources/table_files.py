"""Represent a table as a list of Parquet directories, so it can be updated without rewriting files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from tillwork.functions.logic import isin_null_safe, holds
from tillwork.operators.joins import union_by_name
from tillwork.sources.layout import DEFAULT_LAYOUT, Layout

# Marks deleted keys in a delta directory.
TOMBSTONE_COLUMN = "_removed"

# A partition filter: partition values (None for the null partition), or a predicate on the partition column.
type Partitions = Sequence[str | None] | Column


@dataclass(frozen=True)
class TableFiles:
    """File metadata for one table. The files may contain columns that are not in the table's schema."""

    schema: StructType
    # Maps each directory, oldest first, to its partitions that a later directory has overwritten.
    folders: dict[str, list[str | None]]
    layout: Layout = DEFAULT_LAYOUT
    # If set, a row in a later directory supersedes rows with the same key in earlier ones.
    merge_key: Sequence[str] = ()
    # Whether the first directory was written externally, and so may not match the expected schema.
    external: bool = False

    @classmethod
    def from_json(cls, entry: dict) -> "TableFiles":
        return cls(
            **entry
            | {
                "schema": StructType.fromJson(entry["schema"]),
                "layout": Layout(**entry["layout"]),
            }
        )

    def to_json(self) -> dict:
        return vars(self) | {
            "schema": self.schema.jsonValue(),
            "layout": vars(self.layout),
        }

    def read(
        self, spark: SparkSession, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the table's current rows, optionally limited to ``partitions``."""
        if partitions is not None and not self.layout.partition_by:
            raise ValueError("The table is not partitioned")
        if self.merge_key:
            return self._read_merged(spark)
        if not self.folders:
            return spark.read.schema(self.schema).parquet()
        return union_by_name(
            self._read_folder(spark, folder, partitions) for folder in self.folders
        )

    def _read_folder(
        self, spark: SparkSession, folder: str, partitions: Partitions | None
    ) -> DataFrame:
        schema = StructType(list(self.schema))
        partition_col = self.layout.partition_by
        if partition_col and partition_col not in schema.names:
            schema.add(partition_col, StringType())
        df = spark.read.schema(schema).parquet(folder)
        if replaced := self.folders[folder]:
            df = df.filter(~holds(isin_null_safe(F.col(partition_col), replaced)))
        if partitions is not None:
            df = df.filter(
                partitions
                if isinstance(partitions, Column)
                else isin_null_safe(F.col(partition_col), partitions)
            )
        return df.select(self.schema.names)

    def _read_merged(self, spark: SparkSession) -> DataFrame:
        """Apply deltas to the base directory (merge-on-read). The base isn't shuffled if the deltas are small."""
        reader = spark.read.schema(
            StructType(list(self.schema)).add(TOMBSTONE_COLUMN, BooleanType())
        )
        base_df, *delta_dfs = (reader.parquet(folder) for folder in self.folders)
        key = F.struct(*self.merge_key)
        changes_df = union_by_name(
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(delta_dfs)
        )
        is_latest = (
            F.row_number().over(Window.partitionBy(*self.merge_key).orderBy("_age"))
            == 1
        )
        upserts_df = changes_df.withColumn("_newest", is_latest).filter(
            F.col("_newest") & ~holds(F.col(TOMBSTONE_COLUMN))
        )
        unchanged_df = base_df.withColumn("_key", key).join(
            changes_df.select(key.alias("_key")), "_key", "anti"
        )
        return union_by_name(
            df.select(self.schema.names) for df in (unchanged_df, upserts_df)
        )
