"""Refusing Parquet files that don't match their table, since Spark would read a missing column as nulls."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwork.sources.files import Folder
from tillwork.sources.tables import SchemaMismatchError, Table, validate_columns

# One sentinel per type, extreme enough that a file's min/max statistics almost always exclude it.
_SENTINEL_VALUES = {
    "long": "-9223372036854775807",
    "integer": "-2147483647",
    "decimal": "-999.99",
    "date": "'9999-12-31'",
    "timestamp": "'9999-12-31 00:00:00Z'",
    "string": "'\U0010ffff'",
    "array": "array('\U0010ffff')",
}
# Cache of the inputs this process has already validated, keyed by (table name, fingerprint).
_verified: set[tuple[str, str]] = set()


def validate_input_schema(spark: SparkSession, table: Table, location: str) -> None:
    """Validate every file at ``location`` against the table's schema. A valid input is rechecked only if it changes."""
    folder = Folder(spark, location)
    cache_key = (table.name, folder.fingerprint())
    if cache_key not in _verified and (
        folder.is_file() or list_input_files(spark, table, location)
    ):
        validate_file_schemas(spark, table, location, [location])
        _verified.add(cache_key)


def list_input_files(spark: SparkSession, table: Table, location: str) -> set[str]:
    """Return the files Spark would read for the table at ``location``."""
    return set(
        map(unquote, spark.read.schema(table.schema).parquet(location).inputFiles())
    )


def validate_file_schemas(
    spark: SparkSession, table: Table, location: str, paths: Sequence[str]
) -> None:
    """Validate that each file under ``paths`` within ``location`` has all declared columns with the expected types."""
    options = {} if Folder(spark, location).is_file() else {"basePath": location}
    try:
        merged_schema = (
            spark.read.options(mergeSchema=True, **options).parquet(*paths).schema
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatchError(
            f"{table.name}: its files hold a column with different types"
        ) from error
    validate_columns(table.name, table.schema, merged_schema)
    is_single_file = len(paths) == 1 and Folder(spark, paths[0]).is_file()
    if not is_single_file and (
        missing_cols := _find_missing_columns(spark, table, paths, options)
    ):
        raise SchemaMismatchError(
            f"{table.name}: some of its files lack {', '.join(missing_cols)}"
        )


def _find_missing_columns(
    spark: SparkSession, table: Table, paths: Sequence[str], options: dict[str, str]
) -> list[str]:
    """Return the columns missing from at least one file, which schema merging hides.

    Spark fills a missing column with its default, so each column gets a sentinel default that the executors
    count. Parquet statistics let them read only the footer of a valid file, unless the table has an array column.
    """
    types = {name: table.type_of(name) for name in table.columns}
    sentinels = {
        name: f"CAST({_SENTINEL_VALUES[dtype.typeName()]} AS {dtype.simpleString()})"
        for name, dtype in types.items()
    }
    defaults = {
        name: {"EXISTS_DEFAULT": value, "CURRENT_DEFAULT": value}
        for name, value in sentinels.items()
    }
    is_sentinel = [F.col(name) == F.expr(value) for name, value in sentinels.items()]

    def count_sentinels(schema: StructType) -> Sequence[int]:
        df = spark.read.schema(schema).options(**options).parquet(*paths)
        return (
            df.filter(reduce(or_, is_sentinel))
            .agg(*map(F.count_if, is_sentinel))
            .first()
        )

    filled_counts = count_sentinels(
        StructType(
            [
                StructField(name, dtype, metadata=defaults[name])
                for name, dtype in types.items()
            ]
        )
    )
    stored_counts = (
        count_sentinels(table.schema) if any(filled_counts) else filled_counts
    )
    return [
        name
        for name, filled, stored in zip(
            sentinels, filled_counts, stored_counts, strict=True
        )
        if filled > stored
    ]
