"""File formats for exchanging tables with databases, spreadsheets and other tools."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.sources.tables import Table

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
}
# Quotes are doubled and nulls are \N, as in database exports. Empty strings and surrounding whitespace are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
}

TEXT_FORMATS = {"csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS, "json": _TIMESTAMP_OPTIONS}
FORMATS = {"parquet": {}, **TEXT_FORMATS}


def write_rows(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to ``path`` in the given format. Fail if the path already exists."""
    df.write.format(file_format).options(**FORMATS[file_format]).mode(
        "errorifexists"
    ).save(path)


def read_text_table(
    spark: SparkSession, path: str, table: Table, file_format: str
) -> DataFrame:
    """Read CSV or JSON Lines with the table's schema, failing on a header or type mismatch.

    CSV values may contain newlines, so each file is read by a single task. Split large tables into multiple files.
    """
    reader = spark.read.format(file_format).options(
        **TEXT_FORMATS[file_format], mode="FAILFAST"
    )
    return reader.schema(table.schema).load(path)
