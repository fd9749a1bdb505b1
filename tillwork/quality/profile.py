"""Column profiling, for finding data quality issues that no check covers yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from tillwork.functions.dates import utc_date
from tillwork.sources.tables import Table


def profile_table(df: DataFrame, table: Table) -> DataFrame:
    """Return one row of statistics per column, computed in a single table scan.

    String columns report blank and padded value counts and maximum length. Other columns report their
    min and max (as UTC dates for timestamps), and numeric columns also report a count of negative values.
    """
    profiles = F.array(
        *(_build_column_profile(table, column) for column in table.columns)
    )
    return df.agg(profiles.alias("columns")).select(
        F.lit(table.name).alias("table_name"), F.inline("columns")
    )


def _build_column_profile(table: Table, column: str) -> Column:
    value = F.col(column)
    data_type = table.type_of(column)
    if isinstance(data_type, StringType):
        trimmed = F.trim(value)
        metrics = {
            "blank_count": F.count_if(trimmed == ""),
            "padded_count": F.count_if((trimmed != "") & (trimmed != value)),
            "max_length": F.max(F.length(value)),
        }
    else:
        display_value = (
            utc_date(value) if isinstance(data_type, TimestampType) else value
        )
        metrics = {"lowest": F.min(display_value), "highest": F.max(display_value)}
        if isinstance(data_type, NumericType):
            metrics["negative_count"] = F.count_if(value < 0)

    def get_metric(name: str, result_type: str) -> Column:
        return metrics.get(name, F.lit(None)).cast(result_type).alias(name)

    return F.struct(
        F.lit(column).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        *(
            get_metric(name, "bigint")
            for name in ("blank_count", "padded_count", "max_length", "negative_count")
        ),
        *(get_metric(name, "string") for name in ("lowest", "highest")),
    )
