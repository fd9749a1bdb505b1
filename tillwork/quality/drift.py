"""Drift detection for changes in error rates and order volume that row-level rules cannot catch."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.dates import utc_midnight
from tillwork.functions.logic import first_matching_label
from tillwork.quality.log import RETENTION_DAYS

# Number of preceding weeks in the same-weekday baseline.
BASELINE_WEEKS = 8
# A count is anomalous if it deviates from the baseline by more than both this fraction and this many Poisson stddevs.
VOLUME_TOLERANCE = 0.25
NOISE_STDDEVS = 4


def detect_regressions(
    results: DataFrame,
    quality_log: DataFrame,
    today: date,
    lookback_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Compare each check's current error rate with the rates logged in the ``lookback_days`` before ``today``.

    The ``verdict`` is ``passing`` if there are no issues, ``new`` if no rate was logged, ``worse`` if the rate exceeds
    the logged maximum, and otherwise ``known``. On large datasets most checks find a few issues every day, so ``new``
    and ``worse`` are the actionable verdicts. Rates are compared because counts grow with data volume.
    """
    start = utc_midnight(today, -lookback_days)
    end = utc_midnight(today)
    error_rate = F.try_divide("issues_found", "records_checked")
    baseline_rates = (
        quality_log.filter(
            (F.col("checked_at") >= start)
            & (F.col("checked_at") < end)
            & error_rate.isNotNull()
        )
        .groupBy("check_name")
        .agg(
            F.count("*").alias("times_logged"),
            F.avg(error_rate).alias("mean_rate"),
            F.max(error_rate).alias("worst_rate"),
        )
    )
    worst_rate = F.col("worst_rate")
    verdict_conditions = {
        "passing": F.col("issues_found") == 0,
        "new": worst_rate.isNull(),
        "worse": error_rate > worst_rate,
    }
    return results.join(baseline_rates, "check_name", "left").select(
        "check_name",
        "severity",
        "issues_found",
        error_rate.alias("error_rate"),
        F.zeroifnull("times_logged").alias("times_logged"),
        "mean_rate",
        "worst_rate",
        first_matching_label(verdict_conditions, otherwise="known").alias("verdict"),
    )


def classify_daily_order_volume(orders: DataFrame, today: date) -> DataFrame:
    """Classify each day's order count as ``low``, ``high`` or ``usual``, from yesterday back to the first order date.

    The baseline is the median count for the same weekday in the preceding weeks, so weekends and single
    outliers don't cause false positives. Days without orders count as zero. The verdict is null in the
    first week and wherever the baseline is zero.
    """
    yesterday = F.lit(today - timedelta(days=1))
    daily_counts = (
        orders.filter(F.col("order_date") <= yesterday).groupBy("order_date").count()
    )
    date_spine = daily_counts.agg(
        F.explode(F.sequence(F.min("order_date"), yesterday)).alias("order_date")
    )

    baseline_window = (
        Window.partitionBy(F.weekday("order_date"))
        .orderBy("order_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    count = F.zeroifnull("count")
    baseline = F.col("usual_count")
    return (
        date_spine.join(daily_counts, "order_date", "left")
        .withColumn("usual_count", F.percentile(count, 0.5).over(baseline_window))
        .select(
            "order_date",
            count.alias("order_count"),
            baseline,
            _classify_volume(count, baseline).alias("verdict"),
        )
        .orderBy(F.desc("order_date"))
    )


def _classify_volume(count: Column, baseline: Column) -> Column:
    margin = F.greatest(baseline * VOLUME_TOLERANCE, F.sqrt(baseline) * NOISE_STDDEVS)
    return F.when(
        baseline > 0,
        first_matching_label(
            {"low": count < baseline - margin, "high": count > baseline + margin},
            "usual",
        ),
    )
