"""Monthly demand forecasting from each product's history of delivered units."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.dates import month_end, month_index
from tillwork.functions.statuses import is_delivered
from tillwork.learning.linear import FittedModel, robust_weight, fit, shrink_outliers
from tillwork.operators.joins import lookup_join
from tillwork.session import materialize

# Window lengths of the trailing sales averages used as forecast features.
WINDOW_MONTHS = {"last_month": 1, "last_quarter": 3, "last_year": 12}
# Half-life of a month's sample weight in training.
HALF_LIFE_MONTHS = 3


def forecast_demand(
    products: DataFrame, lines: DataFrame, orders: DataFrame, month: date
) -> DataFrame:
    """Forecast each product's units for the month containing ``month``, alongside previous and actual units.

    A single regression pooled over all products and earlier months fits the weights of the trailing averages,
    since most products have too few sales for their own model. Months that are outliers for a product are
    downweighted rather than dropped.
    """
    age_months = (month_index(F.lit(month)) - month_index("order_date")).alias("age")
    delivered_orders = orders.filter(
        is_delivered() & (F.col("order_date") <= month_end(month))
    ).select("order_id", age_months)
    sales = materialize(
        _aggregate_monthly_units(
            products, lookup_join(lines, delivered_orders, "order_id", "inner")
        )
    )
    history_months = delivered_orders.agg(F.max("age")).first()[0] or 1

    # Each product yields one training example for every month in the year following any of its sales.
    target_ages = F.transform(
        "history.age",
        lambda sale_age: F.sequence(
            sale_age - max(WINDOW_MONTHS.values()), sale_age - 1
        ),
    )
    target_age = F.col("target")
    last_year_avg = F.col("last_year")
    units_sold = F.zeroifnull(F.map_from_entries("history")[target_age])
    training_df = (
        sales.withColumn("target", F.explode(F.array_distinct(F.flatten(target_ages))))
        .filter(target_age > 0)
        .select(
            target_age,
            "typical",
            units_sold.alias("sold"),
            *_trailing_averages(target_age, history_months)
        )
    )
    # Normalize errors by each product's sales volume so that the best seller doesn't dominate the fit.
    weight = F.pow(0.5, target_age / HALF_LIFE_MONTHS) / F.pow(
        F.abs(last_year_avg) + 10, 2
    )
    weight *= robust_weight(F.col("sold"), F.col("typical"))
    features = [F.col(name) for name in WINDOW_MONTHS]
    fallback_model = FittedModel(last_year_avg, "mean of the last year")
    forecast, method = fit(
        training_df,
        features,
        F.col("sold"),
        "gaussian",
        fallback_model,
        weight,
        intercept=False,
    )
    return sales.select("*", *_trailing_averages(F.lit(0), history_months)).select(
        "product_id",
        "previous_units",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
        "actual_units",
        F.lit(method).alias("method"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of a naive previous-month baseline."""
    return (
        forecasts.unpivot(
            ["actual_units"], ["forecast_units", "previous_units"], "predictor", "units"
        )
        .groupBy("predictor")
        .agg(
            F.sum(F.abs(F.col("units") - F.col("actual_units"))).alias(
                "absolute_error"
            ),
            F.sum("units").alias("predicted_units"),
            F.sum("actual_units").alias("actual_units"),
        )
    )


def _aggregate_monthly_units(
    products: DataFrame, delivered_lines: DataFrame
) -> DataFrame:
    """Build each product's ``history`` of earlier months with sales and its median monthly units (``typical``)."""
    age_months, units = F.col("age"), F.col("units")
    per_product = (
        delivered_lines.groupBy("product_id", age_months)
        .agg(F.zeroifnull(F.sum("quantity")).alias("units"))
        .groupBy("product_id")
        .agg(
            F.sum(F.when(age_months == 0, units)).alias("actual_units"),
            F.sum(F.when(age_months == 1, units)).alias("previous_units"),
            F.sort_array(
                F.collect_list(F.when(age_months > 0, F.struct(age_months, units)))
            ).alias("history"),
        )
    )
    # Append a zero before taking the lower median, so that a single month can't set the typical value.
    sorted_units = F.sort_array(
        F.array_append(F.transform("history.units", lambda x: F.abs(x)), 0)
    )
    return (
        products.select("product_id")
        .join(per_product, "product_id", "left")
        .fillna(0)
        .withColumn("history", F.coalesce("history", F.array()))
        .withColumn(
            "typical", sorted_units[F.floor(F.size("history") / 2)].cast("double")
        )
    )


def _trailing_averages(target_age: Column, history_months: int) -> list[Column]:
    """Return the mean monthly units over each window before the target month, limited to the shop's history."""

    def trailing_average(window_size: int) -> Column:
        months = F.filter(
            "history", lambda month: (month["age"] - target_age).between(1, window_size)
        )
        units = F.aggregate(
            months["units"],
            F.lit(0.0),
            lambda acc, x: acc + shrink_outliers(x, F.col("typical")),
        )
        return units / F.least(F.lit(window_size), history_months - target_age)

    return [
        trailing_average(window_size).alias(name)
        for name, window_size in WINDOW_MONTHS.items()
    ]
