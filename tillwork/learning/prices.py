"""Price elasticity estimation and price suggestions.

With zero elasticity, a product's units would be distributed across its price periods in proportion to
shop traffic. Elasticity is estimated from how far sales shift toward the cheaper periods. This is
one Newton step of a Poisson regression with product fixed effects, and using traffic as the exposure
controls for seasonality and growth.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.logic import first_matching_label
from tillwork.functions.money import MONEY, TOTAL
from tillwork.functions.statuses import is_delivered
from tillwork.functions.text import normalize_label
from tillwork.learning.linear import shrink_outliers
from tillwork.operators.joins import lookup_join
from tillwork.operators.pricing import get_latest_daily_changes
from tillwork.session import materialize, staged

# Prior standard deviation of a category's elasticity around the global elasticity.
CATEGORY_PRIOR_STDDEV = 0.5
# A few products may agree by chance, so this is divided by the product count and added to the standard error
# in quadrature.
SINGLE_PRODUCT_ERROR = 2.0
# A product's weight grows with units sold and reaches half of its maximum at this many units.
HALF_WEIGHT_UNITS = 100
# A price at this log distance from the product's median loses most of its weight, as it may be mistyped.
PRICE_OUTLIER_DISTANCE = 0.7
# Fraction of the average price spread assumed for products whose price has never changed.
EXTRAPOLATION_SHARE = 0.5
MAX_PRICE_STEP = 0.25
YEAR = timedelta(days=365)


def compute_price_responses(
    products: DataFrame, price_history: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute price response statistics from `daily_sales` for each known product, along with its ``category``.

    Days that are outliers for a product are downweighted rather than dropped.
    """
    categories = products.select(
        "product_id", normalize_label(F.col("category")).alias("category")
    )
    # Each window partition has at most one row per day.
    typical_units = F.expm1(
        F.avg(F.log1p(F.abs("units"))).over(Window.partitionBy("product_id"))
    )
    adjusted_sales = sales.withColumn("typical", typical_units).withColumn(
        "units", shrink_outliers(F.col("units"), F.col("typical"))
    )
    return _aggregate_price_responses(
        _build_price_periods(price_history, adjusted_sales.drop("typical"), orders)
    ).join(categories, "product_id")


def price_elasticities(price_responses: DataFrame) -> DataFrame:
    """Estimate the price elasticity of demand per ``category`` from the output of `compute_price_responses`.

    Each category's estimate is shrunk toward the global elasticity according to its standard error. The row
    with a null category holds the global elasticity.
    """
    covariance = F.col("lean")
    variance = F.col("variation")
    slope = F.sum(covariance) / F.sum(variance)
    residual_sum_squares = (
        F.sum(covariance * covariance)
        - 2 * slope * F.sum(covariance * variance)
        + slope * slope * F.sum(variance * variance)
    )
    standard_error = F.sqrt(F.greatest(residual_sum_squares, F.lit(0.0))) / F.sum(
        variance
    )
    estimates = materialize(
        price_responses.rollup("category")
        .agg(
            (F.grouping("category") == 1).alias("whole_shop"),
            F.count("*").alias("products_seen"),
            slope.alias("slope"),
            F.hypot(standard_error, SINGLE_PRODUCT_ERROR / F.count("*")).alias(
                "standard_error"
            ),
        )
        .filter(F.col("category").isNotNull() | F.col("whole_shop"))
    )
    global_slope = estimates.filter("whole_shop").agg(F.max("slope")).scalar()
    category_weight = CATEGORY_PRIOR_STDDEV**2 / (
        CATEGORY_PRIOR_STDDEV**2 + F.col("standard_error") ** 2
    )
    posterior_stddev = F.col("standard_error") * F.when(
        F.col("whole_shop"), 1
    ).otherwise(F.sqrt(category_weight))
    return estimates.select(
        "category",
        "products_seen",
        F.round(
            global_slope + category_weight * (F.col("slope") - global_slope), 4
        ).alias("elasticity"),
        F.round(posterior_stddev, 4).alias("standard_error"),
    )


def cross_validate_elasticities(price_responses: DataFrame) -> DataFrame:
    """Evaluate the global elasticity against a zero-elasticity baseline with leave-one-product-out cross-validation.

    ``squared_error`` is measured against each product's own elasticity, using the same weights as the fit.
    """
    covariance = F.col("lean")
    variance = F.col("variation")
    totals = price_responses.agg(
        F.struct(F.sum(covariance).alias("lean"), F.sum(variance).alias("variation"))
    ).scalar()
    leave_one_out_slope = F.zeroifnull(
        F.try_divide(
            F.col("totals.lean") - covariance, F.col("totals.variation") - variance
        )
    )
    predictors = {"learned_elasticity": leave_one_out_slope, "no_response": F.lit(0.0)}
    weighted_mse = F.sum(
        variance * (covariance / variance - F.col("elasticity")) ** 2
    ) / F.sum(variance)
    return (
        price_responses.withColumn("totals", totals)
        .withColumns(predictors)
        .unpivot(["lean", "variation"], list(predictors), "predictor", "elasticity")
        .groupBy("predictor")
        .agg(F.count("*").alias("products_tested"), weighted_mse.alias("squared_error"))
    )


def suggest_prices(
    stale_prices: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    price_responses: DataFrame,
    elasticities: DataFrame,
    today: date,
    max_step: float = MAX_PRICE_STEP,
) -> DataFrame:
    """Suggest a bounded step from each stale price toward the profit-maximizing price, and estimate its impact.

    With a constant elasticity e < -1, profit peaks at cost * e / (1 + e). Otherwise it increases with price.
    The step is limited to the product's historical price spread, scaled by the confidence in its direction, and
    capped at the fraction ``max_step``. Cost is a floor that overrides these limits. ``limited_by`` names the
    binding constraint. Positive elasticity estimates are treated as noise and clamped to zero.
    """
    if not 0 <= max_step < 1:
        raise ValueError("The largest step must be a fraction from 0 to below 1")
    estimate = F.struct("elasticity", "standard_error")
    global_estimate = (
        elasticities.filter(F.col("category").isNull()).agg(F.max(estimate)).scalar()
    )
    category_estimates = elasticities.select(
        F.col("category").alias("family"), estimate.alias("estimate")
    )
    default_spread = price_responses.agg(
        F.round(F.avg("price_spread") * EXTRAPOLATION_SHARE, 4)
    ).scalar()
    last_year_sales = sales.filter(F.col("order_date") > today - YEAR).groupBy(
        "product_id"
    )
    enriched_prices = (
        stale_prices.join(products.select("product_id", "cost"), "product_id")
        .join(
            last_year_sales.agg(F.sum("units").alias("yearly_units")),
            "product_id",
            "left",
        )
        .join(
            price_responses.select("product_id", "price_spread"), "product_id", "left"
        )
        .withColumns(
            {
                "family": normalize_label(F.col("category")),
                "yearly_units": F.zeroifnull("yearly_units"),
            }
        )
    )

    price = F.col("current_price")
    cost = F.col("cost")
    elasticity = F.col("elasticity")
    skip_reasons = {
        "no usable price": price.isNull() | (price <= 0),
        "no usable cost": cost.isNull() | (cost <= 0),
        "no recent sales": F.col("yearly_units") <= 0,
        "no price changes to learn from": elasticity.isNull(),
    }
    supported_step = F.col("supported_step")
    min_price, max_price = (
        price * (1 + sign * F.least(supported_step, F.lit(max_step)))
        for sign in (-1, 1)
    )
    optimal_price = F.when(
        elasticity < -1, cost * elasticity / (1 + elasticity)
    ).otherwise(float("inf"))
    clamped_price = F.greatest(
        F.least(optimal_price, max_price), min_price, cost
    ).try_cast(MONEY)
    is_clamped = ~optimal_price.between(min_price, max_price)
    constraints = {
        "cost": cost > max_price,
        "max_step": is_clamped & (supported_step > max_step),
        "evidence": is_clamped,
    }

    suggested_price = F.col("suggested_price")
    units_ratio = F.pow(F.try_divide(suggested_price, price), elasticity)
    profit_change = F.col("yearly_units") * (
        units_ratio * (suggested_price - cost) - (price - cost)
    )
    actions = {"raise": suggested_price > price, "lower": suggested_price < price}
    return (
        lookup_join(enriched_prices, category_estimates, "family")
        .withColumn("estimate", F.coalesce("estimate", global_estimate))
        .select("*", "estimate.*")
        .withColumn("elasticity", F.when(elasticity > 0, 0.0).otherwise(elasticity))
        .withColumn(
            "supported_step",
            F.coalesce("price_spread", default_spread)
            * _direction_confidence(price, cost),
        )
        .withColumn(
            "suggested_price",
            F.when(first_matching_label(skip_reasons).isNull(), clamped_price),
        )
        .select(
            "product_id",
            "product_name",
            "category",
            "days_since_update",
            "current_price",
            "cost",
            "yearly_units",
            "elasticity",
            "suggested_price",
            F.round((units_ratio - 1) * 100, 2).alias("expected_units_change_pct"),
            profit_change.try_cast(TOTAL).alias("expected_profit_change"),
            first_matching_label(skip_reasons | actions, otherwise="keep").alias(
                "advice"
            ),
            F.when(
                suggested_price.isNotNull(), first_matching_label(constraints)
            ).alias("limited_by"),
        )
    )


def _direction_confidence(price: Column, cost: Column) -> Column:
    """Return the confidence in the profit gradient's sign: 0 within one standard error of zero, tending to 1 beyond."""
    margin = F.try_divide(price - cost, price).cast("double")
    relative_error = F.try_divide(
        F.col("standard_error") * margin, 1 + F.col("elasticity") * margin
    )
    return F.greatest(1 - relative_error * relative_error, F.lit(0.0))


def _build_price_periods(
    price_history: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build each product's price periods with ``traffic`` and ``units``, including the one before its first change."""
    price_changes = materialize(get_latest_daily_changes(price_history))
    delivered_orders = orders.filter(is_delivered() & F.col("order_date").isNotNull())
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    orders_at_start = F.col("orders_before")
    orders_at_end = F.coalesce(
        F.lead("orders_before").over(product_window), "all_orders"
    )
    change_periods = lookup_join(
        price_changes,
        _cumulative_order_counts(delivered_orders, price_changes),
        "valid_from",
    ).withColumns(
        {
            "period": F.row_number().over(product_window),
            "traffic": orders_at_end - orders_at_start,
        }
    )
    initial_periods = change_periods.filter(F.col("period") == 1).select(
        "product_id", F.lit(0), "old_price", orders_at_start
    )
    periods = change_periods.select(
        "product_id", "period", F.col("new_price").alias("price"), "traffic"
    ).union(initial_periods)

    # Assign each day's sales to the latest price change on or before that day.
    # Each window partition has at most two rows per day.
    period_sales = (
        sales.withColumnRenamed("order_date", "valid_from")
        .unionByName(price_changes, allowMissingColumns=True)
        .withColumn("period", F.count("price_id").over(product_window))
        .groupBy("product_id", "period")
        .agg(F.sum("units").alias("units"))
    )
    return periods.join(period_sales, ["product_id", "period"], "left")


def _cumulative_order_counts(orders: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Count prior orders (``orders_before``) and total orders (``all_orders``) for each order or price change date."""
    daily_counts = (
        orders.select(F.col("order_date").alias("valid_from"), "order_id")
        .unionByName(price_changes.select("valid_from"), allowMissingColumns=True)
        .groupBy("valid_from")
        .agg(F.count("order_id").alias("orders"))
    )
    # Unpartitioned windows are safe here because there is only one row per day.
    orders_before = F.sum("orders").over(Window.orderBy("valid_from")) - F.col("orders")
    total_orders = F.sum("orders").over(Window.partitionBy())
    return staged(
        daily_counts.select(
            "valid_from",
            orders_before.alias("orders_before"),
            total_orders.alias("all_orders"),
        )
    )


def _aggregate_price_responses(periods: DataFrame) -> DataFrame:
    """Aggregate price periods into volume-weighted regression statistics per product.

    ``lean`` is the covariance of log price and relative sales rate, and ``variation`` is the variance of log price.
    ``price_spread`` is twice the standard deviation of log price, without the volume weight. For two equally long
    periods, that is the difference between their log prices.
    """
    log_price_ratio = F.col("level")
    traffic = F.col("traffic")
    units = F.col("units")
    median_price = F.percentile_approx("price", 0.5).over(
        Window.partitionBy("product_id")
    )
    price_weight = F.exp(-F.pow(log_price_ratio / PRICE_OUTLIER_DISTANCE, 2))
    mean_log_price_ratio = F.sum(traffic * log_price_ratio) / F.sum(traffic)
    variance = F.col("variance")
    volume_weight = HALF_WEIGHT_UNITS * units / (HALF_WEIGHT_UNITS + units)
    return (
        periods.filter((F.col("price") > 0) & (traffic > 0))
        .withColumn("level", F.log("price") - F.log(median_price))
        .withColumns({"traffic": traffic * price_weight, "units": units * price_weight})
        .groupBy("product_id")
        .agg(
            F.sum(units).alias("units"),
            (
                F.try_divide(F.sum(units * log_price_ratio), F.sum(units))
                - mean_log_price_ratio
            ).alias("shift"),
            (
                F.sum(traffic * log_price_ratio * log_price_ratio) / F.sum(traffic)
                - mean_log_price_ratio**2
            ).alias("variance"),
        )
        .filter((units > 0) & (variance > 0))
        .select(
            "product_id",
            (volume_weight * F.col("shift")).alias("lean"),
            (volume_weight * variance).alias("variation"),
            F.round(2 * F.sqrt(variance), 4).alias("price_spread"),
        )
    )
