"""Recommend products that customers have not purchased yet.

Customers are grouped by preferred category (the ``taste`` column). A product's score for a customer
is the estimated fraction of their group that buys it. Each group shares one ranked candidate list,
which avoids scoring every customer against the full catalog.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.text import normalize_text
from tillwork.learning.linear import deterministic_sum
from tillwork.operators.joins import lookup_join, union_by_name
from tillwork.operators.ordering import with_row_number, with_running_totals
from tillwork.session import run_concurrently, get_shuffle_partitions, staged

NUM_RECOMMENDATIONS = 10
# Prior weight, in customers, for smoothing a group's purchase rate toward the global rate. Stabilizes small groups.
PRIOR_CUSTOMERS = 50
# Number of top candidates per group collected into an array. Enough for all but the most active customers.
HEAD_PLACES = 200
_PLACES_PER_CHUNK = 10_000


def get_first_purchases(
    lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the first purchase date (``first_bought``) for each known customer and product."""
    dated_orders = orders.filter(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date"
    )
    valid_orders = lookup_join(
        dated_orders, customers.select("customer_id"), "customer_id", "semi"
    )
    grouped = lookup_join(lines, valid_orders, "order_id", "inner").groupBy(
        "customer_id", "product_id"
    )
    return grouped.agg(F.min("order_date").alias("first_bought"))


class Recommender:
    """Recommender fitted on ``purchases``, the output of `get_first_purchases`, which should be cheap to rescan.

    For a customer with n purchased products, only the top n + ``top_k`` candidates need to be searched.
    This is the customer's ``depth``. Only items in ``products`` are recommended or affect category preference.
    """

    def __init__(
        self,
        purchases: DataFrame,
        products: DataFrame,
        top_k: int = NUM_RECOMMENDATIONS,
    ):
        self.offers = top_k
        self.popular = staged(_rank_by_popularity(purchases, products))
        self.shoppers = staged(
            _compute_preferences(purchases, self.popular).withColumn(
                "depth", F.col("bought") + top_k
            )
        )
        self.groups = self.shoppers.groupBy("taste").agg(
            F.count("*").alias("members"), F.max("depth").alias("depth")
        )
        purchased = lookup_join(purchases, self.shoppers, "customer_id", "inner").drop(
            "first_bought", "bought"
        )
        popular_candidates = lookup_join(
            _explode_ranks(self.groups), self.popular, "place", "inner"
        ).select("taste", "place", "product_id", F.col("reach").alias("score"))
        self.owned, self.common_shelves = run_concurrently(
            purchases.sparkSession,
            lambda: staged(purchased),
            lambda: staged(popular_candidates),
        )

    def recommendations(self) -> DataFrame:
        """Return each customer's top-scoring unpurchased products among those bought by other customers."""
        # Candidates are the group's purchases plus enough best sellers to fill every member's recommendations.
        candidates = (
            self.owned.unionByName(self.common_shelves, allowMissingColumns=True)
            .groupBy("taste", "product_id")
            .agg(F.count("customer_id").alias("buyers"))
        )
        score = (F.col("buyers") + F.col("reach") * PRIOR_CUSTOMERS) / (
            F.col("members") + PRIOR_CUSTOMERS
        )
        scored = lookup_join(
            lookup_join(candidates, self.popular, "product_id", "inner"),
            self.groups,
            "taste",
        ).select("taste", "product_id", score.alias("score"))
        ranked = with_running_totals(
            scored,
            [F.desc("score"), "product_id"],
            {"place": F.lit(1)},
            within=["taste"],
        )
        return self._first_unbought(staged(ranked))

    def best_sellers(self) -> DataFrame:
        """Return a popularity baseline: each customer's unpurchased products with the most buyers."""
        return self._first_unbought(self.common_shelves)

    def _first_unbought(self, candidates: DataFrame) -> DataFrame:
        use_array = F.col("depth") <= HEAD_PLACES
        return self._picked_from_heads(candidates, use_array).unionByName(
            self._picked_by_joining(candidates, ~use_array)
        )

    def _picked_from_heads(self, candidates: DataFrame, condition: Column) -> DataFrame:
        """Exclude each matching customer's purchases from their group's top candidates, using small arrays."""
        top_array = F.sort_array(
            F.collect_list(F.struct("place", "product_id", "score"))
        )
        top_candidates = (
            candidates.filter(F.col("place") <= HEAD_PLACES)
            .groupBy("taste")
            .agg(
                top_array["product_id"].alias("products"),
                top_array["score"].alias("scores"),
            )
        )
        by_customer = self.owned.filter(condition).groupBy(
            "customer_id", "taste", "depth"
        )
        unpurchased = F.array_except(F.slice("products", 1, F.col("depth")), "bought")
        return (
            lookup_join(
                by_customer.agg(F.collect_list("product_id").alias("bought")),
                staged(top_candidates),
                "taste",
            )
            .select(
                "*",
                F.posexplode(F.slice(unpurchased, 1, self.offers)).alias(
                    "position", "product_id"
                ),
            )
            .select(
                "customer_id",
                (F.col("position") + 1).alias("offer_rank"),
                "product_id",
                F.get(
                    "scores",
                    (F.array_position("products", F.col("product_id")) - 1).cast("int"),
                ).alias("score"),
            )
        )

    def _picked_by_joining(self, candidates: DataFrame, condition: Column) -> DataFrame:
        """Exclude each matching customer's purchases with an anti join, so large histories spread across tasks."""
        joined = lookup_join(
            _explode_ranks(self.shoppers.filter(condition)),
            candidates,
            ["place", "taste"],
            "inner",
        )
        rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
        return (
            joined.join(
                self.owned.filter(condition), ["customer_id", "product_id"], "anti"
            )
            .select("customer_id", rank.alias("offer_rank"), "product_id", "score")
            .filter(F.col("offer_rank") <= self.offers)
        )


def compute_hit_rates(predictions: dict[str, DataFrame], later: DataFrame) -> DataFrame:
    """Compute each predictor's hit rate: the fraction of its recommendation lists containing a ``later`` purchase."""
    recommendations = union_by_name(
        df.withColumn("predictor", F.lit(name)) for name, df in predictions.items()
    )
    actuals = later.select(
        "customer_id", "product_id", F.col("customer_id").alias("taker")
    )
    return (
        recommendations.join(actuals, ["customer_id", "product_id"], "left")
        .groupBy("predictor")
        .agg(
            F.count_if(F.col("offer_rank") == 1).alias("lists"),
            F.count_distinct("taker").alias("hits"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("lists"))
    )


def _rank_by_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each purchased catalog product's ``reach`` (fraction of customers who bought it) and rank (``place``)."""
    categories = products.select(
        "product_id",
        F.coalesce(normalize_text(F.col("category")), F.lit("")).alias("category"),
    )
    buyer_counts = (
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .join(categories, "product_id")
    )
    reach = F.col("buyers") / purchases.agg(F.count_distinct("customer_id")).scalar()
    ranked = with_row_number(buyer_counts, [F.desc("buyers"), "product_id"], "place")
    return ranked.select("product_id", "category", "place", reach.alias("reach"))


def _compute_preferences(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Find each customer's preferred category, weighting purchases by IDF since best sellers carry little signal."""
    return (
        lookup_join(purchases, popularity, "product_id")
        .groupBy("customer_id", "category")
        .agg(
            deterministic_sum(-F.log("reach")).alias("leaning"),
            F.count("*").alias("bought"),
        )
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("leaning", "category"))["category"].alias("taste"),
            F.sum("bought").alias("bought"),
        )
        .filter(F.col("taste").isNotNull())
    )


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into ranks 1 through ``depth``, in chunks so that large ranges spread across tasks."""
    depth = F.col("depth")
    start = F.col("first_place")
    chunks = df.withColumn(
        "first_place", _explode_sequence(F.lit(1), depth, _PLACES_PER_CHUNK)
    )
    # Chunks are small in bytes but expensive to process, so prevent partition coalescing and broadcast joins.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    ranks = repartitioned.withColumn(
        "place",
        _explode_sequence(start, F.least(start + _PLACES_PER_CHUNK - 1, depth), 1),
    )
    return ranks.drop("depth", "first_place").hint("merge")


def _explode_sequence(first: Column, last: Column, step: int) -> Column:
    return F.explode(F.sequence(first, last, F.lit(step)))
