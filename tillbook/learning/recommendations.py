"""Recommend unpurchased products to each customer, ranked by popularity and category affinity.

A product's score is its share of recent demand, times the customer's affinity for its category.
The ranking within a category is therefore the same for every customer. A customer's best products
all rank near the top of either a category they have bought from or the global ranking, so only
those candidates are scored, and the result equals scoring every product for every customer.

The ``shelf`` column identifies a ranking (per category or global), and ``place`` is the rank in it.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.learning.outlook import CUT_OFF
from tillbook.learning.quality import write_quality_metrics
from tillbook.operators.frames import repartition_unless_skewed, scatter
from tillbook.operators.ranges import RANGE_COLUMN, RangeWindow
from tillbook.operators.top import top_n_per_group
from tillbook.plans.cleaning import read_report_fact
from tillbook.workspace import resolve_output_folder, stage, store

N_RECOMMENDATIONS = 10

# A purchase adds this many points to a product's demand, decaying exponentially with its age.
# Integer points sum exactly, so rankings are deterministic across task retries.
PURCHASE_POINTS = 10_000
HALF_LIFE_DAYS = 365

# Smooths category affinity with this many pseudo-purchases in the shop's overall category mix.
AFFINITY_PRIOR = 10

# Most customers need no candidates beyond this rank. The rest are joined to the full rankings.
FRONT_PLACES = 200

_ALL_PRODUCTS = "*"
_PURCHASES_PER_TASK = 100_000
_RANKS_PER_ROW = 10_000
_PURCHASE_KEY = ["customer_id", "product_id"]


def summarise_purchases(fact: DataFrame, cut_off: date) -> DataFrame:
    """Return recency at the cut-off and a later-purchase flag for each customer and product."""
    order_date = F.col("order_date")
    return (
        fact.dropna(subset="order_date")
        .groupBy(*_PURCHASE_KEY, "category")
        .agg(
            F.datediff(
                F.lit(cut_off), F.max(F.when(order_date <= cut_off, order_date))
            ).alias("days_ago"),
            F.bool_or(order_date > cut_off).alias("bought_later"),
        )
    )


def recommend(owned: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products, given purchases up to the cut-off."""
    category_key = F.concat_ws(":", F.lit("category"), "category")
    ranking_key = F.explode(F.array(category_key, F.lit(_ALL_PRODUCTS)))
    keyed_purchases = owned.withColumn("shelf", ranking_key)
    points = F.floor(PURCHASE_POINTS * 0.5 ** (F.col("days_ago") / HALF_LIFE_DAYS))
    demand = F.sum(F.greatest(points, F.lit(1))).alias("demand")
    rankings = _rank_by_demand(
        keyed_purchases.groupBy("shelf", "product_id").agg(demand)
    )

    demand_by_ranking = stage(
        rankings.groupBy("shelf").agg(F.sum("demand").alias("shelf_demand"))
    )
    is_global = F.col("shelf") == _ALL_PRODUCTS
    total_demand = demand_by_ranking.filter(is_global).select("shelf_demand").scalar()
    category_affinity = F.when(is_global, 0).otherwise(
        F.col("n_owned") / F.col("shelf_demand")
    )
    affinity = category_affinity + AFFINITY_PRIOR / total_demand

    def with_affinity(purchase_counts: DataFrame) -> DataFrame:
        return purchase_counts.join(demand_by_ranking, "shelf").withColumn(
            "liking", affinity
        )

    return _recommend_unpurchased_products(
        owned, ranking_key, with_affinity, rankings, n
    )


def recommend_most_bought(owned: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
    """Return the baseline: each customer's ``n`` unpurchased products with the most buyers."""
    ranking_key = F.lit(_ALL_PRODUCTS)
    buyer_counts = owned.groupBy(ranking_key.alias("shelf"), "product_id").agg(
        F.count("*").alias("demand")
    )

    def with_affinity(purchase_counts: DataFrame) -> DataFrame:
        return purchase_counts.withColumn("liking", F.lit(1.0))

    return _recommend_unpurchased_products(
        owned, ranking_key, with_affinity, _rank_by_demand(buyer_counts), n
    )


def _rank_by_demand(demand: DataFrame) -> DataFrame:
    window = RangeWindow(order_by=[-F.col("demand"), "product_id"], by=["shelf"])
    return stage(
        window.running_sums(window.split(demand), {"place": F.lit(1)}).drop(
            RANGE_COLUMN
        )
    )


def _recommend_unpurchased_products(
    owned: DataFrame,
    ranking_key: Column,
    with_affinity: Callable[[DataFrame], DataFrame],
    rankings: DataFrame,
    n: int,
) -> DataFrame:
    """Score the top ``n_owned + n`` products of each ranking and keep ``n`` per customer."""

    def count_purchases(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
        grouped = purchases.withColumn("shelf", ranking_key).groupBy(
            "customer_id", "shelf"
        )
        return with_affinity(grouped.agg(F.count("*").alias("n_owned"), *extra_aggs))

    customer_totals = owned.groupBy("customer_id").count()
    heavy_buyers = stage(
        customer_totals.filter(F.col("count") + n > FRONT_PLACES).select("customer_id")
    )
    heavy_owned, light_owned = (
        owned.join(heavy_buyers, "customer_id", how)
        for how in ("left_semi", "left_anti")
    )
    light_owned = repartition_unless_skewed(
        light_owned, "customer_id", rows_per_task=_PURCHASES_PER_TASK
    )
    shallow_scores = _score_shallow_candidates(
        count_purchases(light_owned, F.collect_list("product_id").alias("own")),
        rankings,
        n,
    )
    deep_scores = _score_deep_candidates(
        count_purchases(heavy_owned), rankings, heavy_owned, n
    )
    return _top_n_per_customer(shallow_scores, n).unionByName(
        _top_n_per_customer(deep_scores, n)
    )


def _top_n_per_customer(scored: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(scored, n, ["customer_id"], [F.desc("score"), "product_id"])


def _score_shallow_candidates(
    purchase_counts: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Score top-ranked candidates, excluding the purchased products listed in ``own``.

    The truncated rankings don't grow with the catalogue. If Spark finds them small enough to
    broadcast, a customer's candidates are generated and ranked in one task without a shuffle.
    """
    top_ranked = stage(rankings.filter(F.col("place") <= FRONT_PLACES))
    candidates = (
        purchase_counts.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.col("n_owned") + n))
        )
        .join(top_ranked, ["shelf", "place"])
        .filter(~F.array_contains("own", F.col("product_id")))
        .select(*_PURCHASE_KEY, (F.col("demand") * F.col("liking")).alias("score"))
    )
    # A product is in at most two rankings, so the top ``2 * n`` rows cover the top ``n`` products.
    return (
        _top_n_per_customer(candidates, 2 * n)
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max("score").alias("score"))
    )


def _score_deep_candidates(
    purchase_counts: DataFrame, rankings: DataFrame, owned: DataFrame, n: int
) -> DataFrame:
    """Score unpurchased products from the full rankings, for purchase histories of any size."""
    max_rank = F.col("n_owned") + n
    chunk_start = F.col("first_place")
    chunk_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW))
    chunk_end = F.least(max_rank, chunk_start + _RANKS_PER_ROW - 1)
    candidate_ranks = (
        purchase_counts.withColumn("first_place", F.explode(chunk_starts))
        # Spread the chunks across tasks to avoid skew from customers who own much of the catalogue.
        .transform(scatter, "customer_id", "first_place").withColumn(
            "place", F.explode(F.sequence(chunk_start, chunk_end))
        )
    )
    return (
        candidate_ranks.join(rankings, ["shelf", "place"])
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max(F.col("demand") * F.col("liking")).alias("score"))
        .join(owned, _PURCHASE_KEY, "left_anti")
    )


def with_outcome(recommendations: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``bought_later``: whether the customer bought the product after the cut-off."""
    later_purchases = purchases.filter("bought_later").select(
        *_PURCHASE_KEY, "bought_later"
    )
    return (
        recommendations.join(later_purchases, _PURCHASE_KEY, "left")
        .fillna({"bought_later": False})
        .select("customer_id", "rank", "product_id", "score", "bought_later")
    )


def product_recommendations(
    spark: SparkSession, source: str, output: str | None = None, cut_off: date = CUT_OFF
) -> DataFrame:
    """Recommend ten unpurchased products per buyer and evaluate them against later purchases."""
    folder = f"{resolve_output_folder(spark, output)}/recommendations"
    purchases = stage(summarise_purchases(read_report_fact(spark, source), cut_off))
    owned = purchases.dropna(subset="days_ago").drop("bought_later")
    recommendations = store(
        with_outcome(recommend(owned), purchases), f"{folder}/lists"
    )

    hits = F.count_if("bought_later")
    baseline_hits = (
        with_outcome(recommend_most_bought(owned), purchases).agg(hits).scalar()
    )
    write_quality_metrics(
        recommendations.agg(hits.alias("hits"), baseline_hits.alias("baseline_hits")),
        folder,
    )
    return recommendations
