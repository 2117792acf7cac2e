"""Product ABC classification and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import pct_or_zero, to_money
from tillbook.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillbook.operators.ranges import RangeWindow
from tillbook.plans.cleaning import read_report_fact
from tillbook.plans.performance import sales_by_product
from tillbook.sources.tables import read_shop
from tillbook.workspace import stage

# Minimum fraction of all orders that must contain a bundle candidate.
MIN_BUNDLE_SUPPORT = Fraction("0.0005")


def assign_abc_classes(
    product_sales: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify by the cumulative share of higher ranks."""
    revenue = F.col("total_revenue")
    window = RangeWindow(order_by=[-revenue, "product_id"])
    products = window.split(
        product_sales.filter(revenue > 0).select("product_id", revenue)
    )
    ranked = window.running_sums(products, {"rank": F.lit(1), "cumulative": revenue})

    total = F.lit(products.agg(F.sum(revenue)).first()[0])
    cumulative = F.col("cumulative")
    preceding_x100 = 100 * (cumulative - revenue)
    abc_class = (
        F.when(preceding_x100 < a_pct * total, "A")
        .when(preceding_x100 < b_pct * total, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        revenue,
        "rank",
        to_money(cumulative).alias("cumulative_revenue"),
        pct_or_zero(cumulative, total).alias("cumulative_share_pct"),
        abc_class.alias("abc_class"),
    )


def _build_baskets(fact: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per distinct order and product, and the total order count."""
    basket_items = stage(
        fact.select("order_id", "product_id").distinct().toDF("basket", "item")
    )
    return basket_items, basket_items.select("basket").distinct().count()


def find_product_pairs(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs co-occurring in at least ``min_orders`` orders, with confidence and lift."""
    basket_items, n_orders = _build_baskets(fact)
    pairs = find_frequent_pairs(basket_items, min_orders)
    orders_both = F.col("orders_both")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    return pairs.toDF(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b"
    ).withColumns(
        {
            "confidence_a_to_b": orders_both / orders_a,
            "confidence_b_to_a": orders_both / orders_b,
            "lift": (orders_both / orders_a) * (n_orders / orders_b),
        }
    )


def find_bundle_candidates(
    fact: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = MIN_BUNDLE_SUPPORT,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent product itemsets that meet both ``min_orders`` and ``min_support``."""
    basket_items, n_orders = _build_baskets(fact)
    threshold = max(min_orders, math.ceil(min_support * n_orders))
    return find_frequent_itemsets(basket_items, threshold, max_size).select(
        F.array_join("items", ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("orders"),
        (F.col("baskets") / n_orders).alias("support"),
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify products by cumulative revenue share: first 80% (A), up to 95% (B), the rest (C)."""
    return assign_abc_classes(sales_by_product(read_shop(spark, source)))


def product_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find product pairs that are frequently bought together, for cross-selling."""
    return find_product_pairs(read_report_fact(spark, source))


def frequent_product_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return find_bundle_candidates(read_report_fact(spark, source))
