"""Fulfilment metrics: shipping times, return rates and return reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, null_to_zero
from tillbook.functions.text import match_key
from tillbook.operators.top import top_n_per_group
from tillbook.plans.cleaning import (
    read_report_fact,
    build_report_fact,
    standardize_text,
)
from tillbook.schemas import ORDERS
from tillbook.sources.tables import read_shop, read_table


def compute_shipping_times(orders: DataFrame) -> DataFrame:
    """Compute days-to-ship statistics by ship mode and region.

    Null and negative durations are counted separately. Orders are pre-aggregated into counts per
    duration, so exact percentiles and label standardisation run on a small table.
    """
    days, n_orders = F.col("days"), F.col("n")
    counts = orders.groupBy(
        "ship_mode", "region", F.datediff("ship_date", "order_date").alias("days")
    ).agg(F.count("*").alias("n"))
    valid_days = F.when(days >= 0, days)
    return (
        standardize_text(counts)
        .groupBy("ship_mode", "region")
        .agg(
            F.sum(n_orders).alias("orders"),
            null_to_zero(F.sum(F.when(days.isNull(), n_orders))).alias(
                "unknown_orders"
            ),
            null_to_zero(F.sum(F.when(days < 0, n_orders))).alias("backward_orders"),
            (F.sum(valid_days * n_orders) / F.sum(F.when(days >= 0, n_orders))).alias(
                "mean_days"
            ),
            F.percentile(valid_days, 0.5, n_orders).alias("median_days"),
            F.percentile(valid_days, 0.9, n_orders).alias("p90_days"),
            F.max(valid_days).alias("max_days"),
        )
    )


def aggregate_returns_by_product(fact: DataFrame) -> DataFrame:
    """Aggregate returned orders by product, with revenue and profit net of returns."""
    is_returned = F.col("is_returned") == 1
    revenue = F.col("revenue")
    per_order = fact.groupBy("order_id", "is_returned", "product_id", "category").agg(
        F.sum(revenue).alias("revenue"), F.sum("profit").alias("profit")
    )
    return per_order.groupBy("product_id", "category").agg(
        F.count("*").alias("orders"),
        F.count_if(is_returned).alias("returned_orders"),
        (100 * F.count_if(is_returned) / F.count("*")).alias("returned_order_pct"),
        money_sum(revenue).alias("revenue"),
        null_to_zero(money_sum(F.when(is_returned, revenue))).alias("returned_revenue"),
        null_to_zero(money_sum(F.when(~is_returned, revenue))).alias("kept_revenue"),
        money_sum(F.when(~is_returned, F.col("profit"))).alias("kept_profit"),
    )


def aggregate_returns_by_reason(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate returned orders by their earliest return's reason, stripped and lowercased."""
    earliest_first = [F.asc_nulls_last("return_date"), "return_id"]
    first_returns = top_n_per_group(returns, 1, ["order_id"], earliest_first)
    return (
        fact.filter(F.col("is_returned") == 1)
        .groupBy("order_id", "order_date")
        .agg(F.sum("revenue").alias("revenue"))
        .join(first_returns, "order_id")
        .groupBy(match_key(F.col("reason")).alias("reason"))
        .agg(
            F.count("*").alias("returned_orders"),
            money_sum("revenue").alias("returned_revenue"),
            F.avg(F.datediff("return_date", "order_date")).alias("avg_days_to_return"),
        )
    )


def shipping_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare shipping times between ship modes and regions, counting each order once."""
    return compute_shipping_times(read_table(spark, source, ORDERS))


def product_return_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report each product's order return rate, and its revenue and profit net of returns."""
    return aggregate_returns_by_product(read_report_fact(spark, source))


def return_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Report returned orders, returned revenue and average days to return by reason."""
    shop = read_shop(spark, source)
    return aggregate_returns_by_reason(build_report_fact(shop), shop.returns)
