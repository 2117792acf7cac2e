"""Cohort retention and repurchase intervals.

Data is reduced to one row per customer and day or month before any window function. This limits
skew, since a customer's window partition holds at most one row per calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.plans.cleaning import read_report_fact
from tillbook.plans.customers import RECENCY_DATE
from tillbook.sources.tables import Shop, read_shop


def compute_cohort_metrics(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative value per customer by first-purchase cohort."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    activity = (
        fact.dropna(subset="order_date")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (100 * F.col("active_customers") / cohort_size).alias("retention_pct"),
        "revenue",
        (F.sum("revenue").over(cohort_window).cast("double") / cohort_size).alias(
            "value_per_customer"
        ),
    )


def compute_purchase_intervals(shop: Shop, as_of: date = RECENCY_DATE) -> DataFrame:
    """Compute purchase interval statistics for customers with at least two distinct order dates."""
    previous_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        shop.orders.select("customer_id", "order_date")
        .dropna()
        .distinct()
        .withColumn("gap", F.datediff("order_date", previous_date))
        .dropna(subset="gap")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_gaps"),
            F.avg("gap").alias("mean_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        )
        .join(shop.customers, "customer_id", "left_semi")
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report retention and cumulative customer value for each monthly acquisition cohort."""
    return compute_cohort_metrics(read_report_fact(spark, source))


def repurchase_intervals(
    spark: SparkSession, source: str, as_of: date = RECENCY_DATE
) -> DataFrame:
    """Report days between purchases and recency for each repeat customer."""
    return compute_purchase_intervals(read_shop(spark, source), as_of)
