"""Check physical plans for performance problems that runtimes on small tables would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from tillbook.cli import discover_jobs
from tillbook.learning.recommendations import recommend
from tillbook.operators.joins import join_aggregate
from tillbook.plans.cleaning import build_report_fact
from tillbook.plans.fact import join_returns_to_orders
from tillbook.session import SKEW_JOIN_SETTINGS, temporary_defaults
from tillbook.sources.tables import read_shop
from tillbook.workspace import stage

JOBS = discover_jobs()


def get_physical_plan(spark, df):
    with temporary_defaults(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan")[0]
        )


def test_report_prunes_columns_and_pushes_down_filters(spark, small_source):
    plan = get_physical_plan(spark, JOBS["profit_matrix"](spark, small_source))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "category",
        "cost_price",
        "quantity",
        "unit_price",
        "discount",
    }
    assert plan.count("FileScan") == 4
    assert "GreaterThanOrEqual(order_date,2022-01-01)" in plan
    assert "GreaterThan(quantity,0)" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_source):
    plan = get_physical_plan(spark, JOBS["top_products_by_slicer"](spark, small_source))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.fixture
def skew_prone(spark):
    """Return a session with automatic broadcast joins disabled and a 4 KB skew threshold."""
    session = spark.newSession()
    settings = {
        **SKEW_JOIN_SETTINGS,
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_skew_join_keys(spark, df):
    df.collect()
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_physical_plan(spark, df)))


def test_fact_uses_skew_joins_for_order_customer_and_product_keys(
    skew_prone, medium_source
):
    def inject_skew(column, parent_df, hash_column):
        hot_key = parent_df.first()[column]
        return F.when(F.hash(hash_column, F.lit(column)) % 3 == 0, hot_key).otherwise(
            F.col(column)
        )

    shop = read_shop(skew_prone, medium_source)
    items_df = shop.items.withColumns(
        {
            "order_id": inject_skew("order_id", shop.orders, "item_id"),
            "product_id": inject_skew("product_id", shop.products, "item_id"),
        }
    )
    orders_df = shop.orders.withColumn(
        "customer_id", inject_skew("customer_id", shop.customers, "order_id")
    )
    skewed_shop = shop._replace(
        items=stage(items_df.repartition(4)), orders=stage(orders_df.repartition(4))
    )
    order_totals_df = (
        build_report_fact(skewed_shop).groupBy("order_id").sum("profit", "is_returned")
    )
    assert get_skew_join_keys(skew_prone, order_totals_df) == {
        "order_id",
        "customer_id",
        "product_id",
    }


def test_returns_for_single_order_use_skew_join(skew_prone, medium_source):
    shop = read_shop(skew_prone, medium_source)
    hot_order_id = F.lit(shop.orders.first()["order_id"]).alias("order_id")
    returns_df = stage(
        skew_prone.range(50_000).select(F.col("id").alias("return_id"), hot_order_id)
    )
    orders_df = join_returns_to_orders(shop._replace(returns=returns_df)).orders
    assert get_skew_join_keys(
        skew_prone, orders_df.select("order_id", "return_id")
    ) == {"order_id"}


def test_join_aggregate_uses_skew_join_for_hot_key(skew_prone):
    row_id = F.col("id")
    df = skew_prone.range(30_000).withColumn(
        "key", F.when(row_id % 3 == 0, 0).otherwise(row_id)
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert get_skew_join_keys(skew_prone, joined_df) == {"key"}


def test_recommendations_use_skew_joins_for_shared_candidate_lists(skew_prone):
    purchases_df = skew_prone.range(30_000).select(
        F.xxhash64("id").alias("customer_id"),
        (F.col("id") % 3).cast("string").alias("product_id"),
        F.lit("Pantry").alias("category"),
        F.lit(1).alias("days_ago"),
    )
    recommendations_df = recommend(stage(purchases_df), n=1)
    recommendations_df.collect()
    plan_with_subqueries = (
        recommendations_df._jdf.queryExecution().executedPlan().toString()
    )
    skew_join_keys = re.findall(r"Join\(skew=true\) \[(.*?)\]", plan_with_subqueries)
    assert {re.sub(r"#\w+", "", keys) for keys in skew_join_keys} == {
        "shelf",
        "shelf, place",
    }


def test_clean_fact_does_not_recompute_joins(spark, small_source):
    assert "Join" not in get_physical_plan(
        spark, JOBS["clean_sales_fact"](spark, small_source)
    )
