"""Test that salting a skewed product key adds no shuffle and leaves the fact rows unchanged."""

from tests.comparing import assert_same_rows
from tests.shops import build_shop
from tests.shuffles import track_shuffle_rows
from tillbook.operators.frames import SALT_COLUMN, ROWS_PER_TASK
from tillbook.plans.cleaning import (
    build_deduplicated_fact,
    build_report_fact,
    repartition_lines_by_product,
)
from tillbook.sources.tables import read_shop


def test_skewed_product_is_split_across_partitions_and_shuffled_twice(
    spark, as_on_a_cluster
):
    unique_count = ROWS_PER_TASK + 10_000
    items_df = spark.range(unique_count + 500).selectExpr(
        "concat('O', 1 + id % 10) AS order_id",
        f"if(id % {unique_count} = 0, 'P2', 'P1') AS product_id",
        f"int(1 + id % {unique_count}) AS quantity",
        "10.00 AS unit_price",
        "0.00 AS discount",
    )
    shop = build_shop(spark, [{}] * 9 + [{"product_id": "P2"}])
    shop = repartition_lines_by_product(shop._replace(items=items_df))
    with track_shuffle_rows(spark) as rows_per_stage:
        assert build_report_fact(shop).count() == unique_count
    assert sum(row_count >= unique_count for row_count in rows_per_stage) == 2
    partition_sizes_df = (
        shop.items.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < ROWS_PER_TASK


def test_salting_products_does_not_change_deduplicated_fact(
    spark, odd_source, monkeypatch
):
    shop = read_shop(spark, odd_source)
    max_product_rows = max(
        count for _, count in shop.items.groupBy("product_id").count().collect()
    )
    monkeypatch.setattr(
        "tillbook.operators.frames.ROWS_PER_TASK", max_product_rows // 3
    )
    salted_shop = repartition_lines_by_product(shop)
    assert SALT_COLUMN in salted_shop.items.columns
    assert_same_rows(
        build_deduplicated_fact(salted_shop), build_deduplicated_fact(shop)
    )
