"""Test that extract cleaning gives exact results without comparing or shuffling most rows."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.shops import build_shop, values
from tests.shuffles import track_shuffle_bytes
from tillbook.operators.copies import drop_copies
from tillbook.operators.joins import BROADCAST_KEY_BYTES
from tillbook.plans.cleaning import clean_extract
from tillbook.plans.fact import build_raw_fact
from tillbook.workspace import stage


@pytest.fixture(scope="module")
def line(spark):
    return stage(build_raw_fact(build_shop(spark, [{}])))


def test_unique_rows_are_not_shuffled(spark, line):
    unique_count, name_bytes = 5000, 128
    orders_df = spark.range(unique_count + 10).select(
        (F.col("id") % unique_count).cast("string").alias("order_id")
    )
    named_orders_df = orders_df.withColumn("customer_name", F.sha2("order_id", 512))
    extract_df = stage(named_orders_df.crossJoin(line.drop(*named_orders_df.columns)))
    with track_shuffle_bytes(spark) as bytes_per_stage:
        assert clean_extract(extract_df).count() == unique_count
    assert sum(bytes_per_stage) < unique_count * name_bytes / 4


@pytest.mark.parametrize("room", [BROADCAST_KEY_BYTES, 0])
def test_label_variants_are_normalized_but_not_deduplicated(
    spark, line, monkeypatch, room
):
    monkeypatch.setattr("tillbook.operators.joins.BROADCAST_KEY_BYTES", room)
    regions = ["Coast", "Coast", "coast ", "COAST", "COAST", " ", "", None, None]
    extract_df = spark.createDataFrame(zip(regions), "region string").crossJoin(
        line.drop("region")
    )
    assert values(clean_extract(extract_df), "region") == [
        None,
        "",
        "",
        "Coast",
        "Coast",
        "Coast",
    ]


@pytest.mark.parametrize("telling", [(), ("kind",)])
def test_deduplication_matches_distinct_for_any_hash_columns(spark, telling):
    df = spark.range(300).selectExpr(
        "nullif(id % 250, 7) AS id", "nullif(id % 2, 1) AS kind"
    )
    assert_same_rows(drop_copies(df, telling), df.distinct())
