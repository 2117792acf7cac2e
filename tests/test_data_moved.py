"""Test large jobs' shuffle volume, writes and disk cleanup, which small result checks miss."""

import csv
import gzip
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.shops import (
    create_arrow_table,
    create_df,
    build_tables,
    values,
    write_tables,
)
from tests.shuffles import get_shuffled_columns, track_shuffle_rows, shuffle_files_left
from tillbook.jobs.fact_upkeep import (
    merge_returns,
    build_monthly_raw_fact,
    open_fact_table,
    restate_fact,
)
from tillbook.jobs.nightly import nightly_refresh
from tillbook.learning.recommendations import recommend, recommend_most_bought
from tillbook.learning.return_risk import return_risk_scores
from tillbook.operators.constraints import validate_rows
from tillbook.operators.frames import repartition_unless_skewed
from tillbook.operators.joins import prefiltered_semi_join, split_by_keys
from tillbook.plans.cleaning import clean_fact
from tillbook.plans.performance import sales_by_category
from tillbook.report.calendar import Calendar
from tillbook.report.model import star_model
from tillbook.schemas import ITEMS, ORDER_UPDATES
from tillbook.sources.snapshots import SnapshotFolder
from tillbook.sources.tables import read_shop
from tillbook.streaming.lines import StreamingSalesFact
from tillbook.workspace import stage

LINE_COUNT = 600
RUN_DATE = date(2025, 1, 15)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write source tables for 60 orders with 10 distinct line items each, all in one month."""
    sales = [
        {
            "order_id": f"O{n // 10}",
            "customer_id": n // 20,
            "product_id": f"P{n % 20}",
            "category": f"Kind {n % 10}",
            "region": "Coast",
        }
        for n in range(LINE_COUNT)
    ]
    returns = [{"order_id": "O1", "return_date": date(2024, 7, 1)}]
    return write_tables(tmp_path_factory.mktemp("source"), build_tables(sales, returns))


@pytest.fixture
def shop(spark, source, as_on_a_cluster):
    return read_shop(spark, source)


def test_large_export_is_gzipped_and_round_trips(
    spark, odd_source, folder, monkeypatch
):
    monkeypatch.setattr("tillbook.sources.snapshots.MOST_PLAIN_ROWS", 10)
    fact_df = clean_fact(read_shop(spark, odd_source))
    snapshots = SnapshotFolder(spark, folder)
    totals = snapshots.export("sales_fact", fact_df, RUN_DATE)
    rows = []
    for path in Path(folder).glob("sales_fact_20250115.csv/part-*"):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    assert len(rows) == totals["n_rows"] == fact_df.count()
    assert_same_rows(
        snapshots.read_export("sales_fact", RUN_DATE), fact_df.replace("", None)
    )


def test_nightly_refresh_leaves_no_shuffle_files(spark, odd_source, folder):
    with shuffle_files_left(spark) as leaked_files:
        nightly_refresh(spark, odd_source, folder)
    assert not leaked_files


def test_restating_order_does_not_shuffle_month_partition(spark, shop, folder):
    fact_df = stage(build_monthly_raw_fact(shop))
    change = {"update_id": 1, "order_id": "O1", "change_type": "delete"}
    with track_shuffle_rows(spark) as rows_per_stage:
        table = open_fact_table(fact_df, folder)
        restate_fact(table, shop, create_df(spark, ORDER_UPDATES, [change]))
    assert max(rows_per_stage) < LINE_COUNT / 10
    assert_same_rows(table.read(), fact_df.filter("order_id != 'O1'"))


def test_saturated_key_filter_does_not_drop_or_add_rows(spark, monkeypatch):
    monkeypatch.setattr("tillbook.operators.joins.FILTER_WORDS", 1)
    df = spark.range(500).selectExpr("nullif(id, 499) AS id")
    keys_df = spark.range(30)
    candidates_df, unmatched_df = split_by_keys(df, keys_df, "id")
    assert candidates_df.count() > 30
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert values(prefiltered_semi_join(df, keys_df, "id"), "id") == list(range(30))


def test_merging_return_does_not_shuffle_month_partition(spark, shop, folder):
    table = open_fact_table(
        clean_fact(shop._replace(returns=shop.returns.limit(0))), folder
    )
    with track_shuffle_rows(spark) as rows_per_stage:
        merge_returns(table, shop.returns)
    assert max(rows_per_stage) < LINE_COUNT / 10
    assert_same_rows(table.read(), clean_fact(shop))


def count_full_shuffles(spark, action):
    with track_shuffle_rows(spark) as rows_per_stage:
        action()
    return sum(row_count >= LINE_COUNT for row_count in rows_per_stage)


def test_repartition_scales_partition_count_and_skips_skewed_keys(spark):
    df = spark.range(2000).selectExpr("id", "least(id, 1000) AS hot")
    assert (
        repartition_unless_skewed(df, "id", rows_per_task=100).rdd.getNumPartitions()
        == 20
    )
    assert repartition_unless_skewed(df, "hot", rows_per_task=100) is df


def test_star_model_shuffles_line_items_twice(spark, source, as_on_a_cluster):
    calendar = Calendar(2024, 2024)
    assert (
        count_full_shuffles(spark, lambda: star_model(spark, source, calendar=calendar))
        == 2
    )


def test_streaming_fact_deduplicates_across_batches_without_state_store(
    spark, shop, folder
):
    job = StreamingSalesFact(spark, folder, shop)
    item = {"order_id": "O1", "product_id": "P1", "unit_price": 5, "discount": 0}
    Path(job.inbox(ITEMS)).mkdir(parents=True)
    for batch_id, quantities in enumerate([(1, 1), (1, 2)]):
        batch = create_arrow_table(
            ITEMS, [{**item, "quantity": quantity} for quantity in quantities]
        )
        pq.write_table(batch, f"{job.inbox(ITEMS)}/{batch_id}.parquet")
        job.catch_up()
    assert values(job.result(), "quantity") == [1, 2]
    assert not Path(folder, "checkpoint", "state").exists()


@pytest.fixture(scope="module")
def owned(spark):
    """Return purchase history for 30 customers with between 1 and about 50 products each."""
    product_expr = "pmod(hash(id), 150)"
    purchases_df = spark.range(900).selectExpr(
        "bigint(sqrt(id)) AS customer_id",
        f"string({product_expr}) AS product_id",
        f"string({product_expr} % 7) AS category",
        "int(sqrt(id)) % 3 AS days_ago",
    )
    return stage(purchases_df.distinct())


def test_recommendation_candidates_are_not_shuffled_for_typical_customers(spark, owned):
    with track_shuffle_rows(spark) as rows_per_stage:
        assert len(recommend(owned).collect()) == 300
    assert max(rows_per_stage) <= owned.count()


@pytest.mark.parametrize("choose", [recommend, recommend_most_bought])
def test_recommendations_do_not_depend_on_candidate_rank_cutoff(
    owned, monkeypatch, choose
):
    expected = choose(owned).toArrow()
    monkeypatch.setattr("tillbook.learning.recommendations.FRONT_PLACES", 25)
    assert_same_rows(choose(owned), expected)


def test_clean_fact_shuffles_line_items_twice(spark, shop):
    assert count_full_shuffles(spark, lambda: clean_fact(shop)) == 2


def test_clean_fact_is_staged_without_derived_columns(spark, shop):
    fact_df = clean_fact(shop)
    staged_df = spark.read.parquet(*fact_df.inputFiles())
    assert {"revenue", "profit", "month_name"} <= set(fact_df.columns) - set(
        staged_df.columns
    )
    assert (
        values(fact_df.distinct(), "revenue", "month_name")
        == [(10, "June")] * LINE_COUNT
    )


def test_return_risk_scoring_shuffles_line_items_twice(spark, source, as_on_a_cluster):
    assert count_full_shuffles(spark, lambda: return_risk_scores(spark, source)) == 2


def test_primary_and_foreign_key_validation_does_not_shuffle_full_rows(spark, shop):
    invalid_rows = [
        {"item_id": 1},
        {"item_id": None},
        {"item_id": -1, "order_id": "unknown"},
    ]
    validated_df = validate_rows(
        shop.items.union(create_df(spark, ITEMS, invalid_rows)), ITEMS, shop.rows_of
    )
    assert "unit_price" not in get_shuffled_columns(validated_df)
    assert values(validated_df.filter("invalid IS NOT NULL"), "item_id") == [None, 1, 1]
    assert values(validated_df.filter("orphaned IS NOT NULL"), "item_id") == [-1]


def test_sales_by_category_aggregates_orders_without_extra_shuffle(spark, shop):
    assert count_full_shuffles(spark, lambda: sales_by_category(shop).collect()) == 2
