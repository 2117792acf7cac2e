"""Test that loads are idempotent and quarantine invalid rows with a rejection reason."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.shops import create_df, build_shop, values, write_tables
from tests.shuffles import track_shuffle_rows
from tillbook.jobs.intake import IngestionTable, customer_intake_load, item_intake_load
from tillbook.operators.constraints import validate_rows
from tillbook.schemas import CUSTOMER_INTAKE, CUSTOMERS, ITEM_INTAKE, ITEMS
from tillbook.sources.tables import read_table


def test_valid_rows_are_not_shuffled_when_violations_exceed_broadcast_limit(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.joins.BROADCAST_KEY_BYTES", 0)
    shop = build_shop(spark, [{}] * 300)
    invalid_rows = [
        {"item_id": 1},
        {"item_id": None},
        {"item_id": -1, "order_id": "unknown"},
        {"item_id": -2, "order_id": "unknown", "product_id": "unknown"},
    ]
    validated_df = validate_rows(
        shop.items.union(create_df(spark, ITEMS, invalid_rows)), ITEMS, shop.rows_of
    )
    with track_shuffle_rows(spark) as shuffle_row_counts:
        assert len(validated_df.collect()) == 304
    assert max(shuffle_row_counts) < 30
    assert values(validated_df.filter("invalid IS NOT NULL"), "item_id") == [None, 1, 1]
    assert values(
        validated_df.filter("orphaned IS NOT NULL"), "item_id", "orphaned"
    ) == [
        (-2, "order_id: foreign_key; product_id: foreign_key"),
        (-1, "order_id: foreign_key"),
    ]


def test_incremental_customer_load_appends_only_new_records(spark, tmp_path, folder):
    existing = [{"customer_id": 40, "customer_name": "Old"}]
    intake_rows = [
        {"intake_id": 5, "customer_name": "Ann"},
        {"intake_id": 6, "customer_name": "", "age": "forty"},
        {"intake_id": 1, "customer_name": "Ben"},
    ]
    for n in (2, 3, 3):
        tables = {CUSTOMERS: existing, CUSTOMER_INTAKE: intake_rows[:n]}
        customer_intake_load(
            spark, write_tables(tmp_path / f"source{n}", tables), folder
        )

    ingestion = IngestionTable(spark, folder, CUSTOMERS, CUSTOMER_INTAKE)
    customers = values(
        ingestion.table.read(), "customer_id", "customer_name", "country"
    )
    assert customers == [(40, "Old", None), (41, "Ann", "India"), (42, "Ben", "India")]
    rejected = values(ingestion.quarantine.read(), "intake_id", "age", "reason")
    assert rejected == [(6, "forty", "customer_name: not_null; age: type")]


def test_item_intake_load_is_idempotent(spark, odd_source, folder):
    first_result = item_intake_load(spark, odd_source, folder).toArrow()
    assert_same_rows(item_intake_load(spark, odd_source, folder), first_result)

    ingestion = IngestionTable(spark, folder, ITEMS, ITEM_INTAKE)
    original_df = (
        ingestion.table.read().filter(F.col("intake_id").isNull()).drop("intake_id")
    )
    assert_same_rows(original_df, read_table(spark, odd_source, ITEMS))
    assert ("O1;P1;1;10", "malformed") in values(
        ingestion.quarantine.read(), "line", "reason"
    )
