"""Check that incremental jobs match a full rebuild however their input is batched or replayed."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.shops import create_df, build_shop, values
from tillbook.files import HadoopFiles
from tillbook.jobs.fact_upkeep import (
    merge_returns,
    build_monthly_raw_fact,
    open_fact_table,
    restate_fact,
)
from tillbook.jobs.orders import OrderTable, build_order_history
from tillbook.jobs.value_mart import (
    ValueMart,
    find_changed_customers,
    customer_clv_incremental,
)
from tillbook.plans.cleaning import clean_fact
from tillbook.plans.customers import customer_clv
from tillbook.schemas import ORDER_UPDATES, ORDERS
from tillbook.sources.tables import read_shop, read_table
from tillbook.statements import load_statement


def create_change_log(spark, *changes):
    """Build a change log with sequential IDs from (order_id, change_type, hour, columns) tuples."""
    rows = [
        {
            "update_id": update_id,
            "order_id": order_id,
            "change_type": change_type,
            "changed_at": datetime(2025, 1, 1, hour, tzinfo=UTC),
            **columns,
        }
        for update_id, (order_id, change_type, hour, columns) in enumerate(changes)
    ]
    return create_df(spark, ORDER_UPDATES, rows)


def test_late_change_does_not_override_newer_update_or_delete(spark, folder):
    table = OrderTable(spark, folder)
    initial_orders = [{"order_id": order_id, "region": "old"} for order_id in "ABC"]
    table.start_from(create_df(spark, ORDERS, initial_orders))
    table.merge(
        create_change_log(
            spark, ("A", "update", 5, {"region": "new"}), ("B", "delete", 5, {})
        )
    )
    table.merge(
        create_change_log(
            spark, *((order_id, "update", 4, {"region": "late"}) for order_id in "ABD")
        )
    )
    assert values(table.read(), "order_id", "region") == [
        ("A", "new"),
        ("C", "old"),
        ("D", "late"),
    ]


def test_merge_handles_out_of_order_change_batches(spark, odd_source, folder):
    changes_df = read_table(spark, odd_source, ORDER_UPDATES)
    table = OrderTable(spark, folder)
    table.start_from(read_table(spark, odd_source, ORDERS))
    for overlapping_filter in ("update_id >= 100", "update_id < 150"):
        table.merge(changes_df.filter(overlapping_filter))
    assert_same_rows(
        table.read(), run_duckdb_sql(load_statement("orders_upsert"), odd_source)
    )

    current_df = build_order_history(
        read_table(spark, odd_source, ORDERS), changes_df
    ).filter("is_current")
    assert_same_rows(
        current_df.select(*ORDERS.columns), table.read().select(*ORDERS.columns)
    )


def test_order_history_ignores_no_op_changes(spark):
    initial_values = {"region": "Coast"}
    changes_df = create_change_log(
        spark,
        ("A", "update", 1, initial_values),
        ("A", "delete", 2, {}),
        ("A", "delete", 3, {}),
        ("A", "insert", 4, initial_values),
        ("A", "update", 4, {}),
        ("never placed", "delete", 1, {}),
    )
    history_df = build_order_history(
        create_df(spark, ORDERS, [{"order_id": "A", **initial_values}]), changes_df
    )
    hours_df = history_df.withColumns(
        {name: F.hour(name) for name in ("valid_from", "valid_to")}
    )
    assert values(
        hours_df, "version", "region", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "Coast", None, 2, False),
        (2, "Coast", 4, 4, False),
        (3, None, 4, None, True),
    ]


def test_restatement_rewrites_only_changed_month_partitions(spark, folder, monkeypatch):
    def make_order(month):
        return {"customer_id": 1, "order_date": date(2024, month, 1)}

    def raise_interrupted(*args):
        raise InterruptedError

    shop = build_shop(
        spark,
        [
            {"order_id": order_id, **make_order(n)}
            for n, order_id in enumerate("ABCD", 1)
        ],
    )
    table = open_fact_table(build_monthly_raw_fact(shop), folder)
    changes_df = create_change_log(
        spark,
        ("A", "update", 1, make_order(9)),
        ("B", "delete", 1, {}),
        ("C", "update", 1, make_order(3)),
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(HadoopFiles, "write_text", raise_interrupted)
        restate_fact(table, shop, changes_df)
    assert_same_rows(table.read(), build_monthly_raw_fact(shop))

    assert restate_fact(table, shop, changes_df).count() == 3
    assert restate_fact(table, shop, changes_df).isEmpty()
    order_months = values(table.read(), "order_id", "month_year")
    assert order_months == [("A", "2024-09"), ("C", "2024-03"), ("D", "2024-04")]
    assert table.batches() == [0, 1]
    assert [path.name for path in Path(folder).glob("batch_1/month*")] == [
        "month_year=2024-09"
    ]


def test_restated_fact_matches_full_rebuild(spark, odd_source, folder):
    shop = read_shop(spark, odd_source)
    table = open_fact_table(build_monthly_raw_fact(shop), folder)
    restate_fact(table, shop, read_table(spark, odd_source, ORDER_UPDATES))

    orders_df = spark.createDataFrame(
        run_duckdb_sql(load_statement("orders_upsert"), odd_source)
    )
    assert_same_rows(
        table.read(), build_monthly_raw_fact(shop._replace(orders=orders_df))
    )


def test_merge_returns_matches_clean_fact_and_is_idempotent(spark, odd_source, folder):
    shop = read_shop(spark, odd_source)
    early_df = shop.returns.filter("return_id < 30")
    late_df = shop.returns.filter("return_id >= 30")
    table = open_fact_table(clean_fact(shop._replace(returns=early_df)), folder)

    merge_result = merge_returns(table, late_df)
    assert not merge_result.changed_orders.isEmpty()
    assert_same_rows(table.read(), clean_fact(shop))
    fact_order_ids = set(values(table.read(), "order_id"))
    unmatched = [
        pair
        for pair in values(late_df, "return_id", "order_id")
        if pair[1] not in fact_order_ids
    ]
    assert (
        values(merge_result.unmatched_returns, "return_id", "order_id")
        == unmatched
        != []
    )

    assert merge_returns(table, late_df).changed_orders.isEmpty()
    assert table.batches() == [0, 1]


def test_value_mart_resumes_after_last_batch(spark, odd_source, folder):
    partial_mart = ValueMart(read_shop(spark, odd_source), f"{folder}/customer_clv")
    partial_mart.merge(partial_mart.backlog(), last_item_id=-1)
    partial_mart.merge(partial_mart.backlog(), last_item_id=700)
    for _ in range(2):
        resumed_df = customer_clv_incremental(spark, odd_source, folder, n_batches=1)
        assert_same_rows(resumed_df, customer_clv(spark, odd_source))


def test_overlapping_batches_count_each_order_line_once(spark, odd_source, folder):
    shop = read_shop(spark, odd_source)
    mart = ValueMart(shop, folder)
    for last_item_id in (700, 300, 10**9, 10**9 + 1):
        mart.merge(shop.items, last_item_id)
    assert_same_rows(mart.read(), customer_clv(spark, odd_source))


def test_find_changed_customers_classifies_each_change_type(spark):
    def make_mart(*rows):
        base_schema = (
            "customer_id int, total_orders int, total_revenue int, clv_estimate int"
        )
        return spark.createDataFrame(list(rows), f"{base_schema}, clv_tier string")

    unchanged_row = (1, 1, None, 0, "Bronze")
    old_df = make_mart(
        unchanged_row,
        (2, 1, None, 0, "Bronze"),
        (3, 1, 5, 5, "Gold"),
        (4, 1, 5, 5, "Gold"),
    )
    new_df = make_mart(
        unchanged_row,
        (2, 1, 0, 0, "Bronze"),
        (3, 1, 5, 5, "Silver"),
        (5, 1, 5, 5, "Gold"),
    )
    changes = values(find_changed_customers(old_df, new_df), "customer_id", "change")
    assert changes == [(2, "changed"), (3, "tier_only"), (4, "removed"), (5, "added")]
