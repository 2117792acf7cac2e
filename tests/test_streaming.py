"""Check that streaming results match batch results regardless of arrival order or retries."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.odd_shop import generate_edge_case_tables
from tests.shops import create_arrow_table, build_shop, values
from tests.shuffles import track_shuffle_rows
from tillbook.schemas import ITEMS, ORDERS, RETURNS
from tillbook.sources.tables import read_shop
from tillbook.statements import load_statement
from tillbook.streaming.changes import StreamingOrderActivity, StreamingOrderState
from tillbook.streaming.lines import StreamingDailyRevenue, StreamingSalesFact
from tillbook.streaming.orders import StreamingReturnMatcher, StreamingRfmBase

STREAM_STATIC_JOBS = {
    "stream_sales_fact": StreamingSalesFact,
    "stream_daily_revenue": StreamingDailyRevenue,
    "stream_rfm_base": StreamingRfmBase,
}
STREAM_ONLY_JOBS = {
    "stream_order_state": StreamingOrderState,
    "stream_order_activity": StreamingOrderActivity,
    "stream_returns_match": StreamingReturnMatcher,
}


def write_input_batch(job, table, rows):
    input_dir = Path(job.inbox(table))
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def fail_before_checkpoint_commit(job):
    """Fail a micro-batch after its rows are written but before the checkpoint is committed."""
    original_store_batch = job.store_batch

    def store_and_fail(batch_df, batch_id):
        original_store_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.store_batch = store_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up()


def test_rejected_order_lines_are_quarantined_with_reason(spark, folder):
    shop = build_shop(
        spark, [{"order_id": "A"}, {"order_id": "B", "customer_id": None}]
    )
    valid_row = {
        "order_id": "A",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 5,
        "discount": 0,
    }
    overrides = [
        {},
        {"order_id": None},
        {"order_id": "B"},
        {"product_id": "P9"},
        {"quantity": 0},
    ]
    job = StreamingSalesFact(spark, folder, shop)
    write_input_batch(
        job,
        ITEMS,
        [
            {"item_id": n, **valid_row, **override}
            for n, override in enumerate(overrides * 2)
        ],
    )

    query = job.start(every="1 second")
    query.processAllAvailable()
    query.stop()
    reasons = values(job.quarantine.read(), "outcome", by="item_id")
    assert reasons == ["no_order", "no_customer", "no_product", "invalid"] * 2
    assert values(job.result(), "revenue") == [5]


def test_return_is_buffered_until_matching_order_arrives(spark, folder):
    job = StreamingReturnMatcher(spark, folder)
    write_input_batch(
        job,
        RETURNS,
        [{"return_id": 1, "order_id": "A", "return_date": date(2024, 1, 31)}],
    )
    job.catch_up()
    assert values(job.waiting(), "return_id") == [1]

    write_input_batch(job, ORDERS, [{"order_id": "A", "order_date": date(2024, 1, 1)}])
    job.catch_up()
    assert job.waiting().isEmpty()
    assert values(job.result(), "days_to_return", "status") == [(30, "in_window")]


def test_late_changes_are_stored_separately_and_backfill_is_idempotent(
    spark, odd_source, folder
):
    job = StreamingOrderActivity(spark, folder)
    # Counts are grouped by UTC hour even when the session time zone has a half-hour offset.
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        job.backfill(odd_source, n_deliveries=2)
        hourly_counts = job.backfill(odd_source, n_deliveries=2).toArrow()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(
        hourly_counts,
        run_duckdb_sql(load_statement("stream_order_activity"), odd_source),
    )
    assert (
        job.late_changes.read().count() == sum(hourly_counts["n_late"].to_pylist()) > 0
    )


@pytest.mark.parametrize("name", STREAM_STATIC_JOBS)
def test_small_batch_does_not_shuffle_static_tables(
    spark, small_source, as_on_a_cluster, folder, name
):
    job = STREAM_STATIC_JOBS[name](spark, folder, read_shop(spark, small_source))
    (table,) = job.inputs
    write_input_batch(
        job,
        table,
        pq.read_table(f"{small_source}/{table.name}.parquet")[:3].to_pylist(),
    )
    with track_shuffle_rows(spark) as shuffle_row_counts:
        job.catch_up()
    assert 0 < max(shuffle_row_counts) <= 10 and not job.result().isEmpty()


@pytest.mark.parametrize(
    "kind", [StreamingSalesFact, StreamingOrderState, StreamingOrderActivity]
)
def test_rows_are_deduplicated_before_shuffle(spark, odd_source, folder, kind):
    job = kind(
        spark,
        folder,
        *([read_shop(spark, odd_source)] if kind is StreamingSalesFact else []),
    )
    (table,) = job.inputs
    rows = generate_edge_case_tables()[table][:100]
    write_input_batch(job, table, rows + rows[:1] * 5000)
    job.store_batch = lambda batch_df, batch_id: None
    with track_shuffle_rows(spark) as shuffle_row_counts:
        job.catch_up()
    assert 0 < max(shuffle_row_counts) <= len(rows)
