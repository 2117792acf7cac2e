"""Check approximate metrics and samples against exact results, within their stated error bounds."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.shops import values
from tillbook.functions.labels import CLV_TIERS
from tillbook.insights import estimates
from tillbook.jobs.sampling import customer_sample_extract, sample_shop
from tillbook.report.calendar import Calendar
from tillbook.sources.tables import read_shop
from tillbook.statements import prepend_dependencies


@pytest.fixture(params=["odd_source", "medium_source"])
def source(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(source, sql, uses=None):
    rows = run_duckdb_sql(
        prepend_dependencies(f"-- uses: {uses}\n{sql}") if uses else sql, source
    )
    return [tuple(row.values()) for row in rows.to_pylist()]


def is_close_count(estimate, count):
    return abs(estimate - count) <= max(2, 0.05 * count) and (estimate == 0) == (
        count == 0
    )


def is_close_quantile(estimate, probability, data):
    min_rank = sum(x < estimate for x in data)
    max_rank = sum(x <= estimate for x in data)
    tolerance = 0.001 * len(data) + 1
    return min_rank - tolerance <= probability * len(data) <= max_rank + tolerance


def test_distinct_counts_from_daily_summaries(spark, source):
    sql = """
        SELECT grain, date_trunc(grain, order_date)::DATE, region,
            sum(revenue), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM calendar_sales)
        GROUP BY ALL"""
    expected = {
        row[:3]: row[3:] for row in query_exact_rows(source, sql, uses="calendar_sales")
    }
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_distinct_kpis(spark, source).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (revenue, *counts) in expected.items():
        assert actual[key][0] == revenue
        assert all(map(is_close_count, actual[key][1:], counts))


def test_rolling_customers(spark, source):
    sql = """
        SELECT order_date, list(customer_id) FROM shop_orders
        WHERE customer_id IS NOT NULL GROUP BY 1"""
    customers_by_date = dict(query_exact_rows(source, sql))
    daily_rows = estimates.approx_rolling_customers(spark, source).collect()
    assert len({row["calendar_date"] for row in daily_rows}) == len(daily_rows) == 1096
    for day, order_count, *counts in daily_rows:
        windows = [
            [
                customer
                for lag in range(length)
                for customer in customers_by_date.get(day - timedelta(lag), ())
            ]
            for length in (30, 90, 365)
        ]
        assert order_count == len(windows[0])
        assert all(
            is_close_count(n, len(set(window))) for n, window in zip(counts, windows)
        )


def test_rolling_customers_when_cardinality_exceeds_sketch_size(spark):
    order_date = F.expr("date_add(DATE '2024-01-01', CAST(id / 2000 AS INT))").alias(
        "order_date"
    )
    orders_df = spark.range(732_000).select(
        order_date, (F.col("id") % 300_000).alias("customer_id")
    )
    latest_row = max(
        estimates.estimate_rolling_customers(orders_df, Calendar(2024, 2024)).collect()
    )
    assert latest_row["orders_30d"] == 60_000
    assert all(map(is_close_count, latest_row[2:], (60_000, 180_000, 300_000)))


def test_approximate_tiers(spark, source):
    sql = "SELECT customer_id, coalesce(clv_estimate, 0) FROM customer_clv"
    expected = dict(query_exact_rows(source, sql, uses="customer_clv"))
    rows = estimates.approx_clv_tiers(spark, source).collect()
    assert {row["customer_id"]: row["clv_estimate"] for row in rows} == expected

    (edges,) = {row[3:] for row in rows}
    assert all(
        is_close_quantile(e, q, expected.values())
        for e, q in zip(edges, (0.25, 0.5, 0.75))
    )
    for row in rows:
        assert (
            row["clv_tier"]
            == CLV_TIERS[sum(edge < row["clv_estimate"] for edge in edges)]
        )


def test_margin_quantiles(spark, source):
    sql = """
        SELECT category, list(profit_margin_pct) FROM valid_sales
        WHERE profit_margin_pct IS NOT NULL GROUP BY 1"""
    margins_by_category = dict(query_exact_rows(source, sql, uses="valid_sales"))
    rows = estimates.approx_margin_quantiles(spark, source).collect()
    assert {row["category"] for row in rows} == margins_by_category.keys()
    for category, n_lines, max_margin, *quantiles in rows:
        margins = margins_by_category[category]
        assert (n_lines, max_margin) == (len(margins), max(margins))
        assert all(
            is_close_quantile(e, q, margins)
            for e, q in zip(quantiles, (0.01, 0.5, 0.99))
        )


def test_finds_frequent_products_when_cardinality_far_exceeds_counters(spark):
    row_id = F.col("id")
    product_id = (
        F.when(row_id % 3 == 0, "a third")
        .when(row_id < 900, "just enough, all at the start")
        .when(row_id % 1000 == 1, "too few")
        .otherwise(row_id.cast("string"))
    )
    actual_df = estimates.find_frequent_products(
        spark.range(300_000).select(product_id.alias("product_id"))
    )
    assert values(actual_df, *actual_df.columns) == [
        ("a third", 100_000, 300_000),
        ("just enough, all at the start", 600, 300_000),
    ]


def test_find_frequent_products_preserves_input_partitions(spark):
    sc = spark.sparkContext
    items_df = spark.range(0, 4000, numPartitions=40)
    sc.setJobGroup("best sellers", "")
    estimates.find_frequent_products(
        items_df.select((F.col("id") % 7).cast("string").alias("product_id"))
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup("best sellers")))
    assert tracker.getStageInfo(min(first_job.stageIds)).numTasks == 40


def test_samples_ten_percent_of_customers_with_all_related_rows(spark, source, folder):
    sql = """
        SELECT customer_id, segment, count(order_id),
            sum((SELECT count(*) FROM order_items AS i WHERE i.order_id = o.order_id)) AS lines,
            sum((SELECT count(*) FROM order_returns AS r WHERE r.order_id = o.order_id)) AS back
        FROM shop_customers LEFT JOIN shop_orders AS o USING (customer_id) GROUP BY 1, 2"""
    population = query_exact_rows(source, sql)
    sampled = [
        tuple(row) for row in customer_sample_extract(spark, source, folder).collect()
    ]
    assert sampled and set(sampled) <= set(population)
    for segment in {row[1] for row in population}:
        segment_size, sample_size = (
            sum(row[1] == segment for row in rows) for rows in (population, sampled)
        )
        assert abs(sample_size - segment_size / 10) <= 2 + 1.5 * segment_size**0.5

    sample = read_shop(spark, f"{folder}/sample")
    sold_products_df = read_shop(spark, source).products.join(
        sample.items, "product_id", "left_semi"
    )
    assert_same_rows(sample.products, sold_products_df)


def test_sample_membership_is_independent_of_other_customers(spark, odd_source, folder):
    shop = read_shop(spark, odd_source)
    subset_shop = shop._replace(
        customers=shop.customers.filter("customer_id > 20").repartition(3)
    )
    full_sample = values(
        sample_shop(shop, f"{folder}/all", 0.5).customers, "customer_id"
    )
    subset_sample = values(
        sample_shop(subset_shop, f"{folder}/fewer", 0.5).customers, "customer_id"
    )
    assert (
        subset_sample == [customer for customer in full_sample if customer > 20] != []
    )
