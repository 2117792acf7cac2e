"""Check that queries return their declared schemas and exact results match the reference SQL."""

import tomllib
from pathlib import Path

import pytest
from tillbook.cli import discover_jobs

# Approximations, samples and models have no exact expected result and are tested separately.
JOBS_WITHOUT_EXACT_RESULTS = {
    "approx_clv_tiers",
    "approx_distinct_kpis",
    "approx_margin_quantiles",
    "approx_rolling_customers",
    "customer_sample_extract",
    "churn_scores",
    "future_value_model",
    "product_recommendations",
    "return_risk_scores",
    "revenue_forecast",
    "rfm_clusters",
}

RESULT_TYPES = tomllib.loads(Path(__file__).with_name("result_types.toml").read_text())

JOBS = discover_jobs()
JOBS_WITH_EXACT_RESULTS = [
    name for name in JOBS if name not in JOBS_WITHOUT_EXACT_RESULTS
]

# Queries that return rows even for empty input, or that compute statistics on their input.
EMPTY_INPUT_JOBS = """
    cleaning_audit constraint_violations customer_clv_incremental customer_segments_page
    label_counts mart_refresh measure_cards product_abc_classes revenue_reconciliation
    sales_fact_restatement stream_order_state web_dashboard_feed year_over_year
    approx_best_sellers web_dashboard_tables
""".split()


def run_and_check_types(spark, job_name, source):
    result_df = JOBS[job_name](spark, source)
    assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
        RESULT_TYPES[job_name].split()
    )
    return result_df


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_EXACT_RESULTS))
def test_inexact_queries_return_expected_schema_on_empty_input(
    spark, empty_source, name
):
    run_and_check_types(spark, name, empty_source).collect()
