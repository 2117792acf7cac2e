"""Test business rules for the fact table, extracts and scores against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.shops import build_shop, values
from tillbook.plans.cleaning import clean_extract, clean_fact, build_report_fact
from tillbook.plans.customers import (
    compute_customer_totals,
    compute_lifetime_values,
    compute_rfm_values,
)
from tillbook.plans.fact import build_raw_fact
from tillbook.plans.performance import sales_by_category, sales_by_product
from tillbook.plans.scoring import score_customers

LINE = {"quantity": 3, "unit_price": "10.05", "discount": "0.10", "cost_price": "7.00"}


def to_decimals(*strings):
    return tuple(map(Decimal, strings))


def test_line_item_metrics_are_rounded_once(spark):
    fact_df = build_raw_fact(build_shop(spark, [LINE]))
    actual = values(
        fact_df, "net_price", "revenue", "total_cost", "profit", "profit_margin_pct"
    )
    assert actual == [to_decimals("9.05", "27.14", "21.00", "6.14", "29.21")]


def test_extracts_round_after_aggregation_and_fact_rounds_per_line_item(spark):
    shop = build_shop(spark, [LINE, LINE])
    product_sales_df = sales_by_product(shop)
    assert values(product_sales_df, "total_revenue", "profit_margin_pct") == [
        to_decimals("54.27", "22.61")
    ]
    assert sum(values(build_report_fact(shop), "revenue")) == Decimal("54.28")


def test_revenue_is_exact_at_max_quantity_and_price(spark):
    line = {"quantity": 2**31 - 1, "unit_price": "99999999.99", "discount": "0.01"}
    assert values(build_raw_fact(build_shop(spark, [line])), "revenue") == [
        Decimal("212600881031739911.89")
    ]


def test_margins_are_null_for_zero_cost_or_revenue(spark):
    shop = build_shop(
        spark, [{"cost_price": 0, "discount": 1}, {**LINE, "product_id": "P2"}]
    )
    assert values(clean_fact(shop), "profit_margin_pct", by="product_id") == [
        None,
        29.21,
    ]
    assert (
        values(sales_by_product(shop), "profit_margin_pct", by="product_id")[0] is None
    )


def test_clv_is_per_order_and_avg_order_value_is_per_line_item(spark):
    sales = [
        {"order_id": order, "unit_price": price}
        for order, price in zip("AAB", (100, 50, 30))
    ]
    clv_df = compute_lifetime_values(compute_customer_totals(build_shop(spark, sales)))
    assert values(clv_df, "avg_order_value", "clv_estimate", "total_revenue") == [
        (60, 90, 180)
    ]


def test_line_items_are_deduplicated_in_clean_fact_but_not_in_extracts(spark):
    shop = build_shop(spark, [{"order_id": "A"}] * 2)
    assert values(build_report_fact(shop), "revenue") == [10]
    assert values(
        compute_lifetime_values(compute_customer_totals(shop)), "total_revenue"
    ) == [20]


def test_cleaning_drops_invalid_rows_but_keeps_losses_and_zero_revenue(spark):
    sales = [
        {"order_id": "no units", "quantity": 0},
        {"order_id": "refund", "unit_price": -1},
        {"order_id": "unknown discount", "discount": None},
        {"order_id": "loss", "product_id": "P2", "cost_price": 99},
        {"order_id": "gift", "unit_price": 0},
        {"order_id": "nearly nothing", "unit_price": "-0.01", "discount": "0.99"},
    ]
    valid_order_ids = values(build_report_fact(build_shop(spark, sales)), "order_id")
    assert valid_order_ids == ["gift", "loss", "nearly nothing"]


@pytest.fixture(scope="module")
def gappy_shop(spark):
    ship_dates = [date(2024, 6, 2), date(2024, 6, 3), None, None]
    sales = [
        {
            "cost_price": 100,
            "unit_price": 100 + margin,
            "ship_date": day,
            "region": " coast",
        }
        for margin, day in zip((10, 20, 30, 1000), ship_dates)
    ]
    return build_shop(spark, [*sales, {"quantity": 0, "ship_date": date(2030, 1, 1)}])


def test_shipping_median_and_margin_cap_are_interpolated_over_valid_rows(gappy_shop):
    actual = values(
        clean_fact(gappy_shop), "shipping_days", "profit_margin_pct", by="order_id"
    )
    assert actual == [(1, 10), (2, 20), (1.5, 30), (1.5, 970.9)]


def test_clean_extract_with_string_dates_matches_clean_fact(gappy_shop):
    string_dates = {
        name: F.col(name).cast("string") for name in ("order_date", "ship_date")
    }
    extract_df = build_raw_fact(gappy_shop).withColumns(string_dates)
    assert_same_rows(clean_extract(extract_df), clean_fact(gappy_shop))


def test_category_share_denominator_includes_line_items_with_null_product(spark):
    shop = build_shop(
        spark, [{"unit_price": 75}, {"unit_price": 25, "product_id": None}]
    )
    assert values(sales_by_category(shop), "revenue_share_pct") == [75]


def test_recency_is_negative_for_orders_after_reference_date(spark):
    totals_df = compute_customer_totals(
        build_shop(spark, [{"order_date": date(2025, 1, 5)}])
    )
    assert values(compute_rfm_values(totals_df), "recency_days") == [-5]


def test_frequency_ties_give_higher_spenders_lower_scores(spark):
    sales = [{"customer_id": n, "unit_price": 70 - 10 * n} for n in range(1, 7)]
    scored_df = score_customers(build_shop(spark, sales))
    assert values(scored_df, "f_score", by="customer_id") == [1, 1, 2, 3, 4, 4]


def test_single_customer_with_null_date_and_price_has_tier_but_no_segment(spark):
    scored_df = score_customers(
        build_shop(spark, [{"order_date": None, "unit_price": None}])
    )
    actual = values(
        scored_df, "clv_estimate", "clv_tier", "r_score", "f_score", "rfm_segment"
    )
    assert actual == [(0, "Bronze", None, 1, None)]
