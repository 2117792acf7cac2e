"""Test jobs on small datasets with hand-calculated expected results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.shops import build_tables, values, write_tables
from tillbook.insights.assortment import product_abc_classes
from tillbook.insights.discounts import discount_response
from tillbook.insights.duplicates import person_clv
from tillbook.insights.fulfilment import return_reasons, shipping_performance
from tillbook.insights.growth import revenue_growth_bridge
from tillbook.insights.retention import cohort_retention, repurchase_intervals
from tillbook.insights.segment_history import rfm_segment_migration
from tillbook.jobs.orders import monthly_trend_as_of
from tillbook.schemas import ITEM_ENTRIES, ORDER_UPDATES


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, sales, returns=(), feeds=None, **job_kwargs):
        source = write_tables(tmp_path, build_tables(sales, returns) | (feeds or {}))
        result_df = job(spark, source, **job_kwargs)
        return values(result_df, *result_df.columns)

    return run_job


def make_sale(customer_id, day, unit_price=10, **columns):
    order_date = day and date.fromisoformat(day)
    return {
        "customer_id": customer_id,
        "order_date": order_date,
        "unit_price": unit_price,
        **columns,
    }


def test_cohort_retention(run):
    sales = [
        make_sale(1, "2024-01-31"),
        make_sale(2, "2024-01-01", 30),
        make_sale(1, "2024-03-01", 20),
    ]
    sales += [make_sale(3, "2024-03-09", 5), make_sale(2, None, 999)]
    assert run(cohort_retention, sales) == [
        (date(2024, 1, 1), 0, 2, 2, 100, 40, 20),
        (date(2024, 1, 1), 2, 2, 1, 50, 20, 30),
        (date(2024, 3, 1), 0, 1, 1, 100, 5, 5),
    ]


def test_repurchase_intervals(run):
    sales = [make_sale(1, f"2024-12-{day:02}") for day in (1, 1, 2, 4, 9, 21)] + [
        make_sale(2, "2024-01-01")
    ]
    assert run(repurchase_intervals, sales) == [(1, 4, 5, 3.5, 12, 10)]


def test_abc_classes_split_at_80_and_95_percent_of_revenue(run):
    prices = {"A": 60, "B": 20, "C": 10, "D": 5, "E": 5, "F": 0}
    sales = [
        {"product_id": product_id, "unit_price": price}
        for product_id, price in prices.items()
    ]
    assert run(product_abc_classes, sales) == [
        ("A", 60, 1, 60, 60, "A"),
        ("B", 20, 2, 80, 80, "A"),
        ("C", 10, 3, 90, 90, "B"),
        ("D", 5, 4, 95, 95, "B"),
        ("E", 5, 5, 100, 100, "C"),
    ]


def test_return_reasons_use_first_return_per_order(run):
    sales = [
        make_sale(1, "2024-06-10", price, order_id=order_id)
        for order_id, price in zip("ABC", (1, 2, 4))
    ]
    returns = [
        {"order_id": "A", "return_date": None, "reason": "undated"},
        {"order_id": "A", "return_date": date(2024, 6, 15), "reason": " Too Small"},
        {"order_id": "B", "return_date": date(2024, 6, 8), "reason": "too small"},
        {"order_id": "B", "return_date": date(2024, 6, 8), "reason": "entered later"},
        {"order_id": "C", "return_date": None, "reason": " "},
    ]
    assert run(return_reasons, sales, returns) == [
        (None, 1, 4, None),
        ("too small", 2, 3, 1.5),
    ]


def test_shipping_performance(run):
    ship_dates = [None, *(date(2024, 6, day) for day in (9, 10, 11, 13, 18))]
    dimensions = {"ship_mode": "same day", "region": " Coast"}
    sales = [
        make_sale(1, "2024-06-10", ship_date=day, **dimensions) for day in ship_dates
    ]
    (row,) = run(shipping_performance, sales)
    assert row == ("Same Day", "Coast", 6, 1, 1, 3, 2, pytest.approx(6.5), 8)


def test_linear_regression_of_quantity_on_discount(run):
    points = [(0, 1), (0.1, 3), (0.2, 2), (1, 50)]
    sales = [{"category": "Pantry", "discount": d, "quantity": q} for d, q in points]
    assert run(discount_response, sales) == [
        ("Pantry", 3, *map(pytest.approx, (1.5, 5, 0.25)))
    ]


def test_person_clv_merges_duplicate_accounts(run):
    # The email addresses are synthetic test data.
    sales = [
        make_sale(1, "2024-01-01", 10, email="ann@shop.example", customer_name="Ann"),
        make_sale(2, "2024-01-11", 30, email=" ANN@shop.example"),
        make_sale(3, "2024-02-01", 7),
    ]
    ann, other = run(person_clv, sales)
    assert ann[:2] == (1, "Ann") and (other[0], other[-1]) == (3, 1)
    assert ann[7:] == (2, 40, 20, date(2024, 1, 1), date(2024, 1, 11), 10, 20, 2)


def test_monthly_trend_excludes_changes_after_as_of_timestamp(run):
    sales = [make_sale(1, "2023-06-30", price, order_id="A") for price in (1, 2)]
    sales += [
        make_sale(1, "2023-07-01", 4),
        make_sale(1, "2023-05-05", 8, order_id="B"),
    ]
    earlier = datetime(2023, 6, 30, 12, tzinfo=UTC)
    later = datetime(2025, 1, 20, tzinfo=UTC)
    deletion = {
        "update_id": 1,
        "order_id": "B",
        "change_type": "delete",
        "changed_at": later,
    }
    feeds = {
        ORDER_UPDATES: [deletion],
        ITEM_ENTRIES: [{"item_id": 2, "entered_at": later}],
    }
    earlier_trend = run(monthly_trend_as_of, sales, feeds=feeds, moment=earlier)
    assert earlier_trend == [
        (2023, 5, "May", 1, 1, 8, 8),
        (2023, 6, "June", 1, 1, 1, 1),
    ]
    later_trend = run(monthly_trend_as_of, sales, feeds=feeds, moment=later)
    assert later_trend == [(2023, 6, "June", 1, 2, 3, 3), (2023, 7, "July", 1, 1, 4, 4)]


def test_rfm_segment_migration(run):
    # Customer 1 is the only buyer in 2023 and scores 4 + 1 + 1. In 2024, customer 2 leads on R, F and M.
    sales = [make_sale(1, "2023-05-01", 10), make_sale(1, "2024-01-01", 5)]
    sales += [make_sale(2, f"2024-12-0{day}", 100) for day in (1, 2, 3)]
    assert run(rfm_segment_migration, sales) == [
        ("New", "Champions", 1, 100, 300),
        ("Potential Loyalists", "Lost Customers", 1, 100, 5),
    ]


def test_revenue_growth_bridge(run):
    sales = [make_sale(1, "2023-03-01", 10), make_sale(1, "2023-04-01", 10.01)]
    sales += [make_sale(1, "2024-03-01", 12, quantity=3, discount=0.25)]
    sales += [make_sale(1, "2023-01-01", 7, product_id="old")]
    sales += [make_sale(1, "2024-01-01", 9, product_id="new")]
    # Three units at the prior year's average price of 10.005 total 30.015, which rounds to 30.02.
    assert run(revenue_growth_bridge, sales) == [
        (2023, None, *map(Decimal, "0 0 0 0 27.01 0 27.01".split())),
        (2024, None, *map(Decimal, "27.01 10.01 5.98 -9 9 -7 36".split())),
    ]
