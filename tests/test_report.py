from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.shops import build_shop, build_tables, values, write_tables
from tillbook.cli import main, discover_jobs
from tillbook.report.model import ReportModel, Slicers, read_model, star_model
from tillbook.report.pages import (
    build_customer_page,
    product_performance_page,
    profit_analysis_page,
    sales_overview_page,
)

ANN = {
    "customer_id": 1,
    "segment": " corporate",
    "region": "Coast",
    "category": "Apparel",
}
BEN = {"customer_id": 2, "segment": "Consumer", "region": "", "product_id": "P2"}
SALES = [
    {**ANN, "order_date": date(2021, 12, 31), "unit_price": 1000},
    {**ANN, "order_date": date(2022, 5, 5), "unit_price": 7},
    {**ANN, "order_date": date(2023, 1, 10), "unit_price": 100},
    {**BEN, "order_date": date(2023, 2, 28), "unit_price": 50},
    {**ANN, "order_date": date(2024, 1, 20), "unit_price": 150},
    {**BEN, "order_date": date(2024, 3, 15), "unit_price": 70},
    {**BEN, "order_date": None, "unit_price": 3},
]
IN_2024 = Slicers(order_year=[2024])


@pytest.fixture(scope="module")
def shop(spark):
    return build_shop(spark, SALES)


@pytest.fixture(scope="module")
def model(shop):
    return ReportModel.from_shop(shop)


def test_pages_apply_slicers_and_partition_output_by_visual(spark, tmp_path, folder):
    source = write_tables(tmp_path / "source", build_tables(SALES))
    sales_df = sales_overview_page(spark, source, folder, Slicers(region=["Coast"]))
    cards_df = sales_df.filter("visual = 'cards' AND year_slicer = '2024'").select(
        "measure", "value"
    )
    assert (
        dict(cards_df.collect()).items()
        >= {"revenue": 150, "yoy_revenue_growth_pct": 50}.items()
    )
    assert len(list(Path(folder, "sales_overview_page").glob("visual=*"))) == 6

    product_performance_page(spark, source, folder, Slicers(category=["Apparel"]))
    top_products_df = spark.read.parquet(
        f"{folder}/product_performance_page/visual=top_products"
    )
    assert set(values(top_products_df, "label", "product_name")) == {
        ("P1", "Product P1")
    }


def test_slicing_the_customer_page_does_not_recompute_tiers(model):
    page_df = build_customer_page(model, Slicers(segment=["Corporate"])).filter(
        "visual = 'top_customers'"
    )
    assert values(page_df, "tier_slicer", "customer_id") == [
        ("All", 1),
        ("Platinum", 1),
    ]


@pytest.mark.parametrize("page", [sales_overview_page, profit_analysis_page])
def test_year_slicer_preserves_prior_year_comparisons(spark, odd_source, page):
    full_df = page(spark, odd_source)
    sliced_df = page(spark, odd_source, slicers=IN_2024)
    expected_df = full_df.filter("year_slicer = '2024'").drop("year_slicer")
    assert set(values(sliced_df, "year_slicer")) == {"2024", "All"}
    for year in ("2024", "All"):
        assert_same_rows(
            sliced_df.filter(F.col("year_slicer") == year).drop("year_slicer"),
            expected_df,
        )


def test_customer_views_apply_or_reject_each_slicer(model, capsys):
    page_df = build_customer_page(model, Slicers(order_year=[2024], region=["Coast"]))
    segments_df = page_df.filter("visual = 'segment' AND tier_slicer = 'All'")
    assert values(segments_df, "label", "value") == [("Corporate", 150)]
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "customer_detail",
                "--source",
                "unused",
                "--slice",
                "order_year=2024",
            ]
        )
    assert "order_year selects sales" in capsys.readouterr().err


def test_product_names_are_read_only_from_products_table(spark, odd_source):
    (input_file,) = read_model(spark, odd_source).product_names.inputFiles()
    assert input_file.endswith("shop_products.parquet")


@pytest.fixture(scope="module")
def stored_marts(spark, odd_source, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stored")
    star_model(spark, odd_source, str(folder))
    return str(folder / "model")


REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith("tillbook.report.")
    and name not in ("date_table", "star_model")
}
