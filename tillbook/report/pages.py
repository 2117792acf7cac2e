"""Datasets for the report's four pages.

Each page is a long-format table with one ``value`` per slicer choice, ``visual``, ``label`` and
``measure``, so a front end can render a chart by filtering, with no further calculation.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import CLV_TIERS
from tillbook.functions.money import (
    growth_pct,
    null_to_zero,
    pct_or_zero,
    ratio_or_zero,
)
from tillbook.operators.frames import single_row_df, union_all
from tillbook.operators.joins import join_null_safe
from tillbook.operators.top import top_n_per_group
from tillbook.report.calendar import REPORT_CALENDAR, Calendar
from tillbook.report.choices import ALL, MONTH, TOTAL, Choices, labels_of
from tillbook.report.measures import AVG_CLV, TOP_CUSTOMER_CLV
from tillbook.report.model import NO_SLICERS, ReportModel, Slicers, read_model
from tillbook.workspace import resolve_output_folder, store

TARGET_MARGIN_PCT = 30
TOP_N = 10


class Visual(NamedTuple):
    """A chart or card, defined by a filter on the summary rows and the measures to display."""

    name: str
    shows: Column
    measures: Mapping[str, Column]


def unpivot_visuals(
    summary: DataFrame, id_cols: list[str], visuals: list[Visual]
) -> DataFrame:
    """Unpivot each summary row into one row per matching visual and measure."""

    def build_measure_array(visual: Visual) -> Column:
        measure_structs = [
            F.struct(
                F.lit(visual.name).alias("visual"),
                F.col("label"),
                F.lit(measure).alias("measure"),
                value.cast("double").alias("value"),
            )
            for measure, value in visual.measures.items()
        ]
        return F.when(visual.shows, F.array(*measure_structs)).otherwise(F.array())

    return summary.select(
        *id_cols, F.inline(F.concat(*map(build_measure_array, visuals)))
    )


def _is_label_with_sales(breakdown: str) -> Column:
    return labels_of(breakdown) & F.col("revenue").isNotNull()


def _columns_by_name(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def _with_share(totals: DataFrame, choices: Choices) -> DataFrame:
    total_revenue = F.sum("revenue").over(
        Window.partitionBy(*choices.columns, "breakdown")
    )
    return totals.withColumn("share_pct", pct_or_zero(F.col("revenue"), total_revenue))


def _with_margin(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "margin_pct", pct_or_zero(F.col("profit"), F.col("revenue"))
    )


def build_sales_page(fact: DataFrame, choices: Choices) -> DataFrame:
    """Build the KPI cards, monthly revenue vs. prior year, and four revenue breakdowns."""
    breakdowns = ["region", "segment", "ship_mode", "category"]
    metrics = ["revenue", "profit", "orders", "returned_lines"]
    totals = _with_share(choices.totals(fact, [MONTH, *breakdowns], metrics), choices)

    revenue = F.col("revenue")
    orders = F.col("orders")
    cards = {
        **_columns_by_name("revenue", "profit"),
        "orders": null_to_zero(orders),
        "avg_order_value": ratio_or_zero(revenue, orders),
        "return_rate_pct": pct_or_zero(F.col("returned_lines"), orders),
        "yoy_revenue_growth_pct": growth_pct(revenue, F.col("revenue_py")),
    }
    in_calendar = F.substring_index("label", "-", 1).isin(
        *map(str, choices.calendar.years)
    )
    visuals = [
        Visual("cards", labels_of(TOTAL), cards),
        Visual(
            "monthly",
            labels_of(MONTH) & in_calendar,
            _columns_by_name("revenue", "revenue_py"),
        ),
        *(
            Visual(
                name,
                _is_label_with_sales(name),
                _columns_by_name("revenue", "share_pct"),
            )
            for name in breakdowns
        ),
    ]
    return unpivot_visuals(totals, choices.columns, visuals)


def build_product_page(
    fact: DataFrame, choices: Choices, products: DataFrame
) -> DataFrame:
    """Build the top products, with ``product_name``, and category and sub-category metrics."""
    breakdowns = ["product_id", "category", "sub_category"]
    totals = choices.totals(fact, breakdowns, ["revenue", "profit", "units"])

    product_totals = totals.filter(labels_of("product_id"))
    top_products = top_n_per_group(
        product_totals, TOP_N, choices.columns, [F.desc("revenue"), "label"]
    )
    top_with_names = join_null_safe(
        top_products, products.withColumnRenamed("product_id", "label"), ["label"]
    )
    top_n_visual = Visual(
        "top_products", F.lit(True), _columns_by_name("revenue", "profit", "rank")
    )

    category_totals = _with_margin(
        _with_share(totals.filter(~labels_of("product_id")), choices)
    )
    category_measures = _columns_by_name("revenue", "profit", "margin_pct", "share_pct")
    charts = [
        Visual("category", labels_of("category"), category_measures),
        Visual("sub_category", labels_of("sub_category"), _columns_by_name("units")),
    ]
    top_products_long = unpivot_visuals(
        top_with_names, [*choices.columns, "product_name"], [top_n_visual]
    )
    return union_all(
        [unpivot_visuals(category_totals, choices.columns, charts), top_products_long]
    )


def build_profit_page(
    fact: DataFrame, choices: Choices, target_pct: int = TARGET_MARGIN_PCT
) -> DataFrame:
    """Build the profit cards, margin vs. target gauge, monthly margin and category waterfall."""
    totals = _with_margin(
        choices.totals(fact, [MONTH, "category"], ["revenue", "cost", "profit"])
    )

    revenue = F.col("revenue")
    profit = F.col("profit")
    margin = F.col("margin_pct")
    cards = {
        **_columns_by_name("revenue", "cost", "profit", "margin_pct"),
        "yoy_profit_growth_pct": growth_pct(profit, F.col("profit_py")),
    }
    # Compare the exact sums, since rounding error can put an on-target margin just below target.
    target_met = F.coalesce(
        F.when(revenue > 0, 100 * profit >= target_pct * revenue), margin >= target_pct
    )
    gauge = {
        "target_pct": F.lit(target_pct),
        "gap_pct": margin - target_pct,
        "target_met": target_met,
    }
    waterfall = {"revenue": revenue, "cost": -F.col("cost"), "profit": profit}
    visuals = [
        Visual("cards", labels_of(TOTAL), cards),
        Visual("gauge", labels_of(TOTAL), gauge),
        Visual(
            "monthly",
            _is_label_with_sales(MONTH),
            _columns_by_name("revenue", "margin_pct"),
        ),
        Visual("waterfall", _is_label_with_sales("category"), waterfall),
    ]
    return unpivot_visuals(totals, choices.columns, visuals)


def compute_buyer_breakdowns(
    buyers: DataFrame, slicer_cols: list[str], revenue_breakdowns: list[str]
) -> DataFrame:
    """Sum revenue by each of ``revenue_breakdowns`` and count buyers by gender.

    ``buyers`` must have one row per slicer choice and buyer.
    """
    breakdowns = [*revenue_breakdowns, "gender"]
    totals = (
        buyers.unpivot([*slicer_cols, "revenue"], breakdowns, "breakdown", "label")
        .groupBy(*slicer_cols, "breakdown", "label")
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("customers"))
    )
    visuals = [
        Visual(name, labels_of(name), _columns_by_name("revenue"))
        for name in revenue_breakdowns
    ]
    visuals.append(Visual("gender", labels_of("gender"), _columns_by_name("customers")))
    return unpivot_visuals(totals, slicer_cols, visuals)


def build_customer_page(model: ReportModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Build the CLV cards, segment counts, top customers and demographics per tier slicer choice.

    Year, region and category are sales-level slicers. They filter the three sales-based visuals
    and do not affect the lifetime metrics.
    """
    slicer_cols = ["tier_slicer"]
    match_all = F.lit(True)
    selected_customers = model.selected_customers(slicers)

    def explode_tier_choices(customers: DataFrame) -> DataFrame:
        return customers.withColumn(
            "tier_slicer", F.explode(F.array("clv_tier", F.lit(ALL)))
        )

    tiers = F.explode(F.lit([*CLV_TIERS, ALL])).alias("tier_slicer")
    clv_summary = (
        union_all(
            [
                explode_tier_choices(selected_customers),
                single_row_df(selected_customers.sparkSession).select(tiers),
            ]
        )
        .groupBy(*slicer_cols, F.lit(TOTAL).alias("label"))
        .agg(AVG_CLV.column(), TOP_CUSTOMER_CLV.column().alias("top_clv"))
    )
    segment_counts = (
        explode_tier_choices(selected_customers)
        .groupBy(*slicer_cols, F.col("rfm_segment").alias("label"))
        .count()
    )
    top_customers = top_n_per_group(
        explode_tier_choices(selected_customers),
        TOP_N,
        slicer_cols,
        [F.desc("clv_estimate"), "customer_id"],
    ).withColumnRenamed("customer_name", "label")
    buyers = (
        slicers.restrict(model.fact)
        .groupBy("customer_id", "age_group", "segment", "gender")
        .agg(F.sum("revenue").alias("revenue"))
        .join(selected_customers.select("customer_id", "clv_tier"), "customer_id")
    )

    cards = Visual("cards", match_all, _columns_by_name("avg_clv", "top_clv"))
    segment_visual = Visual("rfm_segment", match_all, {"customers": F.col("count")})
    top_n_visual = Visual("top_customers", match_all, _columns_by_name("clv_estimate"))
    visuals = [
        unpivot_visuals(clv_summary, slicer_cols, [cards]),
        unpivot_visuals(segment_counts, slicer_cols, [segment_visual]),
        unpivot_visuals(top_customers, [*slicer_cols, "customer_id"], [top_n_visual]),
        compute_buyer_breakdowns(
            explode_tier_choices(buyers), slicer_cols, ["age_group", "segment"]
        ),
    ]
    return union_all(visuals).select(
        *slicer_cols, "visual", "label", "customer_id", "measure", "value"
    )


def _get_sales_with_prior_year(
    model: ReportModel, slicers: Slicers
) -> tuple[DataFrame, Choices]:
    """Return sales for the selected years and their prior years, along with the slicer choices."""
    choices = Choices(model.calendar, picked_years=slicers.order_year)
    return model.sales(slicers.with_prior_years()), choices


def _write_page(page: DataFrame, name: str, output: str | None) -> DataFrame:
    """Write a page partitioned by ``visual``."""
    output_dir = resolve_output_folder(page.sparkSession, output)
    return store(page, f"{output_dir}/{name}", partition_by=["visual"])


def sales_overview_page(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Write the sales page for each year slicer choice, filtered by ``slicers``."""
    sales, choices = _get_sales_with_prior_year(
        read_model(spark, source, calendar), slicers
    )
    return _write_page(build_sales_page(sales, choices), "sales_overview_page", output)


def product_performance_page(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Write the product page for each year slicer choice, filtered by ``slicers``."""
    model = read_model(spark, source, calendar)
    page = build_product_page(
        model.sales(slicers), Choices(calendar), model.product_names
    )
    return _write_page(page, "product_performance_page", output).drop("product_name")


def customer_segments_page(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Write the customer page for each tier slicer choice, filtered by ``slicers``."""
    page = build_customer_page(read_model(spark, source, calendar), slicers)
    return _write_page(page, "customer_segments_page", output)


def profit_analysis_page(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Write the profit page for each year slicer choice, filtered by ``slicers``."""
    sales, choices = _get_sales_with_prior_year(
        read_model(spark, source, calendar), slicers
    )
    return _write_page(
        build_profit_page(sales, choices), "profit_analysis_page", output
    )
