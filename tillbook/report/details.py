"""Datasets for the report's tables, matrix, treemap and drill-through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, pct_or_zero
from tillbook.operators.top import top_n_per_group
from tillbook.report.calendar import REPORT_CALENDAR, Calendar
from tillbook.report.choices import Choices
from tillbook.report.model import (
    NO_SLICERS,
    ReportModel,
    SlicerError,
    Slicers,
    read_model,
)
from tillbook.report.pages import TOP_N

# Default slicer selection for the drill-through.
HIGHLANDS_CORPORATE_2024 = Slicers(
    order_year=(2024,), region=("Highlands",), segment=("Corporate",)
)

_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "total_orders",
    "total_revenue",
    "clv_tier",
]


def build_revenue_rollup(fact: DataFrame) -> DataFrame:
    """Roll up revenue by sub-category, category and grand total.

    ``level`` distinguishes subtotal rows from rows with a null grouping key.
    """
    level = (
        F.when(F.grouping("category") == 1, "total")
        .when(F.grouping("sub_category") == 1, "category")
        .otherwise("sub_category")
    )
    return (
        fact.groupBy("category", "sub_category")
        .agg(F.sum("revenue").alias("revenue"))
        .rollup("category", "sub_category")
        .agg(level.alias("level"), money_sum("revenue").alias("revenue"))
        .select("level", "category", "sub_category", "revenue")
    )


def _aggregate_product_metrics(df: DataFrame, year_col: str) -> DataFrame:
    return df.groupBy(year_col, "product_id", "product_name", "category").agg(
        F.sum("quantity").alias("quantity"),
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
    )


def build_product_table(
    fact: DataFrame, calendar: Calendar = REPORT_CALENDAR
) -> DataFrame:
    """Compute units, revenue, profit and margin per product for each year slicer choice."""
    metrics_by_choice = Choices(calendar).spread(
        _aggregate_product_metrics(fact, "order_year")
    )
    return (
        _aggregate_product_metrics(metrics_by_choice, "year_slicer")
        .withColumnRenamed("quantity", "units")
        .withColumn("margin_pct", pct_or_zero(F.col("profit"), F.col("revenue")))
    )


def get_top_products(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` products by revenue for each year and category."""
    group_cols = ["order_year", "category"]
    top_products = top_n_per_group(
        _aggregate_product_metrics(fact, "order_year"),
        n,
        group_cols,
        [F.desc("revenue"), "product_id"],
    )
    return top_products.select(
        *group_cols, "rank", "product_id", "product_name", "revenue", "profit"
    )


def profit_by_category_and_year(
    fact: DataFrame, calendar: Calendar = REPORT_CALENDAR
) -> DataFrame:
    """Pivot profit to one row per category, with a column per calendar year and their total."""
    yearly_profit_cols = [
        money_sum(F.when(F.col("order_year") == year, F.col("profit"))).alias(
            f"profit_{year}"
        )
        for year in calendar.years
    ]
    sales_in_range = fact.filter(calendar.contains("order_date"))
    return sales_in_range.groupBy("category").agg(
        *yearly_profit_cols, money_sum("profit").alias("profit_total")
    )


def drill_through_to_customers(model: ReportModel, slicers: Slicers) -> DataFrame:
    """Return lifetime details and filtered revenue for customers with sales matching ``slicers``."""
    customer_revenue = (
        model.sales(slicers)
        .groupBy("customer_id")
        .agg(money_sum("revenue").alias("selected_revenue"))
    )
    return model.customers.select(*_CUSTOMER_COLUMNS, "rfm_segment").join(
        customer_revenue, "customer_id"
    )


def category_hierarchy(
    spark: SparkSession, source: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return revenue by category and sub-category, with subtotals, for the treemap."""
    return build_revenue_rollup(read_model(spark, source).sales(slicers))


def product_detail(
    spark: SparkSession,
    source: str,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Return the dataset for the product table and the volume vs. margin chart."""
    return build_product_table(
        read_model(spark, source, calendar).sales(slicers), calendar
    )


def top_products_by_slicer(
    spark: SparkSession, source: str, slicers: Slicers = NO_SLICERS, n: int = TOP_N
) -> DataFrame:
    """Return the top products by revenue, with their profit, for each year and category."""
    return get_top_products(read_model(spark, source).sales(slicers), n)


def profit_matrix(
    spark: SparkSession,
    source: str,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Return profit as a matrix of category by year."""
    return profit_by_category_and_year(
        read_model(spark, source, calendar).sales(slicers), calendar
    )


def customer_detail(
    spark: SparkSession,
    source: str,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Return the dataset for the customer table and the frequency vs. spend chart."""
    if sales_slicers := slicers.picked.keys() - slicers.of_customers().picked.keys():
        raise SlicerError(
            f"{min(sales_slicers)} selects sales; use customer_drill_through for that"
        )
    rfm_cols = ["recency_days", "frequency", "monetary", "rfm_segment"]
    customers = read_model(spark, source, calendar).selected_customers(slicers)
    return customers.select(*_CUSTOMER_COLUMNS, *rfm_cols)


def customer_drill_through(
    spark: SparkSession,
    source: str,
    slicers: Slicers = HIGHLANDS_CORPORATE_2024,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Drill through from a sales page selection to the matching customers."""
    return drill_through_to_customers(read_model(spark, source, calendar), slicers)
