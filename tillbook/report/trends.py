"""Year-over-year comparisons and running totals, including calendar periods with no sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import GRAINS, explode_periods
from tillbook.functions.money import growth_pct, money_sum, null_to_zero
from tillbook.operators.periods import PERIOD_COLUMN, prior_year
from tillbook.report import measures as m
from tillbook.report.calendar import REPORT_CALENDAR, Calendar
from tillbook.report.evaluation import evaluate
from tillbook.report.model import NO_SLICERS, ReportModel, Slicers, read_model


def compare_yoy_by_grain(model: ReportModel) -> DataFrame:
    """Compare revenue, profit and orders with the prior year by day, month, quarter and year.

    All three are additive over time, so the fact table is aggregated once at daily grain and
    then rolled up.
    """
    daily_totals = evaluate(
        model, [m.TOTAL_REVENUE, m.TOTAL_PROFIT, m.TOTAL_ORDERS], grain="day"
    )
    period_totals = (
        daily_totals.select(
            explode_periods(F.col(PERIOD_COLUMN), GRAINS), *daily_totals.columns[1:]
        )
        .groupBy("grain", PERIOD_COLUMN)
        .agg(
            money_sum("total_revenue").alias("revenue"),
            money_sum("total_profit").alias("profit"),
            F.sum("total_orders").alias("orders"),
        )
        .withColumns(
            {
                "revenue_py": prior_year("revenue", ["grain"]),
                "profit_py": prior_year("profit", ["grain"]),
                "orders_py": null_to_zero(prior_year("orders", ["grain"])),
            }
        )
    )
    comparison_cols = []
    for metric in ("revenue", "profit", "orders"):
        current = F.col(metric)
        prior = F.col(f"{metric}_py")
        growth = growth_pct(current, prior).alias(f"yoy_{metric}_growth_pct")
        comparison_cols += [current, prior, growth]
    return period_totals.select("grain", PERIOD_COLUMN, *comparison_cols)


def _compare_by_year(
    model: ReportModel,
    measures: list[m.Measure],
    group_cols: list[str],
    slicers: Slicers,
) -> DataFrame:
    yearly_totals = evaluate(model, measures, group_cols, "year", slicers).withColumn(
        PERIOD_COLUMN, F.year(PERIOD_COLUMN)
    )
    renames = {
        PERIOD_COLUMN: "year",
        "total_revenue": "revenue",
        "total_profit": "profit",
    }
    return yearly_totals.withColumnsRenamed(renames)


def year_over_year(
    spark: SparkSession, source: str, calendar: Calendar = REPORT_CALENDAR
) -> DataFrame:
    """Compare each day, month, quarter and year with the same period in the prior year."""
    return compare_yoy_by_grain(read_model(spark, source, calendar))


def yearly_comparison(
    spark: SparkSession,
    source: str,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Compare yearly revenue and profit with the prior year, filtered by ``slicers``."""
    measures = [m.TOTAL_REVENUE, m.REVENUE_PY, m.TOTAL_PROFIT, m.PROFIT_PY]
    return _compare_by_year(read_model(spark, source, calendar), measures, [], slicers)


def monthly_revenue_vs_py(
    spark: SparkSession,
    source: str,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Compare monthly revenue with the prior year for each region and segment."""
    measures = [m.TOTAL_REVENUE, m.REVENUE_PY, m.YOY_REVENUE_GROWTH_PCT]
    model = read_model(spark, source, calendar)
    monthly_totals = evaluate(model, measures, ["region", "segment"], "month", slicers)
    return monthly_totals.withColumnsRenamed(
        {PERIOD_COLUMN: "month_start", "total_revenue": "revenue"}
    )


def yoy_profit_by_category(
    spark: SparkSession,
    source: str,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Compare each category's yearly profit with the prior year."""
    measures = [m.TOTAL_PROFIT, m.PROFIT_PY, m.YOY_PROFIT_GROWTH_PCT]
    return _compare_by_year(
        read_model(spark, source, calendar), measures, ["category"], slicers
    )


def period_to_date(
    spark: SparkSession,
    source: str,
    slicers: Slicers = NO_SLICERS,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Return month-, quarter- and year-to-date totals for each region and day."""
    measures = [m.TOTAL_REVENUE, *m.TO_DATE_MEASURES]
    daily_totals = evaluate(
        read_model(spark, source, calendar), measures, ["region"], "day", slicers
    )
    return daily_totals.withColumnsRenamed(
        {PERIOD_COLUMN: "calendar_date", "total_revenue": "revenue"}
    )
