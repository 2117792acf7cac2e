"""Year-over-year revenue bridge by category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, null_to_zero, to_money
from tillbook.report.calendar import REPORT_CALENDAR, Calendar
from tillbook.report.model import read_model


def compute_revenue_bridge(
    fact: DataFrame, calendar: Calendar = REPORT_CALENDAR
) -> DataFrame:
    """Decompose each category's yearly revenue change into five effects that sum to it exactly.

    Products sold in both years are first revalued at the prior year's mean pre-discount price.
    The volume effect is that value minus prior-year gross revenue, the price effect is current
    gross revenue minus that value, and the discount effect is the remainder. All other products
    count entirely as new or dropped. The fact table is aggregated once, and only the aggregates
    are exploded to serve as both current-year and prior-year values.
    """
    order_year = F.col("order_year")
    year = F.col("year")
    metrics = {
        "units": F.sum("quantity"),
        "gross": money_sum(F.col("quantity") * F.col("selling_price")),
        "revenue": money_sum("revenue"),
    }
    product_totals = (
        fact.filter(calendar.contains("order_date"))
        .groupBy("order_year", "category", "product_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("year", F.explode(F.array(order_year, order_year + 1)))
        .filter(year.isin(calendar.years[1:]))
        .groupBy("year", "category", "product_id")
        .agg(
            *(F.max(F.when(order_year == year, F.col(n))).alias(n) for n in metrics),
            *(
                F.max(F.when(order_year < year, F.col(n))).alias(f"{n}_py")
                for n in metrics
            ),
        )
        .withColumn("at_old_prices", _revenue_at_prior_year_prices())
    )
    gross = F.col("gross")
    gross_py = F.col("gross_py")
    gross_at_py_prices = F.col("at_old_prices")
    revenue = F.col("revenue")
    revenue_py = F.col("revenue_py")
    components = {
        "revenue_py": revenue_py,
        "volume_effect": gross_at_py_prices - gross_py,
        "price_effect": gross - gross_at_py_prices,
        "discount_effect": (revenue - gross) - (revenue_py - gross_py),
        "new_products_effect": F.when(revenue_py.isNull(), revenue),
        "dropped_products_effect": F.when(revenue.isNull(), -revenue_py),
        "revenue": revenue,
    }
    totals = (
        null_to_zero(money_sum(amount)).alias(name)
        for name, amount in components.items()
    )
    return product_totals.groupBy("year", "category").agg(*totals)


def _revenue_at_prior_year_prices() -> Column:
    """Multiply units by the prior-year mean price, in integer cents to round exactly at any volume."""
    cents = F.col("units") * (100 * F.col("gross_py")).cast("decimal(22,0)")
    rounded = F.call_function(
        "div", 2 * F.abs(cents) + F.col("units_py"), 2 * F.col("units_py")
    )
    return to_money(
        F.when(cents < 0, -rounded).otherwise(rounded).cast("decimal(20,0)") / 100
    )


def revenue_growth_bridge(
    spark: SparkSession, source: str, calendar: Calendar = REPORT_CALENDAR
) -> DataFrame:
    """Break down each category's yearly revenue change by volume, price, discount and assortment."""
    return compute_revenue_bridge(read_model(spark, source, calendar).sales(), calendar)
