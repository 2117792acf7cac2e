"""Forecast daily revenue per category as level * seasonal factor * weekday factor.

The level is estimated per category, so new or discontinued categories need no special handling.
Seasonal and weekday factors are estimated across all categories to reduce noise. Once the fact
table is aggregated by category and day, the remaining work is bounded by the date range.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, null_to_zero
from tillbook.learning.quality import write_quality_metrics
from tillbook.operators.periods import generate_periods
from tillbook.plans.cleaning import read_report_fact
from tillbook.report.calendar import REPORT_CALENDAR
from tillbook.workspace import resolve_output_folder, stage, store

# The level is the mean daily revenue over this many days before the forecast begins.
LEVEL_DAYS = 92


@dataclass(frozen=True)
class Horizon:
    """The forecast date range, at most a year. History ends the day before ``first_day``."""

    history_start: date
    first_day: date
    last_day: date


LAST_QUARTER = Horizon(REPORT_CALENDAR.start, date(2024, 10, 1), REPORT_CALENDAR.end)


def forecast_revenue(fact: DataFrame, horizon: Horizon = LAST_QUARTER) -> DataFrame:
    """Return forecast, actual and baseline (level-only) revenue per category and day."""
    day = F.col("day")
    first_day = F.lit(horizon.first_day)
    daily_revenue = stage(
        fact.filter(
            F.col("order_date").between(horizon.history_start, horizon.last_day)
        )
        .dropna(subset="category")
        .groupBy("category", F.col("order_date").alias("day"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    history = daily_revenue.filter(day < first_day)

    recent_revenue = F.when(
        day >= horizon.first_day - timedelta(days=LEVEL_DAYS), F.col("revenue")
    )
    return (
        history.groupBy("category")
        .agg(
            (null_to_zero(F.sum(recent_revenue)).cast("double") / LEVEL_DAYS).alias(
                "level"
            )
        )
        .withColumn("day", F.explode(F.sequence(first_day, F.lit(horizon.last_day))))
        .join(_compute_seasonal_factors(history, horizon), "day")
        .join(daily_revenue, ["category", "day"], "left")
        .select(
            "category",
            day.alias("forecast_date"),
            null_to_zero("revenue").alias("actual_revenue"),
            F.col("level").alias("baseline_revenue"),
            (F.col("level") * F.col("factor")).alias("forecast_revenue"),
        )
    )


def _compute_seasonal_factors(history: DataFrame, horizon: Horizon) -> DataFrame:
    """Compute each day's level multiplier from its weekday and the same date in earlier years."""
    day = F.col("day")
    in_history = day < horizon.first_day
    totals = history.groupBy("day").agg(F.sum("revenue").cast("double").alias("total"))
    days = generate_periods(
        history.sparkSession, "day", horizon.history_start, horizon.last_day
    )

    window = Window.orderBy(day)
    week_mean = F.avg("total").over(window.rowsBetween(-3, 3))
    is_anniversary = F.date_format(day, "MM-dd") == f"{horizon.first_day:%m-%d}"
    past_level = F.when(
        is_anniversary, F.avg("total").over(window.rowsBetween(-LEVEL_DAYS, -1))
    )

    def estimate_factor(value: str, base: str, *partition_cols: Column) -> Column:
        is_valid = in_history & F.col(base).isNotNull()
        group = Window.partitionBy(*partition_cols)
        sums = (
            F.sum(F.when(is_valid, F.col(name))).over(group) for name in (value, base)
        )
        return F.coalesce(F.try_divide(*sums), F.lit(1.0))

    seasonal_factor = estimate_factor(
        "week_mean", "level", F.month(day), F.dayofmonth(day)
    )
    weekday_factor = estimate_factor("total", "week_mean", F.dayofweek(day))
    return (
        days.toDF("day")
        .join(totals, "day", "left")
        .withColumn("total", F.when(in_history, null_to_zero("total")))
        .withColumns({"week_mean": week_mean, "level": past_level})
        .withColumn(
            "level",
            F.nullif(F.last("level", ignorenulls=True).over(window), F.lit(0.0)),
        )
        .select(day, (seasonal_factor * weekday_factor).alias("factor"))
    )


def compute_forecast_rmse(forecasts: DataFrame) -> DataFrame:
    """Compute the root mean squared error of the forecast and the baseline per category."""

    def compute_rmse(prefix: str) -> Column:
        error = F.col(f"{prefix}_revenue") - F.col("actual_revenue")
        return F.sqrt(F.avg(error**2)).alias(f"{prefix}_rmse")

    return forecasts.groupBy("category").agg(
        compute_rmse("forecast"), compute_rmse("baseline")
    )


def revenue_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon: Horizon = LAST_QUARTER,
) -> DataFrame:
    """Forecast each category's daily revenue for a quarter, and write it with the actuals."""
    folder = f"{resolve_output_folder(spark, output)}/revenue_forecast"
    forecasts = forecast_revenue(read_report_fact(spark, source), horizon)
    forecasts = store(forecasts, f"{folder}/forecasts")
    write_quality_metrics(compute_forecast_rmse(forecasts), folder)
    return forecasts
