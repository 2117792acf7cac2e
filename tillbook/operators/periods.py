"""Time series operators for data already aggregated to one row per group and period.

A group has at most one row per day, so window size is bounded by the date range, not data volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import period_length, period_start
from tillbook.operators.frames import single_row_df

PERIOD_COLUMN = "period_start"


def generate_periods(
    spark: SparkSession, grain: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per period that overlaps ``start_date`` to ``end_date``, inclusive."""
    period_starts = F.sequence(
        period_start(F.lit(start_date), grain), F.lit(end_date), period_length(grain)
    )
    return single_row_df(spark).select(F.explode(period_starts).alias(PERIOD_COLUMN))


def fill_missing_periods(
    df: DataFrame, by: Sequence[str], grain: str, start_date: date, end_date: date
) -> DataFrame:
    """Add null-valued rows for each group's missing periods from ``start_date`` to ``end_date``.

    ``df`` must lie within those dates. Each row is exploded over the gap that follows it, so
    the input is read once; joining it to its own distinct groups would compute it twice.
    """
    if not by:
        return generate_periods(df.sparkSession, grain, start_date, end_date).join(
            df, PERIOD_COLUMN, "left"
        )

    window = Window.partitionBy(*by).orderBy(PERIOD_COLUMN)
    is_earliest = F.lag(PERIOD_COLUMN).over(window).isNull()
    fill_start = F.when(is_earliest, period_start(F.lit(start_date), grain)).otherwise(
        F.col(PERIOD_COLUMN)
    )
    fill_end = F.coalesce(
        F.date_sub(F.lead(PERIOD_COLUMN).over(window), 1), F.lit(end_date)
    )
    covered_period = F.explode(F.sequence("_since", "_until", period_length(grain)))
    is_original_period = F.col("_covered") == F.col(PERIOD_COLUMN)
    value_columns = [name for name in df.columns if name not in (*by, PERIOD_COLUMN)]
    return (
        df.withColumns({"_since": fill_start, "_until": fill_end})
        .withColumn("_covered", covered_period)
        .select(
            *by,
            F.col("_covered").alias(PERIOD_COLUMN),
            *(
                F.when(is_original_period, F.col(name)).alias(name)
                for name in value_columns
            ),
        )
    )


def prior_year(value: Column | str, by: Sequence[str]) -> Column:
    """Return the value one year earlier in a series without gaps. 29 February maps to the 28th."""
    # One year is 100 in the sort key. The frame extends one day further back to handle leap days.
    sort_key = F.year(PERIOD_COLUMN) * 100 + F.dayofmonth(PERIOD_COLUMN)
    month_window = Window.partitionBy(*by, F.month(PERIOD_COLUMN)).orderBy(sort_key)
    return F.last(value).over(month_window.rangeBetween(-101, -100))


def running_total(value: Column | str, by: Sequence[str], reset_key: Column) -> Column:
    """Return the cumulative sum per group and ``reset_key``; null until the first non-null value."""
    return F.sum(value).over(Window.partitionBy(*by, reset_key).orderBy(PERIOD_COLUMN))
