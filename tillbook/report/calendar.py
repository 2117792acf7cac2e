"""The report calendar, which defines the date range for all period comparisons."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.periods import PERIOD_COLUMN, generate_periods
from tillbook.schemas import ORDERS
from tillbook.sources.tables import read_table


@dataclass(frozen=True)
class Calendar:
    """A range of full years. Out-of-range sales count in totals but are not assigned a period."""

    first_year: int
    last_year: int

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    @property
    def start(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def end(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def quarter_ends(self) -> list[date]:
        ends = ((3, 31), (6, 30), (9, 30), (12, 31))
        return [date(year, month, day) for year in self.years for month, day in ends]

    def contains(self, date_col: str) -> Column:
        return F.col(date_col).between(self.start, self.end)

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: one row per day, with date parts and display labels."""
        day = F.col(PERIOD_COLUMN)
        return generate_periods(spark, "day", self.start, self.end).select(
            day.alias("calendar_date"),
            F.year(day).alias("year"),
            F.month(day).alias("month"),
            F.date_format(day, "MMM").alias("month_name"),
            F.date_format(day, "QQQ").alias("quarter"),
            F.date_format(day, "MMM yyyy").alias("month_year"),
        )


REPORT_CALENDAR = Calendar(2022, 2024)


def date_table(
    spark: SparkSession, source: str, calendar: Calendar = REPORT_CALENDAR
) -> DataFrame:
    """Return the date dimension with the order count for each day."""
    daily_order_counts = (
        read_table(spark, source, ORDERS)
        .filter(calendar.contains("order_date"))
        .groupBy(F.col("order_date").alias("calendar_date"))
        .agg(F.count("*").alias("n_orders"))
    )
    return (
        calendar.days(spark)
        .join(daily_order_counts, "calendar_date", "left")
        .fillna({"n_orders": 0})
    )
