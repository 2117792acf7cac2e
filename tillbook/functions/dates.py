"""Calendar arithmetic on date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERIOD_LENGTHS = {
    "day": "1 DAY",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}
GRAINS = tuple(_PERIOD_LENGTHS)


def period_length(grain: str) -> Column:
    """Return an interval of one day, month, quarter or year."""
    return F.expr(f"INTERVAL {_PERIOD_LENGTHS[grain]}")


def period_start(date_col: Column, grain: str) -> Column:
    """Truncate ``date_col`` to the first day of its period."""
    return date_col if grain == "day" else F.trunc(date_col, grain)


def period_end(start_date: Column, grain: str) -> Column:
    """Return the last day of the period that begins on ``start_date``."""
    return F.date_sub(start_date + period_length(grain), 1)


def explode_periods(date_col: Column, grains: tuple[str, ...]) -> Column:
    """Explode ``date_col`` into one (grain, period_start) row per grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(date_col, grain).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return F.date_format(date_col, "MMMM")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a sortable year-month string, such as ``2023-04``."""
    return F.date_format(date_col, "yyyy-MM")
