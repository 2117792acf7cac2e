"""Exact decimal arithmetic for monetary amounts.

Amounts stay decimal and are only rounded for output. The line amount expressions read the
columns ``quantity``, ``unit_price``, ``discount`` and ``cost_price``.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
EXACT_AMOUNT = "decimal(28,4)"


def net_price() -> Column:
    """Return the unit price after discount."""
    return F.col("unit_price") * (1 - F.col("discount"))


def gross_amount() -> Column:
    """Return the line amount before discount."""
    return F.col("quantity") * F.col("unit_price")


def net_amount() -> Column:
    """Return the line amount after discount."""
    return F.col("quantity") * net_price()


def profit_amount() -> Column:
    """Return the line profit: net amount minus cost."""
    return F.col("quantity") * (net_price() - F.col("cost_price"))


def markup_pct() -> Column:
    """Return unit profit as a percentage of cost, to two decimal places; null if cost is zero.

    The quotient has enough decimal places that, with a divisor of up to ten digits, rounding it
    cannot introduce a double-rounding error.
    """
    return to_money(
        F.try_divide(100 * (net_price() - F.col("cost_price")), F.col("cost_price"))
    )


def to_money(amount: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return amount.cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum at full precision and round once; null if there are no non-null values."""
    return to_money(F.sum(amount))


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def money_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two totals and round once to two decimal places; null if the divisor is zero.

    Spark rounds the quotient of high-precision decimals to a reduced scale, so double rounding
    would turn 12.3449996 into 12.35. Subtracting the remainder first truncates the quotient to
    three decimal places, which never moves it across a rounding boundary.
    """
    dividend = dividend.cast(EXACT_AMOUNT)
    divisor = divisor.cast(EXACT_AMOUNT)
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal("0.001")))
    return to_money(F.try_divide(dividend - remainder, divisor))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded ratio, or 0 if an operand is null or the divisor is zero."""
    return F.coalesce(
        F.try_divide(dividend.cast("double"), divisor.cast("double")), F.lit(0.0)
    )


def pct_or_zero(part: Column, total: Column) -> Column:
    """Return :func:`ratio_or_zero` as a percentage."""
    return ratio_or_zero(100 * part, total)


def growth_pct(current: Column, prior: Column) -> Column:
    """Return the percentage change over the signed prior value. A null ``current`` counts as 0."""
    return pct_or_zero(null_to_zero(current) - prior, prior)
