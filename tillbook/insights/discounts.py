"""Impact of discounts on profitability and sales volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, pct_or_zero, to_money
from tillbook.plans.cleaning import read_report_fact


def aggregate_by_discount(fact: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, discount amount and profit by category and discount level."""
    gross_revenue = F.sum(F.col("quantity") * F.col("selling_price"))
    return fact.groupBy("category", "discount_pct").agg(
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        to_money(gross_revenue).alias("gross_revenue"),
        money_sum("revenue").alias("revenue"),
        to_money(gross_revenue - F.sum("revenue")).alias("discount_given"),
        money_sum("profit").alias("profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        pct_or_zero(F.sum("profit"), F.sum("revenue")).alias("margin_pct"),
    )


def regress_quantity_on_discount(fact: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each category.

    Discounts outside [0, 1) are excluded as free items or data entry errors. Constant columns are
    detected by comparing min and max, since the floating-point variance of equal values may be
    non-zero.
    """
    quantity = F.col("quantity")
    discount = F.col("discount")
    discount_varies = F.min(discount) < F.max(discount)
    quantity_is_constant = F.min(quantity) == F.max(quantity)
    slope = F.when(quantity_is_constant, 0.0).otherwise(
        F.regr_slope(quantity, discount)
    )
    return (
        fact.filter((discount >= 0) & (discount < 1))
        .groupBy("category")
        .agg(
            F.count("*").alias("n_lines"),
            F.when(discount_varies, F.regr_intercept(quantity, discount)).alias(
                "intercept"
            ),
            F.when(discount_varies, slope).alias("slope"),
            F.when(
                discount_varies & ~quantity_is_constant, F.regr_r2(quantity, discount)
            ).alias("r_squared"),
        )
    )


def discount_profitability(spark: SparkSession, source: str) -> DataFrame:
    """Report discount cost and margin by category and discount level to find loss-making levels."""
    return aggregate_by_discount(read_report_fact(spark, source))


def discount_response(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how line quantity changes with the discount rate for each category."""
    return regress_quantity_on_discount(read_report_fact(spark, source))
