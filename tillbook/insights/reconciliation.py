"""Reconciliation of reported revenue against the source order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, net_amount, null_to_zero, to_money
from tillbook.operators.frames import single_row_df, union_all
from tillbook.operators.joins import with_match_flag
from tillbook.plans.cleaning import LINE_COLUMNS, is_valid_line
from tillbook.sources.tables import Shop, read_shop

KEPT = "kept"
OUTCOMES = ["no_order", "no_customer", "no_product", "duplicate", "invalid", KEPT]


def with_outcome(lines: DataFrame, shop: Shop) -> DataFrame:
    """Add an ``outcome`` to each distinct line: ``kept``, or its first rejection reason."""
    orders = with_match_flag(shop.orders, shop.customers, "customer_id", "has_customer")
    outcome = (
        F.when(F.col("has_customer").isNull(), "no_order")
        .when(~F.col("has_customer"), "no_customer")
        .when(~F.col("has_product"), "no_product")
        .when(is_valid_line(to_money(net_amount())), KEPT)
        .otherwise("invalid")
    )
    return (
        with_match_flag(lines, shop.products, "product_id", "has_product")
        .join(orders.select("order_id", "has_customer"), "order_id", "left")
        .select(*lines.columns, outcome.alias("outcome"))
    )


def reconcile(shop: Shop) -> DataFrame:
    """Sum line counts and exact and rounded amounts by outcome, zero-filling missing outcomes."""
    distinct_lines = shop.items.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("copies"))

    def build_outcome_count(outcome: Column, n_lines: Column) -> Column:
        return F.struct(outcome.alias("outcome"), n_lines.cast("bigint").alias("n"))

    # Extra copies count as duplicates only if the first copy reaches the cleaning step.
    first_outcome = F.col("outcome")
    extra_outcome = F.when(first_outcome.isin("invalid", KEPT), "duplicate").otherwise(
        first_outcome
    )
    counts = F.array(
        build_outcome_count(first_outcome, F.lit(1)),
        build_outcome_count(extra_outcome, F.col("copies") - 1),
    )
    lines = with_outcome(distinct_lines, shop).select(
        F.inline(counts), net_amount().alias("net")
    )

    n_lines, net = F.col("n"), F.col("net")
    outcomes = single_row_df(lines.sparkSession).select(
        F.explode(F.lit(OUTCOMES)).alias("outcome")
    )
    return (
        union_all([lines.filter(n_lines > 0), outcomes])
        .groupBy("outcome")
        .agg(
            null_to_zero(F.sum(n_lines)).alias("n_lines"),
            null_to_zero(F.sum(n_lines * net))
            .cast("decimal(24,4)")
            .alias("net_amount"),
            null_to_zero(money_sum(n_lines * to_money(net))).alias("rounded_amount"),
        )
    )


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile all order lines with the report, grouping dropped lines by rejection reason."""
    return reconcile(read_shop(spark, source))
