"""Top-N per group operators.

Both operators filter on ``row_number``, a limit that Spark applies to each partition both
before and after the shuffle. A task therefore receives only a few rows per group and partition,
regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, n: int, by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank`` column."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def summarize_top_names(
    df: DataFrame, name_col: str, amount: Column, n: int, by: Sequence[str]
) -> DataFrame:
    """Aggregate the top ``n`` names by total amount in each group, including ties.

    Returns ``by``, ``top_amount``, ``n_names``, ``first_name`` (the first selected name in code
    point order) and ``total_amount`` (for the whole group). Names with equal amounts are grouped
    into one level before ranking, so even millions of tied names produce a single row.
    """
    name_totals = (
        df.groupBy(*by, F.col(name_col).alias("_name"))
        .agg(F.sum(amount).alias("_amount"))
        # Unlike grouping sets, this avoids another shuffle if rows are already partitioned by group.
        .withColumn("_is_total", F.explode(F.lit([True, False])))
        .withColumn("_level", F.when(~F.col("_is_total"), F.col("_amount")))
    )
    levels = name_totals.groupBy(*by, "_is_total", "_level").agg(
        F.sum("_amount").alias("_amount"),
        F.count("*").alias("_names"),
        F.min("_name").alias("_name"),
    )
    top_levels = top_n_per_group(
        levels, n + 1, by, [F.desc("_is_total"), F.desc("_level")]
    )

    is_level = ~F.col("_is_total")
    cumulative_window = Window.partitionBy(*by).orderBy("rank")
    n_names_above = F.sum(F.when(is_level, F.col("_names"))).over(
        cumulative_window
    ) - F.col("_names")
    is_selected = F.col("_kept")
    return (
        top_levels.withColumn("_kept", is_level & (n_names_above < n))
        .groupBy(*by)
        .agg(
            F.sum(F.when(is_selected, F.col("_amount"))).alias("top_amount"),
            F.sum(F.when(is_selected, F.col("_names"))).alias("n_names"),
            F.min(F.when(is_selected, F.col("_name"))).alias("first_name"),
            F.max(F.when(~is_level, F.col("_amount"))).alias("total_amount"),
        )
    )
