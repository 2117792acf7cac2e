"""Approximate metrics from mergeable sketches, for when exact aggregation is too expensive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_periods
from tillbook.functions.labels import clv_tier
from tillbook.functions.money import money_sum, null_to_zero, to_money
from tillbook.operators.frames import union_all
from tillbook.operators.periods import PERIOD_COLUMN, generate_periods
from tillbook.plans.cleaning import read_report_fact
from tillbook.plans.customers import customer_clv
from tillbook.report.calendar import REPORT_CALENDAR, Calendar
from tillbook.schemas import ITEMS, ORDERS
from tillbook.sources.tables import read_table
from tillbook.workspace import resolve_output_folder, stage, store

# A HyperLogLog sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# The rank error of an approximate quantile is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000

ROLLING_WINDOWS = (30, 90, 365)

# Maximum number of intermediate groups when merging per-partition sketches.
SUMMARY_GROUPS = 1024


def daily_summaries(fact: DataFrame) -> DataFrame:
    """Aggregate exact revenue and HLL sketches of orders and customers by day and region."""
    return fact.groupBy("order_date", "region").agg(
        money_sum("revenue").alias("revenue"),
        # Hash the ID first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("order_id"), SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def roll_up_summaries(
    summaries: DataFrame, grains: tuple[str, ...] = ("month", "quarter", "year")
) -> DataFrame:
    """Roll up daily summaries to revenue and approximate distinct counts by period and region."""
    return (
        summaries.select("*", explode_periods(F.col("order_date"), grains))
        .groupBy("grain", PERIOD_COLUMN, "region")
        .agg(
            money_sum("revenue").alias("revenue"),
            _estimate_distinct_count("orders").alias("approx_orders"),
            _estimate_distinct_count("customers").alias("approx_customers"),
        )
    )


def estimate_rolling_customers(
    orders: DataFrame, calendar: Calendar, windows: tuple[int, ...] = ROLLING_WINDOWS
) -> DataFrame:
    """Estimate distinct customers over each trailing window for every calendar day.

    The first window also gets an exact order count.

    Days are partitioned into blocks of the window length, so any window is a suffix of one block
    plus a prefix of the next. Two cumulative sketch unions per block then cover all of its days,
    whereas a sliding frame would merge every sketch again for each day.
    """
    first_day = calendar.start - timedelta(days=max(windows) - 1)
    date_spine = generate_periods(
        orders.sparkSession, "day", first_day, calendar.end
    ).toDF("order_date")
    orders_in_range = orders.filter(
        F.col("order_date").between(first_day, calendar.end)
    )
    daily = (
        union_all([orders_in_range, date_spine])
        .groupBy(F.col("order_date").alias("day"))
        .agg(
            F.count("customer_id").alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
        .withColumn("length", F.explode(F.lit(list(windows))))
    )

    length = F.col("length")
    day_offset = F.datediff("day", F.lit(first_day))
    block_window = Window.partitionBy(length, F.floor(day_offset / length))

    def build_partial_aggregate(sort_order: Column, window_end: Column) -> Column:
        return F.struct(
            window_end.alias("calendar_date"),
            F.sum("orders").over(block_window.orderBy(sort_order)).alias("orders"),
            F.hll_union_agg("customers")
            .over(block_window.orderBy(sort_order))
            .alias("customers"),
        )

    prefix = build_partial_aggregate(F.asc("day"), F.col("day"))
    # A window that starts on a block boundary is fully covered by that block's prefix.
    suffix = build_partial_aggregate(
        F.desc("day"), F.when(day_offset % length > 0, F.date_add("day", length - 1))
    )
    return (
        daily.select(length, F.array(prefix, suffix).alias("parts"))
        .select(length, F.inline("parts"))
        .filter(calendar.contains("calendar_date"))
        .groupBy("calendar_date")
        .agg(
            F.sum(F.when(length == windows[0], F.col("orders"))).alias(
                f"orders_{windows[0]}d"
            ),
            *(
                _estimate_distinct_count(
                    F.when(length == days, F.col("customers"))
                ).alias(f"customers_{days}d")
                for days in windows
            ),
        )
    )


def assign_tiers_approximately(clv: DataFrame) -> DataFrame:
    """Assign CLV tiers by approximate quartiles, computed up front and included in every row."""
    clv = stage(
        clv.select("customer_id", null_to_zero("clv_estimate").alias("clv_estimate"))
    )
    value = F.col("clv_estimate")
    percentiles = (25, 50, 75)
    quartiles = F.percentile_approx(
        value, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    edge_values = clv.agg(quartiles).first()[0] or [None] * len(percentiles)
    edges = {
        f"edge_{p}": to_money(F.lit(edge))
        for p, edge in zip(percentiles, edge_values, strict=True)
    }
    quartile = 1 + sum((value > edge).cast("int") for edge in edges.values())
    return clv.withColumns({"clv_tier": clv_tier(quartile), **edges})


def estimate_margin_quantiles(fact: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p1, p50 and p99 line margin for each category."""
    margin = F.col("profit_margin_pct")
    percentiles = (1, 50, 99)
    estimates = F.percentile_approx(
        margin, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        fact.filter(margin.isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("n_lines"),
            F.max(margin).alias("max_margin"),
            *(
                estimates[index].alias(f"p{p:02d}")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_frequent_products(items: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find products on at least ``1 / inverse_support`` of all lines, using bounded memory.

    The first pass builds a bounded sketch per input partition, which cannot miss a heavy hitter
    (Misra and Gries, 1982). Sketches are merged in groups and then by product, so no single task
    receives them all. The second pass counts each candidate, with all other products in one bucket.
    """
    product_id = F.col("product_id")
    n_counters = 8 * inverse_support
    lines = items.select(product_id).dropna()
    top_products = (
        lines.withColumn("group", F.spark_partition_id() % SUMMARY_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k(product_id, {n_counters}, {n_counters})").alias(
                "summary"
            )
        )
        .select(F.inline("summary"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimate"))
        .orderBy(F.desc("estimate"))
    )
    candidates = [row.item for row in top_products.take(n_counters // 2)]
    return (
        lines.groupBy(
            F.when(product_id.isin(candidates), product_id).alias("product_id")
        )
        .agg(F.count("*").alias("approx_lines"))
        .withColumn("total_lines", F.sum("approx_lines").over(Window.partitionBy()))
        .filter(
            product_id.isNotNull()
            & (F.col("approx_lines") * inverse_support >= F.col("total_lines"))
        )
    )


def approx_distinct_kpis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    calendar: Calendar = REPORT_CALENDAR,
) -> DataFrame:
    """Write daily summaries and use them to estimate distinct orders and customers per period."""
    fact = read_report_fact(spark, source).filter(calendar.contains("order_date"))
    path = f"{resolve_output_folder(spark, output)}/daily_summaries"
    return roll_up_summaries(store(daily_summaries(fact), path))


def approx_rolling_customers(
    spark: SparkSession, source: str, calendar: Calendar = REPORT_CALENDAR
) -> DataFrame:
    """Estimate rolling 30-, 90- and 365-day distinct customer counts for each day."""
    return estimate_rolling_customers(read_table(spark, source, ORDERS), calendar)


def approx_clv_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Assign customer tiers by approximate lifetime value quartiles, avoiding a global sort."""
    return assign_tiers_approximately(customer_clv(spark, source))


def approx_margin_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate uncapped line margin quantiles per category to show where the margin cap applies."""
    return estimate_margin_quantiles(read_report_fact(spark, source))


def approx_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Find products that appear on at least 0.2% of all order lines, using bounded memory."""
    return find_frequent_products(read_table(spark, source, ITEMS))
