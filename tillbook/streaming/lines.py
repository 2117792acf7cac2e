"""Streaming jobs that maintain the sales fact table and daily totals from order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_AMOUNT, to_money
from tillbook.insights.reconciliation import KEPT, with_outcome
from tillbook.operators.frames import union_all
from tillbook.operators.joins import get_distinct_keys, split_by_keys
from tillbook.plans.cleaning import (
    LINE_COLUMNS,
    filter_valid_lines,
    build_standardized_fact,
)
from tillbook.plans.performance import sales_by_order
from tillbook.schemas import ITEMS
from tillbook.sources.stored import AppendTable
from tillbook.sources.tables import Shop, read_shop
from tillbook.sources.totals import RunningTotals
from tillbook.streaming.job import StreamingJob
from tillbook.workspace import resolve_output_folder


class StreamingSalesFact(StreamingJob):
    """Appends valid lines to the fact table and quarantines invalid ones with a rejection reason.

    Lines are deduplicated across all batches against the fact table itself, so the stream keeps
    no per-line state. Columns that require a median or percentile over the full dataset are
    omitted.
    """

    inputs = (ITEMS,)

    _FACT_SCHEMA = """
        order_id string, product_id string, quantity int, selling_price decimal(10,2),
        discount decimal(4,2), order_date date, month_year string, region string,
        customer_id bigint, segment string, category string, revenue decimal(20,2),
        total_cost decimal(20,2), profit decimal(20,2), is_returned int"""

    def __init__(self, spark: SparkSession, folder: str, shop: Shop):
        super().__init__(spark, folder)
        self._shop = shop
        self._fact = AppendTable(spark, f"{folder}/fact", self._FACT_SCHEMA)
        quarantine_schema = f"{ITEMS.schema}, outcome string"
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", quarantine_schema)

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def prepare_batch(self, batch_df: DataFrame) -> DataFrame:
        distinct_lines = batch_df.select(*LINE_COLUMNS).distinct()
        return union_all(
            [distinct_lines.withColumn("is_first_copy", F.lit(True)), batch_df]
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        shop = self._shop.behind(batch_df)
        incremental_shop = shop._replace(
            items=self._not_stored(batch_df.filter("is_first_copy"))
        )
        self._fact.append(
            filter_valid_lines(build_standardized_fact(incremental_shop)), batch_id
        )

        classified_lines = with_outcome(
            batch_df.filter(F.col("is_first_copy").isNull()), shop
        )
        self.quarantine.append(
            classified_lines.filter(F.col("outcome") != KEPT), batch_id
        )

    def result(self) -> DataFrame:
        return self._fact.read()

    def _not_stored(self, lines: DataFrame) -> DataFrame:
        """Return the lines that are not yet in the fact table.

        Stored lines have no null join keys, so the anti join does not need to be null-safe.
        """
        if not self._fact.batches():
            return lines
        stored_lines = self._fact.read().withColumnRenamed(
            "selling_price", "unit_price"
        )
        candidate_lines, _ = split_by_keys(stored_lines, lines, "order_id")
        return lines.join(candidate_lines, LINE_COLUMNS, "left_anti")


class StreamingDailyRevenue(StreamingJob):
    """Aggregates lines into running totals by order date, with no cutoff for late data."""

    inputs = (ITEMS,)

    def __init__(self, spark: SparkSession, folder: str, shop: Shop):
        super().__init__(spark, folder)
        self._shop = shop
        metrics_schema = f"units bigint, net {EXACT_AMOUNT}, gain {EXACT_AMOUNT}"
        self._days = RunningTotals(
            spark, f"{folder}/days", "order_date date", metrics_schema
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select(*LINE_COLUMNS)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        products = self._shop.products.join(
            get_distinct_keys(batch_df, "product_id"), "product_id", "left_semi"
        )
        orders = self._shop.orders.join(
            get_distinct_keys(batch_df, "order_id"), "order_id", "left_semi"
        )
        order_dates = orders.select("order_id", "order_date")
        self._days.add(
            sales_by_order(batch_df, products).join(order_dates, "order_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self._days.read().select(
            "order_date",
            "total_orders",
            F.col("units").alias("total_units_sold"),
            to_money(F.col("net")).alias("total_revenue"),
            to_money(F.col("gain")).alias("total_profit"),
        )


def stream_sales_fact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream order lines into a cleaned fact table, writing each valid line exactly once."""
    folder = f"{resolve_output_folder(spark, output)}/live_sales_fact"
    return StreamingSalesFact(spark, folder, read_shop(spark, source)).backfill(source)


def stream_daily_revenue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream order lines into daily totals of orders, units, revenue and profit."""
    folder = f"{resolve_output_folder(spark, output)}/live_daily_revenue"
    return StreamingDailyRevenue(spark, folder, read_shop(spark, source)).backfill(
        source
    )
