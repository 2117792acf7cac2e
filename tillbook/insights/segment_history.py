"""Point-in-time RFM segment snapshots and segment transitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, null_to_zero
from tillbook.plans.customers import (
    RECENCY_DATE,
    compute_customer_totals_as_of,
    compute_rfm_values,
)
from tillbook.plans.scoring import assign_segments
from tillbook.report.calendar import REPORT_CALENDAR
from tillbook.sources.stored import PartitionedTable
from tillbook.sources.tables import Shop, read_shop
from tillbook.workspace import resolve_output_folder, stage

PREVIOUS_YEAR_END = date(2023, 12, 31)
QUARTER_ENDS = tuple(REPORT_CALENDAR.quarter_ends)


def compute_segments_as_of(shop: Shop, dates: Sequence[date]) -> DataFrame:
    """Compute RFM segments on each ``as_of`` date for customers with a purchase by that date.

    All dates share one scan of the order lines and one quartile computation.
    """
    rfm = compute_rfm_values(
        compute_customer_totals_as_of(shop, dates), F.col("as_of"), by=["as_of"]
    )
    return assign_segments(stage(rfm.drop("customer_name", "segment")), by=["as_of"])


def count_segment_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the customers in ``after`` by their previous and current segment."""

    def select_with_prefix(scored: DataFrame, prefix: str) -> DataFrame:
        return scored.select(
            "customer_id",
            F.coalesce("rfm_segment", F.lit("Unscored")).alias(f"{prefix}_segment"),
            F.col("monetary").alias(f"{prefix}_monetary"),
        )

    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        select_with_prefix(after, "to")
        .join(select_with_prefix(before, "from"), "customer_id", "left")
        .fillna({"from_segment": "New"})
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            money_sum(
                null_to_zero("to_monetary") - null_to_zero("from_monetary")
            ).alias("monetary_change"),
        )
        .withColumn("share_pct", 100 * F.col("customers") / from_segment_total)
        .select(
            "from_segment", "to_segment", "customers", "share_pct", "monetary_change"
        )
    )


def rfm_quarterly_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dates: Sequence[date] = QUARTER_ENDS,
) -> DataFrame:
    """Write quarter-end RFM snapshots, overwriting only the partitions for ``dates``."""
    scored = compute_segments_as_of(read_shop(spark, source), dates)
    path = f"{resolve_output_folder(spark, output)}/rfm_history"
    history = PartitionedTable(spark, path, scored.schema, "as_of")
    history.replace(scored, {day.isoformat() for day in dates})
    return history.read()


def rfm_segment_migration(
    spark: SparkSession,
    source: str,
    start: date = PREVIOUS_YEAR_END,
    end: date = RECENCY_DATE,
) -> DataFrame:
    """Report segment transitions and customer spend between ``start`` and ``end``."""
    scored = compute_segments_as_of(read_shop(spark, source), [start, end])
    return count_segment_transitions(
        *(scored.filter(F.col("as_of") == day) for day in (start, end))
    )
