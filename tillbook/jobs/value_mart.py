"""Update the customer value mart incrementally, and write snapshot diffs for downstream use."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import EXACT_AMOUNT
from tillbook.operators.batches import compute_batch_boundaries
from tillbook.operators.joins import get_distinct_keys
from tillbook.plans.customers import (
    RECENCY_DATE,
    compute_customer_totals_as_of,
    compute_lifetime_values,
    compute_order_totals,
    with_profile,
)
from tillbook.plans.scoring import assign_tiers
from tillbook.sources.tables import Shop, read_shop
from tillbook.sources.totals import RunningTotals
from tillbook.workspace import resolve_output_folder, short_lived_scratch, stage, store

PREVIOUS_MONTH_END = date(2024, 11, 30)


class ValueMart:
    """The value mart, stored as unrounded totals to avoid accumulating rounding errors.

    A batch's id is the highest ``item_id`` it covers. The last applied batch id is therefore a
    high-water mark, used to resume processing and to skip lines that were already merged.
    """

    def __init__(self, shop: Shop, path: str):
        self._shop = shop
        self._totals = RunningTotals(
            shop.spark,
            path,
            key="customer_id bigint",
            figures=(
                f"amount {EXACT_AMOUNT}, priced_lines bigint, "
                "first_order_date date, last_order_date date"
            ),
            combine={"first_order_date": F.min, "last_order_date": F.max},
            dated_by=F.col("first_order_date"),
        )

    def backlog(self) -> DataFrame:
        """Return the order lines after the last applied batch."""
        watermark = self._totals.last_batch()
        items = self._shop.items
        return (
            items if watermark is None else items.filter(F.col("item_id") > watermark)
        )

    def merge(self, lines: DataFrame, last_item_id: int) -> None:
        """Add lines up to ``last_item_id`` to the customer totals, skipping any already merged.

        Batches may overlap or be replayed, as long as they leave no gaps.
        """
        watermark = self._totals.last_batch()
        if watermark is not None:
            if last_item_id <= watermark:
                return
            lines = lines.filter(F.col("item_id") > watermark)
        order_totals = compute_order_totals(
            lines.filter(F.col("item_id") <= last_item_id)
        )
        orders = self._shop.orders.select(
            "order_id",
            "customer_id",
            F.col("order_date").alias("first_order_date"),
            F.col("order_date").alias("last_order_date"),
        )
        with short_lived_scratch():
            order_totals = stage(order_totals)
            orders = orders.join(
                get_distinct_keys(order_totals, "order_id"), "order_id", "left_semi"
            )
            self._totals.add(order_totals.join(orders, "order_id"), batch=last_item_id)

    def read(self) -> DataFrame:
        return compute_lifetime_values(
            with_profile(self._totals.read(), self._shop.customers)
        )


def find_changed_customers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two tier marts, returning the changed customers with their old and new values."""
    metrics = ["total_orders", "total_revenue", "clv_estimate"]

    def select_for_diff(mart: DataFrame, side: str) -> DataFrame:
        tier = F.col("clv_tier").alias(f"{side}_clv_tier")
        return mart.select("customer_id", F.struct(*metrics).alias(side), tier)

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
        .when(F.col("old_clv_tier") != F.col("new_clv_tier"), "tier_only")
    )
    values = [
        F.col(side)[col].alias(f"{side}_{col}")
        for col in metrics
        for side in ("old", "new")
    ]
    return (
        select_for_diff(old, "old")
        .join(select_for_diff(new, "new"), "customer_id", "full")
        .select(
            "customer_id",
            change_type.alias("change"),
            *values,
            "old_clv_tier",
            "new_clv_tier",
        )
        .dropna(subset="change")
    )


def customer_clv_incremental(
    spark: SparkSession, source: str, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Merge unprocessed order lines into the stored value mart in batches, and return the mart.

    Each batch resumes from the stored state, as it would after a restart. The first batch is
    replayed at the end to simulate redelivery after a feed loses its offset.
    """
    mart = ValueMart(
        read_shop(spark, source), f"{resolve_output_folder(spark, output)}/customer_clv"
    )
    backlog = mart.backlog()
    boundaries = compute_batch_boundaries(backlog, F.col("item_id"), n_batches)
    for last_item_id in boundaries:
        mart.merge(mart.backlog(), last_item_id)
    if boundaries:
        mart.merge(backlog, boundaries[0])
    return mart.read()


def clv_snapshot_diff(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    old_date: date = PREVIOUS_MONTH_END,
    new_date: date = RECENCY_DATE,
) -> DataFrame:
    """Write tier mart snapshots as of two dates, and a diff of the customers who changed."""
    folder = resolve_output_folder(spark, output)
    totals = stage(
        compute_customer_totals_as_of(read_shop(spark, source), [old_date, new_date])
    )
    tiers = assign_tiers(compute_lifetime_values(totals, by=["as_of"]), by=["as_of"])
    old, new = (
        store(
            tiers.filter(F.col("as_of") == day).drop("as_of"),
            f"{folder}/clv_tiers_{day:%Y%m%d}",
        )
        for day in (old_date, new_date)
    )
    return store(
        find_changed_customers(old, new), f"{folder}/clv_changes_{new_date:%Y%m%d}"
    )
