"""Incremental fact table maintenance for order changes and late-arriving returns.

The fact table is partitioned by order month, and only partitions with changed rows are rewritten.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label
from tillbook.functions.money import money_sum, null_to_zero
from tillbook.jobs.orders import is_delete, get_latest_changes
from tillbook.operators.frames import union_all
from tillbook.operators.joins import (
    prefiltered_semi_join,
    split_by_keys,
    with_match_flag,
)
from tillbook.plans.cleaning import clean_fact
from tillbook.plans.fact import RETURNED, build_raw_fact
from tillbook.schemas import ORDER_UPDATES, ORDERS
from tillbook.sources.snapshots import SNAPSHOT_SCHEMAS
from tillbook.sources.stored import PartitionedTable
from tillbook.sources.tables import Shop, read_shop, read_table
from tillbook.workspace import resolve_output_folder, short_lived_scratch, stage, store

MONTH_COLUMN = "month_year"
MID_YEAR = date(2024, 6, 30)


class MergedReturns(NamedTuple):
    changed_orders: DataFrame
    unmatched_returns: DataFrame


def open_fact_table(initial_rows: DataFrame, path: str) -> PartitionedTable:
    """Open the fact table at ``path``, populating it with ``initial_rows`` if it is new."""
    spark = initial_rows.sparkSession
    table = PartitionedTable(
        spark, path, initial_rows.schema, MONTH_COLUMN, gather=False
    )
    if not table.batches():
        table.replace(initial_rows)
    return table


def build_monthly_raw_fact(shop: Shop) -> DataFrame:
    return build_raw_fact(shop).withColumn(MONTH_COLUMN, month_label("order_date"))


def restate_fact(table: PartitionedTable, shop: Shop, changes: DataFrame) -> DataFrame:
    """Rebuild fact rows for the orders in a change log and return the affected months and orders.

    The log must include the latest change for every order it references. Rebuilt rows are compared
    with the stored rows, so no-op or replayed changes do not rewrite any partitions.
    """
    latest_changes = stage(get_latest_changes(changes))
    orders = latest_changes.filter(~is_delete()).select(*ORDERS.columns)
    items = prefiltered_semi_join(shop.items, orders, "order_id")
    customers = prefiltered_semi_join(shop.customers, orders, "customer_id")
    new_rows = stage(
        build_monthly_raw_fact(
            shop._replace(customers=customers, orders=orders, items=items)
        )
    )

    # Scan only order_id across the table to find the partitions that must be read in full.
    matched_months = table.partitions_of(
        prefiltered_semi_join(table.read(), latest_changes, "order_id")
    )
    old_rows = prefiltered_semi_join(
        table.read(matched_months), latest_changes, "order_id"
    )
    affected = stage(
        _symmetric_difference(old_rows, new_rows)
        .select(MONTH_COLUMN, "order_id")
        .distinct()
    )

    affected_months = table.partitions_of(affected)
    candidates, unchanged_rows = split_by_keys(
        table.read(affected_months), latest_changes, "order_id"
    )
    unmatched_candidates = candidates.join(latest_changes, "order_id", "left_anti")
    table.replace(
        union_all([unchanged_rows, unmatched_candidates, new_rows]), affected_months
    )
    return affected


def _symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between ``old`` and ``new``."""
    signed = old.withColumn("surplus", F.lit(-1)).unionByName(
        new.withColumn("surplus", F.lit(1))
    )
    count_diffs = signed.groupBy(*new.columns).agg(F.sum("surplus").alias("surplus"))
    return count_diffs.filter(F.col("surplus") != 0)


def merge_returns(table: PartitionedTable, returns: DataFrame) -> MergedReturns:
    """Merge new returns into the cleaned fact table by marking matching orders as returned."""
    return_counts = stage(
        returns.groupBy("order_id").agg(F.count("*").alias("n_returns"))
    )
    return_candidates, _ = split_by_keys(table.read(), return_counts, "order_id")
    matched = stage(
        return_candidates.join(return_counts, "order_id")
        .groupBy("order_id", "order_date", MONTH_COLUMN, "is_returned", "n_returns")
        .agg(F.count("*").alias("n_lines"), money_sum("revenue").alias("revenue"))
    )
    changed = matched.filter(F.col("is_returned") == 0)

    affected_months = table.partitions_of(changed)
    is_newly_returned = F.col("came_back")
    candidates, unchanged_rows = split_by_keys(
        table.read(affected_months), changed, "order_id"
    )
    updated_rows = with_match_flag(
        candidates, changed, "order_id", "came_back"
    ).withColumns(
        {
            "order_status": F.when(is_newly_returned, RETURNED).otherwise(
                F.col("order_status")
            ),
            "is_returned": F.when(is_newly_returned, 1).otherwise(F.col("is_returned")),
        }
    )
    table.replace(union_all([unchanged_rows, updated_rows]), affected_months)
    return MergedReturns(
        changed_orders=changed.select(
            "order_id", "order_date", "n_lines", "revenue", "n_returns"
        ),
        unmatched_returns=returns.join(matched, "order_id", "left_anti").select(
            *returns.columns
        ),
    )


def sales_fact_restatement(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the order change log to the fact table and compare monthly totals before and after."""
    shop = read_shop(spark, source)
    table = open_fact_table(
        build_monthly_raw_fact(shop),
        f"{resolve_output_folder(spark, output)}/sales_fact",
    )
    before = table.read()
    affected = restate_fact(table, shop, read_table(spark, source, ORDER_UPDATES))

    def aggregate_by_month(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy(MONTH_COLUMN).agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.sum("revenue").alias(f"revenue_{suffix}"),
        )

    combined = union_all(
        [
            aggregate_by_month(before, "before"),
            aggregate_by_month(table.read(), "after"),
            affected,
        ]
    )
    return combined.groupBy(MONTH_COLUMN).agg(
        *(
            null_to_zero(F.sum(name)).alias(name)
            for name in ("rows_before", "rows_after")
        ),
        *(money_sum(name).alias(name) for name in ("revenue_before", "revenue_after")),
        F.count("order_id").alias("orders_changed"),
    )


def late_returns_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff_date: date = MID_YEAR,
) -> DataFrame:
    """Merge late-arriving returns into the cleaned fact table and return the changed orders.

    If the table is new, it is first built using the returns dated on or before ``cutoff_date``.
    """
    shop = read_shop(spark, source)
    folder = resolve_output_folder(spark, output)
    is_within_cutoff = (F.col("return_date") <= cutoff_date).eqNullSafe(True)
    schema = SNAPSHOT_SCHEMAS["sales_fact"]
    table = PartitionedTable(
        spark, f"{folder}/clean_sales_fact", schema, MONTH_COLUMN, gather=False
    )
    if not table.batches():
        with short_lived_scratch():
            table.replace(
                clean_fact(shop._replace(returns=shop.returns.filter(is_within_cutoff)))
            )

    merged = merge_returns(table, shop.returns.filter(~is_within_cutoff))
    store(merged.unmatched_returns, f"{folder}/quarantine/unmatched_returns")
    return merged.changed_orders
