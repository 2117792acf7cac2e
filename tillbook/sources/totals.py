"""Stored aggregates that are updated incrementally, with an exact distinct order count."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.frames import union_all
from tillbook.operators.joins import join_null_safe
from tillbook.sources.stored import UpsertTable
from tillbook.workspace import short_lived_scratch, stage


class RunningTotals:
    """Running aggregates with one row per key, holding its metrics and ``total_orders``.

    ``key`` and ``figures`` are DDL strings that declare the key and metric columns. Metrics are
    summed unless ``combine`` specifies another aggregate, such as a minimum. Distinct counts are
    not additive, because an order may appear in several batches, so a ledger tracks the orders
    already counted. The ledger and the totals (rows with a null ``order_id``) share one table, so
    they are updated atomically.

    The ledger is partitioned by date, and a batch reads only the affected dates. ``dated_by`` is
    the date expression, which must never change for an entry; it defaults to the first key column.
    ``table_options`` are forwarded to :class:`UpsertTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        figures: str,
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        dated_by: Column | None = None,
        **table_options: int,
    ):
        self._key = StructType.fromDDL(key).names
        self._figures = ["total_orders", *StructType.fromDDL(figures).names]
        self._combine = combine or {}
        epoch_day = F.unix_date(F.col(self._key[0]) if dated_by is None else dated_by)
        # Use even partitions for the ledger and odd ones for totals to keep them in separate files.
        self._ledger_part = 2 * F.coalesce(epoch_day, F.lit(0))
        self._totals_part = F.xxhash64(*self._key).bitwiseOR(1)
        schema = f"{key}, order_id string, part bigint, total_orders bigint, {figures}"
        entry_key = [*self._key, "order_id"]
        self._table = UpsertTable(
            spark, path, schema, entry_key, F.col("part"), **table_options
        )

    def last_batch(self) -> int | None:
        return self._table.last_batch()

    def read(self) -> DataFrame:
        return self._table.read(F.col("order_id").isNull()).select(
            *self._key, *self._figures
        )

    def add(self, per_order_df: DataFrame, batch: int) -> None:
        """Merge one row of metrics per key and ``order_id``, unless the batch is committed."""
        if not self._table.has_applied(batch):
            with short_lived_scratch():
                self._table.upsert(self._changes(stage(per_order_df)), batch)

    def _changes(self, per_order_df: DataFrame) -> DataFrame:
        """Return the new ledger entries and the updated totals for every key in the batch."""
        entry_key = self._table.key
        is_total = F.col("order_id").isNull()
        entries_df = per_order_df.filter(~is_total).select(
            *entry_key, self._ledger_part.alias("part")
        )
        affected_keys_df = per_order_df.select(
            *self._key, self._totals_part.alias("part")
        )
        stored_df = stage(self._table.lookup(union_all([entries_df, affected_keys_df])))

        new_entries_df = join_null_safe(
            entries_df, stored_df.select(*entry_key), entry_key, "left_anti"
        )
        new_orders_df = new_entries_df.withColumn("total_orders", F.lit(1))
        agg_exprs = [
            self._combine.get(name, F.sum)(name).alias(name) for name in self._figures
        ]
        totals_df = (
            union_all([stored_df.filter(is_total), per_order_df, new_orders_df])
            .groupBy(*self._key)
            .agg(self._totals_part.alias("part"), *agg_exprs)
        )
        return union_all([new_entries_df, totals_df.fillna({"total_orders": 0})])
