"""Ordered window functions over a whole table, or over groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.joins import join_null_safe
from tillbook.workspace import stage

RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RangeWindow:
    """A window partitioned on the ``by`` columns and sorted ascending on the ``order_by`` keys.

    A standard window sends each group to one task. Instead, :meth:`split` range-partitions the
    rows evenly, regardless of group boundaries. The other methods take those rows, or any subset
    of them, compute within each range, and carry one aggregate across each range boundary inside
    a group. There are fewer boundaries than shuffle partitions, which bounds the broadcast size.
    """

    order_by: Sequence[str | Column]
    by: Sequence[str] = ()

    @property
    def within_range(self) -> WindowSpec:
        return Window.partitionBy(RANGE_COLUMN, *self.by).orderBy(*self.order_by)

    @property
    def so_far_in_range(self) -> WindowSpec:
        return self.within_range.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def across_ranges(self) -> WindowSpec:
        """A window over aggregates that have one row per range and group."""
        return Window.partitionBy(*self.by).orderBy(RANGE_COLUMN)

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition and add a range ID. The result is staged because boundaries are sampled."""
        partitioned = df.repartitionByRange(*self.by, *self.order_by)
        return stage(partitioned.withColumn(RANGE_COLUMN, F.spark_partition_id()))

    def running_sums(
        self, partitioned: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add the cumulative sum of each non-null amount per group, including the current row."""
        preceding_ranges = self.across_ranges.rowsBetween(Window.unboundedPreceding, -1)
        with_offsets = self._carry(
            partitioned,
            summaries={name: F.sum(amount) for name, amount in amounts.items()},
            handed_over={name: F.sum(name).over(preceding_ranges) for name in amounts},
        )
        return with_offsets.withColumns(
            {
                name: F.coalesce(name, F.lit(0))
                + F.sum(amount).over(self.so_far_in_range)
                for name, amount in amounts.items()
            }
        )

    def lag(self, partitioned: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the value from the group's previous row."""
        return self._neighbour(partitioned, name, value, shift=F.lag, nearest=F.max_by)

    def lead(self, partitioned: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the value from the group's next row."""
        return self._neighbour(partitioned, name, value, shift=F.lead, nearest=F.min_by)

    def _neighbour(
        self,
        partitioned: DataFrame,
        name: str,
        value: Column,
        shift: Callable,
        nearest: Callable,
    ) -> DataFrame:
        # Wrap in a struct to distinguish a null value from a missing adjacent row.
        wrapped = F.struct(value.alias("value"))
        with_boundary_values = self._carry(
            partitioned,
            summaries={name: nearest(wrapped, F.struct(*self.order_by))},
            handed_over={name: shift(name).over(self.across_ranges)},
        )
        neighbour = F.coalesce(shift(wrapped).over(self.within_range), name)
        return with_boundary_values.withColumn(name, neighbour["value"])

    def _carry(
        self,
        partitioned: DataFrame,
        summaries: Mapping[str, Column],
        handed_over: Mapping[str, Column],
    ) -> DataFrame:
        boundary_values = (
            partitioned.groupBy(RANGE_COLUMN, *self.by)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .withColumns(dict(handed_over))
            .dropna(how="all", subset=list(handed_over))
        )
        return join_null_safe(
            partitioned, F.broadcast(boundary_values), [RANGE_COLUMN, *self.by], "left"
        )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Number all rows from 1 in ascending order, without shuffling them to a single partition."""
    window = RangeWindow(order_by)
    return window.running_sums(window.split(df), {name: F.lit(1)}).drop(RANGE_COLUMN)
