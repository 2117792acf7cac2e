"""Exact quantiles for columns of any cardinality.

Spark's exact ``percentile`` gathers every distinct value in one task. This module counts each
value first, range-partitions the counts, and searches only the ranges that contain a target
position. Only the values at those positions are collected to the driver.

A *series* is one column within one group, keyed by the column name and the group's values.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.operators.joins import join_null_safe
from tillbook.operators.ranges import RANGE_COLUMN, RangeWindow

QUARTILES = (Decimal("0.25"), Decimal("0.5"), Decimal("0.75"))


class _OrderStatistics(NamedTuple):
    """The size of a series and its values at selected zero-based positions in sort order."""

    size: int
    values: dict[int, Any]

    def below(self, probability: Decimal) -> Any:
        return self.values[math.floor((self.size - 1) * probability)]

    def above(self, probability: Decimal) -> Any:
        return self.values[math.ceil((self.size - 1) * probability)]

    def interpolated(self, probability: Decimal) -> Decimal:
        lower = Decimal(self.below(probability))
        upper = Decimal(self.above(probability))
        return lower + (upper - lower) * ((self.size - 1) * probability % 1)


def exact_quantiles(
    df: DataFrame, probabilities: Mapping[str, Decimal], weight: str | None = None
) -> dict[str, Decimal | None]:
    """Compute one linearly interpolated quantile per named numeric column in a single scan.

    Nulls are ignored, and a column with no values yields ``None``. ``weight`` optionally names a
    column of frequency weights.
    """
    stats = _find_order_statistics(
        df, list(probabilities), list(probabilities.values()), weight=weight
    )
    quantiles = {
        name: series.interpolated(probabilities[name])
        for (name,), series in stats.items()
    }
    return dict.fromkeys(probabilities) | quantiles


def with_quartiles(
    df: DataFrame,
    keys: Mapping[str, Column],
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Add a quartile column per named key: 1 plus the number of quartile edges strictly below it.

    Equal keys share a quartile and null keys yield null. Struct keys are compared field by
    field. Duplicate edges leave a quartile empty, or raise if ``strict``. Edges are computed
    per ``by`` group, so ``by`` must have low cardinality, such as a list of snapshot dates.
    ``df`` is read twice, so stage it if it is expensive to compute.
    """
    df = df.withColumns(dict(keys))
    key_types = dict(df.dtypes)
    probabilities = (Decimal(0), *QUARTILES, Decimal(1)) if strict else QUARTILES
    edges_per_group = defaultdict(list)
    for (name, *group), series in _find_order_statistics(
        df, list(keys), probabilities, by
    ).items():
        if strict and any(
            series.below(a) == series.above(b) for a, b in pairwise(probabilities)
        ):
            raise ValueError(f"two quartile edges of {name} coincide")
        # No key lies between an interpolated edge and the key below it, so use that key as the edge.
        edges = [_typed_literal(series.below(q), key_types[name]) for q in QUARTILES]
        edges_per_group[name].append(F.when(_matches_group(by, group), F.array(*edges)))

    for name in keys:
        null_edges = F.lit(None).cast(f"array<{key_types[name]}>")
        n_edges_below = sum(
            (F.col(name) > F.col("_edges")[i]).cast("int")
            for i in range(len(QUARTILES))
        )
        df = df.withColumn("_edges", F.coalesce(*edges_per_group[name], null_edges))
        df = df.withColumn(name, 1 + n_edges_below)
    return df.drop("_edges")


def _find_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Decimal],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> dict[tuple, _OrderStatistics]:
    """Return the order statistics on either side of each quantile, keyed by series."""
    window = RangeWindow(order_by=columns, by=["_column", *by])
    counts = window.split(_value_counts(df, columns, by, weight))

    # This collects one row per series, plus one for each range boundary.
    range_sizes = defaultdict(dict)
    for *series_key, range_id, size in (
        counts.groupBy(*window.by, RANGE_COLUMN).sum("_count").collect()
    ):
        range_sizes[tuple(series_key)][range_id] = size
    if not range_sizes:
        return {}

    targets = [
        dict(zip(window.by, series_key, strict=True)) | target
        for series_key, sizes in range_sizes.items()
        for target in _locate_quantile_positions(probabilities, sizes)
    ]
    stats = {
        series_key: _OrderStatistics(sum(sizes.values()), {})
        for series_key, sizes in range_sizes.items()
    }
    for row in _get_rows_at_positions(counts, window, targets).collect():
        series_key = tuple(row[column] for column in window.by)
        stats[series_key].values[row["_position"]] = row[row["_column"]]
    return stats


def _value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], weight: str | None
) -> DataFrame:
    """Count each non-null value per series. The other value columns are null in each row."""
    source_column = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in columns)
    )
    return (
        df.groupingSets([[*by, name] for name in columns], *by, *columns)
        .agg(F.sum(weight or F.lit(1)).alias("_count"))
        .withColumn("_column", source_column)
        .dropna(subset="_column")
    )


def _locate_quantile_positions(
    probabilities: Sequence[Decimal], range_sizes: Mapping[int, int]
) -> Iterator[dict]:
    """Yield the range ID and offset of each position adjacent to a quantile in one series."""
    range_ids = sorted(range_sizes)
    *starts, size = accumulate(
        (range_sizes[range_id] for range_id in range_ids), initial=0
    )
    exact_positions = [(size - 1) * probability for probability in probabilities]
    for position in {
        *map(math.floor, exact_positions),
        *map(math.ceil, exact_positions),
    }:
        index = bisect_right(starts, position) - 1
        yield {
            "_position": position,
            RANGE_COLUMN: range_ids[index],
            "_offset": position - starts[index],
        }


def _get_rows_at_positions(
    counts: DataFrame, window: RangeWindow, targets: list[dict]
) -> DataFrame:
    """Return the value-count row covering each target position, sorting only the relevant ranges."""
    targets_df = F.broadcast(
        counts.sparkSession.createDataFrame(pa.Table.from_pylist(targets))
    )
    candidates = counts.filter(
        F.col(RANGE_COLUMN).isin({target[RANGE_COLUMN] for target in targets})
    )
    cumulative_counts = candidates.withColumn(
        "_end", F.sum("_count").over(window.so_far_in_range)
    )
    covers_offset = F.col("_offset").between(
        F.col("_end") - F.col("_count"), F.col("_end") - 1
    )
    return join_null_safe(
        cumulative_counts, targets_df, [RANGE_COLUMN, *window.by]
    ).filter(covers_offset)


def _typed_literal(value: Any, data_type: str) -> Column:
    literal = F.struct(*map(F.lit, value)) if isinstance(value, Row) else F.lit(value)
    return literal.cast(data_type)


def _matches_group(by: Sequence[str], values: Sequence) -> Column:
    condition = F.lit(True)
    for name, value in zip(by, values, strict=True):
        condition &= F.col(name).eqNullSafe(value)
    return condition
