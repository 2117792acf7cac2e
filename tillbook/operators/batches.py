"""Split a backlog into consecutive batches of roughly equal size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_batch_boundaries(
    df: DataFrame, position: Column, n_batches: int
) -> list[int]:
    """Return each batch's inclusive upper bound on the integer column ``position``.

    Returns fewer than ``n_batches`` bounds if there are too few distinct positions.
    """
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    approx_quantiles = F.percentile_approx(position, fractions, accuracy=100)
    quantiles, max_position = df.agg(approx_quantiles, F.max(position)).first()
    if max_position is None:
        return []
    return sorted(
        {bound for bound in quantiles[:-1] if bound < max_position} | {max_position}
    )


def batch_number(position: Column, boundaries: Sequence[int]) -> Column:
    """Return the zero-based batch index for ``position``. Nulls go to the first batch."""
    exceeds_bound = (
        F.coalesce(position > bound, F.lit(False)).cast("int")
        for bound in boundaries[:-1]
    )
    return sum(exceeds_bound, F.lit(0))
