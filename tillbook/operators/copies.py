"""Exact deduplication for wide tables in which most rows are unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import repartition_unless_skewed
from tillbook.operators.joins import split_by_keys
from tillbook.workspace import stage

_ROW_HASH_COLUMN = "_row_hash"


def drop_copies(rows: DataFrame, telling: Sequence[str] = ()) -> DataFrame:
    """Deduplicate materialized rows like ``distinct``, but shuffle only candidate duplicates.

    Only a hash of the ``telling`` columns (all columns by default) is shuffled for every row. Rows
    with a unique hash have no duplicates. The rest are compared on all columns, so neither hash
    collisions nor a poor choice of columns can affect the result.
    """
    hashed = rows.withColumn(_ROW_HASH_COLUMN, F.xxhash64(*(telling or rows.columns)))
    counts = (
        repartition_unless_skewed(hashed.select(_ROW_HASH_COLUMN), _ROW_HASH_COLUMN)
        .groupBy(_ROW_HASH_COLUMN)
        .count()
    )
    duplicate_hashes = stage(counts.filter(F.col("count") > 1).select(_ROW_HASH_COLUMN))
    candidate_df, unique_df = split_by_keys(hashed, duplicate_hashes, _ROW_HASH_COLUMN)
    return unique_df.drop(_ROW_HASH_COLUMN).unionByName(
        stage(candidate_df.drop(_ROW_HASH_COLUMN).distinct())
    )
