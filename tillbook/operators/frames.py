"""Helpers for building, combining and repartitioning DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000
_NUM_HASH_BUCKETS = 1024

# Holds the salt that spreads the rows of a hot key across partitions.
SALT_COLUMN = "_lane"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, for generating labels or dates that must always appear."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def scatter(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that expands them.

    Without an explicit count, Spark would coalesce the partitions because they are still small.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_unless_skewed(
    rows: DataFrame,
    *keys: str,
    like: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition once for all downstream aggregations and joins whose keys include ``keys``.

    The partition count scales with the row count, keeping memory per task bounded. If one key
    exceeds a task's capacity, the input is returned as is and each later step handles the skew.

    This eagerly scans the keys. If ``rows`` is expensive to compute, pass a materialized table
    with a similar key distribution as ``like``.
    """
    bucket_sizes = _count_rows_per_bucket(rows if like is None else like, *keys)
    if not bucket_sizes or _find_skewed_buckets(bucket_sizes, rows_per_task):
        return rows
    return rows.repartition(
        _compute_num_partitions(rows.sparkSession, bucket_sizes, rows_per_task), *keys
    )


def repartition_for_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Repartition materialized rows once, to group by ``key`` and ``salt_by`` and join on ``key``.

    Keys that exceed a task's capacity are salted with a hash of ``salt_by``, and their ``lookup``
    rows are replicated for each salt value. Both results then include :data:`SALT_COLUMN`, so
    group and join them by :func:`keys_with_salt`. This eagerly scans the keys.
    """
    bucket_sizes = _count_rows_per_bucket(rows, key)
    if not bucket_sizes:
        return rows, lookup
    if skewed_buckets := _find_skewed_buckets(bucket_sizes, ROWS_PER_TASK):
        # Target a quarter of a task per salt value, since other keys and salts share that task.
        salt_counts = [
            math.ceil(4 * bucket_sizes[bucket] / ROWS_PER_TASK)
            for bucket in skewed_buckets
        ]
        num_salts = F.coalesce(
            F.map_from_arrays(F.lit(skewed_buckets), F.lit(salt_counts))[
                _hash_bucket(key)
            ],
            F.lit(1),
        )
        rows = rows.withColumn(SALT_COLUMN, F.pmod(F.hash(*salt_by), num_salts))
        lookup = lookup.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
    num_partitions = _compute_num_partitions(
        rows.sparkSession, bucket_sizes, ROWS_PER_TASK
    )
    return rows.repartition(num_partitions, *keys_with_salt(rows, key)), lookup


def keys_with_salt(rows: DataFrame, *keys: str) -> list[str]:
    """Return ``keys``, plus the salt column if :func:`repartition_for_lookup` added one."""
    return [*keys, SALT_COLUMN] if SALT_COLUMN in rows.columns else list(keys)


def _hash_bucket(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS)).cast("int")


def _count_rows_per_bucket(rows: DataFrame, *keys: str) -> dict[int, int]:
    return dict(rows.groupBy(_hash_bucket(*keys)).count().collect())


def _find_skewed_buckets(
    bucket_sizes: Mapping[int, int], rows_per_task: int
) -> list[int]:
    skew_threshold = sum(bucket_sizes.values()) / _NUM_HASH_BUCKETS + rows_per_task
    return [bucket for bucket, size in bucket_sizes.items() if size > skew_threshold]


def _compute_num_partitions(
    spark: SparkSession, bucket_sizes: Mapping[int, int], rows_per_task: int
) -> int:
    min_partitions = min(spark.sparkContext.defaultParallelism, len(bucket_sizes))
    return max(math.ceil(sum(bucket_sizes.values()) / rows_per_task), min_partitions)
