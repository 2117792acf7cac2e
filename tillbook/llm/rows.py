"""Helpers for reading, deduplicating, sampling and staging corpus tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.files import literal_path
from tillbook.session import SKEW_JOIN_SETTINGS, set_defaults, temporary_defaults
from tillbook.workspace import stage

_CORPUS_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    # A Python worker needs several times its batch size in memory, outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet`` and apply session defaults for text workloads."""
    set_defaults(spark, _CORPUS_SETTINGS)
    return spark.read.parquet(literal_path(f"{source}/{name}.parquet"))


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def deduplicate_by_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_cols`` for each key.

    The key column is checked first, so full rows are only shuffled if there are duplicates.
    """
    set_defaults(df.sparkSession, _CORPUS_SETTINGS)
    df = df.filter(F.col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return df
    max_row = F.max_by(F.struct("*"), F.struct(*order_cols))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by id."""
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return deduplicate_by_key(texts, "doc_id", "text")


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes, independent of partitioning."""
    normalized_hash = F.xxhash64(key, F.lit("sample")) / 2.0**64 + 0.5
    # Prefilter so the final top-k does not collect ``size`` rows from every partition.
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash, key).limit(size)
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in groups of at most ``limit`` rows and those in larger groups."""
    group_sizes = df.groupBy(*keys).count()
    hot_keys = stage(
        group_sizes.filter(F.col("count") > limit).select(*keys).hint("rebalance")
    )
    if hot_keys.isEmpty():
        return df, df.limit(0)
    return df.join(hot_keys, list(keys), "left_anti"), df.join(
        hot_keys, list(keys), "left_semi"
    )


@contextmanager
def frugal_staging(spark: SparkSession) -> Iterator[None]:
    """Compress staged tables with zstd and delete shuffle files once the result is written."""
    with temporary_defaults(spark, _LOW_DISK_SETTINGS):
        yield
