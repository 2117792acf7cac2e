"""Join helpers for keys that may be null or hot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_KEY_BYTES = 64 << 20
_KEY_OVERHEAD_BYTES = 48

# A Bloom filter has at most this many 64-bit words, however many keys it stands for.
FILTER_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner, left, semi or anti join on ``keys`` in which null matches null."""
    renamed = {key: f"_right_{key}" for key in keys}
    matches = [F.col(key).eqNullSafe(F.col(other)) for key, other in renamed.items()]
    return left.join(right.withColumnsRenamed(renamed), matches, how).drop(
        *renamed.values()
    )


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table that was just grouped by the same keys, one of which may be hot.

    Adaptive execution splits a hot key over many tasks only when both sides come straight from
    a shuffle. An aggregate would keep its own partitioning, so it is made to give that up.
    """
    return rows.join(aggregate.hint("rebalance"), keys, how)


def with_match_flag(
    rows: DataFrame, parent: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add ``flag``: whether the row's ``key`` occurs in ``parent``, where it must be unique."""
    present = parent.select(key, F.lit(True).alias(flag))
    return rows.join(present, key, "left").withColumn(flag, F.col(flag).isNotNull())


def get_distinct_keys(batch: DataFrame, *keys: str) -> DataFrame:
    """The distinct keys of stored rows, marked for broadcast if they measure small enough.

    A semi join with them then picks a small batch's rows out of a large table without shuffling
    that table. The keys of a large batch are joined by shuffle like any others.
    """
    distinct = batch.select(*keys).distinct()
    return F.broadcast(distinct) if fits_broadcast(distinct) else distinct


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure now whether a narrow table is small enough to send to every executor."""
    size = sum(
        F.octet_length(F.concat_ws("", name)) + _KEY_OVERHEAD_BYTES
        for name in rows.columns
    )
    (total,) = rows.agg(F.sum(size)).first()
    return (total or 0) <= BROADCAST_KEY_BYTES


def split_by_keys(
    rows: DataFrame, few: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows, without shuffling them, into those that may match ``few`` and the rest.

    All rows with a ``key`` of ``few`` are in the first part, so only that part needs an exact join.
    The split is by a Bloom filter of bounded size: more keys only make the first part larger.
    """
    word = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).alias("_word")
    bits = F.expr(
        " | ".join(f"shiftleft(1L, hash(`{key}`, {seed}) & 63)" for seed in range(3))
    )
    words = few.groupBy(word).agg(F.bit_or(bits).alias("_bits"))
    marked = rows.select("*", word).join(F.broadcast(words), "_word", "left")
    may_match = F.col("_bits").bitwiseAND(bits).eqNullSafe(bits)
    return tuple(
        marked.filter(side).select(*rows.columns) for side in (may_match, ~may_match)
    )


def prefiltered_semi_join(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """A semi join that shuffles hardly more of the stored ``rows`` than it keeps."""
    candidates, _ = split_by_keys(rows, few, key)
    return candidates.join(few, key, "left_semi")


def flag_rare_matches(
    rows: DataFrame, few: DataFrame, key: str, flag: str
) -> DataFrame:
    """:func:`with_match_flag` for stored tables, shuffling hardly more rows than it flags."""
    if fits_broadcast(few.select(key)):
        return with_match_flag(rows, F.broadcast(few), key, flag)
    candidates, others = split_by_keys(rows, few, key)
    flagged = with_match_flag(candidates, few, key, flag)
    return flagged.unionByName(others.withColumn(flag, F.lit(False)))
