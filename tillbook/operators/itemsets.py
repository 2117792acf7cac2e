"""Exact frequent itemset mining that scales to very large baskets.

The input is a staged table of distinct ``basket`` and ``item`` rows.

Pair generation is quadratic in basket size, so it skips the largest baskets. Two items that
share at least ``n`` baskets must share one that is not among the ``n - 1`` largest of either
(the prefix filter of Chaudhuri et al., 2006). Each item's largest oversized baskets are
therefore deferred: candidate pairs are generated from the remaining rows, and only those pairs
are looked up in the deferred baskets. Larger itemsets extend frequent ones by joins, as in Apriori.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import scatter, union_all
from tillbook.operators.joins import join_aggregate
from tillbook.operators.top import top_n_per_group
from tillbook.workspace import stage

# Baskets with more items than this are oversized. It also roughly bounds the size of item arrays.
BLOCK_SIZE = 256

# Maximum deferred baskets per item. Limits lookups per pair without affecting results.
MAX_DEFERRED_BASKETS = 8

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least ``min_baskets`` baskets.

    ``baskets`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are per-item counts.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    item_counts = stage(item_counts.filter(F.col("baskets") >= min_baskets))
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    basket_sizes = stage(basket_sizes.filter(F.col("size") > block_size))

    regular = basket_items.join(basket_sizes, "basket", "left_anti").join(
        item_counts, "item", "left_semi"
    )
    occurrences = _generate_pairs_within_blocks(
        regular.groupBy("basket").agg(F.collect_list("item").alias("items"))
    )
    if basket_sizes.isEmpty():
        pairs = _count(occurrences)
    else:
        oversized = stage(
            basket_items.join(basket_sizes, "basket").join(
                item_counts, "item", "left_semi"
            )
        )
        largest_first = [F.desc("size"), "basket"]
        n_deferred = min(min_baskets - 1, MAX_DEFERRED_BASKETS)
        deferred = stage(
            top_n_per_group(oversized, n_deferred, ["item"], largest_first)
        )
        remaining = oversized.join(deferred, ["basket", "item"], "left_anti")
        occurrences = occurrences.unionByName(
            _generate_pairs_blockwise(remaining, block_size)
        )
        pairs = _add_deferred_basket_counts(
            _count(occurrences), deferred, oversized, min_baskets
        )

    return (
        pairs.filter(F.col("baskets") >= min_baskets)
        .join(item_counts.toDF("item_a", "baskets_a"), "item_a")
        .join(item_counts.toDF("item_b", "baskets_b"), "item_b")
        .select(*_PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b")
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return sorted itemsets of size 2 to ``max_size`` found in at least ``min_baskets`` baskets."""
    pairs = stage(find_frequent_pairs(basket_items, min_baskets, block_size))
    levels = [pairs.select(F.array(*_PAIR_COLUMNS).alias("items"), "baskets")]

    # Extend itemsets in ascending order of item frequency, so popular items are rarely extended.
    a_is_rarer = F.col("baskets_a") <= F.col("baskets_b")
    extensions = pairs.select(
        F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b")).alias("last"),
        F.when(a_is_rarer, F.col("item_b")).otherwise(F.col("item_a")).alias("item"),
    )

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        return (
            occurrences.withColumn("last", F.element_at("items", -1))
            .join(extensions, "last")
            .join(basket_items, ["basket", "item"], "left_semi")
            .select("basket", F.array_append("items", F.col("item")).alias("items"))
        )

    occurrences = extend_itemsets(
        basket_items.select("basket", F.array("item").alias("items"))
    )
    for _ in range(3, max_size + 1):
        occurrences = stage(extend_itemsets(occurrences))
        counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        levels.append(counts.filter(F.col("baskets") >= min_baskets))
        occurrences = join_aggregate(occurrences, levels[-1], "items", "left_semi")
    return union_all(levels).withColumn("items", F.sort_array("items"))


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")
    )


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("earlier", "a"))
    return _normalize_pair_order(
        exploded.select("a", F.explode(F.slice("items", 1, "earlier")).alias("b"))
    )


def _generate_pairs_blockwise(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs from the non-deferred rows of oversized baskets, parallelized by block pair."""
    n_blocks = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    blocks = stage(
        join_aggregate(basket_items, n_blocks, "basket")
        .groupBy("basket", F.pmod(F.xxhash64("item"), "n_blocks").alias("block"))
        .agg(F.collect_list("item").alias("items"))
    )
    earlier_block = F.explode(F.sequence(F.lit(0), F.col("block") - 1))
    cross_block_pairs = (
        blocks.filter(F.col("block") > 0)
        .select("basket", earlier_block.alias("block"), F.col("items").alias("others"))
        .join(blocks, ["basket", "block"])
        .transform(scatter, "items", "others")
        .select(F.explode("items").alias("a"), "others")
        .select("a", F.explode("others").alias("b"))
    )
    return _generate_pairs_within_blocks(blocks).unionByName(
        _normalize_pair_order(cross_block_pairs)
    )


def _add_deferred_basket_counts(
    pairs: DataFrame, deferred: DataFrame, oversized: DataFrame, min_baskets: int
) -> DataFrame:
    """Add the counts from deferred baskets to each pair that could still reach ``min_baskets``."""
    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("basket"))
    for side in "ab":
        side_baskets = deferred_by_item.toDF(f"item_{side}", f"aside_{side}")
        pairs = join_aggregate(pairs, side_baskets, f"item_{side}", "left")

    deferred_counts = [
        F.coalesce(F.array_size(f"aside_{side}"), F.lit(0)) for side in "ab"
    ]
    probes = pairs.filter(
        F.col("baskets") + F.least(*deferred_counts) >= min_baskets
    ).select(
        *_PAIR_COLUMNS,
        "baskets",
        F.explode_outer(F.array_union("aside_a", "aside_b")).alias("basket"),
    )
    for side in "ab":
        item_col = f"item_{side}"
        flag_col = f"holds_{side}"
        membership = oversized.select(
            "basket", F.col("item").alias(item_col), F.lit(True).alias(flag_col)
        )
        probes = probes.join(membership, ["basket", item_col], "left")
    deferred_support = F.count_if(F.col("holds_a") & F.col("holds_b"))
    return probes.groupBy(*_PAIR_COLUMNS).agg(
        (F.max("baskets") + deferred_support).alias("baskets")
    )
