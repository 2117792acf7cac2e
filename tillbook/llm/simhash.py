"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

The fingerprint's bits are split into a ring of m segments. If two fingerprints differ in at most
d bits, there is a start segment from which, for every l, the first l segments differ in at most
l * d / m bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search",
2018).

These distance budgets force most segments of a chain to match exactly, and those segments form
the bucket key: 32 bits for a distance of 3, versus 16 with the plain pigeonhole principle. Within
a bucket, the chain's budgets prune candidates before the full Hamming distance check. Identical
fingerprints are deduplicated first, oversized buckets are split by a second ring over their
remaining bits, and each task emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    to_bytes_array,
    is_in_multi_row_group,
    is_group_start,
    rebatch_by_group,
)
from tillbook.llm.rows import (
    get_document_texts,
    frugal_staging,
    deduplicate_by_key,
    split_by_group_size,
    text_or_empty,
)
from tillbook.operators.components import connected_components
from tillbook.workspace import stage, stage_result_with_cleanup

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

# Larger buckets are split again. At a distance of 3 that leaves 16 free bits, so no bucket
# holds more than 65,536 fingerprints, regardless of skew.
MAX_FINGERPRINTS_PER_BUCKET = 2048

_SEED = 42
_CHAIN_SEGMENTS = 5
_SHINGLE_BATCH_SIZE = 1 << 15


class Chain(NamedTuple):
    """One way for consecutive segments to satisfy their Hamming distance budgets.

    ``equal`` is the mask of bits that must match. ``budgets`` pairs the bit mask of each chain
    prefix with the maximum number of those bits that may differ.
    """

    equal: int
    budgets: tuple[tuple[int, int], ...]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_FINGERPRINTS_PER_BUCKET,
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits, with full recall.

    Returns ``doc_id``, ``fingerprint`` as a signed integer, and ``component_id``: the smallest id
    in the connected component. Null and blank texts have fingerprint zero and are grouped like any
    other. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _group_texts(
        get_document_texts(documents), shingle_words, max_distance, max_bucket_size
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )

    def find_duplicate_ids() -> DataFrame:
        groups = _group_texts(
            texts, shingle_words, max_distance, MAX_FINGERPRINTS_PER_BUCKET
        )
        return groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")

    duplicate_ids = stage_result_with_cleanup(
        documents.sparkSession, find_duplicate_ids
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: bits set in over half of the XXH64 hashes of lowercased word shingles."""
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(size)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _group_texts(
    texts: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                fingerprint(text, shingle_words)
                for text in to_bytes_array(batch["text"])
            ]
            yield batch.set_column(1, "fingerprint", pa.array(values, pa.int64()))

    fingerprints = stage(
        texts.mapInArrow(compute_fingerprints, "doc_id long, fingerprint long")
    )
    return group_fingerprints(fingerprints, max_distance, max_bucket_size)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_FINGERPRINTS_PER_BUCKET,
) -> DataFrame:
    """Add ``component_id`` to rows with a unique ``doc_id`` and a ``fingerprint``."""

    def label_components() -> DataFrame:
        nodes = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        roots = connected_components(_find_edges(nodes, max_distance, max_bucket_size))
        component = F.coalesce("root", "node").alias("component_id")
        return nodes.join(roots, "node", "left").select("fingerprint", component)

    with frugal_staging(fingerprints.sparkSession):
        labels = stage_result_with_cleanup(fingerprints.sparkSession, label_components)
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def build_ring_chains(max_distance: int, fixed_mask: int = 0) -> list[Chain]:
    """Build chains that cover every pair within ``max_distance`` that matches on ``fixed_mask``."""
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    ring_size = 2 * (max_distance + 1)
    ring = [
        sum(
            free_bits[
                len(free_bits) * i // ring_size : len(free_bits) * (i + 1) // ring_size
            ]
        )
        for i in range(ring_size)
    ]
    chain_length = min(ring_size, _CHAIN_SEGMENTS)
    thresholds = [(pos + 1) * max_distance // ring_size for pos in range(chain_length)]
    chains = []
    for start in range(ring_size):
        segments = [ring[(start + pos) % ring_size] for pos in range(chain_length)]
        budgets = tuple(zip(accumulate(segments), thresholds, strict=True))
        for differing in combinations(range(chain_length), thresholds[-1]):
            if all(
                thresholds[pos] > prior_diffs
                for prior_diffs, pos in enumerate(differing)
            ):
                equal_mask = sum(segments) - sum(segments[pos] for pos in differing)
                chains.append(Chain(fixed_mask | equal_mask, budgets))
    return chains


def _find_edges(nodes: DataFrame, max_distance: int, max_bucket_size: int) -> DataFrame:
    outer = build_ring_chains(max_distance)
    chains = outer + [
        inner
        for chain in outer
        for inner in build_ring_chains(max_distance, chain.equal)
    ]
    masks = F.lit(np.array([chain.equal for chain in chains], np.uint64).view(np.int64))

    def assign_buckets(df: DataFrame, first_chain: Column) -> DataFrame:
        chain = F.explode(
            F.sequence(first_chain, first_chain + (len(outer) - 1))
        ).alias("chain")
        exploded = df.select("fingerprint", "node", chain)
        return exploded.withColumn(
            "key", F.col("fingerprint").bitwiseAND(masks[F.col("chain")])
        )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["key", "chain"]):
            yield _build_spanning_edges(batch, chains, max_distance)

    within_limit, oversized = split_by_group_size(
        assign_buckets(nodes, F.lit(0)), ["key", "chain"], max_bucket_size
    )
    buckets = within_limit.unionByName(
        assign_buckets(oversized, (F.col("chain") + 1) * len(outer))
    )
    sorted_buckets = buckets.repartition("key", "chain").sortWithinPartitions(
        "key", "chain"
    )
    return sorted_buckets.mapInArrow(emit_edges, "node long, root long")


def _build_spanning_edges(
    buckets: pa.RecordBatch, chains: Sequence[Chain], max_distance: int
) -> pa.RecordBatch:
    """Link each node to the smallest node in its connected component within these buckets."""
    is_start = is_group_start(buckets["key"].to_numpy(), buckets["chain"].to_numpy())
    has_candidates = is_in_multi_row_group(is_start)
    buckets = buckets.filter(has_candidates)
    is_start = is_start[has_candidates]
    nodes, node_indexes = np.unique(buckets["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_close_pairs(buckets, is_start, chains, max_distance):
        roots = _union_components(roots, node_indexes[left], node_indexes[right])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _find_close_pairs(
    buckets: pa.RecordBatch,
    is_start: np.ndarray,
    chains: Sequence[Chain],
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indexes of near-duplicate pairs in each bucket, by increasing row offset."""
    fingerprints = buckets["fingerprint"].to_numpy().view(np.uint64)
    chain_ids = buckets["chain"].to_numpy()
    budgets = np.array([chain.budgets for chain in chains], np.uint64).transpose(
        1, 2, 0
    )
    is_boundary = np.append(is_start, True)
    rows = np.arange(len(buckets))
    for offset in count(1):
        left = rows = rows[~is_boundary[rows + offset]]
        if not len(rows):
            return
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for prefix_masks, thresholds in budgets:
            chain = chain_ids[left]
            within_budget = (
                np.bitwise_count(diff_bits & prefix_masks[chain]) <= thresholds[chain]
            )
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        yield left, left + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of paired nodes, compressing all paths to the smallest node."""
    while (roots[left] != roots[right]).any():
        a, b = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
