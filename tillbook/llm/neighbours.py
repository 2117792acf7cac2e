"""Approximate nearest neighbour search by inner product, over learned partitions.

A router (see :mod:`tillbook.llm.routing`) is fitted on a bounded sample and assigns every vector
to one partition. A query probes its most probable partitions, whose vectors are reranked
exactly. The number of probes is tuned by measuring recall against brute force over the whole index.

A partition's vectors and queries are both split into blocks, and each task compares one pair of
blocks, so skew from a hot partition or a heavily duplicated vector is spread over many tasks.

Rows have a ``vec_id`` and an ``embedding``. Vectors that are null, empty or zero, or that contain
a null or non-finite component, are dropped, as are rows without an id. Rows are deduplicated by
id. Shorter vectors are treated as zero-padded.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import is_group_start, index_in_group
from tillbook.llm.routing import Router, fit_router
from tillbook.llm.rows import sample_by_hash, deduplicate_by_key
from tillbook.workspace import stage

# Maximum sample sizes for fitting the router and for measuring recall.
# Apart from per-partition counts, nothing else is collected to the driver.
TRAINING_VECTORS = 16_384
TUNING_QUERIES = 500

TARGET_RECALL = 0.95
BLOCK_ROWS = 4096

_MIN_SAMPLES_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"

_log = logging.getLogger(__name__)


class VectorIndex(NamedTuple):
    """All valid vectors with their ``partition``, and the router that assigned it."""

    vectors: DataFrame
    router: Router


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for finite, non-zero vectors, deduplicated by id."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    df = df.select(F.col("vec_id").cast("long"), "embedding")
    valid_vectors = df.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def build_index(
    vectors: DataFrame,
    partitions: int | None = None,
    training_vectors: int = TRAINING_VECTORS,
) -> VectorIndex:
    """Index all ``n`` valid vectors. The default partition count grows with ``sqrt(n)``."""
    vectors = filter_valid_vectors(vectors)
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = sample_by_hash(vectors, "vec_id", training_vectors).toArrow()
    default_partitions = min(
        math.isqrt(count) // 4, len(sample) // _MIN_SAMPLES_PER_PARTITION
    )
    router = fit_router(
        _to_matrix(sample, dimensions or 1), partitions or default_partitions
    )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = router.home(_to_matrix(batch, router.dimensions))
            yield batch.append_column("partition", pa.array(partition_ids))

    indexed = vectors.mapInArrow(
        assign_partitions, f"{vectors.schema.toDDL()}, partition int"
    )
    return VectorIndex(stage(indexed), router)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None = None,
    target_recall: float = TARGET_RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double
    precision. Ties go to the smaller id. Unless ``probes`` is given, a query probes the fewest
    partitions that reach ``target_recall``. It probes more if those hold ``k`` vectors or fewer.
    """
    queries = filter_valid_vectors(queries)
    router = index.router
    if probes is None:
        recalls = compute_recall_by_probes(index, queries, k)
        probes = 1 + int(np.argmax(recalls >= min(target_recall, recalls[-1])))
        _log.info(
            "%d of %d partitions give recall %.3f",
            probes,
            len(recalls),
            recalls[probes - 1],
        )
    sizes = _partition_sizes(index.vectors, router)

    @F.arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        ranked = router.ranked(_to_matrix({"embedding": embeddings}, router.dimensions))
        preceding_counts = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
        probe_mask = (np.arange(len(sizes)) < probes) | (preceding_counts <= k)
        probe_mask &= sizes[ranked] > 0
        offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ranked[probe_mask])

    routed = stage(queries.withColumn("partitions", route("embedding")))
    query_probes = routed.select(
        "vec_id", "embedding", F.explode("partitions").alias("partition")
    )
    vector_blocks = _block_count(sizes, block_rows)
    query_blocks = _block_count(_partition_sizes(query_probes, router), block_rows)
    query_probes = _assign_block_pairs(
        query_probes, "query_block", query_blocks, "vector_block", vector_blocks
    )
    vectors = _assign_block_pairs(
        index.vectors, "vector_block", vector_blocks, "query_block", query_blocks
    )

    def rerank(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _exact_knn(query_block, vector_block, k, router.dimensions)

    group_keys = ("partition", "vector_block", "query_block")
    pairs = (
        query_probes.groupBy(*group_keys)
        .cogroup(vectors.groupBy(*group_keys))
        .applyInArrow(rerank, _PAIRS_SCHEMA)
    )
    return _top_k_per_query(pairs, k)


def compute_recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, tuning_queries: int = TUNING_QUERIES
) -> np.ndarray:
    """Return the recall from probing 1, 2, ... partitions, for a sample of valid queries.

    The ground truth is computed by brute force, in one scan of the whole index.
    """
    router = index.router
    sample = (
        sample_by_hash(queries, "vec_id", tuning_queries).toArrow().sort_by("vec_id")
    )

    def scan_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = _exact_knn(sample, pa.table(batch), k, router.dimensions)
            partition_ids = batch["partition"].take(
                pc.index_in(pairs["vec_id"], batch["vec_id"])
            )
            yield from pairs.append_column("partition", partition_ids).to_batches()

    ground_truth = _top_k_per_query(
        index.vectors.mapInArrow(scan_index, f"{_PAIRS_SCHEMA}, partition int"), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(len(router.biases))
    partition_ranks = np.argsort(
        router.ranked(_to_matrix(sample, router.dimensions)), axis=1
    )
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    hit_ranks = partition_ranks[query_indices, ground_truth["partition"].to_numpy()]
    return np.cumsum(np.bincount(hit_ranks, minlength=len(router.biases))) / len(
        ground_truth
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch | dict, dimensions: int) -> np.ndarray:
    """Convert embeddings to a matrix of doubles, zero-padded or truncated to ``dimensions``.

    Truncating a query is safe: its extra components would only be multiplied by padding.
    """
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    value_mask = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[value_mask] = pc.list_flatten(rows["embedding"]).to_numpy()
    return matrix[:, :dimensions]


def _partition_sizes(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(len(router.biases))]
    )


def _block_count(sizes: np.ndarray, block_rows: int) -> Column:
    """Return the number of blocks in the row's partition."""
    return F.lit(np.ceil(sizes / block_rows).astype(np.int64))[F.col("partition")]


def _assign_block_pairs(
    df: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each row into one block on its side and replicate it for every block on the other."""
    salted = df.filter(n_other_blocks > 0).withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), n_blocks)
    )
    return salted.withColumn(
        other_col, F.explode(F.sequence(F.lit(0).cast("long"), n_other_blocks - 1))
    )


def _exact_knn(
    queries: pa.Table, vectors: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return the exact ``k`` nearest neighbours in ``vectors`` for each query."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries, dimensions)
    ids, vector_matrix = _limit_duplicate_vectors(
        vectors["vec_id"].to_numpy(), _to_matrix(vectors, dimensions), k + 1
    )
    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    for start in range(0, len(query_matrix) if len(ids) else 0, _QUERY_BATCH_SIZE):
        rows, columns = _find_candidate_pairs(
            query_matrix[start : start + _QUERY_BATCH_SIZE], vector_matrix, k + 1
        )
        non_self_mask = query_ids[start + rows] != ids[columns]
        rows, columns = start + rows[non_self_mask], columns[non_self_mask]
        # Sum in component order, so that a pair gets exactly the same score in any block.
        scores = sum(
            a[rows] * b[columns]
            for a, b in zip(query_matrix.T, vector_matrix.T, strict=True)
        )
        order = np.lexsort((ids[columns], -scores, rows))
        top_k = order[index_in_group(is_group_start(rows[order])) < k]
        results.append((query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]))
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector, as only those can win a tie."""
    vector_bytes = (
        np.ascontiguousarray(vectors).view(f"V{8 * vectors.shape[1]}").ravel()
    )
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    keep_indices = order[index_in_group(is_group_start(group_ids[order])) < max_copies]
    return ids[keep_indices], vectors[keep_indices]


def _find_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the pairs within rounding error of each query's top ``k``, using one matrix product."""
    scores = queries @ vectors.T
    kth = max(len(vectors) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    thresholds = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    return np.nonzero(scores >= thresholds[:, None])


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` pairs. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), *pairs.columns[1:])
    return ranked.filter(F.col("rank") <= k)
