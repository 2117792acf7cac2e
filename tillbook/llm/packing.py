"""Best-fit bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Chunks are assigned longest first to the open sequence, of any
length, with the tightest fit. If none fits, a new sequence is opened at the length with the lowest
cost per token. Finally, each sequence is resized to the cheapest length that fits its contents
(Friesen and Langston, "Variable Sized Bin Packing", 1986).

Chunks are hashed into pools of bounded size that are packed independently. Only their lengths
are shuffled, and the plan does not depend on the input's order or partitioning.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.rows import get_document_texts, deduplicate_by_key
from tillbook.llm.tokens import Vocabulary
from tillbook.workspace import stage

# Training cost, in tokens, of one sequence of each allowed length: a fixed overhead, the tokens
# themselves, and attention, which is quadratic in the length.
SEQUENCE_COSTS = {
    size: 128 + size + size**2 / 32768 for size in (512, 1024, 2048, 4096, 8192)
}

POOL_CHUNKS = 8192

_PLACEMENTS_SCHEMA = "sequence_id long, capacity long, offset long, doc_id long, token_start long, n_tokens long"


class Packing(NamedTuple):
    """The bin and offset of each item, and the capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_chunks: int = POOL_CHUNKS,
) -> DataFrame:
    """Count each document's tokens and build a packing plan, as in :func:`plan_sequences`.

    Each document ends in an end-of-text token, so a null or empty one counts as one token. Rows
    without an id are dropped, and the rest are deduplicated by id.
    """

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = vocabulary.counter()
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": count_tokens(batch["text"]) + 1}
            )

    lengths = stage(
        get_document_texts(documents).mapInArrow(
            compute_lengths, "doc_id long, n_tokens long"
        )
    )
    return _pack_pools(lengths, costs, pool_chunks)


def plan_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_chunks: int = POOL_CHUNKS,
) -> DataFrame:
    """Build a packing plan from ``doc_id`` and ``n_tokens``, skipping documents without tokens.

    Returns a row per chunk: ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``, are
    placed at ``offset`` in the sequence ``sequence_id``, whose length is ``capacity``. Chunks of
    equal length are placed in id order.
    """
    lengths = lengths.select(
        F.col("doc_id").cast("long"), F.col("n_tokens").cast("long")
    )
    return _pack_pools(
        deduplicate_by_key(lengths, "doc_id", "n_tokens"), costs, pool_chunks
    )


def _pack_pools(
    lengths: DataFrame, costs: Mapping[int, float], pool_chunks: int
) -> DataFrame:
    if not costs or min(costs) < 1:
        raise ValueError("give at least one permitted length, and only positive ones")
    n_tokens = F.col("n_tokens")
    max_length = F.lit(max(costs)).cast("long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), n_tokens - 1, max_length))
    chunks = lengths.filter(n_tokens > 0).withColumn("token_start", starts)
    chunks = chunks.withColumn(
        "n_tokens", F.least(n_tokens - F.col("token_start"), max_length)
    )
    n_pools = max(1, math.ceil(chunks.count() / pool_chunks))

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        order = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        pool = pool.sort_by(order)
        bins, offsets, capacities = map(
            np.array, pack_best_fit(pool["n_tokens"].to_pylist(), costs)
        )
        placements = {
            "sequence_id": bins * n_pools + key[0].as_py(),
            "capacity": capacities[bins],
            "offset": offsets,
            **{name: pool[name] for name in ("doc_id", "token_start", "n_tokens")},
        }
        return pa.table(placements)

    pooled = chunks.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "token_start"), F.lit(n_pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PLACEMENTS_SCHEMA)


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack items into bins by best fit, in the given order. ``costs`` maps capacity to cost."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    bins, offsets, bin_loads = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = _smallest_fitting_capacity(by_unit_cost, size)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return Packing(
        bins, offsets, [_smallest_fitting_capacity(by_cost, load) for load in bin_loads]
    )


def _smallest_fitting_capacity(capacities: Sequence[int], size: int) -> int:
    return next(capacity for capacity in capacities if capacity >= size)


def build_sequences(
    documents: DataFrame, placements: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build the token sequences described by a packing plan.

    Returns ``sequence_id``, ``capacity``, ``doc_ids``, ``offsets`` and ``tokens``. The tokens are
    not padded to the capacity. ``offsets`` holds the start position of each chunk.
    """

    def tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        for batch in batches:
            tokens = [
                np.array(
                    [*encoding.encode_ordinary(text), encoding.eot_token], np.int32
                )
                for text in batch["text"].to_pylist()
            ]
            chunks = pa.RecordBatch.from_struct_array(batch["chunks"].flatten())
            doc_indices = batch["chunks"].value_parent_indices().to_pylist()
            chunk_tokens = [
                tokens[doc_index][chunk["token_start"] :][: chunk["n_tokens"]]
                for doc_index, chunk in zip(
                    doc_indices, chunks.to_pylist(), strict=True
                )
            ]
            yield chunks.append_column(
                "tokens", pa.array(chunk_tokens, pa.list_(pa.int32()))
            )

    columns = [column.split()[0] for column in _PLACEMENTS_SCHEMA.split(", ")]
    chunks_by_doc = placements.groupBy("doc_id").agg(
        F.collect_list(F.struct(*columns)).alias("chunks")
    )
    texts = get_document_texts(documents).join(chunks_by_doc, "doc_id")
    chunks = texts.mapInArrow(
        tokenize_chunks, f"{_PLACEMENTS_SCHEMA}, tokens array<int>"
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "tokens"))
    ).alias("chunks")
    return (
        chunks.groupBy("sequence_id", "capacity")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            "capacity",
            F.col("chunks.doc_id").alias("doc_ids"),
            F.col("chunks.offset").alias("offsets"),
            F.flatten("chunks.tokens").alias("tokens"),
        )
    )
