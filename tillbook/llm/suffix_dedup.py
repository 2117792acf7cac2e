"""Remove repeated byte strings using a suffix array built by bucket-pointer refinement.

The method is from Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction" (2007), applied to text as in Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022).

No corpus-wide suffix array is materialized. Spark partitions suffixes into buckets by an anchor
n-gram (see :mod:`tillbook.llm.pieces`), so suffixes with a common prefix are co-located. A bucket
with a single suffix needs no sorting. Each task sorts the remaining suffixes by refinement, to a
depth equal to the minimum repeat length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import spans
from tillbook.llm.batches import (
    eight_byte_grams,
    is_in_multi_row_group,
    to_bytes_and_offsets,
    is_group_start,
)
from tillbook.llm.pieces import (
    MAX_PIECES_PER_BUCKET,
    RUNS_SCHEMA,
    SlidingWindows,
    find_minimizer_runs,
    hash_ngrams,
    spans_to_remove,
    enumerate_windows,
    with_removal_spans,
)
from tillbook.llm.rows import get_document_texts, frugal_staging
from tillbook.operators.joins import join_aggregate
from tillbook.workspace import stage, stage_result_with_cleanup

MIN_REPEAT_BYTES = 100

_ANCHOR_BYTES = 32


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bucket_pieces: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset, and may overlap. Duplicates are detected
    on the original input and never span documents, so the first occurrence of each is kept.

    Returns ``doc_id``, the UTF-8 input size ``n_bytes``, the removed ``spans`` as byte offsets, and
    the ``kept`` bytes, which may be split mid-character. Nothing is removed from null or short
    texts. Rows with a null id are dropped. Duplicate rows count as one document, not as repeated
    text.
    """
    if length < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    spark = documents.sparkSession
    texts = get_document_texts(documents)
    windows = SlidingWindows(length, _as_bytes, _slice_bytes)
    find_candidates = partial(_find_shared_anchor_runs, texts, length)
    should_keep = partial(_is_first_occurrence, length=length)
    find_spans = partial(
        spans_to_remove, texts, find_candidates, windows, should_keep, bucket_pieces
    )
    with frugal_staging(spark):
        duplicate_spans = stage_result_with_cleanup(spark, find_spans)
    removal_spans = F.col("spans")
    return with_removal_spans(texts, duplicate_spans).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removal_spans,
        spans.let(
            _as_bytes(F.col("text")),
            lambda content: _remove_spans(content, removal_spans),
        ).alias("kept"),
    )


def _as_bytes(text: Column) -> Column:
    return text.cast("binary")


def _slice_bytes(content: Column, start: Column, size: Column) -> Column:
    return F.substring(content, start + 1, size)


def _remove_spans(content: Column, removal_spans: Column) -> Column:
    # Only strings can be joined in one pass, and the round-trip cast preserves the bytes.
    parts = F.transform(
        spans.gaps(removal_spans, F.length(content)),
        lambda gap: _slice_bytes(content, gap.start, spans.span_length(gap)).cast(
            "string"
        ),
    )
    return _as_bytes(F.array_join(parts, ""))


def _find_shared_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the suffix runs that share their anchor n-gram with another run."""
    ngram_size = max(8, min(_ANCHOR_BYTES, length // 2))

    def hash_byte_ngrams(content: np.ndarray) -> np.ndarray:
        return hash_ngrams(eight_byte_grams(content), 8, ngram_size)

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, doc_offsets = to_bytes_and_offsets(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            yield from find_minimizer_runs(
                doc_ids, doc_offsets, content, hash_byte_ngrams, ngram_size, length
            )

    runs = stage(texts.mapInArrow(generate_runs, RUNS_SCHEMA))
    shared_anchors = (
        runs.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    return join_aggregate(runs, shared_anchors, "anchor", "left_semi")


def _is_first_occurrence(buckets: pa.RecordBatch, length: int) -> np.ndarray:
    """Return a mask over the pieces' windows, true for the first occurrence of each byte string."""
    has_shared_anchor = is_in_multi_row_group(
        is_group_start(buckets["anchor"].to_numpy())
    )
    is_candidate = np.repeat(has_shared_anchor, buckets["windows"].to_numpy())
    is_first = ~is_candidate
    if has_shared_anchor.any():
        candidates = buckets.filter(has_shared_anchor)
        content, piece_offsets = to_bytes_and_offsets(candidates["piece"])
        piece_indices, window_offsets = enumerate_windows(candidates)
        _, pointers = build_suffix_array(content, length)
        bucket_ids = pointers[piece_offsets[piece_indices] + window_offsets]
        starts = candidates["start"].to_numpy()[piece_indices] + window_offsets
        order = np.lexsort(
            (starts, candidates["doc_id"].to_numpy()[piece_indices], bucket_ids)
        )
        is_first[np.flatnonzero(is_candidate)[order]] = is_group_start(
            bucket_ids[order]
        )
    return is_first


def build_suffix_array(
    content: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes. ``depth`` must be at least 8.

    Returns the suffix array and each suffix's bucket pointer: the index in the array of the first
    suffix with the same ``depth``-byte prefix.
    """
    size = len(content)
    suffixes = np.arange(size)
    pointers = np.full(size + depth, -1)

    def refine_buckets(
        indices: np.ndarray, keys: np.ndarray, prefix_length: int
    ) -> None:
        """Sort the buckets at ``indices`` by keys covering ``prefix_length`` bytes; recurse on ties."""
        order = np.argsort(keys)
        members = suffixes[indices] = suffixes[indices][order]
        is_bucket_start = is_group_start(keys[order])
        pointers[members] = np.maximum.accumulate(np.where(is_bucket_start, indices, 0))
        is_tied = is_in_multi_row_group(is_bucket_start)
        if prefix_length < depth and is_tied.any():
            # The updated pointers rank suffixes by ``prefix_length`` bytes, so the depth can double.
            offset = min(prefix_length, depth - prefix_length)
            members = members[is_tied]
            next_keys = pointers[members] * (size + 1) + pointers[members + offset]
            refine_buckets(indices[is_tied], next_keys, prefix_length + offset)

    refine_buckets(np.arange(size), eight_byte_grams(content), 8)
    return suffixes, pointers[:size]
