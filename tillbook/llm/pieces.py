"""Co-locate identical text windows across a corpus without shuffling one row per window.

A window's *anchor* is its minimizer, the n-gram with the lowest hash (Schleimer et al.,
"Winnowing", 2003), so equal windows have equal anchors. Adjacent windows usually share the same
occurrence of it. They form a *run*, and the text that a run covers is a *piece*. Comparing the
pieces that share an anchor, its *bucket*, therefore compares all windows that can be equal.

In periodic text, such as a long line of dashes, the anchor recurs at every step. The runs after
its first occurrence are merged, so the total size of the pieces stays close to that of the text.
Only a merged run can contain duplicate windows, and it always shares a bucket with the first run.

The text deduplication operators differ in how they select candidate runs and in how they compare
a bucket's windows. This module is the shared pipeline between those two steps. Hashes are used
only for partitioning; equality is always checked on the text itself.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import spans
from tillbook.llm.batches import is_group_start, index_in_group, rebatch_by_group
from tillbook.llm.rows import split_by_group_size
from tillbook.workspace import stage, stage_result_with_cleanup

RUNS_SCHEMA = "doc_id long, start int, windows int, anchor long"

# To limit skew, a bucket with more distinct pieces than this is repartitioned by window.
MAX_PIECES_PER_BUCKET = 1024

_STRIDE = 1 << 16
_MAX_MERGED_WINDOWS = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class SlidingWindows(NamedTuple):
    """Windows of ``length`` units. ``split`` turns text into units; ``cut`` slices out text."""

    length: int
    split: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]


def hash_ngrams(values: np.ndarray, covered_units: int, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` units, from values that each span ``covered_units``."""
    hashes = _mix_bits(values)
    while covered_units < ngram_size:
        step = min(covered_units, ngram_size - covered_units)
        hashes = _mix_bits(hashes[:-step]) + hashes[step:]
        covered_units += step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * _ODD_MULTIPLIER


def find_minimizer_runs(
    doc_ids: np.ndarray,
    doc_offsets: np.ndarray,
    units: np.ndarray,
    hash_fn: Callable[[np.ndarray], np.ndarray],
    ngram_size: int,
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield :data:`RUNS_SCHEMA` batches for concatenated documents delimited by ``doc_offsets``.

    Units are processed one stride at a time, so working memory does not depend on text length.
    """
    for base in range(0, len(units) - length + 1, _STRIDE):
        chunk = units[base : base + _STRIDE + length - 1]
        hashes = hash_fn(chunk)[: len(chunk) - ngram_size + 1]
        anchors = _sliding_argmin(hashes, length - ngram_size + 1)
        is_run_start = is_group_start(anchors)
        first, last = np.searchsorted(doc_offsets, [base, base + len(is_run_start)])
        is_run_start[doc_offsets[first:last] - base] = True

        starts = base + np.flatnonzero(is_run_start)
        doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
        starts, doc_indices, keys = _merge_periodic_runs(
            starts, doc_indices, hashes[anchors[is_run_start]]
        )
        ends = np.minimum(
            np.append(starts[1:], base + len(is_run_start)),
            doc_offsets[doc_indices + 1] - length + 1,
        )
        runs = {
            "doc_id": doc_ids[doc_indices],
            "start": (starts - doc_offsets[doc_indices]).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
            "anchor": keys.view(np.int64),
        }
        yield pa.record_batch(
            {name: values[ends > starts] for name, values in runs.items()}
        )


def _merge_periodic_runs(
    starts: np.ndarray, doc_indices: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive runs with the same anchor, except the first, into runs of bounded size."""
    positions = index_in_group(is_group_start(doc_indices, anchors))
    offsets = starts - starts[np.arange(len(starts)) - positions]
    is_run_start = (positions < 2) | is_group_start(offsets // _MAX_MERGED_WINDOWS)
    return starts[is_run_start], doc_indices[is_run_start], anchors[is_run_start]


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the upper 32 bits."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def enumerate_windows(pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece index and the offset within that piece for every window, in order."""
    piece_indices = np.repeat(np.arange(len(pieces)), pieces["windows"].to_numpy())
    return piece_indices, index_in_group(is_group_start(piece_indices))


def spans_to_remove(
    texts: DataFrame,
    find_suspects: Callable[[], DataFrame],
    windows: SlidingWindows,
    acquit: Callable[[pa.RecordBatch], np.ndarray],
    bucket_pieces: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` covered by candidate windows that are not retained.

    ``find_suspects`` returns the candidate runs. ``acquit`` receives whole buckets of distinct
    pieces, each with its number of ``copies`` and the ``doc_id`` and ``start`` of the earliest.
    It returns a mask of the windows to retain in that earliest copy. Later copies are always
    removed, which avoids joining back on a hot key.
    """
    runs = F.sort_array(F.collect_list(F.struct("start", "windows", "anchor"))).alias(
        "runs"
    )
    spark = texts.sparkSession
    # Free the intermediate data from candidate selection before the texts are shuffled.
    candidates = stage_result_with_cleanup(
        spark, lambda: find_suspects().groupBy("doc_id").agg(runs)
    )
    pieces = stage(
        _deduplicate_pieces(_extract_pieces(texts.join(candidates, "doc_id"), windows))
    )
    small_buckets, skewed_buckets = split_by_group_size(
        pieces, ["anchor"], bucket_pieces
    )
    buckets = small_buckets.unionByName(
        _deduplicate_pieces(_explode_windows(skewed_buckets, windows))
    )

    def find_retained_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["anchor"]):
            yield _build_retained_runs(batch, acquit(batch))

    retained_runs = (
        buckets.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_retained_runs, "doc_id long, start int, end int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("acquitted"))
    )
    removal_spans = _covered(
        F.col("runs"), spans.spans_or_empty("acquitted"), windows.length
    )
    return candidates.join(retained_runs, "doc_id", "left").select(
        "doc_id", removal_spans.alias("spans")
    )


def with_removal_spans(texts: DataFrame, removal_spans: DataFrame) -> DataFrame:
    """Join each text to its ``spans`` to remove, defaulting to an empty array.

    Spans are never broadcast: they grow with the corpus and are much larger in memory than on disk.
    """
    joined = texts.join(removal_spans.hint("merge"), "doc_id", "left")
    return joined.withColumn("spans", spans.spans_or_empty("spans"))


def _extract_pieces(texts_with_runs: DataFrame, windows: SlidingWindows) -> DataFrame:
    def slice_runs(units: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "piece",
                windows.cut(units, run.start, run.windows + (windows.length - 1)),
            ),
        )

    pieces = F.inline(spans.let(windows.split(F.col("text")), slice_runs))
    return texts_with_runs.select("doc_id", pieces, F.lit(1).alias("copies"))


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    deduplicated = pieces.groupBy("anchor", "piece", "windows").agg(
        F.min(F.struct("doc_id", "start")).alias("earliest"),
        F.sum("copies").alias("copies"),
    )
    return deduplicated.select("anchor", "piece", "windows", "earliest.*", "copies")


def _explode_windows(pieces: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode pieces into one piece per window, using the hash of its full text as the anchor."""

    def slice_windows(units: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.col("windows") - 1)
        length = F.lit(windows.length)
        return F.transform(offsets, lambda offset: windows.cut(units, offset, length))

    exploded = F.posexplode(
        spans.let(windows.split(F.col("piece")), slice_windows)
    ).alias("offset", "piece")
    start = F.col("start") + F.col("offset")
    return pieces.select("doc_id", "start", "copies", exploded).withColumns(
        {"start": start, "windows": F.lit(1), "anchor": F.xxhash64("piece")}
    )


def _build_retained_runs(
    pieces: pa.RecordBatch, keep_mask: np.ndarray
) -> pa.RecordBatch:
    piece_indices, offsets = enumerate_windows(pieces)
    first_indices = np.flatnonzero(is_group_start(piece_indices, keep_mask))
    sizes = np.diff(first_indices, append=len(piece_indices))[keep_mask[first_indices]]
    first_indices = first_indices[keep_mask[first_indices]]
    starts = (
        pieces["start"].to_numpy()[piece_indices[first_indices]]
        + offsets[first_indices]
    )
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].to_numpy()[piece_indices[first_indices]],
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
        }
    )


def _covered(runs: Column, retained_runs: Column, length: int) -> Column:
    """Return the merged spans of windows that start in ``runs`` but not in ``retained_runs``."""
    run_ends = F.transform(runs, lambda run: run.start + run.windows)
    # An interval to remove starts where a candidate run starts or a retained run ends,
    # and ends where a candidate run ends or a retained run starts.
    starts = F.sort_array(F.concat(runs["start"], retained_runs["end"]))
    ends = F.sort_array(F.concat(run_ends, retained_runs["start"]))
    intervals = F.zip_with(starts, ends, lambda start, end: spans.span(start, end))
    return spans.let(
        F.filter(intervals, lambda interval: spans.span_length(interval) > 0),
        lambda to_remove: spans.merge_spans(
            to_remove["start"],
            F.transform(to_remove, lambda interval: interval.end + (length - 1)),
        ),
    )
