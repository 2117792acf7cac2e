"""Remove repeated word windows, using a count-min sketch as a prefilter.

The first pass counts every window in a sketch, keyed by the hash of its anchor (see
:mod:`tillbook.llm.pieces`). Windows in the same run contain the anchor at different offsets, so
they are distinct and one increment covers them all. Periodic text produces at least two runs,
and the counters saturate at two. The sketch can therefore only overestimate.

The second pass extracts only the candidate duplicate windows and groups them by their words.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import spans
from tillbook.llm.batches import to_bytes_array, is_group_start
from tillbook.llm.count_min import KEYS_PER_BLOCK, build_sketch
from tillbook.llm.pieces import (
    MAX_PIECES_PER_BUCKET,
    RUNS_SCHEMA,
    SlidingWindows,
    find_minimizer_runs,
    hash_ngrams,
    spans_to_remove,
    with_removal_spans,
)
from tillbook.llm.rows import get_document_texts, frugal_staging
from tillbook.workspace import stage, stage_result_with_cleanup

WINDOW_WORDS = 35


def remove_repeated_windows(
    documents: DataFrame,
    length: int = WINDOW_WORDS,
    keys_per_block: float = KEYS_PER_BLOCK,
    bucket_pieces: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and all occurrences are removed, both within and across documents.

    Returns ``doc_id``, the input word count ``n_words``, the removed ``spans`` as word indices, and
    ``text``, the remaining words joined by single spaces. Null text has no words. Rows with a null
    id are dropped. Duplicate rows count as one document, not as repeated text.
    """
    if length < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    texts = get_document_texts(documents)
    windows = SlidingWindows(length, _split_words, _slice_words)
    find_candidates = partial(_find_candidate_runs, texts, length, keys_per_block)
    should_keep = partial(_is_unique_window, length=length)
    find_spans = partial(
        spans_to_remove, texts, find_candidates, windows, should_keep, bucket_pieces
    )
    with frugal_staging(spark):
        duplicate_spans = stage_result_with_cleanup(spark, find_spans)
    tokenized = with_removal_spans(texts, duplicate_spans).withColumn(
        "words", _split_words(F.col("text"))
    )
    return tokenized.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "spans",
        F.array_join(
            spans.remove_elements_in_spans(F.col("words"), F.col("spans")), " "
        ).alias("text"),
    )


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def _slice_words(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, size), " ")


def _find_candidate_runs(
    texts: DataFrame, length: int, keys_per_block: float
) -> DataFrame:
    ngram_size = max(1, length // 3)

    def hash_word_ngrams(words: np.ndarray) -> np.ndarray:
        return hash_ngrams(words, 1, ngram_size)

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes_per_doc = [
                np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
                for text in to_bytes_array(batch["text"])
            ]
            doc_ids = batch["doc_id"].to_numpy()
            doc_offsets = np.cumsum([0, *map(len, hashes_per_doc)])
            word_hashes = np.concatenate(hashes_per_doc)
            yield from find_minimizer_runs(
                doc_ids, doc_offsets, word_hashes, hash_word_ngrams, ngram_size, length
            )

    runs = stage(texts.mapInArrow(generate_runs, RUNS_SCHEMA))
    return build_sketch(runs, "anchor", keys_per_block).estimated_repeated(
        runs, "anchor"
    )


def _is_unique_window(buckets: pa.RecordBatch, length: int) -> np.ndarray:
    """Return a mask over the pieces' windows, true where the word sequence occurs only once."""
    windows_per_piece = buckets["windows"].to_numpy()
    is_unique = np.repeat(buckets["copies"].to_numpy() == 1, windows_per_piece)
    texts = to_bytes_array(buckets["piece"])
    offsets = np.cumsum([0, *windows_per_piece])
    group_starts = np.flatnonzero(is_group_start(buckets["anchor"].to_numpy()))
    for start, end in zip(group_starts, [*group_starts[1:], len(buckets)], strict=True):
        if end - start > 1:
            windows = [
                window
                for piece in texts[start:end]
                for window in _extract_windows(piece, length)
            ]
            counts = Counter(windows)
            is_unique[offsets[start] : offsets[end]] &= [
                counts[window] == 1 for window in windows
            ]
    return is_unique


def _extract_windows(piece: bytes, length: int) -> list[bytes]:
    words = piece.split()
    return [
        b" ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]
