"""Benchmark decontamination using broadcast n-gram hashes and only built-in DataFrame functions.

Every sliding window of the corpus is hashed and looked up map-side, so only hits are shuffled.
Each hit is then verified against the n-gram's text to rule out hash collisions. Item ids are joined
once per distinct document and n-gram pair, and only when the output includes them.

Text is normalised by lower-casing A-Z; words are runs of digits, letters and non-ASCII characters.
An item shorter than the window yields one n-gram, and a null item or one with no words yields none.
Items sharing an ``item_id`` count as one. Items with a null id still match but are not reported.
Documents follow the package defaults: null text is empty, and each non-null ``doc_id`` counts once.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import spans
from tillbook.llm.rows import get_document_texts, deduplicate_by_key, text_or_empty
from tillbook.operators.frames import union_all
from tillbook.workspace import stage, stage_result_with_cleanup

WINDOW_WORDS = 10

# Maximum number of eight-byte hashes per broadcast. Each extra broadcast costs another corpus scan.
MAX_BROADCAST_HASHES = 8_000_000

_CHUNK_WORDS = 4096
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Find the documents that contain benchmark text, with one row per document.

    Returns ``doc_id``, ``spans`` (the maximal runs of matched words, by word index) and
    ``item_ids`` (the matched items, as sorted strings).
    """
    return _stage_contamination(
        get_document_texts(documents), benchmark, window, broadcast_hashes
    )


def remove_benchmark_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from every document.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` of the input, and ``spans`` and
    ``item_ids`` as in :func:`find_contamination`, which are empty for a clean document.
    """
    texts = get_document_texts(documents)
    contamination = _stage_contamination(texts, benchmark, window, MAX_BROADCAST_HASHES)
    leading_separators = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    words = F.regexp_extract_all("text", F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    cleaned_text = F.concat(
        leading_separators,
        F.array_join(spans.remove_elements_in_spans(words, F.col("spans")), ""),
    )
    # Count words before the join, so no text is shuffled if the caller selects only the statistics.
    texts_with_counts = texts.withColumn(
        "n_words", F.regexp_count("text", F.lit(_WORD)).cast("long")
    )
    return texts_with_counts.join(contamination, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("spans").isNull(), F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        "n_words",
        spans.spans_or_empty("spans").alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that contain no benchmark text, with all columns unchanged."""
    documents = deduplicate_by_key(documents, "doc_id", "text")

    def find_contaminated_ids() -> DataFrame:
        ngrams = stage(_build_benchmark_ngrams(benchmark, window))
        return (
            _find_verified_hits(documents, ngrams, MAX_BROADCAST_HASHES)
            .select("doc_id")
            .distinct()
        )

    contaminated_ids = stage_result_with_cleanup(
        documents.sparkSession, find_contaminated_ids
    )
    return documents.join(
        contaminated_ids, documents["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _stage_contamination(
    texts: DataFrame, benchmark: DataFrame, window: int, max_hashes: int
) -> DataFrame:
    def compute_contamination() -> DataFrame:
        ngrams = stage(_build_benchmark_ngrams(benchmark, window))
        hits = _find_verified_hits(texts, ngrams, max_hashes)
        matched_items = hits.select("doc_id", "gram").distinct().join(ngrams, "gram")
        item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
        return _merge_hit_spans(hits).join(
            matched_items.groupBy("doc_id").agg(item_ids), "doc_id"
        )

    return stage_result_with_cleanup(texts.sparkSession, compute_contamination)


def _find_verified_hits(
    texts: DataFrame, ngrams: DataFrame, max_hashes: int
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``gram`` for each window that matches an n-gram."""
    ngram_count, lengths = ngrams.agg(F.count("*"), F.collect_set("length")).first()
    windows = _explode_windows(
        texts.select("doc_id", _extract_words()), F.lit(sorted(lengths) or [1])
    )
    candidates = union_all(
        stage(_find_candidate_hits(windows, hashes))
        for hashes in _partition_hashes(ngrams, ngram_count, max_hashes)
    )
    return candidates.join(ngrams, "gram", "left_semi")


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's hits into maximal spans, pre-merging by chunk to limit row size."""

    def merge(intervals: DataFrame, *extra_keys: Column) -> DataFrame:
        merged_spans = spans.merge_spans(F.col("starts"), F.col("ends")).alias("spans")
        bounds = F.collect_list("start").alias("starts"), F.collect_list("end").alias(
            "ends"
        )
        return (
            intervals.groupBy("doc_id", *extra_keys)
            .agg(*bounds)
            .select("doc_id", merged_spans)
        )

    chunk_spans = merge(hits, F.floor(F.col("start") / _CHUNK_WORDS))
    return merge(chunk_spans.select("doc_id", F.inline("spans")))


def _extract_words() -> Column:
    lowercased = F.translate(
        text_or_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _explode_windows(df: DataFrame, lengths: Column) -> DataFrame:
    """Explode ``words`` into one hashed window per in-bounds ``start`` and ``length``.

    Whole-stage codegen streams these rows without materialising them, so the words are not copied.
    An inner explode would make Spark tokenise each text again just to check that it has words.
    """
    starts = df.select("*", F.posexplode_outer("words").alias("start", "word"))
    windows = starts.withColumn("length", F.explode(lengths))
    valid_windows = windows.filter(F.col("start") + F.col("length") <= F.size("words"))
    return valid_windows.withColumn("hash", F.xxhash64(_window_words()))


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _ngram() -> Column:
    return F.array_join(_window_words(), " ").alias("gram")


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _extract_words())
    windows = _explode_windows(items, F.array(F.least(F.size("words"), F.lit(window))))
    return windows.select("hash", "length", _ngram(), "item_id").distinct()


def _partition_hashes(
    ngrams: DataFrame, ngram_count: int, max_hashes: int
) -> list[DataFrame]:
    """Partition the n-gram hashes evenly into as few buckets as ``max_hashes`` allows."""
    n_buckets = max(1, math.ceil(ngram_count / max_hashes))
    hashes = ngrams.select("hash").distinct()
    return [
        hashes.filter(F.pmod("hash", F.lit(n_buckets)) == bucket)
        for bucket in range(n_buckets)
    ]


def _find_candidate_hits(windows: DataFrame, hashes: DataFrame) -> DataFrame:
    candidates = windows.join(F.broadcast(hashes), "hash", "left_semi")
    end = (F.col("start") + F.col("length")).alias("end")
    return candidates.select("doc_id", "start", end, _ngram())
