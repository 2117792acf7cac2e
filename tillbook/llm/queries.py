"""Queries that run each corpus operator on a full table and return easily comparable results.

A source folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Where an operator rewrites text, its query reports sizes and a digest instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import remove_benchmark_spans
from tillbook.llm.extraction import extract_main_text
from tillbook.llm.neighbours import build_index, search
from tillbook.llm.packing import pack_documents
from tillbook.llm.pii import fit_default_detector, detect_pii
from tillbook.llm.pii_patterns import PII_KINDS, RULES
from tillbook.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_documents
from tillbook.llm.rows import read_corpus_table
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.spans import total_span_length
from tillbook.llm.substring_dedup import remove_repeated_windows
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.llm.tokens import read_vocabulary
from tillbook.llm.warc import read_archive, write_archive
from tillbook.workspace import resolve_output_folder


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by a 10-word window that matches a benchmark item."""
    documents = read_corpus_table(spark, source, "documents")
    decontaminated = remove_benchmark_spans(
        documents, read_corpus_table(spark, source, "benchmark")
    )
    return decontaminated.select(
        "doc_id",
        "n_words",
        total_span_length(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Count rule-based PII matches per document, and list both rule and model spans."""
    documents = read_corpus_table(spark, source, "documents")
    detections = detect_pii(documents, fit_default_detector(spark))
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_rule_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        F.sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans sorted by offset as comma-separated ``kind:start:end``, grouped by kind."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter(spans, lambda span: span.kind == kind)

    by_kind = F.concat(*map(filter_by_kind, PII_KINDS))
    formatted = F.transform(
        by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def nearest_neighbours(
    spark: SparkSession, source: str, k: int = 20, stride: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``stride``."""
    index = build_index(read_corpus_table(spark, source, "embeddings"))
    return search(index, index.vectors.filter(F.col("vec_id") % stride == 0), k)


def packed_sequences(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack every document's tokens into training sequences of 512 to 8,192 tokens."""
    documents = read_corpus_table(spark, source, "documents")
    return pack_documents(documents, read_vocabulary(vocabulary))


def warc_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write every page as a WARC record, then read the records back and return their metadata."""
    folder = f"{resolve_output_folder(spark, output)}/archive"
    write_archive(read_corpus_table(spark, source, "pages"), folder)
    records = read_archive(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_corpus_table(spark, source, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the 100-byte substrings that occur earlier in the corpus."""
    return remove_repeated_bytes(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_windows(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the 35-word windows that occur elsewhere in the corpus."""
    return remove_repeated_windows(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def held_out() -> Column:
    """Check whether a row's ``doc_id`` hashes into the 20% held-out test split."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    documents = read_corpus_table(spark, source, "documents")
    labels = read_corpus_table(spark, source, "labels").filter(~held_out())
    return score_documents(documents, fit_quality_model(documents, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
