"""Quality classifier using histogram gradient-boosted trees over document-level text features.

The trees are fitted on a bounded sample of labelled documents and serialized to tasks as flat
arrays. Scoring is a map over the corpus with no shuffle, and reads only the text.
"""

import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import to_bytes_array
from tillbook.llm.boosting import Forest, fit_forest, sigmoid
from tillbook.llm.rows import sample_by_hash, get_document_texts, text_or_empty
from tillbook.workspace import short_lived_scratch, stage

# Maximum size of the training sample. This bounds both the broadcast and the collect.
MAX_TRAINING_DOCUMENTS = 50_000

MIN_QUALITY_SCORE = 0.3

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"<>{}[]()",
    "symbols": b"#$%&*+=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

FEATURE_NAMES = (
    "bytes",
    "words",
    "lines",
    "mean_word_length",
    "longest_word",
    "words_per_line",
    "distinct_words",
    "top_word",
    "doubled_words",
    "distinct_pairs",
    "short_words",
    "distinct_lines",
    "finished_lines",
    *_BYTE_CLASSES,
)


def extract_text_features(text: bytes) -> list[float]:
    """Compute :data:`FEATURE_NAMES` for UTF-8 text: sizes, then ratios. Empty text gives zeros."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    return [
        len(text),
        len(words),
        len(lines),
        lengths.sum() * per_word,
        lengths.max(initial=0),
        len(words) * per_line,
        len(word_counts) * per_word,
        max(word_counts.values(), default=0) * per_word,
        sum(map(eq, words, words[1:])) * per_word,
        len(set(zip(words, [*words[1:], b""], strict=False))) * per_word,
        np.count_nonzero(lengths <= 3) * per_word,
        len(set(lines)) * per_line,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) * per_line,
        *(class_counts / max(len(text), 1)),
    ]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    features = [extract_text_features(text) for text in to_bytes_array(texts)]
    return np.array(features, float).reshape(len(texts), len(FEATURE_NAMES))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from text.

    Null or invalid labels, and labels with no matching document, are ignored. If a document has
    several labels, the maximum is used. With no usable labels, every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    texts = get_document_texts(documents)
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        F.col("quality").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    with short_lived_scratch():
        matched_labels = stage(valid_labels.join(texts, "doc_id", "left_semi"))
        sample = F.broadcast(
            sample_by_hash(matched_labels, "doc_id", training_documents)
        )
        labelled = texts.join(sample, "doc_id").withColumn(
            "statistics", extract_features("text")
        )
        examples = labelled.drop("text").toArrow().sort_by("doc_id")
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(FEATURE_NAMES)), examples["quality"].to_numpy()
    )


def quality_score(model: Forest, text_col: str = "text") -> Column:
    """Return the probability that a text is high quality. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.margins(_build_feature_matrix(texts))))

    return score(text_or_empty(text_col))


def score_documents(documents: DataFrame, model: Forest) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, with one row per non-null id."""
    return get_document_texts(documents).select(
        "doc_id", quality_score(model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns. Ids are not checked."""
    return documents.filter(quality_score(model) >= min_score)
