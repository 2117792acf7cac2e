"""PII detection and redaction using boosted trees over candidate spans.

Strict rules find unambiguous matches. Looser patterns generate additional, overlapping candidates
(see :mod:`tillbook.llm.pii_patterns`), which the trees score on format and context. Candidates are
then filtered by a calibrated threshold for each PII kind.

The trees are fitted on a bounded sample and compiled into a SQL expression. Detection and
redaction then run as row-level DataFrame expressions, with no Python on executors and no shuffle.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import spans
from tillbook.llm.boosting import Forest, fit_forest, sigmoid
from tillbook.llm.pii_examples import generate_synthetic_examples
from tillbook.llm.pii_patterns import PII_KINDS, RULES, extract_candidates, find_matches
from tillbook.llm.rows import sample_by_hash, text_or_empty
from tillbook.operators.frames import scatter
from tillbook.workspace import short_lived_scratch, stage

# Maximum labelled candidates collected for training. About a quarter of the texts are held out
# for calibration.
MAX_TRAINING_CANDIDATES = 20_000

# The cost of a missed span relative to that of an unnecessary redaction.
FALSE_NEGATIVE_COST = 2.0


class PiiDetector(NamedTuple):
    """Boosted trees, their Platt scaling coefficients, and a probability threshold per PII kind."""

    forest: Forest
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def fit_default_detector(spark: SparkSession) -> PiiDetector:
    """Fit a detector on synthetic examples, for a corpus without annotations."""
    with short_lived_scratch():
        return fit_detector(generate_synthetic_examples(spark))


def fit_detector(
    labelled: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> PiiDetector:
    """Fit on ``text`` and its ground-truth ``spans`` (``start``, ``end``, ``kind``; null for none).

    A candidate is labelled positive if it exactly matches a ground-truth span. Raises
    ``ValueError`` if the texts yield no candidates.
    """

    def build_example(match: Column, features: Column) -> Column:
        return spans.span(match.start, match.end, kind=match.kind, features=features)

    texts = labelled.select(
        text_or_empty("text").alias("text"), F.col("spans").alias("truth")
    )
    candidates = scatter(texts).select(
        "*", F.inline(extract_candidates(F.col("text"), build_example))
    )
    is_positive = F.exists(
        "truth",
        lambda span: F.struct(span.start, span.end, span.kind)
        == F.struct("start", "end", "kind"),
    )
    examples = candidates.select(
        F.xxhash64("text", "start", "features").alias("key"),
        "kind",
        "features",
        F.coalesce(is_positive, F.lit(False)).alias("right"),
        (F.xxhash64("text") % 4 == 0).alias("calibrates"),
    )
    with short_lived_scratch():
        sample = sample_by_hash(stage(examples), "key", max_candidates).collect()
    if not sample:
        raise ValueError("the labelled texts hold no candidate to learn from")

    _, kinds, feature_matrix, labels, is_holdout = map(
        np.array, zip(*sample, strict=True)
    )
    forest = fit_forest(
        feature_matrix[~is_holdout],
        labels[~is_holdout],
        trees=40,
        depth=5,
        learning_rate=0.4,
    )
    margins, labels, kinds = (
        forest.margins(feature_matrix[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = _fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _find_min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in PII_KINDS
    }
    return PiiDetector(forest, slope, intercept, thresholds)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by damped Newton steps, with L2 regularisation towards the identity."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    weights = prior
    for _ in range(50):
        probabilities = sigmoid(inputs @ weights)
        hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs + np.eye(
            2
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probabilities) + prior - weights
        )
        weights = weights + step / max(1, 4 * np.abs(step).max())
    return float(weights[0]), float(weights[1])


def _find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the theoretical optimum."""
    thresholds = np.linspace(0.05, 0.95, 19)
    predictions = probabilities >= thresholds[:, None]
    costs = false_negative_cost * (labels & ~predictions).sum(axis=1) + (
        ~labels & predictions
    ).sum(axis=1)
    return float(
        thresholds[
            np.lexsort((np.abs(thresholds - 1 / (1 + false_negative_cost)), costs))[0]
        ]
    )


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's ``doc_id``, its PII ``spans`` in text order, and its ``redacted`` text.

    A span has ``start`` and exclusive ``end`` in code points, ``kind``, ``by_rule`` and ``chance``
    (its probability). Rule matches are always kept, even if they overlap. Model predictions are
    kept unless another span contains them. Rows are processed independently, including those with
    null or duplicate ids. A null text has no spans and stays null.
    """
    with_spans = _with_pii_spans(documents.select("doc_id", "text"), detector)
    return with_spans.select("row.doc_id", "spans", _redacted_text().alias("redacted"))


def redact(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans become one placeholder of the first span's kind. Texts without PII are
    unchanged.
    """
    row = F.col("row").withField("text", _redacted_text())
    # Unpack with a generator, so that Spark cannot rerun detection for each reference to the text.
    return _with_pii_spans(documents, detector).select(F.inline(F.array(row)))


def _with_pii_spans(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``text``, its PII ``spans``, and the input ``row``, nested to avoid name clashes."""
    text = F.col("text")
    rows = documents.select(
        F.struct("*").alias("row"), text_or_empty("text").alias("text")
    )
    margin = detector.forest.margin_sql("features")
    log_odds = f"{detector.slope:.17e} * {margin} + {detector.intercept:.17e}"
    to_probability = F.expr(f"features -> 1 / (1 + exp(-({log_odds})))")

    def build_span(match: Column, by_rule: bool, probability: Column) -> Column:
        fields = {"kind": match.kind, "by_rule": F.lit(by_rule), "chance": probability}
        return spans.span(match.start, match.end, **fields)

    def score_candidate(match: Column, features: Column) -> Column:
        """Score a candidate on extraction, to avoid holding all features of a long text at once."""
        return build_span(
            match,
            False,
            F.call_function("transform", F.array(features), to_probability)[0],
        )

    thresholds = F.create_map(
        *(F.lit(part) for pair in detector.thresholds.items() for part in pair)
    )
    model_spans = F.filter(
        extract_candidates(text, score_candidate),
        lambda span: span.chance >= thresholds[span.kind],
    )
    rule_spans = F.transform(
        find_matches(text, RULES), lambda match: build_span(match, True, F.lit(1.0))
    )
    pii_spans = spans.let(
        _sort_spans(F.concat(rule_spans, model_spans)), _drop_contained_candidates
    )
    return rows.select("row", "text", pii_spans.alias("spans"))


def _sort_spans(pii_spans: Column) -> Column:
    """Sort spans by start, then longest first, rule matches first, and most probable first."""

    def add_sort_keys(span: Column) -> Column:
        keys = {
            "from": span.start,
            "to": -span.end,
            "guessed": ~span.by_rule,
            "doubt": -span.chance,
        }
        return F.struct(
            *(key.alias(name) for name, key in keys.items()), span.alias("span")
        )

    return F.sort_array(F.transform(pii_spans, add_sort_keys))["span"]


def _running_max_end(ordered: Column) -> Column:
    """Return the running maximum of ``end``, up to and including each span."""
    return spans.prefix_scan(ordered["end"], F.greatest)


def _drop_contained_candidates(ordered: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span.by_rule
            | (i == 0)
            | (span.end > F.get(max_ends, i - 1)),
        )

    return spans.let(_running_max_end(ordered), filter_spans)


def _redacted_text() -> Column:
    pii_spans = F.col("spans")

    def replace_spans(encoded_text: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            segment = F.concat(
                spans.slice_fixed_width(encoded_text, previous_end, span.start),
                placeholder,
            )
            return F.when(span.start >= previous_end, segment)

        suffix = spans.slice_fixed_width(
            encoded_text, F.element_at(max_ends, -1), F.length("text")
        )
        return F.concat(F.array_join(F.transform(pii_spans, build_segment), ""), suffix)

    redacted = spans.let(
        spans.to_fixed_width(F.col("text")),
        lambda encoded_text: spans.let(
            _running_max_end(pii_spans),
            lambda max_ends: replace_spans(encoded_text, max_ends),
        ),
    )
    return F.when(F.size(pii_spans) > 0, redacted).otherwise(
        F.col("row.text").cast("string")
    )
