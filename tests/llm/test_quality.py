import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    index_by_id,
    documents,
    create_df,
    prose,
    read_sample_table,
)
from tillbook.llm.boosting import fit_forest, sigmoid
from tillbook.llm.quality import (
    FEATURE_NAMES,
    drop_low_quality,
    fit_quality_model,
    score_documents,
    extract_text_features,
)
from tillbook.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    """Generate synthetic low-quality text by repeating a single word."""
    return f"{prose(seed, 1)} " * words


@pytest.fixture(scope="module")
def ring():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    return features, (np.hypot(features[:, 0], features[:, 1]) < 1.2).astype(int)


def test_forest_learns_nonlinear_decision_boundary(ring):
    features, labels = ring
    forest = fit_forest(features[:3000], labels[:3000])
    assert np.mean((forest.margins(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_forest_sql_margins_match_python_margins(spark, ring):
    features, labels = ring
    forest = fit_forest(features, labels, trees=10)
    df = create_df(
        spark, [(row.tolist(),) for row in features[:200]], "features array<double>"
    )
    margins = [row[0] for row in df.selectExpr(forest.margin_sql("features")).collect()]
    assert margins == pytest.approx(forest.margins(features[:200]))


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_predicts_that_class(ring, label):
    forest = fit_forest(ring[0][:50], np.full(50, label))
    assert sigmoid(forest.margins(ring[0])) == pytest.approx(label, abs=0.02)


def test_text_features_match_hand_computed_values():
    actual = dict(
        zip(FEATURE_NAMES, extract_text_features(b"Go go go now.\n\n#1"), strict=True)
    )
    expected = {
        "words": 5,
        "lines": 2,
        "top_word": 0.4,
        "doubled_words": 0.2,
        "symbols": 1 / 17,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not any(extract_text_features(b""))


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    texts = {n: (junk if n % 3 == 0 else prose)(n, 20 + n) for n in range(150)}
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100)]
    labels += [*labels[:5], (None, 0), (101, None), (102, 7), (999, 0)]
    corpus = create_edge_case_documents(spark, texts)
    model = fit_quality_model(
        corpus, create_df(spark, labels, LABELS_SCHEMA), training_documents=80
    )

    filtered_df = drop_low_quality(corpus, model)
    assert filtered_df.columns == corpus.columns
    high_quality_texts = [text for doc_id, text in texts.items() if doc_id % 3]
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        3 * high_quality_texts
    )

    edge_cases = dict(
        enumerate([*EDGE_CASE_TEXTS, f"{prose(1, 100)} {junk(2, 200_000)}"])
    )
    scores = dict(
        index_by_id(
            score_documents(create_edge_case_documents(spark, edge_cases), model)
        ).values()
    )
    assert scores.keys() == edge_cases.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[len(EDGE_CASE_TEXTS)] < 0.3


def test_empty_tables(spark):
    model = fit_quality_model(documents(spark, {}), create_df(spark, [], LABELS_SCHEMA))
    assert score_documents(documents(spark, {}), model).count() == 0
    assert score_documents(documents(spark, {1: "text"}), model).first().score == 0.5


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, medium_source):
    scores = index_by_id(quality_scores(spark, medium_source))
    assert len(scores) == len(read_sample_table(medium_source, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in scores.items()
    )
    is_correct = [
        scores[label["doc_id"]].predicted == label["quality"]
        for label in read_sample_table(medium_source, "labels")
        if scores[label["doc_id"]].held_out
    ]
    assert np.mean(is_correct) >= 0.93
