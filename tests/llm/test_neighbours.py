import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_df, read_sample_table
from tillbook.llm.neighbours import build_index, compute_recall_by_probes, search
from tillbook.llm.queries import nearest_neighbours
from tillbook.llm.routing import partition_graph, build_knn_graph

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(count, dimensions=16):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(25, dimensions))
    noise = 0.35 * rng.normal(size=(count, dimensions))
    return (centroids[rng.integers(25, size=count)] + noise).astype(np.float32)


def brute_force_knn(vectors, k, query_step):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in ids[ids % query_step == 0]:
        scores = np.cumsum(matrix * np.array(vectors[query_id], float), axis=1)[:, -1]
        nearest = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(nearest, 1)
        ]
    return sorted(rows)


def compute_recall(actual, expected):
    pairs = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    return np.mean(
        [(query_id, vec_id, score) in pairs for query_id, _, vec_id, score in expected]
    )


def select_every_nth_vector(index, step):
    return index.vectors.filter(F.col("vec_id") % step == 0)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_vectors(2000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(graph, points, 10, np.random.default_rng(0))
    assert (
        180 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 221
    )
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.85


def test_few_probes_meet_recall_target_on_clustered_vectors(spark):
    vectors = dict(enumerate(generate_clustered_vectors(4000).tolist()))
    index = build_index(
        create_df(spark, vectors.items(), VECTORS_SCHEMA), training_vectors=1500
    )
    assert index.vectors.count() == 4000
    recalls = compute_recall_by_probes(index, select_every_nth_vector(index, 20), 10)
    assert len(recalls) == 15 and recalls[3] >= 0.95
    actual = search(index, select_every_nth_vector(index, 20), 10).collect()
    assert (
        len(actual) == 2000
        and compute_recall(actual, brute_force_knn(vectors, 10, 20)) >= 0.95
    )


def test_blockwise_search_is_exact_and_breaks_ties_by_smallest_id(
    spark, as_on_a_cluster
):
    points = generate_clustered_vectors(300)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -100))
    index = build_index(create_df(spark, vectors.items(), VECTORS_SCHEMA), partitions=3)
    actual = search(
        index, select_every_nth_vector(index, 5), 7, probes=3, block_rows=40
    )
    assert sorted(actual.collect()) == brute_force_knn(vectors, 7, 5)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        0: [1.0, 2.0],
        1: [-1.0, 0.0],
        2: [3.0, 0.0],
        3: [0.5, 0.5],
        4: [0.0, -2.0],
    }
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    truncated = {**valid, 2: [3.0]}
    duplicate_row = (0, valid[0])
    null_id_row = (None, [9.0, 9.0])
    rows = [*truncated.items(), duplicate_row, null_id_row, *enumerate(invalid, 10)]
    df = create_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "'x' AS partition", "'x' AS score"
    )
    actual = search(build_index(df, partitions=2), df, 20, probes=1)
    assert sorted(actual.collect()) == brute_force_knn(valid, 20, 1)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    df = create_df(spark, rows, VECTORS_SCHEMA)
    actual = search(build_index(df), df, 5)
    assert (actual.columns, actual.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_nearest_neighbours_query_meets_recall_target(spark, small_source):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_table(small_source, "embeddings")
    }
    actual = nearest_neighbours(spark, small_source).collect()
    expected = brute_force_knn(vectors, 20, 20)
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
