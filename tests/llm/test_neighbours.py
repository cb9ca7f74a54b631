import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import neighbours, queries
from creditloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    build_centroid_links,
    squared_distances,
)
from creditloom.llm.neighbours import find_neighbours, search
from creditloom.llm.vector_index import build_index, select_replicas
from tests import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import NAN, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"
NEIGHBOUR_COLUMNS = "query_id", "rank", "vec_id", "score"


def assert_high_recall(result, ids, vectors, k):
    index_by_id = dict(zip(ids, range(len(ids))))
    hit_counts = []
    assert set(result.query_id) == {vec_id for vec_id in ids if vec_id % 20 == 0}
    for query_id, rows in result.sort_values("rank").groupby("query_id"):
        scores = vectors.astype(float) @ vectors[index_by_id[query_id]].astype(float)
        np.testing.assert_allclose(
            rows.score, scores[rows.vec_id.map(index_by_id)], rtol=1e-12
        )
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        scores[index_by_id[query_id]] = -np.inf
        hit_counts.append(
            len(set(rows.vec_id) & set(ids[np.lexsort((ids, -scores.round(9)))[:k]]))
        )
    assert np.mean(hit_counts) >= 0.9 * k


def test_centroids_are_balanced_and_graph_search_finds_nearest():
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.normal(size=(4000, 8)), rng.normal(5, 0.05, size=(2000, 8))]
    )
    graph = CentroidGraph(fit_balanced_centroids(points, 150, rng), rng)
    nearest = squared_distances(points, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest).max() <= 2.5 * 6000 / 150
    assert (graph.search(points, 16)[0][:, 0] == nearest).mean() > 0.98
    assert sorted(graph.search(points[:1], 1000)[0][0]) == list(range(150))


def reference_beam_search(centroids, adjacency, entry_points, point, beam_width):
    """Run a best-first search for one point, breaking distance ties by discovery order."""
    distances, expanded, frontier = {}, set(), entry_points
    while True:
        distances |= {
            node: ((centroids[node] - point) ** 2).sum() for node in frontier.tolist()
        }
        candidates = sorted(distances, key=distances.get)[:beam_width]
        unexpanded = [node for node in candidates if node not in expanded]
        if not unexpanded:
            return candidates
        expanded.add(unexpanded[0])
        frontier = adjacency[unexpanded[0]]


@pytest.mark.parametrize("beam", [1, 16, 64, 500])
def test_graph_search_matches_reference_including_ties(beam):
    rng = np.random.default_rng(4)
    centroids, points = (
        rng.integers(4, size=(num_rows, 6)).astype(float) for num_rows in (200, 20)
    )
    adjacency = build_centroid_links(centroids, np.arange(200))
    entry_points = np.random.default_rng(5).permutation(200)[: adjacency.shape[1]]
    result, _ = CentroidGraph(centroids, np.random.default_rng(5), adjacency).search(
        points, beam
    )
    assert result.tolist() == [
        reference_beam_search(centroids, adjacency, entry_points, point, beam)
        for point in points
    ]


def test_graph_search_does_not_copy_points_per_edge():
    rng = np.random.default_rng(6)
    graph = CentroidGraph(rng.normal(size=(200, 64)), rng)
    points = rng.normal(size=(1000, 64))
    tracemalloc.start()
    try:
        graph.search(points, 16)
        assert tracemalloc.get_traced_memory()[1] < 12 * points.nbytes
    finally:
        tracemalloc.stop()


def test_duplicate_query_id_excludes_self_matches_and_invalid_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (0, [0.0, 9.0]),
        (1, [2.0, 1.0]),
        (2, None),
        (None, [5.0, 5.0]),
    ]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result = find_neighbours(vectors_df, vectors_df.where("vec_id = 0"), 3).select(
        *NEIGHBOUR_COLUMNS
    )
    assert list(map(tuple, result.collect())) == [(0, 1, 1, 9.0)]


def test_recall_with_unequal_norms_and_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PAGE_ROWS", 40)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.3, size=(3000, 12)
    )
    vectors = (vectors * rng.uniform(0.5, 2, size=(3000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, sample_values=12_000)
    assert (
        index.postings.count()
        == index.home_sizes.sum()
        == 3000
        < index.list_sizes[0].sum()
    )

    result = search(index, vectors_df.where(F.col("vec_id") % 20 == 0), 10)
    assert result.pruning.recall >= neighbours.TARGET_RECALL
    assert_high_recall(result.neighbours.toPandas(), np.arange(3000), vectors, 10)


def test_replica_selection_skips_centroids_in_the_same_direction():
    centroids = np.array([[1, 0], [1, 0.1], [-1.01, 0], [0, 2]])
    point = np.zeros((1, 2))
    replica_mask = select_replicas(
        centroids, np.arange(4)[None], squared_distances(point, centroids)
    )
    assert replica_mask.tolist() == [[True, False, True, False]]


def test_splits_full_posting_lists_and_scores_under_ten_percent_of_clustered_vectors(
    spark,
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=10_000)] + rng.normal(
        0, 0.4, size=(10_000, 32)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, sample_values=40 * 32)
    assert 80 <= len(index.home_sizes) <= 120 and index.home_sizes.sum() == 10_000

    result = search(index, vectors_df.where(F.col("vec_id") % 20 == 0), 10)
    assert result.scored_share < 0.1
    assert_high_recall(result.neighbours.toPandas(), np.arange(10_000), vectors, 10)


def test_mixed_dimensions_are_searched_separately_or_rejected(spark):
    vectors_df = make_df(
        spark,
        enumerate(
            [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0], [1.0, 1.0, 1.0], [2.0, 2.0, 2.0]]
        ),
        VECTORS_SCHEMA,
    )
    result = find_neighbours(
        vectors_df, vectors_df.where("vec_id IN (0, 3)"), 1
    ).select(*NEIGHBOUR_COLUMNS)
    assert sorted(map(tuple, result.collect())) == [(0, 1, 2, 3.0), (3, 1, 4, 6.0)]
    with pytest.raises(ValueError, match="of 2 and of 3 components"):
        build_index(vectors_df)
    with pytest.raises(ValueError, match="the queries have"):
        search(build_index(vectors_df.where("vec_id < 3")), vectors_df, 1)


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (8, [2.0, -5.0]),
        (8, [2.0, -5.0]),
        (7, [-1.0, 0.0]),
        (7, [0.5, 0.0]),
    ]
    vectors_df = make_df(
        spark,
        [*enumerate(invalid_vectors, start=100), (None, [9.0, 9.0]), *valid_rows],
        VECTORS_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df, "lists", "norm", "score")
    result = find_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 100"), 20
    ).select(*NEIGHBOUR_COLUMNS)
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 8, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 7, 0.5),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "one row"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result = search(build_index(vectors_df), vectors_df, 5).neighbours
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.collect() == []
    )


def test_query_meets_recall_target(spark, data_dir):
    embeddings = brute_force.load(data_dir, "embeddings")
    result = queries.nearest_neighbours(spark, data_dir).toPandas()
    assert_high_recall(
        result, embeddings.vec_id.to_numpy(), np.stack(embeddings.embedding), 20
    )
    assert result.scored_share.max() < 1
