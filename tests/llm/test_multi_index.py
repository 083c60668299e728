import math
from dataclasses import replace

import numpy as np
import pytest

from millrace.llm import multi_index
from millrace.llm.codebooks import Codebooks
from millrace.llm.multi_index import MultiIndex, measure_recall
from tests.llm.corpus import with_conflicting_columns
from tests.support.tables import assert_same_rows, collect_rows


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")


def brute_force_knn(points: np.ndarray, query_stride: int, k: int = 10) -> list[tuple]:
    results = []
    for query_id in range(0, len(points), query_stride):
        distances = np.linalg.norm(points.astype(np.float64) - points[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return results


def test_traverse_yields_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    assert (
        list(codebooks.traverse(query))
        == np.argsort(np.linalg.norm(centroids - query, axis=1)).tolist()
    )


def test_full_traversal_is_exact_with_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "_TILE_QUERIES", 8)
    points = np.random.default_rng(0).normal(size=(900, 7)).astype(np.float32)
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()))
    actual = MultiIndex.build(vectors, sample_rows=200).search(
        vectors.where("vec_id % 20 = 0"), recall=1
    )
    assert_same_rows(actual, brute_force_knn(points, 20))


@pytest.mark.parametrize(("spread", "most_visited"), [(0.0, 0.8), (4.0, 0.2)])
def test_meets_target_recall_without_full_scan(spark, spread, most_visited):
    rng = np.random.default_rng(1)
    centroids = spread * rng.normal(size=(30, 24))
    points = (
        centroids[rng.integers(30, size=6000)] + rng.normal(size=(6000, 24))
    ).astype("f4")
    vectors = table(spark, enumerate(points.tolist()))
    index = MultiIndex.build(vectors, sample_rows=3000)
    ground_truth = spark.createDataFrame(
        brute_force_knn(points, 100),
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    assert index.entries.count() == 6000 and len(index.sample) == 3000
    searcher = index.searcher()
    assert searcher.depth < most_visited * 6000
    assert (
        measure_recall(searcher.search(vectors.where("vec_id % 100 = 0")), ground_truth)
        >= 0.9
    )


@pytest.mark.parametrize("tuned_on_queries", [True, False])
def test_meets_target_recall_with_many_centroids_and_small_sample(
    spark, monkeypatch, tuned_on_queries
):
    monkeypatch.setattr(multi_index, "_CELL_ROWS", 1)
    points = np.random.default_rng(4).normal(size=(12_000, 48))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype("f4")
    vectors = table(spark, enumerate(points.tolist()))
    index = MultiIndex.build(vectors, sample_rows=200)
    queries = vectors.where("vec_id % 30 = 0")
    actual = (
        index.search(queries) if tuned_on_queries else index.searcher().search(queries)
    )
    ground_truth = spark.createDataFrame(
        brute_force_knn(points, 30),
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    assert measure_recall(actual, ground_truth) >= 0.96


def test_search_only_considers_candidates_from_traversed_cells(spark):
    points = np.random.default_rng(2).normal(size=(2000, 16)).astype("f4").astype("f8")
    vectors = table(spark, enumerate(points.tolist()))
    searcher = replace(MultiIndex.build(vectors).searcher(recall=1), depth=40)
    cell_assignments, expected = searcher.codebooks.cell_of(points), []
    for query_id in range(0, 2000, 100):
        cells, candidates = searcher.codebooks.traverse(points[query_id]), []
        while len(candidates) < 40:
            candidates += np.flatnonzero(cell_assignments == next(cells)).tolist()
        nearest = sorted(
            (math.dist(points[query_id], points[vec_id]), vec_id)
            for vec_id in candidates
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:10], 1)
        ]
    assert {row[:3] for row in expected} != {
        row[:3] for row in brute_force_knn(points, 100)
    }
    assert_same_rows(searcher.search(vectors.where("vec_id % 100 = 0")), expected)


def test_indexes_all_duplicates_but_reranks_only_top_k_candidates(spark):
    index = MultiIndex.build(
        table(spark, [(vec_id, [1.0, float(vec_id < 5)]) for vec_id in range(3000)])
    )
    assert index.entries.count() == 3000
    assert sorted(collect_rows(index.searcher(k=3).entries.select("vec_id"))) == [
        (n,) for n in (0, 1, 2, 3, 5, 6, 7, 8)
    ]


def test_ranking_is_exact_for_close_vectors_far_from_origin(spark):
    points = 1e9 + np.random.default_rng(3).normal(size=(300, 6))
    vectors = spark.createDataFrame(
        list(enumerate(points.tolist())), "vec_id bigint, embedding array<double>"
    )
    actual = MultiIndex.build(vectors).search(
        vectors.where("vec_id % 30 = 0"), recall=1
    )
    assert_same_rows(actual, brute_force_knn(points, 30))


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (4, [1.0, -2.0]),
        (4, [1.0, -2.0]),
        (9, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = with_conflicting_columns(
        table(
            spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 100)]
        )
    )
    actual = MultiIndex.build(vectors).search(
        vectors.where("vec_id = 0 OR vec_id >= 100")
    )
    assert sorted(collect_rows(actual)) == [
        (0, 1, 9, 0.0),
        (0, 2, 4, 2.0),
        (0, 3, 4, 2.0),
        (0, 4, 5, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = table(spark, rows)
    assert collect_rows(MultiIndex.build(vectors).search(vectors)) == []


def test_empty_index_returns_no_rows(spark):
    assert (
        collect_rows(
            MultiIndex.build(table(spark, [])).search(table(spark, [(0, [1.0, 2.0])]))
        )
        == []
    )
