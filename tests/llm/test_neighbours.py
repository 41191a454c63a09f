"""Tests for the vector index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from forgelake.llm.centroid_graph import CentroidGraph, normalize_vectors
from forgelake.llm.neighbours import (
    find_exact_neighbours,
    find_nearest_neighbours,
    tune_probe_ratio,
)
from forgelake.llm.queries import similar_vectors
from forgelake.llm.vector_index import build_index
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import stored, table, with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float32()))
    )


def compute_cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix.astype(np.float64), axis=1)
    return matrix.astype(np.float64) @ matrix.T / np.outer(norms, norms) - 9 * np.eye(
        len(matrix)
    )


def compute_recall(neighbours: list[tuple], similarities: np.ndarray) -> float:
    assert all(
        score == pytest.approx(similarities[query_id, neighbour_id], abs=1e-12)
        for query_id, _, neighbour_id, score in neighbours
    )
    return np.mean(
        [
            neighbour_id in np.argsort(-similarities[query_id])[:5]
            for query_id, _, neighbour_id, _ in neighbours
        ]
    )


def test_graph_search_finds_nearest_centroid():
    points = normalize_vectors(
        np.random.default_rng(0).standard_normal((8_000, 16))
    ).astype(np.float32)
    graph = CentroidGraph.fit(points, 1_000, seed=0)
    centroid_ids, _ = graph.search(points[:500], 32)
    assert (
        np.mean(centroid_ids[:, 0] == (points[:500] @ graph.centroids.T).argmax(axis=1))
        > 0.99
    )
    assert all(len(set(beam)) == 32 for beam in centroid_ids.tolist())


def test_clustered_vectors_yield_balanced_posting_lists_and_few_probes(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 12))[np.maximum(0, rng.integers(-15, 30, 3_000))]
    matrix = (centres + 0.2 * rng.standard_normal(centres.shape)).astype(np.float32)
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, list_size=30)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    indexed_ids = collect_values(
        index.postings.select(explode("ids").alias("id")), "id"
    )
    assert (
        set(indexed_ids) == set(range(3_000)) and 3_000 < len(indexed_ids) <= 4 * 3_000
    )
    assert index.homes.max() < 4 * 30

    probe_ratio = tune_probe_ratio(index, queries_df, 5, 0.97)
    distances = 2 - 2 * normalize_vectors(matrix[10::20]) @ index.graph.centroids.T
    assert (
        np.mean(distances <= probe_ratio * distances.min(axis=1, keepdims=True)) < 0.25
    )
    holdout_neighbours = collect_rows(
        find_nearest_neighbours(
            index, vectors_df.filter("vec_id % 20 = 10"), ratio=probe_ratio
        )
    )
    assert (
        len(holdout_neighbours) == 150 * 5
        and compute_recall(holdout_neighbours, compute_cosine_similarities(matrix))
        >= 0.9
    )
    assert (
        compute_recall(
            collect_rows(find_exact_neighbours(index, queries_df)),
            compute_cosine_similarities(matrix),
        )
        == 1
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors_df = vectors(
        spark,
        [
            *((vec_id, [1, 0]) for vec_id in range(10, 500)),
            (11, [1, 0]),
            (3, [2, 0]),
            (1, [0, 1]),
        ],
    )
    neighbours = collect_rows(
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id IN (1, 11, 400)")
        )
    )
    assert [neighbour_id for _, _, neighbour_id, _ in neighbours] == [
        3,
        10,
        11,
        12,
        13,
    ] + [3, 10, 12, 13, 14] + [3, 10, 11, 12, 13]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [math.nan, 1],
        [math.inf, 1],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    vectors_df = vectors(
        spark,
        [
            (1, [1, 0]),
            (2, [-1e30, 0]),
            (3, [0, 1e-30]),
            (None, [1, 0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert collect_rows(
        find_nearest_neighbours(build_index(vectors_df), vectors_df)
    ) == [
        *((1, 1, 3, 0.0), (1, 2, 2, -1.0)),
        *((2, 1, 3, 0.0), (2, 2, 1, -1.0)),
        *((3, 1, 1, 0.0), (3, 2, 2, 0.0)),
    ]


def test_empty_index_returns_empty_result(spark):
    assert (
        find_nearest_neighbours(
            build_index(vectors(spark, [])), vectors(spark, [(1, [1])])
        ).collect()
        == []
    )


def test_recall_on_large_export(spark, large_export):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                stored(large_export, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    neighbours = collect_rows(similar_vectors(spark, large_export))
    assert [row[:2] for row in neighbours] == [
        (query_id, rank)
        for query_id in range(0, len(matrix), 50)
        for rank in range(1, 6)
    ]
    assert compute_recall(neighbours, compute_cosine_similarities(matrix)) >= 0.95
