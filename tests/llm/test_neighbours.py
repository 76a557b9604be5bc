"""Test that the k-NN block join returns the same results as a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from feedloom.llm.queries import nearest_embeddings
from feedloom.llm.queries_sql import NEAREST_EMBEDDINGS
from tests.compare import assert_same_result, collect_sorted_rows
from tests.llm.corpus import make_df, run_sql


def embeddings(spark, rows):
    ids, vectors = ([row[i] for row in rows] for i in (0, 1))
    ids = pa.array(ids, pa.int64())
    vectors = pa.array(vectors, pa.list_(pa.float64()))
    return make_df(spark, vec_id=ids, embedding=vectors, id=ids, score=ids, vector=ids)


def brute_force_knn(queries, rows, k):
    results = []
    for query_id, query in queries:
        candidates = [
            (n, vector)
            for n, vector in rows
            if n != query_id and len(vector) == len(query)
        ]
        nearest = sorted(
            (float(np.sqrt(np.square(np.subtract(query, vector)).sum())), n)
            for n, vector in candidates
        )
        results += [
            (query_id, rank, n, score) for rank, (score, n) in enumerate(nearest[:k], 1)
        ]
    return sorted(results)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_result(
        nearest_embeddings(spark, sample_dir),
        run_sql(NEAREST_EMBEDDINGS, sample_dir, "embeddings"),
    )


@pytest.mark.parametrize("n_dimensions", [1, 64, 1500])
def test_distance_bounds_are_valid_and_tight(n_dimensions):
    vectors = np.random.default_rng(0).normal(size=(60, n_dimensions))
    quantised = QuantisedVectors.of(vectors)
    lower, upper = quantised.distance_bounds(quantised)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        quantised.codes.dtype == np.int8
        and (lower <= distances).all()
        and (distances <= upper).all()
    )
    assert (upper - lower).mean() < 0.05 * distances.mean()


def test_matches_brute_force_across_tiles_with_duplicates_ties_and_mixed_scales(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate(
        [
            rng.normal(size=(200, 6)) * 10.0 ** rng.integers(-3, 4, (200, 1)),
            rng.integers(1, 3, (200, 6)),
            np.full((300, 6), 0.5),
            1000 + rng.normal(size=(100, 6)) * 1e-6,
        ]
    )
    rows = list(enumerate(rng.permutation(vectors).tolist()))
    actual = find_nearest_neighbours(
        embeddings(spark, rows[::4]), embeddings(spark, rows), k=5, block_cells=900
    )
    assert collect_sorted_rows(actual) == brute_force_knn(rows[::4], rows, 5)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, -1.0]),
        (1, [0.0, -1.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    assert collect_sorted_rows(find_nearest_neighbours(df, df)) == brute_force_knn(
        dict(valid_rows).items(), valid_rows, 10
    )
    empty_df = embeddings(spark, [])
    assert (
        find_nearest_neighbours(df, empty_df).count()
        == find_nearest_neighbours(empty_df, df).count()
        == 0
    )
