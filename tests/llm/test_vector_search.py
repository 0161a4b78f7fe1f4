"""Tests for LSH probe ordering and nearest-neighbour search against brute-force references."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from hoopmill.llm.multiprobe import HashTables, TuningSettings, perturbation_sets
from hoopmill.llm.vector_search import (
    SearchSettings,
    exact_neighbours,
    fit_hash_tables,
    measure_recall,
    nearest_neighbours,
)
from hoopmill.runtime import create_small_df
from tests.llm.corpora import with_clashing_columns

NAN, INFINITY = float("nan"), float("inf")


def make_vectors_df(spark, rows, element_type="double"):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return create_small_df(
        spark, records, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_top_k(matrix, query_ids, k, is_candidate=None):
    """Return each query's top-k neighbours by dot product, using matrix row indices as IDs."""
    rows = []
    for query_index, query_id in enumerate(query_ids):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        order = np.argsort(-scores, kind="stable")
        order = (
            order if is_candidate is None else order[is_candidate[query_index][order]]
        )
        top_ids = order[order != query_id][:k].tolist()
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def make_clustered_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_rows // 30, 16))
    matrix = centres[rng.integers(len(centres), size=n_rows)] + rng.normal(
        0, 0.2, (n_rows, 16)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_probe_mask(tables, matrix, query_ids):
    """Return a (query, row) mask that is true where the query probes any of the row's buckets."""
    buckets = tables.buckets(matrix)
    return np.array(
        [
            np.isin(buckets, probes).any(axis=1)
            for probes in tables.probes(matrix[query_ids])
        ]
    )


@pytest.mark.parametrize("n_hashes", [0, 1, 4])
def test_probes_cover_all_neighbouring_buckets_in_order_of_expected_distance(n_hashes):
    perturbations = perturbation_sets(n_hashes, 1000)
    bucket_offsets = perturbations[:, :n_hashes] - perturbations[:, ::-1][:, :n_hashes]
    assert sorted(map(tuple, bucket_offsets)) == list(
        product((-1, 0, 1), repeat=n_hashes)
    )

    boundary_distances = np.random.default_rng(0).random((200_000, n_hashes))
    mean_squares = (
        np.sort(np.hstack([boundary_distances, 1 - boundary_distances])) ** 2
    ).mean(axis=0)
    assert (np.diff(perturbations @ mean_squares) > -0.005).all()


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(4000, 8))
    neighbours = queries + rng.normal(0, 0.2, queries.shape)
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    tables = replace(HashTables.draw(8, 1.0, (1, 6), width=0.8), n_probes=64)
    hits = (tables.probes(queries) == tables.buckets(neighbours)[..., None]).sum(
        axis=(0, 1)
    )
    mean_hits = [range_hits.mean() for range_hits in np.split(hits, [1, 4, 16, 32])]
    assert mean_hits == sorted(mean_hits, reverse=True) and hits.sum() > 0.9 * len(
        queries
    )


@pytest.mark.parametrize("tile_numbers", [2**21, 16 * 120])
def test_returns_exact_top_k_within_probed_buckets(spark, tile_numbers):
    matrix = make_clustered_vectors(3000)
    query_ids = list(range(0, 3000, 20))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    settings = SearchSettings(10, TuningSettings(bucket_rows=8), 50, tile_numbers)
    tables = fit_hash_tables(vectors_df, queries_df, settings)
    neighbours_df = nearest_neighbours(vectors_df, queries_df, tables, settings)

    is_candidate = compute_probe_mask(tables, matrix, query_ids)
    assert tables.n_probes > 1 and is_candidate.mean() < 0.25
    is_candidate[is_candidate.sum(axis=1) <= 10] = True
    assert collect_sorted(neighbours_df) == brute_force_top_k(
        matrix, query_ids, 10, is_candidate
    )

    exact_df = exact_neighbours(vectors_df, queries_df, settings)
    assert collect_sorted(exact_df) == brute_force_top_k(matrix, query_ids, 10)
    assert measure_recall(neighbours_df, exact_df) >= 0.9


def test_recall_on_unclustered_vectors_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    settings = SearchSettings(sample_queries=100)
    actual = collect_sorted(
        nearest_neighbours(
            vectors_df,
            queries_df,
            fit_hash_tables(vectors_df, queries_df, settings),
            settings,
        )
    )
    expected = brute_force_top_k(matrix, range(0, 3000, 10), 20)
    assert len(actual) == len(expected)
    true_positives = {(row[0], *row[2:]) for row in actual} & {
        (row[0], *row[2:]) for row in expected
    }
    assert len(true_positives) >= 0.9 * len(expected)


def test_falls_back_to_exact_search_with_too_few_candidates(spark):
    matrix = make_clustered_vectors(90)
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    narrow_bucket_tables = HashTables.draw(16, 1.0, (2, 8), width=0.001)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df, narrow_bucket_tables, SearchSettings(k=3)
    )
    assert collect_sorted(neighbours_df) == brute_force_top_k(matrix, range(90), 3)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [INFINITY, 1.0],
        [1.0, -INFINITY],
    ]
    edge_cases = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0]),
        (5, [2.0]),
        (4, [2.0, 7.0]),
        (None, [9.0]),
    ]
    edge_cases += [
        (3, [-1.0] + [1.0] * 5_000),
        (2, [0.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, edge_cases, "float"), "score", "rank", "cell"
    )
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL")
    neighbours_df = nearest_neighbours(
        vectors_df, queries_df, fit_hash_tables(vectors_df, queries_df)
    )
    assert collect_sorted(neighbours_df) == [
        (0, 1, 4, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 2, 0.0),
        (0, 4, 3, -1.0),
    ]

    for corpus_df, query_set_df in (
        (vectors_df.limit(0), queries_df),
        (vectors_df, queries_df.limit(0)),
    ):
        assert (
            nearest_neighbours(
                corpus_df, query_set_df, fit_hash_tables(corpus_df, query_set_df)
            ).count()
            == 0
        )
