"""Tests for nearest neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from junctionflow.llm.kdtree import KdTree
from junctionflow.llm.neighbours import (
    ProjectionIndex,
    chi_square_cdf,
    nearest_neighbours,
)
from junctionflow.llm.queries import nearest_vectors, read_table
from tests.llm.corpora import with_conflicting_columns, table
from tests.support import collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(rows: list[tuple], vectors: dict[int, list[float]], k: int) -> float:
    """Validate every score and rank, then return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(rows):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert neighbours_by_query.keys() == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    hits = 0
    for query_id, top_k in neighbours_by_query.items():
        assert len(top_k) == k and top_k == sorted(top_k)
        ranking = ids[np.argsort(-(matrix @ vectors[query_id]))]
        hits += len(
            {vec_id for _, vec_id in top_k} & set(ranking[ranking != query_id][:k])
        )
    return hits / len(rows)


def test_kdtree_yields_each_point_once_nearest_first():
    points = np.random.default_rng(1).normal(size=(3000, 3)).round(1)
    sq_distances = (points**2).sum(axis=1)
    visited = []
    prev_bound = 0
    for batch, bound in KdTree(points).nearest_first(np.zeros(3), first_lot=5):
        assert (
            prev_bound - 1e-9 <= sq_distances[batch].min()
            and sq_distances[batch].max() <= bound + 1e-9
        )
        visited = visited + batch.tolist()
        prev_bound = bound
    assert sorted(visited) == list(range(3000))


def test_chi_square_cdf_matches_tabulated_quantiles():
    for degrees, quantile in ((2, 5.991), (6, 12.592), (12, 21.026)):
        assert chi_square_cdf(quantile, degrees) == pytest.approx(0.95, abs=1e-4)
    assert (chi_square_cdf(0, 12), chi_square_cdf(1e300, 12)) == (0, 1)


def test_search_terminates_early_on_well_separated_clusters():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectionIndex(np.arange(5000), vectors, projections=12, seed=0)
    ids, _ = index.search(0, vectors[0], 10, confidence=0.9)
    assert ids.tolist() == np.argsort(-vectors @ vectors[0])[1:11].tolist()
    assert index.verified < 500


def test_sample_recall_is_at_least_90_percent(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    neighbours = collect_tuples(nearest_vectors(spark, sample_dir))
    assert recall(neighbours, dict(collect_tuples(embeddings_df)), 20) >= 0.9


def test_finds_unnormalised_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))).astype(
        "f4"
    )
    rows = list(enumerate(matrix.tolist()))
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    multi_block_df = nearest_neighbours(
        queries_df, vectors_df, 10, shard_values=24_000, block_queries=60
    )
    assert recall(collect_tuples(multi_block_df), dict(rows), 10) >= 0.9
    single_block_df = nearest_neighbours(
        queries_df, vectors_df, 10, shard_values=24_000
    )
    assert sorted(collect_tuples(single_block_df)) == sorted(
        collect_tuples(multi_block_df)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [9.0, None], [9.0, nan], [inf, 0.0]]
    duplicates = [(1000 - n, [1.0, 0.0]) for n in range(500)]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 0.0]),
        (10, [9.0]),
        *duplicates,
        *duplicates,
    ]
    rows += [
        (11, [3.0, 0.0]),
        (11, [2.0, 0.0]),
        (20, [1.0, 1.0, 1.0]),
        (21, [-1.0, 0.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id <= 10 OR vec_id IN (20, 501)"), vectors_df, 3
    )
    assert sorted(collect_tuples(neighbours_df)) == [
        (20, 1, 21, -1.0),
        (501, 1, 11, 3.0),
        (501, 2, 502, 1.0),
        (501, 3, 503, 1.0),
    ]
