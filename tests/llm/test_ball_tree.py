"""Test ball-tree search against a brute-force reference."""

import math

import numpy as np
import pytest

from marquee.llm.ball_tree import (
    Ball,
    TopKCandidates,
    iter_candidate_leaves,
    quantize_embeddings,
    find_top_inner_products,
)
from marquee.llm.queries import query_top_inner_products
from marquee.llm.queries_sql import TOP_INNER_PRODUCTS
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm import corpus
from tests.samples import make_df


def brute_force_knn(queries, candidates, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, -score


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        query_top_inner_products(spark, small_dir), TOP_INNER_PRODUCTS, small_dir
    )


@pytest.mark.parametrize("offset", [0, 2**29])
def test_handles_ties_and_large_scores_across_search_rounds(spark, offset):
    rng = np.random.default_rng(7)
    rows = [
        (n - 40, (rng.integers(-2, 3, n % 5) + offset).tolist()) for n in range(400)
    ]
    rows += [(n, [2, 2, 2, 2]) for n in range(400, 600)] + rows[:30]
    df = make_df(spark, rows, "vec_id long, vector array<long>")
    actual = find_top_inner_products(
        df.filter("vec_id % 7 = 0"), df, 5, shard_rows=30, block_rows=40, leaf_rows=4
    )
    queries = {vec_id: vector for vec_id, vector in rows if vec_id % 7 == 0}
    assert_same_rows(
        collect_rows(actual), list(brute_force_knn(queries.items(), rows, 5))
    )


def search(points, queries, k):
    """Search a single tree and return the top-k candidates and the number of scores computed."""
    ids, num_scored = np.arange(len(points)), 0
    top_k = TopKCandidates(
        np.full(len(queries), -(2**62)), np.zeros(len(queries), np.int64), k
    )
    for point_ids, query_indices in iter_candidate_leaves(
        Ball.around(points, ids, 16), ids, queries, top_k
    ):
        top_k.offer(
            query_indices,
            (queries[query_indices] @ points[point_ids].T).astype(np.int64),
            point_ids,
        )
        num_scored += len(point_ids) * len(query_indices)
    return top_k, num_scored


def test_upper_bound_prunes_clustered_points():
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 100, (32, 8))
    points = np.floor(np.repeat(centres, 64, axis=0) + rng.normal(0, 2, (2048, 8)))
    top_k, num_scored = search(points, points[:1], 3)
    assert top_k.scores[0].tolist() == sorted(points @ points[0], reverse=True)[:3]
    assert num_scored < len(points) / 3


def test_id_tiebreaker_prunes_duplicate_vectors():
    points = np.floor(np.random.default_rng(9).normal(0, 5, (9000, 8)))
    points[::3] = 40
    top_k, num_scored = search(points, np.stack([points[0], np.zeros(8)]), 3)
    assert top_k.ids.tolist() == [[0, 3, 6], [0, 1, 2]]
    assert num_scored < len(points) / 20


def test_returns_top_k_per_query_across_query_batches():
    rng = np.random.default_rng(10)
    points, queries = (
        rng.integers(-3, 4, (num_rows, 4)).astype(float) for num_rows in (300, 5000)
    )
    expected = np.argsort(-(queries @ points.T), axis=1, kind="stable")[:, :4]
    assert (search(points, queries, 4)[0].ids == expected).all()


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf, 0.0],
        [1e30],
    ]
    rows = [
        (0, [-0.01, 1.0]),
        (1, [1.0]),
        (2, []),
        (None, [1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors = quantize_embeddings(
        corpus.add_conflicting_columns(make_df(spark, rows, corpus.EMBEDDINGS_SCHEMA)),
        64,
    )
    actual = find_top_inner_products(vectors.filter("vec_id % 3 = 0"), vectors, 20)
    assert sorted(collect_rows(actual)) == [(0, 1, 2, 0), (0, 2, 1, -64)]
    assert find_top_inner_products(vectors, vectors.limit(0), 20).count() == 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = corpus.write_table(tmp_path, "embeddings", [], corpus.EMBEDDINGS_SCHEMA)
    assert query_top_inner_products(spark, data_dir).count() == 0
