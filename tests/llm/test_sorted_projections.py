"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np

from marquee.llm.classes import find_connected_components
from marquee.llm.sorted_projections import find_near_duplicate_vectors
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.samples import make_df


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly this cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_vectors(orthogonal)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_matches_brute_force_on_dense_clusters_chains_and_duplicates(spark):
    rng = np.random.default_rng(9)
    base_vectors = normalize_vectors(rng.normal(size=(200, 32)))
    cluster = rotate_to_cosine(base_vectors[[0] * 150], 0.995, rng)
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.94, rng))
    below_threshold = rotate_to_cosine(base_vectors[2:40], 0.8999, rng)
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, *chain, below_threshold, cluster[[0] * 90] * 3]
        )
    )
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9

    df = make_df(spark, enumerate(vectors.tolist()), corpus.EMBEDDINGS_SCHEMA)
    result_df = find_near_duplicate_vectors(df, window=8, recall=0.999)
    expected = corpus.label_connected_components(
        range(len(vectors)), lambda i, j: is_similar[i, j]
    )
    assert_same_rows(
        collect_rows(result_df), [(*row, row[0] == row[2]) for row in expected]
    )


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(10)
    originals = normalize_vectors(rng.normal(size=(1500, 64)))
    vectors = np.vstack([originals, rotate_to_cosine(originals, 0.9001, rng)])
    df = make_df(spark, enumerate(vectors.tolist()), corpus.EMBEDDINGS_SCHEMA)
    duplicates = find_near_duplicate_vectors(df, window=32).filter("NOT kept").collect()
    assert all(
        row.component_id == row.vec_id - 1500 and row.n_links == 1 for row in duplicates
    )
    assert len(duplicates) >= 0.98 * 1500


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0],
        [0.0],
        [None, 1.0],
        [math.nan],
        [math.inf],
        [math.inf],
    ]
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (21, [1e-300]),
        (None, [1.0, 0.1]),
        (22, [-1.0]),
    ]
    df = make_df(spark, [*enumerate(invalid_vectors), *rows], corpus.EMBEDDINGS_SCHEMA)
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22)]
    expected += [(20, 3, 20, True), *((n, 3, 20, False) for n in (21, 21, None))]
    assert_same_rows(
        collect_rows(find_near_duplicate_vectors(corpus.add_conflicting_columns(df))),
        expected,
    )
    assert (
        find_near_duplicate_vectors(
            make_df(spark, [], corpus.EMBEDDINGS_SCHEMA)
        ).count()
        == 0
    )


def test_finds_connected_components_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2)]
    )
    roots_df = find_connected_components(
        make_df(spark, edges, "node long, other long"), edges_per_task=50
    )
    grouped_df = roots_df.groupBy("root").agg({"node": "collect_list"})
    components = [sorted(nodes) for _, nodes in grouped_df.collect()]
    assert sorted(components) == [[-2, -1], list(range(121)), list(range(1000, 1100))]
