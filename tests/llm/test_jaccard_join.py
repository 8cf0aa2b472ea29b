"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm import jaccard_join
from marquee.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from marquee.llm.queries import query_similar_documents
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.samples import read_parquet


def brute_force_jaccard_clusters(rows):
    def extract_shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [extract_shingles(text) for _, text in rows]
    # Use bitmasks, with frequent shingles in the low bits, to keep millions of intersections fast.
    counts = Counter(
        shingle for shingles in shingle_sets for shingle in shingles
    ).most_common()
    bit_index = {
        shingle: index for index, (shingle, count) in enumerate(counts) if count > 1
    }
    masks = [
        sum(1 << bit_index[shingle] for shingle in shingles if shingle in bit_index)
        for shingles in shingle_sets
    ]

    def is_similar(i, j):
        overlap = (masks[i] & masks[j]).bit_count()
        return overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    components = corpus.label_connected_components(
        [doc_id for doc_id, _ in rows], is_similar
    )
    return [(doc_id, cluster_id, degree) for doc_id, degree, cluster_id in components]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(corpus.WORDS)
    return " ".join(words)


def test_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet(small_dir, "documents")
    ]
    assert_same_rows(
        collect_rows(query_similar_documents(spark, small_dir)),
        brute_force_jaccard_clusters(rows),
    )


def test_handles_multi_block_clusters_chains_and_exact_threshold(spark):
    rng = random.Random(11)
    base_text = corpus.generate_text(rng, 90)
    long_text = corpus.generate_text(rng, 1030)
    texts = [apply_random_edits(base_text, rng.randrange(4), rng) for _ in range(1500)]
    texts += [
        long_text,
        long_text.upper(),
        long_text.rsplit(" ", 9)[0],
        corpus.generate_text(rng, 100),
    ]
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        " ".join(corpus.WORDS[: num_shingles + 4]) for num_shingles in (100, 80, 63)
    ]
    huge_text = corpus.generate_text(rng, 150_000)
    texts += [huge_text, apply_random_edits(huge_text, 500, rng)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *corpus.make_edge_case_documents(),
        (-1, ""),
        (-2, " ONE "),
    ]
    assert_same_rows(
        collect_rows(find_similar_documents(corpus.documents(spark, rows))),
        brute_force_jaccard_clusters(rows),
    )


@pytest.mark.parametrize("compared", [32, 64, 145])
def test_prunes_exactly_the_pairs_below_posterior_threshold(compared):
    grid = (np.arange(100_000) + 0.5) / 100_000

    def compute_posterior(matches):
        likelihood = grid**matches * (1 - grid) ** (compared - matches)
        return likelihood[grid >= 0.8].sum() / likelihood.sum()

    matches = np.arange(compared + 1)
    signatures = (np.arange(compared) >= matches[:, None]).astype(np.uint16)
    steps = [(compared, jaccard_join.compute_min_matches(compared, 0.8, 1e-5))]
    candidates, _ = jaccard_join.prune_pairs(
        signatures, matches, np.full_like(matches, compared), steps
    )
    assert candidates.tolist() == [
        count for count in matches if compute_posterior(count) >= 1e-5
    ]


def test_keeps_one_row_per_cluster(spark):
    text = corpus.generate_text(random.Random(12), 80)
    expected = [
        (1, text),
        (4, "twice"),
        (None, "alone"),
        (5, ""),
        (6, ""),
        (7, None),
        (2, "other"),
    ]
    rows = [*expected, (2, text + " more"), (None, text), (4, "twice"), (8, "TWICE")]
    df = corpus.add_conflicting_columns(corpus.documents(spark, rows))
    actual = drop_near_duplicates(df).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    assert_same_rows([row[:2] for row in actual], expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(corpus.documents(spark, [])).count() == 0
