"""Test importance resampling: held-out accuracy, exact weights and edge cases."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from marquee.llm.importance import (
    extract_hashed_features,
    filter_by_quality,
    resample_by_quality,
)
from marquee.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.samples import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_selection_agrees_with_held_out_labels(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    documents = read_table(spark, medium_dir, "documents")
    scored = resample_by_quality(
        documents, labels.filter("doc_id % 2 = 0"), keep=["doc_id"]
    )
    held_out_rows = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out_rows)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_weights_are_log_ratios_and_top_sample_keys_are_selected(spark):
    rng, num_buckets = random.Random(1), 64
    texts = [corpus.generate_text(rng, rng.randint(1, 200)) for _ in range(30)]
    feature_counts = [
        Counter(extract_hashed_features(pa.array([text]), num_buckets)[1].tolist())
        for text in texts
    ]
    raw_counts = sum(feature_counts, Counter())

    def compute_log_weight(index):
        target_counts = sum(
            (
                feature_counts[positive_id]
                for positive_id in range(10)
                if positive_id != index
            ),
            Counter(),
        )
        log_ratio = 0
        for bucket, count in feature_counts[index].items():
            raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + num_buckets)
            target_prob = (target_counts[bucket] + num_buckets * raw_prob) / (
                target_counts.total() + num_buckets
            )
            log_ratio += count * math.log(target_prob / raw_prob)
        return log_ratio * min(1, 256 / feature_counts[index].total())

    labels = make_df(spark, [(n, 1) for n in range(10)], LABELS_SCHEMA)
    df = corpus.documents(spark, enumerate(texts)).repartition(3)
    rows = resample_by_quality(df, labels, size=7, buckets=num_buckets).collect()
    assert_same_rows(
        [(row.doc_id, row.log_weight) for row in rows],
        [(n, compute_log_weight(n)) for n in range(30)],
    )
    sorted_rows = sorted(rows, key=lambda row: -row.sample_key)
    assert [row.kept for row in sorted_rows] == [True] * 7 + [False] * 23


def test_features_are_unigrams_and_bigrams_within_each_text():
    text_indices, buckets = extract_hashed_features(
        pa.array(["a b!!", "", "b", "x, x", "y, y"]), 1 << 40
    )
    assert Counter(text_indices.tolist()) == {0: 5, 2: 1, 3: 5, 4: 5}
    assert len(set(buckets[text_indices == 3]) & set(buckets[text_indices == 4])) == 3


def test_sampling_noise_follows_gumbel_distribution(spark):
    df = corpus.documents(spark, [(n, "") for n in range(4000)])
    scored = resample_by_quality(df, make_df(spark, [], LABELS_SCHEMA))
    keys = [row.sample_key for row in scored.collect()]
    for threshold in (-1, 0, 2):
        empirical_cdf = sum(key < threshold for key in keys) / len(keys)
        assert empirical_cdf == pytest.approx(math.exp(-math.exp(-threshold)), abs=0.03)


@pytest.mark.parametrize(
    "labels", [[(9005, 0)], [(None, 1), (9001, None), (9005, 0), (9005, 1), (9005, 1)]]
)
def test_keeps_edge_case_rows_when_labels_are_uninformative(spark, labels):
    rows = [
        *corpus.make_edge_case_documents(),
        (1, corpus.generate_text(random.Random(2), 600_000)),
    ]
    df = corpus.add_conflicting_columns(corpus.documents(spark, rows)).selectExpr(
        "*", "7 AS kept"
    )
    actual = filter_by_quality(df, make_df(spark, labels, LABELS_SCHEMA)).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    assert_same_rows(
        [(*row[:2], row.kept) for row in actual], [(*row, 7) for row in rows]
    )


def test_empty_input_returns_no_rows(spark):
    labels = make_df(spark, [(1, 1)], LABELS_SCHEMA)
    assert resample_by_quality(corpus.documents(spark, []), labels, size=3).count() == 0
