"""Tests for model accuracy on held-out data and for scoring with saved models."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from marquee.models import genre, maturity, rating, segments, topics
from marquee.plans.listings import clean_listings, work_figures
from marquee.plans.listings_sql import DEDUPLICATED_WORKS
from marquee.schema import CATALOGUE_SCHEMA
from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.samples import (
    make_df,
    make_listing,
    make_edge_case_listings,
    read_parquet,
    write_parquet,
)

NEW_ROWS = make_edge_case_listings(60, 7)
NEW_TITLES = sorted({row["title"] for row in NEW_ROWS} - {None})


def is_held_out(title):
    return zlib.crc32(title.encode()) % 5 == 0


def read_works(data_dir):
    sql = f"SELECT title, type, year, rating, votes FROM ({DEDUPLICATED_WORKS})"
    return run_sql(sql, data_dir)[1]


def test_rating_model_beats_mean_baseline(spark, medium_dir, tmp_path):
    predictions = rating.query_rating_prediction(
        spark, medium_dir, str(tmp_path / "model")
    ).collect()
    works = [work[:4] for work in read_works(medium_dir) if work[0] is not None]
    assert_same_rows(
        [row[:4] for row in predictions],
        [work for work in works if is_held_out(work[0])],
    )

    labels = [row.rating for row in predictions]
    train_mean = np.mean([work[3] for work in works if not is_held_out(work[0])])
    error = math.dist(labels, [row.predicted_rating for row in predictions])
    assert error <= 0.9 * math.dist(labels, [train_mean] * len(labels))

    model = PipelineModel.load(str(tmp_path / "model"))
    scored_df = rating.predict_ratings(
        model, clean_listings(make_df(spark, NEW_ROWS)).drop("rating")
    )
    assert [1 <= row.predicted_rating <= 10 for row in scored_df.collect()] == [
        True
    ] * len(NEW_ROWS)


def test_genre_model_beats_most_frequent_genre_baseline(spark, medium_dir, tmp_path):
    predictions = genre.query_genre_prediction(
        spark, medium_dir, str(tmp_path / "model")
    ).collect()
    genres = brute_force.collect_sets_by_title(
        read_parquet(medium_dir, "catalogue"), "genre", brute_force.genres
    )
    expected = [
        (title, bool(labels))
        for title, labels in genres.items()
        if is_held_out(title) or not labels
    ]
    assert_same_rows([row[:2] for row in predictions], expected)

    train_counts = Counter(
        name for title in genres if not is_held_out(title) for name in genres[title]
    )
    assert {row.predicted_genre for row in predictions} <= train_counts.keys()
    test_rows = [row for row in predictions if row.has_genre]
    hit_rate = np.mean([row.predicted_genre in genres[row.title] for row in test_rows])
    baseline = np.mean(
        [
            max(train_counts, key=train_counts.get) in genres[row.title]
            for row in test_rows
        ]
    )
    assert hit_rate >= baseline + 0.2

    model = PipelineModel.load(str(tmp_path / "model"))
    scored_rows = genre.predict_genres(model, make_df(spark, NEW_ROWS)).collect()
    assert (
        sorted(row.title for row in scored_rows if row.predicted_genre in train_counts)
        == NEW_TITLES
    )


def test_maturity_model_ranks_mature_titles_higher(spark, medium_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    predictions = maturity.query_mature_content_prediction(
        spark, medium_dir, model_dir
    ).collect()
    certificate_labels = dict.fromkeys(
        "G PG PG-13 12 TV-Y TV-Y7 TV-G TV-PG TV-14".split(), [False]
    )
    certificate_labels |= dict.fromkeys(["R", "NC-17", "TV-MA"], [True])
    labels_by_title = brute_force.collect_sets_by_title(
        read_parquet(medium_dir, "catalogue"),
        "certificate",
        lambda text: certificate_labels.get(text, []),
    )
    expected_titles = [
        title
        for title, labels in labels_by_title.items()
        if is_held_out(title) or not labels
    ]
    expected = [
        (title, max(labels_by_title[title], default=None)) for title in expected_titles
    ]
    assert_same_rows([row[:2] for row in predictions], expected)

    mature_probs, general_probs = (
        np.array(
            [row.mature_probability for row in predictions if row.is_mature is label]
        )
        for label in (True, False)
    )
    assert np.mean(mature_probs[:, None] > general_probs) >= 0.8

    scored_rows = maturity.predict_maturity(
        PipelineModel.load(model_dir), make_df(spark, NEW_ROWS)
    ).collect()
    assert (
        sorted(row.title for row in scored_rows if 0 <= row.mature_probability <= 1)
        == NEW_TITLES
    )


def test_saved_models_predict_defaults_without_training_data(spark, tmp_path):
    title = next(name for name in map(str, range(99)) if is_held_out(name))
    rows = [make_listing(title, rating=7.0, votes="5", description="a plot")]
    write_parquet(rows, CATALOGUE_SCHEMA, tmp_path / "catalogue.parquet")
    new_df = clean_listings(make_df(spark, NEW_ROWS))
    for query, predict, default_prediction in (
        (rating.query_rating_prediction, rating.predict_ratings, 5.5),
        (genre.query_genre_prediction, genre.predict_genres, "Unknown"),
        (maturity.query_mature_content_prediction, maturity.predict_maturity, 0.5),
    ):
        predictions = query(spark, str(tmp_path), str(tmp_path / "model")).collect()
        assert [(row.title, row[-1]) for row in predictions] == [
            (title, default_prediction)
        ]
        scored_df = predict(PipelineModel.load(str(tmp_path / "model")), new_df)
        assert {row[-1] for row in scored_df.collect()} == {default_prediction}


def test_rare_words_influence_predictions(spark):
    words = ["".join(letters) for letters in product("bcdfghjklmnpqrsvwxz", repeat=3)]
    common_words = words[:5000]
    rare_by_label = {"R": words[5000:5100], "G": words[5100:5200]}
    plots = {
        (label, n): " ".join(
            [word for index, word in enumerate(common_words) if index % 5 != n] + terms
        )
        for label, terms in rare_by_label.items()
        for n in range(5)
    }
    rows = [
        make_listing(f"{label}{n}", genre=label, certificate=label, description=plot)
        for (label, n), plot in plots.items()
    ]
    # These duplicates make one title a hot key, so its words are aggregated in blocks.
    rows += [rows[0]] * 20
    new_df = make_df(
        spark,
        [
            make_listing(label, description=" ".join(terms))
            for label, terms in rare_by_label.items()
        ],
    )
    genres_df = genre.predict_genres(
        genre.train_genre_model(make_df(spark, rows)), new_df
    )
    assert {row.title: row.predicted_genre for row in genres_df.collect()} == {
        "R": "R",
        "G": "G",
    }
    maturity_df = maturity.predict_maturity(
        maturity.train_maturity_model(make_df(spark, rows)), new_df
    )
    general_prob, mature_prob = (
        row.mature_probability for row in maturity_df.sort("title").collect()
    )
    assert general_prob < 0.4 < 0.6 < mature_prob


def test_segments_explain_most_of_the_variance(spark, small_dir, tmp_path):
    assignments = segments.query_work_segments(
        spark, small_dir, str(tmp_path / "centres")
    ).collect()
    works = [work for work in read_works(small_dir) if 1880 <= (work[2] or 0) <= 2100]
    assert_same_rows([row[:5] for row in assignments], works)

    points = np.array(
        [(row.rating, math.log1p(row.votes), row.year) for row in assignments]
    )
    clusters = [
        points[[row.segment == segment for row in assignments]] for segment in range(8)
    ]
    within_cluster_sse = sum(
        len(cluster) * (cluster.var(axis=0) / points.var(axis=0)).sum()
        for cluster in clusters
    )
    assert within_cluster_sse <= 0.4 * points.size
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "centres"))),
        [
            (index, len(cluster), *cluster.mean(axis=0).tolist())
            for index, cluster in enumerate(clusters)
        ],
    )


@pytest.mark.parametrize("ratings", [[], [7.1] * 3, [7.1, 7.1, 2.0]])
def test_segments_with_constant_features(spark, ratings):
    rows = [
        make_listing(f"T{n}", year="2000", votes="5", rating=x)
        for n, x in enumerate(ratings)
    ]
    assignments = segments.cluster_works(
        work_figures(clean_listings(make_df(spark, rows)))
    ).collect()
    assert len(assignments) == len(ratings)
    assert len({row.segment for row in assignments}) == len(set(ratings))


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(8)
    words_by_topic = {
        topic: [f"{topic}{first}{second}" for first in "abcdef" for second in "abcde"]
        for topic in ("sea", "war")
    }
    rows = [
        make_listing(
            f"{topic} {index}", description=" ".join(rng.sample(words, 10)) + " filler"
        )
        for topic, words in words_by_topic.items()
        for index in range(30)
    ]
    rows += [
        make_listing("Silent"),
        make_listing(None, description="seaaa waraa"),
        *rows[:5],
    ]
    write_parquet(rows, CATALOGUE_SCHEMA, tmp_path / "catalogue.parquet")
    topic_weights = topics.query_plot_topics(spark, str(tmp_path), topics=2).collect()

    dominant_topics = [row for row in topic_weights if row.weight > 0.8]
    assert len(topic_weights) == 120 and len(dominant_topics) == 60
    for row in dominant_topics:
        assert sum(
            other.weight for other in topic_weights if other.title == row.title
        ) == pytest.approx(1)
        assert all(
            word in words_by_topic[row.title[:3]]
            for word in row.topic_words.split(", ")
        )


def test_fit_topics_returns_no_rows_without_descriptions(spark):
    assert (
        topics.fit_topics(make_df(spark, [make_listing("Silent")])).mixes.collect()
        == []
    )
