"""Tests for the standard reports on a 13-row sample with hand-computed expected results."""

import csv
from pathlib import Path

import pytest

from marquee.plans import listings as stages
from marquee.plans import reports
from marquee.sources.csv_files import read_csv
from marquee.sources.exports import read_exports
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df

# Synthetic data. The year of "It's Love 2" uses a hyphen, whereas the series use en dashes.
SAMPLE_EXPORT_CSV = """\
title,year,certificate,duration,genre,rating,description,stars,votes
The Red Gate,(2019),PG,99 min,"Action, Drama",9.0,"A ""quoted"" word,
second line","['Ann Lee, ', 'Bo Kim']",187
The Red Gate,(2019),PG,99 min,"Action, Drama",8.5,duplicate,"['Ann Lee, ', 'Cy Roe']","9,999"
The Red Gate,(2019– ),TV-14,45 min,Action,8.1,same name,"['Ann Lee, ', 'Bo Kim']","1,200"
"Love, Léon",(II) (2001),R,110 min,"Action,Drama",9.0,director,\
"['Di Fox', '| ', '    Stars:', 'Ann Lee, ', 'Bo Kim']","1,234,567"
It's Love 2,(2015-2022),,,"Action, Drama",8.0,hyphen,\
"[""Pat O'Neil, "", 'Starla Reed, ', 'Bo Kim']",50
Sci-Fi Night,(2001),12,80 min,"Action, Drama",8.1,vote boundary,[],"10,000"
No Votes,(2001),R,80 min,"Action, Drama",9.0,bad votes,,N/A
No Year,(I),Unrated,80 min,Drama,8.2,no digits,['Ann Lee'],7
Mini,(2020),TV-MA,50 min,Drama,7.0,certificate only,[],300
Long Run,(2015–2022),,30 min,Drama,6.0,en dash only,[],400
Overflow,(2001),R,80 min,,9.5,no genre,[],"3,000,000,000"
Untitled Love,,,,Drama,,no rating,"['Ann Lee, ', 'Bo Kim']",
,(2001),PG,80 min,,5.0,no title,"['Ann Lee, ', 'Bo Kim']",10
"""


@pytest.fixture(scope="module")
def export_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "listings.csv"
    path.write_text(SAMPLE_EXPORT_CSV, encoding="utf-8")
    return str(path)


@pytest.fixture(scope="module")
def listings(spark, export_path):
    return stages.clean_listings(read_exports(spark, export_path)).checkpoint()


def test_clean_listings(listings):
    rows = listings.collect()
    assert len(rows) == 13
    show_titles = [row.title for row in rows if row.type == "TV Show"]
    assert show_titles == ["The Red Gate", "Mini", "Long Run"]
    titles_without_votes = [row.title for row in rows if row.votes is None]
    assert titles_without_votes == ["No Votes", "Overflow", "Untitled Love"]
    assert [row.title for row in rows if row.year is None] == [
        "No Year",
        "Untitled Love",
    ]
    assert rows[0].description == 'A "quoted" word,\nsecond line'
    assert (rows[4].year, rows[4].certificate, rows[4].duration) == (
        2015,
        "Unknown",
        "Unknown",
    )


def test_clean_listings_accepts_inferred_types(spark, export_path, listings):
    inferred_df = read_csv(spark, export_path, infer_types=True)
    assert collect_rows(stages.clean_listings(inferred_df)) == collect_rows(listings)

    schema = "year int, certificate int, duration int, genre string, rating string, votes int"
    numeric_df = make_df(spark, [(2019, 12, None, None, "N/A", 187)], schema)
    assert collect_rows(stages.clean_listings(numeric_df)) == [
        (2019, "12", "Unknown", "Unknown", None, 187, "Movie")
    ]


@pytest.mark.parametrize(
    ("stage", "count"),
    [
        (stages.genre_rows, 16),
        (stages.unique_movies_per_genre, 11),
        (stages.deduplicated_works, 9),
        (stages.title_actors, 13),
        (stages.title_words, 22),
    ],
)
def test_derived_table_row_counts(listings, stage, count):
    assert stage(listings).count() == count


def test_top_rated_by_genre(listings):
    drama_titles = [
        "Love, Léon",
        "The Red Gate",
        "No Votes",
        "No Year",
        "Sci-Fi Night",
        "It's Love 2",
    ]
    action_titles = [title for title in drama_titles if title != "No Year"]
    ranked_rows = reports.top_rated_by_genre(stages.movie_figures(listings)).collect()
    assert [row.title for row in ranked_rows] == action_titles + drama_titles
    assert [row.rank for row in ranked_rows] == [1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 6]
    assert ranked_rows[1].votes == 187


def test_actor_collaborations(listings):
    assert collect_rows(reports.actor_collaborations(listings)) == [
        ("Ann Lee", "Bo Kim", 3),
        ("Ann Lee", "Cy Roe", 1),
        ("Ann Lee", "Di Fox", 1),
        ("Bo Kim", "Cy Roe", 1),
        ("Bo Kim", "Di Fox", 1),
        ("Bo Kim", "Pat ONeil", 1),
    ]


def test_hidden_gems_thresholds_are_exclusive(listings):
    assert collect_rows(
        reports.hidden_gems(listings).select("title", "rating", "votes")
    ) == [
        ("The Red Gate", 9.0, 187),
        ("The Red Gate", 8.5, 9999),
        ("No Year", 8.2, 7),
    ]


def test_title_word_frequency(listings):
    words_seen_once = (
        "its lon long mini night overflow run scifi untitled votes year".split()
    )
    expected = [
        ("gate", 3),
        ("love", 3),
        ("red", 3),
        ("no", 2),
        *((word, 1) for word in words_seen_once),
    ]
    assert collect_rows(reports.title_word_frequency(listings)) == expected


def test_genre_diversity_requires_at_least_six_movies(listings):
    diversity_df = reports.genre_rating_diversity(stages.movie_figures(listings))
    assert_same_rows(
        collect_rows(diversity_df), [("Drama", 6, 8.55, 0.4970, 8.0, 9.0, 1.0)], 1e-4
    )


def test_certificate_ratings(listings):
    expected = [
        ("R", 3, 9.1667),
        ("Unrated", 1, 8.2),
        ("12", 1, 8.1),
        ("TV-14", 1, 8.1),
        ("PG", 3, 7.5),
        ("TV-MA", 1, 7.0),
    ]
    assert_same_rows(
        collect_rows(reports.certificate_ratings(listings)), expected, 1e-4
    )


def test_type_summary(listings):
    expected = [
        ("Movie", 6, 7.8833, 1.4811, 207470.1667, 1244821, 5.0, 9.0),
        ("TV Show", 3, 7.0333, 1.0504, 633.3333, 1900, 6.0, 8.1),
    ]
    assert_same_rows(
        collect_rows(reports.type_summary(stages.work_figures(listings))),
        expected,
        1e-4,
    )


def test_type_trends(listings):
    trends_df = reports.type_trends(stages.work_figures(listings))
    assert collect_rows(trends_df.select("year", "type", "count", "total_votes")) == [
        (2001, "Movie", 3, 1244577),
        (2015, "Movie", 1, 50),
        (2015, "TV Show", 1, 400),
        (2019, "Movie", 1, 187),
        (2019, "TV Show", 1, 1200),
        (2020, "TV Show", 1, 300),
    ]


@pytest.mark.parametrize(
    ("query", "options", "folders"),
    [
        (reports.query_top_rated_by_genre, {}, 1),
        (reports.query_certificate_ratings, {}, 2),
        (reports.query_actor_collaborations, {"single_file": True}, 1),
    ],
)
def test_written_csv_matches_query_result(
    spark, small_dir, tmp_path, query, options, folders
):
    result_df = query(spark, small_dir, str(tmp_path / "report"), **options)
    expected_rows = [
        ["" if value is None else str(value) for value in row]
        for row in result_df.collect()
    ]
    csv_paths = list(Path(tmp_path).rglob("*.csv"))
    assert len(csv_paths) == folders
    for path in csv_paths:
        with path.open(encoding="utf-8", newline="") as csv_file:
            assert list(csv.reader(csv_file)) == [result_df.columns, *expected_rows]
