"""Hand-computed query results covering ties, nulls and boundary values. All rows are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from marquee.plans import partners, partners_sql
from marquee.queries import discover_queries
from marquee.schema import CATALOGUE_SCHEMA, EXPORT_FILES_SCHEMA, SCRAPE_FEED_SCHEMA
from marquee.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import make_listing, format_credits, write_parquet


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(
        query_name, catalogue, expected, feed=(), columns=("*",), **options
    ):
        write_parquet(catalogue, CATALOGUE_SCHEMA, tmp_path / "catalogue.parquet")
        write_parquet(list(feed), SCRAPE_FEED_SCHEMA, tmp_path / "scrape_feed.parquet")
        result_df = discover_queries()[query_name](spark, str(tmp_path), **options)
        assert_same_rows(collect_rows(result_df.select(*columns)), expected)

    return assert_query_result


def make_movie(title, rating=None, votes=None, **overrides):
    votes = None if votes is None else str(votes)
    return make_listing(
        title, **{"genre": "Drama", "rating": rating, "votes": votes, **overrides}
    )


def make_cast_listings(**cast_by_title):
    """Build one listing per title from a string of single-letter actor names."""
    return [
        make_listing(title, stars=format_credits(list(names)))
        for title, names in cast_by_title.items()
    ]


def timestamp_at_hour(hour):
    return datetime(2025, 3, 8) + timedelta(hours=hour)


def make_scrape(scrape_id, scraped_hour, received_hour, row):
    return {
        "scrape_id": scrape_id,
        "scraped_at": timestamp_at_hour(scraped_hour),
        "received_at": timestamp_at_hour(received_hour),
        **row,
    }


def test_column_profile(expect):
    rows = [
        make_listing("", rating=7.0),
        make_listing("", rating=7.0),
        make_listing("\U0001f3acé"),
        make_listing(None),
    ]
    all_null_profiles = [
        (name, 4, 4, 0, 0, 0, None)
        for name in set(CATALOGUE_SCHEMA.names) - {"title", "rating"}
    ]
    populated_profiles = [("title", 4, 1, 2, 2, 2, 2), ("rating", 4, 2, 0, 1, 2, None)]
    expect("column_profile", rows, populated_profiles + all_null_profiles)


def test_cleaning_losses_are_reported_and_raw_rows_saved(expect, spark, tmp_path):
    both_invalid = make_listing("A", year="(I)", votes="9K")
    overflow = make_listing("B", votes="2,147,483,648")
    abbreviated = make_listing("C", votes="12K")
    max_int = make_listing("D", year="(2001)", votes="2,147,483,647")
    expected = [
        ("year", "no_number", "(I)", 1, "(I)"),
        ("votes", "no_number", "9K", 3, "12K"),
        ("votes", "overflow", "9,9,9,9", 1, "2,147,483,648"),
    ]
    output_dir = str(tmp_path / "lost")
    expect(
        "cleaning_losses",
        [both_invalid, overflow, abbreviated, abbreviated, max_int],
        expected,
        output_dir=output_dir,
    )
    losses = [
        (both_invalid, "year", "no_number"),
        (both_invalid, "votes", "no_number"),
        (overflow, "votes", "overflow"),
    ]
    losses += [(abbreviated, "votes", "no_number")] * 2
    saved_df = spark.read.parquet(output_dir).select(
        *CATALOGUE_SCHEMA.names, "column_name", "reason"
    )
    assert_same_rows(
        collect_rows(saved_df), [(*row.values(), *details) for row, *details in losses]
    )


def test_repeated_titles(expect):
    rows = [
        *[make_movie("A", 5.0)] * 2,
        make_movie("A", 5.0, stars=""),
        make_movie("A", 8.0, year="(2001– )"),
    ]
    rows += [
        make_movie("B"),
        make_movie("B"),
        make_movie("b"),
        make_movie(None),
        make_movie(None),
    ]
    expect(
        "repeated_titles", rows, [("A", 4, 3, 2, 5.0, 8.0), ("B", 2, 1, 1, None, None)]
    )


def test_title_variants(expect):
    titles = [
        "Red Moon",
        " RED\xa0 moon",
        "Red Moons",
        "Rde Moon",
        "Big Sky",
        "Big Spy",
    ]
    rows = [
        *(make_listing(title, year="2001") for title in titles),
        make_listing("Red Noon", year="2002"),
    ]
    expected = [
        (2001, " RED\xa0 moon", "Red Moon", 0),
        (2001, " RED\xa0 moon", "Red Moons", 1),
        (2001, "Red Moon", "Red Moons", 1),
    ]
    expect("title_variants", rows, expected)


def test_chart_changes(expect):
    rows = [make_movie(title, 7.0, 5) for title in [*"ABCDEFGHI", None]]
    feed = [
        make_scrape(1, 0, 0, make_movie("B", 7.0, 6)),
        make_scrape(2, 0, 0, make_movie("J", 7.0, 5)),
    ]
    feed.append(make_scrape(3, 0, 0, make_movie("C", 1.0, 999)))
    rank_changes = [("A", 1, 2, "down"), ("B", 2, 1, "up"), ("J", None, 10, "entered")]
    rank_changes += [
        (None, 10, None, "left"),
        *((title, rank, rank, "same") for rank, title in enumerate("CDEFGHI", 3)),
    ]
    expect("chart_changes", rows, [("Drama", *change) for change in rank_changes], feed)


def test_weighted_top_rated(expect):
    rows = [
        make_movie("Unseen", 10.0, 0),
        make_movie("Liked", 8.0, 30000),
        make_movie("Liked", 7.0, 90000),
    ]
    rows += [
        make_movie("Average", 7.0, 5),
        make_movie("Poor", 3.0, 10000),
        make_movie("No Votes", 9.0),
    ]
    expected = [
        (1, "Liked", 7.75),
        (2, "Average", 7.0),
        (3, "Unseen", 7.0),
        (4, "Poor", 5.0),
    ]
    expect("weighted_top_rated", rows, expected, columns=["rank", "title", "score"])


def test_hidden_gems_by_genre(expect):
    rows = [
        make_movie(f"Usual {votes}", 6.0, votes)
        for votes in range(1, 21)
        if votes not in (9, 10)
    ]
    rows += [
        make_movie("Gem", 6.1, 9),
        make_movie("At The Median", 9.0, 10),
        make_movie("No Votes", 10.0),
    ]
    expect("hidden_gems_by_genre", rows, [("Drama", "Gem", 6.1, 9, 6.0, 10)])


def test_genre_rating_outliers(expect):
    # A single outlier among n otherwise equal ratings has an absolute z-score of (n - 1) / sqrt(n).
    rows = [make_movie(str(n), 5.0, genre="Nine, Eight") for n in range(7)]
    rows += [make_movie(None, rating, genre="Nine, Eight") for rating in (1.0, 2.0)]
    rows.append(make_movie("7", 5.0, genre="Nine"))
    expect("genre_rating_outliers", rows, [("Nine", None, 2.0, -8 / 3)])


def test_genre_trends(expect):
    rows = [
        make_movie("A", 8.0, year="2001", genre="Drama, War"),
        make_movie("A", 2.0, year="2001"),
    ]
    rows += [
        make_movie(None, 6.0, year="2001"),
        make_movie("B", 1.0, year="2001", genre=None),
        make_movie("C", 1.0),
    ]
    expected = [
        ("Movie", 2001, "Drama", 2, 7.0, 1.0),
        ("Movie", 2001, "War", 1, 8.0, 0.5),
    ]
    expect("genre_trends", rows, expected)


def test_type_trends_rolling(expect):
    works = [("A", 2.0, 1880), ("B", 4.0, 1880), ("C", 9.0, 1881), ("D", 7.0, 1887)]
    works.append(("Too Early", 1.0, 1879))
    rows = [
        make_movie(title, rating, 1, year=str(year)) for title, rating, year in works
    ]
    yearly_stats = [
        (1880, 2, None, 2, 3.0),
        (1881, 1, -1, 3, 5.0),
        (1882, 0, -1, 3, 5.0),
    ]
    yearly_stats += [(1883, 0, 0, 3, 5.0), (1884, 0, 0, 3, 5.0), (1885, 0, 0, 1, 9.0)]
    yearly_stats += [(1886, 0, 0, 0, None), (1887, 1, 1, 1, 7.0)]
    expect("type_trends_rolling", rows, [("Movie", *stats) for stats in yearly_stats])


def test_rating_cube(expect):
    rows = [
        *[make_movie("A", 8.0, 5, year="1999")] * 2,
        make_movie(None, 2.0),
        make_movie("Unrated", votes=9),
    ]
    by_decade = [
        (0, 1990, 2, 1, 8.0, 10),
        (0, None, 1, 0, 2.0, 0),
        (1, None, 3, 1, 6.0, 10),
    ]
    groups = {
        0: ("Movie", "Unknown"),
        2: ("Movie", None),
        4: (None, "Unknown"),
        6: (None, None),
    }
    expected = [
        (grouping_id + decade_bit, *groups[grouping_id], *rest)
        for grouping_id in groups
        for decade_bit, *rest in by_decade
    ]
    expect("rating_cube", rows, expected)


def test_certificate_rating_quartiles(expect):
    rows = [
        make_movie("A", rating, certificate="R")
        for rating in (1.0, 2.0, 2.0, 6.0, 9.0, 9.0)
    ]
    rows += [
        make_movie("B", 5.0, certificate=certificate)
        for certificate in ("", "Unknown", None)
    ]
    expected = [("R", 6, 2.0, 4.0, 8.25, 2.0), ("", 1, 5.0, 5.0, 5.0, 5.0)]
    expect("certificate_rating_quartiles", rows, expected)


def test_rating_correlations(expect):
    rows = [
        make_movie(str(votes), rating, votes, year="2000")
        for rating, votes in [(2.0, 0), (2.0, 9), (8.0, 99)]
    ]
    rows += [make_movie("Show", 5.0, 9, year=f"{year}–") for year in (2000, 2100, 2101)]
    expected = [
        ("Movie", "log_votes", 3, math.sqrt(3) / 2, 3.0),
        ("Movie", "year", 3, None, None),
    ]
    expected += [
        ("TV Show", "log_votes", 3, None, None),
        ("TV Show", "year", 2, None, 0.0),
    ]
    expect("rating_correlations", rows, expected)


def test_runtime_ratings(expect):
    movies = [
        ("A", 4.0, "90 min"),
        ("A", 6.0, "1h 59m"),
        ("B", 9.0, "119 min"),
        ("C", 1.0, "89 min"),
    ]
    movies += [
        ("D", 2.0, "1,290 min"),
        ("E", 3.0, "0 min"),
        ("F", 4.0, "9  min"),
        (None, 8.0, None),
    ]
    buckets = [(90, 2, 7.5), (60, 1, 1.0), (1290, 1, 2.0), (None, 3, 5.0)]
    rows = [
        make_movie(title, rating, duration=duration)
        for title, rating, duration in movies
    ]
    expect("runtime_ratings", rows, [("Movie", *bucket) for bucket in buckets])


def test_vote_concentration(expect):
    rows = [
        make_movie("A", 5.0, 60),
        make_movie("B", 5.0, 20),
        make_movie("C", 5.0, 20),
        make_movie("A", 4.0, 999),
    ]
    rows.append(make_movie("Show", 5.0, 0, certificate="TV-G"))
    expected = [("Movie", 1, 1, 60, 60, 0.6), ("Movie", 34, 1, 20, 20, 0.8)]
    expected += [("Movie", 67, 1, 20, 20, 1.0), ("TV Show", 1, 1, 0, 0, None)]
    expect("vote_concentration", rows, expected)


def test_series_on_air(expect):
    series = [
        ("A", "2001–"),
        ("A", "2001–2002"),
        ("Reversed", "2004–1999"),
        ("Running", "(2002– )"),
    ]
    series += [("Hyphen", "1990-1995"), (None, "1980–")]
    rows = [make_listing(title, year=year) for title, year in series]
    expected = [(2001, 1, 0, 1), (2002, 1, 1, 2), (2003, 0, 0, 1), (2004, 1, 1, 2)]
    expect("series_on_air", rows, expected)


def test_genre_pairs(expect):
    genres = [
        ("A", "War"),
        ("A", "Drama, Drama"),
        ("B", "Drama"),
        ("C", "Noir"),
        ("D", "Unknown"),
    ]
    rows = [
        make_listing(title, genre=genre)
        for title, genre in [*genres, (None, "Noir, War")]
    ]
    expect("genre_pairs", rows, [("Drama", "War", 1, 1.5)])


def test_title_credits(expect):
    stars = """['Al', '| ', '    Stars:', "O'Neil, Jr., ", 'Al, ', 'Al, ', 'Cut of"""
    rows = [
        make_listing("A", stars=stars),
        make_listing("A", stars="['Al, ', 'Starla']"),
    ]
    credits = [
        ("Al", "director", 1, 1),
        ("O'Neil, Jr.", "actor", 1, 1),
        ("Al", "actor", 1, 2),
    ]
    expected = [("A", *credit) for credit in [*credits, ("Starla", "actor", 2, 1)]]
    expect("title_credits", [*rows, make_listing(None, stars=stars)], expected)


def test_director_actor_pairs(expect):
    credits = [("A", 4.0, "DX"), ("A", 6.0, "XY"), ("B", None, "DX"), (None, 9.0, "Y")]
    rows = [
        make_movie(title, rating, stars=format_credits(list(names), ["D"]))
        for title, rating, names in credits
    ]
    rows.append(make_movie("B", 9.0, stars=format_credits(["X", "Y"])))
    expect("director_actor_pairs", rows, [("D", "X", 2, 6.0)])


def test_actor_careers(expect):
    rows = [
        make_movie("b", 8.0, year="1990", stars="X"),
        make_movie("B", 8.0, stars="X, Starla"),
    ]
    rows += [
        make_movie("B", 1.0, year="2005", stars="X"),
        make_movie("C", 2.0, stars="X"),
    ]
    rows += [
        make_movie("Unrated", stars="X, Y"),
        make_movie(None, 9.0, year="1950", stars="X"),
    ]
    expected = [("X", 4, 1990, 2005, 6.0, "B"), ("Y", 1, None, None, None, None)]
    expect("actor_careers", rows, expected)


def test_top_actors_by_genre(expect):
    credits = [
        ("A", 6.0, "W,X,Y,Z"),
        ("B", 8.0, "W,X,Y,Z"),
        ("C", 7.0, "X,Y,Z"),
        ("D", 7.0, "Z"),
    ]
    rows = [
        make_movie(*movie_args, stars=names)
        for *movie_args, names in [*credits, ("A", 1.0, "W,X")]
    ]
    expected = [
        ("Drama", 1, "Z", 4, 7.0),
        ("Drama", 2, "X", 3, 7.0),
        ("Drama", 3, "Y", 3, 7.0),
    ]
    expect("top_actors_by_genre", [*rows, make_movie("Unrated", stars="W")], expected)


def test_top_collaborators(expect):
    expected = [
        ("A", 1, "E", 2, 2 / 3),
        ("A", 2, "B", 1, 1 / 3),
        ("A", 3, "C", 1, 1 / 3),
    ]
    expected += [("E", 1, "A", 2, 1.0), ("E", 2, "B", 1, 0.5), ("E", 3, "C", 1, 0.5)]
    for actor, names in {"B": "ACD", "C": "ABD", "D": "ABC"}.items():
        expected += [(actor, rank, name, 1, 1.0) for rank, name in enumerate(names, 1)]
    expect(
        "top_collaborators",
        make_cast_listings(All="ABCDE", Duo="AE", Solo="A", Alone="Z"),
        expected,
    )


@pytest.mark.parametrize("small_cast", [0, 5])
def test_top_collaborators_are_independent_of_cast_size_threshold(
    spark, small_dir, small_cast
):
    credits_df = partners.materialize_credits(read_table(spark, small_dir, "catalogue"))
    result_df = partners.top_collaborators(credits_df, small_cast=small_cast)
    assert_matches_sql(result_df, partners_sql.TOP_COLLABORATORS, small_dir)


def test_suggested_collaborators(expect):
    rows = make_cast_listings(
        A1="AMN", A2="AMN", B1="BCMN", B2="BCMN", D1="DMN", D2="DMN", Met="AD"
    )
    rows += make_cast_listings(E1="EMN", E2="EM")
    suggestions = {"A": "BC", "B": "AD", "C": "AD", "D": "BC"}
    expected = [
        (actor, rank, other, 2)
        for actor in suggestions
        for rank, other in enumerate(suggestions[actor], 1)
    ]
    expect("suggested_collaborators", rows, expected)


def test_recurring_trios(expect):
    rows = make_cast_listings(
        One="ABCD", Two="ABCD", Three="AB", Four="ABD", Five="CD"
    ) + make_cast_listings(Three="C")
    expect("recurring_trios", rows, [("A", "B", "C", 3), ("A", "B", "D", 3)])


def test_similar_casts(expect):
    rows = make_cast_listings(
        Trio="ABC", Half="ABCDEF", Less="ABCWXYZ", Duo="MN", Again="MN"
    )
    expect("similar_casts", rows, [("Half", "Trio", 3, 0.5)])


# The second scrape of "A Gem" arrives last and over a day late, and the first is delivered twice.
FEED = [
    *[
        make_scrape(
            1,
            0,
            0,
            make_movie("A Gem", 8.5, 9999, year="2001", certificate="R", stars="X"),
        )
    ]
    * 2,
    make_scrape(
        2, 1, 26, make_movie("A Gem", 8.0, 10, year="2001", certificate="R", stars="Y")
    ),
    make_scrape(3, 2, 2, make_movie("A Gem", 8.4, 20, year="2001", stars="X, Y")),
    make_scrape(
        4, 0, 24, make_movie("New Gem", 8.4, 10000, year="2001", certificate="")
    ),
    make_scrape(5, 24, 24, make_movie("Late Show", certificate="TV-G", stars="X, Y")),
]
EXPECTED_STREAM_RESULTS = {
    "stream_certificate_ratings": [("R", 2, 8.25), ("", 1, 8.4)],
    "stream_type_trends": [("Movie", 2001, 2, 8.45, 9999.5, 19999)],
    "stream_top_rated_by_genre": [
        ("Drama", 1, "New Gem", 8.4, 10000),
        ("Drama", 2, "A Gem", 8.4, 20),
    ],
    "stream_daily_title_words": [
        (date(2025, 3, 8), 1, "gem", 3),
        (date(2025, 3, 8), 2, "new", 1),
        (date(2025, 3, 9), 1, "late", 1),
        (date(2025, 3, 9), 2, "show", 1),
    ],
    "stream_hidden_gems": [
        (1, timestamp_at_hour(0), "A Gem", 2001, 8.5, 9999, "entered"),
        (2, timestamp_at_hour(1), "A Gem", 2001, 8.0, 10, "left"),
        (3, timestamp_at_hour(2), "A Gem", 2001, 8.4, 20, "entered"),
    ],
    "stream_collaborations": [("X", "Y", 2, timestamp_at_hour(1))],
    "stream_new_works": [("New Gem", "Movie", 2001, timestamp_at_hour(0), 4)],
}


@pytest.mark.parametrize("name", EXPECTED_STREAM_RESULTS)
def test_streaming_queries(expect, name):
    catalogue = [
        make_movie("A Gem", year="(2001)"),
        make_movie("New Gem"),
        make_movie("Late Show", certificate="TV-14"),
    ]
    expect(name, catalogue, EXPECTED_STREAM_RESULTS[name], FEED)


def test_stream_trending_works(expect):
    events = [(0, 0, 10), (1, 1, 50), (30, 54, 20), (31, 56, 999), (40, 39, 999)]
    feed = [
        make_scrape(scrape_id, *hours, make_movie("A", votes=votes))
        for scrape_id, (*hours, votes) in enumerate(events)
    ]
    feed += [
        make_scrape(9 + hour, hour, hour, make_movie("Fell", votes=votes))
        for hour, votes in [(0, 5), (1, 9)]
    ]
    feed.append(make_scrape(99, 23, 47, make_movie("Fell", votes=5)))
    windows = [
        (date(2025, 3, 2), 50, 40),
        *((date(2025, 3, day), 20, 10) for day in range(3, 9)),
    ]
    expected = [(start, 1, "A", "Movie", None, *metrics) for start, *metrics in windows]
    expect("stream_trending_works", [], expected, feed)


def test_stream_clean_ingest(expect):
    expected = [(1, False, "R"), (2, True, "R"), (3, False, "Unknown"), (4, False, "")]
    columns = ["scrape_id", "is_late", "certificate"]
    expect("stream_clean_ingest", [], [*expected, (5, False, "TV-G")], FEED, columns)


def test_stream_csv_folder(expect, tmp_path):
    contents = [
        'title,year,votes,rating\n"A, the\nfilm",(II) (2001),"1,234",7.5\nB,(2019– ),12K,N/A\n',
        "\ufeffcertificate,extra,title\r\nTV-G,x,C,surplus\r\nTV-G,x,C\r\nR",
        "title,year\n",
        "",
    ]
    files = [
        {"file_id": file_id, "file_name": f"listings_{file_id}.csv", "content": content}
        for file_id, content in enumerate(contents, 1)
    ]
    write_parquet(files, EXPORT_FILES_SCHEMA, tmp_path / "export_files.parquet")
    expected = [
        (1, "A, the\nfilm", 2001, "Unknown", 7.5, 1234, "Movie"),
        (1, "B", 2019, "Unknown", None, None, "TV Show"),
        *[(2, "C", None, "TV-G", None, None, "TV Show")] * 2,
        (2, None, None, "R", None, None, "Movie"),
    ]
    columns = ["file_id", "title", "year", "certificate", "rating", "votes", "type"]
    expect("stream_csv_folder", [], expected, columns=columns)
