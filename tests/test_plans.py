"""Tests that physical plans include the optimizations needed for large inputs."""

import pytest

from marquee.plans import listings, reports

LAZY_QUERIES = """
    actor_careers approx_distinct_by_genre approx_frequent_words approx_vote_quantiles best_per_key
    certificate_rating_quartiles chart_changes column_profile cooccurrence_pairs deduplicated_works
    director_actor_pairs genre_rating_outliers genre_rows genre_trends group_profile
    rating_correlations rating_cube repeated_titles runtime_ratings series_on_air title_actors
    title_credits title_words title_words_by_decade top_actors_by_genre top_per_group top_terms
    type_trends_rolling unique_movies_per_genre vote_concentration weighted_top_rated
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_rated_prunes_columns_and_pushes_down_filters_and_limits(
    spark, small_dir, plan_of
):
    movies_df = listings.movie_figures(listings.read_listings(spark, small_dir))
    plan = plan_of(reports.top_rated_by_genre(movies_df))
    assert "IsNotNull(rating)" in plan
    assert "description" not in plan and "stars" not in plan
    assert "row_number(), 1, Partial" in plan and "row_number(), 10, Partial" in plan


def test_word_frequency_reads_one_column_and_avoids_global_sort(
    spark, small_dir, plan_of
):
    plan = plan_of(
        reports.title_word_frequency(listings.read_listings(spark, small_dir))
    )
    assert "ReadSchema: struct<title:string>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
