"""Standard reports. Each is sorted for display, and its query also writes it as CSV.

Queries write to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Summaries are written as a single file. Results that grow with the catalogue are written as a
single file only if ``single_file`` is set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.listing import (
    GEM_RATING_THRESHOLD,
    GEM_VOTES_THRESHOLD,
    is_hidden_gem,
)
from marquee.operators.pairs import count_cooccurrences
from marquee.operators.ranking import top_per_group
from marquee.operators.statistics import group_profile
from marquee.operators.terms import top_terms
from marquee.plans.listings import (
    explode_actors,
    filter_not_null,
    movie_figures,
    filter_movies,
    read_listings,
    work_figures,
)
from marquee.schema import UNKNOWN
from marquee.sources.csv_files import read_written_csv, write_csv
from marquee.sources.scratch import checkpoint, new_scratch_path
from marquee.sources.tables import read_table

TOP_N_PER_GENRE = 10

# Minimum number of movies for a genre's rating dispersion to be meaningful.
MIN_GENRE_MOVIES = 6

# The certificate report is written to both of these subdirectories.
CERTIFICATE_FOLDERS = ("task7_certification_rating", "task9_certification_rating")


def rank_top_movies_by_genre(
    movies: DataFrame, limit: int = TOP_N_PER_GENRE
) -> DataFrame:
    """Return the top ``limit`` movies per genre by rating, then votes, with a ``rank`` column.

    Expects one row per genre and title.
    """
    order_by = [F.desc("rating"), F.desc_nulls_last("votes"), F.asc_nulls_last("title")]
    return top_per_group(movies, ["genre"], order_by, limit)


def top_rated_by_genre(movies: DataFrame, limit: int = TOP_N_PER_GENRE) -> DataFrame:
    """Return each genre's top-rated movies from ``movie_figures``, with no minimum vote count."""
    ranked = rank_top_movies_by_genre(movies, limit)
    return ranked.select("genre", "rank", "title", "rating", "votes", "year").sort(
        "genre", "rank"
    )


def count_collaborations(credits: DataFrame) -> DataFrame:
    """Count the distinct titles shared by each pair ``Actor1 < Actor2``. The result is unsorted."""
    return count_cooccurrences(credits, "title", "actor").toDF(
        "Actor1", "Actor2", "collaboration_count"
    )


def actor_collaborations(listings: DataFrame) -> DataFrame:
    """Return the edges of the collaboration graph, sorted by descending collaboration count."""
    edges = count_collaborations(explode_actors(listings))
    # Most counts are 1, so include the names in the sort key to avoid skewed range partitions.
    return edges.sort(F.desc("collaboration_count"), "Actor1", "Actor2")


def filter_hidden_gems(
    listings: DataFrame,
    above_rating: float = GEM_RATING_THRESHOLD,
    below_votes: int = GEM_VOTES_THRESHOLD,
) -> DataFrame:
    """Return movie listings with a high rating and few votes, unsorted."""
    is_gem = is_hidden_gem(F.col("rating"), F.col("votes"), above_rating, below_votes)
    return filter_movies(listings).filter(is_gem)


def hidden_gems(
    listings: DataFrame,
    above_rating: float = GEM_RATING_THRESHOLD,
    below_votes: int = GEM_VOTES_THRESHOLD,
) -> DataFrame:
    """Return movie listings with a high rating and few votes, highest rated first."""
    # Salt the sort key with the partition ID to avoid skew from heavily duplicated listings.
    order_by = [F.desc("rating"), F.desc("votes"), "title", F.spark_partition_id()]
    return filter_hidden_gems(listings, above_rating, below_votes).sort(*order_by)


def title_word_frequency(listings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent title words across all listings, including episodes."""
    return top_terms(listings, "title", limit)


def genre_rating_diversity(
    movies: DataFrame, min_movies: int = MIN_GENRE_MOVIES
) -> DataFrame:
    """Compute rating statistics per genre from ``movie_figures``, sorted by descending stddev."""
    measures = {
        "avg_rating": ("avg", "rating"),
        "rating_stddev": ("stddev", "rating"),
        "min_rating": ("min", "rating"),
        "max_rating": ("max", "rating"),
        "rating_range": ("range", "rating"),
    }
    genre_stats = group_profile(movies, ["genre"], measures, "movie_count", min_movies)
    return genre_stats.sort(F.desc("rating_stddev"), "genre")


def is_rated_and_certified() -> Column:
    """Return a predicate matching listings with a rating and a known certificate."""
    return F.col("rating").isNotNull() & (F.col("certificate") != UNKNOWN)


def aggregate_certificate_ratings(listings: DataFrame) -> DataFrame:
    """Compute the count and mean rating per known certificate, unsorted. Supports streaming."""
    return group_profile(
        listings.filter(is_rated_and_certified()),
        ["certificate"],
        {"certificate_avg_rating": ("avg", "rating")},
        "movies_certificate_count",
    )


def certificate_ratings(listings: DataFrame) -> DataFrame:
    """Aggregate ratings per certificate, highest mean first. Includes TV shows and episodes."""
    return aggregate_certificate_ratings(listings).sort(
        F.desc("certificate_avg_rating"), "certificate"
    )


def type_summary(works: DataFrame) -> DataFrame:
    """Compute rating and vote statistics for movies and TV shows from ``work_figures``."""
    measures = {
        "avg_rating": ("avg", "rating"),
        "stddev_rating": ("stddev", "rating"),
        "avg_votes": ("avg", "votes"),
        "total_votes": ("sum", "votes"),
        "min_rating": ("min", "rating"),
        "max_rating": ("max", "rating"),
    }
    return group_profile(works, ["type"], measures).sort("type")


def type_trends(works: DataFrame) -> DataFrame:
    """Compute yearly statistics per type from ``work_figures``. Missing years are not filled."""
    measures = {
        "avg_rating": ("avg", "rating"),
        "avg_votes": ("avg", "votes"),
        "total_votes": ("sum", "votes"),
    }
    return group_profile(
        filter_not_null(works, "year"), ["type", "year"], measures
    ).sort("year", "type")


def _save_report(
    report: DataFrame, output_dir: str | None, single_file: bool = True
) -> DataFrame:
    """Checkpoint a report to avoid recomputation, write it as CSV and return it."""
    df = checkpoint(report)
    write_csv(
        df, output_dir or new_scratch_path(df.sparkSession, "report"), single_file
    )
    return df


def query_clean_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write and return the full cleaned catalogue."""
    listings = read_listings(spark, data_dir)
    write_csv(listings, output_dir or new_scratch_path(spark, "report"), single_file)
    return listings


def query_top_rated_by_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the ten top-rated movies per genre."""
    return _save_report(
        top_rated_by_genre(movie_figures(read_listings(spark, data_dir))), output_dir
    )


def query_actor_collaborations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write and return the number of titles shared by each pair of actors."""
    edges = actor_collaborations(read_table(spark, data_dir, "catalogue", spread=True))
    output_dir = output_dir or new_scratch_path(spark, "report")
    write_csv(edges, output_dir, single_file)
    return read_written_csv(spark, output_dir, edges.schema)


def query_hidden_gems(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write and return movies rated above 8 with fewer than 10,000 votes."""
    return _save_report(
        hidden_gems(read_listings(spark, data_dir)), output_dir, single_file
    )


def query_title_word_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the 20 most frequent title words."""
    return _save_report(
        title_word_frequency(read_table(spark, data_dir, "catalogue")), output_dir
    )


def query_genre_rating_diversity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the dispersion of movie ratings per genre."""
    movies = movie_figures(read_listings(spark, data_dir))
    return _save_report(genre_rating_diversity(movies), output_dir)


def query_certificate_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the count and mean rating per certificate, writing them to two subdirectories."""
    output_dir = output_dir or new_scratch_path(spark, "report")
    report = checkpoint(certificate_ratings(read_table(spark, data_dir, "catalogue")))
    for subdir in CERTIFICATE_FOLDERS:
        write_csv(report, f"{output_dir}/{subdir}", single_file=True)
    return report


def query_type_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return summary statistics for movies and TV shows, counting each work once."""
    return _save_report(
        type_summary(work_figures(read_listings(spark, data_dir))), output_dir
    )


def query_type_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return yearly statistics for movies and TV shows."""
    return _save_report(
        type_trends(work_figures(read_listings(spark, data_dir))), output_dir
    )
