"""Catalogue cleaning and the derived tables used by the other analyses.

A *raw* table has the catalogue's nine columns as scraped. *Listings* are raw rows after
:func:`clean_listings`. Functions that only need the title, genre, plot or credits accept either.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.credits import is_loose_name, split_raw_credits
from marquee.functions.listing import split_genres, infer_work_type
from marquee.functions.numbers import parse_first_integer, parse_count
from marquee.operators.ranking import best_per_key
from marquee.operators.terms import explode_words
from marquee.schema import MOVIE, UNKNOWN, WORK_KEY
from marquee.sources.tables import read_table

# String columns whose nulls are filled with ``Unknown``.
_FILLED_COLUMNS = ("certificate", "duration", "genre")

_WORK_METRIC_COLUMNS = (*WORK_KEY, "rating", "votes")


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Fill null strings, parse year and votes as integers and add a ``type`` column.

    No rows are dropped, and columns outside the catalogue schema pass through unchanged.
    """
    return raw_df.withColumns(
        {
            **{
                name: F.coalesce(_cast_to_string(name), F.lit(UNKNOWN))
                for name in _FILLED_COLUMNS
            },
            "year": parse_first_integer(_cast_to_string("year")),
            "rating": F.col("rating").try_cast("double"),
            "votes": parse_count(_cast_to_string("votes")),
            "type": infer_work_type(
                _cast_to_string("year"), _cast_to_string("certificate")
            ),
        }
    )


def read_listings(
    spark: SparkSession, data_dir: str, table: str = "catalogue"
) -> DataFrame:
    """Read and clean the catalogue, or another table with the same columns."""
    return clean_listings(read_table(spark, data_dir, table))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        rows = rows.filter(F.col(column).isNotNull())
    return rows


def filter_movies(listings: DataFrame) -> DataFrame:
    """Return only movie listings, excluding TV shows."""
    return listings.filter(F.col("type") == MOVIE)


def explode_genres(rows: DataFrame) -> DataFrame:
    """Explode the list in ``genre`` into one row per known genre."""
    return rows.withColumn("genre", F.explode(split_genres(F.col("genre"))))


def explode_actors(rows: DataFrame) -> DataFrame:
    """Explode ``stars`` into one row per credited name, as ``actor``, using loose parsing."""
    return (
        rows.withColumn("actor", F.explode(split_raw_credits(F.col("stars"))))
        .withColumn("actor", F.trim("actor"))
        .filter(is_loose_name(F.col("actor")))
    )


def genre_rows(listings: DataFrame) -> DataFrame:
    """Return one row per rated listing and genre."""
    return explode_genres(filter_not_null(listings, "rating"))


def unique_movies_per_genre(listings: DataFrame) -> DataFrame:
    """Deduplicate movies by genre and title, keeping the highest-rated listing."""
    return _deduplicate_listings(
        genre_rows(filter_movies(listings)), ("genre", "title")
    )


def deduplicated_works(listings: DataFrame) -> DataFrame:
    """Return the highest-rated listing of each work, among those with a rating and votes.

    Episodes and re-releases would otherwise inflate every total. Votes are not summed.
    """
    return _deduplicate_listings(filter_not_null(listings, "rating", "votes"), WORK_KEY)


def movie_figures(listings: DataFrame) -> DataFrame:
    """Run :func:`unique_movies_per_genre` without the text columns, which dominate its shuffle."""
    return unique_movies_per_genre(listings.select("genre", *_WORK_METRIC_COLUMNS))


def work_figures(listings: DataFrame) -> DataFrame:
    """Run :func:`deduplicated_works` without the text columns, which dominate its shuffle."""
    return deduplicated_works(listings.select(*_WORK_METRIC_COLUMNS))


def get_max_ratings(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the maximum ``rating`` per key, so that episodes count only once."""
    return rows.groupBy(*keys).agg(F.max("rating").alias("rating"))


def title_actors(rows: DataFrame) -> DataFrame:
    """Return distinct (``title``, ``actor``) pairs, combining names from all rows of a title."""
    return explode_actors(rows).select("title", "actor").distinct()


def title_words(rows: DataFrame) -> DataFrame:
    """Tokenize titles into one (``title``, ``word``) row per word occurrence."""
    return explode_words(rows.select("title"), "title")


def _cast_to_string(name: str) -> Column:
    """Cast a raw column to string, in case schema inference made it numeric."""
    return F.col(name).cast("string")


def _deduplicate_listings(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key by highest rating, most votes, earliest year, then other columns."""
    tiebreakers = [
        name
        for name in listings.columns
        if name not in (*keys, "rating", "votes", "year")
    ]
    order = [
        F.desc("rating"),
        F.desc_nulls_last("votes"),
        *map(F.asc_nulls_last, ["year", *tiebreakers]),
    ]
    return best_per_key(listings, keys, order)


def query_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rated listing and genre."""
    return genre_rows(read_listings(spark, data_dir))


def query_unique_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated listing of each movie within each of its genres."""
    return unique_movies_per_genre(read_listings(spark, data_dir))


def query_deduplicated_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one listing per work."""
    return deduplicated_works(read_listings(spark, data_dir))


def query_title_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (``title``, ``actor``) pairs in the catalogue."""
    return title_actors(read_table(spark, data_dir, "catalogue"))


def query_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence in each title."""
    return title_words(read_table(spark, data_dir, "catalogue"))
