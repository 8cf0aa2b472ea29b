"""Credit and career analyses for actors and directors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import credits
from marquee.operators.ranking import top_per_group
from marquee.operators.statistics import group_profile
from marquee.plans.listings import (
    get_max_ratings,
    explode_actors,
    genre_rows,
    filter_not_null,
    read_listings,
)
from marquee.sources.tables import read_table

_AVG_RATING_AGG = {"avg_rating": ("avg", "rating")}


def add_role_columns(df: DataFrame) -> DataFrame:
    """Add ``director`` and ``actor`` array columns using strict parsing of ``stars``."""
    entries = F.col("_entries")
    return (
        df.withColumn("_entries", credits.parse_credit_entries(F.col("stars")))
        .withColumns(
            {
                "director": credits.extract_directors(entries),
                "actor": credits.extract_actors(entries),
            }
        )
        .drop("_entries")
    )


def title_credits(df: DataFrame) -> DataFrame:
    """Return the top ``billing`` position and source row count per title, person and ``role``."""
    roles = add_role_columns(filter_not_null(df, "title", "stars"))
    return (
        roles.unpivot("title", ["director", "actor"], "role", "people")
        .withColumn("person", F.explode(F.array_distinct("people")))
        .groupBy("title", "person", "role")
        .agg(
            F.min(F.array_position("people", F.col("person")))
            .cast("int")
            .alias("billing"),
            F.count("*").alias("row_count"),
        )
    )


def director_actor_pairs(df: DataFrame, min_titles: int = 2) -> DataFrame:
    """Find director-actor pairs credited in the same row for at least ``min_titles`` titles."""
    with_directors = filter_not_null(df, "title").filter(
        F.col("stars").contains(credits.ROLE_SEPARATOR)
    )
    pairs = (
        add_role_columns(with_directors)
        .withColumn("director", F.explode(F.array_distinct("director")))
        .withColumn("actor", F.explode(F.array_distinct("actor")))
        .filter(F.col("director") != F.col("actor"))
    )
    title_ratings = get_max_ratings(pairs, "director", "actor", "title")
    return group_profile(
        title_ratings, ["director", "actor"], _AVG_RATING_AGG, "title_count", min_titles
    )


def actor_careers(listings: DataFrame) -> DataFrame:
    """Return each person's title count, active years, mean rating and highest-rated title."""
    actor_titles = (
        explode_actors(filter_not_null(listings, "title"))
        .groupBy("actor", "title")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max("rating").alias("rating"),
        )
    )
    rating = F.col("rating")
    sort_key = F.when(rating.isNotNull(), F.struct((-rating).alias("order"), "title"))
    return actor_titles.groupBy("actor").agg(
        F.count("*").alias("title_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.avg(rating).alias("avg_rating"),
        F.min(sort_key)["title"].alias("best_title"),
    )


def top_actors_by_genre(
    df: DataFrame, limit: int = 10, min_titles: int = 3
) -> DataFrame:
    """Return each genre's top actors by mean rating, requiring ``min_titles`` titles in it."""
    title_ratings = get_max_ratings(
        genre_rows(explode_actors(filter_not_null(df, "title"))),
        "genre",
        "actor",
        "title",
    )
    actor_stats = group_profile(
        title_ratings, ["genre", "actor"], _AVG_RATING_AGG, "title_count", min_titles
    )
    order = [F.round("avg_rating", 9).desc(), F.desc("title_count"), "actor"]
    ranked = top_per_group(actor_stats, ["genre"], order, limit)
    return ranked.select("genre", "rank", "actor", "title_count", "avg_rating")


def query_title_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's directors and actors, using strict parsing to keep names intact."""
    return title_credits(read_table(spark, data_dir, "catalogue", spread=True))


def query_director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-actor pairs that share at least two titles."""
    return director_actor_pairs(read_table(spark, data_dir, "catalogue", spread=True))


def query_actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one career summary per credited person."""
    return actor_careers(read_listings(spark, data_dir))


def query_top_actors_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated actors in each genre."""
    return top_actors_by_genre(read_table(spark, data_dir, "catalogue", spread=True))
