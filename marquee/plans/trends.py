"""Yearly trends by genre and type, and genre co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.listing import EN_DASH, split_genres, parse_year_range
from marquee.operators.pairs import count_cooccurrences, add_column_suffix
from marquee.operators.statistics import group_profile
from marquee.plans.listings import (
    get_max_ratings,
    explode_genres,
    filter_not_null,
    read_listings,
    work_figures,
)
from marquee.schema import VALID_YEAR_RANGE
from marquee.sources.scratch import materialize
from marquee.sources.tables import read_table


def genre_trends(listings: DataFrame) -> DataFrame:
    """Compute each genre's title count, mean rating and share of titles per type and year."""
    group_keys = ["type", "year"]
    rated = filter_not_null(listings, "rating", "year").withColumn(
        "genres", split_genres(F.col("genre"))
    )
    # Append a null genre to every title so that the null group holds the total per type and year.
    exploded = rated.filter(F.size("genres") > 0).withColumn(
        "genre", F.explode(F.array_append("genres", F.lit(None).cast("string")))
    )
    titles = get_max_ratings(exploded, *group_keys, "genre", "title")
    genre_stats = group_profile(
        titles, [*group_keys, "genre"], {"avg_rating": ("avg", "rating")}, "title_count"
    )
    share = F.col("title_count") / F.max("title_count").over(
        Window.partitionBy(*group_keys)
    )
    return filter_not_null(genre_stats.withColumn("share", share), "genre")


def type_trends_rolling(works: DataFrame) -> DataFrame:
    """Count works per type and year, filling missing years with zero.

    Includes the year-over-year change and a five-year rolling count and mean rating.
    """
    year = F.col("year")
    yearly_stats = group_profile(
        works.filter(year.between(*VALID_YEAR_RANGE)),
        ["type", "year"],
        {"sum": ("sum", "rating")},
    )
    # Window partitions stay small: each type has at most one row per valid year.
    year_window = Window.partitionBy("type").orderBy("year")
    gap_end_year = F.coalesce(F.lead(year).over(year_window) - 1, year)
    gap_filled = (
        yearly_stats.withColumn("span", F.sequence(year, gap_end_year))
        .select("type", "count", "sum", F.posexplode("span").alias("gap", "year"))
        .withColumns(
            {
                name: F.when(F.col("gap") == 0, F.col(name)).otherwise(0)
                for name in ("count", "sum")
            }
        )
    )
    rolling_window = year_window.rowsBetween(-4, 0)
    works_5y = F.sum("count").over(rolling_window)
    return gap_filled.select(
        "type",
        "year",
        "count",
        (F.col("count") - F.lag("count").over(year_window)).alias("count_change"),
        works_5y.alias("works_5y"),
        F.try_divide(F.sum("sum").over(rolling_window), works_5y).alias(
            "avg_rating_5y"
        ),
    )


def series_on_air(raw_listings: DataFrame) -> DataFrame:
    """Count the series that start, end and are on air each year, from the raw year ranges.

    A series with no end year stays on air through the latest start or end year of any series.
    """
    start, end = parse_year_range(F.col("year"))
    with_year_range = filter_not_null(raw_listings, "title").filter(
        F.col("year").contains(EN_DASH)
    )
    series = (
        filter_not_null(
            with_year_range.select("title", start.alias("start"), end.alias("end")),
            "start",
        )
        .groupBy("title", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("end", F.when(F.col("end").isNotNull(), F.greatest("start", "end")))
    )
    event_counts = (
        filter_not_null(
            series.unpivot([], ["start", "end"], "event", "event_year"), "event_year"
        )
        .groupBy("event_year")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("start", "end")
            )
        )
    )
    # Years have four digits, so at most 10,000 rows are exploded across the later years.
    max_year = event_counts.agg(F.max("event_year")).scalar()
    is_event_year = F.col("year") == F.col("event_year")
    ended_earlier = F.when(is_event_year, 0).otherwise(F.col("end"))
    return (
        event_counts.withColumn("horizon", max_year)
        .withColumn("year", F.explode(F.sequence("event_year", "horizon")))
        .groupBy("year")
        .agg(
            F.sum(F.when(is_event_year, F.col("start")).otherwise(0)).alias("started"),
            F.sum(F.col("end") - ended_earlier).alias("ended"),
            F.sum(F.col("start") - ended_earlier).alias("on_air"),
        )
    )


def genre_pairs(listings: DataFrame) -> DataFrame:
    """Count the titles shared by each pair of genres and compute the pair's ``lift``."""
    genres = materialize(
        explode_genres(filter_not_null(listings, "title"))
        .select("title", "genre")
        .distinct()
    )
    genre_counts = genres.groupBy("genre").agg(F.count("*").alias("titles"))
    total_titles = genres.agg(F.count_distinct("title")).scalar()
    lift = F.col("title_count") / F.col("titles1") * total_titles / F.col("titles2")
    return (
        count_cooccurrences(genres, "title", "genre")
        .toDF("genre1", "genre2", "title_count")
        .join(add_column_suffix(genre_counts, [], "1"), "genre1")
        .join(add_column_suffix(genre_counts, [], "2"), "genre2")
        .select("genre1", "genre2", "title_count", lift.alias("lift"))
    )


def query_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of titles and mean rating per type and year."""
    return genre_trends(read_listings(spark, data_dir))


def query_type_trends_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled yearly counts per type with five-year rolling mean ratings."""
    return type_trends_rolling(work_figures(read_listings(spark, data_dir)))


def query_series_on_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of series starting, ending and on air each year."""
    return series_on_air(read_table(spark, data_dir, "catalogue"))


def query_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count and lift of each genre pair."""
    return genre_pairs(read_table(spark, data_dir, "catalogue"))
