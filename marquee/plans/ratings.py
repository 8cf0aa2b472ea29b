"""Rating and vote analyses: rankings, distributions, outliers and correlations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import (
    ceil_divide,
    floor_divide,
    floor_to_multiple,
    parse_minutes,
)
from marquee.operators.joins import null_safe_join
from marquee.operators.ranking import best_per_key, top_per_group
from marquee.operators.statistics import (
    group_profile,
    interpolated_quantile,
    value_at_rank,
    compute_rank_ranges,
)
from marquee.plans.listings import (
    get_max_ratings,
    genre_rows,
    filter_not_null,
    movie_figures,
    filter_movies,
    read_listings,
    work_figures,
)
from marquee.plans.reports import (
    MIN_GENRE_MOVIES,
    rank_top_movies_by_genre,
    is_rated_and_certified,
)
from marquee.schema import VALID_YEAR_RANGE
from marquee.sources.scratch import materialize
from marquee.sources.tables import read_table

# Bucket widths for exact quantiles: at most 9,001 buckets of ratings and 32,768 of votes.
_RATING_BUCKET_WIDTH = 0.001
_VOTES_BUCKET_WIDTH = 65536


def weighted_top_rated(
    works: DataFrame, limit: int = 100, prior_votes: int = 10000
) -> DataFrame:
    """Return the top works per type, ranked by Bayesian average rating.

    The prior adds ``prior_votes`` votes at the type's mean rating.
    """
    # There are two types, so the broadcast holds at most two rows.
    type_means = F.broadcast(works.groupBy("type").agg(F.avg("rating").alias("mean")))
    votes = F.col("votes").cast("bigint")
    score = (votes * F.col("rating") + prior_votes * F.col("mean")) / (
        votes + prior_votes
    )
    order_by = [
        F.round("score", 9).desc(),
        F.desc("votes"),
        F.asc_nulls_last("title"),
        F.asc_nulls_last("year"),
    ]
    scored = works.join(type_means, "type").withColumn("score", score)
    ranked = top_per_group(scored, ["type"], order_by, limit)
    return ranked.select("type", "rank", "title", "year", "rating", "votes", "score")


def chart_changes(listings: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Compare each genre's top ten before and after adding ``new_listings`` to ``listings``."""
    keys = ["genre", "title"]
    before = rank_top_movies_by_genre(movie_figures(listings))
    # New listings can only improve a title's best (rating, votes), so only the previous top ten
    # and the new listings need reranking, not the whole catalogue.
    candidates = before.drop("rank").unionByName(movie_figures(new_listings))
    after = rank_top_movies_by_genre(
        best_per_key(candidates, keys, [F.desc("rating"), F.desc("votes")])
    )

    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return null_safe_join(
        before.select(*keys, F.col("rank").alias("old_rank")),
        after.select(*keys, F.col("rank").alias("new_rank")),
        keys,
        "full",
    ).withColumn("movement", movement)


def hidden_gems_by_genre(listings: DataFrame) -> DataFrame:
    """Return movies above their genre's 90th percentile rating and below its median vote count."""
    movies = materialize(
        movie_figures(filter_not_null(listings, "votes")).select(
            "genre", "title", "rating", "votes"
        )
    )

    def compute_cutoffs(column: str, bucket_width: float, decile: int) -> DataFrame:
        cutoff = value_at_rank(column, ceil_divide(F.col("total") * decile, 10))
        rank_ranges = compute_rank_ranges(movies, ["genre"], column, bucket_width)
        return rank_ranges.groupBy("genre").agg(cutoff.alias(f"{column}_cutoff"))

    return (
        movies.join(compute_cutoffs("rating", _RATING_BUCKET_WIDTH, 9), "genre")
        .join(compute_cutoffs("votes", _VOTES_BUCKET_WIDTH, 5), "genre")
        .filter(F.col("rating") > F.col("rating_cutoff"))
        .filter(F.col("votes") < F.col("votes_cutoff"))
    )


def genre_rating_outliers(listings: DataFrame, min_z: float = 2.5) -> DataFrame:
    """Return movies rated more than ``min_z`` standard deviations from their genre's mean."""
    movies = get_max_ratings(genre_rows(filter_movies(listings)), "genre", "title")
    measures = {name: (name, "rating") for name in ("avg", "stddev", "range")}
    genre_stats = group_profile(movies, ["genre"], measures, min_rows=MIN_GENRE_MOVIES)
    z_score = F.try_divide(F.col("rating") - F.col("avg"), F.col("stddev"))
    return (
        movies.join(genre_stats.filter(F.col("range") > 0), "genre")
        .select("genre", "title", "rating", z_score.alias("z_score"))
        .filter(F.abs(F.round("z_score", 9)) > min_z)
    )


def rating_cube(listings: DataFrame) -> DataFrame:
    """Aggregate rated listings by type, certificate and decade, including all subtotals.

    ``level`` is the grouping ID, a bitmask of rolled-up columns: type 4, certificate 2, decade 1.
    """
    dimensions = ["type", "certificate", "decade"]
    # Pre-aggregate by title so the cube's 8x row expansion applies to titles, not listings.
    title_totals = (
        filter_not_null(listings, "rating")
        .withColumn("decade", floor_to_multiple(F.col("year"), 10))
        .groupBy(*dimensions, "title")
        .agg(
            F.count("*").alias("rows"),
            F.sum("rating").alias("ratings"),
            F.sum("votes").alias("votes"),
        )
    )
    cube = title_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("rows").alias("row_count"),
        F.count_distinct("title").alias("title_count"),
        (F.sum("ratings") / F.sum("rows")).alias("avg_rating"),
        F.coalesce(F.sum("votes"), F.lit(0)).alias("total_votes"),
    )
    return cube.select("level", *cube.drop("level").columns)


def certificate_rating_quartiles(listings: DataFrame) -> DataFrame:
    """Compute the exact quartiles and the mode of each certificate's ratings."""
    rated = listings.filter(is_rated_and_certified())
    mode_sort_key = F.struct((F.col("first") - F.col("last")).alias("rarity"), "rating")
    return (
        compute_rank_ranges(rated, ["certificate"], "rating", _RATING_BUCKET_WIDTH)
        .groupBy("certificate")
        .agg(
            F.max("total").alias("row_count"),
            interpolated_quantile("rating", 0.25).alias("q1"),
            interpolated_quantile("rating", 0.5).alias("median"),
            interpolated_quantile("rating", 0.75).alias("q3"),
            F.min(mode_sort_key)["rating"].alias("mode_rating"),
        )
    )


def rating_correlations(works: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and slope of rating on log votes and on year, per type."""
    factors = works.select(
        "type",
        "rating",
        F.log10(F.col("votes") + 1.0).alias("log_votes"),
        F.when(
            F.col("year").between(*VALID_YEAR_RANGE), F.col("year").cast("double")
        ).alias("year"),
    ).unpivot(["type", "rating"], ["log_votes", "year"], "factor", "value")

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    covariance = F.covar_pop("value", "rating")
    correlation = F.try_divide(
        covariance, F.stddev_pop("value") * F.stddev_pop("rating")
    )
    return (
        filter_not_null(factors, "value")
        .groupBy("type", "factor")
        .agg(
            F.count("*").alias("work_count"),
            F.when(has_variance("value") & has_variance("rating"), correlation).alias(
                "correlation"
            ),
            F.when(
                has_variance("value"), F.try_divide(covariance, F.var_pop("value"))
            ).alias("slope"),
        )
    )


def runtime_ratings(listings: DataFrame, band_minutes: int = 30) -> DataFrame:
    """Compute the title count and mean rating per type and runtime band (null if unknown)."""
    band = floor_to_multiple(F.col("minutes"), band_minutes)
    banded = (
        filter_not_null(listings, "rating")
        .withColumn("minutes", parse_minutes(F.col("duration")))
        .withColumn("band", band)
    )
    titles = get_max_ratings(banded, "type", "band", "title")
    return group_profile(
        titles, ["type", "band"], {"avg_rating": ("avg", "rating")}, "title_count"
    )


def vote_concentration(works: DataFrame) -> DataFrame:
    """Compute the cumulative vote share by percentile of each type's works, most voted first."""
    total = F.col("total")
    percentile = F.col("percentile")
    # Works tied on votes occupy the zero-based positions [start, end) in descending vote order.
    start = total - F.col("last")
    end = total - F.col("first") + 1

    def get_percentile(position: Column) -> Column:
        return (floor_divide(100 * position, total) + 1).cast("int")

    works_in_percentile = F.least(
        end, ceil_divide(percentile * total, 100)
    ) - F.greatest(start, ceil_divide((percentile - 1) * total, 100))
    overlapping_percentiles = F.sequence(get_percentile(start), get_percentile(end - 1))
    percentile_stats = (
        compute_rank_ranges(works, ["type"], "votes", _VOTES_BUCKET_WIDTH)
        .withColumn("percentile", F.explode(overlapping_percentiles))
        .withColumn("works", works_in_percentile)
        .filter(F.col("works") > 0)
        .groupBy("type", "percentile")
        .agg(
            F.sum("works").alias("work_count"),
            F.min("votes").alias("min_votes"),
            F.sum(F.col("works") * F.col("votes")).alias("total_votes"),
        )
    )
    type_window = Window.partitionBy("type")
    vote_sum = F.sum("total_votes")
    share = F.try_divide(
        vote_sum.over(type_window.orderBy("percentile")), vote_sum.over(type_window)
    )
    return percentile_stats.withColumn("cumulative_share", share)


def query_weighted_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies and top 100 TV shows by Bayesian average rating."""
    return weighted_top_rated(work_figures(read_listings(spark, data_dir)))


def query_chart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank changes in each genre's top ten after adding the scrape feed."""
    feed = read_listings(spark, data_dir, "scrape_feed")
    return chart_changes(read_listings(spark, data_dir), feed)


def query_hidden_gems_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly rated movies with few votes, using per-genre thresholds."""
    return hidden_gems_by_genre(read_listings(spark, data_dir))


def query_genre_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies whose rating is an outlier within their genre."""
    return genre_rating_outliers(read_listings(spark, data_dir))


def query_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating and vote aggregates for drill-down by type, certificate and decade."""
    return rating_cube(read_listings(spark, data_dir))


def query_certificate_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating quartiles and mode per certificate."""
    return certificate_rating_quartiles(read_table(spark, data_dir, "catalogue"))


def query_rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations of rating with log votes and release year."""
    return rating_correlations(work_figures(read_listings(spark, data_dir)))


def query_runtime_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean ratings by 30-minute runtime band."""
    return runtime_ratings(read_listings(spark, data_dir))


def query_vote_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of votes held by the most voted works."""
    return vote_concentration(work_figures(read_listings(spark, data_dir)))
