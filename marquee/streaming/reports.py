"""Streaming reports that are updated incrementally as scrapes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.listing import is_hidden_gem
from marquee.operators.joins import null_safe_join
from marquee.operators.ranking import best_per_key, top_per_group
from marquee.operators.runs import to_hour_bucket, find_consecutive_runs
from marquee.operators.terms import explode_words
from marquee.plans.listings import explode_genres, filter_not_null, filter_movies
from marquee.plans.reports import (
    aggregate_certificate_ratings,
    rank_top_movies_by_genre,
    is_rated_and_certified,
)
from marquee.schema import WORK_KEY
from marquee.sources.scratch import ScratchTable, new_scratch_path
from marquee.sources.stored import VersionedTable
from marquee.streaming.job import MergingJob, StreamJob, is_late
from marquee.streaming.replay import replay_stored_feed

TOP_WORDS_PER_DAY = 20


class CertificateRatings(StreamJob):
    """Maintain the count and average rating of rated scrapes per certificate."""

    schema = "certificate string, movies_certificate_count bigint, certificate_avg_rating double"
    keys = ("certificate",)

    def changes(self, stream: DataFrame) -> DataFrame:
        rated = stream.filter(is_rated_and_certified()).select(
            "scrape_id", "certificate", "rating"
        )
        return aggregate_certificate_ratings(rated.dropDuplicates(["scrape_id"]))


class TypeTrends(MergingJob):
    """Maintain yearly aggregates for movies and TV shows from each work's top-rated listing so far.

    When a work gets a better listing, its previous contribution is retracted from the totals and
    the new one is added. Ratings are summed as decimals to avoid accumulating floating-point error.
    """

    output_mode = "append"
    schema = "type string, year int, count bigint, ratings decimal(38, 17), total_votes bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.works = VersionedTable(
            spark,
            f"{folder}/works",
            "title string, type string, year int, rating double, votes int",
            WORK_KEY,
            found_by=WORK_KEY,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, "year", "rating", "votes").select(
            *WORK_KEY, "rating", "votes"
        )

    def merge(self, batch: DataFrame, version: int) -> None:
        metrics = F.struct("rating", "votes")
        existing = self.works.lookup(batch.select(*WORK_KEY).distinct(), before=version)
        best_listings = best_per_key(
            batch, WORK_KEY, [F.desc("rating"), F.desc("votes")]
        )
        joined = null_safe_join(
            best_listings,
            existing.select(*WORK_KEY, metrics.alias("old")),
            WORK_KEY,
            "left",
        )
        updates = ScratchTable(
            joined.filter(F.col("old").isNull() | (metrics > F.col("old")))
        )
        self.works.upsert(updates.rows, version)

        deltas = updates.rows.selectExpr(
            "type",
            "year",
            "if(old IS NULL, 1, 0) AS count",
            "rating::decimal(19, 17) - coalesce(old.rating::decimal(19, 17), 0) AS ratings",
            "votes - coalesce(old.votes, 0) AS total_votes",
        )
        totals = (
            self.table.read(before=version)
            .unionByName(deltas)
            .groupBy("type", "year")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("count", "ratings", "total_votes")
                )
            )
        )
        self.table.replace(totals, version)
        updates.discard()

    def result(self) -> DataFrame:
        count = F.col("count")
        return self.table.read().select(
            "type",
            "year",
            count,
            (F.col("ratings").cast("double") / count).alias("avg_rating"),
            (F.col("total_votes") / count).alias("avg_votes"),
            "total_votes",
        )


class GenreRankings(MergingJob):
    """Maintain the top ten movies per genre, using the latest scrape of each movie.

    Each batch is ranked together with the stored top ten. The full movies table is read only for
    genres where a ranked movie was demoted or removed, since only then can an unchanged movie rise.
    """

    schema = "genre string, rank int, title string, rating double, votes int"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.movies = VersionedTable(
            spark,
            f"{folder}/movies",
            "genre string, title string, rating double, votes int",
            ["title"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        scrape = F.struct("scraped_at", "scrape_id", "genre", "rating", "votes")
        rated = filter_not_null(filter_movies(stream), "title", "rating")
        latest = rated.groupBy("title").agg(F.max(scrape).alias("latest"))
        return latest.select("latest.genre", "title", "latest.rating", "latest.votes")

    def merge(self, batch: DataFrame, version: int) -> None:
        self.movies.upsert(batch, version)
        previous_top = self.table.read(before=version).drop("rank")
        incoming = explode_genres(batch)
        candidates = previous_top.join(batch, "title", "anti").unionByName(incoming)

        metrics = F.struct("rating", "votes")
        new_metrics = incoming.select("genre", "title", metrics.alias("now"))
        genres_to_recompute = ScratchTable(
            previous_top.join(batch, "title", "semi")
            .join(new_metrics, ["genre", "title"], "left")
            .filter(F.col("now").isNull() | (F.col("now") < metrics))
            .select("genre")
        )
        if not genres_to_recompute.rows.isEmpty():
            genre_movies = explode_genres(self.movies.read()).join(
                genres_to_recompute.rows, "genre", "semi"
            )
            candidates = candidates.unionByName(genre_movies)
        self.table.replace(rank_top_movies_by_genre(candidates.distinct()), version)
        genres_to_recompute.discard()


class DailyTitleWords(MergingJob):
    """Maintain the most frequent title words per scrape date, excluding scrapes over a day late."""

    schema = "scrape_date date, rank int, word string, word_frequency bigint"

    def changes(self, stream: DataFrame) -> DataFrame:
        scrape_date = F.col("scraped_at").cast("date").alias("scrape_date")
        on_time = (
            filter_not_null(stream, "title")
            .filter(~is_late())
            .select("scrape_id", scrape_date, "title")
        )
        words = explode_words(on_time.dropDuplicates(["scrape_id"]), "title")
        return words.groupBy("scrape_date", "word").agg(
            F.count("*").alias("word_frequency")
        )

    def merge(self, batch: DataFrame, version: int) -> None:
        # Counts only increase, so a word can enter a day's top N only in a batch that updates it.
        counts = (
            self.table.read(before=version)
            .drop("rank")
            .unionByName(batch)
            .groupBy("scrape_date", "word")
            .agg(F.max("word_frequency").alias("word_frequency"))
        )
        order_by = [F.desc("word_frequency"), "word"]
        self.table.replace(
            top_per_group(counts, ["scrape_date"], order_by, TOP_WORDS_PER_DAY), version
        )


class HiddenGemChanges(MergingJob):
    """Track the scrapes at which a movie ``entered`` or ``left`` hidden gem status.

    A late scrape can shift or invalidate a transition, so the table stores every scrape's metrics
    and recomputes the history of each movie in a batch. Only new or changed rows are upserted.
    """

    output_mode = "append"
    schema = (
        "scrape_id bigint, scraped_at timestamp_ntz, title string, year int, "
        "rating double, votes int, change string"
    )
    keys = ("scrape_id",)
    found_by = ("title", "year")

    def changes(self, stream: DataFrame) -> DataFrame:
        movies = filter_not_null(filter_movies(stream), "title", "rating", "votes")
        return movies.select(
            "scrape_id", "scraped_at", "title", "year", "rating", "votes"
        )

    def merge(self, batch: DataFrame, version: int) -> None:
        movie_key = ["title", "year"]
        existing = self.table.lookup(
            batch.select(*movie_key).distinct(), before=version
        )
        history = ScratchTable(
            existing.withColumn("is_stored", F.lit(True))
            .unionByName(batch, allowMissingColumns=True)
            .groupBy(*batch.columns)
            .agg(
                F.max("change").alias("old_change"),
                F.count("is_stored").alias("stored"),
            )
            .withColumn("is_gem", is_hidden_gem(F.col("rating"), F.col("votes")))
        )
        order_by = ["scraped_at", "scrape_id"]
        change = F.when(F.col("is_gem"), "entered").when(~F.col("is_first"), "left")
        transitions = find_consecutive_runs(
            history.rows,
            movie_key,
            order_by,
            "is_gem",
            to_hour_bucket(F.col("scraped_at")),
        ).select("start.scrape_id", change.alias("change"))
        needs_upsert = (F.col("stored") == 0) | ~F.col("change").eqNullSafe(
            F.col("old_change")
        )
        self.table.upsert(
            history.rows.join(transitions, "scrape_id", "left").filter(needs_upsert),
            version,
        )
        history.discard()

    def result(self) -> DataFrame:
        return filter_not_null(self.table.read(), "change")


def query_stream_certificate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the certificate ratings report."""
    job = CertificateRatings(spark, new_scratch_path(spark, "certificate-ratings"))
    return replay_stored_feed(job, data_dir)


def query_stream_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the yearly trends per type."""
    return replay_stored_feed(
        TypeTrends(spark, new_scratch_path(spark, "type-trends")), data_dir
    )


def query_stream_top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the top-rated movies per genre."""
    return replay_stored_feed(
        GenreRankings(spark, new_scratch_path(spark, "genre-charts")), data_dir
    )


def query_stream_daily_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the most frequent title words per day."""
    return replay_stored_feed(
        DailyTitleWords(spark, new_scratch_path(spark, "daily-words")), data_dir
    )


def query_stream_hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return each movie's hidden gem status transitions."""
    return replay_stored_feed(
        HiddenGemChanges(spark, new_scratch_path(spark, "gem-changes")), data_dir
    )
