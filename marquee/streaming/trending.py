"""Rank works by votes gained over sliding seven-day windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import top_per_group
from marquee.plans.listings import filter_not_null
from marquee.schema import WORK_KEY
from marquee.sources.scratch import new_scratch_path
from marquee.sources.stored import VersionedTable
from marquee.streaming.job import MergingJob, is_late
from marquee.streaming.replay import replay_stored_feed

WINDOW_DAYS = 7
TOP_N_PER_WINDOW = 10

_WORK_KEY_DDL = "title string, type string, year int"
_SCRAPE_DDL = "struct<scraped_at timestamp_ntz, scrape_id bigint, votes int>"
_RANKING_DDL = f"array<struct<rank int, {_WORK_KEY_DDL}, votes int, votes_gained int>>"
_RANKING_COLUMNS = ("rank", *WORK_KEY, "votes", "votes_gained")


class TrendingWorks(MergingJob):
    """Rank works by votes gained in the seven-day window starting at each UTC midnight.

    Only scrapes that arrive within a day are counted, and the feed must be in arrival order. A
    window is therefore final once the feed is a day past its end. The state table, ``days``, holds
    each work's first and last scrape per day, and retains only days that fall in an open window.
    """

    output_mode = "append"
    # Store each ranking as one row so that upserting a shorter one fully replaces a longer one.
    schema = f"window_start date, chart {_RANKING_DDL}"
    keys = ("window_start",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        state_schema = f"day date, {_WORK_KEY_DDL}, first {_SCRAPE_DDL}, last {_SCRAPE_DDL}, received_on date"
        self.days = VersionedTable(spark, f"{folder}/days", state_schema)

    def changes(self, stream: DataFrame) -> DataFrame:
        on_time = stream.filter("received_at >= scraped_at").filter(~is_late())
        scrape = F.struct("scraped_at", "scrape_id", "votes")
        return filter_not_null(on_time, "title", "votes").select(
            F.col("scraped_at").cast("date").alias("day"),
            *WORK_KEY,
            scrape.alias("first"),
            scrape.alias("last"),
            F.col("received_at").cast("date").alias("received_on"),
        )

    def merge(self, batch: DataFrame, version: int) -> None:
        first_last_aggs = F.min("first").alias("first"), F.max("last").alias("last")
        previous_state = self.days.read(before=version)
        state = previous_state.unionByName(batch)
        open_days = state.filter(_is_window_open("day", state)).groupBy(
            "day", *WORK_KEY
        )
        self.days.replace(
            open_days.agg(*first_last_aggs, F.max("received_on").alias("received_on")),
            version,
        )

        # Small enough to broadcast: one row per day that the batch spans.
        affected_windows = _explode_sliding_windows(
            batch.select("day").distinct()
        ).distinct()
        affected_windows = affected_windows.filter(
            _is_window_open("window_start", previous_state)
        )
        votes = F.col("last.votes")
        vote_gains = (
            _explode_sliding_windows(state)
            .join(F.broadcast(affected_windows), "window_start")
            .groupBy("window_start", *WORK_KEY)
            .agg(*first_last_aggs)
            .withColumns({"votes": votes, "votes_gained": votes - F.col("first.votes")})
            .filter("votes_gained > 0")
        )
        order_by = [F.desc("votes_gained"), *map(F.asc_nulls_last, WORK_KEY)]
        top_works = top_per_group(
            vote_gains, ["window_start"], order_by, TOP_N_PER_WINDOW
        )
        ranking_agg = F.collect_list(F.struct(*_RANKING_COLUMNS)).alias("chart")
        rankings = top_works.groupBy("window_start").agg(ranking_agg)
        self.table.upsert(
            affected_windows.join(rankings, "window_start", "left"), version
        )

    def result(self) -> DataFrame:
        return self.table.read().select("window_start", F.inline("chart"))


def _explode_sliding_windows(df: DataFrame) -> DataFrame:
    """Replace each ``day`` with the ``window_start`` of every sliding window that contains it."""
    window_starts = F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day")
    return df.withColumn("window_start", F.explode(window_starts)).drop("day")


def _is_window_open(start_column: str, state: DataFrame) -> Column:
    """Check if the window at ``start_column`` accepts scrapes arriving after those in ``state``."""
    earliest_open_start = state.agg(
        F.date_sub(F.max("received_on"), WINDOW_DAYS)
    ).first()[0]
    return (
        F.lit(True)
        if earliest_open_start is None
        else F.col(start_column) >= earliest_open_start
    )


def query_stream_trending_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the top ten works by votes gained per sliding window."""
    return replay_stored_feed(
        TrendingWorks(spark, new_scratch_path(spark, "trending-works")), data_dir
    )
