"""Build the collaboration network incrementally from streamed credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.collaborations import PAIR_KEY, build_pair_key
from marquee.operators.pairs import generate_incremental_pairs
from marquee.plans.listings import explode_actors, filter_not_null
from marquee.sources.scratch import ScratchTable, new_scratch_path
from marquee.sources.stored import VersionedTable
from marquee.streaming.job import MergingJob
from marquee.streaming.replay import replay_stored_feed

_CREDIT_KEY = ["title", "actor"]


class Collaborations(MergingJob):
    """Track each actor pair's shared title count and earliest co-occurrence in the feed.

    Only credits that are new, or backdated by a late scrape, are paired with the title's cast.
    """

    output_mode = "append"
    schema = "Actor1 string, Actor2 string, collaboration_count bigint, first_met timestamp_ntz"
    keys = PAIR_KEY
    found_by = ("Actor1",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.credits = VersionedTable(
            spark,
            f"{folder}/credits",
            "title string, actor string, joined timestamp_ntz",
            _CREDIT_KEY,
            found_by=["title"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return explode_actors(filter_not_null(stream_df, "title")).select(
            *_CREDIT_KEY, "scraped_at"
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        existing_df = self.credits.lookup(
            batch_df.select("title").distinct(), before=version
        )
        old_first_seen = F.min("joined")
        new_first_seen = F.least(F.min("joined"), F.min("scraped_at"))
        merged_credits = ScratchTable(
            existing_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*_CREDIT_KEY)
            .agg(
                old_first_seen.isNull().alias("is_new"),
                (~new_first_seen.eqNullSafe(old_first_seen)).alias("changed"),
                new_first_seen.alias("joined"),
            )
        )
        self.credits.upsert(merged_credits.rows.filter("changed"), version)

        pair_deltas = ScratchTable(
            generate_incremental_pairs(merged_credits.rows, "title", "actor", "changed")
            .groupBy(*build_pair_key())
            .agg(
                F.count_if(F.col("is_new1") | F.col("is_new2")).alias(
                    "collaboration_count"
                ),
                F.min(F.greatest("joined1", "joined2")).alias("first_met"),
            )
        )
        updated_pairs_df = (
            self.table.lookup(pair_deltas.rows.select(*PAIR_KEY), before=version)
            .unionByName(pair_deltas.rows)
            .groupBy(*PAIR_KEY)
            .agg(
                F.sum("collaboration_count").alias("collaboration_count"),
                F.min("first_met").alias("first_met"),
            )
        )
        self.table.upsert(updated_pairs_df, version)
        merged_credits.discard()
        pair_deltas.discard()


def query_stream_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return each pair's collaboration count and first co-occurrence."""
    return replay_stored_feed(
        Collaborations(spark, new_scratch_path(spark, "collaborations")), data_dir
    )
