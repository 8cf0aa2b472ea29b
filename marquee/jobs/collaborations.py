"""Incrementally update a stored collaboration network as new credits arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.pairs import generate_incremental_pairs
from marquee.plans.listings import filter_not_null, title_actors
from marquee.plans.reports import count_collaborations
from marquee.sources.scratch import materialize, new_scratch_path
from marquee.sources.stored import VersionedTable
from marquee.sources.tables import read_table

PAIR_KEY = ["Actor1", "Actor2"]


class CollaborationStore:
    """Versioned tables of ``credits`` and of actor ``pairs`` with their shared title counts.

    Both tables share one version number. ``pairs`` is written last and acts as the commit marker,
    so an interrupted update can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.credits = VersionedTable(
            spark, f"{folder}/credits", "title string, actor string", found_by=["title"]
        )
        self.pairs = VersionedTable(
            spark,
            f"{folder}/pairs",
            "Actor1 string, Actor2 string, collaboration_count bigint",
            PAIR_KEY,
            found_by=["Actor1"],
        )

    def rebuild(self, listings: DataFrame) -> None:
        """Rebuild both tables from the credits of a full catalogue."""
        version = self.pairs.next_version()
        self.credits.replace(title_actors(filter_not_null(listings, "title")), version)
        self.pairs.replace(count_collaborations(self.credits.read()), version)

    def add(self, listings: DataFrame) -> DataFrame:
        """Upsert the listings' credits; return changed pairs with ``old_count`` and ``new_count``.

        Only new credits are paired, and only with the casts of their own titles.
        """
        version = self.pairs.next_version()
        incoming_credits = materialize(title_actors(filter_not_null(listings, "title")))
        existing_credits = self.credits.lookup(
            incoming_credits.select("title").distinct(), before=version
        )
        casts = materialize(
            incoming_credits.withColumn("is_new", F.lit(True))
            .unionByName(existing_credits.withColumn("is_new", F.lit(False)))
            .groupBy("title", "actor")
            .agg(F.every("is_new").alias("is_new"))
        )
        self.credits.upsert(casts.filter("is_new"), version)

        increments = materialize(
            generate_incremental_pairs(casts, "title", "actor", "is_new")
            .groupBy(*build_pair_key())
            .agg(F.count("*").alias("gain"))
        )
        old_count = F.coalesce("collaboration_count", F.lit(0))
        existing_pairs = self.pairs.lookup(increments.select(*PAIR_KEY), before=version)
        changes = materialize(
            increments.join(existing_pairs, PAIR_KEY, "left").select(
                *PAIR_KEY,
                old_count.alias("old_count"),
                (old_count + F.col("gain")).alias("new_count"),
            )
        )
        self.pairs.upsert(
            changes.withColumnRenamed("new_count", "collaboration_count"), version
        )
        return changes


def build_pair_key() -> list[Column]:
    """Build the sorted pair key from the two names in a ``generate_incremental_pairs`` row."""
    actor_cols = ("actor1", "actor2")
    return [
        F.least(*actor_cols).alias("Actor1"),
        F.greatest(*actor_cols).alias("Actor2"),
    ]


def query_collaborations_increment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the catalogue's network, apply the scrape feed and return the changed pairs."""
    store = CollaborationStore(
        spark, output_dir or new_scratch_path(spark, "collaborations")
    )
    store.rebuild(read_table(spark, data_dir, "catalogue"))
    return store.add(read_table(spark, data_dir, "scrape_feed"))
