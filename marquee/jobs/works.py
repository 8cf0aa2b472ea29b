"""A persistent table of works, kept up to date by upserting new scrapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import null_safe_join
from marquee.operators.ranking import best_per_key
from marquee.plans.listings import filter_not_null, read_listings, work_figures
from marquee.schema import WORK_KEY
from marquee.sources.arrivals import split_feed_into_batches
from marquee.sources.scratch import ScratchTable, new_scratch_path
from marquee.sources.stored import VersionedTable

_SCHEMA = (
    "title string, type string, year int, rating double, votes int, "
    "scraped_at timestamp_ntz, scrape_id bigint, status string"
)


class WorkStore:
    """Stores the latest rating and votes for each work.

    ``status`` records where a work appeared: in the catalogue (``kept``), in the feed
    (``inserted``) or in both (``updated``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder, _SCHEMA, WORK_KEY)

    def rebuild(self, listings: DataFrame) -> None:
        """Overwrite the table with the works from a cleaned catalogue."""
        defaults = {
            "scraped_at": F.lit(None),
            "scrape_id": F.lit(None),
            "status": F.lit("kept"),
        }
        self.table.replace(work_figures(listings).withColumns(defaults))

    def merge(self, scrapes: DataFrame) -> None:
        """Upsert cleaned scrapes, writing only those newer than the stored record for their work.

        The merge is therefore idempotent, and batches can arrive out of order.
        """
        rated_df = filter_not_null(scrapes, "rating", "votes")
        updates = rated_df.select(
            *WORK_KEY, "rating", "votes", "scraped_at", "scrape_id"
        )
        latest_first = [F.desc("scraped_at"), F.desc("scrape_id")]
        batch = ScratchTable(best_per_key(updates, WORK_KEY, latest_first))

        version = F.struct("scraped_at", "scrape_id")
        existing_df = self.table.lookup(batch.rows.select(*WORK_KEY)).select(
            *WORK_KEY,
            version.alias("stored_age"),
            (F.col("status") != "inserted").alias("catalogued")
        )
        # Nulls inside a struct sort first, so any scrape is newer than a catalogue row.
        is_newer = F.col("stored_age").isNull() | (version > F.col("stored_age"))
        status = F.when(F.col("catalogued"), "updated").otherwise("inserted")
        changes = null_safe_join(batch.rows, existing_df, WORK_KEY, "left").filter(
            is_newer
        )
        self.table.upsert(changes.withColumn("status", status))
        batch.discard()

    def read(self) -> DataFrame:
        """Return the current works."""
        return self.table.read().drop("scrape_id")


def query_works_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the catalogue's works, then merge the scrape feed into them batch by batch."""
    store = WorkStore(spark, output_dir or new_scratch_path(spark, "works"))
    store.rebuild(read_listings(spark, data_dir))
    for batch in split_feed_into_batches(
        read_listings(spark, data_dir, "scrape_feed"), batches
    ):
        store.merge(batch)
    return store.read()
