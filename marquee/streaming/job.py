"""Base classes for streaming jobs with a file source, a checkpoint and versioned tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.listings import clean_listings
from marquee.schema import SCRAPE_FEED_SCHEMA
from marquee.session import get_file_listing_settings, overridden
from marquee.sources import files
from marquee.sources.scratch import ScratchTable
from marquee.sources.stored import VersionedTable

# State grows with the feed, so store it on disk rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

FILES_PER_BATCH = 1000


def is_late() -> Column:
    """Return whether a record was received more than 24 hours after it was scraped."""
    return F.col("received_at") > F.col("scraped_at") + F.expr("INTERVAL 24 HOURS")


class StreamJob(ABC):
    """A job that streams an input folder into ``table``, storing its files under ``folder``.

    Batch n writes version n of each table and reads only versions before n, and ``table`` is
    written last. A batch retried after a failure is therefore either skipped as already committed
    or recomputed from the same state, which gives exactly-once semantics. This holds only for the
    checkpoint that populated the tables, so writes from any other checkpoint are rejected.

    No watermark is set, because scrapes and their duplicates may arrive arbitrarily late.
    """

    output_mode = "update"
    schema: str
    keys: Sequence[str] = ()
    found_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = VersionedTable(
            spark, f"{folder}/table", self.schema, self.keys, self.found_by
        )

    def source(self, input_dir: str, files_per_batch: int) -> DataFrame:
        """Return the input stream. Defaults to cleaned scrapes read from Parquet files."""
        reader = self.spark.readStream.schema(SCRAPE_FEED_SCHEMA)
        return clean_listings(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
        )

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the changes to write in each micro-batch."""

    def write(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of changes. Defaults to an upsert into ``table``."""
        self.table.upsert(batch_df, version)

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint.

        Without ``trigger_interval``, the query stops after processing all available input.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        # A query copies the settings when it starts. Values set on the session take precedence.
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_SETTINGS.items()
        }
        with overridden(self.spark, settings):
            return (
                self.changes(self.source(input_dir, files_per_batch))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._write_once)
                .trigger(**trigger)
                .start()
            )

    def run(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        """:meth:`start` the query and block until it terminates."""
        with overridden(self.spark, get_file_listing_settings(self.spark)):
            self.start(input_dir, trigger_interval, files_per_batch).awaitTermination()

    def _claim_table(self) -> None:
        """Record the first writer's query ID and reject others. IDs are unique per checkpoint."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        owner_ids = files.list_folder(self.spark, f"{self.table.path}/_stream")
        if not owner_ids:
            files.touch(self.spark, f"{self.table.path}/_stream/{query_id}")
        elif owner_ids != [query_id]:
            raise RuntimeError(
                f"{self.table.path} was filled from another checkpoint: "
                "restore that one, or start again in a new folder"
            )

    def _write_once(self, batch_df: DataFrame, version: int) -> None:
        self._claim_table()
        if version < self.table.next_version():
            # The batch is already committed, but Spark's state only advances if it is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, version)


class MergingJob(StreamJob):
    """A streaming job that merges each micro-batch with the existing rows in its tables."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, version: int) -> None:
        """Write ``version`` of the tables. The batch is materialized and can be read repeatedly."""

    def write(self, batch_df: DataFrame, version: int) -> None:
        staging_table = ScratchTable(batch_df)
        # Use the job's session: a stateful query's own session disables AQE and its skew handling.
        self.merge(staging_table.read(self.spark), version)
        staging_table.discard()
