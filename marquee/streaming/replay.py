"""Backfills that replay a stored feed or archive through a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import SHUFFLE_PARTITIONS_KEY, overridden, get_shuffle_partitions
from marquee.sources.arrivals import split_feed_into_batches, split_by_range
from marquee.sources.exports import unpack_exports
from marquee.sources.tables import read_table
from marquee.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3


def replay_feed(
    job: StreamJob, feed_df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay a raw feed in arrival order and return the job's final result.

    For each batch, the job resumes from its checkpoint and then stops, like a scheduled run.
    """
    input_dir = f"{job.folder}/inbox"
    # A query's state partition count is fixed on its first run, so size it for the full feed.
    num_partitions = get_shuffle_partitions(job.spark, feed_df.count())
    with overridden(job.spark, {SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
        for batch_df in split_feed_into_batches(feed_df, num_batches):
            batch_df.write.parquet(input_dir, mode="append")
            job.run(input_dir)
    return job.result()


def replay_exports(
    job: StreamJob, archive_df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay an export archive's CSV files in ``file_id`` order, like :func:`replay_feed`."""
    input_dir = f"{job.folder}/inbox"
    for batch_df in split_by_range(archive_df, F.col("file_id"), num_batches):
        unpack_exports(
            batch_df.repartition(get_shuffle_partitions(job.spark)),
            input_dir,
            with_ids=True,
        )
        job.run(input_dir)
    return job.result()


def replay_stored_feed(job: StreamJob, data_dir: str) -> DataFrame:
    """Run :func:`replay_feed` on the scrape feed in ``data_dir``."""
    return replay_feed(job, read_table(job.spark, data_dir, "scrape_feed"))
