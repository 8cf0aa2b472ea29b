"""Streaming jobs that ingest cleaned listings into tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import null_safe_join
from marquee.plans.listings import clean_listings, filter_not_null, read_listings
from marquee.schema import WORK_KEY
from marquee.sources import exports
from marquee.sources.scratch import materialize, new_scratch_path
from marquee.sources.tables import read_table
from marquee.streaming.job import MergingJob, StreamJob, is_late
from marquee.streaming.replay import replay_exports, replay_stored_feed

_LISTING_SCHEMA = (
    "title string, year int, certificate string, duration string, genre string, rating double, "
    "description string, stars string, votes int, type string"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class ExportIngest(StreamJob):
    """Append the cleaned records of each new CSV file in the input folder exactly once.

    The stream carries only file paths. The files are parsed by the batch reader, which maps
    fields using each file's header and splits large files across tasks.
    """

    output_mode = "append"
    schema = f"file_id bigint, {_LISTING_SCHEMA}"

    def source(self, input_dir: str, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return reader.load(
            input_dir, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("path")

    def write(self, batch_df: DataFrame, version: int) -> None:
        # Safe to collect: a batch contains at most ``files_per_batch`` paths.
        paths = [
            _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        if paths:
            fields_df = exports.map_fields_by_header(
                exports.read_records(self.spark, paths)
            )
            listings_df = clean_listings(exports.cast_to_catalogue_schema(fields_df))
            self.table.upsert(
                listings_df.withColumn("file_id", exports.file_id(F.col("file_path"))),
                version,
            )


class ScrapeIngest(StreamJob):
    """Append cleaned scrapes, deduplicated by ``scrape_id``, and flag late arrivals."""

    output_mode = "append"
    schema = f"scrape_id bigint, scraped_at timestamp_ntz, is_late boolean, {_LISTING_SCHEMA}"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["scrape_id"]).withColumn("is_late", is_late())


class NewWorks(MergingJob):
    """Track works in the feed that are missing from the catalogue, with their earliest scrape."""

    schema = (
        "title string, type string, year int, "
        "first_scraped_at timestamp_ntz, first_scrape_id bigint"
    )
    keys = WORK_KEY

    def __init__(self, spark: SparkSession, folder: str, listings_df: DataFrame):
        super().__init__(spark, folder)
        self._known = materialize(
            filter_not_null(listings_df, "title").select(*WORK_KEY).distinct()
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        scrape = F.struct(
            F.col("scraped_at").alias("first_scraped_at"),
            F.col("scrape_id").alias("first_scrape_id"),
        )
        works_df = (
            filter_not_null(stream_df, "title")
            .groupBy(*WORK_KEY)
            .agg(F.min(scrape).alias("first"))
        )
        return works_df.select(*WORK_KEY, "first.*")

    def merge(self, batch_df: DataFrame, version: int) -> None:
        # Semi join first to avoid shuffling the catalogue when the batch is small.
        known_df = null_safe_join(
            self._known, batch_df.select(*WORK_KEY), WORK_KEY, "semi"
        )
        self.table.upsert(null_safe_join(batch_df, known_df, WORK_KEY, "anti"), version)


def query_stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived CSV exports through a watched folder and return the cleaned table."""
    job = ExportIngest(spark, new_scratch_path(spark, "export-ingest"))
    return replay_exports(job, read_table(spark, data_dir, "export_files"))


def query_stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the cleaned, deduplicated scrapes."""
    return replay_stored_feed(
        ScrapeIngest(spark, new_scratch_path(spark, "scrape-ingest")), data_dir
    )


def query_stream_new_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the works that are missing from the catalogue."""
    job = NewWorks(
        spark, new_scratch_path(spark, "new-works"), read_listings(spark, data_dir)
    )
    return replay_stored_feed(job, data_dir)
