"""Raw input schemas and constants for cleaned listings."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per listing: a film, a series, an episode or a re-release. There is no primary key.
CATALOGUE_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("year", StringType()),
        StructField("certificate", StringType()),
        StructField("duration", StringType()),
        StructField("genre", StringType()),
        StructField("rating", DoubleType()),
        StructField("description", StringType()),
        StructField("stars", StringType()),
        StructField("votes", StringType()),
    ]
)

# One row per delivery of a re-scraped listing. Timestamps are UTC.
SCRAPE_FEED_SCHEMA = StructType(
    [
        StructField("scrape_id", LongType()),
        StructField("scraped_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *CATALOGUE_SCHEMA.fields,
    ]
)

# An archive of CSV exports, one row per file.
EXPORT_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("content", StringType()),
    ]
)

# The two values of ``type``, and the placeholder for missing strings.
MOVIE = "Movie"
TV_SHOW = "TV Show"
UNKNOWN = "Unknown"

# Natural key: listings that match on these cleaned columns describe the same work.
WORK_KEY = ("title", "type", "year")

# Years outside this range are scraping errors.
VALID_YEAR_RANGE = (1880, 2100)

# Minimum and maximum rating.
RATING_SCALE = (1, 10)
