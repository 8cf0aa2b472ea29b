"""Build each work's rating history as validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.runs import to_hour_bucket, find_consecutive_runs
from marquee.plans.listings import filter_not_null, read_listings
from marquee.schema import WORK_KEY
from marquee.sources.scratch import new_scratch_path
from marquee.sources.tables import write_table


def rating_history(scrapes: DataFrame) -> DataFrame:
    """Return one row per period in which a work's rating is unchanged in the cleaned scrapes.

    Timestamp ties are resolved by the highest ``scrape_id``. The current period has a null
    ``valid_to``.
    """
    ratings = (
        filter_not_null(scrapes, "title", "rating")
        .groupBy(*WORK_KEY, "scraped_at")
        .agg(F.max_by("rating", "scrape_id").alias("rating"))
    )
    return find_consecutive_runs(
        ratings, WORK_KEY, ["scraped_at"], "rating", to_hour_bucket(F.col("scraped_at"))
    ).select(
        *WORK_KEY,
        F.col("start.scraped_at").alias("valid_from"),
        F.col("next_start.scraped_at").alias("valid_to"),
        "rating",
        F.col("length").alias("scrape_count"),
    )


def query_rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each work's rating periods from the scrape feed to a table."""
    history = rating_history(read_listings(spark, data_dir, "scrape_feed"))
    return write_table(history, output_dir or new_scratch_path(spark, "rating-history"))
