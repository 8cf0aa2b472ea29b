"""Data quality checks: missing values, skew, parse failures, duplicates and near-duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions.listing import infer_work_type
from marquee.functions.numbers import (
    extract_count_digits,
    extract_first_digits,
    parse_first_integer,
)
from marquee.functions.text import normalize_text
from marquee.operators.edits import find_one_edit_pairs
from marquee.plans.listings import filter_not_null, read_listings
from marquee.schema import WORK_KEY
from marquee.sources.scratch import new_scratch_path
from marquee.sources.tables import read_table, write_table

# Shorter titles produce too many false positives at edit distance 1.
MIN_VARIANT_LENGTH = 8


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty and distinct counts, mode frequency and max string length.

    All columns are profiled in one scan, and each gets an output row even if the input is empty.
    """
    columns = df.columns
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    string_df = df.select(*(df[name].cast("string").alias(name) for name in columns))
    grouped = string_df.unpivot([], columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)), F.lit(None), F.lit(0)
    )
    value, frequency = F.col("value"), F.col("count")
    is_string = F.col("column_name").isin(string_columns)
    return (
        grouped.count()
        .union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", frequency).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), frequency).otherwise(0)).alias("top_count"),
            F.max(F.when(is_string, F.length(value))).alias("max_length"),
        )
    )


def lost_values(raw_df: DataFrame) -> DataFrame:
    """Return one raw row for each year or vote count that cleaning would convert to null.

    Adds ``column_name``, the raw ``value`` and the ``reason``: ``no_number`` or ``overflow``.
    """

    def build_parse_check(name: str, digits: Column) -> Column:
        reason = F.when(digits.isNull(), "no_number").when(
            digits.try_cast("int").isNull(), "overflow"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            reason.alias("reason"),
            F.col(name).alias("value"),
        )

    parse_checks = F.array(
        build_parse_check("year", extract_first_digits(F.col("year"))),
        build_parse_check("votes", extract_count_digits(F.col("votes"))),
    )
    return filter_not_null(
        raw_df.select("*", F.inline(parse_checks)), "value", "reason"
    )


def cleaning_losses(parse_failures: DataFrame) -> DataFrame:
    """Aggregate :func:`lost_values` by ``shape``: the value with each digit run replaced by 9."""
    value_pattern = F.regexp_replace("value", "[0-9]+", "9").alias("shape")
    return parse_failures.groupBy("column_name", "reason", value_pattern).agg(
        F.count("*").alias("row_count"), F.min("value").alias("example")
    )


def repeated_titles(raw_df: DataFrame) -> DataFrame:
    """Find titles with multiple rows, and count their distinct rows and distinct works."""
    # Compare rows by SHA-256 hash to keep plots and credits out of the shuffle.
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*raw_df.columns)), 256))
    hashed_df = filter_not_null(raw_df, "title").select(
        "title",
        infer_work_type(F.col("year"), F.col("certificate")).alias("type"),
        parse_first_integer(F.col("year")).alias("year"),
        "rating",
        row_hash.alias("digest"),
    )
    work_stats = hashed_df.groupBy(*WORK_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("digest").alias("distinct_rows"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    title_stats = work_stats.groupBy("title").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("*").alias("work_count"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )
    return title_stats.filter(F.col("row_count") > 1)


def title_variants(
    listings: DataFrame, min_length: int = MIN_VARIANT_LENGTH
) -> DataFrame:
    """Find pairs of same-year titles that differ only in case, whitespace or a single edit."""
    titles = (
        filter_not_null(listings, "title", "year")
        .withColumn("plain", normalize_text(F.col("title")))
        .filter(F.length("plain") >= min_length)
    )
    return find_one_edit_pairs(titles, ["year"], "title", "plain")


def query_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, skew and value lengths for each column of the raw catalogue."""
    return column_profile(read_table(spark, data_dir, "catalogue"))


def query_cleaning_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize values nulled by cleaning, and save the affected rows as a table for inspection."""
    parse_failures = lost_values(read_table(spark, data_dir, "catalogue"))
    return cleaning_losses(
        write_table(
            parse_failures, output_dir or new_scratch_path(spark, "lost-values")
        )
    )


def query_repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that occur more than once: duplicates, episodes and works sharing a name."""
    return repeated_titles(read_table(spark, data_dir, "catalogue"))


def query_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles that exact deduplication misses."""
    return title_variants(read_listings(spark, data_dir))
