"""Word counts over a text column."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import STOP_WORDS, is_word, tokenize

_SKETCH_LANES = 1024


def explode_words(
    df: DataFrame,
    text_col: str,
    stop_words: Sequence[str] = STOP_WORDS,
    once_per_row: bool = False,
) -> DataFrame:
    """Explode ``text_col`` to one row per ``word``, optionally deduplicated per input row."""
    tokens = tokenize(F.col(text_col))
    if once_per_row:
        tokens = F.array_distinct(tokens)
    return df.withColumn("word", F.explode(tokens)).filter(
        is_word(F.col("word"), stop_words)
    )


def top_terms(
    df: DataFrame,
    text_col: str,
    limit: int = 20,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the top ``limit`` words by ``word_frequency``, breaking ties alphabetically."""
    return (
        explode_words(df, text_col, stop_words)
        .groupBy("word")
        .agg(F.count("*").alias("word_frequency"))
        .orderBy(F.desc("word_frequency"), "word")
        .limit(limit)
    )


def estimate_frequent_terms(
    df: DataFrame, text_col: str, min_share: float = 0.001
) -> DataFrame:
    """Find all words with relative frequency at least ``min_share``, in one pass and fixed memory.

    ``frequency_estimate`` never undercounts, and overcounts by less than ``min_share / 4`` of the
    exact ``total_words``. Words within that margin of the threshold may also be returned.
    """
    # A frequent-items sketch that tracks m items has an error of at most 2.7 / m of the total.
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    # Merge sketches in two stages so that no task receives one from every partition.
    sketches = (
        explode_words(df, text_col)
        .withColumn("lane", F.spark_partition_id() % _SKETCH_LANES)
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
            F.count("*").alias("words"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_words"
        )
        .toDF("word", "frequency_estimate", "total_words")
        .filter(F.col("frequency_estimate") / F.col("total_words") >= min_share)
    )
