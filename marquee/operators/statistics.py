"""Summary statistics and exact order statistics per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import null_safe_join

STATISTICS = {
    "avg": F.avg,
    "stddev": F.stddev_samp,
    "min": F.min,
    "max": F.max,
    "range": lambda column: F.max(column) - F.min(column),
    "sum": F.sum,
}


def group_profile(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, tuple[str, str]],
    count_col: str = "count",
    min_rows: int = 1,
) -> DataFrame:
    """Compute the row count and requested statistics for groups with at least ``min_rows`` rows.

    ``measures`` maps each output name to a key of :data:`STATISTICS` and an input column.
    """
    unknown = {statistic for statistic, _ in measures.values()} - STATISTICS.keys()
    if unknown:
        raise ValueError(
            f"unknown statistics {sorted(unknown)}; choose from {list(STATISTICS)}"
        )
    agg_exprs = [
        STATISTICS[statistic](column).alias(name)
        for name, (statistic, column) in measures.items()
    ]
    profile = df.groupBy(*keys).agg(F.count("*").alias(count_col), *agg_exprs)
    return profile.filter(F.col(count_col) >= min_rows) if min_rows > 1 else profile


def compute_rank_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Compute the ascending rank range of each distinct non-null value within its group.

    Adds the value's one-based ``first`` and ``last`` ranks and the group's ``total`` count.
    No group is sorted in a single task: equal values are counted before the shuffle, and running
    totals are computed within buckets of ``bucket_width`` and then over one row per bucket.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_bucket", F.floor(F.col(value_col) / bucket_width))
    )
    row_count = F.col("_rows")
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        histogram.groupBy(*keys, "_bucket")
        .agg(F.sum(row_count).alias("_rows"))
        .select(
            *keys,
            "_bucket",
            (F.sum(row_count).over(group_window.orderBy("_bucket")) - row_count).alias(
                "_offset"
            ),
            F.sum(row_count).over(group_window).alias("total"),
        )
    )
    last_rank = F.col("_offset") + F.sum(row_count).over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    )
    return null_safe_join(histogram, bucket_offsets, [*keys, "_bucket"]).select(
        *keys,
        value_col,
        (last_rank - row_count + 1).alias("first"),
        last_rank.alias("last"),
        "total",
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate :func:`compute_rank_ranges` output to the value at a one-based ``rank``."""
    return F.max(F.when(rank.between(F.col("first"), F.col("last")), F.col(value_col)))


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate :func:`compute_rank_ranges` output to an exact, linearly interpolated quantile."""
    rank = (F.col("total") - 1) * quantile + 1
    lower = value_at_rank(value_col, F.floor(rank))
    upper = value_at_rank(value_col, F.ceil(rank))
    return lower + F.max(rank - F.floor(rank)) * (upper - lower)
