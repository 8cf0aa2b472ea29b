"""Run-length encoding of each key's history, without sorting a whole history in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def to_hour_bucket(timestamp: Column) -> Column:
    """Return a sequential hour index, the usual time bucket for :func:`find_consecutive_runs`."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    time_bucket: Column,
) -> DataFrame:
    """Return one row per maximal run of consecutive equal ``value_col`` values within each key.

    ``order`` must be unique within a key, and ``time_bucket`` must be non-decreasing in that order.
    The result has the keys, the value, the run's ``length``, the ``order`` columns of its first row
    as the struct ``start``, the ``next_start`` (null for the last run) and ``is_first``.

    Runs are first found within each bucket. Only a bucket's first and last runs can cross its
    boundaries, so at most two rows per bucket are shuffled for merging.
    """
    bucket_keys = [*keys, "slice"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("start")
    bucketed = df.select(
        *keys, value_col, time_bucket.alias("slice"), F.struct(*order).alias("start")
    )
    bucket_runs = (
        bucketed.withColumn("run", _assign_run_id(value_col, bucket_window))
        .groupBy(*bucket_keys, "run", value_col)
        .agg(F.min("start").alias("start"), F.count("*").alias("length"))
        .withColumn("next_start", F.lead("start").over(bucket_window))
    )

    is_boundary = (F.col("run") == 1) | F.col("next_start").isNull()
    key_window = Window.partitionBy(*keys).orderBy("start")
    merged_runs = (
        bucket_runs.filter(is_boundary)
        .withColumns(
            {
                "next_start": F.coalesce(
                    "next_start", F.lead("start").over(key_window)
                ),
                "run": _assign_run_id(value_col, key_window, forced=F.col("run") > 1),
            }
        )
        .groupBy(*keys, "run", value_col)
        .agg(
            F.sum("length").alias("length"),
            F.min("start").alias("start"),
            F.max_by("next_start", "start").alias("next_start"),
        )
    )
    return (
        merged_runs.unionByName(bucket_runs.filter(~is_boundary).drop("slice"))
        .withColumn("is_first", F.col("run") == 1)
        .drop("run")
    )


def _assign_run_id(
    value_col: str, window: WindowSpec, forced: Column | None = None
) -> Column:
    is_first_row = F.row_number().over(window) == 1
    is_run_start = is_first_row | ~F.col(value_col).eqNullSafe(
        F.lag(value_col).over(window)
    )
    return F.count_if(is_run_start if forced is None else is_run_start | forced).over(
        window
    )
