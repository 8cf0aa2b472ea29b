"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import get_shuffle_partitions

_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order``, with a one-based ``rank`` column.

    Null keys form one group. No single task receives an entire skewed group: Spark trims each
    input partition to ``limit`` rows per group before the shuffle. If ``limit`` is too large for
    that optimization, groups are salted and ranked in two stages.
    """
    spark = rows.sparkSession
    if limit >= int(spark.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(spark)))
        rows = _top_n_by_window(rows, [*keys, salt], order, limit, rank).drop(rank)
    return _top_n_by_window(rows, keys, order, limit, rank)


def best_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order``."""
    return top_per_group(rows, keys, order, 1, "_place").drop("_place")


def _top_n_by_window(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= limit)
