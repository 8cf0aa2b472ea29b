"""Assign global row numbers without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.scratch import materialize

# ``monotonically_increasing_id`` puts the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def add_global_index(
    df: DataFrame, order: Sequence[Column | str], index_col: str = "position"
) -> tuple[DataFrame, int]:
    """Return ``df`` with a contiguous zero-based index sorted by ``order``, and its row count.

    Rows are range-partitioned, sorted and numbered within each partition; only partition sizes
    are collected to the driver. Ties in ``order`` share a partition and are ordered arbitrarily.
    """
    sorted_df = materialize(
        df.sort(*order).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(ordered_sizes, initial=0))
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    return (
        sorted_df.withColumn(index_col, offset + F.col(index_col) % (1 << _ROW_BITS)),
        offsets[-1],
    )
