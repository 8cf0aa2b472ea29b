"""Split a stored feed or archive into batches in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_range(
    df: DataFrame, range_key: Column, num_ranges: int
) -> list[DataFrame]:
    """Split into up to ``num_ranges`` equal-width ranges of an integer ``range_key``, ascending."""
    low, high = df.agg(F.min(range_key), F.max(range_key)).first()
    if low is None:
        return []
    boundaries = [
        low + (high - low + 1) * index // num_ranges for index in range(num_ranges + 1)
    ]
    ranges = [
        (start, end) for start, end in zip(boundaries, boundaries[1:]) if start < end
    ]
    return [df.filter(range_key.between(start, end - 1)) for start, end in ranges]


def split_feed_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the scrape feed into up to ``num_batches`` batches in ``received_at`` order."""
    received_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    return split_by_range(feed, received_micros, num_batches)
