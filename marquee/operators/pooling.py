"""Merge and deduplicate arrays by key, in blocks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.scratch import materialize

# A key whose weight (usually bytes of text) exceeds MAX_WEIGHT is split into _BLOCKS blocks.
MAX_WEIGHT = 256 * 1024
_BLOCKS = 256

# This many hot keys take a few megabytes. Broadcasting them avoids shuffling the input.
_MAX_BROADCAST_KEYS = 200_000


def collect_sets_by_key(
    df: DataFrame,
    key: str,
    items: Column,
    weight: Column,
    max_weight: int = MAX_WEIGHT,
    ordered: bool = False,
    combine_early: bool = True,
) -> DataFrame:
    """Collect the distinct ``items`` of each non-null key.

    ``weight`` is a cheap upper bound on the size of a row's items. Most keys produce one row with
    a null ``block``. A key whose total weight exceeds ``max_weight`` has its items hashed into
    blocks, one row each, so no task collects the whole set. Keys without items are dropped.

    Shuffling whole arrays is much cheaper than shuffling one row per item. With ``ordered``, the
    same shuffle sorts the result by key and block, at the cost of an extra scan of ``df``.
    Otherwise, ``combine_early`` sorts and partially aggregates map-side before the shuffle.
    """
    df = df.filter(F.col(key).isNotNull())
    key_weights = df.groupBy(F.xxhash64(key).alias("_heavy")).agg(
        F.sum(weight).alias("load")
    )
    hot_keys = materialize(key_weights.filter(F.col("load") > max_weight).drop("load"))
    num_hot_keys = hot_keys.count()
    if num_hot_keys <= _MAX_BROADCAST_KEYS:
        hot_keys = F.broadcast(hot_keys)

    is_hot = F.col("_heavy").isNotNull()
    singletons = F.transform("items", lambda item: F.array(item))
    chunks = F.when(is_hot, singletons).when(F.size("items") > 0, F.array("items"))
    block = F.when(is_hot, F.pmod(F.hash("chunk"), F.lit(_BLOCKS)))
    chunks_df = (
        df.select(key, items.alias("items"))
        .join(hot_keys, F.xxhash64(key) == F.col("_heavy"), "left")
        .withColumn("chunk", F.explode(chunks))
        .select(key, block.alias("block"), "chunk")
    )
    if ordered or not combine_early:
        if num_hot_keys:
            # Deduplicate first: with no map-side combine, a repeated item would overload one task.
            hot_chunks = chunks_df.filter("block IS NOT NULL").distinct()
            chunks_df = chunks_df.filter("block IS NULL").union(hot_chunks)
        repartition = chunks_df.repartitionByRange if ordered else chunks_df.repartition
        chunks_df = repartition(key, "block")
    distinct_items = F.array_distinct(F.flatten(F.collect_set("chunk"))).alias("items")
    sets = chunks_df.groupBy(key, "block").agg(distinct_items)
    return sets.sortWithinPartitions(key, "block") if ordered else sets
