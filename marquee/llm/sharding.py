"""Stratified sharding: equal-sized shards that preserve the corpus's source distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import column, packed, deterministic_uniform, unpack_row
from marquee.operators.joins import join_group_aggregates
from marquee.operators.positions import add_global_index


def interleave_shards(
    df: DataFrame,
    num_shards: int,
    stratum: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Rows within each stratum are shuffled by a seeded hash of the ``identity`` columns. Row ``i``
    of ``n`` gets the fractional rank ``(i + phase) / n``, which spreads every stratum evenly
    between 0 and 1; a seeded per-stratum phase keeps small strata from clustering at the same rank.
    Rows are then sorted by fractional rank and split into consecutive shards. Shard sizes differ by
    at most one, and every shard or contiguous slot range represents each stratum proportionally.

    Both rankings use range-partitioned sorts, so a dominant stratum does not cause task skew.
    Null is a separate stratum. Null identities are hashed like any other value, and rows with equal
    identities are ordered arbitrarily. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    hashed = df.select(
        packed(df),
        F.struct(column(stratum).alias("value")).alias("stratum"),
        F.xxhash64(F.lit(seed), *map(column, identity)).alias("draw"),
    )
    shuffled, num_rows = add_global_index(hashed, ["stratum", "draw"], "turn")
    stratum_stats = shuffled.groupBy("stratum").agg(
        F.min("turn").alias("first_turn"), F.count("*").alias("members")
    )
    with_stats = join_group_aggregates(
        shuffled, stratum_stats, ["stratum"], "members", spread_by=["turn"]
    )
    rank = F.col("turn") - F.col("first_turn")
    fractional_rank = (rank + deterministic_uniform(seed, "stratum")) / F.col("members")
    ranked = with_stats.select("row", "turn", fractional_rank.alias("fraction"))
    interleaved, _ = add_global_index(ranked, ["fraction", "turn"])

    shard = _integer_divide(F.col("position") * num_shards, max(num_rows, 1))
    shard_start = _integer_divide(shard * num_rows + (num_shards - 1), num_shards)
    return unpack_row(
        interleaved, shard=shard.cast("int"), slot=F.col("position") - shard_start
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``; filename order preserves slot order."""
    sharded.sort("shard", "slot").write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
