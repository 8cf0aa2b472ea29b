"""Join helpers for nullable and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import materialize

# Keys with at most this many rows are not worth salting.
MIN_SPLIT_ROWS = 5_000

# Maximum Bloom filter size in 64-bit words, enough for roughly ten million keys.
_BLOOM_FILTER_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal.

    ``how`` is ``inner``, ``left``, ``full``, ``semi`` or ``anti``.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(key_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that match ``keys_df`` on its columns (null-safe), plus a few false positives.

    A broadcast Bloom filter of bounded size drops the other rows before any shuffle.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys_df.columns)
    )
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "semi")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, salting hot keys to spread them across tasks.

    ``hot_keys`` comes from :func:`find_hot_keys_from_counts`. Left rows with a hot key are salted
    by a hash of ``spread_by`` (all columns by default), and matching right rows are replicated for
    every salt value. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Unlike AQE skew
    handling, this works regardless of what precedes or follows the join.
    """
    if hot_keys is None:
        return left.join(right, list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(F.broadcast(hot_keys), list(keys), "left")
        return df.withColumn("_salt", salt).drop("_parts")

    num_salts = F.coalesce("_parts", F.lit(1))
    salted_left = add_salt(
        left, F.pmod(F.xxhash64(*(spread_by or left.columns)), num_salts)
    )
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    total_rows: int | None = None,
) -> DataFrame | None:
    """Return the keys with more rows than an average partition, or ``None`` if there are none.

    By that definition there are fewer hot keys than partitions, so they can be broadcast.
    ``counts`` has one row per key and is read more than once. If ``total_rows`` is given,
    ``counts`` may omit keys that are too small to salt.
    """
    counted_rows, max_count = counts.agg(F.sum(count_col), F.max(count_col)).first()
    threshold = max(
        MIN_SPLIT_ROWS,
        (total_rows or counted_rows or 0)
        // get_shuffle_partitions(counts.sparkSession),
    )
    if (max_count or 0) <= threshold:
        return None
    num_salts = F.ceil(F.col(count_col) / threshold).alias("_parts")
    return counts.filter(F.col(count_col) > threshold).select(*keys, num_salts)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Count rows per key and materialize the result of :func:`find_hot_keys_from_counts`."""
    hot_keys = find_hot_keys_from_counts(
        df.groupBy(*keys).agg(F.count("*").alias("_rows")), keys, "_rows"
    )
    return None if hot_keys is None else materialize(hot_keys)


def find_hot_keys_by_column(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame | None]:
    """Return the result of :func:`find_hot_keys` for each of several columns of the same type.

    A single scan rules out columns without skew. Only the rest are counted individually.
    """
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("_column", "_key"))
    counts = unpivoted.groupBy("_key").agg(
        *(
            F.count_if(F.col("_column") == index).alias(name)
            for index, name in enumerate(columns)
        )
    )
    total_rows, *max_counts = counts.agg(
        F.sum(columns[0]), *map(F.max, columns)
    ).first()
    threshold = max(
        MIN_SPLIT_ROWS, (total_rows or 0) // get_shuffle_partitions(df.sparkSession)
    )
    return {
        name: find_hot_keys(df, [name]) if (max_count or 0) > threshold else None
        for name, max_count in zip(columns, max_counts)
    }


def skew_aware_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys in ``left``, which should be materialized, and run :func:`salted_join`."""
    return salted_join(left, right, [key], find_hot_keys(left, [key]), how)


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join rows to their group aggregates on ``keys``, using ``count_col`` to detect hot keys."""
    aggregates = materialize(aggregates)
    return salted_join(
        df,
        aggregates,
        keys,
        find_hot_keys_from_counts(aggregates, keys, count_col),
        how,
        spread_by,
    )
