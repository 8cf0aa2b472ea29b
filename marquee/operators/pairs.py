"""Many-to-many joins with bounded work per task, regardless of group size.

Adaptive query execution (AQE) splits a skewed join key based on its *input* size. A group of
100,000 narrow rows is far below that threshold but still produces ten billion pairs. This module
hashes a large group's rows into bands and uses each combination of a left and a right band (a
*tile*) as a separate join key. Other groups form a single tile and are not replicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import (
    find_hot_keys_from_counts,
    salted_join,
    join_group_aggregates,
)
from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import materialize

# Rows per band, so a tile yields about a million pairs.
BAND_ROWS = 1024

# Caps the broadcast list of large groups at a few megabytes. Any group beyond the cap holds less
# than 1 / _MAX_TILED_GROUPS of the rows and is joined without tiling, with the same result.
_MAX_TILED_GROUPS = 200_000


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], band_rows: int = BAND_ROWS
) -> DataFrame:
    """Inner join two DataFrames whose only common columns are ``keys``, tiling large groups.

    Each side is read twice, so it should be materialized or end in a shuffle that Spark can reuse.
    """
    group_hash = F.xxhash64(*keys).alias("_group")
    tagged = left.select(group_hash, F.lit(True).alias("is_left")).union(
        right.select(group_hash, F.lit(False))
    )
    group_sizes = tagged.groupBy("_group").agg(
        F.count_if("is_left").alias("left"),
        F.count_if(~F.col("is_left")).alias("right"),
    )
    return _join_tiles(left, right, keys, group_sizes, band_rows).drop("_diagonal")


def tiled_self_join(
    df: DataFrame, keys: Sequence[str], band_rows: int = BAND_ROWS
) -> DataFrame:
    """Self-join a DataFrame on ``keys``. Non-key columns get the suffixes 1 and 2.

    A filter on the result, such as ``member1 < member2``, is pushed into the join condition.
    """
    sides = add_column_suffix(df, keys, "1"), add_column_suffix(df, keys, "2")
    return _join_tiles(
        *sides, keys, _count_self_join_group_sizes(df, keys), band_rows
    ).drop("_diagonal")


def count_cooccurrences(
    df: DataFrame, group_col: str, member_col: str, band_rows: int = BAND_ROWS
) -> DataFrame:
    """Count the distinct ``shared_groups`` of each co-occurring pair ``member1 < member2``.

    Null groups and null members are dropped. A group that fits in one band is shuffled only once;
    only larger groups use a tiled join. ``df`` is read more than once.
    """
    members = df.select(
        F.col(group_col).alias("group"), F.col(member_col).alias("member")
    )
    members = members.filter(F.col("group").isNotNull() & F.col("member").isNotNull())
    keys = ["group"]
    pair_cols = ("member1", "member2")
    tiled_groups = F.broadcast(
        _select_groups_to_tile(
            _count_self_join_group_sizes(members, keys), band_rows
        ).select("_group")
    )
    is_tiled = F.xxhash64("group") == F.col("_group")
    large = members.join(tiled_groups, is_tiled, "semi").distinct()
    num_partitions = get_shuffle_partitions(df.sparkSession)
    small = (
        members.join(tiled_groups, is_tiled, "anti")
        .repartition(num_partitions, "group")
        .distinct()
    )
    small_pairs = add_column_suffix(small, keys, "1").join(
        add_column_suffix(small, keys, "2").hint("merge"), keys
    )
    sides = add_column_suffix(large, keys, "1"), add_column_suffix(large, keys, "2")
    return (
        _join_tiles(
            *sides,
            keys,
            _count_self_join_group_sizes(large, keys),
            band_rows,
            triangle=True,
        )
        .filter(~F.col("_diagonal") | (F.col("member1") < F.col("member2")))
        .select(
            F.least(*pair_cols).alias("member1"),
            F.greatest(*pair_cols).alias("member2"),
        )
        .union(
            small_pairs.filter(F.col("member1") < F.col("member2")).select(*pair_cols)
        )
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared_groups"))
    )


def generate_small_group_pairs(df: DataFrame, group_col: str) -> DataFrame:
    """Generate each pair of a group's distinct rows once, for groups that fit in an array.

    Columns get the suffixes 1 and 2, and side 1 is the row that sorts first.
    """
    columns = [name for name in df.columns if name != group_col]
    grouped = df.groupBy(group_col).agg(
        F.sort_array(F.collect_set(F.struct(*columns))).alias("rows")
    )
    exploded = grouped.select(
        group_col, "rows", F.posexplode("rows").alias("place", "row1")
    )
    following_rows = F.slice("rows", F.col("place") + 2, F.size("rows"))
    return exploded.select(
        group_col, "row1", F.explode(following_rows).alias("row2")
    ).select(
        group_col,
        *(
            F.col(f"row{side}")[name].alias(name + side)
            for side in "12"
            for name in columns
        ),
    )


def split_by_group_size(
    df: DataFrame, group_col: str, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and the rest (``None`` if there is none).

    ``df`` should be materialized.
    """
    counts = materialize(df.groupBy(group_col).count().filter(F.col("count") > limit))
    num_large, large_keys, hot_keys = counts.count(), counts.select(group_col), None
    if not num_large:
        return df, None
    if num_large <= _MAX_TILED_GROUPS:
        large_keys = F.broadcast(large_keys)
    else:
        hot_keys = find_hot_keys_from_counts(counts, [group_col], "count")
    small, large = (
        salted_join(df, large_keys, [group_col], hot_keys, how)
        for how in ("anti", "semi")
    )
    return small, large


def generate_incremental_pairs(
    members: DataFrame, group_col: str, member_col: str, changed_col: str
) -> DataFrame:
    """Generate each within-group pair once if at least one member has ``changed_col`` set.

    Columns get the suffixes 1 and 2, and side 1 is always a changed member. Pairs of two unchanged
    members are never generated, so the cost scales with the size of the change.
    """
    left = add_column_suffix(members.filter(changed_col), [group_col], "1")
    pairs = tiled_join(left, add_column_suffix(members, [group_col], "2"), [group_col])
    return pairs.filter(
        ~F.col(f"{changed_col}2") | (F.col(f"{member_col}1") < F.col(f"{member_col}2"))
    )


def generate_cross_side_pairs(
    df: DataFrame, group_col: str, side_col: str
) -> DataFrame:
    """Generate each within-group pair of rows with different non-null ``side_col`` values once.

    ``df`` should be materialized. Columns get the suffixes 1 and 2. Rows on a group's most
    frequent side are never joined to each other, so the cost scales with the output size, even if
    nearly all of a very large group is on one side.
    """
    counts = df.groupBy(group_col, side_col).agg(F.count("*").alias("_rows"))
    group_stats = counts.groupBy(group_col).agg(
        F.max(F.struct("_rows", side_col))[side_col].alias("_commonest"),
        F.sum("_rows").alias("_size"),
        F.count("*").alias("_sides"),
    )
    flagged = join_group_aggregates(
        df, group_stats.filter(F.col("_sides") > 1), [group_col], "_size"
    )
    is_minority = (F.col(side_col) != F.col("_commonest")).alias("_rarer")
    flagged = materialize(flagged.select(*df.columns, is_minority))
    return generate_incremental_pairs(flagged, group_col, side_col, "_rarer").drop(
        "_rarer1", "_rarer2"
    )


def orient_pairs(pairs: DataFrame, is_ordered: Column) -> DataFrame:
    """Swap the columns suffixed 1 and 2 in each row, unless ``is_ordered`` is true."""

    def orient_column(name: str) -> Column:
        opposite_name = name[:-1] + {"1": "2", "2": "1"}.get(name[-1], name[-1])
        return (
            F.when(is_ordered, F.col(name)).otherwise(F.col(opposite_name)).alias(name)
        )

    return pairs.select(*map(orient_column, pairs.columns))


def add_column_suffix(df: DataFrame, keys: Sequence[str], suffix: str) -> DataFrame:
    """Append ``suffix`` to the name of every non-key column."""
    return df.toDF(*(name if name in keys else name + suffix for name in df.columns))


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each pair in both directions in a single pass."""
    swapped = F.struct(
        F.col(right_col).alias(left_col), F.col(left_col).alias(right_col)
    )
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    return pairs.select(
        F.inline(F.array(F.struct(left_col, right_col), swapped)), *other_cols
    )


def _count_self_join_group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = df.groupBy(F.xxhash64(*keys).alias("_group"))
    return groups.agg(F.count("*").alias("left"), F.count("*").alias("right"))


def _select_groups_to_tile(group_sizes: DataFrame, band_rows: int) -> DataFrame:
    size = F.greatest("left", "right")
    return (
        group_sizes.filter(size > band_rows)
        .orderBy(size.desc(), "_group")
        .limit(_MAX_TILED_GROUPS)
    )


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group_sizes: DataFrame,
    band_rows: int,
    triangle: bool = False,
) -> DataFrame:
    """Join by tile, adding a ``_diagonal`` flag for tiles on the diagonal of their group's grid.

    With ``triangle``, tiles below the diagonal are skipped; in a self-join they mirror those above.
    """
    band_counts = _select_groups_to_tile(group_sizes, band_rows).select(
        "_group",
        F.ceil(F.col("left") / band_rows).alias("_left_bands"),
        F.ceil(F.col("right") / band_rows).alias("_right_bands"),
    )
    group_hash = F.xxhash64(*keys)
    left_bands, right_bands = (
        F.greatest(f"_{side}_bands", F.lit(1)) for side in ("left", "right")
    )

    def assign_tiles(
        df: DataFrame, other_bands: Column, tile_index: Column, *extra_cols: Column
    ) -> DataFrame:
        replicated = (
            df.join(F.broadcast(band_counts), group_hash == F.col("_group"), "left")
            .withColumn("_other_band", F.explode(other_bands))
            .select(
                *df.columns,
                group_hash.bitwiseXOR(tile_index).alias("_tile"),
                *extra_cols,
            )
        )
        # An explicit partition count stops AQE from coalescing small-input, large-output tiles.
        return replicated.repartition(get_shuffle_partitions(df.sparkSession), "_tile")

    left_band = F.pmod(F.hash(*left.columns), left_bands)
    right_band = F.pmod(F.hash(*right.columns), right_bands)
    other_band = F.col("_other_band")
    key_aliases = {key: f"_right_{key}" for key in keys}
    bands_for_left = F.sequence(left_band if triangle else F.lit(0), right_bands - 1)
    bands_for_right = F.sequence(F.lit(0), right_band if triangle else left_bands - 1)
    is_diagonal = (left_band == other_band).alias("_diagonal")
    left = assign_tiles(
        left, bands_for_left, left_band * right_bands + other_band, is_diagonal
    )
    right = assign_tiles(right, bands_for_right, other_band * right_bands + right_band)
    joined = left.join(right.withColumnsRenamed(key_aliases).hint("merge"), "_tile")
    for key, alias in key_aliases.items():
        # Tile IDs can collide across groups. Using a range predicate keeps this equality check
        # out of the join key, so rows are sorted by tile ID only.
        joined = joined.filter(F.col(key).between(F.col(alias), F.col(alias)))
    return joined.drop("_tile", *key_aliases.values())
