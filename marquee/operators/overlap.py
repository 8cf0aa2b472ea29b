"""Exact set similarity join using prefix filtering (Bayardo, Ma and Srikant, WWW 2007)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import (
    find_hot_keys_by_column,
    find_hot_keys,
    skew_aware_join,
    salted_join,
    join_group_aggregates,
)
from marquee.operators.pairs import (
    generate_small_group_pairs,
    orient_pairs,
    generate_cross_side_pairs,
    tiled_self_join,
    split_by_group_size,
    add_column_suffix,
)
from marquee.sources.scratch import materialize

# For elements with at most this many owners, enumerating all owner pairs is cheap enough.
_FEW_OWNERS = 128

# Sets up to this size are shuffled as a single array.
_SMALL_SET = 4096

# Elements with equal frequency are hashed across this many positions in the sort order.
_TIE_BREAK_POSITIONS = 16

# Prevents floating-point error from rounding up a bound that is exactly an integer.
_EPSILON = 1e-9


def set_similarity_join(
    members: DataFrame,
    owner_col: str,
    element_col: str,
    min_shared: int,
    min_jaccard: float = 0.0,
    apart_in: str | None = None,
    compare_sizes: bool = True,
) -> DataFrame:
    """Find all owner pairs whose sets meet the ``min_shared`` and ``min_jaccard`` thresholds.

    ``members`` holds distinct, non-null (owner, element) pairs and should be materialized. The
    result has ``owner1``, ``owner2``, ``shared`` and ``jaccard``. Side 1 is the smaller set, with
    ties going to the owner that sorts first. If ``apart_in`` names a column with one value per
    owner, owners with the same value are not paired. With ``compare_sizes=False``, ``jaccard`` is
    omitted and either owner may be side 1.

    Without a Jaccard threshold, prefixes cover almost the entire set. In that case, rare elements
    are counted directly per pair, and only owners with a frequent element use prefix filtering.
    """
    side_cols = [] if apart_in is None else [F.col(apart_in).alias("side")]
    members = members.select(
        F.col(owner_col).alias("owner"), F.col(element_col).alias("element"), *side_cols
    )
    if min_jaccard > 0:
        pairs = _prefix_filter_join(members, min_shared, min_jaccard)
        return pairs if compare_sizes else pairs.drop("jaccard")

    pair_cols = ["owner1", "owner2"]
    rare, frequent = split_by_group_size(members, "element", _FEW_OWNERS)
    matches = generate_small_group_pairs(rare, "element").filter(
        "side1 != side2" if side_cols else "true"
    )
    pairs = matches.groupBy(pair_cols).agg(F.count("*").alias("shared"))
    pairs = pairs.filter(F.col("shared") >= min_shared)
    if frequent is not None:
        sets_with_frequent = skew_aware_join(
            members, frequent.select("owner").distinct(), "owner", "semi"
        )
        prefix_pairs = _prefix_filter_join(
            materialize(sets_with_frequent), min_shared, min_jaccard
        )
        pairs = pairs.union(
            prefix_pairs.select(F.least(*pair_cols), F.greatest(*pair_cols), "shared")
        )
        pairs = pairs.groupBy(pair_cols).agg(F.max("shared").alias("shared"))
    if not compare_sizes:
        return pairs

    with_sizes = pairs = materialize(pairs)
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    for key, hot_keys in find_hot_keys_by_column(pairs, pair_cols).items():
        with_sizes = salted_join(
            with_sizes, add_column_suffix(sizes, [], key[-1]), [key], hot_keys
        )
    ordered = orient_pairs(with_sizes, F.col("size1") <= F.col("size2"))
    return ordered.selectExpr(
        *pair_cols, "shared", "shared / (size1 + size2 - shared) AS jaccard"
    )


def _prefix_filter_join(
    members: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Compute :func:`set_similarity_join` over ``owner``, ``element`` and an optional ``side``.

    Two sets that share k elements must share one outside the k - 1 most frequent of each.
    Candidates are therefore generated only from the rarer elements (the *prefix*), so an element
    held by a third of all owners generates no pairs. Each candidate is then verified by looking
    up the frequent elements.
    """
    min_overlap = F.greatest(
        F.lit(min_shared), F.ceil(F.col("size") * min_jaccard - _EPSILON)
    )
    ranked = materialize(_mark_prefixes(members, min_overlap))
    in_prefix = F.col("place") <= F.col("cutoff")

    def jaccard(shared: Column) -> Column:
        return shared / (F.col("size1") + F.col("size2") - shared)

    def meets_thresholds(shared: Column) -> Column:
        return (shared >= min_shared) & (jaccard(shared) >= min_jaccard)

    def is_ordered_by(column: str) -> Column:
        left = F.col(f"{column}1")
        right = F.col(f"{column}2")
        return (left < right) | ((left == right) & (F.col("owner1") < F.col("owner2")))

    # Side 1 is the set whose prefix ends first. The join counts the entire overlap up to that
    # cutoff, so only the tail of side 1 still needs to be verified.
    prefixes = ranked.filter(in_prefix).drop("place")
    if "side" not in members.columns:
        matches = tiled_self_join(prefixes, ["element"]).filter(is_ordered_by("cutoff"))
    else:
        matches = orient_pairs(
            generate_cross_side_pairs(prefixes, "element", "side"),
            is_ordered_by("cutoff"),
        )
    pair_cols = ["owner1", "owner2", "size1", "size2"]
    min_size = F.least("size1", "size2")
    candidates = (
        matches.filter(meets_thresholds(min_size))
        .groupBy(*pair_cols, "tail1")
        .agg(F.count("*").alias("in_prefixes"))
        .filter(
            meets_thresholds(F.least(F.col("in_prefixes") + F.col("tail1"), min_size))
        )
    )
    left_tails = ranked.filter(~in_prefix).select(
        F.col("owner").alias("owner1"), "element"
    )
    right_members = ranked.select(
        F.col("owner").alias("owner2"), "element", F.lit(True).alias("held")
    )
    return (
        skew_aware_join(materialize(candidates), left_tails, "owner1", "left")
        .join(right_members, ["owner2", "element"], "left")
        .groupBy(*pair_cols, "in_prefixes")
        .agg((F.col("in_prefixes") + F.count("held")).alias("shared"))
        .filter(meets_thresholds(F.col("shared")))
        .select(
            F.when(is_ordered_by("size"), F.col("owner1"))
            .otherwise(F.col("owner2"))
            .alias("owner1"),
            F.when(is_ordered_by("size"), F.col("owner2"))
            .otherwise(F.col("owner1"))
            .alias("owner2"),
            "shared",
            jaccard(F.col("shared")).alias("jaccard"),
        )
    )


def find_shared_elements(
    pairs: DataFrame, members: DataFrame, owner_col: str, element_col: str
) -> DataFrame:
    """Return one row per shared element for each (``owner1``, ``owner2``) pair.

    Small sets are intersected as arrays. Only pairs involving a large set are joined by element.
    ``pairs`` and ``members`` are read more than once, so they should be materialized.
    """
    hot_keys = find_hot_keys_by_column(pairs, ["owner1", "owner2"])
    members = members.select(F.col(owner_col).alias("owner"), element_col)
    small, large = split_by_group_size(members, "owner", _SMALL_SET)
    sets = small.groupBy("owner").agg(F.collect_list(element_col).alias("_set"))
    with_left_set = salted_join(
        pairs, add_column_suffix(sets, [], "1"), ["owner1"], hot_keys["owner1"]
    )
    with_both_sets = salted_join(
        with_left_set, add_column_suffix(sets, [], "2"), ["owner2"], hot_keys["owner2"]
    )
    shared = F.explode(F.array_intersect("_set1", "_set2")).alias(element_col)
    if large is None:
        return with_both_sets.select(*pairs.columns, shared)

    def intersect_by_join(
        owner_pairs: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        left_elements = salted_join(
            owner_pairs,
            left.toDF("owner1", element_col),
            ["owner1"],
            hot_keys["owner1"],
        )
        return left_elements.join(
            right.toDF("owner2", element_col), ["owner2", element_col], "semi"
        )

    large_owners = large.select(F.col("owner").alias("owner2")).distinct()
    large_right_pairs = salted_join(
        pairs, large_owners, ["owner2"], hot_keys["owner2"], "semi"
    )
    return (
        with_both_sets.select(*pairs.columns, shared)
        .unionByName(intersect_by_join(large_right_pairs, small, large))
        .unionByName(intersect_by_join(pairs, large, members))
    )


def _mark_prefixes(members: DataFrame, min_overlap: Column) -> DataFrame:
    """Add each element's frequency rank (``place``, rarest first) and its set's prefix boundary.

    The prefix includes ranks up to ``cutoff`` and leaves a ``tail`` of fewer than ``min_overlap``
    elements. It is computed from a histogram of ranks, which stays small even for a huge set.
    Sets that are too small and elements with a single owner are dropped.
    """
    tie_breaker = F.pmod(F.hash("element"), F.lit(_TIE_BREAK_POSITIONS))
    counted = join_group_aggregates(
        members, members.groupBy("element").count(), ["element"], "count"
    )
    ranked = counted.withColumn(
        "place", F.col("count") * _TIE_BREAK_POSITIONS + tie_breaker
    ).drop("count")

    owner_window = Window.partitionBy("owner")
    running_count = F.sum("count").over(owner_window.orderBy(F.desc("place")))
    cutoffs = (
        ranked.groupBy("owner", "place")
        .count()
        .withColumns(
            {
                "tail": running_count - F.col("count"),
                "size": F.sum("count").over(owner_window),
            }
        )
        .filter(
            (F.col("tail") < min_overlap)
            & (F.col("tail") + F.col("count") >= min_overlap)
        )
        .select("owner", "size", "tail", F.col("place").alias("cutoff"))
    )
    shared = ranked.filter(F.col("place") >= 2 * _TIE_BREAK_POSITIONS)
    return salted_join(shared, cutoffs, ["owner"], find_hot_keys(members, ["owner"]))
