"""A bipartite network of node and group IDs, with joins that pass values between the two."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import (
    MIN_SPLIT_ROWS,
    find_hot_keys_from_counts,
    salted_join,
    join_group_aggregates,
)
from marquee.operators.pooling import collect_sets_by_key
from marquee.session import SHUFFLE_PARTITIONS_KEY, overridden, get_shuffle_partitions
from marquee.sources.scratch import ScratchTable, materialize

# Keys with at most this many memberships do not cause noticeable partition skew.
MIN_HOT_KEY_ROWS = 100_000

# Groups with more rows than this are collected in multiple blocks.
_MAX_POOLED_ROWS = 10_000

# Loops over indexed memberships manage their own partitioning. AQE would only split each iteration
# into one job per stage and cause checkpoints to lose their partitioning information.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Propagating filter constraints through many column aliases takes exponential time.
    "spark.sql.constraintPropagation.enabled": "false",
}


def use_static_plans(spark: SparkSession, width: int) -> AbstractContextManager[None]:
    """Use static query plans and ``width`` shuffle partitions within a ``with`` block."""
    return overridden(spark, {**_STATIC_PLAN_CONF, SHUFFLE_PARTITIONS_KEY: str(width)})


class MembershipIndex:
    """Cached memberships, partitioned and sorted by ``key`` so a loop shuffles them only once.

    A *hot* key has more rows than an average partition. Its memberships are distributed evenly
    and its values are broadcast; by that definition there are fewer hot keys than partitions.
    """

    def __init__(self, regular_df: DataFrame, hot_df: DataFrame | None, key: str):
        num_partitions = get_shuffle_partitions(regular_df.sparkSession)
        self._key = key
        self._parts = [
            regular_df.repartition(num_partitions, key)
            .sortWithinPartitions(key)
            .persist()
        ]
        if hot_df is not None:
            self._parts.append(
                hot_df.repartition(num_partitions, "node", "group").persist()
            )
            self._parts.append(hot_df.select(key).distinct().persist())

    def join(self, values: DataFrame) -> DataFrame:
        """Join ``values`` to the memberships. ``values`` must have only a few rows per key."""
        regular_df, *hot_parts = self._parts
        joined = regular_df.join(values, self._key)
        if not hot_parts:
            return joined
        hot_df, hot_keys = hot_parts
        hot_values = values.join(F.broadcast(hot_keys), self._key, "semi")
        return joined.unionByName(hot_df.join(F.broadcast(hot_values), self._key))

    def release(self) -> None:
        """Unpersist the cached DataFrames."""
        for part in self._parts:
            part.unpersist()


@dataclass(frozen=True)
class Network:
    """A network stored as two materialized tables, with names encoded as 64-bit IDs.

    ``names`` has every ``node`` with its ``name`` and number of ``groups``. ``memberships`` has
    ``node``, ``group``, ``groups`` and the group's ``size``, for groups of two or more. IDs are
    assigned in name order, so ID comparisons are deterministic across runs.
    """

    names: DataFrame
    memberships: DataFrame
    min_hot_rows: int = MIN_HOT_KEY_ROWS

    @classmethod
    def build(
        cls, df: DataFrame, node_col: str, group_col: str, ordered_groups: bool = True
    ) -> "Network":
        """Build a network from the distinct non-null pairs of ``node_col`` and ``group_col``.

        Group IDs are assigned while member names are collected in one array, so the group label
        is never copied to each membership. ``df`` is scanned several times. Disabling
        ``ordered_groups`` saves one pass; group IDs are then unique but unordered, while node IDs
        remain ordered.
        """
        df = df.select(F.col(node_col).alias("name"), F.col(group_col).alias("label"))
        df = df.filter("name IS NOT NULL")
        items, weight = F.array("name"), F.lit(1)
        member_sets = collect_sets_by_key(
            df,
            "label",
            items,
            weight,
            _MAX_POOLED_ROWS,
            ordered_groups,
            combine_early=False,
        )
        groups = ScratchTable(
            member_sets.select(
                F.monotonically_increasing_id().alias("group"),
                F.when(F.col("block").isNotNull(), F.col("label")).alias("part_of"),
                "items",
            ),
            "zstd",
        )
        unsplit_groups = groups.rows.filter("part_of IS NULL").withColumn(
            "size", F.size("items")
        )
        group_blocks = groups.rows.filter("part_of IS NOT NULL")
        totals = group_blocks.groupBy("part_of").agg(
            F.min("group").alias("first"), F.sum(F.size("items")).alias("size")
        )
        pairs = (
            join_group_aggregates(
                group_blocks, totals, ["part_of"], "size", spread_by=["group"]
            )
            .select(F.col("first").alias("group"), "size", "items")
            .union(unsplit_groups.select("group", "size", "items"))
            .select(F.explode("items").alias("name"), "group", "size")
        )
        counts = pairs.groupBy("name").agg(F.count("*").alias("groups")).sort("name")
        names = materialize(
            counts.withColumn("node", F.monotonically_increasing_id()), "zstd"
        )
        joined = salted_join(
            pairs, names, ["name"], find_hot_keys_from_counts(names, ["name"], "groups")
        )
        memberships = joined.filter("size > 1").select(
            "node", "group", "groups", "size"
        )
        network = cls(names, materialize(memberships, "zstd"))
        groups.discard()
        return network

    def join(
        self, df: DataFrame, values: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join memberships to ``values`` on ``node`` or ``group``, salting hot keys."""
        return salted_join(
            df, values, [key], self._hot_keys[key], how, ["node", "group"]
        )

    @contextmanager
    def index(self, df: DataFrame, key: str) -> Iterator[MembershipIndex]:
        """Index memberships and any extra columns by ``key``, releasing the index on exit."""
        regular_df, hot_df = df, None
        if self._hot_keys[key] is not None:
            hot_keys = F.broadcast(self._hot_keys[key])
            regular_df = df.join(hot_keys, key, "anti")
            hot_df = df.join(hot_keys, key, "semi")
        index = MembershipIndex(regular_df, hot_df, key)
        try:
            yield index
        finally:
            index.release()

    @cached_property
    def _hot_keys(self) -> dict[str, DataFrame | None]:
        total_rows = self.memberships.count()
        hot_keys_by_col = {}
        for key, count_col in (("node", "groups"), ("group", "size")):
            candidates = self.memberships.filter(
                F.col(count_col) > MIN_SPLIT_ROWS
            ).select(key, count_col)
            hot_keys = find_hot_keys_from_counts(
                candidates.distinct(), [key], count_col, total_rows
            )
            hot_keys_by_col[key] = None if hot_keys is None else materialize(hot_keys)
        return hot_keys_by_col

    def named(self, df: DataFrame, name_col: str, node_col: str = "node") -> DataFrame:
        """Replace the IDs in ``node_col`` with node names in a leading ``name_col`` column."""
        names = self.names.select(
            F.col("name").alias(name_col), F.col("node").alias(node_col)
        )
        return names.join(df, node_col).drop(node_col)

    def with_leaders(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Replace each label in ``label_col`` with the name that sorts first among its nodes.

        The node count per label is added as ``<label_col>_size``.
        """
        size_col = f"{label_col}_size"
        labels = labels.select("node", F.col(label_col).alias("label"))
        label_stats = labels.groupBy("label").agg(
            F.min("node").alias("first"), F.count("*").alias(size_col)
        )
        return join_group_aggregates(
            labels, self.named(label_stats, label_col, "first"), ["label"], size_col
        ).drop("label")

    def strengths(self) -> DataFrame:
        """Return each non-isolated node's ``strength`` (weighted degree) and ``groups`` count.

        An edge's weight is the number of groups shared by its two nodes.
        """
        return self.memberships.groupBy("node").agg(
            F.sum(F.col("size") - 1).alias("strength"), F.count("*").alias("groups")
        )

    @contextmanager
    def indexed(self) -> Iterator[tuple[MembershipIndex, MembershipIndex]]:
        """Yield the memberships indexed by node and by group, for use in iterative algorithms.

        The session uses static query plans until the context exits.
        """
        spark = self.memberships.sparkSession
        total_rows, max_groups, max_group_size = self.memberships.agg(
            F.count("*"), F.max("groups"), F.max("size")
        ).first()
        num_partitions = get_shuffle_partitions(spark, total_rows)
        hot_key_threshold = max(self.min_hot_rows, total_rows // num_partitions)

        def build_index(
            key: str, count_col: str, max_count: int | None
        ) -> MembershipIndex:
            is_hot = F.col(count_col) > hot_key_threshold
            regular_df, hot_df = (
                self.memberships.filter(condition).select("node", "group")
                for condition in (~is_hot, is_hot)
            )
            return MembershipIndex(
                regular_df,
                hot_df if (max_count or 0) > hot_key_threshold else None,
                key,
            )

        with use_static_plans(spark, num_partitions):
            by_node = build_index("node", "groups", max_groups)
            by_group = build_index("group", "size", max_group_size)
            try:
                yield by_node, by_group
            finally:
                by_node.release()
                by_group.release()
