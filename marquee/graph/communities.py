"""Modularity-based community detection that alternates label propagation and merging."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.graph.network import MembershipIndex, Network
from marquee.operators.joins import (
    find_hot_keys,
    skew_aware_join,
    salted_join,
    join_group_aggregates,
)
from marquee.operators.pairs import symmetrize_pairs, add_column_suffix
from marquee.operators.ranking import best_per_key
from marquee.sources.scratch import materialize


@dataclass(frozen=True)
class _CommunityAssignment:
    """``labels`` per node, member ``counts`` per group and community, and community ``volumes``."""

    labels: DataFrame
    counts: DataFrame
    volumes: DataFrame
    modularity: float


def find_communities(network: Network, min_gain: float = 0.1) -> DataFrame:
    """Return each non-isolated ``node`` with its ``community`` and ``community_size``.

    Each community is labelled with the member name that sorts first.

    Groups and nodes alternately join the community with the highest modularity gain, so
    neighbours never update simultaneously (Barber and Clark, 2009). Between propagation rounds,
    communities are merged where that increases modularity (Liu and Murata, 2010). Iteration stops
    when the relative modularity gain is at most ``min_gain``. All sums are integers and ties are
    broken by name, so the result does not depend on how the data is partitioned.
    """
    weighted = network.memberships.select(
        "node", "group", (F.col("size") - 1).alias("weight")
    )
    total_weight = float(weighted.agg(F.sum("weight")).first()[0] or 1)
    strengths = network.strengths().drop("groups")
    with network.index(weighted, "node") as by_node:
        memberships = by_node.join(strengths)
        with network.index(memberships, "group") as by_group:
            labels = _optimize_labels(
                memberships, by_node, by_group, total_weight, min_gain
            )
    return network.with_leaders(labels, "community")


def _optimize_labels(
    memberships: DataFrame,
    by_node: MembershipIndex,
    by_group: MembershipIndex,
    total_weight: float,
    min_gain: float,
) -> DataFrame:
    """Alternate label propagation and merging. Joins shuffle only labels, not memberships."""
    group_strength = F.col("weight") * (F.col("weight") + 1)

    def update_node_labels(labelled: DataFrame) -> _CommunityAssignment:
        labels = materialize(
            _propagate_labels(labelled, "node", F.col("strength"), total_weight)
        )
        return _evaluate_assignment(labels, by_node.join(labels), total_weight)

    best = update_node_labels(memberships.withColumn("community", F.col("group")))
    while True:
        group_labels = _propagate_labels(
            by_node.join(_merge_communities(best, total_weight)),
            "group",
            group_strength,
            total_weight,
        )
        candidate = update_node_labels(by_group.join(group_labels))
        gain = candidate.modularity - best.modularity
        if gain > 0:
            best = candidate
        if gain <= min_gain * abs(best.modularity):
            return best.labels


def _propagate_labels(
    labelled: DataFrame, key: str, strength: Column, total_weight: float
) -> DataFrame:
    """Select the community with the highest modularity gain for each ``key`` (node or group)."""
    grouped = labelled.groupBy(key, strength.alias("own"), "community")
    edge_weights = materialize(grouped.agg(F.sum("weight").alias("tie")), "zstd")
    volumes = edge_weights.groupBy("community").agg(
        F.sum("tie").alias("volume"), F.count("*").alias("ties")
    )
    gain = (F.col("tie") - F.col("own") * (F.col("volume") / total_weight)).alias(
        "gain"
    )
    candidates = join_group_aggregates(
        edge_weights, volumes, ["community"], "ties"
    ).select(key, "community", gain)
    return best_per_key(candidates, [key], [F.desc("gain"), "community"]).drop("gain")


def _evaluate_assignment(
    labels: DataFrame, labelled: DataFrame, total_weight: float
) -> _CommunityAssignment:
    counts = materialize(
        labelled.groupBy("group", "weight", "community").count(), "zstd"
    )
    count, volume = F.col("count"), F.col("volume")
    volumes = counts.groupBy("community").agg(
        F.sum(count * F.col("weight")).alias("volume"),
        F.sum(count * (count - 1)).alias("inside"),
    )
    sums = volumes.agg(
        F.sum("inside"), F.sum(volume.cast("decimal(19)") * volume)
    ).first()
    internal_weight, squared_volume_sum = (int(value or 0) for value in sums)
    return _CommunityAssignment(
        labels,
        counts,
        volumes.drop("inside"),
        internal_weight / total_weight - squared_volume_sum / total_weight**2,
    )


def _merge_communities(
    assignment: _CommunityAssignment, total_weight: float
) -> DataFrame:
    """Merge each community into its highest-gain neighbour and return the updated labels.

    A merge applies only if the target is larger and has no proposed merge of its own.

    Within a group, each community is paired only with the dominant one. This yields at most one
    row per membership and can only underestimate edge weights, so each merge taken on its own
    increases modularity.
    """
    counts = assignment.counts.drop("weight")
    dominant_communities = best_per_key(
        counts, ["group"], [F.desc("count"), "community"]
    )
    join_sides = add_column_suffix(counts, ["group"], "1"), add_column_suffix(
        dominant_communities, ["group"], "2"
    )
    community_pairs = skew_aware_join(*join_sides, "group")
    edge_weights = materialize(
        symmetrize_pairs(
            community_pairs.filter("community1 != community2"),
            "community1",
            "community2",
        )
        .groupBy("community1", "community2")
        .agg(F.sum(F.col("count1") * F.col("count2")).alias("tie"))
    )
    candidates = edge_weights
    for suffix in "12":
        join_keys = [f"community{suffix}"]
        volumes = add_column_suffix(assignment.volumes, [], suffix)
        candidates = salted_join(
            candidates, volumes, join_keys, find_hot_keys(edge_weights, join_keys)
        )
    gain = F.col("tie") - F.col("volume1") * (F.col("volume2") / total_weight)
    candidates = candidates.withColumn("gain", gain).filter("gain > 0")
    proposed_merges = materialize(
        best_per_key(candidates, ["community1"], [F.desc("gain"), "community2"])
        .filter("volume1 < volume2 OR (volume1 = volume2 AND community2 < community1)")
        .select(
            F.col("community1").alias("community"), F.col("community2").alias("target")
        )
    )
    accepted_merges = skew_aware_join(
        proposed_merges,
        proposed_merges.select(F.col("community").alias("target")),
        "target",
        "anti",
    )
    return skew_aware_join(
        assignment.labels, accepted_merges, "community", "left"
    ).select("node", F.coalesce("target", "community").alias("community"))
