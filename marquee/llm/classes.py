"""Cluster near-duplicates from verified matches, without enumerating the pairs in a cluster.

Rows with identical content share a ``fingerprint`` and are deduplicated into one *node*, whose row
count is ``copies``. Nodes are compared in *tiles* of bounded size. For each matched node, a tile
outputs the number of rows it matched and a representative node from its cluster.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import mix_bits
from marquee.operators.joins import (
    find_hot_keys_from_counts,
    skew_aware_join,
    salted_join,
    join_group_aggregates,
)
from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def build_distinct_nodes(members: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate members into one materialized ``node`` per non-null ``fingerprint``.

    Each node has its minimum id as ``first_id``, its row count as ``copies``, and ``content_cols``.
    """
    groups = members.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint")
    nodes = groups.agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in content_cols),
    )
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def compare_tiles(df: DataFrame, compare: Callable[[pa.Table], tuple]) -> DataFrame:
    """Run ``compare`` on each ``(low, high)`` tile and materialize the per-node match summaries.

    ``compare`` receives a tile's rows sorted by ``position`` and returns the matching pairs as two
    arrays of row indices. A pair must not be returned by more than one tile.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("position").combine_chunks()
        src, dst = compare(tile)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(src, copies[dst], len(tile))
        link_counts = (link_counts + np.bincount(dst, copies[src], len(tile))).astype(
            np.int64
        )
        linked = np.flatnonzero(link_counts)
        roots = find_local_roots(len(tile), src, dst)[linked]
        return pa.table(
            {"node": nodes[linked], "links": link_counts[linked], "other": nodes[roots]}
        )

    # A tile's cost is not proportional to its size in bytes, so AQE must not coalesce partitions.
    tiles = df.repartition(get_shuffle_partitions(df.sparkSession), "low", "high")
    tiles = tiles.groupBy("low", "high")
    return materialize(
        tiles.applyInArrow(summarize_tile, "node long, links long, other long")
    )


def label_members(
    members: DataFrame, nodes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add each member's match count (``n_links``) and its cluster's minimum id (``class_id``)."""
    edges = matches.select("node", "other").filter("node != other").distinct()
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        nodes.select("node", "fingerprint", "first_id", "copies")
        .join(
            link_counts.join(find_connected_components(edges), "node"), "node", "left"
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .withColumn("root", F.coalesce("root", "node"))
    )
    linked_nodes = materialize(linked_nodes)
    clusters = linked_nodes.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.count("*").alias("nodes")
    )
    labels = join_group_aggregates(
        linked_nodes, clusters, ["root"], "nodes", spread_by=["node"]
    )
    labels = labels.select("fingerprint", "n_links", "class_id")

    has_key = F.col("fingerprint").isNotNull()
    hot_keys = find_hot_keys_from_counts(nodes, ["fingerprint"], "copies")
    joined = salted_join(
        members.filter(has_key), labels, ["fingerprint"], hot_keys, "left", ["id"]
    )
    all_members = joined.unionByName(members.filter(~has_key), allowMissingColumns=True)
    return all_members.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": F.coalesce("class_id", "id"),
        }
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the ``(node, other)`` edge list with its component's ``root``.

    Edges are hashed into partitions of bounded size. Within a partition, each component is rooted
    at the node with the lowest random priority value. Each node is then contracted into its
    lowest-valued root across all partitions, which removes at least a constant fraction of the
    nodes. The algorithm recurses on the edges that still connect different roots.
    """
    edges = materialize(edges)
    num_edges = edges.count()
    num_partitions = num_edges // edges_per_task + 1

    def contract(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["node"].to_numpy(), partition["other"].to_numpy()]
        )
        hashes = mix_bits(
            mix_bits(endpoints.view(np.uint64)) + np.uint64(num_edges)
        ).view(np.int64)
        priority, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        root = find_local_roots(len(priority), *np.split(inverse, 2))
        return pa.table(
            {"node": nodes, "root": nodes[root], "priority": priority[root]}
        )

    partitioned = edges.withColumn(
        "part", F.pmod(F.xxhash64("node", "other"), F.lit(num_partitions))
    )
    local_roots = partitioned.groupBy("part").applyInArrow(
        contract, "node long, root long, priority long"
    )
    if num_partitions == 1:
        return local_roots

    local_roots = materialize(local_roots)
    roots = materialize(
        local_roots.groupBy("node").agg(F.min_by("root", "priority").alias("root"))
    )
    root_edges = local_roots.select("node", F.col("root").alias("other")).join(
        roots, "node"
    )
    root_edges = _replace_with_roots(
        materialize(root_edges.select("root", "other").distinct()), "other", roots
    )
    root_edges = root_edges.filter("root != other").toDF("node", "other").distinct()
    return _replace_with_roots(
        roots, "root", find_connected_components(root_edges, edges_per_task)
    )


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    joined = skew_aware_join(
        df, roots.select("node", "root").toDF(node_col, "new"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("new", node_col)).select(df.columns)


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, using vectorized union-find."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root
