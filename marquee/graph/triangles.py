"""Exact triangle counts on a clique cover.

Each edge of a triangle lies within a home clique, in a *wide* (team-to-team) bridge, or is a
*single* (node-to-node) bridge. ``visits`` holds the bridges in both directions. Each helper counts
some combinations of these edge types and returns rows of a node or team with the triangle count
to add to that node, or to each node of the team.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.concurrency import side_by_side
from marquee.functions.numbers import floor_divide
from marquee.graph.cliques import CliqueCover, has_large_groups
from marquee.operators.joins import (
    find_hot_keys_from_counts,
    skew_aware_join,
    salted_join,
    join_group_aggregates,
)
from marquee.operators.pairs import orient_pairs, tiled_self_join, add_column_suffix
from marquee.sources.scratch import materialize

_DEGREE_ORDER_CONDITION = "load1 < load2 OR (load1 = load2 AND node1 < node2)"


def pair_count(n: Column) -> Column:
    """Return the number of unordered pairs among ``n`` items."""
    return floor_divide(n * (n - 1), 2)


def count_triangles(cover: CliqueCover) -> DataFrame:
    """Count each linked node's ``triangles``: the adjacent pairs among its neighbours."""
    visits = cover.bridges.union(orient_pairs(cover.bridges, F.lit(False)))
    cross_clique_counts = side_by_side(
        visits.sparkSession,
        partial(_count_uniform_two_home_triangles, visits),
        partial(_count_mixed_two_home_triangles, visits),
        partial(_count_wide_three_home_triangles, cover.bridges, visits),
        partial(_count_single_three_home_triangles, cover.bridges, visits),
        partial(_count_mixed_three_home_triangles, visits),
    )
    intra_clique_counts = cover.housemates().select("node", pair_count(F.col("mates")))
    return cover.per_node(
        reduce(DataFrame.union, cross_clique_counts, intra_clique_counts), "triangles"
    )


def _count_uniform_two_home_triangles(visits: DataFrame) -> DataFrame:
    """Count the triangles a node forms with each pair of its neighbours in another home clique."""
    num_neighbours = F.col("known")
    keys = ["node1", "home2"]
    neighbour_counts = visits.groupBy(keys).agg(
        F.sum("weight2").alias("known"), F.count("*").alias("rows")
    )
    neighbour_counts = neighbour_counts.filter(num_neighbours > 1)
    joined_df = join_group_aggregates(visits, neighbour_counts, keys, "rows")
    target_counts = joined_df.select("node2", F.col("weight1") * (num_neighbours - 1))
    return neighbour_counts.select("node1", pair_count(num_neighbours)).union(
        target_counts
    )


def _count_mixed_two_home_triangles(visits: DataFrame) -> DataFrame:
    """Count triangles with one single and one wide bridge into the same home clique.

    The single bridge forms a triangle with each neighbour that its source's team has there.
    """
    keys = ["team1", "home2"]
    visits = visits.filter(has_large_groups("team1") & has_large_groups("team2"))
    neighbour_counts = visits.groupBy(keys).agg(
        F.sum(F.when(F.col("node1") < 0, F.col("weight2"))).alias("known"),
        F.count_if(F.col("node1") >= 0).alias("singles"),
        F.count("*").alias("rows"),
    )
    mixed_bridges = join_group_aggregates(
        visits, neighbour_counts.filter("known > 0 AND singles > 0"), keys, "rows"
    )
    return mixed_bridges.selectExpr(
        "stack(2, node1, if(node1 < 0, 0, known), node2, if(node1 < 0, singles, known))"
    )


def _count_wide_three_home_triangles(
    bridges: DataFrame, visits: DataFrame
) -> DataFrame:
    """Count triangles of three wide bridges.

    Each triangle is enumerated only from its lowest-degree vertex, which avoids generating all
    pairs of a hub's neighbours (Suri and Vassilvitskii, WWW 2011).
    """
    endpoint_cols = ["node1", "node2"]
    wide_bridges = bridges.filter("node1 < 0").select(
        *endpoint_cols, "weight1", "weight2"
    )
    oriented_edges = orient_pairs(
        _with_degrees(wide_bridges, visits.filter("node1 < 0")),
        F.expr(_DEGREE_ORDER_CONDITION),
    ).select(
        F.struct(F.col("node1").alias("node"), F.col("weight1").alias("weight")).alias(
            "apex"
        ),
        F.col("node2").alias("node"),
        F.col("weight2").alias("weight"),
    )
    closing_edges = orient_pairs(
        wide_bridges.select(endpoint_cols), F.col("node1") < F.col("node2")
    )
    wedges = tiled_self_join(materialize(oriented_edges), ["apex"]).filter(
        "node1 < node2"
    )
    return wedges.join(closing_edges, endpoint_cols, "semi").selectExpr(
        "stack(3, apex.node, weight1 * weight2,"
        " node1, apex.weight * weight2, node2, apex.weight * weight1)"
    )


def _count_single_three_home_triangles(
    bridges: DataFrame, visits: DataFrame
) -> DataFrame:
    """Count triangles of three single bridges, each enumerated from its lowest-degree vertex.

    That vertex's higher-degree neighbours are sorted, and each one's adjacency list is intersected
    with the neighbours after it. With m bridges, no such list is longer than sqrt(2m).
    """
    single_bridges = bridges.filter("node1 >= 0").select("node1", "node2")
    oriented_edges = orient_pairs(
        _with_degrees(single_bridges, visits.filter("node1 >= 0")),
        F.expr(_DEGREE_ORDER_CONDITION),
    )
    sorted_neighbours = F.sort_array(F.collect_list(F.struct("load2", "node2")))[
        "node2"
    ]
    adjacency_lists = materialize(
        oriented_edges.groupBy("node1").agg(sorted_neighbours).toDF("apex", "busier")
    )
    candidates = (
        adjacency_lists.select("*", F.posexplode("busier").alias("place", "middle"))
        .filter("place + 1 < size(busier)")
        .selectExpr("apex", "middle", "slice(busier, place + 2, size(busier)) AS later")
    )
    return (
        skew_aware_join(candidates, adjacency_lists.toDF("middle", "known"), "middle")
        .selectExpr("apex", "middle", "explode(array_intersect(later, known)) AS last")
        .selectExpr("explode(array(apex, middle, last))", "1L")
    )


def _count_mixed_three_home_triangles(visits: DataFrame) -> DataFrame:
    """Count triangles of three bridges that include both wide and single ones.

    Such a triangle has a single bridge from a source (``visitor``) to a target (``host``) whose
    team has a wide bridge to a ``third`` team. It is closed by every node of that team that is
    adjacent to the source, either directly or through the source's own team.
    """
    endpoint_cols = ["node1", "node2"]
    bridged_teams = visits.filter("node2 < 0").select("team2").distinct()
    visits = visits.filter(has_large_groups("team2"))
    visits = materialize(skew_aware_join(visits, bridged_teams, "team2", "semi"))
    neighbour_counts = visits.groupBy("node1", F.col("team2").alias("third"))
    neighbour_counts = materialize(
        neighbour_counts.agg(F.sum("weight2").alias("known1"))
    )
    targets = visits.filter("node1 >= 0").selectExpr(
        "explode(array(node1, team1)) AS visitor", "team2 AS team", "node2 AS host"
    )

    edges = targets.groupBy("visitor", "team").agg(F.count("*").alias("singles"))
    edges = _with_degrees(
        edges.selectExpr("*", "visitor AS node1", "team AS node2"), neighbour_counts
    )
    edges = orient_pairs(edges, F.expr(_DEGREE_ORDER_CONDITION)).select(
        *endpoint_cols, "visitor", "team", "singles"
    )
    triangles = materialize(
        skew_aware_join(materialize(edges), neighbour_counts, "node1")
        .join(neighbour_counts.toDF("node2", "third", "known2"), ["node2", "third"])
        .withColumn("known", F.expr("if(node1 = visitor, known1, known2)"))
        .select("visitor", "team", "third", "singles", "known")
    )

    # A vertex between two bridges of one type is found from both other vertices, so count it once.
    between_single = triangles.filter("visitor >= 0 AND team < third")
    between_wide = triangles.filter("visitor < team")
    totals = triangles.groupBy("visitor", "team", "singles").agg(
        F.sum("known").alias("known")
    )
    return (
        join_group_aggregates(targets, totals, ["visitor", "team"], "singles")
        .select("host", "known")
        .union(between_single.selectExpr("visitor", "singles * known"))
        .union(between_wide.select("third", "singles"))
    )


def _with_degrees(pairs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add the endpoint degrees ``load1`` and ``load2``, counted by ``node1`` in ``neighbours``.

    Only endpoints that appear in ``neighbours`` have a degree to join.
    """
    degrees = materialize(neighbours.groupBy("node1").count().toDF("node", "load"))
    hot_keys = find_hot_keys_from_counts(degrees, ["node"], "load")
    for side in "12":
        join_key = f"node{side}"
        side_hot_keys = (
            None if hot_keys is None else hot_keys.withColumnRenamed("node", join_key)
        )
        pairs = salted_join(
            pairs, add_column_suffix(degrees, [], side), [join_key], side_hot_keys
        )
    return pairs
