"""Brute-force Python reference implementations of analyses that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_STOP_WORDS = {"", *"the a an and or in on at to for with is of it".split()}


def words(text):
    tokens = (
        re.sub("[^a-z]", "", token)
        for token in re.split("[\t-\r ]", (text or "").lower())
    )
    return [token for token in tokens if token not in _STOP_WORDS]


def names(stars):
    tokens = (
        token.strip(" ") for token in re.sub("[][\"']", "", stars or "").split(",")
    )
    return [
        token for token in tokens if token and "|" not in token and token[:4] != "Star"
    ]


def genres(genre):
    return set() if genre is None else set(re.split(",[\t-\r ]*", genre)) - {"Unknown"}


def collect_sets_by_title(rows, column, tokenize):
    """Map each title to the set of items that ``tokenize`` extracts from ``column`` in its rows."""
    items_by_title = defaultdict(set)
    for row in rows:
        if row["title"] is not None:
            items_by_title[row["title"]].update(tokenize(row[column]))
    return dict(items_by_title)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def links(rows):
    """Build the co-star graph as an adjacency map weighted by the number of shared titles."""
    graph = {}
    for cast in collect_sets_by_title(rows, "stars", names).values():
        for actor in sorted(cast):
            graph.setdefault(actor, Counter()).update(sorted(cast - {actor}))
    return graph


def shortest_paths(graph, source):
    """Return BFS distances and shortest-path counts, treating each shared title as its own edge."""
    distance = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for node in queue:
        for neighbor, weight in graph[node].items():
            if neighbor not in distance:
                distance[neighbor] = distance[node] + 1
                queue.append(neighbor)
            if distance[neighbor] == distance[node] + 1:
                path_counts[neighbor] += path_counts[node] * weight
    return distance, path_counts


def connected_components(graph):
    components = {}
    for node in graph:
        if node not in components:
            members = frozenset(shortest_paths(graph, node)[0])
            components.update(dict.fromkeys(members, members))
    return components


def k_core(graph, min_degree):
    members = set(graph)
    while low_degree := {
        node for node in members if len(members & graph[node].keys()) < min_degree
    }:
        members -= low_degree
    return members


def pagerank(graph):
    nodes = [node for node in graph if graph[node]]
    weights = np.array([[graph[src][dst] for dst in nodes] for src in nodes], float)
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15)).tolist())
    )


def betweenness(graph):
    bfs_results = {node: shortest_paths(graph, node) for node in graph if graph[node]}
    scores = dict.fromkeys(bfs_results, 0.0)
    for src, dst in combinations(bfs_results, 2):
        (src_distance, src_paths), (dst_distance, dst_paths) = (
            bfs_results[src],
            bfs_results[dst],
        )
        if dst in src_distance:
            for node in src_distance.keys() - {src, dst}:
                if src_distance[node] + dst_distance[node] == src_distance[dst]:
                    scores[node] += src_paths[node] * dst_paths[node] / src_paths[dst]
    return scores


def brandes(graph):
    """Compute exact betweenness with Brandes' algorithm, for graphs of a few thousand nodes."""
    node_ids = {node: index for index, node in enumerate(filter(graph.get, graph))}
    edges = [
        (node_ids[a], node_ids[b], weight)
        for a in node_ids
        for b, weight in graph[a].items()
    ]
    src, dst, weights = np.array(edges).T
    degrees = np.bincount(src)
    end_offsets = np.cumsum(degrees)
    scores = np.zeros(len(node_ids))
    for root in node_ids.values():
        path_counts, dependency = np.zeros((2, len(node_ids)))
        path_counts[root], frontier, edges_by_level = 1, [root], []
        while len(frontier):
            frontier_degrees = degrees[frontier]
            edge_ids = np.repeat(
                end_offsets[frontier] - np.cumsum(frontier_degrees), frontier_degrees
            ) + np.arange(frontier_degrees.sum())
            edges_by_level.append(edge_ids := edge_ids[path_counts[dst[edge_ids]] == 0])
            new_counts = np.bincount(
                dst[edge_ids],
                path_counts[src[edge_ids]] * weights[edge_ids],
                len(node_ids),
            )
            path_counts = path_counts + new_counts
            frontier = np.flatnonzero(new_counts)
        for edge_ids in edges_by_level[:0:-1]:
            path_fraction = (
                weights[edge_ids]
                * path_counts[src[edge_ids]]
                / path_counts[dst[edge_ids]]
            )
            dependency += np.bincount(
                src[edge_ids],
                path_fraction * (1 + dependency[dst[edge_ids]]),
                len(node_ids),
            )
        scores += dependency / 2
    return dict(zip(node_ids, scores.tolist()))


def modularity(graph, community):
    volumes, internal_weight = Counter(), 0
    for node, label in community.items():
        volumes[label] += graph[node].total()
        internal_weight += sum(
            weight
            for neighbor, weight in graph[node].items()
            if community[neighbor] == label
        )
    total_weight = volumes.total()
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def louvain(graph):
    """Assign each non-isolated node to a community using the Louvain method."""
    weighted_degrees = {
        node: neighbors.total() for node, neighbors in graph.items() if neighbors
    }
    total_weight = sum(weighted_degrees.values())
    labels = {node: node for node in weighted_degrees}
    volumes = dict(weighted_degrees)
    moved = True
    while moved:
        moved = False
        for node, degree in weighted_degrees.items():
            community_weights = Counter({labels[node]: 0})
            for neighbor, weight in graph[node].items():
                community_weights[labels[neighbor]] += weight * (neighbor != node)
            volumes[labels[node]] -= degree
            gains = {
                label: edge_weight * total_weight - degree * volumes[label]
                for label, edge_weight in community_weights.items()
            }
            best_label = max(gains, key=gains.get)
            volumes[best_label] += degree
            moved |= best_label != labels[node]
            labels[node] = best_label
    coarse_graph = defaultdict(Counter)
    for node in labels:
        for neighbor, weight in graph[node].items():
            coarse_graph[labels[node]][labels[neighbor]] += weight
    if len(coarse_graph) == len(labels):
        return labels
    coarse_labels = louvain(coarse_graph)
    return {node: coarse_labels[community] for node, community in labels.items()}
