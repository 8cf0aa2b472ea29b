"""Find near-duplicate embeddings by sorting them on random hyperplane bits (Charikar, 2002)."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import to_list_array, map_column, to_padded_matrix
from marquee.llm.classes import compare_tiles, build_distinct_nodes, label_members
from marquee.operators.joins import join_group_aggregates
from marquee.operators.positions import add_global_index

_KEY_BITS = 48
_WINDOWS_PER_BLOCK = 4


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.99,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Each pass sorts the distinct vectors by a new random hyperplane hash. A vector is compared with
    the next ``window`` vectors and with all vectors that share its hash prefix, so matches are not
    missed in dense buckets. A pair is linked if its double-precision cosine similarity is at least
    ``threshold``. The number of passes is chosen so that a pair exactly at the threshold is found
    with probability ``recall`` regardless of table size; more similar pairs have higher recall.
    The ``component_id`` is the lowest id in the connected component, and that row is kept.

    Identical vectors and duplicate rows are always linked. Vectors that are null or zero, or
    contain null or non-finite values, are never linked. Shorter vectors are zero-padded. A
    ``component_id`` is null only if the component has no non-null id.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window be positive"
        )
    members = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        _fingerprint().alias("fingerprint"),
        "embedding",
    )
    nodes = build_distinct_nodes(members, "embedding")
    prefix_bits, num_passes = plan_passes(nodes.count(), threshold, window, recall)

    block_rows = window * _WINDOWS_PER_BLOCK
    positions = _assign_sort_positions(nodes, prefix_bits, num_passes, window, seed)
    positioned_nodes = nodes.select("node", "copies", "embedding").join(
        positions, "node"
    )
    compare = partial(_find_similar_pairs, threshold=threshold, block_rows=block_rows)
    tile_results = compare_tiles(
        _replicate_to_tiles(positioned_nodes, block_rows), compare
    )

    return label_members(members.drop("embedding"), nodes, tile_results).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def plan_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> tuple[int, int]:
    """Return the prefix length for roughly ``window``-sized buckets and the passes for ``recall``."""
    prefix_bits = min(_KEY_BITS, math.ceil(math.log2(max(num_vectors / window, 1))))
    if prefix_bits == 0:
        return 0, 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return prefix_bits, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _fingerprint() -> Column:
    """Return a 128-bit hash of the embedding, or null for a zero or invalid vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    hashes = F.xxhash64("embedding").alias("a"), F.xxhash64(
        F.lit(1), "embedding"
    ).alias("b")
    return F.when(is_finite & is_nonzero, F.struct(*hashes))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = to_padded_matrix(vectors, float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_sort_positions(
    nodes: DataFrame, prefix_bits: int, num_passes: int, window: int, seed: int
) -> DataFrame:
    """Return each node's ``places``: its sort ``position`` and comparison range in each pass."""

    def compute_sort_keys(vectors: pa.Array) -> list[pa.Array]:
        unit_vectors = _normalize_vectors(vectors)
        keys = np.empty((len(unit_vectors), num_passes), np.int64)
        for pass_id in range(num_passes):
            # Extra dimensions only extend the same hyperplanes, so keys agree across batches.
            rng = np.random.default_rng([seed, pass_id])
            planes = rng.standard_normal((unit_vectors.shape[1], _KEY_BITS))
            keys[:, pass_id] = (unit_vectors @ planes > 0) @ (1 << np.arange(_KEY_BITS))
        return [
            to_list_array(keys.ravel(), np.arange(len(unit_vectors) + 1) * num_passes)
        ]

    keyed = map_column(
        nodes,
        F.col("embedding"),
        compute_sort_keys,
        "keys array<long>",
        ["node", "first_id"],
    )
    entries = keyed.select(
        "node", "first_id", F.posexplode("keys").alias("pass", "key")
    )
    ordered, _ = add_global_index(entries, ["pass", "key", "first_id"])
    ordered = ordered.withColumn("prefix", F.shiftright("key", _KEY_BITS - prefix_bits))
    runs = ordered.groupBy("pass", "prefix").agg(
        F.min("position").alias("run_start"), F.count("*").alias("run_length")
    )
    with_runs = join_group_aggregates(
        ordered, runs, ["pass", "prefix"], "run_length", spread_by=["node"]
    )

    position = F.col("position")
    num_nodes = nodes.count()
    pass_start = F.col("pass").cast("long") * num_nodes
    first = F.least("run_start", F.greatest(position - window, pass_start))
    run_end = F.col("run_start") + F.col("run_length")
    last = (
        F.greatest(run_end, F.least(position + window + 1, pass_start + num_nodes)) - 1
    )
    position_range = F.struct("position", first.alias("first"), last.alias("last"))
    return with_runs.groupBy("node").agg(
        F.sort_array(F.collect_list(position_range)).alias("places")
    )


def _replicate_to_tiles(positioned_nodes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each node, per pass, to every tile pairing its block with a block in its range."""

    def block_index(field: str) -> Column:
        return F.call_function("div", F.col(f"place.{field}"), F.lit(block_rows))

    replicated = positioned_nodes.select(
        "*", F.posexplode("places").alias("pass", "place")
    )
    replicated = replicated.withColumn(
        "partner", F.explode(F.sequence(block_index("first"), block_index("last")))
    )
    return replicated.select(
        F.least(block_index("position"), "partner").alias("low"),
        F.greatest(block_index("position"), "partner").alias("high"),
        "node",
        "copies",
        "embedding",
        "pass",
        "place.position",
        F.col("places.position").alias("positions"),
        F.col("places.last").alias("lasts"),
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: float, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similar pairs that are in each other's range in this pass but no earlier pass."""
    unit_vectors = _normalize_vectors(tile["embedding"].chunk(0))
    block_ids = tile["position"].to_numpy() // block_rows
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_similar = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        left[:, None] < right
    )
    rows, columns = np.nonzero(is_similar)
    first, second = left[rows], right[columns]

    positions, range_ends = (
        to_padded_matrix(tile[name].chunk(0), np.int64)
        for name in ("positions", "lasts")
    )
    earliest_pass = np.full(len(first), -1)
    pending = np.arange(len(first))
    for pass_id, (position, range_end) in enumerate(zip(positions.T, range_ends.T)):
        i, j = first[pending], second[pending]
        in_range = (position[i] <= range_end[j]) & (position[j] <= range_end[i])
        earliest_pass[pending[in_range]] = pass_id
        pending = pending[~in_range]
    # A block may span the end of one pass and the start of the next.
    pass_ids = tile["pass"].to_numpy()
    is_new = (earliest_pass == pass_ids[first]) & (earliest_pass == pass_ids[second])
    return first[is_new], second[is_new]
