"""Exact maximum inner product search with ball trees (Ram and Gray, KDD 2012)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import to_padded_matrix
from marquee.operators.ranking import top_per_group
from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import ScratchTable, materialize

# Below this squared norm, inner products cannot overflow a long.
_MAX_SQUARED_NORM = float(1 << 62)
# Integer products are exact in float64 as long as all sums stay below this bound.
_FLOAT64_EXACT_LIMIT = float(1 << 52)
_NO_SCORE = -(1 << 63) + 1
_NO_ID = -(1 << 63)
_ROUND_GROWTH_FACTOR = 16
# Maximum number of similar queries that traverse a tree together.
_QUERY_GROUP_ROWS = 2_048


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each ``vec_id`` with an integer ``vector``, quantized as ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if
    the norm is so large that inner products could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, value: acc + value * value
    )
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = F.transform(scaled, lambda value: F.floor(value))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 32_768,
    block_rows: int = 32_768,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` candidates per ``query_id``.

    Both inputs have the output format of :func:`quantize_embeddings`. Each task builds a ball tree
    over a shard of about ``shard_rows`` candidates and searches it for a block of about
    ``block_rows`` queries. Shards are searched in rounds of increasing size. Each round uses the
    score and id of every query's current k-th candidate as a threshold, pruning the nodes and
    candidates that cannot beat it, even when many vectors are duplicates that tie with it.

    Ties are broken by the smaller id, and a query never matches its own id. Shorter vectors are
    zero-padded. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping
    the minimum vector. If a query has fewer than ``k`` candidates, all are returned.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError("k and the numbers of rows must be positive")
    spark = candidates.sparkSession
    candidates = materialize(candidates.select("vec_id", "vector"))
    queries = materialize(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_blocks = queries.count() // block_rows + 1
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = max(candidates.count() // shard_rows + 1, parallelism // num_blocks)
    candidates = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )

    def group_by_task(df: DataFrame):
        partitioned_df = df.repartition(get_shuffle_partitions(spark), "shard", "block")
        return partitioned_df.groupBy("shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, leaf_rows)

    select_top_k = partial(
        top_per_group, keys=["query_id"], order=[F.desc("score"), "vec_id"], limit=k
    )
    top_k, start = None, 0
    while start < num_shards:
        end = min(num_shards, max(1, start * _ROUND_GROWTH_FACTOR))
        round_queries = _with_score_thresholds(queries, top_k, k).withColumn(
            "shard", _explode_range(start, end)
        )
        round_candidates = candidates.filter(F.col("shard").between(start, end - 1))
        cogrouped = group_by_task(round_queries).cogroup(
            group_by_task(
                round_candidates.withColumn("block", _explode_range(0, num_blocks))
            )
        )
        matches = cogrouped.applyInArrow(
            search, "query_id long, vec_id long, score long"
        )
        previous = top_k
        top_k = ScratchTable(
            select_top_k(
                matches.union(previous.rows.drop("rank")) if previous else matches
            )
        )
        if previous:
            previous.discard()
        start = end
    return top_k.rows.select("query_id", "rank", "vec_id", "score")


def _explode_range(start: int, end: int) -> Column:
    return F.explode(F.sequence(F.lit(start).cast("long"), F.lit(end - 1)))


def _with_score_thresholds(
    queries: DataFrame, top_k: ScratchTable | None, k: int
) -> DataFrame:
    """Add each query's current k-th score and id as ``floor`` and ``floor_id``, null if absent."""
    if top_k is None:
        return queries.withColumns(
            dict.fromkeys(("floor", "floor_id"), F.lit(None).cast("long"))
        )
    thresholds = top_k.rows.filter(F.col("rank") == k).select(
        "query_id", "score", "vec_id"
    )
    return queries.join(
        thresholds.toDF("vec_id", "floor", "floor_id"), "vec_id", "left"
    )


@dataclass(frozen=True)
class Ball:
    """A tree node whose ``rows`` lie within ``radius`` of ``centre``, with zero or two children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple["Ball", ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "Ball":
        """Build a tree over ``rows`` by median splits along the axis between two distant pivots."""
        node_points = points[rows].astype(float)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        halves = []
        if len(rows) > leaf_rows:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            halves = np.array_split(
                rows[np.lexsort((rows, node_points @ (pivot_b - pivot_a)))], 2
            )
        children = tuple(cls.around(points, half, leaf_rows) for half in halves)
        return cls(centre, distances.max(), rows, children)

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return Cauchy-Schwarz bounds on this node's integer scores, padded for rounding error."""
        tolerance = 1e-9 * (self.radius + np.linalg.norm(self.centre))
        return np.floor(queries @ self.centre + norms * (self.radius + tolerance))

    def leaves(self) -> list[np.ndarray]:
        """Return the row indices of each leaf."""
        return [rows for child in self.children for rows in child.leaves()] or [
            self.rows
        ]


class TopKCandidates:
    """Tracks each query's top ``k`` candidates and the threshold that a new one must beat."""

    def __init__(self, thresholds: np.ndarray, threshold_ids: np.ndarray, k: int):
        self._floors = thresholds.copy()
        self._floor_ids = threshold_ids.copy()
        self.scores = np.full((len(thresholds), k), _NO_SCORE)
        self.ids = np.full_like(self.scores, _NO_ID)

    def admits(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that rank above the given queries' thresholds."""
        thresholds = self._floors[query_idx]
        return (scores > thresholds) | (
            (scores == thresholds) & (ids < self._floor_ids[query_idx])
        )

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the top k from a score matrix with a row per query and a column per candidate."""
        needs_update = self.admits(query_idx, scores.max(axis=1), ids.min())
        query_idx = query_idx[needs_update]
        scores = scores[needs_update]
        scores = np.where(
            self.admits(query_idx[:, None], scores, ids), scores, _NO_SCORE
        )
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        order = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, order, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, order, axis=1)
        full = query_idx[self.scores[query_idx, -1] > _NO_SCORE]
        self._floors[full], self._floor_ids[full] = (
            self.scores[full, -1],
            self.ids[full, -1],
        )


def iter_candidate_leaves(
    root: Ball, ids: np.ndarray, queries: np.ndarray, top_k: TopKCandidates
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf's row indices and unpruned query indices, highest upper bound first.

    ``ids`` must be sorted ascending. Similar queries are grouped so they can share one traversal
    order. ``top_k`` is rechecked at every node, so updates to it prune the rest of the search.
    """
    norms = np.linalg.norm(queries, axis=1)
    frontier = []

    def enqueue(ball: Ball, query_idx: np.ndarray) -> None:
        bounds = ball.upper_bounds(queries[query_idx], norms[query_idx])
        heapq.heappush(
            frontier, (-bounds.max(), ball.rows.min(), ball, query_idx, bounds)
        )

    for query_group in Ball.around(
        queries, np.arange(len(queries)), _QUERY_GROUP_ROWS
    ).leaves():
        enqueue(root, query_group)
        while frontier:
            _, first_row, ball, query_idx, bounds = heapq.heappop(frontier)
            query_idx = query_idx[top_k.admits(query_idx, bounds, ids[first_row])]
            if len(query_idx) == 0:
                continue
            for child in ball.children:
                enqueue(child, query_idx)
            if not ball.children:
                yield ball.rows, query_idx


def _search_shard(block: pa.Table, shard: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    thresholds = block["floor"].fill_null(_NO_SCORE)
    threshold_ids = block["floor_id"].fill_null(_NO_ID)
    top_k = TopKCandidates(thresholds.to_numpy(), threshold_ids.to_numpy(), k)
    if len(block) and len(shard):
        vectors = pa.chunked_array([*block["vector"].chunks, *shard["vector"].chunks])
        matrix = to_padded_matrix(vectors.combine_chunks(), np.int64)
        if np.linalg.norm(matrix, axis=1).max() ** 2 < _FLOAT64_EXACT_LIMIT:
            matrix = matrix.astype(float)
        queries = matrix[: len(block)]
        points = matrix[len(block) :]
        root = Ball.around(points, np.arange(len(points)), leaf_rows)
        for rows, query_idx in iter_candidate_leaves(root, ids, queries, top_k):
            scores = (queries[query_idx] @ points[rows].T).astype(np.int64)
            scores[query_ids[query_idx, None] == ids[rows]] = _NO_SCORE
            top_k.offer(query_idx, scores, ids[rows])
    row_idx, rank_idx = np.nonzero(top_k.scores > _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[row_idx],
            "vec_id": top_k.ids[row_idx, rank_idx],
            "score": top_k.scores[row_idx, rank_idx],
        }
    )
