"""Compute each node's share of multi-source shortest paths with block-wise Brandes accumulation.

Nodes are partitioned into fixed blocks. Each breadth-first search (BFS) step is one shuffle of
*messages*: arrays that hold only the new frontier of a batch of searches. A *lane* is the index of
one search.

A path between two nodes can be found from either end. For each node on it, the path is counted in
the search that enters the node through the more central of the two groups. That is usually the side
with more sources, so a sample sees many small shares rather than a rare huge one from a peripheral
source. The group ranking affects only the variance: the two directions always sum to one.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marquee.graph.blocks import Block, Sparse
from marquee.graph.network import Network, use_static_plans
from marquee.graph.paths import union_all
from marquee.session import overridden, get_shuffle_partitions
from marquee.sources.scratch import ScratchTable, materialize

_MAX_BLOCK_ROWS = 500_000

# Co-locate the neighbours of nodes and groups with at most this many memberships in one block.
_SMALL_NEIGHBOURHOOD_SIZE = 64

# Size targets in searches times memberships: per block for a batch, and per network for a pass.
_BATCH_CELLS = 2**20
_PASS_CELLS = 2**28
_MIN_LANES_PER_PASS = 256

_MESSAGE_CONF = {
    # Messages are large, so buffer only a few at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "parquet.block.size": str(2**24),
    "parquet.enable.dictionary": "false",
    # Every shuffle result is written to a table, so file cleanup need not wait for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(("block", "batch", "kind", "sender"), pa.int32())
    | dict.fromkeys(("keys", "values"), pa.binary())
)
_LAYOUT_SCHEMA = pa.schema({"owner": pa.int32(), "layout": pa.binary()})
_SHARE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "lane": pa.int64(),
        "share": pa.float64(),
        "square": pa.float64(),
    }
)

# Message kinds. Each block has one header, which sorts before its batches.
_HEADER, _LEVEL, _EARLIER_HUBS, _PATHS, _DEBTS = range(5)

MessageBatches = Iterator[tuple[int, dict[int, list[dict]]]]
BlockProcessor = Callable[[Block, dict, MessageBatches], Iterator[pa.RecordBatch]]


class PathSearch:
    """Multi-source BFS over a network of ``num_memberships`` rows split into ``num_blocks``."""

    def __init__(
        self,
        network: Network,
        sources: DataFrame,
        num_memberships: int,
        num_blocks: int,
    ):
        self._spark = sources.sparkSession
        self._blocks = num_blocks
        self.lanes_per_pass = max(_MIN_LANES_PER_PASS, _PASS_CELLS // num_memberships)
        lane_bits = (
            min(
                max(4, _BATCH_CELLS * num_blocks // num_memberships),
                _MIN_LANES_PER_PASS,
            ).bit_length()
            - 1
        )

        def build_layout(key: tuple, edges: pa.Table, routes: pa.Table) -> pa.Table:
            layout = Block(edges, routes, num_blocks, lane_bits).packed()
            return pa.table([[key[0].as_py()], [layout]], schema=_LAYOUT_SCHEMA)

        edges = ScratchTable(
            _partition_memberships(network, sources, num_memberships, num_blocks)
        )
        edges_df, routes_df = (
            self._placed(df)
            for df in (edges.rows, _build_routing_table(edges.read(self._spark)))
        )
        cogrouped = edges_df.groupBy("block").cogroup(routes_df.groupBy("block"))
        self._keep(
            ScratchTable(
                cogrouped.applyInArrow(build_layout, from_arrow_schema(_LAYOUT_SCHEMA))
            )
        )
        edges.discard()

    def rank_groups(self, num_pilots: int) -> None:
        """Rank groups by total distance from the pilot sources. Call before computing shares."""
        with overridden(self._spark, _MESSAGE_CONF):
            levels = self._search("scout", range(num_pilots))
            messages = [
                self._headers(),
                *(_filter_by_kind(level, _PATHS) for level in levels),
            ]
            messages = [
                df.withColumn("distance", F.lit(n)) for n, df in enumerate(messages)
            ]
            ranked = ScratchTable(
                self._step(union_all(messages), _rank_block, _LAYOUT_SCHEMA)
            )
        for level in levels:
            level.discard()
        self.release()
        self._keep(ranked)

    def path_shares(self, lanes: range) -> DataFrame:
        """Return each node's ``share`` of the shortest paths from the sources in ``lanes``.

        ``square`` is the sum of the squared per-lane shares. A node may have several rows.
        """
        size = self.lanes_per_pass
        with overridden(self._spark, _MESSAGE_CONF):
            return union_all(
                [self._pass(lanes[n : n + size]) for n in range(0, len(lanes), size)]
            )

    def release(self) -> None:
        """Unpersist the block layouts and discard their scratch table."""
        self._layouts.unpersist()
        self._stored.discard()

    def _keep(self, layouts: ScratchTable) -> None:
        self._stored, self._layouts = (
            layouts,
            self._placed(layouts.rows, "owner").persist(),
        )

    def _search(self, column: str, lanes: range) -> list[ScratchTable]:
        """Run the BFS and return the frontier and outgoing path counts at each distance from 0."""
        levels = []
        messages = self._headers()
        processor = partial(_init_search, column, lanes)
        while True:
            levels.append(ScratchTable(self._step(messages, processor), "zstd"))
            if _filter_by_kind(levels[-1], _PATHS).isEmpty():
                return levels
            messages = levels[-1].rows
            processor = _expand_frontier

    def _pass(self, lanes: range) -> DataFrame:
        """Run the forward BFS, then accumulate dependencies backwards from the deepest level."""
        levels = self._search("lane", lanes)
        dependencies = self._headers()
        previous = None
        while len(levels) > 1:
            level = levels.pop()
            messages = dependencies.union(_filter_by_kind(level, _LEVEL)).union(
                _filter_by_kind(levels[-1], _PATHS)
            )
            accumulated = ScratchTable(
                self._step(messages, partial(_accumulate_shares, len(lanes)))
            )
            for table in filter(None, (level, previous)):
                table.discard()
            dependencies = accumulated.rows
            previous = accumulated
        grouped = self._step(dependencies, _emit_shares, _SHARE_SCHEMA).groupBy(
            "node", "lane"
        )
        square = F.coalesce(F.sum("square"), F.sum("share") ** 2)
        shares = grouped.agg(F.sum("share").alias("share"), square.alias("square"))
        shares = materialize(shares.drop("lane"))
        for table in (*levels, previous):
            table.discard()
        return shares

    def _step(
        self,
        messages: DataFrame,
        processor: BlockProcessor,
        schema: pa.Schema = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Shuffle messages to their blocks and run ``processor`` on each block's batches."""

        def group_by_batch(block_rows: Iterator[dict]) -> MessageBatches:
            for batch, rows in groupby(block_rows, itemgetter("batch")):
                by_kind = defaultdict(list)
                for row in rows:
                    by_kind[row["kind"]].append(row)
                yield batch, by_kind

        def process_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for chunk in chunks for row in chunk.to_pylist())
            for _, block_rows in groupby(rows, itemgetter("block")):
                header = next(block_rows)
                # A block with no assigned nodes has no layout.
                if header["layout"]:
                    yield from processor(
                        Block.unpacked(header["layout"]),
                        header,
                        group_by_batch(block_rows),
                    )

        is_header = (F.col("block") == F.col("owner")) & (F.col("kind") == _HEADER)
        layouts = self._layouts.hint("shuffle_hash")
        joined_df = self._placed(messages).join(layouts, is_header, "left")
        sorted_df = joined_df.sortWithinPartitions("block", "batch", "sender")
        return sorted_df.mapInArrow(process_partition, from_arrow_schema(schema))

    def _headers(self) -> DataFrame:
        columns = (
            "int(id)",
            "-1",
            str(_HEADER),
            "int(id)",
            "binary(NULL)",
            "binary(NULL)",
        )
        return (
            self._spark.range(0, self._blocks, 1, 1)
            .selectExpr(*columns)
            .toDF(*_MESSAGE_SCHEMA.names)
        )

    def _placed(self, df: DataFrame, block: str = "block") -> DataFrame:
        return df.repartitionById(self._blocks, F.col(block))


@contextmanager
def path_search(network: Network, sources: DataFrame) -> Iterator[PathSearch]:
    """Yield a :class:`PathSearch` with static query planning enabled, and release it on exit.

    ``sources`` holds every linked ``node`` with its ``lane`` and ``scout``: the index of the pilot
    search that starts from it, or -1. Sources of the same search lie in different components.
    """
    spark = sources.sparkSession
    num_memberships = max(1, network.memberships.count())
    num_blocks = max(
        get_shuffle_partitions(spark, num_memberships),
        num_memberships // _MAX_BLOCK_ROWS,
    )
    with use_static_plans(spark, num_blocks):
        search = PathSearch(network, sources, num_memberships, num_blocks)
        try:
            yield search
        finally:
            search.release()


def _partition_memberships(
    network: Network, sources: DataFrame, num_memberships: int, num_blocks: int
) -> DataFrame:
    """Assign each membership to a block, as an edge from its node to a ``channel``.

    A hub has more memberships than an average block, so it is replicated to all blocks and its
    groups are split among the replicas. Each replica must count all paths to the hub. It therefore
    receives (``hears``) only on a dedicated channel, to which the hub's neighbours have one edge
    for every group they share with it.
    """
    is_hub = F.col("groups") > max(network.min_hot_rows, num_memberships // num_blocks)
    partition_keys = (
        network.memberships.where(
            F.greatest("size", "groups") <= _SMALL_NEIGHBOURHOOD_SIZE
        )
        .withColumn("home", F.min(F.xxhash64("node")).over(Window.partitionBy("group")))
        .groupBy("node")
        .agg(F.min("home").alias("home"))
    )
    nodes = sources.select("node", "lane", "scout").join(partition_keys, "node", "left")
    members = (
        network.join(network.memberships, nodes, "node")
        .withColumn(
            "home", F.when(is_hub, F.col("group")).otherwise(F.coalesce("home", "node"))
        )
        .withColumns(
            {"block": F.pmod(F.hash("home"), F.lit(num_blocks)), "is_hub": is_hub}
        )
        .select("block", "node", "is_hub", "lane", "scout", "group")
    )
    edges = members.withColumns({"channel": F.col("group"), "hears": ~F.col("is_hub")})
    hub_channels = network.memberships.where(is_hub).selectExpr(
        "group", "-1 - node AS channel"
    )
    if hub_channels.isEmpty():
        return edges
    hub_neighbours = network.join(members, hub_channels, "group").where(
        "channel != -1 - node"
    )
    hub_replicas = (
        members.where("is_hub")
        .selectExpr(
            "node", "is_hub", "lane", "scout", "-1 - node AS channel", "true AS hears"
        )
        .distinct()
        .selectExpr(
            "*", "channel AS group", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )
    )
    return edges.unionByName(
        hub_neighbours.withColumn("hears", F.lit(False))
    ).unionByName(hub_replicas)


def _build_routing_table(edges: DataFrame) -> DataFrame:
    """Return the ``ports`` of each ``block`` and ``channel``.

    ``ports`` lists every block on the channel with that block's local index for it.
    """
    local_index = (
        F.row_number().over(Window.partitionBy("block").orderBy("channel")) - 1
    )
    ports = (
        edges.select("block", "channel").distinct().withColumn("number", local_index)
    )
    port = F.struct("block", "number")
    routes = ports.groupBy("channel").agg(F.collect_list(port).alias("ports"))
    return routes.withColumn("block", F.explode("ports.block"))


def _init_search(
    column: str, lanes: range, block: Block, header: dict, _: MessageBatches
) -> Iterator:
    yield _records([header])
    node_lanes = block.lanes[column]
    nodes = np.flatnonzero((node_lanes >= lanes.start) & (node_lanes < lanes.stop))
    batches, lane_offsets = np.divmod(node_lanes[nodes] - lanes.start, 1 << block.bits)
    keys = nodes << block.bits | lane_offsets
    for batch in np.unique(batches).tolist():
        sources = keys[batches == batch]
        frontier = sources, np.ones(len(sources))
        yield _records(
            _build_outgoing_messages(
                block, header["block"], batch, frontier, heard=keys[:0]
            )
        )


def _expand_frontier(block: Block, header: dict, batches: MessageBatches) -> Iterator:
    yield _records([header])
    block_id = header["block"]
    for batch, messages in batches:
        # A group's paths are received once, so any revisited node is in the previous level. Only a
        # hub's dedicated channel receives paths again, two steps later.
        received = _decode_messages(messages[_PATHS])
        previous_keys = _decode_keys(messages[_LEVEL])
        frontier = block.reach(
            received, np.r_[previous_keys, _decode_keys(messages[_EARLIER_HUBS])]
        )
        outgoing = (
            _build_outgoing_messages(block, block_id, batch, frontier, received[0])
            if len(frontier[0])
            else []
        )
        if len(hub_keys := previous_keys[previous_keys < block.hubs << block.bits]):
            outgoing.append(
                _encode_message(block_id, batch, _EARLIER_HUBS, block_id, hub_keys)
            )
        yield _records(outgoing)


def _build_outgoing_messages(
    block: Block, block_id: int, batch: int, frontier: Sparse, heard: np.ndarray
) -> list[dict]:
    outgoing = [_encode_message(block_id, batch, _LEVEL, block_id, frontier[0])]
    for peer, (keys, path_counts) in block.pass_on(frontier, heard):
        outgoing.append(
            _encode_message(
                peer, batch, _PATHS, block_id, keys, _downcast_counts(path_counts)
            )
        )
    return outgoing


def _rank_block(block: Block, header: dict, batches: MessageBatches) -> Iterator:
    farness = np.zeros(block.channels)
    for _, messages in batches:
        distances = np.zeros(block.channels << block.bits)
        for message in messages[_PATHS]:
            distances[_decode_keys([message])] = message["distance"]
        farness += distances.reshape(block.channels, -1).sum(axis=1)
    block.rank(farness)
    yield pa.record_batch([[header["block"]], [block.packed()]], schema=_LAYOUT_SCHEMA)


def _accumulate_shares(
    lanes: int, block: Block, header: dict, batches: MessageBatches
) -> Iterator:
    """Accumulate one level's shares and propagate its dependencies to the previous level.

    The header carries the running totals. Hub shares are kept per lane, because they must be
    summed across replicas before being squared.
    """
    block_id = header["block"]
    sums = np.zeros((2, len(block.nodes)))
    hub_shares = np.zeros((block.hubs, lanes))
    if header["values"]:
        sums, hub_shares = pickle.loads(header["values"])
    for batch, messages in batches:
        if not messages[_LEVEL]:
            continue
        keys = _decode_keys(messages[_LEVEL])
        received = _decode_messages(messages[_PATHS])
        shares, dependencies = block.settle(
            keys, received, _decode_messages(messages[_DEBTS])
        )
        nodes = keys >> block.bits
        sums[0] += np.bincount(nodes, shares, len(block.nodes))
        sums[1] += np.bincount(nodes, shares**2, len(block.nodes))
        is_hub = nodes < block.hubs
        hub_shares[
            nodes[is_hub], (batch << block.bits) + keys[is_hub] % (1 << block.bits)
        ] = shares[is_hub]

        replies, start = [], 0
        for message in messages[_PATHS]:
            end = start + len(_decode_array(message["keys"]))
            if len(indices := start + np.flatnonzero(dependencies[start:end] > 0)):
                payload = (
                    block.keys_at(message["sender"], received[0][indices]),
                    dependencies[indices],
                )
                replies.append(
                    _encode_message(
                        message["sender"], batch, _DEBTS, block_id, *payload
                    )
                )
            start = end
        yield _records(replies)
    yield _records([header | {"values": pickle.dumps((sums, hub_shares))}])


def _emit_shares(block: Block, header: dict, _: MessageBatches) -> Iterator:
    sums, hub_shares = pickle.loads(header["values"])
    indices = block.hubs + np.flatnonzero(sums[0, block.hubs :])
    yield pa.record_batch(
        [block.nodes[indices], pa.nulls(len(indices)), *sums[:, indices]],
        schema=_SHARE_SCHEMA,
    )
    indices, lanes = np.nonzero(hub_shares)
    columns = [
        block.nodes[indices],
        lanes,
        hub_shares[indices, lanes],
        pa.nulls(len(indices)),
    ]
    yield pa.record_batch(columns, schema=_SHARE_SCHEMA)


def _filter_by_kind(messages: ScratchTable, kind: int) -> DataFrame:
    return messages.rows.where(F.col("kind") == kind)


def _encode_message(
    block: int,
    batch: int,
    kind: int,
    sender: int,
    keys: np.ndarray,
    *values: np.ndarray,
) -> dict:
    """Serialize a message, delta-encoding its ascending keys. Each array ends in a dtype byte."""
    arrays = (_downcast_counts(np.diff(keys, prepend=0)), *values)
    encoded = (array.tobytes() + array.dtype.char.encode() for array in arrays)
    return dict(zip(_MESSAGE_SCHEMA.names, (block, batch, kind, sender, *encoded)))


def _records(messages: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast whole-number counts to the smallest lossless dtype."""
    max_count = counts.max()
    return (
        counts.astype(np.min_scalar_type(int(max_count)))
        if max_count < 2**32
        else counts
    )


def _decode_array(encoded: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(encoded)[:-1], chr(encoded[-1]))


def _decode_keys(messages: list[dict]) -> np.ndarray:
    keys = (
        np.cumsum(_decode_array(message["keys"]), dtype="int64") for message in messages
    )
    return np.concatenate([np.zeros(0, "int64"), *keys])


def _decode_messages(messages: list[dict]) -> Sparse:
    values = (_decode_array(message["values"]) for message in messages)
    return _decode_keys(messages), np.concatenate([np.zeros(0), *values])
