"""Sum values over each node's groups using block-wise sparse matrix-vector multiplication.

Nodes and groups are hash-partitioned into blocks. The order of the *slots* (array positions)
between two blocks is precomputed, so later shuffles carry only value arrays, without keys. A
membership uses the slot of its higher-degree endpoint, so a hub or a very large group receives at
most one value from each block.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.graph.network import Network, use_static_plans
from marquee.session import overridden, get_shuffle_partitions

_BLOCKS_PER_PARTITION = 4
_MAX_PARTITION_ROWS = 1_000_000

# Deduplicate slots before collecting them for endpoints with more memberships than this.
_HIGH_DEGREE_THRESHOLD = 1024

# Let rows partitioned by block join on block and node without another shuffle.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_SQL_TYPES = {"float32": "float", "float64": "double"}


class GroupSums:
    """Memberships partitioned into ``num_blocks`` and cached once by node and once by group."""

    def __init__(self, memberships: DataFrame, num_blocks: int):
        self._blocks = num_blocks
        edges_df = memberships.withColumn(
            "slot", F.expr("if(groups >= size, node, -1 - group)")
        )
        self._nodes = self._side(edges_df, "node", "group", "groups").persist()
        self._groups = self._side(edges_df, "group", "node", "size").persist()

    def placed(self, nodes: DataFrame) -> DataFrame:
        """Partition rows by the ``block`` of their ``node``."""
        return nodes.withColumn("block", self._block("node")).repartition("block")

    def add(self, nodes: DataFrame, value: Column, dtype: str = "float64") -> DataFrame:
        """Add a ``sum`` column that totals ``value`` over the members of each node's groups.

        ``nodes`` must have one row per linked node, partitioned by :meth:`placed`. Values are
        shuffled as ``dtype``.
        """

        def encode_messages(layout, values: np.ndarray) -> list[bytes]:
            slots = np.bincount(layout.slot_at, values[layout.end_at]).astype(dtype)
            return [part.tobytes() for part in np.split(slots, layout.starts[1:])]

        def sum_messages(layout, messages: np.ndarray) -> np.ndarray:
            slots = np.frombuffer(b"".join(messages), dtype)
            return np.bincount(layout.end_at, slots[layout.slot_at])

        @F.pandas_udf("array<binary>")
        def encode_node_values(
            layouts: pd.DataFrame, endpoints: pd.Series, values: pd.Series
        ) -> pd.Series:
            blocks = zip(layouts.itertuples(), endpoints, values)
            return pd.Series(
                [
                    encode_messages(layout, block_values[np.argsort(keys)])
                    for layout, keys, block_values in blocks
                ]
            )

        @F.pandas_udf("array<binary>")
        def encode_group_sums(layouts: pd.DataFrame, messages: pd.Series) -> pd.Series:
            blocks = zip(layouts.itertuples(), messages)
            return pd.Series(
                [
                    encode_messages(layout, sum_messages(layout, received))
                    for layout, received in blocks
                ]
            )

        @F.pandas_udf(f"array<{_SQL_TYPES[dtype]}>")
        def compute_node_sums(layouts: pd.DataFrame, messages: pd.Series) -> pd.Series:
            blocks = zip(layouts.itertuples(), messages)
            return pd.Series(
                [
                    sum_messages(layout, received).astype(dtype)
                    for layout, received in blocks
                ]
            )

        node_values = F.collect_list(F.struct("node", value.alias("value"))).alias(
            "own"
        )
        node_blocks = nodes.groupBy("block").agg(node_values).join(self._nodes, "block")
        group_messages = _deliver_messages(
            node_blocks,
            encode_node_values("layout", "own.node", "own.value"),
            self._groups,
        )
        node_messages = _deliver_messages(
            group_messages, encode_group_sums("layout", "parcels"), self._nodes
        )
        # Spark loses the partitioning after a UDF. Keep node keys out of that exchange as well.
        sums = node_messages.select(
            "block", compute_node_sums("layout", "parcels").alias("sums")
        )
        sums = sums.join(self._nodes, "block").select("block", "layout.ends", "sums")
        sums = sums.select("block", F.inline(F.arrays_zip("ends", "sums")))
        # Aggregate so the planner knows the keys are unique. Otherwise it squares its size
        # estimate on every iteration and soon spends minutes computing it.
        sums = sums.groupBy("block", "ends").sum("sums")
        return nodes.join(sums.toDF("block", "node", "sum"), ["block", "node"])

    def release(self) -> None:
        """Unpersist the cached layouts."""
        self._nodes.unpersist()
        self._groups.unpersist()

    def _block(self, endpoint_col: str) -> Column:
        return F.pmod(F.hash(endpoint_col), F.lit(self._blocks))

    def _side(
        self, edges_df: DataFrame, endpoint_col: str, peer_col: str, degree_col: str
    ) -> DataFrame:
        """Return each ``block`` with a ``layout`` mapping endpoints to slots, ordered by peer."""
        index_fields = (
            f"{name} array<int>" for name in ("end_at", "slot_at", "peers", "starts")
        )

        @F.pandas_udf(f"ends array<bigint>, {', '.join(index_fields)}")
        def build_layout(
            peers: pd.Series, slots: pd.Series, endpoints: pd.Series
        ) -> pd.DataFrame:
            layouts = []
            for columns in zip(peers, slots, endpoints):
                edges = np.stack(columns)[:, np.lexsort(columns[::-1])]
                edges = edges[:, np.diff(edges, prepend=-1).any(axis=0)]
                is_slot_start = np.diff(edges[:2], prepend=-1).any(axis=0)
                endpoint_index = np.unique(edges[2], return_inverse=True)
                peer_runs = np.unique(edges[0, is_slot_start], return_index=True)
                layouts.append(
                    (*endpoint_index, np.cumsum(is_slot_start) - 1, *peer_runs)
                )
            return pd.DataFrame(
                layouts, columns=["ends", "end_at", "slot_at", "peers", "starts"]
            )

        edge = F.struct(
            self._block(peer_col).alias("peer"),
            "slot",
            F.col(endpoint_col).alias("end"),
        )
        low_degree_df, high_degree_df = (
            edges_df.where(condition).select(
                self._block(endpoint_col).alias("block"), edge.alias("tie")
            )
            for condition in (
                F.col(degree_col) <= _HIGH_DEGREE_THRESHOLD,
                F.col(degree_col) > _HIGH_DEGREE_THRESHOLD,
            )
        )
        return (
            low_degree_df.union(high_degree_df.distinct())
            .repartition("block")
            .groupBy("block")
            .agg(F.collect_list("tie").alias("ties"))
            .select(
                "block",
                build_layout("ties.peer", "ties.slot", "ties.end").alias("layout"),
            )
            .repartition("block")
        )


def _deliver_messages(
    senders: DataFrame, messages: Column, receivers: DataFrame
) -> DataFrame:
    """Shuffle messages to their receiving blocks and collect them as ``parcels`` in sender order."""
    outgoing = senders.select("block", "layout.peers", messages.alias("parcels"))
    outgoing = outgoing.select("block", F.inline(F.arrays_zip("peers", "parcels")))
    sorted_messages = F.sort_array(F.collect_list(F.struct("sender", "parcel")))[
        "parcel"
    ]
    by_receiver = (
        outgoing.toDF("sender", "block", "parcel").repartition("block").groupBy("block")
    )
    return by_receiver.agg(sorted_messages.alias("parcels")).join(receivers, "block")


@contextmanager
def group_sums(network: Network) -> Iterator[GroupSums]:
    """Yield a :class:`GroupSums` with static query planning enabled, and release it on exit."""
    spark = network.memberships.sparkSession
    num_memberships = network.memberships.count()
    num_partitions = max(
        get_shuffle_partitions(spark, num_memberships),
        num_memberships // _MAX_PARTITION_ROWS,
    )
    with use_static_plans(spark, num_partitions), overridden(
        spark, _COPARTITION_JOIN_CONF
    ):
        sums = GroupSums(network.memberships, _BLOCKS_PER_PARTITION * num_partitions)
        try:
            yield sums
        finally:
            sums.release()
