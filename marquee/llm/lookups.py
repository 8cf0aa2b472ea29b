"""Count text items, such as words or byte n-grams, and sum their lookup values per document.

Lookup tables grow with the corpus, so they remain DataFrames. The bounded set of frequent items
is looked up map-side; all other items are joined. This avoids shuffling the texts and keeps hot
keys out of the join.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    iter_bounded_batches,
    to_list_array,
    map_column,
    sum_segments,
    stored,
    sanitize_text,
)
from marquee.llm.columns import column, packed, unpack_row

# Splits texts into a flat array of items and each text's offsets into that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_MAX_BROADCAST_ITEM_LENGTH = 32
_MAX_PENDING_COUNTS = 1 << 19


@dataclass(frozen=True)
class Lookup:
    """A splitter and a materialized ``table`` of ``item``, ``occurrences`` and value columns."""

    split: Splitter
    table: DataFrame

    @property
    def values(self) -> list[str]:
        """The names of the value columns to sum."""
        return self.table.drop("item", "occurrences").columns


def make_case_insensitive(splitter: Splitter) -> Splitter:
    """Wrap a splitter so that it lowercases ASCII letters first."""
    return lambda texts: splitter(pc.ascii_lower(texts))


def count_items(
    documents: DataFrame, is_training: Column, splitter: Splitter, item_type: str
) -> DataFrame:
    """Count each ``item`` in all rows (``occurrences``) and in training rows (``trained``)."""
    names = ["item", "occurrences", "trained"]

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts).group_by(
            "item", use_threads=False
        )
        sums = groups.aggregate([("occurrences", "sum"), ("trained", "sum")])
        return sums.rename_columns(names).to_batches()

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in iter_bounded_batches(batches, "text"):
            items, offsets = splitter(batch["text"])
            encoded = items.dictionary_encode()
            codes, distinct = encoded.indices.to_numpy(), encoded.dictionary
            training_mask = np.repeat(
                batch["training"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts = [
                np.bincount(subset, minlength=len(distinct))
                for subset in (codes, codes[training_mask])
            ]
            pending.append(pa.record_batch([distinct, *counts], names=names))
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    texts = documents.select(
        sanitize_text().alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"item {item_type}, occurrences long, trained long"
    )
    return stored(
        partial_counts.groupBy("item").agg(
            *(F.sum(name).alias(name) for name in names[1:])
        )
    )


def sum_per_document(
    documents: DataFrame,
    lookups: Sequence[Lookup],
    keep: Sequence[str] | None = None,
    max_broadcast_items: int = 1 << 22,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) and each lookup value summed over a text's items.

    An item is frequent if it makes up at least ``1 / max_broadcast_items`` of all occurrences; this
    bounds task memory without affecting the result. Items missing from a table contribute zero.
    """
    broadcasts = [_BroadcastLookup(lookup, max_broadcast_items) for lookup in lookups]
    fields = []
    for index, lookup in enumerate(lookups):
        fields += [f"{name} double" for name in lookup.values]
        fields += [
            f"rare_{index} array<{lookup.table.schema['item'].dataType.simpleString()}>"
        ]

    def look_up_batch(texts: pa.Array) -> list[pa.Array]:
        return [array for broadcast in broadcasts for array in broadcast.look_up(texts)]

    passthrough = documents if keep is None else documents.select(*map(column, keep))
    texts = documents.select(packed(passthrough), "text")
    partial_sums = map_column(
        texts, sanitize_text(), look_up_batch, ", ".join(fields), keep=["row"]
    )
    partial_sums = stored(
        partial_sums.withColumn("number", F.monotonically_increasing_id())
    )

    joined, totals = partial_sums, {}
    for index, lookup in enumerate(lookups):
        rare_items = partial_sums.select(
            "number", F.explode(f"rare_{index}").alias("item")
        )
        sum_exprs = (F.sum(name).alias(f"rare_{name}") for name in lookup.values)
        rare_sums = (
            rare_items.join(lookup.table, "item").groupBy("number").agg(*sum_exprs)
        )
        joined = joined.join(rare_sums, "number", "left")
        for name in lookup.values:
            total = F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            totals[name] = total.cast(lookup.table.schema[name].dataType)
    return unpack_row(joined, **totals)


class _BroadcastLookup:
    """The frequent items of a lookup table, shipped to every task for map-side lookups."""

    def __init__(self, lookup: Lookup, limit: int):
        total = lookup.table.agg(F.sum("occurrences")).first()[0] or 0
        is_short = (
            F.octet_length(F.col("item").cast("string")) <= _MAX_BROADCAST_ITEM_LENGTH
        )
        frequent = lookup.table.where(
            (F.col("occurrences") >= total / limit) & is_short
        ).toArrow()
        self._split = lookup.split
        self._items = pd.Index(frequent["item"].to_numpy())
        # Rare items map to index -1, so the trailing zero is their placeholder until the join.
        self._values = [
            np.append(frequent[name].to_numpy(), 0.0) for name in lookup.values
        ]

    def look_up(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's sums over its frequent items, followed by a list of its rare items."""
        items, offsets = self._split(texts)
        encoded = items.dictionary_encode()
        indices = self._items.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        indices = indices[encoded.indices.to_numpy()]
        rare_positions = np.flatnonzero(indices < 0)
        sums = [
            pa.array(sum_segments(values[indices], offsets)) for values in self._values
        ]
        return [
            *sums,
            to_list_array(
                items.take(rare_positions), np.searchsorted(rare_positions, offsets)
            ),
        ]
