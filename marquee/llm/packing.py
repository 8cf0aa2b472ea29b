"""Pack tokenized documents into training sequences with little padding."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    iter_bounded_batches,
    concat_ranges,
    to_binary_array,
    sanitize_text,
)
from marquee.llm.columns import packed, unpack_row
from marquee.llm.cutting_stock import choose_length_buckets, plan_patterns
from marquee.llm.tokenizing import ID_TYPE, BatchTokenizer
from marquee.operators.positions import add_global_index
from marquee.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

_SLOT_COLUMNS = ("size", "first_position", "end_position", "copies", "first_sequence")


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of up to ``capacity`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and ``token_ids`` as little-endian 32-bit integers. A document that fits in a sequence
    is never split. Null and empty texts yield only the end id; null ids and duplicate rows also
    yield pieces.
    """
    tokenizer = BatchTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "text"):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "token_ids": to_binary_array(
                        ids, piece_offsets * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                    "doc_tokens": token_counts[doc_indices],
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, token_ids binary, doc_tokens long",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    classes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    The length histogram, rounded up into at most ``classes`` buckets, defines the demand of a
    cutting-stock problem. The rounded solution gives the number of sequences per packing pattern.
    Pieces are ranked by length and a seeded hash of ``doc_id`` and ``start``, then assigned to
    pattern slots in rank order. Only the histogram and the patterns, whose sizes depend on
    ``capacity`` alone, pass through the driver.

    Duplicate pieces each get their own slot. A length that is null or outside 1 to ``capacity``
    raises ``ValueError``. Empty input produces no sequences.
    """
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "start").alias("draw")
    row_id = F.monotonically_increasing_id().alias("number")
    materialized = materialize(
        pieces.select(packed(pieces), "length", sort_hash, row_id), "zstd"
    )
    bucket_sizes, slots = _plan_slots(materialized, capacity, classes)

    ranked, _ = add_global_index(materialized.drop("row"), ["length", "draw", "number"])
    rank = F.col("position") - F.col("first_position")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank, F.col("copies")
    )
    assigned_pieces = (
        ranked.join(F.broadcast(bucket_sizes), "length")
        .join(F.broadcast(slots), "size")
        .filter((rank >= 0) & (F.col("position") < F.col("end_position")))
        .withColumn("sequence_id", sequence_id)
    )
    running_length = F.expr(
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY position DESC)"
    )
    assignments = assigned_pieces.select(
        "number", "sequence_id", (running_length - F.col("length")).alias("offset")
    )
    return unpack_row(
        materialized.select("number", "row").join(
            assignments.hint("shuffle_hash"), "number"
        ),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``token_ids`` and piece ``lengths``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "token_ids")))
    grouped = assigned_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        F.rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("token_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _plan_slots(
    pieces: DataFrame, capacity: int, classes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the bucket ``size`` for each ``length``, and the position ranges for each pattern."""
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every length must be from 1 to {capacity}")
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    bucket_sizes = choose_length_buckets(lengths, counts, classes)
    bucket_indices = np.searchsorted(bucket_sizes, lengths)
    demand = np.bincount(bucket_indices, counts).astype(np.int64)

    starts = np.cumsum(demand) - demand
    sequence_id = 0
    slots = []
    for pattern, num_sequences in plan_patterns(bucket_sizes, demand, capacity):
        ends = starts + num_sequences * pattern
        for bucket in np.flatnonzero(pattern):
            slots.append(
                (
                    bucket_sizes[bucket],
                    starts[bucket],
                    ends[bucket],
                    pattern[bucket],
                    sequence_id,
                )
            )
        starts = ends
        sequence_id = sequence_id + num_sequences

    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    tables = {"length": lengths, "size": bucket_sizes[bucket_indices]}, dict(
        zip(_SLOT_COLUMNS, columns)
    )
    return tuple(
        pieces.sparkSession.createDataFrame(pa.table(table)) for table in tables
    )
