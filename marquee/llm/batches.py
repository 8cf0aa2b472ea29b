"""Utilities for processing text and vectors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.columns import column, exclude_names
from marquee.session import overridden
from marquee.sources.scratch import materialize

# Target bytes of text per batch. Longer texts are processed one at a time.
BATCH_BYTES = 1 << 20

_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def sanitize_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def map_column(
    df: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all), followed by those computed from ``source``.

    ``batch_fn`` must return one array per field in ``output_ddl``, each as long as its input.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_columns = exclude_names(
        df.columns if keep is None else keep, output_schema.names
    )
    names = [*passthrough_columns, *output_schema.names]
    aliases = [f"c{index}" for index in range(len(passthrough_columns))]

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "source"):
            arrays = [*batch.columns[:-1], *batch_fn(batch["source"])]
            yield pa.record_batch(arrays, names=[*aliases, *output_schema.names])

    input_df = df.select(*map(column, passthrough_columns), source).toDF(
        *aliases, "source"
    )
    return input_df.mapInArrow(
        map_batches, StructType([*input_df.schema[:-1], *output_schema])
    ).toDF(*names)


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialize a text transformation, sending small Arrow batches to Python workers."""
    with overridden(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return materialize(df, "zstd")


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column_name: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices in which a string or list column totals at most ``limit`` plus one row."""
    for batch in filter(len, batches):
        values = batch[column_name]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        boundaries = [0, *(np.flatnonzero(np.diff(starts // limit)) + 1), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets for an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets for an array of non-null lists."""
    return pc.list_flatten(lists), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_padded_matrix(vectors: pa.Array, dtype: type, width: int = 0) -> np.ndarray:
    """Stack non-null vectors into a zero-padded matrix with at least ``width`` columns."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, computed once per distinct value."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
