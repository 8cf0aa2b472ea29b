"""Deduplicate runs of lines across the corpus using content-defined chunking.

A passage rarely aligns with chunk boundaries, so whole chunks cover only its middle, and a short
passage may contain no chunk at all. Every pair of adjacent lines is therefore matched as well.
A *span* is a line range whose first and last line numbers are packed into one integer.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import document_key, packed, unpack_row
from marquee.operators.joins import join_group_aggregates
from marquee.sources.scratch import materialize

# Matches a line feed before a non-blank line. Blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?![ \t\r]*+(?:\n|\z))"

# A run with no boundary is split at this multiple of the minimum chunk length.
_MAX_CHUNK_FACTOR = 4
# Not 32: the JVM hashes a long by XORing its halves, so nearly equal halves would cause collisions.
_LINE_BITS = 31


def remove_repeated_chunks(
    documents: DataFrame, window: int = 2, radius: int = 1, fingerprint_bits: int = 64
) -> DataFrame:
    """Remove duplicate chunks and add ``removed_chunks`` and ``removed_lines`` counts.

    A rolling hash covers the hashes of ``window`` lines. A chunk starts where that hash is lower
    than at the ``radius`` lines on either side, so boundaries depend on a passage's content, not
    its position. Chunks have more than ``radius`` lines, ``2 * radius + 1`` on average. All chunks
    and all pairs of adjacent lines are matched across the corpus by fingerprint, so a duplicate
    run of two or more lines is found wherever the boundaries fall.

    Matching chunks and pairs are compared byte for byte, so hash collisions never affect the
    result. Among duplicates, the first in the document with the lowest id is kept, as is the
    first occurrence of every line. All other bytes are preserved. A removed pair counts towards
    ``removed_chunks`` only if it includes a line outside every removed chunk.

    Null, empty and single-line texts have no chunks and are unchanged. A text with every line
    removed becomes empty. Null ids sort first. Rows with the same id and text are treated as one
    document and get the same result. Every input row is returned.
    """
    deduplicated = _deduplicate_chunks(documents, window, radius, fingerprint_bits)
    return unpack_row(
        deduplicated, removed_chunks=F.col("chunks"), removed_lines=F.col("lines")
    )


def drop_repeated_chunks(
    documents: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Like :func:`remove_repeated_chunks`, but add no columns and drop rows with no lines left."""
    deduplicated = _deduplicate_chunks(documents, window, radius, fingerprint_bits=64)
    return unpack_row(deduplicated.filter(~F.col("emptied")))


def _deduplicate_chunks(
    documents: DataFrame, window: int, radius: int, fingerprint_bits: int
) -> DataFrame:
    """Return each cleaned ``row``, its removed ``chunks`` and ``lines`` counts, and ``emptied``."""
    if min(window, radius) < 1 or not 1 <= fingerprint_bits <= 64:
        raise ValueError(
            "window and radius must be positive, and fingerprint_bits 1 to 64"
        )
    keyed = documents.select(document_key(), packed(documents))
    lines = F.split("row.text", _LINE_BREAK)
    max_chunk_lines = _MAX_CHUNK_FACTOR * (radius + 1)

    span_structs = _bind_once(
        lines,
        lambda col: _fingerprint_chunks_and_pairs(col, window, radius, max_chunk_lines),
    )
    spans = keyed.select("key", F.inline(span_structs))
    fingerprint = F.shiftright("fingerprint", 64 - fingerprint_bits)
    spans = materialize(spans.withColumn("fingerprint", fingerprint))
    counts = spans.groupBy("fingerprint").count()
    repeated_spans = join_group_aggregates(
        spans, counts.filter(F.col("count") > 1), ["fingerprint"], "count"
    )
    candidates = _collect_duplicate_candidates(repeated_spans)
    annotated = materialize(
        keyed.join(candidates.hint("shuffle_hash"), "key", "left"), "zstd"
    )

    candidate_docs = annotated.filter(F.col("suspects").isNotNull())
    duplicates = F.array_except("suspects", F.coalesce("originals", F.array()))
    removals = candidate_docs.join(
        _find_first_occurrences(candidate_docs, lines), "key", "left"
    ).select(
        "row",
        _bind_once(duplicates, lambda col: _count_removed(col, F.col("chunks"))).alias(
            "chunks"
        ),
        F.array_distinct(_spans_to_line_numbers(duplicates)).alias("dropped"),
    )
    dropped = F.col("dropped")
    text = _bind_once(lines, lambda col: _drop_lines(col, dropped))
    rewritten = removals.select(
        F.col("row").withField("text", text).alias("row"),
        "chunks",
        F.size(dropped).alias("lines"),
        (F.size(dropped) == F.size(lines)).alias("emptied"),
    )
    unchanged = annotated.filter(F.col("suspects").isNull())
    return rewritten.union(unchanged.select("row", F.lit(0), F.lit(0), F.lit(False)))


def _fingerprint_chunks_and_pairs(
    lines: Column, window: int, radius: int, max_chunk_lines: int
) -> Column:
    """Return the ``span``, ``fingerprint`` and ``is_chunk`` flag of each chunk and line pair."""

    def fingerprint_spans(hashes: Column, starts: Column) -> Column:
        num_lines = F.size(hashes)

        def build_chunk_span(start: Column, index: Column) -> Column:
            return _pack_span(
                start, F.coalesce(F.get(starts, index + 1) - 1, num_lines)
            )

        def to_struct(span: Column, index: Column) -> Column:
            return F.struct(
                span.alias("span"),
                F.xxhash64(_slice_by_span(hashes, span)).alias("fingerprint"),
                (index < F.size(starts)).alias("is_chunk"),
            )

        pairs = _pairs_ending_at(F.sequence(F.lit(2), num_lines))
        return F.transform(
            F.array_union(F.transform(starts, build_chunk_span), pairs), to_struct
        )

    def chunk_and_fingerprint(hashes: Column) -> Column:
        minima = _bind_once(
            _compute_rolling_hashes(hashes, window),
            lambda col: _find_chunk_starts(col, radius),
        )
        starts = _bind_once(
            minima,
            lambda col: _split_long_chunks(
                col, F.size(hashes), radius, max_chunk_lines
            ),
        )
        return _bind_once(starts, lambda col: fingerprint_spans(hashes, col))

    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return F.when(F.size(lines) > 1, _bind_once(hashes, chunk_and_fingerprint))


def _compute_rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` lines ending at each line."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        value = F.coalesce(F.get(hashes, index - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    def hash_window(value: Column, index: Column) -> Column:
        lagged_hashes = (rotate_lagged_hash(index, lag) for lag in range(1, window))
        return reduce(lambda acc, term: acc.bitwiseXOR(term), lagged_hashes, value)

    return F.transform(hashes, hash_window)


def _find_chunk_starts(rolling_hashes: Column, radius: int) -> Column:
    """Return line 1 and the strict local minima leaving more than ``radius`` lines on each side."""

    def is_chunk_start(line: Column) -> Column:
        before = F.slice(rolling_hashes, line - radius, radius)
        after = F.slice(rolling_hashes, line + 1, radius)
        is_local_min = F.element_at(rolling_hashes, line) < F.array_min(
            F.concat(before, after)
        )
        in_bounds = line.between(radius + 2, F.size(rolling_hashes) - radius)
        return F.when(in_bounds, is_local_min).otherwise(line == 1)

    return F.filter(
        F.transform(rolling_hashes, lambda _, index: index + 1), is_chunk_start
    )


def _split_long_chunks(
    starts: Column, num_lines: Column, radius: int, max_chunk_lines: int
) -> Column:
    """Split every ``max_chunk_lines`` lines, since a run of identical lines has no local minimum."""

    def split_chunk(start: Column, index: Column) -> Column:
        last = F.coalesce(F.get(starts, index + 1) - 1, num_lines)
        return F.sequence(
            start, F.greatest(last - radius, start), F.lit(max_chunk_lines)
        )

    return F.flatten(F.transform(starts, split_chunk))


def _collect_duplicate_candidates(repeated_spans: DataFrame) -> DataFrame:
    """Collect each document's spans with a repeated fingerprint, and the ``chunks`` among them."""
    return repeated_spans.groupBy("key").agg(
        F.collect_set("span").alias("suspects"),
        F.collect_set(F.when(F.col("is_chunk"), F.col("span"))).alias("chunks"),
    )


def _find_first_occurrences(candidate_docs: DataFrame, lines: Column) -> DataFrame:
    """Return each document's candidate spans that are the first occurrence of their exact bytes."""

    def attach_content(bound_lines: Column) -> Column:
        def to_struct(span: Column) -> Column:
            text = F.array_join(_slice_by_span(bound_lines, span), "\n")
            return F.struct(span.alias("span"), text.cast("binary").alias("content"))

        return F.transform("suspects", to_struct)

    occurrences = candidate_docs.select(
        "key", F.inline(_bind_once(lines, attach_content))
    )
    first = occurrences.groupBy("content").agg(
        F.min(F.struct("key", "span")).alias("place")
    )
    return (
        first.select("place.*")
        .groupBy("key")
        .agg(F.collect_list("span").alias("originals"))
    )


def _count_removed(duplicates: Column, chunks: Column) -> Column:
    """Count duplicate chunks, plus duplicate pairs that include a line outside those chunks."""
    duplicate_chunks = F.array_intersect(duplicates, chunks)
    uncovered_lines = F.array_except(
        _spans_to_line_numbers(duplicates), _spans_to_line_numbers(duplicate_chunks)
    )
    pair_ends = F.flatten(
        F.transform(uncovered_lines, lambda line: F.array(line, line + 1))
    )
    return F.size(
        F.array_intersect(duplicates, F.concat(chunks, _pairs_ending_at(pair_ends)))
    )


def _pack_span(first: Column, last: Column) -> Column:
    return F.shiftleft(first.cast("long"), _LINE_BITS) + last


def _unpack_span(span: Column) -> tuple[Column, Column]:
    return F.shiftright(span, _LINE_BITS).cast("int"), (span % (1 << _LINE_BITS)).cast(
        "int"
    )


def _slice_by_span(values: Column, span: Column) -> Column:
    first, last = _unpack_span(span)
    return F.slice(values, first, last - first + 1)


def _pairs_ending_at(line_numbers: Column) -> Column:
    return F.transform(line_numbers, lambda line: _pack_span(line - 1, line))


def _spans_to_line_numbers(spans: Column) -> Column:
    return F.flatten(F.transform(spans, lambda span: F.sequence(*_unpack_span(span))))


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    retained_numbers = F.array_except(F.sequence(F.lit(1), F.size(lines)), line_numbers)
    return F.array_join(
        F.transform(retained_numbers, lambda line: F.element_at(lines, line)), "\n"
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. Spark would recompute it inside every lambda."""
    return F.transform(F.array(value), func)[0]
