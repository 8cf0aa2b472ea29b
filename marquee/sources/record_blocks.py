"""Assemble CSV lines into records, with one task per file block.

A block alone does not show whether it starts inside a quoted field. The first pass uses only
quote flags to compute each block's end state for both possible start states, which determines
the actual start states. The second pass assembles records within each block, and only records
that span blocks are shuffled. Single-block files need neither the first pass nor a shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.sources.scratch import materialize

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CLOSING_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)

_ROWS_PER_BATCH = 4096

Block = tuple[str, int]


def assemble_records(lines_df: DataFrame, max_line_breaks: int) -> DataFrame:
    """Return each non-empty ``record`` with its ``file_path`` and sortable position, ``place``.

    ``lines_df`` must be a scan with ``file_path``, ``block`` and ``line`` columns and deterministic
    block boundaries. A quote not closed within ``max_line_breaks`` line breaks is literal text.
    """
    flagged_df = _flag_quotes(lines_df)
    starts_in_quotes, ends_in_quotes = _find_blocks_with_split_fields(
        flagged_df.drop("line"), max_line_breaks
    )

    def parse_block(block: Block, rows: Iterator[tuple]) -> Iterator[tuple]:
        segments = _join_lines(
            rows, block in starts_in_quotes, block in ends_in_quotes, max_line_breaks
        )
        for index, (lines, is_tail) in enumerate(segments):
            yield index, index == 0 and block in starts_in_quotes, is_tail, b"\n".join(
                lines
            )

    segments_df = _map_blocks(
        flagged_df,
        parse_block,
        "number long, is_head boolean, is_tail boolean, text binary",
    )
    segments_df = materialize(segments_df).withColumns(
        {"place": F.struct("block", "number"), "text": F.col("text").cast("string")}
    )
    is_partial = F.col("is_head") | F.col("is_tail")
    record_id = F.count_if(~F.col("is_head")).over(
        Window.partitionBy("file_path").orderBy("place")
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    reassembled_df = (
        segments_df.where(is_partial)
        .withColumn("begun", record_id)
        .groupBy("file_path", "begun")
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_segments, "\n").alias("text"),
        )
        .drop("begun")
    )
    records_df = reassembled_df.union(
        segments_df.where(~is_partial).select(reassembled_df.columns)
    )
    record = _strip_line_ending("text").alias("record")
    return records_df.select("file_path", "place", record).where(F.col("record") != "")


def assemble_unsplit_files(lines_df: DataFrame, max_line_breaks: int) -> DataFrame:
    """Return ``file_path``, ``header`` and ``record`` for each data record of single-block files.

    The header is the file's first non-empty record. ``lines_df`` has the same columns as in
    :func:`assemble_records` and is scanned only once.
    """

    def parse_block(block: Block, rows: Iterator[tuple]) -> Iterator[tuple]:
        path, offset = block
        if offset:
            raise ValueError(
                f"{path} was split; keep the block size that its read was planned for"
            )
        raw_records = (
            b"\n".join(lines)
            for lines, _ in _join_lines(rows, False, False, max_line_breaks)
        )
        records = (text for text in raw_records if text not in (b"", b"\r"))
        header = next(records, None)
        return ((header, record) for record in records)

    records_df = _map_blocks(
        _flag_quotes(lines_df), parse_block, "header binary, record binary"
    ).drop("block")
    return records_df.withColumns(
        {name: _strip_line_ending(name) for name in ("header", "record")}
    )


def _flag_quotes(lines_df: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines_df.select(
        "file_path",
        "block",
        line.rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        line.rlike(_CLOSING_QUOTE_PATTERN).alias("closes"),
        F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN).alias("reopens"),
        line.cast("binary"),
    )


def _strip_line_ending(col_name: str) -> Column:
    return F.regexp_replace(F.col(col_name).cast("string"), r"\r\z", "")


def _find_blocks_with_split_fields(
    flags_df: DataFrame, max_line_breaks: int
) -> tuple[set[Block], set[Block]]:
    """Return the blocks that start inside a quoted field and the blocks that end inside one.

    Collects one small row per block, which is less than the driver already holds to plan the scan.
    """

    def summarize_block(_: Block, rows: Iterator[tuple]) -> Iterator[tuple]:
        # ``in_quotes`` tracks the state for a block starting outside and inside quotes, in that
        # order. Only a line with a closing quote can change it.
        leading_lines, trailing_lines, in_quotes = None, 0, (False, True)
        for opens, closes, reopens in rows:
            if closes:
                leading_lines = (
                    trailing_lines if leading_lines is None else leading_lines
                )
                in_quotes = tuple(
                    reopens if was_open and trailing_lines < max_line_breaks else opens
                    for was_open in in_quotes
                )
            trailing_lines = 0 if closes else trailing_lines + 1
        yield leading_lines, trailing_lines, in_quotes

    summaries_df = _map_blocks(
        flags_df, summarize_block, "lead long, quiet long, inside array<boolean>"
    )
    starts_in_quotes, ends_in_quotes = set(), set()
    for _, blocks in groupby(sorted(summaries_df.collect()), itemgetter(0)):
        pending_blocks, pending_line_count = [], 0
        for path, offset, leading_lines, trailing_lines, in_quotes in blocks:
            block = (path, offset)
            if leading_lines is None:
                pending_blocks += [block] if pending_blocks else []
                pending_line_count += trailing_lines
                continue
            closes_field = (
                bool(pending_blocks)
                and pending_line_count + leading_lines < max_line_breaks
            )
            if closes_field:
                ends_in_quotes.update(pending_blocks)
                starts_in_quotes.update([*pending_blocks[1:], block])
            pending_blocks = [block] if in_quotes[closes_field] else []
            pending_line_count = trailing_lines
    return starts_in_quotes, ends_in_quotes


def _join_lines(
    rows: Iterator[tuple], in_quotes: bool, ends_in_quotes: bool, max_line_breaks: int
) -> Iterator[tuple[list[bytes], bool]]:
    """Yield the lines of each record in a block, and whether it continues in the next block."""
    record_lines, pending_lines = [], []

    def split_unclosed_record() -> list[tuple[list[bytes], bool]]:
        return [(record_lines, False), *(([line], False) for line in pending_lines)]

    for opens, closes, reopens, line in rows:
        pending_lines.append(line)
        if closes or not in_quotes:
            record_lines += pending_lines
            pending_lines, in_quotes = [], reopens if in_quotes else opens
            if not in_quotes:
                yield record_lines, False
                record_lines = []
        elif len(pending_lines) == max_line_breaks:
            yield from split_unclosed_record()
            record_lines, pending_lines, in_quotes = [], [], False
    if in_quotes:
        yield from (
            [(record_lines + pending_lines, True)]
            if ends_in_quotes
            else split_unclosed_record()
        )


def _map_blocks(lines_df: DataFrame, func, output_ddl: str) -> DataFrame:
    """Apply ``func`` to each block's rows, which a scan returns contiguously and in order."""
    schema = StructType.fromDDL(f"file_path string, block long, {output_ddl}")
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            (*block, *result)
            for block, block_rows in groupby(rows, itemgetter(0, 1))
            for result in func(block, (row[2:] for row in block_rows))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return lines_df.mapInArrow(process_batches, schema)
