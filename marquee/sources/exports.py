"""Read CSV exports of listings, where each file has its own header.

Exports need per-file column order, per-record field counts and parallel reads of multiline
files, none of which Spark's CSV reader supports. They are therefore read as text and split into
*records*: rows with the file's ``header`` and the raw ``record``.

A quote starts a quoted field only at the start of the field, and only if it has a closing quote.
Any other quote is literal text, so an unmatched quote never drops records. The parsed output does
not depend on file size or compression.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import parse_decimal
from marquee.operators.joins import join_group_aggregates
from marquee.schema import CATALOGUE_SCHEMA
from marquee.session import get_split_size_bounds, get_file_listing_settings, overridden
from marquee.sources.csv_files import read_csv, write_csv
from marquee.sources.record_blocks import assemble_records, assemble_unsplit_files
from marquee.sources.scratch import create_scratch_folder

# Uncompressed files up to this size are parsed by one task, in a single pass.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

# A quote that is still open after this many line breaks is treated as literal text.
MAX_FIELD_LINE_BREAKS = 100_000

_BYTE_ORDER_MARK = r"\x{FEFF}"
_COMPRESSED_FILE_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

# The quantifiers are possessive, so matching never backtracks or grows the stack.
_QUOTED_LINE_PATTERN = r'(?:[^"\n]++|"")*+'
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'

# Keep file split boundaries independent of the number of active executors.
_FIXED_SPLIT_SETTINGS = {"spark.sql.files.minPartitionNum": "1"}


def read_exports(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read a CSV export, or a folder of them, as a raw catalogue.

    Compression is detected from the file extension. Fields are mapped by name using each file's
    header. Unknown columns and extra fields are dropped. Missing fields, empty fields and ratings
    that are not plain decimals become null. With ``infer_types``, Spark infers the column types
    from the data instead.
    """
    fields_df = map_fields_by_header(read_records(spark, [path])).select(
        *CATALOGUE_SCHEMA.names
    )
    if not infer_types:
        return cast_to_catalogue_schema(fields_df)
    staging_path = create_scratch_folder(spark, "aligned-exports")
    write_csv(fields_df, staging_path)
    return read_csv(spark, staging_path, infer_types=True)


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    max_line_breaks: int = MAX_FIELD_LINE_BREAKS,
) -> DataFrame:
    """Return ``file_path``, ``header`` and ``record`` for every data record under ``paths``."""
    parallelism = spark.sparkContext.defaultParallelism
    min_split_bytes, max_split_bytes = get_split_size_bounds(spark)
    file_path = F.col("_metadata.file_path").alias("file_path")
    file_name = F.col("_metadata.file_name")
    file_size = F.col("_metadata.file_size")
    is_uncompressed = ~file_name.rlike(_COMPRESSED_FILE_PATTERN)
    read_mode = (
        F.when(is_uncompressed & (file_size <= max_whole_file_bytes), "whole")
        .when(
            ~is_uncompressed
            & (file_name.endswith(".gz") | (file_size <= min_split_bytes)),
            "unsplit",
        )
        .otherwise("split")
    )
    with overridden(spark, get_file_listing_settings(spark)):
        files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
        sizes = files_df.select(
            read_mode.alias("kind"),
            F.least(file_size, F.lit(max_split_bytes)).alias("size"),
        )
        sizes = sizes.coalesce(parallelism).groupBy("kind")
        max_bytes_by_mode = dict(sizes.agg(F.count("*") * F.max("size")).collect())
        if max_bytes_by_mode.keys() - {"whole"}:
            lines_df = spark.read.text(
                list(paths), lineSep="\n", recursiveFileLookup=True
            )

    def select_lines(mode: str) -> DataFrame:
        block = F.col("_metadata.file_block_start").alias("block")
        return lines_df.filter(read_mode == mode).select(
            file_path, block, F.col("value").alias("line")
        )

    # Spark packs only a few files into a task, however small, which produces many small outputs.
    # Size each file as the largest in its read mode so that no task gets too many large files.
    def get_num_partitions(mode: str) -> int:
        return max(
            parallelism, math.ceil(max_bytes_by_mode.get(mode, 0) / max_split_bytes)
        )

    contents_df = files_df.filter(read_mode == "whole").select(
        file_path, F.col("content").cast("string")
    )
    records_df = split_records(contents_df, max_line_breaks).filter(
        F.col("record").isNotNull()
    )
    records_df = records_df.coalesce(get_num_partitions("whole"))
    if "unsplit" in max_bytes_by_mode:
        unsplit_df = assemble_unsplit_files(
            select_lines("unsplit").coalesce(get_num_partitions("unsplit")),
            max_line_breaks,
        )
        records_df = records_df.unionByName(
            unsplit_df.withColumn("header", _parse_header(F.col("header")))
        )
    if "split" in max_bytes_by_mode:
        with overridden(spark, _FIXED_SPLIT_SETTINGS):
            assembled_df = assemble_records(select_lines("split"), max_line_breaks)
        records_df = records_df.unionByName(_attach_headers(assembled_df))
    return records_df


def split_records(
    files_df: DataFrame, max_line_breaks: int = MAX_FIELD_LINE_BREAKS
) -> DataFrame:
    """Split each file's ``content`` into one row per ``record``, with the file's ``header``.

    A file with no data records produces one row with a null record.
    """
    quoted_pattern = (
        rf'"{_QUOTED_LINE_PATTERN}(?:\n{_QUOTED_LINE_PATTERN}){{0,{max_line_breaks}}}+"'
    )
    field_pattern = rf"(?:{quoted_pattern})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
    record_pattern = rf"(?:\A{_BYTE_ORDER_MARK})?+({field_pattern}(?:,{field_pattern})*+)\r?(?:\n|\z)"
    records = F.array_remove(F.regexp_extract_all("content", F.lit(record_pattern)), "")
    header = _parse_header(F.get("_records", 0))
    return (
        files_df.withColumn("_records", records)
        .withColumn("header", F.coalesce(header, F.array()))
        .withColumn(
            "record", F.explode_outer(F.slice("_records", F.lit(2), F.size("_records")))
        )
        .drop("content", "_records")
    )


def map_fields_by_header(records_df: DataFrame) -> DataFrame:
    """Add the catalogue columns as strings, along with each record's ``field_count``."""

    def get_field(name: str) -> Column:
        return _unquote(
            F.get("_fields", F.array_position("header", name).cast("int") - 1)
        )

    return (
        records_df.withColumn("_fields", _extract_raw_fields(F.col("record")))
        .withColumns({name: get_field(name) for name in CATALOGUE_SCHEMA.names})
        .withColumn("field_count", F.size("_fields"))
        .drop("_fields")
    )


def cast_to_catalogue_schema(fields_df: DataFrame) -> DataFrame:
    """Cast mapped fields to the raw catalogue schema, where only ``rating`` is not a string."""
    return fields_df.withColumn("rating", parse_decimal(F.col("rating")))


def unpack_exports(archive_df: DataFrame, folder: str, with_ids: bool = False) -> None:
    """Append the files of an export archive to a folder.

    ``with_ids`` partitions the output into ``file_id=<id>`` subfolders; see :func:`file_id`.
    """
    if with_ids:
        writer = archive_df.select("file_id", "content").write.partitionBy("file_id")
    else:
        writer = archive_df.select("content").write
    writer.option("maxRecordsPerFile", 1).mode("append").text(folder)


def file_id(file_path: Column) -> Column:
    """Extract the ID from a ``file_id=<id>`` folder, or else the last number in the file name."""
    # Paths are URL-encoded, so mask percent escapes to keep their digits out of the ID.
    file_path = F.regexp_replace(file_path, "%[0-9A-F]{2}", "_")
    id_from_folder = F.regexp_extract(file_path, r"/file_id=(-?[0-9]+)/[^/]*\z", 1)
    id_from_name = F.regexp_extract(file_path, r"([0-9]+)[^0-9/]*\z", 1)
    return (
        F.when(id_from_folder != "", id_from_folder)
        .otherwise(id_from_name)
        .try_cast("bigint")
    )


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.nullif(F.when(is_quoted, unescaped).otherwise(field), F.lit(""))


def _parse_header(header: Column) -> Column:
    return F.transform(_extract_raw_fields(header), _unquote)


def _attach_headers(records_df: DataFrame) -> DataFrame:
    headers_df = records_df.groupBy("file_path").agg(
        F.min("place").alias("header_place"),
        _parse_header(F.min_by("record", "place")).alias("header"),
        F.count("*").alias("records"),
    )
    return (
        join_group_aggregates(
            records_df, headers_df, ["file_path"], "records", spread_by=["place"]
        )
        .filter(F.col("place") > F.col("header_place"))
        .select("file_path", "header", "record")
    )
