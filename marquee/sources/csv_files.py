"""Read and write CSV directories with a common header: UTF-8, doubled quotes, quoted newlines."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.sources import files

# Spark's defaults escape quotes with a backslash and trim values, which corrupts text.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_types: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that all have the same columns in the same order.

    Columns are strings unless ``schema`` is given or ``infer_types`` enables schema inference,
    which costs an extra pass. Disable ``multi_line`` when no value contains a line break, so that
    Spark can split large files. For files whose headers differ, see :mod:`marquee.sources.exports`.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=infer_types,
        multiLine=multi_line,
        **_CSV_OPTIONS,
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output. Setting ``lineSep`` preserves carriage returns in values."""
    return spark.read.csv(
        path, schema=schema, multiLine=True, lineSep="\n", **_CSV_OPTIONS
    )


def read_header_schema(spark: SparkSession, path: str) -> StructType | None:
    """Build an all-string schema from the header of :func:`write_csv` output, without a Spark job.

    Returns ``None`` if there is no uncompressed CSV part file or the header is missing.
    """
    part_files = (
        name for name in files.list_folder(spark, path) if name.startswith("part-")
    )
    file_name = next((name for name in part_files if name.endswith(".csv")), None)
    if file_name is None:
        return None
    with files.text_lines(spark, f"{path}/{file_name}") as lines:
        header = next(csv.reader(lines), None)
    return (
        StructType([StructField(column, StringType()) for column in header])
        if header
        else None
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a directory with CSV. Row order is preserved across part files sorted by name.

    ``single_file`` writes every row in a single task, so it suits small results. Upstream
    stages still run in parallel.
    """
    if single_file:
        # coalesce(1) would collapse the upstream stage into one task and may reorder partitions.
        indexed_df = df.withColumn("_position", F.monotonically_increasing_id())
        df = (
            indexed_df.repartition(1)
            .sortWithinPartitions("_position")
            .drop("_position")
        )
    df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)
