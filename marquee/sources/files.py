"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of a folder, including its subfolders."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str) -> int | None:
    """Return the row group count from a Parquet file's footer, or ``None`` for a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


@contextmanager
def text_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Yield a lazy iterator over the lines of an uncompressed UTF-8 file, without line endings."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    with closing(fs.open(hadoop_path)) as stream:
        reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        yield iter(reader.readLine, None)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so a partial write is impossible."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()
