"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marquee.session import is_local
from marquee.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_working_tables: ContextVar[list["ScratchTable"]] = ContextVar("working_tables")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="marquee-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/marquee/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the checkpoint folder, deleted on application exit."""
    folder = new_scratch_path(spark, prefix)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


class ScratchTable:
    """A DataFrame materialized to a temporary Parquet folder, which truncates its lineage.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size
    statistics. The folder is deleted by :meth:`discard` or on application exit.
    """

    def __init__(self, rows: DataFrame, compression: str | None = None):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._path = create_scratch_folder(self._spark, "scratch")
        rows.write.parquet(self._path, mode="append", compression=compression)
        self.rows = self.read(self._spark)
        _working_tables.get([]).append(self)

    @classmethod
    def result_of(cls, build_df: Callable[[], DataFrame]) -> "ScratchTable":
        """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
        created_tables, result = [], None
        token = _working_tables.set(created_tables)
        try:
            result = cls(build_df())
            return result
        finally:
            _working_tables.reset(token)
            for table in created_tables:
                if table is not result:
                    table.discard()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table using the given session."""
        return spark.read.schema(self._schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the table's files early. Plans that read the table can no longer run."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse. Row order is not preserved."""
    return ScratchTable(rows, compression).rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse, preserving row order and partitioning."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()
