"""Versioned Parquet tables with atomic commits.

Each version is an immutable folder that is committed by a marker file in ``_commits``, so a
failure at any point leaves the last committed state readable. A version holds inserted and
updated rows, and may supersede the most recent versions or all of them. A single writer is
assumed. Nothing is deleted: superseded versions can be left to the storage retention policy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from marquee.operators.joins import null_safe_join, bloom_prefilter
from marquee.operators.ranking import best_per_key
from marquee.sources import files

# Above this many live versions, an upsert compacts the latest ones to limit read amplification.
COMPACTION_THRESHOLD = 32

_SNAPSHOT = "whole"

# Tables with lookup columns are sorted by hash bucket so that scans can skip row groups. A lookup
# of more than _MAX_LISTED_BUCKETS buckets would hit most row groups, so it uses a full scan.
_BUCKETS = 2**20
_MAX_LISTED_BUCKETS = 2**14
_ROW_GROUP_BYTES = 2**20


class VersionedTable:
    """A table with the DDL ``schema`` and, if ``keys`` are given, one row per key.

    Reads accept ``before`` to time travel to the state preceding a version. A job that updates
    several tables uses this to retry an interrupted update from the same state.
    ``found_by`` lists columns that every :meth:`lookup` must include, which enables data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        found_by: Sequence[str] = (),
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.path = path
        self.keys = list(keys)
        self._spark = spark
        self._file_schema = StructType.fromDDL(schema).add("_version", LongType())
        self._found_by = list(found_by)
        self._compact_after = compact_after
        self._own_commits: dict[int, str] | None = None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self._commits(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows."""
        return self._current(self._live_versions(before))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows that match a row of ``keys_df`` on all of its columns.

        Those columns must be immutable for each key, as rows are filtered before deduplication.
        """
        folders = self._live_versions(before)
        bucket_filter = self._in_buckets_of(keys_df) if folders else None
        candidates_df = self._scan(folders, bucket_filter)
        if folders and self._found_by and bucket_filter is None:
            candidates_df = bloom_prefilter(candidates_df, keys_df)
        matched_df = null_safe_join(candidates_df, keys_df, keys_df.columns, "semi")
        return self._newest(matched_df, len(folders)).drop("_version")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, self.next_version() if version is None else version, since=0)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert rows, replacing existing rows with the same key. Keys in ``df`` must be unique."""
        version = self.next_version() if version is None else version
        folders = self._live_versions(version)
        since = version
        if len(folders) > self._compact_after:
            folders = self._worth_merging(folders)
            existing_df = self._current(folders)
            since = _parse_version_range(folders[0])[0]
            if self.keys:
                existing_df = null_safe_join(existing_df, df, self.keys, "anti")
            df = existing_df.unionByName(df.select(*existing_df.columns))
        self._commit(df, version, since)

    def _worth_merging(self, folders: list[str]) -> list[str]:
        """Select versions to compact, starting at the oldest no larger than all later ones combined.

        A row is therefore rewritten only when the data it is stored with has doubled in size.
        """
        sizes = [
            files.get_folder_size(self._spark, f"{self.path}/{folder}")
            for folder in folders
        ]
        start_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return folders[next(start_indices, -1) :]

    def _commit(self, df: DataFrame, version: int, since: int) -> None:
        """Write and commit a version that supersedes all versions from ``since`` onward."""
        commits = self._commits()
        attempt = int(commits[version].split("-")[1]) + 1 if version in commits else 0
        folder = f"{version:012d}-{attempt:04d}-{since or _SNAPSHOT}"
        typed_cols = [
            F.col(field.name).cast(field.dataType) for field in self._file_schema
        ]
        df = df.withColumn("_version", F.lit(version)).select(*typed_cols)
        options = {}
        if self._found_by:
            df = df.withColumn("_bucket", self._bucket()).sort("_bucket", *df.columns)
            options = {"parquet.block.size": _ROW_GROUP_BYTES}
        df.write.options(**options).parquet(f"{self.path}/{folder}", mode="overwrite")
        # A single writer can cache its commits instead of listing them. Invalidate the cache first
        # in case this commit fails partway.
        self._own_commits = None
        files.touch(self._spark, f"{self.path}/_commits/{folder}")
        self._own_commits = dict(sorted({**commits, version: folder}.items()))

    def _commits(self) -> dict[int, str]:
        """Map each committed version to the folder name of its latest attempt."""
        if self._own_commits is not None:
            return self._own_commits
        markers = files.list_folder(self._spark, f"{self.path}/_commits")
        return {_parse_version_range(marker)[1]: marker for marker in markers}

    def _live_versions(self, before: int | None) -> list[str]:
        """Return the folder names of the versions that have not been superseded."""
        folders = []
        for version, folder in self._commits().items():
            if before is None or version < before:
                while (
                    folders
                    and _parse_version_range(folders[-1])[1]
                    >= _parse_version_range(folder)[0]
                ):
                    folders.pop()
                folders.append(folder)
        return folders

    def _current(self, folders: Sequence[str]) -> DataFrame:
        if not self.keys or len(folders) < 2:
            return self._scan(folders).drop("_version")
        # Rank only the later changes; the large base version just needs an anti join.
        changes_df = self._scan(folders[1:])
        unchanged_df = null_safe_join(
            self._scan(folders[:1]), changes_df.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(
            self._newest(changes_df, len(folders) - 1)
        ).drop("_version")

    def _bucket(self) -> Column:
        typed_cols = (
            F.col(name).cast(self._file_schema[name].dataType)
            for name in self._found_by
        )
        return F.pmod(F.hash(*typed_cols), F.lit(_BUCKETS))

    def _in_buckets_of(self, keys_df: DataFrame) -> str | None:
        if not self._found_by:
            return None
        buckets = (
            keys_df.select(self._bucket()).distinct().take(_MAX_LISTED_BUCKETS + 1)
        )
        if len(buckets) > _MAX_LISTED_BUCKETS:
            return None
        in_list = ", ".join(str(row[0]) for row in buckets) or "NULL"
        # Versions that were written without ``found_by`` have no buckets.
        return f"_bucket IN ({in_list}) OR _bucket IS NULL"

    def _scan(
        self, folders: Sequence[str], bucket_filter: str | None = None
    ) -> DataFrame:
        if not folders:
            # The limit lets the optimizer see that the table is empty.
            return self._spark.createDataFrame([], self._file_schema).limit(0)
        schema = StructType([*self._file_schema]).add("_bucket", IntegerType())
        df = self._spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
        return df.filter(bucket_filter or "true").drop("_bucket")

    def _newest(self, df: DataFrame, num_versions: int) -> DataFrame:
        if not self.keys or num_versions < 2:
            return df
        return best_per_key(df, self.keys, [F.desc("_version")])


def _parse_version_range(folder: str) -> tuple[int, int]:
    """Parse a folder name into the first and last version that it covers."""
    version, _, since = folder.split("-")
    return 0 if since == _SNAPSHOT else int(since if since.isdigit() else version), int(
        version
    )
