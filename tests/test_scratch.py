"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from unittest import mock

import pytest

from marquee.sources import files
from marquee.sources.scratch import ScratchTable, get_checkpoint_folder


def make_session_without_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    table = ScratchTable(spark.range(3).coalesce(1))
    path = Path(table.rows.inputFiles()[0].removeprefix("file://"))
    assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    table.discard()
    assert not path.parent.exists() and path.parent.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_session_without_checkpoint_dir(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = make_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialized_result_survives_intermediate_table_cleanup(spark):
    existing_df = ScratchTable(spark.range(3)).rows
    intermediate_files = []

    def compute_result():
        doubled_df = ScratchTable(existing_df.union(existing_df)).rows
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df

    assert (
        ScratchTable.result_of(compute_result).rows.count() == 6
        and existing_df.count() == 3
    )
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
