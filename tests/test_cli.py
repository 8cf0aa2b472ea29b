"""Test the command-line interface."""

import pytest

from marquee import cli
from marquee.queries import discover_queries
from marquee.schema import SCRAPE_FEED_SCHEMA
from tests.samples import make_edge_case_scrapes, write_parquet


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_parquet(spark, small_dir, tmp_path):
    cli.main(
        ["query", "rating_correlations", small_dir, "--parquet", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_stream_processes_input_directory(tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    write_parquet(
        make_edge_case_scrapes(50, 10),
        SCRAPE_FEED_SCHEMA,
        tmp_path / "inbox" / "0.parquet",
    )
    cli.main(["stream", "certificates", str(tmp_path / "inbox"), str(tmp_path / "job")])
    assert "TV-MA" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [["query", "no_such_query", "data"], ["stream", "new-works", "inbox", "folder"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
