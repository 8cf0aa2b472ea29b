"""Streaming jobs match the batch result regardless of arrival order or restarts."""

import random
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from marquee.plans.listings import read_listings
from marquee.schema import SCRAPE_FEED_SCHEMA
from marquee.streaming import ingest, network, reports, results_sql, trending
from tests.comparison import assert_matches_sql
from tests.faults import stopping_at
from tests.samples import read_parquet, write_parquet

EXPECTED_SQL_BY_JOB = {
    ingest.ScrapeIngest: results_sql.STREAM_CLEAN_INGEST,
    ingest.NewWorks: results_sql.STREAM_NEW_WORKS,
    reports.CertificateRatings: results_sql.STREAM_CERTIFICATE_RATINGS,
    reports.TypeTrends: results_sql.STREAM_TYPE_TRENDS,
    reports.GenreRankings: results_sql.STREAM_TOP_RATED_BY_GENRE,
    reports.DailyTitleWords: results_sql.STREAM_DAILY_TITLE_WORDS,
    reports.HiddenGemChanges: results_sql.STREAM_HIDDEN_GEMS,
    network.Collaborations: results_sql.STREAM_COLLABORATIONS,
}


def run_with_two_restarts(job, input_dir, files_per_batch):
    """Fail the second batch just before its commit, then just after, then run to completion."""
    for after_commit in (False, True):
        with stopping_at("table/_commits/000000000001", after_commit):
            job.run(str(input_dir), files_per_batch=files_per_batch)
        assert job.table.next_version() == 1 + after_commit
    job.run(str(input_dir), files_per_batch=files_per_batch)
    assert job.table.next_version() == 3


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB)
def test_out_of_order_feed_matches_batch_result_after_restarts(
    spark, odd_dir, tmp_path, kind
):
    scrapes = read_parquet(odd_dir, "scrape_feed")
    random.Random(9).shuffle(scrapes)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for part in range(3):
        write_parquet(
            scrapes[part::3], SCRAPE_FEED_SCHEMA, input_dir / f"{part}.parquet"
        )

    extra_args = [read_listings(spark, odd_dir)] if kind is ingest.NewWorks else []
    job = kind(spark, str(tmp_path / "job"), *extra_args)
    run_with_two_restarts(job, input_dir, 1)
    assert_matches_sql(job.result(), EXPECTED_SQL_BY_JOB[kind], odd_dir)


def test_trending_works_recovers_from_failures_and_evicts_finalized_windows(
    spark, medium_dir, tmp_path
):
    scrapes = sorted(
        read_parquet(medium_dir, "scrape_feed"), key=lambda row: row["received_at"]
    )
    input_dir = tmp_path / "inbox"
    batch_size = len(scrapes) // 3 + 1
    input_dir.mkdir()
    for part in range(3):
        write_parquet(
            scrapes[part * batch_size :][:batch_size],
            SCRAPE_FEED_SCHEMA,
            input_dir / f"{part}.parquet",
        )

    job = trending.TrendingWorks(spark, str(tmp_path / "job"))
    run_with_two_restarts(job, input_dir, 1)
    assert_matches_sql(job.result(), results_sql.STREAM_TRENDING_WORKS, medium_dir)
    days = [row.day for row in job.days.read().collect()]
    assert max(days) - min(days) <= timedelta(days=7)


def test_each_export_is_ingested_exactly_once(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file in read_parquet(odd_dir, "export_files"):
        path = input_dir / f"export [a] {{b}} %20 {file['file_id']}.csv"
        if file["file_id"] < 0:
            path = input_dir / f"file_id={file['file_id']}" / "export.csv"
            path.parent.mkdir()
        path.write_bytes(file["content"].encode())

    job = ingest.ExportIngest(spark, str(tmp_path / "job"))
    run_with_two_restarts(job, input_dir, 4)
    assert_matches_sql(job.result(), results_sql.STREAM_CSV_FOLDER, odd_dir)


def test_table_rejects_stream_with_missing_checkpoint(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{odd_dir}/scrape_feed.parquet", input_dir)
    ingest.ScrapeIngest(spark, str(tmp_path / "job")).run(str(input_dir))
    shutil.copytree(tmp_path / "job" / "table", tmp_path / "restored" / "table")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        ingest.ScrapeIngest(spark, str(tmp_path / "restored")).run(str(input_dir))
