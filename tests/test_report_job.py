"""Tests for the report job's output directories, row ordering and reruns."""

import csv
from pathlib import Path

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from marquee.cli import main
from marquee.jobs.reports import OUTPUTS, summarize_reports, write_reports
from marquee.jobs.reports_sql import build_output_summary_sql
from marquee.plans.listings import clean_listings
from marquee.schema import CATALOGUE_SCHEMA
from marquee.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.faults import stopping_at
from tests.samples import format_csv, make_df, make_listing, read_parquet
from tests.task_log import logged_tasks


def records(output_dir, task):
    rows = []
    for path in sorted(Path(output_dir).glob(f"task{task}_*/*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture(scope="module")
def written(spark, small_dir, tmp_path_factory):
    job_dir = tmp_path_factory.mktemp("job")
    rows = [row.values() for row in read_parquet(small_dir, "catalogue")]
    (job_dir / "export.csv").write_text(
        format_csv(CATALOGUE_SCHEMA.names, rows), encoding="utf-8"
    )
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )
    paths = [str(job_dir / "export.csv"), str(job_dir / "out")]
    main(["--conf", timezone_conf, "reports", *paths, "--single-files"])
    return job_dir / "out"


def test_each_output_is_a_single_file(written):
    assert sorted(path.parent.name for path in written.glob("*/*.csv")) == sorted(
        output.name for output in OUTPUTS
    )


@pytest.mark.parametrize(
    ("task", "order"),
    [
        (2, lambda row: (row["genre"], int(row["rank"]))),
        (3, lambda row: -int(row["collaboration_count"])),
        (4, lambda row: (-float(row["rating"]), -int(row["votes"]))),
        (5, lambda row: -int(row["word_frequency"])),
        (6, lambda row: -float(row["rating_stddev"])),
        (7, lambda row: -float(row["certificate_avg_rating"])),
        (8, lambda row: row["type"]),
        (10, lambda row: (int(row["year"]), row["type"])),
    ],
)
def test_rows_are_written_in_order(written, task, order):
    sort_keys = [order(row) for row in records(written, task)]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)


def test_outputs_are_mutually_consistent(written):
    assert records(written, 7) == records(written, 9)
    top_ratings = {
        row["genre"]: row["rating"] for row in records(written, 2) if row["rank"] == "1"
    }
    eligible_genres = {
        row["genre"] for row in records(written, 2) if row["rank"] == "6"
    }
    max_ratings = {row["genre"]: row["max_rating"] for row in records(written, 6)}
    assert max_ratings == {genre: top_ratings[genre] for genre in eligible_genres}
    for summary in records(written, 8):
        yearly_rows = [
            row for row in records(written, 10) if row["type"] == summary["type"]
        ]
        assert (
            0 < sum(int(row["count"]) for row in yearly_rows) <= int(summary["count"])
        )


def test_resume_rewrites_only_incomplete_and_stale_outputs(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    write_reports(make_df(spark, []), output_dir)
    assert {row[1:] for row in summarize_reports(spark, output_dir).collect()} == {
        (0, 0, 1)
    }

    # The failure leaves task 8 without its completion marker and task 10 with the previous run's empty output.
    catalogue_df = read_table(spark, odd_dir, "catalogue")
    with stopping_at("task8"):
        write_reports(catalogue_df, output_dir)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("task*/*.csv")
    }
    write_reports(catalogue_df, output_dir, resume=True)
    mtimes_after = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("task*/*.csv")
    }

    rewritten_outputs = {"task8_tv_vs_movies_summary", "task10_tv_vs_movies_trends"}
    assert {
        path.parent.name for path, _ in mtimes_before.items() ^ mtimes_after.items()
    } == rewritten_outputs
    summary_df = summarize_reports(spark, output_dir).checkpoint()
    assert {
        row.output_name for row in summary_df.collect() if row.written_in_run == 2
    } == rewritten_outputs
    assert_matches_sql(
        summary_df.drop("written_in_run"),
        build_output_summary_sql("catalogue"),
        odd_dir,
    )


def test_resume_rewrites_all_outputs_when_input_changes(spark, odd_dir, tmp_path):
    catalogue_df = read_table(spark, odd_dir, "catalogue")
    write_reports(catalogue_df.filter("rating > 5"), str(tmp_path), outputs=OUTPUTS[:2])
    write_reports(catalogue_df, str(tmp_path), resume=True)
    summary_df = summarize_reports(spark, str(tmp_path)).drop("written_in_run")
    assert_matches_sql(summary_df, build_output_summary_sql("catalogue"), odd_dir)


def test_checksum_and_hidden_gems_sort_add_no_extra_scans(spark, small_dir, tmp_path):
    catalogue_df = read_table(spark, small_dir, "catalogue")
    with logged_tasks(spark, tmp_path) as log:
        write_reports(catalogue_df, str(tmp_path / "out"), outputs=OUTPUTS[3:4])
    assert records(tmp_path / "out", 4)
    assert log.scanned <= 2 * catalogue_df.count()


def test_summary_does_not_scan_data_to_infer_schema(spark, written, tmp_path):
    with logged_tasks(spark, tmp_path) as log:
        summary_df = summarize_reports(spark, str(written))
    assert log.scanned == 0
    row_counts = {row.output_name: row.row_count for row in summary_df.collect()}
    assert row_counts == {
        output.name: len(records(written, task))
        for task, output in enumerate(OUTPUTS, 1)
    }


@pytest.mark.parametrize("titles", [[], [None, "", "Twice", "Twice"]])
def test_checksum_covers_null_empty_and_duplicate_rows(spark, tmp_path, titles):
    raw_df = make_df(spark, [make_listing(title) for title in titles])
    write_reports(raw_df, str(tmp_path), outputs=[])
    write_reports(raw_df.repartition(3), str(tmp_path), resume=True, outputs=[])
    cleaned_df = clean_listings(raw_df)
    hashes = cleaned_df.select(
        F.xxhash64("*", *map(F.isnull, cleaned_df.columns))
    ).collect()
    digest = f"{sum(value for (value,) in hashes) % 2**64:016x}"
    markers = {path.name for path in tmp_path.glob("_runs/[0-9]*")}
    assert markers == {f"1.fresh.{digest}", f"2.resumed.{digest}"}


def test_fully_filtered_input_is_treated_as_empty_catalogue(spark, small_dir, tmp_path):
    catalogue_df = read_table(spark, small_dir, "catalogue")
    for empty_df in (
        catalogue_df.filter("false"),
        catalogue_df.filter("rating > 99").distinct(),
    ):
        write_reports(empty_df, str(tmp_path), resume=True, outputs=OUTPUTS[:1])
    assert (tmp_path / "_runs" / f"2.resumed.{0:016x}").exists() and not records(
        tmp_path, 1
    )


def test_ml_models_work_in_same_session_after_writing_reports(spark, written):
    features_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        spark.range(9)
    )
    model = LinearRegression(labelCol="id").fit(features_df)
    assert len(model.transform(features_df).collect()) == 9
