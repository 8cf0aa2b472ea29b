"""Command-line interface for running the report job, a single query or a streaming job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marquee.jobs.reports import run_report_job, summarize_reports
from marquee.plans.listings import clean_listings
from marquee.queries import discover_queries
from marquee.session import build_session
from marquee.sources.csv_files import write_csv
from marquee.sources.tables import write_table
from marquee.streaming import ingest, network, reports, trending

_STREAMS = {
    "exports": ingest.ExportIngest,
    "scrapes": ingest.ScrapeIngest,
    "new-works": ingest.NewWorks,
    "certificates": reports.CertificateRatings,
    "trends": reports.TypeTrends,
    "charts": reports.GenreRankings,
    "daily-words": reports.DailyTitleWords,
    "gems": reports.HiddenGemChanges,
    "collaborations": network.Collaborations,
    "trending": trending.TrendingWorks,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, defaulting to the process's command-line arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "stream"
        and options.name == "new-works"
        and not options.catalogue
    ):
        parser.error("the stream new-works needs --catalogue")
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
    else:
        options.run(
            build_session(f"marquee {options.command}", dict(options.conf)), options
        )


def _run_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    run_report_job(
        spark, options.input, options.output, options.resume, options.single_files
    )
    summarize_reports(spark, options.output).show(truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](spark, options.data)
    if options.parquet:
        write_table(result, options.parquet)
    elif options.csv:
        write_csv(result, options.csv, options.single_file)
    else:
        result.show(truncate=60)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.name == "new-works":
        listings = clean_listings(spark.read.parquet(options.catalogue))
        job = ingest.NewWorks(spark, options.folder, listings)
    else:
        job = _STREAMS[options.name](spark, options.folder)
    job.run(options.inbox, options.every)
    job.result().show(truncate=60)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marquee", description="Analytics for film and TV listings."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all queries")

    reports_parser = subparsers.add_parser(
        "reports", help="write the ten standard reports"
    )
    reports_parser.add_argument("input", help="a CSV export, or a folder of them")
    reports_parser.add_argument("output", help="the folder that receives the reports")
    reports_parser.add_argument(
        "--resume", action="store_true", help="finish an interrupted run"
    )
    reports_parser.add_argument(
        "--single-files", action="store_true", help="one file even for large outputs"
    )
    reports_parser.set_defaults(run=_run_reports)

    query_parser = subparsers.add_parser(
        "query", help="run one query and show or save its result"
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "data", help="the folder that holds catalogue.parquet and the other tables"
    )
    output_group = query_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="overwrite this folder with Parquet"
    )
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="overwrite this folder with CSV"
    )
    query_parser.add_argument(
        "--single-file", action="store_true", help="write the CSV as one file"
    )
    query_parser.set_defaults(run=_run_query)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current from arriving files"
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "inbox", help="the watched folder: CSV for exports, else Parquet scrapes"
    )
    stream_parser.add_argument(
        "folder", help="the folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream_parser.add_argument(
        "--catalogue", help="the raw Parquet catalogue, for new-works"
    )
    stream_parser.set_defaults(run=_run_stream)
    return parser
