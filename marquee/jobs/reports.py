"""The report job: clean a catalogue once and write the ten standard CSV outputs.

Every run writes a numbered marker to ``<output_dir>/_runs`` and adds a completion marker with that
number to each output it finishes. A resumed run uses these to distinguish completed outputs from
partial writes, and from complete but stale outputs of an earlier generation. The run marker also
includes a checksum of the cleaned rows, so outputs from different inputs are never mixed.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.concurrency import side_by_side
from marquee.plans import reports
from marquee.plans.listings import clean_listings, movie_figures, work_figures
from marquee.session import observe_in_cloned_session
from marquee.sources import files
from marquee.sources.csv_files import read_csv, write_csv, read_header_schema
from marquee.sources.exports import read_exports, unpack_exports
from marquee.sources.scratch import (
    ScratchTable,
    checkpoint,
    new_scratch_path,
    create_scratch_folder,
)
from marquee.sources.tables import read_table

Step = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _materialize_hidden_gems(listings: DataFrame) -> DataFrame:
    """Checkpoint the few hidden gems so the downstream sort does not scan all listings twice."""
    return checkpoint(reports.filter_hidden_gems(listings))


@dataclass(frozen=True)
class Output:
    """An output folder of the job, containing ``finish(stage(listings))``.

    Outputs with the same ``stage`` share one computation of it. ``checked`` names the column
    summed for the control total. ``grows`` outputs scale with the input and may span several files.
    """

    name: str
    checked: str
    stage: Step = _identity
    finish: Step = _identity
    grows: bool = False


OUTPUTS = (
    Output("task1_cleaned_data", "votes", grows=True),
    Output(
        "task2_top_rated_by_genre", "votes", movie_figures, reports.top_rated_by_genre
    ),
    Output(
        "task3_actor_collaboration_network",
        "collaboration_count",
        reports.actor_collaborations,
        grows=True,
    ),
    Output(
        "task4_hidden_gems",
        "votes",
        _materialize_hidden_gems,
        reports.hidden_gems,
        grows=True,
    ),
    Output("task5_word_frequency", "word_frequency", reports.title_word_frequency),
    Output(
        "task6_genre_diversity",
        "movie_count",
        movie_figures,
        reports.genre_rating_diversity,
    ),
    Output(
        "task7_certification_rating",
        "movies_certificate_count",
        reports.certificate_ratings,
    ),
    Output(
        "task8_tv_vs_movies_summary", "total_votes", work_figures, reports.type_summary
    ),
    Output(
        "task9_certification_rating",
        "movies_certificate_count",
        reports.certificate_ratings,
    ),
    Output(
        "task10_tv_vs_movies_trends", "total_votes", work_figures, reports.type_trends
    ),
)


class _RunLog:
    """Run history of an output folder. A *generation* is a fresh run plus those that resume it."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir
        markers = [
            name.split(".") for name in files.list_folder(spark, f"{output_dir}/_runs")
        ]
        runs = [
            (int(run_id), kind, "".join(digest)) for run_id, kind, *digest in markers
        ]
        self._last = max((run_id for run_id, _, _ in runs), default=0)
        fresh_runs = (
            (run_id, digest) for run_id, kind, digest in runs if kind == "fresh"
        )
        self._edition, self._digest = max(fresh_runs, default=(0, None))

    def begin(self, resume: bool, digest: str) -> None:
        self._last += 1
        if not resume or digest != self._digest:
            self._edition = self._last
        kind = "fresh" if self._edition == self._last else "resumed"
        files.touch(
            self._spark, f"{self._output_dir}/_runs/{self._last}.{kind}.{digest}"
        )

    def stamp(self, output: Output) -> None:
        files.touch(self._spark, self._stamp_path(output, self._last))

    def written_in(self, output: Output) -> int | None:
        """Return the 1-based run of the latest generation that completed the output, if any."""
        for run_id in range(self._edition, self._last + 1):
            if files.exists(self._spark, self._stamp_path(output, run_id)):
                return run_id - self._edition + 1
        return None

    def _stamp_path(self, output: Output, run_id: int) -> str:
        return f"{self._output_dir}/{output.name}/_COMPLETE_IN_RUN_{run_id}"


def run_report_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    resume: bool = False,
    single_files: bool = False,
) -> None:
    """Write all reports for a CSV export, or a folder of them. See :func:`write_reports`."""
    write_reports(read_exports(spark, input_path), output_dir, resume, single_files)


def write_reports(
    raw_df: DataFrame,
    output_dir: str,
    resume: bool = False,
    single_files: bool = False,
    outputs: Sequence[Output] = OUTPUTS,
) -> None:
    """Write the reports for a raw catalogue, overwriting existing ones.

    With ``resume``, outputs completed by the interrupted run are skipped, unless the catalogue
    has changed since, in which case all outputs are rewritten.
    ``single_files`` forces one file per output, even for those that scale with the catalogue.
    """
    spark = raw_df.sparkSession
    cleaned, digest = _materialize_with_checksum(clean_listings(raw_df))
    run_log = _RunLog(spark, output_dir)
    run_log.begin(resume, digest)
    pending_by_stage = defaultdict(list)
    for output in outputs:
        if run_log.written_in(output) is None:
            pending_by_stage[output.stage].append(output)

    def write_stage(stage: Step) -> None:
        stage_df = stage(cleaned.rows)
        if len(pending_by_stage[stage]) > 1:
            stage_df = checkpoint(stage_df)
        for output in pending_by_stage[stage]:
            folder = f"{output_dir}/{output.name}"
            write_csv(output.finish(stage_df), folder, single_files or not output.grows)
            run_log.stamp(output)

    side_by_side(spark, *(partial(write_stage, stage) for stage in pending_by_stage))
    cleaned.discard()


def _materialize_with_checksum(rows: DataFrame) -> tuple[ScratchTable, str]:
    """Materialize rows and compute an order-independent checksum in the same pass."""
    # xxhash64 ignores nulls, so hash a null flag for each column too.
    null_flags = (rows[name].isNull() for name in rows.columns)
    hashes = F.xxhash64("*", *null_flags).cast("decimal(38)")
    metrics = Observation()
    table = ScratchTable(
        observe_in_cloned_session(rows, metrics, F.sum(hashes).alias("checksum"))
    )
    return table, f"{int(metrics.get['checksum'] or 0) % 2**64:016x}"


def summarize_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each output and return its ``row_count``, ``check_total`` and ``written_in_run``."""
    run_log = _RunLog(spark, output_dir)

    def read_check_column(output: Output) -> DataFrame:
        folder = f"{output_dir}/{output.name}"
        schema = (
            read_header_schema(spark, folder) if run_log.written_in(output) else None
        )
        return read_csv(spark, folder, schema).select(
            F.lit(output.name).alias("output_name"),
            F.col(output.checked).cast("bigint").alias("value"),
        )

    check_dfs = side_by_side(
        spark, *(partial(read_check_column, output) for output in OUTPUTS)
    )
    totals = (
        reduce(lambda acc, df: acc.union(df), check_dfs)
        .groupBy("output_name")
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("check_total"))
    )
    runs = {
        "output_name": [output.name for output in OUTPUTS],
        "written_in_run": pa.array(map(run_log.written_in, OUTPUTS), pa.int32()),
    }
    summary = totals.join(spark.createDataFrame(pa.table(runs)), "output_name", "right")
    return summary.fillna(0, ["row_count", "check_total"])


def query_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived CSV exports, write all ten reports and summarize the outputs."""
    exports_dir = create_scratch_folder(spark, "exports")
    output_dir = output_dir or new_scratch_path(spark, "reports")
    unpack_exports(
        read_table(spark, data_dir, "export_files", spread=True), exports_dir
    )
    run_report_job(spark, exports_dir, output_dir)
    return summarize_reports(spark, output_dir).drop("written_in_run")
