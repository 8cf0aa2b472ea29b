"""Load CSV exports into a table, quarantining invalid records and recording per-file counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.concurrency import side_by_side
from marquee.functions.numbers import parse_decimal
from marquee.schema import CATALOGUE_SCHEMA, RATING_SCALE
from marquee.sources import exports
from marquee.sources.scratch import (
    ScratchTable,
    new_scratch_path,
    create_scratch_folder,
)
from marquee.sources.stored import VersionedTable
from marquee.sources.tables import read_table

ACCEPTED = "accepted"
VERDICTS = ("wrong_width", "bad_rating", "no_title", ACCEPTED)


def validate_records(archive: DataFrame) -> DataFrame:
    """Split each file's ``content`` into records and assign each the first matching ``verdict``.

    A record is rejected as ``wrong_width`` if its field count differs from the header's,
    ``bad_rating`` if its rating is present but not a plain decimal from 1 to 10, or ``no_title``
    if its title is null. A file without records produces one row with a null verdict.
    """
    rating = F.col("rating")
    is_valid_rating = F.coalesce(
        parse_decimal(rating).between(*RATING_SCALE), rating.isNull()
    )
    verdict = (
        F.when(F.col("record").isNull(), None)
        .when(F.col("field_count") != F.size("header"), "wrong_width")
        .when(~is_valid_rating, "bad_rating")
        .when(F.col("title").isNull(), "no_title")
        .otherwise(ACCEPTED)
    )
    missing_count = F.size(
        F.array_except(F.lit(CATALOGUE_SCHEMA.names), F.col("header"))
    )
    parsed_df = exports.map_fields_by_header(exports.split_records(archive))
    validated_df = parsed_df.withColumns(
        {"verdict": verdict, "missing_columns": missing_count}
    )
    return exports.cast_to_catalogue_schema(validated_df).drop("header", "field_count")


class ExportStore:
    """Versioned tables: accepted ``listings``, ``quarantine`` and a ``ledger`` of loaded files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.listings = VersionedTable(
            spark, f"{folder}/listings", CATALOGUE_SCHEMA.toDDL()
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            "file_id bigint, verdict string, record string",
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in ("records", *VERDICTS))
        self.ledger = VersionedTable(
            spark,
            f"{folder}/ledger",
            f"file_id bigint, missing_columns int, {counts_ddl}",
        )

    def load(self, archive: DataFrame) -> None:
        """Load the files (``file_id``, ``content``) that are not yet in the ledger.

        The ledger is written last, so the next load overwrites the output of an interrupted one.
        """
        version = self.ledger.next_version()
        new_files = archive.select("file_id", "content").join(
            self.ledger.read(), "file_id", "anti"
        )
        is_accepted = F.col("verdict") == ACCEPTED
        validated = ScratchTable(
            validate_records(new_files).withColumn(
                "record", F.when(~is_accepted, F.col("record"))
            )
        )
        if not validated.rows.isEmpty():
            side_by_side(
                self._spark,
                partial(
                    self.listings.upsert, validated.rows.filter(is_accepted), version
                ),
                partial(
                    self.quarantine.upsert, validated.rows.filter(~is_accepted), version
                ),
            )
            file_stats = validated.rows.groupBy("file_id", "missing_columns").agg(
                F.count("verdict").alias("records"),
                *(
                    F.count_if(F.col("verdict") == name).alias(name)
                    for name in VERDICTS
                ),
            )
            self.ledger.upsert(file_stats, version)
        validated.discard()


def query_csv_scan(
    spark: SparkSession, data_dir: str, infer_types: bool = False
) -> DataFrame:
    """Unpack the archived CSV exports into a folder and read it as a raw catalogue."""
    folder = create_scratch_folder(spark, "exports")
    exports.unpack_exports(
        read_table(spark, data_dir, "export_files", spread=True), folder
    )
    return exports.read_exports(spark, folder, infer_types)


def query_csv_ingest_validated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV exports and count each file's records by verdict."""
    store = ExportStore(spark, output_dir or new_scratch_path(spark, "ingest"))
    store.load(read_table(spark, data_dir, "export_files", spread=True))
    return store.ledger.read()
