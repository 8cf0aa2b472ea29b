"""Input tables, each stored in a data folder as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from marquee import schema
from marquee.sources import files

_TABLE_SCHEMAS = {
    "catalogue": schema.CATALOGUE_SCHEMA,
    "scrape_feed": schema.SCRAPE_FEED_SCHEMA,
    "export_files": schema.EXPORT_FILES_SCHEMA,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table, with its declared schema if it has one.

    Set ``spread`` before expensive text processing. It repartitions a single-file table with so
    few row groups that most cores would be idle. Other tables are not shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    reader = (
        spark.read.schema(_TABLE_SCHEMAS[name])
        if name in _TABLE_SCHEMAS
        else spark.read
    )
    df = reader.parquet(path)
    if spread:
        parallelism = spark.sparkContext.defaultParallelism
        num_row_groups = files.count_row_groups(spark, path)
        if num_row_groups is not None and 2 * num_row_groups < parallelism:
            return df.repartition(parallelism)
    return df


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with Parquet and return the written rows."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
