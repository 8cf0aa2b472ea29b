"""Spark session helpers and recommended settings. The library works on any classic session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 250_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "marquee", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def observe_in_cloned_session(
    rows: DataFrame, observation: Observation, *metrics: Column
) -> DataFrame:
    """Attach metrics like ``rows.observe``, but run the result in a cloned session.

    In Spark 4.1, a session is no longer serializable once it has registered an observation,
    which breaks MLlib models fitted in that session.
    """
    spark = rows.sparkSession
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    cloned_jdf = dataset_class.ofRows(
        spark._jsparkSession.cloneSession(), rows._jdf.logicalPlan()
    )
    return DataFrame(cloned_jdf, spark).observe(observation, *metrics)


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing at one task per core. The default is one per path."""
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)}


def get_split_size_bounds(spark: SparkSession) -> tuple[int, int]:
    """Return the minimum and maximum file split size in bytes."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    max_split_bytes = sql_conf.filesMaxPartitionBytes()
    return min(sql_conf.filesOpenCostInBytes(), max_split_bytes), max_split_bytes


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession, rows: int | None = None) -> int:
    """Return the partition count for shuffles that adaptive execution cannot or must not size.

    Uses the session's setting, reduced towards one partition per core if the row count ``rows``
    is known to be small. A local session with no explicit setting gets one partition per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return num_cores
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    return (
        partitions
        if rows is None
        else min(partitions, max(num_cores, rows // _ROWS_PER_PARTITION))
    )
