"""Cluster works with k-means into segments such as classics, hits and overlooked titles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.listings import read_listings, work_figures
from marquee.schema import VALID_YEAR_RANGE
from marquee.sources.scratch import materialize, new_scratch_path
from marquee.sources.tables import write_table


def _feature_columns() -> dict[str, Column]:
    return {
        "rating": F.col("rating"),
        "log_votes": F.log1p("votes"),
        "year": F.col("year"),
    }


def cluster_works(works: DataFrame, num_segments: int = 8, seed: int = 1) -> DataFrame:
    """Assign works with a valid year a ``segment`` by standardized rating, log votes and year."""
    works = materialize(works.filter(F.col("year").between(*VALID_YEAR_RANGE)))
    features = _feature_columns().values()
    stats = works.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    scaled = [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
    if not scaled:
        return works.withColumn("segment", F.lit(0))
    points = works.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        points
    )
    return model.transform(points).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's ``work_count`` and its mean rating, log votes and year."""
    centroid_cols = (
        F.avg(value).alias(name) for name, value in _feature_columns().items()
    )
    return segmented.groupBy("segment").agg(
        F.count("*").alias("work_count"), *centroid_cols
    )


def query_work_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each work to one of eight segments and write a table of their sizes and centroids."""
    segmented = cluster_works(work_figures(read_listings(spark, data_dir)))
    write_table(
        compute_segment_centroids(segmented),
        output_dir or new_scratch_path(spark, "segments"),
    )
    return segmented
