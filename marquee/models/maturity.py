"""Predict whether a title is for adults from its plots and genres, using logistic regression."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.listing import split_genres
from marquee.functions.text import extract_distinct_words
from marquee.models.features import (
    build_constant_model,
    is_held_out,
    prefix_tokens,
    with_words,
    build_word_vectorizer,
)
from marquee.operators.pooling import collect_sets_by_key
from marquee.plans.listings import filter_not_null
from marquee.sources.scratch import ScratchTable, materialize, new_scratch_path
from marquee.sources.tables import read_table

# Certificates for adult and general audiences. Any other certificate is treated as unlabelled.
MATURE_CERTIFICATES = ("R", "NC-17", "TV-MA")
GENERAL_CERTIFICATES = (
    "G",
    "PG",
    "PG-13",
    "12",
    "TV-Y",
    "TV-Y7",
    "TV-G",
    "TV-PG",
    "TV-14",
)


def build_maturity_labels(rows: DataFrame) -> DataFrame:
    """Return ``is_mature`` per title: true if any row is mature, null with no usable certificate."""
    certificate = F.col("certificate")
    is_mature = F.when(certificate.isin(*MATURE_CERTIFICATES), True).when(
        certificate.isin(*GENERAL_CERTIFICATES), False
    )
    return (
        filter_not_null(rows, "title")
        .groupBy("title")
        .agg(F.max(is_mature).alias("is_mature"))
    )


def train_maturity_model(rows: DataFrame) -> PipelineModel:
    """Train on all words of titles with a usable certificate; predict 0.5 if there are none."""
    vectorizer = build_word_vectorizer()
    labelled = filter_not_null(build_maturity_labels(rows), "is_mature")
    training = ScratchTable(
        with_words(labelled, _build_model_inputs(rows)).select(
            "words", F.col("is_mature").cast("double").alias("label")
        )
    )
    num_examples = training.rows.count()
    if not num_examples:
        return build_constant_model("0.5D", "mature_probability")
    # Normalize to unit length so a series with thousands of plot words doesn't get extreme odds.
    normalizer = Normalizer(inputCol="features", outputCol="scaled")
    regression = LogisticRegression(
        featuresCol="scaled",
        family="binomial",
        regParam=0.5 / num_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    ).fit(normalizer.transform(vectorizer.transform(training.rows)))
    training.discard()
    return PipelineModel([vectorizer, normalizer, regression])


def predict_maturity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Return each title's ``is_mature`` label and predicted ``mature_probability``."""
    scored = model.transform(
        with_words(build_maturity_labels(rows), _build_model_inputs(rows))
    )
    if "mature_probability" not in scored.columns:
        scored = scored.withColumn(
            "mature_probability", 1 - vector_to_array("probability")[0]
        )
    return scored.select("title", "is_mature", "mature_probability")


def _build_model_inputs(rows: DataFrame) -> DataFrame:
    """Collect each title's plot words and genre tokens.

    ``type`` is excluded because it is derived from the certificate and would leak the label.
    """
    genres = prefix_tokens("genre", split_genres(F.col("genre")))
    tokens = F.concat(
        F.coalesce(extract_distinct_words(F.col("description")), F.array()), genres
    )
    size_bytes = F.octet_length(F.concat_ws(",", "description", "genre"))
    return materialize(collect_sets_by_key(rows, "title", tokens, size_bytes))


def query_mature_content_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the maturity model, then score held-out and unlabelled titles."""
    rows = read_table(spark, data_dir, "catalogue", spread=True)
    rows = rows.select("title", "certificate", "genre", "description")
    model = train_maturity_model(rows.filter(~is_held_out()))
    model.write().overwrite().save(
        output_dir or new_scratch_path(spark, "maturity-model")
    )
    titles_to_score = build_maturity_labels(rows).filter(
        is_held_out() | F.col("is_mature").isNull()
    )
    return predict_maturity(
        model, materialize(rows.join(titles_to_score, "title", "semi"))
    )
