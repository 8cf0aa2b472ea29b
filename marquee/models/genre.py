"""Predict a title's genre from its plots with complement naive Bayes (Rennie et al., ICML 2003)."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, IndexToString
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.listing import split_genres
from marquee.models.features import (
    build_constant_model,
    is_held_out,
    with_words,
    build_word_vectorizer,
)
from marquee.plans.listings import explode_genres, filter_not_null
from marquee.plans.vocabulary import plot_words
from marquee.schema import UNKNOWN
from marquee.sources.scratch import materialize, new_scratch_path
from marquee.sources.tables import read_table

# Most features are zero for most genres, so add-one smoothing would overwhelm the rare genres.
_SMOOTHING = 0.1

# A word seen in this many examples gets half weight, so spurious rare-word matches don't dominate.
_HALF_WEIGHT_EXAMPLES = 20


def train_genre_model(rows: DataFrame, max_genres: int = 256) -> PipelineModel:
    """Train on all plot words of titles with a genre; always predict ``Unknown`` if there are none.

    Rows are aggregated by title, with one example per title and genre. Labels are limited to the
    ``max_genres`` most frequent genres, so noisy values cannot make the model grow with the data.
    """
    genres = materialize(
        explode_genres(filter_not_null(rows, "title"))
        .select("title", "genre")
        .distinct()
    )
    top_genres = (
        genres.groupBy("genre")
        .count()
        .orderBy(F.desc("count"), "genre")
        .take(max_genres)
    )
    if not top_genres:
        return build_constant_model(f"'{UNKNOWN}'", "predicted_genre")
    labels = [row.genre for row in top_genres]

    vectorizer = build_word_vectorizer()
    labelled = genres.withColumn(
        "label", F.array_position(F.lit(labels), F.col("genre")) - 1
    )
    examples = with_words(labelled.filter("label >= 0"), materialize(plot_words(rows)))
    examples = vectorizer.transform(examples)
    doc_freq = examples.select(Summarizer.sum(F.col("features"))).first()[0].toArray()
    weighting = ElementwiseProduct(
        scalingVec=doc_freq / (doc_freq + _HALF_WEIGHT_EXAMPLES),
        inputCol="features",
        outputCol="weighted",
    )
    classifier = NaiveBayes(
        featuresCol="weighted", smoothing=_SMOOTHING, modelType="complement"
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_genre", labels=labels
    )
    return PipelineModel(
        [
            vectorizer,
            weighting,
            classifier.fit(weighting.transform(examples)),
            label_converter,
        ]
    )


def predict_genres(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Return each title's ``has_genre`` flag and the ``predicted_genre`` based on its plots."""
    titles = with_words(_aggregate_titles(rows), materialize(plot_words(rows)))
    return model.transform(titles).select("title", "has_genre", "predicted_genre")


def _aggregate_titles(rows: DataFrame) -> DataFrame:
    has_genre = F.count_if(F.size(split_genres(F.col("genre"))) > 0) > 0
    return (
        filter_not_null(rows, "title")
        .groupBy("title")
        .agg(has_genre.alias("has_genre"))
    )


def query_genre_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the genre model, then predict genres for held-out and unlabelled titles."""
    rows = read_table(spark, data_dir, "catalogue", spread=True)
    rows = rows.select("title", "genre", "description")
    model = train_genre_model(rows.filter(~is_held_out()))
    model.write().overwrite().save(output_dir or new_scratch_path(spark, "genre-model"))
    titles_to_score = _aggregate_titles(rows).filter(
        is_held_out() | ~F.col("has_genre")
    )
    return predict_genres(
        model, materialize(rows.join(titles_to_score, "title", "semi"))
    )
