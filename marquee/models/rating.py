"""Predict a work's rating from its other listing fields, using ridge regression."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.credits import is_loose_name, split_raw_credits
from marquee.functions.listing import split_genres
from marquee.functions.numbers import floor_to_multiple, parse_minutes
from marquee.models.features import build_constant_model, is_held_out, prefix_tokens
from marquee.plans.listings import deduplicated_works, filter_not_null, read_listings
from marquee.schema import VALID_YEAR_RANGE, RATING_SCALE, WORK_KEY
from marquee.sources.scratch import ScratchTable, materialize, new_scratch_path

# Number of hash buckets for feature tokens, which fixes the model size.
_NUM_WEIGHTS = 2**17

# Regularization roughly halves the weight of a feature seen in this many works.
_SHRINKAGE_WORKS = 8


def add_feature_tokens(listings: DataFrame) -> DataFrame:
    """Add ``traits``: type, certificate, genres, people, and bucketed year, duration and votes."""
    names = F.transform(split_raw_credits(F.col("stars")), lambda token: F.trim(token))
    year = F.when(F.col("year").between(*VALID_YEAR_RANGE), F.col("year"))
    feature_tokens = F.concat(
        prefix_tokens("type", F.array("type")),
        prefix_tokens("certificate", F.array("certificate")),
        prefix_tokens("years", F.array(floor_to_multiple(year, 5))),
        prefix_tokens(
            "minutes", F.array(floor_to_multiple(parse_minutes(F.col("duration")), 30))
        ),
        prefix_tokens("votes", F.array(F.floor(F.log1p("votes")))),
        prefix_tokens("genre", split_genres(F.col("genre"))),
        prefix_tokens("name", F.filter(names, is_loose_name)),
    )
    return listings.withColumn("traits", F.array_distinct(feature_tokens))


def train_rating_model(works: DataFrame) -> PipelineModel:
    """Train on cleaned listings with a rating; predict the scale's midpoint if there are none."""
    training = ScratchTable(
        add_feature_tokens(filter_not_null(works, "rating")).select("traits", "rating")
    )
    num_examples = training.rows.count()
    if not num_examples:
        return build_constant_model(f"{sum(RATING_SCALE) / 2}D", "prediction")
    regression = LinearRegression(
        labelCol="rating",
        regParam=_SHRINKAGE_WORKS / num_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    vectorizer = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_WEIGHTS
    )
    model = Pipeline(stages=[vectorizer, regression]).fit(training.rows)
    training.discard()
    return model


def predict_ratings(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` to cleaned listings, including unrated ones."""
    min_rating, max_rating = (F.lit(float(bound)) for bound in RATING_SCALE)
    predicted = F.least(F.greatest("prediction", min_rating), max_rating).alias(
        "predicted_rating"
    )
    return model.transform(add_feature_tokens(listings)).select(
        *listings.columns, predicted
    )


def query_rating_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the rating model; return actual and predicted ratings for held-out works."""
    listings = filter_not_null(read_listings(spark, data_dir), "title").drop(
        "description"
    )
    works = materialize(deduplicated_works(listings))
    model = train_rating_model(works.filter(~is_held_out()))
    model.write().overwrite().save(
        output_dir or new_scratch_path(spark, "rating-model")
    )
    scored = predict_ratings(model, works.filter(is_held_out()))
    return scored.select(*WORK_KEY, "rating", "predicted_rating")
