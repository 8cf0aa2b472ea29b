"""Shared model utilities: the holdout split and bounded-size bag-of-words features."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets for word features, which fixes the model size.
NUM_WORD_FEATURES = 2**16


def is_held_out() -> Column:
    """Return whether a title is in the 20% holdout set used for evaluation.

    The split depends only on the title, so episodes of a held-out series never leak into training.
    """
    return F.crc32(F.col("title").cast("binary")) % 5 == 0


def prefix_tokens(prefix: str, values: Column) -> Column:
    """Convert an array of values to tokens such as ``genre=Drama``; null gives an empty array."""
    tokens = F.transform(values, lambda value: F.concat_ws("=", F.lit(prefix), value))
    return F.coalesce(tokens, F.array())


def build_constant_model(sql_literal: str, output_col: str) -> PipelineModel:
    """Build a persistable model that always predicts the given SQL literal."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {sql_literal} AS {output_col} FROM __THIS__"
            )
        ]
    )


def build_word_vectorizer() -> HashingTF:
    """Build a vectorizer from ``words`` to binary ``features``, indexed by :func:`slot_of`."""
    return HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
    )


def slot_of(word_hash: Column) -> Column:
    """Return the feature index for a word hash."""
    return F.pmod(F.hash(word_hash), F.lit(NUM_WORD_FEATURES))


def build_word_bags(words: DataFrame) -> DataFrame:
    """Return one row per word set, with its ``title`` and the 64-bit hashes of its ``words``.

    Sets split across blocks are deduplicated to one word per feature index, which bounds the size
    of the collected array without changing the features.
    """
    hashed = words.withColumn(
        "words", F.transform("items", lambda word: F.xxhash64(word))
    )
    is_unsplit = F.col("block").isNull()
    merged_blocks = (
        hashed.filter(~is_unsplit)
        .select("title", F.explode("words").alias("word"))
        .groupBy("title", slot_of(F.col("word")))
        .agg(F.min("word").alias("word"))
        .groupBy("title")
        .agg(F.collect_list("word").alias("words"))
    )
    return merged_blocks.union(hashed.filter(is_unsplit).select("title", "words"))


def with_words(titles: DataFrame, words: DataFrame) -> DataFrame:
    """Add each title's bag of ``words``, which may be empty."""
    joined = titles.join(build_word_bags(words), "title", "left")
    return joined.withColumn("words", F.coalesce("words", F.array()))
