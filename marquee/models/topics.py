"""Topic modeling of plots with a mixture of unigrams (Nigam et al., 2000).

Plot summaries are too short for latent Dirichlet allocation to find structure. This model assumes
that all of a title's words come from one topic, and its topic weights are the posterior over topics.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.models.features import slot_of, build_word_bags
from marquee.plans.vocabulary import plot_words
from marquee.sources.scratch import materialize, new_scratch_path
from marquee.sources.tables import read_table, write_table

Batches = Iterator[pa.RecordBatch]

# Cap on a title's total word weight, so that no single series dominates a topic.
_FULL_WEIGHT_WORDS = 20

# Document frequency at which a word gets half weight. At full weight, rare words would lock each
# title into its initial topic.
_HALF_WEIGHT_TITLES = 10

_SMOOTHING = 0.3


@dataclass(frozen=True)
class PlotTopics:
    """The fitted topics (``themes``) and per-title topic weights (``mixes``).

    ``themes`` has ``topic``, its ``share`` of the titles and its most distinctive ``topic_words``.
    ``mixes`` has ``title``, ``topic`` and ``weight``; each title's weights sum to 1.
    """

    themes: DataFrame
    mixes: DataFrame


def fit_topics(
    df: DataFrame,
    topics: int = 16,
    words_per_topic: int = 10,
    tolerance: float = 0.01,
    seed: int = 1,
) -> PlotTopics:
    """Fit topics to each title's distinct plot words using expectation maximization (EM).

    The vocabulary is not pruned. Feature hashing bounds the size of the count matrix aggregated
    in each iteration. Training stops once the gain in log likelihood per title is decreasing
    and below ``tolerance``. Titles without plot words get no topic weights.
    """
    words = materialize(plot_words(df))
    slots, slot_words, doc_freq = _build_vocabulary(words)
    terms = F.array_distinct(F.transform("words", slot_of)).alias("terms")
    documents = materialize(build_word_bags(words).select("title", terms))

    term_weights = doc_freq / (doc_freq + _HALF_WEIGHT_TITLES)
    # Initialize topics almost identically so that the data, not the noise, drives them apart.
    noise = np.random.default_rng(seed).gamma(100, 0.01, size=(topics, len(slots)))
    model = _MixtureModel(
        slots, term_weights, noise * doc_freq * term_weights / topics, np.ones(topics)
    )
    history = []
    while len(history) < 4 or history[-1] - history[-2] > max(
        min(tolerance, history[-2] - history[-3]), 1e-9
    ):
        model, log_likelihood = _run_em_step(documents, model)
        history.append(log_likelihood)

    topics_df = df.sparkSession.createDataFrame(
        model.describe(slot_words, words_per_topic)
    )
    return PlotTopics(topics_df, _infer_topic_weights(documents, model))


class _MixtureModel:
    """Mixture parameters estimated from weighted word and title counts per topic."""

    def __init__(
        self,
        slots: np.ndarray,
        term_weights: np.ndarray,
        word_counts: np.ndarray,
        title_counts: np.ndarray,
    ):
        self.slots, self.trust = slots, term_weights
        word_counts = word_counts + _SMOOTHING * term_weights
        title_counts = title_counts + _SMOOTHING
        self.log_words = np.log(word_counts / word_counts.sum(axis=1, keepdims=True))
        self.log_shares = np.log(title_counts / title_counts.sum())

    def weighted(
        self, terms: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weighted document-term matrix as sparse (row, column, weight) arrays."""
        row = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        column = np.searchsorted(self.slots, terms.flatten().to_numpy())
        length_norm = np.maximum(
            np.bincount(row, self.trust[column]) / _FULL_WEIGHT_WORDS, 1
        )
        return row, column, self.trust[column] / length_norm[row]

    def mix(
        self, row: np.ndarray, column: np.ndarray, weight: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return each title's posterior topic probabilities and the total log likelihood."""
        word_scores = [
            np.bincount(row, log_probs[column] * weight) for log_probs in self.log_words
        ]
        log_joint = np.array(word_scores) + self.log_shares[:, None]
        log_likelihoods = np.logaddexp.reduce(log_joint)
        return np.exp(log_joint - log_likelihoods), log_likelihoods.sum()

    def describe(self, slot_words: np.ndarray, words_per_topic: int) -> pa.Table:
        """Label each topic with the words that add most to its KL divergence from the corpus."""
        shares = np.exp(self.log_shares)
        word_probs = np.exp(self.log_words)
        top_indices = np.argsort(
            -word_probs * np.log(word_probs / (shares @ word_probs))
        )[:, :words_per_topic]
        return pa.table(
            {
                "topic": np.arange(len(shares), dtype=np.int32),
                "share": shares,
                "topic_words": [
                    ", ".join(slot_words[indices]) for indices in top_indices
                ],
            }
        )


def _build_vocabulary(words: DataFrame) -> list[np.ndarray]:
    """Return the sorted hash slots in use, with each one's top word and document frequency."""
    counts = words.select(F.explode("items").alias("word")).groupBy("word").count()
    slots = counts.groupBy(slot_of(F.xxhash64("word")).alias("slot")).agg(
        F.max(F.struct("count", "word"))["word"], F.sum("count")
    )
    return [values.to_numpy() for values in slots.toArrow().sort_by("slot")]


def _run_em_step(
    documents: DataFrame, model: _MixtureModel
) -> tuple[_MixtureModel, float]:
    """Return the model after one EM step and the mean log likelihood per title before it."""
    shape = model.log_words.shape
    num_cells = math.prod(shape)

    def accumulate_stats(batches: Batches) -> Batches:
        word_counts = np.zeros(shape)
        title_counts = np.zeros(shape[0])
        log_likelihood = 0.0
        for batch in batches:
            row, column, weight = model.weighted(batch["terms"])
            posteriors, batch_log_likelihood = model.mix(row, column, weight)
            word_counts += [
                np.bincount(column, probs[row] * weight, shape[1])
                for probs in posteriors
            ]
            title_counts += posteriors.sum(axis=1)
            log_likelihood += batch_log_likelihood
        sums = np.concatenate([word_counts.ravel(), title_counts, [log_likelihood]])
        yield pa.record_batch({"cell": np.flatnonzero(sums), "mass": sums[sums != 0]})

    partial_sums = documents.select("terms").mapInArrow(
        accumulate_stats, "cell bigint, mass double"
    )
    cell, mass = partial_sums.groupBy("cell").sum("mass").toArrow().columns
    sums = np.bincount(cell.to_numpy(), mass.to_numpy(), num_cells + shape[0] + 1)
    word_counts = sums[:num_cells].reshape(shape)
    title_counts = sums[num_cells:-1]
    return _MixtureModel(model.slots, model.trust, word_counts, title_counts), sums[
        -1
    ] / max(title_counts.sum(), 1)


def _infer_topic_weights(documents: DataFrame, model: _MixtureModel) -> DataFrame:
    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            posteriors, _ = model.mix(*model.weighted(batch["terms"]))
            topic, row = np.indices(posteriors.shape, dtype=np.int32).reshape(2, -1)
            title = batch["title"].take(row)
            yield pa.record_batch(
                {"title": title, "topic": topic, "weight": posteriors.ravel()}
            )

    return documents.mapInArrow(
        predict_batches, "title string, topic int, weight double"
    )


def query_plot_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, topics: int = 16
) -> DataFrame:
    """Return each title's full topic distribution, with the top words of each topic.

    The topic table is written to ``output_dir``.
    """
    fitted = fit_topics(read_table(spark, data_dir, "catalogue", spread=True), topics)
    # Safe to broadcast: one row per topic.
    topics_df = F.broadcast(
        write_table(fitted.themes, output_dir or new_scratch_path(spark, "topics"))
    )
    return fitted.mixes.join(topics_df, "topic").select(
        "title", "topic", "weight", "topic_words"
    )
