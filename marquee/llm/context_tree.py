"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is predicted as eight binary *decisions*, each identified by the preceding bits of that byte.
Every decision has a context tree with one level per preceding byte. A *node* is a decision in a
context. It averages its own Krichevsky-Trofimov estimate with the product of its children's
probabilities, which makes the root a Bayesian mixture over all prunings of the tree.

An *n-gram* is a context plus the next byte, packed into an integer with the oldest byte most
significant. A node's key uses the same encoding, with the decision in place of the last byte.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import strings_to_bytes, lengths_to_offsets, concat_ranges
from marquee.llm.lookups import (
    Lookup,
    count_items,
    make_case_insensitive,
    sum_per_document,
)
from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import materialize

# This byte never occurs in UTF-8. It marks the end of each text and pads the initial context.
BOUNDARY = 0xFF

# Executors process the subtrees from this depth down. The levels above have at most 257 * 255 nodes.
_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6
_MAX_DECISIONS_PER_BATCH = 1 << 21


def score_texts(
    documents: DataFrame,
    is_training: Column | None = None,
    depth: int = 4,
    keep: Sequence[str] | None = None,
    alongside: Sequence[Lookup] = (),
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``score``, ``n_bytes`` and ``bits_per_byte``.

    The model is trained on the rows where ``is_training`` is true (default: all) and uses ``depth``
    bytes of context. ``score`` is the log10 probability of the whole text. Both it and ``n_bytes``
    include the end-of-text marker. The lookups in ``alongside`` are summed in the same pass.

    ASCII letters are lowercased. Null text is treated as empty, a null ``is_training`` as false, and
    duplicate rows are each counted. Without training data, every byte costs eight bits.
    """
    model = fit_context_tree(
        documents, F.lit(True) if is_training is None else is_training, depth
    )
    scored = sum_per_document(documents, [model, *alongside], keep)
    return scored.withColumn(
        "bits_per_byte", -F.col("score") * math.log2(10) / F.col("n_bytes")
    )


def fit_context_tree(documents: DataFrame, is_training: Column, depth: int) -> Lookup:
    """Fit on the training rows and return the log10 probability of every n-gram in the documents.

    Each task holds the distinct n-grams of one subtree in memory. There are at most
    ``256 ** (depth - 1)`` of them, regardless of corpus size.
    """
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH}")
    tokenize = make_case_insensitive(partial(_extract_ngrams, depth=depth))
    ngrams = count_items(documents, is_training, tokenize, "long")
    subtree = F.shiftright("item", 8) % (1 << 8 * _SUBTREE_DEPTH)
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    subtrees = (
        ngrams.withColumn("subtree", subtree)
        .repartition(num_partitions, "subtree")
        .groupBy("subtree")
    )

    def summarize_subtree(table: pa.Table) -> pa.Table:
        roots = [
            _build_subtree(table, bits, depth)[-1]
            for bits in _group_bit_positions(table)
        ]
        counts = np.concatenate([root.counts for root in roots], axis=1)
        return pa.table(
            {
                "key": _truncate_context(
                    np.concatenate([root.keys for root in roots]), _SUBTREE_DEPTH - 1
                ),
                "zeros": counts[0],
                "ones": counts[1],
                "log_weighted": np.concatenate([root.log_weighted for root in roots]),
            }
        )

    summaries = subtrees.applyInArrow(
        summarize_subtree, "key long, zeros double, ones double, log_weighted double"
    )
    parents = summaries.groupBy("key").sum("zeros", "ones", "log_weighted").toArrow()
    keys, zeros, ones, log_weighted = (values.to_numpy() for values in parents)
    top_levels = _compute_weighted_levels(
        keys, np.stack([zeros, ones]), log_weighted, _SUBTREE_DEPTH - 1, 0
    )

    def score_ngrams(table: pa.Table) -> pa.Table:
        score = np.zeros(len(table))
        for bits in _group_bit_positions(table):
            probs = _compute_mixture_probabilities(
                [*_build_subtree(table, bits, depth), *top_levels],
                *_extract_bit_decisions(table, bits),
            )
            score += np.log10(probs).reshape(len(bits), -1).sum(axis=0)
        return table.select(["item", "occurrences"]).append_column("score", [score])

    scores = materialize(
        subtrees.applyInArrow(score_ngrams, "item long, occurrences long, score double")
    )
    return Lookup(tokenize, scores.withColumn("n_bytes", F.lit(1).cast("long")))


@dataclass(frozen=True)
class _Level:
    """Nodes at one depth, sorted by key. ``trust`` is the posterior probability of being a leaf."""

    depth: int
    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram for every byte and end-of-text marker, plus the per-text offsets."""
    data, offsets = strings_to_bytes(texts)
    # Pad each text with eight boundary bytes so every n-gram can be read as one big-endian integer.
    padded = np.insert(data, np.repeat(offsets, 8), BOUNDARY)
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    lengths = np.diff(offsets) + 1
    starts = offsets[:-1] + 8 * np.arange(len(lengths)) + 1
    return pa.array(
        _truncate_context(windows, depth)[concat_ranges(starts, lengths)]
    ), lengths_to_offsets(lengths)


def _truncate_context(keys: np.ndarray, depth: int) -> np.ndarray:
    """Truncate the context of n-grams or node keys to ``depth`` bytes."""
    return keys & ((1 << 8 * (depth + 1)) - 1)


def _group_bit_positions(ngrams: pa.Table) -> list[np.ndarray]:
    """Batch the eight bit positions, whose trees are independent, to limit the work per batch."""
    return np.array_split(
        np.arange(8), min(8, 8 * len(ngrams) // _MAX_DECISIONS_PER_BATCH + 1)
    )


def _extract_bit_decisions(
    ngrams: pa.Table, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node keys and the bit values at the given bit positions of each n-gram."""
    ngram = ngrams["item"].to_numpy()
    bit = bits[:, None]
    byte = ngram & 0xFF
    return (ngram - byte + ((0x100 | byte) >> (8 - bit))).ravel(), (
        (byte >> (7 - bit)) & 1
    ).ravel()


def _build_subtree(ngrams: pa.Table, bits: np.ndarray, depth: int) -> list[_Level]:
    keys, outcomes = _extract_bit_decisions(ngrams, bits)
    counts = np.stack([1 - outcomes, outcomes]) * np.tile(
        ngrams["trained"].to_numpy(), len(bits)
    )
    return _compute_weighted_levels(keys, counts, None, depth, _SUBTREE_DEPTH)


def _compute_weighted_levels(
    keys: np.ndarray,
    counts: np.ndarray,
    log_weighted: np.ndarray | None,
    max_depth: int,
    min_depth: int,
) -> list[_Level]:
    """Build levels ``max_depth`` to ``min_depth`` bottom-up, from weighted nodes or raw counts."""
    levels = []
    for depth in range(max_depth, min_depth - 1, -1):
        keys, parent = np.unique(_truncate_context(keys, depth), return_inverse=True)
        counts = np.stack(
            [np.bincount(parent, bit_counts, len(keys)) for bit_counts in counts]
        )
        log_kt = _log_kt(counts)
        if log_weighted is None:
            log_weighted = log_kt
            leaf_posterior = np.ones(len(keys))
        else:
            log_total = np.logaddexp(
                log_kt, np.bincount(parent, log_weighted, len(keys))
            )
            log_weighted = log_total - math.log(2)
            leaf_posterior = np.exp(log_kt - log_total)
        levels.append(_Level(depth, keys, counts, log_weighted, leaf_posterior))
    return levels


def _log_kt(counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability for the given counts of zeros and ones."""
    zeros, ones = counts
    arguments, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    log_gamma = np.fromiter(map(math.lgamma, arguments), float)[inverse].reshape(
        3, len(zeros)
    )
    return log_gamma[0] + log_gamma[1] - log_gamma[2] - math.log(math.pi)


def _compute_mixture_probabilities(
    levels: list[_Level], keys: np.ndarray, outcomes: np.ndarray
) -> np.ndarray:
    """Compute each outcome's probability by mixing the estimates along its leaf-to-root path."""
    probability = np.zeros(len(keys))
    for level in levels:
        node = np.searchsorted(level.keys, _truncate_context(keys, level.depth))
        kt_estimate = (level.counts[outcomes, node] + 0.5) / (
            level.counts[:, node].sum(axis=0) + 1
        )
        probability = (
            level.trust[node] * kt_estimate + (1 - level.trust[node]) * probability
        )
    return probability
