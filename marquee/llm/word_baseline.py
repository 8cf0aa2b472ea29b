"""A smoothed unigram model used as a baseline for language model scores."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import flatten_lists
from marquee.llm.lookups import Lookup, count_items, make_case_insensitive


def fit_word_baseline(
    documents: DataFrame, is_training: Column, smoothing: float = 0.1
) -> tuple[Lookup, int]:
    """Fit the unigram baseline and return its lookup and the number of training tokens.

    Summing the lookup over a text gives ``n_tokens``, ``n_known`` and ``base_score``. Texts are
    ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A token is known
    if it occurs in a training row. Its score is the log10 of its smoothed relative frequency in the
    training data, with one extra vocabulary entry for all unknown tokens.
    """
    tokenize = make_case_insensitive(_split_with_end_token)
    counts = count_items(documents, is_training, tokenize, "string")
    is_known = F.col("trained") > 0
    num_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(is_known)
    ).first()
    probability = (F.col("trained") + smoothing) / (
        num_tokens + smoothing * (vocab_size + 1)
    )
    table = counts.select(
        "item",
        "occurrences",
        F.lit(1).cast("long").alias("n_tokens"),
        is_known.cast("long").alias("n_known"),
        F.log10(probability).alias("base_score"),
    )
    return Lookup(tokenize, table), num_tokens


def _split_with_end_token(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, using the empty string as the end token.

    The split emits an empty token after a trailing space, or for an empty text.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    suffix = pc.if_else(pc.equal(trimmed, empty), empty, space)
    terminated = pc.binary_join_element_wise(trimmed, suffix, empty)
    return flatten_lists(pc.ascii_split_whitespace(terminated))
