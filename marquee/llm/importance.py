"""Select high-quality documents by importance resampling (Xie et al., NeurIPS 2023)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.llm.batches import (
    iter_bounded_batches,
    strings_to_bytes,
    hash_strings,
    offsets_to_segment_ids,
    mix_bits,
    to_binary_array,
    sanitize_text,
)
from marquee.llm.calibration import find_min_cost_threshold
from marquee.llm.columns import (
    column,
    document_key,
    packed,
    deterministic_uniform,
    unpack_row,
)
from marquee.operators.positions import add_global_index
from marquee.sources.scratch import materialize

# Log weights of longer texts are normalized to this many features, so length does not dominate.
NOMINAL_FEATURES = 256

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _WORD if byte.isalnum() or not byte.isascii() else _SYMBOL
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
_REPEAT_TOKEN_HASH = 1


def resample_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    keep: Sequence[str] | None = None,
    buckets: int = 1 << 14,
    max_labels: int = 200_000,
    miss_cost: float = 10.0,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``log_weight``, ``sample_key`` and ``kept``.

    Fits two multinomial models over hashed word unigrams and bigrams: a *raw* model on all
    documents and a *target* model on those with positive ``quality`` in ``labels``. ``log_weight``
    is a text's target-to-raw log-likelihood ratio, and ``sample_key`` adds seeded Gumbel noise.
    The top ``size`` keys are marked ``kept``, which is weighted sampling without replacement. By
    default the cutoff minimizes misclassification cost on the labelled documents, where a false
    negative costs ``miss_cost`` times as much as a false positive.

    At most ``max_labels`` labels are sampled by a seeded hash, which bounds the data broadcast and
    collected. Labels containing nulls are ignored, and conflicts resolve to the highest quality.
    With no positive labels, the default keeps every row. Null and empty texts have log weight 0.
    Duplicate rows are each counted, get the same key, and are kept or rejected together.
    """
    passthrough = documents if keep is None else documents.select(*map(column, keep))
    texts = documents.select(
        packed(passthrough), "doc_id", sanitize_text().alias("text")
    )
    sampled_labels = materialize(_sample_labels(labels, max_labels, seed))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id", "left")

    raw, target = _count_features(labelled, buckets)
    noise = -F.log(-F.log(deterministic_uniform(seed, "doc_id")))
    weighted = _compute_log_weights(labelled, raw, target).withColumn(
        "sample_key", F.col("log_weight") + noise
    )
    scored = materialize(weighted, "zstd")

    if size is not None:
        threshold = _get_kth_largest_key(scored, size)
    else:
        threshold = (
            _calibrate_key_threshold(scored, miss_cost) if target.any() else -np.inf
        )
    key = F.col("sample_key")
    return unpack_row(
        scored, log_weight=F.col("log_weight"), sample_key=key, kept=key >= threshold
    )


def filter_by_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`resample_by_quality` keeps with ``options``, adding no columns."""
    texts = documents.select(document_key(), "doc_id", "text")
    rejected = resample_by_quality(texts, labels, keep=["key"], **options).filter(
        ~F.col("kept")
    )
    keyed = documents.select(document_key(), packed(documents))
    return unpack_row(keyed.join(rejected.hint("shuffle_hash"), "key", "anti"))


def extract_hashed_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Tokens are case-sensitive runs of alphanumeric characters or of symbols. A word that repeats the
    previous word is replaced with a sentinel token, so repetition is detected for any word.
    """
    data, offsets = strings_to_bytes(texts)
    kinds = _BYTE_KINDS[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    kinds = kinds[boundaries[:-1]]
    is_token = kinds != _SPACE
    tokens = hash_strings(to_binary_array(data, boundaries).filter(is_token))
    text_idx = offsets_to_segment_ids(np.searchsorted(boundaries, offsets))[is_token]

    word_idx = np.flatnonzero(kinds[is_token] == _WORD)
    is_repeat = (np.diff(tokens[word_idx]) == 0) & (np.diff(text_idx[word_idx]) == 0)
    tokens[word_idx[1:][is_repeat]] = _REPEAT_TOKEN_HASH

    same_text = text_idx[1:] == text_idx[:-1]
    bigrams = (mix_bits(tokens[:-1]) + tokens[1:])[same_text]
    bucket = np.concatenate([tokens, bigrams]) % np.uint64(buckets)
    return np.concatenate([text_idx, text_idx[1:][same_text]]), bucket.astype(np.int64)


def _sample_labels(labels: DataFrame, limit: int, seed: int) -> DataFrame:
    valid_labels = labels.select("doc_id", "quality").dropna()
    binary_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") > 0).alias("good")
    )
    return binary_labels.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(
        limit
    )


def _count_features(labelled: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Count features per hash bucket over all documents and over the positively labelled ones."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, buckets), np.int64)
        for batch in iter_bounded_batches(batches, "text"):
            text_idx, bucket = extract_hashed_features(batch["text"], buckets)
            raw += np.bincount(bucket, minlength=buckets)
            target += np.bincount(bucket[_is_good(batch)[text_idx]], minlength=buckets)
        nonzero = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
        )

    partial_counts = labelled.select("text", "good").mapInArrow(
        count_partition, "bucket long, raw long, target long"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    counts = np.zeros((2, buckets))
    counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    return counts[0], counts[1]


def _compute_log_weights(
    labelled: DataFrame, raw: np.ndarray, target: np.ndarray
) -> DataFrame:
    """Replace the ``text`` column with its log importance weight, ``log_weight``.

    The target model is smoothed towards the raw model. Positive documents are scored against
    leave-one-out target counts, so labelled and unlabelled documents get comparable weights.
    """
    buckets = len(raw)
    raw_probs = (raw + 1) / (raw.sum() + buckets)
    smoothed = target + buckets * raw_probs

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "text"):
            text_idx, bucket = extract_hashed_features(batch["text"], buckets)
            num_features = np.bincount(text_idx, minlength=len(batch))
            flat_idx, counts = np.unique(
                text_idx * buckets + bucket, return_counts=True
            )
            text_idx, bucket = np.divmod(flat_idx, buckets)
            in_target = _is_good(batch)[text_idx]
            target_probs = (smoothed[bucket] - in_target * counts) / (
                smoothed.sum() - in_target * num_features[text_idx]
            )
            log_ratios = np.bincount(
                text_idx, counts * np.log(target_probs / raw_probs[bucket]), len(batch)
            )
            log_weights = log_ratios / np.maximum(num_features / NOMINAL_FEATURES, 1)
            yield batch.drop_columns("text").append_column(
                "log_weight", pa.array(log_weights)
            )

    schema = StructType(
        [*labelled.drop("text").schema, StructField("log_weight", DoubleType())]
    )
    return labelled.mapInArrow(score_partition, schema)


def _is_good(batch: pa.RecordBatch) -> np.ndarray:
    return batch["good"].fill_null(False).to_numpy(zero_copy_only=False)


def _calibrate_key_threshold(scored: DataFrame, miss_cost: float) -> float:
    labelled = (
        scored.filter(F.col("good").isNotNull())
        .groupBy("doc_id", "good")
        .max("sample_key")
    )
    _, is_positive, keys = (values.to_numpy() for values in labelled.toArrow())
    return find_min_cost_threshold(keys, is_positive, miss_cost)


def _get_kth_largest_key(scored: DataFrame, k: int) -> float:
    """Return the k-th largest sample key, or the smallest if there are fewer than ``k`` rows."""
    ranked, _ = add_global_index(scored.select("sample_key"), [F.desc("sample_key")])
    key = ranked.filter(F.col("position") < k).agg(F.min("sample_key")).first()[0]
    return np.inf if key is None else key
