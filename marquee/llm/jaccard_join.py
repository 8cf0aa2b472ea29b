"""Join documents on the Jaccard similarity of their word shingles, with Bayesian pruning.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Candidate pairs are never
materialized as rows. Documents that share a MinHash band with another are assigned to *blocks* of
bounded size, with similar documents colocated. A document is shuffled to the *tile* (block pair) of
its own block and another only if it has a candidate there, so each pair is compared in exactly one
tile, however many bands it shares.
"""

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import strings_to_bytes, map_column, sanitize_text
from marquee.llm.classes import compare_tiles, build_distinct_nodes, label_members
from marquee.llm.columns import document_key, packed, unpack_row
from marquee.llm.shingles import compute_exact_jaccard, sign_texts
from marquee.operators.joins import join_group_aggregates
from marquee.operators.positions import add_global_index
from marquee.sources.scratch import materialize

HASHES_PER_BAND = 5
HASHES_PER_STEP = 32

# A block has up to 2 ** 10 documents, or fewer if they would exceed 2 ** 20 shingles.
_BLOCK_ROW_BITS = 10
_BLOCK_SHINGLE_BITS = 20
_PAIRS_PER_BATCH = 1 << 16


def find_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-8,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and match count (``n_links``).

    Two rows match if the exact Jaccard similarity of their shingle sets is at least ``threshold``.
    ``class_id`` is the minimum id in the connected component. Candidate pairs share a MinHash band.
    Their signatures are compared incrementally, and a pair is pruned once the posterior probability
    that it reaches the threshold falls below ``tolerance``. This also bounds the false negative
    rate of banding for a pair exactly at the threshold; the rate is far lower for more similar pairs.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null, empty and blank texts never match. Duplicate rows match each other.
    ``class_id`` is null only if every id in the cluster is null.
    """
    clustered = _cluster_documents(documents, threshold, shingle_words, tolerance, seed)
    return clustered.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-8,
    seed: int = 0,
) -> DataFrame:
    """Keep one full row per :func:`find_similar_documents` cluster, choosing the minimum id."""
    clustered = _cluster_documents(documents, threshold, shingle_words, tolerance, seed)
    is_canonical = F.col("id").eqNullSafe(F.col("class_id"))
    linked = clustered.filter(F.col("n_links") > 0)
    canonical_counts = linked.groupBy("key").agg(
        F.count_if(is_canonical).alias("leading_rows")
    )
    duplicate_keys = materialize(canonical_counts.filter(F.col("leading_rows") != 1))

    keyed = documents.select(document_key(), packed(documents))
    deduped = keyed.join(duplicate_keys.hint("shuffle_hash"), "key", "anti")
    tied_keys = duplicate_keys.filter(F.col("leading_rows") > 1)
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            keyed.join(tied_keys, "key", "semi").dropDuplicates(["key"])
        )
    return unpack_row(deduped)


def compute_band_count(threshold: float, tolerance: float) -> int:
    """Return the LSH band count that caps the false negative rate at ``threshold`` to ``tolerance``."""
    if threshold == 1:
        return 1
    return math.ceil(math.log(tolerance) / math.log1p(-(threshold**HASHES_PER_BAND)))


def compute_min_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return the fewest matching hashes for which ``P(similarity >= threshold) >= tolerance``.

    Under a uniform prior, ``m`` matches out of ``n`` give the posterior ``Beta(m + 1, n - m + 1)``.
    Its mass above ``t`` equals the CDF of ``Binomial(n + 1, t)`` at ``m``.
    """
    if threshold == 1:
        return num_compared
    trials = num_compared + 1
    log_probs = (
        math.log(math.comb(trials, successes))
        + successes * math.log(threshold)
        + (trials - successes) * math.log1p(-threshold)
        for successes in range(num_compared)
    )
    return sum(
        posterior < tolerance for posterior in accumulate(map(math.exp, log_probs))
    )


def _cluster_documents(
    documents: DataFrame, threshold: float, width: int, tolerance: float, seed: int
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < tolerance < 1 and width > 0):
        raise ValueError(
            "threshold and tolerance must be from 0 to 1, and shingles have words"
        )
    num_bands = compute_band_count(threshold, tolerance)
    num_hashes = num_bands * HASHES_PER_BAND
    texts = documents.select(document_key(), sanitize_text().alias("text"))
    compute_signatures = partial(sign_texts, width=width, hashes=num_hashes, seed=seed)
    schema = "fingerprint binary, shingles long, signature binary"
    members = materialize(
        map_column(texts, F.col("text"), compute_signatures, schema, ["key"])
    )
    members = members.withColumn("id", F.col("key.doc_id"))
    nodes = build_distinct_nodes(members, "key", "shingles", "signature")

    memberships = _find_shared_buckets(nodes, num_bands)
    candidates = _assign_blocks(nodes, memberships)
    with_partners = candidates.join(
        _find_candidate_blocks(candidates, memberships), "position"
    )
    with_text = texts.join(with_partners.hint("shuffle_hash"), "key").dropDuplicates(
        ["key"]
    )
    tile_rows = with_text.withColumn("partner", F.explode("partners")).select(
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        *("block", "position", "node", "copies", "signature", "text"),
    )

    step_ends = [*range(HASHES_PER_STEP, num_hashes, HASHES_PER_STEP), num_hashes]
    steps = [(end, compute_min_matches(end, threshold, tolerance)) for end in step_ends]
    compare = partial(
        _find_similar_pairs, threshold=threshold, width=width, steps=steps
    )
    matches = compare_tiles(tile_rows, compare)
    return label_members(members.select("key", "id", "fingerprint"), nodes, matches)


def _find_shared_buckets(nodes: DataFrame, num_bands: int) -> DataFrame:
    """Return a row per ``node`` and shared LSH ``bucket``, with its minimum node as ``anchor``."""
    band_bytes = 2 * HASHES_PER_BAND
    band = F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))).alias("band")
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = nodes.select("node", "signature", band).select(
        "node", bucket.alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    shared = join_group_aggregates(
        entries, buckets.filter(F.col("size") > 1), ["bucket"], "size"
    )
    return materialize(shared.drop("size"))


def _assign_blocks(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assign a global ``position`` and a ``block`` to each node that has candidates.

    Texts are grouped into *tiers* by length. Each successive tier halves the rows per block.
    """
    anchors = memberships.groupBy("node").agg(F.min("anchor").alias("anchor"))
    excess_bits = F.ceil(F.log2("shingles")) - (_BLOCK_SHINGLE_BITS - _BLOCK_ROW_BITS)
    tier = F.least(F.greatest(excess_bits, F.lit(0)), F.lit(_BLOCK_ROW_BITS)).cast(
        "int"
    )
    tiered = nodes.join(anchors, "node").select(
        "node", "key", "copies", "signature", "anchor", tier.alias("tier")
    )
    ordered, _ = add_global_index(tiered, ["tier", "anchor", "node"])
    block_idx = F.call_function(
        "shiftright", F.col("position"), _BLOCK_ROW_BITS - F.col("tier")
    )
    return ordered.withColumn(
        "block", block_idx * (_BLOCK_ROW_BITS + 1) + F.col("tier")
    )


def _find_candidate_blocks(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each ``position`` with ``partners``, the blocks that contain its candidates.

    Each run of 64 consecutive positions is shuffled as one bitmask, which keeps hot buckets cheap.
    """

    def to_bitmask(offset: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))

    position = F.col("position")
    with_blocks = memberships.join(
        candidates.select("node", "position", "block"), "node"
    )
    masks = with_blocks.groupBy(
        "bucket", "block", (position - position % 64).alias("base")
    )
    masks = materialize(masks.agg(F.bit_or(to_bitmask(position % 64)).alias("mask")))
    block_counts = masks.groupBy("bucket", F.col("block").alias("partner"))
    block_counts = materialize(
        block_counts.agg(F.sum(F.bit_count("mask")).alias("members"))
    )
    block_pairs = masks.join(block_counts, "bucket").filter(
        "partner != block OR members > 1"
    )
    merged_masks = block_pairs.groupBy("base", "partner").agg(
        F.bit_or("mask").alias("mask")
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: F.col("mask").bitwiseAND(to_bitmask(i)) != 0,
    )
    exploded = merged_masks.select(
        "base", "partner", F.explode(set_bits).alias("place")
    )
    return exploded.groupBy((F.col("base") + F.col("place")).alias("position")).agg(
        F.collect_list("partner").alias("partners")
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: float, width: int, steps: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in a tile that share a band and pass pruning and the exact Jaccard check."""
    signatures = (
        strings_to_bytes(tile["signature"].chunk(0))[0]
        .view(np.uint16)
        .reshape(len(tile), -1)
    )
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )

    band_keys = signatures.view(f"V{2 * HASHES_PER_BAND}")
    buckets = (
        np.unique(band_keys, return_inverse=True)[1]
        .reshape(band_keys.shape)
        .astype(np.int32)
    )
    shares_band = np.zeros((len(left), len(right)), bool)
    for bucket in buckets.T:
        shares_band |= bucket[left, None] == bucket[right]
    rows, columns = np.nonzero(shares_band & (left[:, None] < right))

    src, dst = prune_pairs(signatures, left[rows], right[columns], steps)
    if len(src) == 0:
        return src, dst
    candidate_rows = np.flatnonzero(np.bincount(np.concatenate([src, dst])))
    pair_idx = np.searchsorted(candidate_rows, [src, dst])
    is_similar = (
        compute_exact_jaccard(
            tile["text"].chunk(0).take(candidate_rows), *pair_idx, width
        )
        >= threshold
    )
    return src[is_similar], dst[is_similar]


def prune_pairs(
    signatures: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    steps: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs that satisfy every ``(hashes compared, minimum matches)`` step."""
    matches = np.zeros(len(src), np.int64)
    num_compared = 0
    for end, min_matches in steps:
        hashes = np.ascontiguousarray(signatures[:, num_compared:end])
        for start in range(0, len(src), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            matches[batch] += np.count_nonzero(
                hashes[src[batch]] == hashes[dst[batch]], axis=1
            )
        keep_mask = matches >= min_matches
        src = src[keep_mask]
        dst = dst[keep_mask]
        matches = matches[keep_mask]
        num_compared = end
    return src, dst
