"""MinHash signatures and exact Jaccard similarity over word shingles for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marquee.llm.batches import (
    flatten_lists,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
    mix_bits,
    to_binary_array,
)

# Hash shingles in chunks small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and split texts on whitespace; return the flattened words and per-text offsets."""
    words, offsets = flatten_lists(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets]


def sign_texts(texts: pa.Array, width: int, hashes: int, seed: int) -> list[pa.Array]:
    """Return each text's 128-bit fingerprint, shingle count and signature of 16-bit MinHash values.

    Texts with the same word sequence share a fingerprint. It is null for texts with no words.
    """
    words, word_offsets = split_words(texts)
    word_hashes = hash_strings(words)
    fingerprints = [
        xxhash.xxh3_128_digest(text_hashes) if len(text_hashes) else None
        for text_hashes in np.split(word_hashes, word_offsets[1:-1])
    ]
    columns, offsets = _build_shingle_columns(word_hashes, word_offsets, width)
    shingles = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        shingles = mix_bits(shingles + column)
    signatures = _compute_minhashes(
        shingles.astype(np.uint32), offsets, hashes, seed
    ).astype(np.uint16)
    packed = to_binary_array(signatures.ravel(), np.arange(len(texts) + 1) * 2 * hashes)
    shingle_counts = pa.array(np.diff(offsets))
    return [
        pa.array(fingerprints, pa.binary()),
        shingle_counts,
        packed.cast(pa.binary()),
    ]


def compute_exact_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each text pair, using words rather than hashes.

    ``left`` must be sorted ascending. Each set is stored as its symmetric difference with the
    shingles found in a majority of the texts. This preserves pairwise symmetric differences and
    makes large groups of near-duplicates cheap to compare.
    """
    text_ids, shingle_ids, num_distinct = _build_shingle_sets(texts, width)
    sizes = np.bincount(text_ids, minlength=len(texts))
    majority_shingles = np.flatnonzero(2 * np.bincount(shingle_ids) > len(texts))
    majority_keys = (
        np.arange(len(texts))[:, None] * num_distinct + majority_shingles
    ).ravel()
    delta_keys = np.setxor1d(
        text_ids * num_distinct + shingle_ids, majority_keys, assume_unique=True
    )
    text_ids, shingle_ids = np.divmod(delta_keys, num_distinct)
    lengths = np.bincount(text_ids, minlength=len(texts))
    offsets = lengths_to_offsets(lengths)

    overlaps = np.zeros(len(left), np.int64)
    in_left = np.zeros(num_distinct, bool)
    for left_id, start, count in zip(
        *np.unique(left, return_index=True, return_counts=True)
    ):
        left_shingles = shingle_ids[offsets[left_id] : offsets[left_id + 1]]
        right_ids = right[start : start + count]
        in_left[left_shingles] = True
        matches = in_left[
            shingle_ids[concat_ranges(offsets[right_ids], lengths[right_ids])]
        ]
        overlaps[start : start + count] = sum_segments(
            matches, lengths_to_offsets(lengths[right_ids])
        )
        in_left[left_shingles] = False
    symmetric_diff = lengths[left] + lengths[right] - 2 * overlaps
    total = sizes[left] + sizes[right]
    return (total - symmetric_diff) / (total + symmetric_diff)


def _build_shingle_columns(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list, np.ndarray]:
    """Return all shingles as one array per word position, plus per-text shingle offsets.

    A non-empty text with fewer than ``width`` words produces a single zero-padded shingle.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padded = np.insert(words, np.repeat(offsets[1:], width), 0)
    starts = concat_ranges(offsets[:-1] + width * np.arange(len(lengths)), counts)
    return [padded[starts + position] for position in range(width)], lengths_to_offsets(
        counts
    )


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the distinct (text id, shingle id) pairs and the number of distinct shingles."""
    words, word_offsets = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy() + 1
    columns, offsets = _build_shingle_columns(word_ids, word_offsets, width)
    shingle_matrix = np.column_stack(columns)
    byte_offsets = np.arange(len(shingle_matrix) + 1) * width * shingle_matrix.itemsize
    encoded = to_binary_array(shingle_matrix.ravel(), byte_offsets).dictionary_encode()
    num_distinct = len(encoded.dictionary)
    pair_keys = np.sort(
        offsets_to_segment_ids(offsets) * num_distinct + encoded.indices.to_numpy()
    )
    return (
        *np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], num_distinct),
        num_distinct,
    )


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, hashes: int, seed: int
) -> np.ndarray:
    """Return each text's minimum shingle hash under each random 32-bit affine permutation."""
    factors, shifts = np.random.default_rng(seed).integers(
        1 << 32, size=(2, hashes), dtype="u4"
    )
    minima = np.full((len(offsets) - 1, hashes), np.iinfo(np.uint32).max, np.uint32)
    segment_ids = offsets_to_segment_ids(offsets)
    for start in range(0, len(shingles), _CHUNK_SIZE):
        chunk = shingles[start : start + _CHUNK_SIZE]
        text_ids, text_starts = np.unique(
            segment_ids[start : start + _CHUNK_SIZE], return_index=True
        )
        chunk_minima = [
            np.minimum.reduceat(chunk * factor + shift, text_starts)
            for factor, shift in zip(factors | 1, shifts)
        ]
        minima[text_ids] = np.minimum(minima[text_ids], np.transpose(chunk_minima))
    return minima
