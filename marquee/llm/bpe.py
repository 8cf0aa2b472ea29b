"""Byte-level BPE as a tree reduction: encode each half of a text, then re-encode around the split.

Encodings form a monoid whose product is the encoding of the concatenated texts. That product is
cheap because of *stable boundaries*: positions where the split pattern ends a match regardless of
context, so that ``encode(x + y) == encode(x) + encode(y)``. No match of the pattern continues from
a letter to a non-letter, from a digit to a non-digit, or from a non-space to a space; no match
before such a boundary depends on what follows it; and the pattern has no lookbehind. Merges never
cross matches. So once a window around the split point reaches a stable boundary on both sides, the
tokens outside it are final, and only the window is re-encoded.
"""

import base64
import heapq
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import (
    flatten_lists,
    to_list_array,
    map_column,
    lengths_to_offsets,
    sanitize_text,
)

# The GPT-2 style pre-tokenization pattern, and the boundaries at which it always splits.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BOUNDARY_PATTERN = r"\p{L}\P{L}|\p{N}\P{N}|\S\s"

_PIECE_RE = regex.compile(SPLIT_PATTERN)
_FIRST_BOUNDARY_RE = regex.compile(_BOUNDARY_PATTERN)
_LAST_BOUNDARY_RE = regex.compile(_BOUNDARY_PATTERN, regex.REVERSE)

_INITIAL_WINDOW_SIZE = 16
_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame,
    ranks: dict[bytes, int],
    keep: Sequence[str] | None = None,
    leaf_chars: int = 1024,
) -> DataFrame:
    """Tokenize each full text into ``token_ids``, retaining the ``keep`` columns (default: all).

    Texts are recursively halved to at most ``leaf_chars`` characters, which does not affect the
    result. There are no special tokens. Rows are encoded independently, with null treated as empty.
    """
    encoder = TreeEncoder(ranks, leaf_chars)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = [encoder.encode(text) for text in texts.to_pylist()]
        return [
            to_list_array(
                np.concatenate(encoded),
                lengths_to_offsets([len(ids) for ids in encoded]),
            )
        ]

    return map_column(
        documents, sanitize_text(), encode_batch, "token_ids array<int>", keep
    )


def decode(
    encoded_df: DataFrame,
    ranks: dict[bytes, int],
    keep: Sequence[str] | None = None,
    leaf_tokens: int = 1024,
) -> DataFrame:
    """Decode ``token_ids`` into ``decoded`` bytes, retaining the ``keep`` columns (default: all).

    Each half is decoded recursively and the results are concatenated. Null lists and null ids
    produce no bytes; an out-of-vocabulary id raises an error.
    """
    if leaf_tokens < 1:
        raise ValueError("leaf_tokens must be positive")
    id_to_token = {rank: token for token, rank in ranks.items()}

    def decode_ids(ids: np.ndarray) -> bytes:
        if len(ids) <= leaf_tokens:
            return b"".join(map(id_to_token.__getitem__, ids.tolist()))
        return decode_ids(ids[: len(ids) // 2]) + decode_ids(ids[len(ids) // 2 :])

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        ids, offsets = flatten_lists(id_lists)
        offsets = lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        segments = np.split(ids.drop_null().to_numpy(), offsets[1:-1])
        return [pa.array(map(decode_ids, segments), pa.binary())]

    return map_column(
        encoded_df,
        F.coalesce("token_ids", F.array()),
        decode_batch,
        "decoded binary",
        keep,
    )


class TreeEncoder:
    """Encodes one text at a time, packing ids into bytes internally for cheap concatenation."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int):
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        self._pieces = _PieceCache(ranks)
        self._leaf_chars = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for a text."""
        return np.frombuffer(self._reduce(text, 0, len(text)), np.int32)

    def _reduce(self, text: str, start: int, end: int) -> bytes:
        if end - start <= self._leaf_chars:
            return self._leaf(text[start:end])
        mid = (start + end) // 2
        left = self._reduce(text, start, mid)
        right = self._reduce(text, mid, end)
        low, high = _find_stable_window(text, start, mid, end)
        stable_prefix = left[: len(left) - len(self._leaf(text[low:mid]))]
        stable_suffix = right[len(self._leaf(text[mid:high])) :]
        return stable_prefix + self._leaf(text[low:high]) + stable_suffix

    def _leaf(self, text: str) -> bytes:
        return b"".join(
            map(self._pieces.__getitem__, _PIECE_RE.findall(text, concurrent=False))
        )


def _find_stable_window(text: str, start: int, mid: int, end: int) -> tuple[int, int]:
    """Double a window around ``mid`` until each side has a stable boundary or spans its half."""
    width = _INITIAL_WINDOW_SIZE
    while True:
        low = max(start, mid - width)
        high = min(end, mid + width)
        before = _LAST_BOUNDARY_RE.search(text, low, mid)
        after = _FIRST_BOUNDARY_RE.search(text, mid, high)
        if (before or low == start) and (after or high == end):
            return before.start() + 1 if before else start, (
                after.start() + 1 if after else end
            )
        width *= 2


class _PieceCache(dict):
    """A bounded cache mapping split pattern matches to their packed token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", _byte_pair_merge(piece.encode(), self._ranks)).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) == _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def _byte_pair_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-rank adjacent pair, leftmost first, until no pair is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Tokens form a linked list indexed by start offset. A next pointer of 0 marks a removed token.
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pairs = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, middle, end = heapq.heappop(pairs)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start > 0 and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_start[start], start, end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heapq.heappush(pairs, (rank, start, end, next_start[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(next_start) if end]
