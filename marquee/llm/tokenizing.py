"""Apply a ``tokenizers`` model to batches of texts."""

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from marquee.llm.batches import lengths_to_offsets
from marquee.llm.bpe import SPLIT_PATTERN

ID_TYPE = np.dtype("<u4")

# tiktoken overflows its stack on a million consecutive spaces; this limit stays below that.
_MAX_FAST_PATH_LENGTH = 500_000


class BatchTokenizer:
    """Encode texts with the tokenizer in a JSON ``definition``, without adding special tokens.

    Special token strings are treated as ordinary text, so documents cannot inject them. Plain
    byte-level BPE models run on tiktoken, which produces the same ids several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._general: Tokenizer | None = None
        ranks = _extract_bpe_ranks(json.loads(definition))
        self._fast = ranks and tiktoken.Encoding(
            "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Texts must be non-null."""
        ids = [self._encode_one(text) for text in texts.to_pylist()]
        return np.concatenate(ids, dtype=ID_TYPE), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_one(self, text: str) -> np.ndarray:
        if self._fast and len(text) <= _MAX_FAST_PATH_LENGTH:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.encode_special_tokens = True
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _extract_bpe_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return token ranks for a plain byte-level BPE model with ids in merge order, else ``None``."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if not (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and definition.get("normalizer") is None
        and all(token["special"] for token in definition.get("added_tokens", ()))
    ):
        return None

    # Byte-level BPE maps visible bytes to themselves and the rest to code points starting at 256.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    codepoint_to_byte = dict(enumerate(sorted({*range(256)} - {*visible_bytes}), 256))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, visible_bytes), *map(chr, codepoint_to_byte), *merged]
    if any(model["vocab"].get(token) != rank for rank, token in enumerate(tokens)):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
