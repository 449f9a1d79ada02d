"""Encode text to token ids using a Hugging Face `tokenizers` file."""

import json
import os
import re
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20

# Pre-tokenization pattern for byte-level BPE. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches anything outside Latin, Greek, Cyrillic and general punctuation, the ranges that all recent Unicode
# versions classify identically.
_UNSTABLE_CHARACTERS = re.compile(
    r"[^\x00-\N{CYRILLIC SMALL LETTER EL WITH DESCENDER}\N{HYPHEN}-\N{HYPHENATION POINT}]"
)

# The `tiktoken` regex engine overflows its stack on about a million consecutive whitespace characters.
_FAST_CHARACTERS = 500_000


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map the symbols from U+0100 onward back to space and the non-printable bytes. Other bytes represent themselves."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(remapped_bytes)}


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Plain byte-level BPE uses `tiktoken` with the same vocabulary, which is about eight times as fast. Any
    tokenizer or text on which the two libraries could disagree falls back to `tokenizers`.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self.is_byte_level = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
        )
        self._fast = (
            self._as_ranks(model)
            if self.is_byte_level and model.get("type") == "BPE"
            else None
        )

    def __reduce__(self):
        return encoder_of, (self._definition,)

    @staticmethod
    def _as_ranks(model: dict) -> tiktoken.Encoding | None:
        """Convert the model to a `tiktoken` encoding. Return None unless it is plain BPE with ids in merge order."""
        if any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ):
            return None
        merged_ids = (
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        )
        if any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)):
            return None
        symbol_to_byte = _build_symbol_to_byte_map()
        ranks = {
            token.translate(symbol_to_byte).encode("latin-1", "replace"): rank
            for token, rank in model["vocab"].items()
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _can_be_fast(self, text: str) -> bool:
        if (
            not self._fast
            or len(text) > _FAST_CHARACTERS
            or any(map(text.__contains__, self.added_tokens))
        ):
            return False
        return text.isascii() or not _UNSTABLE_CHARACTERS.search(text)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the whole text."""
        if self._can_be_fast(text):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(
            self._fast.encode_ordinary(text)
            if self._can_be_fast(text)
            else self.encode(text)
        )


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per Python worker."""
    return Encoder(definition)


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Broadcast[Encoder]:
    """Load a tokenizer file and broadcast its encoder. Defaults to `byte_bpe_50k.json` in `$TOKENIZER_DIR`."""
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    if tokenizer_file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(
        encoder_of(tokenizer_file.read_text(encoding="utf-8"))
    )
