"""Token counting with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import cache, lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column

from pledgeline.functions.columns import ColumnOrName
from pledgeline.llm.tasks import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN always splits before a space that starts a word, so words can be counted separately.
_WORD_START = re.compile(r" (?=\S)")
_MAX_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 64
# tiktoken's regex overflows its stack on a million spaces, so longer segments are pre-tokenized here.
_MAX_SPLIT_LENGTH = 100_000


def load_bpe_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a BPE file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass a vocabulary file, or set TOKENIZER_DIR to the folder that holds it"
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    lines = map(bytes.split, file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def token_count(text: ColumnOrName, vocabulary: str | None = None) -> Column:
    """Return the exact number of tokens in the full text, or 0 for null.

    Most words repeat, so each task keeps an LRU cache of per-word token counts.
    """
    ranks = load_bpe_ranks(vocabulary)

    def count_chunks(chunks):
        @cache
        def get_encoding(pattern: str) -> tiktoken.Encoding:
            return tiktoken.Encoding(
                "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )

        def count_segment(segment: str) -> int:
            if len(segment) < _MAX_SPLIT_LENGTH:
                return len(get_encoding(SPLIT_PATTERN).encode_ordinary(segment))
            pieces = regex.findall(SPLIT_PATTERN, segment)
            return sum(
                len(get_encoding("(?s).+").encode_ordinary(piece)) for piece in pieces
            )

        def count_word(word: str) -> int:
            return count_segment(" " + word)

        count_cached = lru_cache(_MAX_CACHE_SIZE)(count_word)

        def count_tokens(document: str) -> int:
            first, *words = _WORD_START.split(document)
            counts = [
                count_cached(w) if len(w) < _MAX_CACHED_WORD_LENGTH else count_word(w)
                for w in words
            ]
            return count_segment(first) + sum(counts)

        for texts in chunks:
            yield pa.array(map(count_tokens, texts), pa.int64())

    return map_texts(count_chunks, text, "bigint")
