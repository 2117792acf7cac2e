"""Tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from tillbook.llm.batches import to_bytes_and_offsets

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE. Matching whitespace in blocks gives the same matches
# and prevents a regex stack overflow on runs of millions of whitespace characters.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"

# Long words are not cached: in a writing system without spaces, one may be an entire document.
_REMEMBERED_WORDS = 1 << 18
_REMEMBERED_LENGTH = 64


class Vocabulary(NamedTuple):
    """The contents of a BPE rank file, serialized with tasks so executors need no local copy."""

    ranks: bytes

    def encoding(self) -> tiktoken.Encoding:
        """Build the tokenizer, using the next unused id as the end-of-text token."""
        pairs = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
        return tiktoken.Encoding(
            "bpe",
            pat_str=_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that computes each text's exact token count, caching per-word counts."""
        encode = self.encoding().encode_ordinary
        cached_count = lru_cache(_REMEMBERED_WORDS)(lambda word: len(encode(word)))

        def count_word_tokens(word: str) -> int:
            return (
                cached_count(word)
                if len(word) <= _REMEMBERED_LENGTH
                else len(encode(word))
            )

        def count_tokens(texts: pa.Array) -> np.ndarray:
            words, text_offsets = _pretokenize(texts)
            encoded = words.dictionary_encode()
            counts = np.fromiter(
                map(
                    count_word_tokens, encoded.dictionary.to_numpy(zero_copy_only=False)
                ),
                int,
            )
            return np.diff(
                np.append(0, np.cumsum(counts[encoded.indices.to_numpy()]))[
                    text_offsets
                ]
            )

        return count_tokens


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``.tiktoken`` rank file; by default :data:`VOCABULARY_FILE` in ``$TOKENIZER_DIR``."""
    return Vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).read_bytes()
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks that can be tokenized independently with the same result.

    Returns the chunks and each text's offsets into them. Splitting is safe because the pattern
    always starts a new match at a space adjacent to a visible character.
    """
    content, text_offsets = to_bytes_and_offsets(texts)
    is_visible = (content > ord(" ")) & (content <= ord("~"))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-2] = (content[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(content)
    words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
    return words, word_offsets.searchsorted(text_offsets)
