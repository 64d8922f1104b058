"""Pretrained byte-level BPE tokenizer for texts of any length."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that the vocabulary was trained with.
TEXT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pattern for words that are each prefixed with one space. Tokens never cross word boundaries.
WORD_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"

# BPE merging is quadratic in the length of an unbroken run, so texts are encoded in segments that end on a token
# boundary: before a word's leading space. Only runs of thousands of characters without one are split elsewhere.
_SEGMENT_PATTERN = re.compile(r".{1,4096}(?= \S|\Z)|.{4096}", re.DOTALL | re.ASCII)
_MAX_SEGMENT_LENGTH = 4096

# A space followed by non-ASCII whitespace does not always start a new token.
_SPACE_BEFORE_WIDE_SPACE = (
    r" [\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each word's leading space. Return the byte pieces (at least one per text) and per-text offsets."""
    _, offsets_buffer, data = pa.concat_arrays(
        [texts.cast(pa.large_binary())]
    ).buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    codes = np.frombuffer(data, np.uint8, text_offsets[-1])
    is_word_start = np.zeros(len(codes) + 1, bool)
    is_word_start[1:-1] = (
        (codes[:-1] == 32) & (codes[1:] != 32) & ((codes[1:] < 9) | (codes[1:] > 13))
    )
    is_word_start[text_offsets] = False
    space_positions = np.flatnonzero(is_word_start) - 1
    first_space_indices = np.searchsorted(space_positions, text_offsets)
    split_points = np.insert(space_positions, first_space_indices, text_offsets)
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(split_points) - 1,
        [None, pa.py_buffer(split_points), data],
    )
    return pieces, first_space_indices + np.arange(len(first_space_indices))


@dataclass(frozen=True)
class Subwords:
    """BPE tokenizer that is broadcast and built once per worker. The end-of-text id follows the last vocabulary id."""

    encoding: Broadcast
    end_of_text: int
    byte_lengths: np.ndarray = field(compare=False)

    @staticmethod
    def load(
        spark: SparkSession, path: str | None = None, pattern: str = TEXT_PATTERN
    ) -> Subwords:
        """Load a ``.tiktoken`` rank file, from ``TOKENIZER_DIR`` by default. Only the driver needs the file."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_TOKENIZER_FILE}"
            )
        with open(
            path
            or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE),
            "rb",
        ) as rank_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, rank_file)
            }
        encoding = tiktoken.Encoding(
            "subwords", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        byte_lengths = np.array(
            [len(token) for token in sorted(ranks, key=ranks.get)], np.int32
        )
        return Subwords(
            spark.sparkContext.broadcast(encoding), len(ranks), byte_lengths
        )

    def spellings(self) -> list[bytes]:
        """Return the bytes for each token id. The end-of-text token maps to empty bytes."""
        return [*self.encoding.value.decode_tokens_bytes(range(self.end_of_text)), b""]

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids, without an end-of-text token."""
        encoded_segments = [
            self.encoding.value.encode_to_numpy(segment)
            for segment in _SEGMENT_PATTERN.findall(text)
        ]
        return np.concatenate([np.zeros(0, np.uint32), *encoded_segments]).view(
            np.int32
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count, matching :meth:`encode`. Each distinct word is encoded only once."""
        pieces, offsets = _split_before_words(texts)
        has_long_run = (
            np.maximum.reduceat(pc.binary_length(pieces).to_numpy(), offsets[:-1])
            > _MAX_SEGMENT_LENGTH
        )
        needs_fallback = has_long_run | np.asarray(
            pc.match_substring_regex(texts, _SPACE_BEFORE_WIDE_SPACE)
        )
        is_word = np.repeat(~needs_fallback, np.diff(offsets))
        is_word[offsets[:-1]] = False
        words = pieces.filter(is_word).dictionary_encode()
        joined_words = b"".join(
            words.dictionary.to_numpy(zero_copy_only=False)
        ).decode()
        token_ends = self.byte_lengths[
            self.encoding.value.encode_to_numpy(joined_words)
        ].cumsum()
        word_ends = np.searchsorted(
            token_ends, pc.binary_length(words.dictionary).to_numpy().cumsum(), "right"
        )
        tokens_per_piece = np.zeros(len(pieces), np.int64)
        tokens_per_piece[is_word] = np.diff(word_ends, prepend=0)[
            words.indices.to_numpy()
        ]
        remainders = pc.if_else(
            needs_fallback, texts, pieces.take(offsets[:-1]).cast(texts.type)
        ).to_pylist()
        tokens_per_piece[offsets[:-1]] = [
            len(self.encode(remainder)) for remainder in remainders
        ]
        return np.add.reduceat(tokens_per_piece, offsets[:-1])
