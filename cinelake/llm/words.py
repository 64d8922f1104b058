"""Tokenize chunks of texts into words or code points, and hash word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cinelake.llm.arrays import count_values, lengths_to_offsets, ranges, mix_hashes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words are read in fixed-size blocks. Partial blocks are padded with a byte that never occurs in valid UTF-8.
_BLOCK_BYTES = 8
_PADDING_BYTE = 0xFF
_PADDING_MASKS = (
    np.triu(np.full((_BLOCK_BYTES + 1, _BLOCK_BYTES), _PADDING_BYTE, np.uint8))
    .view(np.uint64)
    .ravel()
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: text ``i`` consists of the words ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.

    Per-word operations run once on the vocabulary, which is several times smaller than the texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into non-empty words on space, tab, line feed, vertical tab, form feed and carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class WordSpans:
    """The words of :func:`split_words` as byte spans in ``data``; text ``i`` starts at span ``offsets[i]``.

    Avoids copying words and building a vocabulary, which dominate the cost when words are only looked up or counted.
    """

    data: pa.Buffer
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> WordSpans:
        # The padding separates texts and makes it safe to read a full block from any byte of a word.
        empty, padding = pa.array(["", " " * _BLOCK_BYTES], pa.large_string())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_string()), empty, padding, null_handling="replace"
        )
        data = padded.buffers()[2]
        text_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        byte_values = np.frombuffer(data, np.uint8, text_offsets[-1])
        in_word = np.concatenate(
            [[False], (byte_values != 32) & (byte_values - 9 > 13 - 9)]
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2].copy()
        return WordSpans(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices``, which must be in ascending order."""
        starts = self.starts.take(indices)
        boundaries = np.append(
            0, np.column_stack([starts, starts + self.sizes.take(indices)])
        )
        gaps_and_words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), self.data
        )
        return gaps_and_words.take(np.arange(1, len(boundaries), 2))

    def blocks(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the first block of each span, padded and packed into a uint64."""
        sliding_blocks = np.ndarray(
            max(self.data.size - _BLOCK_BYTES + 1, 0), np.uint64, self.data, strides=1
        )
        return sliding_blocks[starts] | _PADDING_MASKS.take(sizes, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all of its bytes."""
        sums = self.blocks(self.starts, self.sizes)
        long_indices = np.flatnonzero(self.sizes > _BLOCK_BYTES)
        n_tail_blocks = (self.sizes.take(long_indices) - 1) // _BLOCK_BYTES
        word_indices = np.repeat(long_indices, n_tail_blocks)
        offsets = ranges(1, n_tail_blocks) * _BLOCK_BYTES
        tail_blocks = self.blocks(
            self.starts.take(word_indices) + offsets,
            self.sizes.take(word_indices) - offsets,
        )
        np.add.at(
            sums,
            word_indices,
            mix_hashes(mix_hashes(tail_blocks) + offsets.view(np.uint64)),
        )
        return mix_hashes(sums)


def count_word_frequencies(
    chunks: Iterable[pa.Array],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of distinct words and their counts across all chunks. Short words are counted as packed uint64s."""
    short_words = [np.zeros(0, np.uint64)]
    long_words = []
    for words in map(WordSpans.of, chunks):
        short_words.append(
            words.blocks(words.starts, words.sizes).compress(
                words.sizes <= _BLOCK_BYTES
            )
        )
        long_words.append(words.take(np.flatnonzero(words.sizes > _BLOCK_BYTES)))
    blocks, counts = count_values(np.concatenate(short_words))
    byte_values = blocks.view(np.uint8).reshape(-1, _BLOCK_BYTES)
    buffers = (
        lengths_to_offsets((byte_values != _PADDING_BYTE).sum(axis=1)),
        byte_values[byte_values != _PADDING_BYTE],
    )
    yield pa.LargeStringArray.from_buffers(
        len(blocks), *map(pa.py_buffer, buffers)
    ), counts
    distinct_words, counts = (
        pa.chunked_array(long_words, pa.large_string()).value_counts().flatten()
    )
    yield distinct_words, counts.to_numpy()


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    strings = texts.to_pylist()
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return points, np.fromiter(map(len, strings), np.int64, len(strings))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for shift in range(1, width):
        combined = combined * _HASH_MULTIPLIER + hashes[shift : shift + n_windows]
    return mix_hashes(combined)
