"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = False
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], offsets[1:] - offsets[:-1]


def find_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Binary-search an ascending array and return the index of each value, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total weight, excluding the last item, is at most ``limit``."""
    offsets = run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SortedHashIndex:
    """Prefix index over ascending uint64 hashes. Hashes are uniform, so leading bits give an approximate position."""

    ordered: np.ndarray

    @cached_property
    def _firsts(self) -> tuple[int, np.ndarray]:
        """The right shift that extracts a hash prefix, and the start offset of each prefix bucket."""
        bits = len(self.ordered).bit_length() + 1
        bucket_sizes = np.bincount(
            (self.ordered[:-1] >> 64 - bits).view(np.int64), minlength=1 << bits
        )
        return 64 - bits, lengths_to_offsets(bucket_sizes).astype(
            np.min_scalar_type(len(self.ordered))
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index, or -1. The few unresolved after two probes fall back to :func:`find_sorted`."""
        if not len(self.ordered):
            return np.full(len(hashes), -1)
        shift, bucket_offsets = self._firsts
        indices = bucket_offsets.take((hashes >> shift).view(np.int64)).astype(np.intp)
        indices += self.ordered.take(indices) < hashes
        candidates = self.ordered.take(indices, mode="clip")
        indices[candidates > hashes] = -1
        unresolved = np.flatnonzero(candidates < hashes)
        indices[unresolved] = find_sorted(self.ordered, hashes.take(unresolved))
        return indices


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def count(
        rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
    ) -> CsrMatrix:
        """Build a count matrix from (row, column) index pairs."""
        bits = (n_columns - 1).bit_length()
        dtype = np.int32 if n_rows << bits < 1 << 31 else np.int64
        packed_keys, counts = count_values(
            rows.astype(dtype, copy=False) << bits | columns.astype(dtype, copy=False)
        )
        offsets = np.searchsorted(
            packed_keys, np.arange(n_rows + 1, dtype=dtype) << bits
        )
        return CsrMatrix(
            offsets, (packed_keys & ((1 << bits) - 1)).astype(np.intp), counts
        )

    @staticmethod
    def stack(matrices: Sequence[CsrMatrix]) -> CsrMatrix:
        return CsrMatrix(
            lengths_to_offsets(np.concatenate([matrix.lengths for matrix in matrices])),
            np.concatenate([matrix.columns for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> CsrMatrix:
        lengths = self.lengths[rows]
        indices = ranges(self.offsets[rows], lengths)
        return CsrMatrix(
            lengths_to_offsets(lengths), self.columns[indices], self.values[indices]
        )

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return segment_sums(
            vector[self.columns] * self.values, self.offsets, np.float64
        )

    def transposed_dot(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(vector, self.lengths) * self.values, n_columns
        )
