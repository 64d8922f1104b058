"""Cross-polytope LSH for cosine similarity, with fast Hadamard rotations and multiprobe (Andoni et al., 2015).

A vector is rotated pseudo-randomly and hashed to the nearest vertex of a cross-polytope: the axis and sign of its
largest-magnitude coordinate. A bucket key combines several such vertices. In each table, a vector is indexed in its
top-scoring (home) bucket and also probes the next best ones, so few tables are needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from cinelake.llm.arrays import mix_hashes

# Number of coordinates used after a rotation. Fixed so that collision probability is independent of input dimension.
_NUM_AXES = 64
_TRANSFORMS_PER_ROTATION = 3

# Upper bound on the average number of unrelated vectors per bucket.
_BUCKET_LOAD_FACTOR = 0.05
_SIMULATED_PAIRS = 20_000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in ``O(d log d)``; ``d`` must be a power of two."""
    size = len(columns)
    current = np.ascontiguousarray(columns * size**-0.5)
    scratch = np.empty_like(current)
    for level in range(size.bit_length() - 1):
        halves = current.reshape(1 << level, 2, -1)
        result = scratch.reshape(1 << level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
        current, scratch = scratch, current
    return current


def _nearest_vertices(rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``count`` nearest vertices and its projection onto each."""
    remaining = np.abs(rotated)
    axes = np.empty((len(rotated), count), np.intp)
    for rank in range(count):
        axes[:, rank] = remaining.argmax(axis=1)
        remaining[np.arange(len(rotated)), axes[:, rank]] = -1
    coordinates = np.take_along_axis(rotated, axes, axis=1)
    return (2 * axes + (coordinates < 0)).astype(np.uint64), np.abs(coordinates)


def _top_probe_buckets(rotations: list[np.ndarray], n_probes: int) -> np.ndarray:
    """Return each row's top ``n_probes`` bucket codes (one vertex per rotation), by descending total projection."""
    codes, scores = _nearest_vertices(rotations[0], n_probes)
    for rotated in rotations[1:]:
        vertices, vertex_scores = _nearest_vertices(rotated, n_probes)
        codes = (codes[:, :, None] * (2 * _NUM_AXES) + vertices[:, None, :]).reshape(
            len(codes), -1
        )
        scores = (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
            len(codes), -1
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
        codes = np.take_along_axis(codes, top_indices, axis=1)
        scores = np.take_along_axis(scores, top_indices, axis=1)
    return codes


def probes_home_bucket(
    query_buckets: np.ndarray, indexed_buckets: np.ndarray
) -> np.ndarray:
    """Return whether each query probes the home bucket of its paired indexed vector, within one hash table."""
    return (query_buckets == indexed_buckets[:, :1]).any(axis=1)


@dataclass(frozen=True)
class CrossPolytopeHash:
    n_tables: int
    n_polytopes: int
    n_probes: int
    seed: int = 0

    @staticmethod
    def tuned(
        n_vectors: int, threshold: float, miss_rate: float, n_probes: int
    ) -> CrossPolytopeHash:
        """Choose enough buckets for ``n_vectors`` and enough tables to meet ``miss_rate`` at the threshold."""
        n_polytopes = max(
            2,
            math.ceil(math.log(max(n_vectors, 1) / _BUCKET_LOAD_FACTOR, 2 * _NUM_AXES)),
        )
        single_table = CrossPolytopeHash(1, n_polytopes, n_probes)
        table_miss_rate = max(
            1 - single_table.meeting_chance(threshold), 1 / _SIMULATED_PAIRS
        )
        if table_miss_rate == 1:
            raise ValueError(
                f"a cosine of {threshold} is too low to be found by hashing"
            )
        return replace(
            single_table,
            n_tables=math.ceil(math.log(miss_rate) / math.log(table_miss_rate)),
        )

    def meeting_chance(self, cosine: float) -> float:
        """Estimate the per-table collision probability by simulating rotated coordinates as correlated Gaussians."""
        shape = (2, self.n_polytopes, _SIMULATED_PAIRS, _NUM_AXES)
        first, noise = np.random.default_rng(self.seed).standard_normal(
            shape, np.float32
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        left, right = (
            _top_probe_buckets(list(rotations), self.n_probes)
            for rotations in (first, second)
        )
        return float(
            np.mean(probes_home_bucket(left, right) | probes_home_bucket(right, left))
        )

    def buckets(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return bucket keys by vector, table and probe, salted to separate ``scopes``. Probe 0 is the home bucket."""
        n_vectors, dimension = vectors.shape
        padded = np.zeros(
            (max(_NUM_AXES, 1 << (dimension - 1).bit_length()), n_vectors), np.float32
        )
        padded[:dimension] = vectors.T
        shape = (
            self.n_tables,
            self.n_polytopes,
            _TRANSFORMS_PER_ROTATION,
            len(padded),
            1,
        )
        all_signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)

        def rotate(sign_flips: np.ndarray) -> np.ndarray:
            rotated = padded
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            return np.ascontiguousarray(rotated[:_NUM_AXES].T)

        codes = np.stack(
            [
                _top_probe_buckets(list(map(rotate, table)), self.n_probes)
                for table in all_signs
            ],
            axis=1,
        )
        salts = mix_hashes(
            scopes.view(np.uint64)[:, None] + np.arange(self.n_tables, dtype=np.uint64)
        )
        return (codes ^ salts[:, :, None]).view(np.int64)
