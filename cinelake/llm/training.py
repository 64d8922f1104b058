"""Shared training utilities for the small NumPy models: bounded sampling and Adam optimisers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from cinelake.llm.batches import sanitized_text
from cinelake.sources.storage import stage

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes for a classifier's training sample. Texts are never truncated."""

    max_rows: int = 5_000
    max_bytes: int = 24 << 20


def deterministic_random(*columns: str) -> Column:
    """Return a deterministic pseudo-random value in [0, 1), derived from a hash of ``columns``."""
    return (shiftrightunsigned(xxhash64(*columns), 11) / 2**53).alias("draw")


def bottom_k_sample(df: DataFrame, n_rows: int, k: int) -> pa.Table:
    """Return the ``k`` distinct rows with the lowest ``draw``, in order. ``n_rows`` is the approximate input size.

    Rows are pre-filtered on a threshold so that only a small multiple of ``k`` are shuffled, regardless of the number
    of tasks. The threshold is raised if too few rows remain after deduplication.
    """
    threshold = 3 * k / max(n_rows, 1)
    while True:
        sample = (
            df.filter(col("draw") < threshold)
            .distinct()
            .orderBy("draw")
            .limit(k)
            .toArrow()
        )
        if len(sample) == k or threshold >= 1:
            return sample.sort_by("draw")
        threshold *= 8


def sample_texts(df: DataFrame, limits: SampleLimits, *extra_columns: str) -> pa.Table:
    """Deterministically sample distinct rows of ``text`` and ``extra_columns``, keeping all if they fit ``limits``."""
    text_bytes = octet_length("text").alias("size")
    eligible_df = df.select(sanitized_text(), *extra_columns).filter(
        text_bytes <= limits.max_bytes
    )
    keyed_df = eligible_df.select("*", deterministic_random("text", *extra_columns))
    candidates = bottom_k_sample(
        keyed_df.select("draw", text_bytes), df.count(), limits.max_rows
    )
    sample_keys = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= limits.max_bytes
    ]
    sample_df = keyed_df.filter(col("draw") <= max(sample_keys.tolist(), default=-1.0))
    return sample_df.distinct().toArrow().sort_by("draw").drop_columns("draw")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Sample texts with their label columns. Only the sampled labels are broadcast-joined to the texts."""
    matched_df = stage(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sample = bottom_k_sample(
        matched_df.select("*", deterministic_random(*matched_df.columns)),
        matched_df.count(),
        limits.max_rows,
    )
    sample_df = docs.sparkSession.createDataFrame(
        sample.drop_columns("draw"), matched_df.schema
    )
    label_columns = [name for name in labels.columns if name != "doc_id"]
    return sample_texts(
        docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id"),
        limits,
        *label_columns,
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(
        self, weights: Weights, beta1: float = 0.9, beta2: float = 0.99
    ) -> None:
        self.weights = weights
        self.momentum = beta1
        self.memory = beta2
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}
        self.n_steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.n_steps += 1
        learning_rate *= (1 - self.memory**self.n_steps) ** 0.5 / (
            1 - self.momentum**self.n_steps
        )
        for name, gradient in gradients.items():
            self.means[name] += (1 - self.momentum) * (gradient - self.means[name])
            self.squares[name] += (1 - self.memory) * (
                gradient * gradient - self.squares[name]
            )
            self.weights[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )


class EmbeddingAdam:
    """Equivalent of :class:`Adam` for sparse ``embedding`` gradients. Updates a copy of the initial weights ``start``.

    All ``weights`` are views into one table. Moments are stored with their shared decay factored out, so only rows
    with a gradient need their moments rewritten. Every row's weights are still updated on every step.
    """

    def __init__(self, start: Weights, beta1: float = 0.9, beta2: float = 0.99) -> None:
        self.momentum = beta1
        self.memory = beta2
        self.n_steps = 0
        self.names = sorted(start, key=lambda name: name != "embedding")
        (n_rows, width), dtype = start["embedding"].shape, start["embedding"].dtype
        end_offsets = np.cumsum([start[name].size for name in self.names])
        self.padding = np.zeros(-end_offsets[-1] % width, dtype)
        self.table = self._as_rows(start)
        flat_views = dict(zip(self.names, np.split(self.table.ravel(), end_offsets)))
        self.weights = {
            name: flat_views[name].reshape(values.shape)
            for name, values in start.items()
        }
        self.other_rows = np.arange(n_rows, len(self.table))
        self.means, self.roots = np.zeros_like(self.table), np.zeros_like(self.table)
        self.mean_decay = self.root_decay = 1.0
        self.whole_row = np.dtype((np.void, width * dtype.itemsize))

    def _as_rows(self, arrays: Weights) -> np.ndarray:
        flat = np.concatenate(
            [*(arrays[name].ravel() for name in self.names), self.padding],
            dtype=self.padding.dtype,
        )
        return flat.reshape(-1, arrays["embedding"].shape[1])

    def step(
        self, row_ids: np.ndarray, gradients: Weights, learning_rate: float
    ) -> None:
        """Apply one update. ``row_ids`` must be distinct, with one embedding gradient row for each."""
        if min(self.mean_decay, self.root_decay) < 1e-6:
            self.means *= self.mean_decay
            self.roots *= self.root_decay
            self.mean_decay = self.root_decay = 1.0
        self.n_steps += 1
        self.mean_decay *= self.momentum
        self.root_decay *= self.memory**0.5
        row_ids = np.concatenate([row_ids, self.other_rows])
        gradient = self._as_rows(gradients)
        means = self.means.take(row_ids, axis=0)
        squares = np.square(self.roots.take(row_ids, axis=0))
        means += (1 - self.momentum) / self.mean_decay * gradient
        squares += (
            (1 - self.memory) / self.root_decay**2 * np.square(gradient, out=gradient)
        )
        self.means.view(self.whole_row).put(row_ids, means.view(self.whole_row))
        self.roots.view(self.whole_row).put(
            row_ids, np.sqrt(squares, out=squares).view(self.whole_row)
        )

        learning_rate *= (1 - self.memory**self.n_steps) ** 0.5 / (
            1 - self.momentum**self.n_steps
        )
        updates = self.roots + 1e-8 / self.root_decay
        np.divide(self.means, updates, out=updates)
        updates *= learning_rate * self.mean_decay / self.root_decay
        self.table -= updates
