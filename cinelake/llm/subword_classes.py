"""Cluster subwords by their preceding context using the exchange algorithm (Uszkoreit and Brants, 2008).

A two-level softmax uses the context only to predict a class. It loses the least information when a subword is
independent of the context given its class, which is the objective this clustering optimises.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.batches import Columns, lists_to_matrix, map_batches

_WINDOWS_PER_BATCH = 2048

# Coalesce input splits because each task emits a full count table, however few windows it reads.
_SPLITS_PER_TASK = 16


def count_bigrams(
    windows: DataFrame,
    id_to_row: np.ndarray,
    n_contexts: int,
    to_matrix: Callable[[pa.Array], np.ndarray] = lists_to_matrix,
) -> np.ndarray:
    """Return a (row, context) matrix of bigram counts over ``window``, mapping subword ids through ``id_to_row``.

    The context is the previous subword's row modulo ``n_contexts``, so the matrix size is independent of the corpus.
    """
    shape = int(id_to_row.max()) + 1, n_contexts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape, np.int64).ravel()
        row_offsets = id_to_row * n_contexts
        contexts = id_to_row % n_contexts
        for matrix in (to_matrix(batch["window"]) for batch in batches):
            for ids in np.array_split(matrix, -(-len(matrix) // _WINDOWS_PER_BATCH)):
                np.add.at(
                    totals,
                    (row_offsets.take(ids[:, 1:]) + contexts.take(ids[:, :-1])).ravel(),
                    1,
                )
        yield np.flatnonzero(totals), totals[totals > 0]

    parallelism = windows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, windows.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    partial_counts = map_batches(
        windows.select("window").coalesce(n_tasks), count_partition, "cell int, n long"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return counts


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in ``n log n`` when ``increment`` is added to each integer count."""
    return (counts + increment) * np.log(counts + increment) - counts * np.log(
        np.maximum(counts, 1)
    )


def fit_exchange_clustering(
    bigram_counts: np.ndarray, n_classes: int, n_passes: int = 4
) -> np.ndarray:
    """Assign a class to each row of :func:`count_bigrams`. Rows with no counts are assigned round-robin.

    Each row in turn moves to the class that maximises the bigram likelihood under
    ``P(class | context) * P(row | class)``, so the likelihood never decreases. Ties go to the lowest class index.
    """
    classes = np.arange(len(bigram_counts)) % n_classes
    class_counts = np.zeros((n_classes, bigram_counts.shape[1]))
    np.add.at(class_counts, classes, bigram_counts)
    class_totals = class_counts.sum(axis=1)
    for row in np.tile(np.flatnonzero(bigram_counts.any(axis=1)), n_passes):
        contexts = np.flatnonzero(bigram_counts[row])
        counts = bigram_counts[row, contexts]
        class_counts[classes[row], contexts] -= counts
        class_totals[classes[row]] -= counts.sum()
        classes[row] = np.argmax(
            _n_log_n_delta(class_counts[:, contexts], counts).sum(axis=1)
            - _n_log_n_delta(class_totals, counts.sum())
        )
        class_counts[classes[row], contexts] += counts
        class_totals[classes[row]] += counts.sum()
    return classes
