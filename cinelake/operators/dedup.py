"""Deduplicate rows by key.

Uses aggregations rather than window functions to handle skew: each task aggregates its own rows
first, so even a hot key contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key when sorted by ``order``. Null keys are treated as equal."""
    return _select_row_per_key(rows, keys, order, min_by)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key when sorted by ``order``. Null keys are treated as equal."""
    return _select_row_per_key(rows, keys, order, max_by)


def deduplicate_within_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle. Null keys are treated as equal."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield (
                batch
                if len(first_indices) == batch.num_rows
                else batch.take(first_indices["_place_min"].to_numpy())
            )

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key over the stream's lifetime, in the micro-batch where the key first appears.

    Streaming deduplication shuffles all rows of a key to one task, so each Arrow batch is deduplicated first.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))
