"""Helpers for running NumPy code on size-limited Arrow batches and adding the results to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.llm.arrays import run_offsets, slices_by_weight

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead added to the text size, so chunks of empty strings are also bounded.
_ROW_BYTES = 64

Columns = Sequence[np.ndarray | pa.Array | list]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def document_key(*extra_cols: Column) -> Column:
    """Build a compact, non-null row key that distinguishes texts with a duplicate or null ``doc_id``."""
    return concat_ws(
        ":",
        F.hex(xxhash64("text", isnull("text"), *extra_cols)),
        col("doc_id").cast("string"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of roughly ``chunk_bytes`` each, without splitting any text."""
    return slices_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    return (texts[row_slice] for row_slice in chunk_slices(texts, chunk_bytes))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_bytes(matrix: np.ndarray, rows_per_value: int = 1) -> pa.Array:
    """Serialise every ``rows_per_value`` rows into one binary value.

    Spark transfers, compares and stores binary values much faster than arrays.
    """
    offsets = (
        np.append(np.arange(0, len(matrix), rows_per_value), len(matrix))
        * matrix.shape[1]
        * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def bytes_to_matrix(
    values: pa.Array, dtype: np.dtype, width: int | None = None
) -> np.ndarray:
    """Deserialise non-empty :func:`matrix_to_bytes` output. ``width`` is required if values hold multiple rows."""
    joined = pc.binary_join(
        list_array(values, np.array([0, len(values)])), pa.scalar(b"", values.type)
    )
    flat_values = np.frombuffer(joined[0].as_buffer(), dtype)
    return flat_values.reshape(-1, width or len(flat_values) // len(values))


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since batches sent to Python use off-heap memory."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _flatten_struct(
    df: DataFrame, struct_col: str, field_names: Iterable[str]
) -> DataFrame:
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def add_text_columns(
    docs: DataFrame,
    chunk_fn: Callable[..., Columns],
    schema: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``chunk_fn`` to chunks of ``text`` and ``extra_cols``.

    Only those columns are sent to the Python workers, and no shuffle is required.
    """
    _limit_batch_bytes(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*inputs: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in inputs]
            for row_slice in chunk_slices(inputs[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(chunk_fn(*chunk), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters on its result and evaluates it twice.
    batch_udf = arrow_udf(process_batch, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    return _flatten_struct(
        docs.withColumn(result_col, batch_udf(sanitized_text(), *extra_cols)),
        result_col,
        spark_schema.names,
    )


def join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``results``, which must be unique on ``key``. Unmatched rows get nulls.

    Materialise ``results`` first so Spark can split skewed join partitions.
    """
    left_key, right_key, result_col = (
        unique_column_name(df, base) for base in ("key", "other_key", "result")
    )
    value_cols = [name for name in results.columns if name != "key"]
    packed = results.select(
        col("key").alias(right_key), struct(*value_cols).alias(result_col)
    )
    joined = df.withColumn(left_key, join_key).join(
        packed, col(left_key) == col(right_key), "left"
    )
    return _flatten_struct(joined.drop(left_key, right_key), result_col, value_cols)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` via ``mapInArrow``, skipping empty batches and wrapping yielded columns as record batches."""
    _limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align batches sorted by numeric ``keys`` to group boundaries, yielding each batch with its group offsets.

    Unlike a grouped map, this lets one call process thousands of small groups. Group size must be bounded.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        pending_group = batch.slice(offsets[-1])
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])
