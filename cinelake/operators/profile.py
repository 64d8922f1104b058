"""Data quality profiling: row, null and distinct counts for every column across multiple tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    when,
)

from cinelake.functions.numeric import zero_if_null
from cinelake.operators.joins import union_all
from cinelake.sources.tables import create_local_dataframe

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def _exact_value(cell: str, sql_type: str) -> str:
    """Build SQL that encodes any value as a compact struct. Strings of 32 bytes or more become their SHA-256 digest."""
    fields = {"whole": "bigint(NULL)", "real": "double(NULL)", "bytes": "binary(NULL)"}
    if sql_type in ("boolean", "tinyint", "smallint", "int", "bigint"):
        fields["whole"] = f"bigint({cell})"
    elif sql_type == "date":
        fields["whole"] = f"bigint(unix_date({cell}))"
    elif sql_type in ("float", "double"):
        fields["real"] = f"double({cell})"
    else:
        bytes_sql = f"binary(string({cell}))"
        fields["bytes"] = (
            f"IF(length({bytes_sql}) < 32, {bytes_sql}, unhex(sha2({bytes_sql}, 256)))"
        )
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _hashed_value(cell: str, _sql_type: str) -> str:
    return f"IF({cell} IS NULL, NULL, xxhash64({cell}))"


def _cells(
    tables: Mapping[str, DataFrame], encode_value: Callable[[str, str], str]
) -> DataFrame:
    """Unpivot the tables into ``(column_no, value)`` rows, using ``encode_value`` to convert to a common type."""
    unpivoted_dfs, column_offset = [], 0
    for df in tables.values():
        # Adding zero normalizes -0.0 to 0.0. The two are equal but print and hash differently.
        cells = [
            (f"`{name}` + 0" if dtype in ("float", "double") else f"`{name}`", dtype)
            for name, dtype in df.dtypes
        ]
        values_sql = ", ".join(encode_value(*cell) for cell in cells)
        exploded = df.selectExpr(f"posexplode(array({values_sql})) AS (place, value)")
        unpivoted_dfs.append(
            exploded.selectExpr(f"place + {column_offset} AS column_no", "value")
        )
        column_offset += len(cells)
    return union_all(unpivoted_dfs)


def _attach_column_names(
    tables: Mapping[str, DataFrame], stats: DataFrame
) -> DataFrame:
    """Join table and column names to the statistics. Columns of an empty table get null statistics."""
    columns = [
        (table, column, len(df.columns))
        for table, df in tables.items()
        for column in df.columns
    ]
    indexed = [(column_no, *metadata) for column_no, metadata in enumerate(columns)]
    schema = "column_no int, table_name string, column_name string, n_columns int"
    return create_local_dataframe(stats.sparkSession, indexed, schema).join(
        broadcast(stats), "column_no", "left"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null percentage and exact distinct count for each column.

    Each table is scanned once. The shuffle is keyed by column and value after map-side aggregation, so
    neither skewed values nor high-cardinality columns overload a task. Long strings are never shuffled.
    """
    is_null = expr("whole IS NULL AND real IS NULL AND bytes IS NULL")
    stats = (
        _cells(tables, _exact_value)
        .groupBy("column_no", "value.whole", "value.real", "value.bytes")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("n_null"),
            count_if(~is_null).alias("n_unique"),
        )
    )
    return _attach_column_names(tables, stats).select(
        "table_name",
        "column_name",
        zero_if_null(col("n_rows")).alias("n_rows"),
        "n_columns",
        (col("n_null") * 100.0 / col("n_rows")).alias("null_pct"),
        zero_if_null(col("n_unique")).alias("n_unique"),
    )


def sketch_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column, shuffling only sketches."""
    stats = (
        _cells(tables, _hashed_value)
        .groupBy("column_no")
        .agg(
            count(lit(1)).alias("n_rows"),
            count_if(isnull("value")).alias("n_null"),
            hll_sketch_estimate(hll_sketch_agg("value", _SKETCH_BITS)).alias(
                "approx_unique"
            ),
        )
    )
    counts = [
        zero_if_null(col(name)).alias(name)
        for name in ("n_rows", "n_null", "approx_unique")
    ]
    return _attach_column_names(tables, stats).select(
        "table_name", "column_name", *counts
    )
