"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import importlib
import json
import math
import pkgutil
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import cinelake.queries
from cinelake.sources.tables import INPUT_SCHEMAS

NOON = datetime(2026, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with nulls."""
    columns = (column.split() for column in INPUT_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def serialize_document(document) -> str:
    return (
        document
        if isinstance(document, str)
        else json.dumps(document, indent=1, ensure_ascii=False)
    )


def make_file_rows(contents: Mapping[str, object]) -> list[dict]:
    return [
        {"file_name": name, "modified_at": NOON, "file_text": serialize_document(doc)}
        for name, doc in contents.items()
    ]


def make_files_df(spark: SparkSession, contents: Mapping[str, object]) -> DataFrame:
    return table(spark, "raw_movie_files", make_file_rows(contents))


def response(
    response_id: int, movie_id: int, body, status: int | None = 200, at: datetime = NOON
) -> dict:
    request = {"response_id": response_id, "movie_id": movie_id, "fetched_at": at}
    return {
        **request,
        "http_status": status,
        "body_text": None if body is None else serialize_document(body),
    }


def listing(
    listing_id: int, movie_id: int | None, popularity: float | None, **overrides
) -> dict:
    defaults = {"listed_at": NOON, "page_no": 1, "vote_count": 100, "adult": False}
    return {
        "listing_id": listing_id,
        "movie_id": movie_id,
        "popularity": popularity,
        **defaults,
        **overrides,
    }


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float | None:
    """Compute ROC-AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((np.sign(score_diffs) + 1) / 2)) if score_diffs.size else None


def get_physical_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    """Return (function, SQL) for every query with a matching ``*_SQL`` constant, keyed by query name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(cinelake.queries.__path__):
        module = importlib.import_module(f"cinelake.queries.{module_info.name}")
        for attr_name, sql in vars(module).items():
            if attr_name.endswith("_SQL"):
                name = attr_name.removesuffix("_SQL").lower()
                queries_by_name[name] = getattr(module, name), sql
    return queries_by_name


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _is_close(left[key], right[key]) for key in left
        )
    return left == right


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result matches the SQL output within float tolerance. Column order matters; row order does not."""
    exact_columns = [
        name for name, sql_type in result.dtypes if "double" not in sql_type
    ]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: repr([row[name] for name in exact_columns]))

    actual = sort_rows([row.asDict(recursive=True) for row in result.collect()])
    expected = sort_rows(run_sql(sql, data_dir))
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, but the SQL gives {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, but the SQL gives {len(expected)}"
