from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(corpus_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    return with_conflicting_columns(table(spark, "documents", EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, "documents", [])
