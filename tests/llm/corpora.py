"""Small synthetic corpora and pure-Python reference implementations of shared operator logic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.llm.corpus import SCHEMAS

# Names that collide with the operators' intermediate and output columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "_result _key _row _other_key _others _redacted _draw key row node count group host lines n_tokens n_words "
    "score spans toxicity language license licenses rate domain depleted kept cluster label a.b"
).split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "ve",
        "dor",
        "ni",
        "bel",
        "qua",
        "zé",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    make_document(1, prose(1, 60)),
    make_document(1, prose(1, 60)),
    make_document(2, prose(1, 60), source="books"),
    make_document(3, None),
    make_document(4, ""),
    make_document(5, " \t\n\x0b\x0c\r "),
    make_document(6, "One"),
    make_document(7, "no break \U0001f600 é İ \x00 日本語", lang=None, source=None),
    make_document(8, prose(8, 60_000)),
    make_document(9, "x" * 50_000),
    make_document(10, prose(10, 30)),
    make_document(10, prose(11, 30)),
    make_document(-(2**63), prose(12, 30)),
    make_document(None, prose(13, 30)),
    make_document(None, None, None, None),
]


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name]).coalesce(
        3
    )


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        "documents",
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)],
    )


def write_corpus(output_dir, **tables: Sequence[tuple]) -> str:
    """Write a corpus directory. Omitted tables are written as empty tables."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_only_columns_replaced(result_df: DataFrame, *replaced_columns: str) -> None:
    """Assert that each conflicting column appears exactly once and only ``replaced_columns`` were overwritten."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    for row in result_df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).collect():
        assert {
            name for name, value in zip(CONFLICTING_COLUMNS, row) if value != "mine"
        } == set(replaced_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def is_held_out(doc_id: int | None, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 0


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
