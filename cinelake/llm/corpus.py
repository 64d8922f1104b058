"""Corpus table readers and the holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from cinelake.sources.tables import TableFolder, repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, which includes at least the columns in ``SCHEMAS``."""
    return TableFolder(spark, data_dir).read(name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it has only a few files."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def held_out(n_folds: int) -> Column:
    """Return whether a row is in the one fold of ``n_folds`` excluded from training. False for a null ``doc_id``."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))
