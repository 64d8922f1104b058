"""Read and write directories of named tables, and define the schemas of the catalog's input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cinelake.catalog import BRIDGES, SCALAR_FIELDS, BridgeSpec
from cinelake.session import run_concurrently
from cinelake.sources.storage import create_temp_dir

# Codec for text-heavy tables, which Spark's default codec compresses poorly.
TEXT_HEAVY_CODEC = "zstd"

_MOVIE_SCALARS_DDL = ", ".join(
    f"{name} {sql_type}" for name, sql_type in SCALAR_FIELDS.items()
)

INPUT_SCHEMAS = {
    "discover_listings": (
        "listing_id bigint, listed_at timestamp_ntz, page_no int, movie_id bigint, "
        "popularity double, vote_count bigint, adult boolean"
    ),
    "detail_responses": (
        "response_id bigint, movie_id bigint, fetched_at timestamp_ntz, http_status int, body_text string"
    ),
    "raw_movie_files": "file_name string, modified_at timestamp_ntz, file_text string",
    "movies": f"{_MOVIE_SCALARS_DDL}, collection_id bigint, collection_name string",
    "language_names": "language_code string, language_name string",
    **{bridge.table: bridge.schema for bridge in BRIDGES},
}


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table under ``<name>.<file_format>``.

    ``parquet_codec`` sets the compression codec for Parquet writes and defaults to the session's codec.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    parquet_codec: str | None = None

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.{self.file_format}"

    def subfolder(self, name: str) -> TableFolder:
        return replace(self, path=f"{self.path}/{name}")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema if none is given."""
        reader = self.spark.read.format(self.file_format)
        return reader.load(self.location(name), schema=schema)

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read multiple tables, inferring their schemas concurrently."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, [partial(self.read, name) for name in names]
                ),
            )
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = (
            {"compression": self.parquet_codec}
            if self.parquet_codec and self.file_format == "parquet"
            else {}
        )
        return df.write.format(self.file_format).options(**options)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back from storage."""
        self._writer(df).mode("overwrite").save(self.location(name))
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table without rewriting its existing files."""
        self._writer(df).mode("append").save(self.location(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite multiple tables concurrently and return their row counts, which Parquet stores in its footers."""

        def write_and_count(name: str) -> int:
            return self.write(name, tables[name]).count()

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(write_and_count, name) for name in tables]
                ),
            )
        )


def create_temp_table_folder(
    spark: SparkSession, purpose: str, file_format: str = "parquet"
) -> TableFolder:
    """Create a temporary table directory in shared storage that lasts for the lifetime of the application."""
    return TableFolder(spark, create_temp_dir(spark, purpose), file_format)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return TableFolder(spark, data_dir).read(name, INPUT_SCHEMAS[name])


def load_bridge_tables(
    spark: SparkSession, data_dir: str, bridges: Sequence[BridgeSpec] = BRIDGES
) -> dict[str, DataFrame]:
    """Load the bridge tables from a silver or gold directory, keyed by table name."""
    return {bridge.table: load(spark, data_dir, bridge.table) for bridge in bridges}


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of labels or statistics via Arrow, so reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that an empty table still yields per-column results. Statistics are unaffected."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work, such as JSON parsing.

    Partitioning by the unique ``keys`` of a downstream join lets that join reuse the shuffle. Scans
    with more partitions than the cluster has cores are returned unchanged, so large inputs are never
    shuffled here. Streaming DataFrames are also returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > n_cores:
        return df
    # A join reuses a shuffle only if its partition count matches spark.sql.shuffle.partitions.
    return df.repartition(*keys) if keys else df.repartition(n_cores)
