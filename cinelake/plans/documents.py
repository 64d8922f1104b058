"""Load job that writes one nested document per gold movie to a directory of document collections."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, inline, inline_outer, lit

from cinelake.catalog import COMPANIES, GENRES, BridgeSpec
from cinelake.plans import serving
from cinelake.plans.gold import GOLD_TABLE
from cinelake.plans.nesting import embed_lists
from cinelake.session import run_concurrently
from cinelake.sources import storage
from cinelake.sources.tables import TEXT_HEAVY_CODEC, TableFolder, load_bridge_tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. The DataFrames read the stored documents (including earlier loads) and query results."""

    load_no: int
    documents_written: dict[str, int]
    documents: DataFrame
    answers: dict[str, DataFrame]


def unwind(
    documents: DataFrame, bridge: BridgeSpec, keep_childless: bool = False
) -> DataFrame:
    """Explode an embedded array into one row per element.

    With ``keep_childless``, a movie with no elements produces one row with null element fields.
    """
    inline_fn = inline_outer if keep_childless else inline
    return documents.select("*", inline_fn(bridge.list_name))


def build_serving_queries(documents: DataFrame) -> dict[str, DataFrame]:
    """Build the five serving queries over movie documents. The arrays are embedded, so no joins are needed."""
    return {
        "top_revenue_movies": serving.top_by_revenue(documents),
        "genre_revenue_summary": serving.revenue_by_genre(
            unwind(documents, GENRES)
        ).orderBy(desc("n_movies")),
        "decade_revenue_summary": serving.revenue_by_decade(documents).orderBy(
            "decade"
        ),
        "top_companies": serving.top_companies_by_entry_count(
            unwind(documents, COMPANIES)
        ),
        "high_roi_movies": serving.top_by_roi(documents),
    }


def run_load(
    spark: SparkSession,
    gold_dir: str,
    document_dir: str,
    file_format: str = "parquet",
    drop: bool = True,
) -> LoadReport:
    """Write the ``movies`` collection and one collection per bridge, then run the serving queries.

    If ``drop`` is true, the collections are overwritten. Otherwise documents are appended and existing ones are
    left unchanged, so a movie can have one document per load, distinguished by ``load_no``. An interrupted load
    is safe to retry: it appends only to the collections it had not yet written.

    Nested Parquet allows column pruning, so each query reads only the fields it needs. Use ``"json"`` for
    JSON Lines output that a document database can import. Query results are stored under ``answers``.
    """
    storage.require_distinct_dirs(spark, gold_dir, document_dir)
    store = TableFolder(spark, document_dir, file_format, TEXT_HEAVY_CODEC)
    history_path = f"{document_dir}/loads.json"
    previous_loads = (
        []
        if drop or not storage.exists(spark, history_path)
        else storage.read_json(spark, history_path)
    )
    load_no = len(previous_loads) + 1
    movies = TableFolder(spark, gold_dir).read(GOLD_TABLE)
    bridges = load_bridge_tables(spark, gold_dir)
    collections = {"movies": embed_lists(movies, bridges), **bridges}
    collections = {
        name: df.withColumn("load_no", lit(load_no)) for name, df in collections.items()
    }

    def write_and_count(name: str) -> int:
        df = collections[name]
        if drop or not storage.exists(spark, store.location(name)):
            store.write(name, df)
        elif store.read(name, df.schema).filter(col("load_no") == load_no).isEmpty():
            store.append(name, df)
        return bridges.get(name, movies).count()

    counts = run_concurrently(
        spark, [partial(write_and_count, name) for name in collections]
    )
    documents_written = dict(zip(collections, counts))
    storage.write_json(spark, history_path, [*previous_loads, documents_written])
    logger.info("Load %d into %s: %s", load_no, document_dir, documents_written)

    documents = store.read("movies", collections["movies"].schema)
    results = build_serving_queries(documents)
    results_folder = store.subfolder("answers")
    results_folder.write_all(results)
    stored_results = {
        name: results_folder.read(name, result.schema)
        for name, result in results.items()
    }
    return LoadReport(load_no, documents_written, documents, stored_results)
