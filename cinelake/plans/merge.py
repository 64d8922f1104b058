"""Incremental cleaning job: merge newly landed documents into an existing silver catalog.

The merged catalog is written to a separate directory. The existing catalog is never modified, so an
interrupted run is safe to retry, and readers switch over once the run completes.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct, when

from cinelake.catalog import BRIDGES, COLLECTION_FIELD, BridgeSpec
from cinelake.operators.dedup import keep_first
from cinelake.operators.joins import fits_broadcast, prefilter_by_keys
from cinelake.operators.ranking import add_row_numbers
from cinelake.plans import cleaning
from cinelake.plans.silver import prepare_batch
from cinelake.plans.statistics import measure_catalog
from cinelake.session import run_concurrently
from cinelake.sources import storage
from cinelake.sources.tables import TableFolder, load

logger = logging.getLogger(__name__)


def upsert_movies(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the silver movies table with the cleaned documents upserted by ``id``.

    Stored rows are treated as documents with an empty file name, which sorts before any real one.
    An incoming document therefore always replaces the stored row, but the stored collection is
    preserved unless a document specifies another. If the incoming ids are small enough to
    broadcast, unmatched movies are copied without a shuffle.
    """
    collection = struct(
        col("collection_id").alias("id"), col("collection_name").alias("name")
    )
    existing = cleaning.movie_versions(
        stored.withColumns({"file_name": lit(""), COLLECTION_FIELD: collection})
    )
    incoming = cleaning.movie_versions(documents)
    if fits_broadcast(incoming.select("id")):
        matched, unmatched = (
            existing.join(broadcast(incoming.select("id")), "id", how)
            for how in ("semi", "anti")
        )
        merged = unmatched.unionByName(
            cleaning.get_latest_versions(matched.unionByName(incoming))
        )
    else:
        merged = cleaning.get_latest_versions(existing.unionByName(incoming))
    return merged.drop(*cleaning.LINEAGE_COLUMNS)


def upsert_actions(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Return ``id, action`` for each movie 'inserted' or 'updated' by :func:`upsert_movies`."""
    stored_ids = stored.select("id", lit("updated").alias("action"))
    return (
        documents.select("id")
        .dropna()
        .distinct()
        .join(stored_ids, "id", "left")
        .fillna("inserted", ["action"])
    )


def with_action(merged: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each movie's ``action`` from :func:`upsert_actions`, defaulting to 'kept'."""
    return merged.join(actions, "id", "left").fillna("kept", ["action"])


def get_max_row_no(bridge_table: DataFrame) -> int:
    """Return the maximum ``row_no``, or 0 for an empty table. A merge numbers new rows above this value."""
    return bridge_table.agg(F.max("row_no")).first()[0] or 0


def merge_bridge(
    stored: DataFrame, documents: DataFrame, bridge: BridgeSpec
) -> DataFrame:
    """Append the documents' new entries to a bridge table in source order, leaving existing rows unchanged."""
    dedup_keys = [
        "movie_id",
        *(bridge.entry_columns if bridge.name_identifies else [bridge.key]),
    ]
    incoming = storage.checkpoint(
        cleaning.bridge_rows(cleaning.explode_entries(documents, [bridge]), bridge)
    )
    existing = prefilter_by_keys(stored.select(*dedup_keys), incoming, "movie_id")
    # Existing entries have a null file name, which sorts first, so they take precedence over incoming duplicates.
    deduped = keep_first(
        incoming.unionByName(existing, allowMissingColumns=True),
        dedup_keys,
        cleaning.SOURCE_ORDER,
    )
    new_rows = deduped.filter(isnotnull("file_name"))
    numbered = add_row_numbers(
        new_rows, cleaning.SOURCE_ORDER, "row_no", start=get_max_row_no(stored) + 1
    )
    return stored.unionByName(numbered.select(*stored.columns))


def revenue_tier_changes(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the movies whose revenue tier is new or changed after merging the documents.

    Caps and tier edges are recomputed on the merged catalog, so a movie can change tier without an
    incoming document; ``has_document`` distinguishes the two cases.
    """
    incoming = cleaning.get_latest_documents(
        documents.select("id", "file_name", col("revenue").alias("reported"))
    )
    has_document = isnotnull("file_name")
    merged = storage.checkpoint(
        stored.select(
            "id", col("revenue").alias("old_revenue"), lit(True).alias("is_stored")
        )
        .join(incoming, "id", "full")
        .select(
            "id",
            "old_revenue",
            "is_stored",
            has_document.alias("has_document"),
            when(has_document, col("reported"))
            .otherwise(col("old_revenue"))
            .alias("revenue"),
        )
    )
    stats_tasks = [
        partial(measure_catalog, catalog, ["revenue_tier"])
        for catalog in (stored, merged)
    ]
    old_stats, new_stats = run_concurrently(stored.sparkSession, stats_tasks)
    return merged.select(
        "id",
        when(col("is_stored"), old_stats.tier("revenue", col("old_revenue"))).alias(
            "old_tier"
        ),
        new_stats.tier("revenue", col("revenue")).alias("new_tier"),
        "has_document",
    ).filter("old_tier IS DISTINCT FROM new_tier")


def run_merge(files: DataFrame, silver_dir: str, merged_dir: str) -> dict[str, int]:
    """Merge new files with the silver catalog into ``merged_dir`` and return the row count per table.

    Also writes a ``quarantine`` table and an ``actions`` table listing the inserted and updated movies.
    """
    spark = files.sparkSession
    storage.require_distinct_dirs(spark, silver_dir, merged_dir)
    batch = prepare_batch(files, allow_empty=True)
    stored = load(spark, silver_dir, "movies")
    merge_tasks = [
        partial(merge_bridge, load(spark, silver_dir, b.table), batch.documents, b)
        for b in BRIDGES
    ]
    counts = TableFolder(spark, merged_dir).write_all(
        {
            "movies": upsert_movies(stored, batch.documents),
            **{
                bridge.table: df
                for bridge, df in zip(BRIDGES, run_concurrently(spark, merge_tasks))
            },
            "quarantine": batch.corrupt_files,
            "actions": upsert_actions(stored, batch.documents),
        }
    )
    logger.info(
        "Merged %d documents into %s: %s", batch.n_documents, merged_dir, counts
    )
    return counts
