"""Nest bridge rows into ordered array columns per movie, and explode them back into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cinelake.catalog import BRIDGES, BridgeSpec
from cinelake.operators.joins import union_all
from cinelake.session import FORCE_SKEW_SPLITTING
from cinelake.sources.tables import create_local_dataframe


def filter_known_movies(bridge_table: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the bridge rows whose movie is in the catalog, with ``movie_id`` renamed to ``id``."""
    return bridge_table.withColumnRenamed("movie_id", "id").join(
        movies.select("id"), "id", "left_semi"
    )


def _has_skewed_movie_id(entries: DataFrame) -> bool:
    """Check whether any ``movie_id`` has more rows than an average shuffle partition. Only counts are shuffled."""
    counts = entries.filter(isnotnull("movie_id")).groupBy("movie_id").count()
    max_key_fraction = counts.agg(F.max("count") / F.sum("count")).first()[0] or 0
    return (
        max_key_fraction
        * int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > 1
    )


def embed_lists(
    movies: DataFrame,
    tables: Mapping[str, DataFrame],
    bridges: Sequence[BridgeSpec] = BRIDGES,
) -> DataFrame:
    """Add one array column per bridge, ordered by ``row_no``; null where a movie has no bridge rows.

    All bridges share one aggregation and one join. Rows with a null or unknown ``movie_id``, which can be a
    large part of a bridge, are dropped before grouping, so each group is limited to one document's entries.
    """

    def select_entries(bridge: BridgeSpec) -> DataFrame:
        entry = struct(*bridge.entry_columns) if bridge.name else col(bridge.key)
        return tables[bridge.table].select(
            "movie_id", struct("row_no", entry.alias("entry")).alias(bridge.list_name)
        )

    def collect_sorted_entries(bridge: BridgeSpec) -> Column:
        entries = collect_list(bridge.list_name)
        return when(size(entries) > 0, sort_array(entries)["entry"]).alias(
            bridge.list_name
        )

    all_entries = union_all(map(select_entries, bridges), allow_missing_columns=True)
    children = filter_known_movies(all_entries, movies)
    if not _has_skewed_movie_id(all_entries):
        # Without skew, the join and aggregation can share one shuffle. Spark would push a semi join below it.
        movie_ids = movies.select("id").distinct().hint("shuffle_hash")
        children = (
            all_entries.withColumnRenamed("movie_id", "id")
            .repartition("id")
            .join(movie_ids, "id")
        )
    elif movies.sparkSession.conf.get(FORCE_SKEW_SPLITTING).lower() != "true":
        # Unless forced, Spark splits a skewed join only if it is already followed by a shuffle.
        children = children.hint("rebalance", "id")
    return movies.join(
        children.groupBy("id").agg(*map(collect_sorted_entries, bridges)), "id", "left"
    )


def check_bridge_integrity(
    movies: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report orphan row counts, the number of movies without entries and the maximum list length per bridge table.

    Rows are counted per movie before the join, so this is safe to run on a bridge with a hot key
    and can detect oversized documents before they are built.
    """
    # Add a zero count for the null id so that empty tables still appear in the report.
    zero_counts = [(name, None, 0) for name in tables]
    counts = (
        union_all(
            df.selectExpr(f"'{name}' AS table_name", "movie_id AS id")
            for name, df in tables.items()
        )
        .groupBy("table_name", "id")
        .agg(count(lit(1)).alias("n"))
        .unionByName(
            create_local_dataframe(
                movies.sparkSession,
                zero_counts,
                "table_name string, id bigint, n bigint",
            )
        )
    )
    return (
        counts.join(movies.select("id", lit(True).alias("is_known")), "id", "left")
        .groupBy("table_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(IF(id IS NULL, n, 0)) AS n_null_movie"),
            expr(
                "sum(IF(id IS NOT NULL AND is_known IS NULL, n, 0)) AS n_unknown_movie"
            ),
            expr("max(IF(is_known, n, 0)) AS longest_list"),
            expr("count(is_known) AS n_with_list"),
        )
        .withColumn(
            "n_without_list", movies.agg(count(lit(1))).scalar() - col("n_with_list")
        )
    )


def unwind_lists(
    documents: DataFrame, bridges: Sequence[BridgeSpec] = BRIDGES
) -> DataFrame:
    """Explode the array columns into one row per element: ``id, list_name, list_index, child_key, child_name``.

    A null or empty array produces one row with ``list_index`` -1, so no movie is dropped.
    """

    def normalize_list(bridge: BridgeSpec) -> Column:
        children = col(bridge.list_name)
        if bridge.name is None:
            children = transform(children, lambda code: struct(code, lit(None)))
        typed = children.cast("array<struct<child_key: string, child_name: string>>")
        return struct(lit(bridge.list_name).alias("list_name"), typed.alias("children"))

    return (
        documents.select("id", inline(array(*map(normalize_list, bridges))))
        .select(
            "id", "list_name", posexplode_outer("children").alias("list_index", "child")
        )
        .select(
            "id",
            "list_name",
            coalesce("list_index", lit(-1)).alias("list_index"),
            "child.*",
        )
    )
