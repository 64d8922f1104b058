"""Enrichment job: cap outliers and add derived columns for every movie in the silver catalog."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    try_divide,
    year,
)

from cinelake.catalog import (
    GENRES,
    KEYWORDS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    RUNTIME_BUCKETS,
    SILVER_TABLES,
    TIER_LABELS,
)
from cinelake.functions import numeric
from cinelake.functions.text import collapse_white_space
from cinelake.operators.outliers import FENCE_FACTOR, capping_report
from cinelake.operators.profile import profile_tables, sketch_tables
from cinelake.plans.nesting import embed_lists
from cinelake.plans.statistics import (
    HIGH_PERCENTILE,
    CatalogStatistics,
    measure_catalog,
)
from cinelake.sources.storage import require_distinct_dirs
from cinelake.sources.tables import (
    TEXT_HEAVY_CODEC,
    TableFolder,
    load_bridge_tables,
    create_local_dataframe,
    repartition_small_scan,
)

logger = logging.getLogger(__name__)

GOLD_TABLE = "movies_enriched"

DERIVED_COLUMNS = (
    "release_year",
    "profit",
    "roi",
    "decade",
    "runtime_bucket",
    "weighted_rating",
    "budget_tier",
    "revenue_tier",
    "budget_tier_code",
    "revenue_tier_code",
    "uncapped_revenue",
)


def gold_column(name: str, statistics: CatalogStatistics) -> Column:
    """Build the expression for a gold column from silver columns. Other columns pass through unchanged.

    Derived columns use capped values. ``uncapped_revenue`` is retained as a ranking tiebreaker,
    because many movies share the revenue cap.
    """

    def resolve(column_name: str) -> Column:
        return gold_column(column_name, statistics)

    match name:
        case _ if name in NUMERIC_COLUMNS:
            return statistics.quartiles[name].cap(col(name))
        case "uncapped_revenue":
            return col("revenue")
        case "profit":
            return resolve("revenue") - resolve("budget")
        case "roi":
            return try_divide(resolve("profit"), resolve("budget"))
        case "release_year":
            return year("release_date")
        case "decade":
            return numeric.decade(resolve("release_year"))
        case "runtime_bucket":
            return numeric.bucket_label(resolve("runtime"), RUNTIME_BUCKETS)
        case "weighted_rating":
            prior = statistics.mean_rating, statistics.prior_votes
            return numeric.bayesian_average(
                resolve("vote_average"), resolve("vote_count"), *prior
            )
        case "budget_tier_code" | "revenue_tier_code":
            money_column = name.removesuffix("_tier_code")
            return statistics.tier(money_column, col(money_column))
        case "budget_tier" | "revenue_tier":
            return lit(list(TIER_LABELS))[resolve(f"{name}_code")]
        case _:
            return col(name)


def select_gold(
    movies: DataFrame, statistics: CatalogStatistics, *columns: str
) -> DataFrame:
    """Select the given gold columns from silver rows using precomputed statistics."""
    return movies.select(
        *[gold_column(name, statistics).alias(name) for name in columns]
    )


def gold_view(movies: DataFrame, *columns: str) -> DataFrame:
    """Select the given gold columns from the silver catalog, computing only the statistics they require."""
    return select_gold(movies, measure_catalog(movies, columns), *columns)


def with_language_name(df: DataFrame, language_names: DataFrame) -> DataFrame:
    """Add ``is_mapped`` and ``original_language_name``, falling back to the language code if it is unmapped."""
    lookup = language_names.select(
        col("language_code").alias("original_language"), "language_name"
    )
    return df.join(lookup, "original_language", "left").select(
        *df.columns,
        coalesce("language_name", "original_language").alias("original_language_name"),
        isnotnull("language_name").alias("is_mapped"),
    )


def search_text(genre_names: Column, keyword_names: Column) -> Column:
    """Concatenate the overview, tagline, genre names and keyword names into a non-null, single-line string."""
    return collapse_white_space(
        concat_ws(" ", "overview", "tagline", genre_names, keyword_names)
    )


def with_search_text(movies: DataFrame, bridges: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``search_text``, with genre and keyword names in source order."""
    text = search_text(col("genres.genre_name"), col("keywords.keyword_name"))
    return embed_lists(movies, bridges, [GENRES, KEYWORDS]).select(
        *movies.columns, text.alias("search_text")
    )


def enrich_movies(
    movies: DataFrame,
    bridges: Mapping[str, DataFrame],
    language_names: DataFrame,
    statistics: CatalogStatistics,
) -> DataFrame:
    """Return all silver columns, with numeric values capped, plus all derived columns."""
    columns = [
        *movies.columns,
        *(name for name in DERIVED_COLUMNS if name not in movies.columns),
    ]
    enriched = with_search_text(select_gold(movies, statistics, *columns), bridges)
    return with_language_name(enriched, language_names).drop("is_mapped")


def tier_report(movies: DataFrame, statistics: CatalogStatistics) -> DataFrame:
    """Return the code, label, edges and movie count of each budget and revenue tier, including empty tiers."""
    tiers = [
        (name, code, label, *statistics.tier_edges[name][code : code + 2])
        for name in MONEY_COLUMNS
        for code, label in enumerate(TIER_LABELS)
    ]
    schema = "column_name string, tier_code int, tier string, lower_edge double, upper_edge double"
    counts = (
        movies.select(
            *[statistics.tier(name, col(name)).alias(name) for name in MONEY_COLUMNS]
        )
        .unpivot([], list(MONEY_COLUMNS), "column_name", "tier_code")
        .groupBy("column_name", "tier_code")
        .agg(count(lit(1)).alias("n_movies"))
    )
    report = create_local_dataframe(movies.sparkSession, tiers, schema).join(
        counts, ["column_name", "tier_code"], "left"
    )
    return report.fillna(0, ["n_movies"])


@dataclass(frozen=True)
class GoldReport:
    """Result of an enrichment run. ``capping`` and ``volumes`` read from the stored report tables."""

    rows_written: dict[str, int]
    capping: DataFrame
    volumes: DataFrame


def write_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    language_names: DataFrame,
    cap_factor: float = FENCE_FACTOR,
) -> dict[str, int]:
    """Overwrite the seven gold tables and their catalog statistics, and return the row count per table."""
    require_distinct_dirs(spark, silver_dir, gold_dir)
    bridges = TableFolder(spark, silver_dir).read_all(SILVER_TABLES)
    movies = bridges.pop("movies")
    statistics = measure_catalog(
        movies, high_marks=["vote_count"], fence_factor=cap_factor
    )
    for name, edges in statistics.tier_edges.items():
        if len(set(edges)) < len(edges):
            logger.info(
                "Some %s tier edges coincide, so the tiers are uneven: %s", name, edges
            )
    enriched = enrich_movies(
        repartition_small_scan(movies, "id"), bridges, language_names, statistics
    )
    rows_written = TableFolder(
        spark, gold_dir, parquet_codec=TEXT_HEAVY_CODEC
    ).write_all({GOLD_TABLE: enriched, **bridges})
    statistics.save(spark, gold_dir)
    return rows_written


def run_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    language_names: DataFrame,
    estimate_volumes: bool = False,
    cap_factor: float = FENCE_FACTOR,
) -> GoldReport:
    """Build the gold tables from ``silver_dir`` and write capping and volume reports under ``reports``.

    Numeric values are capped at ``cap_factor`` interquartile ranges beyond their quartiles. Exact distinct
    counts shuffle up to 32 bytes per distinct column value; ``estimate_volumes`` uses sketches instead.
    """
    rows_written = write_gold(spark, silver_dir, gold_dir, language_names, cap_factor)
    gold = TableFolder(spark, gold_dir)
    reports = gold.subfolder("reports")
    profile = sketch_tables if estimate_volumes else profile_tables
    quartiles = CatalogStatistics.load(spark, gold_dir).quartiles
    capping = capping_report(TableFolder(spark, silver_dir).read("movies"), quartiles)
    volumes = profile(
        {GOLD_TABLE: gold.read(GOLD_TABLE), **load_bridge_tables(spark, gold_dir)}
    )
    reports.write_all({"capping": capping, "volumes": volumes})
    logger.info(
        "Enriched into %s: %s, caps %s",
        gold_dir,
        rows_written,
        {n: q.caps for n, q in quartiles.items()},
    )
    return GoldReport(
        rows_written,
        reports.read("capping", capping.schema),
        reports.read("volumes", volumes.schema),
    )


def engagement_labels(
    spark: SparkSession, gold_dir: str, percentile: float = HIGH_PERCENTILE
) -> DataFrame:
    """Return ``id, threshold, high_engagement``, flagging gold movies with a vote count above ``percentile``."""
    movies = TableFolder(spark, gold_dir).read(GOLD_TABLE)
    statistics = CatalogStatistics.load(spark, gold_dir).with_high_percentile(
        movies, percentile
    )
    threshold = numeric.double(statistics.high_marks["vote_count"])
    return movies.select(
        "id",
        threshold.alias("threshold"),
        statistics.is_high("vote_count").alias("high_engagement"),
    )
