"""Gold layer queries: the enrichment job, outlier capping, tiers, and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cinelake.catalog import (
    BRIDGES,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    SCALAR_FIELDS,
    SILVER_TABLES,
)
from cinelake.functions.numeric import tier_code
from cinelake.operators import outliers, profile
from cinelake.plans import gold
from cinelake.plans.statistics import TIER_PROBABILITIES, measure_catalog
from cinelake.queries.sql_parts import GOLD, build_query
from cinelake.sources.tables import TableFolder, load, create_temp_table_folder

_CATALOG_COLUMNS = {
    "movies": [*SCALAR_FIELDS, "collection_id", "collection_name"],
    **{
        bridge.table: ["row_no", "movie_id", *bridge.entry_columns]
        for bridge in BRIDGES
    },
}


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job and return the capped and derived columns of the resulting gold table."""
    output = create_temp_table_folder(spark, "gold")
    gold.run_gold(spark, data_dir, output.path, load(spark, data_dir, "language_names"))
    derived_columns = [
        "profit",
        "roi",
        "decade",
        "runtime_bucket",
        "weighted_rating",
        "budget_tier",
        "revenue_tier",
    ]
    enriched = output.read(gold.GOLD_TABLE)
    return enriched.select(
        "id",
        *NUMERIC_COLUMNS,
        "original_language_name",
        *derived_columns,
        "search_text",
    )


SILVER_TO_GOLD_SQL = build_query(
    GOLD,
    "g AS (SELECT movie_id AS id, string_agg(genre_name, ' ' ORDER BY row_no) AS names FROM movie_genres GROUP BY 1)",
    """k AS (
        SELECT movie_id AS id, string_agg(keyword_name, ' ' ORDER BY row_no) AS names
        FROM movie_keywords GROUP BY 1)""",
    r"""SELECT id, budget, revenue, runtime, popularity, vote_average, vote_count,
               coalesce(language_name, original_language) AS original_language_name, profit, roi, decade,
               runtime_bucket, weighted_rating, budget_tier, revenue_tier,
               trim(regexp_replace(concat_ws(' ', overview, tagline, g.names, k.names), '[\t-\r\x85\pZ]+', ' ', 'g'))
                   AS search_text
        FROM gold LEFT JOIN g USING (id) LEFT JOIN k USING (id)
        LEFT JOIN language_names ON language_code = original_language""",
)


def outlier_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quartiles, outlier bounds and capped value counts for the six numeric columns."""
    movies = load(spark, data_dir, "movies")
    return outliers.capping_report(
        movies, measure_catalog(movies, NUMERIC_COLUMNS).quartiles
    )


OUTLIER_CAP_REPORT_SQL = " UNION ALL ".join(f"""SELECT '{name}' AS column_name, *,
               (SELECT count(*) FROM movies WHERE {name} < lower_bound) AS n_below,
               (SELECT count(*) FROM movies WHERE {name} > upper_bound) AS n_above
        FROM (SELECT count({name}) AS n, quantile_cont({name}, 0.25) AS q1, quantile_cont({name}, 0.75) AS q3,
                     CASE WHEN q3 > q1 THEN q1 - 1.5 * (q3 - q1) END AS lower_bound,
                     CASE WHEN q3 > q1 THEN q3 + 1.5 * (q3 - q1) END AS upper_bound
              FROM movies)""" for name in NUMERIC_COLUMNS)


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier bounds for the six numeric columns in a single scan."""
    return outliers.bounds_table(
        spark,
        outliers.sketch_quartiles(load(spark, data_dir, "movies"), NUMERIC_COLUMNS),
    )


def tier_edges_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bin edges and movie count of each budget and revenue tier, exposing any duplicate edges."""
    movies = load(spark, data_dir, "movies")
    return gold.tier_report(
        movies, measure_catalog(movies, ["budget_tier", "revenue_tier"])
    )


TIER_EDGES_REPORT_SQL = build_query(
    GOLD,
    " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, code::INT AS tier_code,
                   ['Very Low', 'Low', 'Medium', 'High', 'Very High'][code + 1] AS tier,
                   edges[code + 1] AS lower_edge, edges[code + 2] AS upper_edge,
                   (SELECT count(*) FROM gold WHERE {name}_tier_code = code) AS n_movies
            FROM range(5) AS codes(code),
                 (SELECT quantile_cont(coalesce({name}, 0), [0, 0.2, 0.4, 0.6, 0.8, 1]) AS edges FROM gold)"""
        for name in MONEY_COLUMNS
    ),
)


def approx_money_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each movie a budget and revenue tier using quintile edges estimated in a single scan."""
    amounts = (
        load(spark, data_dir, "movies")
        .select("id", *MONEY_COLUMNS)
        .fillna(0.0, list(MONEY_COLUMNS))
    )
    sketches = outliers.sketch_percentiles(
        amounts, MONEY_COLUMNS, TIER_PROBABILITIES[1:-1]
    )
    return amounts.withColumns(
        {
            f"{name}_tier": tier_code(col(name), edges)
            for name, (_, edges) in sketches.items()
        }
    )


def _load_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return TableFolder(spark, data_dir).read_all(SILVER_TABLES)


def volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, null percentage and exact distinct count per column of the seven catalog tables."""
    return profile.profile_tables(_load_catalog(spark, data_dir))


VOLUME_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, {len(columns)} AS n_columns,
               100 * avg(({name} IS NULL)::DOUBLE) AS null_pct, count(DISTINCT {name}) AS n_unique
        FROM {table}"""
    for table, columns in _CATALOG_COLUMNS.items()
    for name in columns
)


def approx_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null and approximate distinct counts per column of the seven catalog tables."""
    return profile.sketch_tables(_load_catalog(spark, data_dir))
