"""Serving-layer queries over the catalog, and queries that run the document build jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cinelake.catalog import BRIDGES, BridgeSpec
from cinelake.plans import documents, merge, nesting, serving
from cinelake.plans.gold import gold_view, write_gold
from cinelake.plans.silver import build_silver
from cinelake.plans.workflow import rebuild_catalog, update_catalog
from cinelake.queries.sql_parts import (
    CLEANED_MOVIES,
    GENRE_MEMBERS,
    GOLD,
    capped,
    json_integer,
    build_query,
)
from cinelake.sources.storage import create_temp_dir
from cinelake.sources.tables import load, load_bridge_tables, create_temp_table_folder

_LISTS = [bridge.list_name for bridge in BRIDGES]


def _load_gold_view(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return gold_view(load(spark, data_dir, "movies"), *columns)


def top_revenue_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by revenue."""
    return serving.top_by_revenue(
        _load_gold_view(
            spark, data_dir, "id", "title", "revenue", "uncapped_revenue", "budget"
        )
    )


TOP_REVENUE_MOVIES_SQL = build_query(
    GOLD,
    """SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, uncapped_revenue DESC, id)::INT AS rank_no,
              id, title, revenue, budget
       FROM gold QUALIFY rank_no <= 10""",
)


def genre_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and mean revenue per genre."""
    genre_revenues = serving.join_entries(
        load(spark, data_dir, "movie_genres"),
        _load_gold_view(spark, data_dir, "id", "revenue"),
    )
    return serving.revenue_by_genre(genre_revenues)


GENRE_REVENUE_SUMMARY_SQL = build_query(
    GOLD,
    """SELECT genre_name AS genre, count(*) AS n_movies, avg(revenue) AS avg_revenue
       FROM movie_genres JOIN gold ON movie_id = id GROUP BY genre_name""",
)


def genre_revenue_with_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-genre revenue summary plus a row for unclassified movies, so every movie is counted."""
    movies = _load_gold_view(spark, data_dir, "id", "revenue")
    return serving.revenue_by_genre_with_unclassified(
        movies, load(spark, data_dir, "movie_genres")
    )


GENRE_REVENUE_WITH_UNCLASSIFIED_SQL = build_query(
    GOLD,
    """SELECT genre_name AS genre, count(*) AS n_movies, avg(revenue) AS avg_revenue, row_no IS NULL AS is_unclassified
       FROM gold LEFT JOIN movie_genres ON movie_id = id GROUP BY ALL""",
)


def decade_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and mean revenue per release decade."""
    return serving.revenue_by_decade(
        _load_gold_view(spark, data_dir, "decade", "revenue")
    )


DECADE_REVENUE_SUMMARY_SQL = build_query(
    GOLD,
    "SELECT decade, count(*) AS n_movies, avg(revenue) AS avg_revenue FROM gold WHERE decade IS NOT NULL GROUP BY 1",
)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five production companies by movie count."""
    movie_companies = nesting.filter_known_movies(
        load(spark, data_dir, "movie_companies"), load(spark, data_dir, "movies")
    )
    return serving.top_companies_by_entry_count(movie_companies)


TOP_COMPANIES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, company_name NULLS LAST)::INT AS rank_no,
       company_name AS company, count(*) AS n_movies
FROM movie_companies JOIN movies ON movie_id = id GROUP BY company_name QUALIFY rank_no <= 5"""


def high_roi_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by ROI among those with an ROI above 5."""
    return serving.top_by_roi(
        _load_gold_view(
            spark, data_dir, "id", "title", "budget", "revenue", "profit", "roi"
        )
    )


HIGH_ROI_MOVIES_SQL = build_query(
    GOLD,
    """SELECT row_number() OVER (ORDER BY roi DESC, id)::INT AS rank_no, id, title, budget, revenue, profit, roi
       FROM gold WHERE roi > 5 QUALIFY rank_no <= 10""",
)


def company_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie counts, total budget, total revenue and median ROI per production company."""
    movies = _load_gold_view(spark, data_dir, "id", "budget", "revenue", "roi")
    return serving.company_portfolios(movies, load(spark, data_dir, "movie_companies"))


COMPANY_PORTFOLIO_SQL = build_query(
    GOLD,
    """held AS (
        SELECT DISTINCT company_id, id, budget, revenue, roi, budget > 0 AND revenue > 0 AS financed
        FROM movie_companies JOIN gold ON movie_id = id WHERE company_id IS NOT NULL)""",
    """SELECT company_id, count(*) AS n_movies, count(*) FILTER (financed) AS n_financed,
              sum(budget) FILTER (financed) AS total_budget, sum(revenue) FILTER (financed) AS total_revenue,
              median(roi) FILTER (financed) AS median_roi
       FROM held GROUP BY company_id""",
)


def keyword_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's movie count, share of movies and mean revenue per release decade."""
    movies = _load_gold_view(spark, data_dir, "id", "decade", "revenue")
    return serving.keywords_by_decade(movies, load(spark, data_dir, "movie_keywords"))


KEYWORD_DECADE_SUMMARY_SQL = build_query(
    GOLD,
    "dated AS (SELECT *, count(*) OVER (PARTITION BY decade) AS n FROM gold WHERE decade IS NOT NULL)",
    """SELECT keyword_id, decade, count(*) AS n_movies, count(*) / n AS decade_share, avg(revenue) AS avg_revenue
       FROM (SELECT DISTINCT movie_id, keyword_id FROM movie_keywords) JOIN dated ON movie_id = id
       WHERE keyword_id IS NOT NULL GROUP BY keyword_id, decade, n""",
)


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, release year range and total profit per collection."""
    return serving.summarize_collections(
        _load_gold_view(
            spark,
            data_dir,
            "id",
            "collection_id",
            "collection_name",
            "release_year",
            "profit",
        )
    )


COLLECTION_SUMMARY_SQL = build_query(
    GOLD,
    """SELECT collection_id, any_value(collection_name ORDER BY id) AS collection_name, count(*) AS n_movies,
              min(release_year) AS first_year, max(release_year) AS last_year, sum(profit) AS total_profit
       FROM gold WHERE collection_id IS NOT NULL GROUP BY collection_id""",
)


def language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie counts per original language with its full name, flagging codes missing from the lookup table."""
    return serving.languages(
        load(spark, data_dir, "movies"), load(spark, data_dir, "language_names")
    )


LANGUAGE_SUMMARY_SQL = """
SELECT original_language, coalesce(language_name, original_language) AS original_language_name,
       language_name IS NOT NULL AS is_mapped, count(*) AS n_movies,
       count(*) / (SELECT count(*) FROM movies) AS share
FROM movies LEFT JOIN language_names ON language_code = original_language
GROUP BY original_language, language_name"""


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre by vote-weighted rating."""
    movies = _load_gold_view(spark, data_dir, "id", "title", "weighted_rating")
    return serving.best_rated_by_genre(movies, load(spark, data_dir, "movie_genres"))


TOP_RATED_PER_GENRE_SQL = build_query(
    GOLD,
    GENRE_MEMBERS,
    """SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY weighted_rating DESC, id)::INT AS rank_no,
              id, title, weighted_rating
       FROM members JOIN gold USING (id) WHERE weighted_rating IS NOT NULL QUALIFY rank_no <= 10""",
)


def _enrich_and_load(
    spark: SparkSession, data_dir: str, silver_dir: str, document_dir: str, drop: bool
) -> DataFrame:
    gold_dir = create_temp_dir(spark, "gold")
    write_gold(spark, silver_dir, gold_dir, load(spark, data_dir, "language_names"))
    return documents.run_load(spark, gold_dir, document_dir, drop=drop).documents


def gold_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer, run the load job, and return the stored documents with their six array columns."""
    loaded_docs = _enrich_and_load(
        spark, data_dir, data_dir, create_temp_dir(spark, "documents"), drop=True
    )
    return loaded_docs.select("id", "title", "revenue", "uncapped_revenue", *_LISTS)


def _embedded_list_sql(bridge: BridgeSpec) -> str:
    element_expr = (
        f"struct_pack({bridge.key}, {bridge.name})" if bridge.name else bridge.key
    )
    return f"(SELECT list({element_expr} ORDER BY row_no) FROM {bridge.table} WHERE movie_id = id) AS {bridge.list_name}"


GOLD_TO_DOCUMENTS_SQL = build_query(
    GOLD,
    f"SELECT id, title, revenue, uncapped_revenue, {', '.join(map(_embedded_list_sql, BRIDGES))} FROM gold",
)


def documents_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog, append a second catalog built from the raw files, and return the documents from both loads."""
    document_dir = create_temp_dir(spark, "documents")
    append_silver_dir = create_temp_dir(spark, "silver")
    _enrich_and_load(spark, data_dir, data_dir, document_dir, drop=True)
    build_silver(load(spark, data_dir, "raw_movie_files"), append_silver_dir)
    loaded_docs = _enrich_and_load(
        spark, data_dir, append_silver_dir, document_dir, drop=False
    )
    version_counts = loaded_docs.groupBy("id").agg(count(lit(1)).alias("n_versions"))
    return loaded_docs.join(version_counts, "id").select(
        "load_no", "id", "n_versions", "title", "revenue", *_LISTS
    )


def documents_unwind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movies as nested JSON documents, read them back, and explode every array into rows."""
    nested_movies = nesting.embed_lists(
        load(spark, data_dir, "movies").select("id", "title"),
        load_bridge_tables(spark, data_dir),
    )
    return nesting.unwind_lists(
        create_temp_table_folder(spark, "documents", "json").write(
            "movies", nested_movies
        )
    )


DOCUMENTS_UNWIND_SQL = " UNION ALL ".join(
    f"""SELECT id, '{bridge.list_name}' AS list_name,
               (count(row_no) OVER (PARTITION BY id ORDER BY row_no) - 1)::INT AS list_index,
               {bridge.key}::VARCHAR AS child_key, {bridge.name or "NULL"} AS child_name
        FROM movies LEFT JOIN {bridge.table} ON movie_id = id""" for bridge in BRIDGES
)


def bridge_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per bridge table, the null-key and orphan rows a load would skip and the longest array it would build."""
    return nesting.check_bridge_integrity(
        load(spark, data_dir, "movies"), load_bridge_tables(spark, data_dir)
    )


BRIDGE_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{bridge.table}' AS table_name, count(*) AS n_rows, count(*) - count(movie_id) AS n_null_movie,
               count(movie_id) - count(id) AS n_unknown_movie, coalesce(max(size), 0) AS longest_list,
               count(DISTINCT id) AS n_with_list, (SELECT count(*) FROM movies) - count(DISTINCT id) AS n_without_list
        FROM (SELECT movie_id, id, count(id) OVER (PARTITION BY id) AS size
              FROM {bridge.table} LEFT JOIN movies ON movie_id = id)"""
    for bridge in BRIDGES
)


def catalog_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enrich and load the raw files, then return the genre revenue summary written by the load job."""
    workspace = create_temp_table_folder(spark, "catalog")
    rebuild_catalog(
        load(spark, data_dir, "raw_movie_files"),
        load(spark, data_dir, "language_names"),
        workspace.path,
    )
    return workspace.subfolder("documents/answers").read("genre_revenue_summary")


CATALOG_END_TO_END_SQL = build_query(
    CLEANED_MOVIES,
    f"amounts AS (SELECT id, {capped('revenue', 'revenue', 'cleaned')} AS amount FROM cleaned)",
    f"""entries AS (
        SELECT id, nullif(entry ->> '$.name', '') AS genre
        FROM docs, unnest(json_extract(doc, '$.genres[*]')) WITH ORDINALITY AS entries(entry, place)
        QUALIFY row_number() OVER (PARTITION BY id, {json_integer("entry", "$.id")} ORDER BY file_name, place) = 1)""",
    "SELECT genre, count(*) AS n_movies, avg(amount) AS avg_revenue FROM entries JOIN amounts USING (id) GROUP BY 1",
)


def catalog_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw files into the stored catalog and return the served documents with each movie's merge action."""
    workspace = create_temp_table_folder(spark, "update")
    raw_files, language_names = (
        load(spark, data_dir, name) for name in ("raw_movie_files", "language_names")
    )
    update_catalog(raw_files, data_dir, language_names, workspace.path)
    movie_docs = workspace.subfolder("documents").read("movies")
    merge_actions = workspace.subfolder("silver").read("actions")
    gold_columns = [
        "original_language_name",
        "budget",
        "revenue",
        "weighted_rating",
        "budget_tier",
        "revenue_tier",
    ]
    return merge.with_action(movie_docs, merge_actions).select(
        "id", "action", "title", *gold_columns, "search_text", *_LISTS
    )
