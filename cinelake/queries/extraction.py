"""Queries that select movies to fetch and run the extraction job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import extraction, workflow
from cinelake.queries.sql_parts import (
    RESPONSES,
    capped,
    json_integer,
    json_number,
    build_query,
)
from cinelake.sources.storage import create_temp_dir
from cinelake.sources.tables import load, create_temp_table_folder

_CANDIDATES = """
eligible AS (
    SELECT DISTINCT * FROM discover_listings WHERE vote_count >= 50 AND adult IS NOT TRUE AND movie_id <> 0
), candidates AS (
    SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, listing_id)::INT AS rank_no,
           listing_id, movie_id, popularity
    FROM eligible QUALIFY rank_no <= 2000
)"""

_EARLIEST = """
earliest AS (
    SELECT movie_id, response_id AS chosen, doc FROM usable WHERE json_exists(doc, '$.id')
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at, response_id) = 1
)"""


def _load_crawl_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "discover_listings"), load(
        spark, data_dir, "detail_responses"
    )


def discover_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch manifest: the top 2000 eligible listings ranked by popularity."""
    return extraction.top_listings(load(spark, data_dir, "discover_listings"))


DISCOVER_CANDIDATES_SQL = build_query(_CANDIDATES, "SELECT * FROM candidates")


def pending_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fetch backlog: eligible movies with no landing file, with attempt counts and last status."""
    return extraction.get_fetch_backlog(
        *_load_crawl_logs(spark, data_dir), load(spark, data_dir, "raw_movie_files")
    )


PENDING_MOVIE_IDS_SQL = build_query(
    _CANDIDATES,
    """attempts AS (
        SELECT movie_id, count(DISTINCT response_id) AS n,
               first(http_status ORDER BY fetched_at DESC, response_id DESC) AS last_status
        FROM detail_responses GROUP BY movie_id)""",
    """SELECT movie_id, max(popularity) AS max_popularity, coalesce(n, 0) AS n_attempts, last_status
       FROM eligible LEFT JOIN attempts USING (movie_id)
       WHERE 'movie_' || movie_id || '.json' NOT IN (SELECT file_name FROM raw_movie_files)
       GROUP BY movie_id, n, last_status""",
)


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top listings' documents to the landing directory and label each movie saved, skipped or failed."""
    archive = load(spark, data_dir, "raw_movie_files")
    landing_dir = create_temp_dir(spark, "landing")
    report = extraction.run_extraction(
        *_load_crawl_logs(spark, data_dir), landing_dir, archive=archive
    )
    return report.outcomes.drop("rank_no")


EXTRACT_TO_LANDING_SQL = build_query(
    _CANDIDATES,
    RESPONSES,
    """wanted AS (
        SELECT movie_id, 'movie_' || movie_id || '.json' AS file_name, count(*) AS n_listed
        FROM candidates GROUP BY movie_id)""",
    _EARLIEST,
    """SELECT movie_id, file_name, n_listed,
              CASE WHEN landed IS NOT NULL THEN 'skipped' WHEN chosen IS NULL THEN 'failed' ELSE 'saved' END AS outcome,
              CASE WHEN outcome = 'saved' THEN chosen END AS response_id
       FROM wanted LEFT JOIN earliest USING (movie_id)
       LEFT JOIN (SELECT file_name AS landed FROM raw_movie_files) ON landed = file_name""",
)


def extract_force_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each eligible movie's latest document into a copy of the raw table and return the action per file."""
    refreshed = extraction.refresh_archive(
        *_load_crawl_logs(spark, data_dir), load(spark, data_dir, "raw_movie_files")
    )
    raw_files = create_temp_table_folder(spark, "refreshed").write(
        "raw_movie_files", refreshed
    )
    return raw_files.select("file_name", "action", "response_id")


EXTRACT_FORCE_REFRESH_SQL = build_query(
    _CANDIDATES,
    RESPONSES,
    """fresh AS (
        SELECT 'movie_' || movie_id || '.json' AS file_name, response_id
        FROM newest WHERE movie_id IN (SELECT movie_id FROM eligible))""",
    """SELECT file_name,
              CASE WHEN response_id IS NULL THEN 'kept' WHEN file_text IS NULL THEN 'added' ELSE 'replaced' END
                  AS action,
              response_id
       FROM raw_movie_files FULL JOIN fresh USING (file_name)""",
)


def catalog_build_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled gold catalog from the crawl logs with non-default settings and return its movies."""
    settings = workflow.BuildSettings(
        target=None,
        min_votes=20,
        sort_by="vote_count.desc",
        cap_factor=3,
        percentile=80,
    )
    build_dir = create_temp_dir(spark, "build")
    workflow.build_catalog(
        *_load_crawl_logs(spark, data_dir),
        load(spark, data_dir, "language_names"),
        build_dir,
        settings,
    )
    return workflow.read_built_movies(spark, build_dir).select(
        "id",
        "response_id",
        "rank_no",
        "budget",
        "revenue",
        "vote_count",
        "threshold",
        "high_engagement",
    )


CATALOG_BUILD_WITH_SETTINGS_SQL = build_query(
    RESPONSES,
    _EARLIEST,
    """ranks AS (
        SELECT movie_id, min(place) AS rank_no
        FROM (SELECT movie_id, row_number() OVER (ORDER BY vote_count DESC, listing_id) AS place
              FROM (SELECT DISTINCT * FROM discover_listings)
              WHERE vote_count >= 20 AND adult IS NOT TRUE AND movie_id <> 0)
        GROUP BY movie_id)""",
    f"""built AS MATERIALIZED (
        SELECT {json_integer("doc", "$.id")} AS id, chosen AS response_id, rank_no,
               nullif({json_number("budget")}, 0) AS b, nullif({json_number("revenue")}, 0) AS r,
               {json_number("vote_count")} AS v
        FROM earliest JOIN ranks USING (movie_id) WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY 'movie_' || movie_id || '.json' DESC) = 1)""",
    f"""clipped AS (
        SELECT id, response_id, rank_no, {capped("b", "b", "built", 3)} AS budget,
               {capped("r", "r", "built", 3)} AS revenue, {capped("v", "v", "built", 3)} AS vote_count
        FROM built)""",
    """SELECT *, coalesce(vote_count > threshold, false)::INT AS high_engagement
       FROM clipped, (SELECT quantile_cont(vote_count, 0.8) AS threshold FROM clipped)""",
)
