"""Queries that replay a table through a streaming job in micro-batches and return the job's final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.queries.sql_parts import (
    CLEANED_MOVIES,
    GOLD,
    RESPONSES,
    capped,
    json_number,
    build_query,
)
from cinelake.sources.storage import create_temp_dir
from cinelake.sources.tables import load
from cinelake.streaming.extraction import OutcomeMonitor, ResponseLander
from cinelake.streaming.gold import GenreCounter, GoldUpdater
from cinelake.streaming.runner import StreamingJob, replay
from cinelake.streaming.silver import SilverUpdater


def _backfill(job: StreamingJob, data_dir: str, table: str) -> DataFrame:
    job.start(replay(load(job.spark, data_dir, table))).awaitTermination()
    return job.result()


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and ingest valid responses, quarantine the rest, and return the ingested rows."""
    ingested_responses = _backfill(
        ResponseLander(spark, create_temp_dir(spark, "responses")),
        data_dir,
        "detail_responses",
    )
    return ingested_responses.select("response_id", "movie_id", "fetched_at", "title")


STREAM_LAND_RESPONSES_SQL = build_query(
    RESPONSES,
    "SELECT response_id, movie_id, fetched_at, doc ->> '$.title' AS title FROM usable",
)


def stream_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response and distinct movie counts per day and fetch outcome."""
    return _backfill(
        OutcomeMonitor(spark, create_temp_dir(spark, "outcomes")),
        data_dir,
        "detail_responses",
    )


STREAM_FETCH_OUTCOMES_SQL = build_query(
    RESPONSES,
    """SELECT fetched_at::DATE AS fetch_date,
              CASE WHEN http_status IS NULL THEN 'network_error' WHEN http_status = 429 THEN 'rate_limited'
                   WHEN http_status <> 200 THEN 'http_error' WHEN doc IS NULL THEN 'bad_body'
                   WHEN coalesce(doc ->> '$.title', '') = '' THEN 'untitled' ELSE 'usable' END AS outcome,
              count(*) AS n_responses, count(DISTINCT movie_id) AS n_movies
       FROM responses GROUP BY ALL""",
)


def stream_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver movies table as files arrive, and return its main columns."""
    movies = _backfill(
        SilverUpdater(spark, create_temp_dir(spark, "silver")),
        data_dir,
        "raw_movie_files",
    )
    return movies.select(
        "id", "file_name", "title", "release_date", "budget", "revenue", "collection_id"
    )


STREAM_RAW_TO_SILVER_SQL = build_query(
    CLEANED_MOVIES,
    """SELECT id, file_name, title, release_date, budget, revenue, collection_id
       FROM cleaned LEFT JOIN series USING (id)""",
)


def stream_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and mean revenue per genre, updated as refetched documents add and remove genres."""
    return _backfill(
        GenreCounter(spark, create_temp_dir(spark, "genre-counts")),
        data_dir,
        "detail_responses",
    )


STREAM_GENRE_COUNTS_SQL = build_query(
    RESPONSES,
    f"""members AS (
        SELECT DISTINCT movie_id, unnest(doc ->> '$.genres[*].name') AS genre,
               nullif({json_number("revenue")}, 0) AS revenue
        FROM newest)""",
    "SELECT genre, count(*) AS n_movies, avg(revenue) AS avg_revenue FROM members WHERE genre <> '' GROUP BY genre",
)


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return each fetched movie's latest metrics, enriched using a snapshot of the catalog statistics."""
    job = GoldUpdater(
        spark, create_temp_dir(spark, "gold"), load(spark, data_dir, "movies")
    )
    return _backfill(job, data_dir, "detail_responses").select(
        "movie_id",
        "response_id",
        "budget",
        "revenue",
        "vote_average",
        "vote_count",
        "roi",
        "weighted_rating",
    )


STREAM_GOLD_UPSERT_SQL = build_query(
    RESPONSES,
    GOLD,
    f"""fetched AS (
        SELECT movie_id, response_id, nullif({json_number("budget")}, 0) AS b, nullif({json_number("revenue")}, 0) AS r,
               {json_number("vote_average")} AS a, {json_number("vote_count")} AS v
        FROM newest)""",
    f"""clipped AS (
        SELECT movie_id, response_id, {capped("b", "budget")} AS budget, {capped("r", "revenue")} AS revenue,
               {capped("a", "vote_average")} AS vote_average, {capped("v", "vote_count")} AS vote_count
        FROM fetched)""",
    """SELECT clipped.*, (revenue - budget) / nullif(budget, 0) AS roi,
              (vote_count * vote_average + m * mean_rating) / nullif(vote_count + m, 0) AS weighted_rating
       FROM clipped, marks""",
)
