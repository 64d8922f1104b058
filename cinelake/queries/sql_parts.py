"""Common table expressions (CTEs) and expression builders shared by the SQL queries (DuckDB dialect)."""

from __future__ import annotations

from cinelake.catalog import NUMERIC_COLUMNS


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, select = parts
    return f"WITH {', '.join(ctes)}\n{select}"


def json_integer(json_expr: str, path: str) -> str:
    text = f"({json_expr} ->> '{path}')"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def json_number(field: str) -> str:
    text = f"(doc ->> '$.{field}')"
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({text} AS DOUBLE) END"""


def json_clean_text(field: str) -> str:
    return (
        rf"regexp_replace(doc ->> '$.{field}', '[^\t\n\r\x20-\x{{10FFFF}}]', '', 'g')"
    )


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def capped(value: str, column: str, table: str = "movies", factor: float = 1.5) -> str:
    """Return SQL that clips ``value`` to the IQR outlier bounds of ``table.column``, unless the IQR is zero."""
    q1, q3 = (
        f"(SELECT quantile_cont({column}, {quantile}) FROM {table})"
        for quantile in (0.25, 0.75)
    )
    clipped = f"least(greatest({value}, {q1} - {factor} * ({q3} - {q1})), {q3} + {factor} * ({q3} - {q1}))"
    return (
        f"CASE WHEN {value} IS NOT NULL AND {q3} > {q1} THEN {clipped} ELSE {value} END"
    )


def tier(column: str, table: str) -> str:
    """Return SQL for the tier code (0-4): the number of quintile boundaries below the value, treating nulls as 0."""
    boundaries = (
        f"(SELECT quantile_cont(coalesce({column}, 0), {quantile}) FROM {table})"
        for quantile in (0.2, 0.4, 0.6, 0.8)
    )
    return " + ".join(
        f"(coalesce({column}, 0) > {boundary})::INT" for boundary in boundaries
    )


JSON_RELEASE_DATE = """CASE WHEN regexp_full_match(doc ->> '$.release_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN TRY_CAST(doc ->> '$.release_date' AS DATE) END"""

DOCUMENTS = f"""
movie_files AS MATERIALIZED (
    SELECT *, {json_object("file_text")} AS doc FROM raw_movie_files WHERE file_name GLOB 'movie_*.json'
), docs AS (
    SELECT file_name, modified_at, doc, {json_integer("doc", "$.id")} AS id FROM movie_files WHERE doc IS NOT NULL
)"""

CLEANED_MOVIES = f"""{DOCUMENTS}, series AS (
    SELECT id, {json_integer("doc", "$.belongs_to_collection.id")} AS collection_id,
           nullif(doc ->> '$.belongs_to_collection.name', '') AS collection_name
    FROM docs WHERE json_type(doc, '$.belongs_to_collection') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC) = 1
), cleaned AS (
    SELECT id, file_name, doc ->> '$.imdb_id' AS imdb_id, {json_clean_text("title")} AS title,
           {json_clean_text("original_title")} AS original_title, doc ->> '$.original_language' AS original_language,
           {json_clean_text("overview")} AS overview, {json_clean_text("tagline")} AS tagline, doc ->> '$.status' AS status,
           {JSON_RELEASE_DATE} AS release_date, {json_number("runtime")} AS runtime,
           nullif({json_number("budget")}, 0) AS budget, nullif({json_number("revenue")}, 0) AS revenue,
           {json_number("popularity")} AS popularity, {json_number("vote_average")} AS vote_average,
           {json_number("vote_count")} AS vote_count, (doc ->> '$.adult')::BOOLEAN AS adult,
           (doc ->> '$.video')::BOOLEAN AS video, doc ->> '$.homepage' AS homepage,
           doc ->> '$.poster_path' AS poster_path, doc ->> '$.backdrop_path' AS backdrop_path
    FROM docs WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC) = 1
)"""

RESPONSES = f"""
responses AS MATERIALIZED (
    SELECT *, {json_object("body_text")} AS doc FROM (SELECT DISTINCT * FROM detail_responses)
), usable AS (
    SELECT * FROM responses WHERE http_status = 200 AND (doc ->> '$.title') <> ''
), newest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

GOLD = f"""
capped AS MATERIALIZED (
    SELECT * REPLACE ({", ".join(f"{capped(name, name)} AS {name}" for name in NUMERIC_COLUMNS)}),
           movies.revenue AS uncapped_revenue, year(release_date)::INT AS release_year
    FROM movies
), marks AS (
    SELECT quantile_cont(vote_count, 0.8) AS m, avg(vote_average) AS mean_rating,
           quantile_cont(vote_count, 0.7) AS threshold
    FROM capped
), tiered AS (
    SELECT *, {tier("budget", "capped")} AS budget_tier_code, {tier("revenue", "capped")} AS revenue_tier_code
    FROM capped
), gold AS MATERIALIZED (
    SELECT *, revenue - budget AS profit, (revenue - budget) / nullif(budget, 0) AS roi,
           (floor(release_year / 10) * 10)::INT AS decade,
           CASE WHEN runtime <= 0 THEN NULL WHEN runtime <= 60 THEN '<60' WHEN runtime <= 90 THEN '60-90'
                WHEN runtime <= 120 THEN '90-120' WHEN runtime <= 150 THEN '120-150'
                WHEN runtime <= 180 THEN '150-180' WHEN runtime <= 999 THEN '>180' END AS runtime_bucket,
           (vote_count * vote_average + m * mean_rating) / nullif(vote_count + m, 0) AS weighted_rating,
           ['Very Low', 'Low', 'Medium', 'High', 'Very High'][budget_tier_code + 1] AS budget_tier,
           ['Very Low', 'Low', 'Medium', 'High', 'Very High'][revenue_tier_code + 1] AS revenue_tier,
           coalesce(vote_count > threshold, false)::INT AS high_engagement
    FROM tiered, marks
)"""

GENRE_MEMBERS = """
members AS (
    SELECT DISTINCT movie_id AS id, genre_name AS genre FROM movie_genres
    WHERE genre_name IS NOT NULL AND movie_id IN (SELECT id FROM movies)
)"""
