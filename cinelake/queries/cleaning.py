"""Queries over raw files: quality reports, bridge rows, and runs of the cleaning and merge jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, octet_length

from cinelake.catalog import (
    BRIDGES,
    COMPANIES,
    COUNTRIES,
    DOCUMENT_FIELDS,
    GENRES,
    KEYWORDS,
    LANGUAGES,
    MONEY_COLUMNS,
    MOVIE_FIELDS,
    NUMERIC_COLUMNS,
    ORIGINS,
    SILVER_TABLES,
    BridgeSpec,
)
from cinelake.plans import cleaning, merge, quality, silver
from cinelake.queries.sql_parts import (
    CLEANED_MOVIES,
    DOCUMENTS,
    JSON_RELEASE_DATE,
    RESPONSES,
    capped,
    json_integer,
    json_number,
    build_query,
    tier,
)
from cinelake.sources import landing
from cinelake.sources.storage import create_temp_dir, stage
from cinelake.sources.tables import (
    load,
    create_temp_table_folder,
    create_local_dataframe,
    repartition_small_scan,
)


def _load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_movie_files")


def raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw files and return the silver movies table."""
    output = create_temp_table_folder(spark, "silver")
    silver.build_silver(_load_raw_files(spark, data_dir), output.path)
    return output.read("movies")


RAW_TO_SILVER_SQL = build_query(
    CLEANED_MOVIES,
    """SELECT cleaned.* EXCLUDE (file_name), coalesce(budget > 0, false) AS has_budget,
              coalesce(revenue > 0, false) AS has_revenue, year(release_date)::INT AS release_year,
              month(release_date)::INT AS release_month, collection_id, collection_name
       FROM cleaned LEFT JOIN series USING (id)""",
)


def raw_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing directory from the raw table, compact it, and return each movie file's size and id."""
    landing_dir = create_temp_dir(spark, "landing")
    landing.write_files(
        repartition_small_scan(_load_raw_files(spark, data_dir)), landing_dir
    )
    compacted = silver.compact_landing(
        spark, landing_dir, create_temp_dir(spark, "compacted")
    )
    return cleaning.parse_files(compacted, ["id"]).select(
        "file_name",
        octet_length("file_text").cast("bigint").alias("n_bytes"),
        isnotnull("doc").alias("is_object"),
        cleaning.clean_field("id"),
    )


RAW_FOLDER_SCAN_SQL = build_query(
    DOCUMENTS,
    f"""SELECT file_name, strlen(file_text) AS n_bytes, doc IS NOT NULL AS is_object,
               {json_integer("doc", "$.id")} AS id
        FROM movie_files""",
)


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw files into accepted and quarantine tables and return the quarantine table."""
    output = create_temp_table_folder(spark, "quarantine")
    quality.quarantine_files(_load_raw_files(spark, data_dir), output)
    return output.read("quarantine")


RAW_QUARANTINE_SQL = build_query(
    DOCUMENTS,
    """SELECT file_name, CASE WHEN json_valid(file_text) THEN 'not_object' ELSE 'invalid_json' END AS reason, file_text
       FROM movie_files WHERE doc IS NULL""",
)


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and responses that are missing the id or title key."""
    return quality.find_required_key_violations(
        _load_raw_files(spark, data_dir), load(spark, data_dir, "detail_responses")
    )


REQUIRED_FIELDS_CHECK_SQL = build_query(
    DOCUMENTS,
    RESPONSES,
    """checked AS (
        SELECT 'file' AS source, file_name AS record, doc FROM docs
        UNION ALL SELECT 'response', response_id::VARCHAR, doc FROM responses WHERE http_status = 200)""",
    """SELECT source, record, NOT json_exists(doc, '$.id') AS missing_id,
              NOT json_exists(doc, '$.title') AS missing_title
       FROM checked WHERE missing_id OR missing_title""",
)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-level keys of the raw documents with the expected schema."""
    return quality.schema_drift(_load_raw_files(spark, data_dir))


SCHEMA_DRIFT_REPORT_SQL = build_query(
    DOCUMENTS,
    "seen AS (SELECT unnest(json_keys(doc)) AS field, modified_at FROM docs)",
    f"wanted AS (SELECT unnest({list(DOCUMENT_FIELDS)}) AS field, true AS listed)",
    """SELECT field, listed IS NOT NULL AS expected, count(modified_at) AS n_present,
              (SELECT count(*) FROM docs) - count(modified_at) AS n_absent, min(modified_at) AS first_seen
       FROM seen FULL JOIN wanted USING (field) GROUP BY field, listed""",
)


def nested_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each nested array, count documents missing the array and entries missing a key or name."""
    return quality.count_missing_nested_keys(_load_raw_files(spark, data_dir))


NESTED_KEYS_REPORT_SQL = build_query(
    DOCUMENTS,
    " UNION ALL ".join(
        f"""SELECT '{bridge.raw_field}' AS field,
                   (SELECT count(*) FROM docs
                    WHERE json_type(doc, '$.{bridge.raw_field}') IS DISTINCT FROM 'ARRAY') AS n_no_list,
                   (SELECT count(*) FROM docs WHERE (doc -> '$.{bridge.raw_field}')::VARCHAR = '[]') AS n_empty,
                   count(*) AS n_entries, count(*) - count(entry ->> '$.{bridge.raw_key}') AS n_no_key,
                   count(*) - count(entry ->> '$.name') AS n_no_name
            FROM (SELECT unnest(json_extract(doc, '$.{bridge.raw_field}[*]')) AS entry FROM docs)"""
        for bridge in (GENRES, COMPANIES, COUNTRIES, LANGUAGES)
    ),
)


def id_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null ids in the raw documents, with the file retained by deduplication."""
    return quality.id_conflicts(_load_raw_files(spark, data_dir))


ID_INTEGRITY_REPORT_SQL = build_query(
    DOCUMENTS,
    """SELECT id, count(*) AS n_documents, CASE WHEN id IS NOT NULL THEN max(file_name) END AS kept_file,
              count(*) - count(DISTINCT id) AS n_dropped
       FROM docs GROUP BY id HAVING count(*) > 1 OR id IS NULL""",
)


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw numbers and dates retained after type coercion, and break down the nulls by cause."""
    return quality.coercion_losses(_load_raw_files(spark, data_dir))


COERCION_LOSS_REPORT_SQL = build_query(
    DOCUMENTS,
    " UNION ALL ".join(
        f"""SELECT '{field}' AS field, count(*) - count(raw) AS n_missing, count(raw) - count(typed) AS n_unreadable,
                   count(*) FILTER ({"typed = 0" if field in MONEY_COLUMNS else "false"}) AS n_zero_unknown,
                   count(typed) - n_zero_unknown AS n_kept
            FROM (SELECT doc ->> '$.{field}' AS raw, {cast_expr} AS typed FROM docs)"""
        for field, cast_expr in [
            *((name, json_number(name)) for name in NUMERIC_COLUMNS),
            ("release_date", JSON_RELEASE_DATE),
        ]
    ),
)


def _load_entries(
    spark: SparkSession, data_dir: str, bridges: Sequence[BridgeSpec]
) -> DataFrame:
    documents = cleaning.clean_documents(
        _load_raw_files(spark, data_dir),
        ["id", *(bridge.raw_field for bridge in bridges)],
    )
    return cleaning.explode_entries(documents, bridges)


def _load_entities(
    spark: SparkSession, data_dir: str, bridges: Sequence[BridgeSpec], key_alias: str
) -> DataFrame:
    return _load_entries(spark, data_dir, bridges).select(
        "bridge",
        *cleaning.SOURCE_ORDER,
        "movie_id",
        col("key").cast(bridges[0].key_type).alias(key_alias),
        col("name").alias("entity_name"),
    )


def _first_entries_sql(
    json_path: str, select_list: str, dedup_keys: str, bridge: str = ""
) -> str:
    return f"""SELECT {bridge and f"'{bridge}' AS bridge,"} file_name, (place - 1)::INT AS list_index,
                      id AS movie_id, {select_list}
               FROM docs, unnest(json_extract(doc, '$.{json_path}[*]')) WITH ORDINALITY AS entries(entry, place)
               QUALIFY row_number() OVER (PARTITION BY id, {dedup_keys} ORDER BY file_name, place) = 1"""


_ENTRY_ID = json_integer("entry", "$.id")
_ENTRY_NAME = "nullif(entry ->> '$.name', '')"


def silver_id_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's distinct genres and companies from the raw documents, with their source positions."""
    return _load_entities(spark, data_dir, [GENRES, COMPANIES], "entity_id")


SILVER_ID_BRIDGES_SQL = build_query(
    DOCUMENTS,
    " UNION ALL ".join(
        _first_entries_sql(
            field,
            f"{_ENTRY_ID} AS entity_id, {_ENTRY_NAME} AS entity_name",
            "entity_id",
            field,
        )
        for field in ("genres", "production_companies")
    ),
)


def silver_code_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's distinct production countries and spoken languages from the raw documents."""
    return _load_entities(spark, data_dir, [COUNTRIES, LANGUAGES], "entity_code")


SILVER_CODE_BRIDGES_SQL = build_query(
    DOCUMENTS,
    " UNION ALL ".join(
        _first_entries_sql(
            field,
            f"nullif({code_expr}, '') AS entity_code, {_ENTRY_NAME} AS entity_name",
            code_expr,
            field,
        )
        for field, code_expr in [
            ("production_countries", "(entry ->> '$.iso_3166_1')"),
            ("spoken_languages", "(entry ->> '$.iso_639_1')"),
        ]
    ),
)


def silver_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's keywords from the raw documents, deduplicated by (id, name) rather than id alone."""
    return cleaning.bridge_rows(_load_entries(spark, data_dir, [KEYWORDS]), KEYWORDS)


_KEYWORD_ENTRIES = _first_entries_sql(
    "keywords.keywords",
    f"{_ENTRY_ID} AS keyword_id, {_ENTRY_NAME} AS keyword_name",
    "keyword_id, (entry ->> '$.name')",
)
SILVER_KEYWORDS_SQL = build_query(DOCUMENTS, _KEYWORD_ENTRIES)


def silver_origin_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's distinct origin countries from the raw documents."""
    return cleaning.bridge_rows(_load_entries(spark, data_dir, [ORIGINS]), ORIGINS)


SILVER_ORIGIN_COUNTRIES_SQL = build_query(
    DOCUMENTS,
    _first_entries_sql(
        "origin_country", "nullif(entry ->> '$', '') AS country_code", "(entry ->> '$')"
    ),
)


def silver_movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw documents into a copy of the movies table and label each movie inserted, updated or kept."""
    existing = load(spark, data_dir, "movies")
    documents = stage(
        cleaning.clean_documents(_load_raw_files(spark, data_dir), MOVIE_FIELDS),
        "documents",
    )
    merged = create_temp_table_folder(spark, "merged").write(
        "movies", merge.upsert_movies(existing, documents)
    )
    return merge.with_action(merged, merge.upsert_actions(existing, documents)).select(
        "id",
        "action",
        "title",
        "release_date",
        "budget",
        "revenue",
        "popularity",
        "vote_count",
        "collection_id",
    )


SILVER_MOVIES_UPSERT_SQL = build_query(
    CLEANED_MOVIES,
    """SELECT c.id, CASE WHEN m.id IS NULL THEN 'inserted' ELSE 'updated' END AS action, c.title, c.release_date,
              c.budget, c.revenue, c.popularity, c.vote_count,
              CASE WHEN s.id IS NULL THEN m.collection_id ELSE s.collection_id END AS collection_id
       FROM cleaned c LEFT JOIN series s ON s.id = c.id LEFT JOIN movies m ON m.id = c.id
       UNION ALL
       SELECT id, 'kept', title, release_date, budget, revenue, popularity, vote_count, collection_id
       FROM movies ANTI JOIN cleaned USING (id)""",
)


def silver_keywords_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw documents into a copy of the keyword bridge and return distinct rows with an ``is_new`` flag."""
    existing = load(spark, data_dir, KEYWORDS.table)
    documents = cleaning.clean_documents(
        _load_raw_files(spark, data_dir), ["id", KEYWORDS.raw_field]
    )
    merged = create_temp_table_folder(spark, "merged").write(
        KEYWORDS.table, merge.merge_bridge(existing, documents, KEYWORDS)
    )
    return (
        merged.withColumn("is_new", col("row_no") > merge.get_max_row_no(existing))
        .drop("row_no")
        .distinct()
    )


SILVER_KEYWORDS_MERGE_SQL = build_query(
    DOCUMENTS,
    f"arriving AS ({_KEYWORD_ENTRIES})",
    """SELECT movie_id, keyword_id, keyword_name, bool_and(arrives) AS is_new
       FROM (SELECT movie_id, keyword_id, keyword_name, true AS arrives FROM arriving
             UNION ALL SELECT movie_id, keyword_id, keyword_name, false FROM movie_keywords)
       GROUP BY ALL""",
)


def silver_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge job on all seven silver tables and return the row count of each merged table."""
    row_counts = merge.run_merge(
        _load_raw_files(spark, data_dir), data_dir, create_temp_dir(spark, "merged")
    )
    return create_local_dataframe(
        spark,
        [(name, row_counts[name]) for name in SILVER_TABLES],
        "table_name string, n_rows bigint",
    )


def _merged_row_count_sql(bridge: BridgeSpec) -> str:
    code_expr = (
        f"nullif(entry ->> '$.{bridge.raw_key}', '')"
        if bridge.raw_key
        else "nullif(entry ->> '$', '')"
    )
    existing_keys = bridge.key
    incoming_keys = _ENTRY_ID if bridge.key_type == "bigint" else code_expr
    if bridge.name_identifies:
        existing_keys = f"{existing_keys}, {bridge.name}"
        incoming_keys = f"{incoming_keys}, {_ENTRY_NAME}"
    return f"""SELECT '{bridge.table}', count(*) + (SELECT count(*) FROM {bridge.table}) FROM (
        SELECT id, {incoming_keys}
        FROM docs, unnest(json_extract(doc, '$.{".".join(bridge.raw_path)}[*]')) AS entries(entry)
        EXCEPT SELECT movie_id, {existing_keys} FROM {bridge.table})"""


SILVER_CATALOG_MERGE_SQL = build_query(
    DOCUMENTS,
    f"""SELECT 'movies' AS table_name, count(id) AS n_rows FROM (SELECT id FROM movies UNION SELECT id FROM docs)
        UNION ALL {" UNION ALL ".join(map(_merged_row_count_sql, BRIDGES))}""",
)


def gold_refresh_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose gold revenue tier changes after upserting the raw documents."""
    documents = cleaning.clean_documents(
        _load_raw_files(spark, data_dir), ["id", "revenue"]
    )
    return merge.revenue_tier_changes(load(spark, data_dir, "movies"), documents)


GOLD_REFRESH_AFTER_UPSERT_SQL = build_query(
    CLEANED_MOVIES,
    """merged AS MATERIALIZED (
        SELECT id, revenue, true AS has_document FROM cleaned
        UNION ALL SELECT id, revenue, false FROM movies ANTI JOIN cleaned USING (id))""",
    f"earlier AS (SELECT id, {capped('revenue', 'revenue')} AS amount FROM movies)",
    f"later AS (SELECT id, has_document, {capped('revenue', 'revenue', 'merged')} AS amount FROM merged)",
    f"""SELECT id, old_tier, new_tier, has_document
        FROM (SELECT id, has_document, {tier("amount", "later")} AS new_tier FROM later)
        LEFT JOIN (SELECT id, {tier("amount", "earlier")} AS old_tier FROM earlier) USING (id)
        WHERE old_tier IS DISTINCT FROM new_tier""",
)
