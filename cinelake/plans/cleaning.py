"""Parse raw JSON into typed documents and transform them into movie and bridge table rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullifzero,
    posexplode,
    struct,
    transform,
    when,
)

from cinelake.catalog import (
    BRIDGES,
    COLLECTION_FIELD,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    REQUIRED_KEYS,
    SCALAR_FIELDS,
    BridgeSpec,
)
from cinelake.functions.coercion import to_date, to_integer, to_number
from cinelake.functions.text import empty_to_null, strip_control_characters
from cinelake.operators.dedup import keep_first, keep_last
from cinelake.operators.parsing import parse_json_objects
from cinelake.sources.landing import is_movie_file
from cinelake.sources.tables import repartition_small_scan

SOURCE_ORDER = ("file_name", "list_index")

# Source files of a movie's row and of its collection (film series).
LINEAGE_COLUMNS = ("file_name", "collection_file")

_BRIDGE_OF_FIELD = {bridge.raw_field: bridge for bridge in BRIDGES}


def _raw_list_type(bridge: BridgeSpec) -> str:
    sql_type = (
        f"array<struct<{bridge.raw_key}: string, name: string>>"
        if bridge.raw_key
        else "array<string>"
    )
    for field in reversed(bridge.raw_path[1:]):
        sql_type = f"struct<{field}: {sql_type}>"
    return sql_type


# Schema of a raw document. Numeric fields are VARIANT because they may arrive as strings.
# Required fields are VARIANT to distinguish a missing key from an explicit null.
RAW_SCHEMA = {
    **SCALAR_FIELDS,
    **dict.fromkeys((*NUMERIC_COLUMNS, *REQUIRED_KEYS), "variant"),
    "release_date": "string",
    COLLECTION_FIELD: "struct<id: string, name: string>",
    **{bridge.raw_field: _raw_list_type(bridge) for bridge in BRIDGES},
}


def parse_documents(df: DataFrame, text: Column, fields: Sequence[str]) -> DataFrame:
    """Add ``is_json`` and ``doc``, a struct of the given raw fields that is null unless the text is a JSON object."""
    return parse_json_objects(df, text, {field: RAW_SCHEMA[field] for field in fields})


def parse_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The ``movie_*.json`` rows of a table of files, parsed. Corrupt files stay, with a null ``doc``."""
    return parse_documents(
        repartition_small_scan(files.filter(is_movie_file(col("file_name")))),
        col("file_text"),
        fields,
    )


def raw_documents(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the files and return those that contain exactly one JSON object."""
    return parse_files(files, fields).filter(isnotnull("doc"))


def corruption_reason() -> Column:
    """Return the reason a parsed file is corrupt, or null if it is a valid document."""
    return when(~col("is_json"), "invalid_json").when(isnull("doc"), "not_object")


def quarantine_columns() -> list[Column]:
    """Return ``file_name``, ``reason`` and ``file_text`` for parsed files. Only corrupt files retain their text."""
    corrupt_text = when(isnull("doc"), col("file_text"))
    return [
        col("file_name"),
        corruption_reason().alias("reason"),
        corrupt_text.alias("file_text"),
    ]


def corrupt_files(validated_files: DataFrame) -> DataFrame:
    """Return quarantine table rows for the files with a non-null ``reason``."""
    return validated_files.filter(isnotnull("reason")).select(
        "file_name", "reason", "file_text"
    )


def read_scalar(field: str) -> Column:
    """Cast a scalar field of ``doc`` to its catalog type without cleaning. Missing or invalid values become null."""
    value = col(f"doc.{field}")
    sql_type = SCALAR_FIELDS[field]
    if sql_type == "double":
        return to_number(value)
    if sql_type == "bigint":
        return to_integer(value.cast("string"))
    if sql_type == "date":
        return to_date(value.cast("string"))
    return value.cast(sql_type)


def read_entries(bridge: BridgeSpec) -> Column:
    """Return a nested array of ``doc`` as raw ``(key, name)`` entries, or null if there is no array."""
    entries = col(".".join(("doc", *bridge.raw_path)))
    if bridge.raw_key is None:
        entries = transform(entries, lambda code: struct(code, lit(None)))
    return entries.cast("array<struct<key: string, name: string>>")


def clean_field(field: str) -> Column:
    """Cast and clean a field of ``doc``, keeping its name. A monetary amount of 0 means unknown and becomes null."""
    if field in _BRIDGE_OF_FIELD:
        cleaned = read_entries(_BRIDGE_OF_FIELD[field])
    elif field == COLLECTION_FIELD:
        raw = col(f"doc.{field}")
        typed = struct(
            to_integer(raw["id"]).alias("id"), empty_to_null(raw["name"]).alias("name")
        )
        cleaned = when(raw.isNotNull(), typed)
    elif field in TEXT_COLUMNS:
        cleaned = strip_control_characters(read_scalar(field))
    elif field in MONEY_COLUMNS:
        cleaned = nullifzero(read_scalar(field))
    else:
        cleaned = read_scalar(field)
    return cleaned.alias(field)


def clean_documents(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per document with ``file_name`` and the cleaned ``fields``."""
    return raw_documents(files, fields).select("file_name", *map(clean_field, fields))


def movie_versions(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Project cleaned documents to the silver movies schema, followed by :data:`LINEAGE_COLUMNS` and ``extra_cols``."""
    return documents.selectExpr(
        *SCALAR_FIELDS,
        *[f"coalesce({name} > 0, false) AS has_{name}" for name in MONEY_COLUMNS],
        "year(release_date) AS release_year",
        "month(release_date) AS release_month",
        f"{COLLECTION_FIELD}.id AS collection_id",
        f"{COLLECTION_FIELD}.name AS collection_name",
        "file_name",
        f"IF({COLLECTION_FIELD} IS NULL, NULL, file_name) AS collection_file",
        *extra_cols,
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate :func:`movie_versions` output, keeping the latest row by file name for each non-null id.

    The collection columns come from the id's latest document that has a collection. Results from
    separate batches of files can be merged with this function in any order, with the same outcome.
    """
    collection_cols = ["collection_id", "collection_name", "collection_file"]
    other_cols = [
        name for name in versions.columns if name not in ("id", *collection_cols)
    ]
    return (
        versions.filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            max_by(struct(*other_cols), "file_name").alias("last"),
            max_by(struct(*collection_cols), "collection_file").alias("series"),
        )
        .select("id", "last.*", "series.*")
        .select(*versions.columns)
    )


def silver_movies(documents: DataFrame) -> DataFrame:
    """Build the silver movies table from cleaned documents."""
    return get_latest_versions(movie_versions(documents)).drop(*LINEAGE_COLUMNS)


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest cleaned document by file name for each non-null id, regardless of which fields were read."""
    return keep_last(documents.filter(isnotnull("id")), ["id"], ["file_name"])


def explode_entries(documents: DataFrame, bridges: Sequence[BridgeSpec]) -> DataFrame:
    """Explode nested arrays into deduplicated ``bridge, file_name, list_index, movie_id, key, name`` rows.

    All documents are included, even superseded ones and those without an id. Deduplication keeps the
    first entry in source order. Empty codes and names are treated as distinct from null during
    deduplication and converted to null afterwards. All arrays are processed in one pass and one shuffle.
    """
    bridge_structs = [
        struct(
            lit(bridge.list_name).alias("bridge"),
            col(bridge.raw_field).alias("entries"),
        )
        for bridge in bridges
    ]
    has_integer_key = col("bridge").isin(
        [bridge.list_name for bridge in bridges if bridge.key_type == "bigint"]
    )
    dedup_on_name = col("bridge").isin(
        [bridge.list_name for bridge in bridges if bridge.name_identifies]
    )
    key = col("entry.key")
    name = col("entry.name")
    entries = (
        documents.select(
            "file_name", col("id").alias("movie_id"), inline(array(*bridge_structs))
        )
        .select(
            "bridge",
            "file_name",
            "movie_id",
            posexplode("entries").alias("list_index", "entry"),
        )
        .select(
            "bridge",
            *SOURCE_ORDER,
            "movie_id",
            when(has_integer_key, to_integer(key).cast("string"))
            .otherwise(key)
            .alias("key"),
            name.alias("name"),
            when(dedup_on_name, name).alias("_identifying_name"),
        )
    )
    deduplicated = keep_first(
        entries, ["movie_id", "bridge", "key", "_identifying_name"], SOURCE_ORDER
    )
    return deduplicated.drop("_identifying_name").withColumns(
        {c: empty_to_null(col(c)) for c in ("key", "name")}
    )


def bridge_rows(
    entries: DataFrame, bridge: BridgeSpec, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Filter :func:`explode_entries` output to one bridge and apply that bridge table's column names."""
    columns = [col("key").try_cast(bridge.key_type).alias(bridge.key)]
    if bridge.name:
        columns.append(col("name").alias(bridge.name))
    return entries.filter(col("bridge") == bridge.list_name).select(
        *order, "movie_id", *columns
    )
