"""Data quality checks on raw documents: corrupt files, missing keys, schema drift, duplicates and coercion losses."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    struct,
    when,
)

from cinelake.catalog import (
    COMPANIES,
    COUNTRIES,
    DOCUMENT_FIELDS,
    GENRES,
    LANGUAGES,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_KEYS,
    BridgeSpec,
)
from cinelake.functions.numeric import zero_if_null
from cinelake.plans import cleaning
from cinelake.sources.storage import checkpoint, stage
from cinelake.sources.tables import TableFolder, repartition_small_scan

logger = logging.getLogger(__name__)

MAX_REPORTED_VIOLATIONS = 5


class MissingFieldsError(ValueError):
    """Raised when documents are missing a required key."""

    def __init__(self, n_violations: int, sample_records: list[str]):
        keys = " or ".join(REQUIRED_KEYS)
        super().__init__(
            f"{n_violations} documents lack the key {keys}, starting with {sample_records}"
        )
        self.n_offenders = n_violations
        self.first_offenders = sample_records


def quarantine_files(files: DataFrame, output: TableFolder) -> dict[str, int]:
    """Write corrupt movie files to ``quarantine`` and the others to ``accepted``; return both counts."""
    parsed = cleaning.parse_files(files, ["id"])
    checked = stage(
        parsed.select(*files.columns, cleaning.corruption_reason().alias("reason")),
        "checked-files",
    )
    accepted = checked.filter(isnull("reason")).drop("reason")
    counts = output.write_all(
        {"quarantine": cleaning.corrupt_files(checked), "accepted": accepted}
    )
    logger.info("Accepted %(accepted)d files and quarantined %(quarantine)d", counts)
    return counts


def _missing_keys(documents: DataFrame, source: str, record_column: str) -> DataFrame:
    flags = {f"missing_{key}": isnull(f"doc.{key}") for key in REQUIRED_KEYS}
    return (
        documents.withColumns(flags)
        .filter(" OR ".join(flags))
        .select(
            lit(source).alias("source"),
            col(record_column).cast("string").alias("record"),
            *flags,
        )
    )


def find_required_key_violations(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Find landed documents and successful responses missing a required key. A JSON null counts as present."""
    bodies = cleaning.parse_documents(
        repartition_small_scan(responses.filter("http_status = 200")),
        col("body_text"),
        REQUIRED_KEYS,
    )
    file_violations = _missing_keys(
        cleaning.raw_documents(files, REQUIRED_KEYS), "file", "file_name"
    )
    response_violations = _missing_keys(
        bodies.filter(isnotnull("doc")), "response", "response_id"
    )
    return file_violations.unionByName(response_violations.distinct())


def raise_on_violations(violations: DataFrame) -> None:
    """Validate that there are no required key violations before a load.

    Raises:
        MissingFieldsError: If there are violations. Includes their count and the first ``record`` values.
    """
    records = [
        row.record
        for row in violations.select("record")
        .orderBy("record")
        .take(MAX_REPORTED_VIOLATIONS)
    ]
    if records:
        raise MissingFieldsError(violations.count(), records)


def schema_drift(files: DataFrame) -> DataFrame:
    """Count documents with and without each expected or observed top-level key, and report when it was first seen."""
    # Append a null sentinel key to each document so the same aggregation also yields the document count.
    keys = array_append(json_object_keys("file_text"), lit(None).cast("string"))
    observed = cleaning.raw_documents(files, ["id"]).select(
        explode(array_distinct(keys)).alias("field"), "modified_at", lit(1).alias("n")
    )
    expected = files.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(DOCUMENT_FIELDS))).alias("field"), lit(0).alias("n")
    )
    counts = checkpoint(
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy("field")
        .agg(F.sum("n").alias("n_present"), F.min("modified_at").alias("first_seen"))
    )
    n_documents = zero_if_null(
        counts.filter(isnull("field")).select("n_present").scalar()
    )
    return counts.filter(isnotnull("field")).select(
        "field",
        col("field").isin(*DOCUMENT_FIELDS).alias("expected"),
        "n_present",
        (n_documents - col("n_present")).alias("n_absent"),
        "first_seen",
    )


def _aggregate_per_field(
    df: DataFrame, metrics_by_field: dict[str, dict[str, Column]]
) -> DataFrame:
    """Compute all metrics in a single pass and return one row per field."""
    structs = [
        struct(
            lit(field).alias("field"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        for field, metrics in metrics_by_field.items()
    ]
    return df.agg(array(*structs).alias("fields")).select(inline("fields"))


def count_missing_nested_keys(files: DataFrame) -> DataFrame:
    """Count missing lists, empty lists and entries without a key or name for each list of keyed entries."""
    bridges = (GENRES, COMPANIES, COUNTRIES, LANGUAGES)

    def build_metrics(bridge: BridgeSpec) -> dict[str, Column]:
        entries = col(bridge.raw_field)

        def count_missing(field: str) -> Column:
            return zero_if_null(
                F.sum(array_size(entries) - array_size(array_compact(entries[field])))
            )

        return {
            "n_no_list": count_if(entries.isNull()),
            "n_empty": count_if(array_size(entries) == 0),
            "n_entries": zero_if_null(F.sum(array_size(entries))),
            "n_no_key": count_missing("key"),
            "n_no_name": count_missing("name"),
        }

    documents = cleaning.clean_documents(
        files, [bridge.raw_field for bridge in bridges]
    )
    return _aggregate_per_field(
        documents, {bridge.raw_field: build_metrics(bridge) for bridge in bridges}
    )


def id_conflicts(files: DataFrame) -> DataFrame:
    """Report duplicate ids with the file retained by deduplication, and count documents with a null id."""
    has_id = isnotnull("id")
    return (
        cleaning.clean_documents(files, ["id"])
        .groupBy("id")
        .agg(
            count(lit(1)).alias("n_documents"),
            when(has_id, F.max("file_name")).alias("kept_file"),
        )
        .withColumn("n_dropped", col("n_documents") - has_id.cast("int"))
        .filter("n_dropped > 0")
    )


def coercion_losses(files: DataFrame) -> DataFrame:
    """Count missing, unparseable, unknown (zero amount) and retained values per numeric and date field."""
    fields = (*NUMERIC_COLUMNS, "release_date")
    outcomes = ("missing", "unreadable", "zero_unknown", "kept")

    def classify_value(field: str) -> Column:
        value = cleaning.read_scalar(field)
        label = when(col(f"doc.{field}").cast("string").isNull(), "missing").when(
            value.isNull(), "unreadable"
        )
        if field in MONEY_COLUMNS:
            label = label.when(value == 0, "zero_unknown")
        return label.otherwise("kept").alias(field)

    classified = cleaning.raw_documents(files, fields).select(
        *map(classify_value, fields)
    )
    counts = {
        field: {f"n_{name}": expr(f"count_if({field} = '{name}')") for name in outcomes}
        for field in fields
    }
    return _aggregate_per_field(classified, counts)
