"""Silver job: clean raw JSON files into a typed movies table and six bridge tables."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull

from cinelake.catalog import BRIDGES, DOCUMENT_FIELDS, REQUIRED_KEYS, SCALAR_FIELDS
from cinelake.operators.ranking import add_row_numbers
from cinelake.plans import cleaning, quality
from cinelake.session import run_concurrently
from cinelake.sources import landing, storage
from cinelake.sources.tables import TableFolder, load

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch of raw files that has been parsed once and has passed required-key validation."""

    documents: DataFrame
    corrupt_files: DataFrame
    n_documents: int
    n_null_ids: int
    absent_fields: list[str]


@dataclass(frozen=True)
class SilverReport:
    """Metrics from a silver run. ``n_repeated_ids`` counts documents superseded by a later one with the same id."""

    n_documents: int
    n_corrupt_files: int
    n_null_ids: int
    n_repeated_ids: int
    absent_fields: list[str]
    rows_written: dict[str, int]


def prepare_batch(files: DataFrame, allow_empty: bool = False) -> ValidatedBatch:
    """Parse and clean raw files, stage the result in shared scratch storage, and validate it.

    Raises:
        FileNotFoundError: If no file matches ``movie_*.json`` and ``allow_empty`` is false.
        MissingFieldsError: If a document is missing a required key.
    """
    is_missing_key = isnotnull("doc") & expr(
        " OR ".join(f"doc.{key} IS NULL" for key in REQUIRED_KEYS)
    )
    cleaned = cleaning.parse_files(files, DOCUMENT_FIELDS).select(
        *cleaning.quarantine_columns(),
        is_missing_key.alias("lacks_key"),
        *map(cleaning.clean_field, DOCUMENT_FIELDS),
    )
    staged = storage.stage(cleaned, "delivery")
    counts = staged.selectExpr(
        "count(*) AS n_files",
        "count_if(reason IS NULL) AS n_documents",
        "count_if(lacks_key) AS n_offenders",
        *[f"count({field}) AS {field}" for field in SCALAR_FIELDS],
    ).first()
    if counts.n_files == 0 and not allow_empty:
        raise FileNotFoundError(
            f"no file is named {landing.FILE_PREFIX}*{landing.FILE_SUFFIX}"
        )
    if counts.n_offenders:
        quality.raise_on_violations(
            staged.filter("lacks_key").select(col("file_name").alias("record"))
        )
    return ValidatedBatch(
        documents=staged.filter(isnull("reason")).select("file_name", *DOCUMENT_FIELDS),
        corrupt_files=cleaning.corrupt_files(staged),
        n_documents=counts.n_documents,
        n_null_ids=counts.n_documents - counts["id"],
        absent_fields=_find_missing_fields(
            files, [field for field in SCALAR_FIELDS if counts[field] == 0]
        ),
    )


def _find_missing_fields(files: DataFrame, all_null_fields: list[str]) -> list[str]:
    """Return the all-null fields whose key is absent from every document.

    ``all_null_fields`` is usually empty, in which case the scan is skipped.
    """
    if not all_null_fields:
        return []
    present = quality.schema_drift(files).filter(
        col("field").isin(all_null_fields) & (col("n_present") > 0)
    )
    present_fields = {row.field for row in present.collect()}
    return [field for field in all_null_fields if field not in present_fields]


def build_silver(
    files: DataFrame, silver_dir: str, allow_empty: bool = False
) -> SilverReport:
    """Clean a DataFrame of raw files and overwrite the tables in ``silver_dir``.

    Corrupt files go to the ``quarantine`` table. The directory is left unchanged unless the files
    pass validation in :func:`prepare_batch`. ``row_no`` is deterministic and numbers the bridge
    rows in source order across all six tables.
    """
    spark = files.sparkSession
    silver = TableFolder(spark, silver_dir)
    batch = prepare_batch(files, allow_empty)

    def write_movies() -> dict[str, int]:
        movies = cleaning.silver_movies(batch.documents)
        return silver.write_all({"movies": movies, "quarantine": batch.corrupt_files})

    def write_bridges() -> dict[str, int]:
        entries = cleaning.explode_entries(batch.documents, BRIDGES)
        numbered = add_row_numbers(
            entries, ["bridge", *cleaning.SOURCE_ORDER], "row_no"
        )
        return silver.write_all(
            {b.table: cleaning.bridge_rows(numbered, b, ["row_no"]) for b in BRIDGES}
        )

    movie_counts, bridge_counts = run_concurrently(spark, [write_movies, write_bridges])
    report = SilverReport(
        n_documents=batch.n_documents,
        n_corrupt_files=movie_counts["quarantine"],
        n_null_ids=batch.n_null_ids,
        n_repeated_ids=batch.n_documents - batch.n_null_ids - movie_counts["movies"],
        absent_fields=batch.absent_fields,
        rows_written={"movies": movie_counts["movies"], **bridge_counts},
    )
    storage.write_json(spark, f"{silver_dir}/report.json", asdict(report))
    logger.info("Cleaned into %s: %s", silver_dir, report)
    return report


def run_silver(spark: SparkSession, landing_dir: str, silver_dir: str) -> SilverReport:
    """Clean a folder of ``movie_*.json`` files into a silver folder."""
    return build_silver(landing.read_movie_files(spark, landing_dir), silver_dir)


def compact_landing(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    archive_dir: str | None = None,
) -> DataFrame:
    """Compact the small movie files in ``landing_dir`` into the ``raw_movie_files`` table and return it.

    ``archive_dir`` is the output of a previous compaction, whose files are carried over.
    """
    archive = None
    if archive_dir is not None:
        storage.require_distinct_dirs(spark, archive_dir, output_dir)
        archive = load(spark, archive_dir, "raw_movie_files")
    files = landing.read_movie_files(spark, landing_dir, archive)
    return TableFolder(spark, output_dir).write("raw_movie_files", files)
