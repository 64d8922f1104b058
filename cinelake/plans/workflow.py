"""Pipelines that run several jobs in sequence in one workspace directory, restartable by stage.

Each stage reads only what earlier stages wrote to the workspace: ``landing``, ``silver``, ``gold``,
``documents``, ``features`` and ``models``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from cinelake.models import scoring
from cinelake.models.dataset import (
    TrainingSet,
    TrainingSettings,
    gold_examples,
    prepare_training_set,
)
from cinelake.models.engagement import train_engagement
from cinelake.models.genre import train_genres
from cinelake.models.revenue_tier import train_revenue_tiers
from cinelake.operators.outliers import FENCE_FACTOR
from cinelake.plans import cleaning
from cinelake.plans.documents import run_load
from cinelake.plans.extraction import (
    DEFAULT_TARGET,
    MIN_VOTES,
    SORT_BY,
    ExtractionReport,
    run_extraction,
)
from cinelake.plans.gold import GOLD_TABLE, engagement_labels, run_gold
from cinelake.plans.merge import run_merge
from cinelake.plans.silver import build_silver
from cinelake.plans.stages import StageMetrics, Stage, run_stages
from cinelake.plans.statistics import HIGH_PERCENTILE
from cinelake.sources import landing, storage
from cinelake.sources.tables import INPUT_SCHEMAS, TableFolder, create_local_dataframe


def _extraction_metrics(report: ExtractionReport) -> StageMetrics:
    return {
        "saved": report.n_saved,
        "skipped": report.n_skipped,
        "failed": report.n_failed,
    }


def _serving_stages(language_names: DataFrame, workspace: str) -> dict[str, Stage]:
    spark = language_names.sparkSession
    gold_dir = f"{workspace}/gold"
    return {
        "gold": lambda: run_gold(
            spark, f"{workspace}/silver", gold_dir, language_names
        ).rows_written,
        "documents": lambda: run_load(
            spark, gold_dir, f"{workspace}/documents"
        ).documents_written,
    }


def _catalog_stages(
    read_files: Callable[[], DataFrame], language_names: DataFrame, workspace: str
) -> dict[str, Stage]:
    return {
        "silver": lambda: build_silver(
            read_files(), f"{workspace}/silver"
        ).rows_written,
        **_serving_stages(language_names, workspace),
    }


def _model_stages(
    spark: SparkSession, workspace: str, settings: TrainingSettings
) -> dict[str, Stage]:
    feature_dir = f"{workspace}/features"
    model_dir = f"{workspace}/models"
    load_training_set = cache(lambda: TrainingSet.load(spark, feature_dir))

    def build_features() -> StageMetrics:
        data = prepare_training_set(gold_examples(spark, f"{workspace}/gold"), settings)
        data.save(feature_dir)
        return {
            "n_train": data.n_train,
            "n_test": data.n_test,
            "n_terms": data.featurizer.vocabulary.count(),
        }

    def fit_engagement() -> StageMetrics:
        comparison = train_engagement(
            load_training_set(), f"{model_dir}/{scoring.ENGAGEMENT}"
        ).comparison
        return {f"roc_auc: {row.model}": row.roc_auc for row in comparison.collect()}

    def fit_genres() -> StageMetrics:
        scores = train_genres(
            load_training_set(), f"{model_dir}/{scoring.GENRES}"
        ).scores
        overall_f1 = scores.select("macro_f1", "micro_f1").first()
        return overall_f1.asDict() if overall_f1 else {}

    def fit_revenue_tiers() -> StageMetrics:
        scores = train_revenue_tiers(
            load_training_set(), f"{model_dir}/{scoring.REVENUE_TIERS}"
        ).scores
        return (
            scores.filter("label = 'weighted'")
            .select("accuracy", "f1")
            .first()
            .asDict()
        )

    return {
        "features": build_features,
        "engagement": fit_engagement,
        "genres": fit_genres,
        "revenue_tiers": fit_revenue_tiers,
    }


def rebuild_catalog(
    files: DataFrame,
    language_names: DataFrame,
    workspace: str,
    restart_from: str | None = None,
) -> dict[str, StageMetrics]:
    """Clean, enrich and load a DataFrame of raw files."""
    stages = _catalog_stages(lambda: files, language_names, workspace)
    return run_stages(files.sparkSession, workspace, stages, restart_from)


@dataclass(frozen=True)
class BuildSettings:
    """Settings for an initial build: listing selection, outlier capping and the high-engagement percentile."""

    target: int | None = DEFAULT_TARGET
    min_votes: int = MIN_VOTES
    sort_by: str = SORT_BY
    cap_factor: float = FENCE_FACTOR
    percentile: float = HIGH_PERCENTILE


def build_catalog(
    listings: DataFrame,
    responses: DataFrame,
    language_names: DataFrame,
    workspace: str,
    settings: BuildSettings = BuildSettings(),
    restart_from: str | None = None,
) -> dict[str, StageMetrics]:
    """Extract, clean, enrich and label a new catalog.

    Use :func:`read_built_movies` to read the result, which may be empty.
    """
    spark = listings.sparkSession
    tables = TableFolder(spark, workspace)
    landing_dir = f"{workspace}/landing"
    gold_dir = f"{workspace}/gold"

    def extract() -> StageMetrics:
        options = {
            "target": settings.target,
            "min_votes": settings.min_votes,
            "sort_by": settings.sort_by,
        }
        report = run_extraction(listings, responses, landing_dir, **options)
        tables.write("outcomes", report.outcomes)
        return _extraction_metrics(report)

    def clean() -> StageMetrics:
        empty_archive = create_local_dataframe(
            spark, [], INPUT_SCHEMAS["raw_movie_files"]
        )
        files = tables.write(
            "raw_movie_files",
            landing.read_movie_files(spark, landing_dir, empty_archive),
        )
        return build_silver(files, f"{workspace}/silver", allow_empty=True).rows_written

    def enrich() -> StageMetrics:
        report = run_gold(
            spark,
            f"{workspace}/silver",
            gold_dir,
            language_names,
            cap_factor=settings.cap_factor,
        )
        caps = report.capping.collect()
        bounds = ("lower_bound", "upper_bound")
        return report.rows_written | {
            f"{row.column_name} {bound}": row[bound] for row in caps for bound in bounds
        }

    def label() -> StageMetrics:
        labels = tables.write(
            "labels", engagement_labels(spark, gold_dir, settings.percentile)
        )
        class_counts = [
            count_if(col("high_engagement") == value).alias(f"class {value}")
            for value in (0, 1)
        ]
        return (
            labels.agg(F.max("threshold").alias("threshold"), *class_counts)
            .first()
            .asDict()
        )

    stages = {"extract": extract, "silver": clean, "gold": enrich, "labels": label}
    return run_stages(spark, workspace, stages, restart_from)


def read_built_movies(spark: SparkSession, workspace: str) -> DataFrame:
    """Read the gold movies from :func:`build_catalog` with their labels, source listing rank and response id."""
    tables = TableFolder(spark, workspace)
    latest_documents = cleaning.get_latest_documents(
        cleaning.clean_documents(tables.read("raw_movie_files"), ["id"])
    )
    # Use sort-merge joins, not broadcasts: each table has a row per movie, however small it looks compressed.
    join_inputs = (
        tables.read("outcomes"),
        tables.subfolder("gold").read(GOLD_TABLE),
        tables.read("labels"),
    )
    outcomes, movies, labels = (df.hint("merge") for df in join_inputs)
    lineage = latest_documents.join(outcomes, "file_name", "left").select(
        "id", "response_id", "rank_no"
    )
    return lineage.join(movies, "id").join(labels, "id")


def update_catalog(
    files: DataFrame,
    silver_dir: str,
    language_names: DataFrame,
    workspace: str,
    restart_from: str | None = None,
) -> dict[str, StageMetrics]:
    """Upsert new files into a copy of an existing silver catalog, then re-enrich and reload the full result."""
    merged = TableFolder(files.sparkSession, f"{workspace}/silver")

    def merge() -> StageMetrics:
        counts = run_merge(files, silver_dir, merged.path)
        actions = {"inserted": 0, "updated": 0} | dict(
            merged.read("actions").groupBy("action").count().collect()
        )
        return {
            **actions,
            "kept": counts["movies"] - counts["actions"],
            "corrupt files": counts["quarantine"],
        }

    stages = {"merge": merge, **_serving_stages(language_names, workspace)}
    return run_stages(files.sparkSession, workspace, stages, restart_from)


def refresh_and_retrain(
    listings: DataFrame,
    responses: DataFrame,
    archive: DataFrame,
    language_names: DataFrame,
    workspace: str,
    settings: TrainingSettings = TrainingSettings(),
    restart_from: str | None = None,
) -> dict[str, StageMetrics]:
    """Ingest the full fetch backlog, rebuild the catalog, and retrain all models on a shared feature set and split."""
    spark = listings.sparkSession
    landing_dir = f"{workspace}/landing"

    def extract() -> StageMetrics:
        return _extraction_metrics(
            run_extraction(
                listings, responses, landing_dir, target=None, archive=archive
            )
        )

    stages = {
        "extract": extract,
        **_catalog_stages(
            lambda: landing.read_movie_files(spark, landing_dir, archive),
            language_names,
            workspace,
        ),
        **_model_stages(spark, workspace, settings),
    }
    return run_stages(spark, workspace, stages, restart_from)
