import json
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cinelake.catalog import BRIDGES
from cinelake.plans.stages import run_stages
from cinelake.plans.workflow import refresh_and_retrain, update_catalog
from cinelake.queries import cleaning, serving
from cinelake.sources import landing, storage
from cinelake.sources.tables import TableFolder, load
from tests.support import assert_matches_sql, run_sql, collect_sorted_tuples


class StageRecorder:
    """Run three stub stages and record their execution order, optionally injecting a failure."""

    def __init__(self, spark, workspace):
        self.spark = spark
        self.workspace = str(workspace)
        self.ran = []

    def run(self, failing=None, restart_from=None):
        def run_stage(name):
            self.ran.append(name)
            if name == failing:
                raise RuntimeError(f"{name} failed")
            return {"length": len(name)}

        self.ran = []
        stages = {
            name: lambda name=name: run_stage(name)
            for name in ("silver", "gold", "documents")
        }
        return run_stages(self.spark, self.workspace, stages, restart_from)


def test_workflow_stops_on_failure_and_resumes_from_failed_stage(spark, tmp_path):
    workflow = StageRecorder(spark, tmp_path)
    with pytest.raises(RuntimeError):
        workflow.run(failing="gold")
    assert workflow.ran == ["silver", "gold"]
    resumed_results = workflow.run()
    assert workflow.ran == ["gold", "documents"]
    assert workflow.run() == resumed_results
    assert workflow.ran == ["silver", "gold", "documents"]


def test_restart_from_stage_invalidates_downstream_stages(spark, tmp_path):
    workflow = StageRecorder(spark, tmp_path)
    workflow.run()
    with pytest.raises(RuntimeError):
        workflow.run(failing="gold", restart_from="gold")
    workflow.run(restart_from="documents")
    assert workflow.ran == ["gold", "documents"]
    with pytest.raises(ValueError, match="no stage"):
        workflow.run(restart_from="bronze")


def test_catalog_update_preserves_existing_movies_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    raw_files_df, language_names_df = (
        load(spark, awkward_dir, name) for name in ("raw_movie_files", "language_names")
    )
    first_merge_counts = update_catalog(
        raw_files_df, awkward_dir, language_names_df, f"{tmp_path}/first"
    )["merge"]
    second_merge_counts = update_catalog(
        raw_files_df,
        f"{tmp_path}/first/silver",
        language_names_df,
        f"{tmp_path}/second",
    )["merge"]
    expected_actions = {
        row["id"]: row["action"]
        for row in run_sql(cleaning.SILVER_MOVIES_UPSERT_SQL, awkward_dir)
    }
    assert (
        Counter(expected_actions.values()).items() <= first_merge_counts.items()
        and second_merge_counts["inserted"] == 0
    )

    refreshed_df = serving.catalog_incremental_refresh(spark, awkward_dir)
    assert dict(collect_sorted_tuples(refreshed_df, "id", "action")) == expected_actions
    expected_df = refreshed_df.drop("action", "weighted_rating")
    assert collect_sorted_tuples(
        TableFolder(spark, f"{tmp_path}/second/documents").read("movies"),
        *expected_df.columns,
    ) == collect_sorted_tuples(expected_df)
    refreshed_docs_by_id = {
        row.id: row.asDict(recursive=True) for row in refreshed_df.collect()
    }
    for original_doc, bridge in product(
        run_sql(serving.GOLD_TO_DOCUMENTS_SQL, awkward_dir), BRIDGES
    ):
        original_items = original_doc[bridge.list_name] or []
        assert (refreshed_docs_by_id[original_doc["id"]][bridge.list_name] or [])[
            : len(original_items)
        ] == original_items


def test_append_load_retains_rows_from_both_loads(spark, awkward_dir):
    combined_df = serving.documents_append_load(spark, awkward_dir)
    first_load_sql = (
        f"SELECT * EXCLUDE (uncapped_revenue) FROM ({serving.GOLD_TO_DOCUMENTS_SQL})"
    )
    assert_matches_sql(
        combined_df.filter("load_no = 1").drop("load_no", "n_versions"),
        first_load_sql,
        awkward_dir,
    )
    second_load_sql = f"SELECT id, title FROM ({cleaning.RAW_TO_SILVER_SQL})"
    assert_matches_sql(
        combined_df.filter("load_no = 2").select("id", "title"),
        second_load_sql,
        awkward_dir,
    )
    version_counts = collect_sorted_tuples(combined_df, "id", "n_versions")
    assert (
        dict(version_counts) == Counter(movie_id for movie_id, _ in version_counts)
        and 2 in dict(version_counts).values()
    )


def test_temp_dirs_are_unique_empty_and_in_shared_folder(spark):
    first_dir = storage.create_temp_dir(spark, "test")
    second_dir = storage.create_temp_dir(spark, "test")
    assert first_dir != second_dir and first_dir.startswith(
        storage.shared_folder(spark)
    )
    assert (
        storage.exists(spark, first_dir) and storage.list_names(spark, first_dir) == []
    )


def test_create_temp_dir_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "cinelake.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.create_temp_dir(spark, "test")
