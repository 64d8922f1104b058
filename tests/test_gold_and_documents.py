import numpy as np
import pytest
from pyspark.sql.functions import isnull

from cinelake.catalog import BRIDGES, GENRES
from cinelake.plans import documents, exploration, gold
from cinelake.queries import enrichment
from cinelake.sources import storage
from cinelake.sources.tables import TableFolder, load
from tests.support import (
    assert_matches_sql,
    get_queries_with_sql,
    table,
    collect_sorted_tuples,
)

SQL = {name: sql for name, (_, sql) in get_queries_with_sql().items()}


def compute_gold_values(spark, column, **silver_columns):
    rows = [
        {"id": n, **dict(zip(silver_columns, values))}
        for n, values in enumerate(zip(*silver_columns.values()))
    ]
    return [
        value
        for _, value in collect_sorted_tuples(
            gold.gold_view(table(spark, "movies", rows), "id", column)
        )
    ]


def test_outliers_are_capped_unless_iqr_is_zero(spark):
    assert compute_gold_values(spark, "budget", budget=[1, 2, 3, 4, 100, None]) == [
        1,
        2,
        3,
        4,
        7,
        None,
    ]
    assert compute_gold_values(spark, "budget", budget=[5, 5, 5, 5, 90]) == [
        5,
        5,
        5,
        5,
        90,
    ]


def test_roi_is_null_for_null_or_zero_budget(spark):
    assert compute_gold_values(
        spark, "roi", budget=[10, None, 0], revenue=[60, 60, 5]
    ) == [5, None, None]


def test_runtime_buckets_are_right_inclusive(spark):
    buckets = compute_gold_values(
        spark, "runtime_bucket", runtime=[0, 1, 60, 60.5, 999, 1000]
    )
    assert buckets == [None, "<60", "<60", "60-90", ">180", None]


def test_weighted_rating_shrinks_toward_mean_for_low_vote_counts(spark):
    ratings = compute_gold_values(
        spark, "weighted_rating", vote_count=[10, 20, 30], vote_average=[6, 7, 8]
    )
    assert ratings == pytest.approx([6.722222, 7, 7.535714])


def test_equal_budgets_get_same_tier(spark):
    tiers = compute_gold_values(
        spark, "budget_tier", budget=[None, None, 0, 1, 2, 3, 4, 5, 6]
    )
    assert tiers == ["Very Low"] * 3 + [
        "Low",
        "Medium",
        "High",
        "High",
        "Very High",
        "Very High",
    ]


@pytest.fixture(scope="module")
def enriched(spark, awkward_dir, tmp_path_factory):
    gold_dir = str(tmp_path_factory.mktemp("gold"))
    return gold_dir, gold.run_gold(
        spark, awkward_dir, gold_dir, load(spark, awkward_dir, "language_names")
    )


def test_gold_preserves_silver_columns_and_bridges_and_reports_metrics(
    spark, awkward_dir, enriched
):
    gold_dir, report = enriched
    columns = TableFolder(spark, gold_dir).read(gold.GOLD_TABLE).columns
    assert columns[:22] == load(spark, awkward_dir, "movies").columns
    for bridge in BRIDGES:
        assert collect_sorted_tuples(
            load(spark, gold_dir, bridge.table)
        ) == collect_sorted_tuples(load(spark, awkward_dir, bridge.table))
    assert_matches_sql(report.capping, enrichment.OUTLIER_CAP_REPORT_SQL, awkward_dir)
    assert (
        dict(collect_sorted_tuples(report.volumes, "table_name", "n_rows"))
        == report.rows_written
    )
    assert len(report.rows_written) == 7


def test_gold_rerun_is_idempotent(spark, awkward_dir, enriched):
    gold_dir, report = enriched
    before = collect_sorted_tuples(TableFolder(spark, gold_dir).read(gold.GOLD_TABLE))
    language_names = load(spark, awkward_dir, "language_names")
    assert (
        gold.write_gold(spark, awkward_dir, gold_dir, language_names)
        == report.rows_written
    )
    assert (
        collect_sorted_tuples(TableFolder(spark, gold_dir).read(gold.GOLD_TABLE))
        == before
    )


def test_jobs_reject_same_input_and_output_dir(spark, awkward_dir, enriched):
    with pytest.raises(ValueError, match="folder of its own"):
        gold.run_gold(
            spark, awkward_dir, awkward_dir, load(spark, awkward_dir, "language_names")
        )
    with pytest.raises(ValueError, match="folder of its own"):
        documents.run_load(spark, enriched[0], enriched[0])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_document_load_is_idempotent_and_queries_match_sql(
    spark, awkward_dir, enriched, tmp_path, file_format
):
    first = documents.run_load(spark, enriched[0], str(tmp_path), file_format)
    second = documents.run_load(spark, enriched[0], str(tmp_path), file_format)
    assert (
        first.documents_written
        == second.documents_written
        == {"movies": 63, **{b.table: 200 for b in BRIDGES}}
    )
    assert len(second.answers) == 5
    for query_name, result_df in second.answers.items():
        assert_matches_sql(result_df, SQL[query_name], awkward_dir)

    n_null_genres = second.documents.filter(isnull("genres")).count()
    outer_exploded_df = documents.unwind(second.documents, GENRES, keep_childless=True)
    assert (
        outer_exploded_df.count() - documents.unwind(second.documents, GENRES).count()
        == n_null_genres
        > 0
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_retried_append_load_writes_once_and_preserves_existing_files(
    spark, enriched, tmp_path, file_format
):
    def load_documents(drop):
        return documents.run_load(spark, enriched[0], str(tmp_path), file_format, drop)

    assert load_documents(drop=False).load_no == 1
    existing_files = set(tmp_path.glob("movie*/part-*"))
    commit_log = storage.read_json(spark, f"{tmp_path}/loads.json")
    load_documents(drop=False)
    # Simulate the second load failing just before it is recorded in the commit log.
    storage.write_json(spark, f"{tmp_path}/loads.json", commit_log)
    assert collect_sorted_tuples(
        load_documents(drop=False).documents.groupBy("load_no").count()
    ) == [(1, 63), (2, 63)]
    assert existing_files < set(tmp_path.glob("movie*/part-*"))


def test_exploration_job_writes_all_views_from_gold(
    spark, awkward_dir, enriched, tmp_path
):
    written = exploration.run_exploration(spark, enriched[0], str(tmp_path))
    assert (
        written.keys() - SQL.keys() == {"complete_rows_sample"} and len(written) == 14
    )
    for view in written.keys() & SQL.keys():
        assert_matches_sql(
            TableFolder(spark, str(tmp_path)).read(view), SQL[view], awkward_dir
        )
