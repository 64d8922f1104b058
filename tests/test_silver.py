"""Test the cleaning and merge jobs on the synthetic raw files from ``tests.catalogs``."""

import pytest

from cinelake.catalog import SILVER_TABLES
from cinelake.plans import merge, quality, silver
from cinelake.sources.tables import TableFolder, load
from tests.catalogs import HUGE_ID, RAW_FILES
from tests.support import serialize_document, make_files_df, collect_sorted_tuples


def read_silver_tables(spark, silver_dir):
    return {
        name: collect_sorted_tuples(TableFolder(spark, str(silver_dir)).read(name))
        for name in SILVER_TABLES
    }


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory):
    landing_path = tmp_path_factory.mktemp("landing")
    for name, document in RAW_FILES.items():
        (landing_path / name).write_text(serialize_document(document), "utf-8")
    # Add a synthetic file with invalid UTF-8.
    (landing_path / "movie_19.json").write_bytes(b'{"id": 19, "title": "\xe9t\xe9"}')
    return str(landing_path)


@pytest.fixture(scope="module")
def cleaned(spark, landing_dir, tmp_path_factory):
    silver_dir = str(tmp_path_factory.mktemp("silver"))
    return TableFolder(spark, silver_dir), silver.run_silver(
        spark, landing_dir, silver_dir
    )


def test_report_counts_dropped_and_quarantined_records(cleaned):
    tables, report = cleaned
    assert (
        report.n_documents,
        report.n_null_ids,
        report.n_repeated_ids,
        report.n_corrupt_files,
    ) == (8, 2, 2, 8)
    assert "homepage" in report.absent_fields and "runtime" not in report.absent_fields
    reasons = dict(
        collect_sorted_tuples(tables.read("quarantine"), "file_name", "reason")
    )
    assert reasons == {
        **{f"movie_{n}.json": "invalid_json" for n in (3, 13, 14, 15, 18, 19)},
        **{f"movie_{n}.json": "not_object" for n in (4, 17)},
    }


def test_deduplication_keeps_last_file_and_last_non_null_collection(cleaned):
    movies_df = cleaned[0].read("movies")
    assert collect_sorted_tuples(
        movies_df,
        "id",
        "title",
        "budget",
        "has_revenue",
        "release_year",
        "collection_name",
    ) == [
        (1, "Alpha\tOne", None, True, 1994, "Saga"),
        (2, "New", 12, False, None, "Early"),
        (6, None, None, False, None, None),
        (HUGE_ID, "Épopée 🎬", None, True, None, None),
    ]


def test_bridge_rows_are_numbered_in_source_order(cleaned):
    genres = [row[1:] for row in collect_sorted_tuples(cleaned[0].read("movie_genres"))]
    assert genres == [
        (1, 28, "Action"),
        (1, 18, "Drama"),
        (2, 35, "Comedy"),
        (None, 18, "Drama"),
    ]


def test_silver_rerun_is_idempotent(spark, landing_dir, cleaned, like_a_cluster):
    tables, report = cleaned
    before = read_silver_tables(spark, tables.path)
    assert silver.run_silver(spark, landing_dir, tables.path) == report
    assert read_silver_tables(spark, tables.path) == before


def test_missing_required_fields_fail_job_before_any_write(spark, tmp_path):
    files = {
        f"movie_{n}.json": {"id": n, "Title": "x", "more": {"title": "x"}}
        for n in range(7)
    }
    with pytest.raises(quality.MissingFieldsError) as exc_info:
        silver.build_silver(
            make_files_df(
                spark, {**files, "movie_8.json": {"id": None, "title": None}}
            ),
            str(tmp_path),
        )
    assert (exc_info.value.n_offenders, exc_info.value.first_offenders) == (
        7,
        list(files)[:5],
    )
    assert not list(tmp_path.iterdir())


def test_raises_when_no_movie_files_exist(spark, tmp_path):
    (tmp_path / "_movie_ids.json").write_text("[]")
    with pytest.raises(FileNotFoundError):
        silver.run_silver(spark, str(tmp_path), str(tmp_path / "silver"))
    with pytest.raises(FileNotFoundError):
        silver.build_silver(
            make_files_df(spark, {"Movie_1.json": {}}), str(tmp_path / "silver")
        )


def test_every_movie_file_is_either_accepted_or_quarantined(spark, tmp_path):
    counts = quality.quarantine_files(
        make_files_df(spark, RAW_FILES), TableFolder(spark, str(tmp_path))
    )
    assert counts == {"quarantine": 7, "accepted": 8}


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    files_df = make_files_df(spark, RAW_FILES)
    merge.run_merge(files_df, awkward_dir, str(tmp_path / "once"))
    merge.run_merge(files_df, str(tmp_path / "once"), str(tmp_path / "twice"))
    merged = read_silver_tables(spark, tmp_path / "once")
    assert merged == read_silver_tables(spark, tmp_path / "twice")

    existing_keywords = collect_sorted_tuples(
        load(spark, awkward_dir, "movie_keywords")
    )
    assert merged["movie_keywords"][:-3] == existing_keywords
    assert [row[1:] for row in merged["movie_keywords"][-3:]] == [
        (1, 9, "space"),
        (1, 9, "Space"),
        (1, 9, None),
    ]


def test_merge_rejects_same_input_and_output_dir(spark, awkward_dir):
    with pytest.raises(ValueError, match="folder of its own"):
        merge.run_merge(make_files_df(spark, RAW_FILES), awkward_dir, f"{awkward_dir}/")
