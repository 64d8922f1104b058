"""Test the extraction job and the landing folder. All responses, including the invalid bodies, are synthetic."""

import json
from datetime import timedelta
from itertools import repeat

import pytest
from pyspark.errors import PythonException

from cinelake.plans import extraction
from cinelake.plans.silver import compact_landing
from cinelake.sources import landing
from cinelake.sources.tables import TableFolder
from tests.support import (
    NOON,
    make_files_df,
    listing,
    response,
    table,
    collect_sorted_tuples,
)

LATER = NOON + timedelta(hours=1)


@pytest.fixture
def logs(spark):
    listings = [
        listing(1, 30, 5.0),
        listing(2, 10, 9.0),
        listing(3, 20, 9.0),
        listing(4, 10, 1.0),
        listing(5, 40, 0.5),
    ]
    responses = [
        response(1, 10, {"id": 10, "title": "Späte Fassung"}, at=LATER),
        response(2, 10, {"id": 10, "title": "Frühe Fassung"}),
        response(3, 10, {"id": 10, "title": ""}, at=LATER),
        response(4, 20, {"id": 20, "title": "Not found"}, status=404),
        response(5, 30, {"id": 30, "title": " "}),
        response(6, 40, {"title": "No id"}),
    ]
    return table(spark, "discover_listings", listings * 2), table(
        spark, "detail_responses", responses
    )


def read_titles(folder):
    return {
        path.name: json.loads(path.read_text("utf-8"))["title"]
        for path in folder.glob("movie_*.json")
    }


def test_saves_earliest_valid_response_and_is_idempotent(logs, tmp_path):
    first_run = extraction.run_extraction(*logs, str(tmp_path), target=4)
    assert (first_run.n_saved, first_run.n_skipped, first_run.n_failed) == (2, 0, 1)
    assert json.loads((tmp_path / "_movie_ids.json").read_text()) == [10, 20, 30, 10]
    assert read_titles(tmp_path) == {
        "movie_10.json": "Frühe Fassung",
        "movie_30.json": " ",
    }

    second_run = extraction.run_extraction(*logs, str(tmp_path), target=4)
    assert (second_run.n_saved, second_run.n_skipped, second_run.n_failed) == (0, 2, 1)
    assert collect_sorted_tuples(first_run.outcomes, "movie_id", "outcome") == [
        (10, "saved"),
        (20, "failed"),
        (30, "saved"),
    ]


def test_skips_existing_files_unless_forced(logs, tmp_path):
    for name in ("movie_10.json", "movie_20.json"):
        (tmp_path / name).write_text('{"title": "Old"}')
    extraction.run_extraction(*logs, str(tmp_path), target=4)
    assert read_titles(tmp_path) == {
        "movie_10.json": "Old",
        "movie_20.json": "Old",
        "movie_30.json": " ",
    }
    extraction.run_extraction(*logs, str(tmp_path), target=4, force=True)
    assert read_titles(tmp_path) == {
        "movie_10.json": "Späte Fassung",
        "movie_20.json": "Old",
        "movie_30.json": " ",
    }


def test_extraction_without_target_handles_backlog_too_large_to_broadcast(
    spark, logs, tmp_path, like_a_cluster
):
    archive = make_files_df(spark, {"movie_30.json": "", "movie_010.json": ""})
    report = extraction.run_extraction(
        *logs, str(tmp_path), target=None, archive=archive
    )
    assert collect_sorted_tuples(report.outcomes, "movie_id", "n_listed") == [
        (10, 2),
        (20, 1),
        (30, 1),
        (40, 1),
    ]
    assert read_titles(tmp_path) == {"movie_10.json": "Frühe Fassung"}
    manifest = TableFolder(spark, str(tmp_path)).read(extraction.MANIFEST_TABLE)
    assert collect_sorted_tuples(manifest, "rank_no", "movie_id") == list(
        enumerate([10, 20, 30, 10, 40], start=1)
    )


@pytest.mark.parametrize("small_target", [100, 0])
def test_candidate_selection_respects_min_votes_and_sort_order(
    spark, logs, tmp_path, monkeypatch, small_target
):
    monkeypatch.setattr(extraction, "MAX_SMALL_TARGET", small_target)
    rows = [
        listing(1, 10, 9.0, vote_count=30),
        listing(2, 20, 5.0, vote_count=60),
        listing(3, 30, 1.0, vote_count=90),
    ]

    def get_top_candidate(**settings):
        listings = table(spark, "discover_listings", rows)
        return collect_sorted_tuples(
            extraction.run_extraction(
                listings, logs[1], str(tmp_path), 1, **settings
            ).outcomes,
            "movie_id",
        )

    assert get_top_candidate() == [(20,)]
    assert get_top_candidate(min_votes=20) == [(10,)]
    assert get_top_candidate(sort_by="popularity.asc") == [(30,)]
    with pytest.raises(ValueError, match="sort_by"):
        get_top_candidate(sort_by="popularity")


def test_top_listings_deduplicates_before_applying_limit(spark):
    rows = [listing(1, 10, 9.0)] * 50 + [listing(n, n, None) for n in (4, 3, 2)]
    top = extraction.top_listings(table(spark, "discover_listings", rows), target=3)
    assert collect_sorted_tuples(top, "rank_no", "listing_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_archive_refresh_keeps_files_without_valid_response_and_is_idempotent(
    spark, logs
):
    archive = make_files_df(spark, {"movie_10.json": "old", "movie_20.json": "old"})
    refreshed = extraction.refresh_archive(*logs, archive).select(*archive.columns)
    texts = dict(collect_sorted_tuples(refreshed, "file_name", "file_text"))
    assert texts["movie_20.json"] == "old" and "Späte Fassung" in texts["movie_10.json"]
    assert (
        dict(
            collect_sorted_tuples(
                extraction.refresh_archive(*logs, refreshed), "file_name", "file_text"
            )
        )
        == texts
    )


def test_edge_case_file_names_and_contents_round_trip(spark, tmp_path):
    folder = str(tmp_path / "landing zone é")
    contents = {
        "movie_1 (2).json": "a\r\nb\n",
        "movie_%41+[é]:1.json": "\ufeff🎬",
        "movie_.json": "",
    }
    landing.write_files(
        make_files_df(
            spark, {**contents, "Movie_2.json": "x", "movie_3.json.tmp": "x"}
        ),
        folder,
    )
    assert (
        dict(
            collect_sorted_tuples(
                landing.read_movie_files(spark, folder), "file_name", "file_text"
            )
        )
        == contents
    )


@pytest.mark.parametrize("remote", [False, True])
def test_folder_listing_is_paginated(spark, tmp_path, monkeypatch, remote):
    monkeypatch.setattr(landing, "FILES_PER_TASK", 3)
    if remote:
        monkeypatch.setattr(landing, "_connection", lambda *_: ("store://made-up", 1))
    for size in range(8):
        (tmp_path / f"movie_{size}.json").write_text("x" * size)
    (tmp_path / "movie_folder.json").mkdir()
    listed_files = collect_sorted_tuples(
        landing.list_movie_files(spark, str(tmp_path)), "file_name", "n_bytes"
    )
    assert listed_files == [(f"movie_{size}.json", size) for size in range(8)]
    assert len(next(landing._iter_listing_batches(repeat(("endless", 0, 0))))) == 3


def test_compaction_merges_previous_archive_and_prefers_landing_files(spark, tmp_path):
    previous_archive = make_files_df(
        spark, {"movie_1.json": "archived", "movie_2.json": "archived"}
    )
    TableFolder(spark, str(tmp_path / "first")).write(
        "raw_movie_files", previous_archive
    )
    (tmp_path / "movie_2.json").write_text("loose")
    compacted = compact_landing(
        spark, str(tmp_path), str(tmp_path / "second"), str(tmp_path / "first")
    )
    assert collect_sorted_tuples(compacted, "file_name", "file_text") == [
        ("movie_1.json", "archived"),
        ("movie_2.json", "loose"),
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain file name"):
        landing.write_files(
            make_files_df(spark, {"../movie_1.json": "{}"}), str(tmp_path / "landing")
        )
    assert not (tmp_path / "movie_1.json").exists()
