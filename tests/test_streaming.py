"""Test that streaming jobs match batch results regardless of arrival order or a mid-batch crash."""

import os
import random
import time
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from cinelake.operators.dedup import keep_last, deduplicate_within_batches
from cinelake.plans.extraction import run_extraction
from cinelake.queries import cleaning, streams
from cinelake.sources.tables import INPUT_SCHEMAS, load
from cinelake.streaming.extraction import OutcomeMonitor, ResponseLander
from cinelake.streaming.gold import GenreCounter, GoldUpdater
from cinelake.streaming.journal import LandingJournal
from cinelake.streaming.runner import read_parquet_stream, replay
from cinelake.streaming.silver import SilverUpdater
from cinelake.streaming.sinks import BatchTable, UpsertTable
from tests.catalogs import build_edge_case_catalog
from tests.support import (
    NOON,
    make_arrow_table,
    serialize_document,
    assert_matches_sql,
    listing,
    response,
    run_sql,
    table,
    collect_sorted_tuples,
)


def write_input_batches(input_dir, table_name, batches):
    input_dir.mkdir(exist_ok=True)
    for rows in batches:
        pq.write_table(
            make_arrow_table(table_name, rows),
            input_dir / f"part-{len(list(input_dir.iterdir()))}.parquet",
        )


def backdate(path):
    os.utime(path, (time.time() - timedelta(days=30).total_seconds(),) * 2)


def process_landing_files(job, landing_dir):
    journal = LandingJournal(job.spark, str(landing_dir), f"{job.output_dir}/journal")
    job.start(journal.follow(files_per_batch=10)).awaitTermination()
    assert journal.record() == 0
    return collect_sorted_tuples(job.result(), "file_name", "title")


def process_available_batches(job, input_dir, table_name):
    job.start(
        read_parquet_stream(
            job.spark, str(input_dir), INPUT_SCHEMAS[table_name], files_per_batch=1
        )
    ).awaitTermination()
    return job


def run_with_crash_recovery(make_job, input_dir, table_name):
    """Stream shuffled rows in three batches, crashing after the second is written but before Spark commits it."""
    rows = build_edge_case_catalog()[table_name]
    random.Random(5).shuffle(rows)
    write_input_batches(input_dir, table_name, [rows[0::3], rows[1::3]])
    crashing_job = make_job()
    original_handle_batch = crashing_job.handle_batch

    def write_then_crash(batch_df, batch_id):
        original_handle_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated crash")

    crashing_job.handle_batch = write_then_crash
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        process_available_batches(crashing_job, input_dir, table_name)
    write_input_batches(input_dir, table_name, [rows[2::3]])
    return process_available_batches(make_job(), input_dir, table_name)


def assert_final_state(job, sql, data_dir):
    assert_matches_sql(job.result().select(*run_sql(sql, data_dir)[0]), sql, data_dir)


def test_every_response_is_landed_or_rejected_exactly_once(
    spark, awkward_dir, tmp_path
):
    job = run_with_crash_recovery(
        partial(ResponseLander, spark, str(tmp_path / "out")),
        tmp_path / "in",
        "detail_responses",
    )
    assert_final_state(job, streams.STREAM_LAND_RESPONSES_SQL, awkward_dir)
    processed_ids = collect_sorted_tuples(
        job.landed.read(), "response_id"
    ) + collect_sorted_tuples(job.rejected.read(), "response_id")
    assert sorted(processed_ids) == [(response_id,) for response_id in range(120)]


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (OutcomeMonitor, streams.STREAM_FETCH_OUTCOMES_SQL),
        (GenreCounter, streams.STREAM_GENRE_COUNTS_SQL),
    ],
    ids=["outcomes", "genres"],
)
def test_aggregates_do_not_double_count_after_recovery(
    spark, awkward_dir, tmp_path, job_type, sql
):
    job = run_with_crash_recovery(
        partial(job_type, spark, str(tmp_path / "out")),
        tmp_path / "in",
        "detail_responses",
    )
    assert_final_state(job, sql, awkward_dir)


@pytest.mark.parametrize("job_type", [ResponseLander, OutcomeMonitor])
def test_late_arriving_duplicates_are_dropped(spark, tmp_path, job_type):
    first, second = (
        response(n, 1, {"title": "x"}, at=NOON + timedelta(days=400 * n))
        for n in (0, 1)
    )
    write_input_batches(
        tmp_path / "in", "detail_responses", [[first], [], [second], [first, first]]
    )
    job = process_available_batches(
        job_type(spark, str(tmp_path / "out")), tmp_path / "in", "detail_responses"
    )
    assert [row.asDict().get("n_responses", 1) for row in job.result().collect()] == [
        1,
        1,
    ]


def test_hot_keys_are_deduplicated_to_one_row_per_partition(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    deduplicated = deduplicate_within_batches(
        spark.range(9000, numPartitions=3).selectExpr(key_expr, "id"), ["key"]
    ).collect()
    assert [row.id for row in deduplicated if row.key == -1] == [0, 3000, 6000]
    assert [row.id for row in deduplicated if row.key is None] == [2, 3002, 6002]
    assert sorted(row.id for row in deduplicated if row.key == row.id) == list(
        range(1, 9000, 3)
    )


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = ResponseLander(spark, str(tmp_path / "out"))
    write_input_batches(
        tmp_path / "in", "detail_responses", [[response(1, 1, {"title": "x"})]]
    )
    process_available_batches(job, tmp_path / "in", "detail_responses")
    write_input_batches(
        tmp_path / "in", "detail_responses", [[response(2, 1, {"title": "x"})]]
    )
    backdate(tmp_path / "in" / "part-1.parquet")
    assert collect_sorted_tuples(
        process_available_batches(job, tmp_path / "in", "detail_responses").result(),
        "response_id",
    ) == [(1,), (2,)]


@pytest.mark.parametrize("job_type", [ResponseLander, OutcomeMonitor, GenreCounter])
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, configure, monkeypatch, tmp_path, job_type
):
    def make_multi_day_batch(batch_id):
        body = {"title": "x", "revenue": 5, "genres": [{"name": "Drama"}]}
        ids = range(20 * batch_id, 20 * batch_id + 20)
        return [
            response(n, n, body, at=NOON + timedelta(days=n % 10)) for n in [0, *ids]
        ]

    def spy_read_parquet(reader, *paths):
        rows_read[-1] += sum(
            pq.read_table(path.removeprefix("file:")).num_rows for path in paths
        )
        return original_read_parquet(reader, *paths)

    def spy_handle_batch(batch_df, batch_id):
        rows_read.append(0)
        job_type.handle_batch(job, batch_df, batch_id)

    configure({"spark.sql.shuffle.partitions": "1"})
    job = job_type(spark, str(tmp_path / "out"))
    original_read_parquet = DataFrameReader.parquet
    rows_read = []
    write_input_batches(
        tmp_path / "in", "detail_responses", map(make_multi_day_batch, range(30))
    )
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", spy_read_parquet)
        patch.setattr(job, "handle_batch", spy_handle_batch)
        query = job.start(
            read_parquet_stream(
                spark, str(tmp_path / "in"), INPUT_SCHEMAS["detail_responses"], 1
            )
        )
        query.awaitTermination()
    assert len(rows_read) == 30 and max(rows_read) <= 1
    assert (
        max(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        <= 2 * 21
    )
    assert sum(row.asDict().get("n_movies", 1) for row in job.result().collect()) == 600


def test_streaming_silver_matches_batch_output_in_all_columns(
    spark, awkward_dir, tmp_path
):
    job = run_with_crash_recovery(
        partial(SilverUpdater, spark, str(tmp_path / "out")),
        tmp_path / "in",
        "raw_movie_files",
    )
    assert_final_state(job, cleaning.RAW_TO_SILVER_SQL, awkward_dir)
    assert_matches_sql(job.quarantine.read(), cleaning.RAW_QUARANTINE_SQL, awkward_dir)


def test_silver_streams_from_landing_dir(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = SilverUpdater(spark, str(tmp_path / "out"))

    def ingest_files(*names):
        for name in names:
            (tmp_path / "landing" / name).write_text(
                serialize_document({"id": 1, "title": name}), "utf-8"
            )
        return process_landing_files(job, tmp_path / "landing")

    assert ingest_files("movie_1 (2).json", "other.json") == [("movie_1 (2).json",) * 2]
    assert (
        ingest_files("movie_1+%41é.json")
        == ingest_files("movie_0.json")
        == [("movie_1+%41é.json",) * 2]
    )


def test_silver_processes_backdated_empty_and_overwritten_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = SilverUpdater(spark, str(tmp_path / "out"))
    landing_dir.mkdir()
    for movie_id in (1, 2):
        (landing_dir / f"movie_{movie_id}.json").write_text(
            serialize_document({"id": movie_id, "title": "Old"})
        )
    assert process_landing_files(job, landing_dir) == [
        ("movie_1.json", "Old"),
        ("movie_2.json", "Old"),
    ]

    refetched_df = table(
        spark, "detail_responses", [response(1, 1, {"id": 1, "title": "New"})]
    )
    run_extraction(
        table(spark, "discover_listings", [listing(1, 1, 1.0)]),
        refetched_df,
        str(landing_dir),
        force=True,
    )
    (landing_dir / "movie_2.json").write_text("")
    (landing_dir / "movie_3.json").write_text(
        serialize_document({"id": 3, "title": "Backfilled"})
    )
    backdate(landing_dir / "movie_3.json")
    assert process_landing_files(job, landing_dir) == [
        ("movie_1.json", "New"),
        ("movie_3.json", "Backfilled"),
    ]
    assert collect_sorted_tuples(job.quarantine.read()) == [
        ("movie_2.json", "invalid_json", "")
    ]


def test_gold_reuses_saved_statistics_after_restart_with_changed_catalog(
    spark, awkward_dir, tmp_path
):
    catalogs = iter(
        [load(spark, awkward_dir, "movies"), table(spark, "movies", [{"id": 1}])]
    )

    def make_job():
        return GoldUpdater(spark, str(tmp_path / "out"), next(catalogs))

    job = run_with_crash_recovery(make_job, tmp_path / "in", "detail_responses")
    assert_final_state(job, streams.STREAM_GOLD_UPSERT_SQL, awkward_dir)


def test_genre_summary_updates_each_batch_and_retracts_superseded_values(
    spark, tmp_path
):
    job = GenreCounter(spark, str(tmp_path / "out"))

    def ingest_response(response_id, movie_id, revenue, *genres):
        body = {
            "title": "x",
            "revenue": revenue,
            "genres": [{"name": name} for name in genres],
        }
        write_input_batches(
            tmp_path / "in",
            "detail_responses",
            [[response(response_id, movie_id, body)]],
        )
        return collect_sorted_tuples(
            process_available_batches(job, tmp_path / "in", "detail_responses").result()
        )

    assert ingest_response(1, 1, 0.25, "Drama") == [("Drama", 1, 0.25)]
    assert ingest_response(2, 2, 1e30, "Drama", "Heist") == [
        ("Drama", 2, 5e29),
        ("Heist", 1, 1e30),
    ]
    assert ingest_response(3, 2, 0, "Drama") == [("Drama", 2, 0.25)]


def test_replay_produces_multiple_batches(spark, awkward_dir, tmp_path):
    job = ResponseLander(spark, str(tmp_path))
    job.start(replay(load(spark, awkward_dir, "detail_responses"))).awaitTermination()
    assert job.landed.finished_batches() == [0, 1, 2]


def test_upsert_table_reads_only_most_compacted_committed_runs(spark, tmp_path):
    sink = UpsertTable(
        spark,
        str(tmp_path),
        partial(keep_last, keys=["k"], order=["v"]),
        runs_per_merge=2,
    )
    batches = [[(1, 5), (2, 1)], [(1, 3)], [(2, 2)], [(3, 1)], [(3, 0), (4, 1)]]
    for batch_id in (0, 1, 1, 2, 3, 4):
        sink.upsert(spark.createDataFrame(batches[batch_id], "k int, v int"), batch_id)
        if batch_id == 2:
            assert collect_sorted_tuples(sink.versions()) == [(1, 5), (2, 1), (2, 2)]
    assert collect_sorted_tuples(sink.read()) == [(1, 5), (2, 2), (3, 1), (4, 1)]
    assert sink.versions().count() == 5
    (tmp_path / "runs-of-4" / "batch_id=3" / "_SUCCESS").unlink()
    assert sink.versions().count() == 6


def test_readers_skip_uncommitted_batches(spark, tmp_path):
    sink = BatchTable(spark, str(tmp_path))
    sink.write(spark.range(2), 0)
    (tmp_path / "batch_id=1").mkdir()
    assert sink.finished_batches() == [0]
    assert collect_sorted_tuples(sink.read_newest()) == [(0,), (1,)]
