"""Streaming job that incrementally updates the silver movies table as raw files arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cinelake.catalog import MOVIE_FIELDS
from cinelake.operators.dedup import keep_last
from cinelake.plans import cleaning
from cinelake.streaming.journal import RECORDING_NO_COLUMN
from cinelake.streaming.runner import StreamingJob
from cinelake.streaming.sinks import BatchTable, UpsertTable


class SilverUpdater(StreamingJob):
    """Upserts incoming files into ``movies`` and appends corrupt ones to ``quarantine``.

    Deduplication matches the batch job: the last file by name takes precedence, regardless of arrival order.
    Rows are keyed by file name, so a new journal entry for a file fully replaces its previous version.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        get_latest_per_file = partial(
            keep_last, keys=["file_name"], order=[RECORDING_NO_COLUMN]
        )
        self.movies = UpsertTable(spark, f"{output_dir}/movies", get_latest_per_file)
        self.quarantine = BatchTable(spark, f"{output_dir}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sequence_no = (
            col(RECORDING_NO_COLUMN)
            if RECORDING_NO_COLUMN in stream_df.columns
            else lit(0).cast("bigint")
        )
        return cleaning.parse_files(stream_df, MOVIE_FIELDS).select(
            *cleaning.quarantine_columns(),
            *map(cleaning.clean_field, MOVIE_FIELDS),
            sequence_no.alias(RECORDING_NO_COLUMN),
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.movies.upsert(
                cleaning.movie_versions(batch_df, RECORDING_NO_COLUMN), batch_id
            )
            self.quarantine.write(cleaning.corrupt_files(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return the silver movies table, including each row's source files."""
        return cleaning.get_latest_versions(
            self.movies.read().drop(RECORDING_NO_COLUMN)
        )
