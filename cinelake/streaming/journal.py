"""Expose a landing directory as a streaming source.

Spark's file source skips empty files and never reprocesses a path. The directory is therefore synced to a journal:
an append-only table that receives a copy of every new or modified file and is then read as a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cinelake.operators.dedup import keep_last
from cinelake.sources import landing, storage
from cinelake.sources.tables import INPUT_SCHEMAS
from cinelake.streaming.runner import read_parquet_stream

# Sequence number incremented on every append, so a file's latest version takes precedence regardless of its mtime.
RECORDING_NO_COLUMN = "recording_no"

_SCHEMA = (
    f"{INPUT_SCHEMAS['raw_movie_files']}, n_bytes bigint, {RECORDING_NO_COLUMN} bigint"
)


@dataclass(frozen=True)
class LandingJournal:
    spark: SparkSession
    landing_dir: str
    journal_dir: str

    def record(self) -> int:
        """Append movie files that are new or differ from their latest journal entry, and return their count.

        Change detection compares only name, modification time and size, so unchanged files are not opened.
        """
        storage.make_folder(self.spark, self.journal_dir)
        listing_df = landing.list_movie_files(self.spark, self.landing_dir)
        journal_df = (
            self.spark.read.schema(_SCHEMA)
            .parquet(self.journal_dir)
            .select(*listing_df.columns, RECORDING_NO_COLUMN)
        )
        latest_df = keep_last(journal_df, ["file_name"], [RECORDING_NO_COLUMN])
        changed_df = storage.checkpoint(
            listing_df.join(latest_df, listing_df.columns, "left_anti")
        )
        n_changed = changed_df.count()
        if n_changed:
            sequence_no = (
                journal_df.agg(F.max(RECORDING_NO_COLUMN)).first()[0] or 0
            ) + 1
            files_df = landing.with_file_text(changed_df, self.landing_dir, n_changed)
            files_df.withColumn(
                RECORDING_NO_COLUMN, lit(sequence_no).cast("bigint")
            ).write.parquet(self.journal_dir, "append")
        return n_changed

    def follow(self, files_per_batch: int) -> DataFrame:
        """Sync the journal once and return it as a stream. Long-running queries need further calls to :meth:`record`."""
        self.record()
        return read_parquet_stream(
            self.spark, self.journal_dir, _SCHEMA, files_per_batch
        )
