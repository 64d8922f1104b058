"""Parquet sinks with exactly-once semantics for micro-batch writes.

Each batch writes only its own partition, so retries are idempotent and write cost scales with
the size of the batch rather than the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources import storage

RUNS_PER_MERGE = 50

_PARTITION_PREFIX = "batch_id="
_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by micro-batch id."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite a batch's partition."""
        df.write.mode("overwrite").option(_WRITE_SUCCESS_MARKER, "true").parquet(
            self.location(batch_id)
        )

    def location(self, batch_id: int) -> str:
        return f"{self.path}/{_PARTITION_PREFIX}{batch_id}"

    def is_finished(self, batch_id: int) -> bool:
        return storage.exists(self.spark, f"{self.location(batch_id)}/_SUCCESS")

    def finished_batches(self) -> list[int]:
        """Return the ids of completed batches in ascending order. Only the latest batch can be incomplete."""
        names = storage.list_names(self.spark, self.path)
        ids = sorted(
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        )
        return ids if not ids or self.is_finished(ids[-1]) else ids[:-1]

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        selected_ids = self.finished_batches() if batch_ids is None else batch_ids
        return _read_parquet_paths(
            self.spark,
            [self.location(batch_id) for batch_id in selected_ids],
            self.path,
        )

    def read_newest(self) -> DataFrame:
        return self.read(self.finished_batches()[-1:])


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as LSM-style runs of consecutive batches.

    ``merge`` reduces rows with the table's schema to one per key based on content rather than arrival
    order, so late rows cannot overwrite newer ones. Every ``runs_per_merge`` runs of the same length are
    compacted into one longer run, which keeps write amplification logarithmic and limits how many runs
    a reader opens. Runs superseded by compaction are no longer read and can be expired.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    runs_per_merge: int = RUNS_PER_MERGE

    def _runs(self, length: int) -> BatchTable:
        """Return the table of runs that span ``length`` batches, partitioned by each run's last batch id."""
        return BatchTable(self.spark, f"{self.path}/runs-of-{length}")

    def _lengths_ending_at(self, batch_id: int) -> list[int]:
        lengths = [1]
        while (batch_id + 1) % (lengths[-1] * self.runs_per_merge) == 0:
            lengths.append(lengths[-1] * self.runs_per_merge)
        return lengths

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._runs(1).write(self.merge(df), batch_id)
        for source_length, target_length in pairwise(self._lengths_ending_at(batch_id)):
            runs_df = self._runs(source_length).read(
                range(batch_id, batch_id - target_length, -source_length)
            )
            self._runs(target_length).write(self.merge(runs_df), batch_id)

    def versions(self) -> DataFrame:
        """Read the unmerged rows from the smallest set of runs that covers all completed batches."""
        last_batch_id, paths = max(self._runs(1).finished_batches(), default=-1), []
        while last_batch_id >= 0:
            length = max(
                length
                for length in self._lengths_ending_at(last_batch_id)
                if self._runs(length).is_finished(last_batch_id)
            )
            paths.append(self._runs(length).location(last_batch_id))
            last_batch_id -= length
        return _read_parquet_paths(self.spark, paths, self.path)

    def read(self) -> DataFrame:
        """Return the current snapshot, merged to one row per key."""
        return self.merge(self.versions())


def _read_parquet_paths(
    spark: SparkSession, paths: list[str], table_path: str
) -> DataFrame:
    if not paths:
        raise FileNotFoundError(f"no batch has been written to {table_path} yet")
    return spark.read.parquet(*paths)
