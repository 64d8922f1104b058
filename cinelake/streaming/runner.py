"""Streaming sources and the base class for streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinelake.sources import storage
from cinelake.sources.tables import repartition_small_scan

REPLAY_BATCHES = 3
_MAX_FILES_PER_CORE = 4

# With the default maxFileAge, Spark silently skips files more than a week older than the latest one it has seen.
_UNLIMITED_FILE_AGE = f"{365 * 1_000_000}d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(path, recursiveFileLookup=True)


def replay(df: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored table's rows unchanged as a stream of micro-batches, to backfill a streaming job.

    Each task distributes its rows round-robin across ``n_batches`` files, so a large table is not shuffled.
    More batches are used if a batch would otherwise be too large for the cluster.
    """
    spark = df.sparkSession
    replay_dir = f"{storage.create_temp_dir(spark, 'replay')}/rows"
    batched_df = repartition_small_scan(df).withColumn(
        "batch", monotonically_increasing_id() % n_batches
    )
    batched_df.write.partitionBy("batch").parquet(replay_dir)
    n_files = len(spark.read.schema(df.schema).parquet(replay_dir).inputFiles())
    if n_files == 0:
        # Emit one batch even for empty input, so that the job creates its empty output tables.
        df.write.parquet(f"{replay_dir}/batch=0")
    files_per_batch = min(
        math.ceil(n_files / n_batches),
        _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return read_parquet_stream(spark, replay_dir, df.schema, max(files_per_batch, 1))


class StreamingJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoint in one output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a trigger ``interval``, such as ``"1 minute"``, process all available data and stop."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.handle_batch)
        writer_with_trigger = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer_with_trigger.start(
            checkpointLocation=f"{self.output_dir}/progress"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before the sink. The default is a no-op."""
        return stream_df

    @abstractmethod
    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a transformed micro-batch.

        On restart, Spark reruns the uncommitted batch with the same rows and id, so implementations
        must be idempotent and overwrite any output from an earlier attempt.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the latest completed batch."""
