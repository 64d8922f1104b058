"""Streaming jobs that ingest usable responses from the extraction response log and count outcomes.

Late or duplicate rows can arrive at any time, and no response may be lost or double-counted. This rules out a
watermark, so deduplication state is retained indefinitely. Spark's state store holds only keys, not response bodies,
and each micro-batch looks up only its own keys, so its cost does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinelake.operators.dedup import deduplicate_stream
from cinelake.plans.responses import USABLE, with_outcome
from cinelake.streaming.runner import StreamingJob
from cinelake.streaming.sinks import BatchTable, UpsertTable


class ResponseLander(StreamingJob):
    """Deduplicates responses, then appends usable ones to ``landed`` and the rest to ``rejected``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.landed = BatchTable(spark, f"{output_dir}/landed")
        self.rejected = BatchTable(spark, f"{output_dir}/rejected")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_outcome(deduplicate_stream(stream_df, ["response_id"])).drop("doc")

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_usable = col("outcome") == USABLE
        batch_df.persist()
        try:
            self.landed.write(
                batch_df.filter(is_usable).drop("outcome", "http_status"), batch_id
            )
            self.rejected.write(batch_df.filter(~is_usable).drop("title"), batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return ``response_id, movie_id, fetched_at, body_text, title`` for every usable response ingested so far."""
        return self.landed.read()


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("fetch_date", "outcome").agg(
        *(F.sum(name).alias(name) for name in ("n_responses", "n_movies"))
    )


class OutcomeMonitor(StreamingJob):
    """Maintains exact counts of distinct responses and movies per day and outcome.

    Each row is unpivoted into a response key and a movie key. Each batch adds only previously unseen keys to the counts.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.summary = UpsertTable(spark, f"{output_dir}/summary", _sum_counts)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        unpivot_expr = (
            "stack(2, 1, 0, response_id, 0, 1, movie_id) AS (n_responses, n_movies, id)"
        )
        keys_df = with_outcome(stream_df).selectExpr(
            "to_date(fetched_at) AS fetch_date", "outcome", unpivot_expr
        )
        return deduplicate_stream(keys_df, keys_df.columns)

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return ``fetch_date, outcome, n_responses, n_movies`` as of the latest batch."""
        return self.summary.read()
