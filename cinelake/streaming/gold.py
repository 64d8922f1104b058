"""Streaming jobs that incrementally update gold metrics and the genre summary as movies are refetched."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    col,
    explode,
    expr,
    floor,
    from_json,
    isnotnull,
    log10,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinelake.catalog import NUMERIC_COLUMNS
from cinelake.operators.dedup import keep_last
from cinelake.plans.cleaning import clean_field
from cinelake.plans.gold import DERIVED_COLUMNS, select_gold
from cinelake.plans.responses import FETCH_ORDER, usable_responses
from cinelake.plans.statistics import CatalogStatistics, measure_catalog
from cinelake.sources import storage
from cinelake.streaming.runner import StreamingJob
from cinelake.streaming.sinks import BatchTable, UpsertTable


def _get_latest_per_movie(rows: DataFrame) -> DataFrame:
    return keep_last(rows, ["movie_id"], FETCH_ORDER)


class GoldUpdater(StreamingJob):
    """Enriches usable responses and upserts the latest one per movie into ``movies``.

    Caps, tier boundaries and the rating prior are computed from the catalog on the first run and then
    frozen, so a movie's gold values do not depend on when its response arrives.
    """

    def __init__(self, spark: SparkSession, output_dir: str, catalog_movies: DataFrame):
        super().__init__(spark, output_dir)
        self.catalog_movies = catalog_movies
        self.movies = UpsertTable(spark, f"{output_dir}/movies", _get_latest_per_movie)

    def frozen_statistics(self) -> CatalogStatistics:
        if not storage.exists(self.spark, CatalogStatistics.location(self.output_dir)):
            measure_catalog(self.catalog_movies).save(self.spark, self.output_dir)
        return CatalogStatistics.load(self.spark, self.output_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        keys = ["movie_id", *FETCH_ORDER]
        fields = ["title", "release_date", *NUMERIC_COLUMNS]
        cleaned_df = usable_responses(stream_df, fields).select(
            *keys, *map(clean_field, fields)
        )
        return select_gold(
            cleaned_df, self.frozen_statistics(), *keys, *fields, *DERIVED_COLUMNS
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.movies.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row of gold values per movie, with its source ``response_id``."""
        return self.movies.read()


def _get_latest_per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest row per movie in each pandas batch before the shuffle, to limit skew from hot movie keys."""
    for pdf in batches:
        yield pdf.sort_values(list(FETCH_ORDER)).drop_duplicates(
            "movie_id", keep="last"
        )


def _update_movie_state(
    _movie: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store a movie's latest document as its state. On a change, emit the new content and the old content to retract."""
    latest = max(tuple(row[1:]) for pdf in batches for row in pdf.to_numpy())
    previous = state.getOption
    if previous is None or latest > tuple(previous):
        state.update(latest)
        yield pd.DataFrame(
            [[latest[-1], previous and previous[-1]]], columns=["added", "withdrawn"]
        )


class GenreCounter(StreamingJob):
    """Maintains the movie count and mean revenue per genre, using only each movie's latest document.

    That document's genres and revenue are stored as the movie's keyed state. Each batch updates state only for the
    movies it contains, retracting their old contributions from the running totals and adding the new ones.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.summary = BatchTable(spark, f"{output_dir}/summary")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return deltas to the totals, bucketing revenue by order of magnitude to limit floating-point precision loss."""
        genre_names = array_remove(array_distinct(array_compact("doc.genres.name")), "")
        documents_df = usable_responses(stream_df, ["genres", "revenue"]).select(
            "movie_id",
            expr(
                "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', fetched_at) AS fetched_at"
            ),
            "response_id",
            to_json(struct(genre_names.alias("genres"), clean_field("revenue"))).alias(
                "content"
            ),
        )
        by_movie = documents_df.mapInPandas(
            _get_latest_per_batch, documents_df.schema
        ).groupBy("movie_id")
        state_schema = documents_df.drop("movie_id").schema
        changes_df = by_movie.applyInPandasWithState(
            _update_movie_state,
            "added string, withdrawn string",
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        deltas_df = changes_df.selectExpr(
            "stack(2, 1, added, -1, withdrawn) AS (n, content)"
        )
        return deltas_df.withColumn(
            "content", from_json("content", "genres array<string>, revenue double")
        ).select(
            explode("content.genres").alias("genre"),
            floor(log10(F.abs("content.revenue"))).alias("magnitude"),
            "n",
            (col("content.revenue") * col("n")).alias("total"),
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = (
            batch_df.unionByName(self.summary.read([batch_id - 1]))
            if batch_id
            else batch_df
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n", "total")]
        self.summary.write(
            combined_df.groupBy("genre", "magnitude").agg(*sum_exprs).where("n > 0"),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return ``genre, n_movies, avg_revenue`` as of the latest batch."""
        n_with_revenue = F.sum(when(isnotnull("magnitude"), col("n")))
        by_genre = self.summary.read_newest().groupBy("genre")
        return by_genre.agg(
            F.sum("n").alias("n_movies"),
            (F.sum("total") / n_with_revenue).alias("avg_revenue"),
        )
