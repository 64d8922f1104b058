"""Exploration job: build the summary tables used to chart the gold catalog.

Scatter plot data is aggregated into counts on a logarithmic grid because there are too many movies
to plot individually. Rendering is left to downstream tools.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    percentile_approx,
)

from cinelake.catalog import NUMERIC_COLUMNS, RUNTIME_BUCKETS, RANDOM_SEED, TIER_LABELS
from cinelake.functions.numeric import log_bin
from cinelake.operators import distributions
from cinelake.operators.ranking import add_row_numbers, top_rows
from cinelake.operators.sampling import sample_rows
from cinelake.plans.gold import GOLD_TABLE
from cinelake.plans.serving import join_entries, join_memberships
from cinelake.session import run_concurrently
from cinelake.sources.storage import checkpoint
from cinelake.sources.tables import TableFolder, load

logger = logging.getLogger(__name__)

DISTRIBUTION_COLUMNS = ("vote_average", "popularity", "runtime")
CORRELATION_COLUMNS = (
    *NUMERIC_COLUMNS,
    "profit",
    "roi",
    "weighted_rating",
    "release_year",
)
EXPLORED_COLUMNS = (
    "id",
    *CORRELATION_COLUMNS,
    "decade",
    "runtime_bucket",
    "budget_tier",
)


def _n_movies() -> Column:
    return count(lit(1)).alias("n_movies")


def _avg_rating() -> Column:
    return avg("vote_average").alias("avg_rating")


def genre_counts(genres: DataFrame) -> DataFrame:
    """Count bridge rows per genre name and rank the genres by frequency."""
    counts = (
        genres.filter(isnotnull("genre_name"))
        .groupBy("genre_name")
        .agg(count(lit(1)).alias("n"))
    )
    ranked = add_row_numbers(counts, [desc("n"), "genre_name"], "rank_no")
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))


def releases_per_period(gold: DataFrame) -> DataFrame:
    """Count movies per year and per decade, excluding those with no release year."""
    return (
        gold.filter(isnotnull("release_year"))
        .select(col("release_year").alias("year"), "decade")
        .unpivot([], ["year", "decade"], "period", "start_year")
        .groupBy("period", "start_year")
        .agg(_n_movies())
    )


def complete_sample(
    gold: DataFrame, size: int = 500, seed: int = RANDOM_SEED
) -> DataFrame:
    """Return a deterministic sample of movies with no missing ``CORRELATION_COLUMNS`` values, numbered in id order."""
    complete_rows = gold.dropna(subset=list(CORRELATION_COLUMNS)).select(
        "id", "budget", "revenue", "vote_average"
    )
    numbered = top_rows(
        sample_rows(complete_rows, "id", size, seed), ["id"], size, rank="sample_no"
    )
    return numbered.select("sample_no", *complete_rows.columns)


def budget_revenue_grid(gold: DataFrame) -> DataFrame:
    return (
        gold.filter("budget > 0 AND revenue > 0")
        .groupBy(
            log_bin(col("budget")).alias("budget_bin"),
            log_bin(col("revenue")).alias("revenue_bin"),
        )
        .agg(
            _n_movies(),
            count_if(expr("revenue >= budget")).alias("n_break_even"),
            _avg_rating(),
        )
    )


def votes_popularity_grid(gold: DataFrame) -> DataFrame:
    return (
        gold.filter("vote_count > 0 AND popularity > 0")
        .groupBy(
            log_bin(col("vote_count")).alias("votes_bin"),
            log_bin(col("popularity")).alias("popularity_bin"),
        )
        .agg(_n_movies(), _avg_rating())
    )


def rating_spread_by_votes(gold: DataFrame) -> DataFrame:
    """Compute the min, mean and max rating per vote count bin, plus the overall mean rating."""
    return (
        gold.filter("vote_count > 0 AND vote_average IS NOT NULL")
        .groupBy(log_bin(col("vote_count")).alias("votes_bin"))
        .agg(
            _n_movies(),
            F.min("vote_average").alias("min_rating"),
            _avg_rating(),
            F.max("vote_average").alias("max_rating"),
        )
        .withColumn("overall_mean", gold.agg(_avg_rating()).scalar())
    )


def rating_box_by_runtime(gold: DataFrame) -> DataFrame:
    return distributions.box_statistics(
        gold, "runtime_bucket", list(RUNTIME_BUCKETS), "vote_average"
    )


def box_by_budget_tier(gold: DataFrame, value: str) -> DataFrame:
    return distributions.box_statistics(gold, "budget_tier", TIER_LABELS, value)


def rating_box_top_genres(gold: DataFrame, genres: DataFrame, k: int = 8) -> DataFrame:
    """Compute rating box plot statistics for the ``k`` most frequent genres.

    Counts per genre and rating are checkpointed so that the join runs only once.
    """
    entries = join_entries(genres.filter(isnotnull("genre_name")), gold)
    counts = checkpoint(entries.groupBy("genre_name", "vote_average").agg(_n_movies()))
    genre_totals = (
        counts.groupBy("genre_name")
        .agg(F.sum("n_movies").alias("n"))
        .orderBy(desc("n"), "genre_name")
    )
    top_genres = [row.genre_name for row in genre_totals.take(k)]
    return distributions.box_statistics(
        counts, "genre_name", top_genres, "vote_average", repeats="n_movies"
    )


def rating_box_by_keyword(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute approximate rating quartiles per keyword, with a rank error of at most 0.1%.

    Uses a quantile sketch per keyword: cardinality is too high to enumerate the keywords, and the
    data is too skewed to sort each one in a single task.
    """
    ratings = join_memberships(
        keywords, "keyword_id", movies.select("id", "vote_average").dropna()
    )
    stats = ratings.groupBy("keyword_id").agg(
        count(lit(1)).alias("n"),
        F.min("vote_average").alias("min_rating"),
        percentile_approx("vote_average", [0.25, 0.5, 0.75], accuracy=1000).alias("q"),
        F.max("vote_average").alias("max_rating"),
    )
    return stats.selectExpr(
        "keyword_id",
        "n",
        "min_rating",
        "q[0] AS q1",
        "q[1] AS median",
        "q[2] AS q3",
        "max_rating",
    )


def write_views(gold: DataFrame, genres: DataFrame, report_dir: str) -> dict[str, int]:
    """Overwrite each view's table in ``report_dir`` and return the row count per view."""
    views: dict[str, Callable[[], DataFrame]] = {
        "value_histograms": partial(
            distributions.histograms, gold, DISTRIBUTION_COLUMNS
        ),
        "density_curves": partial(
            distributions.density_curves, gold, DISTRIBUTION_COLUMNS
        ),
        "center_statistics": partial(distributions.centers, gold, DISTRIBUTION_COLUMNS),
        "rating_box_top_genres": partial(rating_box_top_genres, gold, genres),
        "rating_box_by_runtime": partial(rating_box_by_runtime, gold),
        "revenue_box_by_budget_tier": partial(box_by_budget_tier, gold, "revenue"),
        "roi_box_by_budget_tier": partial(box_by_budget_tier, gold, "roi"),
        "genre_counts": partial(genre_counts, genres),
        "releases_per_period": partial(releases_per_period, gold),
        "budget_revenue_grid": partial(budget_revenue_grid, gold),
        "votes_popularity_grid": partial(votes_popularity_grid, gold),
        "rating_spread_by_votes": partial(rating_spread_by_votes, gold),
        "complete_rows_sample": partial(complete_sample, gold),
        "correlation_matrix": partial(
            distributions.correlations, gold, CORRELATION_COLUMNS
        ),
    }
    report = TableFolder(gold.sparkSession, report_dir)

    def write_view(name: str) -> int:
        return report.write(name, views[name]()).count()

    rows_written = dict(
        zip(
            views,
            run_concurrently(
                report.spark, [partial(write_view, name) for name in views]
            ),
        )
    )
    logger.info("Explored into %s: %s", report_dir, rows_written)
    return rows_written


def run_exploration(
    spark: SparkSession, gold_dir: str, report_dir: str
) -> dict[str, int]:
    """Build all exploration views from ``gold_dir`` and write them to ``report_dir``."""
    gold = TableFolder(spark, gold_dir).read(GOLD_TABLE)
    return write_views(
        gold.select(*EXPLORED_COLUMNS),
        load(spark, gold_dir, "movie_genres"),
        report_dir,
    )
