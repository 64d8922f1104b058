"""Exploratory queries for gold catalog charts: distributions, counts, box plots, 2D histograms and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import distributions
from cinelake.plans import exploration
from cinelake.plans.exploration import (
    CORRELATION_COLUMNS,
    DISTRIBUTION_COLUMNS,
    EXPLORED_COLUMNS,
)
from cinelake.plans.gold import gold_view
from cinelake.queries.sql_parts import GOLD, build_query
from cinelake.sources.storage import create_temp_dir, stage
from cinelake.sources.tables import load, create_local_dataframe


def _load_gold_view(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return gold_view(load(spark, data_dir, "movies"), *columns)


def _cells_sql(columns: tuple[str, ...]) -> str:
    selects = (
        f"SELECT id, '{name}' AS column_name, {name}::DOUBLE AS v FROM gold"
        for name in columns
    )
    return f"cells AS ({' UNION ALL '.join(selects)}), names AS (SELECT unnest({list(columns)}) AS column_name)"


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration views from a single gold snapshot and return the row count of each view."""
    snapshot = stage(
        _load_gold_view(spark, data_dir, *EXPLORED_COLUMNS), "gold-snapshot"
    )
    row_counts = exploration.write_views(
        snapshot, load(spark, data_dir, "movie_genres"), create_temp_dir(spark, "views")
    )
    return create_local_dataframe(
        spark, list(row_counts.items()), "view_name string, n_rows bigint"
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of rating, popularity and runtime with 30 equal-width bins."""
    return distributions.histograms(
        _load_gold_view(spark, data_dir, *DISTRIBUTION_COLUMNS), DISTRIBUTION_COLUMNS
    )


VALUE_HISTOGRAMS_SQL = build_query(
    GOLD,
    _cells_sql(DISTRIBUTION_COLUMNS),
    """ranges AS (
        SELECT column_name, CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS pad, min(v) - pad AS lo,
               (max(v) + pad - lo) / 30 AS w
        FROM cells WHERE v IS NOT NULL GROUP BY column_name)""",
    """SELECT column_name, bin_no::INT AS bin_no, lo + bin_no * w AS bin_low, lo + bin_no * w + w AS bin_high,
              count(*) FILTER (v - lo > (bin_no - 1e-9) * w AND (v - lo <= (bin_no + 1 - 1e-9) * w OR bin_no = 29)) AS n
       FROM ranges JOIN cells USING (column_name), range(30) AS bins(bin_no) GROUP BY column_name, bin_no, lo, w""",
)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gaussian kernel density estimates to overlay on the rating, popularity and runtime histograms."""
    return distributions.density_curves(
        _load_gold_view(spark, data_dir, *DISTRIBUTION_COLUMNS), DISTRIBUTION_COLUMNS
    )


DENSITY_CURVES_SQL = build_query(
    GOLD,
    _cells_sql(DISTRIBUTION_COLUMNS),
    """ranges AS (
        SELECT column_name, count(v) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(n, -0.2) AS h
        FROM cells GROUP BY column_name HAVING hi > lo)""",
    "points AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM ranges, range(200) AS grid(point_no))",
    """SELECT column_name, point_no::INT AS point_no, x,
              avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
              density * n * (hi - lo) / 30 AS scaled_count
       FROM points JOIN cells USING (column_name) GROUP BY column_name, point_no, x, n, lo, hi""",
)


def center_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median of rating, popularity and runtime for chart reference lines."""
    return distributions.centers(
        _load_gold_view(spark, data_dir, *DISTRIBUTION_COLUMNS), DISTRIBUTION_COLUMNS
    )


CENTER_STATISTICS_SQL = build_query(
    GOLD,
    _cells_sql(DISTRIBUTION_COLUMNS),
    """SELECT column_name, count(v) AS n, avg(v) AS mean, median(v) AS median
       FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name""",
)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genre names by their row count in the bridge table."""
    return exploration.genre_counts(load(spark, data_dir, "movie_genres"))


GENRE_COUNTS_SQL = """
SELECT genre_name, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, genre_name)::INT AS rank_no
FROM movie_genres WHERE genre_name IS NOT NULL GROUP BY genre_name"""


def releases_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases per year and per decade."""
    return exploration.releases_per_period(
        _load_gold_view(spark, data_dir, "release_year", "decade")
    )


RELEASES_PER_PERIOD_SQL = build_query(
    GOLD,
    """SELECT period, start_year, count(*) AS n_movies
       FROM (SELECT 'year' AS period, release_year AS start_year FROM gold UNION ALL SELECT 'decade', decade FROM gold)
       WHERE start_year IS NOT NULL GROUP BY ALL""",
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for the ten numeric gold columns."""
    return distributions.correlations(
        _load_gold_view(spark, data_dir, *CORRELATION_COLUMNS), CORRELATION_COLUMNS
    )


CORRELATION_MATRIX_SQL = build_query(
    GOLD,
    _cells_sql(CORRELATION_COLUMNS),
    """measured AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n, corr(a.v, b.v) AS r
        FROM cells a JOIN cells b USING (id) GROUP BY ALL)""",
    """SELECT column_a, column_b, coalesce(n, 0) AS n_pairs, CASE WHEN NOT isnan(r) THEN r END AS correlation
       FROM (SELECT * FROM names AS a(column_a), names AS b(column_b)) LEFT JOIN measured USING (column_a, column_b)""",
)


def complete_rows_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 500 movies with no missing numeric values, for a scatter plot."""
    return exploration.complete_sample(
        _load_gold_view(spark, data_dir, "id", *CORRELATION_COLUMNS)
    )


def budget_revenue_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin movies by budget and revenue on a log scale, with the break-even count and mean rating per bin."""
    return exploration.budget_revenue_grid(
        _load_gold_view(spark, data_dir, "budget", "revenue", "vote_average")
    )


BUDGET_REVENUE_GRID_SQL = build_query(
    GOLD,
    """SELECT floor(10 * log10(budget))::INT AS budget_bin, floor(10 * log10(revenue))::INT AS revenue_bin,
              count(*) AS n_movies, count(*) FILTER (revenue >= budget) AS n_break_even, avg(vote_average) AS avg_rating
       FROM gold WHERE budget > 0 AND revenue > 0 GROUP BY ALL""",
)


def votes_popularity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin movies by vote count and popularity on a log scale, with the mean rating per bin."""
    return exploration.votes_popularity_grid(
        _load_gold_view(spark, data_dir, "vote_count", "popularity", "vote_average")
    )


VOTES_POPULARITY_GRID_SQL = build_query(
    GOLD,
    """SELECT floor(10 * log10(vote_count))::INT AS votes_bin, floor(10 * log10(popularity))::INT AS popularity_bin,
              count(*) AS n_movies, avg(vote_average) AS avg_rating
       FROM gold WHERE vote_count > 0 AND popularity > 0 GROUP BY ALL""",
)


def rating_spread_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean and max rating per log-scale vote count bin, alongside the overall mean."""
    return exploration.rating_spread_by_votes(
        _load_gold_view(spark, data_dir, "vote_count", "vote_average")
    )


RATING_SPREAD_BY_VOTES_SQL = build_query(
    GOLD,
    """SELECT floor(10 * log10(vote_count))::INT AS votes_bin, count(*) AS n_movies, min(vote_average) AS min_rating,
              avg(vote_average) AS avg_rating, max(vote_average) AS max_rating, mean_rating AS overall_mean
       FROM gold WHERE vote_count > 0 AND vote_average IS NOT NULL GROUP BY ALL""",
)


def _box_sql(group_col: str, value_col: str, source: str = "gold") -> str:
    return build_query(
        GOLD,
        f"points AS (SELECT {group_col}, {value_col} AS v FROM {source} WHERE {group_col} IS NOT NULL AND {value_col} IS NOT NULL)",
        f"""boxes AS (
            SELECT {group_col}, count(*) AS n, quantile_cont(v, 0.25) AS q1, median(v) AS median,
                   quantile_cont(v, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
            FROM points GROUP BY {group_col})""",
        f"""SELECT {group_col}, n, q1, median, q3, min(v) FILTER (v >= low) AS whisker_low,
                   max(v) FILTER (v <= high) AS whisker_high, count(*) FILTER (v < low OR v > high) AS n_outliers
            FROM boxes JOIN points USING ({group_col}) GROUP BY ALL""",
    )


def rating_box_by_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for rating by runtime bucket."""
    return exploration.rating_box_by_runtime(
        _load_gold_view(spark, data_dir, "runtime_bucket", "vote_average")
    )


RATING_BOX_BY_RUNTIME_SQL = _box_sql("runtime_bucket", "vote_average")


def revenue_box_by_budget_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for revenue by budget tier."""
    return exploration.box_by_budget_tier(
        _load_gold_view(spark, data_dir, "budget_tier", "revenue"), "revenue"
    )


REVENUE_BOX_BY_BUDGET_TIER_SQL = _box_sql("budget_tier", "revenue")


def roi_box_by_budget_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for ROI by budget tier."""
    return exploration.box_by_budget_tier(
        _load_gold_view(spark, data_dir, "budget_tier", "roi"), "roi"
    )


ROI_BOX_BY_BUDGET_TIER_SQL = _box_sql("budget_tier", "roi")


def rating_box_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for rating in each of the eight most frequent genres."""
    movies = _load_gold_view(spark, data_dir, "id", "vote_average")
    return exploration.rating_box_top_genres(
        movies, load(spark, data_dir, "movie_genres")
    )


RATING_BOX_TOP_GENRES_SQL = _box_sql(
    "genre_name",
    "vote_average",
    """(SELECT * FROM movie_genres JOIN gold ON movie_id = id WHERE genre_name IN (
        SELECT genre_name FROM movie_genres JOIN movies ON movie_id = id WHERE genre_name IS NOT NULL
        GROUP BY genre_name ORDER BY count(*) DESC, genre_name LIMIT 8))""",
)


def approx_rating_box_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the uncapped rating by keyword, with the exact count, min and max."""
    return exploration.rating_box_by_keyword(
        load(spark, data_dir, "movies"), load(spark, data_dir, "movie_keywords")
    )
