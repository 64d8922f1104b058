"""Queries that evaluate rule-based baselines for comparison with the trained classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.models import baselines
from cinelake.models.features import NUMERIC_FEATURES
from cinelake.models.revenue_tier import name_tier_cells
from cinelake.operators.metrics import class_report
from cinelake.queries.sql_parts import GENRE_MEMBERS, GOLD, build_query
from cinelake.sources.tables import load

_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
_METRICS = f"""coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    {_F1} AS f1"""


def baseline_engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, accuracy, precision, recall and F1 for the popularity-only engagement baseline."""
    return baselines.popularity_rule_metrics(load(spark, data_dir, "movies"))


BASELINE_ENGAGEMENT_METRICS_SQL = build_query(
    GOLD,
    """checked AS (
        SELECT high_engagement = 1 AS y,
               coalesce(popularity > (SELECT quantile_cont(popularity, 0.7) FROM gold), false) AS p
        FROM gold)""",
    f"""SELECT *, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy, {_METRICS}
        FROM (SELECT count(*) FILTER (y AND p) AS tp, count(*) FILTER (NOT y AND p) AS fp,
                     count(*) FILTER (y AND NOT p) AS fn, count(*) FILTER (NOT y AND NOT p) AS tn
              FROM checked)""",
)


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature as a standalone predictor of high engagement."""
    return baselines.single_feature_aucs(load(spark, data_dir, "movies"))


FEATURE_ROC_AUC_SQL = build_query(
    GOLD,
    " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, count(*) FILTER (y) AS n_positive, count(*) FILTER (NOT y) AS n_negative,
                   (sum(mid_rank) FILTER (y) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
                       AS roc_auc
            FROM (SELECT high_engagement = 1 AS y, coalesce({name}, 0) AS score,
                         rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
                  FROM gold)"""
        for name in NUMERIC_FEATURES
    ),
)


def approx_roc_auc_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC of popularity as a predictor of high engagement, per genre."""
    return baselines.popularity_auc_by_genre(
        load(spark, data_dir, "movies"), load(spark, data_dir, "movie_genres")
    )


def baseline_tier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for predicting revenue tier from budget tier."""
    return name_tier_cells(
        baselines.budget_rule_confusion(load(spark, data_dir, "movies"))
    )


BASELINE_TIER_CONFUSION_SQL = build_query(
    GOLD,
    """SELECT a::INT AS actual_tier, p::INT AS predicted_tier,
              (SELECT count(*) FROM gold WHERE revenue_tier_code = a AND budget_tier_code = p) AS n_movies
       FROM range(5) AS actual(a), range(5) AS predicted(p)""",
)


def baseline_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tier and averaged precision, recall and F1 for predicting revenue tier from budget tier."""
    return class_report(
        baselines.budget_rule_confusion(load(spark, data_dir, "movies"))
    )


BASELINE_TIER_REPORT_SQL = build_query(
    GOLD,
    f"""classes AS (
        SELECT *, tp + fn AS n, {_METRICS}
        FROM (SELECT code, count(*) FILTER (revenue_tier_code = code AND budget_tier_code = code) AS tp,
                     count(*) FILTER (budget_tier_code = code) - tp AS fp,
                     count(*) FILTER (revenue_tier_code = code) - tp AS fn
              FROM gold, range(5) AS codes(code) GROUP BY code)
        WHERE tp + fp + fn > 0)""",
    """report AS (
        SELECT code::VARCHAR AS label, n AS support, "precision", recall, f1 FROM classes
        UNION ALL SELECT 'macro', sum(n)::BIGINT, avg("precision"), avg(recall), avg(f1) FROM classes
        UNION ALL SELECT 'weighted', sum(n)::BIGINT, sum(n * "precision") / sum(n), sum(n * recall) / sum(n),
                         sum(n * f1) / sum(n) FROM classes)""",
    """SELECT label, coalesce(COLUMNS(* EXCLUDE (label)), 0),
              (SELECT coalesce(sum(tp) / sum(n), 0) FROM classes) AS accuracy
       FROM report""",
)


def baseline_genre_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-genre, macro and micro F1 for predicting the most frequent genre of each of a movie's keywords."""
    tables = (
        load(spark, data_dir, name)
        for name in ("movies", "movie_genres", "movie_keywords")
    )
    return baselines.keyword_rule_f1(*tables)


BASELINE_GENRE_F1_SQL = build_query(
    GENRE_MEMBERS,
    "tagged AS (SELECT DISTINCT id, keyword_id FROM movie_keywords JOIN movies ON movie_id = id)",
    """votes AS (
        SELECT keyword_id, genre FROM tagged JOIN members USING (id) GROUP BY keyword_id, genre
        QUALIFY row_number() OVER (PARTITION BY keyword_id ORDER BY count(*) DESC, genre) = 1)""",
    "predicted AS (SELECT DISTINCT id, genre, 1 AS got FROM tagged JOIN votes USING (keyword_id))",
    f"""classes AS (
        SELECT genre, count(has + got) AS tp, count(got) - tp AS fp, count(has) - tp AS fn, {_F1} AS f1
        FROM (SELECT *, 1 AS has FROM members) FULL JOIN predicted USING (id, genre) GROUP BY genre)""",
    """totals AS (
        SELECT coalesce(sum(COLUMNS(['tp', 'fp', 'fn'])), 0)::BIGINT, coalesce(avg(f1), 0) AS mean_f1 FROM classes)""",
    f"""SELECT 'class' AS scope, * FROM classes
        UNION ALL SELECT 'macro', '', tp, fp, fn, mean_f1 FROM totals
        UNION ALL SELECT 'micro', '', tp, fp, fn, {_F1} FROM totals""",
)
