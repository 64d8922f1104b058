"""Test that approximate and random-sampling queries stay within tolerance of brute-force results."""

import numpy as np
import pandas as pd
import pytest

from cinelake.queries import baselines, enrichment, exploration, features
from cinelake.queries.sql_parts import GENRE_MEMBERS, GOLD, build_query
from tests.support import pairwise_auc, run_sql


@pytest.fixture(params=["catalog_dir", "awkward_dir", "bare_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def get_quantile_bounds(values, quantile, rank_error):
    rank_error += 2 / len(values)
    return np.quantile(
        values, [max(quantile - rank_error, 0), min(quantile + rank_error, 1)]
    )


def assert_estimates_within_bounds(values, estimates, rank_error):
    for quantile, estimate in estimates.items():
        low, high = get_quantile_bounds(values, quantile, rank_error)
        assert low <= estimate <= high


def test_approx_outlier_bounds(spark, data_dir):
    movies = read_table(data_dir, "movies")
    rows = enrichment.approx_outlier_bounds(spark, data_dir).collect()
    assert len(rows) == 6
    for name, n, q1, q3, lower, upper in rows:
        assert n == movies[name].count()
        if n:
            assert_estimates_within_bounds(
                movies[name].dropna(), {0.25: q1, 0.75: q3}, 0.001
            )
        assert (lower, upper) == (
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) if q1 != q3 else (None, None)
        )


def test_approx_money_tiers(spark, data_dir):
    movies = read_table(data_dir, "movies").set_index("id")
    tiers = (
        enrichment.approx_money_tiers(spark, data_dir)
        .toPandas()
        .set_index("id")
        .loc[movies.index]
    )
    for name in ("budget", "revenue"):
        amounts = movies[name].fillna(0)
        codes = tiers[f"{name}_tier"]
        assert tiers[name].equals(amounts)
        assert codes[amounts.sort_values().index].is_monotonic_increasing
        for code, quantile in enumerate([0.2, 0.4, 0.6, 0.8]):
            low, high = get_quantile_bounds(amounts, quantile, 0.001)
            assert (codes[amounts <= low] <= code).all() and (
                codes[amounts > high] > code
            ).all()


def test_approx_distinct_counts(spark, data_dir):
    estimates = {
        row[:2]: row
        for row in enrichment.approx_volume_report(spark, data_dir).collect()
    }
    exact = run_sql(enrichment.VOLUME_REPORT_SQL, data_dir)
    assert len(estimates) == len(exact)
    for column_stats in exact:
        estimate = estimates[column_stats["table_name"], column_stats["column_name"]]
        assert estimate.n_rows == column_stats["n_rows"]
        assert estimate.n_null == pytest.approx(
            (column_stats["null_pct"] or 0) / 100 * column_stats["n_rows"]
        )
        assert estimate.approx_unique == pytest.approx(
            column_stats["n_unique"], rel=0.05
        )


def test_approx_rating_box_plots_by_keyword(spark, data_dir):
    sql = """SELECT keyword_id, list(vote_average) AS ratings
             FROM (SELECT DISTINCT keyword_id, id, vote_average FROM movie_keywords JOIN movies ON movie_id = id)
             WHERE keyword_id IS NOT NULL AND vote_average IS NOT NULL GROUP BY keyword_id"""
    ratings = {row["keyword_id"]: row["ratings"] for row in run_sql(sql, data_dir)}
    box_plots = exploration.approx_rating_box_by_keyword(spark, data_dir).collect()
    assert sorted(row.keyword_id for row in box_plots) == sorted(ratings)
    for row in box_plots:
        values = ratings[row.keyword_id]
        assert (row.n, row.min_rating, row.max_rating) == (
            len(values),
            min(values),
            max(values),
        )
        assert_estimates_within_bounds(
            values, {0.25: row.q1, 0.5: row.median, 0.75: row.q3}, 0.01
        )


def test_approx_auc_by_genre(spark, data_dir):
    sql = """SELECT genre, list(high_engagement ORDER BY id) AS labels,
                    list(coalesce(movies.popularity, 0) ORDER BY id) AS scores
             FROM members JOIN gold USING (id) JOIN movies USING (id) GROUP BY genre"""
    genres = {
        row["genre"]: row
        for row in run_sql(build_query(GOLD, GENRE_MEMBERS, sql), data_dir)
    }
    actual = baselines.approx_roc_auc_by_genre(spark, data_dir).collect()
    assert sorted(row.genre for row in actual) == sorted(genres)
    for row in actual:
        labels = genres[row.genre]["labels"]
        scores = genres[row.genre]["scores"]
        assert (row.n_positive, row.n_negative) == (labels.count(1), labels.count(0))
        assert row.roc_auc == pytest.approx(pairwise_auc(labels, scores), abs=0.002)


def test_sample_contains_only_complete_movies_with_gold_values(spark, data_dir):
    sql = """SELECT id, budget, revenue, vote_average FROM gold
             WHERE roi + weighted_rating + runtime + popularity + release_year IS NOT NULL"""
    complete = {
        row["id"]: tuple(row.values())[1:]
        for row in run_sql(build_query(GOLD, sql), data_dir)
    }
    sample = exploration.complete_rows_sample(spark, data_dir).orderBy("id").collect()
    assert [row.sample_no for row in sample] == list(
        range(1, min(500, len(complete)) + 1)
    )
    assert all(row[2:] == pytest.approx(complete[row.id]) for row in sample)


def test_split_assigns_every_movie_exactly_once(spark, data_dir):
    split = features.train_test_split(spark, data_dir).toPandas()
    movies = read_table(data_dir, "movies")
    assert sorted(split.id) == sorted(movies.id)
    assert (
        set(split.n_test) == {(split.split == "test").sum()} == {-(-len(movies) // 5)}
    )
