"""Test the classifiers on held-out movies, against reference implementations, and on degenerate catalogs."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from cinelake.models import readable
from cinelake.plans.gold import write_gold
from cinelake.queries import features, models
from cinelake.sources.tables import load
from tests.support import run_sql


def run_sql_to_pandas(sql, data_dir):
    return pd.DataFrame(run_sql(sql, data_dir)).set_index("id").sort_index()


def micro_f1(predictions):
    test_pdf = predictions[predictions.split == "test"]
    true_positives = sum(
        len(set(actual) & set(predicted))
        for actual, predicted in zip(test_pdf.genres, test_pdf.predicted_genres)
    )
    return (
        2
        * true_positives
        / (test_pdf.genres.map(len).sum() + test_pdf.predicted_genres.map(len).sum())
    )


@pytest.fixture(params=["catalog_dir", "tiny_catalog_dir", "awkward_dir"])
def numeric_problem(request):
    """Return the catalog directory, scaled features with an intercept column, +1/-1 labels, and class weights."""
    data_dir = request.getfixturevalue(request.param)
    x = (
        run_sql_to_pandas(features.SCALED_NUMERIC_FEATURES_SQL, data_dir)
        .assign(intercept=1.0)
        .to_numpy()
    )
    y = (
        2
        * run_sql_to_pandas(
            features.ENGAGEMENT_TARGET_SQL, data_dir
        ).high_engagement.to_numpy()
        - 1
    )
    return data_dir, x, y, len(y) / 2 / np.where(y > 0, (y > 0).sum(), (y < 0).sum())


PENALTY = np.diag([1.0, 1.0, 1.0, 0.0])


def test_svm_objective_is_close_to_reweighted_least_squares_minimum(
    spark, numeric_problem
):
    data_dir, x, y, sample_weights = numeric_problem

    def objective(w):
        return w @ PENALTY @ w / 2 + sample_weights @ np.maximum(0, 1 - y * (x @ w))

    w_ref = np.zeros(4)
    for _ in range(2000):
        residual = np.maximum(np.abs(1 - y * (x @ w_ref)), 1e-9)
        w_ref = np.linalg.solve(
            PENALTY + x.T * (sample_weights / (2 * residual)) @ x,
            x.T @ (sample_weights * y * (1 + residual) / (2 * residual)),
        )
    fit = readable.fit_numeric_svm(load(spark, data_dir, "movies"))
    assert fit.objective == pytest.approx(
        objective(np.array([*fit.weights.values(), fit.intercept]))
    )
    assert fit.objective == pytest.approx(objective(w_ref), rel=0.002)


def test_revenue_tier_classifier_meets_accuracy_threshold_on_larger_catalog(
    spark, data_root
):
    report = models.revenue_tier_class_report(spark, str(data_root / "sf0.1")).collect()
    assert len(report) == 7 and report[0].accuracy >= 0.27


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (models.train_engagement_models, 3),
        (models.engagement_model_comparison, 3),
        (models.engagement_svm_probabilities, 1),
        (models.score_new_movies, 1),
        (models.engagement_logistic_fit, 0),
        (models.engagement_svm_fit, 0),
        (models.train_genre_classifier, 1),
        (models.genre_classifier_report, 0),
        (models.genre_fill_unclassified, 1),
        (models.train_revenue_tier_classifier, 1),
        (models.revenue_tier_classifier_report, 25),
        (models.revenue_tier_class_report, 7),
        (models.genre_model_coefficients, 0),
        (models.score_with_saved_models, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_model_queries_handle_insufficient_training_data(
    spark, bare_dir, query, n_rows
):
    assert len(query(spark, bare_dir).collect()) == n_rows
