"""Linear engagement models on only the three scaled features, fitted to tight tolerances for interpretable weights."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p, year

from cinelake.models import estimators, linear
from cinelake.models.features import NUMERIC_FEATURES, SCALED_FEATURES, fit_scaling
from cinelake.plans.statistics import measure_catalog
from cinelake.sources.storage import checkpoint

logger = logging.getLogger(__name__)

_LOGISTIC_TOLERANCE = 1e-8
_SVM_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearFit:
    """A linear model fitted on all movies. ``converged`` is false if training reached the iteration limit."""

    n_movies: int
    n_positive: int
    weights: dict[str, float]
    intercept: float
    objective: float
    iterations: int
    converged: bool


def _fit_linear_model(movies: DataFrame, kind: str) -> LinearFit | None:
    statistics = measure_catalog(movies, NUMERIC_FEATURES, high_marks=["vote_count"])
    labelled = movies.withColumns(
        {
            "release_year": year("release_date"),
            "label": statistics.is_high("vote_count"),
        }
    )
    scaled = labelled.selectExpr("label", *fit_scaling(labelled, statistics))
    train_data = checkpoint(
        VectorAssembler(
            inputCols=list(SCALED_FEATURES), outputCol="features"
        ).transform(scaled)
    )
    label = col("label")
    class_counts = estimators.class_sizes(train_data, label)
    if len(class_counts) < 2:
        return None

    if kind == "svm":
        model = estimators.fit_svm(train_data, label, class_counts, _SVM_TOLERANCE)
    else:
        model = estimators.fit_logistic(
            train_data, label, class_counts, _LOGISTIC_TOLERANCE
        )
    weights = model.coefficients
    iterations = model.iterations

    margin = (2 * label - 1) * sum(
        (col(name) * w for name, w in zip(SCALED_FEATURES, weights)), model.intercept
    )
    loss = greatest(1 - margin, lit(0)) if kind == "svm" else log1p(exp(-margin))
    total_loss = train_data.agg(
        F.sum(estimators.balancing_weight(label, class_counts) * loss)
    ).first()[0]
    fit = LinearFit(
        n_movies=sum(class_counts.values()),
        n_positive=class_counts[1],
        weights=dict(zip(NUMERIC_FEATURES, weights)),
        intercept=model.intercept,
        objective=sum(w * w for w in weights) / 2 + linear.C * total_loss,
        iterations=iterations,
        converged=iterations < linear.MAX_ITERATIONS,
    )
    logger.info(
        "The %s fit %s after %d iterations",
        kind,
        "converged" if fit.converged else "was stopped",
        iterations,
    )
    return fit


def fit_numeric_logistic(movies: DataFrame) -> LinearFit | None:
    """Fit a class-balanced logistic regression for high engagement. Return None if either class is empty."""
    return _fit_linear_model(movies, "logistic")


def fit_numeric_svm(movies: DataFrame) -> LinearFit | None:
    """Fit a class-balanced linear SVM for high engagement. Return None if either class is empty."""
    return _fit_linear_model(movies, "svm")
