"""Queries that train, evaluate and apply the classifiers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cinelake.catalog import GENRES
from cinelake.models import engagement, features, genre, readable, revenue_tier, scoring
from cinelake.models.dataset import TrainingSet, prepare_training_set, silver_examples
from cinelake.operators.sampling import TEST
from cinelake.plans.workflow import refresh_and_retrain
from cinelake.queries.features import load_text_tables, scaled_numeric_features
from cinelake.sources.storage import checkpoint, create_temp_dir
from cinelake.sources.tables import (
    load,
    create_temp_table_folder,
    create_local_dataframe,
)


def _training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return prepare_training_set(silver_examples(*load_text_tables(spark, data_dir)))


def train_engagement_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, compare and save the three engagement models; return each model's score for every movie."""
    return engagement.train_engagement(
        _training_set(spark, data_dir), create_temp_dir(spark, "engagement")
    ).predictions


def engagement_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return test-set metrics for the three engagement models."""
    dataset = _training_set(spark, data_dir)
    test_predictions = checkpoint(
        engagement.predict(
            engagement.fit_models(dataset), dataset.rows.filter(col("split") == TEST)
        )
    )
    return create_temp_table_folder(spark, "engagement").write(
        "comparison", engagement.compare(test_predictions, dataset)
    )


def engagement_svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's SVM margin and calibrated probability of high engagement."""
    dataset = _training_set(spark, data_dir)
    (svm,) = engagement.fit_models(
        dataset, (engagement.LINEAR_SVM,), calibrate=True
    ).values()
    return engagement.svm_probabilities(svm, dataset.rows)


def score_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the logistic engagement model, then write scores for landed movies not yet in the catalog."""
    dataset = _training_set(spark, data_dir)
    output = create_temp_table_folder(spark, "engagement")
    engagement.save_models(
        engagement.fit_models(dataset, (engagement.LOGISTIC_REGRESSION,)),
        dataset,
        output.path,
    )
    raw_files = load(spark, data_dir, "raw_movie_files")
    known_movies = load(spark, data_dir, "movies")
    scores = scoring.score_new_files(raw_files, known_movies, output.path)
    return output.write(
        "new_movie_scores", scores.withColumnRenamed("score", "probability")
    )


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload all five classifiers; write each landed movie's predicted engagement, genres and revenue tier."""
    output = create_temp_table_folder(spark, "models")
    scoring.save_all_models(_training_set(spark, data_dir), output.path)
    return output.write(
        "predictions",
        scoring.score_all(load(spark, data_dir, "raw_movie_files"), output.path),
    )


def engagement_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic coefficients and odds ratios for engagement on standardised runtime, popularity and release year."""
    fit = readable.fit_numeric_logistic(load(spark, data_dir, "movies"))
    coefficients = {**fit.weights, "intercept": fit.intercept} if fit else {}
    rows = [(term, value, math.exp(value)) for term, value in coefficients.items()]
    return create_local_dataframe(
        spark, rows, "term string, coefficient double, odds_ratio double"
    )


def engagement_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights and objective value of a linear SVM for engagement on runtime, popularity and release year."""
    fit = readable.fit_numeric_svm(load(spark, data_dir, "movies"))
    rows = (
        [
            (
                fit.n_movies,
                fit.n_positive,
                *fit.weights.values(),
                fit.intercept,
                fit.objective,
            )
        ]
        if fit
        else []
    )
    schema = (
        "n_movies bigint, n_positive bigint, w_runtime double, w_popularity double, w_release_year double, "
        "intercept double, objective double"
    )
    return create_local_dataframe(spark, rows, schema)


def train_genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the genre classifier; return every movie's actual and predicted genres."""
    return genre.train_genres(
        _training_set(spark, data_dir), create_temp_dir(spark, "genres")
    ).predictions


def genre_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre classifier's per-genre, macro and micro F1 scores on the test set."""
    dataset = _training_set(spark, data_dir)
    return genre.evaluate(
        genre.predict(genre.GenreClassifier.fit(dataset), dataset), dataset.n_test
    )


def genre_fill_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest genres for unclassified movies, excluding genre names from the classifier's text features."""
    examples = silver_examples(*load_text_tables(spark, data_dir), genres_in_text=False)
    return genre.suggest_genres(examples, create_temp_dir(spark, "genre-suggestions"))


def genre_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-genre coefficients for each term in the full vocabulary and each numeric feature."""
    (movies, bridges), output = load_text_tables(
        spark, data_dir
    ), create_temp_table_folder(spark, "genre-coefficients")
    vectors = features.sparse_vectors(
        movies, bridges, scaled_numeric_features(spark, data_dir), output
    )
    return output.write(
        "coefficients",
        genre.explain_genres(vectors, output.read("vocabulary"), bridges[GENRES.table]),
    )


def train_revenue_tier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the revenue tier random forest; return every movie's actual and predicted tier."""
    dataset = _training_set(spark, data_dir)
    return revenue_tier.train_revenue_tiers(
        dataset, create_temp_dir(spark, "revenue-tiers")
    ).predictions


def revenue_tier_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's test-set confusion matrix, with accuracy and weighted precision, recall and F1."""
    dataset = _training_set(spark, data_dir)
    predictions = revenue_tier.predict(
        revenue_tier.fit_tier_forest(dataset), dataset.rows
    )
    return revenue_tier.with_weighted_scores(
        checkpoint(revenue_tier.held_out_confusion(predictions))
    )


def revenue_tier_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return test-set precision, recall and F1 per revenue tier, with macro and weighted averages."""
    dataset = _training_set(spark, data_dir)
    predictions = revenue_tier.predict(
        revenue_tier.fit_tier_forest(dataset), dataset.rows
    )
    return create_temp_table_folder(spark, "revenue-tiers").write(
        "class_report", revenue_tier.tier_class_report(predictions)
    )


def catalog_refresh_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the backlog, rebuild the catalog and retrain every classifier; return each stage's metrics."""
    table_names = (
        "discover_listings",
        "detail_responses",
        "raw_movie_files",
        "language_names",
    )
    metrics_by_stage = refresh_and_retrain(
        *(load(spark, data_dir, name) for name in table_names),
        create_temp_dir(spark, "refresh"),
    )
    rows = [
        (stage_no, stage, metric, None if value is None else float(value))
        for stage_no, (stage, metrics) in enumerate(metrics_by_stage.items(), start=1)
        for metric, value in metrics.items()
    ]
    return create_local_dataframe(
        spark, rows, "stage_no int, stage string, figure string, value double"
    )
