"""Rule-based baselines for evaluating the trained classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    isnotnull,
    min_by,
    struct,
    when,
)

from cinelake.catalog import TIER_LABELS
from cinelake.functions.numeric import zero_if_null
from cinelake.models.features import NUMERIC_FEATURES
from cinelake.models.targets import label_list, with_genre_labels
from cinelake.operators import metrics
from cinelake.operators.joins import lookup_join
from cinelake.plans.gold import gold_column, gold_view
from cinelake.plans.serving import join_memberships
from cinelake.plans.statistics import measure_catalog
from cinelake.sources.storage import checkpoint
from cinelake.sources.tables import with_null_row


def popularity_rule_metrics(movies: DataFrame) -> DataFrame:
    """Return one row of binary classification metrics for high popularity as a predictor of high engagement."""
    statistics = measure_catalog(movies, [], high_marks=["vote_count", "popularity"])
    labelled = movies.withColumns(
        {
            "label": statistics.is_high("vote_count"),
            "rule": statistics.is_high("popularity"),
        }
    )
    return metrics.binary_metrics(labelled, "label", "rule")


def single_feature_aucs(movies: DataFrame) -> DataFrame:
    """Compute the exact ROC-AUC of each numeric feature as the sole predictor of high engagement, with nulls as 0."""
    statistics = measure_catalog(movies, NUMERIC_FEATURES, high_marks=["vote_count"])
    scores = [
        zero_if_null(gold_column(name, statistics)).alias(name)
        for name in NUMERIC_FEATURES
    ]
    labelled = with_null_row(
        movies.select(statistics.is_high("vote_count").alias("label"), *scores)
    )
    return metrics.roc_auc(
        labelled.unpivot("label", None, "feature", "score"), "label", "score", "feature"
    )


def popularity_auc_by_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Estimate the per-genre ROC-AUC of uncapped popularity as a predictor of high engagement."""
    label = measure_catalog(movies, [], high_marks=["vote_count"]).is_high("vote_count")
    scored = movies.select(
        "id", label.alias("label"), zero_if_null(col("popularity")).alias("score")
    )
    genre_scores = join_memberships(genres, "genre_name", scored).withColumnRenamed(
        "genre_name", "genre"
    )
    return metrics.sketch_roc_auc(genre_scores, "label", "score", "genre")


def budget_rule_confusion(movies: DataFrame) -> DataFrame:
    """Compute the confusion matrix for predicting that a movie's revenue tier equals its budget tier."""
    tiers = gold_view(movies, "revenue_tier_code", "budget_tier_code")
    return metrics.confusion_matrix(
        tiers, "revenue_tier_code", "budget_tier_code", len(TIER_LABELS)
    )


def keyword_rule_predictions(
    movies: DataFrame, genres: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return ``id, genres, predicted_genres``, where each keyword predicts the genre it co-occurs with most often."""
    labelled = checkpoint(with_genre_labels(movies.select("id"), genres))
    movie_keywords = checkpoint(join_memberships(keywords, "keyword_id", labelled))
    keyword_votes = checkpoint(
        movie_keywords.select("keyword_id", explode_outer("genres").alias("genre"))
        .groupBy("keyword_id", "genre")
        .count()
        .groupBy("keyword_id")
        .agg(
            min_by(
                "genre", when(isnotnull("genre"), struct(-col("count"), "genre"))
            ).alias("vote"),
            F.sum("count").alias("n_uses"),
        )
    )
    movie_votes = lookup_join(
        movie_keywords.drop("genres"), keyword_votes, "keyword_id", frequency="n_uses"
    )
    predictions = movie_votes.groupBy("id").agg(collect_set("vote").alias("votes"))
    joined = labelled.join(predictions, "id", "left")
    return joined.select(
        "id", "genres", label_list(col("votes")).alias("predicted_genres")
    )


def keyword_rule_f1(
    movies: DataFrame, genres: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Compute the keyword baseline's F1 per genre (scope 'class') and across all genres ('macro', 'micro')."""
    predictions = keyword_rule_predictions(movies, genres, keywords)
    label_metrics = checkpoint(
        metrics.per_label_metrics(predictions, "genres", "predicted_genres")
    )
    per_class = label_metrics.selectExpr(
        "'class' AS scope", "label AS genre", "tp", "fp", "fn", "f1"
    )
    averages = metrics.overall_f1(label_metrics).selectExpr(
        "'' AS genre",
        "tp",
        "fp",
        "fn",
        "stack(2, 'macro', macro_f1, 'micro', micro_f1) AS (scope, f1)",
    )
    return per_class.unionByName(averages)
