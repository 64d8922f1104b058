import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cinelake.operators import metrics
from tests.support import pairwise_auc, collect_sorted_tuples


@pytest.fixture(scope="module")
def scored():
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {"g": rng.choice(["smooth", "smooth", "tied", "one class"], 12_000)}
    )
    pdf["label"] = np.where(pdf.g == "one class", 1, rng.random(len(pdf)) < 0.3).astype(
        int
    )
    noisy_scores = pdf.label + rng.normal(size=len(pdf))
    pdf["score"] = np.where(pdf.g == "tied", np.floor(noisy_scores), noisy_scores)
    return pdf


@pytest.mark.parametrize(
    ("method", "tolerance"), [(metrics.roc_auc, 1e-12), (metrics.sketch_roc_auc, 0.002)]
)
def test_auc_matches_pairwise_reference(
    spark, like_a_cluster, scored, method, tolerance
):
    actual = {
        row.g: row
        for row in method(
            spark.createDataFrame(scored), "label", "score", "g"
        ).collect()
    }
    for name, group in scored.groupby("g"):
        assert (actual[name].n_positive, actual[name].n_negative) == (
            group.label.sum(),
            (1 - group.label).sum(),
        )
        assert actual[name].roc_auc == pytest.approx(
            pairwise_auc(group.label, group.score), abs=tolerance
        )


def test_precision_recall_and_f1_are_zero_without_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (0, 0), (0, 0)], "y int, p int")
    assert collect_sorted_tuples(metrics.binary_metrics(df, "y", "p")) == [
        (0, 0, 1, 3, 0.75, 0, 0, 0)
    ]


def test_class_report_includes_predicted_classes_with_zero_support(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 3)], "y int, p int")
    confusion_df = metrics.confusion_matrix(df, "y", "p", 5)
    assert confusion_df.count() == 25
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(metrics.class_report(confusion_df))
    } == {
        "0": pytest.approx((3, 1, 2 / 3, 0.8, 0.6)),
        "1": pytest.approx((2, 0.5, 0.5, 0.5, 0.6)),
        "3": pytest.approx((0, 0, 0, 0, 0.6)),
        "macro": pytest.approx((5, 0.5, 7 / 18, 1.3 / 3, 0.6)),
        "weighted": pytest.approx((5, 0.8, 0.6, 0.68, 0.6)),
    }


def test_label_without_evaluated_rows_counts_as_zero_in_macro_f1(spark):
    df = spark.createDataFrame(
        [(["a", "b"], ["a"], True), ([], ["a"], True), (["c"], ["c"], False)],
        "y array<string>, p array<string>, tested boolean",
    )
    label_metrics_df = metrics.per_label_metrics(df, "y", "p", evaluated=col("tested"))
    assert collect_sorted_tuples(label_metrics_df) == [
        ("a", 1, 1, 1, 0, 2 / 3),
        ("b", 1, 0, 0, 1, 0),
        ("c", 1, 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(metrics.overall_f1(label_metrics_df)) == [
        pytest.approx((1, 1, 1, 2 / 9, 0.5))
    ]
