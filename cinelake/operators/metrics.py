"""Classification metrics computed as aggregations. A metric with a zero denominator is 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from cinelake.functions.numeric import ratio_or_zero, sql_number, zero_if_null
from cinelake.operators.outliers import SKETCH_ACCURACY
from cinelake.operators.ranking import slice_by_range
from cinelake.sources.storage import checkpoint

# Number of evenly spaced quantiles used to approximate each class's score distribution.
_AUC_SKETCH_POINTS = 1000


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def _precision_recall_f1() -> dict[str, Column]:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
    }


def binary_metrics(
    rows: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for 0/1 predictions."""
    actual = col(label) == 1
    predicted = col(prediction) == 1
    counts = rows.groupBy(*group_cols).agg(
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(~actual & ~predicted).alias("tn"),
    )
    accuracy = ratio_or_zero(expr("tp + tn"), expr("tp + fp + fn + tn"))
    return counts.withColumns({"accuracy": accuracy, **_precision_recall_f1()})


def _merge_score_ranges(
    ranges: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Merge consecutive score ranges, where each range's positives outrank all negatives in lower ranges.

    ``wins`` counts the (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. It is a double because the number of pairs can overflow a 64-bit integer.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = zero_if_null(F.sum("n_negative").over(preceding_window)).cast(
        "double"
    )
    return (
        ranges.withColumn("wins", col("wins") + col("n_positive") * negatives_below)
        .groupBy(*group_cols)
        .agg(
            *[F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")]
        )
    )


def _count_per_score(
    rows: DataFrame, group_cols: Sequence[str], label: str, score: str
) -> DataFrame:
    return (
        rows.groupBy(*group_cols, score)
        .agg(
            count_if(col(label) == 1).alias("n_positive"),
            count_if(col(label) == 0).alias("n_negative"),
        )
        .withColumn("wins", col("n_positive") * 0.5 * col("n_negative"))
    )


def _auc_from_counts() -> Column:
    return try_divide(col("wins"), col("n_positive").cast("double") * col("n_negative"))


def roc_auc(rows: DataFrame, label: str, score: str, group: str) -> DataFrame:
    """Compute the exact ROC-AUC per group, or null if a class is missing. Ties count as half.

    Distinct scores are range-partitioned into slices that are ranked independently and then merged,
    so no task sorts a whole group.
    """
    sliced = slice_by_range(
        _count_per_score(rows, [group], label, score), [group, score]
    )
    per_slice = _merge_score_ranges(sliced, [group, "_slice"], score)
    totals = _merge_score_ranges(per_slice, [group], "_slice")
    return totals.select(
        group, "n_positive", "n_negative", _auc_from_counts().alias("roc_auc")
    )


def sketch_roc_auc(rows: DataFrame, label: str, score: str, group: str) -> DataFrame:
    """Compute exact class sizes and approximate ROC-AUC (within 0.002) per group, shuffling only sketches.

    Each class's scores are replaced by evenly spaced quantiles. This shifts each of the two CDFs,
    and therefore the AUC, by at most half a quantile step plus the sketch's rank error.
    """
    quantiles_sql = ", ".join(
        sql_number((step + 0.5) / _AUC_SKETCH_POINTS)
        for step in range(_AUC_SKETCH_POINTS)
    )
    sketches = rows.groupBy(group, label).agg(
        count(lit(1)).alias("_size"),
        percentile_approx(
            score, expr(f"array({quantiles_sql})"), SKETCH_ACCURACY
        ).alias("_points"),
    )

    def class_size(value: int) -> Column:
        return F.sum(when(col(label) == value, col("_size")).otherwise(0)).over(
            Window.partitionBy(group)
        )

    with_class_sizes = sketches.withColumns(
        {"_positives": class_size(1), "_negatives": class_size(0)}
    )
    group_cols = [group, "_positives", "_negatives"]
    points = with_class_sizes.select(
        *group_cols, label, explode("_points").alias(score)
    )
    return _merge_score_ranges(
        _count_per_score(points, group_cols, label, score), group_cols, score
    ).select(
        group,
        col("_positives").alias("n_positive"),
        col("_negatives").alias("n_negative"),
        _auc_from_counts().alias("roc_auc"),
    )


def confusion_matrix(
    rows: DataFrame, actual: str, predicted: str, n_classes: int
) -> DataFrame:
    """Return ``actual, predicted, n`` for every pair of classes from 0 to ``n_classes - 1``, including zero counts."""
    all_cells = rows.sparkSession.range(
        n_classes * n_classes, numPartitions=1
    ).selectExpr(
        f"int(id DIV {n_classes}) AS actual",
        f"int(id % {n_classes}) AS predicted",
        "0 AS n",
    )
    predictions = rows.select(
        col(actual).alias("actual"),
        col(predicted).alias("predicted"),
        lit(1).alias("n"),
    )
    return (
        predictions.unionByName(all_cells)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def class_report(confusion: DataFrame) -> DataFrame:
    """Compute support, precision, recall and F1 per observed class, plus macro and weighted averages.

    ``label`` is the class, 'macro' (unweighted mean) or 'weighted' (support-weighted mean). Every row
    also includes the overall accuracy. The input is the small DataFrame from :func:`confusion_matrix`.
    """
    is_actual = col("class") == col("actual")
    is_predicted = col("class") == col("predicted")

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    metrics = _precision_recall_f1()
    per_class = checkpoint(
        confusion.filter("n > 0")
        .withColumn("class", explode(array_distinct(array("actual", "predicted"))))
        .groupBy(col("class").cast("string").alias("label"))
        .agg(
            sum_counts_if(is_actual).alias("support"),
            sum_counts_if(is_actual & is_predicted).alias("tp"),
            sum_counts_if(~is_actual).alias("fp"),
            sum_counts_if(~is_predicted).alias("fn"),
        )
        .withColumns(metrics)
    )

    def average_metrics(label: str, weight: Column) -> DataFrame:
        means = [
            ratio_or_zero(F.sum(col(name) * weight), F.sum(weight)).alias(name)
            for name in metrics
        ]
        return per_class.agg(
            lit(label).alias("label"),
            zero_if_null(F.sum("support")).alias("support"),
            *means,
        )

    accuracy = per_class.agg(ratio_or_zero(F.sum("tp"), F.sum("support"))).scalar()
    return (
        per_class.select("label", "support", *metrics)
        .unionByName(average_metrics("macro", lit(1)))
        .unionByName(average_metrics("weighted", col("support")))
        .withColumn("accuracy", accuracy)
    )


def per_label_metrics(
    rows: DataFrame, actual: str, predicted: str, evaluated: Column | None = None
) -> DataFrame:
    """Return ``label, n_actual, tp, fp, fn, f1`` for each label of a multi-label task.

    ``actual`` and ``predicted`` name array columns of labels. ``n_actual`` counts all rows with the label.
    The confusion counts include only rows where ``evaluated`` is true, so a label with no such rows has an F1 of 0.
    """
    exploded = rows.select(
        actual,
        predicted,
        (lit(True) if evaluated is None else evaluated).alias("_evaluated"),
        explode(array_union(actual, predicted)).alias("label"),
    )
    is_actual = array_contains(actual, col("label"))
    is_predicted = array_contains(predicted, col("label"))
    counts = exploded.groupBy("label").agg(
        count_if(is_actual).alias("n_actual"),
        count_if(col("_evaluated") & is_actual & is_predicted).alias("tp"),
        count_if(col("_evaluated") & ~is_actual).alias("fp"),
        count_if(col("_evaluated") & ~is_predicted).alias("fn"),
    )
    return counts.withColumn("f1", f1_score(col("tp"), col("fp"), col("fn")))


def overall_f1(label_metrics: DataFrame) -> DataFrame:
    """Aggregate :func:`per_label_metrics` into one row with total ``tp, fp, fn``, ``macro_f1`` and ``micro_f1``."""
    sums = [zero_if_null(F.sum(name)).alias(name) for name in ("tp", "fp", "fn")]
    totals = label_metrics.agg(*sums, zero_if_null(avg("f1")).alias("macro_f1"))
    return totals.withColumn("micro_f1", f1_score(col("tp"), col("fp"), col("fn")))
