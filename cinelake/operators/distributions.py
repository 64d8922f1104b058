"""Summary statistics for histograms, density curves, box plots and correlation heat maps."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cinelake.functions.numeric import clip, zero_if_null
from cinelake.operators.outliers import Quartiles
from cinelake.operators.quantiles import RankSelector
from cinelake.sources.tables import create_local_dataframe

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200

# Values within this fraction of a bin width below an edge count as on the edge, to absorb floating-point error.
_EDGE_TOLERANCE = 1e-9

# Beyond this many bandwidths the Gaussian kernel underflows to exactly 0, so truncating it adds no error.
_KERNEL_CUTOFF = 39

# This cell width and number of terms keep the relative error of the kernel's series expansion below 1e-11.
_CELLS_PER_BANDWIDTH = 32
_SERIES_TERMS = 12

# Statistics per column pair: means, centred sums of squares and cross products, minima and maxima.
_MOMENTS = ("x", "y", "xx", "yy", "xy", "min_x", "max_x", "min_y", "max_y")


def _values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_no, value)`` rows, dropping nulls."""
    value_array = array(*columns).cast("array<double>")
    return rows.select(posexplode(value_array).alias("column_no", "value")).filter(
        "value IS NOT NULL"
    )


def _literal_at_index(
    literals: Sequence, index: Column | str, sql_type: str = "double"
) -> Column:
    """Look up a value in a short list of literals by each row's zero-based ``index``."""
    return get(lit(list(literals)).cast(f"array<{sql_type}>"), index)


def _build_index_grid(
    rows: DataFrame, column_indices: Sequence[int], index_col: str, size: int
) -> DataFrame:
    """Build ``size`` indexed rows per column, so that indices without data still appear in the output."""
    grid = [(column_no, index) for column_no in column_indices for index in range(size)]
    return create_local_dataframe(
        rows.sparkSession, grid, f"column_no int, {index_col} int"
    ).coalesce(1)


def histograms(
    rows: DataFrame, columns: Sequence[str], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum; the last bin is right-inclusive.

    A constant column uses a range of width 1 centred on its value. A column with no non-null values produces no rows.
    """
    lows, widths = [], []
    for low, high in rows.agg(
        *[struct(F.min(name), F.max(name)) for name in columns]
    ).first():
        if low is not None and low == high:
            low, high = low - 0.5, high + 0.5
        lows.append(low)
        widths.append(None if low is None else (high - low) / n_bins)
    low = _literal_at_index(lows, "column_no")
    width = _literal_at_index(widths, "column_no")

    bin_no = least(
        floor(try_divide(col("value") - low, width) + _EDGE_TOLERANCE), lit(n_bins - 1)
    )
    binned = _values(rows, columns).select(
        "column_no", bin_no.cast("int").alias("bin_no"), lit(1).alias("n")
    )
    non_empty_indices = [i for i, value in enumerate(lows) if value is not None]
    all_bins = _build_index_grid(rows, non_empty_indices, "bin_no", n_bins).withColumn(
        "n", lit(0)
    )
    bin_low = low + col("bin_no") * width
    return (
        binned.unionByName(all_bins)
        .groupBy("column_no", "bin_no")
        .agg(F.sum("n").alias("n"))
        .select(
            _literal_at_index(columns, "column_no", "string").alias("column_name"),
            "bin_no",
            bin_low.alias("bin_low"),
            (bin_low + width).alias("bin_high"),
            "n",
        )
    )


def density_curves(
    rows: DataFrame,
    columns: Sequence[str],
    n_points: int = DENSITY_POINTS,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth, on a uniform grid over each column's range.

    ``scaled_count`` is the density scaled to overlay a histogram with ``n_bins`` bins. A column with
    fewer than two distinct values produces no rows.

    Uses all values without joining them to the grid. As in the fast Gauss transform (Greengard and
    Strain, 1991), a value at offset ``d`` from the centre of a narrow cell has the kernel
    ``exp(-z^2 / 2) * exp(-d^2 / 2) * sum((z * d)^k / k!)`` at distance ``z`` from that centre. A single
    scan therefore aggregates a few moments of ``d`` per cell, and the grid is evaluated from those moments.
    """
    summaries = [
        struct(count(name), F.min(name), F.max(name), stddev_samp(name))
        for name in columns
    ]
    counts, lows, highs, stddevs = zip(*rows.agg(*summaries).first())
    non_constant_indices = [i for i in range(len(columns)) if lows[i] != highs[i]]
    bandwidths = [
        stddevs[i] * counts[i] ** -0.2 if i in non_constant_indices else None
        for i in range(len(columns))
    ]
    n, low, high, bandwidth = (
        _literal_at_index(values, "column_no")
        for values in (counts, lows, highs, bandwidths)
    )

    x = low + col("point_no") * (high - low) / (n_points - 1)

    moments = [
        f"sum(damping{' * d' * k}) / {math.factorial(k)} AS m{k}"
        for k in range(_SERIES_TERMS)
    ]
    cell_moments = (
        _values(rows, columns)
        .filter(col("column_no").isin(non_constant_indices))
        .select("column_no", ((col("value") - low) / bandwidth).alias("u"))
        .withColumn(
            "centre",
            expr(
                f"(floor(u * {_CELLS_PER_BANDWIDTH}) + 0.5D) / {_CELLS_PER_BANDWIDTH}"
            ),
        )
        .selectExpr(
            "column_no", "centre", "u - centre AS d", "exp(d * d / -2) AS damping"
        )
        .groupBy("column_no", "centre")
        .agg(*map(expr, moments))
    )

    def get_grid_index(offset_in_bandwidths: int) -> Column:
        position = (
            (col("centre") + offset_in_bandwidths)
            * bandwidth
            / (high - low)
            * (n_points - 1)
        )
        return clip(position, 0, n_points - 1).cast("int")

    series = reduce(
        lambda acc, k: f"m{k} + z * ({acc})", reversed(range(_SERIES_TERMS)), "0"
    )
    contributions = (
        cell_moments.withColumn(
            "point_no",
            explode(
                sequence(
                    get_grid_index(-_KERNEL_CUTOFF), get_grid_index(_KERNEL_CUTOFF)
                )
            ),
        )
        .withColumn("z", (x - low) / bandwidth - col("centre"))
        .selectExpr("column_no", "point_no", f"exp(z * z / -2) * ({series}) AS mass")
    )
    all_points = _build_index_grid(
        rows, non_constant_indices, "point_no", n_points
    ).withColumn("mass", lit(0.0))
    density = col("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        contributions.unionByName(all_points)
        .groupBy("column_no", "point_no")
        .agg(F.sum("mass").alias("mass"))
        .select(
            _literal_at_index(columns, "column_no", "string").alias("column_name"),
            "point_no",
            x.alias("x"),
            density.alias("density"),
            (density * n * (high - low) / n_bins).alias("scaled_count"),
        )
    )


def centers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count, mean and exact median of each column."""
    medians = RankSelector.of_columns(rows, columns).percentiles([0.5])
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            avg(name).alias("mean"),
            lit(medians[name][0]).cast("double").alias("median"),
        )
        for name in columns
    ]
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def box_statistics(
    rows: DataFrame,
    group_col: str,
    groups: Sequence[str],
    value_col: str,
    repeats: str | None = None,
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each group in ``groups`` that has values.

    Whiskers end at the most extreme values within the fences. Groups may be of any size, since
    only counts are shuffled. ``repeats`` names the count column if the rows are pre-aggregated.
    """
    selector = RankSelector.of_groups(rows, group_col, groups, value_col, repeats)
    group_stats = []
    for name, (q1, median, q3) in selector.percentiles([0.25, 0.5, 0.75]).items():
        if n := selector.n_values[name]:
            group_stats.append((name, n, q1, median, q3, *Quartiles(n, q1, q3).fences))
    schema = f"{group_col} string, n bigint, q1 double, median double, q3 double, _low double, _high double"
    observations = rows.select(
        group_col, value_col, (col(repeats) if repeats else lit(1)).alias("_repeats")
    )
    is_inlier = col(value_col).between(col("_low"), col("_high"))
    return (
        observations.join(
            broadcast(create_local_dataframe(rows.sparkSession, group_stats, schema)),
            group_col,
        )
        .groupBy(group_col, "n", "q1", "median", "q3")
        .agg(
            F.min(when(is_inlier, col(value_col))).alias("whisker_low"),
            F.max(when(is_inlier, col(value_col))).alias("whisker_high"),
            F.sum(when(~is_inlier, col("_repeats")).otherwise(0)).alias("n_outliers"),
        )
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the row count and ``_MOMENTS`` per batch and column pair, over rows where both columns are non-null."""
    for batch in batches:
        values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        valid_masks = [
            column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns
        ]
        moments = []
        for a, b in combinations_with_replacement(range(batch.num_columns), 2):
            valid_indices = (valid_masks[a] & valid_masks[b]).nonzero()[0]
            if len(valid_indices):
                x = values[a][valid_indices]
                y = values[b][valid_indices]
                dx, dy = x - x.mean(), y - y.mean()
                extrema = x.min(), x.max(), y.min(), y.max()
                moments.append(
                    (
                        a,
                        b,
                        len(valid_indices),
                        x.mean(),
                        y.mean(),
                        dx @ dx,
                        dy @ dy,
                        dx @ dy,
                        *extrema,
                    )
                )
        if moments:
            yield pa.record_batch(
                list(map(pa.array, zip(*moments))), ["a", "b", "n", *_MOMENTS]
            )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in a single scan, over rows where both columns are non-null.

    Each batch is reduced to moments centred on its own means, so large offsets cause no loss of precision.
    The correlation is null if either column is constant on those rows. The upper triangle is computed
    and then mirrored, so the matrix is exactly symmetric.
    """
    numeric_rows = rows.select(*[col(name).cast("double") for name in columns])
    moments = numeric_rows.mapInArrow(
        _pair_moments, f"a long, b long, n long, {' double, '.join(_MOMENTS)} double"
    )
    window = Window.partitionBy("a", "b")
    n = col("n")
    mean_deltas = {
        f"d{var}": col(var) - F.sum(n * col(var)).over(window) / F.sum(n).over(window)
        for var in "xy"
    }

    def merge_comoments(left: str, right: str) -> Column:
        return F.sum(col(left + right) + n * col(f"d{left}") * col(f"d{right}"))

    all_pairs = (
        _build_index_grid(rows, range(len(columns)), "b", len(columns))
        .toDF("a", "b")
        .filter("a <= b")
    )
    both_non_constant = (F.min("min_x") < F.max("max_x")) & (
        F.min("min_y") < F.max("max_y")
    )
    pearson = try_divide(
        merge_comoments("x", "y"),
        sqrt(merge_comoments("x", "x")) * sqrt(merge_comoments("y", "y")),
    )
    upper_triangle = (
        moments.unionByName(all_pairs, allowMissingColumns=True)
        .withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            zero_if_null(F.sum(n)).alias("n_pairs"),
            when(both_non_constant, pearson).alias("correlation"),
        )
    )
    symmetric_pairs = array_distinct(array(array("a", "b"), array("b", "a"))).cast(
        "array<array<int>>"
    )
    return upper_triangle.withColumn("cell", explode(symmetric_pairs)).select(
        _literal_at_index(columns, col("cell")[0], "string").alias("column_a"),
        _literal_at_index(columns, col("cell")[1], "string").alias("column_b"),
        "n_pairs",
        clip(col("correlation"), -1.0, 1.0).alias("correlation"),
    )
