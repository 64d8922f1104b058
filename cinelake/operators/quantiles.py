"""Exact, linearly interpolated percentiles in bounded memory.

Spark's ``percentile`` collects every distinct value of a group in one task. This module avoids that
in two ways: :class:`RankSelector` handles a few very large series with repeated scans, and
:func:`percentiles_by_group` handles any number of groups of any size with a range-partitioned sort.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    posexplode,
    when,
)

from cinelake.operators.ranking import slice_by_range
from cinelake.sources.storage import checkpoint
from cinelake.sources.tables import create_local_dataframe

# The first scan uses logarithmic buckets about 1.6% wide, so the value range need not be known in advance.
_INITIAL_BUCKET_SQL = "floor(signum(value) * log1p(abs(double(value))) * 64)"
BUCKETS_PER_SPLIT = 2048


def bounding_ranks(n: int, quantile: float) -> tuple[int, ...]:
    """Return the one or two zero-based ranks needed to compute a percentile of ``n`` sorted values."""
    if n == 0:
        return ()
    rank, fraction = divmod((n - 1) * Fraction(str(quantile)), 1)
    return (rank, rank + 1) if fraction else (rank,)


def interpolate_percentile(
    value_at: Callable[[int], float], n: int, quantile: float
) -> float | None:
    """Interpolate a percentile of ``n`` sorted values, using ``value_at`` to look up values by rank."""
    if n == 0:
        return None
    rank, fraction = divmod((n - 1) * Fraction(str(quantile)), 1)
    low = value_at(rank)
    return (
        low + (value_at(rank + 1) - low) * float(fraction) if fraction else float(low)
    )


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket covering consecutive ranks of one series, with its minimum and maximum values."""

    series: int
    first_rank: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bucket if the bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def _build_buckets(
    series: int, first_rank: int, histogram: Iterable[Row]
) -> list[_Bucket]:
    buckets = []
    for low, high, size in sorted(row[-3:] for row in histogram):
        buckets.append(_Bucket(series, first_rank, size, low, high))
        first_rank += size
    return buckets


def _find_bucket(buckets: Sequence[_Bucket], rank: int) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]


class RankSelector:
    """Finds the values at given ranks of a few numeric series without sorting or shuffling them.

    The first scan builds a coarse histogram of each series. Each later scan splits only the buckets that
    contain a requested rank, until every rank is resolved. This takes two or three scans for a million rows
    and about four for a trillion. Only bucket statistics are shuffled, and heavy ties end the search early.
    The input must return the same values on every scan. Nulls and NaN count as missing.
    """

    def __init__(
        self,
        values: DataFrame,
        names: Sequence[Hashable],
        cells_per_split: int = BUCKETS_PER_SPLIT,
    ):
        """``values`` must have the columns ``series`` (an index into ``names``), ``value`` and ``repeats``."""
        self._values = values
        self._names = list(names)
        self._cells_per_split = cells_per_split
        self.n_missing = dict.fromkeys(names, 0)
        histograms = defaultdict(list)
        for row in self._count(
            values.selectExpr(
                "*", f"IF(isnan(value), NULL, {_INITIAL_BUCKET_SQL}) AS cell"
            ),
            "series",
        ):
            if row.cell is None:
                self.n_missing[self._names[row.series]] = row.size
            else:
                histograms[row.series].append(row)
        self._cells = {
            name: _build_buckets(series, 0, histograms[series])
            for series, name in enumerate(names)
        }
        self.n_values = {
            name: sum(bucket.size for bucket in buckets)
            for name, buckets in self._cells.items()
        }

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], **options
    ) -> RankSelector:
        """Create a selector with one series per column."""
        values = df.select(
            posexplode(array(*columns)).alias("series", "value"),
            lit(1).alias("repeats"),
        )
        return cls(values, columns, **options)

    @classmethod
    def of_groups(
        cls,
        df: DataFrame,
        group_col: str,
        groups: Sequence[str],
        value_col: str,
        count_col: str | None = None,
    ) -> RankSelector:
        """Create a selector with one series per listed group. ``count_col`` holds counts for pre-aggregated rows."""
        values = df.select(
            (array_position(lit(list(groups)), col(group_col)) - 1).alias("series"),
            col(value_col).alias("value"),
            (col(count_col) if count_col else lit(1)).alias("repeats"),
        )
        return cls(values.filter("series >= 0"), groups)

    def select(
        self, ranks: Mapping[Hashable, Iterable[int]]
    ) -> dict[Hashable, dict[int, float]]:
        """Return the values at the requested zero-based ranks of each named series."""
        resolved = {name: {} for name in ranks}
        pending = [
            (name, rank, self._cells[name])
            for name, requested in ranks.items()
            for rank in set(requested)
        ]
        for name, rank, _ in pending:
            if not 0 <= rank < self.n_values[name]:
                raise IndexError(
                    f"{name} has {self.n_values[name]} values, so no rank {rank}"
                )
        while pending:
            unresolved = []
            for name, rank, buckets in pending:
                bucket = _find_bucket(buckets, rank)
                value = bucket.value_at(rank)
                if value is None:
                    unresolved.append((name, rank, bucket))
                else:
                    resolved[name][rank] = value
            sub_buckets = (
                self._split({bucket for _, _, bucket in unresolved})
                if unresolved
                else {}
            )
            pending = [
                (name, rank, sub_buckets[bucket]) for name, rank, bucket in unresolved
            ]
        return resolved

    def percentiles(
        self, quantiles: Sequence[float]
    ) -> dict[Hashable, list[float | None]]:
        """Compute the given percentiles for every series. Percentiles of an empty series are None."""
        sizes = self.n_values.items()
        resolved = self.select(
            {
                name: [r for q in quantiles for r in bounding_ranks(n, q)]
                for name, n in sizes
            }
        )
        return {
            name: [interpolate_percentile(resolved[name].get, n, q) for q in quantiles]
            for name, n in sizes
        }

    def _split(self, buckets: Iterable[_Bucket]) -> dict[_Bucket, list[_Bucket]]:
        """Split the given buckets in one scan: small ones by distinct value, large ones into equal-width ranges."""
        parents = sorted(buckets, key=lambda b: (b.series, b.first_rank))
        value_type = dict(self._values.dtypes)["value"]
        bounds = create_local_dataframe(
            self._values.sparkSession,
            [
                (index, b.series, b.size, b.low, b.high)
                for index, b in enumerate(parents)
            ],
            f"parent int, series int, size bigint, low {value_type}, high {value_type}",
        )
        n_buckets = self._cells_per_split
        bucket_sql = f"IF(size <= {n_buckets}, value, floor((value - low) / (high - low) * {n_buckets}))"
        bucketed = (
            self._values.join(broadcast(bounds.coalesce(1)), "series")
            .filter("value >= low AND value <= high")
            .selectExpr("parent", f"{bucket_sql} AS cell", "value", "repeats")
        )
        histograms = defaultdict(list)
        for row in self._count(bucketed, "parent"):
            histograms[row[0]].append(row)
        return {
            b: _build_buckets(b.series, b.first_rank, histograms[index])
            for index, b in enumerate(parents)
        }

    @staticmethod
    def _count(values: DataFrame, group_col: str) -> list[Row]:
        agg_exprs = [
            expr(sql) for sql in ("min(value)", "max(value)", "sum(repeats) AS size")
        ]
        return values.groupBy(group_col, "cell").agg(*agg_exprs).collect()


def percentiles_by_group(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    **totals: Column,
) -> DataFrame:
    """Return one row per non-null group, with its ``totals`` and one column per named quantile.

    Distinct values are counted and range-partitioned, which spreads a large group over many slices. A
    value's ranks come from its running count within its slice plus the sizes of the group's earlier slices.
    Quantiles are null for a group with no values. ``totals`` are counts or sums over all rows of the
    group and are computed in the same pass.
    """
    subtotals = [total.alias(name) for name, total in totals.items()]
    counts = (
        df.dropna(subset=[group_col])
        .groupBy(group_col, value_col)
        .agg(count(value_col).alias("_repeats"), *subtotals)
    )
    sliced = checkpoint(slice_by_range(counts, [group_col, value_col]))
    group_window = Window.partitionBy(group_col)
    slice_offsets = (
        sliced.groupBy(group_col, "_slice")
        .agg(F.sum("_repeats").alias("_size"))
        .select(
            group_col,
            "_slice",
            (F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")).alias(
                "_before"
            ),
            F.sum("_size").over(group_window).alias("_n"),
        )
    )
    running_count = F.sum("_repeats").over(
        Window.partitionBy(group_col, "_slice").orderBy(value_col)
    )
    ranked = sliced.join(slice_offsets, [group_col, "_slice"]).withColumn(
        "_end", col("_before") + running_count
    )

    def percentile(quantile: float):
        position = (col("_n") - 1) * quantile
        low = F.min(when(col("_end") > floor(position), col(value_col)))
        high = F.min(when(col("_end") > ceil(position), col(value_col)))
        return low + (high - low) * (position - floor(position))

    quantile_exprs = [
        percentile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return (
        ranked.groupBy(group_col, "_n")
        .agg(*(F.sum(name).alias(name) for name in totals), *quantile_exprs)
        .drop("_n")
    )
