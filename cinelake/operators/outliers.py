"""Outlier detection and capping using Tukey fences (the IQR rule)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
)

from cinelake.functions.numeric import clip, double
from cinelake.sources.tables import create_local_dataframe

FENCE_FACTOR = 1.5

# Limits the relative rank error of approximate quantiles to 0.01%.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class Quartiles:
    """A column's non-null count and quartiles. The quartiles are None if the count is 0."""

    n: int
    q1: float | None
    q3: float | None
    factor: float = FENCE_FACTOR

    @property
    def fences(self) -> tuple[float, float]:
        margin = self.factor * (self.q3 - self.q1)
        return self.q1 - margin, self.q3 + margin

    @property
    def caps(self) -> tuple[float, float] | None:
        """The fences, or None if there are no values or the IQR is 0, where capping would make the column constant."""
        return self.fences if self.n and self.q3 > self.q1 else None

    def cap(self, value: Column) -> Column:
        return clip(value, *self.caps) if self.caps else value

    def cap_number(self, value: float) -> float:
        return min(max(value, self.caps[0]), self.caps[1]) if self.caps else value


def sketch_percentiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> dict[str, tuple[int, list[float]]]:
    """Compute each column's non-null count and approximate percentiles (empty if it has no values) in one scan."""
    sketches = [
        struct(count(name), percentile_approx(name, list(quantiles), SKETCH_ACCURACY))
        for name in columns
    ]
    return {
        name: (n, estimates or [])
        for name, (n, estimates) in zip(columns, df.agg(*sketches).first())
    }


def sketch_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    sketches = sketch_percentiles(df, columns, (0.25, 0.75))
    return {
        name: Quartiles(n, *(estimates or (None, None)))
        for name, (n, estimates) in sketches.items()
    }


def bounds_table(spark: SparkSession, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return one row per column with its quartiles and capping bounds. Uncapped columns have null bounds."""
    rows = [
        (name, q.n, q.q1, q.q3, *(q.caps or (None, None)))
        for name, q in quartiles.items()
    ]
    schema = "column_name string, n bigint, q1 double, q3 double, lower_bound double, upper_bound double"
    return create_local_dataframe(spark, rows, schema)


def capping_report(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return :func:`bounds_table` with the number of values below and above the bounds before capping."""

    def count_outliers(name: str) -> Column:
        lower, upper = quartiles[name].caps or (None, None)
        return struct(
            lit(name).alias("column_name"),
            count_if(col(name) < double(lower)).alias("n_below"),
            count_if(col(name) > double(upper)).alias("n_above"),
        )

    counts = df.agg(array(*map(count_outliers, quartiles)).alias("counts")).select(
        inline("counts")
    )
    return bounds_table(df.sparkSession, quartiles).join(counts, "column_name")
