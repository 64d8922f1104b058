"""Numeric expressions for gold columns and metrics. Nulls propagate unless stated otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, log10, pmod, try_divide, when

LOG_BINS_PER_DECADE = 10


def double(value: float | None) -> Column:
    """Return a DOUBLE literal, so an undefined statistic (None) becomes a typed null."""
    return lit(value).cast("double")


def sql_number(value: float) -> str:
    """Format a finite number as a SQL literal that round-trips exactly."""
    return f"{value}L" if isinstance(value, int) else f"{value!r}D"


def clip(value: Column, lower: float, upper: float) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_if_null(value: Column) -> Column:
    return coalesce(value, lit(0))


def exceeds_threshold(value: Column, threshold: float | None) -> Column:
    """Return 1 if the value is strictly above the threshold, otherwise 0 (including when either is null)."""
    return when(value > double(threshold), 1).otherwise(0)


def decade(year: Column) -> Column:
    return year - pmod(year, lit(10))


def bucket_label(
    value: Column, upper_bounds: Mapping[str, float], lower_bound: float = 0
) -> Column:
    """Return the label of the right-closed bucket containing the value, or null if it is out of range."""
    label = when(value <= lower_bound, lit(None))
    for name, upper_bound in upper_bounds.items():
        label = label.when(value <= upper_bound, name)
    return label


def tier_code(value: Column, edges: Sequence[float]) -> Column:
    """Return the tier index: the number of bin edges strictly below the value, treating null as 0.

    Equal values share a tier, so duplicate edges leave a tier empty.
    """
    filled = zero_if_null(value)
    return sum(((filled > edge).cast("int") for edge in edges), lit(0))


def bayesian_average(
    mean: Column, weight: Column, prior_mean: float | None, prior_weight: float | None
) -> Column:
    """Shrink a mean of ``weight`` observations towards ``prior_mean``, with ``prior_weight`` as the pseudo-count."""
    pseudo_count = double(prior_weight)
    return try_divide(
        weight * mean + pseudo_count * double(prior_mean), weight + pseudo_count
    )


def log_bin(value: Column) -> Column:
    """Return the log-scale bin index of a positive value. Powers of ten are inclusive lower bounds."""
    return floor(log10(value) * LOG_BINS_PER_DECADE).cast("int")
