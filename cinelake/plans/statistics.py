"""Catalog-wide statistics that gold columns depend on: outlier caps, tier edges and the rating prior.

They are computed once and then applied as constants, so enrichment is a plain projection that
behaves the same on the catalog, on a stream and on movies that arrive later.

Capping preserves sort order, so a percentile of a capped column can be derived from the uncapped
values at the same ranks. A single rank selection yields both the caps and all downstream percentiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from cinelake.catalog import MONEY_COLUMNS, NUMERIC_COLUMNS
from cinelake.functions.numeric import exceeds_threshold, tier_code
from cinelake.operators.outliers import FENCE_FACTOR, Quartiles
from cinelake.operators.quantiles import (
    RankSelector,
    interpolate_percentile,
    bounding_ranks,
)
from cinelake.sources import storage

QUARTILE_PROBABILITIES = (0.25, 0.75)
TIER_PROBABILITIES = (0, 0.2, 0.4, 0.6, 0.8, 1)

# The vote count at this quantile is the weight of the prior (the catalog's mean rating).
PRIOR_VOTES_QUANTILE = 0.8

# A value above this percentile of its column counts as high, as in "high engagement".
HIGH_PERCENTILE = 70

# The capped columns that each derived column is computed from.
_SOURCE_COLUMNS = {
    "profit": MONEY_COLUMNS,
    "roi": MONEY_COLUMNS,
    "runtime_bucket": ("runtime",),
    "weighted_rating": ("vote_average", "vote_count"),
    **{
        f"{name}_tier{suffix}": (name,)
        for name in MONEY_COLUMNS
        for suffix in ("", "_code")
    },
    **{name: (name,) for name in NUMERIC_COLUMNS},
}


@dataclass(frozen=True)
class CatalogStatistics:
    """Statistics for the measured columns of a catalog.

    Attributes:
        quartiles: Quartiles and caps of each numeric column.
        tier_edges: Minimum, four quintile edges and maximum of a capped amount, with nulls as 0.
        high_marks: Threshold above which a capped value counts as high, per column.
        prior_votes: Weight, in votes, of the catalog's mean rating in a weighted rating.
        mean_rating: Mean of the capped ratings.
        high_percentile: Percentile at which ``high_marks`` were computed.
    """

    quartiles: dict[str, Quartiles]
    tier_edges: dict[str, list[float | None]] = field(default_factory=dict)
    high_marks: dict[str, float | None] = field(default_factory=dict)
    prior_votes: float | None = None
    mean_rating: float | None = None
    high_percentile: float = HIGH_PERCENTILE

    def tier(self, name: str, amount: Column) -> Column:
        """Return the tier code (0 to 4) for a budget or revenue."""
        inner_edges = [edge for edge in self.tier_edges[name][1:-1] if edge is not None]
        return tier_code(self.quartiles[name].cap(amount), inner_edges)

    def is_high(self, name: str) -> Column:
        """Return 1 where the capped column exceeds its ``high_marks`` threshold, otherwise 0 (including nulls)."""
        return exceeds_threshold(
            self.quartiles[name].cap(col(name)), self.high_marks[name]
        )

    def with_high_percentile(
        self, movies: DataFrame, percentile: float
    ) -> CatalogStatistics:
        """Return these statistics with ``high_marks`` recomputed at ``percentile`` of the capped values.

        ``movies`` must be the catalog that the statistics were computed from.
        """
        if not 0 <= percentile <= 100:
            raise ValueError(
                f"a percentile lies between 0 and 100, unlike {percentile}"
            )
        if percentile == self.high_percentile:
            return self
        names = list(self.high_marks)
        prob = percentile / 100
        capped = movies.select(
            *[self.quartiles[name].cap(col(name)).alias(name) for name in names]
        )
        selector = RankSelector.of_columns(capped, names)
        rank_values = selector.select(
            {name: bounding_ranks(selector.n_values[name], prob) for name in names}
        )
        thresholds = {
            name: interpolate_percentile(
                rank_values[name].get, selector.n_values[name], prob
            )
            for name in names
        }
        return replace(self, high_marks=thresholds, high_percentile=percentile)

    def save(self, spark: SparkSession, directory: str) -> None:
        storage.write_json(spark, self.location(directory), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> CatalogStatistics:
        saved = storage.read_json(spark, cls.location(directory))
        quartiles = {
            name: Quartiles(**values) for name, values in saved.pop("quartiles").items()
        }
        return cls(quartiles, **saved)

    @staticmethod
    def location(directory: str) -> str:
        return f"{directory}/statistics.json"


@dataclass(frozen=True)
class _SortedColumn:
    """Order statistics of a column: its non-null and null counts and the values at selected ranks."""

    n: int
    n_null: int
    values: Mapping[int, float]
    fence_factor: float

    @property
    def quartiles(self) -> Quartiles:
        q1, q3 = (
            interpolate_percentile(self.values.get, self.n, prob)
            for prob in QUARTILE_PROBABILITIES
        )
        return Quartiles(self.n, q1, q3, self.fence_factor)

    def capped_percentile(self, prob: float) -> float | None:
        return interpolate_percentile(self._capped_at, self.n, prob)

    def zero_filled_percentile(self, prob: float) -> float | None:
        return interpolate_percentile(self._zero_filled_at, self.n + self.n_null, prob)

    def _capped_at(self, rank: int) -> float:
        return self.quartiles.cap_number(self.values[rank])

    def _zero_filled_at(self, rank: int) -> float:
        """Return the capped value at ``rank`` after filling nulls with 0.

        Negative values keep their rank, and the ranks of positive values shift up by ``n_null``.
        """
        if rank < self.n and self._capped_at(rank) < 0:
            return self._capped_at(rank)
        return (
            max(self._capped_at(rank - self.n_null), 0.0)
            if rank >= self.n_null
            else 0.0
        )


def measure_catalog(
    movies: DataFrame,
    gold_columns: Iterable[str] = tuple(_SOURCE_COLUMNS),
    high_marks: Iterable[str] = (),
    fence_factor: float = FENCE_FACTOR,
) -> CatalogStatistics:
    """Compute exact statistics, limited to those needed by ``gold_columns`` (default: all) and ``high_marks``."""
    requested_cols = set(gold_columns)
    threshold_cols = list(high_marks)
    required_cols = {
        source for name in requested_cols for source in _SOURCE_COLUMNS.get(name, ())
    }.union(threshold_cols)
    names = [name for name in NUMERIC_COLUMNS if name in required_cols]
    tier_cols = [
        name
        for name in MONEY_COLUMNS
        if requested_cols & {f"{name}_tier", f"{name}_tier_code"}
    ]
    needs_rating_prior = "weighted_rating" in requested_cols
    if not names:
        return CatalogStatistics({})
    selector = RankSelector.of_columns(movies, names)

    def get_required_ranks(name: str) -> set[int]:
        n = selector.n_values[name]
        n_null = selector.n_missing[name]
        probs = list(QUARTILE_PROBABILITIES)
        if name in threshold_cols:
            probs.append(HIGH_PERCENTILE / 100)
        if needs_rating_prior and name == "vote_count":
            probs.append(PRIOR_VOTES_QUANTILE)
        ranks = {rank for prob in probs for rank in bounding_ranks(n, prob)}
        if name in tier_cols:
            zero_filled_ranks = {
                rank
                for prob in TIER_PROBABILITIES
                for rank in bounding_ranks(n + n_null, prob)
            }
            ranks |= {
                rank - shift
                for rank in zero_filled_ranks
                for shift in (0, n_null)
                if 0 <= rank - shift < n
            }
        return ranks

    rank_values = selector.select({name: get_required_ranks(name) for name in names})
    columns = {
        name: _SortedColumn(
            selector.n_values[name],
            selector.n_missing[name],
            rank_values[name],
            fence_factor,
        )
        for name in names
    }
    prior_votes = mean_rating = None
    if needs_rating_prior:
        prior_votes = columns["vote_count"].capped_percentile(PRIOR_VOTES_QUANTILE)
        mean_rating = movies.agg(
            avg(columns["vote_average"].quartiles.cap(col("vote_average")))
        ).first()[0]
    return CatalogStatistics(
        quartiles={name: column.quartiles for name, column in columns.items()},
        tier_edges={
            name: [
                columns[name].zero_filled_percentile(prob)
                for prob in TIER_PROBABILITIES
            ]
            for name in tier_cols
        },
        high_marks={
            name: columns[name].capped_percentile(HIGH_PERCENTILE / 100)
            for name in threshold_cols
        },
        prior_votes=prior_votes,
        mean_rating=mean_rating,
    )
