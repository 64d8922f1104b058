"""Resample a corpus to target domain and source weights, with soft domain membership.

A document's tokens are split across domains by a classifier's posteriors and attributed in full to its source.
Sampling it at rate ``r`` yields ``r`` times as many tokens in expectation. The rates minimise the squared errors of
all these totals, each relative to its group's size, subject to ``0 <= r <= max_rate``. Tokens here are words.

The solver is accelerated projected gradient descent, with one pass over a narrow table per step. Each source's size,
target and steps are stored in a table. A source's step depends only on its own total, so a task that holds a whole
source computes it locally; only the totals of domains, and of sources split into several parts, are aggregated across
tasks. Rates are never stored or collected: a document's rate is recomputed from the steps of its domains and source.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from cinelake.llm.arrays import lengths_to_offsets, segment_sums
from cinelake.llm.batches import (
    Columns,
    add_text_columns,
    join_results,
    lists_to_matrix,
    map_batches,
    matrix_to_lists,
    unique_column_name,
)
from cinelake.llm.domains import DomainClassifier
from cinelake.llm.words import split_words
from cinelake.operators.joins import broadcast_if_small
from cinelake.sources.storage import stage

logger = logging.getLogger(__name__)

_PROFILES_PER_TASK = 200_000
_PROFILES_PER_PART = 10_000

# Domain and source memberships each sum to 1, so the gradient's Lipschitz constant is at most 2.
_STEP_SIZE = 0.5


@dataclass(frozen=True)
class MixTargets:
    """Target token shares by domain and by source, for a mixture of ``budget`` times the corpus's token count.

    Groups without an explicit weight split the remainder in proportion to ``size ** (1 / temperature)``: 1 preserves
    their proportions, and higher values flatten them. Each source is a group, including the null source.
    """

    domain_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    temperature: float = 2.0
    budget: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        for weights in (self.domain_weights, self.source_weights):
            if min(weights.values(), default=0) < 0 or sum(weights.values()) > 1 + 1e-9:
                raise ValueError("weights must not be negative or sum to more than 1")

    def shares(
        self,
        names: Sequence[str | None],
        sizes: np.ndarray,
        weights: Mapping[str, float],
    ) -> np.ndarray:
        """Return each group's target share. The weight of a group without tokens is redistributed to the others."""
        explicit = np.array([weights.get(name, 0.0) for name in names]) * (sizes > 0)
        tempered = (
            np.array([name not in weights for name in names])
            * (sizes > 0)
            * sizes ** (1 / self.temperature)
        )
        shares = explicit + max(1 - explicit.sum(), 0) * tempered / (
            tempered.sum() or 1
        )
        return shares / (shares.sum() or 1)


def _nesterov_lookahead(
    step_no: int, values: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    return values + step_no / (step_no + 3) * (values - previous)


def _token_ratio(tokens: np.ndarray, natural: np.ndarray) -> np.ndarray:
    return tokens / np.where(natural > 0, natural, 1.0)


@dataclass(frozen=True)
class SamplingRateRule:
    """Computes rates from the initial rate ``start`` by replaying the per-domain ``steps`` and the source's steps."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def advance(
        self,
        step_no: int,
        rates: np.ndarray,
        prev_rates: np.ndarray,
        posteriors: np.ndarray,
        source_step: np.ndarray,
    ) -> np.ndarray:
        gradient = posteriors @ self.steps[step_no] + source_step
        return np.clip(
            _nesterov_lookahead(step_no, rates, prev_rates) - gradient, 0, self.max_rate
        )

    def rates(self, posteriors: np.ndarray, source_steps: pa.Array) -> np.ndarray:
        """Return each row's sampling rate. Rows with null ``source_steps`` use only the domain steps."""
        step_matrix = np.zeros((len(posteriors), len(self.steps)))
        if (has_steps := source_steps.is_valid().to_numpy(zero_copy_only=False)).any():
            step_matrix[has_steps] = lists_to_matrix(source_steps.drop_null())
        rates = prev_rates = np.full(len(posteriors), float(self.start))
        for step_no, source_step in enumerate(step_matrix.T):
            prev_rates, rates = rates, self.advance(
                step_no, rates, prev_rates, posteriors, source_step
            )
        return rates


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling rule, with the natural (input), target and expected token counts of each domain.

    ``sources`` is a staged table with the same three counts and the ``steps`` for each ``source``.
    """

    classifier: DomainClassifier
    rule: SamplingRateRule
    sources: DataFrame
    natural_tokens: np.ndarray
    target_tokens: np.ndarray
    expected_tokens: np.ndarray


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _source_key() -> Column:
    """Return a null-safe join key, so that rows with a null source still match their group."""
    return coalesce(concat(lit(":"), _source()), lit(""))


def _aggregate_profiles(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Stage token totals by source and posteriors. Documents that share both have the same rate at every step."""

    def classify(texts: pa.Array) -> Columns:
        words = split_words(texts)
        return words.lengths, matrix_to_lists(classifier.posteriors(words))

    classified = add_text_columns(
        docs.select("text", _source()),
        classify,
        "n_tokens long, posteriors array<double>",
    )
    return stage(
        classified.groupBy("source", "posteriors").agg(
            F.sum("n_tokens").alias("n_tokens")
        ),
        "profiles",
    )


def _source_targets(profiles: DataFrame, targets: MixTargets) -> DataFrame:
    """Stage one row per source with its ID, token count, target (as in :meth:`MixTargets.shares`) and part count."""
    n_parts = ceil(count("*") / _PROFILES_PER_PART).alias("n_parts")
    sizes = profiles.groupBy("source").agg(
        F.sum("n_tokens").cast("double").alias("natural_tokens"), n_parts
    )
    size = col("natural_tokens")
    weight = lit(None).cast("double")
    if targets.source_weights:
        entries = (
            lit(entry)
            for name, share in targets.source_weights.items()
            for entry in (name, float(share))
        )
        weight = try_element_at(create_map(*entries), col("source"))
    explicit = when((size > 0) & weight.isNotNull(), weight).otherwise(0.0)
    tempered = when(
        (size > 0) & weight.isNull(), size ** (1 / targets.temperature)
    ).otherwise(0.0)
    n_tokens, explicit_sum, tempered_sum = (
        total or 0.0
        for total in sizes.agg(*map(F.sum, (size, explicit, tempered))).first()
    )
    remainder = max(1 - explicit_sum, 0.0) if tempered_sum else 0.0
    share = (explicit + remainder * tempered / (tempered_sum or 1)) / (
        explicit_sum + remainder or 1
    )
    columns = {
        "target_tokens": share * targets.budget * n_tokens,
        "source_no": monotonically_increasing_id(),
    }
    return stage(sizes.withColumns(columns), "source-targets")


def _partition_profiles(profiles: DataFrame, sources: DataFrame) -> DataFrame:
    """Stage one row of profiles per source, salting large sources into several parts to avoid skew."""
    n_tasks = profiles.count() // _PROFILES_PER_TASK + 1
    source_stats = sources.withColumn("key", _source_key()).drop("source")
    joined = join_results(profiles, _source_key(), broadcast_if_small(source_stats))
    joined = joined.withColumn("part", pmod(xxhash64("posteriors"), col("n_parts")))
    partitioned = joined.repartition(n_tasks, "source_no", "part")
    profile_list = collect_list(struct("n_tokens", "posteriors")).alias("profiles")
    parts = partitioned.groupBy(
        "source_no", "part", "n_parts", "natural_tokens", "target_tokens"
    ).agg(profile_list)
    return stage(parts, "source-parts").coalesce(n_tasks)


@dataclass(frozen=True)
class _MixtureSolver:
    """The solver's step history. ``split`` holds the IDs of sources with several parts, in ascending order."""

    rule: SamplingRateRule
    n_domains: int
    split: np.ndarray
    split_steps: tuple[np.ndarray, ...] = ()

    def after(self, step: np.ndarray) -> _MixtureSolver:
        """Return a copy with ``step`` appended. It has one entry per domain, followed by one per split source."""
        rule = replace(self.rule, steps=(*self.rule.steps, step[: self.n_domains]))
        return replace(
            self, rule=rule, split_steps=(*self.split_steps, step[self.n_domains :])
        )

    def replay(
        self, parts: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return tokens per domain, and each part's source steps and token totals before and after the last step."""
        profiles = parts["profiles"].flatten()
        lengths = pc.list_value_length(parts["profiles"]).to_numpy()
        tokens = profiles.field("n_tokens").to_numpy()
        posteriors = lists_to_matrix(profiles.field("posteriors"))
        natural = parts["natural_tokens"].to_numpy()
        target = parts["target_tokens"].to_numpy()
        offsets = lengths_to_offsets(lengths)
        is_split = parts["n_parts"].to_numpy() > 1
        split_idx = np.searchsorted(self.split, parts["source_no"].to_numpy()[is_split])
        steps = np.empty((len(self.split_steps), len(parts)))
        rates = prev_rates = np.full(len(tokens), float(self.rule.start))
        expected = previous = segment_sums(tokens * rates, offsets, np.float64)
        for step_no, step in enumerate(steps):
            step[:] = _STEP_SIZE * _token_ratio(
                _nesterov_lookahead(step_no, expected, previous) - target, natural
            )
            step[is_split] = self.split_steps[step_no][split_idx]
            prev_rates, rates = rates, self.rule.advance(
                step_no, rates, prev_rates, posteriors, np.repeat(step, lengths)
            )
            previous = expected
            expected = segment_sums(tokens * rates, offsets, np.float64)
        return (tokens * rates) @ posteriors, steps.T, previous, expected

    def totals(self, parts: DataFrame) -> tuple[np.ndarray, float, float]:
        """Aggregate the token totals of each domain and split source in one pass.

        Also return the maximum relative error and the maximum relative last-step change among unsplit sources.
        """
        n_groups = self.n_domains + len(self.split)

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            totals, max_diffs = np.zeros(n_groups), np.zeros(2)
            for batch in batches:
                by_domain, _, previous, expected = self.replay(batch)
                is_split = batch["n_parts"].to_numpy() > 1
                split_idx = np.searchsorted(
                    self.split, batch["source_no"].to_numpy()[is_split]
                )
                totals += np.concatenate(
                    [
                        by_domain,
                        np.bincount(split_idx, expected[is_split], len(self.split)),
                    ]
                )
                abs_diffs = np.abs(
                    expected - np.stack([batch["target_tokens"].to_numpy(), previous])
                )
                unsplit_diffs = _token_ratio(
                    abs_diffs, batch["natural_tokens"].to_numpy()
                )[:, ~is_split]
                max_diffs = np.maximum(max_diffs, unsplit_diffs.max(axis=1, initial=0))
            yield np.arange(n_groups), totals, *(
                np.full(n_groups, diff) for diff in max_diffs
            )

        partial_totals = map_batches(
            parts,
            aggregate_partition,
            "group long, tokens double, miss double, move double",
        )
        group_stats = np.zeros((n_groups, 3))
        for group, *stats in (
            partial_totals.groupBy("group")
            .agg(F.sum("tokens"), F.max("miss"), F.max("move"))
            .collect()
        ):
            group_stats[group] = stats
        return group_stats[:, 0], group_stats[:, 1].max(), group_stats[:, 2].max()

    def fitted_sources(self, parts: DataFrame, sources: DataFrame) -> DataFrame:
        def compute_part_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                _, steps, _, expected = self.replay(batch)
                yield batch["source_no"], expected, matrix_to_lists(steps)

        part_stats = map_batches(
            parts,
            compute_part_stats,
            "source_no long, tokens double, steps array<double>",
        )
        agg_exprs = F.sum("tokens").alias("expected_tokens"), first("steps").alias(
            "steps"
        )
        fitted = sources.join(
            part_stats.groupBy("source_no").agg(*agg_exprs), "source_no"
        )
        return stage(fitted.drop("source_no", "n_parts"), "fitted-sources")


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets = MixTargets(),
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates on all rows until every group's error, relative to its size, is within ``tolerance``.

    If the targets are infeasible, log a warning and return the least-squares fit reached within ``max_steps``.
    Duplicate rows are counted separately. If the corpus has no tokens, all rates stay at the budget.
    """
    profiles = _aggregate_profiles(docs, classifier)
    n_domains = len(classifier.domains)
    sources = _source_targets(profiles, targets)
    parts = _partition_profiles(profiles, sources)
    split_sources = (
        sources.filter("n_parts > 1").drop("source").toArrow().sort_by("source_no")
    )
    solver = _MixtureSolver(
        SamplingRateRule(1.0, 1.0), n_domains, split_sources["source_no"].to_numpy()
    )
    natural = solver.totals(parts)[0]
    shares = targets.shares(
        classifier.domains, natural[:n_domains], targets.domain_weights
    )
    target = np.concatenate(
        [
            shares * targets.budget * natural[:n_domains].sum(),
            split_sources["target_tokens"].to_numpy(),
        ]
    )

    solver = replace(
        solver,
        rule=SamplingRateRule(min(targets.budget, targets.max_rate), targets.max_rate),
    )
    expected, source_error, source_delta = solver.totals(parts)
    previous = expected
    while (
        max_error := max(
            np.abs(_token_ratio(expected - target, natural)).max(), source_error
        )
    ) > tolerance:
        step_no = len(solver.rule.steps)
        stalled = (
            step_no
            and max(
                np.abs(_token_ratio(expected - previous, natural)).max(), source_delta
            )
            < tolerance / 20
        )
        if stalled or step_no == max_steps:
            logger.warning(
                "the mix misses a target by %.1f%% of its group's size", 100 * max_error
            )
            break
        solver = solver.after(
            _STEP_SIZE
            * _token_ratio(
                _nesterov_lookahead(step_no, expected, previous) - target, natural
            )
        )
        previous, (expected, source_error, source_delta) = expected, solver.totals(
            parts
        )
    by_domain = (tokens[:n_domains] for tokens in (natural, target, expected))
    return Mixture(
        classifier, solver.rule, solver.fitted_sources(parts, sources), *by_domain
    )


def document_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add or replace ``n_tokens``, ``posteriors``, the most likely ``domain``, ``rate`` and ``n_copies``.

    ``n_copies`` is the rate stochastically rounded using a hash of ID and text, so its expected value is the rate.
    Duplicate rows get identical results. A null or empty text has no tokens but still gets a rate. Ties between
    domains go to the first by name. A source not seen during fitting has no target, so its rates depend only on the
    domains. Empty input produces empty output.
    """
    classifier = mixture.classifier
    rule = mixture.rule

    def compute_rates(texts: pa.Array, source_steps: pa.Array) -> Columns:
        words = split_words(texts)
        posteriors = classifier.posteriors(words)
        predicted_domains = pa.array(classifier.domains).take(posteriors.argmax(axis=1))
        return (
            words.lengths,
            matrix_to_lists(posteriors),
            predicted_domains,
            rule.rates(posteriors, source_steps),
        )

    steps_col = unique_column_name(docs, "steps")
    steps_by_source = mixture.sources.select(
        _source_key().alias("key"), col("steps").alias(steps_col)
    )
    joined = join_results(docs, _source_key(), broadcast_if_small(steps_by_source))
    schema = "n_tokens long, posteriors array<double>, domain string, rate double"
    with_rates = add_text_columns(joined, compute_rates, schema, col(steps_col)).drop(
        steps_col
    )
    uniform_draw = pmod(
        xxhash64(lit(f"mix {seed}"), "doc_id", "text"), lit(1 << 40)
    ) / (1 << 40)
    return with_rates.withColumn("n_copies", floor(col("rate") + uniform_draw))


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the resampled corpus, with each row repeated ``n_copies`` times and its columns unchanged.

    Rows are shuffled only if the sources table is too large to broadcast.
    """
    with_rates = document_rates(
        docs.select("doc_id", "text", "source", struct("*").alias("row")), mixture, seed
    )
    copies = explode(array_repeat(lit(0), col("n_copies").cast("int")))
    return with_rates.select("row", copies).select("row.*")
