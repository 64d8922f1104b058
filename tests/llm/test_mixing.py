"""Test data mixing by recomputing expected token totals from per-row sampling rates and comparing them to targets."""

import logging
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cinelake.llm import mixing, queries, recipes
from cinelake.llm.corpus import held_out, read_table
from cinelake.llm.domains import train_domain_classifier
from cinelake.llm.mixing import MixTargets, document_rates, fit_mixture, resample
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_only_columns_replaced,
    make_document,
    table,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def docs(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="module")
def by_language(docs):
    return train_domain_classifier(
        docs, docs.where(~held_out(5)).withColumnRenamed("lang", "domain")
    )


def test_domain_and_source_totals_match_targets(docs, by_language):
    language_weights = {"de": 0.2, "en": 0.4, "es": 0.15, "fr": 0.25}
    mixture = fit_mixture(
        docs,
        by_language,
        MixTargets(language_weights, {"src3": 0.15, "src4": 0}, budget=0.8),
    )
    rates_pdf = (
        document_rates(docs, mixture).withColumn("held_out", held_out(5)).toPandas()
    )
    token_shares = (
        rates_pdf.rate * rates_pdf.n_tokens / (0.8 * rates_pdf.n_tokens.sum())
    )
    posteriors = np.stack(rates_pdf.posteriors)
    assert token_shares @ posteriors == pytest.approx(
        list(language_weights.values()), abs=0.002
    )
    assert list(
        token_shares.groupby(rates_pdf.source).sum()[["src3", "src4"]]
    ) == pytest.approx([0.15, 0], abs=0.002)
    assert (
        rates_pdf.rate.between(0, 4).all()
        and (rates_pdf.n_copies - rates_pdf.rate).abs().max() < 1
    )
    assert rates_pdf.n_copies.mean() == pytest.approx(rates_pdf.rate.mean(), abs=0.05)
    assert (
        posteriors.sum(axis=1) == pytest.approx(1)
        and (posteriors.max(axis=1) < 0.9).any()
    )
    assert (rates_pdf.domain == rates_pdf.lang)[rates_pdf.held_out].mean() > 0.95


def test_query_downsamples_low_quality_text(spark, corpus_dir):
    rates_pdf = queries.mixture_rates(spark, corpus_dir).toPandas()
    low_quality_probs = np.stack(rates_pdf.posteriors)[
        :, sorted(rates_pdf.domain.unique()).index(recipes.LOW_QUALITY)
    ]
    assert (
        rates_pdf.rate * rates_pdf.n_tokens
    ) @ low_quality_probs / rates_pdf.n_tokens.sum() == pytest.approx(0.05, abs=0.001)
    mean_rates = (
        rates_pdf.merge(pq.read_table(f"{corpus_dir}/labels.parquet").to_pandas())
        .groupby("quality")
        .rate.mean()
    )
    assert mean_rates[0] < 0.7 * mean_rates[1]


def test_infeasible_targets_return_least_squares_optimum_and_log_warning(
    spark, no_docs, caplog
):
    sources = ["big"] * 9 + ["small"]
    docs = table(
        spark,
        "documents",
        [make_document(n, "a b", source=source) for n, source in enumerate(sources)],
    )
    single_domain_model = train_domain_classifier(
        docs, no_docs.withColumnRenamed("lang", "domain")
    )
    with caplog.at_level(logging.WARNING):
        mixture = fit_mixture(
            docs,
            single_domain_model,
            MixTargets(source_weights={"big": 0.5, "small": 0.5}, max_rate=2),
        )
    big_rate, small_rate = np.meshgrid(*[np.linspace(0, 2, 801)] * 2)
    best_idx = np.argmin(
        (18 * big_rate + 2 * small_rate - 20) ** 2 / 20
        + (18 * big_rate - 10) ** 2 / 18
        + (2 * small_rate - 10) ** 2 / 2
    )
    actual = dict(document_rates(docs, mixture).select("source", "rate").collect())
    assert actual == pytest.approx(
        {"big": big_rate.flat[best_idx], "small": small_rate.flat[best_idx]}, abs=0.005
    )
    assert "misses a target" in caplog.text


@pytest.mark.parametrize("lengths", [(2, 2, 2), (1, 4, 9)])
def test_meets_per_source_targets_with_high_source_cardinality(spark, no_docs, lengths):
    sizes = np.tile(lengths, 1000)
    sources = [None, "", *(f"s{n}" for n in range(2998))]
    docs = table(
        spark,
        "documents",
        [
            make_document(n, "a " * sizes[n], source=source)
            for n, source in enumerate(sources)
        ],
    )
    single_domain_model = train_domain_classifier(
        docs, no_docs.withColumnRenamed("lang", "domain")
    )
    rates = [
        rate
        for _, rate in collect_sorted_tuples(
            document_rates(docs, fit_mixture(docs, single_domain_model)),
            "doc_id",
            "rate",
        )
    ]
    expected = sizes.sum() / np.sqrt(sizes).sum() / np.sqrt(sizes)
    assert (min(rates), max(rates)) == pytest.approx(
        (expected.min(), expected.max()), abs=0.002
    )
    assert rates == pytest.approx(expected, abs=0.002)


def test_rates_are_independent_of_source_partitioning(
    spark, by_language, sample_documents, monkeypatch
):
    texts = [row["text"] for row in sample_documents.values()][:300]
    rows = [
        make_document(n, text, source=f"s{n % 40}" if n % 3 else f"big{n % 2}")
        for n, text in enumerate(texts)
    ]
    docs = table(spark, "documents", rows)
    baseline_mixture = fit_mixture(docs, by_language, max_steps=5)
    monkeypatch.setattr(mixing, "_PROFILES_PER_PART", 6)
    monkeypatch.setattr(mixing, "_PROFILES_PER_TASK", 80)
    split_mixture = fit_mixture(docs, by_language, max_steps=5)
    expected, actual = (
        document_rates(docs, mixture).orderBy("doc_id").toPandas()
        for mixture in (baseline_mixture, split_mixture)
    )
    assert list(actual.rate) == pytest.approx(list(expected.rate))
    tokens_by_source = (
        (actual.rate * actual.n_tokens).groupby(actual.source).sum().to_dict()
    )
    assert dict(
        collect_sorted_tuples(split_mixture.sources, "source", "expected_tokens")
    ) == pytest.approx(tokens_by_source)
    unseen_source_df = table(
        spark, "documents", [make_document(0, texts[0], source="new")]
    )
    assert 0 < document_rates(unseen_source_df, split_mixture).first().rate < 4


def test_edge_case_rows_have_rates_and_are_resampled_unchanged(odd_docs, by_language):
    mixture = fit_mixture(
        odd_docs, by_language, MixTargets({"absent": 0.5}, temperature=1, budget=2)
    )
    rates_df = document_rates(odd_docs, mixture)
    assert_only_columns_replaced(rates_df, "n_tokens", "rate", "domain")
    assert collect_sorted_tuples(rates_df, "rate", "n_copies") == [(2.0, 2)] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert Counter(collect_sorted_tuples(resample(odd_docs, mixture))) == Counter(
        collect_sorted_tuples(odd_docs) * 2
    )


def test_rejects_weights_summing_to_more_than_one():
    with pytest.raises(ValueError, match="weights"):
        MixTargets(source_weights={"a": 0.7, "b": 0.7})
