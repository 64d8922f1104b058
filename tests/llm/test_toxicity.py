"""Test the toxicity classifier, including evaluation on held-out documents."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, every, lit

from cinelake.llm import queries, toxicity
from cinelake.llm.toxicity import (
    drop_toxic,
    non_negative_risk,
    score_toxicity,
    train_toxicity,
)
from cinelake.llm.training import SampleLimits, sample_texts
from tests.llm.corpora import (
    assert_only_columns_replaced,
    make_document,
    is_held_out,
    numbered,
    prose,
    write_corpus,
)
from tests.support import pairwise_auc, collect_sorted_tuples

# Every fifth text contains made-up insults.
TEXTS = [
    prose(seed, 40) + (" grobnik snarflet" if seed % 5 == 0 else "")
    for seed in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with positive labels for only half the toxic texts and no negative labels."""
    docs = numbered(spark, TEXTS)
    return train_toxicity(docs, docs.where("doc_id % 10 = 0"), prior=0.2)


def test_classifies_held_out_documents_in_sample_corpus(spark, data_root):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    scored = queries.toxicity_scores(spark, str(data_root / "sf0.1")).toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    assert list(scored.held_out) == [is_held_out(doc_id, 5) for doc_id in scored.doc_id]
    held_out = scored[scored.held_out].merge(labels)
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert (
        pairwise_auc(held_out.toxic, held_out.score) > 0.95
        and positive_rate[1] > 0.9
        and positive_rate[0] < 0.02
    )


def test_drops_labelled_and_unlabelled_toxic_texts(spark, model):
    assert collect_sorted_tuples(
        drop_toxic(numbered(spark, TEXTS), model), "doc_id"
    ) == [(n,) for n in range(300) if n % 5]


def test_term_selection_uses_all_distinct_texts_regardless_of_unlabelled_bound(
    spark, monkeypatch
):
    captured = []
    select_terms = toxicity._telling_terms

    def capture_terms(*args):
        captured.extend(select_terms(*args))
        return captured

    monkeypatch.setattr(toxicity, "_telling_terms", capture_terms)
    docs = numbered(spark, [*TEXTS, *TEXTS[:7] * 6])
    train_toxicity(
        docs,
        docs.where("doc_id % 10 = 0 AND doc_id < 300"),
        0.2,
        unlabelled_bound=SampleLimits(20),
    )
    terms, scores = captured
    expected = (60 + 0.5) * 30 / 300
    assert scores[terms.to_pylist().index("grobnik$")] == pytest.approx(
        30 * np.log(30 / expected) - 30 + expected
    )


def test_detects_inflected_insults_at_end_of_long_text(spark, model):
    texts = [
        prose(1, 3000),
        prose(1, 3000) + " Grobniks! SNARFLETS, grobnik snarflet" * 5,
    ]
    assert collect_sorted_tuples(
        drop_toxic(numbered(spark, texts), model), "doc_id"
    ) == [(0,)]


@pytest.mark.parametrize(
    "unlabelled",
    [[1.0, -1.0, 0.5], [-9.0, -8.0, -7.0]],
    ids=["positive", "held at zero"],
)
def test_risk_is_at_least_positive_class_risk_and_gradients_match_finite_differences(
    unlabelled,
):
    logits = np.array([2.0, 0.5, *unlabelled])

    def risk(values):
        return non_negative_risk(values[:2], values[2:], 0.3)

    assert risk(logits)[0] >= 0.3 * np.mean(1 / (1 + np.exp(logits[:2]))) - 1e-12
    numerical_grads = [
        (risk(logits + delta)[0] - risk(logits - delta)[0]) / 2e-6
        for delta in 1e-6 * np.eye(5)
    ]
    assert risk(logits)[1] == pytest.approx(numerical_grads, abs=1e-8)


def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, tmp_path_factory
):
    def compute_scores(flip_held_out, name):
        docs = [
            make_document(doc_id, text, name, name) for doc_id, text in enumerate(TEXTS)
        ]
        labels = [
            (n, 1, int((n % 5 == 0) != (flip_held_out and is_held_out(n, 5))))
            for n in range(300)
        ]
        folder = write_corpus(
            tmp_path_factory.mktemp(name), documents=docs, labels=labels
        )
        return collect_sorted_tuples(queries.toxicity_scores(spark, folder))

    assert compute_scores(False, "one") == compute_scores(True, "other")


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = numbered(spark, [*TEXTS, *TEXTS, "x" * 10_000])
    assert len(sample_texts(docs, SampleLimits(1000, 1 << 20))) == 301
    assert len(sample_texts(docs, SampleLimits(20, 1 << 20))) == 20
    sample = sample_texts(docs, SampleLimits(1000, 5000))
    assert 4500 < sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 5000
    assert sample == sample_texts(docs.repartition(4), SampleLimits(1000, 5000))


def test_edge_case_rows_are_not_toxic(odd_docs, model):
    scored = score_toxicity(odd_docs, model)
    assert scored.agg(
        every(coalesce(col("toxicity").between(0, 0.5), lit(False)))
    ).first()[0]
    assert_only_columns_replaced(scored, "toxicity")
    assert collect_sorted_tuples(drop_toxic(odd_docs, model)) == collect_sorted_tuples(
        odd_docs
    )
