"""Test language identification on held-out documents and against a reference naive Bayes implementation."""

import math
from collections import Counter

import pytest

from cinelake.llm import queries
from cinelake.llm.language_id import identify_language, train_language_id
from tests.llm.corpora import (
    assert_only_columns_replaced,
    make_document,
    is_held_out,
    numbered,
    table,
    write_corpus,
)
from tests.support import collect_sorted_tuples


def test_query_identifies_language_of_held_out_documents(
    spark, corpus_dir, sample_documents
):
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id, 5) for doc_id in sample_documents
    }
    is_correct = [
        row.lang_pred == sample_documents[row.doc_id]["lang"]
        for row in rows
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_posteriors_match_reference_naive_bayes(spark):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return [
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        ]

    def compute_joint_score(text, examples):
        counts = Counter(
            ngram for example in examples for ngram in extract_ngrams(example)
        )
        return len(examples) * math.prod(
            (counts[ngram] + 0.1) / (counts.total() + 6553.6)
            for ngram in extract_ngrams(text)
        )

    examples_by_lang = {"xx": ["abba", "ab éb"], "yy": ["bébé a"]}
    docs = table(
        spark,
        "documents",
        [
            make_document(0, text, lang)
            for lang, texts in examples_by_lang.items()
            for text in texts
        ],
    )
    texts, expected = ["Ab", "É", "b a"], []
    for doc_id, text in enumerate(texts):
        joint_scores = {
            lang: compute_joint_score(text, examples)
            for lang, examples in examples_by_lang.items()
        }
        best_lang = max(joint_scores, key=joint_scores.get)
        expected.append(
            (
                doc_id,
                best_lang,
                pytest.approx(
                    joint_scores[best_lang] / sum(joint_scores.values()), rel=1e-4
                ),
            )
        )
    predictions_df = identify_language(
        numbered(spark, texts).coalesce(1), train_language_id(docs.coalesce(1))
    )
    assert (
        collect_sorted_tuples(predictions_df, "doc_id", "language", "language_score")
        == expected
    )


def test_never_predicts_held_out_only_language_and_breaks_ties_alphabetically(
    spark, tmp_path
):
    train_ids, held_out_ids = (
        [doc_id for doc_id in range(30) if is_held_out(doc_id, 5) == held_out]
        for held_out in (False, True)
    )
    docs = [
        make_document(train_ids[0], "abc", "fr"),
        make_document(train_ids[1], "abc", "de"),
        make_document(held_out_ids[0], "xyz", "aa"),
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=docs)
    )
    assert (
        collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("de", 0.5)] * 3
    )


def test_texts_without_letters_are_undetermined(spark, odd_docs):
    model = train_language_id(odd_docs)
    predictions_df = identify_language(odd_docs, model)
    assert_only_columns_replaced(predictions_df, "language")
    assert collect_sorted_tuples(
        predictions_df.filter("language = 'und' AND language_score = 0"), "doc_id"
    ) == [(None,), (3,), (4,), (5,)]
    assert predictions_df.filter("language = 'en'").count() == 11
    assert collect_sorted_tuples(
        identify_language(numbered(spark, ["12 ?!", "語"]), model), "language"
    ) == [("en",), ("und",)]


def test_training_raises_when_max_languages_is_exceeded(odd_docs):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_id(odd_docs, label="source", max_languages=1)
