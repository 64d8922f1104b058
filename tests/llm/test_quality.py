"""Test text statistics and boilerplate line removal against pure-Python reference implementations."""

import re
from collections import Counter

from pyspark.sql.functions import lit

from cinelake.llm import queries
from cinelake.llm.line_frequency import BoilerplateThresholds, remove_frequent_lines
from cinelake.llm.text_statistics import add_text_statistics
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_only_columns_replaced,
    make_document,
    numbered,
    prose,
    table,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_tuples

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def normalised(line):
    return tuple(
        filter(
            None,
            (
                re.sub(r"\d+", "0", re.sub(r"[\W_]", "", word.lower()))
                for word in split_words(line)
            ),
        )
    )


def test_query_matches_brute_force_on_sample_corpus(
    spark, corpus_dir, sample_documents
):
    docs = sample_documents.values()
    doc_freq = Counter(
        (doc["source"], line)
        for doc in docs
        for line in set(map(normalised, doc["text"].split("\n")))
    )
    expected = []
    for doc in docs:
        n_words, *_, n_repeat_words = statistics = compute_reference_statistics(
            doc["text"]
        )
        lines = doc["text"].split("\n")
        removed_lines = [
            line
            for line in lines
            if normalised(line) and doc_freq[doc["source"], normalised(line)] > 4
        ]
        n_remaining = n_words - len(split_words(" ".join(removed_lines)))
        failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        depleted = bool(removed_lines) and (
            n_remaining < 10 or n_remaining < 0.3 * n_words
        )
        verdict = (
            failed,
            not failed and not depleted,
            len(removed_lines),
            n_words - n_remaining,
            depleted,
        )
        expected.append((doc["doc_id"], *statistics, *verdict))
    assert collect_sorted_tuples(queries.quality_verdicts(spark, corpus_dir)) == sorted(
        expected
    )
    assert any(n_lines_removed for *_, n_lines_removed, _, _ in expected)


def test_statistics_for_edge_case_and_repetitive_texts(spark, odd_docs):
    texts = [text for _, text, *_ in EDGE_CASE_DOCUMENTS]
    texts += [
        "a " * 8,
        "a " * 9,
        f"{prose(1, 8)} x {prose(1, 8)}",
        "a\n\n \n \na\na \nA\r\na",
        "<b>#1</b> & 5%",
    ]
    actual = collect_sorted_tuples(
        add_text_statistics(numbered(spark, texts).coalesce(1)), "doc_id", *STATISTICS
    )
    assert actual == [
        (doc_id, *compute_reference_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_only_columns_replaced(add_text_statistics(odd_docs), "n_words")


def test_removes_line_only_on_hosts_where_distinct_document_count_exceeds_threshold(
    spark, like_a_cluster
):
    def make_page(doc_id, host, footer, n_words=30):
        return make_document(
            doc_id, f"{prose(doc_id, n_words)}\n---\n{footer}", source=host
        )

    footers = [
        "Page 1 of this site",
        "PAGE 22, of  this site!",
        "page 3 - of this site",
    ]
    above_threshold = [
        make_page(doc_id, None, footer) for doc_id, footer in enumerate(footers)
    ]
    at_threshold = [make_page(3, "b", footers[0])] * 3 + [
        make_page(4, "b", "\n".join(footers))
    ]
    docs = [
        *above_threshold,
        *at_threshold,
        make_page(5, None, "site this of 1 page"),
        make_page(6, None, footers[0], n_words=3),
    ]
    cleaned = remove_frequent_lines(
        table(spark, "documents", docs), limits=BoilerplateThresholds(always_allowed=2)
    )
    assert collect_sorted_tuples(
        cleaned, "doc_id", "clean_text", "removed_lines", "depleted"
    ) == [
        *[(doc_id, f"{prose(doc_id, 30)}\n---", [2], False) for doc_id in range(3)],
        *[(doc_id, text, [], False) for doc_id, text, *_ in docs[3:-1]],
        (6, f"{prose(6, 3)}\n---", [2], True),
    ]


def test_threshold_scales_with_host_size_up_to_maximum(spark):
    thresholds = BoilerplateThresholds(
        max_share=0.1, always_allowed=2, max_documents=50
    )
    assert tuple(
        spark.range(1)
        .select(*(thresholds.allowed(lit(n)) for n in (5, 100, 10_000)))
        .first()
    ) == (2, 10, 50)


def test_line_removal_returns_one_result_per_edge_case_row(odd_docs):
    cleaned = remove_frequent_lines(
        odd_docs, lit("one host"), BoilerplateThresholds(always_allowed=1)
    )
    assert_only_columns_replaced(cleaned, "depleted")
    expected = [
        (doc_id, "", True) if doc_id in (1, 2) else (doc_id, text, False)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        collect_sorted_tuples(cleaned, "doc_id", "clean_text", "depleted")
    ) == Counter(expected)


def test_verdicts_do_not_shuffle_text_column(spark, corpus_dir, like_a_cluster):
    verdicts = remove_frequent_lines(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ).select("doc_id", "depleted")
    shuffled = re.findall(
        r"Exchange .*\n.*Project \[(.*)\]", get_physical_plan(verdicts)
    )
    assert shuffled and not any(
        re.search(r"(^|, )text#\d+(,|$)", columns) for columns in shuffled
    )
