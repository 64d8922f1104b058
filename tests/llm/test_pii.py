"""Test PII patterns against reference regexes, and the LSTM-CRF tagger against brute force and held-out spans.

All addresses, numbers and tokens here are synthetic.
"""

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from cinelake.llm import lstm_crf, queries, recipes
from cinelake.llm.pii import (
    SPANS_SCHEMA,
    find_personal_data,
    pattern_examples,
    redact_personal_data,
)
from cinelake.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from cinelake.llm.pii_tagger import (
    WINDOW_SIZE,
    labelled_examples,
    merge_overlapping_spans,
    train_tagger,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_only_columns_replaced,
    numbered,
)
from tests.llm.gradients import assert_gradients_match
from tests.support import collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FILLER = "the anen of thore and inst with heou "


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return {
            "email": True,
            "card": 14 <= len(digits) <= 19 and not checksum % 10,
        }.get(kind, 10 <= len(digits) <= 15)

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def tagger(spark, corpus_dir):
    return recipes.personal_data_tagger(spark, corpus_dir)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            [*"a@.+- (é1", "b.c", "0255.", "256.", "1.2.3", "41111111", "1" * 8]
        )
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_patterns_do_not_hang_on_long_character_runs():
    assert (
        find_pattern_spans(
            "a" * 300_000 + " @ " + "1" * 300_000 + ". " + "0" * 9_000 + ".1.1.1"
        )[-1].kind
        == "ip"
    )


def test_crf_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 1))
    transition = rng.normal(size=(3, 3))
    scores = {
        path: emissions[range(5), path, 0].sum() + transition[path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=5)
    }
    best_path = lstm_crf.viterbi(emissions, transition)
    assert tuple(best_path[:, 0]) == max(scores, key=scores.get)
    loss, *_ = lstm_crf._crf_loss(emissions, transition, best_path)
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - max(scores.values())
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    symbols = rng.integers(6, size=(7, 4))
    tags = rng.integers(3, size=(7, 4))
    assert_gradients_match(
        lstm_crf.loss_and_gradients,
        lstm_crf.init_weights(6, 3, 4, 2, rng),
        symbols,
        tags,
    )


def test_labelled_example_context_excludes_other_spans(spark):
    rows = [
        ("to a@b.cd or 1.2.3.4!", [("ip", 13, 20), ("email", 3, 9)]),
        ("page 12", []),
        ("?", None),
        (None, []),
    ]
    assert collect_sorted_tuples(
        labelled_examples(
            spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
        )
    ) == [
        ("email", "to ", "a@b.cd", " or "),
        ("ip", " or ", "1.2.3.4", "!"),
        ("number", "page ", "", "12"),
        ("prose", "", "", ""),
    ]


def test_merges_overlapping_spans():
    spans = [
        Span("card", 210, 214),
        Span("phone", 200, 212),
        Span("ip", 5, 9),
        Span("ip", 5, 9),
        Span("ip", 9, 12),
    ]
    assert merge_overlapping_spans(spans) == [
        ("ip", 5, 9),
        ("ip", 9, 12),
        ("phone", 200, 214),
    ]


def test_tagger_detects_unseen_values_across_window_boundaries(tagger):
    rng, texts, expected = random.Random(2), [], []
    for offset in range(2 * WINDOW_SIZE):
        kind = PATTERN_KINDS[offset % 4]
        value = {
            "email": f"ann.{rng.randrange(99)}@post{rng.randrange(9)}.example.org",
            "ip": ".".join(str(rng.randrange(10, 256)) for _ in range(4)),
            "card": str(rng.randrange(10**15, 10**16)),
            "phone": f"+1 ({rng.randrange(100, 999)}) 555-01{rng.randrange(10, 99)}",
        }[kind]
        texts.append(f"{(FILLER * 20)[:offset]} {value} {FILLER * 9}")
        expected.append([(kind, offset + 1, offset + 1 + len(value))])
    assert (
        np.mean(
            [
                spans == expected_spans
                for spans, expected_spans in zip(
                    tagger.spans(pa.array(texts)), expected
                )
            ]
        )
        >= 0.95
    )


def test_redacts_alternate_pii_formats_and_preserves_non_pii(spark, tagger):
    pii_placeholders = {
        "ann.42 [at] post [dot] example [dot] org": "[EMAIL]",
        "(202) 555-0143": "[PHONE]",
        "192[.]168[.]10[.]20": "[IP]",
        "4111.1111.1111.1111": "[CARD]",
        "3fa85f6457174562b3fc2c963f66afa6": "[SECRET]",
        "TEST4MADE7UP2KEYXQ9Z": "[SECRET]",
        "ann@10.20.30.40": "[EMAIL]",
    }
    non_pii = [
        "2024-01-15",
        "Version 2.0",
        "1,250,000.00",
        "4111111111111112",
        "300.300.300.300",
        "look at the dot",
    ]
    cases = {**pii_placeholders, **dict(zip(non_pii, non_pii))}
    prefix = "é\U0001f600 " + FILLER * 3000
    docs = numbered(spark, [f"{prefix}{value} {FILLER}" for value in cases])
    redacted = collect_sorted_tuples(
        redact_personal_data(docs, tagger, "n_chars"), "doc_id", "text", "n_chars"
    )
    assert [text.removeprefix(prefix) for _, text, _ in redacted] == [
        f"{expected} {FILLER}" for expected in cases.values()
    ]
    assert all(len(text) == n_chars for _, text, n_chars in redacted)


def test_query_preserves_base_spans_and_adds_only_secrets(
    spark, corpus_dir, sample_documents, tagger, monkeypatch
):
    monkeypatch.setattr(recipes, "personal_data_tagger", lambda *_: tagger)
    rows = queries.personal_data(spark, corpus_dir).collect()
    added_kinds = Counter()
    for row in rows:
        base_spans = find_reference_spans(sample_documents[row.doc_id]["text"])
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert list(row[1:5]) == [
            [span[0] for span in base_spans].count(kind) for kind in PATTERN_KINDS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        added_kinds.update(
            span.split(":")[0]
            for span in row.spans.split(",")
            if span and span not in serialized
        )
    assert len(rows) == len(sample_documents) and added_kinds.keys() == {"secret"}


def test_edge_case_rows_have_no_spans_and_are_unchanged(odd_docs, tagger):
    tagged = find_personal_data(odd_docs, tagger)
    assert collect_sorted_tuples(tagged, "base_spans", "spans") == [([], [])] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert_only_columns_replaced(tagged, "spans")
    assert collect_sorted_tuples(
        redact_personal_data(odd_docs, tagger, "n_chars")
    ) == collect_sorted_tuples(odd_docs)
    assert train_tagger(pattern_examples(odd_docs)) is None


def test_labelled_examples_skips_rows_with_incomplete_labels(spark):
    # The email address is synthetic.
    text = "ask ann@post.example.org now"
    valid_span = ("email", 4, 24, "by hand")
    incomplete_spans = [
        None,
        (None, 4, 24, None),
        ("email", None, 24, None),
        ("email", 4, None, None),
    ]
    rows = [
        (text, [valid_span]),
        (text, None),
        *((text, [valid_span, span]) for span in incomplete_spans),
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int, origin: string>>"
    examples = labelled_examples(spark.createDataFrame(rows, schema)).collect()
    assert examples == [("email", "ask ", "ann@post.example.org", " now")]
