"""PII detection and redaction: regex patterns provide a baseline, and a trained tagger adds the spans they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, concat_ws, length, transform

from cinelake.llm.batches import (
    Columns,
    add_text_columns,
    unique_column_name,
    sanitized_text,
)
from cinelake.llm.pii_patterns import (
    PREFILTER_PATTERN,
    Span,
    sort_spans,
    is_plausible,
    find_pattern_spans,
)
from cinelake.llm.pii_tagger import PiiTagger, extract_examples

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Matches a long value assigned to a credential-like name, or a long run of uppercase letters and digits.
# Used only to label training data.
_SECRET_PATTERN = re.compile(
    r"(?:(?i:key|token|secret|password) ?[=:] ?[\"']?|\b(?=[A-Z0-9]{20}))([A-Za-z0-9_+/-]{16,})"
)


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Return the texts, replacing those that cannot match any pattern with empty strings."""
    return pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def pattern_examples(docs: DataFrame) -> DataFrame:
    """Build tagger training examples from an unannotated corpus, using pattern matches as weak labels."""

    def label_text(text: str) -> list[Span]:
        secrets = [
            match
            for match in _SECRET_PATTERN.finditer(text)
            if is_plausible("secret", match[1])
        ]
        return [
            *find_pattern_spans(text),
            *(Span("secret", *match.span(1)) for match in secrets),
        ]

    return extract_examples(
        docs.select(sanitized_text()),
        lambda batch: map(label_text, _prefilter_texts(batch["text"])),
    )


def _align_to_token_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Adjust a span's boundaries so that it neither splits an ASCII alphanumeric token nor ends in punctuation."""

    def is_token_char(pos: int) -> bool:
        return 0 <= pos < len(text) and text[pos].isascii() and text[pos].isalnum()

    while start < end and not (is_token_char(start) or text[start] in "+("):
        start += 1
    while start < end and not is_token_char(end - 1):
        end -= 1
    while start < end and is_token_char(start) and is_token_char(start - 1):
        start -= 1
    while start < end and is_token_char(end):
        end += 1
    return start, end


def _filter_tagger_spans(
    text: str, base_spans: list[Span], tagger_spans: list[Span]
) -> Iterator[Span]:
    """Yield the tagger spans that are plausible and overlap neither a base span nor each other."""
    covered = bytearray(len(text))
    for _, start, end in base_spans:
        covered[start:end] = b"\1" * (end - start)
    aligned_end = 0
    for kind, start, end in tagger_spans:
        if start >= aligned_end:
            start, aligned_end = _align_to_token_boundaries(text, start, end)
            if covered.find(1, start, aligned_end) < 0 and is_plausible(
                kind, text[start:aligned_end]
            ):
                yield Span(kind, start, aligned_end)


def _detect_spans(
    tagger: PiiTagger | None, texts: pa.Array
) -> tuple[list[list[Span]], list[list[Span]]]:
    base_spans_by_text = [
        find_pattern_spans(text) if text else [] for text in _prefilter_texts(texts)
    ]
    if tagger is None:
        return base_spans_by_text, base_spans_by_text
    return base_spans_by_text, [
        (
            sort_spans(
                [
                    *base_spans,
                    *_filter_tagger_spans(text.as_py(), base_spans, tagger_spans),
                ]
            )
            if tagger_spans
            else base_spans
        )
        for text, base_spans, tagger_spans in zip(
            texts, base_spans_by_text, tagger.spans(texts)
        )
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame, tagger: PiiTagger | None) -> DataFrame:
    """Add or replace ``base_spans`` (pattern matches) and ``spans`` (pattern matches plus tagger spans).

    A span is ``(kind, start, end)`` in code points, end exclusive; lists are sorted by start, then by kind. Base
    spans of different kinds may overlap. The tagger scans every text in full. Null and empty texts get empty lists,
    duplicate rows get identical results, and empty input produces empty output.
    """
    return add_text_columns(
        docs,
        partial(_detect_spans, tagger),
        f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )


def redact_personal_data(
    docs: DataFrame, tagger: PiiTagger | None, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. ``length_column``, if present, is recomputed for redacted
    texts. Texts without spans, including nulls, and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> Columns:
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, _detect_spans(tagger, texts)[1])
            ]
        ]

    redacted_col = unique_column_name(docs, "redacted")
    updates = {"text": coalesce(redacted_col, "text")}
    if length_column in docs.columns:
        updates[length_column] = coalesce(length(redacted_col), length_column)
    return (
        add_text_columns(docs, redact, f"{redacted_col} string")
        .withColumns(updates)
        .drop(redacted_col)
    )


def format_spans(spans_col: str) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
