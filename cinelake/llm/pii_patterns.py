"""Regex patterns for structured PII, and validation rules for each kind of match."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

# Listed in tie-break order for spans with the same start. Only the tagger detects secrets, such as access tokens.
KINDS = ("email", "ip", "card", "phone", "secret")
PATTERN_KINDS = KINDS[:4]

# The optional domain and the lookbehind do not affect results. They avoid rescanning a long run from every character.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_REQUIRED_CHAR_BY_KIND = {"email": "@", "ip": ".", "card": "", "phone": "+"}

# A text must contain one of these characters to produce a valid match.
PREFILTER_PATTERN = "[0-9@]"

_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"\S+ ?(?:@|[\[(]at[\])]) ?\w.*(?:\.|\bdot\b).*\w|\S+ at [\w-]+(?: dot [\w-]+)+"
)
_OBFUSCATED_DOT_PATTERN = re.compile(r"\[\.\]|\(\.\)| dot ")
_SECRET_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9_+/-]{16,}")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) << (pos % 2) for pos, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = extract_digits(value)
    return (
        14 <= len(digits) <= 19 and passes_luhn(digits)
        if kind == "card"
        else 10 <= len(digits) <= 15
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind. Invalid matches are dropped and not retried."""
    kinds = (kind for kind in PATTERN_KINDS if _REQUIRED_CHAR_BY_KIND[kind] in text)
    matches = (
        (kind, match) for kind in kinds for match in _PATTERNS[kind].finditer(text)
    )
    return sort_spans(
        Span(kind, *match.span())
        for kind, match in matches
        if _is_valid(kind, match[0])
    )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a possibly obfuscated value could be PII of this kind.

    This check is needed because the tagger cannot count digits or compute a checksum.
    """
    if kind == "email":
        return (
            len(value) <= 320 and _OBFUSCATED_EMAIL_PATTERN.fullmatch(value) is not None
        )
    if kind == "ip":
        deobfuscated = _OBFUSCATED_DOT_PATTERN.sub(".", value)
        return _PATTERNS["ip"].fullmatch(deobfuscated) is not None and _is_valid(
            "ip", deobfuscated
        )
    if kind == "secret":
        return (
            _SECRET_TOKEN_PATTERN.fullmatch(value) is not None
            and bool(extract_digits(value))
            and any(map(str.isalpha, value))
        )
    return re.fullmatch(r"[0-9 ()+./-]+", value) is not None and _is_valid(kind, value)
