"""Cleaning and tokenising free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# The C0 control characters, except tab, line feed and carriage return.
CONTROL_CHARACTERS = r"[\x00-\x1F&&[^\t\n\r]]"

# Matches runs of Unicode whitespace, except a single plain space, which needs no replacement.
IRREGULAR_WHITE_SPACE = r"(?U)\s(?:\s+|(?<! ))"

# A term is a run of two or more Unicode letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def strip_control_characters(text: Column) -> Column:
    return regexp_replace(text, CONTROL_CHARACTERS, "")


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def collapse_white_space(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, IRREGULAR_WHITE_SPACE, " "))


def terms(text: Column) -> Column:
    """Tokenise text into lowercase terms, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)
