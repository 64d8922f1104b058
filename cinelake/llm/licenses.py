"""Licence scanning by sentence rules (after German, Manabe and Inoue, 2010), in built-in functions alone.

A text is split into sentences, each normalised sentence is mapped to the identifier of a known licence sentence,
and the sequence of identifiers is matched against ordered rules. So wrapping, comment marks, case and holders'
names do not matter, while a missing, added or reordered clause does. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from cinelake.llm.license_rules import (
    LICENSE_KEYWORDS,
    SENTENCE_PREFIXES,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

NO_LICENSE = "none"

_UNKNOWN = "UNKNOWN"
_LINE_PREFIX_PATTERN = r"[ \t\r#*/;>!%-]{0,40}"
_NOT_AFTER_ABBREVIATION = r"(?<!\b(?:v|V|Inc|INC|Ltd|Co|Corp)\.)"
_SENTENCE_END_PATTERN = (
    rf"[.!?:](?=\s){_NOT_AFTER_ABBREVIATION}(?<!(?i:identifier|licen[cs]e):)"
)
_SENTENCE_SPLIT_PATTERN = rf"{_SENTENCE_END_PATTERN}|\n{_LINE_PREFIX_PATTERN}(?=\n|{'|'.join(SENTENCE_PREFIXES)})"


def _has_license_keyword(lower_case: Column) -> Column:
    return reduce(or_, (lower_case.contains(cue) for cue in LICENSE_KEYWORDS))


def _case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    (condition, value), *others = cases
    return reduce(lambda chain, case: chain.when(*case), others, when(condition, value))


def _normalise(lower_case: Column) -> Column:
    spelled = replace(
        replace(lower_case, lit("licence"), lit("license")),
        lit("©"),
        lit(" copyright "),
    )
    return trim(regexp_replace(spelled, r"[^a-z0-9]+", " "))


def _identify_sentence(normalised: Column) -> Column:
    known = [
        (normalised.rlike(pattern), name) for name, pattern in SENTENCE_PATTERNS.items()
    ]
    return _case_when([(normalised.isNull(), _UNKNOWN), *known]).otherwise(_UNKNOWN)


def sentence_identifiers(text: Column) -> Column:
    """The identifier of each sentence that has a letter. A text without any cue has none to match."""
    sentences = transform(
        F.filter(
            split(text, _SENTENCE_SPLIT_PATTERN), lambda part: part.rlike(r"\p{L}")
        ),
        lambda s: lower(s),
    )
    normalised = transform(
        sentences,
        lambda sentence: when(_has_license_keyword(sentence), _normalise(sentence)),
    )
    worth_reading = exists(array(lower(text)), _has_license_keyword)
    return when(worth_reading, transform(normalised, _identify_sentence)).otherwise(
        array().cast("array<string>")
    )


def _sequence_pattern(rule: LicenseRule) -> str:
    """The rule as a pattern over identifiers that are each followed by a space."""
    return "".join(
        f"(?:{name[:-1]} )?" if name.endswith("?") else f"{name} "
        for name in rule.sentences.split()
    )


def matching_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """The places in ``rules`` of those that match the identifiers, ascending. No sentence serves two rules."""
    patterns = [_sequence_pattern(rule) for rule in rules]
    sequence = concat(array_join(identifiers, " "), lit(" "))
    notices = regexp_extract_all(sequence, lit(rf"\b(?:{'|'.join(patterns)})"), 0)

    def rule_of(notice: Column) -> Column:
        return _case_when(
            (notice.rlike(f"^{pattern}$"), place)
            for place, pattern in enumerate(patterns)
        )

    return sort_array(array_distinct(transform(notices, rule_of)))


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Add what each whole text says about its licence, replacing columns of these names.

    * ``license_sentences``: the identifiers of its known sentences, in order, as evidence;
    * ``licenses``: every licence it states, once each, in the order of the rules;
    * ``license`` and ``license_family``: the first of these, or ``none``.

    A sentence has one identifier, so of two licences offered in one sentence the first named is reported. Null and
    empty texts get empty lists and ``none``. Repeated rows agree, and an empty table stays empty.
    """
    names = lit([rule.license for rule in rules])
    families = lit([rule.family for rule in rules])
    identified = docs.withColumn(
        "license_sentences", sentence_identifiers(col("text").cast("string"))
    )
    matched = identified.withColumn(
        "licenses", matching_rules(col("license_sentences"), rules)
    )
    main = get("licenses", 0)
    return matched.withColumns(
        {
            "license_sentences": array_remove("license_sentences", _UNKNOWN),
            "licenses": array_distinct(
                transform("licenses", lambda place: get(names, place))
            ),
            "license": coalesce(get(names, main), lit(NO_LICENSE)),
            "license_family": coalesce(get(families, main), lit(NO_LICENSE)),
        }
    )
