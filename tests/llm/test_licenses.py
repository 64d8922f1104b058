"""Test license scanning on notices based on public license texts, with fictitious copyright holders."""

import textwrap

import pytest

from cinelake.llm import queries
from cinelake.llm.license_rules import (
    LICENSE_KEYWORDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)
from cinelake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_only_columns_replaced,
    numbered,
    prose,
)
from tests.support import get_physical_plan, collect_sorted_tuples

BSD_GRANT = (
    "Copyright (c) 2020 Example Inc. All rights reserved. Redistribution and use in source and binary forms, with or "
    "without modification, are permitted provided that the following conditions are met:"
)
SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright notice and this list of conditions."
BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above copyright notice in the documentation."
NON_ENDORSEMENT_CLAUSE = (
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies of the Software."
GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 2 of the License, or any later one."
)

CASES = {
    f"{BSD_GRANT} {SOURCE_CLAUSE} {BINARY_CLAUSE} {NON_ENDORSEMENT_CLAUSE} {AS_IS}": [
        "BSD-3-Clause",
        "all-rights-reserved",
    ],
    f"{BSD_GRANT} {SOURCE_CLAUSE} {BINARY_CLAUSE} {AS_IS}": [
        "BSD-2-Clause",
        "all-rights-reserved",
    ],
    f"{BSD_GRANT} {BINARY_CLAUSE} {SOURCE_CLAUSE} {AS_IS}": [
        "unrecognised",
        "all-rights-reserved",
    ],
    f"{BSD_GRANT} {SOURCE_CLAUSE} {BINARY_CLAUSE} You must pay us. {AS_IS}": [
        "unrecognised",
        "all-rights-reserved",
    ],
    f"{MIT_GRANT} {MIT_NOTICE} {AS_IS}": ["MIT"],
    f"{MIT_GRANT} {AS_IS}": ["MIT-0"],
    GPL: ["GPL-2.0"],
    GPL.replace("GNU", "GNU Lesser").replace("2", "3"): ["LGPL-3.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence.": [
        "CC-BY-NC-SA"
    ],
    "Released under the MIT License. Released under the MIT License. Licensed under GPLv3.": [
        "GPL-3.0",
        "MIT",
    ],
    "Licensed under the Imaginary Terms of Use.": ["unrecognised"],
    "This work is not licensed under the MIT License.": [],
    "We compared the MIT License with the GNU General Public License.": [],
}


@pytest.mark.parametrize(
    "layout",
    [
        str,
        str.upper,
        lambda notice: textwrap.indent(
            textwrap.fill(notice, 48, break_on_hyphens=False), " * "
        ),
    ],
    ids=["plain", "capitals", "wrapped comment"],
)
def test_classifies_notices_by_sentence_content_and_order(spark, layout):
    actual = collect_sorted_tuples(
        scan_licenses(numbered(spark, map(layout, CASES))), "doc_id", "licenses"
    )
    assert actual == list(enumerate(CASES.values()))


def test_detects_notice_at_end_of_long_text_and_reports_matched_sentences(spark):
    text = (
        prose(1, 60_000).replace("ka ", "ka. ")
        + "\nCopyright 2021 Someone\nLicensed under CC BY-NC 4.0"
    )
    actual = collect_sorted_tuples(
        scan_licenses(numbered(spark, [text])),
        "license",
        "license_family",
        "license_sentences",
    )
    assert actual == [("CC-BY-NC", "non_commercial", ["COPYRIGHT", "CC_BY_NC"])]


def test_query_detects_sample_corpus_licenses_without_python_udfs_or_shuffles(
    spark, corpus_dir, sample_documents
):
    license_by_keyword = {
        "BY-NC": "CC-BY-NC",
        "General Public": "GPL-3.0",
        "Apache": "Apache-2.0",
        "MIT License": "MIT",
        "rights reserved": "all-rights-reserved",
    }
    scanned_df = queries.license_scan(spark, corpus_dir)
    assert dict(scanned_df.select("doc_id", "licenses").collect()) == {
        doc_id: ",".join(
            name
            for keyword, name in license_by_keyword.items()
            if keyword in row["text"]
        )
        for doc_id, row in sample_documents.items()
    }
    plan = get_physical_plan(scanned_df)
    assert not any(node in plan for node in ("Python", "Arrow", "RDD", "Exchange"))


def test_edge_case_rows_have_no_license(odd_docs):
    scanned_df = scan_licenses(odd_docs)
    assert collect_sorted_tuples(
        scanned_df, "license", "licenses", "license_sentences"
    ) == [("none", [], [])] * len(EDGE_CASE_DOCUMENTS)
    assert_only_columns_replaced(scanned_df, "license", "licenses")


def test_rules_reference_known_sentences_and_every_pattern_contains_a_keyword():
    assert {
        name.rstrip("?") for rule in LICENSE_RULES for name in rule.sentences.split()
    } <= {*SENTENCE_PATTERNS, "UNKNOWN"}
    assert all(
        any(keyword in pattern for keyword in LICENSE_KEYWORDS)
        for pattern in SENTENCE_PATTERNS.values()
    )
