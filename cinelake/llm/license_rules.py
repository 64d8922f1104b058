"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

from __future__ import annotations

from dataclasses import dataclass

# Prefilter: every known sentence contains one of these when lowercased, so other sentences can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "advertising",
    "warrant",
    "liable",
    "domain",
    "under",
    "governed",
    "subject",
)

# A line beginning with one of these notice prefixes starts a new sentence, even if the previous line has no full stop.
SENTENCE_PREFIXES = (
    "All rights",
    "Copyright",
    "Licen",
    "Permission",
    "Redistribution",
    "Released",
    "SPDX",
    "This ",
    "©",
)

_LICENSED_UNDER_PATTERN = r"(?:licensed|released|distributed|published|available|provided|offered|shared|it) under"
_GRANT_PATTERN = (
    rf"(?:(?:{_LICENSED_UNDER_PATTERN}|governed by|subject to)(?: the terms(?: and conditions)? of)?(?: the| an?)?"
    r"|spdx license identifier|^license)"
)
_CC_BY_PATTERN = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = r"(?:sa|share ?alike)"


def _build_grant_pattern(name_pattern: str) -> str:
    """Build a regex that matches an explicit grant of the named licence rather than a mere mention."""
    return rf"{_GRANT_PATTERN} (?:{name_pattern})\b"


def _build_gnu_pattern(long_name: str, short_name: str, version: str = "") -> str:
    name_pattern = rf"(?:gnu )?(?:{long_name} public license|{short_name})"
    publisher_pattern = (
        r"(?: as published by the free software foundation)?(?: either)?"
    )
    return _build_grant_pattern(
        rf"{name_pattern}{publisher_pattern} ?(?:version |v ?)?{version}"
        if version
        else name_pattern
    )


# Maps sentence identifiers to regexes. Patterns follow the public licence texts after normalisation (lowercased,
# words and numbers separated by single spaces, "licence" replaced with "license"). The first match takes precedence.
SENTENCE_PATTERNS = {
    "DENIAL": rf"\b(?:not|never|no longer|isn t|wasn t)(?: be| been)? {_LICENSED_UNDER_PATTERN}",
    "APACHE_2": _build_grant_pattern(
        r"apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?"
    ),
    "APACHE_COPY": r"you may obtain a copy of the license at",
    "APACHE_AS_IS": r"software distributed under the license is distributed on an as is basis",
    "APACHE_SEE": r"see the license for the specific language governing permissions",
    "AGPL_3": _build_gnu_pattern("affero general", "agpl", "3"),
    "LGPL_3": _build_gnu_pattern("lesser general", "lgpl", "3"),
    "LGPL_2": _build_gnu_pattern("(?:lesser|library) general", "lgpl", "2"),
    "GPL_3": _build_gnu_pattern("general", "gpl", "3"),
    "GPL_2": _build_gnu_pattern("general", "gpl", "2"),
    "GPL": _build_gnu_pattern("general", "gpl"),
    "GNU_NO_WARRANTY": r"distributed in the hope that it will be useful but without any warranty",
    "GNU_SEE": r"see the gnu (?:\w+ )?general public license for more details",
    "MPL_2": _build_grant_pattern(
        r"(?:mozilla public license|mpl) (?:version |v ?)?2 0"
    ),
    "MIT": _build_grant_pattern(r"mit(?: style)?(?: license|$)"),
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"the above copyright notice and this permission notice shall be included in all copies",
    "ISC": _build_grant_pattern(r"isc(?: license|$)"),
    "ISC_GRANT": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "BSD_3": _build_grant_pattern(
        r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd"
    ),
    "BSD_2": _build_grant_pattern(r"bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software must display",
    "BSD_NO_ENDORSEMENT": r"promote products derived from this software without specific prior written permission",
    "AS_IS": r"software is provided (?:\w+ ){0,12}as is (?:\w+ ){0,6}warrant",
    "NO_LIABILITY": r"in no event shall (?:\w+ ){1,12}be liable",
    "UNLICENSE": r"free and unencumbered software released into the public domain|"
    + _build_grant_pattern("unlicense"),
    "CC0": _build_grant_pattern(r"cc0|creative commons (?:cc0|zero)"),
    "CC_BY_NC_ND": _build_grant_pattern(rf"{_CC_BY_PATTERN} {_NC} {_ND}"),
    "CC_BY_NC_SA": _build_grant_pattern(rf"{_CC_BY_PATTERN} {_NC} {_SA}"),
    "CC_BY_NC": _build_grant_pattern(rf"{_CC_BY_PATTERN} {_NC}"),
    "CC_BY_ND": _build_grant_pattern(rf"{_CC_BY_PATTERN} {_ND}"),
    "CC_BY_SA": _build_grant_pattern(rf"{_CC_BY_PATTERN} {_SA}"),
    "CC_BY": _build_grant_pattern(_CC_BY_PATTERN),
    "PUBLIC_DOMAIN": r"\b(?:this \w+ is in|dedicated to|released into|placed in(?:to)?) the public domain",
    "OTHER_GRANT": rf"\blicensed under\b|spdx license identifier|{_LICENSED_UNDER_PATTERN} (?:\w+ ){{1,8}}license\b",
    "RIGHTS_RESERVED": r"\ball rights reserved\b",
    "COPYRIGHT": r"^copyright (?:c |copyright )?\d{4}",
}


@dataclass(frozen=True)
class LicenseRule:
    """A licence, its family and the consecutive sentences that identify it. ``?`` marks an optional sentence."""

    license: str
    family: str
    sentences: str


# Rules are in priority order. The first rule that matches at a sentence consumes the whole matched sequence. The
# highest-priority match in a document determines its primary licence, so more restrictive families come first.
# "All rights reserved" comes last because open licences often begin with it.
LICENSE_RULES = (
    LicenseRule("CC-BY-NC-ND", "non_commercial", "CC_BY_NC_ND"),
    LicenseRule("CC-BY-NC-SA", "non_commercial", "CC_BY_NC_SA"),
    LicenseRule("CC-BY-NC", "non_commercial", "CC_BY_NC"),
    LicenseRule("CC-BY-ND", "no_derivatives", "CC_BY_ND"),
    LicenseRule("AGPL-3.0", "copyleft", "AGPL_3 GNU_NO_WARRANTY? GNU_SEE?"),
    LicenseRule("GPL-3.0", "copyleft", "GPL_3 GNU_NO_WARRANTY? GNU_SEE?"),
    LicenseRule("GPL-2.0", "copyleft", "GPL_2 GNU_NO_WARRANTY? GNU_SEE?"),
    LicenseRule("GPL", "copyleft", "GPL GNU_NO_WARRANTY? GNU_SEE?"),
    LicenseRule("LGPL-3.0", "copyleft", "LGPL_3 GNU_NO_WARRANTY? GNU_SEE?"),
    LicenseRule("LGPL-2", "copyleft", "LGPL_2 GNU_NO_WARRANTY? GNU_SEE?"),
    LicenseRule("MPL-2.0", "copyleft", "MPL_2"),
    LicenseRule("CC-BY-SA", "copyleft", "CC_BY_SA"),
    LicenseRule("CC-BY", "permissive", "CC_BY"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "APACHE_2 APACHE_COPY? UNKNOWN? APACHE_AS_IS? APACHE_SEE?",
    ),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING UNKNOWN? BSD_NO_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_NO_ENDORSEMENT",
    ),
    LicenseRule("BSD-3-Clause", "permissive", "BSD_3"),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY AS_IS NO_LIABILITY?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_2"),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE AS_IS? NO_LIABILITY?"),
    LicenseRule("MIT", "permissive", "MIT"),
    LicenseRule("ISC", "permissive", "ISC_GRANT AS_IS NO_LIABILITY?"),
    LicenseRule("ISC", "permissive", "ISC"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT AS_IS NO_LIABILITY?"),
    LicenseRule("Unlicense", "public_domain", "UNLICENSE"),
    LicenseRule("CC0-1.0", "public_domain", "CC0"),
    LicenseRule("public-domain", "public_domain", "PUBLIC_DOMAIN"),
    LicenseRule("unrecognised", "unrecognised", "OTHER_GRANT"),
    LicenseRule("unrecognised", "unrecognised", "BSD_GRANT"),
    LicenseRule("unrecognised", "unrecognised", "MIT_GRANT"),
    LicenseRule("unrecognised", "unrecognised", "ISC_GRANT"),
    LicenseRule("all-rights-reserved", "proprietary", "RIGHTS_RESERVED"),
)
