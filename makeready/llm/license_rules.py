"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Patterns are regular expressions over a normalised sentence: lower case, American spelling, and a
single space replacing anything other than letters, digits, plus signs and dots within numbers.
"""

from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES

# Prefilter: every known sentence contains one of these, so other sentences can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "warrant",
    "software",
    "domain",
    "endorse",
    "under",
    "governed",
    "covered",
    "terms",
    "later",
)

# Distinctive phrases that identify sentences in the standard licence texts.
CLAUSES = {
    "rights-reserved": "all rights reserved",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "above copyright notice and this permission notice .{0,40}shall be included",
    "boost-grant": "permission is hereby granted free of charge to any person or organization",
    "boost-notice": "copyright notices in the software and this entire statement",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc-notice": "provided that the above copyright notice and this permission notice appear",
    "isc-disclaimer": "software is provided as is and .{0,60}disclaims? all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions? of source code must retain",
    "bsd-binary": "redistributions? in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "origin of this software must not be misrepresented",
    "zlib-altered": "must not be misrepresented as being the original software",
    "unlicense-release": "free and unencumbered software released into the public domain",
    "unlicense-grant": "free to copy modify publish use compile sell or distribute this software",
    "dedication": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "later-version": r"any later version|\d or later|\d\+",
}

# A sentence that names a licence counts as a grant only if it matches this and is not negated.
GRANT_PATTERN = (
    "(?:licensed|released|distributed|published|available|provided|shared|offered|modify it) under"
    "|(?:governed|covered) by|subject to the terms of|spdx license identifier|^license "
)
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|n t) (?:\w+ ){0,2}(?:under|governed|covered|subject)\b"
)
VERSION_PATTERN = r"(?:[a-z ]{0,80}? (?:version|v) ?| license v?| ?v?)([1-4](?:\.\d)?)(?![\d.]| clause)"


class LicenseFamily(NamedTuple):
    """A licence family's name pattern, its category, and whether it is versioned."""

    pattern: str
    category: str
    has_versions: bool = True


def _build_creative_commons_families() -> dict[str, LicenseFamily]:
    commercial_patterns = {"": "", "-NC": " (?:nc|non ?commercial)"}
    reuse_patterns = {
        "": "",
        "-SA": " (?:sa|share ?alike)",
        "-ND": " (?:nd|no ?deriv[a-z]*)",
    }
    suffix_lookahead = rf"\b(?!(?:{commercial_patterns['-NC']}|{reuse_patterns['-SA']}|{reuse_patterns['-ND']})\b)"
    return {
        f"CC-BY{commercial}{reuse}": LicenseFamily(
            f"(?:cc by|creative commons attribution){commercial_patterns[commercial]}{reuse_patterns[reuse]}{suffix_lookahead}",
            {"": PERMISSIVE, "-SA": COPYLEFT}.get(commercial + reuse, RESTRICTED),
        )
        for commercial, reuse in product(commercial_patterns, reuse_patterns)
    }


# Keyed by the SPDX identifier without its version.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(r"mit\b", PERMISSIVE, has_versions=False),
    "ISC": LicenseFamily(r"isc\b", PERMISSIVE, has_versions=False),
    "Zlib": LicenseFamily(r"zlib\b", PERMISSIVE, has_versions=False),
    "BSD-2-Clause": LicenseFamily(
        "bsd 2 clause|(?:2 clause|simplified) bsd", PERMISSIVE, False
    ),
    "BSD-3-Clause": LicenseFamily(
        "bsd 3 clause|(?:3 clause|new|modified) bsd", PERMISSIVE, False
    ),
    "BSD": LicenseFamily(
        r"(?<!clause |simplified |new |modified )bsd\b(?! \d)", PERMISSIVE, False
    ),
    "Apache": LicenseFamily(r"apache\b(?! software foundation)", PERMISSIVE),
    "BSL": LicenseFamily("boost software license", PERMISSIVE),
    "MPL": LicenseFamily(r"mozilla public license|mpl(?=v?\d|\b)", COPYLEFT),
    "EPL": LicenseFamily(r"eclipse public license|epl(?=v?\d|\b)", COPYLEFT),
    "GPL": LicenseFamily(
        r"(?<!lesser |library |affero )general public license|gpl(?=v?\d|\b)", COPYLEFT
    ),
    "LGPL": LicenseFamily(
        r"(?:lesser|library) general public license|lgpl(?=v?\d|\b)", COPYLEFT
    ),
    "AGPL": LicenseFamily(r"affero general public license|agpl(?=v?\d|\b)", COPYLEFT),
    "GFDL": LicenseFamily(r"free documentation license|gfdl(?=v?\d|\b)", COPYLEFT),
    "Unlicense": LicenseFamily(r"unlicense\b", PUBLIC_DOMAIN, has_versions=False),
    "CC0": LicenseFamily(r"cc0\b|creative commons zero", PUBLIC_DOMAIN),
    **_build_creative_commons_families(),
}


class LicenseRule(NamedTuple):
    """An ordered sequence of sentence identifiers that identifies a licence.

    A grant sentence has the identifier ``grant:<licence>``, and ``$1`` is the rule's capture group.
    """

    license: str
    sentences: str


# Rules are tried in order, so a rule must come before any rule that is a prefix of it.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    LicenseRule("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorsement"),
    LicenseRule("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    LicenseRule("MIT", "mit-grant mit-notice"),
    LicenseRule("BSL-1.0", "boost-grant boost-notice"),
    LicenseRule("ISC", "isc-grant isc-notice"),
    LicenseRule("0BSD", "isc-grant isc-disclaimer"),
    LicenseRule("Zlib", "zlib-grant zlib-origin zlib-altered"),
    LicenseRule("Unlicense", "unlicense-release unlicense-grant"),
    LicenseRule("$1-or-later", r"grant:((?:[AL]?GPL|GFDL)-\S+) later-version"),
    LicenseRule("$1-only", r"grant:((?:[AL]?GPL|GFDL)-\S+)"),
    LicenseRule("$1", r"grant:(\S+)"),
    LicenseRule("Public-Domain", "dedication"),
    LicenseRule("All-Rights-Reserved", "rights-reserved"),
)

CATEGORY_BY_LICENSE = {
    name: family.category for name, family in LICENSE_FAMILIES.items()
} | {
    "BSD-4-Clause": PERMISSIVE,
    "0BSD": PERMISSIVE,
    "Public-Domain": PUBLIC_DOMAIN,
    "All-Rights-Reserved": PROPRIETARY,
}
