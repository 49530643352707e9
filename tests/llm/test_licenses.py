import pytest

from makeready.llm import license_rules
from makeready.llm.licenses import document_licenses, scan_licenses
from makeready.llm.tables import read_corpus
from tests.llm.texts import documents, with_conflicting_columns
from tests.support import assert_rows_equal

# Excerpts of public license texts; the copyright holder is fictional.
MIT = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Permission is hereby granted, free of charge, to any person obtaining a
 * copy of this software, to deal in the Software without restriction:
 *
 * The above copyright notice and this permission notice shall be included
 * in all copies or substantial portions of the Software. */"""
BSD = [
    "Redistribution and use in source and binary forms, with or without\nmodification, ...:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither name may be used to endorse or promote products derived from this software.",
]
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms
# of the GNU {}General Public License as published by the Free Software Foundation, either
# version {} of the License, or (at your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES."""
NOTICE = ", provided that the above copyright notice and this permission notice appear in copies"

CASES = [
    (MIT, ["All-Rights-Reserved", "MIT"], "permissive"),
    ("\n".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n\n".join(BSD[:3]), ["BSD-2-Clause"], "permissive"),
    ("\n".join([BSD[0], BSD[2], BSD[1]]), [], "none"),
    (" A. B. C. D. E. ".join(BSD), [], "none"),
    (GPL.format("", "3"), ["GPL-3.0-or-later"], "copyleft"),
    (GPL.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (ISC.format(NOTICE), ["ISC"], "permissive"),
    (ISC.format(""), ["0BSD"], "permissive"),
    ("Distributed under the GPLv2.", ["GPL-2.0-only"], "copyleft"),
    ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    ("Dual-licensed under MIT or Apache 2.0.", ["Apache-2.0", "MIT"], "permissive"),
    ("LICENCED UNDER THE APACHE LICENCE, VERSION 2.0", ["Apache-2.0"], "permissive"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Shared under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("This map is in the public domain.", ["Public-Domain"], "public-domain"),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("She compared the MIT License with the GPL.", [], "none"),
    ("This file is not licensed under the MIT License.", [], "none"),
    (
        "Some words. " * 50_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = scan_licenses(documents(spark, [text for text, _, _ in CASES])).collect()
    return sorted(rows, key=lambda row: row.doc_id)


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    assert (scanned[number].licenses, scanned[number].license_category) == CASES[
        number
    ][1:]


def test_matches_include_sentence_ranges(scanned):
    assert scanned[0].license_matches == [("All-Rights-Reserved", 1, 1), ("MIT", 2, 3)]


def test_every_clause_pattern_contains_a_keyword():
    for pattern in license_rules.CLAUSES.values():
        assert any(
            keyword in pattern for keyword in license_rules.LICENSE_KEYWORDS
        ), pattern


def test_handles_null_ids_conflicting_columns_and_empty_input(spark):
    docs = documents(spark, [(None, "License: MIT"), (None, "License: MIT")])
    result = scan_licenses(with_conflicting_columns(docs, "licenses", "at"))
    assert_rows_equal(result.select("licenses", "at"), [(["MIT"], "mine")] * 2)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_full_dataset_matches_substring_search(spark, medium_data):
    actual_df = document_licenses(spark, medium_data).filter(
        "array_contains(licenses, 'Apache-2.0')"
    )
    expected_df = read_corpus(spark, medium_data).filter(
        "text ILIKE '%under the Apache License%'"
    )
    assert expected_df.count() > 0
    assert_rows_equal(actual_df.select("doc_id"), expected_df.select("doc_id"))
