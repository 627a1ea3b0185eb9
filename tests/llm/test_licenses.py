"""Tests for license signature prefiltering, overlap resolution and base phrase matching."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import queries
from cabstand.llm.licenses import (
    BASE_PHRASES,
    LicenseScanner,
    read_signatures,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    read_sample_rows,
)

SIGNATURES = read_signatures()
SCANNER = LicenseScanner(SIGNATURES, {})


def reference_match_positions(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = tuple(
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    )
    return len(words), matches


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        (
            "the GNU General Public License, version 3 or any later",
            ["gpl-3.0-or-later"],
        ),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
            ["cc-by-nc-sa-4.0"],
        ),
        ("CC BY-NC 4.0. All rights reserved.", ["cc-by-nc-4.0", "all-rights-reserved"]),
        ("https://www.gnu.org/licenses/agpl-3.0.html", ["agpl-3.0"]),
        ("This file is not released under the MIT License.", []),
        ("Er kam mit einer Lizenz, and submit licenses to Apache helicopters", []),
    ],
)
def test_scan_returns_most_specific_match(text, labels):
    assert [detection.label for detection in SCANNER.scan(text.encode())[1]] == labels


def test_overlaps_resolve_by_priority_but_containment_takes_precedence_within_tier():
    signature_text = "[first 1]\ninner b c\nouter a b c\nleft x y\nright y z\n[second 0.5]\nwide w x y"
    detections = LicenseScanner(read_signatures(signature_text), {}).scan(
        b"a b c, b c, w x y z, y z"
    )[1]
    assert [detection.label for detection in detections] == [
        "outer",
        "inner",
        "left",
        "right",
    ]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.data())
def test_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(SIGNATURES))
    text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert rule.keywords() <= set(text.encode().split(b" "))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_base_phrases_are_reported_regardless_of_context(spark, rows):
    rows = rows and rows + [
        (
            10,
            "MIT_license mit\n\nLICENSE, not licensed under the MIT License; émit license",
        ),
        (
            11,
            "Lesser General-Public-License apache licenses "
            + "apache license " * 5_000,
        ),
    ]
    actual = (
        (
            doc_id,
            num_words,
            tuple((d.start, d.label) for d in detections if d.tier == "base"),
        )
        for doc_id, num_words, detections in scan_licenses(
            make_documents_df(spark, rows)
        ).collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_match_positions(text)) for doc_id, text in rows
    )


def test_query_matches_reference_on_sample_data(spark, small_dir):
    texts = dict(read_sample_rows(small_dir, "doc_id", "text"))
    for row in queries.license_summary(spark, small_dir).collect():
        num_words, matches = reference_match_positions(texts.pop(row.doc_id))
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (num_words, len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert bool(row.labels) == (0 < row.score <= 1)
    assert not texts
