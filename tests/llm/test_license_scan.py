"""Tests for license rule labels, keyword prefilters and overlap suppression."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from factfold.llm.license_rules import LICENSE_RULES
from factfold.llm.license_scan import (
    Detection,
    scan_licenses,
    suppress_overlapping_detections,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df

LICENSE_STATEMENTS = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "Under the GNU General Public License, version 3.": {"gpl-3.0"},
    "GNU General\nPublic License v2 or (at your option) any later version": {
        "gpl-2.0-or-later"
    },
    "See the GNU Lesser General Public License for details.": {"lgpl"},
    "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "Creative Commons Attribution-NonCommercial-ShareAlike": {"cc-by-nc-sa"},
    "https://creativecommons.org/licenses/by-sa/3.0/": {"cc-by-sa-3.0"},
    "Tous droits réservés. ISC license or MIT license": {
        "all-rights-reserved",
        "isc",
        "mit",
    },
    "Submit license forms; mit licenses; émit license; die Lizenz mit dem Apache": set(),
    "word " * 200_000 + "mit license " * 3_000: {"mit"},
}


def brute_force_license_scan(text):
    """Return the word count and all rule matches, without keyword prefiltering."""
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    normalised_text = f" {b' '.join(words).decode()} "
    return len(words), Counter(
        (normalised_text.count(" ", 0, match.start()), rule.label)
        for rule in LICENSE_RULES
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised_text)
    )


def test_assigns_most_specific_license_labels(spark):
    result = scan_licenses(
        create_documents_df(spark, list(enumerate(LICENSE_STATEMENTS)))
    ).collect()
    labels = {
        row.doc_id: {d.label for d in row.detections if not d.suppressed}
        for row in result
    }
    assert labels == dict(enumerate(LICENSE_STATEMENTS.values()))


def test_detections_match_brute_force(spark):
    def to_hashable(doc_id, n_words, detection_counts):
        return doc_id, n_words, frozenset(detection_counts.items())

    rows = [
        *enumerate(list(LICENSE_STATEMENTS)[:-1]),
        (20, "ends in mit"),
        (21, "license"),
        *EDGE_CASE_ROWS,
    ]
    result = scan_licenses(create_documents_df(spark, rows, partitions=1)).collect()
    assert Counter(
        to_hashable(
            row.doc_id, row.n_words, Counter((d.start, d.label) for d in row.detections)
        )
        for row in result
    ) == Counter(
        to_hashable(doc_id, *brute_force_license_scan(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("first", range(0, len(LICENSE_RULES), 50))
@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=st.data())
def test_every_rule_match_contains_a_prefilter_keyword(first, data):
    for rule in LICENSE_RULES[first : first + 50]:
        match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(match.split(" ")) & set(rule.keywords.split()), rule


def test_priority_and_containment_resolve_overlaps():
    high_priority = Detection(0, 4, 90, 5)
    overlapped = Detection(3, 9, 60, 1)
    low_priority = Detection(5, 7, 40, 2)
    enclosing = Detection(10, 15, 60, 3)
    contained = Detection(11, 13, 60, 0)
    partial_overlap = Detection(14, 17, 60, 0)
    detections = [
        high_priority,
        overlapped,
        low_priority,
        enclosing,
        contained,
        partial_overlap,
        enclosing._replace(rule=4),
    ]
    assert suppress_overlapping_detections(detections) == {
        high_priority,
        low_priority,
        enclosing,
        partial_overlap,
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
