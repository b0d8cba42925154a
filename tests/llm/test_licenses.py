"""Licence scan on texts made up for the test."""

import re
import time

import pytest

from pricepanel.llm.licenses import BASE_PHRASES, evaluate_expression, scan_licenses, scan_text

TEXTS = [
    None, "", "  \n ", "plain words only",
    "Licensed under CC BY-NC 4.0.", "cc by cc BY cc by", "GNU General Public License or MIT License",
    "All rights reserved. All Rights\nReserved", "É cc by é", "xcc by", "cc byé", "a\x00cc\x7fby\x1b",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause\ncode",
    "SPDX-License-Identifier:", "word " * 50_000 + "all rights reserved",
]


def brute_force(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, labels = [], set()
    for phrase, label in BASE_PHRASES.items():
        parts = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(parts)] == parts:
                places.append(i)
                labels.add(label)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))


def test_base_phrases_match_brute_force(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "repeated")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[1:6] == brute_force(TEXTS[row.doc_id]), row
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_labels_and_scores_of_notices(spark):
    found = {r.doc_id: r for r in scan_licenses(
        spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect()}
    assert found[3].labels == "" and found[3].score == 0
    assert found[4].labels == "cc-by,cc-by-nc" and found[4].score == 0.9
    assert found[6].labels == "gpl,mit" and found[6].score == 0.1
    assert found[12].labels == "bsd,gpl,mit" and found[12].score == 0.1
    assert found[14].score == 1


@pytest.mark.parametrize("expression, value", [
    ("mit or gpl", 0.1), ("mit and gpl", 0.6), ("gpl with exception", 0.48), ("( mit or gpl ) and bsd", 0.1),
    ("mit or gpl and agpl", 0.1), ("( mit or gpl ) and agpl", 0.7), ("or", None), ("mit or", 0.1), (") mit (", 0.1),
    ("mit gpl", 0.6), ("", None),
])
def test_expressions(expression, value):
    result = evaluate_expression(expression.split())
    assert result == (value if value is None else pytest.approx(value))


@pytest.mark.parametrize("text, labels, score", [
    ("Please add an SPDX-License-Identifier line to every source file.", "", 0.0),
    ("<!-- SPDX-License-Identifier: MIT -->", "mit", 0.1), ("# SPDX-License-Identifier: mitigation of risks", "", 0.0),
    ("SPDX-License-Identifier: GPL-2.0+ or later if you wish", "gpl", 0.6), ("SPDX-License-Identifier: LicenseRef-own", "", 0.0),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0) */ int main", "apache,mit", 0.1),
])
def test_tags_end_with_their_expression(text, labels, score):
    assert scan_text(text)[5:] == (labels, pytest.approx(score))


def test_very_many_phrases():
    text = "under the cc by nc or gnu lesser general public license and " * 20_000
    begun = time.monotonic()
    found = scan_text(text)
    assert found[:4] == (240_000, 40_000, 2, 12 * 19_999 + 8)
    assert time.monotonic() - begun < 2


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
