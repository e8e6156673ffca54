"""Phrases against brute force, and expressions against recursive evaluation. The notices are made up for the tests."""

import random
import re

import pytest

from nestlake.llm import queries
from nestlake.llm.license_scan import BASE_PHRASES, scan_licenses
from nestlake.llm.license_terms import evaluate, to_postfix
from tests.helpers import row_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, documents

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
SCORES = {
    "CC0-1.0": 0.0,
    "MIT": 0.1,
    "Apache-2.0": 0.2,
    "GPL-2.0+": 0.6,
    "LicenseRef-x": 0.8,
    "CC-BY-NC-SA-4.0": 0.9,
}


def expected_base_stats(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    positions = [position for position, _ in matches] or [None]
    return (
        len(words),
        len(matches),
        positions[0],
        positions[-1],
        sorted({label for _, label in matches}),
    )


def random_expression(rng, depth):
    """Return a random SPDX expression, its expected score, and whether its outermost operator is OR."""
    if not depth or rng.random() < 0.2:
        return *rng.choice(list(SCORES.items())), False
    is_or = rng.random() < 0.5
    operands = [random_expression(rng, depth - 1) for _ in range(2)]
    texts = [
        f"({text})" if operand_is_or and not is_or or rng.random() < 0.2 else text
        for text, _, operand_is_or in operands
    ]
    return (
        (" OR " if is_or else " and ").join(texts),
        (min if is_or else max)(operand[1] for operand in operands),
        is_or,
    )


def test_base_phrases_match_brute_force(spark, odd_docs):
    rng = random.Random(0)
    parts = [
        *BASE_PHRASES,
        "CC-BY-NC",
        "cc by",
        "nc",
        "Apache License, Version 2.0",
        "İ",
        "é",
        "x",
        "sa",
    ]
    separators = ["", " ", " ", "\n_", "\xa0"]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(9))
        for _ in range(200)
    ]
    extra_rows = list(enumerate([*texts, EDGE_CASE_DOCS[-1][1] + " cc by nc"], 100))

    scanned = scan_licenses(
        odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    )

    assert row_multiset(scanned.select(*BASE_COLUMNS)) == row_multiset(
        [
            (doc_id, *expected_base_stats(text))
            for doc_id, text in EDGE_CASE_DOCS + extra_rows
        ]
    )
    assert all(
        set(row.base_labels) <= set(row.labels) and 0 <= row.score <= 1
        for row in scanned.collect()
    )


def test_spdx_tag_parsing_stops_at_next_tag(spark):
    text = "SPDX-License-Identifier:MIT OR " * 20_000 + "ISC"
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [finding.labels for finding in row.findings] == [
        ["invalid-expression"]
    ] * 19_999 + [["isc", "mit"]]


def test_notices_and_spdx_tags_produce_labels_and_score(spark):
    cases = {
        None: ([], 0.0),
        "He went to MIT and got a license.": ([], 0.0),
        "Under the GNU General Public License, version 3.": (["gpl-3"], 0.6),
        "Creative Commons Attribution-NonCommercial": (["cc-by-nc"], 0.9),
        "Released under the MIT License. All rights reserved.": (
            ["all-rights-reserved", "mit"],
            1.0,
        ),
        "é /* SPDX-License-Identifier: (MIT OR GPL-3.0-only) */ AND x": (
            ["gpl-3", "mit"],
            0.1,
        ),
        "# spdx-license-identifier:Apache-2.0.\nOR MIT": (["apache-2"], 0.2),
        "SPDX-License-Identifier: MIT AND\nBSD": (["invalid-expression"], 1.0),
        "Add an SPDX license identifier to each file.": ([], 0.0),
    }
    scanned = sorted(scan_licenses(documents(spark, enumerate(cases))).collect())
    assert [(row.labels, row.score) for row in scanned] == list(cases.values())


def test_expressions_match_recursive_evaluation():
    rng = random.Random(0)
    for text, expected_score, _ in (random_expression(rng, 5) for _ in range(300)):
        assert evaluate(text.encode()).restriction == expected_score, text


def test_with_has_highest_precedence_and_linking_exception_lowers_restriction():
    assert to_postfix("a or b with c and d".split()) == "a b c with d and or".split()
    assert (
        evaluate(b"GPL-2.0-only WITH Classpath-exception-2.0 AND MIT").restriction
        == 0.4
    )
    assert evaluate(b"GPL-2.0-only WITH Other-exception").restriction == 0.6
    assert evaluate(b"(" * 50_000 + b"MIT" + b")" * 50_000).labels == {"mit"}


@pytest.mark.parametrize(
    "text",
    ["", "AND MIT", "MIT OR", "(MIT", "()", "(MIT OR ISC) WITH x", "MIT WITH x WITH y"],
)
def test_malformed_expressions_are_rejected(text):
    with pytest.raises(ValueError):
        evaluate(text.encode())


def test_empty_input(no_docs):
    assert scan_licenses(no_docs).count() == 0


def test_query_matches_brute_force(spark, tables):
    rows = [
        (doc.doc_id, *expected_base_stats(doc.text))
        for doc in spark.read.parquet(f"{tables}/documents.parquet").collect()
    ]
    expected = [(*row[:-1], ",".join(row[-1])) for row in rows]
    assert row_multiset(
        queries.license_scan(spark, tables).select(*BASE_COLUMNS)
    ) == row_multiset(expected)
