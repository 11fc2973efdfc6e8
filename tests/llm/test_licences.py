"""Licence phrases against a plain search, and licence expressions by hand."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.test_corpus import made, odd_rows
from tickerpulse.llm import licences


def places_by_hand(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in licences.BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["MIT", "license", "Apache", "License,", "cc", "BY-", "GNU General", "public\nlicense", "é", "x1", "CC-BY", "\x85", "licenses"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)] + [None, "", "mit license"]
    for row in licences.licence_report(made(spark, texts)).collect():
        base = sorted((f["word"], f["label"]) for f in row["found"] if f["base"])
        assert (row["n_words"], base) == places_by_hand(texts[row["doc_id"]])


@pytest.mark.parametrize(
    ("text", "labels", "permitted"),
    [
        ("MIT", ["mit"], True),
        ("GPL-2.0-only OR MIT AND Apache-2.0", ["apache", "gpl", "mit"], True),
        ("(GPL-2.0-only OR MIT) AND GPL-3.0+", ["gpl", "mit"], False),
        ("mit and gpl-2.0-only with classpath-exception-2.0 or isc */", ["gpl", "isc", "mit"], True),
        ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl"], False),
        ("CC-BY-NC-4.0 for all text", ["cc-by-nc"], False),
    ],
)
def test_expressions(text, labels, permitted):
    assert licences.evaluate(text) == (labels, permitted)


@pytest.mark.parametrize("text", ["", "AND MIT", "(MIT", "MIT OR", "()", "MIT OR )"])
def test_broken_expressions_say_nothing(text):
    assert licences.evaluate(text) is None


def test_an_exception_can_permit_a_licence():
    allowed = frozenset({"gpl with classpath-exception-2.0"})
    assert licences.evaluate("GPL-2.0-only WITH Classpath-exception-2.0", allowed) == (["gpl"], True)


def test_deep_brackets_do_not_overflow():
    assert licences.evaluate("(" * 50_000 + "MIT" + ")" * 50_000) == (["mit"], True)


def test_labels_and_scores(spark):
    texts = ["// SPDX-License-Identifier: MIT OR MPL-2.0\nint x;", "CC BY-NC 4.0", "plain words", None]
    got = {r["doc_id"]: r for r in licences.licence_report(made(spark, texts)).collect()}
    assert [got[i]["labels"] for i in range(4)] == [["mit", "mpl"], ["cc-by", "cc-by-nc"], [], []]
    assert [got[i]["score"] for i in range(4)] == [1.0, 0.75, 0.0, 0.0]
    assert got[0]["stated"][0]["permitted"] and not got[0]["found"]


def test_odd_rows_and_an_empty_table(spark):
    docs = odd_rows(spark)
    assert licences.licence_report(docs).count() == docs.count()
    assert licences.licence_report(docs.limit(0)).count() == 0
