"""Learned word weights against a direct solution of their equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickerpulse.operators import lexicon
from tickerpulse.sources.tables import LEXICON_TERMS, TRAINING_THREADS

WORDS = ["moon", "puts", "hold", "gain", "loss", "calls", "dip", "rally", "bag"]
FLIP = {"positive": "negative", "negative": "positive", "neutral": "neutral"}


def examples(spark, rows):
    """Made-up labeled threads from (label, text) pairs."""
    fields = [f.name for f in TRAINING_THREADS]
    full = [{"example_id": i, "forum": "f", "sentiment_label": label, "post_title": text} for i, (label, text) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in full], TRAINING_THREADS)


def solve(rows, texts):
    """The weights from the full matrix of neighbours."""
    held, labeled = [set(t.split()) for t in texts if t], [(label, set(t.split())) for label, t in rows]
    names = sorted(set().union(*held, *[w for _, w in labeled]))
    at = {w: i for i, w in enumerate(names)}
    shared = np.zeros((len(names), len(names)))
    for words in held:
        for a in words:
            for b in words - {a}:
                shared[at[a], at[b]] += 1
    n = np.array([sum(w in words for _, words in labeled) for w in names])
    s = np.array([sum({"positive": 1, "negative": -1}.get(label, 0) for label, words in labeled if w in words) for w in names])
    mean = shared / np.maximum(shared.sum(axis=1, keepdims=True), 1)
    weights = np.linalg.solve(np.diag(n + 6.0) - 5 * mean, s)
    return {w: (n[i], weights[i]) for w, i in at.items()}


def test_weights_solve_all_equations_at_once(spark, tmp_path):
    rng = random.Random(4)
    text = lambda most: " ".join(rng.choices(WORDS, k=rng.randint(1, most)))
    texts = [text(4) for _ in range(60)] + ["moon rally"] * 30 + ["alone", "", None, "unseen pair"]
    rows = [(rng.choice(list(FLIP)), text(3)) for _ in range(12)] + [("positive", "moon labeled")] * 2
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    learn = lambda rows, name: {r["word"]: (r["examples"], r["weight"]) for r in lexicon.learn_weights(examples(spark, rows), table, str(tmp_path / name)).collect()}
    got, want = learn(rows, "a"), solve(rows, texts)
    assert got.keys() == want.keys()
    assert all(got[w] == (want[w][0], pytest.approx(want[w][1], abs=1e-6)) for w in want)
    flipped = learn([(FLIP[label], t) for label, t in rows], "b")
    assert all(flipped[w][1] == pytest.approx(-got[w][1], abs=2e-6) for w in got)


def test_empty_tables_and_unknown_labels(spark, tmp_path):
    none = spark.createDataFrame([], "text string")
    assert lexicon.learn_weights(examples(spark, []), none, str(tmp_path / "a")).count() == 0
    with pytest.raises(Exception, match="invalid sentiment_label"):
        lexicon.learn_weights(examples(spark, [("great", "")]), none, str(tmp_path / "b")).count()


def test_extended_lexicon_adds_strong_new_words_only(spark):
    fixed = spark.createDataFrame([("base", "good", 2.0), ("finance", "moon", 1.0)], "source string, term string, weight double").select(*LEXICON_TERMS.names)
    learned = spark.createDataFrame([("moon", 2, -0.9), ("bag", 3, -0.5), ("the", 9, 0.01)], "word string, examples long, weight double")
    rows = lexicon.extended_lexicon(fixed, lexicon.with_current_weight(learned, fixed)).select("source", "term", "weight").collect()
    assert sorted(map(tuple, rows)) == [("base", "good", 2.0), ("finance", "bag", -0.5), ("finance", "moon", 1.0)]
