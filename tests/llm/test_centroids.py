"""Clusters of vectors against plain whole-number arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tickerpulse.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, id long, v string, lead string"


def made_vectors(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", "y") for i, v in vectors], SCHEMA)


def clustered_by_hand(vectors, count, rounds):
    rows = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors}
    order = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    middles = [rows[i] for i in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles))

    for _ in range(rounds):
        held = {}
        for v in rows.values():
            held.setdefault(nearest(v)[1], []).append(v)
        for c, members in held.items():
            middles[c] = [sum(column) // len(members) for column in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in rows.items()}, middles


@pytest.mark.parametrize("kind", ["spread", "ties", "large"])
def test_clusters_equal_plain_arithmetic(spark, kind):
    rng = random.Random(kind)
    draw = {"spread": lambda: rng.gauss(0, 0.2), "ties": lambda: rng.choice([-1 / 64, 0.0, 1 / 64]), "large": lambda: rng.uniform(-1e5, 1e5)}[kind]
    size = 6 if kind == "ties" else 64
    vectors = [(i, [draw() for _ in range(size)]) for i in range(400)]
    got, middles = centroids.clustered(made_vectors(spark, vectors).repartition(7), components=size, count=9)
    want, want_middles = clustered_by_hand(vectors, 9, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got.collect()} == want
    assert middles.tolist() == want_middles


def test_unusable_vectors_are_left_out(spark):
    good = [0.5] * 64
    odd = [None, [], good[1:], [*good[1:], None], [*good[1:], float("nan")], [*good[1:], float("-inf")], [3e38] * 64]
    rows = made_vectors(spark, [(1, good), (1, good), (None, good), *enumerate(odd, 10)])
    got = centroids.clustered(rows)[0].collect()
    assert sorted((r["vec_id"] or 0) for r in got) == [0, 1, 1, 16]
    assert centroids.clustered(rows.filter("vec_id = 16"))[0].count() == 1
    assert centroids.clustered(rows.limit(0))[0].count() == 0
