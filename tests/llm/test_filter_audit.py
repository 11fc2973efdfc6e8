"""The filter audit against a plain count, over files that arrive in any order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tickerpulse.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, id long, fails string, n long, part string"


def made_documents(seed, rows=260):
    rng = random.Random(seed)
    words = ["stone", "river", "UP", "DOWN", "é", "a#b", "$5"] + [f"word{i}" for i in range(400)]
    texts = [" ".join(rng.choice(words[rng.choice([0, 2, 7]) :]) for _ in range(rng.choice([3, 99, 100, 120, 300]))) for _ in range(40)]
    texts += [None, "", " \t\n", "ab\x85cd ef", "UPPER" * 30]
    ids = rng.sample(range(10_000), rows)
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in ids]
    return docs + docs[:5] + [(ids[0], docs[1][1], "en")]


def audit_by_hand(docs, labels):
    def failed(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)]
        fails += [bool(re.search(r"[#$%&*|]", text)), any((t or "") == text and i < doc_id for i, t, _ in docs)]
        return {f for f, bad in zip("ABCDE", fails) if bad}

    judged = [(part or "", failed(i, t), *labels.get(i, (0, 0))) for i, t, part in docs]
    orders = ["".join(o) for o in permutations("ABCDE")]
    out, shapley = {}, Counter()
    for part in {j[0] for j in judged}:
        for order in orders:
            left = [j for j in judged if j[0] == part]
            every = left
            for step, f in enumerate(order, 1):
                gone = [j for j in left if f in j[1]]
                left = [j for j in left if f not in j[1]]
                failing = sum(f in j[1] for j in every)
                alone = sum(j[1] == {f} for j in every)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), alone, sum(j[2] == 1 for j in gone), sum(j[3] == 1 for j in gone)]
                shapley[part, f] += len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def audited(spark, folder, root, labels, batches=8):
    table = spark.createDataFrame([(i, q == 1, t == 1) for i, (q, t) in labels.items()], "id long, good boolean, toxic boolean")
    rows = filter_audit.interactions(filter_audit.count_documents(spark, folder, "*.parquet", root, table, batches=batches)).collect()
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


@pytest.mark.parametrize("batches", [1, 3])
def test_files_in_any_order_equal_a_plain_count(spark, tmp_path, batches):
    docs = made_documents(batches)
    labels = {i: (i % 2, i % 3) for i, _, _ in docs[::2]}
    rows = spark.createDataFrame([(*d, 1, "x", 2, "y") for d in docs], SCHEMA)
    rows.repartition(5).write.parquet(f"{tmp_path}/docs")
    assert audited(spark, f"{tmp_path}/docs", f"{tmp_path}/state", labels, batches) == audit_by_hand(docs, labels)


def test_later_files_take_back_earlier_counts(spark, tmp_path):
    docs = sorted(made_documents(7), reverse=True, key=lambda d: d[0])
    for cut in (docs[:90], docs[90:200], docs[200:]):
        spark.createDataFrame([(*d, 1, "x", 2, "y") for d in cut], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
        got = audited(spark, f"{tmp_path}/docs", f"{tmp_path}/state", {})
    assert got == audit_by_hand(docs, {})
    assert audited(spark, f"{tmp_path}/docs", f"{tmp_path}/state", {}) == got


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    labels = spark.createDataFrame([], "id long, good boolean, toxic boolean")
    batches = [spark.createDataFrame([(i, "en", "same") for i in ids], "id long, part string, text string") for ids in ([5, 6], [3, 9])]
    for n, again in ((0, 1), (1, 2)):
        for _ in range(again):
            filter_audit.apply_batch(batches[n], n, str(tmp_path), labels)
    counted = spark.read.parquet(f"{tmp_path}/part_counters").groupBy("fails").sum("n").collect()
    assert {r[0]: r[1] for r in counted if r[1]} == {"A": 1, "AE": 3}


def test_an_empty_table_has_no_parts(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/docs")
    assert audited(spark, f"{tmp_path}/docs", f"{tmp_path}/state", {}) == {}
