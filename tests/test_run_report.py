"""Run reports against a plain count over the stored threads."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tickerpulse.operators.report import AVERAGES, LABELS
from tickerpulse.plans import backfill
from tickerpulse.sources import storage


def plain_report(posts, tickers):
    """(section, item) to its threads, for the threads of one run."""
    groups = {("all", ""): posts, ("with_tickers", ""): [p for p in posts if tickers.get(p["post_id"])]}
    for section, column in LABELS.items():
        for p in posts:
            groups.setdefault((section, p[column]), []).append(p)
    for p in sorted(posts, key=lambda p: (-p["num_comments"], p["post_id"]))[:5]:
        groups["top_posts", str(p["post_id"])] = [p]
    named = {t: [p for p in posts if t in tickers.get(p["post_id"], ())] for ts in tickers.values() for t in ts}
    for t in sorted((t for t in named if named[t]), key=lambda t: (-len(named[t]), t))[:10]:
        groups["top_tickers", t] = named[t]
    return {k: v for k, v in groups.items() if v}


def test_reports_count_the_stored_threads(spark, tmp_path):
    got = backfill.run_report(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    posts = storage.read_table(spark, str(tmp_path), storage.POSTS_RAW, backfill.REPORTED).collect()
    tickers = {}
    for r in storage.read_table(spark, str(tmp_path), storage.STOCK_MENTIONS, backfill.MENTIONED).collect():
        tickers.setdefault(r["date"], {}).setdefault(r["post_id"], set()).add(r["ticker"])
    want = {}
    for day in {p["date"] for p in posts}:
        groups = plain_report([p for p in posts if p["date"] == day], tickers.get(day, {}))
        want |= {(day, *k): v for k, v in groups.items()}
    assert {(r["date"], r["section"], r["item"]) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        group = want[r["date"], r["section"], r["item"]]
        assert (r["threads"], r["comments"]) == (len(group), sum(p["num_comments"] for p in group))
        assert [r[f"avg_{c}"] for c in AVERAGES] == pytest.approx([sum(p[c] for p in group) / len(group) for c in AVERAGES], abs=0.051)
    texts = spark.read.text(f"{tmp_path}/reports", wholetext=True)
    assert texts.count() == len({p["date"] for p in posts})
    assert texts.first()["value"].startswith("Threads | ")
