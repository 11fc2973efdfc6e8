"""Bursts, commenters, phases of mood and prices around mentions, against plain versions."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import data_dir
from tickerpulse.operators import discussion, quotes
from tickerpulse.plans import discussion as jobs

START = datetime(2026, 2, 1, 23, tzinfo=UTC)


def minutes(n):
    return START + timedelta(minutes=n)


def test_bursts_end_at_a_gap(spark):
    rng = random.Random(1)
    times = {t: sorted(rng.choice([rng.randint(0, 900), 30 * rng.randint(0, 30)]) for _ in range(60)) for t in "AB"} | {"C": [0, 29, 59, 88, 88]}
    want = set()
    for ticker, at in times.items():
        runs = [[at[0]]]
        for a, b in zip(at, at[1:]):
            runs[-1].append(b) if b - a < 30 else runs.append([b])
        want |= {(ticker, minutes(r[0]).timestamp(), minutes(r[-1]).timestamp(), len(r)) for r in runs}
    rows = spark.createDataFrame([(t, minutes(n)) for t, at in times.items() for n in at], "ticker string, created timestamp")
    got = discussion.bursts(rows).selectExpr("ticker", "unix_micros(started_at) / 1e6", "unix_micros(ended_at) / 1e6", "threads")
    assert {tuple(r) for r in got.collect()} == want


def test_prices_around_mentions_equal_a_plain_search(spark):
    rng = random.Random(2)
    landed = [(rng.choice([" a", "A", "B"]), minutes(rng.randint(0, 9000)), float(rng.choice([0, 1, 2, 5])), rng.choice([None, None, "http"])) for _ in range(60)]
    landed += [("A", landed[0][1], 9.0, None)]
    mentions = [(i, rng.choice("ABC"), rng.choice([minutes(rng.randint(-100, 9000)), rng.choice(landed)[1]])) for i in range(200)]
    table = spark.createDataFrame(landed, "ticker string, fetched_at timestamp, price double, error string")
    got = quotes.prices_around(spark.createDataFrame(mentions, "post_id long, ticker string, mentioned_at timestamp"), table)
    rows = {r["post_id"]: (r["price_before"], r["price_after"]) for r in got.collect()}
    usable = [(t.strip().upper(), at, p) for t, at, p, error in landed if error is None and p > 0]
    assert len(rows) == len(mentions)
    for i, ticker, at in mentions:
        before = max(((q, p) for t, q, p in usable if t == ticker and q <= at), default=(None, None))
        after = min(((q, -p) for t, q, p in usable if t == ticker and q >= at + timedelta(hours=1)), default=(None, None))
        assert rows[i] == (before[1], after[1] and -after[1])


def cut_by_trying_all(values, penalty=5.0):
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0

    def cost(starts):
        parts = np.split(values, starts[1:])
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * noise * np.log(n) * len(parts), 7)

    cuts = [(0, *c) for k in range(n) for c in combinations(range(1, n), k)]
    return list(min(cuts, key=lambda c: (cost(c), len(c), c)))


def test_phases_are_the_cheapest_cut():
    rng = np.random.default_rng(3)
    for _ in range(60):
        values = rng.integers(0, 4, rng.integers(1, 11)) * rng.choice([1.0, 20.0]) + np.where(np.arange(1) > 5, 50, 0)
        assert discussion.cut_in_phases(values, 1.0) == cut_by_trying_all(values, 1.0)
    assert discussion.cut_in_phases(np.full(40, 51.3)) == [0]


def test_a_planted_shift_is_found_and_noise_is_not(spark):
    rng = np.random.default_rng(4)
    days = [date(2026, 1, 1) + timedelta(days=i) for i in range(60)]
    rows = [(d, t, float(50 + rng.normal() + (15 if t == "UP" and i >= 25 else 0))) for t in ("UP", "FLAT") for i, d in enumerate(days)]
    rows += [(days[0], "NONE", None)]
    got = discussion.sentiment_phases(spark.createDataFrame(rows, "date date, ticker string, avg_overall_score double"))
    assert {(r["ticker"], r["start_date"], r["days"]) for r in got.collect()} == {("UP", days[0], 25), ("UP", days[25], 35), ("FLAT", days[0], 60)}


def test_commenters_are_close_to_the_exact_number(spark):
    comments = [(i % 7, date(2026, 2, 1 + i % 20), None if i % 11 == 0 else f"user{i % 900}") for i in range(6000)]
    tagged = spark.createDataFrame([(i, ["A"] if i % 2 else ["A", "B"]) for i in range(6)], "post_id long, mentioned_tickers array<string>")
    table = spark.createDataFrame(comments, "post_id long, day date, author string")
    lo, hi = date(2026, 2, 3), date(2026, 2, 9)
    sketches = discussion.daily_commenters(table, tagged)
    got = {r["ticker"]: r["commenters"] for r in discussion.commenters_in_range(sketches, lo, hi).collect()}
    want = {}
    for post, day, author in comments:
        if author and lo <= day <= hi and post < 6:
            for t in ["A"] if post % 2 else ["A", "B"]:
                want.setdefault(t, set()).add(author)
    assert got == {t: pytest.approx(len(people), rel=0.05) for t, people in want.items()}
    exact = {r["ticker"]: r["commenters"] for r in discussion.exact_commenters(table, tagged, lo, hi).collect()}
    assert exact == {t: len(people) for t, people in want.items()}


def test_exact_commenters_of_threads_that_name_many_tickers(spark):
    names = [f"T{i:03}" for i in range(150)]
    tagged = spark.createDataFrame([(i, names[i :: i + 1]) for i in range(5)] + [(5, [])], "post_id long, mentioned_tickers array<string>")
    day = date(2026, 2, 1)
    comments = [(i % 6, day, f"user{i * i % 97}") for i in range(300)]
    exact = discussion.exact_commenters(spark.createDataFrame(comments, "post_id long, day date, author string"), tagged, day, day)
    want = {t: len({a for post, _, a in comments if post < 5 and t in names[post :: post + 1]}) for t in names}
    assert {r["ticker"]: r["commenters"] for r in exact.collect()} == want


def test_jobs_run_on_odd_tables(spark):
    root = data_dir("odd")
    assert jobs.discussion_bursts(spark, root).count() > 0
    assert jobs.commenters_in_range(spark, root).count() > 0
    assert jobs.sentiment_phases(spark, root).count() > 0
