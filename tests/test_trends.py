"""Hand-worked cases for trends, pairs, name matching, prices and runs over time.

All rows below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.conftest import data_dir
from tickerpulse.operators import quotes, tickers
from tickerpulse.plans import backfill, history, live
from tickerpulse.sources import dictionaries
from tickerpulse.sources.tables import FEED_COMMENTS, FEED_POSTS, LEXICON_TERMS, TICKER_ALIASES, TRAINING_THREADS, WORD_LISTS


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_trend_divides_the_week_before_by_seven(spark):
    days = [(date(2026, 1, 1), "A"), (date(2026, 1, 8), "A"), (date(2026, 1, 8), "A"), (date(2026, 1, 9), "A"), (date(2026, 1, 8), "B")]
    assert rows(tickers.trending(spark.createDataFrame(days, "date date, ticker string"))) == {
        (date(2026, 1, 1), "A", 1, 0.0, None),
        (date(2026, 1, 8), "A", 2, 1 / 7, 2 / (1 / 7)),
        (date(2026, 1, 9), "A", 1, 2 / 7, 1 / (2 / 7)),
        (date(2026, 1, 8), "B", 1, 0.0, None),
    }


def test_pairs_count_each_thread_once(spark):
    tagged = spark.createDataFrame([(1, ["A", "B", "C"]), (2, ["A", "B"]), (3, ["A"]), (4, [])], "post_id long, mentioned_tickers array<string>")
    assert rows(tickers.ticker_pairs(tagged)) == {("A", "B", 2, 3, 2, 2 / 3), ("A", "C", 1, 3, 1, 1 / 3), ("B", "C", 1, 2, 1, 1 / 2)}


def test_names_inside_longer_words_are_told_apart(spark):
    names = spark.createDataFrame([("PIN", "pine", "company"), ("OAK", "oak", "company"), ("IDX", None, "fund"), ("NIL", "", "company")], TICKER_ALIASES)
    texts = [(1, "Pineapple"), (1, "the (PINE)"), (2, "pineapple, pine_1 épine"), (3, "Pine's"), (4, None)]
    units = spark.createDataFrame(texts, "post_id long, text string")
    assert rows(tickers.alias_audit(units, names)) == {("PIN", "pine", 3, 2, 1), ("OAK", "oak", 0, 0, 0)}
    d = dictionaries.ticker_dictionary(names.where("alias <> ''"), spark.createDataFrame([], WORD_LISTS))
    whole = tickers.tag_texts(units, d, "aliases", whole_words=True).where("post_id = 2").first()
    assert whole["tickers"] == []


def test_next_close_skips_days_without_a_price(spark):
    day = lambda n: date(2026, 1, n)
    summary = spark.createDataFrame([(day(1), "A", 2, 60.0), (day(2), "A", 1, None), (day(1), "B", 1, 50.0)], "date date, ticker string, mention_count long, avg_overall_score double")
    at = lambda n, h: datetime(2026, 1, n, h)
    landed = [(" a", at(1, 9), 5.0, None), ("A", at(1, 10), 8.0, None), ("A", at(1, 10), 10.0, None), ("A", at(1, 11), None, "http"), ("A", at(4, 9), 15.0, None), ("A", at(2, 9), 0.0, None)]
    closes = quotes.daily_closes(spark.createDataFrame(landed, "ticker string, fetched_at timestamp, price double, error string"))
    assert rows(quotes.with_prices(summary, closes)) == {
        (day(1), "A", 2, 60.0, 10.0, 15.0, 0.5),
        (day(2), "A", 1, None, None, 15.0, None),
        (day(1), "B", 1, 50.0, None, None, None),
    }


def test_correlation_needs_two_days_that_differ(spark):
    days = [("A", 1.0, 0.1), ("A", 2.0, 0.2), ("A", None, 0.9), ("B", 1.0, 0.1), ("B", 2.0, 0.1), ("C", 1.0, 0.3), ("D", 1.0, None)]
    found = {r[0]: r[1:] for r in rows(quotes.mood_price_correlation(spark.createDataFrame(days, "ticker string, avg_overall_score double, next_return double")))}
    assert found.pop("A") == (2, pytest.approx(1.0))
    assert found == {"B": (2, None), "C": (1, None), "D": (0, None)}


def test_a_thread_is_shown_as_it_stood_at_each_fetch(spark):
    at = lambda n: datetime(2026, 1, 10, n)
    created = datetime(2026, 1, 9).timestamp()
    posts = [(1, "f", "good", None, None, votes, created, "/f/1", at(n)) for votes, n in ((5, 1), (7, 3), (7, 3), (6, 5))]
    comment = lambda i, body, n: (i, 1, i, 0, body, None, created, at(n))
    comments = [comment(1, "a good comment", 2), comment(1, "a bad comment now", 4), comment(2, "nothing known here", 3), comment(2, "[deleted]", 5), comment(3, "too late to be seen", 6)]
    lexicon = spark.createDataFrame([("good", 1.0, "finance"), ("bad", -1.0, "finance")], LEXICON_TERMS)
    words = dictionaries.sentiment_dictionary(lexicon, spark.createDataFrame([], WORD_LISTS))
    found = live.history_of_scores(spark.createDataFrame(posts, FEED_POSTS), spark.createDataFrame(comments, FEED_COMMENTS), words).orderBy("fetched_at").collect()
    assert [(r["upvotes"], r["num_comments"], r["vote_change"]) for r in found] == [(5, 0, None), (7, 2, 2), (6, 1, -1)]
    first, second, third = (r["overall_score"] for r in found)
    assert first > second > third
    assert found[2]["score_change"] == pytest.approx(third - second)


def folds_by_hand(data):
    """Cross-validation of rows of ``TRAINING_THREADS`` with plain counters. Examples without
    an id are in no fold: they train no model, and none predicts them."""
    examples = [(i if i is None else i % 5, label, re.findall("[a-z]{3,}", text or "")) for i, _, text, _, _, label in data]
    found = Counter()
    for fold, label, words in examples:
        others = [e for e in examples if fold is not None and e[0] not in (None, fold)]
        classes = Counter(e[1] for e in others)
        counts = {c: Counter(w for e in others if e[1] == c for w in e[2]) for c in classes}
        known = {w for n in counts.values() for w in n}
        score = {
            c: math.log(classes[c] / len(others)) + sum(math.log((n[w] + 1) / (n.total() + len(known))) for w in words if w in known)
            for c, n in counts.items()
        }
        found[label, min(score, key=lambda c: (-score[c], c), default=None)] += 1
    return {(*pair, n) for pair, n in found.items()}


def test_runs_see_only_what_landed_before_them(spark):
    at = lambda d, h: datetime(2026, 1, d, h)
    landed = [(1, at(1, 5), at(1, 5)), (1, at(1, 5), at(2, 5)), (2, at(1, 13), at(3, 1))]
    posts = spark.createDataFrame([(i, float(c.timestamp()), f) for i, c, f in landed], "post_id long, created_utc double, fetched_at timestamp")
    end = spark.createDataFrame([(int(at(4, 0).timestamp()) * 1_000_000,)], "end long")
    seen = backfill.by_run(backfill.threads.versions(posts, "post_id"), timedelta(hours=12), end)
    times = {(r["post_id"], datetime.fromtimestamp(r["run_at"] / 1e6)) for r in seen.collect()}
    assert times == {(1, at(1, 12)), (1, at(2, 0))}


def test_backfilled_snapshots_rebuild_the_same_summary(spark, tmp_path):
    summary = backfill.backfill_runs(spark, data_dir("sf0.001"), str(tmp_path))
    first = sorted(map(str, summary.collect()))
    assert first
    assert sorted(map(str, history.summary_of(spark, str(tmp_path)).collect())) == first
