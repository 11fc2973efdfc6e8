"""Hand-worked cases for the operators, on small rows built here.

All texts, names and numbers below are made up for the tests.
"""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, datetime, timezone

import pytest

from tickerpulse.functions.lists import decode_double_list, decode_string_list
from tickerpulse.operators import sentiment as sent
from tickerpulse.operators import series, threads, tickers
from tickerpulse.sources import dictionaries
from tickerpulse.sources.tables import FEED_COMMENTS, LEXICON_TERMS, TICKER_ALIASES, WORD_LISTS


@pytest.fixture(scope="module")
def ticker_dict(spark):
    aliases = spark.createDataFrame(
        [("PINE", "pine", "company"), ("ABC", "abc corp", "company"), ("IDX", None, "fund"), ("THE", None, "fund")],
        TICKER_ALIASES,
    )
    words = spark.createDataFrame([("THE", "stop", None), ("very", "booster", 0.293)], WORD_LISTS)
    return dictionaries.ticker_dictionary(aliases, words)


@pytest.fixture(scope="module")
def sentiment_dict(spark):
    lexicon = spark.createDataFrame(
        [
            ("good", 2.0, "base"),
            ("bad", -2.0, "base"),
            ("selloff", -0.5, "finance"),
            ("hold", 0.0, "finance"),
            ("good", 0.5, "finance"),
            ("moon", 1.0, "finance"),
        ],
        LEXICON_TERMS,
    )
    words = spark.createDataFrame(
        [("very", "booster", 0.293), ("slightly", "booster", -0.293), ("not", "negator", -0.74)], WORD_LISTS
    )
    return dictionaries.sentiment_dictionary(lexicon, words)


def _tags(spark, d, texts, how="tickers"):
    units = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    rows = tickers.tag_texts(units, d, how).orderBy("post_id").collect()
    return [r.tickers for r in rows]


def test_symbols_need_whole_word_runs_of_capitals(spark, ticker_dict):
    texts = ["buy $IDX now", "éIDX", "IDX2 and IDX_X", "idx", "THE stop word", "IDX's run"]
    assert _tags(spark, ticker_dict, texts, "symbols") == [["IDX"], [], [], [], [], ["IDX"]]


def test_names_match_inside_longer_words_case_insensitively(spark, ticker_dict):
    texts = ["PINEAPPLE pie", "the ABC Corp deal", "abc co", None]
    assert _tags(spark, ticker_dict, texts) == [["PINE"], ["ABC"], [], []]


def test_tickers_are_sorted_and_distinct(spark, ticker_dict):
    assert _tags(spark, ticker_dict, ["pine IDX pine IDX abc corp"]) == [["ABC", "IDX", "PINE"]]


def _scores(spark, d, texts):
    units = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    rows = sent.score_units(units, d, ["post_id"]).orderBy("post_id").collect()
    return [(r.word_score, r.compound, r.blend) for r in rows]


def test_word_score_uses_finance_weights_and_counts_zero_weights(spark, sentiment_dict):
    got = [w for w, _, _ in _scores(spark, sentiment_dict, ["good", "sell-off hold", "nothing here", "", "moon moon good"])]
    # good -> 0.5 (finance wins); mean(-0.5, 0) = -0.25; no match -> 50; (1 + 1 + 0.5) / 3.
    assert got == [75.0, 37.5, 50.0, 50.0, round((2.5 / 3 + 1) / 2 * 100, 1)]


def test_texts_are_scored_inside_their_rows_unless_the_dictionary_is_too_large(spark, sentiment_dict, capsys):
    texts = ["GOOD but not very good!", "sell-off, hold", "", None, "'good' bad \u00a0 slightly BAD"]
    units = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    sent.score_units(units, sentiment_dict, ["post_id"]).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "Exchange" not in plan and "Join" not in plan
    joined = replace(sentiment_dict, by_word=None)
    assert _scores(spark, sentiment_dict, texts) == _scores(spark, joined, texts)


def _compound(s):
    return s / math.sqrt(s * s + 15)


def test_rule_valence_modifiers(spark, sentiment_dict):
    texts = [
        "good",
        "very good",
        "not good",
        "GOOD day",
        "good but bad",
        "good!!",
        "very slightly not good",
        "hold",
    ]
    got = [c for _, c, _ in _scores(spark, sentiment_dict, texts)]
    want = [
        _compound(2.0),
        _compound(2.293),
        _compound(2.0 * -0.74),
        _compound(2.733),
        _compound(2.0 * 0.5 + -2.0 * 1.5),
        _compound(2.0 + 2 * 0.292),
        _compound((2.0 - 0.293 + 0.293) * -0.74),
        0.0,
    ]
    assert got == pytest.approx(want, abs=1e-12)


def test_signs_around_words_do_not_count_as_words(spark, sentiment_dict):
    texts = ["...not -- (good)", "\u2003good\u00a0--\n", "-" * 20_000 + "good", "- - -", None]
    got = _scores(spark, sentiment_dict, texts)
    assert [w for w, _, _ in got] == [75.0, 75.0, 75.0, 50.0, 50.0]
    assert [c for _, c, _ in got][:4] == pytest.approx([_compound(2.0 * -0.74), _compound(2.0), _compound(2.0), 0.0], abs=1e-12)


def test_blend_and_labels(spark, sentiment_dict):
    (w, c, b), = _scores(spark, sentiment_dict, ["good"])
    assert b == pytest.approx(0.7 * c + 0.3 * (w - 50) / 50)
    values = spark.createDataFrame([(0.05,), (0.0499,), (-0.05,), (-0.0499,)], "x double")
    labels = [r[0] for r in values.select(sent.label(values.x)).collect()]
    assert labels == ["positive", "neutral", "negative", "neutral"]


def test_comment_cleaning(spark):
    at = datetime(2026, 1, 6, tzinfo=timezone.utc).timestamp()
    fetched = datetime(2026, 1, 7)
    rows = [
        (1, 9, 0, 0, "\xa0 kept after strip \t\n", None, at, fetched),
        (2, 9, 1, 0, "[deleted]", None, at, fetched),
        (3, 9, 2, 0, "   short     ", None, at, fetched),
        (4, 9, 3, 1, "a nested reply here", None, at, fetched),
        (5, 9, 4, 0, "too early for the cutoff", None, at - 3 * 86400, fetched),
        (6, 9, 5, 0, None, None, at, fetched),
    ]
    comments = spark.createDataFrame(rows, FEED_COMMENTS)
    kept = threads.clean_comments(comments).collect()
    assert [(r.comment_id, r.text) for r in kept] == [(1, "kept after strip")]


def test_list_decoding(spark):
    values = [
        ("['a\\tb', \"it's\", 'caf\\xe9']",),
        ("[]",),
        ("",),
        (None,),
        ("just text",),
        ("['unterminated",),
    ]
    df = spark.createDataFrame(values, "v string")
    got = [(list(r.d.values), r.d.fallback) for r in df.select(decode_string_list(df.v).alias("d")).collect()]
    assert got == [
        (["a\tb", "it's", "café"], False),
        ([], False),
        ([], False),
        ([], False),
        (["just text"], True),
        (["['unterminated"], True),
    ]
    nums = spark.createDataFrame([("[1.5, 2, nan]",)], "v string")
    (d,) = nums.select(decode_double_list(nums.v).alias("d")).collect()
    assert list(d.d.values) == [1.5, 2.0, None] and d.d.fallback is False


def test_only_whole_lists_of_strings_decode(spark):
    texts = ["['A'] and more", "[1, 2]", "[true]", "[['b']]", "['a', ]", "['a\tb']", "['', \"it's\"]"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [(list(r.d.values), r.d.fallback) for r in df.select(decode_string_list(df.v).alias("d")).collect()]
    assert got == [([t], True) for t in texts[:4]] + [(["a"], False), (["a\tb"], False), (["", "it's"], False)]


def test_choice_lists_and_grid_over_all_years(spark):
    rows = "date date, ticker string, avg_overall_score double, mention_count long"
    first, last = date(2026, 2, 1), date(2026, 2, 3)
    summary = spark.createDataFrame([(last, "B", 1.0, 1), (first, "A", 2.0, 3), (first, "B", None, 2)], rows)
    daily, counts = series.sentiment_series(summary), series.mentions_series(summary)
    places = {(r.kind, r.idx, r.value) for r in series.series_domains(daily, counts).collect()}
    assert places == {("date", 0, "2026-02-01"), ("date", 1, "2026-02-03"), ("ticker", 0, "A"), ("ticker", 1, "B")}
    cells = series.dense_mentions(daily, counts, date(1000, 1, 1), date(9999, 12, 31)).collect()
    assert {(r.ticker, r.date, r.mention_count) for r in cells} == {("A", first, 3), ("A", last, 0), ("B", first, 2), ("B", last, 1)}
