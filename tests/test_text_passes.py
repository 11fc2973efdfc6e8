"""Each text is searched once, however many things are looked for in it.

All rows and words here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import to_whole
from tickerpulse.operators import sentiment as sent
from tickerpulse.operators import threads
from tickerpulse.plans import live
from tickerpulse.sources import dictionaries, tables
from tickerpulse.streaming import feed_summary

AT = datetime(2026, 3, 1)
COMMENT = (7, 1, 0, 0, "oakworks looks very good", "a", 1_772_000_000.0, AT)
POST = (1, "f", "hello oakworks", None, "a", 1, 1_772_000_000.0, "/p", AT)
ROWS = {
    "feed_posts": [POST],
    "feed_comments": [COMMENT],
    "ticker_aliases": [("OAK", "oakworks", "company")],
    "word_lists": [("very", "booster", 0.3)],
    "lexicon_terms": [("good", 2.0, "base")],
}


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def table(spark, name):
    return spark.createDataFrame(ROWS[name], tables.SCHEMAS[name])


def test_a_repeated_word_is_looked_up_once():
    class Counted(dict):
        looked_up = 0

        def get(self, key, default=None):
            self.looked_up += 1
            return super().get(key, default)

    words = Counted(good=dictionaries.Word(1, 500_000, 2.0, None, None, False))
    pieces = sent.Pieces(words)
    results = {sent.known_words("-- good, plain GOOD! _ ", True, pieces) for _ in range(50)}
    assert results == {(2, 1_000_000, 2.0 + (2.0 + sent.CAPS_INCREMENT))}
    assert words.looked_up == 3


def test_a_batch_asks_once_for_each_different_piece():
    class Counted(sent.Pieces):
        asked = 0

        def __getitem__(self, piece):
            self.asked += 1
            return super().__getitem__(piece)

    pieces = Counted({"good": dictionaries.Word(1, 500_000, 2.0, None, None, False)})
    texts = pa.array(["plain good plain good", None, "good"] * 100)
    found = sent.known_words_of(texts, pa.array([True, None, True] * 100), pieces)
    assert found.to_pylist()[:3] == [
        {"_n": 2, "_s": 1_000_000, "_valence": 4.0},
        {"_n": 0, "_s": None, "_valence": 0.0},
        {"_n": 1, "_s": 500_000, "_valence": 2.0},
    ]
    assert pieces.asked == 3  # the third is the empty text


def test_modifiers_count_only_within_their_own_text():
    words = {
        "good": dictionaries.Word(1, 0, 2.0, None, None, False),
        "bad": dictionaries.Word(1, 0, -2.0, None, None, False),
        "very": dictionaries.Word(None, None, None, 0.3, None, False),
        "not": dictionaries.Word(None, None, None, None, -0.5, False),
        "but": dictionaries.Word(None, None, None, None, None, True),
    }
    texts = pa.array(["very good but not BAD", "x not", "good", "not a b c good", "BAD"])
    found = sent.known_words_of(texts, pa.array([True, True, True, True, False]), sent.Pieces(words))
    expected = [2.3 * 0.5 + 2.733 * 0.5 * 1.5, 0.0, 2.0, 2.0, -2.0]
    assert [f["_valence"] for f in found.to_pylist()] == pytest.approx(expected)


def test_only_the_latest_fetch_decides_whether_a_comment_is_kept(spark):
    later = datetime(2026, 3, 2)
    rows = [COMMENT, (*COMMENT[:4], "[deleted]", *COMMENT[5:7], later), (8, *COMMENT[1:4], "too short", *COMMENT[5:]), (8, *COMMENT[1:7], later)]
    comments = spark.createDataFrame(rows, tables.SCHEMAS["feed_comments"])
    kept = threads.kept_comments(comments)
    assert kept.collect() == threads.clean_comments(threads.current_comments(comments)).collect()
    assert [(c["comment_id"], c["text"]) for c in kept.collect()] == [(8, "oakworks looks very good")]


def test_whole_numbers_equal_spark_rounding(spark):
    values = [0.49999999999999994, 0.5, -0.5, 1.5, -2.5, 2.0**53 + 2, None]
    x = F.col("x")
    rounded = spark.createDataFrame([(v,) for v in values], "x double").select(to_whole(x).alias("a"), F.round(x).cast("long").alias("b"))
    assert [r["a"] for r in rounded.collect()] == [r["b"] for r in rounded.collect()]


def test_tickers_and_scores_come_from_one_pass(spark):
    names = dictionaries.ticker_dictionary(table(spark, "ticker_aliases"), table(spark, "word_lists"))
    words = dictionaries.sentiment_dictionary(table(spark, "lexicon_terms"), table(spark, "word_lists"))
    units = spark.createDataFrame([(1, "oakworks is good"), (2, None)], "post_id long, text string")
    scored = live.tag_and_score(units, "post_id", names, words)
    assert plan(scored).count("ArrowEvalPython") == 1
    assert [(r["post_id"], r["tickers"], r["word_score"]) for r in scored.orderBy("post_id").collect()] == [(1, ["OAK"], 150.0), (2, [], 50.0)]


def test_the_company_summary_passes_once_over_posts_and_once_over_comments(spark, tmp_path):
    for name in ROWS:
        table(spark, name).write.parquet(f"{tmp_path}/{name}.parquet")
    summary = live.company_summary(spark, str(tmp_path))
    assert plan(summary).count("ArrowEvalPython") == 2
    assert [(r["ticker"], r["post_score_count"], r["num_comments_analyzed_sum"]) for r in summary.collect()] == [("OAK", 1, 1)]


def test_streamed_texts_are_scored_inside_their_rows(spark):
    names = dictionaries.ticker_dictionary(table(spark, "ticker_aliases"), table(spark, "word_lists"))
    words = dictionaries.sentiment_dictionary(table(spark, "lexicon_terms"), table(spark, "word_lists"))
    posts = feed_summary.scored_posts(table(spark, "feed_posts"), names, words)
    comments = feed_summary.scored_comments(table(spark, "feed_comments"), names, words)
    for scored in (posts, comments):
        assert "Join" not in plan(scored)
        assert [r["tickers"] for r in scored.collect()] == [["OAK"]]
