"""Daily runs gather in one store, and a replay changes nothing."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerpulse.plans import backfill, daily, history
from tickerpulse.sources.tables import FEED_COMMENTS, FEED_POSTS, LEXICON_TERMS, SNAPSHOT_THREADS, TICKER_ALIASES, WORD_LISTS


def test_two_runs_accumulate_and_replay(spark, tmp_path):
    def run(run_id, day):
        as_of = datetime(2026, 2, day)
        return daily.run_daily(spark, data_dir("sf0.001"), run_id, storage_root=str(tmp_path), as_of=as_of, window=timedelta(days=3))

    first = {(r["date"], r["ticker"]) for r in run("a", 4).collect()}
    second = sorted(map(str, run("b", 20).select("date", "ticker", "mention_count").collect()))
    assert 0 < len(first) < len(second)
    assert sorted(map(str, run("b", 20).select("date", "ticker", "mention_count").collect())) == second


def test_a_run_without_posts_returns_no_rows(spark):
    assert daily.run_daily(spark, data_dir("sf0.001"), as_of=datetime(2020, 1, 1)).count() == 0


def made_feed(spark, folder, posts, comments):
    """Made-up posts (id, title, votes) and comments (id, post, text) of one day."""
    at = 1_770_000_000.0
    rows = [(i, "marketchat", title, None, "a", votes, at, f"/f/{i}") for i, title, votes in posts]
    landed = F.timestamp_seconds(F.lit(at + 60))
    spark.createDataFrame(rows, FEED_POSTS[:8]).withColumn("fetched_at", landed).write.mode("overwrite").parquet(f"{folder}/feed_posts.parquet")
    rows = [(i, post, i, 0, text, "b", at + 5) for i, post, text in comments]
    spark.createDataFrame(rows, FEED_COMMENTS[:7]).withColumn("fetched_at", landed).write.mode("overwrite").parquet(f"{folder}/feed_comments.parquet")
    names = [("PINE", "pine", "company"), ("OAK", "oak", "company")]
    spark.createDataFrame(names, TICKER_ALIASES).write.mode("overwrite").parquet(f"{folder}/ticker_aliases.parquet")
    spark.createDataFrame([("good", 1.0, "finance")], LEXICON_TERMS).write.mode("overwrite").parquet(f"{folder}/lexicon_terms.parquet")
    spark.createDataFrame([("THE", "stop", None)], WORD_LISTS).write.mode("overwrite").parquet(f"{folder}/word_lists.parquet")
    return folder


JOBS = {"daily": daily.run_daily, "backfill": backfill.backfill_runs}


@pytest.mark.parametrize("job", JOBS)
def test_a_corrected_run_leaves_nothing_behind(spark, tmp_path, job):
    feed, store = str(tmp_path / "feed"), str(tmp_path / "store")

    def run(posts):
        made_feed(spark, feed, posts, [(1, 1, "a long enough comment")])
        summary = JOBS[job](spark, feed, storage_root=store)
        return {(r["ticker"], r["mention_count"]) for r in summary.collect()}

    assert run([(1, "pine and oak", 1), (2, "more pine", 2)]) == {("PINE", 2), ("OAK", 1)}
    assert run([(1, "only oak", 1)]) == {("OAK", 1)}
    assert run([(1, "nothing at all", 1)]) == set()
    mentions = spark.read.schema("date date, run_id string, post_id long, ticker string").parquet(f"{store}/stock_mentions")
    assert mentions.count() == 0
    assert history.history_summary(spark.read.schema(SNAPSHOT_THREADS).parquet(f"{store}/snapshot_threads.parquet")).count() == 0


def test_a_run_can_take_the_best_posts_and_nests_comments_when_read(spark, tmp_path):
    feed = made_feed(spark, str(tmp_path / "feed"), [(1, "pine", 1), (2, "oak", 9), (3, "oak", 9)], [(7, 2, "the second comment"), (5, 2, "the first comment")])
    got = daily.run_daily(spark, feed, storage_root=str(tmp_path / "store"), top=1).collect()
    assert [(r["ticker"], r["mention_count"], r["total_comments"]) for r in got] == [("OAK", 1, 2)]
    thread = daily.stored_threads(spark, str(tmp_path / "store"), "daily").collect()
    assert [(r["post_id"], r["comments"]) for r in thread] == [(2, ["the first comment", "the second comment"])]


def test_stored_files_replace_their_runs(spark, tmp_path):
    name = "forum_analysis_complete_20260201_1200.csv"
    columns = [c for c in SNAPSHOT_THREADS.names]

    def save(tickers):
        row = {c: None for c in columns} | {"source_file": name, "post_title": "t", "url": "u", "created": "2026-02-01 00:00:00", "mentioned_tickers": tickers}
        spark.createDataFrame([tuple(row[c] for c in columns)], SNAPSHOT_THREADS).write.mode("overwrite").parquet(f"{tmp_path}/in/snapshot_threads.parquet")
        history.store_runs(spark, f"{tmp_path}/in", f"{tmp_path}/store")
        stored = spark.read.schema("date date, run_id string, row_number long, ticker string").parquet(f"{tmp_path}/store/stock_mentions")
        return [r["ticker"] for r in stored.collect()]

    assert save("['PINE']") == ["PINE"]
    assert save("[]") == []


def test_overlapping_runs_count_a_post_once(spark, tmp_path):
    feed = made_feed(spark, str(tmp_path / "feed"), [(1, "pine", 1), (2, "pine and oak", 5)], [(1, 1, "a long enough comment")])
    got = backfill.deduped_run_summary(spark, feed, f"{tmp_path}/store").collect()
    assert {(r["ticker"], r["mention_count"], r["total_comments"]) for r in got} == {("PINE", 2, 1), ("OAK", 1, 0)}
    stored = spark.read.parquet(f"{tmp_path}/store/posts_raw").count()
    assert stored > 2
