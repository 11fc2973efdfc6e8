"""The streamed threads and summary equal those of the whole tables, however rows arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerpulse.plans import live
from tickerpulse.sources import tables
from tickerpulse.streaming import feed_summary
from tickerpulse.streaming.daily_summary import stored_summary

MEANS = ("avg_post_score", "avg_comment_score", "avg_overall_score")


def by_key(df):
    """Rows by date and ticker, the means apart, as the order of sums may move their last digit."""
    rows = {(r["date"], r["ticker"]): r.asDict() for r in df.collect()}
    return {k: {c: v for c, v in r.items() if c not in MEANS} for k, r in rows.items()}, {k: [r[c] for c in MEANS] for k, r in rows.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_order_of_arrival_gives_the_batch_result(spark, tmp_path, folder):
    root, streamed, store = data_dir(folder), str(tmp_path / "tables"), str(tmp_path / "state")
    for name in ("ticker_aliases", "word_lists", "lexicon_terms"):
        tables.load(spark, root, name).write.parquet(f"{streamed}/{name}.parquet")
    # Fetches of one post or comment land in different halves, some older ones last; a few rows land twice.
    for half in (0, 1):
        for name in ("feed_posts", "feed_comments"):
            rows = tables.load(spark, root, name)
            slot = F.pmod(F.xxhash64(*rows.columns), F.lit(10))
            mine = rows.where(slot <= 5 if half == 0 else slot >= 5)
            mine.repartition(2).write.mode("append").parquet(f"{streamed}/{name}.parquet")
        feed_summary.run_stream(spark, streamed, store, max_files=1 + half)
    same, means = by_key(stored_summary(spark, store))
    want_same, want_means = by_key(live.daily_ticker_summary(spark, root))
    assert same == want_same
    assert all(means[k] == pytest.approx(want_means[k], abs=0.011) for k in means)
    got = {r["post_id"]: r for r in feed_summary.current_threads(spark, store).collect()}
    assert got == {r["post_id"]: r for r in live.assemble_threads(spark, root).collect()}


def test_a_comment_waits_for_its_post_and_a_correction_takes_tickers_back(spark, tmp_path):
    # Made-up rows: the comment lands first, then its post, then a fetch that names no ticker.
    root, store = str(tmp_path), str(tmp_path / "state")
    at = 1_770_000_000.0
    write = lambda rows, name: spark.createDataFrame(rows, tables.SCHEMAS[name]).withColumn("fetched_at", F.timestamp_seconds(F.lit(at) + F.col("created_utc") % 10)).write.mode("append").parquet(f"{root}/{name}.parquet")
    for name in ("word_lists", "lexicon_terms"):
        write_empty = spark.createDataFrame([], tables.SCHEMAS[name])
        write_empty.write.parquet(f"{root}/{name}.parquet")
    aliases = spark.createDataFrame([("OAK", "oakworks")], "ticker string, alias string")
    spark.createDataFrame([], tables.SCHEMAS["ticker_aliases"]).unionByName(aliases, allowMissingColumns=True).write.parquet(f"{root}/ticker_aliases.parquet")
    comment = lambda text, n: [(7, 1, 0, 0, text, "a", at + n, None)]
    seen = []
    write([], "feed_posts")
    write(comment("oakworks looks fine", 0), "feed_comments")
    for step in (lambda: None, lambda: write([(1, "f", "hello", None, "a", 1, at, "/p", None)], "feed_posts"), lambda: write(comment("nothing named here", 5), "feed_comments")):
        step()
        feed_summary.run_stream(spark, root, store)
        seen.append([(r["ticker"], r["total_comments"]) for r in stored_summary(spark, store).collect()])
    assert seen == [[], [("OAK", 1)], []]
