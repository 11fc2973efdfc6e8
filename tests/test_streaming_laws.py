"""Streams: batch boundaries and restarts leave the drained result unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from tickerpulse.operators import sentiment as sent
from tickerpulse.operators import tickers
from tickerpulse.plans import live
from tickerpulse.plans.history import history_summary
from tickerpulse.sources import tables
from tickerpulse.streaming import comment_mood, daily_summary, mention_counts

ROUNDED = ("avg_post_score", "avg_comment_score", "avg_overall_score")


def _summary_rows(df):
    out = set()
    for r in df.collect():
        d = r.asDict()
        d["forum_breakdown"] = tuple(sorted(d["forum_breakdown"].items()))
        for c in ROUNDED:
            d[c] = None if d[c] is None else round(d[c], 2)
        out.add(tuple(sorted(d.items())))
    return out


def _write_parts(df, folder: str, name: str, part_col, n: int) -> list[str]:
    """Write ``df`` as ``n`` files, one after another, so their order is their arrival order."""
    paths = []
    for i in range(n):
        path = os.path.join(folder, f"{name}_part{i:02d}.parquet")
        df.where(part_col == i).coalesce(1).write.parquet(path + ".dir")
        files = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")]
        os.rename(os.path.join(path + ".dir", files[0]), path)
        paths.append(path)
    return paths


def test_daily_summary_stream_in_batches_with_a_restart_equals_the_rebuild(spark, tmp_path):
    root = data_dir("sf0.001")
    snapshots = tables.load(spark, root, "snapshot_threads")
    source = tmp_path / "source"
    source.mkdir()
    part = F.pmod(F.xxhash64("url", "source_file"), F.lit(3))
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _write_parts(snapshots, str(staged), "snapshot_threads", part, 3)
    store = str(tmp_path / "store")
    # First two files, then a stop, then the last file on the same checkpoint.
    for p in paths[:2]:
        os.rename(p, source / os.path.basename(p))
    daily_summary.run_stream(spark, str(source), store, "snapshot_threads_part*.parquet", max_files=1)
    os.rename(paths[2], source / os.path.basename(paths[2]))
    daily_summary.run_stream(spark, str(source), store, "snapshot_threads_part*.parquet", max_files=1)
    # Running again with nothing new changes nothing.
    daily_summary.run_stream(spark, str(source), store, "snapshot_threads_part*.parquet", max_files=1)
    got = _summary_rows(daily_summary.stored_summary(spark, store))
    assert got == _summary_rows(history_summary(snapshots))


def test_mention_count_stream_in_time_slices_matches_the_row_rule(spark, tmp_path):
    root = data_dir("odd")
    posts = tables.load(spark, root, "feed_posts")
    bounds = posts.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    span = (bounds.hi - bounds.lo).total_seconds() or 1.0
    slice_of = F.least(
        F.floor((F.unix_micros("fetched_at") - F.lit(int(bounds.lo.timestamp() * 1e6))) / F.lit(span * 1e6 / 4)),
        F.lit(3),
    ).cast("int")
    source = tmp_path / "posts"
    source.mkdir()
    _write_parts(posts, str(source), "feed_posts", slice_of, 4)
    state = str(tmp_path / "state")
    mention_counts.run_stream(spark, str(source), root, state, "feed_posts_part*.parquet", max_files=1)
    got = {(r.day, r.ticker, r.mention_count) for r in mention_counts.stored_counts(spark, state).collect()}
    assert got == brute.stream_mention_counts(root)


@pytest.mark.parametrize("files", [1, 5])
def test_mention_stream_ignores_file_order_and_batches(spark, tmp_path, files):
    root = data_dir("odd")
    posts = tables.load(spark, root, "feed_posts")
    posts = posts.withColumn("fetched_at", F.date_trunc("day", "fetched_at"))  # many equal fetch times
    for i in range(files):  # each file covers the whole time span
        part = posts.where(F.pmod(F.xxhash64("post_id", "score"), F.lit(files)) == i)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    dictionary = tmp_path / "tables"
    for name in ("ticker_aliases", "word_lists"):
        tables.load(spark, root, name).write.parquet(f"{dictionary}/{name}.parquet")
    posts.write.parquet(f"{dictionary}/feed_posts.parquet")
    state = str(tmp_path / "state")
    for _ in range(2):  # the second call finds nothing new
        mention_counts.run_stream(spark, str(tmp_path / "in"), str(dictionary), state, "*.parquet", max_files=2)
    got = {(r.day, r.ticker, r.mention_count) for r in mention_counts.stored_counts(spark, state).collect()}
    assert got == brute.stream_mention_counts(str(dictionary))
    closed = {(r.day, r.ticker, r.mention_count) for r in spark.read.parquet(f"{state}/closed_days").collect()}
    assert closed and closed <= got


def made_comments(spark, rows):
    """Made-up comments: (id, hours after the first day, fetch number, text)."""
    start = 1_770_000_000.0
    made = [(i, 1, i, 0, text, "a", start + hours * 3600.0, fetch) for i, hours, fetch, text in rows]
    df = spark.createDataFrame(made, "comment_id long, post_id long, position long, depth int, body string, author string, created_utc double, fetch int")
    return df.select("*", F.timestamp_seconds(F.lit(start) + F.col("fetch") * 60).alias("fetched_at")).drop("fetch")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_newer_comments_take_back_what_older_ones_added(spark, tmp_path, order):
    root = str(tmp_path / "tables")
    spark.createDataFrame([("PINE", "pine", "company"), ("OAK", "oak", "company")], tables.TICKER_ALIASES).write.parquet(f"{root}/ticker_aliases.parquet")
    spark.createDataFrame([("THE", "stop", None)], tables.WORD_LISTS).write.parquet(f"{root}/word_lists.parquet")
    spark.createDataFrame([("good", 1.0, "finance")], tables.LEXICON_TERMS).write.parquet(f"{root}/lexicon_terms.parquet")
    fetches = [
        [(1, 0, 1, "good pine and pine"), (2, 0, 1, "plain oak here"), (3, 30, 1, "pine is late today")],
        [(1, 0, 2, "plain oak and pine"), (2, 0, 2, "[deleted]"), (2, 0, 2, "[deleted]"), (4, 0, 1, "short")],
        [(1, 0, 3, "good oak only now"), (3, 30, 1, "pine is late today"), (5, 1, 1, "another plain oak")],
    ]
    state = str(tmp_path / "state")
    for n in order:
        made_comments(spark, fetches[n]).coalesce(1).write.mode("append").parquet(f"{root}/feed_comments.parquet")
        got = comment_mood.stream_comment_mood(spark, root, state)
    rows = {(str(r["day"]), r["ticker"]): (r["comment_count"], round(r["avg_comment_score"], 6)) for r in got.collect()}
    # "good" alone has word score 100 and a blend of 0.3: 65; without known words a comment has 50
    assert rows == {("2026-02-02", "OAK"): (2, 57.5), ("2026-02-03", "PINE"): (1, 50.0)}


def test_comment_mood_equals_a_plain_mean(spark):
    root = data_dir("sf0.001")
    feed = live.open_feed(spark, root)
    scored = sent.score_units(tickers.tag_texts(feed.kept, feed.tickers), feed.sentiment, ["comment_id"], carry=["tickers"])
    want = {}
    days = {r["comment_id"]: r["day"] for r in tables.load(spark, root, "feed_comments").selectExpr("comment_id", "to_date(timestamp_micros(bigint(round(created_utc * 1e6)))) as day").collect()}
    for r in scored.collect():
        for t in r["tickers"]:
            want.setdefault((days[r["comment_id"]], t), []).append((r["blend"] + 1) / 2 * 100)
    got = {(r["day"], r["ticker"]): (r["comment_count"], r["avg_comment_score"]) for r in comment_mood.stream_comment_mood(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == (len(v), pytest.approx(sum(v) / len(v))) for k, v in want.items())


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    root = data_dir("sf0.001")
    for name in ("feed_posts", "snapshot_threads", "ticker_aliases", "word_lists"):
        tables.load(spark, root, name).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert mention_counts.stream_mention_counts(spark, str(tmp_path)).count() > 0
    got = _summary_rows(daily_summary.stream_daily_summary(spark, str(tmp_path)))
    assert got == _summary_rows(history_summary(tables.load(spark, root, "snapshot_threads")))


def test_mention_stream_survives_small_days_without_tickers(spark, tmp_path):
    # Made-up posts, one file per day; the first day names no ticker.
    root = data_dir("sf0.001")
    state, source = str(tmp_path / "state"), tmp_path / "in"
    ticker = tables.load(spark, root, "ticker_aliases").where("kind = 'fund' and length(ticker) > 2").first()["ticker"]
    texts = ["nothing here", f"buy ${ticker} now", f"more ${ticker} today", "quiet"]
    for i, text in enumerate(texts):
        created = 1_767_600_000.0 + 86_400 * i
        row = [(i, "f", text, None, "a", 1, created, "/f/x")]
        day = spark.createDataFrame(row, "post_id long, forum string, title string, selftext string, author string, score long, created_utc double, permalink string")
        day.withColumn("fetched_at", F.timestamp_seconds("created_utc")).coalesce(1).write.mode("append").parquet(str(source))
        mention_counts.run_stream(spark, str(source), root, state, "*.parquet")
    counts = [(r["ticker"], r["mention_count"]) for r in mention_counts.stored_counts(spark, state).collect()]
    assert counts == [(ticker, 1)] * 2
