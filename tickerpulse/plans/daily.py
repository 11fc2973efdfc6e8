"""The daily job and the feed ingestion it starts from.

``run_daily`` collects the landed posts and comments, assembles threads, tags tickers,
scores sentiment, stores the run's posts and mentions, rebuilds the summary dates the
run touches from everything stored for them, and exports the dashboard views. The
scored threads are checkpointed once into the shared checkpoint folder, so the stores,
the summary and the exports read them without recomputing the scoring.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.time import date_lit, utc_day, utc_ts_lit
from tickerpulse.operators import summaries, threads
from tickerpulse.plans import dashboard, live
from tickerpulse.session import checkpoint_root, job_folder
from tickerpulse.sources import snapshots, storage, tables

SNAPSHOTS = "snapshot_threads.parquet"

log = logging.getLogger(__name__)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Current comments from the landed dumps: latest copy, ``created`` as a timestamp."""
    comments = threads.current_comments(tables.load(spark, root, "feed_comments"))
    return comments.select("comment_id", "post_id", "position", "depth", "body", "author", "created", "fetched_at")


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write clean current posts and comments; comments of posts that never landed are set aside.

    Returns the current posts with ``n_comments_landed``; the orphan comments go to a
    quarantine table whose size is logged.
    """
    from tickerpulse.functions.time import epoch_to_ts, utc_ts_lit

    folder = job_folder(spark, "ingest_feed")
    posts = threads.current_posts(tables.load(spark, root, "feed_posts")).select(
        "post_id",
        "forum",
        "title",
        "selftext",
        "author",
        F.col("score").alias("upvotes"),
        epoch_to_ts(F.col("created_utc")).alias("created"),
        "permalink",
        "fetched_at",
    )
    comments = threads.current_comments(tables.load(spark, root, "feed_comments")).drop("created_utc")
    posts.write.mode("overwrite").parquet(f"{folder}/current_posts")
    stored_posts = spark.read.parquet(f"{folder}/current_posts")
    keys = stored_posts.select("post_id")
    comments.join(keys, "post_id", "left_semi").write.mode("overwrite").parquet(f"{folder}/current_comments")
    comments.join(keys, "post_id", "left_anti").write.mode("overwrite").parquet(f"{folder}/quarantined_comments")
    orphans = spark.read.parquet(f"{folder}/quarantined_comments").count()
    log.warning("comments quarantined because their post never landed: %d", orphans)
    counts = (
        spark.read.parquet(f"{folder}/current_comments")
        .groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("n_comments_landed"))
    )
    return stored_posts.join(counts, "post_id", "left").withColumn(
        "n_comments_landed", F.coalesce("n_comments_landed", F.lit(0)).cast("long")
    )


def write_snapshot_csv(spark: SparkSession, root: str, stamp: str = "20260404_2359") -> DataFrame:
    """Write the assembled threads as a stamped CSV snapshot and read it back."""
    feed = live.open_feed(spark, root)
    assembled = threads.assemble_threads(feed.posts, feed.kept)
    path = snapshots.write_snapshot_csv(assembled, job_folder(spark, "write_snapshot_csv"), stamp)
    return snapshots.read_threads_csv(spark, path)


def scored_threads(feed: live.Feed, day: Column, run_id: Column, run: tuple[str, ...] = ()) -> DataFrame:
    """The feed's threads with their tickers and scores, computed once. ``run`` names the
    columns that tell several runs' threads apart; they stay in front."""
    keys = [*run, "post_id"]
    analyzed = live.analyzed_threads(feed, run).drop("forum", "created")
    return feed.posts.join(analyzed, keys).select(
        *run,
        day.alias("date"),
        run_id.alias("run_id"),
        F.current_timestamp().alias("created_at"),
        "post_id",
        "forum",
        "post_title",
        "post_content",
        "post_author",
        "upvotes",
        F.col("num_comments_analyzed").alias("num_comments"),
        "created",
        "url",
        "mentioned_tickers",
        "post_sentiment",
        "post_score",
        "post_word_score",
        "comment_sentiment",
        "comment_score",
        "overall_sentiment",
        "overall_score",
        "num_comments_analyzed",
    ).checkpoint()


def store_posts(scored: DataFrame, folder: str, runs: DataFrame | None = None, run: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, set[date]]:
    """Store scored threads and their mentions by date and run. Returns both stored tables
    and the dates on which the runs had rows before and now have none."""
    spark = scored.sparkSession
    mentions = scored.select("date", "run_id", "post_id", F.explode("mentioned_tickers").alias("ticker"))
    posts = scored.drop(*run, "mentioned_tickers")
    emptied = storage.store_run(posts, mentions, folder, runs)
    return (
        storage.read_table(spark, folder, storage.POSTS_RAW, posts.schema),
        storage.read_table(spark, folder, storage.STOCK_MENTIONS, mentions.schema),
        emptied,
    )


def store_scored(scored: DataFrame, kept: DataFrame, folder: str, run_ids: list[str], run: tuple[str, ...] = ()) -> DataFrame:
    """Put scored threads in place of all that is stored of the runs ``run_ids``, with their
    comments (``kept``) as rows and a snapshot of the threads. Then rebuild the summary of
    the dates that the old or new runs touch from all runs stored for those, and
    export the views; returns the summary."""
    spark = scored.sparkSession
    runs = spark.createDataFrame([(r,) for r in run_ids], "run_id string")
    posts, mentions, emptied = store_posts(scored, folder, runs, run)
    comments = kept.join(scored.select(*run, "post_id", "date", "run_id"), [*run, "post_id"]).drop(*run)
    storage.replace_runs(comments, folder, storage.RUN_COMMENTS, runs)
    threads_of_runs = snapshots.scored_snapshot(scored)
    storage.write_partitions(threads_of_runs, folder, SNAPSHOTS, ["source_file"])
    days = {r["date"] for r in scored.select("date").distinct().collect()} | emptied  # the runs' days
    if not days:
        log.warning("empty feed: nothing stored or exported")
        return spark.createDataFrame([], summaries.summary_schema(spark))
    clear_old_snapshots(threads_of_runs, folder, emptied, run_ids)
    posts, mentions = (t.where(F.col("date").isin(list(days))) for t in (posts, mentions))
    summary = summaries.summarize_mentions(mentions.join(posts, ["date", "run_id", "post_id"])).select(*summaries.SUMMARY_COLUMNS)
    storage.replace_summary_dates(summary, folder, days)
    result = storage.read_table(spark, folder, storage.DAILY_SUMMARY, summaries.summary_schema(spark)).select(*summaries.SUMMARY_COLUMNS)
    dashboard.write_exports(result, f"{folder}/exports")
    return result


def clear_old_snapshots(snapshot: DataFrame, folder: str, days: set[date], run_ids: list[str]) -> None:
    """Empty the snapshots of runs that no longer have threads on these days."""
    names = [snapshots.run_file_name(day, run_id) for day in days for run_id in run_ids]
    table = storage.read_table(snapshot.sparkSession, folder, SNAPSHOTS, snapshot.schema)
    new = {r[0] for r in snapshot.select("source_file").distinct().collect()}  # a name per run and day
    held = table.where(F.col("source_file").isin(names)).select("source_file").distinct().collect() if names else []
    for r in held:
        if r[0] not in new:
            storage.clear_partition(snapshot, folder, SNAPSHOTS, r.asDict())


def stored_threads(spark: SparkSession, storage_root: str, run_id: str) -> DataFrame:
    """One stored run's threads with their comments nested in feed order. Only here does a
    thread's discussion meet in one row, as its reader asks for it."""
    mine = F.col("run_id") == run_id
    posts = storage.read_table(spark, storage_root, storage.POSTS_RAW).where(mine)
    comments = storage.read_table(spark, storage_root, storage.RUN_COMMENTS).where(mine)
    keys = ["date", "run_id", "post_id"]
    nested = posts.join(threads.comment_lists(comments, keys), keys, "left")
    return nested.withColumn("comments", F.coalesce("comments", F.array().cast("array<string>")))


def run_daily(
    spark: SparkSession,
    root: str,
    run_id: str = "daily",
    run_date: date | None = None,
    storage_root: str | None = None,
    forums: list[str] | None = None,
    as_of: datetime | None = None,
    window: timedelta = timedelta(hours=24),
    top: int | None = None,
) -> DataFrame:
    """Collect, tag, score, store, summarize and export one run; returns the stored summary.

    ``run_date`` dates every stored row; by default each thread is dated by the UTC day it
    was created. Runs gather under ``storage_root`` (by default a fresh folder); running a
    ``run_id`` again replaces all that it stored. With ``forums`` or ``as_of`` only the
    posts of those forums, or of the window before that time, are scored, and with ``top``
    only so many of each forum, by votes. An empty feed leaves the run without rows.
    The store also gets the scored snapshot that ``rebuild_history`` reads.
    """
    checkpoint_root(spark)
    folder = storage_root or job_folder(spark, "run_daily")
    feed = live.open_feed(spark, root)
    if forums is not None or as_of is not None or top is not None:
        posts = feed.posts if forums is None else threads.select_forums(feed.posts, forums)
        posts = posts if as_of is None else threads.recent_posts(posts, as_of, window).where(F.col("created") <= utc_ts_lit(as_of))
        if top is not None:
            best = Window.partitionBy("forum").orderBy(F.desc("upvotes"), "post_id")
            posts = posts.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= top).drop("_rank")
        feed = replace(feed, posts=posts, kept=feed.kept.join(posts.select("post_id"), "post_id", "left_semi"))
    day = date_lit(run_date) if run_date is not None else utc_day(F.col("created"))
    return store_scored(scored_threads(feed, day, F.lit(run_id)), feed.kept, folder, [run_id])
