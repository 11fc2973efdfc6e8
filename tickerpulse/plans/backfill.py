"""Daily runs for every day that the feed covers, computed together.

A run at time T sees what had landed by then: the latest fetch of each post and comment
before T. It takes what was created in the day before T, and of the posts only each
forum's best voted. Since that ties every fetch of a row to the few runs that see it, all
runs are one set of joins and aggregations keyed by run, not a loop over days.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.time import epoch_to_ts
from tickerpulse.operators import report, summaries, threads
from tickerpulse.plans import daily, live
from tickerpulse.session import checkpoint_root, job_folder
from tickerpulse.sources import storage, tables

DAY = 86_400_000_000
MINUTE = 60_000_000
RUN = ("run_at",)
# What a report reads of a stored thread and its mentions.
REPORTED = (
    "date date, run_id string, post_id bigint, post_title string, num_comments bigint, post_sentiment string, post_score double, "
    "post_word_score double, comment_sentiment string, comment_score double, overall_sentiment string, overall_score double"
)
MENTIONED = "date date, run_id string, post_id bigint, ticker string"


def by_run(rows: DataFrame, every: timedelta, end: DataFrame) -> DataFrame:
    """One row per run that sees a fetched row (see ``threads.versions``), with ``run_at`` in
    epoch microseconds. ``end`` holds the time of the last run."""
    step = F.lit(int(every / timedelta(microseconds=1)))
    created = F.unix_micros(epoch_to_ts(F.col("created_utc")))
    first = F.floor(F.unix_micros("fetched_at") / step) + 1
    last = F.floor(F.least(created + DAY, F.unix_micros("until"), end.scalar()) / step)
    runs = rows.withColumns({"_first": first, "_last": last}).where(F.col("_first") <= F.col("_last"))
    times = F.transform(F.sequence("_first", "_last"), lambda n: n * step)
    return runs.withColumn("run_at", F.explode(times)).drop("_first", "_last")


def scored_runs(
    spark: SparkSession,
    root: str,
    every: timedelta = timedelta(days=1),
    forums: tuple[str, ...] = threads.DEFAULT_FORUMS,
    top: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """The scored threads of all runs and their kept comments. Threads are dated by the day
    that the run closes or falls in; the run id is the time of day of its last minute."""
    checkpoint_root(spark)
    landed = tables.load(spark, root, "feed_posts")
    end = landed.agg(((F.floor(F.unix_micros(F.max("fetched_at")) / DAY) + 1) * DAY).alias("end"))
    posts = by_run(threads.select_forums(threads.versions(landed, "post_id"), forums), every, end)
    best = Window.partitionBy("run_at", "forum").orderBy(F.desc("score"), "post_id")
    chosen = posts.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= top)
    chosen = threads.normalize_posts(chosen, keep=RUN).checkpoint()
    comments = threads.versions(tables.load(spark, root, "feed_comments"), "comment_id")
    kept = threads.clean_comments(comments, datetime(1970, 1, 1, tzinfo=UTC), keep=("fetched_at", "until", "created_utc"))
    kept = by_run(kept, every, end).join(chosen.select(*RUN, "post_id"), [*RUN, "post_id"], "left_semi")
    kept = kept.select(*RUN, "comment_id", "post_id", "position", "text")
    closing = F.col("run_at") - MINUTE
    minute = F.floor(F.pmod(closing, F.lit(DAY)) / MINUTE)
    run_id = F.format_string("%02d%02d", F.floor(minute / 60), minute % 60)
    day = F.date_from_unix_date(F.floor(closing / DAY).cast("int"))
    return daily.scored_threads(live.Feed(spark, chosen, kept, root), day, run_id, RUN), kept


def run_ids(every: timedelta) -> list[str]:
    """The ids of the runs that close within a day."""
    closing = [end // MINUTE - 1 for end in range(int(every / timedelta(microseconds=1)), DAY + 1, int(every / timedelta(microseconds=1)))]
    return [f"{m // 60:02d}{m % 60:02d}" for m in closing]


def backfill_runs(
    spark: SparkSession, root: str, storage_root: str | None = None, forums: tuple[str, ...] = threads.DEFAULT_FORUMS
) -> DataFrame:
    """Run the daily job for every day of the feed and gather the runs in one store.

    Posts, mentions, scored snapshots, the summary and its exported views lie under
    ``storage_root``; running again replaces the same runs. Returns the stored summary.
    """
    scored, kept = scored_runs(spark, root, forums=forums)
    folder = storage_root or job_folder(spark, "backfill_runs")
    return daily.store_scored(scored, kept, folder, run_ids(timedelta(days=1)), RUN)


def deduped_run_summary(spark: SparkSession, root: str, storage_root: str | None = None) -> DataFrame:
    """The daily summary over two runs a day, each post counted only in the latest run that
    stored it, whether or not that copy names a ticker."""
    folder = storage_root or job_folder(spark, "deduped_run_summary")
    scored, _ = scored_runs(spark, root, timedelta(hours=12))
    posts, mentions, _ = daily.store_posts(scored, folder, run=RUN)
    newest = Window.partitionBy("post_id").orderBy(F.desc("date"), F.desc("run_id"))
    counted = posts.withColumn("_copy", F.row_number().over(newest)).where(F.col("_copy") == 1)
    return summaries.summarize_mentions(mentions.join(counted, ["date", "run_id", "post_id"])).select(*summaries.SUMMARY_COLUMNS)


def stored_reports(spark: SparkSession, storage_root: str) -> DataFrame:
    """The reports of all runs in a store, also written there as text under ``reports``."""
    posts = storage.read_table(spark, storage_root, storage.POSTS_RAW, REPORTED)
    mentions = storage.read_table(spark, storage_root, storage.STOCK_MENTIONS, MENTIONED)
    reports = report.run_reports(posts, mentions)
    texts = report.report_texts(reports, posts)
    texts.write.mode("overwrite").partitionBy("date", "run_id").text(f"{storage_root}/reports")
    return reports


def run_report(spark: SparkSession, root: str, storage_root: str | None = None) -> DataFrame:
    """Run the daily job for every day of the feed and report on each run."""
    folder = storage_root or job_folder(spark, "run_report")
    backfill_runs(spark, root, folder)
    return stored_reports(spark, folder).drop("run_id")
