"""Jobs on how tickers are discussed: bursts, commenters and turning points of mood."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.time import epoch_to_ts, utc_day
from tickerpulse.operators import discussion, threads
from tickerpulse.operators.series import DEFAULT_HI, DEFAULT_LO
from tickerpulse.plans import history, live
from tickerpulse.session import job_folder
from tickerpulse.sources import tables

log = logging.getLogger(__name__)


def discussion_bursts(spark: SparkSession, root: str, gap: timedelta = discussion.BURST_GAP) -> DataFrame:
    """Each unbroken run of threads that name a ticker, with its start, end and size."""
    created = live.open_feed(spark, root).posts.select("post_id", "created")
    mentions = live.thread_tickers(spark, root).select("post_id", F.explode("mentioned_tickers").alias("ticker"))
    return discussion.bursts(mentions.join(created, "post_id"), gap)


def commenters_in_range(spark: SparkSession, root: str, lo: date = DEFAULT_LO, hi: date = DEFAULT_HI) -> DataFrame:
    """How many different people commented in the threads that name a ticker.

    Sketches per day and ticker are stored first; any range is then answered from them alone.
    The largest error against an exact count is measured and logged.
    """
    current = threads.current_comments(tables.load(spark, root, "feed_comments"))
    kept = threads.clean_comments(current, keep=("author", "created_utc"))
    comments = kept.select("post_id", "author", utc_day(epoch_to_ts(F.col("created_utc"))).alias("day"))
    folder = job_folder(spark, "daily_commenters")
    live.thread_tickers(spark, root).write.parquet(f"{folder}/tickers")
    tagged = spark.read.parquet(f"{folder}/tickers")
    discussion.daily_commenters(comments, tagged).write.parquet(f"{folder}/sketches")
    found = discussion.commenters_in_range(spark.read.parquet(f"{folder}/sketches"), lo, hi)
    exact = discussion.exact_commenters(comments, tagged, lo, hi).withColumnRenamed("commenters", "exact")
    error = found.join(exact, "ticker").agg(F.max(F.abs(F.col("commenters") / F.col("exact") - 1))).first()[0]
    log.warning("largest error of the estimated commenters: %.2f %%", 100 * (error or 0))
    return found


def sentiment_phases(spark: SparkSession, root: str, penalty: float = discussion.PENALTY) -> DataFrame:
    """The days on which a ticker's mood shifts for good, by its phases of steady mood."""
    return discussion.sentiment_phases(history.summary_of(spark, root), penalty)
