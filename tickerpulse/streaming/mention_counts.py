"""Daily distinct-post mention counts from the landed post stream.

Rows count in ``fetched_at`` order, however they arrive. The watermark at a row is the
largest event time (``created_utc``) among rows with a strictly earlier ``fetched_at``, minus
the allowed lateness; a row whose event time is below it is late and dropped. Of the
rest, the first copy of each post counts once, with the tickers of its title and body.

Spark's own watermark advances only between batches, which would make the result depend
on batch sizes and on the order of files. So every row's event time and tickers are kept,
without its text, and a batch decides again about all rows fetched from its own first day on.
When rows arrive in order, these are the batch's rows and those of the day it begins in.
The state under one folder:

* ``facts``        one row per fetched post, by day of fetching and batch
* ``counted``      the rows that count, by day of fetching
* ``closed_days``  ``day, ticker, mention_count`` of the days whose end the watermark has passed
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.prefix import max_before
from tickerpulse.functions.time import epoch_to_ts, utc_day
from tickerpulse.operators import threads, tickers
from tickerpulse.session import job_folder
from tickerpulse.sources import dictionaries, storage, tables
from tickerpulse.sources.tables import FEED_POSTS
from tickerpulse.streaming import state

LATENESS = timedelta(hours=24)

FACT = "post_id bigint, fetched_at timestamp, event timestamp, tickers array<string>"
STATE = {
    "facts": f"{FACT}, fetched_day date, batch_id bigint",
    "counted": f"{FACT}, fetched_day date",
    "closed_days": "ticker string, mention_count bigint, day date",
}


def earlier_by(time: Column, lateness: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) - F.lit(int(lateness / timedelta(microseconds=1))))


def counts_of(counted: DataFrame) -> DataFrame:
    mentions = counted.select(utc_day(F.col("event")).alias("day"), F.explode("tickers").alias("ticker"))
    return mentions.groupBy("day", "ticker").agg(F.count(F.lit(1)).alias("mention_count"))


def apply_batch(
    batch: DataFrame,
    batch_id: int,
    state_root: str,
    d: dictionaries.TickerDictionary,
    lateness: timedelta = LATENESS,
) -> None:
    spark = batch.sparkSession
    posts = batch.dropDuplicates(["post_id", "fetched_at"]).withColumn("text", threads.post_text("title", "selftext"))
    facts = tickers.tag_texts(posts, d).select(
        "post_id",
        "fetched_at",
        epoch_to_ts(F.col("created_utc")).alias("event"),
        "tickers",
        utc_day(F.col("fetched_at")).alias("fetched_day"),
        F.lit(batch_id).alias("batch_id"),
    )
    storage.write_partitions(facts, state_root, "facts", ["fetched_day", "batch_id"])
    known = state.read(spark, state_root, "facts", STATE["facts"]).where(F.col("batch_id") <= batch_id)
    start = known.where(F.col("batch_id") == batch_id).agg(F.min("fetched_day")).first()[0]
    if start is None:
        return

    earlier, recent = known.where(F.col("fetched_day") < F.lit(start)), known.where(F.col("fetched_day") >= F.lit(start))
    before = F.greatest("_before", F.lit(state.largest(earlier, "event")).cast("timestamp"))
    judged = max_before(recent, "fetched_at", "event", "_before").withColumn("_mark", earlier_by(before, lateness))
    on_time = judged.where(F.col("_mark").isNull() | (F.col("event") >= F.col("_mark")))
    first = on_time.groupBy("post_id").agg(F.min_by(F.struct("fetched_at", "event", "tickers", "fetched_day"), "fetched_at").alias("r"))
    counted = state.read(spark, state_root, "counted", STATE["counted"])
    held = counted.where(F.col("fetched_day") < F.lit(start))
    fresh = first.select("post_id", "r.*").join(held.select("post_id"), "post_id", "left_anti").checkpoint()
    days = {r[0] for r in counted.where(F.col("fetched_day") >= F.lit(start)).select("fetched_day").distinct().collect()}
    storage.replace_partitions(fresh, state_root, "counted", "fetched_day", days)
    close_days(spark, state_root, recent, earlier_by(F.lit(state.largest(known, "event")), lateness))


def close_days(spark: SparkSession, state_root: str, recent: DataFrame, mark: Column) -> None:
    """Store the counts of the days that end before the watermark: those that ``recent``
    rows touch and those not stored yet."""
    ended = F.date_add(F.col("day"), 1) <= utc_day(mark)
    touched = recent.select(utc_day(F.col("event")).alias("day")).distinct().where(ended)
    stored = state.read(spark, state_root, "closed_days", STATE["closed_days"]).select("day").distinct()
    kept = stored.join(touched, "day", "left_anti")
    closed = counts_of(state.read(spark, state_root, "counted", STATE["counted"])).where(ended).join(kept, "day", "left_anti")
    storage.replace_partitions(closed.checkpoint(), state_root, "closed_days", "day", {r[0] for r in touched.collect()})


def run_stream(
    spark: SparkSession,
    source_folder: str,
    dict_root: str,
    state_root: str,
    file_glob: str,
    max_files: int = state.FILES_AT_ONCE,
    lateness: timedelta = LATENESS,
) -> None:
    """Drain the available post files into the count state (restartable)."""
    d = dictionaries.ticker_dictionary(
        tables.load(spark, dict_root, "ticker_aliases"), tables.load(spark, dict_root, "word_lists")
    )
    state.drain(spark, source_folder, file_glob, FEED_POSTS, state_root, lambda df, i: apply_batch(df, i, state_root, d, lateness), max_files)


def stored_counts(spark: SparkSession, state_root: str) -> DataFrame:
    return counts_of(state.read(spark, state_root, "counted", STATE["counted"]))


def stream_mention_counts(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the post table of a tables folder and return the per-day counts."""
    target = state_root or job_folder(spark, "stream_mention_counts")
    folder, files = tables.stream_location(spark, root, "feed_posts")
    run_stream(spark, folder, root, target, files)
    return stored_counts(spark, target)
