"""How people speak of each ticker, kept current while comments arrive.

Each comment counts as its latest fetch. When a newer one arrives, what the older one added
to a day and ticker is taken back and the new score is added, so neither the order of
arrival nor the batch sizes change the result. A comment that a newer fetch shows as
deleted counts no longer. The state under one folder:

* ``comments``  what each comment's newest fetch in a batch adds, by batch
* ``changes``   per day and ticker, the comments and scores that a batch adds or takes back

Sums are decimal, so what is taken back equals what was added. Changes are summed in
each task before they move, and no comment text is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.time import epoch_to_ts, utc_day
from tickerpulse.operators import sentiment as sent
from tickerpulse.operators import threads, tickers
from tickerpulse.session import checkpoint_root, job_folder
from tickerpulse.sources import dictionaries, tables
from tickerpulse.sources.tables import FEED_COMMENTS
from tickerpulse.streaming import state

ADDED = "comment_id bigint, fetched_at timestamp, day date, tickers array<string>, score decimal(25,15)"
STATE = {
    "comments": f"{ADDED}, batch_id bigint",
    "changes": "day date, ticker string, comment_count bigint, total decimal(38,15), batch_id bigint",
}


def newest_scores(comments: DataFrame, names: dictionaries.TickerDictionary, words: dictionaries.SentimentDictionary) -> DataFrame:
    """Per comment, what its newest fetch adds: its day, tickers and score, or no tickers if
    it isn't kept."""
    latest = threads.latest_copy(comments, "comment_id").select("*", utc_day(epoch_to_ts(F.col("created_utc"))).alias("day"))
    kept = tickers.tag_texts(threads.clean_comments(latest), names).where(F.size("tickers") > 0)
    scored = sent.score_units(kept, words, ["comment_id"], carry=["tickers"])
    added = scored.select("comment_id", "tickers", sent.scaled(F.col("blend")).cast("decimal(25,15)").alias("score"))
    return latest.select("comment_id", "fetched_at", "day").join(added, "comment_id", "left")


def apply_batch(
    batch: DataFrame, batch_id: int, state_root: str, names: dictionaries.TickerDictionary, words: dictionaries.SentimentDictionary
) -> None:
    spark = batch.sparkSession
    new = newest_scores(batch, names, words).checkpoint()
    earlier = state.read(spark, state_root, "comments", STATE["comments"]).where(F.col("batch_id") < batch_id).drop("batch_id")
    held = threads.latest_copy(earlier.join(new.select("comment_id"), "comment_id", "left_semi"), "comment_id")
    seen = held.select("comment_id", F.col("fetched_at").alias("seen_at"))
    newer = new.join(seen, "comment_id", "left").where(F.col("seen_at").isNull() | (F.col("fetched_at") > F.col("seen_at"))).drop("seen_at").checkpoint()
    replaced = held.join(newer.select("comment_id"), "comment_id", "left_semi")
    both = newer.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
    changes = both.select("day", F.explode("tickers").alias("ticker"), "sign", (F.col("score") * F.col("sign")).alias("score"))
    summed = changes.groupBy("day", "ticker").agg(
        F.sum("sign").alias("comment_count"), F.sum("score").cast("decimal(38,15)").alias("total")
    )
    state.replace_batch(summed, state_root, "changes", batch_id)
    state.replace_batch(newer, state_root, "comments", batch_id)


def current_mood(spark: SparkSession, state_root: str) -> DataFrame:
    """``day, ticker, comment_count, avg_comment_score`` after all batches so far."""
    changes = state.read(spark, state_root, "changes", STATE["changes"])
    summed = changes.groupBy("day", "ticker").agg(F.sum("comment_count").alias("comment_count"), F.sum("total").alias("total"))
    mean = F.col("total").cast("double") / F.col("comment_count")
    return summed.where("comment_count > 0").select("day", "ticker", "comment_count", mean.alias("avg_comment_score"))


def run_stream(spark: SparkSession, source_folder: str, dict_root: str, state_root: str, file_glob: str, max_files: int = state.FILES_AT_ONCE) -> None:
    """Take the comment files not yet seen into the state (restartable)."""
    checkpoint_root(spark)
    lists = tables.load(spark, dict_root, "word_lists")
    names = dictionaries.ticker_dictionary(tables.load(spark, dict_root, "ticker_aliases"), lists)
    words = dictionaries.sentiment_dictionary(tables.load(spark, dict_root, "lexicon_terms"), lists)
    state.drain(spark, source_folder, file_glob, FEED_COMMENTS, state_root, lambda df, i: apply_batch(df, i, state_root, names, words), max_files)


def stream_comment_mood(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the comment table of a tables folder and return the mood per day and ticker."""
    target = state_root or job_folder(spark, "stream_comment_mood")
    folder, files = tables.stream_location(spark, root, "feed_comments")
    run_stream(spark, folder, root, target, files)
    return current_mood(spark, target)
