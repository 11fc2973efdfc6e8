"""Threads and the daily summary per ticker, kept current while posts and comments arrive.

Posts and comments are two streams that feed one job. Every text is tagged and scored once, as
it arrives. A batch then assembles anew just the threads that it touches and rebuilds just the
dates on which those stood or stand. Comments wait for their post however long it takes. Each
post and comment counts as its latest fetch, so neither batch sizes nor the order of arrival
change the result. The state under one folder:

* ``posts``, ``comments``  the newest fetch of each in a batch, with tickers and scores, by batch
* ``threads``              the threads that a batch touched, by batch; the last one of a post counts
* ``daily_ticker_summary`` the summary by date
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.time import utc_day
from tickerpulse.operators import sentiment as sent
from tickerpulse.operators import summaries, threads
from tickerpulse.plans import live
from tickerpulse.session import checkpoint_root, job_folder
from tickerpulse.sources import dictionaries, storage, tables
from tickerpulse.sources.tables import FEED_COMMENTS, FEED_POSTS
from tickerpulse.streaming import state
from tickerpulse.streaming.daily_summary import stored_summary

SCORED = "tickers array<string>, word_score double, blend double, batch_id bigint"
STATE = {
    "posts": "post_id bigint, fetched_at timestamp, forum string, post_title string, post_content string, post_author string, "
    f"upvotes bigint, created timestamp, url string, {SCORED}",
    "comments": f"comment_id bigint, fetched_at timestamp, post_id bigint, position bigint, text string, {SCORED}",
}
THREAD_COLUMNS = ("post_id", "forum", "post_title", "post_content", "post_author", "upvotes", "num_comments", "created", "comments", "url")


def newest(rows: DataFrame, key: str) -> DataFrame:
    return threads.latest_copy(rows, key).drop("batch_id")


def scored_posts(posts: DataFrame, names: dictionaries.TickerDictionary, words: dictionaries.SentimentDictionary) -> DataFrame:
    latest = threads.normalize_posts(threads.current_posts(posts), keep=("fetched_at",))
    return live.tag_and_score(latest.withColumn("text", threads.post_text()), "post_id", names, words)


def scored_comments(comments: DataFrame, names: dictionaries.TickerDictionary, words: dictionaries.SentimentDictionary) -> DataFrame:
    """The newest fetch of each comment; ``text`` is null if it isn't one to keep."""
    latest = threads.current_comments(comments)
    units = latest.select("comment_id", "fetched_at", "post_id", "position", threads.kept_text().alias("text"))
    return live.tag_and_score(units, "comment_id", names, words, keep_text=True)


def assembled_threads(posts: DataFrame, kept: DataFrame) -> DataFrame:
    """Threads with their tickers and scores, worked out from the comment list that each holds
    anyway, so posts and comments meet only once."""
    rows = threads.assemble_threads(posts, kept, ("tickers", "word_score", "blend"), ("tickers", "blend"))
    n, empty = F.col("num_comments"), F.array().cast("array<string>")
    total = F.aggregate("comment_blend", F.lit(0.0), lambda so_far, blend: so_far + blend)
    named = F.concat("tickers", F.coalesce(F.flatten("comment_tickers"), empty))
    rows = rows.withColumns({"num_comments_analyzed": n, "comment_mean": F.when(n > 0, total / n)})
    return rows.select(*THREAD_COLUMNS, F.array_sort(F.array_distinct(named)).alias("mentioned_tickers"), *sent.thread_columns(with_list=False))


def apply_batch(
    batch: DataFrame, batch_id: int, state_root: str, names: dictionaries.TickerDictionary, words: dictionaries.SentimentDictionary
) -> None:
    spark = batch.sparkSession
    new_posts = scored_posts(batch.where("post is not null").select("post.*"), names, words)
    new_comments = scored_comments(batch.where("comment is not null").select("comment.*"), names, words)

    def stored(name: str, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """A state table with the batch's rows, and the batch's rows alone."""
        columns = [c for c in spark.createDataFrame([], STATE[name]).columns if c != "batch_id"]
        state.replace_batch(new.select(*columns), state_root, name, batch_id)
        rows = state.read(spark, state_root, name, STATE[name])
        return rows, rows.where(F.col("batch_id") == batch_id)

    posts, landed = stored("posts", new_posts)
    comments, commented = stored("comments", new_comments)
    # A newer fetch may move a comment to another post, which changes both threads.
    moved = comments.join(commented.select("comment_id"), "comment_id", "left_semi").select("post_id")
    touched = landed.select("post_id").union(moved).distinct().checkpoint()
    posts = newest(posts.join(touched, "post_id", "left_semi"), "post_id")
    mine = comments.join(touched, "post_id", "left_semi").select("comment_id").distinct()
    kept = newest(comments.join(mine, "comment_id", "left_semi"), "comment_id").where(F.col("text").isNotNull())
    kept = kept.join(touched, "post_id", "left_semi")
    held = state.read(spark, state_root, "threads", "post_id bigint, created timestamp, batch_id bigint")
    before = held.where(F.col("batch_id") < batch_id).join(touched, "post_id", "left_semi").select("created").checkpoint()
    state.replace_batch(assembled_threads(posts, kept), state_root, "threads", batch_id)
    current = current_rows(spark, state_root)
    now = current.join(touched, "post_id", "left_semi").select("created")
    days = {r["day"] for r in before.union(now).select(utc_day(F.col("created")).alias("day")).distinct().collect()}
    if days:
        facts = live.facts_of_threads(current.drop(*set(THREAD_COLUMNS) - {"post_id", "forum", "created"}), utc_day(F.col("created")))
        summary = summaries.summarize_mentions(facts.where(F.col("date").isin(list(days)))).select(*summaries.SUMMARY_COLUMNS)
        # The summary is written and then asked for its dates: checkpointed, it is worked out once.
        storage.replace_summary_dates(summary.checkpoint(), state_root, days)


def current_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """Each thread as the last batch that touched it left it."""
    return threads.latest_copy(storage.read_table(spark, state_root, "threads"), "post_id", "batch_id").drop("batch_id")


def current_threads(spark: SparkSession, state_root: str) -> DataFrame:
    """The assembled threads after all batches so far."""
    return current_rows(spark, state_root).select(*THREAD_COLUMNS)


def run_stream(spark: SparkSession, root: str, state_root: str, max_files: int = state.FILES_AT_ONCE) -> None:
    """Take the posts and comments not yet seen into the state (restartable)."""
    checkpoint_root(spark)
    lists = tables.load(spark, root, "word_lists")
    names = dictionaries.ticker_dictionary(tables.load(spark, root, "ticker_aliases"), lists)
    words = dictionaries.sentiment_dictionary(tables.load(spark, root, "lexicon_terms"), lists)
    posts, comments = (
        state.files(spark, *tables.stream_location(spark, root, name), schema, max_files)
        for name, schema in (("feed_posts", FEED_POSTS), ("feed_comments", FEED_COMMENTS))
    )
    both = posts.select(F.struct("*").alias("post"), F.lit(None).cast(FEED_COMMENTS).alias("comment")).union(
        comments.select(F.lit(None).cast(FEED_POSTS).alias("post"), F.struct("*").alias("comment"))
    )
    state.apply_all(both, state_root, lambda df, i: apply_batch(df, i, state_root, names, words))


def stream_feed_summary(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the posts and comments of a tables folder and return the summary they lead to."""
    target = state_root or job_folder(spark, "stream_feed_summary")
    run_stream(spark, root, target)
    return stored_summary(spark, target)
