"""Posts, comments and threads: dedupe, cleaning, assembly and text units.

A thread is one post plus the texts of its kept comments. Scoring and tagging work on
*text units* instead of on the assembled array: the post text is unit 0 and each kept
comment is a unit of its own, keyed by ``comment_id``. A thread holding a tenth of all
comments then spreads over many tasks like any other rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.ordinal import ordinal_within
from tickerpulse.functions.text import join_nonempty, join_nonempty_array, strip_ws
from tickerpulse.functions.time import epoch_to_ts, utc_day, utc_ts_lit

SITE_PREFIX = "https://forum.example.com"
COMMENT_CUTOFF = datetime(2026, 1, 5, tzinfo=timezone.utc)
DEFAULT_FORUMS = ("optionsyolo", "stockpicks", "marketchat", "valueinvesting", "dividendgarden")
REMOVED_BODIES = ("[deleted]", "[removed]")


def latest_copy(df: DataFrame, key: str, ts: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the one fetched last (exact repeats collapse).

    ``row_number() = 1`` becomes a window group limit, so each map task keeps one row
    per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def versions(df: DataFrame, key: str) -> DataFrame:
    """Every fetch of each row, repeats left out, with ``until``: when a later fetch of the
    same ``key`` replaced it (null for the current one)."""
    later = F.lead("fetched_at").over(Window.partitionBy(key).orderBy("fetched_at"))
    return df.withColumn("until", later).where(F.col("until").isNull() | (F.col("until") > F.col("fetched_at")))


def current_posts(feed_posts: DataFrame) -> DataFrame:
    """Latest fetch of every post."""
    return latest_copy(feed_posts, "post_id")


def current_comments(feed_comments: DataFrame) -> DataFrame:
    """Latest fetch of every comment, with ``created`` as a timestamp."""
    return latest_copy(feed_comments, "comment_id").withColumn("created", epoch_to_ts(F.col("created_utc")))


def normalize_posts(posts: DataFrame, site_prefix: str = SITE_PREFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill post defaults and build the full URL (one row per current post); ``keep`` names
    further columns to hold on to."""
    return posts.select(
        *keep,
        "post_id",
        "forum",
        F.col("title").alias("post_title"),
        F.coalesce("selftext", F.lit("")).alias("post_content"),
        F.coalesce("author", F.lit("Unknown")).alias("post_author"),
        F.col("score").alias("upvotes"),
        epoch_to_ts(F.col("created_utc")).alias("created"),
        F.concat(F.lit(site_prefix), F.col("permalink")).alias("url"),
    )


def _may_count(cutoff: datetime) -> Column:
    """Whether a comment is top-level, at or after the cutoff and not deleted."""
    return (
        (F.col("depth") == 0)
        & (epoch_to_ts(F.col("created_utc")) >= utc_ts_lit(cutoff))
        & F.col("body").isNotNull()
        & ~F.col("body").isin(*REMOVED_BODIES)
    )


def kept_text(cutoff: datetime = COMMENT_CUTOFF) -> Column:
    """The stripped text of a comment that ``clean_comments`` keeps, null for any other."""
    text = strip_ws(F.col("body"))
    return F.when(_may_count(cutoff) & (F.length(text) > 10), text)


def clean_comments(comments: DataFrame, cutoff: datetime = COMMENT_CUTOFF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Top-level comments at or after the cutoff, not deleted, over 10 characters once stripped.

    Output: ``keep``, then ``comment_id, post_id, position, text`` with the stripped text.
    """
    text = strip_ws(F.col("body"))
    return (
        comments.where(_may_count(cutoff))
        .select(*keep, "comment_id", "post_id", "position", text.alias("text"))
        .where(F.length("text") > 10)
    )


def kept_comments(feed_comments: DataFrame, cutoff: datetime = COMMENT_CUTOFF) -> DataFrame:
    """``clean_comments`` of ``current_comments``, where texts that are not kept are left out
    before the rows meet their other fetches."""
    landed = feed_comments.select("comment_id", "post_id", "position", kept_text(cutoff).alias("text"), "fetched_at")
    return latest_copy(landed, "comment_id").where(F.col("text").isNotNull()).drop("fetched_at")


def select_forums(posts: DataFrame, forums: tuple[str, ...] | list[str] = DEFAULT_FORUMS) -> DataFrame:
    """Posts of the listed forums (exact names); an empty list keeps nothing."""
    if not forums:
        return posts.limit(0)
    return posts.where(F.col("forum").isin(*forums))


def recent_posts(posts: DataFrame, as_of: datetime, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Posts created at or after ``as_of - window``; later posts stay."""
    created = epoch_to_ts(F.col("created_utc"))
    return posts.where(created >= utc_ts_lit(as_of - window))


def assemble_threads(
    posts: DataFrame, kept_comments: DataFrame, keep: tuple[str, ...] = (), of_comments: tuple[str, ...] = ()
) -> DataFrame:
    """One row per normalized post with its kept comments in feed order.

    Comments are ordered by ``position`` then ``comment_id``. Posts without kept comments
    get an empty list; comments of posts that never landed are left out. The list of a
    very large thread is still one row, as the thread schema asks. ``keep`` names further
    columns of the posts, ``of_comments`` further columns of the comments, each a list in the
    same order (null without comments).
    """
    nested = kept_comments.groupBy("post_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "comment_id", "text", *of_comments))).alias("_kept")
    )
    return posts.join(nested, "post_id", "left").select(
        "post_id",
        "forum",
        "post_title",
        "post_content",
        "post_author",
        "upvotes",
        F.coalesce(F.size("_kept"), F.lit(0)).cast("long").alias("num_comments"),
        "created",
        F.coalesce(F.transform("_kept", lambda c: c["text"]), F.array().cast("array<string>")).alias("comments"),
        "url",
        *keep,
        *[F.col(f"_kept.{c}").alias(f"comment_{c}") for c in of_comments],
    )


def comment_lists(kept_comments: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``comments``: the texts of each thread's kept comments in feed order."""
    ordered = F.sort_array(F.collect_list(F.struct("position", "comment_id", "text")))
    return kept_comments.groupBy(*keys).agg(F.transform(ordered, lambda c: c["text"]).alias("comments"))


def post_text(title: str = "post_title", content: str = "post_content"):
    """Title and body joined by one space, leaving out empty parts."""
    return join_nonempty(F.col(title), F.col(content))


def post_units(posts: DataFrame) -> DataFrame:
    """Unit 0 of every thread: ``post_id, comment_id (null), position (null), text``."""
    return posts.select(
        "post_id",
        F.lit(None).cast("long").alias("comment_id"),
        F.lit(None).cast("long").alias("position"),
        post_text().alias("text"),
    )


def comment_units(posts: DataFrame, kept_comments: DataFrame) -> DataFrame:
    """One unit per kept comment of a landed post: ``post_id, comment_id, position, text``."""
    return kept_comments.join(posts.select("post_id"), "post_id", "left_semi").select(
        "post_id", "comment_id", "position", "text"
    )


def text_units(posts: DataFrame, kept_comments: DataFrame) -> DataFrame:
    """``post_id, pos, text``: pos 0 is the post, then each comment in thread order."""
    comments = ordinal_within(comment_units(posts, kept_comments), ["post_id"], ["position", "comment_id"], "pos")
    return post_units(posts).select("post_id", F.lit(0).alias("pos"), "text").unionByName(
        comments.select("post_id", "pos", "text")
    )


def thread_text(threads: DataFrame) -> DataFrame:
    """``post_id, text``: title, body and comments joined by spaces, empty parts left out."""
    parts = F.concat(F.array("post_title", "post_content"), F.col("comments"))
    return threads.select("post_id", join_nonempty_array(parts).alias("text"))


def top_posts_per_forum(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Per UTC day and forum, the ``limit`` posts with the most votes (ties by post_id).

    The rank filter becomes a window group limit, so a huge forum is cut to ``limit``
    rows per map task before its shuffle.
    """
    ranked = posts.select(
        utc_day(epoch_to_ts(F.col("created_utc"))).alias("day"), "forum", "post_id", F.col("score").alias("upvotes")
    )
    w = Window.partitionBy("day", "forum").orderBy(F.col("upvotes").desc(), F.col("post_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("day", "forum", "rank", "post_id", "upvotes")
    )


def top_posts_by_comments(threads: DataFrame, n: int = 5, title_chars: int = 60) -> DataFrame:
    """The ``n`` threads with the most kept comments, titles cut for display."""
    top = threads.orderBy(F.col("num_comments").desc(), F.col("post_id").asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("num_comments").desc(), F.col("post_id").asc())).alias("rank"),
        "post_id",
        "forum",
        "num_comments",
        F.substring("post_title", 1, title_chars).alias("title_short"),
    )


def run_totals(threads: DataFrame) -> DataFrame:
    """The run report's totals: threads collected and comments kept."""
    return threads.agg(
        F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("num_comments"), F.lit(0)).cast("long").alias("comments")
    )


def thread_comment_counts(kept_comments: DataFrame) -> DataFrame:
    """Kept comments per post, aggregated map-side before the shuffle."""
    return kept_comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("num_comments"))
