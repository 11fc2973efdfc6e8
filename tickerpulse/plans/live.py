"""Jobs over the live feed: landed posts and comments plus the dictionaries.

Each job takes a session and the folder holding the tables and returns a DataFrame.
They share one composition: current posts (latest fetch), kept comments, text units,
tickers per thread and the nine sentiment columns per thread.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.time import date_lit, utc_day
from tickerpulse.operators import sentiment as sent
from tickerpulse.operators import summaries, threads, tickers
from tickerpulse.sources import dictionaries, tables


@dataclass
class Feed:
    """The live feed of one tables folder, ready to compose."""

    spark: SparkSession
    posts: DataFrame  # normalized current posts
    kept: DataFrame  # kept comments: comment_id, post_id, position, text
    root: str

    @cached_property
    def tickers(self) -> dictionaries.TickerDictionary:
        """Built on first use, as only tagging jobs read it."""
        aliases = tables.load(self.spark, self.root, "ticker_aliases")
        return dictionaries.ticker_dictionary(aliases, tables.load(self.spark, self.root, "word_lists"))

    @cached_property
    def sentiment(self) -> dictionaries.SentimentDictionary:
        """Built on first use, as only scoring jobs read it."""
        lexicon = tables.load(self.spark, self.root, "lexicon_terms")
        return dictionaries.sentiment_dictionary(lexicon, tables.load(self.spark, self.root, "word_lists"))


def open_feed(
    spark: SparkSession,
    root: str,
    cutoff: datetime = threads.COMMENT_CUTOFF,
    site_prefix: str = threads.SITE_PREFIX,
) -> Feed:
    posts = threads.normalize_posts(threads.current_posts(tables.load(spark, root, "feed_posts")), site_prefix)
    kept = threads.kept_comments(tables.load(spark, root, "feed_comments"), cutoff)
    return Feed(spark, posts, kept, root)


def _tagged(feed: Feed, include_comments: bool = True, whole_words: bool = False) -> DataFrame:
    comments = feed.kept if include_comments else None
    return tickers.thread_tickers(threads.post_units(feed.posts), comments, feed.tickers, whole_words)


def _scores(feed: Feed) -> DataFrame:
    posts = sent.score_units(threads.post_units(feed.posts), feed.sentiment, ["post_id"]).select(
        "post_id", "word_score", "blend"
    )
    comments = sent.score_units(feed.kept, feed.sentiment, ["comment_id"], carry=["post_id", "position"])
    return sent.thread_scores(posts, sent.comment_rollup(comments))


def tag_and_score(
    units: DataFrame,
    key: str,
    names: dictionaries.TickerDictionary,
    words: dictionaries.SentimentDictionary,
    run: tuple[str, ...] = (),
    keep_text: bool = False,
) -> DataFrame:
    """The columns of ``units``, without their ``text`` unless asked for, plus ``tickers`` and the
    text's scores. Both searches get the texts in one pass."""
    carry = [c for c in units.columns if c not in (*run, key) and (keep_text or c != "text")]
    found = tickers.tickers_in(F.col("text"), names).alias("tickers")
    return sent.score_units(units, words, [*run, key], carry=[*carry, found])


def analyzed_threads(feed: Feed, run: tuple[str, ...] = ()) -> DataFrame:
    """One row per current post: ``forum``, ``created``, ``mentioned_tickers`` and its scores.

    Every text is tagged and scored in one projection. ``run`` names columns of posts and
    comments that tell apart several runs' threads.
    """
    post_units = feed.posts.select(*run, "post_id", "forum", "created", threads.post_text().alias("text"))
    posts = tag_and_score(post_units, "post_id", feed.tickers, feed.sentiment, run)
    comments = tag_and_score(feed.kept, "comment_id", feed.tickers, feed.sentiment, run)
    return threads_of_scored(posts, comments, run)


def threads_of_scored(posts: DataFrame, comments: DataFrame, run: tuple[str, ...] = ()) -> DataFrame:
    """The threads of ``analyzed_threads`` from tagged and scored posts and comments.

    Comments meet their thread in a single aggregation by ``post_id`` whose state is bounded
    whatever the thread's size: a count, a sum and the set of tickers (each comment
    contributes one statistics row and one row per ticker it names, so the set is merged
    map-side). The per-comment score list is not built here; ``score_threads`` builds it
    where it is asked for.
    """
    posts = posts.select(*run, "post_id", "forum", "created", F.col("tickers").alias("_post_tickers"), "word_score", "blend")
    comments = comments.select(
        *run, "post_id", "blend", F.explode(F.concat(F.array(F.lit(None).cast("string")), "tickers")).alias("_ticker")
    )
    stat = F.col("_ticker").isNull()
    stats = comments.groupBy(*run, "post_id").agg(
        F.count_if(stat).alias("num_comments_analyzed"),
        F.avg(F.when(stat, F.col("blend"))).alias("comment_mean"),
        F.collect_set("_ticker").alias("_comment_tickers"),
    )
    empty = F.array().cast("array<string>")
    return posts.join(stats, [*run, "post_id"], "left").select(
        *run,
        "post_id",
        "forum",
        "created",
        F.array_sort(
            F.array_distinct(F.concat("_post_tickers", F.coalesce("_comment_tickers", empty)))
        ).alias("mentioned_tickers"),
        *sent.thread_columns(with_list=False),
    )


def _facts(feed: Feed, run_date: date | None = None) -> DataFrame:
    """Mention facts of the feed: one row per (thread, ticker) with its scores."""
    day = date_lit(run_date) if run_date is not None else utc_day(F.col("created"))
    return facts_of_threads(analyzed_threads(feed), day)


def facts_of_threads(analyzed: DataFrame, day: Column) -> DataFrame:
    """One row per (thread, ticker) of analyzed threads, dated by ``day``."""
    return analyzed.select(
        "post_id", "forum", day.alias("date"), F.explode("mentioned_tickers").alias("ticker"), *[
            c for c in analyzed.columns if c not in ("post_id", "forum", "created", "mentioned_tickers")
        ]
    )


# ---------------------------------------------------------------- posts and comments


def normalize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Current posts with defaults filled and full URLs."""
    return open_feed(spark, root).posts


def select_forums(spark: SparkSession, root: str, forums=threads.DEFAULT_FORUMS) -> DataFrame:
    """``post_id, forum`` of current posts in the configured forums."""
    posts = threads.current_posts(tables.load(spark, root, "feed_posts"))
    return threads.select_forums(posts, forums).select("post_id", "forum")


def recent_posts(spark: SparkSession, root: str, as_of: datetime = datetime(2026, 3, 1), hours: int = 24) -> DataFrame:
    """``post_id, created`` of current posts created within the look-back window."""
    from datetime import timedelta

    from tickerpulse.functions.time import epoch_to_ts

    posts = threads.current_posts(tables.load(spark, root, "feed_posts"))
    return threads.recent_posts(posts, as_of, timedelta(hours=hours)).select(
        "post_id", epoch_to_ts(F.col("created_utc")).alias("created")
    )


def clean_comments(spark: SparkSession, root: str, cutoff: datetime = threads.COMMENT_CUTOFF) -> DataFrame:
    """Kept comments with stripped text."""
    comments = threads.current_comments(tables.load(spark, root, "feed_comments"))
    return threads.clean_comments(comments, cutoff)


def assemble_threads(spark: SparkSession, root: str) -> DataFrame:
    """One row per post with its kept comments nested in feed order."""
    feed = open_feed(spark, root)
    return threads.assemble_threads(feed.posts, feed.kept)


def top_posts_per_forum(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Per day and forum, the posts with the most votes."""
    posts = threads.current_posts(tables.load(spark, root, "feed_posts"))
    return threads.top_posts_per_forum(posts, limit)


def _thread_counts(feed: Feed) -> DataFrame:
    """Current posts with their number of kept comments (no comment lists built)."""
    counts = threads.thread_comment_counts(feed.kept)
    return feed.posts.join(counts, "post_id", "left").withColumn(
        "num_comments", F.coalesce("num_comments", F.lit(0)).cast("long")
    )


def run_totals(spark: SparkSession, root: str) -> DataFrame:
    """Threads collected and comments kept."""
    return threads.run_totals(_thread_counts(open_feed(spark, root)))


def top_posts_by_comments(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The threads with the most kept comments."""
    return threads.top_posts_by_comments(_thread_counts(open_feed(spark, root)), n)


def text_units(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, pos, text`` of every thread: the post, then each comment."""
    feed = open_feed(spark, root)
    return threads.text_units(feed.posts, feed.kept)


def thread_text(spark: SparkSession, root: str) -> DataFrame:
    """One text per thread: title, body and comments."""
    feed = open_feed(spark, root)
    return threads.thread_text(threads.assemble_threads(feed.posts, feed.kept))


# ---------------------------------------------------------------- tickers


def _post_text_units(spark: SparkSession, root: str) -> tuple[DataFrame, dictionaries.TickerDictionary]:
    posts = threads.current_posts(tables.load(spark, root, "feed_posts"))
    units = posts.select("post_id", threads.post_text("title", "selftext").alias("text"))
    d = dictionaries.ticker_dictionary(tables.load(spark, root, "ticker_aliases"), tables.load(spark, root, "word_lists"))
    return units, d


def ticker_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol that counts as a ticker."""
    return tickers.ticker_universe(tables.load(spark, root, "ticker_aliases"))


def symbol_candidates(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, candidate``: symbol-shaped words of each post, minus stop words."""
    units, d = _post_text_units(spark, root)
    tagged = tickers.tag_texts(units, d, "candidates")
    return tagged.select("post_id", F.explode("tickers").alias("candidate"))


def symbol_mentions(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, ticker`` found by symbol."""
    units, d = _post_text_units(spark, root)
    return tickers.tag_texts(units, d, "symbols").select("post_id", F.explode("tickers").alias("ticker"))


def alias_mentions(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, ticker`` found by company name."""
    units, d = _post_text_units(spark, root)
    return tickers.tag_texts(units, d, "aliases").select("post_id", F.explode("tickers").alias("ticker"))


def extract_tickers(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, tickers``: what each post's title and body name."""
    units, d = _post_text_units(spark, root)
    return tickers.tag_texts(units, d).select("post_id", "tickers")


def thread_tickers(
    spark: SparkSession, root: str, include_comments: bool = True, whole_words: bool = False
) -> DataFrame:
    """``post_id, mentioned_tickers`` over the post and each kept comment. With
    ``whole_words`` a company name inside a longer word does not count."""
    return _tagged(open_feed(spark, root), include_comments, whole_words)


def alias_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per company name, in how many threads it stands as a word or only inside longer words."""
    feed = open_feed(spark, root)
    units = threads.post_units(feed.posts).unionByName(threads.comment_units(feed.posts, feed.kept))
    return tickers.alias_audit(units.select("post_id", "text"), tables.load(spark, root, "ticker_aliases"))


def trending_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Each day's mentions of a ticker against its own week before."""
    return tickers.trending(explode_mentions(spark, root))


def ticker_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Which tickers are named in the same threads, and how closely they go together."""
    return tickers.ticker_pairs(_tagged(open_feed(spark, root)))


def explode_mentions(spark: SparkSession, root: str, run_date: date | None = None) -> DataFrame:
    """``date, post_id, ticker``: one row per ticker a thread names."""
    feed = open_feed(spark, root)
    tagged = _tagged(feed).join(feed.posts.select("post_id", "created"), "post_id")
    day = date_lit(run_date) if run_date is not None else utc_day(F.col("created"))
    return tickers.explode_mentions(tagged, day)


def posts_with_mentions(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, n_tickers`` of threads naming at least one ticker."""
    tagged = _tagged(open_feed(spark, root))
    return tagged.where(F.size("mentioned_tickers") > 0).select(
        "post_id", F.size("mentioned_tickers").cast("long").alias("n_tickers")
    )


def top_tickers_in_run(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The tickers named by the most threads."""
    return tickers.top_tickers(_tagged(open_feed(spark, root)), n)


# ---------------------------------------------------------------- sentiment


def merge_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Finance terms over the base lexicon."""
    return dictionaries.merge_lexicon(tables.load(spark, root, "lexicon_terms"))


def _scored_units(feed: Feed) -> DataFrame:
    units = threads.text_units(feed.posts, feed.kept)
    return sent.score_units(units, feed.sentiment, ["post_id", "pos"])


def word_score(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, pos, word_score`` of every text unit."""
    feed = open_feed(spark, root)
    units = threads.text_units(feed.posts, feed.kept)
    return sent.with_word_score(units, feed.sentiment, ["post_id", "pos"]).select("post_id", "pos", "word_score")


def rule_valence(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, pos, compound`` of every text unit."""
    feed = open_feed(spark, root)
    units = threads.text_units(feed.posts, feed.kept)
    return sent.with_rule_valence(units, feed.sentiment, ["post_id", "pos"]).select("post_id", "pos", "compound")


def blend_score(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, pos, blend`` of every text unit."""
    return _scored_units(open_feed(spark, root)).select("post_id", "pos", "blend")


def comment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per thread: comments analysed, mean comment blend and the rescaled blends."""
    feed = open_feed(spark, root)
    rollup = sent.comment_rollup(
        sent.score_units(feed.kept, feed.sentiment, ["comment_id"], carry=["post_id", "position"])
    )
    return feed.posts.select("post_id").join(rollup, "post_id", "left").select(
        "post_id",
        F.coalesce("num_comments_analyzed", F.lit(0)).cast("long").alias("num_comments_analyzed"),
        F.coalesce("comment_mean", F.lit(0.0)).alias("comment_mean"),
        F.coalesce("comment_word_scores", F.array().cast("array<double>")).alias("comment_word_scores"),
    )


def overall_score(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, overall`` on the -1..1 scale."""
    return _scores(open_feed(spark, root)).select("post_id", F.col("_overall").alias("overall"))


def label_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Labels and rescaled scores of the post, comment and overall values."""
    return _scores(open_feed(spark, root)).select(
        "post_id",
        "post_sentiment",
        "post_score",
        "comment_sentiment",
        "comment_score",
        "overall_sentiment",
        "overall_score",
    )


def score_threads(spark: SparkSession, root: str) -> DataFrame:
    """The nine sentiment columns of every thread."""
    return _scores(open_feed(spark, root)).select("post_id", *sent.SENTIMENT_COLUMNS)


def annotate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Post label, confidence and word score per thread."""
    return sent.annotate_predictions(_scores(open_feed(spark, root)))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Threads per label at each level."""
    return sent.sentiment_distribution(_scores(open_feed(spark, root)))


def score_averages(spark: SparkSession, root: str) -> DataFrame:
    """Run-wide means of the four scores."""
    return sent.score_averages(_scores(open_feed(spark, root)))


def thread_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Each post at each of its fetches: votes, comments and sentiment, and their changes."""
    lexicon, words = (tables.load(spark, root, t) for t in ("lexicon_terms", "word_lists"))
    return history_of_scores(
        tables.load(spark, root, "feed_posts"),
        tables.load(spark, root, "feed_comments"),
        dictionaries.sentiment_dictionary(lexicon, words),
    )


def history_of_scores(feed_posts: DataFrame, feed_comments: DataFrame, words: dictionaries.SentimentDictionary) -> DataFrame:
    """One row per distinct fetch of a post, showing the thread as it stood then.

    Every version of a comment is scored once. It adds to its thread at the post's first
    fetch after it landed, and is taken off at the first one after a newer version landed;
    these changes are summed map-side per fetch, so only a post's few fetches meet in a
    window, never its comments. The sums are decimal, so what is added is taken off exactly.
    """
    posts = feed_posts.dropDuplicates(["post_id", "fetched_at"]).select(
        "post_id", "fetched_at", F.col("score").alias("upvotes"), threads.post_text("title", "selftext").alias("text")
    )
    kept = threads.clean_comments(threads.versions(feed_comments, "comment_id"), keep=("fetched_at", "until"))
    comments = sent.score_units(kept, words, ["comment_id", "fetched_at"], carry=["post_id", "until"])
    fetches = posts.groupBy("post_id").agg(F.sort_array(F.collect_list("fetched_at")).alias("fetches"))

    def change(at: str, sign: int):
        seen = F.get(F.filter("fetches", lambda t: t >= F.col(at)), 0)
        blend = (F.col("blend") * sign).cast("decimal(25,15)")
        return F.struct(seen.alias("fetched_at"), F.lit(sign).alias("n"), blend.alias("blend"))

    changes = comments.join(fetches, "post_id").select("post_id", F.explode(F.array(change("fetched_at", 1), change("until", -1))).alias("c"))
    summed = changes.where("c.fetched_at is not null").groupBy("post_id", "c.fetched_at").agg(F.sum("c.n").alias("n"), F.sum("c.blend").alias("total"))
    by_fetch = Window.partitionBy("post_id").orderBy("fetched_at")
    so_far = by_fetch.rowsBetween(Window.unboundedPreceding, 0)
    rows = sent.score_units(posts, words, ["post_id", "fetched_at"], carry=["upvotes"]).join(summed, ["post_id", "fetched_at"], "left")
    rows = rows.withColumns({"num_comments_analyzed": F.sum("n").over(so_far), "total": F.sum("total").over(so_far)})
    mean = F.when(F.col("num_comments_analyzed") > 0, F.col("total").cast("double") / F.col("num_comments_analyzed"))
    scored = rows.withColumn("comment_mean", mean).select("post_id", "fetched_at", "upvotes", *sent.thread_columns(with_list=False))
    return scored.select(
        "post_id",
        "fetched_at",
        "upvotes",
        F.col("num_comments_analyzed").alias("num_comments"),
        "overall_score",
        (F.col("upvotes") - F.lag("upvotes").over(by_fetch)).alias("vote_change"),
        (F.col("overall_score") - F.lag("overall_score").over(by_fetch)).alias("score_change"),
    )


# ---------------------------------------------------------------- summaries


def daily_ticker_summary(spark: SparkSession, root: str, run_date: date | None = None) -> DataFrame:
    """Per day and ticker: mentions, comments, mean scores, label counts and forum breakdown."""
    return summaries.summarize_mentions(_facts(open_feed(spark, root), run_date)).select(*summaries.SUMMARY_COLUMNS)


def company_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker across the run: threads naming it and their mean scores."""
    return summaries.company_summary(_facts(open_feed(spark, root)))


def top_companies(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The company-summary rows with the most threads."""
    return summaries.top_companies(company_summary(spark, root), n)


def forum_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of creation and forum: threads, their mean overall score and label counts.

    Forums are heavily skewed, so the counts and sums are combined map-side before the
    shuffle by (date, forum).
    """
    return summaries.forum_daily_sentiment(analyzed_threads(open_feed(spark, root)))
