"""Per (date, ticker) summaries of mentions, and the run report's per-ticker view.

A *mention fact* is one (thread, ticker) pair with the thread's scores, label, forum and
comment count: ``date, ticker, forum, post_score, comment_score, overall_score,
overall_sentiment, num_comments_analyzed``. Every ticker a thread names gets the
thread's whole score.

The summary aggregates in two levels: first per (date, ticker, forum), which gives the
forum breakdown and partial sums in one pass with map-side combining, then per
(date, ticker) over at most one row per forum. A hot ticker or forum is therefore
combined inside each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import mean_rounded, rounded_mean, scaled_sum

LABELS = ("positive", "negative", "neutral")

SUMMARY_COLUMNS = [
    "date",
    "ticker",
    "mention_count",
    "total_posts",
    "total_comments",
    "avg_post_score",
    "avg_comment_score",
    "avg_overall_score",
    "sentiment_positive",
    "sentiment_negative",
    "sentiment_neutral",
    "forum_breakdown",
]

_SCORES = ("post_score", "comment_score", "overall_score")


def _breakdown(n: Column, forum: Column) -> Column:
    """Map of forum to count, largest first (ties by forum), null forums left out."""
    entries = F.filter(F.collect_list(F.struct((-n).alias("k"), forum.alias("f"))), lambda e: e["f"].isNotNull())
    ordered = F.array_sort(entries)
    return F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["f"], -e["k"])))


def summarize_mentions(facts: DataFrame, keys: tuple[str, ...] = ("date", "ticker")) -> DataFrame:
    """The daily ticker summary of a table of mention facts."""
    per_forum = facts.groupBy(*keys, "forum").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("num_comments_analyzed").alias("tc"),
        *[scaled_sum(F.col(c)).alias(f"s_{c}") for c in _SCORES],
        *[F.count(c).alias(f"c_{c}") for c in _SCORES],
        *[F.count_if(F.col("overall_sentiment") == F.lit(lab)).alias(f"l_{lab}") for lab in LABELS],
    )
    return per_forum.groupBy(*keys).agg(
        F.sum("n").alias("mention_count"),
        F.sum("n").alias("total_posts"),
        F.coalesce(F.sum("tc"), F.lit(0)).cast("long").alias("total_comments"),
        *[
            rounded_mean(F.sum(f"s_{c}"), F.sum(f"c_{c}"), 2).alias(f"avg_{c}")
            for c in _SCORES
        ],
        *[F.sum(f"l_{lab}").alias(f"sentiment_{lab}") for lab in LABELS],
        _breakdown(F.col("n"), F.col("forum")).alias("forum_breakdown"),
    )


def ticker_label_counts(facts: DataFrame) -> DataFrame:
    """Mentions per (date, ticker) carrying each overall label exactly; others count in none."""
    return facts.groupBy("date", "ticker").agg(
        *[F.count_if(F.col("overall_sentiment") == F.lit(lab)).alias(lab) for lab in LABELS]
    )


def forum_breakdown(facts: DataFrame) -> DataFrame:
    """Mentions per forum for each (date, ticker), as a map and as JSON text (largest first)."""
    per_forum = facts.groupBy("date", "ticker", "forum").agg(F.count(F.lit(1)).alias("n"))
    return per_forum.groupBy("date", "ticker").agg(_breakdown(F.col("n"), F.col("forum")).alias("breakdown")).select(
        "date", "ticker", "breakdown", F.to_json("breakdown").alias("breakdown_json")
    )


def company_summary(pairs: DataFrame) -> DataFrame:
    """Per ticker over (thread, ticker) pairs: count and means to one decimal.

    ``pairs`` has ``ticker, post_score, comment_score, overall_score, num_comments_analyzed``.
    """
    return pairs.groupBy("ticker").agg(
        F.count("post_score").alias("post_score_count"),
        mean_rounded(F.col("post_score"), 1).alias("post_score_mean"),
        mean_rounded(F.col("comment_score"), 1).alias("comment_score_mean"),
        mean_rounded(F.col("overall_score"), 1).alias("overall_score_mean"),
        F.coalesce(F.sum("num_comments_analyzed"), F.lit(0)).cast("long").alias("num_comments_analyzed_sum"),
    )


def top_companies(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` company-summary rows with the most threads, ties by ticker."""
    order = [F.col("post_score_count").desc(), F.col("ticker").asc()]
    return summary.orderBy(*order).limit(n).select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def forum_daily_sentiment(analyzed: DataFrame) -> DataFrame:
    """``date, forum, threads, avg_overall_score, positive, negative, neutral`` per (day, forum).

    ``analyzed`` has one row per thread with ``created``, ``forum``, ``overall_score`` and
    ``overall_sentiment``. The mean is rounded to 2 places.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("created") / F.lit(86_400_000_000)).cast("int"))
    return analyzed.groupBy(day.alias("date"), "forum").agg(
        F.count(F.lit(1)).alias("threads"),
        mean_rounded(F.col("overall_score"), 2).alias("avg_overall_score"),
        *[F.count_if(F.col("overall_sentiment") == F.lit(lab)).alias(lab) for lab in LABELS],
    )


def summary_schema(spark: SparkSession):
    """Schema of the summary rows for tables that may have none yet."""
    empty = spark.createDataFrame(
        [],
        "date date, ticker string, forum string, post_score double, comment_score double, overall_score double, "
        "overall_sentiment string, num_comments_analyzed bigint",
    )
    return summarize_mentions(empty).select(*SUMMARY_COLUMNS).schema
