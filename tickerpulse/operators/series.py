"""Dashboard queries over the daily summary: series, filters, grids and rankings.

The two daily series are functions of the summary table ``S``:

* sentiment: ``date, ticker, avg_overall_score``
* mentions:  ``date, ticker, mention_count``

Date ranges are inclusive; a row with no date passes a date filter; an empty ticker
selection means every ticker.
"""

from __future__ import annotations

from datetime import date
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.ordinal import ordinal_within

DEFAULT_LO = date(2026, 2, 1)
DEFAULT_HI = date(2026, 2, 28)


def sentiment_series(summary: DataFrame) -> DataFrame:
    """Mean ``avg_overall_score`` per (day, ticker); nulls stay null."""
    return summary.groupBy("date", "ticker").agg(F.avg("avg_overall_score").alias("avg_overall_score"))


def mentions_series(summary: DataFrame) -> DataFrame:
    """Summed ``mention_count`` per (day, ticker)."""
    return summary.groupBy("date", "ticker").agg(F.sum("mention_count").cast("long").alias("mention_count"))


def _passes(lo: date, hi: date, tickers: Iterable[str] | None) -> Column:
    in_range = F.col("date").isNull() | F.col("date").between(F.lit(lo), F.lit(hi))
    chosen = list(tickers or [])
    return in_range & F.col("ticker").isin(*chosen) if chosen else in_range


def filter_rows(series: DataFrame, lo: date = DEFAULT_LO, hi: date = DEFAULT_HI, tickers=None) -> DataFrame:
    return series.where(_passes(lo, hi, tickers))


def tagged_union(sentiment: DataFrame, mentions: DataFrame) -> DataFrame:
    """Both series as ``series, date, ticker, value``."""
    return sentiment.select(
        F.lit("sentiment").alias("series"), "date", "ticker", F.col("avg_overall_score").cast("double").alias("value")
    ).unionByName(
        mentions.select(F.lit("mentions").alias("series"), "date", "ticker", F.col("mention_count").cast("double").alias("value"))
    )


def range_engagement(sentiment: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per ticker of either (filtered) series: summed mentions and the mean daily score."""
    m = mentions.groupBy("ticker").agg(F.sum("mention_count").alias("mentions"))
    s = sentiment.groupBy("ticker").agg(F.avg("avg_overall_score").alias("avg_sentiment"))
    return (
        m.join(s, "ticker", "full_outer")
        .select("ticker", F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"), "avg_sentiment")
        .orderBy(F.col("mentions").desc(), F.col("ticker").asc())
    )


def ticker_rollup(sentiment: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per ticker of either (filtered) series: summed counts and the null-skipping mean score."""
    r = range_engagement(sentiment, mentions)
    return r.select("ticker", F.col("mentions").alias("mention_count"), F.col("avg_sentiment").alias("avg_overall_score"))


def date_axis(sentiment_unfiltered: DataFrame, lo: date, hi: date) -> Column:
    """Sorted distinct dates of the unfiltered sentiment series in [lo, hi], as one value.

    Its size is bounded by the calendar: four bytes a day, 15 MB for all years to 9999.
    """
    dates = sentiment_unfiltered.where(F.col("date").between(F.lit(lo), F.lit(hi))).select("date").distinct()
    return dates.agg(F.array_sort(F.collect_list("date"))).scalar()


def grid(filtered: DataFrame, sentiment_unfiltered: DataFrame, lo: date, hi: date) -> DataFrame:
    """(ticker, date) pairs: tickers of the filtered series times the observed dates."""
    tick = filtered.select("ticker").distinct()
    return tick.withColumn("_dates", date_axis(sentiment_unfiltered, lo, hi)).select(
        "ticker", F.explode("_dates").alias("date")
    )


def dense_sentiment(sentiment: DataFrame, lo: date = DEFAULT_LO, hi: date = DEFAULT_HI, tickers=None) -> DataFrame:
    filtered = filter_rows(sentiment, lo, hi, tickers)
    cells = grid(filtered, sentiment, lo, hi)
    return cells.join(filtered.where(F.col("date").isNotNull()), ["ticker", "date"], "left").select(
        "ticker", "date", F.col("avg_overall_score").alias("score")
    )


def dense_mentions(
    sentiment: DataFrame, mentions: DataFrame, lo: date = DEFAULT_LO, hi: date = DEFAULT_HI, tickers=None
) -> DataFrame:
    filtered = filter_rows(mentions, lo, hi, tickers)
    cells = grid(filtered, sentiment, lo, hi)
    return cells.join(filtered.where(F.col("date").isNotNull()), ["ticker", "date"], "left").select(
        "ticker", "date", F.coalesce("mention_count", F.lit(0)).cast("long").alias("mention_count")
    )


def _ranked(df: DataFrame, order: list[Column], n: int, cols: list[str]) -> DataFrame:
    """Top ``n`` rows by ``order`` with a 1-based rank (the window sees only n rows)."""
    return df.orderBy(*order).limit(n).select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def top_by_mentions(mentions: DataFrame, n: int = 5) -> DataFrame:
    totals = mentions.groupBy("ticker").agg(F.sum("mention_count").cast("long").alias("total"))
    return _ranked(totals, [F.col("total").desc(), F.col("ticker").asc()], n, ["ticker", "total"])


def top_by_sentiment(sentiment: DataFrame, n: int = 5) -> DataFrame:
    means = sentiment.groupBy("ticker").agg(F.avg(F.coalesce("avg_overall_score", F.lit(0.0))).alias("avg"))
    return _ranked(means, [F.col("avg").desc(), F.col("ticker").asc()], n, ["ticker", "avg"])


def focus(series: DataFrame, top: DataFrame) -> DataFrame:
    """Series rows of the chosen tickers (at most n, so the side is broadcast)."""
    return series.join(F.broadcast(top.select("ticker")), "ticker", "left_semi")


def series_domains(sentiment: DataFrame, mentions: DataFrame) -> DataFrame:
    """The choice lists: sorted dates of the sentiment series and sorted tickers of both."""
    dates = sentiment.where(F.col("date").isNotNull()).select(
        F.lit("date").alias("kind"), F.date_format("date", "yyyy-MM-dd").alias("value")
    ).distinct()
    tick = sentiment.select("ticker").unionByName(mentions.select("ticker")).distinct().select(
        F.lit("ticker").alias("kind"), F.col("ticker").alias("value")
    )
    placed = ordinal_within(dates.unionByName(tick), ["kind"], ["value"], "place")
    return placed.select("kind", (F.col("place") - 1).alias("idx"), "value")


def latest_engagement(summary: DataFrame) -> DataFrame:
    """Rows of the latest date in the whole summary, most mentioned first."""
    latest = summary.agg(F.max("date")).scalar()
    return (
        summary.where(F.col("date") == latest)
        .select("ticker", "avg_overall_score", "total_comments", "mention_count")
        .orderBy(F.col("mention_count").desc(), F.col("ticker").asc())
    )


HISTORY_COLUMNS = [
    "date",
    "ticker",
    "mention_count",
    "total_comments",
    "avg_post_score",
    "avg_comment_score",
    "avg_overall_score",
    "sentiment_positive",
    "sentiment_negative",
    "sentiment_neutral",
]


def ticker_history(summary: DataFrame, ticker: str | None = None, days: int = 30) -> DataFrame:
    """A ticker's newest ``days`` summary rows (a row count, not calendar days); rank 1 is newest.

    Without a ticker, the one with the most mentions overall is used.
    """
    if ticker is None:
        chosen = (
            summary.groupBy("ticker")
            .agg(F.sum("mention_count").alias("t"))
            .agg(F.min_by("ticker", F.struct((-F.col("t")).alias("nt"), F.col("ticker"))))
            .scalar()
        )
    else:
        chosen = F.lit(ticker)
    rows = summary.where(F.col("ticker") == chosen)
    return _ranked(rows, [F.col("date").desc()], days, HISTORY_COLUMNS)


def sentiment_change(summary: DataFrame) -> DataFrame:
    """Per (ticker, date) of the summary: the score, the previous stored date's score and the change.

    The window is per ticker over its stored dates, so each group holds at most one row
    per calendar day. ``change`` is null on a ticker's first date or when either score
    is null.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    return summary.select(
        "ticker",
        "date",
        "avg_overall_score",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("avg_overall_score").over(w).alias("previous_score"),
    ).withColumn("change", F.col("avg_overall_score") - F.col("previous_score"))
