"""Dashboard jobs over the history summary ``S`` rebuilt from the snapshot archive.

Each returns the rows a chart or list would draw; date ranges and ticker selections are
arguments. ``export_views`` and ``read_exports`` write and read the three views the
static dashboard loads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tickerpulse.operators import series
from tickerpulse.plans.history import summary_of
from tickerpulse.session import job_folder

LO, HI = series.DEFAULT_LO, series.DEFAULT_HI


def _series(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = summary_of(spark, root)
    return series.sentiment_series(s), series.mentions_series(s)


def sentiment_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean overall score per day and ticker, by date then ticker."""
    return series.sentiment_series(summary_of(spark, root)).orderBy("date", "ticker")


def mentions_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Summed mentions per day and ticker, by date then ticker."""
    return series.mentions_series(summary_of(spark, root)).orderBy("date", "ticker")


def latest_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per ticker on the latest stored date, most mentioned first."""
    return series.latest_engagement(summary_of(spark, root))


def filter_series(spark: SparkSession, root: str, lo: date = LO, hi: date = HI, tickers=None) -> DataFrame:
    """Both series after the date range and ticker selection."""
    s, m = _series(spark, root)
    return series.tagged_union(series.filter_rows(s, lo, hi, tickers), series.filter_rows(m, lo, hi, tickers))


def range_engagement(spark: SparkSession, root: str, lo: date = LO, hi: date = HI, tickers=None) -> DataFrame:
    """Per ticker over the range: total mentions and mean daily score."""
    s, m = _series(spark, root)
    return series.range_engagement(series.filter_rows(s, lo, hi, tickers), series.filter_rows(m, lo, hi, tickers))


def ticker_rollup(spark: SparkSession, root: str, lo: date = LO, hi: date = HI, tickers=None) -> DataFrame:
    """Per ticker after the filter: summed mentions and null-skipping mean score."""
    s, m = _series(spark, root)
    return series.ticker_rollup(series.filter_rows(s, lo, hi, tickers), series.filter_rows(m, lo, hi, tickers))


def dense_sentiment(spark: SparkSession, root: str, lo: date = LO, hi: date = HI, tickers=None) -> DataFrame:
    """Ticker-by-date grid of daily sentiment with gaps null."""
    s, _ = _series(spark, root)
    return series.dense_sentiment(s, lo, hi, tickers)


def dense_mentions(spark: SparkSession, root: str, lo: date = LO, hi: date = HI, tickers=None) -> DataFrame:
    """Ticker-by-date grid of daily mentions with gaps zero."""
    s, m = _series(spark, root)
    return series.dense_mentions(s, m, lo, hi, tickers)


def top_by_mentions(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n most mentioned tickers over all dates."""
    return series.top_by_mentions(_series(spark, root)[1], n)


def top_by_sentiment(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n tickers with the best mean daily score, nulls as zero."""
    return series.top_by_sentiment(_series(spark, root)[0], n)


def focus_top_tickers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Both series restricted to the top-mentions tickers."""
    s, m = _series(spark, root)
    top = series.top_by_mentions(m, n)
    return series.tagged_union(series.focus(s, top), series.focus(m, top))


def sentiment_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each ticker's daily score across its stored dates."""
    return series.sentiment_change(summary_of(spark, root))


def series_domains(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's sorted date and ticker choice lists."""
    s, m = _series(spark, root)
    return series.series_domains(s, m)


def ticker_history(spark: SparkSession, root: str, ticker: str | None = None, days: int = 30) -> DataFrame:
    """A ticker's newest summary rows."""
    return series.ticker_history(summary_of(spark, root), ticker, days)


# ---------------------------------------------------------------- exports

EXPORT_SCHEMAS = {
    "sentiment_over_time": StructType(
        [StructField("date", DateType()), StructField("ticker", StringType()), StructField("avg_overall_score", DoubleType())]
    ),
    "mentions_over_time": StructType(
        [StructField("date", DateType()), StructField("ticker", StringType()), StructField("mention_count", LongType())]
    ),
    "engagement_by_ticker": StructType(
        [
            StructField("ticker", StringType()),
            StructField("avg_overall_score", DoubleType()),
            StructField("total_comments", LongType()),
            StructField("mention_count", LongType()),
        ]
    ),
}
EXPORT_COLUMNS = ["view", "date", "ticker", "avg_overall_score", "mention_count", "total_comments"]


def export_frames(summary: DataFrame) -> dict[str, DataFrame]:
    """The three views, each sorted as its file is."""
    return {
        "sentiment_over_time": series.sentiment_series(summary).orderBy("date", "ticker"),
        "mentions_over_time": series.mentions_series(summary).orderBy("date", "ticker"),
        "engagement_by_ticker": series.latest_engagement(summary),
    }


def write_exports(summary: DataFrame, folder: str) -> dict[str, str]:
    """Write each view as JSON records (nulls kept) in sorted part files: read in the order
    of their names, they give the whole view in order."""
    paths = {}
    for view, df in export_frames(summary).items():
        path = f"{folder}/{view}"
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
        paths[view] = path
    return paths


def _union_views(frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for view, df in frames.items():
        cols = [F.lit(view).alias("view")]
        for c, t in [
            ("date", "date"),
            ("ticker", "string"),
            ("avg_overall_score", "double"),
            ("mention_count", "bigint"),
            ("total_comments", "bigint"),
        ]:
            cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def read_export_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The exported views read back with declared schemas, tagged by view."""
    return _union_views({v: spark.read.schema(EXPORT_SCHEMAS[v]).json(p) for v, p in paths.items()})


def export_views(spark: SparkSession, root: str) -> DataFrame:
    """Write the three dashboard views of S and return their rows tagged by view."""
    summary = summary_of(spark, root)
    write_exports(summary, job_folder(spark, "export_views"))
    return _union_views(export_frames(summary))


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export the views of S, then load the files back."""
    paths = write_exports(summary_of(spark, root), job_folder(spark, "read_exports"))
    return read_export_files(spark, paths)
