"""Quote jobs over the landed quote responses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import quotes as q
from tickerpulse.plans import history, live
from tickerpulse.sources import tables


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "quote_responses")


def _selected(spark: SparkSession, responses: DataFrame, tickers: list[str] | None) -> DataFrame:
    """The selection: the given tickers, or every distinct ticker value as written."""
    if tickers is None:
        return responses.select("ticker").distinct()
    return spark.createDataFrame([(t,) for t in tickers], "ticker string")


def normalize_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Measures or error kind per response."""
    return q.normalize_quotes(_responses(spark, root))


def quote_direction(spark: SparkSession, root: str) -> DataFrame:
    """Price-bar status and direction per response."""
    return q.quote_direction(q.normalize_quotes(_responses(spark, root)))


def fresh_quotes(
    spark: SparkSession,
    root: str,
    as_of: datetime | None = None,
    lifetime: timedelta = q.CACHE_LIFETIME,
    tickers: list[str] | None = None,
) -> DataFrame:
    """Fresh cached quote per selected ticker."""
    responses = _responses(spark, root)
    return q.fresh_quotes(q.normalize_quotes(responses), _selected(spark, responses, tickers), as_of, lifetime)


def stale_tickers(
    spark: SparkSession,
    root: str,
    as_of: datetime | None = None,
    lifetime: timedelta = q.CACHE_LIFETIME,
    tickers: list[str] | None = None,
) -> DataFrame:
    """Selected tickers to fetch again."""
    responses = _responses(spark, root)
    selected = _selected(spark, responses, tickers)
    return q.stale_tickers(selected, q.fresh_quotes(q.normalize_quotes(responses), selected, as_of, lifetime))


def refresh_quotes(
    spark: SparkSession,
    root: str,
    as_of: datetime | None = None,
    lifetime: timedelta = q.CACHE_LIFETIME,
    tickers: list[str] | None = None,
) -> DataFrame:
    """Each selected ticker's fresh quote or a refresh mark."""
    responses = _responses(spark, root)
    selected = _selected(spark, responses, tickers)
    return q.refresh_quotes(selected, q.fresh_quotes(q.normalize_quotes(responses), selected, as_of, lifetime))


def mood_and_price(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's daily mood beside its share price and the change that followed."""
    return q.with_prices(history.summary_of(spark, root), q.daily_closes(normalize_quotes(spark, root)))


def mood_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Whether a ticker's mood runs ahead of its share price."""
    return q.mood_price_correlation(mood_and_price(spark, root))


def price_at_mention(spark: SparkSession, root: str, later: timedelta = timedelta(hours=1)) -> DataFrame:
    """Each mention of a ticker beside its share price just before the post and some time after."""
    created = live.open_feed(spark, root).posts.select("post_id", F.col("created").alias("mentioned_at"))
    mentions = live.thread_tickers(spark, root).select("post_id", F.explode("mentioned_tickers").alias("ticker"))
    return q.prices_around(mentions.join(created, "post_id"), normalize_quotes(spark, root), later)
