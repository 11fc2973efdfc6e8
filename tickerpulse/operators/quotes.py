"""Price quotes from landed quote-service responses, and the five-minute quote cache.

A response row is ``ticker, fetched_at, http_status, payload``. Checks, in order: a
missing or non-2xx status is an ``http`` error, a payload that is not a JSON object a
``parse`` error, a top-level ``Note`` a ``rate_limit``, and a missing ``Global Quote``
(or one without ``10. change percent``) ``no_quote``. Otherwise price, change and
percent change are the leading decimal numbers of their string fields.

The cache answers "which selected tickers have a response younger than the lifetime at
``as_of``" as an as-of lookup: a time filter prunes to the lifetime window, then one
response per ticker is kept.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import leading_double
from tickerpulse.functions.text import strip_ws
from tickerpulse.functions.time import utc_day, utc_ts_lit

CACHE_LIFETIME = timedelta(minutes=5)
# Returns this close are equal but for rounding.
SAME_RETURN = 1e-12
QUOTE_COLUMNS = ["ticker", "fetched_at", "price", "change", "change_percent", "error"]


def normalize_quotes(responses: DataFrame) -> DataFrame:
    """One row per response with measures or the kind of error."""
    top = F.from_json(F.col("payload"), "map<string,string>")
    quote = F.from_json(F.try_element_at(F.col("_top"), F.lit("Global Quote")), "map<string,string>")
    parsed = responses.withColumn("_top", top).withColumn("_quote", quote)
    status = F.col("http_status")
    error = (
        F.when(status.isNull() | (status < 200) | (status > 299), F.lit("http"))
        .when(F.col("_top").isNull(), F.lit("parse"))
        .when(F.map_contains_key("_top", F.lit("Note")), F.lit("rate_limit"))
        .when(
            F.col("_quote").isNull() | ~F.map_contains_key(F.coalesce("_quote", F.create_map()), F.lit("10. change percent")),
            F.lit("no_quote"),
        )
    )

    def field(name: str) -> Column:
        return F.try_element_at(F.col("_quote"), F.lit(name))

    ok = error.isNull()
    return parsed.select(
        "ticker",
        "fetched_at",
        F.when(ok, leading_double(field("05. price"))).alias("price"),
        F.when(ok, leading_double(field("09. change"))).alias("change"),
        F.when(ok, leading_double(F.replace(field("10. change percent"), F.lit("%"), F.lit("")))).alias("change_percent"),
        error.alias("error"),
    )


def quote_direction(quotes: DataFrame) -> DataFrame:
    """Price-bar label: ``limit``, ``error`` or ``ok`` with the direction and size of the change."""
    status = (
        F.when(F.col("error") == "rate_limit", F.lit("limit"))
        .when(F.col("error").isNotNull() | F.col("price").isNull() | (F.col("price") == 0), F.lit("error"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    direction = F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").otherwise("flat")
    return quotes.withColumn("status", status).select(
        "ticker",
        "fetched_at",
        "status",
        F.when(ok, direction).alias("direction"),
        F.when(ok, F.abs("change")).alias("abs_change"),
    )


def default_as_of(quotes: DataFrame) -> Column:
    """The newest response time, as one value."""
    return quotes.agg(F.max("fetched_at")).scalar()


def fresh_quotes(
    quotes: DataFrame,
    selected: DataFrame,
    as_of: datetime | None = None,
    lifetime: timedelta = CACHE_LIFETIME,
) -> DataFrame:
    """Latest response per selected ticker at ``as_of`` if younger than ``lifetime``.

    Any response in ``(as_of - lifetime, as_of]`` is fresh, so the latest response not
    after ``as_of`` is fresh exactly when that window holds one; the window filter runs
    before the shuffle. Error responses count as fresh.
    """
    at = utc_ts_lit(as_of) if as_of is not None else default_as_of(quotes)
    lifetime_us = int(lifetime / timedelta(microseconds=1))
    age = F.unix_micros(at) - F.unix_micros(F.col("fetched_at"))
    window = quotes.where((F.col("fetched_at") <= at) & (age < F.lit(lifetime_us)))
    w = Window.partitionBy("ticker").orderBy(F.col("fetched_at").desc())
    latest = window.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return latest.join(selected.select("ticker").distinct(), "ticker", "left_semi").select(*QUOTE_COLUMNS)


def stale_tickers(selected: DataFrame, fresh: DataFrame) -> DataFrame:
    """Selected tickers with no fresh response: the ones to fetch again."""
    return selected.select("ticker").distinct().join(fresh.select("ticker"), "ticker", "left_anti")


def refresh_quotes(selected: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every selected ticker with its fresh quote, or nulls and ``needs_refresh``."""
    return selected.select("ticker").distinct().join(fresh, "ticker", "left").select(
        "ticker",
        "price",
        "change",
        "change_percent",
        "error",
        "fetched_at",
        F.col("fetched_at").isNull().alias("needs_refresh"),
    )


def daily_closes(quotes: DataFrame) -> DataFrame:
    """``date, ticker, close``: the last usable price of each UTC day, the highest if several
    share that time. Tickers are stripped and upper-cased."""
    usable = quotes.where(F.col("error").isNull() & (F.col("price") > 0))
    return usable.groupBy(utc_day(F.col("fetched_at")).alias("date"), F.upper(strip_ws(F.col("ticker"))).alias("ticker")).agg(
        F.max(F.struct("fetched_at", "price"))["price"].alias("close")
    )


def with_prices(summary: DataFrame, closes: DataFrame) -> DataFrame:
    """The summary rows with the day's close, the next later close and the return between
    them. The window runs over one row per day of a ticker."""
    rows = summary.select("date", "ticker", "mention_count", "avg_overall_score").join(closes, ["date", "ticker"], "full")
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("next_close", F.last("close", ignorenulls=True).over(later))
        .where(F.col("mention_count").isNotNull())
        .withColumn("next_return", F.col("next_close") / F.col("close") - 1)
    )


def mood_price_correlation(days: DataFrame) -> DataFrame:
    """Per ticker, the correlation of its daily mood with the return that followed; null with
    fewer than two paired days or when either does not vary."""
    mood, after = (F.when(F.col("avg_overall_score").isNotNull() & F.col("next_return").isNotNull(), F.col(c)) for c in ("avg_overall_score", "next_return"))
    varies = (F.min(mood) < F.max(mood)) & (F.max(after) - F.min(after) > SAME_RETURN)
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(mood, after), F.stddev_pop(mood) * F.stddev_pop(after))))
    return days.groupBy("ticker").agg(F.count(mood).alias("paired_days"), F.when(varies, bounded).alias("correlation"))


def nearest_quote(points: DataFrame, quotes: DataFrame, name: str, after: bool = False) -> DataFrame:
    """Add to points (``ticker, at``) the last quote at or before ``at``, or with ``after`` the
    first one at or after it, as a struct of ``fetched_at`` and ``price``.

    Points and quotes of a ticker meet per day, so a ticker that is named all the time is
    spread over many tasks. What lies beyond the day comes from one quote per day.
    """
    day = lambda time: F.floor(F.unix_micros(time) / F.lit(86_400_000_000))
    priced = quotes.groupBy("ticker", "fetched_at").agg(F.max("price").alias("price"))
    quote = F.struct("fetched_at", "price")
    marks = priced.select("ticker", F.col("fetched_at").alias("at"), day("fetched_at").alias("_day"), quote.alias("_quote"))
    order = [F.col("at").desc() if after else F.col("at"), F.col("_point").isNotNull()]
    own = Window.partitionBy("ticker", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rest = F.struct(*[c for c in points.columns if c not in ("ticker", "at")], F.lit(True).alias("_is_point"))
    both = points.select("ticker", "at", day("at").alias("_day"), rest.alias("_point")).unionByName(marks, allowMissingColumns=True)
    within = both.withColumn("_own", F.last("_quote", ignorenulls=True).over(own)).where("_point is not null")

    edge = F.min("_quote") if after else F.max("_quote")
    days = marks.groupBy("ticker", "_day").agg(edge.alias("_edge"))
    asked = points.select("ticker", day("at").alias("_day")).distinct()
    calendar = asked.join(days, ["ticker", "_day"], "full")
    beyond = Window.partitionBy("ticker").orderBy(F.desc("_day") if after else F.col("_day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = calendar.withColumn("_carried", F.last("_edge", ignorenulls=True).over(beyond)).drop("_edge")
    found = within.drop("_quote").join(carried, ["ticker", "_day"], "left")
    return found.select("ticker", "at", "_point.*", F.coalesce("_own", "_carried").alias(name)).drop("_is_point")


def prices_around(mentions: DataFrame, quotes: DataFrame, later: timedelta = timedelta(hours=1)) -> DataFrame:
    """Each mention (``post_id, ticker, mentioned_at``) beside the ticker's price just before
    it and the first one ``later``."""
    usable = quotes.where(F.col("error").isNull() & (F.col("price") > 0)).withColumn("ticker", F.upper(strip_ws(F.col("ticker"))))
    before = nearest_quote(mentions.withColumn("at", F.col("mentioned_at")), usable, "before")
    target = F.timestamp_micros(F.unix_micros("mentioned_at") + F.lit(int(later / timedelta(microseconds=1))))
    both = nearest_quote(before.withColumn("at", target), usable, "after", after=True)
    return both.select(
        "post_id",
        "ticker",
        "mentioned_at",
        F.col("before.fetched_at").alias("before_at"),
        F.col("before.price").alias("price_before"),
        F.col("after.fetched_at").alias("after_at"),
        F.col("after.price").alias("price_after"),
        (F.col("after.price") / F.col("before.price") - 1).alias("price_change"),
    )
