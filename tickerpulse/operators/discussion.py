"""How a ticker is discussed over time: bursts, the people who take part, and phases of mood."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BURST_GAP = timedelta(minutes=30)
# Size of the distinct-count sketches (log 2 of their registers): off by under 1 % as a rule.
SKETCH_BITS = 14
PENALTY = 5.0


def bursts(mentions: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Each unbroken run of a ticker's mentions (``ticker, created``) with less than ``gap``
    between neighbours.

    Mentions are first combined in slots of half a gap, none of which can hold a break. So a
    window sees at most a row per slot of the calendar, however much a ticker is discussed.
    """
    micros = int(gap / timedelta(microseconds=1))
    at = F.unix_micros("created")
    slots = mentions.groupBy("ticker", F.floor(at / F.lit(max(1, micros // 2))).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("threads")
    )
    in_turn = Window.partitionBy("ticker").orderBy("slot")
    breaks = F.coalesce(F.col("first") - F.lag("last").over(in_turn) >= micros, F.lit(True))
    numbered = slots.withColumn("breaks", breaks.cast("int")).withColumn("burst", F.sum("breaks").over(in_turn))
    return numbered.groupBy("ticker", "burst").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"),
        F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("threads").alias("threads"),
    ).drop("burst")


def daily_commenters(comments: DataFrame, tagged: DataFrame) -> DataFrame:
    """A mergeable sketch of the different authors per day and ticker.

    ``comments`` has ``post_id, day, author`` and ``tagged`` a thread's ``mentioned_tickers``.
    Authors are folded into a sketch per thread and day before they meet the thread's
    tickers, so a busy thread sends one row a day.
    """
    by_thread = comments.where(F.col("author").isNotNull()).groupBy("post_id", "day").agg(
        F.hll_sketch_agg("author", F.lit(SKETCH_BITS)).alias("people")
    )
    named = tagged.select("post_id", F.explode("mentioned_tickers").alias("ticker"))
    return by_thread.join(named, "post_id").groupBy("day", "ticker").agg(F.hll_union_agg("people").alias("people"))


def commenters_in_range(sketches: DataFrame, lo: date, hi: date) -> DataFrame:
    """``ticker, commenters`` over a range of days, from the stored sketches alone."""
    chosen = sketches.where(F.col("day").between(F.lit(lo), F.lit(hi)))
    people = F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double")
    return chosen.groupBy("ticker").agg(people.alias("commenters"))


def exact_commenters(comments: DataFrame, tagged: DataFrame, lo: date, hi: date) -> DataFrame:
    """The exact numbers that ``commenters_in_range`` estimates.

    Tickers are numbered and a thread's set of them is held as bits, 64 to a row. So an author
    meets a few rows per thread and not one per ticker, which would multiply where busy threads
    name many.
    """
    chosen = comments.where(F.col("day").between(F.lit(lo), F.lit(hi)) & F.col("author").isNotNull())
    named = tagged.select("post_id", F.explode("mentioned_tickers").alias("ticker"))
    # One row per ticker, so the window stays small.
    place = F.row_number().over(Window.orderBy("ticker"))
    tickers = named.select("ticker").distinct().select("ticker", place.alias("n")).select(
        "ticker", F.expr("n div 64").alias("part"), F.expr("shiftleft(1L, n % 64)").alias("bit")
    )
    sets = named.join(tickers, "ticker").groupBy("post_id", "part").agg(F.bit_or("bit").alias("bits"))
    people = chosen.select("post_id", "author").distinct().join(sets, "post_id").groupBy("author", "part").agg(F.bit_or("bits").alias("bits"))
    alike = people.groupBy("part", "bits").agg(F.count("*").alias("people"))
    return alike.join(tickers, "part").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).groupBy("ticker").agg(F.sum("people").alias("commenters"))


def cut_in_phases(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the phases of a series begin.

    The cut has the least sum of squared differences from the phases' means plus, per phase,
    ``penalty`` times the noise (half the mean squared step between neighbours) times the log
    of the length. At equal cost fewer phases win, then the earliest starts.
    """
    n = len(values)
    x = values - values.mean()
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    price = penalty * noise * np.log(n)
    total, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    cost, count = np.zeros(n + 1), np.zeros(n + 1, int)
    starts: list[tuple[int, ...]] = [()]
    slack = 1e-9 * (1.0 + squares[-1])
    for end in range(1, n + 1):
        size = end - np.arange(end)
        spread = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / size
        costs = cost[:end] + np.maximum(spread, 0) + price
        near = np.flatnonzero(costs <= costs.min() + slack)
        near = near[count[near] == count[near].min()]
        best = min(near.tolist(), key=lambda i: (*starts[i], i)) if len(near) > 1 else int(near[0])
        cost[end], count[end] = costs[best], count[best] + 1
        starts.append((*starts[best], best))
    return list(starts[n])


def sentiment_phases(summary: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each ticker's phases of steady mood, from ``date, ticker, avg_overall_score``.

    A ticker's series has at most one value a day, so it fits in one task."""

    def phases(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        scores = series["avg_overall_score"].to_numpy(float)
        first = cut_in_phases(scores, penalty)
        last = [*first[1:], len(series)]
        days = series["date"].to_numpy()
        return pd.DataFrame(
            {
                "ticker": series["ticker"].iloc[0],
                "start_date": [days[a] for a in first],
                "end_date": [days[b - 1] for b in last],
                "days": [b - a for a, b in zip(first, last)],
                "mean_score": [scores[a:b].mean() for a, b in zip(first, last)],
            }
        )

    scored = summary.where(F.col("avg_overall_score").isNotNull()).select("date", "ticker", "avg_overall_score")
    return scored.groupBy("ticker").applyInPandas(phases, "ticker string, start_date date, end_date date, days bigint, mean_score double")
