"""Ticker extraction: symbols and company names in free text.

A text names a ticker by *symbol* (a maximal word run of 2-5 ASCII capitals that is not a
stop word and is in the universe; ``$NVDA`` counts, ``éNVDA`` and ``NVDA2`` do not) or by
*name* (an alias found as a substring of the lower-cased text, even inside a longer
word). One pass of a multi-pattern automaton finds all names, so the time hardly depends on
how many there are. Each text is searched inside its own row, and no text is shuffled to
find its tickers.
"""

from __future__ import annotations

import re
from uuid import uuid4

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.sources.dictionaries import TickerDictionary

# A search that starts at a capital, and looks back only there, skips all other signs quickly.
SYMBOL = re.compile(r"[A-Z](?<!\w[A-Z])[A-Z]{1,4}(?!\w)")
IN_WORD = re.compile(r"\w")
_FINDERS: dict[str, TickerFinder] = {}


class TickerFinder:
    """Finds the symbols and names of a dictionary in one text at a time."""

    def __init__(self, d: TickerDictionary):
        self.d = d
        tickers: dict[str, list[str]] = {}
        for name, ticker in d.names:
            tickers.setdefault(name, []).append(ticker)
        self.everywhere = tickers.pop("", [])  # an empty name is part of any text
        self.names = ahocorasick.Automaton()
        for name, named in tickers.items():
            self.names.add_word(name, (name, named))
        self.names.make_automaton()

    def candidates(self, text: str) -> list[str]:
        """Distinct words shaped like symbols, minus stop words, in text order."""
        return [w for w in dict.fromkeys(SYMBOL.findall(text)) if w not in self.d.stop]

    def symbols(self, text: str) -> list[str]:
        return [w for w in self.candidates(text) if w in self.d.universe]

    def named(self, low: str) -> dict[str, bool]:
        """The names in a lower-cased text, and whether each stands there as a whole word,
        without a letter, digit or underscore of any script next to it."""
        found: dict[str, bool] = {}
        for end, (name, _) in self.names.iter(low) if len(self.names) else ():
            if not found.get(name):
                beside = low[max(0, end - len(name)) : end - len(name) + 1] + low[end + 1 : end + 2]
                found[name] = IN_WORD.search(beside) is None
        return found

    def aliases(self, low: str, whole_words: bool = False) -> list[str]:
        """Distinct tickers whose name the lower-cased text holds."""
        if whole_words:
            return list(dict.fromkeys(t for name, whole in self.named(low).items() if whole for t in self.names.get(name)[1]))
        hits = self.names.iter(low) if len(self.names) else ()
        return list(dict.fromkeys([t for _, (_, named) in hits for t in named] + self.everywhere))


def _finder(token: str, d: TickerDictionary) -> TickerFinder:
    """The finder of a job, built once per Python worker."""
    if token not in _FINDERS:
        _FINDERS.clear()
        _FINDERS[token] = TickerFinder(d)
    return _FINDERS[token]


def tickers_in(text: Column, d: TickerDictionary, how: str = "tickers", whole_words: bool = False) -> Column:
    """An array of what each text names (see ``tag_texts``); empty for a null text."""
    token = uuid4().hex

    @F.arrow_udf("array<string>")
    def search(texts: pa.Array, lowered: pa.Array) -> pa.Array:
        finder = _finder(token, d)
        find = {
            "tickers": lambda t, low: sorted({*finder.symbols(t), *finder.aliases(low, whole_words)}),
            "symbols": lambda t, low: finder.symbols(t),
            "aliases": lambda t, low: finder.aliases(low, whole_words),
            "candidates": lambda t, low: finder.candidates(t),
        }[how]
        pairs = zip(texts.to_numpy(False), lowered.to_numpy(False))
        return pa.array([[] if t is None else find(t, low) for t, low in pairs], pa.list_(pa.string()))

    # Spark may compute a deterministic function again for each filter or column above it.
    return search.asNondeterministic()(text, F.lower(text))


def tag_texts(
    units: DataFrame, d: TickerDictionary, how: str = "tickers", name: str = "tickers", whole_words: bool = False
) -> DataFrame:
    """Add an array column of matches to every text unit.

    ``how`` is ``tickers`` (symbols and names), ``symbols``, ``aliases`` or ``candidates``
    (symbol-shaped words minus stop words, before the universe check). With ``whole_words``
    a company name counts only where it is not part of a longer word.
    """
    return units.withColumn(name, tickers_in(F.col("text"), d, how, whole_words))


def alias_audit(units: DataFrame, ticker_aliases: DataFrame) -> DataFrame:
    """Per (ticker, alias): the threads with a text that holds the alias anywhere, as a whole
    word, and only inside longer words.

    ``units`` has ``post_id, text``. A text is searched once per distinct alias; a thread's
    hits are merged map-side, so a busy thread moves one row per alias and task.
    """
    named = ticker_aliases.where(F.col("alias") != "").select("ticker", "alias").distinct()
    d = TickerDictionary(names=frozenset((r["alias"], r["ticker"]) for r in named.collect()))
    token = uuid4().hex

    @F.arrow_udf("array<struct<alias: string, word: boolean>>")
    def search(lowered: pa.Array) -> pa.Array:
        finder = _finder(token, d)
        found = [[{"alias": n, "word": w} for n, w in finder.named(low or "").items()] for low in lowered.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("alias", pa.string()), ("word", pa.bool_())])))

    low = units.select("post_id", search.asNondeterministic()(F.lower("text")).alias("hits"))
    hits = low.select("post_id", F.explode("hits").alias("h"))
    threads = hits.groupBy("post_id", "h.alias").agg(F.bool_or("h.word").alias("word"))
    counts = threads.groupBy("alias").agg(F.count("*").alias("any"), F.count_if("word").alias("word"))
    total, word = F.coalesce("any", F.lit(0)), F.coalesce("word", F.lit(0))
    return named.join(counts, "alias", "left").select(
        "ticker", "alias", total.alias("threads_any"), word.alias("threads_word"), (total - word).alias("threads_inside_only")
    )


def trending(mentions: DataFrame) -> DataFrame:
    """Per (date, ticker): its threads, its mean over the seven days before, and their ratio.

    ``mentions`` has ``date, ticker``, one row per thread. The window runs over one row per
    day of a ticker.
    """
    daily = mentions.groupBy("date", "ticker").agg(F.count("*").alias("mention_count"))
    week = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(-7, -1)
    mean = F.coalesce(F.sum("mention_count").over(week), F.lit(0)) / F.lit(7)
    rise = F.when(F.col("past_week_mean") > 0, F.col("mention_count") / F.col("past_week_mean"))
    return daily.withColumn("past_week_mean", mean).withColumn("rise", rise)


def ticker_pairs(tagged: DataFrame) -> DataFrame:
    """Pairs of tickers that a thread names both of, with their Jaccard similarity.

    ``tagged`` has one sorted set ``mentioned_tickers`` per thread; its pairs are bounded by
    the ticker universe.
    """
    named = tagged.select(F.explode("mentioned_tickers").alias("ticker"), "mentioned_tickers")
    after = F.filter("mentioned_tickers", lambda t: t > F.col("ticker"))
    both = named.select(F.col("ticker").alias("ticker_a"), F.explode(after).alias("ticker_b")).groupBy("ticker_a", "ticker_b").agg(F.count("*").alias("threads_both"))
    single = tagged.select(F.explode("mentioned_tickers").alias("ticker")).groupBy("ticker").agg(F.count("*").alias("n"))
    a, b = (single.select(F.col("ticker").alias(f"ticker_{x}"), F.col("n").alias(f"threads_{x}")) for x in "ab")
    either = F.col("threads_a") + F.col("threads_b") - F.col("threads_both")
    return both.join(a, "ticker_a").join(b, "ticker_b").select(
        "ticker_a", "ticker_b", "threads_both", "threads_a", "threads_b", (F.col("threads_both") / either).alias("similarity")
    )


def ticker_universe(ticker_aliases: DataFrame) -> DataFrame:
    """Each distinct ticker as written, and whether some alias row names it."""
    return ticker_aliases.groupBy("ticker").agg(F.bool_or(F.col("alias").isNotNull()).alias("matched_by_alias"))


def thread_tickers(
    post_units: DataFrame, comment_units: DataFrame | None, d: TickerDictionary, whole_words: bool = False
) -> DataFrame:
    """``post_id, mentioned_tickers``: sorted ticker set per thread over all its texts.

    Post units must hold one row per thread; comment units (or ``None`` to search only
    the post text) are tagged on their own and folded in with a ticker set that is merged
    map-side, so a busy thread's state stays bounded by the ticker universe. Threads
    without a ticker get an empty list.
    """
    post_tags = tag_texts(post_units, d, name="_post", whole_words=whole_words).select("post_id", "_post")
    if comment_units is None:
        return post_tags.select("post_id", F.col("_post").alias("mentioned_tickers"))
    comment_tags = (
        tag_texts(comment_units, d, whole_words=whole_words)
        .select("post_id", F.explode("tickers").alias("ticker"))
        .groupBy("post_id")
        .agg(F.collect_set("ticker").alias("_comments"))
    )
    return post_tags.join(comment_tags, "post_id", "left").select(
        "post_id",
        F.array_sort(
            F.array_distinct(F.concat(F.col("_post"), F.coalesce("_comments", F.array().cast("array<string>"))))
        ).alias("mentioned_tickers"),
    )


def explode_mentions(tagged: DataFrame, day: Column) -> DataFrame:
    """``date, post_id, ticker``: one row per ticker in each thread's set."""
    return tagged.select(day.alias("date"), "post_id", F.explode("mentioned_tickers").alias("ticker"))


def top_tickers(tagged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tickers named by the most threads, ties by ticker."""
    counts = tagged.select(F.explode("mentioned_tickers").alias("ticker")).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("threads")
    )
    order = [F.col("threads").desc(), F.col("ticker").asc()]
    return counts.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "ticker", "threads"
    )
