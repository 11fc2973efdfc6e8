"""The dictionaries the tagging and scoring jobs read.

All of them come from input tables (``ticker_aliases``, ``word_lists``,
``lexicon_terms``), so callers can swap in larger or different dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import lookup


def merge_lexicon(lexicon_terms: DataFrame) -> DataFrame:
    """Finance terms over the base lexicon: the finance weight wins, even when it is 0.

    Terms are compared exactly as written. Output: ``term, weight, source``.
    """
    rows = lexicon_terms.select("term", "weight", "source").distinct()
    finance = rows.where(F.col("source") == "finance")
    base = rows.where(F.col("source") == "base")
    return finance.unionByName(base.join(finance.select("term"), "term", "left_anti"))


# The contrastive word of the rule valence.
BUT = "but"
# Lexicon weights are summed exactly as integer multiples of 1 / WEIGHT_SCALE.
WEIGHT_SCALE = 1_000_000
# Words of a sentiment dictionary that every task can hold (some 50 MB); texts join to larger ones.
MAX_WORDS_IN_TASK = 100_000


@dataclass(frozen=True)
class TickerDictionary:
    """Ticker universe, stop words and (company name, ticker) pairs, as each task gets them.

    They are the user's own lists and don't grow with the feed; a name takes a task about a
    kilobyte.
    """

    universe: frozenset[str] = frozenset()
    stop: frozenset[str] = frozenset()
    names: frozenset[tuple[str, str]] = frozenset()


def ticker_dictionary(ticker_aliases: DataFrame, word_lists: DataFrame) -> TickerDictionary:
    rows = ticker_aliases.select("ticker", "alias").where(F.col("ticker").isNotNull()).distinct().collect()
    stop = word_lists.where("list_name = 'stop' and word is not null").select("word").collect()
    return TickerDictionary(
        frozenset(r["ticker"] for r in rows),
        frozenset(r["word"] for r in stop),
        frozenset((r["alias"], r["ticker"]) for r in rows if r["alias"] is not None),
    )


class Word(NamedTuple):
    """What a ``SentimentDictionary`` says of one word."""

    entries: int | None
    scaled_weight: int | None
    base: float | None
    boost: float | None
    neg: float | None
    is_but: bool | None


@dataclass(frozen=True)
class SentimentDictionary:
    """Lexicons and modifier words as one table in which a text's words are looked up.

    ``words`` has one row per ``key``. For the word score, ``entries`` and
    ``scaled_weight`` are the number and summed weight of the merged lexicon's entries
    (finance over base) for that term, the weight as an integer multiple of
    1 / ``WEIGHT_SCALE``. For the rule valence, ``base``, ``boost``, ``neg`` and ``is_but``
    are the base-lexicon weight, booster adjustment, negator factor and whether it is
    the contrastive 'but'; ``is_but`` is null for words that the valence does not use.
    """

    words: DataFrame
    # The same rows by key, as each task gets them; None if there are too many for that.
    by_word: dict[str, Word] | None = None


def _first_weight(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.first("weight", ignorenulls=True).alias("weight"))


def sentiment_dictionary(lexicon_terms: DataFrame, word_lists: DataFrame) -> SentimentDictionary:
    kinds = {"entries": "long", "scaled_weight": "long", "base": "double", "boost": "double", "neg": "double", "is_but": "boolean"}

    def entries(df: DataFrame, key: str, **values: Column) -> DataFrame:
        return df.select(F.col(key).alias("key"), *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in kinds.items()])

    merged = merge_lexicon(lexicon_terms)
    base = _first_weight(lexicon_terms.where(F.col("source") == "base").select("term", "weight"), "term")
    boosters = _first_weight(word_lists.where(F.col("list_name") == "booster"), "word")
    negators = _first_weight(word_lists.where(F.col("list_name") == "negator"), "word")
    but = lexicon_terms.sparkSession.range(1).select(F.lit(BUT).alias("word"))
    no = F.lit(False)
    words = (
        entries(merged, "term", entries=F.lit(1), scaled_weight=F.round(F.col("weight") * F.lit(WEIGHT_SCALE)))
        .unionByName(entries(base, "term", base=F.col("weight"), is_but=no))
        .unionByName(entries(boosters, "word", boost=F.col("weight"), is_but=no))
        .unionByName(entries(negators, "word", neg=F.col("weight"), is_but=no))
        .unionByName(entries(but, "word", is_but=F.lit(True)))
        .groupBy("key")
        .agg(
            *[F.sum(c).alias(c) for c in ("entries", "scaled_weight")],
            *[F.first(c, ignorenulls=True).alias(c) for c in ("base", "boost", "neg")],
            F.bool_or("is_but").alias("is_but"),
        )
    )
    words = lookup.measured(words)
    rows = words.limit(MAX_WORDS_IN_TASK + 1).collect()
    return SentimentDictionary(words, {key: Word(*entry) for key, *entry in rows} if len(rows) <= MAX_WORDS_IN_TASK else None)
