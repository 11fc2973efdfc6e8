"""Sentiment of text units and threads.

Per text unit:

* **word score** - mean lexicon weight of the unit's words on a 0-100 style scale:
  ``round((m + 1) / 2 * 100, 1)``, 50 when no word matches. Lexicon: finance terms over
  the base lexicon.
* **rule valence** - a compound value in [-1, 1] from the base lexicon with the usual
  modifier rules (all-caps emphasis, boosters and negators in the three preceding
  tokens, the contrastive 'but', exclamation marks), normalised by ``s / sqrt(s^2 + 15)``.
* **blend** - ``0.7 * compound + 0.3 * (word_score - 50) / 50``.

Per thread: the post blend, the mean comment blend, the overall value
``0.4 * post + 0.6 * comments`` (or the post alone), a label at +/-0.05 and the rescaled
scores ``(x + 1) / 2 * 100``. Unit scoring is a projection over each row; only the
comment roll-up groups by thread, with partial aggregation before its shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickerpulse.functions.numbers import mean_rounded
from tickerpulse.functions.pieces import cut, rows_at
from tickerpulse.functions.text import NON_ALNUM, WS_CLASS, count_char
from tickerpulse.sources.dictionaries import WEIGHT_SCALE, SentimentDictionary, Word

# Rule constants of the valence model: emphasis for an all-caps word, damping before and
# after the first 'but', per-'!' emphasis and its cap, and the normalisation constant.
CAPS_INCREMENT = 0.733
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_INCREMENT = 0.292
EXCLAMATION_CAP = 4
NORMALIZATION_ALPHA = 15.0
# Decimal places kept of a text's summed valence.
SUM_DECIMALS = 9
# Blend weights and label thresholds.
COMPOUND_WEIGHT = 0.7
WORD_WEIGHT = 0.3
POST_WEIGHT = 0.4
COMMENT_WEIGHT = 0.6
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05

# What separates two words: white space and every sign around it. The look-behind lets a
# match start only at the first sign of a run, so long runs cost one pass.
_BETWEEN_WORDS = rf"(?<!{NON_ALNUM}){NON_ALNUM}*?{WS_CLASS}{NON_ALNUM}*"

# A word as the pattern above leaves it, and the signs inside it.
WORD = re.compile(r"[^\W_](?:\S*[^\W_])?")
SIGNS = re.compile(r"[\W_]+")

# Pieces of text that a task remembers, and the length of the longest (some 20 MB in all).
PIECES_HELD = 100_000
LONGEST_PIECE = 40


def _token_rows(text: Column) -> Column:
    """Every lookup a text needs, as one array of ``struct<key, i, tok, scored>``.

    A word is what stands between white space, without the signs at its edges. It is
    looked up in lower case with its 0-based index ``i`` (rule valence). The word score
    uses the same word without any signs: the same lookup serves both (``scored``) unless the
    word has signs inside, which adds a lookup of its own.
    """
    space = F.lit(" ")
    words = F.filter(F.split(F.concat(space, text, space), _BETWEEN_WORDS), lambda t: t != F.lit(""))
    whole = F.transform(
        words,
        lambda t, i: F.struct(
            F.lower(t).alias("key"), i.alias("i"), t.alias("tok"), (~F.lower(t).rlike(NON_ALNUM)).alias("scored")
        ),
    )
    bare = F.transform(
        F.filter(words, lambda t: F.lower(t).rlike(NON_ALNUM)),
        lambda t: F.struct(
            F.regexp_replace(F.lower(t), NON_ALNUM, "").alias("key"),
            F.lit(None).cast("int").alias("i"),
            F.lit(None).cast("string").alias("tok"),
            F.lit(True).alias("scored"),
        ),
    )
    return F.concat(whole, bare)


def in_capitals(tok: str) -> bool:
    kinds = {unicodedata.category(c) for c in tok}
    return "Lu" in kinds and not kinds & {"Ll", "Lt"}


class Terms(NamedTuple):
    """Words with a meaning for the valence, as arrays in the order of their texts and places."""

    row: np.ndarray  # the number of the text
    place: np.ndarray  # the word's index in it
    capitals: np.ndarray
    base: np.ndarray  # this and the next two are NaN where the word has none
    boost: np.ndarray
    neg: np.ndarray
    is_but: np.ndarray


def valence(t: Terms, has_lower: np.ndarray) -> np.ndarray:
    """The summed valence of each text. ``has_lower`` tells which texts have any lower-case letter.

    A booster or negator counts for a term when it sits one, two or three words before it.
    """
    value = t.base + np.where(t.capitals & has_lower[t.row] & (t.base != 0), np.copysign(CAPS_INCREMENT, t.base), 0.0)
    factor = np.full(len(value), np.nan)
    for k in (1, 2, 3):  # the nearest first
        near = (t.row[k:] == t.row[:-k]) & (t.place[k:] - t.place[:-k] <= 3)
        after, boost = value[k:], t.boost[:-k]
        after += np.where(near & ~np.isnan(boost) & (after != 0), boost * np.copysign(1.0, after), 0.0)
        factor[k:] = np.where(near & np.isnan(factor[k:]), t.neg[:-k], factor[k:])
    value *= np.where(np.isnan(factor), 1.0, factor)
    but_at = np.full(len(has_lower), -1)
    but_at[t.row[t.is_but][::-1]] = t.place[t.is_but][::-1]  # the first one stays
    but_at = but_at[t.row]
    value *= np.select([(but_at < 0) | (t.place == but_at), t.place < but_at], [1.0, BUT_BEFORE], BUT_AFTER)
    counts = ~np.isnan(t.base)
    return np.bincount(t.row[counts], value[counts], len(has_lower))


class Pieces(dict):
    """What a dictionary says of the pieces of a text between white space.

    Texts use the same words over and over, so each piece is cleaned and looked up when it is
    first met and then remembered. A piece gives None if it holds no word, an empty tuple for a
    word without meaning here, else ``(entries, scaled_weight, in capitals, Word)``: the first two
    for the word score, the others for the valence (None if it does not use the word).
    """

    def __init__(self, words: dict[str, Word]):
        super().__init__()
        self.words = words

    def __missing__(self, piece: str) -> tuple | None:
        found = self.look_up(piece)
        if len(piece) <= LONGEST_PIECE:
            if len(self) >= PIECES_HELD:
                self.clear()
            self[piece] = found
        return found

    def look_up(self, piece: str) -> tuple | None:
        word = WORD.search(piece)
        if word is None:
            return None
        low = word[0].lower()
        found = self.words.get(low)
        scored = found if low.isalnum() else self.words.get(SIGNS.sub("", low))
        entries, weight = (scored.entries or 0, scored.scaled_weight) if scored else (0, None)
        used = found if found and found.is_but is not None else None
        return (entries, weight if entries else None, in_capitals(word[0]), used) if entries or used else ()


def known_words(text: str, has_lower: bool, pieces: Pieces) -> tuple[int, int | None, float]:
    """The word-score sums of one text and its valence (see ``unit_lookups``)."""
    return tuple(found[0].as_py() for found in known_words_of(pa.array([text]), pa.array([has_lower]), pieces).flatten())


def known_words_of(texts: pa.Array, has_lower: pa.Array, pieces: Pieces) -> pa.StructArray:
    """``_n, _s, _valence`` of each text of a batch."""
    starts, ids, distinct = cut(texts)
    found = [pieces[piece] for piece in distinct]
    is_word = np.array([f is not None for f in found], bool)
    is_known = np.array([bool(f) for f in found], bool)
    at = np.flatnonzero(is_known[ids])  # where the texts have known words
    entries, weights, capitals, words = zip(*filter(None, found)) if is_known.any() else ((), (), (), ())
    which = (np.cumsum(is_known) - 1)[ids[at]]
    row, ends = rows_at(starts, at), np.searchsorted(at, starts)

    def column(values, kind=float) -> np.ndarray:
        return np.array(list(values), kind)[which]

    def summed(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

    words_before = np.concatenate([[0], np.cumsum(is_word[ids])])
    terms = Terms(
        row,
        words_before[at] - words_before[starts[row]],
        column(capitals, bool),
        *[column((getattr(w, c, None) for w in words)) for c in ("base", "boost", "neg")],
        column((bool(w and w.is_but) for w in words), bool),
    )
    used = column((w is not None for w in words), bool)
    unweighed = summed(column((w is not None for w in weights), int)) == 0
    return pa.StructArray.from_arrays(
        [
            pa.array(summed(column(entries, int))),
            pa.array(summed(column((w or 0 for w in weights), int)), mask=unweighed),
            pa.array(valence(Terms(*[c[used] for c in terms]), has_lower.fill_null(False).to_numpy(False))),
        ],
        ["_n", "_s", "_valence"],
    )


def words_in(text: Column, has_lower: Column, words: dict[str, Word]) -> Column:
    """``struct<_n, _s, _valence>`` of each text."""
    pieces = Pieces(words)

    @F.arrow_udf("struct<_n:bigint,_s:bigint,_valence:double>")
    def search(texts: pa.Array, lower: pa.Array) -> pa.Array:
        return known_words_of(texts, lower, pieces)

    # Spark may compute a deterministic function again for each column taken from it.
    return search.asNondeterministic()(text, has_lower)


@F.arrow_udf(DoubleType())
def _valence_of_terms(lists: pa.Array, has_lower: pa.Array) -> pa.Array:
    terms = lists.flatten()
    row = pc.list_parent_indices(lists).to_numpy()

    def column(name: str, kind=float) -> np.ndarray:
        return np.array(pc.struct_field(terms, name).to_pylist(), kind)

    capitals = np.array([in_capitals(tok) for tok in pc.struct_field(terms, "tok").to_pylist()], bool)
    words = Terms(row, column("i", int), capitals, *map(column, ("base", "boost", "neg")), column("is_but", bool))
    return pa.array(valence(words, has_lower.fill_null(False).to_numpy(False)))


def unit_lookups(units: DataFrame, d: SentimentDictionary, key: list[str], carry: list[str | Column]) -> DataFrame:
    """Per unit: ``key``, ``carry``, ``_n`` and ``_s`` (word-score sums), ``_valence`` (summed, before
    exclamation marks) and ``_bangs``.

    Each text's words are looked up inside its own row, so nothing is shuffled; only for a
    dictionary too large for a task do they join to it.
    """
    if d.by_word is None:
        return joined_lookups(units, d, key, carry)
    found = words_in(F.col("text"), _has_lower(), d.by_word)
    return units.select(*key, *carry, _bangs(), found.alias("_found")).select("*", "_found.*").drop("_found")


def _has_lower() -> Column:
    return F.col("text").rlike(r"\p{Ll}")


def _bangs() -> Column:
    return F.least(count_char(F.col("text"), "!"), F.lit(EXCLAMATION_CAP)).alias("_bangs")


def joined_lookups(units: DataFrame, d: SentimentDictionary, key: list[str], carry: list[str | Column]) -> DataFrame:
    """``unit_lookups`` by a join, for a dictionary of any size.

    The text's token rows are exploded, joined to the word table and folded back by the
    unit key in one aggregation. One row per unit without a token holds the unit's other
    values, so token rows carry nothing but their key, and keeps units without a known
    word; its lookup key is the unit's own, which spreads these rows if the join
    shuffles. Units are usually partitioned by their key already (deduplicated posts
    and comments are), so the aggregation moves no data.
    """
    # The per-unit values are computed before the explode, in a projection of their own:
    # next to the generator they would be evaluated (and the text carried) per token.
    held = F.struct(*carry, _has_lower().alias("_has_lower"), _bangs())
    tokens = F.coalesce(_token_rows(F.col("text")), F.array())
    per_unit = units.select(*key, held.alias("_held"), tokens.alias("_tokens"))
    unit_row = F.struct(
        F.concat_ws(" ", F.lit(""), *key).alias("key"),
        F.lit(None).cast("int").alias("i"),
        F.lit(None).cast("string").alias("tok"),
        F.lit(False).alias("scored"),
        F.col("_held").alias("held"),
    )
    token_row = lambda t: F.struct(t["key"], t["i"], t["tok"], t["scored"], F.lit(None).alias("held"))
    rows = per_unit.select(*key, F.concat(F.array(unit_row), F.transform("_tokens", token_row)).alias("_rows"))
    # The outer form, as Spark adds a filter on the array below a plain explode and with it
    # evaluates all that the array holds again.
    prepared = rows.select(*key, F.explode_outer("_rows").alias("_t"))
    # Tokens found in no dictionary are dropped before the aggregation.
    looked = prepared.join(d.words, F.col("_t.key") == F.col("key"), "left").where(
        F.col("_t.held").isNotNull() | F.col("key").isNotNull()
    )
    term = F.struct(F.col("_t.i").alias("i"), F.col("_t.tok").alias("tok"), "base", "boost", "neg", "is_but")
    folded = looked.groupBy(*key).agg(
        F.any_value("_t.held", F.lit(True)).alias("_held"),
        F.sum(F.when(F.col("_t.scored"), F.col("entries"))).alias("_n"),
        F.sum(F.when(F.col("_t.scored"), F.col("scaled_weight"))).alias("_s"),
        F.sort_array(F.collect_list(F.when(F.col("_t.i").isNotNull() & F.col("is_but").isNotNull(), term))).alias("_terms"),
    )
    found = folded.select(*key, "_held.*", "_n", "_s", "_terms")
    return found.withColumn("_valence", _valence_of_terms("_terms", "_has_lower")).drop("_terms", "_has_lower")


def word_score_from_sum(scaled_sum: Column, n: Column) -> Column:
    """``round((S / (W n) + 1) / 2 * 100, 1)`` for an integer sum ``S`` of weights scaled by W.

    Ten times the score is ``p / q`` with ``p = 1000 (S + W n)`` and ``q = 2 W n``; half up
    is ``floor((2p + q) / 2q)``, exact in double arithmetic for these magnitudes. Summing
    integers makes the result independent of summation order, so a rounding tie never
    lands on either side depending on the partitioning.
    """
    p = (scaled_sum + n * F.lit(WEIGHT_SCALE)) * F.lit(1000)
    q = n * F.lit(2 * WEIGHT_SCALE)
    return F.floor((p * 2 + q) / (q * 2)) / F.lit(10.0)


def word_score_expr() -> Column:
    """The word score of a unit row carrying ``_n`` and ``_s`` (50 when nothing matched)."""
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return F.when(n > 0, word_score_from_sum(F.col("_s"), n)).otherwise(F.lit(50.0))


def compound_expr() -> Column:
    """The compound valence of a unit row carrying ``_valence`` and ``_bangs``; 0 when no base
    term occurs."""
    # Weights carry a few decimals, so the exact sum has at most about six; rounding to
    # nine removes the binary noise that would make a sum of zero test as non-zero.
    s = F.round("_valence", SUM_DECIMALS)
    s2 = F.when(s != 0, s + F.signum(s) * F.lit(EXCLAMATION_INCREMENT) * F.col("_bangs")).otherwise(s)
    return s2 / F.sqrt(s2 * s2 + F.lit(NORMALIZATION_ALPHA))


_LOOKUP_COLUMNS = ["_bangs", "_n", "_s", "_valence"]


def with_word_score(units: DataFrame, d: SentimentDictionary, key: list[str], name: str = "word_score") -> DataFrame:
    """``key`` and ``name``: the word score of each unit's ``text``."""
    return unit_lookups(units, d, key, []).select(*key, word_score_expr().alias(name))


def with_rule_valence(units: DataFrame, d: SentimentDictionary, key: list[str], name: str = "compound") -> DataFrame:
    """``key`` and ``name``: the compound valence of each unit's ``text``."""
    return unit_lookups(units, d, key, []).select(*key, compound_expr().alias(name))


def blend_expr(compound: Column, word_score: Column) -> Column:
    return F.lit(COMPOUND_WEIGHT) * compound + F.lit(WORD_WEIGHT) * (word_score - F.lit(50.0)) / F.lit(50.0)


def scaled(x: Column) -> Column:
    """A value on the -1..1 scale as a 0-100 style score (neither rounded nor clamped)."""
    return (x + F.lit(1.0)) / F.lit(2.0) * F.lit(100.0)


def label(x: Column) -> Column:
    return (
        F.when(x >= F.lit(POSITIVE_AT), F.lit("positive"))
        .when(x <= F.lit(NEGATIVE_AT), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def score_units(
    units: DataFrame,
    d: SentimentDictionary,
    key: list[str],
    carry: list[str | Column] | None = None,
    compound: str | None = None,
) -> DataFrame:
    """``key``, ``carry``, ``word_score``, ``compound`` and ``blend`` for text units.

    ``key`` identifies a unit; ``carry`` names other columns of the unit to keep or to work out
    in the same pass over the texts (the text is dropped unless named). When ``compound`` names a column of the units (carried along), it
    is used as the valence as it is.
    """
    keep = list(carry or [])
    if compound is not None and compound not in keep:
        keep.append(compound)
    looked = unit_lookups(units, d, key, keep)
    valence = compound_expr() if compound is None else F.col(compound)
    scored = looked.withColumn("word_score", word_score_expr()).withColumn("compound", valence)
    return scored.withColumn("blend", blend_expr(F.col("compound"), F.col("word_score"))).drop(*_LOOKUP_COLUMNS)


def comment_rollup(scored_comments: DataFrame) -> DataFrame:
    """Per thread with comments: count, mean blend and the rescaled blends in thread order.

    ``scored_comments`` has ``post_id, position, comment_id, blend``.
    """
    return scored_comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("num_comments_analyzed"),
        F.avg("blend").alias("comment_mean"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "comment_id", scaled(F.col("blend")).alias("s")))),
            lambda x: x["s"],
        ).alias("comment_word_scores"),
    )


def thread_columns(with_list: bool = True) -> list[Column]:
    """The sentiment columns of a thread row.

    The row holds the post unit's ``word_score`` and ``blend`` and the comment roll-up's
    ``num_comments_analyzed`` and ``comment_mean`` (null for a thread without comments),
    plus ``comment_word_scores`` when ``with_list``.
    """
    n = F.coalesce(F.col("num_comments_analyzed"), F.lit(0)).cast("long")
    mean = F.coalesce(F.col("comment_mean"), F.lit(0.0))
    overall = F.when(n > 0, F.lit(POST_WEIGHT) * F.col("blend") + F.lit(COMMENT_WEIGHT) * mean).otherwise(F.col("blend"))
    cols = [
        label(F.col("blend")).alias("post_sentiment"),
        scaled(F.col("blend")).alias("post_score"),
        F.col("word_score").alias("post_word_score"),
        label(mean).alias("comment_sentiment"),
        scaled(mean).alias("comment_score"),
    ]
    if with_list:
        cols.append(F.coalesce("comment_word_scores", F.array().cast("array<double>")).alias("comment_word_scores"))
    return cols + [
        label(overall).alias("overall_sentiment"),
        scaled(overall).alias("overall_score"),
        n.alias("num_comments_analyzed"),
        F.col("blend").alias("_post"),
        mean.alias("_comment_mean"),
        overall.alias("_overall"),
    ]


def thread_scores(scored_posts: DataFrame, rollup: DataFrame) -> DataFrame:
    """The nine sentiment columns per thread from the post unit and the comment roll-up.

    ``scored_posts`` has one row per thread with ``post_id, word_score, blend``.
    """
    joined = scored_posts.join(rollup, "post_id", "left")
    return joined.select("post_id", *thread_columns())


SENTIMENT_COLUMNS = [
    "post_sentiment",
    "post_score",
    "post_word_score",
    "comment_sentiment",
    "comment_score",
    "comment_word_scores",
    "overall_sentiment",
    "overall_score",
    "num_comments_analyzed",
]


def annotate_predictions(scores: DataFrame) -> DataFrame:
    """The run report's summary: post label as the prediction, its score as confidence."""
    return scores.select(
        "post_id",
        F.col("post_sentiment").alias("predicted_sentiment"),
        F.col("post_score").alias("confidence_score"),
        F.col("post_word_score").alias("word_score"),
        "overall_sentiment",
    )


def sentiment_distribution(scores: DataFrame) -> DataFrame:
    """Threads per (level, label) for the post, comment and overall labels."""
    long = scores.select(
        F.explode(
            F.array(
                F.struct(F.lit("post").alias("level"), F.col("post_sentiment").alias("label")),
                F.struct(F.lit("comment").alias("level"), F.col("comment_sentiment").alias("label")),
                F.struct(F.lit("overall").alias("level"), F.col("overall_sentiment").alias("label")),
            )
        ).alias("x")
    ).select("x.level", "x.label")
    return long.groupBy("level", "label").agg(F.count(F.lit(1)).alias("threads"))


def score_averages(scores: DataFrame) -> DataFrame:
    """Run-wide means of the four scores, to one decimal."""
    return scores.agg(
        *[mean_rounded(F.col(c), 1).alias(c) for c in ("post_score", "comment_score", "overall_score", "post_word_score")]
    )
