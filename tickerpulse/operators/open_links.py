"""Markdown links that open in one text of a thread and close in a later one.

Replacing each link ``[x](y)`` by ``x`` in a thread's joined text needs no joined text. What a
text must know of the others is whether a link is open where it starts, whether the bracket
that it leaves open becomes a link, and what follows the target that it leaves open, as that
moves up to the link's words. Each text is summed up by what it makes of these, and such
summaries combine in any grouping: first blocks of texts, then the blocks of a thread. No task
or row holds a thread's texts.

States: ``O`` outside, ``B`` after an open ``[``, ``P`` inside the ``(y)`` of a link. What
becomes of an open bracket: ``y`` a link, ``n`` none, ``-`` not decided here.

A summary is three strings: the states a text ends in from ``O``, ``B`` and ``P``, then what it
makes of a bracket open before it, then ``w`` if all it shows after an open target moves up; and
what moves up from it if its own open bracket becomes a link, and if not. What surrounds a text
is two strings: the state it starts in with what becomes of its open bracket, and what moves
up to its end.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tickerpulse.functions.ordinal import ordinal_within

STATES = "OBP"
# What moves up to a link's words ends at white space, so no word is cut.
MOVES = re.compile(r"\S*")
# Texts whose summaries are combined in one row.
BLOCK = 10_000


def ends_link(text: str, end: int, closed_later: bool) -> bool:
    """Whether a link's target, closed here or later, follows the ``]`` at ``end``."""
    target = text.startswith("(", end + 1) and not text.startswith(")", end + 2)
    return target and (closed_later or ")" in text[end + 2 :])


def follow(text: str, state: str, closed_later: bool, becomes: str = "-") -> tuple[str, str]:
    """A text without the parts of links in it, and the state it ends in.

    ``closed_later`` tells whether a later text holds a ``)``, without which no link can end;
    ``becomes`` what later texts make of a bracket that this one leaves open.
    """
    kept, i = [], 0
    opened = None  # where the open bracket stands, if in this text
    while True:
        if state == "P":
            end = text.find(")", i)
            if end < 0:
                return "".join(kept), "P"
            i, state = end + 1, "O"
        elif state == "O":
            opened = text.find("[", i)
            if opened < 0:
                return "".join([*kept, text[i:]]), "O"
            kept.append(text[i:opened])
            i, state = opened + 1, "B"
        else:
            end = text.find("]", i)
            bracket = "" if opened is None else "["
            if end < 0:
                return "".join([*kept, "" if becomes == "y" else bracket, text[i:]]), "B"
            named = opened is None or end > opened + 1
            if named and ends_link(text, end, closed_later):
                kept.append(text[i:end])
                i, state = end + 2, "P"
            else:
                kept += [bracket, text[i : end + 1]]
                i, state = end + 1, "O"


def moves_up(text: str, closed_later: bool, becomes: str) -> tuple[str, bool]:
    """What moves up from a text that starts inside a target, and whether that is all it shows
    before the next open target."""
    kept, end = follow(text, "P", closed_later, becomes)
    moved = MOVES.match(kept).group()
    return moved, end == "P" and moved == kept


def summary(text: str, closed_later: bool) -> list[str]:
    ends = "".join(follow(text, s, closed_later)[1] for s in STATES)
    first = text.find("]")
    becomes = "-" if first < 0 else "y" if ends_link(text, first, closed_later) else "n"
    (linked, whole), (plain, _) = (moves_up(text, closed_later, b) for b in "yn")
    return [ends + becomes + ("w" if whole else "-"), linked, plain]


def before(following: list[str], becomes: str, moved: str) -> tuple[str, str]:
    """What becomes of a bracket left open before a text and what moves up to there, given both
    for the text's own end."""
    code, linked, plain = following
    up = (linked if becomes == "y" else plain) + (moved if code[4] == "w" else "")
    return (becomes if code[3] == "-" else code[3]), up


def combined(summaries: list[list[str]]) -> list[str]:
    """The summary of texts that follow each other."""
    ends = list(STATES)
    for code, _, _ in summaries:
        ends = [code[STATES.index(e)] for e in ends]
    up = []
    for becomes in "yn":
        moved = ""
        for s in reversed(summaries):
            becomes, moved = before(s, becomes, moved)
        up.append(moved)
    first = next((s[0][3] for s in summaries if s[0][3] != "-"), "-")
    return ["".join(ends) + first + ("w" if all(s[0][4] == "w" for s in summaries) else "-"), *up]


def surroundings(summaries: list[list[str]], around: list[str]) -> list[list[str]]:
    """What surrounds each text, given what surrounds all of them together."""
    (state, becomes), moved = around
    starts, after = [], []
    for code, _, _ in summaries:
        starts.append(state)
        state = code[STATES.index(state)]
    for s in reversed(summaries):
        after.append((becomes, moved))
        becomes, moved = before(s, becomes, moved)
    return [[start + b, m] for start, (b, m) in zip(starts, reversed(after))]


def unlinked(text: str, closed_later: bool, around: list[str]) -> str:
    """What a text adds to its thread once links are replaced by their words."""
    (state, becomes), moved = around
    kept, end = follow(text, state, closed_later, becomes)
    if state == "P":
        up, whole = moves_up(text, closed_later, becomes)
        if whole:
            return ""
        kept = kept[len(up) :]
    return kept + moved if end == "P" else kept


STRINGS = ArrayType(StringType())


@F.arrow_udf(STRINGS)
def _summary(texts: pa.Array, closed_later: pa.Array) -> pa.Array:
    return pa.array(map(summary, texts.to_pylist(), closed_later.to_pylist()), pa.list_(pa.string()))


@F.arrow_udf(STRINGS)
def _combined(lists: pa.Array) -> pa.Array:
    return pa.array(map(combined, lists.to_pylist()), pa.list_(pa.string()))


@F.arrow_udf(ArrayType(STRINGS))
def _surroundings(lists: pa.Array, around: pa.Array) -> pa.Array:
    return pa.array(map(surroundings, lists.to_pylist(), around.to_pylist()), pa.list_(pa.list_(pa.string())))


@F.arrow_udf(StringType())
def _unlinked(texts: pa.Array, closed_later: pa.Array, around: pa.Array) -> pa.Array:
    return pa.array(map(unlinked, texts.to_pylist(), closed_later.to_pylist(), around.to_pylist()), pa.string())


def without_links(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """``post_id, text``: each text as it stands in its thread's joined text once links are
    replaced by their words.

    ``units`` has ``post_id, o1, o2, text``, no text null or empty; ``(o1, o2)`` orders a
    thread's texts and tells them apart. A thread's texts join with single spaces.
    """
    place = F.struct("o1", "o2")
    last = units.where(F.col("text").contains(")")).groupBy("post_id").agg(F.max(place).alias("_last"))
    texts = units.join(last, "post_id", "left").withColumn("_closed", F.coalesce(place < F.col("_last"), F.lit(False)))
    summed = texts.select("post_id", "o1", "o2", _summary("text", "_closed").alias("s"))
    numbered = ordinal_within(summed, ["post_id"], ["o1", "o2"], "n")
    blocks = numbered.groupBy("post_id", F.floor((F.col("n") - 1) / block).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("n", "o1", "o2", "s"))).alias("parts")
    )
    threads = blocks.select("post_id", "block", _combined("parts.s").alias("s")).groupBy("post_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "s"))).alias("blocks")
    )
    around = threads.select("post_id", "blocks.block", _surroundings("blocks.s", F.array(F.lit("O-"), F.lit(""))).alias("around"))
    around = around.select("post_id", F.explode(F.arrays_zip("block", "around")).alias("b")).select("post_id", "b.*")
    placed = blocks.join(around, ["post_id", "block"]).select("post_id", "parts", _surroundings("parts.s", "around").alias("around"))
    placed = placed.select("post_id", F.explode(F.arrays_zip("parts", "around")).alias("p")).select(
        F.col("post_id").alias("_id"), F.col("p.parts.o1").alias("_o1"), F.col("p.parts.o2").alias("_o2"), F.col("p.around").alias("_around")
    )
    same = (F.col("post_id") == F.col("_id")) & F.col("o1").eqNullSafe(F.col("_o1")) & F.col("o2").eqNullSafe(F.col("_o2"))
    return texts.join(placed, same).select("post_id", _unlinked("text", "_closed", "_around").alias("text"))
