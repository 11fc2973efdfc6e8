"""Find documents that contain benchmark items, allowing for a share of edits.

Texts are compared as lower-case words, each between single spaces. The spaces around an
item are part of it, so it is found at word edges only. An item of n letters may
differ by up to ``ERROR_RATE * n`` edits: cut into one piece more than that, at least one
piece must occur unchanged. One pass of a multi-pattern automaton finds the pieces in
each whole document, and Myers' bit-parallel algorithm takes the edit distance around
each hit. Benchmark items pass through the driver in blocks of bounded size, and each
block is a pass over the documents: this suits benchmarks, which are small next to a corpus,
and the automaton stays small however many items there are.

Nulls and odd rows: null or wordless texts and items match nothing; repeated items are
reported under each id, repeated documents once per row; an empty table on either side
gives no matches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from uuid import uuid4

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.rows import once_per_worker, packed, read_table, small_arrow_batches

WORD = re.compile(r"[^\W_]+")
ERROR_RATE = 0.06
BLOCK_LETTERS = 5_000_000


def plain(text: str | None) -> str:
    return " ".join(["", *words, ""]) if (words := WORD.findall((text or "").lower())) else ""


class Item:
    """A benchmark item with the bit masks of its letters."""

    def __init__(self, ids: list, text: str, error_rate: float):
        self.ids, self.text, self.budget = ids, text, int(error_rate * (len(text) - 2))
        self.bits: dict[str, int] = defaultdict(int)
        for i, letter in enumerate(text):
            self.bits[letter] |= 1 << i
        self.bits = dict(self.bits)

    def distance(self, text: str) -> int:
        """The least number of edits between the item and any part of the text; above the
        budget, the search ends as soon as it can't be met, with some larger number."""
        every, last = (1 << len(self.text)) - 1, 1 << (len(self.text) - 1)
        up, down, score, best = every, 0, len(self.text), len(self.text)
        for left, letter in zip(range(len(text) - 1, -1, -1), text):
            same = self.bits.get(letter, 0)
            across = (((same & up) + up) ^ up) | same
            more, less = down | ~(across | up) & every, up & across
            score += bool(more & last) - bool(less & last)
            best = min(best, score)
            if best == 0 or score - left > self.budget < best:
                break
            more, less, same = more << 1 & every, less << 1 & every, same | down
            up, down = less | ~(same | more) & every, more & same
        return best


class Matcher:
    """Items by their pieces; finds the items within their budget in a text."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float = ERROR_RATE):
        ids = defaultdict(list)
        for item_id, text in items:
            if text := plain(text):
                ids[text].append(item_id)
        self.items = [Item(i, text, error_rate) for text, i in ids.items()]
        places = defaultdict(list)
        for n, item in enumerate(self.items):
            cuts = [len(item.text) * i // (item.budget + 1) for i in range(item.budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places[item.text[a:b]].append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[object, int]]:
        """(item id, edits) of each item found; the edits are the fewest at any place."""
        text, best = plain(text), {}
        if not self.items or not text:
            return []
        seen = set()
        for end, (size, places) in self.pieces.iter(text):
            for n, at in places:
                item, start = self.items[n], end + 1 - size - at
                if best.get(n) == 0 or (n, start) in seen:
                    continue
                seen.add((n, start))
                edits = item.distance(text[max(0, start - item.budget) : start + len(item.text) + item.budget])
                if edits <= item.budget:
                    best[n] = min(edits, best.get(n, edits))
        return [(i, edits) for n, edits in best.items() for i in self.items[n].ids]


def blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", letters: int = BLOCK_LETTERS) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of about so many letters, at least one block."""
    block, size, none = [], 0, True
    for item_id, text in benchmark.select(id_col, text_col).toLocalIterator():
        block.append((item_id, text))
        size += len(text or "")
        if size >= letters:
            yield block
            block, size, none = [], 0, False
    if block or none:
        yield block


def found_items(text: Column, items: list[tuple[object, str]], error_rate: float = ERROR_RATE) -> Column:
    """An array of (item_id, edits) for each text."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
    token = uuid4().hex

    @F.arrow_udf("array<struct<item_id: long, edits: int>>")
    def of(texts: pa.Array) -> pa.Array:
        matcher = once_per_worker(token, Matcher, items, error_rate)
        return pa.array([[{"item_id": i, "edits": e} for i, e in matcher.find(t.as_py())] for t in texts], kind)

    return of(text)


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", letters: int = BLOCK_LETTERS) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, edits."""
    small_arrow_batches(docs.sparkSession)
    out = None
    for items in blocks(benchmark, letters=letters):
        hits = docs.select(F.col(id_col).alias("doc_id"), found_items(F.col(text_col), items).alias("found"))
        # A plain explode adds a filter on the array below it, which searches every text again.
        hits = hits.select("doc_id", F.explode_outer("found").alias("f")).filter("f is not null").select("doc_id", "f.item_id", "f.edits")
        out = hits if out is None else out.union(hits)
    return out


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", letters: int = BLOCK_LETTERS) -> DataFrame:
    """The input rows, unchanged, that contain no benchmark item."""
    small_arrow_batches(docs.sparkSession)
    for items in blocks(benchmark, letters=letters):
        docs = packed(docs, found=found_items(F.col(text_col), items)).filter(F.size("found") == 0).select("row.*")
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items in all documents."""
    return contamination_report(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
