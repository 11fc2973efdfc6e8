"""Near-duplicate groups from 64-bit SimHash fingerprints, searched with BK-trees.

A fingerprint's bit is set when it is set in over half of the XXH64 values of the text's
word shingles. Equal fingerprints are combined first, so copies cost one entry. Two
fingerprints within four bits of each other agree on at least two of six blocks of bits;
each pair of blocks therefore forms shards whose members are the only possible
neighbours. A shard's fingerprints form a BK-tree, whose children are keyed by their
distance to the parent, and a search follows only the edges within the radius. A found
neighbour leaves the tree, so a dense group costs no quadratic work and yields one link
per member. Shards beyond a size are cut into chunks, and each pair of chunks is searched
by its own task; no link is lost.

Nulls and odd rows: a null or wordless text has fingerprint zero and is linked like any
other; null ids take part but never name a component with a non-null id; repeated rows
are returned as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.components import connected_components
from tickerpulse.llm.rows import first_of_repeats, packed, read_table, small_arrow_batches, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
CHUNK = 20_000
HASHES_AT_ONCE = 50_000


def fingerprint_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number."""
    parts = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts])
    starts, ends = np.concatenate(([0], ends[:-1])), ends[words - 1 :] - 1
    starts = starts[: max(1, len(ends))].tolist()
    ends = ends.tolist() or [len(joined)]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(starts[i : i + HASHES_AT_ONCE], ends[i : i + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), words) for t in texts], pa.int64())

    return of(text)


def shard_roots(values: list[int], radius: int = MAX_BITS) -> list[int]:
    """For each distinct fingerprint of a shard, a member of its component in the shard."""
    children: list[dict[int, int]] = [{}]
    parent, left = [-1], [1]
    for i, value in enumerate(values[1:], 1):
        at = 0
        while (far := ((values[at] ^ value) & MASK).bit_count()) in children[at]:
            left[at] += 1
            at = children[at][far]
        left[at] += 1
        children[at][far] = i
        children.append({})
        parent.append(at)
        left.append(1)
    root: list[int | None] = [None] * len(values)

    def take(i: int, to: int) -> None:
        root[i] = to
        while i >= 0:
            left[i] -= 1
            i = parent[i]

    for first, value in enumerate(values):
        if root[first] is not None:
            continue
        take(first, value)
        queue = [value]
        while queue:
            sought, stack = queue.pop(), [0]
            while stack:
                at = stack.pop()
                if not left[at]:
                    continue
                far = ((values[at] ^ sought) & MASK).bit_count()
                if far <= radius and root[at] is None:
                    take(at, value)
                    queue.append(values[at])
                stack += [child for edge, child in children[at].items() if abs(edge - far) <= radius]
    return root


MASK = (1 << 64) - 1


def block_masks(radius: int = MAX_BITS) -> list[int]:
    """Signed masks of each pair among radius + 2 blocks of bits: ``radius`` differing bits
    leave at least two blocks alike."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, radius: int = MAX_BITS, chunk: int = CHUNK) -> DataFrame:
    """Edges (a, b) between distinct fingerprints (column ``print``) that connect all pairs
    within the radius."""
    shards = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(radius))])
    keyed = prints.select("print", F.explode(shards).alias("s")).select("print", "s.*")
    sizes = keyed.groupBy("blocks", "bits").agg(F.count("*").alias("size")).filter("size > 1")
    chunks = F.ceil(F.col("size") / chunk).cast("int")
    placed = keyed.join(sizes, ["blocks", "bits"]).withColumn("own", F.pmod(F.xxhash64("print"), chunks).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    members = met.groupBy("blocks", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(F.collect_set("print").alias("prints"))

    @F.arrow_udf("array<long>")
    def roots(groups: pa.Array) -> pa.Array:
        return pa.array([shard_roots(g.as_py(), radius) for g in groups], pa.list_(pa.int64()))

    found = members.filter(F.size("prints") > 1).select("prints", roots("prints").alias("roots"))
    edges = found.select(F.explode(F.expr("filter(arrays_zip(prints, roots), e -> e.prints <> e.roots)")).alias("e"))
    return edges.select(F.col("e.prints").alias("a"), F.col("e.roots").alias("b"))


def near_groups(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """From rows (id, print) to (print, component, component_id), the latter being the
    smallest id reachable by links."""
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")), "fingerprints")
    nodes = connected_components(links(distinct, radius))
    joined = distinct.join(nodes, distinct["print"] == nodes["node"], "left").select("print", "first_id", F.coalesce("component", "print").alias("component"))
    return joined.join(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("print", "component", "component_id")


def near_duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its fingerprint (16 hexadecimal digits) and its component."""
    small_arrow_batches(docs.sparkSession)
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("print")), "document_prints")
    return prints.join(near_groups(prints), "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, unchanged, that have the smallest id of their near-duplicate group."""
    small_arrow_batches(docs.sparkSession)
    rows = stored(packed(docs, id=F.col(id_col), print=fingerprint(F.col(text_col))), "printed_documents")
    kept = rows.join(near_groups(rows.select("id", "print")), "print").filter(F.col("id").eqNullSafe(F.col("component_id")))
    return first_of_repeats(kept, "component", "id").select("row.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose fingerprints lie within four bits."""
    return near_duplicate_report(read_table(spark, sf_dir, "documents"))
