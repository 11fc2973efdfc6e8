"""Remove passages that already stand in an earlier document, by suffix arrays.

A byte goes if a window of ``WINDOW`` bytes over it also starts in a document with a
smaller id. No task can sort the suffixes of a whole corpus, so they are dealt out such
that equal windows meet: each window belongs to a seed, the 16-byte string of least hash
in it, which is the same wherever the window stands. Seeds that occur in one document
only are dropped first. The windows around the others go to the task of their seed, which
sorts their suffixes in two stages and takes adjacent common prefixes; each group of
suffixes that share a whole window gives the smallest id that holds it.

A passage in very many documents would bring all of them to the task of its seed. Windows
of a seed that occurs more than ``CROWD`` times are first compared within their group of
documents. Only those of the smallest id there move on, each to the task of its own hash,
so a task gets a few entries per group of documents for each such window.

Nulls and odd rows: a null text counts as empty; texts under one window stay whole; a row
with a null id neither removes nor loses anything; repeated ids are not earlier than each
other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.rows import read_table, small_arrow_batches
from tickerpulse.llm.suffixes import common_prefixes, parts, suffix_order, window_runs, words_at

WINDOW = 50
GROUP_BYTES = 16_000_000
CROWD = 20_000
LONGS, INTS = pa.list_(pa.int64()), pa.list_(pa.int32())


def table(kinds: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(kinds), kinds.values())], list(kinds))


def cut(keys: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    """(key, values of that key...) for each key."""
    turn = np.argsort(keys, kind="stable")
    keys = keys[turn]
    heads = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    for a, b in zip(heads, np.append(heads[1:], len(keys))):
        yield int(keys[a]), *(v[turn[a:b]] for v in values)


def routed(seed: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """A seed's bucket and its 32-bit mark within the bucket. Two seeds that share a mark
    by chance only bring strings together that then turn out to differ."""
    return (seed >> 32) % groups, seed.astype(np.int32)


def named(bucket: np.ndarray | int, mark: np.ndarray) -> np.ndarray:
    """Bucket and mark as one number."""
    return (np.asarray(bucket, np.int64) << 32) | mark.view(np.uint32)


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks] or [np.zeros(0, np.int64)])


def laid_out(held: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a group of documents, by id and text. Only equal rows can change
    places, so a place in the joined texts means the same each time the group is read,
    also if an id is repeated with other texts."""
    held = held.sort_by([("id", "ascending"), ("text", "ascending")])
    return held["id"].to_numpy(), held["text"].cast(pa.binary()).to_pylist()


def begins_of(texts: list[bytes]) -> np.ndarray:
    """Where each text begins in the joined texts, and where the last one ends."""
    return np.cumsum([0] + [len(t) for t in texts])


def runs_of(ids: np.ndarray, texts: list[bytes], window: int) -> Iterator[tuple]:
    """Per part: id, place in the joined texts, first window, last window and seed of each run, and the part's bytes."""
    begins = begins_of(texts)
    for part in parts(texts, window):
        piece, first, last, seed, data = window_runs(part, window)
        number, offset = (np.array([p[i] for p in part]) for i in (0, 1))
        start = np.cumsum([0] + [len(p[2]) for p in part])[piece]
        yield ids[number[piece]], first - start + (begins[number] + offset)[piece], first, last, seed, data


def seeds_by_bucket(docs: DataFrame, groups: int, window: int) -> DataFrame:
    """The different seeds of each group of documents, with the smallest and the largest id
    that has them and how often they occur (told once, beside the smallest)."""
    kinds = {"bucket": pa.int64(), "marks": INTS, "ids": LONGS, "counts": INTS}

    def emit(held: pa.Table) -> pa.Table:
        rows = []
        for ids, _, _, _, seed, _ in runs_of(*laid_out(held), window):
            turn = np.lexsort((ids, seed))
            seed, ids = seed[turn], ids[turn]
            head = np.append(True, seed[1:] != seed[:-1])
            counts = np.zeros(len(seed), np.int64)
            counts[head] = np.diff(np.append(np.flatnonzero(head), len(seed)))
            ends = np.flatnonzero(head | np.append(head[1:], True))
            rows.extend(cut(*routed(seed[ends], groups), ids[ends], counts[ends]))
        return table(kinds, rows)

    return docs.groupBy("part").applyInArrow(emit, "bucket long, marks array<int>, ids array<long>, counts array<int>")


def shared_seeds(seeds: DataFrame, groups: int, crowd: int) -> DataFrame:
    """Per group of documents and bucket: the seeds that more than one document has, and
    those of them that occur more than ``crowd`` times in all."""
    kinds = {"part": pa.int64(), "seeds": LONGS, "crowded": LONGS}

    def find(held: pa.Table) -> pa.Table:
        seed, ids, counts = named(held["bucket"][0].as_py(), flat(held["marks"])), flat(held["ids"]), flat(held["counts"])
        turn = np.lexsort((ids, seed))
        seed, ids = seed[turn], ids[turn]
        head = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
        sizes = np.diff(np.append(head, len(seed)))
        shared = np.repeat(ids[head] != ids[head + sizes - 1], sizes)
        crowded = np.repeat(np.add.reduceat(counts[turn].astype(np.int64), head) > crowd, sizes)
        found = cut(ids[shared] % groups, seed[shared], crowded[shared])
        return table(kinds, [(g, np.unique(s), np.unique(s[c])) for g, s, c in found])

    return seeds.groupBy("bucket").applyInArrow(find, "part long, seeds array<long>, crowded array<long>")


def distinct(raw: bytes, starts: np.ndarray, ends: np.ndarray, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each string from start to end; new strings are added to ``numbers``."""
    return np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(starts.tolist(), ends.tolist())], np.int64)


def window_hash(data: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """A hash of the whole window at each place."""
    words, out = words_at(data, len(data) - 7), np.zeros(len(places), np.uint64)
    for at in [*range(0, window - 8, 8), window - 8]:
        out = (out ^ words[places + at].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def windows_by_bucket(docs: DataFrame, shared: DataFrame, groups: int, window: int) -> DataFrame:
    """The different strings around shared seeds in each group of documents, and who holds
    them. Around crowded seeds each string is one window, held by the smallest id of the
    group; what the others lose is settled here and passed on under a negative bucket, as
    ``starts`` and ``sizes`` of ranges."""
    kinds = {"bucket": pa.int64(), "strings": pa.binary(), "sizes": INTS, "string": INTS, "ids": LONGS, "starts": LONGS}

    def emit(held: pa.Table, known: pa.Table) -> pa.Table:
        rows, seeds, crowded = [], np.unique(flat(known["seeds"])), np.unique(flat(known["crowded"]))
        if len(held) and len(seeds):
            for ids, place, first, last, seed, data in runs_of(*laid_out(held), window):
                bucket_of, mark = routed(seed, groups)
                name = named(bucket_of, mark)
                among = np.flatnonzero(seeds[np.minimum(np.searchsorted(seeds, name), len(seeds) - 1)] == name)
                many = np.isin(name[among], crowded)
                raw = data.tobytes()
                for bucket, mine in cut(bucket_of[among[~many]], among[~many]):
                    numbers: dict[bytes, int] = {}
                    string = distinct(raw, first[mine], last[mine] + window, numbers)
                    packed = pa.compress(b"".join(numbers), codec="zstd", asbytes=True)
                    rows.append((bucket, packed, [len(s) for s in numbers], string, ids[mine], place[mine]))
                if many.any():
                    mine, numbers = among[many], {}
                    string = distinct(raw, first[mine], last[mine] + window, numbers)
                    entry, step, gone = compared(list(numbers), string, ids[mine], window)
                    found, starts, ends = joined(entry[gone], step[gone], ids[mine], place[mine], window)
                    rows.append((-1 - int(ids[0] % groups), b"", ends - starts, [], found, starts))
                    entry, step = mine[entry[~gone]], step[~gone]
                    at = first[entry] + step
                    whole = np.lib.stride_tricks.sliding_window_view(data, window)
                    bucket_of = (window_hash(data, at, window) % np.uint64(groups)).astype(np.int64)
                    for bucket, at, own, starts in cut(bucket_of, at, ids[entry], place[entry] + step):
                        packed = pa.compress(whole[at].tobytes(), codec="zstd", asbytes=True)
                        rows.append((bucket, packed, np.full(len(at), window), np.arange(len(at)), own, starts))
        return table(kinds, rows)

    spec = "bucket long, strings binary, sizes array<int>, string array<int>, ids array<long>, starts array<long>"
    return docs.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(emit, spec)


def earliest_holders(strings: list[bytes], holder: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each string in turn, the smallest id that holds an equal window;
    ``holder`` is the smallest id of each string. Also returns where each string begins."""
    sizes = np.array([len(s) for s in strings])
    data = np.frombuffer(b"".join(strings) + b"\xff" * (2 * window + 16), np.uint8)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(strings)), sizes)
    wanted = np.zeros(len(data), bool)
    wanted[: len(owner)] = np.arange(len(owner)) + window <= (starts + sizes)[owner]
    order = suffix_order(data, wanted, window)
    heads = np.flatnonzero(common_prefixes(data, order, window) < window)
    least = np.minimum.reduceat(holder[owner[order]], heads)
    out = np.empty(len(owner), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return out, starts


def compared(strings: list[bytes], string: np.ndarray, ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of every entry (an id that holds a string): the entry, the window's place
    in the string, and whether a smaller id holds an equal window."""
    holder = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(holder, string, ids)
    earliest, starts = earliest_holders(strings, holder, window)
    count = np.array([len(s) for s in strings])[string] - window + 1
    entry = np.repeat(np.arange(len(string)), count)
    step = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count)
    return entry, step, earliest[starts[string][entry] + step] < ids[entry]


def joined(entry: np.ndarray, step: np.ndarray, ids: np.ndarray, places: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id, start and end of each run of neighbouring windows."""
    head = np.flatnonzero(np.append(True, (entry[1:] != entry[:-1]) | (step[1:] != step[:-1] + 1))[: len(entry)])
    tail = np.append(head[1:], len(entry))[: len(head)] - 1
    return ids[entry[head]], places[entry[head]] + step[head], places[entry[tail]] + step[tail] + window


def repeated_ranges(windows: DataFrame, groups: int, window: int) -> DataFrame:
    """Per group of documents: start and end, in its joined texts, of each run of bytes to remove."""
    kinds = {"part": pa.int64(), "starts": LONGS, "ends": LONGS}

    def find(held: pa.Table) -> pa.Table:
        ids, places = flat(held["ids"]), flat(held["starts"])
        if held["bucket"][0].as_py() < 0:
            return table(kinds, list(cut(ids % groups, places, places + flat(held["sizes"]))))
        numbers: dict[bytes, int] = {}
        string = []
        for packed, sizes, own in zip(held["strings"], held["sizes"], held["string"]):
            ends = np.cumsum(sizes.values.to_numpy())
            raw = pa.decompress(packed.as_py(), int(ends[-1]), codec="zstd", asbytes=True)
            string.append(distinct(raw, np.append(0, ends[:-1]), ends, numbers)[own.values.to_numpy()])
        string = np.concatenate(string)
        entry, step, gone = compared(list(numbers), string, ids, window)
        found, starts, ends = joined(entry[gone], step[gone], ids, places, window)
        return table(kinds, list(cut(found % groups, starts, ends)))

    return windows.groupBy("bucket").applyInArrow(find, "part long, starts array<long>, ends array<long>")


def without_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The text without the ranges (sorted by start), and how many separate runs went."""
    reach = np.maximum.accumulate(ends)
    head = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    begins, stops = starts[head].tolist(), reach[np.append(head[1:], len(starts)) - 1].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *stops], [*begins, len(text)])), len(head)


def removed(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """id, n_bytes, n_removed, n_spans and what is left of each document that loses bytes."""
    kinds = {"id": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}

    def cleaned(held: pa.Table, gone: pa.Table) -> pa.Table:
        starts, ends = (flat(gone[c]) for c in ("starts", "ends"))
        turn = np.argsort(starts, kind="stable")
        starts, ends = starts[turn], ends[turn]
        ids, texts = laid_out(held)
        begins = begins_of(texts)
        cuts = np.searchsorted(starts, begins).tolist()
        rows = []
        for doc, text, begin, a, b in zip(ids.tolist(), texts, begins.tolist(), cuts, cuts[1:]):
            left, spans = text, 0
            if a < b:
                left, spans = without_ranges(text, starts[a:b] - begin, ends[a:b] - begin)
            rows.append((doc, len(text) - len(left), spans, left))
        return table(kinds, rows)

    return docs.groupBy("part").cogroup(ranges.groupBy("part")).applyInArrow(cleaned, "id long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, group_bytes: int = GROUP_BYTES, crowd: int | None = None) -> DataFrame:
    """Per row: doc_id, n_removed, n_spans and kept (the remaining bytes)."""
    small_arrow_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 2 * (total // group_bytes) + 13  # odd, to spread ids with a common factor
    grouped = rows.filter("id is not null").withColumn("part", F.pmod("id", F.lit(groups)))
    shared = shared_seeds(seeds_by_bucket(grouped, groups, window), groups, CROWD if crowd is None else crowd)
    windows = windows_by_bucket(grouped, shared, groups, window)
    cleaned = removed(grouped, repeated_ranges(windows, groups, window))
    nothing = F.lit(0).cast("long")
    whole = rows.filter("id is null").select("id", nothing.alias("n_removed"), nothing.alias("n_spans"), F.encode("text", "UTF-8").alias("kept"))
    return cleaned.union(whole).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages from all documents and report what is left of each."""
    left = without_repeats(read_table(spark, sf_dir, "documents"))
    return left.select(
        "doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
