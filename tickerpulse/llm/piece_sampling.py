"""Sampled, reproducible segmentation of texts into SentencePiece pieces, and exact decoding.

All segmentations of a word form a lattice. Forward filtering adds up, for each position,
the weight of all ways to reach it; backward sampling then walks from the word's end to
its start and picks each piece in proportion to that weight. The random numbers are a
function of the row's key, the word's place and the step, so a row's segmentation never
depends on partitioning or retries. A word's lattice is built once per task and then
sampled for all its occurrences together. No piece crosses the cuts between words, so
sampling word by word equals sampling the whole text.

Decoding gives back the text exactly: nothing is normalised, and a letter without a piece
(or the piece mark itself) is written as its UTF-8 bytes.

Nulls and odd rows: null and empty texts have no pieces, and a null text decodes as
empty; a null key is a key like any other; repeated rows are segmented alike; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from dataclasses import dataclass
from itertools import chain, pairwise
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.rows import once_per_worker, packed, read_table, small_arrow_batches

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
SHARPNESS = 1.0
UNKNOWN_WEIGHT = -20.0
EDGES_KEPT = 6_000_000
LETTERS_AT_ONCE = 500_000
WORDS_AT_ONCE, TEXTS_AT_ONCE = 10_000, 100
GOLDEN, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


@dataclass
class Vocabulary:
    """Pieces with a space for the piece mark: their ids and log weights, the ids of the
    256 byte pieces, and the bytes that each id stands for."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    spelled: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model whose scores are merge ranks; a piece's weight falls with its rank."""
        import sentencepiece

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids, spelled = {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                pieces[piece.replace(MARK, " ")] = i, -SHARPNESS * math.log1p(-min(0.0, model.get_score(i)))
                spelled.append(piece.replace(MARK, " ").encode())
        return cls(pieces, byte_ids, spelled)


def uniform(seeds: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for each seed, by a 64-bit mixing function."""
    x = seeds.copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def word_pattern(pieces: list[str]) -> str:
    """Cuts a text into runs of letters and runs of other signs, each with the spaces
    before it, wherever no piece reaches across such a cut. A letter that shares a piece
    with another sign counts as a sign."""
    letter, signs = re.compile(r"[^\W\d_]"), set()
    pairs = {p[i : i + 2] for p in pieces for i in range(len(p) - 1) if " " not in p[i : i + 2]}

    def kind(c: str) -> bool:
        return bool(letter.match(c)) and c not in signs

    while mixed := {c for p in pairs if kind(p[0]) != kind(p[1]) for c in p if kind(c)}:
        signs |= mixed
    own = re.escape("".join(sorted(signs)))
    return rf" *[^\W\d_{own}]+| *(?:(?! )[\W\d_{own}])+| +"


class Sampler:
    """Word lattices as flat arrays. A node is a place after a letter; its incoming edges
    start at ``first[node]``. An edge has the share of its node's weight up to and with
    this edge, the node before it (-1: the word's start) and its piece, or minus the code
    of a letter without one."""

    def __init__(self, vocabulary: Vocabulary):
        names = list(vocabulary.pieces)
        self.byte_ids = vocabulary.byte_ids
        self.sizes = np.array([len(p) for p in names])
        self.ids, self.weights = map(np.array, zip(*vocabulary.pieces.values()))
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, piece in enumerate(names):
            self.finder.add_word(piece, i)
        self.finder.make_automaton()
        self.word = re.compile(word_pattern(names))
        self.forget()

    def forget(self) -> None:
        self.ends: dict[str, int] = {}
        self.first, self.share, self.before, self.piece = array("i"), array("f"), array("i"), array("i")

    def edges(self, words: list[str], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Last letter, size, piece and weight of all pieces in the words, which begin at
        ``starts`` when joined; a letter without a piece gets an edge of its own."""
        joined = "\0".join(words) + "\0"
        last, found = np.fromiter(chain.from_iterable(self.finder.iter(joined)), np.int64).reshape(-1, 2).T
        bare = np.ones(len(joined), bool)
        bare[last[self.sizes[found] == 1]] = bare[starts[1:] - 1] = bare[-1] = False
        bare = np.flatnonzero(bare)
        codes = [ord(joined[i]) for i in bare]
        pieces = np.array([self.byte_ids[c] if c < 128 else -c for c in codes], np.int64)
        return (
            np.concatenate((last, bare)),
            np.concatenate((self.sizes[found], np.ones(len(bare), np.int64))),
            np.concatenate((self.ids[found], pieces)),
            np.concatenate((self.weights[found], np.full(len(bare), UNKNOWN_WEIGHT))),
        )

    def add(self, words: list[str]) -> None:
        """Forward filtering of new words, for all of them together by place in the word."""
        room = np.array([len(w) + 1 for w in words])
        starts = np.cumsum(room) - room
        node, size, piece, weight = self.edges(words, starts)
        place = node - np.repeat(starts, room)[node] + 1
        order = np.lexsort((-size, node, place))
        node, size, piece, weight, place = (x[order] for x in (node, size, piece, weight, place))
        before = np.where(size == place, -1, node - size)
        share, reached = np.empty(len(node)), np.zeros(room.sum() + 1)  # the last stands for a word's start
        cuts = np.flatnonzero(np.diff(place, prepend=0, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            heads = np.flatnonzero(np.diff(node[a:b], prepend=-1))
            sizes = np.diff(heads, append=b - a)
            ways = reached[before[a:b]] + weight[a:b]
            top = np.maximum.reduceat(ways, heads)
            odds = np.exp(ways - np.repeat(top, sizes))
            total, so_far = np.add.reduceat(odds, heads), np.cumsum(odds)
            share[a:b] = (so_far - np.repeat(so_far[heads] - odds[heads], sizes)) / np.repeat(total, sizes)
            share[a + heads + sizes - 1] = 1
            reached[node[a + heads]] = top + np.log(total)
        order = np.argsort(node, kind="stable")
        base, edges = len(self.first), len(self.share)
        held = np.bincount(node, minlength=room.sum())
        self.first.frombytes((edges + np.cumsum(held) - held).astype(np.int32).tobytes())
        self.share.frombytes(share[order].astype(np.float32).tobytes())
        self.before.frombytes(np.where(before < 0, -1, before + base)[order].astype(np.int32).tobytes())
        self.piece.frombytes(piece[order].astype(np.int32).tobytes())
        self.ends.update(zip(words, (base + starts + room - 2).tolist()))

    def encode(self, texts: list[str | None], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids begin and end."""
        if len(self.piece) > EDGES_KEPT:
            self.forget()
        words = [self.word.findall(" " + t) if t else [] for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        words = list(chain.from_iterable(words))
        new = list(set(words) - self.ends.keys())
        for i in range(0, len(new), WORDS_AT_ONCE):
            self.add(new[i : i + WORDS_AT_ONCE])
        at = np.fromiter(map(self.ends.__getitem__, words), np.int64, len(words))
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        seeds = np.repeat(keys.astype(np.uint64), sizes) + (np.arange(len(at)) - first).astype(np.uint64) * GOLDEN
        first, before, piece = (np.array(a, np.int32, copy=False) for a in (self.first, self.before, self.piece))
        share = np.array(self.share, np.float32, copy=False)
        live, steps, taken = np.arange(len(at)), np.zeros(len(at), np.int64), []
        while len(live):
            seeds = seeds + STEP
            edge, drawn = first[at], uniform(seeds).astype(np.float32)
            passed = np.flatnonzero(share[edge] < drawn)
            while len(passed):
                edge[passed] += 1
                passed = passed[share[edge[passed]] < drawn[passed]]
            taken.append((live, piece[edge]))
            steps[live] += 1
            going = (at := before[edge]) >= 0
            live, at, seeds = live[going], at[going], seeds[going]
        last = np.cumsum(steps)
        ids = np.zeros(last[-1] if len(last) else 0, np.int64)
        for n, (word, found) in enumerate(taken, 1):
            ids[last[word] - n] = found
        bounds = np.concatenate(([0], last))[np.concatenate(([0], np.cumsum(sizes)))]
        return self.spell_out(ids, bounds)

    def spell_out(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace letters without a piece by their bytes' pieces."""
        places = np.flatnonzero(ids < 0)
        if not len(places):
            return ids, bounds
        spelled = [[self.byte_ids[b] for b in chr(-i).encode()] for i in ids[places].tolist()]
        room = np.ones(len(ids), np.int64)
        room[places] = [len(s) for s in spelled]
        start = np.concatenate(([0], np.cumsum(room)))
        out = np.repeat(ids, room)
        out[out < 0] = [b for s in spelled for b in s]
        return out, start[bounds]


def encoded(sampler: Sampler, texts: list[str | None], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``Sampler.encode``, for whole texts of together about ``LETTERS_AT_ONCE`` at a time,
    so that memory doesn't grow with the texts of a batch."""
    part = np.cumsum([len(t or "") for t in texts], dtype=np.int64) // LETTERS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    ids, bounds, total = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
    for a, b in pairwise(cuts):
        found, ends = sampler.encode(texts[a:b], keys[a:b])
        ids.append(found.astype(np.int32))
        bounds.append(ends[1:] + total)
        total += len(found)
    return np.concatenate(ids), np.concatenate(bounds)


def decoded(spelled: pa.BinaryArray, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts of all piece ids in a row; text n's ids lie between its bounds."""
    texts = []
    for i in range(0, len(bounds) - 1, TEXTS_AT_ONCE):
        part = bounds[i : i + TEXTS_AT_ONCE + 1]
        letters = spelled.take(pa.array(ids[part[0] : part[-1]]))
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(letters).to_numpy(zero_copy_only=False))))[part - part[0]]
        raw = bytes(letters.buffers()[2] or b"")
        texts += [raw[a + 1 : b].decode() for a, b in pairwise(ends.tolist())]  # encoding puts a space first
    return pa.array(texts, pa.string())


class Coder:
    """A sampler and the spelling of its pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.sampler, self.spelled = Sampler(vocabulary), pa.array(vocabulary.spelled, pa.binary())


def sampled_pieces(text: Column, key: Column, vocabulary: Vocabulary) -> Column:
    """A struct for each text: its piece ids, sampled by the row's key, and whether they
    decode to the text. Both come from one function, as Spark would sample again for a
    second function that reads the pieces."""
    token = uuid4().hex

    @F.arrow_udf("pieces array<int>, lossless boolean")
    def of(texts: pa.Array, keys: pa.Array) -> pa.Array:
        coder = once_per_worker(token, Coder, vocabulary)
        ids, bounds = encoded(coder.sampler, texts.to_pylist(), keys.to_numpy(zero_copy_only=False))
        pieces = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        lossless = pc.equal(decoded(coder.spelled, ids, bounds), pc.fill_null(texts, ""))
        return pa.StructArray.from_arrays([pieces, lossless], ["pieces", "lossless"])

    return of(text, F.xxhash64(key))


def decoded_text(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text that piece ids stand for."""
    spelled = vocabulary.spelled

    @F.arrow_udf("string")
    def of(ids: pa.Array) -> pa.Array:
        bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())))
        return decoded(pa.array(spelled, pa.binary()), ids.flatten().to_numpy(zero_copy_only=False), bounds)

    return of(pieces)


def with_pieces(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """The input with the columns pieces, n_pieces and lossless (whether the pieces decode
    to the text); input columns of these names are replaced."""
    small_arrow_batches(docs.sparkSession)
    found = packed(docs, sampled=sampled_pieces(F.col(text_col), F.col(key_col), Vocabulary.load(model_path)))
    new = {"pieces": F.col("sampled.pieces"), "n_pieces": F.size("sampled.pieces"), "lossless": F.col("sampled.lossless")}
    return found.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in new], *[v.alias(c) for c, v in new.items()])


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment all documents, and check that each decodes to its text."""
    return with_pieces(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
