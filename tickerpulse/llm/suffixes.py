"""Suffix sorting in two stages, to a bounded depth, and matching windows of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

SEED_BYTES = 16
PART_BYTES = 4_000_000
PLACE_BITS = 24


def words_at(data: np.ndarray, size: int) -> np.ndarray:
    """The eight bytes from each of the first ``size`` places on, as big-endian numbers;
    ``data`` must go on for seven bytes more."""
    return np.ndarray((size,), ">u8", data, strides=(1,))


def direct_order(data: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """The places sorted by the ``depth`` bytes from each on; only ties are compared further."""
    words = words_at(data, len(data) - 7)
    order = places[np.argsort(words[places].astype(np.uint64), kind="stable")]
    first = words[order].astype(np.uint64)
    group = np.concatenate(([0], np.cumsum(first[1:] != first[:-1])))
    for at in range(8, depth, 8):
        tied = np.flatnonzero(np.bincount(group, minlength=len(group))[group] > 1)
        if not len(tied):
            break
        mine, key = order[tied], words[order[tied] + at].astype(np.uint64)
        turn = np.lexsort((key, group[tied]))
        order[tied], key = mine[turn], key[turn]
        step = np.zeros(len(order), np.int64)
        step[1:] = group[1:] != group[:-1]
        inner = (key[1:] != key[:-1]) & (group[tied][1:] == group[tied][:-1])
        step[tied[1:][inner]] = 1
        group = np.cumsum(step)
    return order


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The places marked in ``wanted``, sorted by the ``depth`` bytes from each on.

    Suffixes smaller than their successor are sorted directly. Each of the others follows
    its successor, so a scan over the buckets of first bytes in rising order meets the
    successor first and puts the suffix next in its own bucket. ``data`` must go on for
    ``depth + 8`` bytes after the last wanted place.
    """
    size = len(data) - depth - 8
    byte = data[: size + 1].astype(np.int16)
    change = np.flatnonzero(byte[1:] != byte[:-1])
    ahead = change[np.minimum(np.searchsorted(change, np.arange(size)), len(change) - 1)] if len(change) else np.zeros(size, int)
    small = (byte[ahead] < byte[ahead + 1]) | (ahead < np.arange(size))
    small[-1] = True
    # a wanted larger suffix also needs the suffixes up to the next smaller one
    ends = np.flatnonzero(small)
    need = np.zeros(size + 1, np.int32)
    spots = np.flatnonzero(wanted[:size])
    np.add.at(need, spots, 1)
    np.add.at(need, ends[np.searchsorted(ends, spots)] + 1, -1)
    need = np.cumsum(need[:-1]) > 0
    direct = direct_order(data, np.flatnonzero(need & small), depth)
    heads = np.searchsorted(byte[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def induce(found: np.ndarray, own: int) -> np.ndarray:
        """Queue the larger predecessors in their buckets; return those of this bucket."""
        before = found[found > 0] - 1
        before = before[need[before] & ~small[before]]
        first = byte[before]
        turn = np.argsort(first, kind="stable")
        before, first = before[turn], first[turn]
        cuts = np.concatenate(([0], np.flatnonzero(first[1:] != first[:-1]) + 1, [len(first)]))
        same = before[:0]
        for a, b in pairwise(cuts):
            if a < b and first[a] == own:
                same = before[a:b]
            elif a < b:
                waiting[first[a]].append(before[a:b])
        return same

    for own in range(256):
        wave = np.concatenate(waiting[own]) if waiting[own] else direct[:0]
        while len(wave):
            out.append(wave)
            wave = induce(wave, own)
        if heads[own] < heads[own + 1]:
            out.append(direct[heads[own] : heads[own + 1]])
            induce(out[-1], own)
    order = np.concatenate(out) if out else direct
    return order[wanted[order]]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each place in suffix order, the bytes it shares with the one before, up to ``depth``."""
    shared, going = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for at in range(depth):
        if not len(going):
            break
        going = going[data[order[going] + at] == data[order[going - 1] + at]]
        shared[going] = at + 1
    return shared


def parts(texts: list[bytes], window: int, size: int = PART_BYTES) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text number, offset, bytes) in lists of bounded size. A text over the size is cut so
    that each window lies in one part."""
    held, total = [], 0
    for n, text in enumerate(texts):
        for at in range(0, len(text) - window + 1, size):
            held.append((n, at, text[at : at + size + window - 1]))
            total += len(held[-1][2])
            if total >= size:
                yield held
                held, total = [], 0
    if held:
        yield held


def window_runs(part: list[tuple[int, int, bytes]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share their seed: the short string of least hash
    in each window. Equal windows have equal seeds wherever they stand. Returns each run's
    piece of the part, first and last window in the joined bytes, and the seed's hash, and
    the joined bytes."""
    data = np.frombuffer(b"".join(p[2] for p in part) + b"\0" * 8, np.uint8)
    size = len(data) - 8
    word = np.ndarray((size - 7,), "<u8", data, strides=(1,))
    seed = word[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (word[8:] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xD1B54A32D192ED03)
    seed = (seed ^ (seed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    seed ^= seed >> np.uint64(32)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, held, span = (seed & ~low) | np.arange(len(seed), dtype=np.uint64), 1, window - SEED_BYTES + 1
    while 2 * held <= span:
        least, held = np.minimum(least[:-held], least[held:]), 2 * held
    if held < span:
        least = np.minimum(least[: held - span], least[span - held :])
    lengths = np.array([len(p[2]) for p in part])
    ends = np.cumsum(lengths)
    piece = np.repeat(np.arange(len(part)), lengths)[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + window <= ends[piece])
    place = (least[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    return piece[starts[first]], starts[first], starts[last], seed[place[first]].view(np.int64), data
