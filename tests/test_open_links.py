"""Links across the texts of a thread, against the links of the joined text."""

from __future__ import annotations

import random
import re

from tickerpulse.operators import open_links

LINK = re.compile(r"\[([^\]]+)\]\([^)]+\)")


def joined(texts):
    return LINK.sub(r"\1", " ".join(texts))


def random_thread(rng):
    pieces = ["[", "]", "](", "(", ")", "a", "b", " ", "[c](d)", "[]", "()"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 7))) for _ in range(rng.randint(1, 9))]


def test_summaries_give_the_words_of_the_joined_text():
    rng = random.Random(5)
    for _ in range(20_000):
        texts = random_thread(rng)
        closed = [any(")" in t for t in texts[i + 1 :]) for i in range(len(texts))]
        around = open_links.surroundings([open_links.summary(t, c) for t, c in zip(texts, closed)], ["O-", ""])
        got = " ".join(open_links.unlinked(t, c, a) for t, c, a in zip(texts, closed, around))
        assert sorted(re.findall(r"\w+", got)) == sorted(re.findall(r"\w+", joined(texts))), texts


def test_blocks_of_a_thread_know_each_other(spark):
    rng = random.Random(6)
    threads = {i: random_thread(rng) + random_thread(rng) for i in range(150)}
    rows = [(i, None if n == 0 else n // 2, None if n == 0 else n, t) for i, texts in threads.items() for n, t in enumerate(texts)]
    rng.shuffle(rows)
    units = spark.createDataFrame(rows, "post_id long, o1 long, o2 long, text string")
    got = {i: [] for i in threads}
    for r in open_links.without_links(units, block=3).collect():
        got[r["post_id"]] += re.findall(r"\w+", r["text"])
    assert {i: sorted(w) for i, w in got.items()} == {i: sorted(re.findall(r"\w+", joined(t))) for i, t in threads.items()}
