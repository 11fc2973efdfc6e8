"""Corpus operators on small made-up rows, against brute force, round trips and held-out rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerpulse.llm import decontamination, exact_dedup, language_id, personal_data, quality, simhash_dedup, substring_dedup, url_filter, warc
from tickerpulse.llm.piece_sampling import Vocabulary, decoded_text, with_pieces
from tickerpulse.llm.suffixes import suffix_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id long, row string, hash string"


def made(spark, texts, first=0):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", 0, 7, "x", "y") for i, t in enumerate(texts, first)], SCHEMA)


def odd_rows(spark):
    """Null, empty, blank, very long and repeated texts, null ids and a repeated row."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    docs = made(spark, [None, "", "  \n", long, long, "a plain text about stones", "A plain text about STONES"])
    return docs.union(docs.filter("doc_id = 5")).union(spark.createDataFrame([(None, "lost id", None, None, None, None, None, None)], SCHEMA))


REPORTS = {
    "quality": quality.quality_scores,
    "language": language_id.language_report,
    "passages": substring_dedup.without_repeats,
    "personal": personal_data.personal_data_report,
    "copies": exact_dedup.duplicate_report,
    "near": simhash_dedup.near_duplicate_report,
    "pieces": with_pieces,
}


@pytest.mark.parametrize("name", REPORTS)
def test_odd_rows_and_empty_tables_have_a_row_each(spark, name):
    docs = odd_rows(spark)
    assert REPORTS[name](docs).count() == docs.count()
    assert REPORTS[name](docs.limit(0)).count() == 0


@pytest.mark.parametrize("keep", [exact_dedup.without_copies, simhash_dedup.without_near_copies, language_id.with_language])
def test_filters_return_rows_unchanged(spark, keep):
    docs = odd_rows(spark)
    rows = {tuple(r) for r in docs.collect()}
    got = keep(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} <= rows


def test_exact_copies_keep_the_largest_id_once(spark):
    got = exact_dedup.duplicate_report(odd_rows(spark)).collect()
    stones = [r for r in got if r["doc_id"] in (5, 6)]
    assert [(r["keep_id"], r["group_size"]) for r in stones] == [(6, 3)] * 3
    assert [r["doc_id"] for r in stones if r["kept"]] == [6]
    assert {r["keep_id"] for r in got if r["doc_id"] in (0, 1)} == {1}


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda c: F.length(c).cast("long"), lambda c: F.lit(3).cast("long")])
def test_copies_equal_a_plain_search_when_hashes_collide(spark, hashed):
    rng = random.Random(9)
    texts = [rng.choice(["", None, "Same text", "same TEXT", "É", "é", "other", *"abcdef"]) for _ in range(150)]
    docs = made(spark, texts).union(made(spark, ["same text"] * 2, 149))
    texts += ["same text"] * 2
    lowered = [(i if i < 150 else i - 1, "".join(c.lower() if c.isascii() else c for c in t or "")) for i, t in enumerate(texts)]
    want = sorted((i, max(j for j, u in lowered if u == t), sum(u == t for _, u in lowered)) for i, t in lowered)
    got = exact_dedup.duplicate_report(docs, hashed=hashed, capacity=20, bits=4).collect()
    assert sorted(tuple(r)[:3] for r in got) == want
    assert sum(r["kept"] for r in got) == len({t for _, t in lowered})


def test_overfull_buckets_split(spark):
    entries = spark.range(1000).selectExpr("id * 7 as hash")
    places = [r["place"] for r in exact_dedup.bucket_directory(entries, capacity=100, bits=6).collect()]
    assert len(places) == 64 and {p["depth"] for p in places} == {4}


def fingerprint_by_hand(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for text in (None, "", "one", "Four small words here", "ÀB cd " * 9 + "x\ty\x0bz"):
        assert simhash_dedup.fingerprint_of(text) % 2**64 == fingerprint_by_hand(text)


@pytest.mark.parametrize("chunk", [3, 20_000])
def test_near_groups_equal_all_pairs_search(spark, chunk):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        value = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        prints.append(value)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash_dedup.links(spark.createDataFrame([(p,) for p in set(signed)], "print long"), chunk=chunk)
    got = {}
    for a, b in links.collect():
        got.setdefault(a, set()).add(b)
        got.setdefault(b, set()).add(a)
    want = {a: {b for b in signed if a != b and ((a ^ b) % 2**64).bit_count() <= 4} for a in signed}

    def reach(graph, start):
        seen, queue = {start}, [start]
        while queue:
            new = graph.get(queue.pop(), set()) - seen
            seen |= new
            queue += new
        return seen

    assert all(reach(got, p) == reach(want, p) for p in signed)


def test_unseen_documents_get_their_language(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    rows = language_id.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert len(rows) > 20 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95


def test_texts_stay_when_no_language_can_be_learned(spark):
    docs = made(spark, ["plain words", None, "12 34 !", "слова"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in language_id.with_language(docs).collect()) == [0, 3]


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_items_are_found_within_their_budget(spark):
    rng = random.Random(3)
    letters = "abcde "
    item = "".join(rng.choice(letters) for _ in range(120))
    matcher = decontamination.Matcher([(1, item), (2, None), (3, "")])
    plain = matcher.items[0].text
    for edits in range(0, 14):
        changed = list(plain)
        for place in rng.sample(range(len(changed)), edits):
            changed[place] = rng.choice("xyz")
        text = decontamination.plain("some words before " + "".join(changed) + " and after")
        far = edit_distance_within(plain, text)
        assert matcher.find(text) == ([(1, far)] if far <= matcher.items[0].budget else [])
    docs = made(spark, ["first " + item.upper(), None, "nothing"])
    bench = spark.createDataFrame([(1, item), (2, "other words")], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.contamination_report(docs, bench, letters=50).collect()] == [0]
    assert decontamination.without_benchmarks(docs, bench, letters=50).count() == 2
    assert decontamination.without_benchmarks(docs, bench.limit(0)).count() == 3


def test_suffix_order_is_the_sorted_order():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 4):
        data = np.concatenate([rng.integers(97, 97 + letters, 300), np.full(40, 255)]).astype(np.uint8)
        wanted = np.zeros(len(data), bool)
        wanted[rng.integers(0, 280, 150)] = True
        raw = data.tobytes()
        got = [raw[i : i + 20] for i in suffix_order(data, wanted, 20)]
        assert got == sorted(raw[i : i + 20] for i in np.flatnonzero(wanted))


@pytest.mark.parametrize("crowd", [3, 20_000])
def test_repeated_passages_go_from_later_documents(spark, crowd):
    rng = random.Random(8)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (49, 50, 70, 200)]
    texts = ["".join(rng.choice([*passages, str(rng.random()), "aaaa" * 20]) for _ in range(6)) for _ in range(40)]
    docs = made(spark, [*texts, None, "short"])
    got = {r["doc_id"]: r for r in substring_dedup.without_repeats(docs, group_bytes=3000, crowd=crowd).collect()}
    seen = {}
    for i, text in enumerate([*texts, "", "short"]):
        raw = text.encode()
        windows = [raw[p : p + 50] for p in range(len(raw) - 49)]
        gone = {q for p, w in enumerate(windows) if seen.get(w, i) < i for q in range(p, p + 50)}
        assert bytes(got[i]["kept"]) == bytes(b for p, b in enumerate(raw) if p not in gone)
        assert got[i]["n_removed"] == len(gone) and got[i]["n_spans"] == sum(p - 1 not in gone for p in gone)
        for w in windows:
            seen.setdefault(w, i)


@pytest.mark.parametrize("crowd", [1, 20_000])
def test_rows_that_share_an_id_lose_only_their_own_repeats(spark, crowd):
    rng = random.Random(6)
    line, one, other = ("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (60, 200, 200))
    docs = made(spark, [line]).union(made(spark, [line + one], 7)).union(made(spark, [other], 7)).union(made(spark, [other + line], 7))
    left = [bytes(r["kept"]).decode() for r in substring_dedup.without_repeats(docs, crowd=crowd).collect()]
    assert sorted(left) == sorted([line, one, other, other])


def test_a_passage_in_every_document_spreads_over_tasks(spark, monkeypatch):
    rng = random.Random(4)
    line = "".join(rng.choice("abcdefgh ") for _ in range(60))
    docs = made(spark, [f"{rng.getrandbits(200):x}{line}{rng.getrandbits(200):x}" for _ in range(2000)])
    seen = []
    find = substring_dedup.repeated_ranges
    monkeypatch.setattr(substring_dedup, "CROWD", 100, raising=False)
    monkeypatch.setattr(substring_dedup, "repeated_ranges", lambda windows, *rest: seen.append(windows) or find(windows, *rest))
    left = substring_dedup.without_repeats(docs)
    assert left.filter("n_removed >= 60").count() == 1999
    strings = seen[0].filter("bucket >= 0").selectExpr("bucket", "aggregate(sizes, 0L, (a, b) -> a + b) as n").groupBy("bucket").sum("n")
    sizes = [r[1] for r in strings.collect()]
    assert len(sizes) == 13 and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_known_personal_data_and_context(spark):
    # Made-up addresses, numbers and account names.
    texts = ["a@b.co_c@d.org, 1.2.3.4.5.6.7.8 999.1.1.1 é +1 (663) 555-4510, 4539 1488 0343 6467!"]
    texts += [f"write to mail box user{i}@example.org now" for i in range(40)] + ["write to mail box agent77 now", "room 12"]
    got = {r["doc_id"]: r for r in personal_data.personal_data_report(made(spark, texts)).collect()}
    first = "email:0:6,email:6:14,ip:16:23,ip:24:31,card:63:82,phone:44:61"
    assert [got[0][f"n_{k}"] for k in personal_data.KNOWN] == [2, 2, 1, 1]
    assert got[0]["base_sha256"] == hashlib.sha256(first.encode()).hexdigest()
    assert got[41]["spans"] == "id:18:25" and got[42]["spans"] == ""


def test_each_form_is_searched_once_in_a_text(spark):
    plan = personal_data.located(made(spark, ["a"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == len(personal_data.KINDS)
    assert "split(text" not in plan


def test_known_forms_equal_a_search_from_letter_to_letter(spark):
    # Made-up scraps of addresses and numbers, in any order.
    scraps = ["a", "Z_", "x@y.org", "@", ".", "1", "12", "1.2.3.4", "300.1.1.1", "+", "+1 555", "(", "-", " ", " ", "\n", "4539 1488 0343 6467", "é", "\U0001f600", "%", "0000"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(scraps, k=draw.randint(0, 40))) for _ in range(3000)] + [None, ""]
    digits, local = "[0-9]", "[A-Za-z0-9._%+-]"
    # the signs of a run, which a match takes from its start, and the match
    forms = {
        0: (local, local + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        1: (digits, r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        2: ("(?!)", r"[0-9](?:[ -]?[0-9])++"),
        3: ("(?!)", r"\+[0-9][ ().0-9-]+[0-9]"),
        4: (r"\S", r"[^\s0-9]*+[0-9]\S*+"),
    }

    def valid(kind, found):
        number = [int(c) for c in found if c in "0123456789"]
        if kind == 1:
            return all(int(part) <= 255 for part in found.split("."))
        if kind == 2:
            return 16 <= len(number) <= 19 and sum(n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(reversed(number))) % 10 == 0
        return kind != 3 or 8 <= len(number) <= 15

    expected = set()
    for doc_id, text in enumerate(texts):
        for kind, (run, form) in forms.items():
            end = 0
            for at in range(len(text or "")):
                starts = at == end or at > end and not re.match(run, text[at - 1], re.ASCII)
                if starts and (match := re.compile(form, re.ASCII).match(text, at)):
                    end = match.end()
                    if valid(kind, match[0]):
                        expected.add((doc_id, kind, at, end, match[0]))
    got = personal_data.located(made(spark, texts)).filter("kind is not null").select("doc_id", "kind", "start", "end", "found").collect()
    assert {kind for _, kind, *_ in expected} == set(forms)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_secrets_are_found_by_their_context(spark):
    # Made-up keys.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]
    texts = [f'{w} the token = "{k}"!' for w, k in zip("abcdefghijkl", keys)] + ["its token = 'k77x'", "build 12 of 300", f"commit {keys[0]}"]
    got = {r["doc_id"]: r for r in personal_data.personal_data_report(made(spark, texts)).collect()}
    assert {got[i]["spans"] for i in range(12)} == {"id:15:55"}
    assert [got[i]["spans"] for i in (12, 13, 14)] == ["id:13:17", "", ""]
    assert got[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_context_at_the_start_of_a_text_and_in_a_list(spark):
    # Made-up addresses and account names.
    texts = [f"mailbox user{i}@example.org other{i}@example.org" for i in range(40)] + ["mailbox agent77", "mailbox user50@example.org agent78"]
    got = {r["doc_id"]: r["spans"] for r in personal_data.personal_data_report(made(spark, texts)).collect()}
    assert got[40] == "id:8:15" and got[41] == "email:8:26,id:27:34"


def test_url_rules_and_trees(spark):
    urls = ["http://A.example.org/en/12?x", "https://example.org/es/1", "ftp://x.com/de/", "http://y.com/fr/a#b", "http://notorg/en", None, "no scheme", "http://z.net"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judged_urls(pages).collect()}
    assert [got[i]["rule"] for i in range(8)] == ["example.org/en/1", "example.org/es/", "com/de/", "com/fr/", None, None, None, None]
    assert [got[i]["verdict"] for i in range(4)] == ["block", "block", "block", "allow"]
    assert (got[0]["host"], got[0]["path"], got[6]["host"], got[7]["path"]) == ("a.example.org", "/en/12", "", "")
    assert url_filter.judged_urls(pages.filter("page_id > 4")).filter("verdict = 'allow'").count() == 3


def test_archives_read_back(spark, tmp_path):
    pages = [(3, "http://a/ é\n", "same"), (1, None, "same"), (2, "http://b", None), (5, "http://c", "x" * 17_000_000), (None, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{tmp_path}/out")
    got = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/out").collect()}
    assert len(got) == 5 and all(r["digest_ok"] for r in got.values())
    assert {k: r["refers_to"] for k, r in got.items()} == {"1": None, "3": "1", None: "1", "2": None, "5": None}
    assert bytes(got["5"]["payload"]) == b"x" * 17_000_000 and got["3"]["payload_bytes"] == 4 and got["3"]["payload"] is None
    warc.write_archives(table.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_archives_are_plain_gzip_and_read_by_many_tasks(spark, tmp_path):
    table = spark.range(3000).selectExpr("id as page_id", "'http://a' as url", "repeat(sha2(string(id div 2), 512), 20) as html")
    warc.write_archives(table.repartition(4), f"{tmp_path}/out", file_records=100)
    files = list((tmp_path / "out").glob("part-*"))
    assert len(files) >= 30
    heads = b"".join(gzip.decompress(f.read_bytes()) for f in files).count(b"WARC/1.1\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        got = warc.read_archives(spark, f"{tmp_path}/out")
        rows = [(r["t"], r["record_type"], r["refers_to"]) for r in got.withColumn("t", F.spark_partition_id()).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert heads == len(rows) == 3000 and len({t for t, *_ in rows}) >= 10
    assert sum(kind == "revisit" for _, kind, _ in rows) == 1500


def test_pieces_decode_to_the_text_and_repeat(spark):
    texts = ["Plain words.", " two  spaces ", "tab\tline\n\n", "▁mark 漢字 😀 m²", "\x00 zero", "", None]
    docs = made(spark, texts)
    first = {r["doc_id"]: r for r in with_pieces(docs).collect()}
    again = {r["doc_id"]: r for r in with_pieces(docs.repartition(5)).collect()}
    assert all(r["lossless"] for r in first.values())
    assert all(first[i]["pieces"] == again[i]["pieces"] for i in first)
    back = with_pieces(docs).select("doc_id", decoded_text(F.col("pieces"), Vocabulary.load()).alias("t")).collect()
    assert {r["doc_id"]: r["t"] for r in back} == {i: t or "" for i, t in enumerate(texts)}
    many = with_pieces(made(spark, ["international"] * 200)).select("pieces").distinct().count()
    assert many > 1


def test_samples_follow_the_weights():
    from tickerpulse.llm.piece_sampling import Sampler

    letters = {" ": (0, 0.0), "a": (1, 0.0), "aa": (2, float(np.log(3.0)))}
    ids, bounds = Sampler(Vocabulary(letters, [0] * 256, [])).encode(["aa"] * 20_000, np.arange(20_000))
    assert abs(np.mean(np.diff(bounds) == 2) - 0.75) < 0.02


def test_quality_tells_noise_from_prose(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet")).select("doc_id", "quality")
    rows = quality.quality_scores(docs).select("doc_id", "keep").join(labels, "doc_id").collect()
    assert np.mean([r["keep"] == bool(r["quality"]) for r in rows]) > 0.9
