"""Samples for fitting, rare languages, letters and short benchmark items."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.test_corpus import made
from tickerpulse.llm import decontamination, language_id, url_filter
from tickerpulse.llm.rows import drawn


def test_small_shares_still_draw_rows(spark):
    rows = spark.range(20_000_000)
    assert 1 <= rows.filter(drawn(2e-7, "id")).count() <= 15
    assert rows.limit(1000).filter(drawn(1.0, "id")).count() == 1000


def test_a_rare_language_keeps_its_words(spark):
    common = made(spark, [" ".join(f"common{chr(97 + i % 26)}{chr(97 + j)}" for j in range(20)) for i in range(300)])
    rare = made(spark, ["selten wort hier", "selten wort dort"] * 3, 1000).withColumn("lang", F.lit("de"))
    model = language_id.fit(common.union(rare), rows=100, words=20)
    assert model.languages == ["de", "en"] and {"selten", "wort"} <= set(model.words)
    assert len(model.words) <= 20


def test_number_signs_are_no_letters(spark):
    docs = made(spark, ["plain words here"] * 8 + ["12 ½ ²", "m²"])
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.language_report(docs).collect()}
    assert (got[8], got[9]) == ("und", "en")


def test_short_items_match_whole_words_only():
    matcher = decontamination.Matcher([(1, "art"), (2, "Party!")])
    assert matcher.find("party time") == [(2, 0)]
    assert matcher.find("the art, of") == [(1, 0)]


def test_trees_judge_urls_that_no_rule_fits(spark):
    blocked = [f"http://a{i}.com/de/{i * 7919}?id={i * 104729}&s={i}" for i in range(150)]
    allowed = [f"http://site.org/guide/stone{chr(97 + i % 26)}" for i in range(150)]
    open_cases = ["http://other.net/x/9214417?id=71288812&s=33", "http://plain.net/guide/stones"]
    urls = [*blocked, *allowed, *open_cases]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judged_urls(pages).collect()}
    assert [got[300 + i]["verdict"] for i in range(2)] == ["block", "allow"]
    assert got[300]["rule"] is None and got[300]["block_score"] > 0.5 > got[301]["block_score"]
