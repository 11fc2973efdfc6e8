"""Jobs without a SQL statement of their result, checked against plain Python."""

from __future__ import annotations

import math

import pytest

from tests import brute
from tests.conftest import data_dir
from tickerpulse.plans import history
from tickerpulse.streaming.mention_counts import stream_mention_counts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_mention_counts_matches_row_by_row_definition(spark, folder):
    root = data_dir(folder)
    got = {(r.day, r.ticker, r.mention_count) for r in stream_mention_counts(spark, root).collect()}
    assert got == brute.stream_mention_counts(root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_decoded_lists_match_python_literals(spark, folder):
    root = data_dir(folder)
    rows = history.decode_list_columns(spark, root).collect()
    source = brute.read(root, "snapshot_threads")
    want = {}
    for rec in source.itertuples():
        comments, f1 = brute.decode_list(rec.comments)
        tickers, f2 = brute.decode_list(rec.mentioned_tickers)
        scores, f3 = brute.decode_list(rec.comment_word_scores)
        scores = [float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None for x in scores]
        scores = [None if x is not None and (math.isnan(x) or math.isinf(x)) else x for x in scores]
        key = (rec.source_file, rec.url, tuple(comments), tuple(str(t) for t in tickers))
        want.setdefault(key, []).append((tuple(scores), f1 or f2 or f3))
    got = {}
    for r in rows:
        key = (r.source_file, r.url, tuple(r.comments), tuple(r.mentioned_tickers))
        got.setdefault(key, []).append((tuple(r.comment_word_scores), r.fallback))
    assert set(got) == set(want)
    for k in want:
        assert sorted(got[k], key=repr) == sorted(want[k], key=repr), k
