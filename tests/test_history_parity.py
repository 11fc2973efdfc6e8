"""Snapshot-archive and dashboard jobs agree with the SQL that states their result."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import compare, connect
from tickerpulse.plans import dashboard, history
from tickerpulse.plans import dashboard_sql as d
from tickerpulse.plans import history_sql as h
from tickerpulse.streaming.daily_summary import stream_daily_summary

ROUNDED_2 = {"avg_post_score": 0.0100001, "avg_comment_score": 0.0100001, "avg_overall_score": 0.0100001}

CASES = [
    ("rebuild_history", history.rebuild_history, h.HISTORY_SUMMARY_SQL, ROUNDED_2),
    ("stream_daily_summary", stream_daily_summary, h.HISTORY_SUMMARY_SQL, ROUNDED_2),
    ("replace_day_summary", history.replace_day_summary, h.LATEST_DAY_SUMMARY_SQL, ROUNDED_2),
    ("mention_facts", history.mention_facts, h.LATEST_DAY_MENTION_FACTS_SQL, None),
    ("save_run", history.save_run, h.STORED_RUN_MENTIONS_SQL, None),
    ("ticker_label_counts", history.ticker_label_counts, h.TICKER_LABEL_COUNTS_SQL, None),
    ("forum_breakdown", history.forum_breakdown, h.FORUM_BREAKDOWN_SQL, None),
    ("read_archive", history.read_archive, h.ARCHIVE_FILES_SQL, None),
    ("latest_snapshot", history.latest_snapshot, h.LATEST_SNAPSHOT_SQL, None),
    ("dedupe_run_posts", history.dedupe_run_posts, h.LATEST_COPY_PER_URL_SQL, None),
    ("coerce_scores", history.coerce_scores, h.COERCED_SCORES_SQL, None),
    ("sentiment_over_time", dashboard.sentiment_over_time, d.SENTIMENT_SERIES_SQL, ROUNDED_2),
    ("mentions_over_time", dashboard.mentions_over_time, d.MENTIONS_SERIES_SQL, None),
    ("latest_engagement", dashboard.latest_engagement, d.LATEST_ENGAGEMENT_SQL, ROUNDED_2),
    ("filter_series", dashboard.filter_series, d.FILTERED_SERIES_SQL, {"value": 0.0100001}),
    ("range_engagement", dashboard.range_engagement, d.RANGE_ENGAGEMENT_SQL, {"avg_sentiment": 0.0100001}),
    ("ticker_rollup", dashboard.ticker_rollup, d.TICKER_ROLLUP_SQL, ROUNDED_2),
    ("dense_sentiment", dashboard.dense_sentiment, d.DENSE_SENTIMENT_SQL, {"score": 0.0100001}),
    ("dense_mentions", dashboard.dense_mentions, d.DENSE_MENTIONS_SQL, None),
    ("ticker_history", dashboard.ticker_history, d.TICKER_HISTORY_SQL, ROUNDED_2),
    ("top_by_mentions", dashboard.top_by_mentions, d.TOP_BY_MENTIONS_SQL, None),
    ("top_by_sentiment", dashboard.top_by_sentiment, d.TOP_BY_SENTIMENT_SQL, {"avg": 0.0100001}),
    ("focus_top_tickers", dashboard.focus_top_tickers, d.FOCUSED_SERIES_SQL, {"value": 0.0100001}),
    ("series_domains", dashboard.series_domains, d.SERIES_DOMAINS_SQL, None),
    ("sentiment_change", dashboard.sentiment_change, d.SENTIMENT_CHANGE_SQL, {"avg_overall_score": 0.0100001, "previous_score": 0.0100001, "change": 0.0200001}),
    ("export_views", dashboard.export_views, d.EXPORTED_VIEWS_SQL, ROUNDED_2),
    ("read_exports", dashboard.read_exports, d.EXPORTED_VIEWS_SQL, ROUNDED_2),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_its_sql(spark, folder, name, job, sql, tol):
    root = data_dir(folder)
    compare(job(spark, root), connect(root), sql, tol)
