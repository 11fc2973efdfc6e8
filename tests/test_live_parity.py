"""Live-feed jobs agree with the SQL that states their result on the tiny and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import compare, connect
from tickerpulse.plans import live, daily
from tickerpulse.plans import live_sql as q

# Rounded means may differ in the last digit on exact rounding ties.
ROUNDED_2 = {"avg_post_score": 0.0100001, "avg_comment_score": 0.0100001, "avg_overall_score": 0.0100001}
ROUNDED_1 = {c: 0.1000001 for c in ("post_score_mean", "comment_score_mean", "overall_score_mean")}
WORD = {"word_score": 0.1000001, "post_word_score": 0.1000001}

CASES = [
    ("normalize_posts", live.normalize_posts, q.NORMALIZED_POSTS_SQL, None),
    ("select_forums", live.select_forums, q.SELECTED_FORUM_POSTS_SQL, None),
    ("recent_posts", live.recent_posts, q.RECENT_POSTS_SQL, None),
    ("clean_comments", live.clean_comments, q.KEPT_COMMENTS_SQL, None),
    ("read_feed", daily.read_feed, q.CURRENT_COMMENTS_SQL, None),
    ("ingest_feed", daily.ingest_feed, q.INGESTED_POSTS_SQL, None),
    ("assemble_threads", live.assemble_threads, q.ASSEMBLED_THREADS_SQL, None),
    ("top_posts_per_forum", live.top_posts_per_forum, q.TOP_POSTS_PER_FORUM_SQL, None),
    ("run_totals", live.run_totals, q.RUN_TOTALS_SQL, None),
    ("top_posts_by_comments", live.top_posts_by_comments, q.TOP_POSTS_BY_COMMENTS_SQL, None),
    ("text_units", live.text_units, q.TEXT_UNITS_SQL, None),
    ("thread_text", live.thread_text, q.THREAD_TEXT_SQL, None),
    ("ticker_universe", live.ticker_universe, q.TICKER_UNIVERSE_SQL, None),
    ("symbol_candidates", live.symbol_candidates, q.SYMBOL_CANDIDATES_SQL, None),
    ("symbol_mentions", live.symbol_mentions, q.SYMBOL_MENTIONS_SQL, None),
    ("alias_mentions", live.alias_mentions, q.ALIAS_MENTIONS_SQL, None),
    ("extract_tickers", live.extract_tickers, q.EXTRACTED_TICKERS_SQL, None),
    ("thread_tickers", live.thread_tickers, q.THREAD_TICKERS_SQL, None),
    ("explode_mentions", live.explode_mentions, q.EXPLODED_MENTIONS_SQL, None),
    ("posts_with_mentions", live.posts_with_mentions, q.POSTS_WITH_MENTIONS_SQL, None),
    ("top_tickers_in_run", live.top_tickers_in_run, q.TOP_TICKERS_IN_RUN_SQL, None),
    ("merge_lexicon", live.merge_lexicon, q.MERGED_LEXICON_SQL, None),
    ("word_score", live.word_score, q.WORD_SCORES_SQL, WORD),
    ("rule_valence", live.rule_valence, q.RULE_VALENCE_SQL, None),
    ("blend_score", live.blend_score, q.BLEND_SCORES_SQL, {"blend": 0.0006001}),
    ("comment_rollup", live.comment_rollup, q.COMMENT_ROLLUP_SQL, {"comment_mean": 0.0006001, "comment_word_scores": 0.030001}),
    ("overall_score", live.overall_score, q.OVERALL_SCORES_SQL, {"overall": 0.0006001}),
    ("label_sentiment", live.label_sentiment, q.LABELED_SENTIMENT_SQL, None),
    ("score_threads", live.score_threads, q.THREAD_SCORES_SQL, WORD),
    ("annotate_predictions", live.annotate_predictions, q.PREDICTION_SUMMARY_SQL, WORD),
    ("sentiment_distribution", live.sentiment_distribution, q.SENTIMENT_DISTRIBUTION_SQL, None),
    ("score_averages", live.score_averages, q.SCORE_AVERAGES_SQL, {**WORD, "post_score": 0.1000001, "comment_score": 0.1000001, "overall_score": 0.1000001}),
    ("daily_ticker_summary", live.daily_ticker_summary, q.DAILY_TICKER_SUMMARY_SQL, ROUNDED_2),
    ("company_summary", live.company_summary, q.COMPANY_SUMMARY_SQL, ROUNDED_1),
    ("top_companies", live.top_companies, q.TOP_COMPANIES_SQL, ROUNDED_1),
    ("forum_daily_sentiment", live.forum_daily_sentiment, q.FORUM_DAILY_SENTIMENT_SQL, ROUNDED_2),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_its_sql(spark, folder, name, job, sql, tol):
    from tests.conftest import data_dir

    root = data_dir(folder)
    compare(job(spark, root), connect(root), sql, tol)
