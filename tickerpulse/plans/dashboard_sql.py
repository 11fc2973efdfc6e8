"""Result SQL (DuckDB dialect) for the dashboard jobs of ``plans.dashboard``.

All of them read the history summary ``S`` that the snapshot archive rebuilds (see
``history_sql``), with the default date range 2026-02-01 to 2026-02-28, every ticker
selected and n = 5 for the rankings. The test suite compares them with the Spark jobs.
"""

from __future__ import annotations

from tickerpulse.plans.history_sql import HISTORY

_SERIES = HISTORY.rstrip() + """,
sentiment AS (SELECT date, ticker, avg(avg_overall_score) AS avg_overall_score FROM summary GROUP BY date, ticker),
mentions_s AS (SELECT date, ticker, sum(mention_count) AS mention_count FROM summary GROUP BY date, ticker),
f_sentiment AS (SELECT * FROM sentiment WHERE date IS NULL OR date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'),
f_mentions AS (SELECT * FROM mentions_s WHERE date IS NULL OR date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'),
top_mentions AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, ticker) AS INTEGER) AS rank, ticker, total FROM (
    SELECT ticker, CAST(sum(mention_count) AS BIGINT) AS total FROM mentions_s GROUP BY ticker)
  ORDER BY total DESC, ticker LIMIT 5
),
date_axis AS (SELECT DISTINCT date FROM sentiment WHERE date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28')
"""

SENTIMENT_SERIES_SQL = _SERIES + "SELECT date, ticker, avg_overall_score FROM sentiment"

MENTIONS_SERIES_SQL = _SERIES + "SELECT date, ticker, CAST(mention_count AS BIGINT) AS mention_count FROM mentions_s"

LATEST_ENGAGEMENT_SQL = _SERIES + """
SELECT ticker, avg_overall_score, total_comments, mention_count FROM summary
WHERE date = (SELECT max(date) FROM summary)"""

FILTERED_SERIES_SQL = _SERIES + """
SELECT 'sentiment' AS series, date, ticker, CAST(avg_overall_score AS DOUBLE) AS value FROM f_sentiment
UNION ALL
SELECT 'mentions', date, ticker, CAST(mention_count AS DOUBLE) FROM f_mentions"""

RANGE_ENGAGEMENT_SQL = _SERIES + """
SELECT ticker, CAST(coalesce(m.mentions, 0) AS BIGINT) AS mentions, s.avg_sentiment
FROM (SELECT ticker, sum(mention_count) AS mentions FROM f_mentions GROUP BY ticker) m
FULL OUTER JOIN (SELECT ticker, avg(avg_overall_score) AS avg_sentiment FROM f_sentiment GROUP BY ticker) s
USING (ticker)"""

TICKER_ROLLUP_SQL = _SERIES + """
SELECT ticker, CAST(coalesce(m.mention_count, 0) AS BIGINT) AS mention_count, s.avg_overall_score
FROM (SELECT ticker, sum(coalesce(mention_count, 0)) AS mention_count FROM f_mentions GROUP BY ticker) m
FULL OUTER JOIN (SELECT ticker, avg(avg_overall_score) AS avg_overall_score FROM f_sentiment GROUP BY ticker) s
USING (ticker)"""

DENSE_SENTIMENT_SQL = _SERIES + """
SELECT t.ticker, d.date, s.avg_overall_score AS score
FROM (SELECT DISTINCT ticker FROM f_sentiment) t CROSS JOIN date_axis d
LEFT JOIN f_sentiment s ON s.ticker = t.ticker AND s.date = d.date"""

DENSE_MENTIONS_SQL = _SERIES + """
SELECT t.ticker, d.date, CAST(coalesce(m.mention_count, 0) AS BIGINT) AS mention_count
FROM (SELECT DISTINCT ticker FROM f_mentions) t CROSS JOIN date_axis d
LEFT JOIN f_mentions m ON m.ticker = t.ticker AND m.date = d.date"""

TICKER_HISTORY_SQL = _SERIES + """
, chosen AS (
  SELECT ticker FROM (SELECT ticker, sum(mention_count) AS t FROM summary GROUP BY ticker)
  ORDER BY t DESC, ticker LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank, date, ticker, mention_count, total_comments,
       avg_post_score, avg_comment_score, avg_overall_score, sentiment_positive, sentiment_negative, sentiment_neutral
FROM summary WHERE ticker = (SELECT ticker FROM chosen)
ORDER BY date DESC LIMIT 30"""

TOP_BY_MENTIONS_SQL = _SERIES + "SELECT rank, ticker, total FROM top_mentions"

TOP_BY_SENTIMENT_SQL = _SERIES + """
SELECT CAST(row_number() OVER (ORDER BY avg DESC, ticker) AS INTEGER) AS rank, ticker, avg FROM (
  SELECT ticker, avg(coalesce(avg_overall_score, 0.0)) AS avg FROM sentiment GROUP BY ticker)
ORDER BY avg DESC, ticker LIMIT 5"""

FOCUSED_SERIES_SQL = _SERIES + """
SELECT 'sentiment' AS series, date, ticker, CAST(avg_overall_score AS DOUBLE) AS value FROM sentiment
WHERE ticker IN (SELECT ticker FROM top_mentions)
UNION ALL
SELECT 'mentions', date, ticker, CAST(mention_count AS DOUBLE) FROM mentions_s
WHERE ticker IN (SELECT ticker FROM top_mentions)"""

SERIES_DOMAINS_SQL = _SERIES + """
SELECT 'date' AS kind, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS idx, value FROM (
  SELECT DISTINCT strftime(date, '%Y-%m-%d') AS value FROM sentiment WHERE date IS NOT NULL)
UNION ALL
SELECT 'ticker', CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER), value FROM (
  SELECT ticker AS value FROM sentiment UNION SELECT ticker FROM mentions_s)"""

EXPORTED_VIEWS_SQL = _SERIES + """
SELECT 'sentiment_over_time' AS view, date, ticker, avg_overall_score, CAST(NULL AS BIGINT) AS mention_count,
       CAST(NULL AS BIGINT) AS total_comments FROM sentiment
UNION ALL
SELECT 'mentions_over_time', date, ticker, NULL, CAST(mention_count AS BIGINT), NULL FROM mentions_s
UNION ALL
SELECT 'engagement_by_ticker', NULL, ticker, avg_overall_score, mention_count, total_comments FROM summary
WHERE date = (SELECT max(date) FROM summary)"""

SENTIMENT_CHANGE_SQL = _SERIES + """
SELECT ticker, date, avg_overall_score,
       lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous_date,
       lag(avg_overall_score) OVER (PARTITION BY ticker ORDER BY date) AS previous_score,
       avg_overall_score - lag(avg_overall_score) OVER (PARTITION BY ticker ORDER BY date) AS change
FROM summary"""
