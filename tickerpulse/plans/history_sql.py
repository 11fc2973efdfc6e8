"""Result SQL (DuckDB dialect) for the snapshot-archive jobs of ``plans.history``.

Each constant states, over ``snapshot_threads`` registered as a view, what one job
returns. The test suite compares them with the Spark jobs. Ticker lists here are decoded
with a pattern that covers list literals of plain quoted strings, which is what stored
ticker lists hold; the general decoder is tested against Python's own literal parser.
"""

from __future__ import annotations

_WS = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# A quoted string without escapes, as it appears inside a SQL literal (quotes doubled).
_STR = "''[^''\\\\]*''|" + '"[^"\\\\]*"'


def _num(col: str) -> str:
    t = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN CAST({t} AS DOUBLE) END"


def _int(col: str) -> str:
    t = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN CAST({t} AS BIGINT) END"


_TICKERS = (
    "CASE WHEN mentioned_tickers IS NULL OR mentioned_tickers IN ('', '[]') THEN []"
    f" WHEN regexp_full_match(mentioned_tickers, '\\[\\s*({_STR})(\\s*,\\s*({_STR}))*\\s*\\]')"
    f" THEN list_transform(regexp_extract_all(mentioned_tickers, '{_STR}'), lambda x: x[2:-2])"
    " ELSE [mentioned_tickers] END"
)

_FILE_DATE = (
    "CASE WHEN starts_with(source_file, 'forum_analysis_complete_') AND ends_with(source_file, '.csv')"
    " AND regexp_full_match(split_part(source_file, '_', 4), '[0-9]{8}')"
    " THEN CAST(try_strptime(split_part(source_file, '_', 4), '%Y%m%d') AS DATE) END"
)

_STAMP = r"forum_analysis_complete_([0-9]{8})_([0-9]{4})\.csv"

MENTIONS = f"""
rows AS (SELECT *, {_FILE_DATE} AS date, row_number() OVER () AS table_pos FROM snapshot_threads),
usable AS (SELECT * FROM rows WHERE date IS NOT NULL),
mentions AS (
  SELECT date, source_file, url, unnest(tickers) AS ticker, forum, post_sentiment, comment_sentiment,
         overall_sentiment, {_num('post_score')} AS post_score, {_num('comment_score')} AS comment_score,
         {_num('overall_score')} AS overall_score, {_int('num_comments_analyzed')} AS num_comments_analyzed
  FROM (SELECT *, {_TICKERS} AS tickers FROM usable)
)"""

SUMMARY = """
breakdowns AS (
  SELECT date, ticker, map_from_entries(list(struct_pack(k := forum, v := n) ORDER BY n DESC, forum)) AS breakdown
  FROM (SELECT date, ticker, forum, count(*) AS n FROM mentions WHERE forum IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
summary AS (
  SELECT m.date, m.ticker, count(*) AS mention_count, count(*) AS total_posts,
         coalesce(sum(num_comments_analyzed), 0) AS total_comments,
         CASE WHEN count(post_score) > 0 THEN floor((2 * sum(CAST(round(post_score * 1000000) AS BIGINT)) + count(post_score) * 10000) / (2 * count(post_score) * 10000)) / 100.0 END AS avg_post_score, CASE WHEN count(comment_score) > 0 THEN floor((2 * sum(CAST(round(comment_score * 1000000) AS BIGINT)) + count(comment_score) * 10000) / (2 * count(comment_score) * 10000)) / 100.0 END AS avg_comment_score,
         CASE WHEN count(overall_score) > 0 THEN floor((2 * sum(CAST(round(overall_score * 1000000) AS BIGINT)) + count(overall_score) * 10000) / (2 * count(overall_score) * 10000)) / 100.0 END AS avg_overall_score,
         count(*) FILTER (WHERE overall_sentiment = 'positive') AS sentiment_positive,
         count(*) FILTER (WHERE overall_sentiment = 'negative') AS sentiment_negative,
         count(*) FILTER (WHERE overall_sentiment = 'neutral') AS sentiment_neutral,
         coalesce(any_value(b.breakdown), CAST(MAP() AS MAP(VARCHAR, BIGINT))) AS forum_breakdown
  FROM mentions m LEFT JOIN breakdowns b USING (date, ticker)
  GROUP BY m.date, m.ticker
)"""

HISTORY = "WITH " + MENTIONS + "," + SUMMARY + "\n"

HISTORY_SUMMARY_SQL = HISTORY + "SELECT * FROM summary"

LATEST_DAY_SUMMARY_SQL = HISTORY + "SELECT * FROM summary WHERE date = (SELECT max(date) FROM usable)"

LATEST_DAY_MENTION_FACTS_SQL = HISTORY + """
SELECT date, source_file, url, ticker, forum, post_sentiment, comment_sentiment, overall_sentiment,
       post_score, comment_score, overall_score, num_comments_analyzed
FROM mentions WHERE date = (SELECT max(date) FROM usable)"""

STORED_RUN_MENTIONS_SQL = HISTORY + """
SELECT date, source_file AS run_id, row_number, ticker FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY table_pos) AS row_number FROM usable
) r, unnest(""" + _TICKERS.replace("mentioned_tickers", "r.mentioned_tickers") + """) AS t(ticker)"""

TICKER_LABEL_COUNTS_SQL = HISTORY + """
SELECT date, ticker,
       count(*) FILTER (WHERE overall_sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE overall_sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE overall_sentiment = 'neutral') AS neutral
FROM mentions GROUP BY date, ticker"""

FORUM_BREAKDOWN_SQL = HISTORY + """
SELECT date, ticker, forum_breakdown AS breakdown, to_json(forum_breakdown) AS breakdown_json FROM summary"""

ARCHIVE_FILES_SQL = HISTORY + "SELECT source_file, any_value(date) AS date, count(*) AS rows FROM usable GROUP BY source_file"

LATEST_SNAPSHOT_SQL = f"""
WITH stamped AS (
  SELECT source_file, post_title, url,
         CASE WHEN regexp_full_match(source_file, '{_STAMP}')
              THEN try_strptime(regexp_extract(source_file, '{_STAMP}', 1) || regexp_extract(source_file, '{_STAMP}', 2),
                                '%Y%m%d%H%M') END AS stamp
  FROM snapshot_threads
)
SELECT source_file, post_title, url, stamp FROM stamped WHERE stamp = (SELECT max(stamp) FROM stamped)"""

LATEST_COPY_PER_URL_SQL = HISTORY + f"""
SELECT url, source_file, date FROM (
  SELECT url, source_file, date,
         coalesce(
           CASE WHEN regexp_full_match(source_file, '{_STAMP}')
                     AND CAST(substr(regexp_extract(source_file, '{_STAMP}', 2), 1, 2) AS INT) < 24
                     AND CAST(substr(regexp_extract(source_file, '{_STAMP}', 2), 3, 2) AS INT) < 60
                THEN CAST(regexp_extract(source_file, '{_STAMP}', 2) AS INT) END, -1) AS t
  FROM usable
)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY date DESC, t DESC, source_file DESC) = 1"""

COERCED_SCORES_SQL = f"""
SELECT source_file, url, {_num('post_score')} AS post_score, {_num('post_word_score')} AS post_word_score,
       {_num('comment_score')} AS comment_score, {_num('overall_score')} AS overall_score
FROM snapshot_threads"""
