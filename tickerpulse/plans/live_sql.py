"""Result SQL (DuckDB dialect) for the live-feed jobs of ``plans.live``.

Each constant states, over the landed tables registered as views under their own names,
what one job returns. The test suite runs them in DuckDB and compares the rows with the
Spark job, so a misreading shared by both would need to be made twice, in two engines.
They are tests of the jobs, not part of them.
"""

from __future__ import annotations

# Characters Python's str.split()/strip() treat as white space (see functions.text).
_WS = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"

# Epoch micros of the default comment cutoff, 2026-01-05 00:00:00 UTC, and of the default
# look-back start for recent posts, 2026-03-01 00:00:00 UTC minus 24 hours.
_CUTOFF_MICROS = 1767571200 * 1_000_000
_RECENT_FROM_MICROS = 1772236800 * 1_000_000

_FEED = f"""
cur_posts AS (
  SELECT * FROM feed_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
),
posts AS (
  SELECT post_id, forum, title AS post_title, coalesce(selftext, '') AS post_content,
         coalesce(author, 'Unknown') AS post_author, score AS upvotes,
         make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created,
         'https://forum.example.com' || permalink AS url
  FROM cur_posts
),
cur_comments AS (
  SELECT * FROM feed_comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1
),
kept AS (
  SELECT comment_id, post_id, position, text FROM (
    SELECT comment_id, post_id, position, depth, created_utc, body,
           regexp_replace(body, '^{_WS}+|{_WS}+$', '', 'g') AS text
    FROM cur_comments
  )
  WHERE depth = 0
    AND CAST(round(created_utc * 1000000) AS BIGINT) >= {_CUTOFF_MICROS}
    AND body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
    AND length(text) > 10
),
thread_comments AS (
  SELECT k.*, CAST(row_number() OVER (PARTITION BY k.post_id ORDER BY k.position, k.comment_id) AS INTEGER) AS pos
  FROM kept k SEMI JOIN posts p ON k.post_id = p.post_id
),
threads AS (
  SELECT p.*, coalesce(c.n, 0) AS num_comments, coalesce(c.comments, []) AS comments
  FROM posts p LEFT JOIN (
    SELECT post_id, count(*) AS n, list(text ORDER BY pos) AS comments FROM thread_comments GROUP BY post_id
  ) c USING (post_id)
),
units AS (
  SELECT post_id, 0 AS pos, concat_ws(' ', nullif(post_title, ''), nullif(post_content, '')) AS text FROM posts
  UNION ALL
  SELECT post_id, pos, text FROM thread_comments
)"""

_TICKER_DICT = """
universe AS (SELECT DISTINCT ticker FROM ticker_aliases WHERE ticker IS NOT NULL),
stop_words AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'stop'),
aliases AS (SELECT DISTINCT alias, ticker FROM ticker_aliases WHERE alias IS NOT NULL)"""

_UNIT_TICKERS = r"""
unit_symbols AS (
  SELECT DISTINCT u.post_id, u.pos, w AS ticker
  FROM units u, unnest(regexp_extract_all(u.text, '[\p{L}\p{N}_]+')) AS t(w)
  WHERE regexp_full_match(w, '[A-Z]{2,5}')
    AND w NOT IN (SELECT word FROM stop_words)
    AND w IN (SELECT ticker FROM universe)
),
unit_names AS (
  SELECT DISTINCT u.post_id, u.pos, a.ticker
  FROM units u JOIN aliases a ON contains(lower(u.text), a.alias)
),
unit_tickers AS (SELECT * FROM unit_symbols UNION SELECT * FROM unit_names),
tagged AS (
  SELECT p.post_id, coalesce(t.tickers, []) AS mentioned_tickers
  FROM posts p LEFT JOIN (
    SELECT post_id, list_sort(list(DISTINCT ticker)) AS tickers FROM unit_tickers GROUP BY post_id
  ) t USING (post_id)
)"""

_SENTIMENT = rf"""
lex AS (SELECT DISTINCT term, weight, source FROM lexicon_terms),
merged AS (
  SELECT term, weight, source FROM lex
  QUALIFY row_number() OVER (PARTITION BY term ORDER BY (source = 'finance') DESC) = 1
),
base AS (SELECT term, any_value(weight) AS weight FROM lex WHERE source = 'base' GROUP BY term),
boosters AS (SELECT word, any_value(weight) AS weight FROM word_lists WHERE list_name = 'booster' GROUP BY word),
negators AS (SELECT word, any_value(weight) AS weight FROM word_lists WHERE list_name = 'negator' GROUP BY word),
pieces AS (
  SELECT u.post_id, u.pos, regexp_replace(p, '[^\p{{L}}\p{{N}}]', '', 'g') AS piece
  FROM units u, unnest(string_split_regex(lower(u.text), '{_WS}+')) AS t(p)
),
word_scores AS (
  SELECT post_id, pos,
         CASE WHEN n = 0 THEN 50.0
              ELSE floor((2 * 1000 * (s + 1000000 * n) + 2000000 * n) / (2 * 2000000 * n)) / 10 END AS word_score
  FROM (
  SELECT u.post_id, u.pos, count(m.weight) AS n, coalesce(sum(CAST(round(m.weight * 1000000) AS BIGINT)), 0) AS s
  FROM units u
  LEFT JOIN (pieces pc JOIN merged m ON m.term = pc.piece) ON pc.post_id = u.post_id AND pc.pos = u.pos
  GROUP BY u.post_id, u.pos)
),
toks AS (
  SELECT post_id, pos, text,
         list_filter(
           list_transform(string_split_regex(text, '{_WS}+'),
                          lambda t: regexp_replace(t, '^[^\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+$', '', 'g')),
           lambda t: t <> '') AS toks
  FROM units
),
tok_rows AS (
  SELECT post_id, pos, text, tok, i, lower(tok) AS low
  FROM (SELECT post_id, pos, text, unnest(toks) AS tok, generate_subscripts(toks, 1) AS i FROM toks)
),
tok_ctx AS (
  SELECT *,
         lag(low, 1) OVER w AS p1, lag(low, 2) OVER w AS p2, lag(low, 3) OVER w AS p3,
         min(CASE WHEN low = 'but' THEN i END) OVER (PARTITION BY post_id, pos) AS but_at
  FROM tok_rows
  WINDOW w AS (PARTITION BY post_id, pos ORDER BY i)
),
valences AS (
  SELECT t.post_id, t.pos, t.i, t.but_at,
         b.weight + CASE WHEN regexp_matches(t.tok, '\p{{Lu}}') AND NOT regexp_matches(t.tok, '[\p{{Ll}}\p{{Lt}}]')
                              AND regexp_matches(t.text, '\p{{Ll}}')
                         THEN 0.733 * sign(b.weight) ELSE 0 END AS v1,
         b1.weight AS b1, b2.weight AS b2, b3.weight AS b3,
         coalesce(n1.weight, n2.weight, n3.weight) AS neg
  FROM tok_ctx t
  JOIN base b ON b.term = t.low
  LEFT JOIN boosters b1 ON b1.word = t.p1
  LEFT JOIN boosters b2 ON b2.word = t.p2
  LEFT JOIN boosters b3 ON b3.word = t.p3
  LEFT JOIN negators n1 ON n1.word = t.p1
  LEFT JOIN negators n2 ON n2.word = t.p2
  LEFT JOIN negators n3 ON n3.word = t.p3
),
boosted AS (
  SELECT *, va + coalesce(b3, 0) * sign(va) AS vb FROM (
    SELECT *, vz + coalesce(b2, 0) * sign(vz) AS va FROM (
      SELECT *, v1 + coalesce(b1, 0) * sign(v1) AS vz FROM valences))
),
damped AS (
  SELECT post_id, pos,
         CASE WHEN neg IS NOT NULL THEN vb * neg ELSE vb END
         * CASE WHEN but_at IS NOT NULL AND i < but_at THEN 0.5
                WHEN but_at IS NOT NULL AND i > but_at THEN 1.5 ELSE 1.0 END AS v
  FROM boosted
),
unit_sums AS (
  SELECT u.post_id, u.pos, u.text, round(coalesce(sum(d.v), 0.0), 9) AS s
  FROM units u LEFT JOIN damped d ON d.post_id = u.post_id AND d.pos = u.pos
  GROUP BY u.post_id, u.pos, u.text
),
compounds AS (
  SELECT post_id, pos, s2 / sqrt(s2 * s2 + 15) AS compound FROM (
    SELECT post_id, pos,
           CASE WHEN s <> 0
                THEN s + sign(s) * 0.292 * least(length(text) - length(replace(text, '!', '')), 4)
                ELSE s END AS s2
    FROM unit_sums)
),
blends AS (
  SELECT w.post_id, w.pos, w.word_score, c.compound,
         0.7 * c.compound + 0.3 * (w.word_score - 50) / 50 AS blend
  FROM word_scores w JOIN compounds c USING (post_id, pos)
),
rollup AS (
  SELECT p.post_id,
         count(b.blend) AS num_comments_analyzed,
         coalesce(avg(b.blend), 0.0) AS comment_mean,
         coalesce(list((b.blend + 1) / 2 * 100 ORDER BY b.pos) FILTER (WHERE b.blend IS NOT NULL), [])
           AS comment_word_scores
  FROM posts p LEFT JOIN blends b ON b.post_id = p.post_id AND b.pos > 0
  GROUP BY p.post_id
),
thread_values AS (
  SELECT r.post_id, b.blend AS post, b.word_score AS post_word_score, r.comment_mean, r.num_comments_analyzed,
         r.comment_word_scores,
         CASE WHEN r.num_comments_analyzed > 0 THEN 0.4 * b.blend + 0.6 * r.comment_mean ELSE b.blend END AS overall
  FROM rollup r JOIN blends b ON b.post_id = r.post_id AND b.pos = 0
),
scores AS (
  SELECT post_id,
         CASE WHEN post >= 0.05 THEN 'positive' WHEN post <= -0.05 THEN 'negative' ELSE 'neutral' END
           AS post_sentiment,
         (post + 1) / 2 * 100 AS post_score,
         post_word_score,
         CASE WHEN comment_mean >= 0.05 THEN 'positive' WHEN comment_mean <= -0.05 THEN 'negative'
              ELSE 'neutral' END AS comment_sentiment,
         (comment_mean + 1) / 2 * 100 AS comment_score,
         comment_word_scores,
         CASE WHEN overall >= 0.05 THEN 'positive' WHEN overall <= -0.05 THEN 'negative' ELSE 'neutral' END
           AS overall_sentiment,
         (overall + 1) / 2 * 100 AS overall_score,
         num_comments_analyzed,
         overall
  FROM thread_values
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


NORMALIZED_POSTS_SQL = _with(_FEED) + "SELECT * FROM posts"

SELECTED_FORUM_POSTS_SQL = _with(_FEED) + (
    "SELECT post_id, forum FROM cur_posts "
    "WHERE forum IN ('optionsyolo', 'stockpicks', 'marketchat', 'valueinvesting', 'dividendgarden')"
)

RECENT_POSTS_SQL = _with(_FEED) + (
    "SELECT post_id, created FROM posts "
    f"WHERE CAST(round(epoch_us(created)) AS BIGINT) >= {_RECENT_FROM_MICROS}"
)

KEPT_COMMENTS_SQL = _with(_FEED) + "SELECT comment_id, post_id, position, text FROM kept"

CURRENT_COMMENTS_SQL = _with(_FEED) + (
    "SELECT comment_id, post_id, position, depth, body, author, "
    "make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created, fetched_at FROM cur_comments"
)

INGESTED_POSTS_SQL = _with(_FEED) + """
SELECT post_id, forum, title, selftext, author, score AS upvotes,
       make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created, permalink, fetched_at,
       (SELECT count(DISTINCT c.comment_id) FROM feed_comments c WHERE c.post_id = p.post_id) AS n_comments_landed
FROM cur_posts p"""

ASSEMBLED_THREADS_SQL = _with(_FEED) + (
    "SELECT post_id, forum, post_title, post_content, post_author, upvotes, num_comments, created, comments, url "
    "FROM threads"
)

TOP_POSTS_PER_FORUM_SQL = _with(_FEED) + """
SELECT day, forum, CAST(rank AS INTEGER) AS rank, post_id, upvotes FROM (
  SELECT CAST(make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS DATE) AS day, forum, post_id,
         score AS upvotes,
         row_number() OVER (PARTITION BY CAST(make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS DATE),
                                         forum ORDER BY score DESC, post_id) AS rank
  FROM cur_posts)
WHERE rank <= 10"""

RUN_TOTALS_SQL = _with(_FEED) + "SELECT count(*) AS posts, coalesce(sum(num_comments), 0) AS comments FROM threads"

TOP_POSTS_BY_COMMENTS_SQL = _with(_FEED) + """
SELECT CAST(row_number() OVER (ORDER BY num_comments DESC, post_id) AS INTEGER) AS rank, post_id, forum, num_comments,
       substring(post_title, 1, 60) AS title_short
FROM threads ORDER BY num_comments DESC, post_id LIMIT 5"""

TEXT_UNITS_SQL = _with(_FEED) + "SELECT post_id, CAST(pos AS INTEGER) AS pos, text FROM units"

THREAD_TEXT_SQL = _with(_FEED) + """
SELECT post_id,
       array_to_string(list_filter([post_title, post_content] || comments, lambda x: x IS NOT NULL AND x <> ''), ' ') AS text
FROM threads"""

_POST_TEXT = """
post_texts AS (
  SELECT post_id, 0 AS pos, concat_ws(' ', title, nullif(selftext, '')) AS text FROM cur_posts
)"""

TICKER_UNIVERSE_SQL = (
    "SELECT ticker, bool_or(alias IS NOT NULL) AS matched_by_alias FROM ticker_aliases GROUP BY ticker"
)

SYMBOL_CANDIDATES_SQL = _with(_FEED, _TICKER_DICT, _POST_TEXT) + r"""
SELECT DISTINCT u.post_id, w AS candidate
FROM post_texts u, unnest(regexp_extract_all(u.text, '[\p{L}\p{N}_]+')) AS t(w)
WHERE regexp_full_match(w, '[A-Z]{2,5}') AND w NOT IN (SELECT word FROM stop_words)"""

SYMBOL_MENTIONS_SQL = _with(_FEED, _TICKER_DICT, _POST_TEXT) + r"""
SELECT DISTINCT u.post_id, w AS ticker
FROM post_texts u, unnest(regexp_extract_all(u.text, '[\p{L}\p{N}_]+')) AS t(w)
WHERE regexp_full_match(w, '[A-Z]{2,5}') AND w NOT IN (SELECT word FROM stop_words)
  AND w IN (SELECT ticker FROM universe)"""

ALIAS_MENTIONS_SQL = _with(_FEED, _TICKER_DICT, _POST_TEXT) + """
SELECT DISTINCT u.post_id, a.ticker FROM post_texts u JOIN aliases a ON contains(lower(u.text), a.alias)"""

EXTRACTED_TICKERS_SQL = _with(_FEED, _TICKER_DICT, _POST_TEXT) + r"""
, hits AS (
  SELECT u.post_id, w AS ticker
  FROM post_texts u, unnest(regexp_extract_all(u.text, '[\p{L}\p{N}_]+')) AS t(w)
  WHERE regexp_full_match(w, '[A-Z]{2,5}') AND w NOT IN (SELECT word FROM stop_words)
    AND w IN (SELECT ticker FROM universe)
  UNION
  SELECT u.post_id, a.ticker FROM post_texts u JOIN aliases a ON contains(lower(u.text), a.alias)
)
SELECT p.post_id, coalesce(h.tickers, []) AS tickers
FROM cur_posts p LEFT JOIN (SELECT post_id, list_sort(list(DISTINCT ticker)) AS tickers FROM hits GROUP BY post_id) h
  USING (post_id)"""

THREAD_TICKERS_SQL = _with(_FEED, _TICKER_DICT, _UNIT_TICKERS) + "SELECT post_id, mentioned_tickers FROM tagged"

EXPLODED_MENTIONS_SQL = _with(_FEED, _TICKER_DICT, _UNIT_TICKERS) + """
SELECT CAST(p.created AS DATE) AS date, t.post_id, unnest(t.mentioned_tickers) AS ticker
FROM tagged t JOIN posts p USING (post_id)"""

POSTS_WITH_MENTIONS_SQL = _with(_FEED, _TICKER_DICT, _UNIT_TICKERS) + (
    "SELECT post_id, CAST(len(mentioned_tickers) AS BIGINT) AS n_tickers FROM tagged WHERE len(mentioned_tickers) > 0"
)

TOP_TICKERS_IN_RUN_SQL = _with(_FEED, _TICKER_DICT, _UNIT_TICKERS) + """
SELECT CAST(row_number() OVER (ORDER BY threads DESC, ticker) AS INTEGER) AS rank, ticker, threads FROM (
  SELECT ticker, count(*) AS threads FROM (SELECT unnest(mentioned_tickers) AS ticker FROM tagged) GROUP BY ticker)
ORDER BY threads DESC, ticker LIMIT 10"""

MERGED_LEXICON_SQL = """
WITH lex AS (SELECT DISTINCT term, weight, source FROM lexicon_terms)
SELECT term, weight, source FROM lex
QUALIFY row_number() OVER (PARTITION BY term ORDER BY (source = 'finance') DESC) = 1"""

WORD_SCORES_SQL = _with(_FEED, _SENTIMENT) + "SELECT post_id, CAST(pos AS INTEGER) AS pos, word_score FROM word_scores"

RULE_VALENCE_SQL = _with(_FEED, _SENTIMENT) + "SELECT post_id, CAST(pos AS INTEGER) AS pos, compound FROM compounds"

BLEND_SCORES_SQL = _with(_FEED, _SENTIMENT) + "SELECT post_id, CAST(pos AS INTEGER) AS pos, blend FROM blends"

COMMENT_ROLLUP_SQL = _with(_FEED, _SENTIMENT) + (
    "SELECT post_id, num_comments_analyzed, comment_mean, comment_word_scores FROM rollup"
)

OVERALL_SCORES_SQL = _with(_FEED, _SENTIMENT) + "SELECT post_id, overall FROM thread_values"

LABELED_SENTIMENT_SQL = _with(_FEED, _SENTIMENT) + """
SELECT post_id, post_sentiment, post_score, comment_sentiment, comment_score, overall_sentiment, overall_score
FROM scores"""

THREAD_SCORES_SQL = _with(_FEED, _SENTIMENT) + """
SELECT post_id, post_sentiment, post_score, post_word_score, comment_sentiment, comment_score, comment_word_scores,
       overall_sentiment, overall_score, num_comments_analyzed
FROM scores"""

PREDICTION_SUMMARY_SQL = _with(_FEED, _SENTIMENT) + """
SELECT post_id, post_sentiment AS predicted_sentiment, post_score AS confidence_score, post_word_score AS word_score,
       overall_sentiment
FROM scores"""

SENTIMENT_DISTRIBUTION_SQL = _with(_FEED, _SENTIMENT) + """
SELECT level, label, count(*) AS threads FROM (
  SELECT 'post' AS level, post_sentiment AS label FROM scores
  UNION ALL SELECT 'comment', comment_sentiment FROM scores
  UNION ALL SELECT 'overall', overall_sentiment FROM scores)
GROUP BY level, label"""

SCORE_AVERAGES_SQL = _with(_FEED, _SENTIMENT) + """
SELECT CASE WHEN count(post_score) > 0 THEN floor((2 * sum(CAST(round(post_score * 1000000) AS BIGINT)) + count(post_score) * 100000) / (2 * count(post_score) * 100000)) / 10.0 END AS post_score, CASE WHEN count(comment_score) > 0 THEN floor((2 * sum(CAST(round(comment_score * 1000000) AS BIGINT)) + count(comment_score) * 100000) / (2 * count(comment_score) * 100000)) / 10.0 END AS comment_score,
       CASE WHEN count(overall_score) > 0 THEN floor((2 * sum(CAST(round(overall_score * 1000000) AS BIGINT)) + count(overall_score) * 100000) / (2 * count(overall_score) * 100000)) / 10.0 END AS overall_score, CASE WHEN count(post_word_score) > 0 THEN floor((2 * sum(CAST(round(post_word_score * 1000000) AS BIGINT)) + count(post_word_score) * 100000) / (2 * count(post_word_score) * 100000)) / 10.0 END AS post_word_score
FROM scores"""

_FACTS = """
facts AS (
  SELECT CAST(p.created AS DATE) AS date, unnest(t.mentioned_tickers) AS ticker, p.forum, s.*
  FROM tagged t JOIN posts p USING (post_id) JOIN scores s USING (post_id)
)"""

DAILY_TICKER_SUMMARY_SQL = _with(_FEED, _TICKER_DICT, _UNIT_TICKERS, _SENTIMENT, _FACTS) + """
SELECT f.date, f.ticker, count(*) AS mention_count, count(*) AS total_posts,
       coalesce(sum(num_comments_analyzed), 0) AS total_comments,
       CASE WHEN count(post_score) > 0 THEN floor((2 * sum(CAST(round(post_score * 1000000) AS BIGINT)) + count(post_score) * 10000) / (2 * count(post_score) * 10000)) / 100.0 END AS avg_post_score, CASE WHEN count(comment_score) > 0 THEN floor((2 * sum(CAST(round(comment_score * 1000000) AS BIGINT)) + count(comment_score) * 10000) / (2 * count(comment_score) * 10000)) / 100.0 END AS avg_comment_score,
       CASE WHEN count(overall_score) > 0 THEN floor((2 * sum(CAST(round(overall_score * 1000000) AS BIGINT)) + count(overall_score) * 10000) / (2 * count(overall_score) * 10000)) / 100.0 END AS avg_overall_score,
       count(*) FILTER (WHERE overall_sentiment = 'positive') AS sentiment_positive,
       count(*) FILTER (WHERE overall_sentiment = 'negative') AS sentiment_negative,
       count(*) FILTER (WHERE overall_sentiment = 'neutral') AS sentiment_neutral,
       any_value(b.breakdown) AS forum_breakdown
FROM facts f LEFT JOIN (
  SELECT date, ticker, map_from_entries(list(struct_pack(k := forum, v := n) ORDER BY n DESC, forum)) AS breakdown
  FROM (SELECT date, ticker, forum, count(*) AS n FROM facts WHERE forum IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
) b USING (date, ticker)
GROUP BY f.date, f.ticker"""

COMPANY_SUMMARY_SQL = _with(_FEED, _TICKER_DICT, _UNIT_TICKERS, _SENTIMENT, _FACTS) + """
SELECT ticker, count(post_score) AS post_score_count, CASE WHEN count(post_score) > 0 THEN floor((2 * sum(CAST(round(post_score * 1000000) AS BIGINT)) + count(post_score) * 100000) / (2 * count(post_score) * 100000)) / 10.0 END AS post_score_mean,
       CASE WHEN count(comment_score) > 0 THEN floor((2 * sum(CAST(round(comment_score * 1000000) AS BIGINT)) + count(comment_score) * 100000) / (2 * count(comment_score) * 100000)) / 10.0 END AS comment_score_mean, CASE WHEN count(overall_score) > 0 THEN floor((2 * sum(CAST(round(overall_score * 1000000) AS BIGINT)) + count(overall_score) * 100000) / (2 * count(overall_score) * 100000)) / 10.0 END AS overall_score_mean,
       coalesce(sum(num_comments_analyzed), 0) AS num_comments_analyzed_sum
FROM facts GROUP BY ticker"""

TOP_COMPANIES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY post_score_count DESC, ticker) AS INTEGER) AS rank, * FROM ("
    + COMPANY_SUMMARY_SQL
    + ") ORDER BY post_score_count DESC, ticker LIMIT 10"
)

FORUM_DAILY_SENTIMENT_SQL = _with(_FEED, _TICKER_DICT, _UNIT_TICKERS, _SENTIMENT) + """
SELECT CAST(p.created AS DATE) AS date, p.forum, count(*) AS threads, CASE WHEN count(s.overall_score) > 0 THEN floor((2 * sum(CAST(round(s.overall_score * 1000000) AS BIGINT)) + count(s.overall_score) * 10000) / (2 * count(s.overall_score) * 10000)) / 100.0 END AS avg_overall_score,
       count(*) FILTER (WHERE s.overall_sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE s.overall_sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE s.overall_sentiment = 'neutral') AS neutral
FROM posts p JOIN scores s USING (post_id)
GROUP BY ALL"""
