"""Result SQL (DuckDB dialect) for the word-count model jobs of ``plans.training``.

Comment lists are decoded with a pattern for list literals of quoted strings, with
Python's escapes resolved, which covers the stored training comments; the general
decoder is also tested against Python's own literal parser. The test suite compares
these with the Spark jobs.
"""

from __future__ import annotations

from tickerpulse.plans.live_sql import _FEED

_WS = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"
# A quoted string literal, escapes allowed, as written inside a SQL literal (quotes doubled).
_STR = r"''(?:[^''\\]|\\.)*''|" + r'"(?:[^"\\]|\\.)*"'
# Stands in for an escaped backslash while the other escapes are resolved.
_HOLD = "chr(57344)"
# Python's one-character escapes and the characters they stand for, as SQL expressions.
_SIMPLE_ESCAPES = ((r"\n", "chr(10)"), (r"\t", "chr(9)"), (r"\r", "chr(13)"), (r"\''", "''''"), (r"\"", "'\"'"))


def _hex_escapes(expr: str, marker: str, digits: int) -> str:
    """Resolve ``marker`` followed by ``digits`` hex digits (such as a backslash-x escape)."""
    parts = f"string_split({expr}, '{marker}')"
    rest = f"list_transform({parts}[2:], lambda p: chr(CAST('0x' || p[1:{digits}] AS INTEGER)) || p[{digits + 1}:])"
    return f"({parts}[1] || array_to_string({rest}, ''))"


def _unescape(expr: str) -> str:
    """The value of a Python string literal's body, escapes resolved."""
    held = f"replace({expr}, '\\\\', {_HOLD})"
    for marker, digits in ((r"\x", 2), (r"\u", 4), (r"\U", 8)):
        held = _hex_escapes(held, marker, digits)
    for esc, ch in _SIMPLE_ESCAPES:
        held = f"replace({held}, '{esc}', {ch})"
    return f"replace({held}, {_HOLD}, '\\')"


_COMMENTS = (
    "CASE WHEN comments IS NULL OR comments IN ('', '[]') THEN []"
    rf" WHEN regexp_full_match(comments, '\[\s*({_STR})(\s*,\s*({_STR}))*\s*\]')"
    f" THEN list_transform(regexp_extract_all(comments, '{_STR}'), lambda x: {_unescape('x[2:-2]')})"
    " ELSE [comments] END"
)


def _tokens(text: str) -> str:
    """Kept tokens of a text: URLs dropped, links unwrapped, lower-cased, a-z words of 3+ letters."""
    no_urls = f"regexp_replace({text}, 'https?://[^{_WS[1:-1]}]*', '', 'g')"
    unlinked = f"regexp_replace({no_urls}, '\\[([^\\]]+)\\]\\(([^)]+)\\)', '\\1', 'g')"
    runs = f"regexp_extract_all(lower({unlinked}), '[\\p{{L}}\\p{{N}}_]+')"
    return f"list_filter({runs}, lambda w: regexp_full_match(w, '[a-z]{{3,}}'))"


_EXAMPLES = f"""
examples AS (
  SELECT example_id, sentiment_label AS label,
         {_tokens("array_to_string(list_filter([post_title, post_content] || " + _COMMENTS + ", lambda x: x IS NOT NULL AND x <> ''), ' ')")}
           AS tokens
  FROM training_threads
),
token_rows AS (
  SELECT example_id, label, unnest(tokens) AS word, generate_subscripts(tokens, 1) - 1 AS pos FROM examples
),
word_counts AS (SELECT label, word, count(*) AS count FROM token_rows GROUP BY label, word),
class_counts AS (SELECT label, count(*) AS examples FROM examples GROUP BY label),
vocab AS (SELECT DISTINCT word FROM token_rows)"""

TRAINING = "WITH " + _EXAMPLES + "\n"

LABEL_CHECK_SQL = """
SELECT example_id, sentiment_label,
       coalesce(sentiment_label IN ('positive', 'negative', 'neutral'), false) AS valid
FROM training_threads"""

CORPUS_TOKENS_SQL = TRAINING + "SELECT example_id, CAST(pos AS INTEGER) AS pos, word AS token FROM token_rows"

CLASS_COUNTS_SQL = TRAINING + "SELECT label, examples FROM class_counts"

CLASS_WORD_COUNTS_SQL = TRAINING + "SELECT label, word, count FROM word_counts"

VOCABULARY_SQL = TRAINING + "SELECT word, (SELECT count(*) FROM vocab) AS size FROM vocab"

WORD_MODEL_SQL = TRAINING + """
SELECT 'class' AS kind, label, CAST(NULL AS VARCHAR) AS word, examples AS count FROM class_counts
UNION ALL SELECT 'word', label, word, count FROM word_counts
UNION ALL SELECT 'vocabulary', NULL, word, 1 FROM vocab"""

NAIVE_BAYES_SQL = "WITH " + _FEED + "," + _EXAMPLES + f""",
thread_tokens AS (
  SELECT post_id, w AS word FROM (
    SELECT post_id,
           {_tokens("array_to_string(list_filter([post_title, post_content] || comments, lambda x: x IS NOT NULL AND x <> ''), ' ')")}
             AS tokens
    FROM threads), unnest(tokens) AS t(w)
  WHERE w IN (SELECT word FROM vocab)
),
totals AS (SELECT label, sum(count) AS tokens FROM word_counts GROUP BY label),
per_label AS (
  SELECT th.post_id, c.label,
         ln(c.examples / (SELECT sum(examples) FROM class_counts)) AS log_prior,
         ln(coalesce(tot.tokens, 0) + (SELECT count(*) FROM vocab)) AS log_norm
  FROM threads th CROSS JOIN class_counts c LEFT JOIN totals tot ON tot.label = c.label
),
scored AS (
  SELECT p.post_id, p.label,
         any_value(p.log_prior)
         + coalesce(sum(CASE WHEN tt.word IS NOT NULL THEN ln(coalesce(wc.count, 0) + 1) - p.log_norm END), 0)
           AS log_score
  FROM per_label p
  LEFT JOIN thread_tokens tt ON tt.post_id = p.post_id
  LEFT JOIN word_counts wc ON wc.label = p.label AND wc.word = tt.word
  GROUP BY p.post_id, p.label
)
SELECT post_id, label AS predicted_label, log_score FROM scored
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY log_score DESC, label) = 1"""
