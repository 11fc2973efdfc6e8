"""Result SQL (DuckDB dialect) for the quote jobs of ``plans.quotes``.

Defaults: ``as_of`` is the newest ``fetched_at``, the cache lifetime is 5 minutes and
every distinct ticker value is selected. The test suite compares these with the jobs.
"""

from __future__ import annotations

_WS = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"
_LEADING = rf"^{_WS}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def _leading(x: str) -> str:
    return f"CAST(nullif(regexp_extract({x}, '{_LEADING}', 1), '') AS DOUBLE)"


def _field(name: str) -> str:
    return f"""json_extract_string(j, '$."Global Quote"."{name}"')"""


_NORMALIZED = f"""
WITH r AS (
  SELECT ticker, fetched_at, http_status,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN CAST(payload AS JSON) END AS j
  FROM quote_responses
),
e AS (
  SELECT *,
         CASE WHEN http_status IS NULL OR http_status < 200 OR http_status > 299 THEN 'http'
              WHEN j IS NULL THEN 'parse'
              WHEN json_exists(j, '$.Note') THEN 'rate_limit'
              WHEN coalesce(json_type(j, '$."Global Quote"'), '') <> 'OBJECT'
                   OR NOT json_exists(j, '$."Global Quote"."10. change percent"') THEN 'no_quote'
         END AS error
  FROM r
),
normalized AS (
  SELECT ticker, fetched_at,
         CASE WHEN error IS NULL THEN {_leading(_field("05. price"))} END AS price,
         CASE WHEN error IS NULL THEN {_leading(_field("09. change"))} END AS change,
         CASE WHEN error IS NULL
              THEN {_leading("replace(" + _field("10. change percent") + ", '%', '')")}
         END AS change_percent,
         error
  FROM e
),
as_of AS (SELECT max(fetched_at) AS t FROM quote_responses),
selected AS (SELECT DISTINCT ticker FROM quote_responses),
latest AS (
  SELECT * FROM normalized WHERE fetched_at <= (SELECT t FROM as_of)
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1
),
fresh AS (
  SELECT * FROM latest
  WHERE epoch_us((SELECT t FROM as_of)) - epoch_us(fetched_at) < 300000000
    AND ticker IN (SELECT ticker FROM selected)
)
"""

NORMALIZED_QUOTES_SQL = _NORMALIZED + "SELECT * FROM normalized"

QUOTE_DIRECTION_SQL = _NORMALIZED + """
SELECT ticker, fetched_at, status,
       CASE WHEN status = 'ok' THEN CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END END
         AS direction,
       CASE WHEN status = 'ok' THEN abs(change) END AS abs_change
FROM (
  SELECT *, CASE WHEN error = 'rate_limit' THEN 'limit'
                 WHEN error IS NOT NULL OR price IS NULL OR price = 0 THEN 'error' ELSE 'ok' END AS status
  FROM normalized)"""

FRESH_QUOTES_SQL = _NORMALIZED + "SELECT ticker, fetched_at, price, change, change_percent, error FROM fresh"

STALE_TICKERS_SQL = _NORMALIZED + "SELECT ticker FROM selected WHERE ticker NOT IN (SELECT ticker FROM fresh)"

QUOTE_REFRESH_SQL = _NORMALIZED + """
SELECT s.ticker, f.price, f.change, f.change_percent, f.error, f.fetched_at, f.ticker IS NULL AS needs_refresh
FROM selected s LEFT JOIN fresh f USING (ticker)"""
