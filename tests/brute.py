"""Plain-Python versions of a few jobs, for small tables only.

They follow each job's definition row by row, with no Spark, so the tests can check
jobs that have no SQL statement of their result.
"""

from __future__ import annotations

import ast
import datetime as dt

import pandas as pd
import regex

WORD_RUN = regex.compile(r"[\p{L}\p{N}_]+")
SYMBOL = regex.compile(r"[A-Z]{2,5}")


def read(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def post_tickers(text: str, universe: set[str], stop: set[str], aliases: list[tuple[str, str]]) -> list[str]:
    """Tickers a text names by symbol or by company name, sorted and distinct."""
    found = {w for w in WORD_RUN.findall(text) if SYMBOL.fullmatch(w) and w not in stop and w in universe}
    low = text.lower()
    found |= {t for a, t in aliases if a in low}
    return sorted(found)


def dictionaries(folder: str):
    aliases = read(folder, "ticker_aliases")
    words = read(folder, "word_lists")
    universe = set(aliases["ticker"].dropna())
    stop = set(words.loc[words["list_name"] == "stop", "word"])
    named = sorted({(a, t) for a, t in zip(aliases["alias"], aliases["ticker"]) if a is not None})
    return universe, stop, named


def stream_mention_counts(folder: str, lateness: dt.timedelta = dt.timedelta(hours=24)) -> set[tuple]:
    """Per (day, ticker), distinct on-time posts naming the ticker, rows taken in fetched_at order."""
    universe, stop, named = dictionaries(folder)
    posts = read(folder, "feed_posts").sort_values("fetched_at", kind="stable")
    events = [dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(s * 1e6)) for s in posts["created_utc"]]
    fetched = [pd.Timestamp(f).tz_localize(None) if pd.Timestamp(f).tzinfo is None else pd.Timestamp(f).tz_convert(None) for f in posts["fetched_at"]]
    counted: dict[int, tuple] = {}
    running_max = None  # largest event time of rows with a strictly earlier fetched_at
    i = 0
    rows = list(zip(fetched, events, posts["post_id"], posts["title"], posts["selftext"]))
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        group = rows[i:j]
        wm = running_max - lateness if running_max is not None else None
        for f, ev, pid, title, body in group:
            if wm is not None and ev < wm:
                continue
            if pid in counted:
                continue
            text = title if not body else f"{title} {body}"
            counted[pid] = (ev.date(), post_tickers(text, universe, stop, named))
        top = max(ev for _, ev, *_ in group)
        running_max = top if running_max is None else max(running_max, top)
        i = j
    counts: dict[tuple, int] = {}
    for day, tickers in counted.values():
        for t in tickers:
            counts[(day, t)] = counts.get((day, t), 0) + 1
    return {(d, t, n) for (d, t), n in counts.items()}


def decode_list(text):
    """A stored list column as a Python list and whether it needed the fallback."""
    if text is None or text in ("", "[]"):
        return [], False
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return [text], True
    if isinstance(value, list):
        return value, False
    return [text], True
