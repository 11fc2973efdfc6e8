"""Quote jobs agree with the SQL that states their result."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import compare, connect
from tickerpulse.plans import quotes
from tickerpulse.plans import quotes_sql as q

CASES = [
    ("normalize_quotes", quotes.normalize_quotes, q.NORMALIZED_QUOTES_SQL),
    ("quote_direction", quotes.quote_direction, q.QUOTE_DIRECTION_SQL),
    ("fresh_quotes", quotes.fresh_quotes, q.FRESH_QUOTES_SQL),
    ("stale_tickers", quotes.stale_tickers, q.STALE_TICKERS_SQL),
    ("refresh_quotes", quotes.refresh_quotes, q.QUOTE_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_its_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    compare(job(spark, root), connect(root), sql)
