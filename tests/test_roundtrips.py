"""Writers whose output is read back: the rows must come back exactly."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import compare, connect
from tickerpulse.plans import daily, live, live_sql


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_csv_round_trip_keeps_threads(spark, folder):
    root = data_dir(folder)
    written = daily.write_snapshot_csv(spark, root)
    assert _rows(written) == _rows(live.assemble_threads(spark, root))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_run_stores_the_live_summary(spark, folder):
    root = data_dir(folder)
    tol = {c: 0.0100001 for c in ("avg_post_score", "avg_comment_score", "avg_overall_score")}
    compare(daily.run_daily(spark, root), connect(root), live_sql.DAILY_TICKER_SUMMARY_SQL, tol)
