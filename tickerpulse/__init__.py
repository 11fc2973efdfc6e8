"""Forum stock-chatter analytics on Spark.

The library turns landed forum posts and comments into cleaned threads, finds the
tickers they mention, scores their sentiment, keeps daily per-ticker summaries and
answers the dashboard's time-series, ranking and quote questions.

Layout:

* ``functions``  column expressions shared by every job (text classes, number parsing,
  list decoding, dictionary lookups, skew-safe ordinals).
* ``sources``    readers and writers for the landed tables, CSV snapshots and exports.
* ``operators``  DataFrame-to-DataFrame transformations.
* ``plans``      whole jobs of ``(spark, tables_root)`` that load tables and compose operators.
* ``streaming``  Structured Streaming versions of the daily summary and mention counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
