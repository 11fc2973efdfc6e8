"""Dictionary tables: small, but supplied by the user and of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def measured(df: DataFrame) -> DataFrame:
    """A dictionary table computed once, so that plans share it and Spark knows its real
    size when it chooses between a broadcast and a shuffle for its joins."""
    kept = df.persist()
    kept.count()
    return kept
