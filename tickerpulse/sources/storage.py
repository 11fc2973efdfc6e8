"""The stored tables: posts and mentions per run, and the daily summary.

Layout under one storage root:

* ``posts_raw/date=.../run_id=...``       one row per stored thread
* ``stock_mentions/date=.../run_id=...``  one row per (thread, ticker)
* ``run_comments/date=.../run_id=...``    one row per kept comment of a stored thread
* ``daily_ticker_summary/date=...``       one row per (date, ticker)

Writes use dynamic partition overwrite, so storing a run again replaces exactly its
own partitions and a summary refresh replaces exactly the dates it rebuilds. A partition
that gets no row this time is overwritten with none, so nothing of an earlier run stays.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POSTS_RAW = "posts_raw"
STOCK_MENTIONS = "stock_mentions"
RUN_COMMENTS = "run_comments"
DAILY_SUMMARY = "daily_ticker_summary"


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_partitions(df: DataFrame, root: str, name: str, by: list[str]) -> None:
    """Replace the partitions ``df`` touches, keep all others.

    A rebalance on the partition columns gathers each table partition's rows into few
    tasks, so a date does not end up as one small file per upstream task; adaptive
    execution splits a date that holds a large share of the rows over several tasks.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(table_dir(root, name))
    )


def exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a table has ever been written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def clear_partition(df: DataFrame, root: str, name: str, values: dict[str, object]) -> None:
    """Overwrite one partition of a table like ``df`` with no rows."""
    spark = df.sparkSession
    named = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    path = os.path.join(table_dir(root, name), *[named(c, str(v)) for c, v in values.items()])
    spark.createDataFrame([], df.drop(*values).schema).write.mode("overwrite").parquet(path)


def replace_runs(df: DataFrame, root: str, name: str, runs: DataFrame) -> set[date]:
    """Replace all that a table holds of some runs (column ``run_id``) by the rows of ``df``,
    partitioned by date and run id; returns the dates on which the runs now have nothing."""
    stale = []
    if exists(df.sparkSession, root, name):
        held = read_table(df.sparkSession, root, name, df.schema).select("date", "run_id").join(runs, "run_id", "left_semi")
        stale = held.distinct().join(df.select("date", "run_id").distinct(), ["date", "run_id"], "left_anti").collect()
    write_partitions(df, root, name, ["date", "run_id"])
    for r in stale:  # partitions that a correction left empty
        clear_partition(df, root, name, r.asDict())
    return {r["date"] for r in stale}


def store_run(posts: DataFrame, mentions: DataFrame, root: str, runs: DataFrame | None = None) -> set[date]:
    """Store the posts of runs, then their mentions, in place of all that was stored for
    these runs: those of ``posts``, unless ``runs`` (column ``run_id``) lists them. Returns the
    dates on which they had rows before and now have none."""
    runs = posts.select("run_id").distinct() if runs is None else runs
    return replace_runs(posts, root, POSTS_RAW, runs) | replace_runs(mentions, root, STOCK_MENTIONS, runs)


def write_summary_dates(summary: DataFrame, root: str) -> None:
    """Overwrite the summary dates present in ``summary``."""
    write_partitions(summary, root, DAILY_SUMMARY, ["date"])


def replace_partitions(df: DataFrame, root: str, name: str, by: str, values: set) -> None:
    """Overwrite a table's partitions ``by`` one column with the rows of ``df``; of the
    partitions ``values``, those without rows in it are emptied."""
    write_partitions(df, root, name, [by])
    rest = values - {r[0] for r in df.select(by).distinct().collect()}
    if rest:
        table = read_table(df.sparkSession, root, name, df.schema).where(F.col(by).isin(list(rest)))
        for r in table.select(by).distinct().collect():
            clear_partition(df, root, name, r.asDict())


def replace_summary_dates(summary: DataFrame, root: str, days: set[date]) -> None:
    """Overwrite the summary of these dates; a date without rows in ``summary`` is emptied."""
    replace_partitions(summary, root, DAILY_SUMMARY, "date", days)


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """A stored table; with a schema it can also be read while it has no rows."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_dir(root, name))


def read_summary_date(spark: SparkSession, root: str, day: date, schema: StructType | None = None) -> DataFrame:
    """The stored summary rows of one date (date partition pruned)."""
    return read_table(spark, root, DAILY_SUMMARY, schema).where(F.col("date") == F.lit(day))
