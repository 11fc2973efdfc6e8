"""Jobs over archived scored snapshots: typing, runs, and the rebuilt history.

``S``, the history summary, is built from every usable snapshot row: a row counts when
its file name carries a valid date, and each decoded element of ``mentioned_tickers``
is one mention carrying the row's stored scores, labels and forum. The stored scores
are reused as they are; nothing is rescored.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import parse_double, parse_long
from tickerpulse.functions.ordinal import ordinal_within
from tickerpulse.operators import summaries
from tickerpulse.session import job_folder
from tickerpulse.sources import snapshots as snap
from tickerpulse.sources import storage, tables

log = logging.getLogger(__name__)


def load_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "snapshot_threads")


def mention_facts_of(snapshots: DataFrame) -> DataFrame:
    """One mention fact per (usable row, decoded ticker element), repeats kept."""
    usable = snap.usable_rows(snapshots)
    return usable.select(
        "date",
        "source_file",
        "url",
        F.explode(snap.ticker_list(F.col("mentioned_tickers"))).alias("ticker"),
        "forum",
        "post_sentiment",
        "comment_sentiment",
        "overall_sentiment",
        parse_double(F.col("post_score")).alias("post_score"),
        parse_double(F.col("comment_score")).alias("comment_score"),
        parse_double(F.col("overall_score")).alias("overall_score"),
        parse_long(F.col("num_comments_analyzed")).alias("num_comments_analyzed"),
    )


def history_summary(snapshots: DataFrame) -> DataFrame:
    """S: the per (date, ticker) summary of all usable snapshot rows."""
    return summaries.summarize_mentions(mention_facts_of(snapshots)).select(*summaries.SUMMARY_COLUMNS)


def summary_of(spark: SparkSession, root: str) -> DataFrame:
    """S for the snapshot table of a tables folder."""
    return history_summary(load_snapshots(spark, root))


def skipped_files(snapshots: DataFrame) -> DataFrame:
    """Distinct file names that carry no valid date."""
    return snapshots.select("source_file").distinct().where(snap.file_date(F.col("source_file")).isNull())


def _report_skipped(snapshots: DataFrame, folder: str) -> None:
    """Write the skipped file names next to a job's output and log how many there were."""
    skipped = skipped_files(snapshots)
    skipped.write.mode("overwrite").parquet(f"{folder}/skipped_files")
    n = skipped.sparkSession.read.parquet(f"{folder}/skipped_files").count()
    log.warning("snapshot files skipped for lack of a valid date: %d (listed in %s/skipped_files)", n, folder)


# ---------------------------------------------------------------- typing and files


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """``source_file, date, rows`` of every validly named archive file."""
    snapshots = load_snapshots(spark, root)
    _report_skipped(snapshots, job_folder(spark, "read_archive"))
    return (
        snapshots.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("date", snap.file_date(F.col("source_file")))
        .where(F.col("date").isNotNull())
        .select("source_file", "date", "rows")
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the newest stamped snapshot file; fails when there is none."""
    snapshots = load_snapshots(spark, root).withColumn("stamp", snap.file_stamp(F.col("source_file")))
    newest = snapshots.agg(
        F.coalesce(F.max("stamp"), F.raise_error(F.lit("no snapshot file named forum_analysis_complete_yyyyMMdd_HHmm.csv")))
    ).scalar()
    return snapshots.where(F.col("stamp") == newest).select("source_file", "post_title", "url", "stamp")


def decode_list_columns(spark: SparkSession, root: str) -> DataFrame:
    """Decoded list columns of every snapshot row, with the fallback flag; logs how many
    rows needed the fallback."""
    decoded = snap.decode_list_columns(load_snapshots(spark, root))
    count_fallbacks(decoded)
    return decoded


def count_fallbacks(decoded: DataFrame) -> int:
    """How many decoded rows needed the fallback (an action; for reports)."""
    n = decoded.where("fallback").count()
    log.warning("snapshot rows whose list columns needed the fallback: %d", n)
    return n


def coerce_scores(spark: SparkSession, root: str) -> DataFrame:
    """The stored score columns of every snapshot row as numbers."""
    return snap.coerce_scores(load_snapshots(spark, root))


# ---------------------------------------------------------------- stored runs


def _run_rows(spark: SparkSession, root: str) -> DataFrame:
    """Usable snapshot rows with ``run_id`` (the file) and ``row_number`` in table order."""
    ordered = tables.load_with_order(spark, root, "snapshot_threads")
    usable = snap.usable_rows(ordered).withColumn("run_id", F.col("source_file"))
    return ordinal_within(usable, ["run_id"], ["_file", "_row_index"], "row_number").drop("_file", "_row_index")


def _posts_raw(rows: DataFrame) -> DataFrame:
    return snap.typed_snapshot(rows, keys=("date", "run_id", "row_number"))


def _run_mentions(rows: DataFrame) -> DataFrame:
    return rows.select(
        "date",
        "run_id",
        F.col("row_number").cast("long").alias("row_number"),
        F.explode(snap.ticker_list(F.col("mentioned_tickers"))).alias("ticker"),
    )


def store_runs(spark: SparkSession, snapshots_root: str, storage_root: str) -> DataFrame:
    """Store every usable snapshot file as a run; returns the run rows used."""
    rows = _run_rows(spark, snapshots_root)
    storage.store_run(_posts_raw(rows), _run_mentions(rows), storage_root)
    return rows


def save_run(spark: SparkSession, root: str) -> DataFrame:
    """Store each snapshot file as one run and return the stored mention table.

    Storing writes ``posts_raw`` and ``stock_mentions`` partitioned by date and run id;
    storing the same runs again replaces their partitions, so the result is unchanged.
    """
    folder = job_folder(spark, "save_run")
    rows = store_runs(spark, root, folder)
    return storage.read_table(spark, folder, storage.STOCK_MENTIONS, _run_mentions(rows).schema).select("date", "run_id", "row_number", "ticker")


def mention_facts(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """One date's stored mentions joined to their rows' stored scores and labels.

    ``day`` defaults to the latest valid file date.
    """
    facts = mention_facts_of(load_snapshots(spark, root))
    chosen = _chosen_day(load_snapshots(spark, root), day)
    return facts.where(F.col("date") == chosen)


def _chosen_day(snapshots: DataFrame, day: date | None):
    if day is not None:
        return F.lit(day)
    return snap.usable_rows(snapshots).agg(F.max("date")).scalar()


def dedupe_run_posts(spark: SparkSession, root: str) -> DataFrame:
    """Per url, the file of its latest stored copy: latest date, then latest HHmm."""
    usable = snap.usable_rows(load_snapshots(spark, root)).withColumn(
        "_t", F.coalesce(snap.file_time(F.col("source_file")), F.lit(-1))
    )
    latest = usable.groupBy("url").agg(
        F.max_by(F.struct("source_file", "date"), F.struct("date", "_t", "source_file")).alias("k")
    )
    return latest.select("url", "k.source_file", "k.date")


def ticker_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stored date and ticker, mentions by overall label."""
    return summaries.ticker_label_counts(mention_facts_of(load_snapshots(spark, root)))


def forum_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per stored date and ticker, mentions per forum as a map and as JSON."""
    return summaries.forum_breakdown(mention_facts_of(load_snapshots(spark, root)))


# ---------------------------------------------------------------- summaries


def replace_day_summary(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """Delete one date's stored summary and rebuild it from that date's stored mentions.

    The runs are stored first; the date's summary is then removed (also when no new row
    results) and rewritten from the stored mentions and posts of that date.
    """
    folder = job_folder(spark, "replace_day_summary")
    rows = store_runs(spark, root, folder)
    chosen = day or rows.agg(F.max("date")).first()[0]
    summary = rebuild_day(spark, folder, chosen, _posts_raw(rows).schema, _run_mentions(rows).schema)
    return summary


def rebuild_day(spark: SparkSession, storage_root: str, day: date, post_schema=None, mention_schema=None) -> DataFrame:
    """Rebuild one summary date from the stored tables, replacing what was there."""
    posts = storage.read_table(spark, storage_root, storage.POSTS_RAW, post_schema).where(F.col("date") == F.lit(day))
    mentions = storage.read_table(spark, storage_root, storage.STOCK_MENTIONS, mention_schema).where(F.col("date") == F.lit(day))
    facts = mentions.join(posts, ["date", "run_id", "row_number"])
    summary = summaries.summarize_mentions(facts).select(*summaries.SUMMARY_COLUMNS)
    storage.replace_summary_dates(summary, storage_root, {day})
    return storage.read_summary_date(spark, storage_root, day, summary.schema).select(*summaries.SUMMARY_COLUMNS)


def rebuild_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every stored table and the exported views from the snapshot archive.

    The archive is checked for at least one usable file before anything is replaced.
    Skipped file names are written to the job folder. Returns the rebuilt summary S.
    """
    from tickerpulse.plans import dashboard

    snapshots = load_snapshots(spark, root)
    usable = snap.usable_rows(snapshots)
    if usable.limit(1).count() == 0:
        raise ValueError("no snapshot file with a valid forum_analysis_complete_yyyyMMdd name; nothing replaced")
    folder = job_folder(spark, "rebuild_history")
    _report_skipped(snapshots, folder)
    store_runs(spark, root, folder)
    summary = history_summary(snapshots)
    storage.write_summary_dates(summary, folder)
    stored = storage.read_table(spark, folder, storage.DAILY_SUMMARY, summary.schema).select(*summaries.SUMMARY_COLUMNS)
    dashboard.write_exports(stored, f"{folder}/exports")
    return stored
