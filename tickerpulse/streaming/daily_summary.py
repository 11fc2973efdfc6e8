"""Keep the per-day, per-ticker summary current from a stream of snapshot rows.

Each micro-batch stores its usable rows as one run (``run_id`` = ``batch-<id>``), then
rebuilds only the summary dates the batch touched, from every run stored for them.
A replayed batch rewrites its own run partitions, so a restart from the checkpoint
never counts a row twice, and the drained result equals the batch rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import summaries
from tickerpulse.session import job_folder
from tickerpulse.sources import snapshots as snap
from tickerpulse.sources import storage, tables
from tickerpulse.sources.tables import SNAPSHOT_THREADS
from tickerpulse.streaming import state

FACT_COLUMNS = [
    "forum",
    "overall_sentiment",
    "post_score",
    "comment_score",
    "overall_score",
    "num_comments_analyzed",
]


def snapshot_stream(spark: SparkSession, folder: str, file_glob: str = "snapshot_threads*.parquet", max_files: int = state.FILES_AT_ONCE) -> DataFrame:
    """Snapshot rows as a stream of Parquet files, read with the declared schema."""
    return (
        spark.readStream.format("parquet")
        .schema(SNAPSHOT_THREADS)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", str(max_files))
        .load(folder)
    )


def apply_batch(batch: DataFrame, batch_id: int, storage_root: str) -> None:
    """Store one batch as a run and refresh the summary dates it touches."""
    spark = batch.sparkSession
    run_id = f"batch-{batch_id:08d}"
    usable = snap.usable_rows(batch).withColumn("row_number", F.monotonically_increasing_id()).persist()
    if usable.limit(1).count() == 0:
        usable.unpersist()
        return
    typed = snap.typed_snapshot(usable, keys=("date", "row_number")).withColumn("run_id", F.lit(run_id))
    facts_of_batch = usable.select(
        "date", "row_number", F.explode(snap.ticker_list(F.col("mentioned_tickers"))).alias("ticker")
    ).withColumn("run_id", F.lit(run_id))
    storage.store_run(typed, facts_of_batch, storage_root)
    days = [r["date"] for r in facts_of_batch.select("date").distinct().collect()]  # the few dates of a batch
    if not days:
        usable.unpersist()
        return
    touched = F.col("date").isin(days)
    posts = storage.read_table(spark, storage_root, storage.POSTS_RAW, typed.schema).where(touched)
    stored = storage.read_table(spark, storage_root, storage.STOCK_MENTIONS, facts_of_batch.schema).where(touched)
    facts = stored.join(posts.select("date", "run_id", "row_number", *FACT_COLUMNS), ["date", "run_id", "row_number"])
    summary = summaries.summarize_mentions(facts).select(*summaries.SUMMARY_COLUMNS)
    storage.write_summary_dates(summary, storage_root)
    usable.unpersist()


def run_stream(spark: SparkSession, source_folder: str, storage_root: str, file_glob: str, max_files: int = state.FILES_AT_ONCE) -> None:
    """Drain the available snapshot files into the stored tables (restartable)."""
    query = (
        snapshot_stream(spark, source_folder, file_glob, max_files)
        .writeStream.foreachBatch(lambda df, i: apply_batch(df, i, storage_root))
        .option("checkpointLocation", f"{storage_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_summary(spark: SparkSession, storage_root: str) -> DataFrame:
    schema = summaries.summary_schema(spark)
    if not storage.exists(spark, storage_root, storage.DAILY_SUMMARY):
        return spark.createDataFrame([], schema)
    return storage.read_table(spark, storage_root, storage.DAILY_SUMMARY, schema).select(*summaries.SUMMARY_COLUMNS)


def stream_daily_summary(spark: SparkSession, root: str, storage_root: str | None = None) -> DataFrame:
    """Stream the snapshot table of a tables folder into a fresh (or given) store."""
    target = storage_root or job_folder(spark, "stream_daily_summary")
    folder, files = tables.stream_location(spark, root, "snapshot_threads")
    run_stream(spark, folder, target, files)
    return stored_summary(spark, target)
