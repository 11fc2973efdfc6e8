"""What the streaming jobs keep between batches: tables under one folder.

A batch reads only what earlier batches stored and replaces its own partition, so a batch
that runs again after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerpulse.sources import storage

# Files that one batch takes at most. A table of many files then needs few batches.
FILES_AT_ONCE = 1000


def read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """A state table with its declared schema, also before it has any rows."""
    if not storage.exists(spark, root, name):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(storage.table_dir(root, name))


def replace_batch(rows: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Store a batch's rows in place of what an earlier try of the same batch stored."""
    rows.write.mode("overwrite").parquet(f"{storage.table_dir(root, name)}/batch_id={batch_id}")


def files(spark: SparkSession, folder: str, file_glob: str, schema: StructType, max_files: int = FILES_AT_ONCE) -> DataFrame:
    """The Parquet files of a folder as a stream."""
    reader = spark.readStream.format("parquet").schema(schema).option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", str(max_files)).load(folder)


def apply_all(stream: DataFrame, root: str, apply_batch: Callable[[DataFrame, int], None], checkpoint: str = "_checkpoint") -> None:
    """Feed all that a stream has not yet given to ``apply_batch``; a later call goes on from there."""
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", f"{root}/{checkpoint}")
    writer.trigger(availableNow=True).start().awaitTermination()


def drain(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    schema: StructType,
    root: str,
    apply_batch: Callable[[DataFrame, int], None],
    max_files: int = FILES_AT_ONCE,
    checkpoint: str = "_checkpoint",
) -> None:
    """Feed the Parquet files not yet seen to ``apply_batch``."""
    apply_all(files(spark, folder, file_glob, schema, max_files), root, apply_batch, checkpoint)


def largest(rows: DataFrame, column: str):
    return rows.agg(F.max(column)).first()[0]
