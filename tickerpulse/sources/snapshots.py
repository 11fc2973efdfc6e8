"""Scored thread snapshots: file names, typing, CSV reading and writing.

A snapshot is one CSV file per run, named ``forum_analysis_complete_YYYYMMDD_HHMM.csv``;
its rows are threads with their stored tickers and scores, every column as text. The
landed table ``snapshot_threads`` keeps the file name in ``source_file``.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.lists import decode_double_list, decode_string_list
from tickerpulse.functions.numbers import parse_double, parse_long
from tickerpulse.functions.time import parse_utc_timestamp
from tickerpulse.sources.tables import SNAPSHOT_THREADS, THREADS

FILE_PREFIX = "forum_analysis_complete_"
FILE_SUFFIX = ".csv"
STAMPED_NAME = r"^forum_analysis_complete_([0-9]{8})_([0-9]{4})\.csv$"
SCORE_COLUMNS = ("post_score", "post_word_score", "comment_score", "overall_score")


def file_date(name: Column) -> Column:
    """The date an archive file name carries in its fourth '_' field, else null.

    The name must start with the archive prefix and end in '.csv' (case-sensitive), and
    the field must be a real calendar date written yyyyMMdd.
    """
    field = F.split_part(name, F.lit("_"), F.lit(4))
    ok = name.startswith(FILE_PREFIX) & name.endswith(FILE_SUFFIX) & field.rlike(r"^[0-9]{8}$")
    return F.when(ok, F.try_to_date(field, "yyyyMMdd"))


def file_time(name: Column) -> Column:
    """Minutes after midnight of a fully stamped name's HHmm field, else null."""
    hhmm = F.regexp_extract(name, STAMPED_NAME, 2)
    hh = F.substring(hhmm, 1, 2).try_cast("int")
    mm = F.substring(hhmm, 3, 2).try_cast("int")
    return F.when((hhmm != "") & (hh < 24) & (mm < 60), hh * 60 + mm)


def file_stamp(name: Column) -> Column:
    """Date and time of a ``..._yyyyMMdd_HHmm.csv`` name as a UTC timestamp, else null."""
    day = F.regexp_extract(name, STAMPED_NAME, 1)
    hhmm = F.regexp_extract(name, STAMPED_NAME, 2)
    ok = (day != "") & file_date(name).isNotNull() & file_time(name).isNotNull()
    return F.when(ok, parse_utc_timestamp(F.concat(day, hhmm), "yyyyMMddHHmm"))


def usable_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of validly named files, with their ``date``."""
    return snapshots.withColumn("date", file_date(F.col("source_file"))).where(F.col("date").isNotNull())


def ticker_list(col: Column) -> Column:
    """Decoded ``mentioned_tickers``: list elements as written, repeats kept."""
    return decode_string_list(col)["values"]


def typed_snapshot(snapshots: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot rows with numbers, timestamps and decoded lists (one row per input row).

    ``keys`` are extra columns kept in front.
    """
    comments = decode_string_list(F.col("comments"))
    tickers = decode_string_list(F.col("mentioned_tickers"))
    scores = decode_double_list(F.col("comment_word_scores"))
    return snapshots.select(
        *keys,
        "source_file",
        "forum",
        "post_title",
        "post_content",
        "post_author",
        parse_double(F.col("post_score")).alias("post_score"),
        parse_long(F.col("num_comments")).alias("num_comments"),
        parse_utc_timestamp(F.col("created")).alias("created"),
        comments["values"].alias("comments"),
        "url",
        tickers["values"].alias("mentioned_tickers"),
        "post_sentiment",
        parse_double(F.col("post_word_score")).alias("post_word_score"),
        "comment_sentiment",
        parse_double(F.col("comment_score")).alias("comment_score"),
        scores["values"].alias("comment_word_scores"),
        "overall_sentiment",
        parse_double(F.col("overall_score")).alias("overall_score"),
        parse_long(F.col("num_comments_analyzed")).alias("num_comments_analyzed"),
    )


def decode_list_columns(snapshots: DataFrame) -> DataFrame:
    """The three list columns as arrays, and whether any of them needed the fallback."""
    comments = decode_string_list(F.col("comments"))
    tickers = decode_string_list(F.col("mentioned_tickers"))
    scores = decode_double_list(F.col("comment_word_scores"))
    return snapshots.select(
        "source_file",
        "url",
        comments["values"].alias("comments"),
        tickers["values"].alias("mentioned_tickers"),
        scores["values"].alias("comment_word_scores"),
        (comments["fallback"] | tickers["fallback"] | scores["fallback"]).alias("fallback"),
    )


def coerce_scores(snapshots: DataFrame) -> DataFrame:
    """The four stored score columns as doubles; bad values become null."""
    return snapshots.select("source_file", "url", *[parse_double(F.col(c)).alias(c) for c in SCORE_COLUMNS])


def run_file_name(day: date, run_id: str) -> str:
    """The snapshot file name of a run on a date."""
    return f"{FILE_PREFIX}{day:%Y%m%d}_{run_id}{FILE_SUFFIX}"


def scored_snapshot(scored: DataFrame) -> DataFrame:
    """Scored threads as snapshot rows, all columns text, under a file name of their date and
    run. Comments are stored as rows of their own, and single comments' scores are not kept."""
    name = F.concat(F.lit(FILE_PREFIX), F.date_format("date", "yyyyMMdd"), F.lit("_"), "run_id", F.lit(FILE_SUFFIX))
    created = F.date_format(F.to_utc_timestamp("created", F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    own = {
        "source_file": name,
        "created": created,
        "comments": F.lit(None),
        "mentioned_tickers": F.to_json("mentioned_tickers"),
        "comment_word_scores": F.lit(None),
    }
    return scored.select(*[own.get(c, F.col(c)).cast("string").alias(c) for c in SNAPSHOT_THREADS.names])


# ---------------------------------------------------------------- CSV files

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


# On read, a quoted empty field ("") comes back as this private-use character and is
# then turned into '', while an unquoted empty field is null: so null and '' both survive.
_EMPTY_MARK = "\ue000"

# Writer options: null is an unquoted empty field, '' is written as "".
WRITE_OPTIONS = {
    **{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")},
    "emptyValue": '""',
    "nullValue": "",
}


def _restore_empty(raw: DataFrame) -> DataFrame:
    text = [f.name for f in raw.schema.fields if f.dataType.typeName() == "string"]
    return raw.withColumns(
        {c: F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)) for c in text}
    )


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV data set written by ``write_csv_table`` with a declared schema."""
    raw = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).schema(schema).csv(path)
    return _restore_empty(raw)


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot CSV files (quoted multi-line text kept whole) and type their columns.

    ``source_file`` is the ``source_file=`` folder of a partitioned data set, or else the
    name of the file each row came from.
    """
    raw = read_csv_table(spark, path, SNAPSHOT_THREADS[1:])
    if "source_file" not in raw.columns:
        raw = raw.withColumn("source_file", F.col("_metadata.file_name"))
    return typed_snapshot(raw)


def write_csv_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a CSV data set with a header that ``read_csv_table`` reads back exactly.

    Null is an empty field and '' a quoted empty string, so both survive; quotes are
    doubled, newlines stay inside quoted fields and spaces are kept.
    """
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).partitionBy(*partition_by).csv(path)


def snapshot_folder(root: str, stamp: str) -> str:
    """The folder of a stamped snapshot data set."""
    return os.path.join(root, f"forum_posts_{stamp}")


def write_snapshot_csv(threads: DataFrame, root: str, stamp: str) -> str:
    """Write assembled threads as one stamped CSV data set; lists become JSON text."""
    path = snapshot_folder(root, stamp)
    write_csv_table(threads.withColumn("comments", F.to_json("comments")), path)
    return path


def read_threads_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a thread snapshot written by ``write_snapshot_csv`` back into the thread schema."""
    text_schema = THREADS.fromJson(THREADS.jsonValue())
    text_schema["comments"].dataType = SNAPSHOT_THREADS["comments"].dataType
    raw = read_csv_table(spark, path, text_schema)
    return raw.withColumn("comments", decode_string_list(F.col("comments"))["values"])
