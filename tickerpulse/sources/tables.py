"""Declared schemas of the landed tables and a loader that never infers them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FEED_POSTS = _schema(
    ("post_id", LongType()),
    ("forum", StringType()),
    ("title", StringType()),
    ("selftext", StringType()),
    ("author", StringType()),
    ("score", LongType()),
    ("created_utc", DoubleType()),
    ("permalink", StringType()),
    ("fetched_at", TimestampType()),
)

FEED_COMMENTS = _schema(
    ("comment_id", LongType()),
    ("post_id", LongType()),
    ("position", LongType()),
    ("depth", IntegerType()),
    ("body", StringType()),
    ("author", StringType()),
    ("created_utc", DoubleType()),
    ("fetched_at", TimestampType()),
)

SNAPSHOT_THREADS = _schema(
    ("source_file", StringType()),
    ("forum", StringType()),
    ("post_title", StringType()),
    ("post_content", StringType()),
    ("post_author", StringType()),
    ("post_score", StringType()),
    ("num_comments", StringType()),
    ("created", StringType()),
    ("comments", StringType()),
    ("url", StringType()),
    ("mentioned_tickers", StringType()),
    ("post_sentiment", StringType()),
    ("post_word_score", StringType()),
    ("comment_sentiment", StringType()),
    ("comment_score", StringType()),
    ("comment_word_scores", StringType()),
    ("overall_sentiment", StringType()),
    ("overall_score", StringType()),
    ("num_comments_analyzed", StringType()),
)

QUOTE_RESPONSES = _schema(
    ("ticker", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("payload", StringType()),
)

TRAINING_THREADS = _schema(
    ("example_id", LongType()),
    ("forum", StringType()),
    ("post_title", StringType()),
    ("post_content", StringType()),
    ("comments", StringType()),
    ("sentiment_label", StringType()),
)

TICKER_ALIASES = _schema(("ticker", StringType()), ("alias", StringType()), ("kind", StringType()))

WORD_LISTS = _schema(("word", StringType()), ("list_name", StringType()), ("weight", DoubleType()))

LEXICON_TERMS = _schema(("term", StringType()), ("weight", DoubleType()), ("source", StringType()))

# Assembled threads, the unit the live jobs pass around.
THREADS = _schema(
    ("post_id", LongType()),
    ("forum", StringType()),
    ("post_title", StringType()),
    ("post_content", StringType()),
    ("post_author", StringType()),
    ("upvotes", LongType()),
    ("num_comments", LongType()),
    ("created", TimestampType()),
    ("comments", ArrayType(StringType())),
    ("url", StringType()),
)

SCHEMAS = {
    "feed_posts": FEED_POSTS,
    "feed_comments": FEED_COMMENTS,
    "snapshot_threads": SNAPSHOT_THREADS,
    "quote_responses": QUOTE_RESPONSES,
    "training_threads": TRAINING_THREADS,
    "ticker_aliases": TICKER_ALIASES,
    "word_lists": WORD_LISTS,
    "lexicon_terms": LEXICON_TERMS,
}


def table_path(root: str, name: str) -> str:
    """Where a named table lives under a tables folder."""
    return os.path.join(root, f"{name}.parquet")


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """The folder and file pattern under which a stream finds a table's files: the table's
    own folder, or the tables folder when the table is a single file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return table_path(root, name), "*.parquet"
    return root, f"{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_with_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its storage order: ``_file`` and ``_row_index`` within the file."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(root, name))
        .select("*", "_metadata.file_path", "_metadata.row_index")
        .withColumnRenamed("file_path", "_file")
        .withColumnRenamed("row_index", "_row_index")
    )
