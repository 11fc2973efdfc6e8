"""Exact deduplication over an extendible-hash index kept in shared files.

Texts are equal when identical after lower-casing A-Z. A directory maps the low bits of a
text's hash to a bucket; a bucket that holds too many rows is split by one more bit. Every
row reaches its bucket through the directory. There texts are compared by their bytes: a
copy adds only to the count and to the largest id of its text. Copies meet within their
task first, so a text that a third of all rows share costs one entry per task. Owner tasks
take ranges of (bucket, hash), chain the different texts that share a hash, and write the
chains to files under the shared job folder, where each row finds its link.

Nulls and odd rows: a null text counts as empty; a null doc_id never wins over a
non-null one; of repeated rows with the winning doc_id one is kept; an empty table gives
an empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm.rows import ascii_lower, first_of_repeats, joined_to_groups, packed, read_table, stored

DIRECTORY_BITS = 14
BUCKET_ROWS = 100_000


def bucket_directory(rows: DataFrame, capacity: int = BUCKET_ROWS, bits: int = DIRECTORY_BITS) -> DataFrame:
    """The directory after all splits: for each cell (low ``bits`` of a hash) its bucket's
    depth and number. A bucket's depth is the least at which it holds at most ``capacity``
    rows; at the full depth it stays whole. The directory has at most 2^bits rows."""
    cells = rows.groupBy(cell(bits).alias("cell")).agg(F.count("*").alias("held"))
    levels = cells.select("cell", "held", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "bucket", F.expr("cell & (shiftleft(1L, depth) - 1)")
    )
    fits = levels.groupBy("depth", "bucket").agg(F.sum("held").alias("total")).filter((F.col("total") <= capacity) | (F.col("depth") == bits))
    return levels.join(fits, ["depth", "bucket"]).groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("place"))


def cell(bits: int) -> Column:
    return F.col("hash").bitwiseAND(F.lit((1 << bits) - 1).cast("long"))


def build_index(docs: DataFrame, hashes: DataFrame, capacity: int = BUCKET_ROWS, bits: int = DIRECTORY_BITS) -> DataFrame:
    """The stored index of documents (id, text, hash): per bucket and hash the chain of its
    texts as (digest, keep_id, group_size). ``hashes`` holds the column hash alone."""
    directory = F.broadcast(stored(bucket_directory(hashes, capacity, bits), "text_directory"))  # at most 2^bits rows
    placed = docs.withColumn("cell", cell(bits)).join(directory, "cell")
    links = placed.groupBy("place", "hash", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    link = F.struct(F.sha2("text", 256).alias("digest"), "keep_id", "group_size").alias("link")
    owned = links.select("place", "hash", link).repartitionByRange("place", "hash")
    return stored(owned.groupBy("place", "hash").agg(F.collect_list("link").alias("chain")), "text_index")


def _texts(docs: DataFrame, id_col: str, text_col: str, hashed=F.xxhash64) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("text")).withColumn("hash", hashed("text"))


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hashed=F.xxhash64, **limits: int) -> DataFrame:
    """Per row: the id of the copy that stays, the group's size and whether this row stays."""
    texts = _texts(docs, id_col, text_col, hashed)
    rows = stored(texts.select("id", "hash", F.sha2("text", 256).alias("digest")), "text_hashes")
    links = build_index(texts, rows, **limits).select("hash", F.inline("chain"))
    found = joined_to_groups(rows, links, ["hash", "digest"], "group_size")
    stays = F.col("id").eqNullSafe(F.col("keep_id"))
    nth = F.row_number().over(Window.partitionBy("digest", "id").orderBy(F.lit(0)))
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        (stays & (nth == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that stay, unchanged: of equal texts the one with the largest id."""
    texts = _texts(docs, id_col, text_col)
    chains = build_index(texts, stored(texts.select("hash"), "text_hashes"))
    links = chains.select("hash", (F.size("chain") == 1).alias("alone"), F.inline("chain")).drop("group_size")
    rows = packed(docs, id=F.col(id_col), hash=F.xxhash64(ascii_lower(F.col(text_col))))
    # A row is looked up by its hash and id together, so no common text gathers in one task.
    key = ["hash", "id_hash"]
    found = rows.withColumn("id_hash", F.xxhash64("id")).join(links.withColumn("id_hash", F.xxhash64("keep_id")), key)
    same = F.col("alone") | (F.sha2(ascii_lower(F.col(f"row.`{text_col}`")), 256) == F.col("digest"))
    return first_of_repeats(found.filter(F.col("id").eqNullSafe(F.col("keep_id")) & same), *key, "digest").select("row.*")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return duplicate_report(read_table(spark, sf_dir, "documents"))
