"""How text filters interact: what each removes in every order, kept current by a stream.

Documents arrive as files in micro-batches. Four filters look at a text alone: A drops
texts of under 100 words, B those with under 80 % different words, C those with over 10 %
capitals, D those with any of ``#$%&*|``. Filter E drops a copy of a text with a smaller
id anywhere in the table, which a later file can still bring. So the stream keeps, for
each text, the smallest id seen and what was counted for it. When a smaller id arrives,
the count that the earlier holder had without E is taken back and added again with E.

The stores under one folder are the state: ``first_texts`` logs each text's holders of the
smallest id, and ``part_counters`` the changes to the number of documents per part, failed
filters and labels. Every write replaces its batch's own partition, so a batch that runs
again changes nothing, and a later run takes up only new files. Each batch reads the
log of texts once (some 60 bytes per text); ``BATCHES`` bounds how often one run does so.
Copies are added up per part before they meet, so a common text is a few rows.

Nulls and odd rows: a null text counts as empty, a null part as the empty string; a null
id counts as larger than all others and has no labels; rows that repeat a text's smallest
id are not copies of each other; an empty table gives an empty result; other columns are
ignored. Labels are read as they are when a document arrives.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm.rows import read_table, small_arrow_batches, stored
from tickerpulse.session import job_folder
from tickerpulse.sources import storage, tables

COPY = "E"
FILTERS = "ABCD" + COPY
SIGNS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BATCHES = 8
LAST_ID = (1 << 63) - 1

KIND = ["part", "fails", "good", "toxic"]
KIND_SQL = "part string, fails string, good boolean, toxic boolean"
STATE = {
    "first_texts": f"digest binary, id long, {KIND_SQL}, n long, batch_id long",
    "part_counters": f"{KIND_SQL}, n long, batch_id long",
}


def failed_alone(raw: bytes, letters: int) -> str:
    """The filters that a text fails whatever the other texts are."""
    words = raw.split()
    return "".join(
        name
        for name, fails in (
            ("A", len(words) < 100),
            ("B", 100 * len(set(words)) < 80 * len(words)),
            ("C", 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 10 * letters),
            ("D", len(raw.translate(None, SIGNS)) < len(raw)),
        )
        if fails
    )


def judged(text: Column) -> Column:
    """A struct (fails, digest) for each text."""
    kind = pa.struct([("fails", pa.string()), ("digest", pa.binary())])

    @F.arrow_udf("fails string, digest binary")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            text = t.as_py() or ""
            raw = text.encode()
            out.append({"fails": failed_alone(raw, len(text)), "digest": hashlib.sha256(raw).digest()})
        return pa.array(out, kind)

    return of(text)


def _state(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A store with its declared schema, also before it has any rows."""
    if not storage.exists(spark, root, name):
        return spark.createDataFrame([], STATE[name])
    return spark.read.schema(STATE[name]).parquet(storage.table_dir(root, name))


def apply_batch(docs: DataFrame, batch_id: int, root: str, labels: DataFrame) -> None:
    """Count a batch of documents (id, part, text) and take back what it overtakes."""
    rows = docs.select("id", F.coalesce("part", F.lit("")).alias("part"), judged(F.col("text")).alias("t")).select("id", "part", "t.*")
    rows = rows.join(labels, "id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")} | {"id": F.coalesce("id", F.lit(LAST_ID))})
    by_id = rows.groupBy("digest", "id", *KIND).agg(F.count("*").alias("n"))
    texts = by_id.groupBy("digest", *KIND).agg(F.min("id").alias("id"), F.min_by("n", "id").alias("at_first"), F.sum("n").alias("n"))
    texts = stored(texts, "audited_texts")

    earlier = _state(texts.sparkSession, root, "first_texts").filter(F.col("batch_id") < batch_id)
    both = texts.withColumn("held", F.lit(False)).unionByName(earlier.select("digest", *KIND, "id", F.col("n").alias("at_first"), "n", F.lit(True).alias("held")))
    of_text = Window.partitionBy("digest")
    both = both.withColumns({"first": F.min("id").over(of_text), "held_first": F.min(F.when(F.col("held"), F.col("id"))).over(of_text)})
    both = stored(both.filter("not held or (id = held_first and first < held_first)"), "audited_changes")

    found = both.filter("not held and id = first").select("digest", "id", *KIND, F.col("at_first").alias("n"))
    _replace_batch(found, root, "first_texts", batch_id)

    alone = F.when(F.col("held"), -F.col("n")).when(F.col("id") == F.col("first"), F.col("at_first")).otherwise(F.lit(0))
    copies = F.when(F.col("held") | (F.col("id") > F.col("first")), F.col("n")).otherwise(F.col("n") - F.col("at_first"))
    changes = F.array(F.struct(F.col("fails"), alone.alias("n")), F.struct(F.concat("fails", F.lit(COPY)).alias("fails"), copies.alias("n")))
    changed = both.select("part", "good", "toxic", F.explode(changes).alias("c")).select("part", "good", "toxic", "c.*")
    _replace_batch(changed.groupBy(*KIND).agg(F.sum("n").alias("n")).filter("n <> 0"), root, "part_counters", batch_id)


def _replace_batch(rows: DataFrame, root: str, name: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{storage.table_dir(root, name)}/batch_id={batch_id}")


def count_documents(
    spark: SparkSession,
    folder: str,
    files: str,
    root: str,
    labels: DataFrame,
    id_col: str = "doc_id",
    part_col: str = "lang",
    text_col: str = "text",
    batches: int = BATCHES,
) -> DataFrame:
    """Take the files of ``folder`` that fit the pattern ``files`` and are not yet counted
    into the state under ``root``, in about so many batches; returns the counters:
    part, fails, good, toxic, n. ``labels`` has the columns id, good and toxic."""
    small_arrow_batches(spark)
    table = spark.read.option("pathGlobFilter", files).parquet(folder)
    at_once = -(-max(1, len(table.inputFiles())) // batches)
    docs = spark.readStream.schema(table.schema).option("pathGlobFilter", files).option("maxFilesPerTrigger", at_once).parquet(folder)
    docs = docs.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"), F.col(text_col).alias("text"))
    stream = docs.writeStream.foreachBatch(lambda batch, i: apply_batch(batch, i, root, labels))
    stream.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return _state(spark, root, "part_counters").groupBy(*KIND).agg(F.sum("n").alias("n")).filter("n <> 0")


def interactions(counters: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, per part, from the counters."""
    orders = ["".join(order) for order in permutations(filters)]
    steps = counters.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.lit(list(range(1, len(filters) + 1)))))
    steps = steps.withColumns({"filter": F.expr("substr(filter_order, step, 1)"), "before": F.expr("substr(filter_order, 1, step - 1)")})
    steps = steps.withColumns({"failing": F.expr("contains(fails, filter)"), "reached": F.expr("translate(before, fails, '') = before")})

    def total(which: str, value: str = "n") -> Column:
        return F.coalesce(F.expr(f"sum({value}) filter (where {which})"), F.lit(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total("reached and not failing").alias("kept"),
        total("reached and failing").alias("removed"),
        total("failing and not reached").alias("redundant"),
        total("fails = filter").alias("unique_fails"),
        total("reached and failing and good").alias("good_lost"),
        total("reached and failing and toxic").alias("toxic_lost"),
        # of the filters that a document fails, each comes first in an equal share of all orders
        total("failing", f"n * ({len(orders)} div length(fails))").alias("shapley"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the five filters over all documents, per language."""
    labels = read_table(spark, sf_dir, "labels").groupBy(F.col("doc_id").alias("id"))
    labels = labels.agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    folder, files = tables.stream_location(spark, sf_dir, "documents")
    return interactions(count_documents(spark, folder, files, job_folder(spark, "filter_audit"), labels))
