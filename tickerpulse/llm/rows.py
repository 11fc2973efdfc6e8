"""Small helpers shared by the corpus operators: tables, stored steps and repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.session import job_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ARROW_ROWS = 2000
COMMON = 1000
SHARES = 200
_KEPT: dict = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared job folder and read it back, so that a lost executor
    costs only the tasks after it and later uses do not compute it again."""
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays. Null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def packed(docs: DataFrame, **values: Column) -> DataFrame:
    """The whole input row as the column ``row`` beside newly computed columns, so that
    no input column can clash with a working column."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[v.alias(k) for k, v in values.items()])


def drawn(share: float | Column, *key: Column | str) -> Column:
    """Whether a row falls into a sample of this share, by a hash of its key. Keys should
    tell rows apart, or a common one brings all its rows."""
    return F.xxhash64(*key).cast("double") / 2.0**64 + 0.5 <= share


def first_of_repeats(df: DataFrame, *key: str) -> DataFrame:
    """One row per key; which of the equal rows stays does not matter."""
    order = Window.partitionBy(*key).orderBy(F.lit(0))
    return df.withColumn("_nth", F.row_number().over(order)).filter("_nth = 1").drop("_nth")


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str, id_col: str = "id") -> DataFrame:
    """Join rows to the one row of their group, spreading common groups over tasks. The
    groups with over one in ``COMMON`` of all rows, fewer than ``COMMON``, are repeated for
    ``SHARES`` shares of their rows."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_common = F.col(size) > total / COMMON
    names = F.broadcast(groups.filter(is_common).select(*key, F.lit(True).alias("_common")))
    shares = F.when(is_common, F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    share = F.when(F.col("_common"), F.pmod(F.xxhash64(id_col), F.lit(SHARES)).cast("int")).otherwise(0)
    dealt = rows.join(names, key, "left").withColumn("_share", share).drop("_common")
    return dealt.join(groups.withColumn("_share", F.explode(shares)), [*key, "_share"]).drop("_share")


def once_per_worker(token: str, make, *args):
    """What ``make`` builds from its arguments, kept by a Python worker from task to task;
    only one object is kept, so the next job's replaces it, whatever its kind."""
    if token not in _KEPT:
        _KEPT.clear()
        _KEPT[token] = make(*args)
    return _KEPT[token]


def small_arrow_batches(spark: SparkSession) -> None:
    """Bound the rows that reach a Python worker at once, as documents can be long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ARROW_ROWS:
        spark.conf.set(key, str(ARROW_ROWS))
