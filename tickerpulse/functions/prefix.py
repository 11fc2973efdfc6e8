"""Running maximum over a global order, without one task for the whole table.

For every row: the largest ``value`` among rows whose ``order`` is strictly smaller.
Rows are range-partitioned on ``order`` (equal keys share a partition); inside each
partition a range window gives the local running maximum, and a table with one row
per partition gives the maximum of all earlier partitions. The ranged rows are read twice
(for the per-partition maxima and for the local running maximum); a range shuffle
samples its input to pick its bounds, so they are checkpointed once into the shared
checkpoint folder and both reads use that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.session import checkpoint_root


def max_before(df: DataFrame, order_col: str, value_col: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: max of ``value_col`` over rows with a strictly smaller ``order_col`` (a timestamp)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_o", F.unix_micros(F.col(order_col)))
    )
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy("_o").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = (
        ranged.groupBy("_part")
        .agg(F.max(value_col).alias("_pmax"))
        .withColumn("_before_part", F.max("_pmax").over(earlier))
        .select("_part", "_before_part")
    )
    with_local = ranged.withColumn("_local", F.max(value_col).over(local))
    return (
        with_local.join(F.broadcast(per_part), "_part", "left")
        .withColumn(name, F.greatest("_local", "_before_part"))
        .drop("_part", "_o", "_local", "_before_part")
    )
