"""Dense 1-based position of each row within its group, without one task per group.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to one task, so
one thread holding a tenth of all comments would sort in a single task. Here the rows
are range-partitioned on (group, order): a hot group is spread over many partitions in
order. Each partition numbers its rows; a small table of (partition, group) blocks
gives, for every block, how many rows of the group lie in earlier partitions.

The ranged rows are read twice (to count the blocks and to number the rows), and a range
shuffle samples its input to pick its bounds, so two evaluations could cut the data
differently. The numbered partitions are therefore checkpointed once into the shared
checkpoint folder and both reads use that copy. Group and order columns together must
identify a row, and group keys must not be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.session import checkpoint_root


def ordinal_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of the row in its group, by ``order_cols``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        ranged.groupBy("_part", *group_cols)
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select("_part", *group_cols, "_first", "_before")
    )
    return (
        ranged.join(blocks, ["_part", *group_cols])
        .withColumn(name, (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)).cast("int"))
        .drop("_part", "_row", "_first", "_before")
    )
