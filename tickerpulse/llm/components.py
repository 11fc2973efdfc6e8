"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.rows import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) to (node, component), the component being its smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until every component is a star around its smallest node. The
    number of passes grows with the logarithm of the component sizes. Each pass is stored,
    and only a count and a checksum reach the driver. Nodes without edges are left out.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, seen = stored(pairs, "links"), None
    while (mark := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = mark
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        pairs = stored(smaller.select("e.*").filter("a <> b").distinct(), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
