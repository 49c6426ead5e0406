"""Checkpoints that survive lost executors, and connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.session import checkpoint_root


def durable(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder in ``spark.checkpoint.dir``, which must be set."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that a link ``(a, b)`` names: the smallest node it can reach.

    Alternates large-star and small-star steps until the edges stay the same, after a number
    of rounds that is logarithmic in the longest path.  All minima are pre-aggregated, and the joins
    have one row a node on one side, so a node with very many links can be split between tasks.
    """
    edges = durable(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                    .where("hi > lo").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        before = state
        both = edges.toDF("u", "v").union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
        edges = durable(small.select("e.*").where("hi > lo").distinct())
