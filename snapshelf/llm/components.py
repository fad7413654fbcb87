"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshelf.functions.ordering import require_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Smallest member of each node's component, as (``node``, ``root``).

    ``edges`` has two columns of one orderable type.  Each round links every
    node's larger neighbours, then its smaller ones, to the smallest of them,
    until only stars are left; the number of rounds grows with the logarithm of
    the largest component.  Nodes without edges and null ends are left out.
    """
    require_checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        edges = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        near = edges.join(low, "a")
        edges = near.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = edges.union(near.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
