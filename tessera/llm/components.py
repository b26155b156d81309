"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge; component is its smallest node.

    Each round ties every node's larger neighbours to its smallest neighbour, then
    every node to the smallest of its smaller ones, until nothing changes. The number
    of rounds grows with the logarithm of the longest path. Every round is stored, so
    a lost executor costs one round, and only two numbers reach the Spark driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    linked = edges.where(F.col(a) != F.col(b)).distinct()
    pairs = linked.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    state = _state(pairs)
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = larger.where("u <> v").distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        tied = larger.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = lowest.select("u", F.col("low").alias("v")).union(tied).distinct().checkpoint()
        new_state = _state(pairs)
        if new_state == state:
            break
        state = new_state
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
