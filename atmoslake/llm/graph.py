"""Connected components of a large graph, by alternating star contractions.

Every step hangs the neighbours of a node on the smallest node around it, so
long chains fold up in a logarithmic number of steps.  Only (node, node) rows
move, sums are taken before the shuffle, and joins on a busy node are split by
adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.llm.staging import stored


def _pairs(df: DataFrame) -> DataFrame:
    return df.where("a <> b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _pairs(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return _pairs(down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .union(least.select("a", "least")))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; component is its smallest node.

    `edges` has two columns of node ids; rows with a null end are ignored.
    """
    edges = stored(_pairs(edges.toDF("a", "b").dropna()), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before or not state[0]:
            break
        before = tuple(state)
        edges = stored(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
