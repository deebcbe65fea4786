"""Connected components of an edge table, by alternating large-star and small-star steps.

Each step is a grouped minimum and a join, so a node with very many edges is
combined on the map side and its join partition can be split.  No edges or
labels reach the driver, only one fingerprint per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.llm.staging import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or smaller and equal) neighbours of each node to its smallest neighbour."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = around.join(least, "a")
    moved = linked.where("b > a" if large else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; the component is its smallest reachable node.

    ``edges`` has two columns of node ids.  Loops, repeats and nulls are ignored; an empty
    table gives an empty result.
    """
    a, b = edges.columns
    edges = stage(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "edges")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        edges = stage(_star(_star(edges, large=True), large=False), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
