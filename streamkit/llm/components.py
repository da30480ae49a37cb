"""Connected components of a graph of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.session import stored


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node among them and itself."""
    around = edges.select("a", "b")
    if larger:
        around = around.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    links = around.join(least, "a")
    moved = links.where("b > a" if larger else "b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; ``root`` is the smallest node reachable from it.

    ``links`` holds pairs ``a, b`` of whole numbers in any order; nulls and
    links of a node to itself are ignored.  Each pass takes a few joins whose
    results are stored, and the number of passes grows with the logarithm of
    the longest path.  A node with very many links costs one partial
    aggregate row per task.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = mark
        edges = stored(_starred(_starred(edges, larger=True), larger=False), "links")
