"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.session import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every end of an edge (``a``, ``b``).

    Large and small stars alternate: each pass hangs a node's neighbours on its
    smallest one, so paths shrink geometrically, and a node with any number of
    neighbours is only ever aggregated and joined.
    """
    edges = staged(_directed(edges), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: neighbours above a node go to the smallest of all.
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = _directed(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Small star: the node and its neighbours below go to the smallest of those.
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(below, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = staged(_directed(small.unionByName(below.select("a", F.col("least").alias("b")))), "edges")
        if _mark(after) == _mark(edges):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = after


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def shared_value_links(rows: DataFrame, node: str, values: str) -> DataFrame:
    """Edges (``a``, ``b``) between the nodes that share a value; ``values`` is an array column, nulls link nothing.

    All holders of a value hang on the smallest of them, so a value with n holders
    gives n - 1 edges, not one for each pair.
    """
    held = rows.select(node, F.explode(values).alias("_value")).where(
        F.col("_value").isNotNull() & F.col(node).isNotNull()).distinct()
    least = held.groupBy("_value").agg(F.min(node).alias("_least"), F.count("*").alias("_n")).where("_n > 1")
    return held.join(least, "_value").where(F.col(node) != F.col("_least")).select(
        F.col(node).alias("a"), F.col("_least").alias("b")).distinct()
