"""Connected components of a graph held as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.sources.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its smallest node.

    Each round hangs the larger neighbours of every node on its smallest one, then the smaller ones too.  The edge
    table never grows, no task holds a node's whole neighbourhood, and the number of rounds grows with the logarithm
    of the number of nodes.  Loops are ignored; nodes without an edge do not appear.
    """
    edges = staged(_ordered(edges), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = _ordered(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("edge")).select("edge.*")
        edges = staged(_ordered(small), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").unionByName(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
