"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of `edges` (a, b).

    Alternates two contractions until each component is a star around its smallest
    node: every node hands its larger neighbours, and then its smaller ones, to the
    smallest node it knows. The number of passes grows with the logarithm of the
    graph's size. Nodes without an edge to another node are not returned.
    """
    edges = written(edges.select("a", "b").filter("a != b")
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hand_over(both, "b > a").distinct()
        edges = written(_hand_over(edges, "true").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _hand_over(edges: DataFrame, which: str) -> DataFrame:
    """Link the neighbours b of a that fulfil `which`, and a itself, to the smallest node around a."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(smallest, "a").filter(which).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = smallest.select("a", F.col("least").alias("b"))
    return linked.unionByName(own).filter("a != b")
