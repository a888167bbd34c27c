"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.tables import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge with the least neighbour of its ``node``, or the node itself if that is less."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for every node that has an edge.

    ``edges`` has two long columns, ``node`` and ``other``, in any direction;
    rows with a null are left out.  Every round links the larger neighbours of
    each node to its least neighbour, then does the same for the smaller ones,
    until only links to the component's least node are left.  Nodes with many
    edges are no problem: their least neighbour is found by partial minima.
    """
    swap = lambda df: df.select(F.col("other").alias("node"), F.col("node").alias("other"))
    down = lambda df: df.filter("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    links = stored(down(edges.select("node", "other")), "components")
    before = state(links)
    while before[0]:
        near = _with_least(links.union(swap(links))).filter("other > node")
        links = down(near.select(F.col("other").alias("node"), F.col("least").alias("other")))
        near = _with_least(links)
        links = stored(down(near.select(F.col("other").alias("node"), F.col("least").alias("other"))
                            .union(near.select("node", F.col("least").alias("other")))), "components")
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.union(roots.select("node", "node")).toDF("node", "component")
