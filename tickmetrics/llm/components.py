"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.session import cut_lineage


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours of each vertex to the least vertex among them and itself.

    The least neighbour comes from a grouped minimum, which combines before its
    shuffle, so a vertex with very many edges is not gathered in one task.
    """
    if larger_only:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = near.join(least, "a")
    if larger_only:
        out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select("b", "low").unionByName(least.select(F.col("a").alias("b"), "low"))
        out = out.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return out.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every vertex of ``edges(a, b)`` that is not its component's least.

    Alternates two steps, each a grouped minimum and a join: link the larger
    neighbours of every vertex to its least neighbour, then the smaller ones.
    Both keep the components, and the edges end as stars around each least
    vertex, after a few rounds for groups that are already nearly stars.
    Edges with a null end and loops are ignored; repeated edges count once.
    """
    def summary(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.select("a", "b").filter("a <> b")
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = summary(edges)
    while before[0]:
        edges = cut_lineage(_to_least(_to_least(edges, True), False))
        after = summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
