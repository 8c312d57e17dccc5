"""Connected components of an edge table, by alternating star contractions.

Each pass points the neighbours of every node at the smallest node next to it
(first the larger neighbours, then the smaller ones) until the edges form stars
around the smallest node of each component. Passes are partial minima and joins
that split the edges of a node with very many of them over tasks; their number
grows with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.operators.joins import materialize, skew_join


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _with_smallest(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Each edge with the ``least`` row of its node ``a``, which every node has."""
    return skew_join(least, edges, "a", how="left")


def _contract_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _smallest(both).withColumn("least", F.least("a", "least"))
    return _with_smallest(both, least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _contract_smaller(edges: DataFrame) -> DataFrame:
    least = _smallest(edges)
    moved = _with_smallest(edges, least).where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``, both bigint or both string).

    ``component`` is the smallest node that can be reached. Loops, repeated
    edges and edges with a null end add nothing; a node whose only edge is a
    loop isn't returned.
    """
    edges = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = _state(edges)
    while before[0]:
        edges = materialize(_contract_smaller(_contract_larger(edges)), "edges")
        now = _state(edges)
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
