"""Connected components of a graph by alternating stars, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.rows import written


def are_stars(links: DataFrame) -> bool:
    """Whether every node of ``links`` (``u``, its smaller neighbour ``v``) is a centre or has one centre only."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("end"))
    ups = F.sum("end.up")
    return ends.groupBy("end.node").agg(ups.alias("ups"), F.count("*").alias("n")).where("ups > 1 or (ups = 1 and n > 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``edges`` (``a``, ``b``).

    Each round links the neighbours of a node to the smallest of them: first the larger
    neighbours, then the smaller ones. The number of rounds grows with the logarithm of the
    longest path. A node with very many neighbours is only ever reduced to a minimum, so it
    doesn't load one task. Edges from a node to itself only name the node.
    """
    lone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = written(links, "links")
    while not are_stars(links):
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = written(smaller.union(low).distinct(), "links")
    pairs = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.union(roots).union(lone).groupBy("node").agg(F.min("component").alias("component"))
