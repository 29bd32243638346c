"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``least``: the smallest of u and all its neighbours v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("least"))
    # A join, not a window: adaptive execution can split a node with very many edges.
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links`` (a, b).

    Alternates two steps until nothing changes: each node ties its larger
    neighbours, then its smaller ones, to the smallest.  Components turn into
    stars within a few rounds; the edges never leave the executors.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        larger = _least_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        smaller = _least_neighbour(larger)
        edges = stored(smaller.select(F.col("v").alias("u"), F.col("least").alias("v"))
                       .union(smaller.select("u", F.col("least").alias("v"))).filter("u <> v").distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
