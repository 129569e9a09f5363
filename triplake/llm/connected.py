"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every linked node.

    ``links`` has columns ``a`` and ``b`` of one type; order, repeats and links of a
    node with itself do not matter, nulls are ignored.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones.  Each step
    looks up one minimum per node, so a node with very many links is no bottleneck,
    and long chains halve every time.
    """
    edges = stored(_towards_smaller(links.where("a <> b")), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = _towards_smaller(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(_towards_smaller(larger.join(least, "a").select("b", "least").union(least).toDF("a", "b").where("a <> b")), "links")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _towards_smaller(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
