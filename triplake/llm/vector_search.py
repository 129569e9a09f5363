"""Nearest neighbours by inner product with a vantage-point tree per shard.

Vectors are dealt to shards of bounded size by their id, so copies of one vector
spread evenly.  Each shard holds a vantage-point tree.  Blocks of queries go down a
tree together, nearer half first; the other half is skipped for those queries whose
distance to the border exceeds their current k-th distance divided by ``relax``.
With ``relax`` 1 the triangle inequality makes that exact; larger values skip more.

The largest inner product is made a smallest distance by one more coordinate that
gives every stored vector the length of the longest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 256


@dataclass
class Node:
    """A leaf holds ``points``; a branch has a vantage point and two halves with their distance ranges to it."""

    points: np.ndarray | None = None
    vantage: int = -1
    halves: tuple[Node, Node] | None = None
    ranges: tuple[tuple[float, float], tuple[float, float]] | None = None


class VantageTree:
    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors
        self.longest = longest
        self.extra = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, points: np.ndarray) -> Node:
        if len(points) <= LEAF:
            return Node(points=points)
        # The point furthest from an arbitrary one sees the others at the most varied distances.
        vantage = points[np.argmax(self._between(points, points[0]))]
        distance = self._between(points, vantage)
        order = np.argsort(distance, kind="stable")
        near, far = np.array_split(order, 2)
        ranges = tuple((float(distance[h].min()), float(distance[h].max())) for h in (near, far))
        return Node(vantage=int(vantage), halves=(self._build(points[near]), self._build(points[far])), ranges=ranges)

    def _between(self, points: np.ndarray, other: int) -> np.ndarray:
        product = self.vectors[points] @ self.vectors[other] + self.extra[points] * self.extra[other]
        return np.sqrt(np.maximum(2 * (self.longest**2 - product), 0))

    def search(self, queries: np.ndarray, k: int, relax: float) -> np.ndarray:
        """Positions of ``k`` near vectors of each query, padded with -1; ties go to the smaller position."""
        norm = np.einsum("ij,ij->i", queries, queries) + self.longest**2
        score = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1)
        slack = 1e-9 * (1 + np.sqrt(norm))

        def visit(node: Node, active: np.ndarray) -> None:
            if not len(active):
                return
            if node.points is not None:
                product = queries[active] @ self.vectors[node.points].T
                better = product.max(1) >= score[active, -1]
                active, product = active[better], product[better]
                both = np.hstack([score[active], product])
                which = np.hstack([found[active], np.broadcast_to(node.points, product.shape)])
                top = np.lexsort((which, -both), axis=1)[:, :k]
                score[active] = np.take_along_axis(both, top, 1)
                found[active] = np.take_along_axis(which, top, 1)
                return
            distance = np.sqrt(np.maximum(norm[active] - 2 * (queries[active] @ self.vectors[node.vantage]), 0))
            near_first = distance <= (node.ranges[0][1] + node.ranges[1][0]) / 2
            for turn in (True, False):
                for half, first in ((0, True), (1, False)):
                    here = near_first if first == turn else ~near_first
                    low, high = node.ranges[half]
                    gap = np.maximum(np.maximum(low - distance, distance - high), 0)
                    reach = np.sqrt(np.maximum(norm[active] - 2 * score[active, -1], 0))
                    visit(node.halves[half], active[here & (gap <= reach / relax + slack[active])])

        visit(self.root, np.arange(len(queries)))
        return found


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    relax: float = 1.0,
    shard_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    A query's own id is no candidate.  Returns ``query_id``, ``rank`` from 1, the
    found id under ``id_col``, and ``score``, the inner product in double
    precision; ties go to the smaller id.  Rows take no part if their id or
    vector is null, if the vector is zero or has null or non-finite components,
    or if its length is not the most frequent one (the larger, on a tie).
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).where("id IS NOT NULL")
    id_type = rows.schema["id"].dataType.simpleString()
    result = f"query_id {id_type}, id {id_type}, score double"
    sizes = rows.where("vector IS NOT NULL").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    rows = rows.where(_usable(F.col("vector"), sizes[0]["size"] if sizes else 0))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, longest, n_queries = rows.agg(F.count("*"), F.max(norm), F.count_if("is_query")).first()
    shards, blocks = max(1, math.ceil(n / shard_size)), max(1, math.ceil((n_queries or 0) / block_size))
    longest = math.sqrt(longest or 0) * (1 + 1e-12)

    def search(_key: tuple, stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame({"query_id": asked["id"][:0], "id": stored["id"][:0], "score": np.zeros(0)})
        stored = stored.sort_values("id")
        every, queries = np.stack(stored["vector"].to_numpy()), np.stack(asked["vector"].to_numpy())
        _, first, of_row = np.unique(every, axis=0, return_index=True, return_inverse=True)
        # Distinct vectors stand in the order of their smallest ids, by which the tree settles ties.
        by_id = np.argsort(first)
        distinct, of_row = every[first[by_id]], np.argsort(by_id)[of_row.ravel()]
        # Of equal vectors only the k + 1 smallest ids can ever be among a query's k nearest.
        order = np.argsort(of_row, kind="stable")
        starts = np.searchsorted(of_row[order], np.arange(len(distinct) + 1))
        found = VantageTree(distinct, longest).search(queries, k + 4, relax)
        ids, asked_ids, out = stored["id"].to_numpy(), asked["id"].to_numpy(), []
        for i, points in enumerate(found):
            points = points[points >= 0]
            score = (distinct[points] * queries[i]).sum(1)
            copies = [ids[order[starts[p] : min(starts[p + 1], starts[p] + k + 1)]] for p in points]
            near, value = np.concatenate(copies), np.repeat(score, [len(c) for c in copies])
            other = near != asked_ids[i]
            near, value = near[other], value[other]
            top = np.lexsort((near, -value))[:k]
            out.append(pd.DataFrame({"query_id": asked_ids[i], "id": near[top], "score": value[top]}))
        return pd.concat(out)

    def every_number(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    place = F.xxhash64("id")
    stored = rows.select("id", "vector", F.pmod(place, F.lit(shards)).cast("int").alias("shard"), every_number(blocks).alias("block"))
    asked = rows.where("is_query").select("id", "vector", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every_number(shards).alias("shard"))
    found = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, result)
    by_nearness = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_nearness)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for each whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
