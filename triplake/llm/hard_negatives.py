"""Hard-negative mining with one-bit codes and exact scores where they matter.

Every vector is rotated at random and stored as its signs, its length and its alignment,
the cosine between the vector and its signs.  A query is cut into bit planes, so that
popcounts give its product with the signs of any vector.  That product, scaled by the
alignment, estimates the true score; the Cauchy-Schwarz inequality bounds what the signs
leave out.  The score always lies in the resulting interval, so a row is scored exactly,
in integers, only if its interval still allows it among the results, and none is missed.

Vectors are dealt to shards of bounded size and queries to blocks; each shard meets each
block in a task that returns a few rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.stored import stored

PLANES = 8
#: Larger components could overflow the sums of a score.
LARGEST = 1 << 26


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every call."""
    return np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits of each row as 64-bit words."""
    spare = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)])
    return np.packbits(padded, axis=-1).view(np.uint64)


def signs_of(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits, length and alignment of every vector."""
    turned = vectors @ turn
    length = np.sqrt(np.einsum("ij,ij->i", turned, turned))
    alignment = np.abs(turned).sum(1) / np.where(length > 0, length, 1) / math.sqrt(vectors.shape[1])
    return _packed(turned > 0), length, np.minimum(alignment, 1)


class Codes:
    """Stored codes of a shard's vectors."""

    def __init__(self, codes: np.ndarray, length: np.ndarray, alignment: np.ndarray, turn: np.ndarray):
        self.codes, self.length, self.alignment, self.turn = codes, length, alignment, turn
        self.ones = np.bitwise_count(codes).sum(1, dtype=np.int64)

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bound of every vector's inner product with ``query``."""
        size = len(query)
        turned = query @ self.turn
        low, step = turned.min(), (turned.max() - turned.min()) / (2**PLANES - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.int64)
        planes = _packed((levels >> np.arange(PLANES)[:, None] & 1).astype(bool))
        counts = np.bitwise_count(self.codes & planes[:, None]).sum(2, dtype=np.int64)
        rounded = low + step * levels
        in_signs = low * self.ones + step * ((1 << np.arange(PLANES)) @ counts)
        along = (2 * in_signs - rounded.sum()) / math.sqrt(size)  # product with the unit vector of the signs
        lost = float(np.linalg.norm(turned - rounded))
        across = np.sqrt(np.maximum(query @ query - np.maximum(np.abs(along) - lost, 0) ** 2, 0))
        middle = self.length * self.alignment * along
        half = self.length * (self.alignment * lost + np.sqrt(1 - self.alignment**2) * across)
        half += 1e-9 * (self.length * math.sqrt(query @ query) + 1)
        return middle - half, middle + half


def possible(lower: np.ndarray, upper: np.ndarray, k: int, least: float = -np.inf, most: float = np.inf) -> np.ndarray:
    """Where a score between ``least`` and ``most`` may be among the ``k`` largest of these."""
    may = (upper >= least) & (lower <= most)
    sure = lower[(lower >= least) & (upper <= most)]
    if len(sure) >= k:
        may &= upper >= np.partition(sure, len(sure) - k)[len(sure) - k]
    return np.flatnonzero(may)


def _search(k: int, low_percent: int, turn: np.ndarray):
    """Per anchor its best rows of the same label, or, given positives, the best of other labels in each one's range."""

    def top(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.lexsort((ids, -scores))[:k]

    def search(_key: tuple, shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = {"anchor_id": [], "positive_id": [], "positive_score": [], "id": [], "score": []}
        if len(shard) and len(asked):
            ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
            vectors = np.stack(shard["vector"].to_numpy())
            codes = np.frombuffer(b"".join(shard["code"]), np.uint64).reshape(len(shard), -1)
            index = Codes(codes, shard["length"].to_numpy(), shard["alignment"].to_numpy(), turn)
            for anchor, label, vector, positives in zip(asked["anchor"], asked["anchor_label"], asked["anchor_vector"], asked["positives"], strict=True):
                lower, upper = index.intervals(vector.astype(float))
                if positives is None:
                    wanted, ranges = np.flatnonzero((labels == label) & (ids != anchor)), [(None, None, -np.inf, np.inf)]
                else:
                    wanted = np.flatnonzero(labels != label)
                    ranges = [(p["id"], p["score"], low_percent * p["score"] / 100, p["score"]) for p in positives]
                for positive, score, least, most in ranges:
                    rows = wanted[possible(lower[wanted], upper[wanted], k, least, most)]
                    exact = vectors[rows] @ vector
                    if positive is not None:
                        inside = (100 * exact >= low_percent * score) & (exact <= score)
                        rows, exact = rows[inside], exact[inside]
                    best = top(exact, ids[rows])
                    found["anchor_id"] += [anchor] * len(best)
                    found["positive_id"] += [positive] * len(best)
                    found["positive_score"] += [score] * len(best)
                    found["id"] += ids[rows[best]].tolist()
                    found["score"] += exact[best].tolist()
        return pd.DataFrame({c: pd.Series(v, dtype="Int64") for c, v in found.items()})

    return search


def _encoded(turn: np.ndarray):
    def rows(batches):
        for frame in batches:
            if len(frame):
                codes, length, alignment = signs_of(np.stack(frame["vector"].to_numpy()).astype(float), turn)
                yield frame.assign(code=[c.tobytes() for c in codes], length=length, alignment=alignment)

    return rows


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
    k: int = 5,
    low_percent: int = 80,
    shard_size: int = 16384,
    block_size: int = 4096,
) -> DataFrame:
    """For each anchor and each of its ``k`` best rows of one label, the ``k`` best rows of other labels in range.

    Vectors are arrays of integers and the score is their inner product.  A negative's
    score is at most the positive's and at least ``low_percent`` of it.  Higher scores
    come first, ties go to the smaller id.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label, vector or any component is null, if a component
    is 2**26 or more in size, or if the vector's length is not the most frequent one (the
    larger, on a tie).  Of rows with one id, the least by label and vector takes part.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).cast("array<bigint>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
    sizes = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    size = sizes[0]["size"] if sizes else 1
    rows = rows.where(F.size("vector") == size).groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    turn = rotation(size)
    index = stored(rows.mapInPandas(_encoded(turn), "id bigint, label bigint, vector array<bigint>, is_anchor boolean, code binary, length double, alignment double"), "sign-codes")
    n, anchors = index.agg(F.count("*"), F.count_if("is_anchor")).first()
    shards, blocks = max(1, math.ceil(n / shard_size)), max(1, math.ceil((anchors or 0) / block_size))

    def every_number(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    place = F.xxhash64("id")
    shard = index.select("id", "label", "vector", "code", "length", "alignment", F.pmod(place, F.lit(shards)).cast("int").alias("shard"), every_number(blocks).alias("block"))
    search = _search(k, low_percent, turn)

    def best(asked: DataFrame, *keys: str) -> DataFrame:
        # Names of their own: columns that both sides of a cogroup share are lost on one.
        asked = asked.select(*(F.col(c).alias(name) for c, name in (("id", "anchor"), ("label", "anchor_label"), ("vector", "anchor_vector"))), "positives", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every_number(shards).alias("shard"))
        found = shard.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
            search, "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
        )
        nearest = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)

    asked = index.where("is_anchor").select("id", "label", "vector")
    unknown = F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("positives")
    positives = best(asked.select("*", unknown), "anchor_id").groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = stored(asked.join(positives, asked["id"] == positives["anchor_id"]).select("id", "label", "vector", "positives"), "anchors")
    return best(asked, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; each seventh label is moved on by one, as label noise.

    Components are scaled to whole 256ths.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x))
    return hard_negatives(rows.where(finite).select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)
