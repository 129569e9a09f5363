"""How filters interact: what each removes, in every order they could run in.

A document's mask says which filters it fails; an order gives each filter a position.
The step at which a document goes is the least position among the filters it fails:
the minimum, over the filters, of a mask matrix (0 for a failure, infinity otherwise)
plus the matrix of positions.  That one matrix of removal steps yields the counts of
all orders by weighted scatter.

Documents are counted by mask first, so the matrices have at most 2 ** filters rows per
part of the corpus, however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.stored import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"


def removal_steps(fails: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Step (from 1) at which each mask goes in each order; filters + 1 where it stays.

    ``fails`` is masks x filters, ``position`` is orders x filters, from 1.
    """
    never = fails.shape[1] + 1
    return np.minimum(np.where(fails, 0, never)[:, None, :] + position[None], never).min(2, initial=never)


def order_counts(fails: np.ndarray, weights: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights removed, and weights failing but removed before, per order, step and kind of weight.

    ``weights`` is masks x kinds.
    """
    orders, filters = position.shape
    step = removal_steps(fails, position)
    removed = np.zeros((orders, filters + 1, weights.shape[1]), np.int64)
    which = np.broadcast_to(np.arange(orders), step.shape)
    np.add.at(removed, (which, step - 1), weights[:, None, :])
    redundant = np.zeros((orders, filters, weights.shape[1]), np.int64)
    for f in range(filters):
        earlier = fails[:, f, None] & (step < position[:, f])
        redundant[np.arange(orders), position[:, f] - 1] = earlier.T.astype(np.int64) @ weights
    return removed[:, :filters], redundant


def audit(counts: DataFrame, filters: Sequence[str], lost: Sequence[str] = (), part_col: str = "part") -> DataFrame:
    """Effects of every filter at every step of every order, per part.

    ``counts`` has one or more rows per ``part_col`` and ``mask`` (bit i is set where
    ``filters[i]`` fails) with their number ``n`` and, for each name in ``lost``, how many
    of them have that property.  Returns ``filter_order``, the names joined, ``step`` from 1,
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, removed
    before), ``unique_fails`` (failing its filter only), one column per name in ``lost``
    for what the step removed, and ``shapley``, the filter's removals summed over all
    orders.  Parts without documents do not occur; zeros are rows like any other.
    """
    orders = list(permutations(range(len(filters))))
    position = np.argsort(np.array(orders), axis=1) + 1  # the inverse permutation: where each filter stands
    names = ["".join(filters[f] for f in order) for order in orders]
    at_step = np.array(orders)

    def every_order(key: tuple, masks: pd.DataFrame) -> pd.DataFrame:
        fails = (masks["mask"].to_numpy()[:, None] >> np.arange(len(filters)) & 1).astype(bool)
        weights = masks[["n", *lost]].to_numpy(np.int64)
        removed, redundant = order_counts(fails, weights, position)
        alone = np.array([weights[fails[:, f] & (fails.sum(1) == 1), 0].sum() for f in range(len(filters))])
        of_filter = np.take_along_axis(removed[:, :, 0], position - 1, 1).sum(0)
        frame = {
            "part": key[0],
            "filter_order": np.repeat(names, len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
            "kept": (weights[:, 0].sum() - removed[:, :, 0].cumsum(1)).ravel(),
            "removed": removed[:, :, 0].ravel(),
            "redundant": redundant[:, :, 0].ravel(),
            "unique_fails": alone[at_step].ravel(),
        }
        frame |= {name: removed[:, :, i + 1].ravel() for i, name in enumerate(lost)}
        return pd.DataFrame(frame | {"shapley": of_filter[at_step].ravel()})

    longs = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    sums = counts.groupBy(F.col(part_col).alias("part"), "mask").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("n", *lost)))
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in longs)
    return sums.groupBy("part").applyInPandas(every_order, schema)


def mask_of(failures: Sequence[Column]) -> Column:
    """Bit i is set where ``failures[i]`` holds; a null does not."""
    bits = (F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(failures))
    return sum(bits, F.lit(0)).cast("int")


def counts_with_repeats(rows: DataFrame, lost: Sequence[str], repeat_bit: int) -> DataFrame:
    """Count rows by ``part`` and ``mask``, and set ``repeat_bit`` for every text that occurred before.

    ``rows`` has ``id``, ``part``, ``mask``, a ``digest`` of the text and a boolean per name
    in ``lost``.  Of equal texts the row with the smallest id is the first; of rows that
    repeat even that id, one is.  Copies are counted before they are shuffled, and no row
    is joined with its copies, so a text may make up any share of the corpus.
    """
    kinds = ["part", "mask", *lost]
    alike = stored(rows.groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("id").alias("id")), "text-copies")
    first = alike.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *kinds)).alias("first")).select("first.*")
    repeated = F.col("mask").bitwiseOR(F.lit(1 << repeat_bit))
    # Every row counts as a repeat; then the first of each text is moved back.
    entries = alike.select("part", repeated.alias("mask"), *lost, "n")
    for mask, n in ((repeated, -1), (F.col("mask"), 1)):
        entries = entries.union(first.select("part", mask.alias("mask"), *lost, F.lit(n).cast("bigint")))
    return entries.select("part", "mask", "n", *(F.when(F.col(c), F.col("n")).otherwise(F.lit(0)).alias(c) for c in lost))


def text_failures(text: Column, words: Column) -> list[Column]:
    """Too short, too repetitive, too many capitals, markup characters."""
    letters = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * letters > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters over all documents, per language and order.

    A: under 100 words.  B: under 80 % distinct words.  C: over 10 % capital letters.
    D: a character of ``#$%&*|``.  E: the text of a document with a smaller id.
    ``good_lost`` and ``toxic_lost`` count labelled documents.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good_lost"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic_lost")
    )
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", WORD_BREAK), lambda w: w != ""))
    rows = rows.select("doc_id", "part", mask_of(text_failures(F.col("text"), F.col("words"))).alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    lost = ["good_lost", "toxic_lost"]
    labelled = rows.join(labels, "doc_id", "left").select(F.col("doc_id").alias("id"), "part", "mask", "digest", *(F.coalesce(c, F.lit(False)).alias(c) for c in lost))
    return audit(counts_with_repeats(labelled, lost, repeat_bit=4), "ABCDE", lost)
