"""Quality classifier that weighs each document's text together with its site's record.

A logistic regression on hashed words gives the evidence of the text.  Sites add
what is known about their other documents: the share of good ones, estimated by
hierarchical empirical Bayes.  A site's share is shrunk toward the global one and a
path's share toward its site's, each by a prior whose weight is fitted to how much
the groups of that level truly differ.  Sparse sites therefore say almost nothing,
and large ones speak for themselves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.stored import stored, stored_model
from triplake.operators.joins import bounded_broadcast

#: A vector of this many doubles stays just below a megabyte, so it fits one region of a
#: small driver's heap and comes back from a task without a detour.
BUCKETS = 130_000
MAX_BROADCAST_SITES = 200_000


@dataclass(frozen=True)
class QualityModel:
    """``sites`` holds one ``share`` per distinct value of the level columns; ``share`` is the global one."""

    text: PipelineModel
    levels: tuple[str, ...]
    sites: DataFrame
    share: float


def with_terms(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``terms``: words, their beginnings and ends, and how much the text repeats words or shouts."""
    # Each step is a column of its own, so that Spark splits a text once.
    rows = rows.withColumn("_words", F.split(F.lower("text"), r"\s+")).withColumn("_distinct", F.array_distinct("_words"))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    starts = F.transform("_distinct", lambda w: F.concat(F.lit("^"), F.left(w, F.lit(4))))
    ends = F.transform("_distinct", lambda w: F.concat(F.lit("$"), F.right(w, F.lit(2))))
    variety = F.floor(10 * F.size("_distinct") / F.size("_words")).cast("string")
    shouting = F.floor(10 * capitals / F.greatest(F.length("text"), F.lit(1))).cast("string")
    marks = F.array(F.concat(F.lit("variety "), variety), F.concat(F.lit("capitals "), shouting))
    return rows.withColumn("terms", F.concat("_distinct", starts, ends, marks)).drop("text", "_words", "_distinct")


def _logit(p: Column | float) -> Column:
    p = F.least(F.greatest(p if isinstance(p, Column) else F.lit(p), F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _prior_weight(groups: DataFrame) -> float:
    """How many labelled documents the parent's share is worth, by the method of moments.

    ``groups`` has ``n``, ``good`` and the parent's share ``parent``.  The spread of
    the groups' shares beyond what chance gives is their true difference.
    """
    chance = F.col("parent") * (1 - F.col("parent"))
    sums = groups.agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.pow("n", F.lit(2))).alias("squares"),
        F.sum(F.pow(F.col("good") - F.col("n") * F.col("parent"), F.lit(2)) / F.col("n")).alias("spread"),
        F.sum(F.col("n") * chance).alias("chance"),
    ).first()
    if not sums["groups"] or not sums["chance"] or sums["groups"] < 2:
        return 100.0
    chance = sums["chance"] / sums["n"]
    between = (sums["spread"] - (sums["groups"] - 1) * chance) / max(sums["n"] - sums["squares"] / sums["n"], 1)
    likeness = min(max(between / chance, 1e-5), 0.5)
    return 1 / likeness - 1


def site_shares(labelled: DataFrame, levels: Sequence[str]) -> tuple[DataFrame, float]:
    """Share of good documents per site, from rows with the level columns and a boolean ``good``.

    ``levels`` run from the host to the narrowest path.  A null level value is a
    value of its own.
    """
    total = labelled.agg(F.count("*").alias("n"), F.count_if("good").alias("good")).first()
    share = (total["good"] + 1) / (total["n"] + 2)
    counts = labelled.groupBy(*levels).agg(F.count("*").alias("n"), F.count_if("good").alias("good"))
    shares: DataFrame | None = None
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if shares is None:
            groups = groups.withColumn("parent", F.lit(share))
        else:
            same = reduce(lambda a, b: a & b, (groups[k].eqNullSafe(shares[k]) for k in keys[:-1]))
            groups = groups.join(shares, same).select(*(groups[k] for k in keys), groups["n"], groups["good"], shares["share"].alias("parent"))
        weight = _prior_weight(groups)
        shares = groups.select(*keys, ((F.col("good") + weight * F.col("parent")) / (F.col("n") + weight)).alias("share"))
    return shares, share


def train(
    documents: DataFrame,
    labels: DataFrame,
    levels: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    good_col: str = "good",
    max_labelled: int = 20_000,
) -> QualityModel:
    """Learn from ``labels``, which has the documents' ids and a boolean ``good``.

    The text model is fitted on about ``max_labelled`` labelled documents, taken
    by id hash; site shares count all of them.  Labels that are null, or whose
    ids have several labels, teach the share of both values.
    """
    spark = documents.sparkSession
    known = labels.select(F.col(id_col).alias("id"), F.col(good_col).alias("good")).where("id IS NOT NULL AND good IS NOT NULL")
    part = min(1.0, max_labelled / max(known.count(), 1))
    few = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(int(part * 1_000_000)))
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    sample = stored(with_terms(texts.join(F.broadcast(few), "id").select("text", F.col("good").cast("double").alias("label"))), "labelled-terms")
    terms = HashingTF(inputCol="terms", outputCol="features", numFeatures=BUCKETS, binary=True)
    stages = [terms]
    if sample.select("label").distinct().count() == 2:
        stages.append(LogisticRegression(maxIter=40, regParam=0.0005, standardization=False).fit(terms.transform(sample)))
    site_columns = [F.col(c).alias(f"level{i}") for i, c in enumerate(levels)]
    names = tuple(f"level{i}" for i in range(len(levels)))
    of_site = documents.select(F.col(id_col).alias("id"), *site_columns).join(known, "id")
    shares, share = site_shares(of_site, names)
    return QualityModel(stored_model(spark, PipelineModel(stages), "text-model"), tuple(levels), stored(shares, "site-shares"), share)


def score(documents: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``text_quality``, ``site_quality`` and their combination ``quality``, all from 0 to 1.

    A null text counts as empty.  A site without labels has the global share;
    without labels of both kinds the text says nothing.  Columns of these names
    are replaced; all others pass through.
    """
    added = ["text_quality", "site_quality", "quality"]
    kept = documents.drop(*added)
    row = F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row")
    levels = [F.col(c).alias(f"level{i}") for i, c in enumerate(model.levels)]
    rows = kept.select(row, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *levels)
    rows = model.text.transform(with_terms(rows))
    text = vector_to_array("probability")[1] if "probability" in rows.columns else F.lit(model.share)
    sites = bounded_broadcast(model.sites, MAX_BROADCAST_SITES)
    rows = rows.select("row", text.alias("text_quality"), *(f"level{i}" for i in range(len(levels)))).alias("d")
    same = reduce(lambda a, b: a & b, (F.col(f"d.level{i}").eqNullSafe(F.col(f"s.level{i}")) for i in range(len(levels))))
    joined = rows.join(sites.alias("s"), same, "left").withColumn("site_quality", F.coalesce("share", F.lit(model.share)))
    evidence = _logit(F.col("text_quality")) + _logit(F.col("site_quality")) - math.log(model.share / (1 - model.share))
    return joined.select("row.*", "text_quality", "site_quality", (1 / (1 + F.exp(-evidence))).alias("quality"))


def acceptable(labels: DataFrame) -> DataFrame:
    """Labels by which a document is good if its quality is high and it is not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document and whether to keep it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(documents, acceptable(spark.read.parquet(f"{folder}/labels.parquet")), ["source", "lang"])
    return score(documents, model).select("doc_id", "text_quality", "site_quality", "quality", (F.col("quality") >= 0.5).alias("keep"))
