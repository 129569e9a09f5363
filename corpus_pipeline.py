"""From raw documents to training tokens.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where
``folder`` holds the tables ``labels`` and ``benchmark``, and returns the documents
that go on; the last returns token ids.  ``run`` applies them to ``documents``,
writing each step's result before the next reads it.

Odd rows pass every step.  A null text counts as empty, and a text without words is
judged by its site alone, is like no other text, and has no tokens if it is empty.  Of
rows with equal texts one stays, and of rows that repeat both id and text one.  Further
columns go along unchanged up to the last step.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import benchmark_leaks, quality, secrets, sentencepiece_bpe, similar_texts
from triplake.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text and site together are more likely good than not."""
    labels = quality.acceptable(spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality.score(docs, quality.train(docs, labels, ["source", "lang"]))
    return scored.where(F.col("quality") >= 0.5).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    return similar_texts.one_of_each_class(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = secrets.redact(docs, secrets.train(secrets.starter_findings(spark)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoded = sentencepiece_bpe.encode(docs, sentencepiece_bpe.default_model_file())
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("SentencePiece encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
