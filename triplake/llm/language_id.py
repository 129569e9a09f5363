"""Language identification by the nearest of several centroids per language.

Texts become unit vectors of TF-IDF weighted character n-grams.  Each language's
sample of training texts is grouped by k-means on the sphere, so that upper-case
text, lists or short lines can have a centroid of their own.  A text takes the
language of the centroid with the highest cosine, or none if even that one is
further away than nearly all training texts of its language are from theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.columns import spare_name
from triplake.llm.words import mix, row_slices

UNKNOWN = "und"
DIMENSIONS = 4096


@dataclass(frozen=True)
class LanguageModel:
    """``centroids[i]`` is a unit vector of language ``languages[i]``, with its texts' lowest usual cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least: np.ndarray


def _letter_classes() -> np.ndarray:
    """Maps code points to themselves if letters or marks inside words, else to a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    table[~letter] = 32
    return table


_letters: np.ndarray | None = None


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of 1- to 3-letter n-grams, words marked at both ends; None without a letter."""
    global _letters
    if _letters is None:
        _letters = _letter_classes()
    if not text:
        return None
    codes = _letters[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))].astype(np.uint64)
    if len(codes) < 3:
        return None
    two = codes[:-1] * np.uint64(0x200003) + codes[1:]
    three = two[:-1] * np.uint64(0x200003) + codes[2:]
    grams = np.concatenate([codes[codes != 32], two, three])
    return np.bincount((mix(grams) % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(norm > 0, norm, 1)


def text_vectors(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors of the texts that have letters, and their positions."""
    found = [(i, c) for i, text in enumerate(texts.to_pylist()) if (c := ngram_counts(text)) is not None]
    if not found:
        return np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, np.int64)
    counts = np.array([c for _, c in found], np.float32)
    return _unit(np.log1p(counts) * idf.astype(np.float32)), np.array([i for i, _ in found])


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(DIMENSIONS, np.int64), 0
    for batch in row_slices(batches):
        for text in batch.column("text").to_pylist():
            if (counts := ngram_counts(text)) is not None:
                total += counts > 0
                n += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(n, total))], ["gram", "n"])


def _cluster(idf: np.ndarray, clusters: int, rounds: int, rejected: float):
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        vectors, _ = text_vectors(pa.array(sample.sort_values("order")["text"]), idf)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centroids = vectors[:1]  # then always the text furthest from those taken so far
        while len(centroids) < min(clusters, len(vectors)):
            centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(1))]])
        for _ in range(rounds):
            nearest = np.argmax(vectors @ centroids.T, 1)
            kept = np.unique(nearest)
            centroids = _unit(np.stack([vectors[nearest == k].mean(0) for k in kept]))
        cosine = vectors @ centroids.T
        nearest, best = np.argmax(cosine, 1), cosine.max(1)
        least = [0.9 * float(np.quantile(best[nearest == k], rejected)) if (nearest == k).any() else 1.0 for k in range(len(centroids))]
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "centroid": [c.astype(float).tolist() for c in centroids], "least": least})

    return fit


def train(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    clusters: int = 6,
    sample_per_language: int = 600,
    rounds: int = 12,
    rejected: float = 0.01,
) -> LanguageModel:
    """Learn centroids from texts with known languages.

    Document frequencies come from every labelled text; the clusters of a
    language from at most ``sample_per_language`` of its distinct texts, taken by
    text hash, so copies of one text never crowd out others.  A text is too far out below nine tenths of the cosine that all but the
    share ``rejected`` of a centroid's own training texts reach.
    Rows without text, letters or language teach nothing.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang IS NOT NULL")
    frequency = rows.select("text").mapInArrow(_document_frequency, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    df = np.zeros(DIMENSIONS + 1)
    for gram, n in frequency.collect():  # one row per n-gram bucket
        df[gram + 1] = n
    idf = np.log((1 + df[0]) / (1 + df[1:])) + 0.1

    # A hash threshold thins every language to about twice the sample size before any text is sorted.
    order = (F.xxhash64("text") / F.lit(2.0**64)) + 0.5
    rows = rows.withColumn("order", order).where("text IS NOT NULL")
    share = F.broadcast(rows.groupBy("lang").agg((F.lit(2.0 * sample_per_language) / F.approx_count_distinct("order", 0.02)).alias("share")))
    thin = rows.join(share, "lang").where("order <= share").dropDuplicates(["lang", "order"])
    sample = thin.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order"))).where(F.col("place") <= sample_per_language)
    fitted = sample.select("lang", "order", "text").groupBy("lang").applyInPandas(_cluster(idf, clusters, rounds, rejected), "lang string, centroid array<double>, least double")
    found = sorted(fitted.collect(), key=lambda r: (r.lang, r.centroid))  # a few centroids per language
    return LanguageModel(
        idf,
        np.array([r.centroid for r in found], np.float32).reshape(-1, DIMENSIONS),
        np.array([r.lang for r in found], object),
        np.array([r.least for r in found], np.float32),
    )


def predict(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``nearest_lang``, ``score`` (the cosine, 0 to 1) and ``lang_pred`` to every row.

    ``lang_pred`` is ``nearest_lang`` unless the text lies too far from the
    centroid; then it is ``und``.  A text that is null or has no letter gets
    ``und`` for both and score 0, as does every text if the model is empty.
    Columns of these names are replaced; all others pass through.
    """
    added = ["nearest_lang", "lang_pred", "score"]
    kept = documents.drop(*added)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in row_slices(batches):
            nearest = np.full(batch.num_rows, UNKNOWN, object)
            lang, score = nearest.copy(), np.zeros(batch.num_rows)
            vectors, at = text_vectors(batch.column(batch.num_columns - 1), m.idf)
            if len(at) and len(m.languages):
                cosine = vectors @ m.centroids.T
                best = np.argmax(cosine, 1)
                score[at] = np.clip(cosine[np.arange(len(at)), best], 0, 1)
                nearest[at] = m.languages[best]
                lang[at] = np.where(score[at] >= m.least[best], nearest[at], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(nearest, pa.string()), pa.array(lang, pa.string()), pa.array(score)],
                [*batch.schema.names[:-1], *added],
            )

    schema = kept.withColumns({"nearest_lang": F.lit(""), "lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.withColumn(spare_name(kept, "text_to_judge"), documents[text_col].cast("string")).mapInArrow(rows, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(documents.where(~held_out))
    return predict(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", F.col("nearest_lang").alias("lang_pred"), "score", (F.col("lang_pred") == UNKNOWN).alias("far_out")
    )
