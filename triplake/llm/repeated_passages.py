"""Remove passages that already occurred earlier in a corpus.

Seed and extend.  Every window of ``min_words`` consecutive words picks the
lowest-hashed run of ``SEED_WORDS`` words inside it as its seed (winnowing), so
equal windows pick equal seeds wherever they stand.  Neighbouring windows with
one seed form a span.  Texts are joined on seeds that occur more than once:

1. a span that occurs earlier as a whole repeats in full, which covers the inside
   of any copied passage with one row per seed;
2. of each distinct span only the first place is left to extend, and only where
   its seed has other surroundings elsewhere: there the windows to the left and
   right of the seed are compared one by one, up to the place where texts part.

No step pairs up the members of a group.  Each looks up the first place of a key,
so a passage in a third of all documents costs one row per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.stored import stored
from triplake.llm.words import Words, mix, range_hashes, ranges_of, split_words, window_hashes

SEED_WORDS = 6

_RANGES = "array<struct<first:int,n:int>>"


def _spans(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Seed, span hash, first window and window count of every span in a slice of texts."""
    first, hashes = window_hashes(words, size)
    if not len(first):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    run = min(SEED_WORDS, size)
    at = np.arange(len(words.hash) - run + 1)
    value = range_hashes(words.hash, at, at + run)
    lowest, reach, places = at, 1, size - run + 1
    while reach < places:  # lowest value, leftmost on ties, over twice the reach each time
        step = min(reach, places - reach)
        left, right = lowest[:-step], lowest[step:]
        lowest = np.where(value[right] < value[left], right, left)
        reach += step
    seed = lowest[first]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(seed) != 0) | (np.diff(first) != 1)]))
    n = np.diff(np.append(new, len(first)))
    begin = first[new]
    return value[seed[new]], range_hashes(words.hash, begin, begin + n + size - 1), begin, n


def _earlier_in_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash already occurred before in its own text."""
    key = mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(key, return_index=True)
    seen = np.ones(len(key), bool)
    seen[first] = False
    return seen


def _rows(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))


def _seed_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                seed, span, begin, n = _spans(words, size)
                text = words.text[begin]
                keep = ~_earlier_in_text(text, mix(seed) + span)
                text = text[keep]
                row = text + words.first_row
                yield _rows({
                    "id": batch.column("id").take(pa.array(row)),
                    "tag": batch.column("tag").take(pa.array(row)),
                    "seed": seed[keep].view(np.int64),
                    "span": span[keep].view(np.int64),
                    "first": (begin[keep] - words.text_bounds()[text]).astype(np.int32),
                    "n": n[keep].astype(np.int32),
                })

    return rows


def _ranges(column: pa.Array, first_row: int, n_texts: int, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The (first window, count, other fields) of a slice's texts, counted from the slice's first word."""
    part = column.slice(first_row, n_texts)
    lengths = np.asarray(part.value_lengths().fill_null(0))
    flat = part.flatten()
    fields = [np.asarray(flat.field(i)) for i in range(flat.type.num_fields)]
    return fields[0] + np.repeat(bounds[:-1], lengths), *fields[1:]


def _window_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                bounds = words.text_bounds()
                first, n, seed = _ranges(batch.column("open"), words.first_row, words.n_texts, bounds)
                at = ranges_of(first, n)
                text = words.text[at]
                row = pa.array(text + words.first_row)
                yield _rows({
                    "id": batch.column("id").take(row),
                    "tag": batch.column("tag").take(row),
                    "seed": np.repeat(seed, n),
                    "window": range_hashes(words.hash, at, at + size).view(np.int64),
                    "first": (at - bounds[text]).astype(np.int32),
                })

    return rows


def _cut_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                bounds = words.text_bounds()
                first, hashes = window_hashes(words, size)
                repeated = np.zeros(len(words.hash), bool)
                repeated[first[_earlier_in_text(words.text[first], hashes)]] = True
                begin, n = _ranges(batch.column("repeats"), words.first_row, words.n_texts, bounds)
                repeated[ranges_of(begin, n)] = True
                at = np.flatnonzero(repeated)
                edge = np.zeros(len(repeated) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + size, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(words.first_row, words.n_texts) for c in batch.schema.names if c not in ("text", "repeats")),
                        pa.array(np.diff(bounds)),
                        pa.array(removed),
                        pa.array(_join_kept(words, ~gone, bounds)),
                    ],
                    [*(c for c in batch.schema.names if c not in ("text", "repeats")), "n_words", "n_removed", "kept_text"],
                )

    return rows


def _join_kept(words: Words, keep: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The kept words of every text, joined by one space."""
    at = np.flatnonzero(keep)
    length = words.end[at] - words.start[at] + 1
    place = ranges_of(words.start[at], length)
    data = np.append(words.data, np.uint8(32))[place]
    stop = np.cumsum(length)
    data[stop - 1] = 32
    stop = np.concatenate([[0], stop])[np.searchsorted(at, bounds)]
    data = data.tobytes()
    return [data[a : max(a, b - 1)].decode() for a, b in zip(stop[:-1], stop[1:], strict=True)]


def _same_text(a: str, b: str) -> Column:
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.tag") == F.col(f"{b}.tag"))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """Drop every word covered by a run of ``min_words`` words that also starts earlier.

    Earlier means in a row with a smaller id, or further left in the same text.
    Runs are judged on the input, not on what is left of it.

    Returns the id column, ``n_words``, ``n_removed`` and ``kept_text``, one row
    per input row.  A null or empty text has no words and an empty ``kept_text``.
    Null ids sort first.  Rows with one id and different texts are told apart by
    text; rows equal in both count as one document and get equal results.  Other
    input columns are ignored, whatever their names.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.hash(F.col(text_col)).alias("tag"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    key = f"id {id_type}, tag int"

    seeds = texts.mapInArrow(_seed_rows(min_words), f"{key}, seed bigint, span bigint, first int, n int")
    common = seeds.groupBy("seed").agg(F.count("*").alias("places")).where("places > 1").select("seed")
    shared = stored(seeds.join(common, "seed"), "shared-seeds")

    origins = shared.groupBy("seed", "span").agg(F.min(F.struct("id", "tag", "first", "n")).alias("origin"))
    copied = (
        shared.join(origins, ["seed", "span"])
        .where(~F.struct("id", "tag", "first").eqNullSafe(F.struct("origin.id", "origin.tag", "origin.first")))
        .select("id", "tag", "first", "n")
    )

    parting = origins.groupBy("seed").agg(F.count("*").alias("spans")).where("spans > 1").select("seed")
    to_extend = (
        origins.join(parting, "seed")
        .groupBy("origin.id", "origin.tag")
        .agg(F.collect_list(F.struct("origin.first", "origin.n", "seed")).alias("open"))
    )
    windows = stored(
        texts.alias("t").join(to_extend.alias("o"), _same_text("t", "o")).select("t.id", "t.tag", "t.text", "o.open")
        .mapInArrow(_window_rows(min_words), f"{key}, seed bigint, window bigint, first int"),
        "extended-windows",
    )
    first_windows = (
        windows.groupBy("seed", "window")
        .agg(F.min(F.struct("id", "tag", "first")).alias("origin"), F.count("*").alias("places"))
        .where("places > 1")
    )
    extended = (
        windows.join(first_windows, ["seed", "window"])
        .where(~F.struct("id", "tag", "first").eqNullSafe(F.col("origin")))
        .select("id", "tag", "first", F.lit(1).alias("n"))
    )

    repeats = copied.unionByName(extended).groupBy("id", "tag").agg(F.collect_list(F.struct("first", "n")).cast(_RANGES).alias("repeats"))
    return (
        texts.alias("t").join(repeats.alias("r"), _same_text("t", "r"), "left").select("t.id", "t.text", "r.repeats")
        .mapInArrow(_cut_rows(min_words), f"id {id_type}, n_words bigint, n_removed bigint, kept_text string")
        .withColumnRenamed("id", id_col)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, with the SHA-256 of the text that is kept."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
