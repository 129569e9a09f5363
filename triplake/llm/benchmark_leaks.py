"""Find benchmark items inside documents, so that test data stays out of training data.

Every item and every window of an item's length gets a SimHash of its five-word
shingles.  A multi-index finds all items within the Hamming radius of a window: with
``BLOCKS`` blocks and a radius below three times that, some block differs in at most
two bits, so looking up each block and its neighbours of up to two bits misses none.  Pairs within
the radius are compared exactly by their weighted shingles.

A text shorter than an item is compared with it as a whole, as its one window.

Two sets of ``a`` and ``b`` shingles with similarity ``s`` share ``s * (a + b) / (1 + s)``
of them.  Windows with fewer shingles that occur in any item cannot be similar to one
and get no fingerprint.  Case and ASCII punctuation do not count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.columns import spare_name
from triplake.llm.words import Words, mix, range_hashes, ranges_of, split_words

SHINGLE_WORDS = 5
BLOCKS = 8
#: Similar windows rarely differ in more bits: at similarity 0.8 about one pair in 20,000 of the shortest items.
RADIUS = 3 * BLOCKS - 1
PART_ITEMS = 50_000
#: Windows times items that are looked up at once.
LOOKUP_PAIRS = 10_000_000

_NEIGHBOURS = np.array([x for x in range(1 << 64 // BLOCKS) if x.bit_count() <= 2], np.uint64)
_LEAKS = "array<struct<item_id:{id},first_word:int,n_words:int,similarity:double>>"


class Items(NamedTuple):
    """Benchmark items of one length class: ``width`` words make a shingle, ``words`` an item."""

    words: int
    width: int
    ids: np.ndarray
    shingles: np.ndarray
    fingerprint: np.ndarray


def votes(shingles: np.ndarray) -> np.ndarray:
    """Running sums of +1 and -1 votes for each of 64 bits, with a row of zeros first."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, 0, dtype=np.int32)])


def fingerprints(running: np.ndarray, start: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """SimHash of the ``n`` shingles from each start on."""
    return np.packbits(running[start + n] > running[start], axis=1).view(np.uint64).ravel()


def index_items(ids: list, texts: list[str | None]) -> list[Items]:
    """Items by length; items without words are left out."""
    found: dict[int, list] = {}
    for words in split_words(pa.array(texts, pa.string()), plain=True):
        bounds = words.text_bounds()
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if b > a:
                width = min(SHINGLE_WORDS, b - a)
                at = np.arange(a, b - width + 1)
                found.setdefault(int(b - a), []).append((ids[words.first_row + i], range_hashes(words.hash, at, at + width)))
    return [
        Items(n, min(SHINGLE_WORDS, n), np.array([i for i, _ in group]), np.stack([s for _, s in group]), np.concatenate([fingerprints(votes(s), np.zeros(1, np.int64), len(s)) for _, s in group]))
        for n, group in sorted(found.items())
    ]


def within_radius(windows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (window, item) of fingerprints that differ in at most ``RADIUS`` bits."""
    pairs = []
    width = np.uint64(64 // BLOCKS)
    for block in range(BLOCKS):
        shift, mask = np.uint64(block) * width, np.uint64((1 << int(width)) - 1)
        key = items >> shift & mask
        order = np.argsort(key, kind="stable")
        key = key[order]
        wanted = ((windows >> shift & mask)[:, None] ^ _NEIGHBOURS).ravel()
        low, high = np.searchsorted(key, wanted), np.searchsorted(key, wanted, "right")
        item = order[ranges_of(low, high - low)]
        window = np.repeat(np.arange(len(wanted)) // len(_NEIGHBOURS), high - low)
        near = np.bitwise_count(windows[window] ^ items[item]) <= RADIUS
        pairs.append(window[near] * len(items) + item[near])
    found = np.unique(np.concatenate(pairs))
    return found // len(items), found % len(items)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, each weighted by how often it occurs."""
    value, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(place[: len(a)], minlength=len(value)), np.bincount(place[len(a) :], minlength=len(value))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _windows(words: Words, bounds: np.ndarray, hits: np.ndarray, group: Items, least: float) -> tuple[np.ndarray, np.ndarray]:
    """First shingle and number of shingles of every window with enough hits to reach the similarity ``least``.

    Texts shorter than the items are one window each.  ``hits`` counts, before each
    shingle and at the end, the shingles that occur in any item.
    """
    n = group.shingles.shape[1]
    enough = lambda size: np.maximum(np.ceil(least * (size + n) / (1 + least) - 1e-6), 1).astype(hits.dtype)
    first = np.flatnonzero(hits[n:] - hits[:-n] >= enough(n))
    first = first[words.text[first] == words.text[first + group.words - 1]]
    size = np.diff(bounds) - group.width + 1
    short = np.flatnonzero((size > 0) & (size < n))
    start, size = bounds[short], size[short]
    some = hits[start + size] - hits[start] >= enough(size)
    return np.concatenate([first, start[some]]), np.concatenate([np.full(len(first), n), size[some]])


def find_in_slice(words: Words, items: list[Items], known: dict[int, np.ndarray], least: float) -> list[list[dict]]:
    """Leaks of each text of a slice: the best window for every item, in item order."""
    best: dict[tuple[int, int, int], tuple[float, int]] = {}
    shingles, bounds = {}, words.text_bounds()
    for width, values in known.items():
        at = np.arange(max(len(words.hash) - width + 1, 0))
        hashes = range_hashes(words.hash, at, at + width)
        place = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
        shingles[width] = hashes, np.concatenate([[0], np.cumsum(values[place] == hashes)]).astype(np.int32)
    for k, group in enumerate(items):
        hashes, hits = shingles[group.width]
        if not hits[-1]:
            continue
        start, size = _windows(words, bounds, hits, group, least)
        step = max(1, min(20_000, LOOKUP_PAIRS // len(group.ids)))
        for at in range(0, len(start), step):
            some, n = start[at : at + step], size[at : at + step]
            # Votes are summed over just the stretches that the windows cover.
            covered = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(covered, some, 1)
            np.add.at(covered, some + n, -1)
            used = np.flatnonzero(np.cumsum(covered[:-1]))
            window = fingerprints(votes(hashes[used]), np.searchsorted(used, some), n)
            for w, i in zip(*within_radius(window, group.fingerprint), strict=True):
                first = int(some[w])
                similarity = weighted_similarity(hashes[first : first + int(n[w])], group.shingles[i])
                key = int(words.text[first]), k, int(i)
                if similarity >= least and similarity > best.get(key, (0.0, 0))[0]:
                    best[key] = similarity, first
    leaks = [[] for _ in range(words.n_texts)]
    for (text, k, i), (similarity, first) in sorted(best.items()):
        leaks[text].append({"item_id": items[k].ids[i].item(), "first_word": first - int(bounds[text]), "n_words": min(items[k].words, int(bounds[text + 1] - bounds[text])), "similarity": similarity})
    return leaks


def find_leaks(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Add ``leaks``: the items found in each text, with place, length in words and similarity.

    An item is found where some window of its length, or the whole of a shorter
    text, reaches ``similarity``; the most similar, first such window is given.
    Texts that are null, empty or without a leak get an empty array, items without
    words or id are never found, repeated items are found once each.  Words are
    counted after punctuation is taken out.  A column named ``leaks`` is replaced;
    all others pass through.

    Items are sent to the executors in parts of about ``PART_ITEMS``, each with its
    own pass over the documents, so a benchmark of any size fits.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("string").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    kind = _LEAKS.format(id=items.schema["id"].dataType.simpleString())
    result = documents.drop("leaks").withColumn("leaks", F.array().cast(kind))
    parts = max(1, math.ceil(items.count() / PART_ITEMS))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        index = index_items([r.id for r in rows], [r.text for r in rows])
        if index:
            result = _with_leaks(result, spark.sparkContext.broadcast(index), text_col, similarity)
    return result


def _with_leaks(documents: DataFrame, index, text_col: str, similarity: float) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        known = {w: np.unique(np.concatenate([g.shingles.ravel() for g in items if g.width == w])) for w in {g.width for g in items}}
        for batch in batches:
            before = batch.schema.get_field_index("leaks")
            kind = batch.schema.field(before).type
            for words in split_words(batch.column(batch.num_columns - 1), plain=True):
                part = batch.slice(words.first_row, words.n_texts)
                found = find_in_slice(words, items, known, similarity)
                leaks = pa.array([a + b for a, b in zip(part.column(before).to_pylist(), found, strict=True)], kind)
                columns = [leaks if i == before else c for i, c in enumerate(part.columns[:-1])]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return documents.withColumn(spare_name(documents, "text_to_search"), F.col(text_col).cast("string")).mapInArrow(rows, documents.schema)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
