"""N-gram Jaccard join: classes of texts whose shingle sets overlap strongly.

Texts with equal sets are one node from the start.  Similar nodes are found by an
R-tree over count vectors: shingles are hashed into groups, and a text is the point
of its counts per group.  The overlap of two texts is at most the sum of the smaller
counts, and with a box at most the sum of the smaller of the text's counts and the
box's upper corner; boxes and pairs that cannot reach the threshold are left out,
and the rest is compared exactly.

Count vectors of unrelated texts of one length lie close together, so a single tree
over a corpus would compare nearly all of them.  Texts are therefore first gathered
into families, and each family gets its tree.  Texts that share one of 28 min-hash
bands meet in a bucket, where their sketches of 112 min-hash values are compared, and only
those with enough equal values join one family.  So texts with a common boilerplate, which
often share a band, do not chain into one giant family.  At the threshold of 0.85 two texts
share no band, or have too few equal values, with a probability of one in a billion each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.columns import spare_name
from triplake.llm.connected import connected_components
from triplake.llm.stored import stored
from triplake.llm.words import SLICE_TEXTS, Words, mix, range_hashes, split_words, window_hashes

BANDS, BAND_ROWS = 28, 4
GROUPS = 64
LEAF = 32
#: Shingles and texts of one block and bytes of one overlap table; larger families are compared in pairs of blocks.
TASK_SHINGLES, TASK_TEXTS, TABLE_BYTES = 3_000_000, 2_000, 400_000_000
#: Shingles of small families that share a task.
PACKED_SHINGLES = 500_000
#: How far the share of equal sketch values of two similar texts may lie below the threshold.
SKETCH_SLACK = 0.27
#: Texts this close to a bucket's leader need no comparison of their own.
LEADER_RADIUS = 0.1
#: Sketches compared in one task; texts of a larger bucket all join one family.
TASK_SKETCHES, BUCKET_SKETCHES = 50_000, 20_000

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a slice's texts, text by text, and each text's first place.

    A text with fewer words than ``size`` has one shingle of all its words.
    """
    first, hashes = window_hashes(words, size)
    bounds = words.text_bounds()
    n_words = np.diff(bounds)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    text = np.concatenate([words.text[first], short]).astype(np.uint64)
    hashes = np.concatenate([hashes, range_hashes(words.hash, bounds[short], bounds[short + 1])])
    # One sort orders texts and, by the upper 52 bits of their hashes, shingles.
    bits = np.uint64(SLICE_TEXTS.bit_length() - 1)
    key = np.sort((text << (np.uint64(64) - bits)) | (hashes >> bits))
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    starts = np.searchsorted(key >> (np.uint64(64) - bits), np.arange(words.n_texts + 1, dtype=np.uint64))
    return mix(key << bits), starts


def _sketches(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), lower=True):
                shingles, starts = shingle_sets(words, size)
                n = np.diff(starts)
                some = np.flatnonzero(n)
                bands = np.zeros((words.n_texts, BANDS), np.uint64)
                sketch = np.zeros((words.n_texts, BANDS * BAND_ROWS), np.uint8)
                set_hash = np.zeros(words.n_texts, np.uint64)
                if len(some):
                    at = starts[some]
                    set_hash[some] = mix(np.add.reduceat(mix(shingles), at) + n[some].astype(np.uint64))
                    for band in range(BANDS):
                        total = np.full(len(some), band + 1, np.uint64)
                        for row in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                            least = np.minimum.reduceat((shingles ^ _FACTORS[row]) * _FACTORS[row], at)
                            sketch[some, row] = least & np.uint64(255)
                            total = mix(total ^ least)
                        bands[some, band] = total
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(words.first_row, words.n_texts),
                        batch.column("tag").slice(words.first_row, words.n_texts),
                        pa.array(n),
                        pa.array(set_hash.view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                        pa.FixedSizeBinaryArray.from_buffers(pa.binary(BANDS * BAND_ROWS), words.n_texts, [None, pa.py_buffer(sketch)]).cast(pa.binary()),
                    ],
                    ["id", "tag", "n_shingles", "node", "bands", "sketch"],
                )

    return rows


def sketch_links(bucket: np.ndarray, node: np.ndarray, sketch: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all nodes of a bucket whose sketches allow a similarity of ``percent``.

    In each pass every bucket has a leader.  Nodes near it leave with it; whatever
    is similar to one of them is, by the triangle inequality, within a somewhat larger
    distance of the leader and is linked to it, unless earlier links connect them.
    """
    order = np.argsort(bucket, kind="stable")
    bucket, node, sketch = bucket[order], node[order], sketch[order]
    group = np.arange(len(node))  # nodes of one group are connected by the links so far
    a, b = [], []
    while len(bucket):
        first = np.append(True, bucket[1:] != bucket[:-1])
        leader = np.flatnonzero(first)[np.cumsum(first) - 1]
        equal = (sketch == sketch[leader]).mean(1)
        linked = (equal >= percent / 100 - SKETCH_SLACK - LEADER_RADIUS) & (group != group[leader])
        group = np.where(linked, group[leader], group)
        a.append(node[leader[linked]])
        b.append(node[linked])
        left = equal < 1 - LEADER_RADIUS
        bucket, node, sketch, group = bucket[left], node[left], sketch[left], group[left]
    return np.concatenate([*a, node[:0]]), np.concatenate([*b, node[:0]])


def _families(nodes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``family`` of all nodes that may be similar to another."""
    keys = nodes.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    # Near copies meet in many buckets; of those with the same members one is enough.
    buckets = stored(buckets.groupBy("hub", "n", "members").agg(F.min("key").alias("key")), "buckets")
    wide = F.col("n") > BUCKET_SKETCHES
    tasks = max(1, math.ceil((buckets.where(~wide).agg(F.sum("n")).first()[0] or 0) / TASK_SKETCHES))

    def links(part: pd.DataFrame) -> pd.DataFrame:
        sketch = np.frombuffer(b"".join(part["sketch"]), np.uint8).reshape(len(part), -1)
        return pd.DataFrame(dict(zip("ab", sketch_links(part["key"].to_numpy(), part["node"].to_numpy(), sketch, percent), strict=True)))

    met = keys.join(buckets.where(~wide).select("key"), "key").join(nodes.select("node", "sketch"), "node")
    near = met.groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks))).applyInPandas(links, "a bigint, b bigint")
    together = keys.join(buckets.where(wide).select("key", "hub"), "key").select("node", "hub")
    return connected_components(near.union(together)).select("node", F.col("component").alias("family"))


def _member_sets(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), lower=True):
                shingles, starts = shingle_sets(words, size)
                kept = batch.slice(words.first_row, words.n_texts)
                sets = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in ("node", "copies", "family", "blocks")), sets], ["node", "copies", "family", "blocks", "shingles"])

    return rows


class CountTree:
    """R-tree over count vectors; a node keeps the upper corner of its box and the range of its set sizes."""

    def __init__(self, counts: np.ndarray, members: np.ndarray):
        part = counts[members]
        self.upper = part.max(0)
        size = part.sum(1)
        self.smallest, self.largest = size.min(), size.max()
        self.members, self.halves = members, ()
        if len(members) > LEAF:
            order = members[np.argsort(part[:, np.argmax(part.var(0))], kind="stable")]
            self.halves = tuple(CountTree(counts, half) for half in np.array_split(order, 2))

    def candidates(self, counts: np.ndarray, size: np.ndarray, active: np.ndarray, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (text, member) whose bound allows an overlap of ``share`` of the summed set sizes."""
        bound = np.minimum(counts[active], self.upper).sum(1)
        active = active[bound >= share * (size[active] + self.smallest) - 1e-6]
        if not len(active):
            return
        for half in self.halves:
            yield from half.candidates(counts, size, active, share)
        if not self.halves:
            for at in range(0, len(active), 512):
                some = active[at : at + 512]
                bound = np.minimum(counts[some][:, None], counts[self.members]).sum(2)
                a, b = np.nonzero((bound >= share * (size[some][:, None] + size[self.members]) - 1e-6) & (some[:, None] < self.members))
                yield some[a], self.members[b]


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the texts connected by pairs with 100 * overlap >= percent * union."""
    return compare_sets(sets, np.ones(len(sets), np.int64), np.arange(len(sets)), percent)[0]


def compare_sets(sets: list[np.ndarray], copies: np.ndarray, block: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect what ``percent`` connects, and with how many copies of other texts each text links.

    Only texts of different blocks are compared.  Every pair within the bounds is
    checked; only as many links are returned as it takes to connect their texts.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    shingles = np.concatenate(sets)
    group = (shingles.view(np.uint64) >> np.uint64(58)).astype(np.int64) % GROUPS
    counts = np.bincount(owner * GROUPS + group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS)

    # Shingles of a single text add nothing to any overlap; the others become bits.
    distinct, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times > 1
    column, holder = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    bits = np.zeros((len(sets), int(shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (holder, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))

    label = np.arange(len(sets))
    links, partners = [], np.zeros(len(sets), np.int64)
    for a, b in CountTree(counts, np.arange(len(sets))).candidates(counts, size, np.arange(len(sets)), percent / (100 + percent)):
        apart = block[a] != block[b]
        a, b = a[apart], b[apart]
        for at in range(0, len(a), 4096):
            x, y = a[at : at + 4096], b[at : at + 4096]
            overlap = np.bitwise_count(bits[x] & bits[y]).sum(1, dtype=np.int64)
            near = 100 * overlap >= percent * (size[x] + size[y] - overlap)
            x, y = x[near], y[near]
            np.add.at(partners, x, copies[y])
            np.add.at(partners, y, copies[x])
            while len(unconnected := np.flatnonzero(label[x] != label[y])):
                i, j = int(x[unconnected[0]]), int(y[unconnected[0]])
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links, partners


def _compare(percent: int):
    def links(part: pd.DataFrame) -> pd.DataFrame:
        """Links between nodes, and for each node a link with itself that holds its number of partners."""
        found = []
        for _, family in part.groupby("family"):
            nodes, own = family["node"].to_numpy(), family["own"].to_numpy()
            # Texts of one block meet in a task of their own; where two blocks meet, only pairs across count.
            block = np.arange(len(family)) if (own == own[0]).all() and not family["across"].iloc[0] else own
            linked, partners = compare_sets(family["shingles"].tolist(), family["copies"].to_numpy(), block, percent)
            found += [(nodes[i], nodes[j], 0) for i, j in linked]
            found += [(node, node, n) for node, n in zip(nodes, partners.tolist(), strict=True) if n]
        return pd.DataFrame(found, columns=["a", "b", "partners"], dtype="int64")

    return links


def similar_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Connect texts with ``100 * overlap >= percent * union`` of their distinct word shingles.

    ``percent`` should be 80 or more, where the families are complete.  A-Z count
    as a-z.  Returns the id column, ``n_shingles``, ``component_id``, the smallest id in
    the row's class, and ``n_links``, the number of rows it links with, one row per input row.  A text without words
    has no shingles and its own id.  Null ids are never a class's smallest unless
    it has no other.  Other input columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.hash(F.col(text_col)).alias("tag"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(_sketches(shingle_words), f"id {id_type}, tag int, n_shingles bigint, node bigint, bands array<bigint>, sketch binary"), "sketches")
    nodes = stored(
        sketches.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("least_id"), F.min(F.struct("id", "tag")).alias("holder"), F.first("n_shingles").alias("n"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "nodes",
    )

    members = stored(_families(nodes, percent).join(nodes.select("node", "holder", "n", "copies"), "node"), "members")

    totals = members.groupBy("family").agg(F.sum("n").alias("shingles"), F.count("*").alias("texts"))
    # Where two blocks meet, the table has a bit for each of their texts and shared shingles.
    table = F.sqrt(F.col("shingles") / (4 * TABLE_BYTES) * F.col("texts"))
    blocks = F.ceil(F.greatest(F.col("shingles") / TASK_SHINGLES, F.col("texts") / TASK_TEXTS, table)).cast("int")
    tasks = max(1, math.ceil((members.agg(F.sum("n")).first()[0] or 0) / PACKED_SHINGLES))
    # Members grow with the corpus, so this join shuffles at every size instead of broadcasting them while they are few.
    members = members.join(totals.select("family", blocks.alias("blocks")), "family").hint("shuffle_merge")
    sets = (
        texts.alias("t").join(members.alias("m"), F.col("t.id").eqNullSafe(F.col("m.holder.id")) & (F.col("t.tag") == F.col("m.holder.tag")))
        .select("t.text", "m.node", "m.copies", "m.family", "m.blocks")
        .mapInArrow(_member_sets(shingle_words), "node bigint, copies bigint, family bigint, blocks int, shingles array<bigint>")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    alone = F.col("blocks") == 1
    place = F.when(alone, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.col("family"))
    across = F.col("own") != F.col("other")
    pairs = pairs.select("node", "copies", "family", "shingles", "own", across.alias("across"), alone.alias("alone"), place.alias("place"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    links = stored(pairs.groupBy("alone", "place", "low", "high").applyInPandas(_compare(percent), "a bigint, b bigint, partners bigint"), "similar-links")
    partners = links.where("partners > 0").groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))

    linked = connected_components(links.select("a", "b")).join(nodes.select("node", "least_id"), "node")
    classes = linked.groupBy("component").agg(F.min("least_id").alias("class_id"))
    class_of = linked.join(classes, "component").select("node", "class_id")
    # Copies of a text link with each other as well.
    n_links = (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")
    smallest = nodes.select("node", "least_id", "copies").join(class_of, "node", "left").join(partners, "node", "left")
    smallest = smallest.select("node", F.coalesce("class_id", "least_id").alias("component_id"), n_links)
    with_words, without = sketches.where("n_shingles > 0"), sketches.where("n_shingles = 0")
    return (
        with_words.join(smallest, "node").select("id", "n_shingles", "component_id", "n_links")
        .union(without.select("id", "n_shingles", F.col("id"), F.lit(0).cast("bigint")))
        .withColumnRenamed("id", id_col)
    )


def one_of_each_class(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """The rows of ``documents`` with the smallest id of their class; see ``similar_classes``.

    Texts without words all stay.  Rows with one id stay if any of them does,
    but rows that repeat both id and text count once.
    """
    classes = similar_classes(documents, id_col, text_col, shingle_words, percent)
    kept = classes.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    rows = documents.join(kept, documents[id_col].eqNullSafe(kept["_kept"]), "left_semi")
    text_hash = spare_name(documents, "text_hash")
    return rows.withColumn(text_hash, F.xxhash64(text_col)).dropDuplicates([id_col, text_hash]).drop(text_hash)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar texts that every document belongs to."""
    return similar_classes(spark.read.parquet(f"{folder}/documents.parquet"))
