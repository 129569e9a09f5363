"""Benchmark leaks against a comparison of every window with every item."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from triplake.llm import benchmark_leaks
from triplake.llm.benchmark_leaks import RADIUS, document_leaks, find_leaks, within_radius


def words_of(text):
    return [w for w in re.split(r"[^0-9a-z\u0080-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]


def shingles(words):
    n = min(5, len(words))
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def every_window(documents, items, least):
    found = {}
    for d, text in documents:
        words = words_of(text)
        for i, item in items:
            target = words_of(item)
            for s in range(max(len(words) - len(target), 0) + 1) if words and target and i is not None else ():
                a, b = shingles(words[s : s + len(target)]), shingles(target)
                similarity = (a & b).total() / (a | b).total()
                if similarity >= least and similarity > found.get((d, i), (0, 0))[0]:
                    found[d, i] = similarity, s
    return found


def test_equals_every_window(spark, monkeypatch):
    rng = random.Random(8)
    prose = lambda n: [rng.choice(["Ab", "cé", "d,", "e-f", "g"]) + str(rng.randrange(30)) for _ in range(n)]
    items = [(i, " ".join(prose(rng.choice([2, 5, 12, 30, 45])))) for i in range(40)] + [(77, ""), (78, None), (None, "a b c"), (5, "same words here again")]
    documents = [(0, None), (1, ""), (2, "same words here again")]
    for d in range(3, 160):
        text = prose(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            leak = items[rng.randrange(40)][1].upper().split(" ")
            if rng.random() < 0.4:
                leak[rng.choice([0, -1])] = "changed"
            text += leak + prose(rng.randrange(9))
        documents.append((d, " ".join(text)))
    df = spark.createDataFrame(documents, "doc_id int, text string").withColumns({"leaks": F.lit(1), "item_id": F.lit("x")})
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    expected = every_window(documents, items, 0.8)
    for part in (50_000, 15):
        monkeypatch.setattr(benchmark_leaks, "PART_ITEMS", part)
        rows = find_leaks(df, benchmark).select("doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.*").collect()
        found = {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in rows}
        assert found == expected


def test_text_shorter_than_the_item(spark):
    words = [f"w{i}" for i in range(50)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    df = spark.createDataFrame([(n, " ".join(words[:n])) for n in (3, 40, 41, 49)], "doc_id int, text string")
    found = {r.doc_id: [tuple(leak) for leak in r.leaks] for r in find_leaks(df, items).collect()}
    assert found == {3: [], 40: [], 41: [(1, 0, 41, 37 / 46)], 49: [(1, 0, 49, 45 / 46)]}


def test_items_with_a_changed_word(spark):
    items = [(i, [f"w{i}x{j}" for j in range(49)]) for i in range(400)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id int, text string")
    df = spark.createDataFrame([(i, " ".join([*words[:20], "changed", *words[21:]])) for i, words in items], "doc_id int, text string")
    found = [(r.doc_id, leak.item_id, leak.similarity) for r in find_leaks(df, benchmark).collect() for leak in r.leaks]
    assert sorted(found) == [(i, i, 40 / 50) for i in range(400)]


def test_multi_index_finds_all_within_radius():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 2**64, 60, dtype=np.uint64)
    windows = items[rng.integers(0, 60, 3000)]
    for _ in range(20):
        windows = windows ^ (np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64)) * (rng.random(3000) < 0.7).astype(np.uint64)
    near = np.bitwise_count(windows[:, None] ^ items) <= RADIUS
    assert 500 < near.sum() and set(zip(*within_radius(windows, items), strict=True)) == set(zip(*np.nonzero(near), strict=True))


def test_verbatim_items_in_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    expected = {(r.doc_id, i) for r in spark.read.parquet(f"{folder}/documents.parquet").collect() for i, t in items if t in r.text}
    found = {(r.doc_id, r.item_id) for r in document_leaks(spark, folder).collect()}
    assert expected and expected <= found and len(found) <= 1.1 * len(expected)


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    assert find_leaks(df.limit(0), items).count() == 0
    assert find_leaks(df, items.limit(0)).first().leaks == []
