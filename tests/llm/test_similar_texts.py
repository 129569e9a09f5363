"""Similar texts against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from triplake.llm import similar_texts
from triplake.llm.connected import connected_components
from triplake.llm.similar_texts import similar_classes, similar_links, sketch_links


def shingles(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def merged(ids, links):
    label = {i: i for i in ids}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {i: root(i) for i in ids}


def all_pairs(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    partners = Counter(i for link in links for i in link)
    return {i: (len(sets[i]), c, partners[i]) for i, c in merged(sets, links).items()}


def varied_texts():
    rng = random.Random(2)
    prose = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]
    line = prose(9)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "one"), (6, "É x"), (7, "é x")]
    while len(rows) < 420:
        base = prose(rng.choice([5, 30, 120, 300])) + line
        for _ in range(rng.choice([1, 1, 3, 25])):  # a chain of edits, each a little further from the first
            rows.append((len(rows), " ".join(base)))
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = "new" + str(rng.randrange(1000))
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    rows = varied_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"node": F.lit(1), "n": F.lit("x"), "id": F.lit(None)})
    expected = all_pairs(rows)
    assert len({c for _, c, _ in expected.values()}) < len(rows) - 100
    for texts_per_task, sketches in ((2000, 20_000), (7, 20_000), (2000, 4)):  # families in blocks, then wide buckets
        monkeypatch.setattr(similar_texts, "TASK_TEXTS", texts_per_task)
        monkeypatch.setattr(similar_texts, "BUCKET_SKETCHES", sketches)
        assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_classes(df).collect()} == expected


def test_tree_finds_every_link():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 4000)
    sets = [np.unique(np.where(rng.random(200) < rng.choice([0.02, 0.05, 0.3]), rng.integers(0, 2**63, 200), base[k % 5 * 200 : k % 5 * 200 + 200])) for k in range(300)]
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
    pairs = [(i, j) for i in range(300) for j in range(i) if near(sets[i], sets[j])]
    assert merged(range(300), similar_links(sets, 85)) == merged(range(300), pairs)


def test_sketches_link_what_may_be_similar_and_nothing_far():
    rng = np.random.default_rng(5)
    far, near = rng.integers(0, 256, (2, 12, 112), np.uint8)
    near = np.repeat(near, 25, 0)  # every sketch differs from its group's first in up to a third of its values
    near = np.where(rng.random(near.shape) < rng.random((300, 1)) / 3, rng.integers(0, 256, near.shape), near).astype(np.uint8)
    sketch = np.concatenate([near, far, near])
    bucket = np.repeat([7, -3], [312, 300])
    links = list(zip(*(side.tolist() for side in sketch_links(bucket, np.arange(612), sketch, 85)), strict=True))
    family = merged(range(612), links)
    alike = (sketch[:, None] == sketch).mean(2)
    for i in range(612):
        for j in range(i):
            if bucket[i] == bucket[j] and alike[i, j] >= 0.58:
                assert family[i] == family[j]
            if bucket[i] != bucket[j] or i // 25 != j // 25 and i < 300:
                assert family[i] != family[j]
    assert len(links) < 2 * 612  # not all pairs of a group


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(70)] + [(200 + i, 100) for i in range(50)] + [(500, 500), (7, 6), (7, 6), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(71), 0), 100: 100, **dict.fromkeys(range(200, 250), 100)}


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "A b"), (3, "c")], "doc_id long, text string")
    assert similar_classes(df.limit(0)).count() == 0
    assert sorted(r.component_id for r in similar_classes(df).collect()) == [3, 3, 3, 3]
