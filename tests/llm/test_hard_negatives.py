"""Hard negatives against scores of all pairs, and the intervals against true scores."""

import numpy as np
from pyspark.sql import functions as F

from triplake.llm.hard_negatives import Codes, embedding_hard_negatives, hard_negatives, rotation, signs_of


def all_pairs(rows, anchors, k=5):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([r[2] for r in rows], np.int64)
    result = {}
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        score = vectors @ vectors[at]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[at] and i != at][:k]:
            fit = [i for i in order if labels[i] != labels[at] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            if fit:
                result[a, int(ids[p])] = [(int(ids[i]), int(score[p]), int(score[i])) for i in fit[:k]]
    return result


def collected(df):
    result = {}
    for r in df.orderBy("anchor_id", "positive_id", "rank").collect():
        result.setdefault((r.anchor_id, r.positive_id), []).append((r.negative_id, r.positive_score, r.negative_score))
        assert r.rank == len(result[r.anchor_id, r.positive_id])
    return result


def test_scores_lie_in_their_intervals():
    rng = np.random.default_rng(1)
    for size in (1, 3, 64, 130):
        vectors = rng.integers(-300, 300, (400, size)) * rng.integers(0, 3, (400, 1))
        index = Codes(*signs_of(vectors.astype(float), rotation(size)), rotation(size))
        for query in vectors[:50]:
            lower, upper = index.intervals(query.astype(float))
            assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()


def test_equals_all_pairs_with_ties_copies_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-60, 60, (6, 16))
    vectors = centres[rng.integers(0, 6, 1200)] + rng.integers(-25, 25, (1200, 16))
    vectors[rng.integers(0, 1200, 300)] = vectors[5]  # many copies of one vector
    vectors[700:] = np.sign(vectors[700:])  # many ties
    rows = [(int(i), int(rng.integers(0, 3)), v.tolist()) for i, v in zip(rng.permutation(1200), vectors, strict=True)]
    odd = [(5000, None, [1] * 16), (5020, 1, None), (5040, 1, [None] * 16), (5060, 1, [1] * 15), (None, 1, [1] * 16), (5080, 1, [1 << 40] * 16), (5100, 1, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").withColumns({"id": F.lit("x"), "code": F.lit(0)})
    found = collected(hard_negatives(df, F.col("vec_id") % 20 == 0, shard_size=500, block_size=25))
    assert len(found) > 150
    assert found == all_pairs(rows, [r[0] for r in rows if r[0] % 20 == 0])


def test_repeated_rows_few_rows_and_none(spark):
    rows = [(0, 1, [4]), (0, 1, [4]), (1, 1, [5]), (2, 2, [5]), (3, 2, [4]), (4, 2, [3]), (5, 2, [6])]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<int>")
    assert collected(hard_negatives(df, F.col("vec_id") == 0)) == {(0, 1): [(2, 20, 20), (3, 20, 16)]}
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.label is not None and r.embedding is not None]
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.floor(256 * np.array(r.embedding)).astype(int).tolist()) for r in table]
    assert collected(embedding_hard_negatives(spark, folder)) == all_pairs(rows, [r[0] for r in rows if r[0] % 100 == 0])
