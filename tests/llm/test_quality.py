"""Quality classifier: held-out accuracy, shrinkage of site shares, odd rows."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from triplake.llm.quality import acceptable, score, site_shares, train


def test_held_out_accuracy(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = acceptable(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    scored = score(documents, train(documents, labels.where(~held_out), ["source", "lang"]))
    rows = scored.join(labels.where(held_out), "doc_id").select("good", (F.col("quality") >= 0.5).alias("keep")).collect()
    good, bad = [r.keep for r in rows if r.good], [r.keep for r in rows if not r.good]
    assert len(good) > 500 and sum(good) >= 0.99 * len(good)
    assert len(bad) > 100 and sum(bad) <= 0.2 * len(bad)


def test_sparse_sites_shrink(spark):
    rows = [("big", "a", i % 10 != 0) for i in range(400)] + [("bad", None, i % 10 == 0) for i in range(400)] + [("small", "a", False), ("big", "b", False)]
    shares, share = site_shares(spark.createDataFrame(rows, "host string, path string, good boolean"), ["host", "path"])
    found = {(r.host, r.path): r.share for r in shares.collect()}
    assert share == pytest.approx(0.5, abs=0.01)
    assert found["big", "a"] > 0.85 and found["bad", None] < 0.15
    assert 0.2 < found["small", "a"] < 0.5  # one bad document says little about a site
    assert found["big", "b"] > found["small", "a"]  # a new path starts from its site's record


def test_odd_rows(spark):
    schema = "doc_id int, text string, source string, lang string, quality string, row string"
    rows = [(1, "fine words here", "s", None, "x", "y"), (1, None, None, "en", None, None), (None, "", "s", None, None, None), (3, "word " * 50_000, "t", "de", None, None)]
    df = spark.createDataFrame(rows, schema)
    for labels in ([], [(1, True)], [(1, True), (3, False), (None, True), (3, None), (3, True)]):
        model = train(df, spark.createDataFrame(labels, "doc_id int, good boolean"), ["source", "lang"])
        got = score(df, model)
        assert got.columns == ["doc_id", "text", "source", "lang", "row", "text_quality", "site_quality", "quality"]
        found = got.collect()
        assert len(found) == 4 and all(0 <= r.quality <= 1 for r in found)
        assert score(df.limit(0), model).count() == 0


def test_scores_in_a_session_that_observed_a_write(spark, scratch):
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).write.parquet(f"{scratch}/observed")
    df = spark.createDataFrame([(i, "good words" if i % 2 else "bad words", "s") for i in range(40)], "doc_id int, text string, source string")
    model = train(df, df.select("doc_id", (F.col("doc_id") % 2 == 1).alias("good")), ["source"])
    assert {r.quality >= 0.5 for r in score(df, model).where("doc_id % 2 = 1").collect()} == {True}
