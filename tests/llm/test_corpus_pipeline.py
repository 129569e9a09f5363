"""The pipeline end to end: what each stage must remove is gone, everything else is still there."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).cache()
        seen[name] = before, docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == source.columns
    before, after = seen["quality classifier"]
    clean = labels.where("quality = 1 AND toxic = 0")
    assert after.join(clean, "doc_id").count() >= 0.98 * before.join(clean, "doc_id").count()
    assert after.join(labels.where("quality = 0"), "doc_id").count() <= 0.1 * labels.where("quality = 0").count()

    before, after = seen["n-gram Jaccard join"]
    assert after.select("text").distinct().count() == after.count() > 0.7 * before.count()
    before, after = seen["benchmark decontamination"]
    leaked = lambda df: sum(any(i in r.text for i in items) for r in df.collect())
    assert leaked(before) and not leaked(after) and after.count() > 0.9 * before.count()
    before, after = seen["secret scan"]
    assert after.count() == before.count()
    keys = F.col("text").rlike('AKIA[A-Z0-9]{16}|token = "[0-9a-f]{40}|password=[0-9a-f]{12}')
    assert before.where(keys).count() and not after.where(keys).count()
    assert after.where(F.length("text") != F.col("n_chars")).count() == 0
    before, after = seen["SentencePiece encoding"]
    assert after.count() == before.count() and after.where("n_tokens = 0").count() == 0


def odd_documents(spark, schema):
    """Made-up rows: nulls in every column, no words, repeated rows, one very long text, a clashing column name."""
    text = " ".join(f"the river runs past mill number {n}" for n in range(12))
    rows = [
        (1, text, "en", "site-a", len(text)), (1, text, "en", "site-a", len(text)), (2, text, None, None, None),
        (3, None, "en", "site-a", 0), (4, "", "en", "site-a", 0), (5, " \n\t ", None, "site-b", 4),
        (6, "!!! ??? ...", "en", "site-b", 11), (7, "word " * 200_000, "en", "site-b", 1_000_000),
        (None, "A short line without an id.", "en", "site-c", 27), (8, "password=Winter2024x", "en", "site-c", 20),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").select(
        *[F.col(f.name).cast(f.dataType) for f in schema]).withColumn("score", F.lit("kept as it is"))


def test_every_stage_takes_odd_rows_and_empty_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    odd = odd_documents(spark, schema).cache()
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        found[name] = stage(spark, odd, folder).collect()
        none = stage(spark, odd.limit(0), folder)
        assert none.count() == 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert none.columns == odd.columns, name
    kept = sorted((r.doc_id for r in found["n-gram Jaccard join"]), key=str)
    assert kept.count(1) == 1 and 2 not in kept  # one row of each group of equal texts stays
    assert {3, 4, 5, 6, 7, 8, None} <= set(kept)  # texts without words are like no other
    assert len(found["benchmark decontamination"]) == len(found["secret scan"]) == len(found["SentencePiece encoding"]) == odd.count()
    clean = {r.doc_id: r for r in found["secret scan"]}
    assert "Winter2024x" not in clean[8].text and clean[3].text is None
    tokens = {r.doc_id: r.n_tokens for r in found["SentencePiece encoding"]}
    assert tokens[3] == tokens[4] == 0 and tokens[7] >= 200_000
