"""Exact copies against grouping by the text itself."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from triplake.llm import exact_copies as module
from triplake.llm.exact_copies import copied_documents, exact_copies


def grouped(rows):
    spaced = {i: re.sub("[\x20\x09-\x0d]+", " ", text or "") for i, text in rows}
    members = {}
    for i, text in spaced.items():
        members.setdefault(text, []).append(i)
    return {i: (min(members[t]), len(members[t]), i == min(members[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in spaced.items()}


def collected(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


@pytest.fixture(scope="module")
def rows():
    long = "".join(chr(97 + i * i % 26) for i in range(90))
    texts = [None, "", " ", "\n\t", "a b", "a \x0b b", " a b", "a b", "aaaaaaaa", "a" * 16, "a" * 24, "a" * 20, "😀é" * 9, " " * 9, long, long[:-1], long + "x", "x" + long, long[8:] + long[:8]]
    return [(i * 11 % 101, t) for i, t in enumerate(texts * 4 + ["hot copy"] * 20)]


def test_equals_grouping_by_text(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit(1), "name": F.lit("x"), "id": F.lit(0)})
    for size in (8, module.BLOCK_CHARS):  # the first needs several rounds
        assert collected(exact_copies(df, size=size)) == grouped(rows)


def test_blocks_with_one_hash_stay_apart(spark, rows, monkeypatch):
    monkeypatch.setattr(module.F, "xxhash64", lambda *columns: F.length(columns[0]).cast("bigint"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert collected(exact_copies(df, size=8)) == grouped(rows)


def test_repeated_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id int, text string")
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_copies(df).collect())
    assert got == [("3", "3", 3, False), ("3", "3", 3, True), ("None", "3", 3, False), ("None", "None", 1, True)]
    assert exact_copies(df.limit(0)).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert collected(copied_documents(spark, folder)) == grouped(rows)


def test_no_python_in_the_plan(spark, data_dir):
    plan = copied_documents(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
