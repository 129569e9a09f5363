"""Filter audit against filters applied one after the other, in every order."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from triplake.llm.filter_audit import audit, counts_with_repeats, document_filters, mask_of

BREAK = "[^\x20\x09-\x0d]+"


def one_by_one(documents, good, toxic):
    """``documents`` are (id, text, lang); failures as sets of letters, then every order is run."""
    seen, fails = {}, {}
    for i, text, _ in documents:
        seen.setdefault(text or "", []).append(i)
    for i, text, _ in documents:
        text = text or ""
        words = re.findall(BREAK, text)
        fails[i] = {
            letter
            for letter, holds in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": re.search("[#$%&*|]", text),
                "E": i > min(seen[text]),
            }.items()
            if holds
        }
    result = {}
    for part in {lang or "" for _, _, lang in documents}:
        ids = [i for i, _, lang in documents if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        rows = {}
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in fails[i]]
                redundant = [i for i in ids if letter in fails[i] and i not in left]
                left = [i for i in left if letter not in fails[i]]
                removed_by[letter] += len(gone)
                rows[part, order, step] = [len(left), len(gone), len(redundant), sum(fails[i] == {letter} for i in ids), len(good & {*gone}), len(toxic & {*gone})]
        result |= {key: (*row, removed_by[key[1][key[2] - 1]]) for key, row in rows.items()}
    return result


def collected(df):
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in df.collect()}


def test_equals_filters_run_one_by_one(spark, scratch):
    varied = " ".join(f"word{i}" for i in range(120))
    texts = [None, "", varied, varied, varied + " ", "same " * 150, "SHOUT " * 150, varied.upper(), varied + " #", "a\x0bb\x0cc", "ends\x85here " + varied, "same " * 150, "", "É" * 50, varied * 300]
    rows = [(i * 7 % 90, text, [None, "en", "", "de"][i % 4]) for i, text in enumerate(texts * 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    documents.withColumns({"part": F.lit(1), "mask": F.lit("x")}).write.parquet(f"{scratch}/documents.parquet")
    labels = [(0, 1, 1), (7, 1, None), (14, None, 1), (21, 0, 1), (28, 1, 0), (35, 1, 0), (999, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = collected(document_filters(spark, scratch))
    assert len(got) == 3 * 120 * 5
    assert got == one_by_one(rows, {0, 7, 28, 35}, {0, 14, 21})


def test_no_documents_and_repeated_rows(spark):
    schema = "id long, part string, mask int, digest string, bad boolean"
    rows = [(1, "p", 0, "t", True), (1, "p", 0, "t", True), (None, "p", 1, "u", None)]  # one id twice: one of the rows is a repeat
    counts = counts_with_repeats(spark.createDataFrame(rows, schema), ["bad"], repeat_bit=1)
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.bad) for r in audit(counts, "XY", ["bad"]).collect()}
    assert got == {("XY", 1): (2, 1, 0), ("XY", 2): (1, 1, 1), ("YX", 1): (2, 1, 1), ("YX", 2): (1, 1, 0)}
    assert audit(counts.limit(0), "XY", ["bad"]).count() == 0
    assert [r.m for r in spark.range(1).select(mask_of([F.lit(True), F.lit(None).cast("boolean"), F.lit(True)]).alias("m")).collect()] == [5]
