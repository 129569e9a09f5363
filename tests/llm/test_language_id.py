"""Held-out accuracy of language identification, and rows without a language."""

from pyspark.sql import functions as F

from triplake.llm.language_id import document_languages, predict, train


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    wrong = [r for r in rows if r.lang_pred != r.lang]
    assert len(rows) > 200 and len(wrong) <= 0.02 * len(rows), wrong[:10]
    assert all(0 <= r.score <= 1 for r in rows)


def test_defined_results_for_odd_rows(spark):
    schema = "id int, text string, lang string, score string"
    english, german = "the house is near the river and the old mill", "das Haus steht nahe dem Fluss und der alten Mühle"
    rows = [(1, english, "en", "x"), (2, german, "de", None), (3, None, "de", None), (4, "12 !?", "en", None), (5, english.upper(), None, None), (5, "", None, None), (6, "漢字だけの文", None, None)]
    df = spark.createDataFrame(rows, schema)
    got = {(r.id, r.text): (r.nearest_lang, r.lang_pred) for r in predict(df, train(df)).collect()}
    assert got[5, english.upper()] == ("en", "en") and got[2, german] == ("de", "de")
    assert got[3, None] == got[4, "12 !?"] == got[5, ""] == ("und", "und")
    assert got[6, "漢字だけの文"][1] == "und"
    empty = df.where(F.lit(False))
    assert predict(empty, train(empty)).count() == 0
    assert {r.lang_pred for r in predict(df, train(empty)).collect()} == {"und"}


def test_every_language_is_learned_however_often_its_text_repeats(spark):
    # Made-up languages: each has its own letters, one text copied thousands of times, and a few others.
    rows = []
    for k in range(10):
        letters = [chr(0x4E00 + 50 * k + i) for i in range(40)]
        texts = [" ".join("".join(letters[(i * j + n) % 40] for j in range(1, 5)) for n in range(20)) for i in range(1, 6)]
        rows += [(f"l{k}", texts[0])] * 3000 + [(f"l{k}", t) for t in texts[1:]]
    df = spark.createDataFrame(rows, "lang string, text string")
    model = train(df)
    assert set(model.languages) == {f"l{k}" for k in range(10)}
    assert predict(df.distinct(), model).where("nearest_lang <> lang").count() == 0


def test_long_texts_and_helper_columns(spark):
    english, german = "the house is near the river and the old mill ", "das Haus steht nahe dem Fluss und der alten Mühle "
    df = spark.createDataFrame([(english * 20_000, "en", 1), (german * 20_000, "de", 2)], "text string, lang string, text_to_judge int")
    got = predict(df, train(df)).collect()
    assert [(r.lang_pred, r.text_to_judge) for r in got] == [("en", 1), ("de", 2)]
