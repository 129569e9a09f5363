"""Merge rounds against the sentencepiece library itself."""

import os
import random

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from triplake.llm.sentencepiece_bpe import Pieces, decode, default_model_file, encode

ODD = ["", " ", "  a  b ", "a\nb\r\n\tc", "▁a ▁", "<s> <0x41> </s>", "ﬁ ½ é é 🙂 \x00", " " * 100 + "x" + " " * 33, "a" * 500, "ab" * 301, "=" * 77, "é🙂" * 50]


def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_file())


def pieces():
    with open(default_model_file(), "rb") as f:
        return Pieces(f.read())


PIECES, LIBRARY = pieces(), library()


def assert_same(texts):
    ids = [x for part in PIECES.encode(pa.array(texts, pa.string())) for x in part.to_pylist()]
    expected = LIBRARY.encode(texts)
    assert ids == expected
    assert PIECES.decode(pa.array(expected, pa.list_(pa.int32()))) == LIBRARY.decode(expected)


def test_odd_texts():
    assert_same(ODD)


def test_documents(data_dir):
    import pyarrow.parquet as pq

    assert_same(pq.read_table(os.path.join(data_dir, "sf0.01", "documents.parquet"))["text"].to_pylist())


def test_letters_that_merge_in_many_ways():
    rng = random.Random(3)
    assert_same(["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for alphabet in ("aeinst ", "  an", "the\n ", "0123,", "-=_ ", "лов ", "的一是 ") for _ in range(600)])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=40), min_size=1, max_size=5))
def test_any_text(texts):
    assert_same(texts)


def test_dataframe_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "a b", None), (2, "a b", None)], "doc_id int, text string, ids string")
    rows = decode(encode(df, default_model_file()), default_model_file()).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.ids, r.decoded) for r in rows] == [(1, None, [], ""), *[(2, "a b", LIBRARY.encode("a b"), "a b")] * 2]
    assert encode(df.limit(0), default_model_file()).count() == 0
