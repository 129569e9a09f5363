"""Token attribution against tokens decoded one by one."""

import numpy as np

from triplake.llm.section_tokens import SPLIT_PATTERN, _encoding, assign_tokens, count_section_tokens, default_rank_file


def expected_sections(text):
    """Walk over the tokens' bytes, giving each character to the token with its first byte."""
    with open(default_rank_file(), "rb") as f:
        encoding, _ = _encoding(f.read(), SPLIT_PATTERN)
    tokens = encoding.encode_ordinary(text)
    line_of = [text[:i].count("\n") for i in range(len(text))]
    counts, place = [0] * (text.count("\n") + 1), 0
    for token in tokens:
        n = sum(b & 0xC0 != 0x80 for b in encoding.decode_single_token_bytes(token))
        lines = line_of[place : place + n] or [line_of[min(place, len(text) - 1)]]
        counts[max(sorted(set(lines)), key=lines.count)] += 1
        place += n
    return len(tokens), counts


def test_counts_by_line(spark):
    texts = ["one line", "two\n\n\n  lines here\n", "漢字 🙂🙂\nΩ end", "\n\n\n", "a" * 3000 + "\nb", "x\n y\n\n\n\n z"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in count_section_tokens(df, default_rank_file()).collect():
        total, counts = expected_sections(texts[r.doc_id])
        assert (r.n_tokens, [s.n_tokens for s in r.sections]) == (total, counts), texts[r.doc_id]


def test_fields_nulls_and_repeated_rows(spark):
    rows = [(1, "A title", "body text\nmore"), (2, None, None), (None, "", "x"), (None, "", "x")]
    df = spark.createDataFrame(rows, "id int, title string, text string")
    got = count_section_tokens(df, default_rank_file(), "id", ["title", "text"]).collect()
    assert len(got) == 4 and all(sum(s.n_tokens for s in r.sections) == r.n_tokens for r in got)
    first = next(r for r in got if r.id == 1)
    assert [(s.field, s.section) for s in first.sections] == [("title", 0), ("text", 0), ("text", 1)]
    assert count_section_tokens(df.limit(0), default_rank_file(), "id").count() == 0


def test_majority_and_ties():
    borders = np.array([0, 4, 8, 20])
    start, end = np.array([0, 3, 2, 7, 3]), np.array([4, 6, 6, 8, 12])
    assert assign_tokens(start, end, borders).tolist() == [0, 1, 0, 1, 1]
