"""Archives read back whole, and damaged archives read around the damage."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

from triplake.llm.warc import archived_pages, read_archives, salvage, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip(spark, scratch):
    # Made-up pages, among them texts that look like the start of a record.
    texts = ["<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>", "", None, "a", "a", "a\r\n\r\n", "\n" * 5, "🙂" * 1000]
    rows = [(i, f"http://x/{i}\r\nA: b" if i % 2 else None, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(df, f"{scratch}/a")
    got = {int(r.headers["warc-record-id"].strip("<>").split(":")[-1]): r for r in read_archives(spark, f"{scratch}/a").collect()}
    assert len(got) == len(rows) and all(r.problem is None for r in got.values())
    for i, text in enumerate(texts):
        twins = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        if i == max(twins):
            assert got[i].payload.decode() == (text or "")
        else:
            assert got[i].headers["warc-refers-to"] == f"<urn:x-page:{max(twins)}>"
        assert got[i].headers["warc-payload-digest"] == "sha1:" + digest(text or "")
        assert int(got[i].http_headers["content-length"]) == len((text or "").encode())


def test_page_report(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pages = [(r.page_id, r.html or "") for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    largest = {}
    for page_id, text in pages:
        largest[text] = max(page_id, largest.get(text, page_id))
    expected = sorted((i, len(t.encode()), digest(t), "response" if i == largest[t] else "revisit", -1 if i == largest[t] else largest[t]) for i, t in pages)
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, -1 if r.refers_to is None else r.refers_to) for r in archived_pages(spark, folder).collect())
    assert got == expected


def test_files_are_bounded_by_bytes(spark, scratch):
    texts = [f"{i} " + "x" * (200_000 if i % 50 == 0 else 9_000 if i % 7 == 0 else i % 90) for i in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), "page_id long, html string").selectExpr("*", "'http://x' AS url").coalesce(1)
    write_archives(df, f"{scratch}/b", file_bytes=100_000)
    rows = read_archives(spark, f"{scratch}/b").collect()
    assert sorted(r.payload.decode() for r in rows) == sorted(texts)
    records = Counter(Path(r.path).name + Path(r.path).parent.name for r in rows)
    files = list(Path(f"{scratch}/b").rglob("*.txt"))
    assert len(files) == len(records) < 100
    assert all(f.stat().st_size <= 100_000 or records[f.name + f.parent.name] == 1 for f in files)


def test_repeated_and_null_ids(spark, scratch):
    rows = [(1, "a"), (7, "a"), (7, "a"), (None, "a"), (None, "b"), (2, None), (3, "")]
    write_archives(spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'http://x' AS url"), f"{scratch}/c")
    got = Counter((r.headers["warc-record-id"], r.headers["warc-type"], r.headers.get("warc-refers-to")) for r in read_archives(spark, f"{scratch}/c").collect())
    name = "<urn:x-page:{}>".format
    assert got == {
        (name(1), "revisit", name(7)): 1, (name(7), "response", None): 2, (name(""), "revisit", name(7)): 1,
        (name(""), "response", None): 1, (name(2), "revisit", name(3)): 1, (name(3), "response", None): 1,
    }


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").where("problem IS NULL").count() == 0


def record(i, body=b"text"):
    return b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(body), body)


def test_salvage_of_deliberately_damaged_archives():
    for pack in (bytes, gzip.compress):
        parts = [pack(record(i, b"body %d" % i * 30)) for i in range(6)]
        parts[1] = parts[1][:-9]  # cut off
        parts[3] = parts[3][:12] + b"\x00\xff" * 4 + parts[3][20:] if pack is gzip.compress else parts[3].replace(b"Length: 1", b"Length: 9")
        parts.insert(5, b"noise WARC/ \x1f\x8b\x08 noise")
        data = b"".join(parts)
        found = list(salvage(data))
        assert [r[3]["warc-record-id"] for r in found if r[2] is None] == ["<0>", "<2>", "<4>", "<5>"]
        assert len([r for r in found if r[2]]) == 3
        ends = [0, *(r[0] + r[1] for r in found)]
        assert ends[:-1] == [r[0] for r in found] and ends[-1] == len(data)
    assert list(salvage(b"")) == [] and [r[:2] for r in salvage(b"junk")] == [(0, 4)]


def test_wrong_digest_is_a_gap():
    wrong = record(1).replace(b"Content-Length", b"WARC-Payload-Digest: sha1:AAAA\r\nContent-Length")
    assert [r[2] is None for r in salvage(wrong + record(2))] == [False, True]
