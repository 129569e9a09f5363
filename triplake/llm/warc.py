"""WARC archives: a writer that stores each payload once, and a reader that salvages damaged files.

The writer lays records out with column functions and leaves the files to Spark's
text writer, so archives go wherever Spark can write and a lost task is redone.

The reader takes each file (plain, or gzip with one member per record) as bytes.  When a record
fails a check, it looks for the next version line or gzip member that starts a valid
record, goes on there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.stored import stored
from triplake.operators.joins import bounded_broadcast
from triplake.session import fresh_folder

RECORD_ID = "urn:x-page:"
GZIP_MAGIC = b"\x1f\x8b\x08"
MAX_BROADCAST_PAYLOADS = 500_000
#: Records in a file, if they are small.
FILE_RECORDS = 5000
ROWS = "path string, offset bigint, length bigint, problem string, headers map<string,string>, http_headers map<string,string>, payload binary"

_BASE32_OF_CONV = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: eight digits for each 40 of the 160 bits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), *_BASE32_OF_CONV)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z", file_bytes: int = 128_000_000
) -> None:
    """Write one record per page to uncompressed archives in ``folder``.

    Of pages with equal payloads the one with the largest id becomes a response
    with the payload; the others become revisits that refer to it and keep its
    length in their HTTP headers.  A null payload is an empty one.  Rows that
    repeat the largest id are all responses; null ids come last.  Line breaks in
    an address are percent-encoded, a null address is the record's id.  A file holds
    at most ``file_bytes``, or a single record.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("name"), F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.encode("payload", "UTF-8")))
    # Only payloads that occur again need a lookup, so whole pages are shuffled only where those are very many.
    repeated = rows.groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    rows = rows.join(bounded_broadcast(stored(repeated, "repeated-payloads"), MAX_BROADCAST_PAYLOADS), "digest", "left")
    rows = rows.withColumn("revisit", F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept")))

    def name(column: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        name("id"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.coalesce(address, F.concat(F.lit(RECORD_ID), F.coalesce("name", F.lit("")))),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "digest",
        F.when(F.col("revisit"), F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name("kept"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"),
        F.lit("\r\n\r\n"),
        "block",
    )
    # Every record ends with two line breaks, which the text writer puts after each row.
    records = rows.withColumn("block", block).select(record.alias("value"))
    records.withColumn("volume", _volume(F.octet_length("value") + 4, file_bytes)).write.partitionBy("volume").option("lineSep", "\r\n\r\n").text(folder)


def _volume(size: Column, file_bytes: int) -> Column:
    """The archive of a task's record, such that none grows beyond ``file_bytes``.

    Records are told apart by size, each class up to twice as large as the one before.  As many
    consecutive rows as records of a class fit into a file share that class's file.
    """
    size_class = F.greatest(F.lit(0), F.ceil(F.log2(size * FILE_RECORDS / F.lit(file_bytes)))).cast("int")
    fitting = F.greatest(F.lit(1), F.floor(F.lit(FILE_RECORDS) / F.pow(F.lit(2), size_class)))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.concat_ws("-", size_class, F.floor(row / fitting))


_RECORD_START = re.compile(b"WARC/|" + GZIP_MAGIC)


class _Invalid(ValueError):
    pass


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", data.decode("utf-8", "replace")).split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(data: bytes, at: int) -> tuple[int, dict, dict, bytes]:
    """The record at ``at``: its end, headers, HTTP headers and payload."""
    if not data.startswith(b"WARC/", at):
        raise _Invalid("no version line")
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        raise _Invalid("headers do not end")
    headers = _headers(data[data.find(b"\r\n", at) + 2 : head])
    if not re.fullmatch(r"\d+", headers.get("content-length", "")):
        raise _Invalid("no content length")
    start = head + 4
    end = start + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise _Invalid("block does not end where its length says")
    block, http = data[start:end], {}
    if headers.get("content-type", "").startswith("application/http"):
        first, _, payload = block.partition(b"\r\n\r\n")
        http, block = _headers(first), payload
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind == "sha1" and headers.get("warc-type") != "revisit" and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest:
        raise _Invalid("payload does not match its digest")
    return end + 4, headers, http, block


def _member(data: bytes, at: int) -> tuple[int, dict, dict, bytes]:
    """The record in the gzip member at ``at``."""
    unzip, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof and end < len(data):
            parts.append(unzip.decompress(data[end : end + 65536]))
            end = min(end + 65536, len(data))
    except zlib.error as error:
        raise _Invalid(f"gzip member is damaged: {error}") from error
    if not unzip.eof:
        raise _Invalid("gzip member is cut off")
    content = b"".join(parts)
    length, *record = _record(content, 0)
    if length != len(content):
        raise _Invalid("gzip member holds more than a record")
    return end - len(unzip.unused_data), *record


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict, dict, bytes | None]]:
    """Offset, length, problem, headers, HTTP headers and payload of each record or gap, in file order.

    A gap has a problem and no payload.  Records and gaps together cover the file.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            end, headers, http, payload = (_member if data.startswith(GZIP_MAGIC, at) else _record)(data, at)
        except _Invalid as error:
            if gap is None:
                gap, problem = at, str(error)
            start = _RECORD_START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, problem, {}, {}, None
            gap = None
        yield at, end - at, None, headers, http, payload
        at = end
    if gap is not None:
        yield gap, len(data) - gap, problem, {}, {}, None


def _salvage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text_map = pa.map_(pa.string(), pa.string())
    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()), ("headers", text_map), ("http_headers", text_map), ("payload", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            rows, size = [], 0
            for offset, length, problem, headers, http, payload in salvage(content.as_py()):
                rows.append((path.as_py(), offset, length, problem, list(headers.items()), list(http.items()), payload))
                size += len(payload or b"")
                if size > 4_000_000:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives under ``path`` and its subfolders.

    Records have a null ``problem``; gaps have the first failed check there and a
    null ``payload``.  Header names are in lower case.  One task holds a file at
    a time, so archives should stay below a few hundred megabytes.
    """
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content").mapInArrow(_salvage_rows, ROWS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record."""
    archives = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)

    def page(header: str) -> Column:
        return F.regexp_extract(F.col("headers")[header], f"{RECORD_ID}(-?\\d+)", 1).cast("bigint")

    revisit = F.col("headers")["warc-type"] == "revisit"
    return read_archives(spark, archives).where("problem IS NULL").select(
        page("warc-record-id").alias("page_id"),
        F.when(revisit, F.col("http_headers")["content-length"].cast("bigint")).otherwise(F.octet_length("payload").cast("bigint")).alias("payload_bytes"),
        F.when(revisit, F.split_part(F.col("headers")["warc-payload-digest"], F.lit(":"), F.lit(2))).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        F.when(revisit, page("warc-refers-to")).alias("refers_to"),
    )
