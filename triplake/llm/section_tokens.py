"""Token counts of the fields and sections of documents, from one encoding of the whole document.

Encoding sections one by one would count tokens that the model never sees, since
merges run across section borders.  Here the whole document is encoded once, every
token gets its character span, and the spans are joined with the section spans.
A token that crosses a border belongs to the section that holds most of its
characters; on a tie, to the earlier one.  So the sections' counts always add up to
the document's.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.words import row_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    length = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        length[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}), length


def token_spans(data: np.ndarray, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character spans of consecutive tokens over UTF-8 ``data``.

    A token that begins inside a character starts after it, so a character split
    over several tokens counts for the one with its first byte.
    """
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    edges = characters[np.concatenate([[0], np.cumsum(token_bytes)])]
    return edges[:-1], edges[1:]


def assign_tokens(start: np.ndarray, end: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Section of each token; section ``i`` covers characters ``borders[i]`` to ``borders[i + 1]``.

    A token goes where most of its characters lie, on ties to the earlier
    section; one without a first byte of a character goes where it stands.
    """
    last = len(borders) - 2
    section = np.clip(np.searchsorted(borders, start, "right") - 1, 0, last)
    final = np.clip(np.searchsorted(borders, np.maximum(end - 1, start), "right") - 1, 0, last)
    for i in np.flatnonzero(section != final):
        over = np.arange(section[i], final[i] + 1)
        share = np.minimum(end[i], borders[over + 1]) - np.maximum(start[i], borders[over])
        section[i] = over[np.argmax(share)]
    return section


def count_section_tokens(
    documents: DataFrame,
    rank_file: str,
    id_col: str = "doc_id",
    fields: Sequence[str] = ("text",),
    section_break: str = "\n",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count the tokens of every section of every field.

    The document is its ``fields`` joined by ``section_break``, encoded at once;
    sections end after each ``section_break``, at the end of a field too.
    Returns the id column and ``n_tokens`` of the whole document, and ``sections``:
    an array of ``field``, ``section`` (from 0 within its field), ``n_chars``,
    ``n_tokens`` and ``n_crossing`` (its tokens that reach over a border), in text
    order.  A null field counts as empty; an empty field has one section without
    tokens of its own text.  Repeated rows each give a row.
    """
    ranks = Path(rank_file).read_bytes()
    names = list(fields)
    texts = documents.select(F.col(id_col).alias("id"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"f{i}") for i, c in enumerate(names)))

    def sections(values: list[str]) -> tuple[int, list[dict]]:
        encoding, length = _encoding(ranks, pattern)
        text = section_break.join(values)
        tokens = np.array(encoding.encode_ordinary(text), np.int64)
        start, end = token_spans(np.frombuffer(text.encode(), np.uint8), length[tokens])
        parts = [(name, i, len(part)) for name, value in zip(names, values, strict=True) for i, part in enumerate(value.split(section_break))]
        size = np.array([n for _, _, n in parts]) + len(section_break)
        size[-1] -= len(section_break)
        borders = np.concatenate([[0], np.cumsum(size)])
        at = assign_tokens(start, end, borders)
        count = np.bincount(at, minlength=len(parts))
        crossing = np.bincount(at, (start < borders[at]) | (end > borders[at + 1]), len(parts)).astype(int)
        return len(tokens), [
            {"field": name, "section": i, "n_chars": n, "n_tokens": int(c), "n_crossing": int(x)}
            for (name, i, n), c, x in zip(parts, count, crossing, strict=True)
        ]

    schema = "n_tokens bigint, sections array<struct<field:string,section:int,n_chars:bigint,n_tokens:bigint,n_crossing:bigint>>"
    struct = pa.list_(pa.struct([("field", pa.string()), ("section", pa.int32()), ("n_chars", pa.int64()), ("n_tokens", pa.int64()), ("n_crossing", pa.int64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches):
            counted = [sections(list(values)) for values in zip(*(c.to_pylist() for c in part.columns[1:]), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([n for n, _ in counted], pa.int64()), pa.array([s for _, s in counted], struct)], ["id", "n_tokens", "sections"]
            )

    return texts.mapInArrow(rows, f"id {texts.schema['id'].dataType.simpleString()}, {schema}").withColumnRenamed("id", id_col)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines, with the tokens that cross a line end."""
    counted = count_section_tokens(spark.read.parquet(f"{folder}/documents.parquet"), default_rank_file())
    return counted.select("doc_id", "n_tokens", F.size("sections").alias("n_lines"), F.col("sections.n_tokens").alias("line_tokens"), F.col("sections.n_crossing").alias("line_crossing"))
