"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Gives the ids of the sentencepiece library for BPE models that leave text as it
is (identity normalisation, a space put before each text, spaces as word starts).
No piece holds a space after another character, so words merge independently and
each distinct word of a slice is encoded once.  All words merge together: every
round finds each word's best-scored neighbouring pair, merges its leftmost places
at once in flat arrays and closes the gaps, until no pair is left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.columns import spare_name
from triplake.llm.words import range_hashes, ranges_of, row_slices, text_slices

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"


class Pieces:
    """Lookup tables of one model: characters to symbols, symbol pairs to merged pieces."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = n = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(n)]
        special = [processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) for i in range(n)]
        if processor.normalize(" a  b ") != "▁▁a▁▁b▁":
            raise ValueError("the model changes text before encoding it")
        symbol = {name: i for i, name in enumerate(names) if not special[i]}
        if any(SPACE in name.lstrip(SPACE) for name in symbol):
            raise ValueError("the model has pieces that go on after a space")
        self.byte_id = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        # Characters that only occur inside pieces get numbers after the vocabulary.
        for name in list(symbol):
            for c in name:
                symbol.setdefault(c, len(symbol) + n)
        self.n_symbols = max(symbol.values()) + 2
        self.unknown = self.n_symbols - 1
        self.of_character = np.full(0x110000, self.unknown, np.int64)
        for name, i in symbol.items():
            if len(name) == 1:
                self.of_character[ord(name)] = i

        scores = np.array([processor.get_score(i) for i in range(n)])
        _, order = np.unique(-scores, return_inverse=True)
        self.never = n + 1
        self.rank = np.append(order, self.never)  # of a merged piece; the last entry stands for no piece
        # Twins of a merge may go together unless merging one opens a pair that comes before the others.
        pairs, together = {}, np.append(np.bincount(order)[order] == 1, True)
        for name, i in symbol.items():
            for cut in range(1, len(name)):
                left, right = symbol.get(name[:cut]), symbol.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left * self.n_symbols + right] = i
                    for part in (left, right):
                        if part < n and order[i] <= order[part]:
                            together[part] = False
        self.together = together
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_piece = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)

        # Space runs grow from the left up to the longest piece of spaces, so longer runs can be cut there.
        runs = sorted(len(name) for name in symbol if set(name) == {SPACE})
        even = len({scores[symbol[SPACE * r]] for r in runs if r > 1}) == 1
        self.space_run = runs[-1] if even and runs == list(range(1, len(runs) + 1)) else None

        text = [
            bytes([names[i].startswith("<0x") and int(names[i][3:5], 16)]) if processor.is_byte(i)
            else b"" if processor.is_control(i)
            else " ⁇ ".encode() if processor.is_unknown(i)
            else names[i].replace(SPACE, " ").encode()
            for i in range(n)
        ]
        self.text_length = np.array([len(t) for t in text], np.int64)
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.text_bytes = np.frombuffer(b"".join(text), np.uint8)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or ``size`` where there is none."""
        key = left * self.n_symbols + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_piece[at], self.size)

    def encode_words(self, characters: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as flat code points with their word numbers, and each id's word."""
        symbol, of_symbol = self.of_character[characters], word
        place = np.arange(len(symbol))  # of a symbol's first character
        pair = np.full(len(symbol), self.size)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pair[inside] = self.merged(symbol[inside], symbol[inside + 1])
        done = []
        while len(symbol):
            new_word = np.concatenate([[True], of_symbol[1:] != of_symbol[:-1]])
            start = np.flatnonzero(new_word)
            rank = self.rank[pair]
            best = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(symbol))))
            keep = best < self.never
            done.append((place[~keep], symbol[~keep]))

            chosen = np.flatnonzero((rank == best) & keep)
            if not len(chosen):
                break
            first = np.concatenate([[True], of_symbol[chosen[1:]] != of_symbol[chosen[:-1]]])
            count = np.arange(len(chosen))
            run = first | np.concatenate([[True], np.diff(chosen) != 1])
            every_other = (count - np.maximum.accumulate(np.where(run, count, 0))) % 2 == 0
            chosen = chosen[first | (every_other & self.together[pair[chosen]])]

            symbol[chosen] = pair[chosen]
            keep[chosen + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[chosen] = True
            symbol, of_symbol, place, pair, changed = (x[keep] for x in (symbol, of_symbol, place, pair, changed))
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            pair[at] = self.size
            at = at[at + 1 < len(symbol)]
            at = at[of_symbol[at] == of_symbol[at + 1]]
            pair[at] = self.merged(symbol[at], symbol[at + 1])
        place, symbol = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*done, strict=True)) if done else (np.zeros(0, np.int64),) * 2
        sort = np.argsort(place)
        return self._spell_out(symbol[sort], place[sort], characters, word)

    def _spell_out(self, symbol: np.ndarray, place: np.ndarray, characters: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        missing = np.flatnonzero(symbol >= self.size)
        if not len(missing):
            return symbol.astype(np.int32), word[place]
        code = characters[place[missing]]
        spelled = np.frombuffer(code.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        n = np.ones(len(symbol), np.int64)
        n[missing] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        ids = np.repeat(symbol, n)
        ids[np.repeat(symbol >= self.size, n)] = self.byte_id[spelled]
        return ids.astype(np.int32), np.repeat(word[place], n)

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Id lists of consecutive texts; a null text has none."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        for _, data, offsets in text_slices(texts):
            space = data == 32
            begins = space.copy()
            begins[1:] &= ~space[:-1]
            begins[offsets[:-1][np.diff(offsets) > 0]] = True
            if self.space_run:
                run_start = np.flatnonzero(begins)
                at = np.flatnonzero(space)
                if len(at):
                    since = at - run_start[np.searchsorted(run_start, at, "right") - 1]
                    begins[at[since % self.space_run == 0]] = True
            start = np.flatnonzero(begins)
            end = np.append(start[1:], len(data)) if len(start) else start
            _, first, word = np.unique(range_hashes(data.astype(np.uint64) + np.uint64(1), start, end), return_index=True, return_inverse=True)
            distinct = data[ranges_of(start[first], end[first] - start[first])]
            of_byte = np.repeat(np.arange(len(first)), end[first] - start[first])
            characters = np.frombuffer(distinct.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
            characters[characters == 32] = ord(SPACE)
            ids, of_id = self.encode_words(characters, of_byte[(distinct & 0xC0) != 0x80])
            bounds = np.searchsorted(of_id, np.arange(len(first) + 1))
            n = np.diff(bounds)[word]
            flat = ids[ranges_of(bounds[word], n)]
            stops = np.concatenate([[0], np.cumsum(n)])[np.searchsorted(start, offsets)]
            yield pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(flat))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Texts of id lists, without the space put before each text; a null list gives an empty text."""
        n = np.asarray(ids.value_lengths().fill_null(0), np.int64)
        flat = np.asarray(ids.flatten(), np.int64)
        length = self.text_length[flat]
        data = self.text_bytes[ranges_of(self.text_start[flat], length)].tobytes()
        stops = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(n)])]
        return [data[a + (data[a : a + 1] == b" " and a < b) : b].decode(errors="replace") for a, b in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode(df: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``, the ids of ``text_col`` without begin or end ids.

    A null or empty text gets an empty list.  An input column named ``ids_col``
    is replaced; all others pass through.
    """
    model = Path(model_file).read_bytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            row = 0
            for ids in _pieces(model).encode(batch.column(batch.num_columns - 1)):
                part = batch.slice(row, len(ids))
                row += len(ids)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*batch.schema.names[:-1], ids_col])

    kept = df.drop(ids_col)
    out = kept.withColumn(ids_col, F.lit(None).cast("array<int>")).schema
    return kept.withColumn(spare_name(kept, "text_to_encode"), df[text_col].cast("string")).mapInArrow(rows, out)


def decode(df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text of the id lists in ``ids_col``; a null or empty list gives an empty text."""
    model = Path(model_file).read_bytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            text = pa.array(_pieces(model).decode(batch.column(ids_col)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, text_col])

    kept = df.drop(text_col)
    return kept.mapInArrow(rows, kept.withColumn(text_col, F.lit("")).schema)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    model_file = default_model_file()
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = decode(encode(documents, model_file).drop("text"), model_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
