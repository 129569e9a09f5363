"""Exact copies by deterministic block naming.

A text is cut into blocks of fixed size.  All distinct blocks of the corpus are sorted,
and each gets an integer name.  Then every two adjacent names of a text become a pair,
distinct pairs are sorted and named in turn, and so on until each text has one name.
Two texts get the same name at the same round if and only if they are equal: no
digest decides.

Everything is column functions.  Blocks meet in the shuffle by their 64-bit hash, and
rows look their names up by it; where different blocks share a hash, the blocks
themselves decide.  Copies are merged before each shuffle of blocks, so one text may
make up any share of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.stored import stored
from triplake.operators.joins import bounded_broadcast

BLOCK_CHARS = 1 << 15


def single_spaced(text: Column) -> Column:
    """Each run of spaces, tabs and line breaks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(text: Column, size: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(found)


def _numbered(sorted_rows: DataFrame, name: str) -> DataFrame:
    """Number rows in their order, once for all: the numbers are written down."""
    return stored(sorted_rows.withColumn("name", F.monotonically_increasing_id()), name)


def block_names(texts: DataFrame, size: int = BLOCK_CHARS) -> DataFrame:
    """An integer ``name`` for every distinct block of ``text``.

    Rows have the block's ``hash``, and the ``block`` itself only where different blocks share it.
    """
    blocks = texts.select(F.explode(_blocks(F.col("text"), size)).alias("block"))
    alike = blocks.groupBy(F.xxhash64("block").alias("hash")).agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    only_one = F.size("blocks") == 1
    each = alike.sortWithinPartitions("hash").select("hash", F.explode(F.when(only_one, F.array(F.lit(None).cast("string"))).otherwise(F.col("blocks"))).alias("block"))
    return _numbered(each, "block-names")


def _placed_blocks(texts: DataFrame, names: DataFrame, size: int) -> DataFrame:
    """Every block of every row by its hash: ``row``, ``place`` from 0, the number ``n`` of the row's blocks and ``who`` it is."""
    # Different blocks with one hash are about as many as pairs of blocks over 2 ** 64.
    shared = bounded_broadcast(names.where("block IS NOT NULL").select(F.col("hash").alias("shared")).distinct())
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("text_sha256"), _blocks(F.col("text"), size).alias("blocks"))
    who = F.struct("id", "text_sha256").alias("who")
    rows = rows.select("row", who, F.size("blocks").alias("n"), F.posexplode("blocks").alias("place", "block")).withColumn("hash", F.xxhash64("block"))
    block = F.when(F.col("shared").isNotNull(), F.col("block")).alias("block")
    return rows.join(shared, F.col("hash") == F.col("shared"), "left").select("row", F.when(F.col("place") == 0, F.col("who")).alias("who"), "n", "place", "hash", block)


def text_names(texts: DataFrame, size: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``texts`` (``id`` and ``text``): ``row``, ``who`` (id and SHA-256), ``round`` and ``name``.

    Texts are equal where both ``round`` and ``name`` are.
    """
    names = block_names(texts, size)
    placed = stored(_placed_blocks(texts, names, size), "placed-blocks")
    same = (F.col("r.hash") == F.col("n.hash")) & F.col("r.block").eqNullSafe(F.col("n.block"))
    named = placed.alias("r").join(names.alias("n"), same).select("row", "who", "r.n", "place", "name")
    finished, turn = None, 0
    while True:
        named = stored(named, "named-parts")
        whole = named.where("n = 1").select("row", "who", F.lit(turn).alias("round"), "name")
        finished = whole if finished is None else finished.union(whole)
        if named.where("n > 1").isEmpty():
            return finished
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = named.where("n > 1").groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max("who").alias("who"), F.ceil(F.max("n") / 2).cast("int").alias("n"), side(0).alias("left"), side(1).alias("right")
        )
        pairs = stored(pairs, "name-pairs")
        names = _numbered(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right"), "pair-names")
        same = (F.col("p.left") == F.col("n.left")) & F.col("p.right").eqNullSafe(F.col("n.right"))
        named = pairs.alias("p").join(names.alias("n"), same).select("row", "who", "p.n", "place", "name")
        turn += 1


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = BLOCK_CHARS) -> DataFrame:
    """Which rows have equal texts once every run of white space counts as one space.

    One row per input row: the id column, ``keep_id`` (the smallest id with the text),
    ``group_size``, ``kept`` and ``text_sha256`` of the single-spaced text.  Exactly one row
    of each group is kept, also where rows repeat the id.  A null text counts as empty.
    Null ids are the smallest only where a group has no other.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), single_spaced(F.col(text_col)).alias("text"))
    rows = stored(text_names(texts, size).select("row", "who.*", "round", "name"), "text-names")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    groups = rows.groupBy("round", "name").agg(F.count("*").alias("group_size"), first)
    kept = (F.col("row") == F.col("first.row")).alias("kept")
    return rows.join(groups, ["round", "name"]).select(F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size", kept, "text_sha256")


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all documents are exact copies, and which one of each group stays."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
