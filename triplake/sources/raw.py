"""Raw trip rows: drift-tolerant reads and conforming to the contract.

Files of different layouts cannot be read in one scan (a column that is
BIGINT in one file and DOUBLE in another breaks both schema merging and an
explicit read schema), so rows are read once per layout, each layout is
conformed in one projection, and the results are unioned by name.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.contract import SOURCE_FILE, TRIP_CONTRACT, conform, schema_of


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def conform_layouts(layouts: dict[str, DataFrame] | list[DataFrame], lenient: bool = False) -> DataFrame:
    """Conform every layout to the contract (keeping ``source_file``) and union."""
    frames = list(layouts.values()) if isinstance(layouts, dict) else list(layouts)
    return union_all([conform(df, lenient=lenient) for df in frames])


# Files whose footers one task reads.
FILES_PER_FOOTER_TASK = 64


def _footer_layouts(batches):
    """Per file: a key of its footer schema (NULL when the file cannot be opened here)."""
    import pandas as pd
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for frame in batches:
        keys = []
        for path in frame["file_path"]:
            try:
                if ":" in path.split("/", 1)[0]:
                    fs, inner = pafs.FileSystem.from_uri(path)
                else:
                    fs, inner = pafs.LocalFileSystem(), path
                keys.append(pq.read_schema(inner, filesystem=fs).remove_metadata().to_string(
                    show_field_metadata=False))
            except Exception:
                keys.append(None)
        yield pd.DataFrame({"file_path": frame["file_path"], "layout": keys})


def footer_layouts(spark: SparkSession, paths: list[str],
                   files_per_task: int = FILES_PER_FOOTER_TASK) -> DataFrame:
    """One row per file: its path and a key of its footer schema.

    Footers are read inside tasks, ``files_per_task`` files each, so a
    landing of many thousands of files costs one distributed job rather than
    one schema lookup per file on the driver.  Only the few footer bytes of
    each file are read.
    """
    tasks = max(1, math.ceil(len(paths) / files_per_task))
    frame = spark.createDataFrame([(p,) for p in paths], "file_path string")
    return frame.repartition(tasks).mapInPandas(_footer_layouts, "file_path string, layout string")


def read_trip_files(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    """Read landed Parquet files, grouping files that share a footer schema.

    Footer schemas are read in one distributed job (``footer_layouts``); a
    file whose storage the tasks cannot open is looked up through Spark on
    the driver instead.  Each group is read in one scan with ``source_file``
    taken from the file metadata column, so files of one layout share a
    single scan.
    """
    by_schema: dict[str, list[str]] = defaultdict(list)
    unreadable: list[str] = []
    for row in footer_layouts(spark, sorted(set(paths))).collect():
        key = row["layout"]
        if key is None:
            try:
                key = spark.read.parquet(row["file_path"]).schema.json()
            except Exception:
                unreadable.append(row["file_path"])
                continue
        by_schema[key].append(row["file_path"])
    layouts: dict[str, DataFrame] = {}
    for i, key in enumerate(sorted(by_schema)):
        df = spark.read.parquet(*sorted(by_schema[key]))
        layouts[f"layout_{i}"] = df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))
    if unreadable:
        # Files without a readable footer are read with the contract schema, so
        # the failure surfaces when their rows are loaded: the stage that reads
        # them fails and logs it, and the files stay pending until repaired.
        df = spark.read.schema(schema_of(TRIP_CONTRACT)).parquet(*sorted(unreadable))
        layouts["unreadable"] = df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))
    return layouts
