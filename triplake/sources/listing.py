"""Landing listings: which trip files have landed, and with what period.

A listing has one row per file found under the drop folders, at any depth:
``file_path``, ``file_name``, ``file_size``, ``file_mod_time``.  Loads only
take files that sit directly in a drop folder and end in ``.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import periods

DROP_FOLDER_PREFIX = "drop_"
PARQUET_SUFFIX = ".parquet"

MANIFEST_COLUMNS = ("file_path", "file_name", "file_size", "file_mod_time", "file_year", "file_month")


def is_landed(landing_root: str, folder_prefix: str = DROP_FOLDER_PREFIX) -> Column:
    """The path is ``landing_root`` + a drop folder + ``/`` + the file name.

    Files in sub-folders (such as ``archive/``), markers and other suffixes
    fail the test; the suffix check is case-sensitive.
    """
    root = landing_root if landing_root.endswith("/") else landing_root + "/"
    path = F.col("file_path")
    rest = F.substring(path, len(root) + 1, 1 << 30)
    folder = F.substring_index(rest, "/", 1)
    return (
        path.startswith(root)
        & folder.startswith(folder_prefix)
        & (rest == F.concat(folder, F.lit("/"), F.col("file_name")))
        & F.col("file_name").endswith(PARQUET_SUFFIX)
    )


def landed_files(listing: DataFrame, landing_root: str, folder_prefix: str = DROP_FOLDER_PREFIX) -> DataFrame:
    """The file manifest: landed Parquet files with the period their name carries."""
    return listing.where(is_landed(landing_root, folder_prefix)).select(
        "file_path",
        "file_name",
        "file_size",
        "file_mod_time",
        periods.name_year("file_name").alias("file_year"),
        periods.name_month("file_name").alias("file_month"),
    )


def invalid_file_names(manifest: DataFrame) -> DataFrame:
    """Landed files whose names carry no valid year-month period."""
    return manifest.select(
        "file_path", "file_name", periods.name_problem("file_name").alias("problem")
    ).where(F.col("problem").isNotNull())


def valid_files(manifest: DataFrame) -> DataFrame:
    """Landed files with a valid period, as ``dataset_year``/``dataset_month``."""
    return manifest.where(F.col("file_month").between(1, 12)).select(
        "file_path",
        "file_name",
        "file_size",
        "file_mod_time",
        F.col("file_year").alias("dataset_year"),
        F.col("file_month").alias("dataset_month"),
    )


def list_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """List every file under a landing folder, at any depth.

    Uses the ``binaryFile`` source without selecting ``content``, so only
    file statuses are read.  Zero-byte files are not listed by that source.
    Paths are fully qualified URIs, the same form Spark reports for a row's
    source file, so listing paths and ``source_file`` values compare equal;
    pass ``qualified_path(spark, landing_root)`` as the landing root.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_root)
        .select("path", "length", "modificationTime")
    )
    path = F.col("path")
    return files.select(
        path.alias("file_path"),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("file_mod_time"),
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as listings and file metadata report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()
