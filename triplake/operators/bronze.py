"""Raw trips to bronze: keep rows of validly named landed files, add periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.contract import BRONZE_COLUMNS, SOURCE_FILE, TRIP_COLUMNS
from triplake.operators.joins import bounded_broadcast
from triplake.sources.listing import valid_files


def landed_trip_rows(conformed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Conformed rows of validly named landed files, with their file period.

    An inner join on the file path against the valid part of the manifest,
    which has one row per file and is broadcast behind a size check: the
    period comes from the file's name once per file, not from parsing every
    row, and a filter on the period (a report range, an incremental refresh)
    is applied to the few manifest rows before the join.  Repeated raw rows
    stay repeated.
    """
    files = valid_files(manifest).select(
        F.col("file_path").alias(SOURCE_FILE), "dataset_year", "dataset_month"
    ).dropDuplicates([SOURCE_FILE])
    kept = conformed.join(bounded_broadcast(files), on=SOURCE_FILE, how="inner")
    return kept.select(*TRIP_COLUMNS, SOURCE_FILE, "dataset_year", "dataset_month")


def rows_of_periods(conformed: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Raw rows of files named for one of ``periods`` (year, month), filtered at the scan.

    File names end in their period, so the filter prunes whole files where the
    path comes from the file metadata, and reaches the Parquet reader where
    ``source_file`` is stored.
    """
    named = [F.col(SOURCE_FILE).endswith(f"{year:04d}-{month:02d}.parquet") for year, month in periods]
    return conformed.where(reduce(lambda a, b: a | b, named, F.lit(False)))


def to_bronze(rows: DataFrame, keep_source: bool = False) -> DataFrame:
    """Add the pickup period to rows that carry their file period."""
    pickup = F.col("tpep_pickup_datetime")
    cols = [F.col(c) for c in TRIP_COLUMNS] + [
        F.col("dataset_year"),
        F.col("dataset_month"),
        F.year(pickup).cast("int").alias("pickup_year"),
        F.month(pickup).cast("int").alias("pickup_month"),
    ]
    if keep_source:
        cols.append(F.col(SOURCE_FILE))
    return rows.select(*cols)


def bronze_rows(conformed: DataFrame, manifest: DataFrame, keep_source: bool = False) -> DataFrame:
    """Bronze rows of every validly named landed file."""
    bronze = to_bronze(landed_trip_rows(conformed, manifest), keep_source=keep_source)
    return bronze if keep_source else bronze.select(*BRONZE_COLUMNS)


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Trips filed under a month other than their pickup month.

    ``lag_months`` is positive when the trip was filed after its month.
    """
    lag = (F.col("dataset_year") * 12 + F.col("dataset_month")) - (
        F.col("pickup_year") * 12 + F.col("pickup_month")
    )
    return (
        bronze.where(F.col("tpep_pickup_datetime").isNotNull())
        .select("dataset_year", "dataset_month", lag.cast("int").alias("lag_months"))
        .where(F.col("lag_months") != 0)
        .groupBy("dataset_year", "dataset_month", "lag_months")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
