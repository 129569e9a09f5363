"""Reading the lake's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of a landing zone snapshot.
CURRENT_TRIPS = "yellow_trips"
LEGACY_TRIPS = "yellow_trips_legacy"
RAW_LISTING = "raw_listing"
INGESTION_LOG = "ingestion_log"
RUN_LOG = "run_log"
# The landing folders and the ledger at a later time, after a clean-up.
SETTLED_LISTING = "settled_listing"
SETTLED_LOG = "settled_log"

TRIP_LAYOUTS = (CURRENT_TRIPS, LEGACY_TRIPS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def trip_layouts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw trip tables, one per physical layout, as they were read."""
    return {name: read_table(spark, folder, name) for name in TRIP_LAYOUTS}
