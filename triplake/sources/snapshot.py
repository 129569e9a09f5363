"""A landing-zone snapshot: the trip layouts, the listing and the control tables.

Everything downstream is derived lazily from these scans, so Catalyst sees one
plan from the Parquet files to each report and prunes columns and pushes
filters into the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from triplake.operators import bronze as bronze_ops
from triplake.operators import cleanse, facts
from triplake.sources import raw, tables
from triplake.sources.listing import landed_files

# Folder under which drop folders of trip files land.
LANDING_ROOT = "/lake/landing/yellow/"


class Snapshot:
    """Lazy DataFrames over one folder of input tables.

    ``periods`` (year, month) limits the trips to files named for them, as a
    filter that reaches the scans.  ``settled`` takes the landing folders and the
    ledger as they were after the clean-up.
    """

    def __init__(self, spark: SparkSession, folder: str, landing_root: str = LANDING_ROOT,
                 periods: list[tuple[int, int]] | None = None, settled: bool = False):
        self.spark = spark
        self.folder = folder
        self.landing_root = landing_root
        self.periods = periods
        self.settled = settled

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    @cached_property
    def listing(self) -> DataFrame:
        return self.table(tables.SETTLED_LISTING if self.settled else tables.RAW_LISTING)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table(tables.SETTLED_LOG if self.settled else tables.INGESTION_LOG)

    @cached_property
    def run_log(self) -> DataFrame:
        return self.table(tables.RUN_LOG)

    @cached_property
    def layouts(self) -> dict[str, DataFrame]:
        return tables.trip_layouts(self.spark, self.folder)

    @cached_property
    def manifest(self) -> DataFrame:
        return landed_files(self.listing, self.landing_root)

    @cached_property
    def conformed(self) -> DataFrame:
        trips = raw.conform_layouts(self.layouts)
        return trips if self.periods is None else bronze_ops.rows_of_periods(trips, self.periods)

    def landed_rows(self) -> DataFrame:
        return bronze_ops.landed_trip_rows(self.conformed, self.manifest)

    def bronze(self, keep_source: bool = False) -> DataFrame:
        return bronze_ops.bronze_rows(self.conformed, self.manifest, keep_source=keep_source)

    def silver(self) -> DataFrame:
        return cleanse.silver(self.bronze())

    def rejects(self) -> DataFrame:
        return cleanse.rejects(self.bronze())

    def trip_metrics(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return facts.trip_metrics(self.silver(), extra=extra)
