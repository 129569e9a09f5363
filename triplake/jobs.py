"""Jobs over a folder of input tables, one function per report or load.

Every function takes a Spark session and the folder holding the input
tables (``yellow_trips``, ``yellow_trips_legacy``, ``raw_listing``,
``ingestion_log``, ``run_log``) and returns a DataFrame.  Read-only reports
are single lazy plans from the Parquet scans; load jobs write a lake under
the session's shared work folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import streaming
from triplake.functions.contract import (
    BRONZE_COLUMNS,
    SILVER_COLUMNS,
    TRIP_COLUMNS,
    VALID_OUTCOME,
    schema_drift,
    schema_of,
)
from triplake.operators import (
    anomalies,
    approx,
    audits,
    bronze,
    cleanse,
    clusters,
    drift,
    facts,
    forecast,
    ledger,
    misfiled,
    models,
    movements,
    reports,
    runlog,
)
from triplake.plans.lake import DAILY_TYPES, HOURLY_TYPES, Lake, period_filter
from triplake.plans.load import STAGES, Loader, layer_counts_for, seed_lake
from triplake.session import fresh_folder, prepare
from triplake.sources import tables
from triplake.sources.listing import MANIFEST_COLUMNS, invalid_file_names
from triplake.sources.snapshot import Snapshot

DAILY_COLUMNS = tuple(n for n, _ in DAILY_TYPES)
HOURLY_COLUMNS = tuple(n for n, _ in HOURLY_TYPES)


# File periods the reports and the models read, so that their scans skip all others.
REPORT_PERIODS = [
    (reports.DEFAULT_YEAR, month) for month in range(reports.DEFAULT_MONTH_FROM, reports.DEFAULT_MONTH_TO + 1)
]
MODEL_PERIODS = [(2023, month) for month in range(1, 7)]


def _snap(spark: SparkSession, folder: str, periods: list[tuple[int, int]] | None = None) -> Snapshot:
    return Snapshot(prepare(spark), folder, periods=periods)


# ---------------------------------------------------------------- listing


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet trip files landed directly in the drop folders, with their period."""
    return _snap(spark, folder).manifest.select(*MANIFEST_COLUMNS)


def file_name_check(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose names carry no valid year-month period."""
    return invalid_file_names(_snap(spark, folder).manifest)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw trip layout against the 19-column contract, from the schemas."""
    snap = _snap(spark, folder)
    rows = []
    for name, df in snap.layouts.items():
        rows += schema_drift(name, df.schema)
    schema = schema_of([("source_table", "string"), ("column_name", "string"), ("raw_type", "string"),
                        ("contract_type", "string"), ("status", "string")])
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- bronze


def conform_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of validly named landed files conformed to the contract, with source_file."""
    return _snap(spark, folder).landed_rows().select(*TRIP_COLUMNS, "source_file")


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows as a lazy plan (no write)."""
    return _snap(spark, folder).bronze()


def bronze_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows by file period and pickup period."""
    return audits.bronze_audit(_snap(spark, folder).bronze())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips filed under another month than their pickup month, by lag."""
    return bronze.late_arrivals(_snap(spark, folder).bronze())


def duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly repeated bronze rows per file period."""
    return audits.duplicate_trips(_snap(spark, folder).bronze())


def flag_cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw store-and-forward flag values and what cleaning makes of them."""
    return cleanse.flag_cleaning_summary(_snap(spark, folder).bronze())


def file_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, valid, rejected, late, incomplete and repeated per loaded file."""
    return audits.file_quality_scorecard(_snap(spark, folder).bronze(keep_source=True))


# ---------------------------------------------------------------- silver


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips as a lazy plan (no write)."""
    return _snap(spark, folder).silver()


def reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined trips with their reasons as a lazy plan (no write)."""
    return _snap(spark, folder).rejects()


def silver_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per file period."""
    return audits.row_counts(_snap(spark, folder).silver(), ("dataset_year", "dataset_month"))


def reject_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined trips per file period."""
    return audits.row_counts(_snap(spark, folder).rejects(), ("dataset_year", "dataset_month"))


def reject_reasons_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined trips per file period and failed rule."""
    return audits.reasons_by_period(_snap(spark, folder).rejects())


def lost_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file period, rejects whose only reason is a missing value."""
    return audits.lost_rows(_snap(spark, folder).rejects())


def code_label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor, rate and payment codes of valid trips with labels and counts."""
    return cleanse.code_label_coverage(_snap(spark, folder).silver())


def refunds_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips with a negative total per file period."""
    return reports.refunds_by_period(_snap(spark, folder).silver())


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per file period: trips, revenue, ticket, card share and reject rate."""
    return audits.monthly_kpis(_snap(spark, folder).bronze())


def missing_trip_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days of each file month without valid trips."""
    return audits.missing_trip_dates(_snap(spark, folder).bronze())


# ---------------------------------------------------------------- gold


def trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trip date, hour, duration, speed, revenue per mile and tip ratio."""
    return _snap(spark, folder).trip_metrics()


def daily_fact_rows(spark: SparkSession, folder: str, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """The daily fact (per file period and date) as a lazy plan from the trip tables (no write)."""
    return facts.daily_fact(_snap(spark, folder, periods).trip_metrics())


def payment_fact_rows(spark: SparkSession, folder: str, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """The payment fact (per file period and payment code) as a lazy plan from the trip tables (no write)."""
    return facts.payment_fact(_snap(spark, folder, periods).trip_metrics())


def hourly_fact_rows(spark: SparkSession, folder: str, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """The hourly fact (per file period, date and hour) as a lazy plan from the trip tables (no write)."""
    return facts.hourly_fact(_snap(spark, folder, periods).trip_metrics())


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips, revenue and ticket with seven-row moving means, 2023 Jan-Apr."""
    return reports.daily_trend(daily_fact_rows(spark, folder, REPORT_PERIODS))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payment labels' trips and revenue with percentage shares, 2023 Jan-Apr."""
    return reports.payment_mix(payment_fact_rows(spark, folder, REPORT_PERIODS))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean ticket per hour of day, quietest first, 2023 Jan-Apr."""
    return reports.hourly_profile(hourly_fact_rows(spark, folder, REPORT_PERIODS))


def payment_totals_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-fact trips and revenue per file period and label."""
    return reports.payment_totals_by_label(payment_fact_rows(spark, folder))


def payment_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total trips and revenue of the payment fact, 2023 Jan-Apr."""
    return reports.payment_grand_total(payment_fact_rows(spark, folder, REPORT_PERIODS))


def ratecode_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per rate label with share of trips, 2023 Jan-Apr."""
    return reports.ratecode_mix(_snap(spark, folder, REPORT_PERIODS).silver())


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup zones, 2023 Jan-Apr."""
    return reports.top_pickup_zones(_snap(spark, folder, REPORT_PERIODS).silver())


def zone_pair_top_flows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup-dropoff pairs of each file period, with their share."""
    return reports.zone_pair_top_flows(_snap(spark, folder).silver())


def fare_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per file period whose total is off the sum of its fare components."""
    return audits.fare_total_mismatches(_snap(spark, folder).silver())


def dropoff_period_check(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per file period ending outside the file's month or lasting over a day."""
    return reports.dropoff_period_check(_snap(spark, folder).silver())


def passenger_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips, revenue and ticket per file period and passenger count, with shares."""
    return reports.passenger_mix(_snap(spark, folder).silver())


def airport_trips(spark: SparkSession, folder: str) -> DataFrame:
    """JFK, Newark and airport-fee trips per file period."""
    return reports.airport_trips(_snap(spark, folder).silver())


def vendor_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze row outcomes per file period and meter vendor, with failure causes."""
    return audits.vendor_quality_scorecard(_snap(spark, folder).bronze())


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue, ticket and speed by ISO weekday and pickup hour."""
    return reports.weekday_hour_profile(_snap(spark, folder).trip_metrics())


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue, distance and duration per pickup-dropoff zone pair."""
    return reports.zone_pair_flows(_snap(spark, folder).trip_metrics())


def zone_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Valid pickups per zone and hour with active days."""
    return reports.zone_hourly_demand(_snap(spark, folder).trip_metrics())


def vendor_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips, revenue and ticket per file period, date and vendor label."""
    return reports.vendor_daily_summary(_snap(spark, folder).trip_metrics(extra=("vendor_desc",)))


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Each date's peak of simultaneous trips, its time, and the hours driven."""
    return movements.trips_under_way(_snap(spark, folder).silver())


def zone_taxi_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis arriving in and leaving each zone by hour, with the balance since midnight."""
    return movements.zone_taxi_balance(_snap(spark, folder).silver())


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of trips between the same zones that could have shared a taxi."""
    return movements.shared_ride_potential(_snap(spark, folder).silver())


def period_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column's values moved from one file month to the next."""
    return drift.period_drift(_snap(spark, folder).bronze())


def recover_misfiled_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips quarantined only for their file's month, returned to the month they took place in."""
    snap = _snap(spark, folder)
    return misfiled.recover_misfiled(snap.bronze(), snap.silver(), snap.rejects())


# ---------------------------------------------------------------- ledger


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that are new, failed, or changed since their last load."""
    snap = _snap(spark, folder)
    return ledger.pending_files(snap.manifest, snap.ledger)


def unseen_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose name never appears in the ledger."""
    snap = _snap(spark, folder)
    return ledger.unseen_file_names(snap.manifest, snap.ledger)


def ledger_seen_files(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ledger file names with attempts and outcomes."""
    return ledger.ledger_seen_files(_snap(spark, folder).ledger)


def ledger_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger paths with attempts, latest status and whether still listed."""
    snap = _snap(spark, folder)
    return ledger.ledger_file_status(snap.ledger, snap.listing)


def replaced_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files changed since their last successful load."""
    snap = _snap(spark, folder)
    return ledger.replaced_files(snap.manifest, snap.ledger)


def orphan_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded files no longer in the landing folders."""
    snap = _snap(spark, folder)
    return ledger.orphan_ledger_entries(snap.ledger, snap.listing)


# ---------------------------------------------------------------- run log


def stage_outcomes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log events per day, stage and status."""
    return runlog.stage_outcomes_by_day(_snap(spark, folder).run_log)


def latest_stage_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each stage's most recent event."""
    return runlog.latest_stage_status(_snap(spark, folder).run_log)


def stage_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stage failures by error text."""
    return runlog.stage_error_summary(_snap(spark, folder).run_log)


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage durations from finishing events."""
    return runlog.stage_durations(_snap(spark, folder).run_log)




# ---------------------------------------------------------------- lake loads
#
# These jobs write a new lake under the session's shared work folder
# (``spark.checkpoint.dir``), seeded with the ledger and run log of the input
# folder, and return what they read back from it.



def _new_loader(spark: SparkSession, folder: str) -> Loader:
    snap = _snap(spark, folder)
    lake = seed_lake(Lake(spark, fresh_folder(spark, "lake")), snap.ledger, snap.run_log)
    return Loader(lake, snap.conformed, snap.listing, snap.landing_root)


def bronze_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full bronze load: every validly named landed file, read back from bronze."""
    loader = _new_loader(spark, folder)
    loader.full_rebuild(stages=("bronze",))
    return loader.lake.read("bronze")


def silver_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Full bronze and silver load; the stored silver table."""
    loader = _new_loader(spark, folder)
    loader.full_rebuild(stages=("bronze", "silver"))
    return loader.lake.read("silver")


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Full bronze and silver load; the stored reject quarantine."""
    loader = _new_loader(spark, folder)
    loader.full_rebuild(stages=("bronze", "silver"))
    return loader.lake.read("rejects")


def _gold(spark: SparkSession, folder: str, table: str) -> DataFrame:
    loader = _new_loader(spark, folder)
    loader.full_rebuild()
    return loader.lake.read(table)


def daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Full load; the stored daily fact."""
    return _gold(spark, folder, "daily_fact")


def payment_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Full load; the stored payment fact."""
    return _gold(spark, folder, "payment_fact")


def hourly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Full load; the stored hourly fact."""
    return _gold(spark, folder, "hourly_fact")


def lake_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild of all six layers; rows per table and period read back."""
    loader = _new_loader(spark, folder)
    loader.full_rebuild()
    return loader.lake.period_counts()


def period_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild, then reconcile the stored layers per file period."""
    loader = _new_loader(spark, folder)
    loader.full_rebuild()
    lake = loader.lake
    return audits.period_reconciliation(
        lake.read("bronze"), lake.read("silver"), lake.read("rejects"),
        lake.read("daily_fact"), lake.read("payment_fact"), lake.read("hourly_fact"),
    )


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the periods of pending files; their layer counts afterwards."""
    loader = _new_loader(spark, folder)
    periods = loader.refresh()
    return layer_counts_for(loader.lake, periods)


def published_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild; every column of the six published tables with its type and filled rows."""
    loader = _new_loader(spark, folder)
    loader.full_rebuild()
    return loader.lake.column_profile()


def withdraw_deleted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files, then take the files deleted since out of every layer.

    One row per table and affected period: rows before and after, and the
    amounts left.
    """
    snap = _snap(spark, folder)
    lake = seed_lake(Lake(spark, fresh_folder(spark, "lake")))
    Loader(lake, snap.conformed, snap.listing, snap.landing_root).full_rebuild()
    # Planned over the tables as they are now.  The lake keeps these for readers when it publishes
    # the next ones, so they are counted once it is known which periods lost a file.
    before = lake.period_counts().withColumnRenamed("rows", "rows_before")
    later = Snapshot(prepare(spark), folder, settled=True)
    affected = period_filter(Loader(lake, later.conformed, later.listing, later.landing_root).withdraw_deleted())
    after = lake.period_totals().withColumnsRenamed({"rows": "rows_after", "revenue": "revenue_after"})
    return _rows_before_and_after(before.where(affected), after.where(affected), "revenue_after")


def refresh_nothing_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a lake whose landed files are all loaded: bronze is skipped and nothing changes.

    One row per table and period: rows before and after, and the events that
    the table's stage logged.
    """
    snap = Snapshot(prepare(spark), folder, settled=True)
    lake = seed_lake(Lake(spark, fresh_folder(spark, "lake")), snap.ledger)
    loader = Loader(lake, snap.conformed, snap.listing, snap.landing_root)
    for build in (loader.build_bronze, loader.build_silver, loader.build_gold):
        build()  # the layers as an earlier load left them; the ledger already knows its files
    before = lake.period_counts().withColumnRenamed("rows", "rows_before").checkpoint(eager=True)
    loader.refresh()
    logged = {stage: ",".join(e[2] for e in loader.log.events if e[1] == stage) for stage in STAGES}
    table = F.col("table_name")
    events = F.when(table == "bronze", logged["bronze"]).when(table.isin("silver", "rejects"), logged["silver"]).otherwise(logged["gold"])
    after = lake.period_counts().withColumnRenamed("rows", "rows_after")
    return _rows_before_and_after(before, after).withColumn("stage_events", events)


def _rows_before_and_after(before: DataFrame, after: DataFrame, *more: str) -> DataFrame:
    keys = ["table_name", "dataset_year", "dataset_month"]
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("rows_before", "rows_after")]
    return before.join(after, on=keys, how="full_outer").select(*keys, *counts, *more)


def stage_runner(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages, only when files are pending; the run-log events appended."""
    loader = _new_loader(spark, folder)
    loader.refresh(stages=("bronze", "silver", "gold"), only_new=True)
    return loader.log.frame(spark)


def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental refresh; the ledger rows it appended."""
    loader = _new_loader(spark, folder)
    loader.refresh()
    return loader.appended_ledger_rows()


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh after bronze, rerun it, and compare with an uninterrupted run.

    One row per (table, period) present in either lake: rows after the
    restart, rows of the uninterrupted load, and whether both the numbers and
    the contents of the rows agree.
    """
    stopped = _new_loader(spark, folder)
    stopped.refresh(stages=("bronze",))
    snap = _snap(spark, folder)
    resumed = Loader(stopped.lake, snap.conformed, snap.listing, snap.landing_root)
    resumed.refresh()
    clean = _new_loader(spark, folder)
    clean.refresh()
    keys = ["table_name", "dataset_year", "dataset_month"]
    a = resumed.lake.period_contents().withColumnsRenamed({"rows": "rows_after_restart", "checksum": "restarted"})
    b = clean.lake.period_contents().withColumnsRenamed({"rows": "rows_uninterrupted", "checksum": "uninterrupted"})
    return a.join(b, on=keys, how="full_outer").select(
        *keys, "rows_after_restart", "rows_uninterrupted",
        (F.col("rows_after_restart").eqNullSafe(F.col("rows_uninterrupted"))
         & F.col("restarted").eqNullSafe(F.col("uninterrupted"))).alias("equal"),
    )


def refresh_after_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a freshly loaded lake again and show that no layer changes.

    After a full load the only pending files are those that can never load
    (names without a valid period, whose latest attempt is an ERROR), so the
    refresh rebuilds no period.  One row per (table, period) present before
    or after the refresh: the rows after the full load, the rows after the
    refresh, whether they agree, and the stage events the refresh logged.
    """
    loader = _new_loader(spark, folder)
    loader.full_rebuild()
    before = loader.lake.period_counts().withColumnRenamed("rows", "rows_before").checkpoint(eager=True)
    snap = _snap(spark, folder)
    again = Loader(loader.lake, snap.conformed, snap.listing, snap.landing_root)
    again.refresh()
    logged = ",".join(f"{stage}:{status}" for _, stage, status, _ in again.log.events)
    keys = ["table_name", "dataset_year", "dataset_month"]
    after = loader.lake.period_counts().withColumnRenamed("rows", "rows_after")
    return before.join(after, on=keys, how="full_outer").select(
        *keys, "rows_before", "rows_after",
        F.col("rows_before").eqNullSafe(F.col("rows_after")).alias("unchanged"),
        F.lit(logged).alias("refresh_events"),
    )


# ---------------------------------------------------------------- streaming
#
# The trip tables are read as file streams (one per layout) and processed
# with ``availableNow`` triggers; results are read back from the sinks.


def _trip_stream(spark: SparkSession, folder: str):
    sources = [streaming.StreamSource(folder, f"{name}.parquet") for name in tables.TRIP_LAYOUTS]
    snap = _snap(spark, folder)
    return snap, streaming.bronze_stream(streaming.conformed_trip_stream(spark, sources), snap.landing_root)


def streaming_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trip rows into a bronze sink; the rows it holds afterwards."""
    _, bronze_stream = _trip_stream(spark, folder)
    run = fresh_folder(spark, "stream-bronze")
    streaming.ingest_bronze(bronze_stream, f"{run}/bronze", f"{run}/_checkpoints/bronze")
    return streaming.read_partitioned(spark, f"{run}/bronze", BRONZE_COLUMNS)


def continuous_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream listing and trips into all six layers; rows and amounts per table and period."""
    sources = [streaming.StreamSource(folder, f"{name}.parquet") for name in tables.TRIP_LAYOUTS]
    snap = _snap(spark, folder)
    listing = streaming.StreamSource(folder, f"{tables.RAW_LISTING}.parquet").read_stream(spark)
    lake = seed_lake(Lake(spark, fresh_folder(spark, "lake")))
    stream = streaming.arrivals(streaming.conformed_trip_stream(spark, sources), listing)
    streaming.ContinuousLoad(lake, snap.landing_root).run(stream)
    return lake.period_totals()


def streaming_silver_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split streamed trips into silver and rejects; the silver rows."""
    _, bronze_stream = _trip_stream(spark, folder)
    run = fresh_folder(spark, "stream-silver")
    streaming.split_silver(bronze_stream, f"{run}/split", f"{run}/_checkpoints/split")
    return streaming.read_split(spark, f"{run}/split", VALID_OUTCOME, SILVER_COLUMNS)


def streaming_daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily fact from streamed trips; its latest snapshot."""
    _, bronze_stream = _trip_stream(spark, folder)
    run = fresh_folder(spark, "stream-daily")
    streaming.maintain_snapshot(streaming.daily_fact_stream(bronze_stream), f"{run}/daily_fact",
                                f"{run}/_checkpoints/daily")
    return streaming.latest_snapshot(spark, f"{run}/daily_fact").select(*DAILY_COLUMNS)


def streaming_hourly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the hourly fact from streamed trips; its latest snapshot."""
    _, bronze_stream = _trip_stream(spark, folder)
    run = fresh_folder(spark, "stream-hourly")
    streaming.maintain_snapshot(streaming.hourly_fact_stream(bronze_stream), f"{run}/hourly_fact",
                                f"{run}/_checkpoints/hourly")
    return streaming.latest_snapshot(spark, f"{run}/hourly_fact").select(*HOURLY_COLUMNS)


def streaming_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Running reject counts per period and rule; the latest snapshot."""
    _, bronze_stream = _trip_stream(spark, folder)
    run = fresh_folder(spark, "stream-rejects")
    streaming.maintain_snapshot(streaming.reject_monitor_stream(bronze_stream), f"{run}/reject_monitor",
                                f"{run}/_checkpoints/rejects")
    return streaming.latest_snapshot(spark, f"{run}/reject_monitor").select(
        "dataset_year", "dataset_month", "reason", "rows")


def streaming_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the listing as a stream; the landed files that need loading."""
    snap = _snap(spark, folder)
    listing = streaming.StreamSource(folder, f"{tables.RAW_LISTING}.parquet").read_stream(spark)
    pending = streaming.pending_file_stream(listing, snap.ledger, snap.landing_root)
    run = fresh_folder(spark, "stream-files")
    streaming.append_to_sink(pending, f"{run}/pending", f"{run}/_checkpoints/pending")
    return spark.read.parquet(f"{run}/pending").select(*MANIFEST_COLUMNS, "reason")


# ---------------------------------------------------------------- statistics and models


def approx_total_quantiles_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of the trip total per payment label."""
    return approx.total_quantiles_by_payment(_snap(spark, folder).silver())


def approx_distinct_zone_pairs_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct pickup-dropoff pairs per file period and date."""
    return approx.distinct_zone_pairs_by_day(_snap(spark, folder).trip_metrics())


def fare_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 2023 Jan-Apr valid trips, evaluate total-amount predictions on May-Jun."""
    features = models.trip_features(_snap(spark, folder, MODEL_PERIODS).silver())
    train = models.in_months(features, 2023, (1, 2, 3, 4))
    test = models.in_months(features, 2023, (5, 6)).where(F.col("total_amount").isNotNull())
    return models.evaluate_by_month(train, test, "total_amount", models.FARE_FEATURES)


def trip_duration_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 2023 Jan-Apr valid trips, evaluate duration predictions on May-Jun."""
    features = models.trip_features(_snap(spark, folder, MODEL_PERIODS).silver())
    train = models.in_months(features, 2023, (1, 2, 3, 4))
    test = models.in_months(features, 2023, (5, 6))
    return models.evaluate_by_month(train, test, "duration_min", models.DURATION_FEATURES, log_target=True)


def daily_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily valid trips of the month after the daily fact history."""
    return forecast.daily_demand_forecast(daily_fact_rows(spark, folder))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones clustered by hour-of-day demand profile."""
    return clusters.zone_demand_clusters(_snap(spark, folder).trip_metrics())


def anomalous_trip_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips scored for unusual distance, duration, speed and amounts."""
    return anomalies.anomalous_trips(_snap(spark, folder).trip_metrics())
