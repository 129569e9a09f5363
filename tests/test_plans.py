"""Plan checks: partition pruning, pushed filters, no Python UDFs, one scan per layout."""

import os

import pytest

from triplake import jobs
from triplake.operators import reports
from triplake.plans.lake import Lake
from triplake.plans.load import Loader, seed_lake
from triplake.session import fresh_folder
from triplake.sources.snapshot import Snapshot

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_reports_on_stored_facts_prune_partitions(spark, small):
    snap = Snapshot(spark, small)
    lake = seed_lake(Lake(spark, fresh_folder(spark, "plan-lake")))
    Loader(lake, snap.conformed, snap.listing, snap.landing_root).full_rebuild()
    text = plan(reports.daily_trend(lake.read("daily_fact")))
    assert "PartitionFilters: [isnotnull(dataset_year" in text
    assert "dataset_month#" in text.split("PartitionFilters:")[1].split("]")[0]


def test_silver_and_rejects_read_only_their_own_files(spark, small):
    snap = Snapshot(spark, small)
    lake = seed_lake(Lake(spark, fresh_folder(spark, "plan-lake")))
    Loader(lake, snap.conformed, snap.listing, snap.landing_root).full_rebuild(stages=("bronze", "silver"))
    for table in ("silver", "rejects"):
        files = lake.read(table).inputFiles()
        assert files and all(f"/layer={table}/" in f for f in files)
    assert lake.read("silver").count() + lake.read("rejects").count() == lake.read("bronze").count()


@pytest.mark.parametrize("name", [
    "daily_trend", "payment_mix", "hourly_profile", "monthly_kpis", "file_quality_scorecard", "trip_metrics",
    "zone_hourly_demand", "pending_files", "approx_total_quantiles_by_payment",
])
def test_no_python_in_plans(spark, small, name):
    text = plan(getattr(jobs, name)(spark, small))
    assert not any(node in text for node in PYTHON_NODES), name


def test_one_scan_per_layout_and_pruned_columns(spark, small):
    text = plan(jobs.daily_trend(spark, small))
    assert text.count("yellow_trips.parquet") == 1
    assert text.count("yellow_trips_legacy.parquet") == 1
    # Only the columns the report needs are read from the trips.
    scan = [line for line in text.splitlines() if "yellow_trips.parquet" in line][0]
    assert "fare_amount" not in scan and "store_and_fwd_flag" not in scan


LAKE_OR_STREAM = {
    "bronze_full_load", "silver_refine", "reject_quarantine", "daily_fact", "payment_fact", "hourly_fact",
    "lake_full_rebuild", "incremental_refresh", "period_reconciliation", "ledger_append", "stage_runner",
}
PAIRWISE_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _read_only_jobs():
    from triplake.sql import reference_sql

    names = {n for n in reference_sql() if n not in LAKE_OR_STREAM and not n.startswith("streaming_")}
    names = {"lost_rows" if n == "reference_lost_rows" else n for n in names}
    return sorted(names | {"anomalous_trip_detection", "daily_demand_forecast",
                           "approx_distinct_zone_pairs_by_day"})


@pytest.mark.parametrize("name", _read_only_jobs())
def test_read_only_jobs_pair_no_rows_and_stay_in_the_jvm(spark, small, name):
    """No job joins rows pairwise or sends rows through Python."""
    text = plan(getattr(jobs, name)(spark, small))
    assert not any(node in text for node in PAIRWISE_NODES), name
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", [
    "missing_trip_dates", "daily_demand_forecast", "payment_mix", "ratecode_mix", "top_pickup_zones",
])
def test_shared_aggregates_read_the_trips_once(spark, small, name):
    """Totals, calendars and bounds reuse the report's own aggregate."""
    df = getattr(jobs, name)(spark, small)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert final.count("yellow_trips.parquet") <= 1, name
    assert final.count("yellow_trips_legacy.parquet") <= 1, name


@pytest.mark.parametrize("name", [
    "daily_trend", "payment_mix", "hourly_profile", "payment_grand_total", "ratecode_mix", "top_pickup_zones",
])
def test_period_reports_filter_files_at_the_scan(spark, small, name):
    scans = [line for line in plan(getattr(jobs, name)(spark, small)).splitlines() if "yellow_trips" in line]
    assert scans and all("StringEndsWith(source_file,2023-01.parquet)" in s for s in scans)


def test_withdrawn_files_are_counted_in_their_periods_only(spark, small):
    counted = jobs.withdraw_deleted_files(spark, small)
    affected = {(r["dataset_year"], r["dataset_month"]) for r in counted.collect()}
    lines = counted._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [above for above, line in zip(lines, lines[1:]) if "Relation " in line]
    assert affected and len(filters) == 12  # six tables, before and after
    for line in filters:
        assert "Filter" in line and all(f"= {year})" in line and f"= {month})" in line for year, month in affected), line
