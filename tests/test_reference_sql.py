"""Jobs against their reference SQL run by DuckDB over the same input tables."""

import os

import duckdb
import pytest

from tests.compare import same_rows
from triplake import jobs
from triplake.sql import reference_sql

TABLES = ("yellow_trips", "yellow_trips_legacy", "raw_listing", "ingestion_log", "run_log")

# Jobs whose name differs from the function that computes them.
FUNCTIONS = {"reference_lost_rows": jobs.lost_rows}

# Jobs that write a lake first; checked on the smallest tables only.
LAKE_JOBS = {
    "bronze_full_load", "silver_refine", "reject_quarantine", "daily_fact", "payment_fact", "hourly_fact",
    "lake_full_rebuild", "incremental_refresh", "period_reconciliation",
}
STREAM_JOBS = {name for name in reference_sql() if name.startswith("streaming_")}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def check(spark, folder: str, name: str) -> None:
    sql = reference_sql()[name]
    expected = duck(folder).execute(sql).fetchall()
    job = FUNCTIONS.get(name) or getattr(jobs, name)
    got = [tuple(r) for r in job(spark, folder).collect()]
    ok, msg = same_rows(got, expected)
    assert ok, f"{name}: {msg}"


PLAIN = sorted(set(reference_sql()) - LAKE_JOBS - STREAM_JOBS)


@pytest.mark.parametrize("name", PLAIN)
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_plain_jobs(spark, data_dir, scale, name):
    check(spark, os.path.join(data_dir, scale), name)


@pytest.mark.parametrize("name", sorted(LAKE_JOBS | STREAM_JOBS))
def test_lake_and_stream_jobs(spark, data_dir, name):
    check(spark, os.path.join(data_dir, "sf0.001"), name)


def test_report_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for name in ("daily_trend", "payment_mix", "hourly_profile", "ratecode_mix", "top_pickup_zones"):
        got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
        expected = duck(folder).execute(reference_sql()[name]).fetchall()
        keys = {"daily_trend": 0, "payment_mix": 0, "hourly_profile": 0, "ratecode_mix": 0, "top_pickup_zones": 0}
        assert [r[keys[name]] for r in got] == [r[keys[name]] for r in expected], name
