"""Worked values: names, metrics, facts and reports on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import bronze_frame, bronze_row
from triplake.functions.contract import normalize_name
from triplake.operators import cleanse, facts, reports


def test_normalize_names():
    assert [normalize_name(n) for n in ["VendorID", "Airport_fee", "Trip Distance", "a--b"]] == [
        "vendorid", "airport_fee", "trip_distance", "a__b"]


def _metrics(spark, rows):
    return facts.trip_metrics(cleanse.silver(bronze_frame(spark, rows)))


def test_trip_metrics_worked_example(spark):
    rows = [bronze_row("2023-01-10 08:00:00", "2023-01-10 08:30:00", 5.0, fare_amount=20.0, tip_amount=4.0,
                       total_amount=30.0)]
    r = _metrics(spark, rows).collect()[0]
    assert r["duration_min"] == 30.0
    assert r["duration_hours"] == 0.5
    assert r["speed_mph"] == 10.0
    assert r["revenue_per_mile"] == 6.0
    assert r["tip_ratio"] == 0.2
    assert r["trip_date"] == dt.date(2023, 1, 10) and r["trip_hour"] == 8


def test_duration_cuts_to_whole_seconds(spark):
    rows = [
        bronze_row("2023-01-10 08:00:00.9", "2023-01-10 08:00:01.1", total_amount=1.0),
        bronze_row("2023-01-10 08:00:00.1", "2023-01-10 08:00:00.9", total_amount=2.0),
    ]
    out = {r["total_amount"]: r for r in _metrics(spark, rows).collect()}
    assert out[1.0]["duration_min"] == pytest.approx(1 / 60)
    assert out[2.0]["duration_min"] == 0.0
    assert out[2.0]["duration_hours"] is None and out[2.0]["speed_mph"] is None


def test_tip_ratio_skips_non_positive_fares(spark):
    rows = [
        bronze_row("2023-01-10 08:00:00", "2023-01-10 08:30:00", fare_amount=0.0),
        bronze_row("2023-01-10 09:00:00", "2023-01-10 09:30:00", fare_amount=-5.0),
        bronze_row("2023-01-10 10:00:00", "2023-01-10 10:30:00", fare_amount=20.0, tip_amount=4.0),
    ]
    daily = facts.daily_fact(_metrics(spark, rows)).collect()[0]
    assert daily["avg_tip_ratio"] == pytest.approx(0.2)


def test_speed_is_mean_of_ratios(spark):
    rows = [
        bronze_row("2023-01-10 08:00:00", "2023-01-10 08:10:00", 10.0),
        bronze_row("2023-01-10 09:00:00", "2023-01-10 10:00:00", 10.0),
    ]
    daily = facts.daily_fact(_metrics(spark, rows)).collect()[0]
    assert daily["avg_speed_mph"] == pytest.approx(35.0)


def test_moving_average_skips_gaps(spark):
    dates = [dt.date(2023, 1, d) for d in (1, 2, 3, 4, 6, 7, 8, 9)]
    daily = spark.createDataFrame(
        [(2023, 1, d, i + 1, float(i + 1), 1.0) for i, d in enumerate(dates)],
        "dataset_year int, dataset_month int, trip_date date, trips bigint, revenue double, avg_ticket double",
    )
    out = [r["trips_ma7"] for r in reports.daily_trend(daily).collect()]
    assert out == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_payment_mix_shares(spark):
    fact = spark.createDataFrame(
        [(2023, 1, 1, "Credit card", 3, 90.0), (2023, 2, 2, "Cash", 1, 10.0), (2024, 1, 2, "Cash", 9, 99.0)],
        "dataset_year int, dataset_month int, payment_type int, payment_desc string, trips bigint, revenue double",
    )
    out = [tuple(r) for r in reports.payment_mix(fact).collect()]
    assert out == [("Credit card", 3, 90.0, 75.0, 90.0), ("Cash", 1, 10.0, 25.0, 10.0)]


def test_hourly_profile_mean_of_means(spark):
    hourly = spark.createDataFrame(
        [(2023, 1, dt.date(2023, 1, 1), 8, 1, 10.0, 10.0), (2023, 1, dt.date(2023, 1, 2), 8, 3, 90.0, 30.0),
         (2023, 1, dt.date(2023, 1, 2), 9, 1, 5.0, 5.0)],
        "dataset_year int, dataset_month int, trip_date date, trip_hour int, trips bigint, revenue double, "
        "avg_ticket double",
    )
    out = [tuple(r) for r in reports.hourly_profile(hourly).collect()]
    assert out == [(9, 1, 5.0, 5.0), (8, 4, 100.0, 20.0)]


def test_share_is_null_for_zero_total(spark):
    df = spark.createDataFrame([("a", 0)], "k string, trips bigint")
    out = reports.with_shares(df, {"trips": "pct"}).collect()[0]
    assert out["pct"] is None


def test_top_zones_rank_nulls_last(spark):
    rows = [bronze_row("2023-01-10 08:00:00", "2023-01-10 08:30:00", pu=z) for z in [5, 5, 3, 3, None, None, 7]]
    silver = cleanse.silver(bronze_frame(spark, rows))
    out = [(r["rank"], r["pulocationid"], r["trips"]) for r in reports.top_pickup_zones(silver, top=3).collect()]
    assert out == [(1, 3, 2), (2, 5, 2), (3, None, 2)]
    assert reports.top_pickup_zones(silver).where(F.col("rank") > 3).count() == 1
