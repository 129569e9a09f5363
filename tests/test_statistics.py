"""Approximate statistics against brute force, models on held-out months."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import bronze_frame, bronze_row
from triplake import jobs
from triplake.operators import anomalies, cleanse, facts


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_quantiles_within_rank_bound(spark, mid):
    got = {r["payment_desc"]: r for r in jobs.approx_total_quantiles_by_payment(spark, mid).collect()}
    values = defaultdict(list)
    for r in jobs.silver_rows(spark, mid).select("payment_desc", "total_amount").collect():
        v = r["total_amount"]
        if v is not None and not math.isnan(v):
            values[r["payment_desc"]].append(v)
    assert set(got) == set(values)
    for label, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[label]["trips"] == n
        for q, col in ((0.5, "p50_total"), (0.9, "p90_total")):
            v = got[label][col]
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions, (label, col)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1, (label, col)


def test_distinct_pairs_within_error(spark, mid):
    approx = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.approx_distinct_zone_pairs_by_day(spark, mid).collect()}
    exact = {
        (r[0], r[1], r[2]): (r[3], r[4])
        for r in jobs.trip_metrics(spark, mid)
        .groupBy("dataset_year", "dataset_month", "trip_date")
        .agg(F.count(F.lit(1)), F.countDistinct(F.struct(
            F.col("pulocationid").isNull(), F.coalesce("pulocationid", F.lit(0)),
            F.col("dolocationid").isNull(), F.coalesce("dolocationid", F.lit(0)))))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, (trips, est) in approx.items():
        n, d = exact[k]
        assert trips == n
        assert abs(est - d) <= (1 if d < 20 else 0.05 * d), k


def test_fare_model_beats_mean(spark, mid):
    out = jobs.fare_prediction(spark, mid).collect()
    assert sorted((r["dataset_year"], r["dataset_month"]) for r in out) == [(2023, 5), (2023, 6)]
    for r in out:
        assert r["model_mae"] <= 0.6 * r["baseline_mae"]


def test_duration_model_beats_mean(spark, mid):
    out = jobs.trip_duration_prediction(spark, mid).collect()
    assert len(out) == 2
    for r in out:
        assert r["model_mae"] <= 0.85 * r["baseline_mae"]


def test_forecast_covers_next_month(spark, mid):
    out = jobs.daily_demand_forecast(spark, mid).collect()
    last = jobs.daily_fact_rows(spark, mid).agg(F.max("trip_date")).first()[0]
    first = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    assert out[0]["forecast_date"] == first
    assert all(r["forecast_date"].month == first.month for r in out)
    assert len(out) in (28, 29, 30, 31)
    assert all(r["forecast_trips"] > 0 for r in out)


def test_zone_clusters_assign_every_zone_once(spark, mid):
    out = jobs.zone_demand_clusters(spark, mid).collect()
    zones = [r["pulocationid"] for r in out]
    assert len(zones) == len(set(zones))
    expected = jobs.trip_metrics(spark, mid).select("pulocationid").distinct().count()
    assert len(zones) == expected
    assert sum(r["trips"] for r in out) == jobs.trip_metrics(spark, mid).count()
    again = {r["pulocationid"]: r["cluster"] for r in jobs.zone_demand_clusters(spark, mid).collect()}
    assert again == {r["pulocationid"]: r["cluster"] for r in out}


def test_anomalies_flag_planted_trips(spark):
    ordinary = [
        bronze_row(f"2023-01-{1 + i % 28:02d} {8 + i % 10:02d}:00:00",
                   f"2023-01-{1 + i % 28:02d} {8 + i % 10:02d}:{10 + i % 30:02d}:00",
                   1.0 + (i % 30) / 10, total_amount=10.0 + i % 20, vendorid=1)
        for i in range(300)
    ]
    # Made up for the test: a 900-mile trip in 10 minutes and a negative total.
    planted = [
        bronze_row("2023-01-05 10:00:00", "2023-01-05 10:10:00", 900.0, total_amount=50.0, vendorid=7),
        bronze_row("2023-01-06 10:00:00", "2023-01-06 10:20:00", 3.0, total_amount=-20.0, vendorid=6),
    ]
    metrics = facts.trip_metrics(cleanse.silver(bronze_frame(spark, ordinary + planted)),
                                 extra=("vendorid",))
    scored = anomalies.anomalous_trips(metrics).collect()
    flagged = [r for r in scored if r["is_anomaly"]]
    assert len(scored) == 302
    assert {r["trip_distance"] for r in flagged} >= {900.0}
    assert any(r["total_amount"] == -20.0 for r in flagged)
    assert len(flagged) <= 10
