"""Top zone-pair flows against brute force, fare reconciliation on built rows,
and a refresh right after a full load."""

import math
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from triplake import jobs
from triplake.operators.audits import fare_total_mismatches
from triplake.operators.reports import zone_pair_top_flows

FLOW_SCHEMA = "dataset_year int, dataset_month int, pulocationid int, dolocationid int, total_amount double"


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def _flows_by_hand(rows, top):
    groups = defaultdict(lambda: [0, 0.0])
    for y, m, pu, do, total in rows:
        g = groups[(y, m, pu, do)]
        g[0] += 1
        g[1] += total
    periods = defaultdict(list)
    for (y, m, pu, do), (trips, revenue) in groups.items():
        periods[(y, m)].append((pu, do, trips, revenue))
    out = []
    for (y, m), pairs in periods.items():
        period_trips = sum(p[2] for p in pairs)
        pairs.sort(key=lambda p: (-p[2], _nulls_last(p[0]), _nulls_last(p[1])))
        for rank, (pu, do, trips, revenue) in enumerate(pairs[:top], start=1):
            out.append((y, m, rank, pu, do, trips, revenue, round(trips / period_trips * 100 + 1e-12, 2)))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


def test_zone_pair_top_flows_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        y, m = rng.choice([(2023, 1), (2023, 2), (2022, 12)])
        pu = rng.choice([None, 1, 2, 3, 4, 5, 132])
        do = rng.choice([None, 1, 2, 3, 161])
        rows.append((y, m, pu, do, float(rng.randint(-5, 60))))
    # A hot pair holding a third of one period, and exact ties between pairs.
    rows += [(2023, 1, 132, 161, 10.0)] * 1500
    rows += [(2023, 2, 9, 9, 1.0)] * 40 + [(2023, 2, 8, 9, 1.0)] * 40 + [(2023, 2, None, 9, 1.0)] * 40
    got = zone_pair_top_flows(spark.createDataFrame(rows, FLOW_SCHEMA), top=5).orderBy(
        "dataset_year", "dataset_month", "rank").collect()
    expected = _flows_by_hand(rows, 5)
    assert len(got) == len(expected) == 15
    for g, e in zip(got, expected):
        assert tuple(g)[:6] == e[:6]
        assert math.isclose(g.revenue, e[6], abs_tol=1e-6)
        assert math.isclose(g.trips_pct, e[7], abs_tol=1e-9)


def test_zone_pair_top_flows_keeps_all_pairs_of_a_small_period(spark):
    rows = [(2023, 3, 1, 2, 5.0), (2023, 3, 1, 2, 7.0), (2023, 3, None, None, 1.0)]
    got = zone_pair_top_flows(spark.createDataFrame(rows, FLOW_SCHEMA), top=10).orderBy("rank").collect()
    assert [(r.rank, r.pulocationid, r.dolocationid, r.trips, r.trips_pct) for r in got] == [
        (1, 1, 2, 2, 66.67), (2, None, None, 1, 33.33)]


FARE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                "congestion_surcharge", "airport_fee")
FARE_SCHEMA = "dataset_year int, dataset_month int, total_amount double, " + ", ".join(
    f"{c} double" for c in FARE_COLUMNS)


def _fare_row(total, *parts, month=1):
    parts = list(parts) + [0.0] * (len(FARE_COLUMNS) - len(parts))
    return (2023, month, total, *parts)


def test_fare_total_mismatches_on_built_rows(spark):
    rows = [
        _fare_row(30.0, 20.0, 1.0, 0.5, 4.0, 0.0, 1.0, 2.5, 1.0),      # exact
        _fare_row(30.01, 20.0, 1.0, 0.5, 4.0, 0.0, 1.0, 2.5, 1.0),     # a cent over
        _fare_row(29.99, 20.0, 1.0, 0.5, 4.0, 0.0, 1.0, 2.5, 1.0),     # a cent under
        _fare_row(25.0, 20.0, 1.0, 0.5, 2.5, 0.0, 1.0, None, None),    # NULL components count as zero
        _fare_row(-30.0, -20.0, -1.0, -0.5, -4.0, 0.0, -1.0, -2.5, -1.0),  # refund, consistent
        _fare_row(None, 20.0),                                          # no total: not checked
        _fare_row(float("nan"), 20.0),                                  # NaN total: not checked
        _fare_row(12.0, 10.0, month=2),                                 # other period, two dollars over
    ]
    got = {(r.dataset_year, r.dataset_month): r for r in fare_total_mismatches(
        spark.createDataFrame(rows, FARE_SCHEMA)).collect()}
    jan, feb = got[(2023, 1)], got[(2023, 2)]
    assert (jan.trips, jan.checked_trips, jan.mismatched_trips) == (7, 5, 2)
    assert math.isclose(jan.mismatch_share, 2 / 5)
    assert math.isclose(jan.mismatch_amount, 0.0, abs_tol=1e-9)
    assert math.isclose(jan.max_abs_mismatch, 0.01, abs_tol=1e-9)
    assert (feb.trips, feb.checked_trips, feb.mismatched_trips) == (1, 1, 1)
    assert math.isclose(feb.mismatch_amount, 2.0)


def test_refresh_after_full_load_changes_no_layer(spark, data_dir):
    out = jobs.refresh_after_full_load(spark, os.path.join(data_dir, "sf0.001"))
    rows = out.collect()
    assert rows and all(r.unchanged for r in rows)
    assert {r.table_name for r in rows} == {
        "bronze", "silver", "rejects", "daily_fact", "payment_fact", "hourly_fact"}
    events = rows[0].refresh_events.split(",")
    assert [e.split(":")[0] for e in events if e.endswith("START") or e.endswith("SKIPPED")] == [
        "bronze", "silver", "gold"]
    assert out.where(F.col("rows_before").isNull() | F.col("rows_after").isNull()).count() == 0


TRIP_SCHEMA = ("dataset_year int, dataset_month int, tpep_pickup_datetime timestamp, "
               "tpep_dropoff_datetime timestamp, ratecodeid int, airport_fee double, total_amount double, "
               "trip_distance double, passenger_count int")


def _trip(pickup, dropoff, rate=1, fee=0.0, total=20.0, distance=3.0, passengers=1, period=(2023, 1)):
    from tests.rows import ts

    return (*period, ts(pickup), ts(dropoff), rate, fee, total, distance, passengers)


def test_dropoff_period_check_on_built_rows(spark):
    from triplake.operators.reports import dropoff_period_check

    rows = [
        _trip("2023-01-10 08:00:00", "2023-01-10 08:20:00"),
        _trip("2023-01-31 23:50:00", "2023-02-01 00:10:00"),           # crosses the month's end
        _trip("2023-01-05 08:00:00", "2023-01-06 08:00:01"),           # just over a day
        _trip("2023-01-05 08:00:00", "2023-01-06 08:00:00"),           # exactly a day: not over
        _trip("2023-01-30 08:00:00", "2023-02-03 08:00:00"),           # both
        _trip("2023-01-30 08:00:00", None),                             # no dropoff: neither
    ]
    row = dropoff_period_check(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()[0]
    assert (row.trips, row.dropoff_outside_period, row.over_day_trips) == (6, 2, 2)
    assert math.isclose(row.dropoff_outside_share, 2 / 6)


def test_airport_trips_and_passenger_mix_on_built_rows(spark):
    from triplake.operators.reports import airport_trips, passenger_mix

    t = ("2023-01-10 08:00:00", "2023-01-10 08:40:00")
    rows = [
        _trip(*t, rate=2, fee=None, total=70.0, distance=17.0),        # JFK rate, fee unknown
        _trip(*t, rate=3, fee=0.0, total=90.0, distance=16.0),         # Newark rate
        _trip(*t, rate=1, fee=1.75, total=40.0, distance=10.0, passengers=2),  # fee only
        _trip(*t, rate=2, fee=1.75, total=80.0, distance=18.0),        # rate and fee: counted once
        _trip(*t, rate=1, fee=None, total=10.0, passengers=2),         # not an airport trip
    ]
    frame = spark.createDataFrame(rows, TRIP_SCHEMA)
    a = airport_trips(frame).collect()[0]
    assert (a.trips, a.airport_trips, a.jfk_rate_trips, a.newark_rate_trips, a.airport_fee_trips) == (5, 4, 2, 1, 2)
    assert math.isclose(a.airport_revenue, 280.0) and math.isclose(a.avg_airport_ticket, 70.0)
    assert math.isclose(a.avg_airport_distance_mi, 15.25) and a.airport_trips_pct == 80.0
    mix = {r.passenger_count: r for r in passenger_mix(frame).collect()}
    assert (mix[1].trips, mix[1].trips_pct, mix[2].trips, mix[2].trips_pct) == (3, 60.0, 2, 40.0)
    assert math.isclose(mix[2].avg_ticket, 25.0)
