"""Quality rules on hand-built rows: where each edge case lands and why."""

import math

import pytest
from pyspark.sql import functions as F

from tests.rows import bronze_frame, bronze_row
from triplake.operators import cleanse

NAN = float("nan")

# (case, pickup, dropoff, distance, from zone, to zone, lands in, reasons)
EDGE_CASES = [
    ("e01", "2023-01-10 08:00:00", "2023-01-10 08:30:00", 5.0, 1, 2, "silver", []),
    ("e02", "2023-01-31 23:50:00", "2023-02-01 00:10:00", 5.0, 1, 2, "silver", []),
    ("e03", "2023-01-10 08:00:00", "2023-01-10 08:30:00", 5.0, None, None, "silver", []),
    ("e04", "2023-01-10 08:00:00", "2023-01-10 08:30:00", NAN, 1, 2, "silver", []),
    ("e05", "2023-01-10 08:30:00", "2023-01-10 08:00:00", 5.0, 1, 2, "rejects", ["time_order"]),
    ("e06", "2023-01-10 08:00:00", "2023-01-10 08:00:00", 5.0, 1, 2, "rejects", ["time_order"]),
    ("e07", "2023-01-10 08:00:00", "2023-01-10 08:30:00", -1.0, 1, 2, "rejects", ["negative_distance"]),
    ("e08", "2023-01-10 08:00:00", "2023-01-10 08:30:00", 0.0, 1, 1, "rejects", ["zero_distance"]),
    ("e09", "2023-01-10 08:00:00", "2023-01-10 08:00:00", 0.0, 1, 1, "rejects", ["time_order"]),
    ("e10", "2023-01-10 08:00:00", "2023-01-10 08:00:00", 0.0, 1, 2, "rejects", ["time_order", "zero_distance"]),
    ("e11", "2023-02-01 00:00:00", "2023-02-01 00:30:00", 5.0, 1, 2, "rejects", ["outside_period"]),
    ("e12", "2022-01-10 08:00:00", "2022-01-10 08:30:00", 5.0, 1, 2, "rejects", ["outside_period"]),
    ("e13", None, "2023-01-10 08:30:00", 5.0, 1, 2, "rejects", ["missing_value"]),
    ("e14", "2023-01-10 08:00:00", None, 5.0, 1, 2, "rejects", ["missing_value"]),
    ("e15", "2023-01-10 08:00:00", "2023-01-10 08:30:00", None, 1, 2, "rejects", ["missing_value"]),
    ("e16", "2023-01-10 08:00:00", None, -1.0, 1, 2, "rejects", ["negative_distance", "missing_value"]),
    ("e17", "2023-01-10 08:00:00", None, 0.0, 1, 1, "rejects", ["missing_value"]),
    ("e18", "2023-01-10 08:00:00", None, 0.0, 1, 2, "rejects", ["zero_distance", "missing_value"]),
]


@pytest.fixture(scope="module")
def split(spark):
    rows = [bronze_row(p, d, dist, pu, do, vendorid=i) for i, (_, p, d, dist, pu, do, _, _) in enumerate(EDGE_CASES)]
    bronze = bronze_frame(spark, rows)
    silver = {r["vendorid"] for r in cleanse.silver(bronze).collect()}
    rejects = {r["vendorid"]: r["reject_reasons"] for r in cleanse.rejects(bronze).collect()}
    return silver, rejects


@pytest.mark.parametrize("i,case", list(enumerate(EDGE_CASES)), ids=[c[0] for c in EDGE_CASES])
def test_edge_case(split, i, case):
    silver, rejects = split
    _, _, _, _, _, _, lands, reasons = case
    if lands == "silver":
        assert i in silver and i not in rejects
    else:
        assert i not in silver
        assert rejects[i] == reasons


def test_every_row_lands_exactly_once(split):
    silver, rejects = split
    assert silver.isdisjoint(rejects)
    assert len(silver) + len(rejects) == len(EDGE_CASES)


def test_defaults_and_flag_cleaning(spark):
    flags = [None, "", "y", " Y", "Y", "x", "n ", "N"]
    rows = [
        bronze_row("2023-01-10 08:00:00", "2023-01-10 08:30:00", vendorid=i, store_and_fwd_flag=f,
                   passenger_count=[None, 0, 3][i % 3], ratecodeid=[None, 99, 8][i % 3])
        for i, f in enumerate(flags)
    ]
    out = {r["vendorid"]: r for r in cleanse.silver(bronze_frame(spark, rows)).collect()}
    assert [out[i]["store_and_fwd_flag"] for i in range(len(flags))] == ["N", "N", "Y", "N", "Y", "N", "N", "N"]
    assert [out[i]["passenger_count"] for i in range(3)] == [1, 0, 3]
    assert [out[i]["ratecodeid"] for i in range(3)] == [99, 99, 8]
    assert [out[i]["ratecode_desc"] for i in range(3)] == ["Null/Unknown", "Null/Unknown", "Other/Unknown"]


def test_payment_and_vendor_labels(spark):
    rows = [
        bronze_row("2023-01-10 08:00:00", "2023-01-10 08:30:00", vendorid=v, payment_type=p)
        for v, p in [(1, 5), (2, 7), (9, None)]
    ]
    out = sorted(
        (r["vendorid"], r["vendor_desc"], r["payment_desc"])
        for r in cleanse.silver(bronze_frame(spark, rows)).collect()
    )
    assert out == [
        (1, "Creative Mobile Technologies", "Unknown"),
        (2, "Curb Mobility", "Other/Unknown"),
        (9, "Other/Unknown", "Other/Unknown"),
    ]


def test_outside_flag_is_null_without_pickup(spark):
    rows = [bronze_row(None, "2023-01-10 08:30:00")]
    out = cleanse.rejects(bronze_frame(spark, rows)).collect()
    assert out[0]["is_pickup_outside_dataset"] is None
    assert not math.isnan(out[0]["trip_distance"])


def test_split_sides_equal_silver_and_rejects(spark):
    """The one-scan split gives exactly the silver and reject rows, every row once."""
    import random

    from tests.compare import same_rows
    from triplake.functions.contract import REJECT_COLUMNS, SILVER_COLUMNS

    rng = random.Random(11)
    times = [None, "2023-01-10 08:00:00", "2023-01-10 08:00:00.5", "2023-01-10 08:30:00",
             "2023-01-31 23:59:59", "2023-02-01 00:00:00", "2022-12-31 23:00:00"]
    rows = []
    for i in range(400):
        rows.append(bronze_row(
            rng.choice(times), rng.choice(times), rng.choice([None, NAN, -1.0, 0.0, 0.01, 5.0]),
            rng.choice([None, 1, 2]), rng.choice([None, 1, 2]), vendorid=rng.choice([None, 1, 2, 6, 9]),
            payment_type=rng.choice([None, 0, 1, 5, 7]), ratecodeid=rng.choice([None, 1, 99, 8]),
            store_and_fwd_flag=rng.choice([None, "", "y", " Y", "N", "x"]),
            passenger_count=rng.choice([None, 0, 2]),
        ))
    rows += rows[:50]  # exact repeats stay repeated
    bronze = bronze_frame(spark, rows)
    parts = cleanse.split(bronze)
    valid = parts.where("outcome = 'valid'").select(*SILVER_COLUMNS).collect()
    rejected = parts.where("outcome = 'rejected'").select(*REJECT_COLUMNS).collect()
    ok, msg = same_rows([tuple(r) for r in valid], [tuple(r) for r in cleanse.silver(bronze).collect()])
    assert ok, msg
    ok, msg = same_rows([tuple(r) for r in rejected], [tuple(r) for r in cleanse.rejects(bronze).collect()])
    assert ok, msg
    assert len(valid) + len(rejected) == len(rows)
    assert valid and rejected


def test_vendor_quality_scorecard_on_built_rows(spark):
    from triplake.operators.audits import vendor_quality_scorecard

    rows = [
        bronze_row("2023-01-10 08:00:00", "2023-01-10 08:30:00", vendorid=2),
        bronze_row("2023-01-10 08:00:00", "2023-01-10 08:30:00", vendorid=2, store_and_fwd_flag="y"),
        bronze_row("2023-01-10 08:30:00", "2023-01-10 08:00:00", vendorid=2),            # time order
        bronze_row("2023-01-10 08:00:00", "2023-01-10 08:30:00", 0.0, 1, 2, vendorid=9),  # zero distance
        bronze_row(None, "2023-01-10 08:30:00", -1.0, vendorid=9),                         # missing, negative
        bronze_row("2023-01-10 08:00:00", "2023-01-10 08:30:00", vendorid=None),
    ]
    got = {r["vendorid"]: r for r in vendor_quality_scorecard(bronze_frame(spark, rows)).collect()}
    v2, v9, vnull = got[2], got[9], got[None]
    assert (v2.rows, v2.valid_rows, v2.reject_rows, v2.time_order_rows, v2.held_rows) == (3, 2, 1, 1, 1)
    assert math.isclose(v2.reject_rate, 1 / 3) and v2.vendor_desc == "Curb Mobility"
    assert (v9.rows, v9.reject_rows, v9.distance_rows, v9.missing_value_rows) == (2, 2, 2, 1)
    assert v9.vendor_desc == "Other/Unknown" and v9.reject_rate == 1.0
    assert (vnull.rows, vnull.valid_rows, vnull.vendor_desc) == (1, 1, "Other/Unknown")


def test_missing_trip_dates_on_built_rows(spark):
    import datetime as dt

    from triplake.operators.audits import missing_trip_dates

    rows = []
    for day in range(1, 29):  # February 2023 has 28 days; leave out the 3rd, 10th and 28th
        if day not in (3, 10, 28):
            rows.append(bronze_row(f"2023-02-{day:02d} 08:00:00", f"2023-02-{day:02d} 08:30:00", month=2))
    rows.append(bronze_row("2023-02-10 08:30:00", "2023-02-10 08:00:00", month=2))  # rejected: the 10th stays missing
    rows.append(bronze_row("2023-04-05 08:00:00", "2023-04-05 08:30:00", month=3))  # March: only a stray April trip
    got = sorted((r.dataset_month, r.trip_date) for r in missing_trip_dates(bronze_frame(spark, rows)).collect())
    feb = [(2, dt.date(2023, 2, d)) for d in (3, 10, 28)]
    march = [(3, dt.date(2023, 3, d)) for d in range(1, 32)]
    assert got == feb + march


def test_scorecard_counts_rows_equal_after_defaults_as_repeats(spark):
    from triplake.operators.audits import file_quality_scorecard

    at = ("2023-01-10 08:00:00", "2023-01-10 08:30:00")
    rows = [bronze_row(*at), bronze_row(*at, store_and_fwd_flag="n "), bronze_row(*at, store_and_fwd_flag="y"),
            bronze_row(*at, passenger_count=None), bronze_row(*at, ratecodeid=None)]
    scored = file_quality_scorecard(bronze_frame(spark, rows).withColumn("source_file", F.lit("a"))).first()
    assert (scored["raw_rows"], scored["silver_rows"], scored["extra_repeats"]) == (5, 5, 2)


def test_values_that_do_not_fit_fail_unless_lenient(spark):
    from triplake.functions.contract import conform

    trips = spark.createDataFrame([(3_000_000_000,)], "VendorID bigint")
    assert conform(trips, lenient=True).first()["vendorid"] is None
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        conform(trips).collect()
