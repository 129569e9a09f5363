"""Helpers that build small bronze-layout frames in tests."""

from __future__ import annotations

import datetime as dt

from triplake.functions.contract import BRONZE_TYPES, schema_of

BRONZE_SCHEMA = schema_of(BRONZE_TYPES)
NAMES = [n for n, _ in BRONZE_TYPES]


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def bronze_row(pickup=None, dropoff=None, distance=5.0, pu=1, do=2, year=2023, month=1, **kw) -> tuple:
    p = ts(pickup)
    values = {
        "vendorid": 2, "tpep_pickup_datetime": p, "tpep_dropoff_datetime": ts(dropoff),
        "passenger_count": 1, "trip_distance": distance, "ratecodeid": 1, "store_and_fwd_flag": "N",
        "pulocationid": pu, "dolocationid": do, "payment_type": 1, "fare_amount": 20.0, "extra": 1.0,
        "mta_tax": 0.5, "tip_amount": 4.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0,
        "total_amount": 30.0, "congestion_surcharge": 2.5, "airport_fee": 0.0,
        "dataset_year": year, "dataset_month": month,
        "pickup_year": p.year if p else None, "pickup_month": p.month if p else None,
    }
    values.update(kw)
    return tuple(values[n] for n in NAMES)


def bronze_frame(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
