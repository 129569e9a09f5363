"""Per-trip calendar and ratio metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_date(pickup: str | Column = "tpep_pickup_datetime") -> Column:
    return F.to_date(_c(pickup))


def trip_hour(pickup: str | Column = "tpep_pickup_datetime") -> Column:
    return F.hour(_c(pickup)).cast("int")


def duration_minutes(
    start: str | Column = "tpep_pickup_datetime", end: str | Column = "tpep_dropoff_datetime"
) -> Column:
    """Minutes between two times, each cut down to whole epoch seconds first.

    08:00:00.9 to 08:00:01.1 is one second (1/60 minute); 08:00:00.1 to
    08:00:00.9 is zero.
    """
    return (F.unix_seconds(_c(end)) - F.unix_seconds(_c(start))) / F.lit(60.0)


def positive_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` when the denominator is above 0, else NULL.

    NaN ranks above every number, so a NaN denominator gives NaN.
    """
    den = _c(denominator)
    return F.when(den > 0, _c(numerator) / den)


def duration_hours(minutes: str | Column) -> Column:
    """Hours of a trip, NULL unless it lasted more than zero minutes."""
    m = _c(minutes)
    return F.when(m > 0, m / F.lit(60.0))


def speed_mph(distance: str | Column, hours: str | Column) -> Column:
    """Miles per hour; NULL when the duration in hours is NULL."""
    h = _c(hours)
    return F.when(h.isNotNull(), _c(distance) / h)
