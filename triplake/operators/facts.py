"""Silver to gold: per-trip metrics and the three fact tables.

Every fact is keyed by the file period first, so recomputing whole periods
is exact and the facts can be rewritten period by period.  Means are means of
per-trip values (not ratios of sums), skip NULLs and propagate NaN.
Aggregations run partial-then-final, so a hot key (a busy day or a dominant
payment type) is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import metrics

TRIP_METRIC_COLUMNS = (
    "dataset_year",
    "dataset_month",
    "payment_type",
    "payment_desc",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "total_amount",
    "trip_date",
    "trip_hour",
    "duration_min",
    "duration_hours",
    "speed_mph",
    "revenue_per_mile",
    "tip_ratio",
)

DAILY_KEYS = ("dataset_year", "dataset_month", "trip_date")
PAYMENT_KEYS = ("dataset_year", "dataset_month", "payment_type", "payment_desc")
HOURLY_KEYS = ("dataset_year", "dataset_month", "trip_date", "trip_hour")


def trip_metrics(silver: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Calendar and ratio metrics of each valid trip, in one projection."""
    minutes = metrics.duration_minutes()
    hours = metrics.duration_hours(minutes)
    return silver.select(
        "dataset_year",
        "dataset_month",
        "payment_type",
        "payment_desc",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "total_amount",
        metrics.trip_date().alias("trip_date"),
        metrics.trip_hour().alias("trip_hour"),
        minutes.alias("duration_min"),
        hours.alias("duration_hours"),
        metrics.speed_mph("trip_distance", hours).alias("speed_mph"),
        metrics.positive_ratio("total_amount", "trip_distance").alias("revenue_per_mile"),
        metrics.positive_ratio("tip_amount", "fare_amount").alias("tip_ratio"),
        *extra,
    )


def _volume() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_ticket"),
    ]


def daily_fact(trip_rows: DataFrame) -> DataFrame:
    """Per file period and trip date."""
    return trip_rows.groupBy(*DAILY_KEYS).agg(
        *_volume(),
        F.avg("trip_distance").alias("avg_distance_mi"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("tip_ratio").alias("avg_tip_ratio"),
    )


def payment_fact(trip_rows: DataFrame) -> DataFrame:
    """Per file period and payment code; a NULL code is its own group."""
    return trip_rows.groupBy(*PAYMENT_KEYS).agg(
        *_volume(),
        F.avg("tip_ratio").alias("avg_tip_ratio"),
        F.avg("revenue_per_mile").alias("avg_revenue_per_mile"),
    )


def hourly_fact(trip_rows: DataFrame) -> DataFrame:
    """Per file period, trip date and pickup hour."""
    return trip_rows.groupBy(*HOURLY_KEYS).agg(
        *_volume(),
        F.avg("trip_distance").alias("avg_distance_mi"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("speed_mph").alias("avg_speed_mph"),
    )


FACT_BUILDERS = {
    "daily_fact": daily_fact,
    "payment_fact": payment_fact,
    "hourly_fact": hourly_fact,
}


# The finest grain every fact rolls up from: file period, date, hour and payment.
CUBE_KEYS = ("dataset_year", "dataset_month", "trip_date", "trip_hour", "payment_type", "payment_desc")
CUBE_MEASURES = {
    "total": "total_amount",
    "distance": "trip_distance",
    "duration": "duration_min",
    "speed": "speed_mph",
    "tip": "tip_ratio",
    "rpm": "revenue_per_mile",
}


def gold_cube(trip_rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sums and non-NULL counts of every fact measure at the finest fact grain.

    Building the three facts from this cube scans the trips once instead of
    three times; the cube holds at most one row per period, date, hour and
    payment code, so it is tiny next to the trips and each fact is a small
    roll-up of it.  Sums propagate NaN and count only non-NULL values, so the
    rolled-up means equal the direct ones.
    """
    aggs = [F.count(F.lit(1)).alias("trips")]
    for short, col in CUBE_MEASURES.items():
        aggs += [F.sum(col).alias(f"s_{short}"), F.count(col).alias(f"n_{short}")]
    return trip_rows.groupBy(*CUBE_KEYS, *extra_keys).agg(*aggs)


def _rolled_mean(short: str) -> Column:
    n = F.sum(f"n_{short}")
    return F.when(n > 0, F.sum(f"s_{short}") / n)


def _rolled_volume() -> list[Column]:
    return [
        F.sum("trips").alias("trips"),
        F.sum("s_total").alias("revenue"),
        _rolled_mean("total").alias("avg_ticket"),
    ]


def facts_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """The daily, payment and hourly facts rolled up from ``gold_cube``."""
    return {
        "daily_fact": cube.groupBy(*DAILY_KEYS).agg(
            *_rolled_volume(),
            _rolled_mean("distance").alias("avg_distance_mi"),
            _rolled_mean("duration").alias("avg_duration_min"),
            _rolled_mean("speed").alias("avg_speed_mph"),
            _rolled_mean("tip").alias("avg_tip_ratio"),
        ),
        "payment_fact": cube.groupBy(*PAYMENT_KEYS).agg(
            *_rolled_volume(),
            _rolled_mean("tip").alias("avg_tip_ratio"),
            _rolled_mean("rpm").alias("avg_revenue_per_mile"),
        ),
        "hourly_fact": cube.groupBy(*HOURLY_KEYS).agg(
            *_rolled_volume(),
            _rolled_mean("distance").alias("avg_distance_mi"),
            _rolled_mean("duration").alias("avg_duration_min"),
            _rolled_mean("speed").alias("avg_speed_mph"),
        ),
    }
