"""Daily demand forecast for the month after the fact history ends.

A seasonal-naive model with trend: each weekday of the next month gets the
mean daily trips of that weekday over the last four weeks of history, scaled
by the month-over-month growth in trips per active day.  All steps run on the
daily fact aggregated to one row per date, so the work after the fact scan is
a few hundred rows, and every step reads that one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days of history the weekday levels are taken from.
LEVEL_WINDOW_DAYS = 28


def _iso_weekday(c):
    return ((F.dayofweek(c) + 5) % 7 + 1).cast("int")


def daily_demand_forecast(daily_fact: DataFrame, window_days: int = LEVEL_WINDOW_DAYS) -> DataFrame:
    """Forecast valid trips per date of the month after the last history date."""
    per_date = daily_fact.groupBy("trip_date").agg(F.sum("trips").alias("trips"))
    # The last history date, over the per-date rows (one per calendar day).
    dated = per_date.select("*", F.max("trip_date").over(Window.partitionBy()).alias("last_date"))
    last_month = F.trunc("last_date", "month")
    levels = (
        dated.where(F.col("trip_date") > F.date_sub("last_date", window_days))
        .groupBy(_iso_weekday("trip_date").alias("day_of_week"))
        .agg(F.avg("trips").alias("weekday_level"), F.count(F.lit(1)).alias("level_days"))
    )
    month_of = F.trunc("trip_date", "month")
    # One row: the growth and the dates of the month after the history.
    ahead = dated.agg(
        F.coalesce(
            F.try_divide(
                F.avg(F.when(month_of == last_month, F.col("trips"))),
                F.avg(F.when(month_of == F.add_months(last_month, -1), F.col("trips"))),
            ),
            F.lit(1.0),
        ).alias("growth"),
        F.add_months(F.max(last_month), 1).alias("next_month"),
    )
    dates = ahead.select(
        "growth",
        F.explode(F.sequence("next_month", F.last_day("next_month"), F.expr("INTERVAL 1 DAY"))).alias(
            "forecast_date"),
    ).select("forecast_date", _iso_weekday("forecast_date").alias("day_of_week"), "growth")
    return (
        # levels has at most seven rows, one per weekday.
        dates.join(F.broadcast(levels), on="day_of_week", how="left")
        .select(
            "forecast_date",
            "day_of_week",
            (F.coalesce("weekday_level", F.lit(0.0)) * F.col("growth")).alias("forecast_trips"),
            "weekday_level",
            "growth",
        )
        .orderBy("forecast_date")
    )
