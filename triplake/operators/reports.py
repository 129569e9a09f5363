"""Reports over the facts and valid trips.

Report periods are one year and an inclusive month range of file periods;
filters on ``dataset_year``/``dataset_month`` prune partitions when the input
is a stored fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import metrics

# Report period used when none is given: 2023, January to April.
DEFAULT_YEAR = 2023
DEFAULT_MONTH_FROM = 1
DEFAULT_MONTH_TO = 4


def in_period(df: DataFrame, year: int = DEFAULT_YEAR, month_from: int = DEFAULT_MONTH_FROM,
              month_to: int = DEFAULT_MONTH_TO) -> DataFrame:
    """Rows of one year whose file month lies in an inclusive range."""
    return df.where((F.col("dataset_year") == year) & F.col("dataset_month").between(month_from, month_to))


def percent_of(value: str | Column, total: str | Column) -> Column:
    """``round(value / total * 100, 2)`` rounding half up; NULL for a zero total."""
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(total) if isinstance(total, str) else total
    return F.round(F.try_divide(v.cast("double"), t.cast("double")) * 100, 2)


def with_shares(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Add the share of each measure's grand total as a percentage.

    ``measures`` maps a measure column to the name of its share column.  The
    grand totals are one uncorrelated scalar subquery, run once and projected
    as a single column, so the shares cost one extra pass over ``df`` (an
    already aggregated frame) and no join.
    """
    totals = df.agg(F.struct(*[F.sum(m).alias(m) for m in measures])).scalar()
    return df.select("*", totals.alias("__totals")).select(
        *df.columns,
        *[percent_of(m, F.col("__totals")[m]).alias(share) for m, share in measures.items()],
    )


def moving_average(value: str, order: str, rows: int = 7, by: tuple[str, ...] = ()) -> Column:
    """Mean of ``value`` over this row and up to ``rows - 1`` rows before it."""
    w = Window.orderBy(order).rowsBetween(-(rows - 1), 0)
    if by:
        w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(rows - 1), 0)
    return F.avg(value).over(w)


def _first(df: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` rows of a sorted report (all rows when None)."""
    return df if limit is None else df.limit(limit)


def daily_trend(daily: DataFrame, year: int = DEFAULT_YEAR, month_from: int = DEFAULT_MONTH_FROM,
                month_to: int = DEFAULT_MONTH_TO, limit: int | None = None) -> DataFrame:
    """Daily trips, revenue and ticket with seven-row moving means.

    The window is unpartitioned, but it runs on the aggregated daily fact,
    one row per date, so its single task holds at most a few hundred rows.
    Missing dates are skipped, not zero, and early dates average fewer rows.
    """
    base = in_period(daily, year, month_from, month_to).select("trip_date", "trips", "revenue", "avg_ticket")
    return _first(base.select(
        "*",
        moving_average("trips", "trip_date").alias("trips_ma7"),
        moving_average("revenue", "trip_date").alias("revenue_ma7"),
    ).orderBy("trip_date"), limit)


def payment_totals_by_label(payment: DataFrame) -> DataFrame:
    """Trips and revenue per file period and payment label (codes sharing a label merge)."""
    return payment.groupBy("dataset_year", "dataset_month", "payment_desc").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    )


def payment_grand_total(payment: DataFrame, year: int = DEFAULT_YEAR, month_from: int = DEFAULT_MONTH_FROM,
                        month_to: int = DEFAULT_MONTH_TO) -> DataFrame:
    """One row: total trips and revenue of the payment fact in the period."""
    return in_period(payment, year, month_from, month_to).agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    )


def payment_mix(payment: DataFrame, year: int = DEFAULT_YEAR, month_from: int = DEFAULT_MONTH_FROM,
                month_to: int = DEFAULT_MONTH_TO, limit: int | None = None) -> DataFrame:
    """Each payment label's trips and revenue with its share of all of them."""
    by_label = (
        in_period(payment, year, month_from, month_to)
        .groupBy("payment_desc")
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    )
    return _first(with_shares(by_label, {"trips": "trips_pct", "revenue": "revenue_pct"}).orderBy(
        F.desc("revenue"), "payment_desc"
    ), limit)


def hourly_profile(hourly: DataFrame, year: int = DEFAULT_YEAR, month_from: int = DEFAULT_MONTH_FROM,
                   month_to: int = DEFAULT_MONTH_TO, limit: int | None = None) -> DataFrame:
    """Trips, revenue and mean ticket per hour of day, quietest hours first.

    ``mean_avg_ticket`` is the unweighted mean of the (date, hour) tickets.
    """
    report = (
        in_period(hourly, year, month_from, month_to)
        .groupBy("trip_hour")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            F.round(F.avg("avg_ticket"), 2).alias("mean_avg_ticket"),
        )
        .orderBy(F.asc("trips"), F.desc("revenue"), "trip_hour")
    )
    return _first(report, limit)


def ratecode_mix(silver: DataFrame, year: int = DEFAULT_YEAR, month_from: int = DEFAULT_MONTH_FROM,
                 month_to: int = DEFAULT_MONTH_TO) -> DataFrame:
    """Trips and revenue per rate label with its share of trips."""
    by_label = (
        in_period(silver, year, month_from, month_to)
        .groupBy("ratecode_desc")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    return with_shares(by_label, {"trips": "trips_pct"}).orderBy(F.desc("trips"), "ratecode_desc")


def top_pickup_zones(silver: DataFrame, year: int = DEFAULT_YEAR, month_from: int = DEFAULT_MONTH_FROM,
                     month_to: int = DEFAULT_MONTH_TO, top: int = 10) -> DataFrame:
    """The ``top`` pickup zones by valid trips, with revenue and share of trips.

    Zones are aggregated first (partial aggregation absorbs a hot zone), so
    the ranking window sees one row per zone.
    """
    by_zone = (
        in_period(silver, year, month_from, month_to)
        .groupBy("pulocationid")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    shared = with_shares(by_zone, {"trips": "trips_pct"})
    w = Window.orderBy(F.desc("trips"), F.asc_nulls_last("pulocationid"))
    return (
        shared.select(F.row_number().over(w).cast("int").alias("rank"), "pulocationid", "trips", "revenue",
                      "trips_pct")
        .where(F.col("rank") <= top)
        .orderBy("rank")
    )


def weekday_hour_profile(trip_rows: DataFrame) -> DataFrame:
    """Trips, revenue, ticket and speed by ISO weekday (1 Monday) and hour."""
    iso_weekday = ((F.dayofweek("trip_date") + 5) % 7 + 1).cast("int")
    return trip_rows.groupBy(iso_weekday.alias("day_of_week"), "trip_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_ticket"),
        F.avg("speed_mph").alias("avg_speed_mph"),
    )


def zone_pair_flows(trip_rows: DataFrame) -> DataFrame:
    """Trips, revenue, distance and duration per pickup-dropoff zone pair."""
    return trip_rows.groupBy("pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance_mi"),
        F.avg("duration_min").alias("avg_duration_min"),
    )


def zone_hourly_demand(trip_rows: DataFrame) -> DataFrame:
    """Valid pickups per zone and hour of day, with active days and trips per day.

    Distinct days are counted by first grouping on (zone, hour, date), so a
    hot zone is combined map-side instead of building one large distinct set.
    """
    per_day = trip_rows.groupBy("pulocationid", "trip_hour", "trip_date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("pulocationid", "trip_hour").agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("days")
    ).select("*", (F.col("trips") / F.col("days")).alias("trips_per_day"))


def vendor_daily_summary(trip_rows: DataFrame) -> DataFrame:
    """Valid trips, revenue and ticket per file period, date and vendor label."""
    return trip_rows.groupBy("dataset_year", "dataset_month", "trip_date", "vendor_desc").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_ticket"),
    )


def refunds_by_period(silver: DataFrame) -> DataFrame:
    """Valid trips with a negative total per file period."""
    refund = F.col("total_amount") < 0
    return (
        silver.groupBy("dataset_year", "dataset_month")
        .agg(
            F.count(F.when(refund, 1)).alias("refund_trips"),
            F.sum(F.when(refund, F.col("total_amount"))).alias("refund_amount"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            "dataset_year",
            "dataset_month",
            "refund_trips",
            "refund_amount",
            (F.col("refund_trips") / F.col("rows")).alias("refund_share"),
        )
    )


def zone_pair_top_flows(silver: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest pickup-dropoff zone pairs of each file period.

    Pairs are aggregated first (partial aggregation absorbs a hot pair), so
    at most one row per zone pair and period reaches the shuffle.  The period
    totals and the ranking share one window partitioning, so they cost a
    single exchange, and Spark cuts each period's group to its top rows
    before ranking it.  Ties go to the smaller pickup zone, then the smaller dropoff zone,
    with NULL zones last.  ``trips_pct`` is the pair's share of the period's
    valid trips.
    """
    period = ("dataset_year", "dataset_month")
    pairs = silver.groupBy(*period, "pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    by_period = Window.partitionBy(*period)
    ranked = by_period.orderBy(F.desc("trips"), F.asc_nulls_last("pulocationid"), F.asc_nulls_last("dolocationid"))
    with_total = pairs.select("*", F.sum("trips").over(by_period).alias("period_trips"))
    return (
        with_total.select("*", F.row_number().over(ranked).cast("int").alias("rank"))
        .where(F.col("rank") <= top)
        .select(*period, "rank", "pulocationid", "dolocationid", "trips", "revenue",
                percent_of("trips", "period_trips").alias("trips_pct"))
    )


# A day in minutes: trips lasting longer were most likely left on the meter.
DAY_MINUTES = 24 * 60.0


def dropoff_period_check(silver: DataFrame) -> DataFrame:
    """Valid trips per file period whose dropoff leaves the file's month.

    Cleaning checks only the pickup against the file period, so a trip that
    crosses midnight at the month's end, or a meter left running for days,
    still counts.  Per period: valid trips, trips whose dropoff falls in
    another year-month than the file period, trips lasting over a day, and
    the share of trips ending outside the period.
    """
    dropoff = F.col("tpep_dropoff_datetime")
    outside = (F.year(dropoff) != F.col("dataset_year")) | (F.month(dropoff) != F.col("dataset_month"))
    minutes = metrics.duration_minutes()
    return (
        silver.groupBy("dataset_year", "dataset_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(outside, 1)).alias("dropoff_outside_period"),
            F.count(F.when(minutes > DAY_MINUTES, 1)).alias("over_day_trips"),
        )
        .select("*", F.try_divide(F.col("dropoff_outside_period").cast("double"), F.col("trips"))
                .alias("dropoff_outside_share"))
    )


def passenger_mix(silver: DataFrame) -> DataFrame:
    """Valid trips, revenue and mean ticket per file period and passenger count.

    Passenger counts are as cleaned (a missing count is one passenger).
    ``trips_pct`` is the count's share of the period's valid trips; the
    period total is a window over the aggregated rows (at most one row per
    distinct count), so it adds no pass over the trips.
    """
    period = ("dataset_year", "dataset_month")
    by_count = silver.groupBy(*period, "passenger_count").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_ticket"),
    )
    return by_count.select(
        "*", percent_of("trips", F.sum("trips").over(Window.partitionBy(*period))).alias("trips_pct")
    )


# Rate codes of the airport flat and metered fares: 2 JFK, 3 Newark.
AIRPORT_RATECODES = (2, 3)


def airport_trips(silver: DataFrame) -> DataFrame:
    """Airport trips per file period.

    An airport trip has the JFK or Newark rate code or paid an airport fee.
    Per period: valid trips, airport trips, those on the JFK rate, on the
    Newark rate and with a fee, airport revenue, mean airport ticket and
    distance, and the airport share of valid trips.
    """
    rate = F.col("ratecodeid")
    fee = F.col("airport_fee") > 0
    airport = rate.isin(*AIRPORT_RATECODES) | fee
    return (
        silver.groupBy("dataset_year", "dataset_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(airport, 1)).alias("airport_trips"),
            F.count(F.when(rate == 2, 1)).alias("jfk_rate_trips"),
            F.count(F.when(rate == 3, 1)).alias("newark_rate_trips"),
            F.count(F.when(fee, 1)).alias("airport_fee_trips"),
            F.sum(F.when(airport, F.col("total_amount"))).alias("airport_revenue"),
            F.avg(F.when(airport, F.col("total_amount"))).alias("avg_airport_ticket"),
            F.avg(F.when(airport, F.col("trip_distance"))).alias("avg_airport_distance_mi"),
        )
        .select("*", percent_of("airport_trips", "trips").alias("airport_trips_pct"))
    )
