"""Where taxis are and how many are busy: trips under way, zone balances, shareable rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.contract import SILVER_COLUMNS
from triplake.operators.running import with_running_total

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
DAY_MICROS = 86_400_000_000
# Longest time between the pickups of two trips that can share a taxi.
MAX_WAIT_SECONDS = 300


def _micros(time: Column) -> Column:
    return F.unix_micros(time)


def trips_under_way(silver: DataFrame) -> DataFrame:
    """Per date, the most trips under way at once, the earliest time of that peak, and all hours driven.

    A sweep over starts and ends: each start adds one trip, each end takes one
    away, and the running total is the number under way.  Changes are summed per
    instant first and the total is carried from hour to hour, so no task sees all
    trips.  The hours driven follow from the same changes: a start adds, and an end
    takes away, the rest of its date; trips from earlier dates add a whole day each.
    """
    ends = F.explode(F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"))))
    instants = silver.select(ends.alias("e")).groupBy(F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change"))
    instants = instants.withColumns({"hour": F.date_trunc("hour", "at"), "date": F.to_date("at")})
    counted = with_running_total(instants, [], "hour", "at", "change", "trips")

    midnight = F.to_timestamp("date")
    rest_of_day = F.lit(DAY_MICROS) - (_micros(F.col("at")) - _micros(midnight))
    earliest_peak = F.max(F.struct("trips", (-_micros(F.col("at"))).alias("before"))).alias("peak")
    days = counted.groupBy("date").agg(
        earliest_peak,
        F.sum("change").alias("change"),
        F.coalesce(F.sum(F.when(F.col("at") == midnight, F.col("change"))), F.lit(0)).alias("at_midnight"),
        F.sum(F.col("change") * rest_of_day.cast("decimal(20,0)")).alias("micros"),
    )
    # One row per date: what is carried over midnight, and how long until the next date with a change.
    by_date = Window.orderBy("date")
    carried = F.coalesce(F.sum("change").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.withColumns({"carried": carried, "next": F.coalesce(F.lead("date").over(by_date), F.date_add("date", 1))})
    over_midnight = F.struct((F.col("carried") + F.col("at_midnight")).alias("trips"), (-_micros(midnight)).alias("before"))
    changing = days.select(
        "date", F.greatest("peak", over_midnight).alias("peak"), (F.col("micros") + F.col("carried") * F.lit(DAY_MICROS).cast("decimal(20,0)")).alias("micros"))
    # Dates without any start or end, through which trips last.
    still = F.col("carried") + F.col("change")
    quiet = days.where((still > 0) & (F.datediff("next", "date") > 1)).select(
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"), still.alias("trips"))
    quiet = quiet.select("date", F.struct("trips", (-_micros(midnight)).alias("before")).alias("peak"),
                         (F.col("trips") * F.lit(DAY_MICROS).cast("decimal(20,0)")).alias("micros"))
    return changing.unionByName(quiet).where("peak.trips > 0").select(
        F.col("date").alias("under_way_date"), F.col("peak.trips").alias("peak_trips"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"), (F.col("micros").cast("double") / 3.6e9).alias("trip_hours"))


def zone_taxi_balance(silver: DataFrame) -> DataFrame:
    """Arrivals and departures per zone and hour, and the balance since midnight."""
    stops = F.explode(F.array(
        F.struct(F.col("dolocationid").alias("zone_id"), F.col(DROPOFF).alias("at"), F.lit(1).alias("arrivals"), F.lit(0).alias("departures")),
        F.struct(F.col("pulocationid").alias("zone_id"), F.col(PICKUP).alias("at"), F.lit(0).alias("arrivals"), F.lit(1).alias("departures"))))
    hours = silver.select(stops.alias("s")).groupBy(
        F.col("s.zone_id").alias("zone_id"), F.to_date("s.at").alias("balance_date"), F.hour("s.at").alias("balance_hour")
    ).agg(F.sum("s.arrivals").alias("arrivals"), F.sum("s.departures").alias("departures"))
    since_midnight = Window.partitionBy("zone_id", "balance_date").orderBy("balance_hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("day_balance", F.sum(F.col("arrivals") - F.col("departures")).over(since_midnight))


def shared_ride_potential(silver: DataFrame, max_wait_seconds: float = MAX_WAIT_SECONDS) -> DataFrame:
    """Per pair of zones, how many pairs of trips could have shared a taxi.

    Trips between the same zones form chains in which each pickup follows the one
    before within ``max_wait_seconds``.  Pairing neighbours from the start of a chain
    leaves at most one trip over, so half of each chain, rounded down, is the
    greatest number of pairs.  Rows equal in every column count as one trip.
    """
    zones = ["pulocationid", "dolocationid"]
    known = silver.where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
    # The only shuffle of trips: all steps up to the days' chains group by these columns and more.
    day = [*zones, "date"]
    dealt = known.select(*SILVER_COLUMNS, F.to_date(PICKUP).alias("date")).repartition(*day)
    trips = dealt.groupBy(*day, *[c for c in SILVER_COLUMNS if c not in zones]).agg(F.count(F.lit(1)).alias("entries"))
    # Trips with one pickup time are neighbours in any order, so their number is enough.
    pickups = trips.groupBy(*day, F.col(PICKUP).alias("at")).agg(F.count(F.lit(1)).alias("trips"))

    def apart(previous: Column) -> Column:
        return F.coalesce(_micros(F.col("at")) - _micros(previous) > F.lit(int(max_wait_seconds * 1_000_000)), F.lit(True)).cast("int")

    in_day = Window.partitionBy(*day).orderBy("at")
    numbered = pickups.withColumn("starts", apart(F.lag("at").over(in_day))).withColumn("piece", F.sum("starts").over(in_day))
    pieces = numbered.groupBy(*day, "piece").agg(F.min("at").alias("at"), F.max("at").alias("until"), F.sum("trips").alias("trips"))
    # Only a day's first and last piece can go on over midnight; those between are whole chains.
    whole_day = Window.partitionBy(*day)
    pieces = pieces.withColumn("inner", (F.col("piece") > 1) & (F.col("piece") < F.max("piece").over(whole_day)))
    place = F.when(F.col("inner"), 0).when(F.col("piece") == 1, 1).otherwise(2)
    parts = pieces.groupBy(*day, place.alias("place")).agg(
        F.min("at").alias("at"), F.max("until").alias("until"), F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("pairs"))
    inner = parts.where("place = 0").select(*zones, "trips", "pairs")
    by_time = Window.partitionBy(*zones).orderBy("at")
    edges = parts.where("place > 0").withColumn("starts", apart(F.lag("until").over(by_time)))
    chains = edges.withColumn("chain", F.sum("starts").over(by_time)).groupBy(*zones, "chain").agg(F.sum("trips").alias("trips"))
    sizes = inner.unionByName(chains.select(*zones, "trips", F.floor(F.col("trips") / 2).alias("pairs")))
    totals = sizes.groupBy(*zones).agg(F.sum("trips").alias("trips"), F.sum("pairs").alias("shared_pairs"))
    return totals.select(*zones, "trips", "shared_pairs", (F.col("shared_pairs") / F.col("trips")).alias("saved_share"))
