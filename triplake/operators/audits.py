"""Audits and reconciliations of the layers, per file period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions import labels, rules
from triplake.functions.contract import BRONZE_COLUMNS, TRIP_COLUMNS
from triplake.operators.joins import MAX_BROADCAST_ROWS

PERIOD = ("dataset_year", "dataset_month")


def row_counts(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows per group, ordered by the keys ascending with NULLs first."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).orderBy(*[F.asc_nulls_first(k) for k in keys])


def bronze_audit(bronze: DataFrame) -> DataFrame:
    """Bronze rows by file period and pickup period."""
    return row_counts(bronze, PERIOD + ("pickup_year", "pickup_month"))


def reasons_by_period(rejects: DataFrame) -> DataFrame:
    """Reject rows per file period and failed rule; a row counts under each of its reasons."""
    return (
        rejects.select(*PERIOD, F.explode("reject_reasons").alias("reason"))
        .groupBy(*PERIOD, "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def lost_rows(rejects: DataFrame) -> DataFrame:
    """Rejects whose only reason is a missing value, per file period.

    These are the rows a split into "definitely valid" and "definitely
    invalid" would drop silently.
    """
    only_missing = F.col("reject_reasons") == F.array(F.lit("missing_value"))
    return rejects.where(only_missing).groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("lost_rows"))


def canonical(df: DataFrame, col: str) -> Column:
    """A value that hashes equal exactly when grouping treats it as equal.

    Grouping treats every NaN as one value and -0.0 as 0.0; hashing does not,
    so floating columns are mapped to one NaN and one zero first.
    """
    if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        c = F.col(col)
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return F.col(col)


def repeated_values(df: DataFrame, value_cols: tuple[str, ...] | list[str],
                    keys: tuple[str, ...] | list[str] = (), max_hashes: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Row values occurring more than once per key, with their count ``n``.

    Exact.  A first scan shuffles nothing but a 64-bit hash of each row.  If few
    hashes repeat, they are broadcast, and only their rows are grouped on full
    values.  If more than ``max_hashes`` do, as when a month has landed twice,
    picking rows would save nothing, and all are grouped at once.  Either way
    large groups of copies collapse before the shuffle.
    """
    keys, value_cols = list(keys), list(value_cols)
    digest = F.xxhash64(*[canonical(df, c) for c in keys + value_cols]).alias("_row_hash")
    hashes = df.select(digest).groupBy("_row_hash").agg(F.count(F.lit(1)).alias("n"))
    repeated = hashes.where(F.col("n") > 1).select("_row_hash").checkpoint(eager=True)
    rows = df.select(*keys, *value_cols)
    if repeated.count() <= max_hashes:
        rows = df.select(*keys, *value_cols, digest).join(F.broadcast(repeated), "_row_hash", "left_semi")
    return rows.groupBy(*keys, *value_cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*keys, "n")


def duplicate_trips(bronze: DataFrame) -> DataFrame:
    """Exactly repeated bronze rows per file period.

    Rows repeat when all columns are equal, NULL matching NULL and NaN
    matching NaN.
    """
    value_cols = [c for c in BRONZE_COLUMNS if c not in PERIOD]
    groups = repeated_values(bronze, value_cols, keys=PERIOD)
    return groups.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("duplicate_groups"), F.sum(F.col("n") - 1).alias("extra_rows")
    )


def file_quality_scorecard(bronze_with_source: DataFrame) -> DataFrame:
    """Per loaded file: rows read, valid, rejected, late, incomplete and repeated.

    Row outcomes are summed per file before any shuffle.  Extra repeats are rows
    minus distinct values of the 19 contract columns, after the cleaning
    defaults: a missing passenger count repeats a count of one.
    """
    flagged = rules.with_defaults(bronze_with_source)
    reasons = rules.reject_reasons()
    valid = rules.is_valid()
    keys = ["source_file", *PERIOD]
    totals = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("silver_rows"),
        F.count_if(~valid).alias("reject_rows"),
        F.count_if(F.array_contains(reasons, "outside_period")).alias("outside_period_rows"),
        F.count_if(F.array_contains(reasons, "missing_value")).alias("missing_value_rows"),
    )
    repeats = repeated_values(flagged, TRIP_COLUMNS, keys).groupBy(*keys).agg(F.sum(F.col("n") - 1).alias("extra_repeats"))
    return totals.join(repeats, on=keys, how="left").withColumn("extra_repeats", F.coalesce("extra_repeats", F.lit(0).cast("bigint")))


def layer_outcomes(bronze: DataFrame) -> DataFrame:
    """Per-row outcome used by period summaries: valid flag and the row's total."""
    return rules.with_defaults(bronze).select(*PERIOD, "payment_type", "total_amount",
                                              rules.is_valid().alias("valid"))


def monthly_kpis(bronze: DataFrame) -> DataFrame:
    """Per file period: valid trips, revenue, mean ticket, card share, reject rate.

    One scan of bronze and one aggregation: each row is classified in place
    instead of joining separate silver and reject counts.
    """
    valid = F.col("valid")
    agg = layer_outcomes(bronze).groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count(F.when(valid, 1)).alias("trips"),
        F.sum(F.when(valid, F.col("total_amount"))).alias("revenue"),
        F.count(F.when(valid & (F.col("payment_type") == 1), 1)).alias("card_trips"),
    )
    trips = F.col("trips")
    return agg.select(
        *PERIOD,
        "trips",
        "revenue",
        F.when(trips > 0, F.col("revenue") / trips).alias("avg_ticket"),
        F.when(trips > 0, F.col("card_trips") / trips).alias("card_share"),
        ((F.col("bronze_rows") - trips) / F.col("bronze_rows")).alias("reject_rate"),
    )


def missing_trip_dates(bronze: DataFrame) -> DataFrame:
    """Calendar days of each bronze file month without any valid trip.

    One aggregation over bronze gives each period with the pickup dates of
    its valid trips (NULL for the other rows) and their row counts, a few
    rows per day.  The months present and the days seen both come from that
    small result, and the calendar generated from the months meets the days
    seen in a union and one more aggregation, so bronze is read once: a day
    is missing when it is on the calendar and no valid trip falls on it.
    """
    valid_dates = rules.with_defaults(bronze).groupBy(
        *PERIOD, F.when(rules.is_valid(), F.to_date("tpep_pickup_datetime")).alias("trip_date")
    ).agg(F.count(F.lit(1)).alias("rows"))
    months = valid_dates.groupBy(*PERIOD).agg(F.sum("rows").alias("rows"))
    first = F.make_date("dataset_year", "dataset_month", F.lit(1))
    calendar = months.select(
        *PERIOD,
        F.explode(F.sequence(first, F.last_day(first), F.expr("INTERVAL 1 DAY"))).alias("trip_date"),
        (F.col("rows") > 0).alias("on_calendar"),
        F.lit(False).alias("has_trips"),
    )
    # Invalid rows carry a NULL date, a group no calendar day joins.
    seen = valid_dates.select(*PERIOD, "trip_date", F.lit(False).alias("on_calendar"),
                              (F.col("rows") > 0).alias("has_trips"))
    days = calendar.unionByName(seen).groupBy(*PERIOD, "trip_date").agg(
        F.max("on_calendar").alias("on_calendar"), F.max("has_trips").alias("has_trips"))
    return days.where(F.col("on_calendar") & ~F.col("has_trips")).select(*PERIOD, "trip_date")


def period_reconciliation(bronze: DataFrame, silver_rows: DataFrame, reject_rows: DataFrame,
                          daily: DataFrame, payment: DataFrame, hourly: DataFrame) -> DataFrame:
    """Layer counts per bronze period: bronze = silver + rejects, facts = silver.

    Each input is reduced to one row per period before the joins, so every
    join is between period-sized tables.
    """
    def count_rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias(name))

    def sum_trips(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*PERIOD).agg(F.sum("trips").alias(name))

    silver_counts = silver_rows.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("silver_rows"), F.sum("total_amount").alias("silver_revenue")
    )
    out = count_rows(bronze, "bronze_rows")
    for part in (
        silver_counts,
        count_rows(reject_rows, "reject_rows"),
        sum_trips(daily, "daily_trips"),
        sum_trips(payment, "payment_trips"),
        sum_trips(hourly, "hourly_trips"),
    ):
        out = out.join(part, on=list(PERIOD), how="left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *PERIOD,
        "bronze_rows",
        F.coalesce("silver_rows", zero).alias("silver_rows"),
        F.coalesce("reject_rows", zero).alias("reject_rows"),
        F.coalesce("daily_trips", zero).alias("daily_trips"),
        F.coalesce("payment_trips", zero).alias("payment_trips"),
        F.coalesce("hourly_trips", zero).alias("hourly_trips"),
        "silver_revenue",
    )


# Money columns that make up a trip's total amount, in contract order.
FARE_COMPONENTS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee",
)
# Differences up to half a cent are rounding of the two-decimal amounts.
CENT_TOLERANCE = 0.005


def fare_total_mismatches(silver: DataFrame) -> DataFrame:
    """Valid trips whose total differs from the sum of its fare components.

    Per file period: valid trips, trips with a total to check (not NULL or
    NaN), trips whose total is more than half a cent away from the sum of
    the components (a NULL component counts as zero, as layouts that lack a
    column carry it as NULL), their share of checked trips, the summed
    difference (total minus components) and the largest absolute one.
    """
    components = F.lit(0.0)
    for c in FARE_COMPONENTS:
        components = components + F.coalesce(F.col(c), F.lit(0.0))
    total = F.col("total_amount")
    checked = total.isNotNull() & ~F.isnan(total)
    gap = F.when(checked, total - components)
    off = F.abs(gap) > CENT_TOLERANCE
    return (
        silver.select(*PERIOD, checked.alias("checked"), gap.alias("gap"), off.alias("off"))
        .groupBy(*PERIOD)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("checked"), 1)).alias("checked_trips"),
            F.count(F.when(F.col("off"), 1)).alias("mismatched_trips"),
            F.sum(F.when(F.col("off"), F.col("gap"))).alias("mismatch_amount"),
            F.max(F.when(F.col("off"), F.abs("gap"))).alias("max_abs_mismatch"),
        )
        .select(
            *PERIOD, "trips", "checked_trips", "mismatched_trips",
            F.try_divide(F.col("mismatched_trips").cast("double"), F.col("checked_trips")).alias("mismatch_share"),
            "mismatch_amount", "max_abs_mismatch",
        )
    )


def vendor_quality_scorecard(bronze: DataFrame) -> DataFrame:
    """Row outcomes per file period and meter vendor.

    Shows which vendors' meters send rows that fail cleaning and why.  Per
    period and raw vendor code (NULL is a vendor of its own): its label,
    bronze rows, valid and rejected rows, the reject rate, rows failing the
    time order, rows with a negative or zero distance, rows missing a
    pickup, dropoff or distance, and rows held in the vehicle before sending
    (cleaned store-and-forward flag ``Y``).  One pass over bronze; partial
    aggregation absorbs a dominant vendor.
    """
    defaulted = rules.with_defaults(bronze)
    reasons = rules.reject_reasons()
    valid = rules.is_valid()

    def has(*names):
        cond = F.lit(False)
        for n in names:
            cond = cond | F.array_contains(reasons, n)
        return cond

    return (
        defaulted.groupBy(*PERIOD, "vendorid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(valid, 1)).alias("valid_rows"),
            F.count(F.when(~valid, 1)).alias("reject_rows"),
            F.count(F.when(has("time_order"), 1)).alias("time_order_rows"),
            F.count(F.when(has("negative_distance", "zero_distance"), 1)).alias("distance_rows"),
            F.count(F.when(has("missing_value"), 1)).alias("missing_value_rows"),
            F.count(F.when(F.col("store_and_fwd_flag") == "Y", 1)).alias("held_rows"),
        )
        .select(
            *PERIOD, "vendorid", labels.decode("vendorid", labels.VENDOR_LABELS).alias("vendor_desc"),
            "rows", "valid_rows", "reject_rows",
            (F.col("reject_rows") / F.col("rows")).alias("reject_rate"),
            "time_order_rows", "distance_rows", "missing_value_rows", "held_rows",
        )
    )
