"""Quarantined trips that only lie in the wrong month's file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import labels
from triplake.functions.contract import SILVER_COLUMNS, TRIP_COLUMNS
from triplake.operators.audits import canonical
from triplake.operators.joins import bounded_broadcast

PERIOD = ["dataset_year", "dataset_month"]

# Most hashes of misfiled trips that are broadcast.  They take less than 10 MB, the size up to
# which Spark broadcasts by default.
MAX_HASHES = 100_000


def recover_misfiled(bronze: DataFrame, silver: DataFrame, rejects: DataFrame,
                     max_hashes: int = MAX_HASHES) -> DataFrame:
    """Trips rejected only for their file's month, as valid trips of the month they took place in.

    A trip is recovered if bronze has that month and its valid trips do not already
    hold it, all 19 trip columns compared; NULL equals NULL and NaN equals NaN.  Each
    trip is judged alone, so repeats stay repeated.  ``filed_year`` and ``filed_month``
    tell which file it came in.

    Misfiled trips are picked once and kept in the shared folder.  Their 64-bit hashes are
    broadcast, and only valid trips with one of them are compared in full.  If there are
    more than ``max_hashes``, a shuffle of hashes alone first finds those that occur on
    both sides.
    """
    # A trip as one value: structs are equal where all their fields are, NULL and NaN included.
    trip = F.struct(*TRIP_COLUMNS).alias("trip")

    def digest(rows: DataFrame) -> Column:
        return F.xxhash64(*[canonical(rows, c) for c in TRIP_COLUMNS]).alias("digest")

    loaded = F.broadcast(bronze.select(*PERIOD).distinct())  # one row per month
    misfiled = rejects.where(F.col("reject_reasons") == F.array(F.lit("outside_period"))).select(
        F.col("pickup_year").alias("dataset_year"), F.col("pickup_month").alias("dataset_month"), digest(rejects), trip,
        F.col("dataset_year").alias("filed_year"), F.col("dataset_month").alias("filed_month"),
    ).join(loaded, PERIOD, "left_semi").checkpoint(eager=True)
    hashes = misfiled.select("digest").distinct()
    if hashes.count() > max_hashes:
        hashes = silver.select(digest(silver)).join(hashes, "digest", "left_semi").distinct().checkpoint(eager=True)
    held = silver.select(*PERIOD, digest(silver), trip).join(bounded_broadcast(hashes), "digest", "left_semi")
    recovered = misfiled.join(held, [*PERIOD, "digest", "trip"], "left_anti").select(
        "trip.*", *PERIOD, F.col("dataset_year").alias("pickup_year"), F.col("dataset_month").alias("pickup_month"),
        F.lit(0).alias("is_pickup_outside_dataset"), "filed_year", "filed_month")
    return labels.with_labels(recovered).select(*SILVER_COLUMNS, "filed_year", "filed_month")
