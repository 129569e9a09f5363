"""Approximate statistics with stated error bounds, computed in one pass.

Both sketches merge partial results: each task builds its own sketch and only
the sketches are shuffled, so a dominant group (card payments, a busy day)
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error is at most n / accuracy, far inside
# a 1% bound.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count; 1% keeps
# estimates well inside a 5% relative bound.
DISTINCT_RSD = 0.01


def total_quantiles_by_payment(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of the trip total per payment label."""
    total = F.col("total_amount")
    rows = silver.where(total.isNotNull() & ~F.isnan(total))
    q = F.percentile_approx(total, [0.5, 0.9], accuracy)
    return rows.groupBy("payment_desc").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "payment_desc", "trips", F.col("q")[0].alias("p50_total"), F.col("q")[1].alias("p90_total")
    )


def distinct_zone_pairs_by_day(trip_rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct pickup-dropoff pairs per file period and trip date.

    A pair is encoded with explicit NULL markers so ``(NULL, 5)`` and
    ``(5, NULL)`` stay different values.
    """
    pair = F.struct(
        F.col("pulocationid").isNull(), F.coalesce("pulocationid", F.lit(0)),
        F.col("dolocationid").isNull(), F.coalesce("dolocationid", F.lit(0)),
    )
    return trip_rows.groupBy("dataset_year", "dataset_month", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("zone_pairs")
    )
