"""Unusual valid trips: robust scores on distance, duration, speed and amounts.

Each measure is scored by how many robust standard deviations it lies from
the median (scale from the interquartile range, which a few absurd meter
readings cannot inflate).  Quartiles come from one pass of mergeable
quantile sketches; the one-row statistics are broadcast to the scoring pass.
Plain limits catch entry errors the scores may miss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def measures() -> dict[str, Column]:
    """Measures scored, as expressions over trip metrics."""
    return {
        "distance": F.log1p(F.greatest(F.col("trip_distance"), F.lit(0.0))),
        "duration": F.log1p(F.greatest(F.col("duration_min"), F.lit(0.0))),
        "speed": F.col("speed_mph"),
        "total": F.col("total_amount"),
        "revenue_per_mile": F.col("revenue_per_mile"),
    }

# A trip is flagged when its largest robust score exceeds this.
SCORE_LIMIT = 6.0
# Plain limits for readings no meter should produce.
MAX_SPEED_MPH = 90.0
MAX_DURATION_MIN = 24 * 60.0
MAX_DISTANCE_MI = 500.0
QUARTILE_ACCURACY = 10_000
IQR_TO_SIGMA = 1.349


def _finite(c: Column) -> Column:
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def anomalous_trips(trip_rows: DataFrame) -> DataFrame:
    """Every valid trip with its robust score, the reasons, and a flag."""
    named = measures()
    scored_input = trip_rows.select("*", *[_finite(e).alias(f"m_{n}") for n, e in named.items()])
    # All quartiles in one uncorrelated scalar subquery: computed once with
    # partial aggregation, then projected as one column of the scoring scan.
    stats = scored_input.agg(
        F.struct(*[F.percentile_approx(f"m_{n}", [0.25, 0.5, 0.75], QUARTILE_ACCURACY).alias(n) for n in named])
    ).scalar()
    joined = scored_input.select("*", stats.alias("__quartiles"))
    zs = {}
    for n in named:
        q = F.col("__quartiles")[n]
        scale = (q[2] - q[0]) / IQR_TO_SIGMA
        zs[n] = F.when(scale > 0, F.abs(F.col(f"m_{n}") - q[1]) / scale)
    score = F.greatest(*[F.coalesce(z, F.lit(0.0)) for z in zs.values()])
    rule_hits = [
        F.when(F.col("speed_mph") > MAX_SPEED_MPH, F.lit("speed_over_limit")),
        F.when(F.col("duration_min") > MAX_DURATION_MIN, F.lit("duration_over_day")),
        F.when((F.col("trip_distance") > MAX_DISTANCE_MI) | F.isnan("trip_distance"), F.lit("distance_unreal")),
        F.when(F.col("total_amount") < 0, F.lit("negative_total")),
    ] + [F.when(z > SCORE_LIMIT, F.lit(f"{n}_outlier")) for n, z in zs.items()]
    reasons = F.array_compact(F.array(*rule_hits))
    return joined.select(
        "dataset_year",
        "dataset_month",
        "trip_date",
        "trip_hour",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "duration_min",
        "speed_mph",
        "total_amount",
        F.round(score, 3).alias("anomaly_score"),
        reasons.alias("anomaly_reasons"),
        (F.size(reasons) > 0).alias("is_anomaly"),
    )
