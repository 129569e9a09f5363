"""Load-health views over the run log (one row per stage event)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order in which tied events of a stage are resolved, lowest first.
STATUS_ORDER = ("START", "SKIPPED", "SUCCESS", "ERROR")


def status_rank(status: str = "status"):
    rank = F.lit(-1)
    for i, s in enumerate(STATUS_ORDER):
        rank = F.when(F.col(status) == s, F.lit(i)).otherwise(rank)
    return rank


def stage_outcomes_by_day(run_log: DataFrame) -> DataFrame:
    """Events per UTC day of ``finished_at``, stage and status."""
    return run_log.groupBy(F.to_date("finished_at").alias("event_date"), "stage", "status").agg(
        F.count(F.lit(1)).alias("events")
    )


def latest_stage_status(run_log: DataFrame) -> DataFrame:
    """Each stage's most recent event; ties go to the higher status, then message."""
    latest = F.max(F.struct("finished_at", status_rank().alias("rank"), "message", "status"))
    return run_log.groupBy("stage").agg(latest.alias("e")).select(
        "stage", F.col("e.finished_at").alias("finished_at"), F.col("e.status").alias("status"),
        F.col("e.message").alias("message"),
    )


def stage_error_summary(run_log: DataFrame) -> DataFrame:
    """Failures by stage and error text, with counts and first and last time."""
    return run_log.where(F.col("status") == "ERROR").groupBy("stage", "message").agg(
        F.count(F.lit(1)).alias("errors"),
        F.min("finished_at").alias("first_at"),
        F.max("finished_at").alias("last_at"),
    )


def stage_durations(run_log: DataFrame) -> DataFrame:
    """Seconds from start to finish of finishing events, per stage and status."""
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (
        run_log.where(F.col("status").isin("SUCCESS", "ERROR"))
        .select("stage", "status", seconds.alias("seconds"))
        .groupBy("stage", "status")
        .agg(F.count(F.lit(1)).alias("events"), F.avg("seconds").alias("avg_seconds"),
             F.max("seconds").alias("max_seconds"))
    )
