"""The ingestion ledger: which landed files are loaded, failed, replaced or gone.

The ledger has one row per file per load attempt.  A file is done when its
latest attempt succeeded for the same size and modification time the listing
shows now.  Latest rows are picked with a ``max`` over a struct, a
partial-then-final aggregation, instead of a ranking window, so a file with
many attempts never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions import periods
from triplake.operators.joins import bounded_broadcast

SUCCESS = "SUCCESS"
ERROR = "ERROR"
# The file was loaded once, has been deleted since, and its trips were taken out again.
WITHDRAWN = "WITHDRAWN"

LEDGER_COLUMNS = ("file_name", "file_path", "file_mod_time", "file_size", "status", "processed_at")


def latest_attempts(ledger: DataFrame) -> DataFrame:
    """One row per file path: its latest attempt (SUCCESS wins ties)."""
    latest = F.max(
        F.struct(
            F.col("processed_at"),
            (F.col("status") == SUCCESS).alias("is_success"),
            F.col("file_mod_time"),
            F.col("file_size"),
            F.col("status"),
            F.col("file_name"),
        )
    )
    return ledger.groupBy("file_path").agg(latest.alias("latest")).select(
        "file_path",
        F.col("latest.processed_at").alias("last_processed_at"),
        F.col("latest.status").alias("last_status"),
        F.col("latest.file_size").alias("last_size"),
        F.col("latest.file_mod_time").alias("last_mod_time"),
    )


def pending_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed files that still need loading, with the reason.

    ``new`` (no ledger row), ``failed`` (latest attempt not a success) or
    ``changed`` (latest success saw another size or modification time).
    Ledger rows of paths no longer listed are ignored.
    """
    latest = latest_attempts(ledger)
    joined = manifest.join(latest, on="file_path", how="left")
    reason = (
        F.when(F.col("last_processed_at").isNull(), F.lit("new"))
        .when(F.col("last_status") != SUCCESS, F.lit("failed"))
        .when(
            ~F.col("last_size").eqNullSafe(F.col("file_size"))
            | ~F.col("last_mod_time").eqNullSafe(F.col("file_mod_time")),
            F.lit("changed"),
        )
    )
    return joined.select(
        "file_path", "file_name", "file_size", "file_mod_time", "file_year", "file_month", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def deleted_files(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Validly named files whose last load succeeded but that are no longer landed."""
    loaded = latest_attempts(ledger).where((F.col("last_status") == SUCCESS) & periods.has_valid_period("file_path"))
    return loaded.join(manifest.select("file_path"), on="file_path", how="left_anti").select(
        "file_path",
        F.substring_index("file_path", "/", -1).alias("file_name"),
        F.col("last_size").alias("file_size"),
        F.col("last_mod_time").alias("file_mod_time"),
        periods.name_year("file_path").alias("file_year"),
        periods.name_month("file_path").alias("file_month"),
    )


def unseen_file_names(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed files whose name appears nowhere in the ledger, whatever the status.

    This is name-only detection: failed and replaced files count as seen;
    ``pending_files`` is the rule loads use.
    """
    names = ledger.select("file_name").distinct()
    return manifest.join(names, on="file_name", how="left_anti").select(
        "file_name", "file_path", "file_mod_time", "file_size", "file_year", "file_month"
    )


def ledger_seen_files(ledger: DataFrame) -> DataFrame:
    """Distinct ledger file names with attempts, outcomes and last time."""
    return ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == SUCCESS, 1)).alias("successes"),
        F.count(F.when(F.col("status") == ERROR, 1)).alias("errors"),
        F.max("processed_at").alias("last_processed_at"),
    )


def ledger_file_status(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Per ledger path: attempts, outcomes, latest status, and whether still listed."""
    per_path = ledger.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == SUCCESS, 1)).alias("successes"),
        F.count(F.when(F.col("status") == ERROR, 1)).alias("errors"),
        F.max(F.struct("processed_at", (F.col("status") == SUCCESS).alias("s"), "status")).alias("latest"),
    )
    listed = listing.select("file_path").distinct().select("file_path", F.lit(True).alias("listed"))
    return per_path.join(listed, on="file_path", how="left").select(
        "file_path",
        "attempts",
        "successes",
        "errors",
        F.col("latest.processed_at").alias("latest_processed_at"),
        F.col("latest.status").alias("latest_status"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


def loaded_versions(ledger: DataFrame) -> DataFrame:
    """Per path, the SUCCESS row with the greatest processed_at (ties: newest file)."""
    best = F.max(F.struct("processed_at", "file_mod_time", "file_size", "file_name"))
    return ledger.where(F.col("status") == SUCCESS).groupBy("file_path").agg(best.alias("v")).select(
        "file_path",
        F.col("v.processed_at").alias("loaded_at"),
        F.col("v.file_mod_time").alias("loaded_mod_time"),
        F.col("v.file_size").alias("loaded_size"),
        F.col("v.file_name").alias("loaded_name"),
    )


def replaced_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed files uploaded again after their last successful load."""
    loaded = loaded_versions(ledger)
    return (
        manifest.join(loaded, on="file_path", how="inner")
        .where(
            ~F.col("loaded_size").eqNullSafe(F.col("file_size"))
            | ~F.col("loaded_mod_time").eqNullSafe(F.col("file_mod_time"))
        )
        .select(
            "file_path",
            F.col("file_size").alias("listed_size"),
            F.col("file_mod_time").alias("listed_mod_time"),
            "loaded_size",
            "loaded_mod_time",
        )
    )


def orphan_ledger_entries(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Paths the ledger says were loaded but that are no longer listed."""
    loaded = loaded_versions(ledger)
    return loaded.join(listing.select("file_path"), on="file_path", how="left_anti").select(
        "file_path", F.col("loaded_name").alias("file_name"), F.col("loaded_at").alias("last_success_at")
    )


def ledger_entries(pending: DataFrame, ledger: DataFrame, processed_at=None) -> DataFrame:
    """Ledger rows for a batch of pending files: ERROR for invalid names, else SUCCESS.

    ``processed_at`` is the current time, moved past the latest earlier row
    of the same path when that one lies in the future (clock skew), so the
    new row is always the path's latest.
    """
    now = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    # Only the pending paths' history matters: narrow the ledger to them first.
    paths = bounded_broadcast(pending.select("file_path").distinct())
    last = ledger.join(paths, on="file_path", how="left_semi").groupBy("file_path").agg(
        F.max("processed_at").alias("prev"))
    status = F.when(periods.has_valid_period("file_name"), F.lit(SUCCESS)).otherwise(F.lit(ERROR))
    stamp = F.greatest(now, F.col("prev") + F.expr("INTERVAL 1 MICROSECOND"))
    return pending.join(bounded_broadcast(last), on="file_path", how="left").select(
        "file_name",
        "file_path",
        "file_mod_time",
        "file_size",
        status.alias("status"),
        F.coalesce(stamp, now).alias("processed_at"),
    )
