"""Load jobs: full rebuild, incremental refresh and the stage runner.

Stages always run in bronze, silver, gold order.  Each stage logs START and
SUCCESS (or ERROR with the message cut to 500 characters, after which the
run stops) to the lake's run log with real UTC times.  Every fact is keyed
by file period, so rebuilding whole periods is exact: an incremental refresh
finds the periods that have pending files and rebuilds every layer for just
those periods from all landed files of the period.  Later stages also rebuild
the periods in which they lag behind an earlier one, so a run that stopped
midway is made up for without touching other periods.  Ledger SUCCESS rows are
appended only after gold is written, so a run that stops earlier leaves its
files pending and the next run loads them again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.contract import OUTCOME, VALID_OUTCOME, schema_of
from triplake.operators import audits, cleanse, facts
from triplake.operators.bronze import bronze_rows, rows_of_periods
from triplake.operators.ledger import ERROR, SUCCESS, WITHDRAWN, deleted_files, ledger_entries, pending_files
from triplake.plans.lake import LAYER, PERIOD, RUN_LOG_TYPES, Lake, of_layer, period_filter
from triplake.sources.listing import landed_files

STAGES = ("bronze", "silver", "gold")
MESSAGE_LIMIT = 500


class StageFailed(RuntimeError):
    """A load stage failed; the run log holds its ERROR event."""


@dataclass
class RunEvents:
    """The run-log events a run appended, in order."""

    events: list[tuple[int, str, str, str]] = field(default_factory=list)

    def frame(self, spark) -> DataFrame:
        schema = schema_of([("seq", "int"), ("stage", "string"), ("status", "string"), ("message", "string")])
        return spark.createDataFrame(self.events, schema)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Loader:
    """Loads one landing snapshot into a lake."""

    def __init__(self, lake: Lake, conformed: DataFrame, listing: DataFrame, landing_root: str):
        self.lake = lake
        self.spark = lake.spark
        self.conformed = conformed
        self.listing = listing
        self.manifest = landed_files(listing, landing_root)
        self.log = RunEvents()
        self.ledger_rows: list[DataFrame] = []
        self.audits: dict[str, DataFrame] = {}

    # ------------------------------------------------------------ logging
    def _event(self, stage: str, status: str, started: dt.datetime, message: str = "") -> None:
        message = (message or "")[:MESSAGE_LIMIT]
        row = [(stage, started, _now(), status, message)]
        self.lake.append("run_log", self.spark.createDataFrame(row, schema_of(RUN_LOG_TYPES)))
        self.log.events.append((len(self.log.events) + 1, stage, status, message))

    def _run(self, stage: str, work, on_error=None) -> None:
        started = _now()
        self._event(stage, "START", started)
        try:
            work()
        except Exception as exc:
            if on_error is not None:
                on_error(exc)
            self._event(stage, "ERROR", started, str(exc))
            raise StageFailed(f"{stage} failed: {str(exc)[:MESSAGE_LIMIT]}") from exc
        self._event(stage, "SUCCESS", started)

    def _audit(self, layer: str, count, periods) -> None:
        """Count the rows just written; the few counts are kept in the shared folder."""
        rows = self.lake.read(layer)
        if periods is not None:
            rows = rows.where(period_filter(periods))
        self.audits[layer] = count(rows).checkpoint(eager=True)

    # ------------------------------------------------------------ stages
    def build_bronze(self, periods=None) -> None:
        """Write bronze for ``periods`` (all periods when None)."""
        manifest, conformed = self.manifest, self.conformed
        if periods is not None:
            if not periods:
                return
            manifest = manifest.where(_file_period_filter(periods))
            conformed = rows_of_periods(conformed, periods)
        self.lake.replace([of_layer(bronze_rows(conformed, manifest), "bronze")], ["bronze"], periods, trips=True)
        self._audit("bronze", audits.bronze_audit, periods)

    def build_silver(self, periods=None) -> None:
        """Write silver and rejects from stored bronze for ``periods``.

        Both come from one scan of bronze and one write, which deals the rows
        to the folders of the two tables.
        """
        bronze = self.lake.read("bronze")
        if periods is not None:
            if not periods:
                return
            bronze = bronze.where(period_filter(periods))
        layer = F.when(F.col(OUTCOME) == VALID_OUTCOME, F.lit("silver")).otherwise(F.lit("rejects")).alias(LAYER)
        self.lake.replace([cleanse.split(bronze).select("*", layer).drop(OUTCOME)], ["silver", "rejects"], periods, trips=True)
        for table in ("silver", "rejects"):
            self._audit(table, lambda rows: audits.row_counts(rows, PERIOD), periods)

    def build_gold(self, periods=None) -> None:
        """Write the three facts from stored silver for ``periods``.

        Silver is scanned once into the fact cube, which is checkpointed in
        the shared folder; the three facts are roll-ups of that small table.
        """
        silver = self.lake.read("silver")
        if periods is not None:
            if not periods:
                return
            silver = silver.where(period_filter(periods))
        cube = facts.gold_cube(facts.trip_metrics(silver)).checkpoint(eager=True)
        built = facts.facts_from_cube(cube)
        self.lake.replace([of_layer(frame, table) for table, frame in built.items()], list(built), periods)

    # ------------------------------------------------------------ ledger
    def _record(self, files: DataFrame, only_status: str | None = None) -> None:
        rows = ledger_entries(files, self.lake.ledger())
        if only_status is not None:
            rows = rows.where(F.col("status") == only_status)
        self._append_ledger(rows)

    def _append_ledger(self, rows: DataFrame) -> None:
        # Materialize (in the shared checkpoint folder) before appending: the
        # rows are computed from the ledger they are appended to.
        rows = rows.checkpoint(eager=True)
        self.lake.append("ingestion_log", rows)
        self.ledger_rows.append(rows)

    def appended_ledger_rows(self) -> DataFrame:
        """The ledger rows this loader appended; none if nothing was pending."""
        out = self.lake.ledger().limit(0)
        for rows in self.ledger_rows:
            out = out.unionByName(rows)
        return out

    # ------------------------------------------------------------ jobs
    def full_rebuild(self, stages=STAGES) -> None:
        """Rebuild the chosen layers from all landed validly named files.

        Fails before any write when no Parquet file has landed.  Invalid file
        names get an ERROR ledger row before bronze is written; every other
        landed file gets a SUCCESS row once the last chosen stage is written.
        """
        wanted = [s for s in STAGES if s in set(stages)]
        if self.manifest.limit(1).count() == 0:
            self._event(wanted[0] if wanted else "bronze", "ERROR", _now(), "no landed Parquet file")
            raise StageFailed("no landed Parquet file to load")
        files = self.manifest.checkpoint(eager=True)
        work = {"bronze": lambda: (self._record(files, only_status=ERROR), self.build_bronze()),
                "silver": self.build_silver, "gold": self.build_gold}
        for stage in wanted:
            self._run(stage, work[stage])
        if "bronze" in wanted:
            self._record(files, only_status=SUCCESS)

    def refresh(self, stages=STAGES, only_new: bool = True) -> list[tuple[int, int]]:
        """Rebuild the periods of pending files in the chosen stages.

        Returns the affected periods.  With ``only_new`` and nothing pending,
        bronze logs SKIPPED; silver and gold still run, to rebuild periods in
        which they lag behind.  Without ``only_new`` every landed period is
        rebuilt.
        """
        wanted = [s for s in STAGES if s in set(stages)]
        pending = pending_files(self.manifest, self.lake.ledger()).checkpoint(eager=True)
        nothing_new = only_new and pending.isEmpty()
        periods = _valid_periods(pending if only_new else self.manifest)

        def bronze_work():
            self._record(pending, only_status=ERROR)
            self.build_bronze(periods)

        if "bronze" in wanted:
            if nothing_new:
                self._event("bronze", "SKIPPED", _now(), "no pending files")
            else:
                self._run("bronze", bronze_work, on_error=lambda exc: self._record_failed(pending))
        self._follow(wanted, periods)
        if wanted == list(STAGES) and not nothing_new:
            self._record(pending, only_status=SUCCESS)
        return periods

    def _follow(self, wanted, periods) -> None:
        """Run silver and gold, if wanted, for ``periods`` and those in which they lag."""
        for stage, build, table, source in (("silver", self.build_silver, "silver", "bronze"),
                                            ("gold", self.build_gold, "daily_fact", "silver")):
            if stage in wanted:
                self._run(stage, lambda: build(sorted({*periods, *self.lake.lagging(table, source)})))

    def withdraw_deleted(self) -> list[tuple[int, int]]:
        """Take trips of files that are gone from the landing folders out of every layer.

        A file is gone when its last load succeeded and the listing no longer
        has it.  Only the periods of such files are rebuilt, from their
        remaining files; a period without any becomes empty.  The ledger then
        marks the files as withdrawn.  Returns the affected periods.
        """
        gone = deleted_files(self.lake.ledger(), self.manifest).checkpoint(eager=True)
        periods = _valid_periods(gone)
        if periods:
            self._run("bronze", lambda: self.build_bronze(periods))
            self._follow(STAGES, periods)
            self._append_ledger(ledger_entries(gone, self.lake.ledger()).withColumn("status", F.lit(WITHDRAWN)))
        return periods

    def _record_failed(self, pending: DataFrame) -> None:
        # Invalidly named files already got their row before bronze was written.
        rows = ledger_entries(pending, self.lake.ledger()).where(F.col("status") == SUCCESS).withColumn("status", F.lit(ERROR))
        self._append_ledger(rows)


def _valid_periods(files: DataFrame) -> list[tuple[int, int]]:
    months = files.where(F.col("file_month").between(1, 12)).select("file_year", "file_month").distinct()
    return sorted((r["file_year"], r["file_month"]) for r in months.collect())


def _file_period_filter(periods):
    cond = F.lit(False)
    for year, month in periods:
        cond = cond | ((F.col("file_year") == year) & (F.col("file_month") == month))
    return cond


def seed_lake(lake: Lake, ledger: DataFrame | None = None, run_log: DataFrame | None = None) -> Lake:
    """Create the lake and copy earlier ledger and run-log rows into it."""
    lake.create()
    if ledger is not None:
        lake.append("ingestion_log", ledger)
    if run_log is not None:
        lake.append("run_log", run_log)
    return lake


def layer_counts_for(lake: Lake, periods) -> DataFrame:
    """Bronze, silver and reject rows of each period, read back from the lake."""
    def counts(table, name):
        return lake.read(table).where(period_filter(periods)).groupBy(*PERIOD).agg(F.count(F.lit(1)).alias(name))

    schema = schema_of([("dataset_year", "int"), ("dataset_month", "int")])
    base = lake.spark.createDataFrame([(int(y), int(m)) for y, m in periods], schema)
    out = base
    for table, name in (("bronze", "bronze_rows"), ("silver", "silver_rows"), ("rejects", "reject_rows")):
        out = out.join(counts(table, name), on=list(PERIOD), how="left")
    zero = F.lit(0).cast("bigint")
    return out.select(*PERIOD, *[F.coalesce(c, zero).alias(c) for c in ("bronze_rows", "silver_rows", "reject_rows")])


__all__ = ["Loader", "StageFailed", "seed_lake", "layer_counts_for", "STAGES"]
