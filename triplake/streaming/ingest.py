"""Structured Streaming loads: bronze, the silver split, facts and monitors.

Trip files are read as a file stream, one layout per stream, conformed in
one projection and unioned.  Decisions that need one row only (conforming,
periods, rules) run per micro-batch with no state.  The facts and the reject
monitor keep their aggregates in the state store; they carry no watermark
because a late trip must still count in its own date, and their state holds
one entry per fact key (file period and date, or date and hour), which grows
with the calendar, not with the data.

Every query writes through a checkpoint folder, so a stopped query resumes
where it stopped: file sinks commit each batch once, batch-keyed writes are
overwritten when a batch is replayed, and fact snapshots are versioned by
batch id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import labels, rules
from triplake.functions.contract import (
    BRONZE_COLUMNS,
    BRONZE_TYPES,
    OUTCOME,
    SILVER_COLUMNS,
    SOURCE_FILE,
    SPLIT_TYPES,
    conform,
    schema_of,
)
from triplake.functions.periods import has_valid_period, valid_name_period
from triplake.operators import cleanse, facts
from triplake.operators.bronze import to_bronze
from triplake.operators.ledger import pending_files
from triplake.sources.listing import is_landed, landed_files
from triplake.sources.raw import union_all

PERIOD = ("dataset_year", "dataset_month")


@dataclass(frozen=True)
class StreamSource:
    """Parquet data of one layout in a folder, picked by a name glob.

    Each match is a file, or a table stored as a folder of part files.
    """

    folder: str
    glob: str = "*.parquet"

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the folder's files; a batch takes all new ones unless a limit is given."""
        # In braces, a plain name is a pattern too: a stream takes a single file only through one.
        path = f"{self.folder.rstrip('/')}/{{{self.glob}}}"
        stream = spark.readStream.schema(spark.read.parquet(path).schema)
        if max_files_per_trigger is not None:
            stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
        return stream.parquet(path)


def conformed_trip_stream(spark: SparkSession, sources: list[StreamSource], max_files_per_trigger: int | None = None) -> DataFrame:
    """Union of the trip layouts as one conformed stream, with ``source_file``."""
    return union_all([conform(src.read_stream(spark, max_files_per_trigger)) for src in sources])


def bronze_stream(trips: DataFrame, landing_root: str) -> DataFrame:
    """Bronze rows of validly named landed files, decided row by row.

    Each row's own file path says whether the file counts as landed and which
    period it is filed under.  No listing takes part, so rows that stream in
    before their file is listed are not lost.
    """
    path = F.col(SOURCE_FILE)
    named = trips.withColumns({"file_path": path, "file_name": F.substring_index(path, "/", -1)})
    landed = named.where(is_landed(landing_root) & has_valid_period("file_name"))
    filed = landed.withColumns(dict(zip(PERIOD, valid_name_period("file_name"))))
    return to_bronze(filed).select(*BRONZE_COLUMNS)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_bronze(bronze: DataFrame, path: str, checkpoint: str) -> None:
    """Append streamed bronze rows to a period-partitioned Parquet sink."""
    q = (
        bronze.writeStream.format("parquet")
        .partitionBy(*PERIOD)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    _run(q)


def read_partitioned(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read a bronze sink back in contract column order; a stream without rows gives none."""
    return spark.read.schema(schema_of(BRONZE_TYPES)).parquet(path).select(*columns)


def split_silver(bronze: DataFrame, split_path: str, checkpoint: str) -> None:
    """Split each micro-batch into silver and the reject quarantine.

    One projection per batch labels valid rows and lists the reasons of
    rejected ones; the batch is written once, partitioned by file period and
    outcome, so it is neither cached nor read twice.  Each batch is written
    under its batch id with overwrite, so a replayed batch replaces its own
    output instead of adding to it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            cleanse.split(batch).write.mode("overwrite")
            .partitionBy(*PERIOD, OUTCOME)
            .parquet(f"{split_path}/batch_id={batch_id}")
        )

    q = (
        bronze.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_split(spark: SparkSession, split_path: str, outcome: str, columns) -> DataFrame:
    """One outcome of a split sink, in contract column order."""
    return spark.read.schema(schema_of(SPLIT_TYPES)).parquet(split_path).where(F.col(OUTCOME) == outcome).select(*columns)


# Snapshot versions a running query keeps: the newest, and the one before it
# for readers that listed the folder just before the newest landed.
KEPT_VERSIONS = 2


def maintain_snapshot(aggregate: DataFrame, path: str, checkpoint: str) -> None:
    """Keep a stateful aggregate as versioned snapshots, one per micro-batch.

    The aggregate runs in complete mode; each batch writes the whole (small)
    result to ``v=<batch id>`` and readers take the newest version, so a
    reader never sees a half-written table.  Versions this query wrote
    earlier in the same run are removed once two newer ones exist, so the
    folder does not grow with the number of batches.  A run without any batch
    leaves an empty version older than all others, so that there is one to read.
    """
    written: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > KEPT_VERSIONS:
            _remove_folder(batch.sparkSession, f"{path}/v={written.pop(0)}")

    q = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    if not written:
        none = aggregate.sparkSession.createDataFrame([], aggregate.schema)
        none.write.mode("ignore").parquet(f"{path}/v=-1")


def _remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this query wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest version written by ``maintain_snapshot``."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == newest).drop("v")


def silver_stream(bronze: DataFrame) -> DataFrame:
    return labels.with_labels(rules.with_defaults(bronze).where(rules.is_valid())).select(*SILVER_COLUMNS)


def daily_fact_stream(bronze: DataFrame) -> DataFrame:
    return facts.daily_fact(facts.trip_metrics(silver_stream(bronze)))


def hourly_fact_stream(bronze: DataFrame) -> DataFrame:
    return facts.hourly_fact(facts.trip_metrics(silver_stream(bronze)))


def reject_monitor_stream(bronze: DataFrame) -> DataFrame:
    """Running reject counts per file period and failed rule."""
    reasons = rules.with_defaults(bronze).select(*PERIOD, F.explode(rules.reject_reasons()).alias("reason"))
    return reasons.groupBy(*PERIOD, "reason").agg(F.count(F.lit(1)).alias("rows"))


def pending_file_stream(listing: DataFrame, ledger: DataFrame, landing_root: str) -> DataFrame:
    """Landed files of a streamed listing that need loading, with the reason.

    The same rule as batch loads: the ledger is read whole and reduced to one
    latest attempt per path before the stream-static join.
    """
    return pending_files(landed_files(listing, landing_root), ledger)


def append_to_sink(stream: DataFrame, path: str, checkpoint: str) -> None:
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    _run(q)
