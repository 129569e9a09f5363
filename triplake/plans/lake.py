"""The lake: six period-partitioned layer tables and three control tables.

Every write goes to new folders, which no reader sees:
``layers/layer=<table>/dataset_year=<y>/dataset_month=<m>/load=<load>``.  Only when the
write is whole is it published: the catalog gets a table over the folders that now
make up the layer, and the layer's view switches to it in one step.  A write that fails
midway therefore leaves readers the old rows, and a layer never shows old and new
rows mixed.  Periods that a load does not touch keep their folders.

The control table ``layer_periods`` records what was published: which loads make up
each period of each layer, and in which order they were published.  A new session
finds the current folders there, and a refresh sees which periods of a later layer lag
behind an earlier one.  It has one row per rebuilt period and layer.  One job at a
time may write to a lake.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.contract import BRONZE_TYPES, REJECT_TYPES, SILVER_TYPES, TRIP_CONTRACT, schema_of

Period = tuple[int, int]

PERIOD = ("dataset_year", "dataset_month")

DAILY_TYPES = (
    ("dataset_year", "int"), ("dataset_month", "int"), ("trip_date", "date"), ("trips", "bigint"),
    ("revenue", "double"), ("avg_ticket", "double"), ("avg_distance_mi", "double"),
    ("avg_duration_min", "double"), ("avg_speed_mph", "double"), ("avg_tip_ratio", "double"),
)
PAYMENT_TYPES = (
    ("dataset_year", "int"), ("dataset_month", "int"), ("payment_type", "int"), ("payment_desc", "string"),
    ("trips", "bigint"), ("revenue", "double"), ("avg_ticket", "double"), ("avg_tip_ratio", "double"),
    ("avg_revenue_per_mile", "double"),
)
HOURLY_TYPES = (
    ("dataset_year", "int"), ("dataset_month", "int"), ("trip_date", "date"), ("trip_hour", "int"),
    ("trips", "bigint"), ("revenue", "double"), ("avg_ticket", "double"), ("avg_distance_mi", "double"),
    ("avg_duration_min", "double"), ("avg_speed_mph", "double"),
)

LAYERS: dict[str, tuple[tuple[str, str], ...]] = {
    "bronze": BRONZE_TYPES,
    "silver": SILVER_TYPES,
    "rejects": REJECT_TYPES,
    "daily_fact": DAILY_TYPES,
    "payment_fact": PAYMENT_TYPES,
    "hourly_fact": HOURLY_TYPES,
}

# Sums and counts of each trip file, from which the facts can be kept up file by file.
SHARES_TABLE = "file_shares"
SHARE_MEASURES = ("total", "distance", "duration", "speed", "tip", "rpm")
SHARE_TYPES = (
    ("dataset_year", "int"), ("dataset_month", "int"), ("source_file", "string"), ("trip_date", "date"),
    ("trip_hour", "int"), ("payment_type", "int"), ("payment_desc", "string"), ("trips", "bigint"),
    *((f"s_{m}", "double") for m in SHARE_MEASURES), *((f"n_{m}", "bigint") for m in SHARE_MEASURES),
)

# What a continuous load keeps: files listed so far, and trips that wait for their file.
LISTED_TABLE, PARKED_TABLE = "listed_files", "parked_trips"
LISTED_TYPES = (("file_path", "string"), ("dataset_year", "int"), ("dataset_month", "int"))
PARKED_TYPES = TRIP_CONTRACT + (("source_file", "string"), ("dataset_year", "int"), ("dataset_month", "int"))

# Every stored table: the six layers, and what is kept beside them.
STORED = LAYERS | {SHARES_TABLE: SHARE_TYPES, LISTED_TABLE: LISTED_TYPES, PARKED_TABLE: PARKED_TYPES}

# Folder levels of the stored files, next to the period.
LAYER, LOAD = "layer", "load"

LEDGER_TYPES = (
    ("file_name", "string"), ("file_path", "string"), ("file_mod_time", "timestamp"), ("file_size", "bigint"),
    ("status", "string"), ("processed_at", "timestamp"),
)
RUN_LOG_TYPES = (
    ("stage", "string"), ("started_at", "timestamp"), ("finished_at", "timestamp"), ("status", "string"),
    ("message", "string"),
)
LAYER_PERIOD_TYPES = (
    ("table_name", "string"), ("dataset_year", "int"), ("dataset_month", "int"), ("loads", "array<string>"),
    ("replaced", "array<string>"), ("label", "string"), ("publication", "bigint"), ("published_at", "timestamp"),
    ("changed", "bigint"),
)
CONTROL_TABLES = {"ingestion_log": LEDGER_TYPES, "run_log": RUN_LOG_TYPES, "layer_periods": LAYER_PERIOD_TYPES}

# Sensible size of a data file, and the part of it below which files are small (1 MiB). Larger ones
# are not worth storing twice in a load: housekeeping merges them once, however many loads there were.
# How many periods are stored at once when each has its own job.
FILE_BYTES = 128 * 2**20
SMALL_PART = 128
JOBS_AT_ONCE = 12

# Catalog tables kept per layer: the published one, and the one before it for running readers.
KEPT_TABLES = 2

_SQL_TYPES = {"int": "INT", "bigint": "BIGINT", "double": "DOUBLE", "string": "STRING", "timestamp": "TIMESTAMP",
              "date": "DATE", "array<string>": "ARRAY<STRING>"}


def _ddl(columns) -> str:
    return ", ".join(f"`{n}` {_SQL_TYPES[t]}" for n, t in columns)


def period_filter(periods) -> F.Column:
    """Predicate on the period columns; prunes partitions of stored tables."""
    cond = F.lit(False)
    for year, month in periods:
        cond = cond | ((F.col("dataset_year") == year) & (F.col("dataset_month") == month))
    return cond


class Lake:
    """Layer and control tables under one root folder, published in one database."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "lake_" + re.sub(r"[^0-9a-z]", "_", uuid.uuid4().hex[:12])
        # Per table and period: the loads that make it up, and the publication that last changed its rows.
        self.published: dict[str, dict[Period, tuple[tuple[str, ...], int]]] = {t: {} for t in STORED}
        self.publication = 0
        self.written: set[str] = set()  # loads stored through this object, whole or broken off
        self._shown: dict[str, list[str]] = defaultdict(list)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    # ------------------------------------------------------------ setup
    def create(self) -> "Lake":
        """Create missing control tables and publish every layer as it was last published."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")
        for table, columns in CONTROL_TABLES.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(columns)}) USING parquet "
                f"LOCATION '{self.root}/{table}'"
            )
        latest = self.read("layer_periods").groupBy("table_name", *PERIOD).agg(
            F.max_by(F.struct("loads", "publication", F.coalesce("changed", "publication").alias("changed")), "publication").alias("latest"))
        for row in latest.collect():  # one row per table and month
            if row["table_name"] in STORED:
                period = (row["dataset_year"], row["dataset_month"])
                self.published[row["table_name"]][period] = (tuple(row["latest"]["loads"]), row["latest"]["changed"])
                self.publication = max(self.publication, row["latest"]["publication"])
        for table in STORED:
            self._show(table)
        return self

    # ------------------------------------------------------------ reads
    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def ledger(self) -> DataFrame:
        return self.read("ingestion_log")

    def run_log(self) -> DataFrame:
        return self.read("run_log")

    def rows_of(self, table: str, load: str) -> DataFrame:
        """The rows of one load, published or not."""
        schema, base = schema_of(STORED[table]), f"{self.root}/layers/{LAYER}={table}"
        paths = [f"{base}/dataset_year={y}/dataset_month={m}/{LOAD}={load}" for y, m in sorted(self.stored_periods(load).get(table, ()))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)

    def loads(self, table: str, period: Period) -> tuple[str, ...]:
        """The loads that make up a period of a table."""
        return self.published[table].get(period, ((), 0))[0]

    def periods(self) -> set[Period]:
        """Every period that any table was ever published for."""
        return {period for table in self.published.values() for period in table}

    def lagging(self, table: str, source: str) -> set[Period]:
        """Periods whose ``source`` changed after the ``table`` built from it."""
        built = self.published[table]
        return {p for p, (_, at) in self.published[source].items() if p not in built or built[p][1] < at}

    def period_counts(self, tables=tuple(LAYERS)) -> DataFrame:
        """Rows per table and period, read back from storage."""
        return self.period_totals(tables).drop("revenue")

    def period_totals(self, tables=tuple(LAYERS)) -> DataFrame:
        """Rows and summed amounts per table and period, read back from storage.

        Trip tables sum ``total_amount``, facts their ``revenue``.
        """
        parts = [
            self.read(t).groupBy(*PERIOD)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue" if t.endswith("_fact") else "total_amount").alias("revenue"))
            .select(F.lit(t).alias("table_name"), *PERIOD, "rows", "revenue")
            for t in tables
        ]
        return reduce(DataFrame.unionByName, parts)

    def period_contents(self, tables=tuple(LAYERS)) -> DataFrame:
        """Rows per table and period with a checksum that ignores their order.

        Sums and means of the facts differ in their last digits from run to
        run, so the facts' checksums leave out fractional columns.
        """
        parts = []
        for table in tables:
            aggregated = table.endswith("_fact")
            columns = [name for name, kind in LAYERS[table] if not (aggregated and kind == "double")]
            checksum = F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("checksum")
            rows = self.read(table).groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("rows"), checksum)
            parts.append(rows.select(F.lit(table).alias("table_name"), *PERIOD, "rows", "checksum"))
        return reduce(DataFrame.unionByName, parts)

    def column_profile(self, tables=tuple(LAYERS)) -> DataFrame:
        """Every column of every table with its place, type, and how many rows have a value.

        One pass over each table counts all of its columns.
        """
        def profile(table: str) -> DataFrame:
            columns = LAYERS[table]
            counts = self.read(table).agg(F.count(F.lit(1)).alias("rows"), *[F.count(n).alias(n) for n, _ in columns])
            each = [F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("position"), F.lit(t).alias("data_type"),
                             F.col(n).alias("filled_rows")) for i, (n, t) in enumerate(columns, 1)]
            return counts.select(F.lit(table).alias("table_name"), "rows", F.explode(F.array(*each)).alias("c")).select(
                "table_name", "c.column_name", "c.position", "c.data_type", "rows", "c.filled_rows")

        return reduce(DataFrame.unionByName, [profile(t) for t in tables])

    # ------------------------------------------------------------ writes
    def write(self, rows: DataFrame, label: str = "load", dealt: bool = False) -> str:
        """Store ``rows``, whose ``layer`` column names their table, as a new load that no reader sees yet.

        ``dealt`` rows are partitioned as their files should be.  Others are
        rebalanced on the partition columns, so that a partition's rows land in
        few files; adaptive execution splits the large ones.
        """
        load = f"{label}-{uuid.uuid4().hex[:12]}"
        self.written.add(load)
        parts = (LAYER, *PERIOD)
        (
            (rows if dealt else rows.hint("rebalance", *parts)).withColumn(LOAD, F.lit(load))
            .write.mode("append").partitionBy(*parts, LOAD).parquet(f"{self.root}/layers")
        )
        return load

    def write_trips(self, rows: DataFrame, label: str = "load") -> str:
        """Store many ``rows`` like ``write``, but without a shuffle.

        Tasks store the rows they hold.  Where that leaves a period in many small
        files, they are read again and stored as few: Parquet files are less than half as
        large as the same rows in a shuffle.
        """
        load = self.write(rows, label, dealt=True)

        def gather(table: str, period: Period) -> None:
            folder = self._folder(table, period, load)
            files = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            system = files.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            small = system.listStatus(files)
            size = sum(f.getLen() for f in small)
            if len(small) > 1 + SMALL_PART * size // FILE_BYTES:
                columns = [c for c in STORED[table] if c[0] not in PERIOD]
                stored = self.spark.read.schema(schema_of(columns)).parquet(folder)
                stored.coalesce(max(1, size // FILE_BYTES)).write.mode("append").parquet(folder)
                for file in small:  # written above, and never published
                    system.delete(file.getPath(), False)

        _for_each(gather, [(t, p) for t, periods in self.stored_periods(load).items() for p in periods])
        return load

    def write_periods(self, table: str, rows: DataFrame, files: dict[Period, int], label: str) -> str:
        """Store periods of stored ``rows`` as a new load, each in the given number of files; only periods of several are shuffled."""
        load = f"{label}-{uuid.uuid4().hex[:12]}"
        self.written.add(load)

        def store(period: Period, number: int) -> None:
            held = rows.where(period_filter([period])).drop(*PERIOD)
            (held.coalesce(1) if number == 1 else held.repartition(number)).write.parquet(
                self._folder(table, period, load))

        _for_each(store, list(files.items()))
        return load

    def _folder(self, table: str, period: Period, load: str) -> str:
        return f"{self.root}/layers/{LAYER}={table}/dataset_year={period[0]}/dataset_month={period[1]}/{LOAD}={load}"

    def stored_periods(self, load: str) -> dict[str, set[Period]]:
        """The tables and periods that a load has files of."""
        found: dict[str, set[Period]] = defaultdict(set)
        pattern = f"{self.root}/layers/{LAYER}=*/dataset_year=*/dataset_month=*/{LOAD}={load}"
        for path in _matching_paths(self.spark, pattern):
            table, year, month = (part.split("=")[1] for part in path.split("/")[-4:-1])
            found[table].add((int(year), int(month)))
        return found

    def replace(self, frames: Sequence[DataFrame], tables: Sequence[str], periods: Iterable[Period] | None = None,
                trips: bool = False) -> None:
        """Replace ``periods`` (all, if None) of ``tables`` by the rows of ``frames``, and publish them together.

        A ``layer`` column says which table a row belongs to.  Periods left
        without rows become empty.  ``trips`` are too many rows to shuffle.
        """
        found: dict[str, dict[Period, tuple[str, ...]]] = {t: {} for t in tables}
        for frame in frames:
            load = self.write_trips(frame) if trips else self.write(frame)
            for table, stored in self.stored_periods(load).items():
                found[table] |= {period: (load,) for period in stored}
        scope = self.periods() | {p for t in found.values() for p in t} if periods is None else set(periods)
        self.publish({t: {p: found[t].get(p, ()) for p in scope} for t in tables})

    def take_back(self, label: str) -> None:
        """Undo the publication of a labelled write, if there was one, by publishing what it replaced."""
        before = self.read("layer_periods").where(F.col("label") == label).select("table_name", *PERIOD, "replaced").collect()
        current = {(t, p): loads for t, periods in self.published.items() for p, (loads, _) in periods.items()}
        changes: dict[str, dict[Period, tuple[str, ...]]] = defaultdict(dict)
        for row in before:  # one row per table and month of that write
            table, period = row["table_name"], (row["dataset_year"], row["dataset_month"])
            if any(load.startswith(f"{label}-") for load in current[table, period]):
                changes[table][period] = tuple(row["replaced"])
        self.publish(changes)

    def publish(self, changes: dict[str, dict[Period, tuple[str, ...]]], label: str | None = None, same_rows: bool = False) -> None:
        """Show readers new content: per table, the loads that from now on make up the given periods.

        A ``label`` allows taking the publication back as long as it is the latest of its periods.
        With ``same_rows``, the loads hold the rows that were there before, and later layers do not lag.
        """
        changes = {table: periods for table, periods in changes.items() if periods}
        if not changes:
            return
        number = self.publication = self.publication + 1
        changed = {(t, p): self.published[t][p][1] if same_rows else number for t, periods in changes.items() for p in periods}
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(t, *period, list(loads), list(self.loads(t, period)), label, number, now, changed[t, period])
                for t, periods in changes.items() for period, loads in periods.items()]
        # One file, so the record appears as a whole or not at all.
        self.append("layer_periods", self.spark.createDataFrame(rows, schema_of(LAYER_PERIOD_TYPES)).coalesce(1))
        for table, periods in changes.items():
            self.published[table] |= {period: (tuple(loads), changed[table, period]) for period, loads in periods.items()}
            self._show(table)

    def _show(self, table: str) -> None:
        """Put a catalog table over the table's current folders and switch its view to it."""
        current, columns = self.published[table], STORED[table]
        backing = f"{table}_{self.publication}"
        types = dict(columns)
        parts = [(p, types[p]) for p in PERIOD] + [(LOAD, "string")]
        data = [c for c in columns if c[0] not in PERIOD]
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(backing)}")  # its files stay: the table only refers to them
        self.spark.sql(
            f"CREATE TABLE {self.name(backing)} ({_ddl([*data, *parts])}) USING parquet "
            f"PARTITIONED BY ({', '.join(n for n, _ in parts)}) LOCATION '{self.root}/layers/{LAYER}={table}'"
        )
        specs = [f"PARTITION (dataset_year={y}, dataset_month={m}, {LOAD}='{load}')"
                 for (y, m), (loads, _) in sorted(current.items()) for load in loads]
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name(backing)} ADD {' '.join(specs)}")
        names = ", ".join(f"`{n}`" for n, _ in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS SELECT {names} FROM {self.name(backing)}")
        shown = self._shown[table]
        if backing not in shown:
            shown.append(backing)
        self._forget_tables(table, KEPT_TABLES)

    def _forget_tables(self, table: str, kept: int) -> None:
        while len(self._shown[table]) > kept:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(self._shown[table].pop(0))}")

    def remove(self, loads: Iterable[tuple[str, Period, str]]) -> None:
        """Delete the files of loads (table, period, load) that this object wrote and no reader sees."""
        for table in STORED:
            self._forget_tables(table, 1)
        for table, period, load in loads:
            if load not in self.written or load in self.loads(table, period):
                raise ValueError(f"{load} of {table} is in use or was not written here")
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder(table, period, load))
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a control table."""
        cols = [n for n, _ in CONTROL_TABLES[table]]
        df.select(*cols).write.insertInto(f"{self.database}.{table}", overwrite=False)


def of_layer(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with the columns of ``table`` and its name as their ``layer``."""
    return rows.select(*[n for n, _ in STORED[table]], F.lit(table).alias(LAYER))


def _for_each(work: Callable, items: Sequence[tuple]) -> None:
    """Run small Spark jobs side by side; the first failure is raised."""
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        for done in [pool.submit(work, *item) for item in items]:
            done.result()


def _matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob)
    return [status.getPath().toString() for status in found or []]
