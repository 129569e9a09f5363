"""Streaming loads: results equal the batch jobs, and a restart neither loses nor repeats rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.rows import bronze_frame, bronze_row, ts
from triplake import jobs, streaming
from triplake.functions.contract import BRONZE_COLUMNS, REJECT_COLUMNS, REJECTED_OUTCOME
from triplake.operators.bronze import bronze_rows
from triplake.plans.lake import Lake
from triplake.plans.load import Loader, seed_lake
from triplake.sources import tables
from triplake.sources.raw import conform_layouts
from triplake.sources.snapshot import Snapshot


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stream_results_equal_batch(spark, small):
    pairs = [
        (jobs.streaming_bronze_ingest, jobs.bronze_rows),
        (jobs.streaming_silver_split, jobs.silver_rows),
        (jobs.streaming_daily_fact, jobs.daily_fact_rows),
        (jobs.streaming_hourly_fact, jobs.hourly_fact_rows),
        (jobs.streaming_reject_monitor, jobs.reject_reasons_by_period),
        (jobs.streaming_file_arrivals, jobs.pending_files),
    ]
    for stream_job, batch_job in pairs:
        got = stream_job(spark, small)
        want = batch_job(spark, small)
        ok, msg = same_rows(rows(got), rows(want, got.columns))
        assert ok, (stream_job.__name__, msg)


@pytest.fixture(scope="module")
def in_folders(spark, small):
    """The same tables, each stored as a folder of part files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in (*tables.TRIP_LAYOUTS, tables.RAW_LISTING, tables.INGESTION_LOG):
        spark.read.parquet(tables.table_path(small, name)).repartition(2).write.parquet(tables.table_path(folder, name))
    return folder


@pytest.mark.parametrize("job", [
    jobs.continuous_load,
    jobs.streaming_bronze_ingest,
    jobs.streaming_daily_fact,
    jobs.streaming_file_arrivals,
    jobs.streaming_hourly_fact,
    jobs.streaming_reject_monitor,
    jobs.streaming_silver_split,
])
def test_streams_read_tables_stored_as_folders(spark, small, in_folders, job):
    got, want = job(spark, in_folders), job(spark, small)
    ok, msg = same_rows(rows(got), rows(want))
    assert rows(want) and ok, msg


def test_restart_resumes_without_loss_or_repeats(spark, small, scratch):
    # Split one trip table into two files that land one after the other.
    table = pq.read_table(os.path.join(small, "yellow_trips.parquet"))
    half = table.num_rows // 2
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    pq.write_table(table.slice(0, half), os.path.join(incoming, "part-1.parquet"))

    snap = Snapshot(spark, small)
    out, checkpoint = os.path.join(scratch, "bronze"), os.path.join(scratch, "cp")

    def run():
        source = streaming.StreamSource(incoming, "*.parquet")
        bronze = streaming.bronze_stream(streaming.conformed_trip_stream(spark, [source]), snap.landing_root)
        streaming.ingest_bronze(bronze, out, checkpoint)

    run()
    first = streaming.read_partitioned(spark, out, BRONZE_COLUMNS).count()
    pq.write_table(table.slice(half), os.path.join(incoming, "part-2.parquet"))
    run()  # resumes from the checkpoint: only the new file is read
    run()  # nothing new: nothing added
    got = streaming.read_partitioned(spark, out, BRONZE_COLUMNS)

    # The batch bronze of the same rows, read in one go.
    current = conform_layouts([spark.read.parquet(os.path.join(small, "yellow_trips.parquet"))])
    expected = bronze_rows(current, snap.manifest)
    assert 0 < first < got.count()
    ok, msg = same_rows(rows(got), rows(expected, BRONZE_COLUMNS))
    assert ok, msg


def test_stream_split_rejects_equal_batch_quarantine(spark, small, scratch):
    snap = Snapshot(spark, small)
    sources = [streaming.StreamSource(small, f"{name}.parquet") for name in ("yellow_trips", "yellow_trips_legacy")]
    bronze = streaming.bronze_stream(streaming.conformed_trip_stream(spark, sources), snap.landing_root)
    out = os.path.join(scratch, "split")
    streaming.split_silver(bronze, out, os.path.join(scratch, "cp"))
    got = streaming.read_split(spark, out, REJECTED_OUTCOME, REJECT_COLUMNS)
    want = jobs.reject_rows(spark, small)
    ok, msg = same_rows(rows(got), rows(want, REJECT_COLUMNS))
    assert ok, msg
    total = spark.read.parquet(out).count()
    assert total == jobs.bronze_rows(spark, small).count()


def test_snapshots_keep_two_versions_and_the_newest_is_whole(spark, small, scratch):
    table = pq.read_table(os.path.join(small, "yellow_trips.parquet"))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    quarter = table.num_rows // 4 + 1
    for i in range(4):
        pq.write_table(table.slice(i * quarter, quarter), os.path.join(incoming, f"part-{i}.parquet"))
    snap = Snapshot(spark, small)
    source = streaming.StreamSource(incoming, "*.parquet")
    one_by_one = streaming.conformed_trip_stream(spark, [source], max_files_per_trigger=1)
    bronze = streaming.bronze_stream(one_by_one, snap.landing_root)
    out = os.path.join(scratch, "daily")
    streaming.maintain_snapshot(streaming.daily_fact_stream(bronze), out, os.path.join(scratch, "cp"))

    versions = sorted(int(name.split("=")[1]) for name in os.listdir(out) if name.startswith("v="))
    assert versions == [2, 3]
    current = conform_layouts([spark.read.parquet(os.path.join(small, "yellow_trips.parquet"))])
    from triplake.operators import cleanse, facts

    want = facts.daily_fact(facts.trip_metrics(cleanse.silver(bronze_rows(current, snap.manifest))))
    got = streaming.latest_snapshot(spark, out)
    ok, msg = same_rows(rows(got), rows(want, got.columns))
    assert ok, msg


def test_a_batch_takes_all_waiting_files(spark, small, scratch):
    table = pq.read_table(os.path.join(small, "yellow_trips.parquet"))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    for i in range(3):
        pq.write_table(table.slice(i * 100, 100), os.path.join(incoming, f"part-{i}.parquet"))
    trips = streaming.conformed_trip_stream(spark, [streaming.StreamSource(incoming)])
    bronze = streaming.bronze_stream(trips, Snapshot(spark, small).landing_root)
    out = os.path.join(scratch, "daily")
    streaming.maintain_snapshot(streaming.daily_fact_stream(bronze), out, os.path.join(scratch, "cp"))
    assert [name for name in os.listdir(out) if name.startswith("v=")] == ["v=0"]


def test_streams_without_rows_give_empty_results(spark, small, scratch):
    table = pq.read_table(os.path.join(small, "yellow_trips.parquet"))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    pq.write_table(table.slice(0, 0), os.path.join(incoming, "part-0.parquet"))
    trips = streaming.conformed_trip_stream(spark, [streaming.StreamSource(incoming)])
    bronze = streaming.bronze_stream(trips, Snapshot(spark, small).landing_root)
    out = {name: os.path.join(scratch, name) for name in ("bronze", "split", "daily")}
    streaming.ingest_bronze(bronze, out["bronze"], os.path.join(scratch, "cp1"))
    streaming.split_silver(bronze, out["split"], os.path.join(scratch, "cp2"))
    for _ in range(2):  # the second run has no file to read
        streaming.maintain_snapshot(streaming.daily_fact_stream(bronze), out["daily"], os.path.join(scratch, "cp3"))
        assert streaming.latest_snapshot(spark, out["daily"]).count() == 0
    assert streaming.read_partitioned(spark, out["bronze"], BRONZE_COLUMNS).count() == 0
    assert streaming.read_split(spark, out["split"], REJECTED_OUTCOME, REJECT_COLUMNS).count() == 0


class StopsOnce(streaming.ContinuousLoad):
    """Stops the first time a batch is done, before the stream notes that it is."""

    stopped = False

    def add_batch(self, batch, number):
        super().add_batch(batch, number)
        if not self.stopped:
            self.stopped = True
            raise RuntimeError("stopped for the test")


@pytest.mark.parametrize("order", [["trips-1", "listing", "trips-2"], ["listing", "trips-1", "trips-2"]])
def test_continuous_load_equals_a_full_load_in_any_order(spark, small, scratch, order):
    trips = pq.read_table(os.path.join(small, "yellow_trips.parquet"))
    half = trips.num_rows // 2
    files = {"trips-1": trips.slice(0, half), "trips-2": trips.slice(half), "listing": pq.read_table(os.path.join(small, "raw_listing.parquet"))}
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    for name, table in files.items():
        pq.write_table(table.slice(0, 0), os.path.join(incoming, f"{name.split('-')[0]}-0.parquet"))  # the layouts

    snap = Snapshot(spark, small)
    load = StopsOnce(seed_lake(Lake(spark, os.path.join(scratch, "lake"))), snap.landing_root)

    def run():
        listing = streaming.StreamSource(incoming, "listing-*.parquet").read_stream(spark)
        load.run(streaming.arrivals(streaming.conformed_trip_stream(spark, [streaming.StreamSource(incoming, "trips-*.parquet")]), listing))

    for name in order:
        pq.write_table(files[name], os.path.join(incoming, f"{name.split('-')[0]}-{name[-1]}.parquet"))
        try:
            run()
        except Exception as stop:
            assert "stopped for the test" in str(stop)
            run()

    full = seed_lake(Lake(spark, os.path.join(scratch, "full")))
    current = conform_layouts([spark.read.parquet(os.path.join(small, "yellow_trips.parquet"))])
    Loader(full, current, snap.listing, snap.landing_root).full_rebuild()
    ok, msg = same_rows(rows(load.lake.period_contents()), rows(full.period_contents()))
    assert ok, msg
    ok, msg = same_rows(rows(load.lake.period_totals()), rows(full.period_totals()))
    assert ok, msg


def test_a_batch_stores_listed_and_waiting_trips_in_one_write(spark, scratch):
    may, june = (f"/landing/drop_1/trips_2023-0{month}.parquet" for month in (5, 6))

    def trips_of(path, *rows):
        return bronze_frame(spark, [*rows]).withColumn("source_file", F.lit(path).cast("string"))

    def listing(*paths):
        return spark.createDataFrame([(p, p.rsplit("/", 1)[1], 1, ts("2023-07-01 00:00:00")) for p in paths],
                                     "file_path string, file_name string, file_size bigint, file_mod_time timestamp")

    def stored(table):
        return sorted((r.dataset_month, r.pickup_month or 0) for r in lake.read(table).collect())

    in_may, in_june = (bronze_row(f"2023-0{month}-01 08:00:00", f"2023-0{month}-01 08:30:00") for month in (5, 6))
    without_times = bronze_row(None, None, distance=None)
    trips = trips_of(may, in_may, in_may, without_times).union(trips_of(june, in_june, without_times)).union(trips_of(None, in_may))
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    load = streaming.ContinuousLoad(lake, "/landing/")
    load.add_batch(streaming.arrivals(trips, listing(may, may)), 0)
    assert stored("bronze") == [(5, 0), (5, 5), (5, 5)]
    assert [r.source_file for r in lake.read("parked_trips").collect()] == [june] * 2
    assert lake.loads("parked_trips", (2023, 6)) == lake.loads("bronze", (2023, 5))
    load.add_batch(streaming.arrivals(trips.limit(0), listing(june)), 1)
    assert stored("bronze") == [(5, 0), (5, 5), (5, 5), (6, 0), (6, 6)]
    assert stored("silver") == [(5, 5), (5, 5), (6, 6)] and stored("rejects") == [(5, 0), (6, 0)]
