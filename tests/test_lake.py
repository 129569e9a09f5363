"""Loads from real landed files: drifting layouts, bad names and the incremental law.

Each test writes small Parquet trip files in several physical layouts into a
new landing folder, lists and reads them the way a production load does, and
checks that every incremental refresh leaves each layer equal to a full
rebuild of the same files.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from triplake.functions.contract import TRIP_COLUMNS
from triplake.plans.lake import LAYERS, Lake, of_layer
from triplake.plans.load import Loader, StageFailed, seed_lake
from triplake.sources.listing import list_landing, qualified_path
from triplake.sources.raw import conform_layouts, read_trip_files


def trips(month: int, n: int, seed: int = 0, invalid: bool = False) -> dict:
    """Trip columns for ``n`` rows of 2023-``month``, with a few odd rows."""
    base = dt.datetime(2023, month, 1, 8, 0, 0)
    cols = {c: [] for c in TRIP_COLUMNS}
    for i in range(n):
        k = i + seed
        pickup = base + dt.timedelta(hours=k * 7 % 500)
        dropoff = pickup + dt.timedelta(minutes=5 + k % 40)
        distance = 0.5 + (k * 13) % 97 / 10
        if invalid or k % 11 == 3:
            dropoff = pickup - dt.timedelta(minutes=1)
        if k % 17 == 5:
            pickup = None
        if k % 19 == 7:
            distance = float("nan")
        vals = {
            "vendorid": [1, 2, 6, 9][k % 4], "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff,
            "passenger_count": None if k % 7 == 0 else k % 4, "trip_distance": distance,
            "ratecodeid": None if k % 9 == 0 else 1, "store_and_fwd_flag": ["N", "y", " Y", None][k % 4],
            "pulocationid": 1 + k % 30, "dolocationid": 1 + (k * 3) % 30, "payment_type": [1, 2, 1, 4][k % 4],
            "fare_amount": 5.0 + k % 20, "extra": 1.0, "mta_tax": 0.5, "tip_amount": float(k % 5),
            "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 9.0 + k % 25,
            "congestion_surcharge": 2.5, "airport_fee": 0.0,
        }
        for c in TRIP_COLUMNS:
            cols[c].append(vals[c])
    return cols


def write_layout(path: str, cols: dict, layout: str) -> None:
    """Write trips in one of several drifting physical layouts."""
    c = dict(cols)
    ts = pa.timestamp("us")
    if layout == "mixed_case":
        table = pa.table({
            "VendorID": pa.array(c["vendorid"], pa.int64()),
            "tpep_pickup_datetime": pa.array(c["tpep_pickup_datetime"], ts),
            "tpep_dropoff_datetime": pa.array(c["tpep_dropoff_datetime"], ts),
            "passenger_count": pa.array([None if v is None else float(v) for v in c["passenger_count"]]),
            "trip_distance": c["trip_distance"],
            "RatecodeID": pa.array([None if v is None else float(v) for v in c["ratecodeid"]]),
            **{k: c[k] for k in TRIP_COLUMNS[6:7]},
            "PULocationID": pa.array(c["pulocationid"], pa.int64()),
            "DOLocationID": pa.array(c["dolocationid"], pa.int64()),
            "payment_type": pa.array(c["payment_type"], pa.int64()),
            **{k: c[k] for k in TRIP_COLUMNS[10:18]},
            "airport_fee": c["airport_fee"],
        })
    elif layout == "capital_fee":
        table = pa.table({
            **{k: pa.array(c[k], pa.int32()) for k in ("vendorid",)},
            "tpep_pickup_datetime": pa.array(c["tpep_pickup_datetime"], pa.timestamp("us", tz="UTC")),
            "tpep_dropoff_datetime": pa.array(c["tpep_dropoff_datetime"], pa.timestamp("us", tz="UTC")),
            "passenger_count": pa.array(c["passenger_count"], pa.int64()),
            "trip_distance": c["trip_distance"],
            "ratecodeid": pa.array(c["ratecodeid"], pa.int64()),
            "store_and_fwd_flag": c["store_and_fwd_flag"],
            **{k: pa.array(c[k], pa.int32()) for k in ("pulocationid", "dolocationid", "payment_type")},
            **{k: c[k] for k in TRIP_COLUMNS[10:18]},
            "Airport_fee": c["airport_fee"],
        })
    elif layout == "reversed_extra":
        names = list(reversed(TRIP_COLUMNS))
        data = {k: c[k] for k in names}
        data["ehail_fee"] = [None] * len(c["vendorid"])
        table = pa.table(data)
        table = table.cast(pa.schema([
            pa.field(f.name, pa.float64() if f.name == "ehail_fee" else f.type) for f in table.schema]))
    elif layout == "no_fee":
        table = pa.table({k: c[k] for k in TRIP_COLUMNS if k != "airport_fee"})
    else:
        raise ValueError(layout)
    pq.write_table(table, path)


class Landing:
    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        os.makedirs(os.path.join(root, "drop_001"), exist_ok=True)

    def put(self, name: str, cols: dict, layout: str, folder: str = "drop_001") -> None:
        path = os.path.join(self.root, folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        write_layout(path, cols, layout)

    def loader(self, lake: Lake) -> Loader:
        listing = list_landing(self.spark, self.root)
        landing_root = qualified_path(self.spark, self.root)
        paths = [
            r["file_path"] for r in listing.where(F.col("file_name").endswith(".parquet")).collect()
        ]
        layouts = read_trip_files(self.spark, paths)
        conformed = conform_layouts(layouts)
        return Loader(lake, conformed, listing, landing_root)


def layer_rows(lake: Lake, table: str) -> list:
    cols = [c for c, _ in LAYERS[table]]
    return sorted(
        (tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in lake.read(table).select(*cols).collect()),
        key=repr,
    )


def assert_equal_to_full_rebuild(spark, landing: Landing, lake: Lake, scratch: str, tag: str) -> None:
    rebuilt = seed_lake(Lake(spark, os.path.join(scratch, f"full_{tag}")))
    landing.loader(rebuilt).full_rebuild()
    for table in LAYERS:
        assert layer_rows(lake, table) == layer_rows(rebuilt, table), table


@pytest.fixture()
def landing(spark, scratch):
    return Landing(spark, os.path.join(scratch, "landing"))


def test_drifting_layouts_conform_to_one_bronze(spark, landing, scratch):
    landing.put("trips_2023-01.parquet", trips(1, 30), "mixed_case")
    landing.put("trips_2023-02.parquet", trips(2, 30, 100), "capital_fee")
    landing.put("trips_2023-03.parquet", trips(3, 30, 200), "reversed_extra")
    landing.put("trips_2023-04.parquet", trips(4, 30, 300), "no_fee")
    landing.put(os.path.join("sub", "trips_2023-05.parquet"), trips(5, 30), "no_fee")
    with open(os.path.join(landing.root, "drop_001", "notes.txt"), "w") as fh:
        fh.write("not a trip file")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    loader = landing.loader(lake)
    loader.full_rebuild()
    bronze = lake.read("bronze")
    counts = {(r[0], r[1]): r[2] for r in bronze.groupBy("dataset_year", "dataset_month").count().collect()}
    assert counts == {(2023, 1): 30, (2023, 2): 30, (2023, 3): 30, (2023, 4): 30}
    # The April layout has no airport fee: typed NULLs; other months keep theirs.
    fees = {r[0]: r[1] for r in bronze.groupBy("dataset_month").agg(F.count("airport_fee")).collect()}
    assert fees[4] == 0 and fees[1] == 30 and fees[2] == 30
    silver, rejects = lake.read("silver").count(), lake.read("rejects").count()
    assert silver + rejects == 120
    # The load's audits add up to its tables.
    assert loader.audits["bronze"].agg(F.sum("rows")).first()[0] == 120
    assert loader.audits["silver"].agg(F.sum("rows")).first()[0] == silver
    assert loader.audits["rejects"].agg(F.sum("rows")).first()[0] == rejects
    # Conforming twice changes nothing.
    again = conform_layouts({"bronze": lake.read("bronze").select(*TRIP_COLUMNS)})
    assert again.schema == lake.read("bronze").select(*TRIP_COLUMNS).schema


def test_invalid_names_stay_out_and_are_logged(spark, landing, scratch):
    landing.put("trips_2023-01.parquet", trips(1, 20), "mixed_case")
    landing.put("trips.parquet", trips(1, 20, 50), "mixed_case")
    landing.put("trips_2023-13.parquet", trips(1, 20, 70), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).full_rebuild()
    assert lake.read("bronze").count() == 20
    ledger = {(r["file_name"], r["status"]) for r in lake.ledger().collect()}
    assert ledger == {("trips_2023-01.parquet", "SUCCESS"), ("trips.parquet", "ERROR"),
                      ("trips_2023-13.parquet", "ERROR")}


def test_empty_landing_fails_before_any_write(spark, landing, scratch):
    # A listing with no Parquet file at all.
    with open(os.path.join(landing.root, "drop_001", "notes.txt"), "w") as fh:
        fh.write("nothing landed yet")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    loader = Loader(lake, None, list_landing(spark, landing.root), qualified_path(spark, landing.root))
    with pytest.raises(StageFailed):
        loader.full_rebuild()
    assert lake.read("bronze").count() == 0
    assert [r["status"] for r in lake.run_log().collect()] == ["ERROR"]


def test_incremental_sequence_equals_full_rebuild(spark, landing, scratch):
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))

    landing.put("trips_2023-01.parquet", trips(1, 25), "mixed_case")
    landing.put("trips_2023-02.parquet", trips(2, 25, 40), "capital_fee")
    assert landing.loader(lake).refresh() == [(2023, 1), (2023, 2)]
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "a")

    # Nothing new: bronze is skipped, the other stages find nothing to rebuild.
    loader = landing.loader(lake)
    assert loader.refresh() == []
    assert [e[1:3] for e in loader.log.events] == [
        ("bronze", "SKIPPED"), ("silver", "START"), ("silver", "SUCCESS"), ("gold", "START"), ("gold", "SUCCESS")]
    assert loader.appended_ledger_rows().count() == 0
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "b")

    # A new month, and a second file for January in another drop folder.
    landing.put("trips_2023-03.parquet", trips(3, 25, 80), "reversed_extra")
    landing.put("trips_2023-01.parquet", trips(1, 10, 500), "no_fee", folder="drop_002")
    assert landing.loader(lake).refresh() == [(2023, 1), (2023, 3)]
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "c")

    # February replaced by a file of invalid trips only: silver and gold for
    # February end up empty, its rejects hold every row.
    before = lake.read("silver").where("dataset_month = 3").count()
    landing.put("trips_2023-02.parquet", trips(2, 15, 900, invalid=True), "capital_fee")
    os.utime(os.path.join(landing.root, "drop_001", "trips_2023-02.parquet"), (2_000_000_000, 2_000_000_000))
    assert landing.loader(lake).refresh() == [(2023, 2)]
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "d")
    assert lake.read("silver").where("dataset_month = 2").count() == 0
    assert lake.read("daily_fact").where("dataset_month = 2").count() == 0
    assert lake.read("rejects").where("dataset_month = 2").count() == 15
    # March was not affected and keeps its rows.
    assert lake.read("silver").where("dataset_month = 3").count() == before


def test_stop_after_bronze_then_rerun(spark, landing, scratch):
    landing.put("trips_2023-01.parquet", trips(1, 25), "mixed_case")
    landing.put("trips_2023-02.parquet", trips(2, 25, 40), "no_fee")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).refresh(stages=("bronze",))
    # No SUCCESS ledger row yet: the files are still pending.
    assert lake.ledger().where("status = 'SUCCESS'").count() == 0
    assert landing.loader(lake).refresh() == [(2023, 1), (2023, 2)]
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "r")


def _scanned_files(df) -> int:
    """Files the Parquet scans of the frame's own executed plan opened."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    total, stack = 0, [plan]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan parquet"):
            metrics = node.metrics()
            if metrics.contains("numFiles"):
                total += metrics.apply("numFiles").value()
        for sub in ("children", "innerChildren"):
            it = getattr(node, sub)().iterator()
            while it.hasNext():
                child = it.next()
                if hasattr(child, "nodeName"):
                    stack.append(child)
        if node.nodeName() in ("AdaptiveSparkPlan",):
            stack.append(node.executedPlan())
    return total


def test_period_refresh_opens_only_that_periods_files(spark, landing):
    from triplake.operators.bronze import rows_of_periods

    for month, layout in ((1, "mixed_case"), (2, "no_fee"), (3, "no_fee")):
        landing.put(f"yellow_tripdata_2023-{month:02d}.parquet", trips(month, 40, seed=month), layout)
    loader = landing.loader(seed_lake(Lake(spark, os.path.join(landing.root, "..", "lake"))))
    rows = rows_of_periods(loader.conformed, [(2023, 3)])
    assert _scanned_files(rows) == 1
    assert rows.count() == 40
    assert _scanned_files(loader.conformed) == 3


def test_reattached_lake_keeps_its_rows_and_refreshes(spark, landing, scratch):
    """A new session catalog attaches to an existing lake folder and loads on."""
    root = os.path.join(scratch, "lake")
    first = seed_lake(Lake(spark, root))
    landing.put("trips_2023-01.parquet", trips(1, 25), "mixed_case")
    landing.put("trips_2023-02.parquet", trips(2, 25, 40), "no_fee")
    landing.loader(first).full_rebuild()

    again = Lake(spark, root, database=first.database + "_again").create()
    for table in LAYERS:
        assert layer_rows(again, table) == layer_rows(first, table), table
    assert again.ledger().count() == first.ledger().count() > 0

    landing.put("trips_2023-03.parquet", trips(3, 20, 80), "reversed_extra")
    assert landing.loader(again).refresh() == [(2023, 3)]
    assert_equal_to_full_rebuild(spark, landing, again, scratch, "reattached")


def test_files_sharing_a_footer_schema_share_one_scan(spark, landing):
    from triplake.sources.raw import footer_layouts

    landing.put("yellow_tripdata_2023-01.parquet", trips(1, 10), "no_fee")
    landing.put("yellow_tripdata_2023-02.parquet", trips(2, 10, 20), "no_fee")
    landing.put("yellow_tripdata_2023-03.parquet", trips(3, 10, 40), "mixed_case")
    landing.put("yellow_tripdata_2023-04.parquet", trips(4, 10, 60), "no_fee", folder="drop_002")
    paths = [os.path.join(landing.root, f, n) for f, n in (
        ("drop_001", "yellow_tripdata_2023-01.parquet"), ("drop_001", "yellow_tripdata_2023-02.parquet"),
        ("drop_001", "yellow_tripdata_2023-03.parquet"), ("drop_002", "yellow_tripdata_2023-04.parquet"))]
    keys = {r["file_path"]: r["layout"] for r in footer_layouts(spark, paths, files_per_task=1).collect()}
    assert None not in keys.values() and len(set(keys.values())) == 2
    layouts = read_trip_files(spark, paths)
    sizes = sorted(len(df.inputFiles()) for df in layouts.values())
    assert sizes == [1, 3]
    assert conform_layouts(layouts).count() == 40


def test_command_line_loads_refreshes_and_reports(spark, landing, scratch, capsys):
    from triplake.cli import main

    lake_root = os.path.join(scratch, "cli-lake")
    database = "cli_" + os.path.basename(scratch).replace("-", "_").lower()
    base = ["--landing", landing.root, "--lake", lake_root, "--database", database]

    assert main(["load", *base, "--full"], spark) == 1  # nothing landed yet: stops before any write
    landing.put("yellow_tripdata_2023-01.parquet", trips(1, 30), "mixed_case")
    landing.put("yellow_tripdata_2023-02.parquet", trips(2, 30, 40), "no_fee")
    assert main(["load", *base, "--stages", "bronze"], spark) == 0
    assert main(["load", *base], spark) == 0
    capsys.readouterr()
    assert main(["load", *base], spark) == 0
    assert capsys.readouterr().out.count("SKIPPED") == 1

    lake = Lake(spark, lake_root, database=database).create()
    rebuilt = seed_lake(Lake(spark, os.path.join(scratch, "cli-full")))
    landing.loader(rebuilt).full_rebuild()
    for table in LAYERS:
        assert layer_rows(lake, table) == layer_rows(rebuilt, table), table

    assert main(["report", "hourly_profile", "--lake", lake_root, "--database", database,
                 "--month-to", "2", "--rows", "5"], spark) == 0
    out = capsys.readouterr().out
    assert "trip_hour" in out and "only showing top 5 rows" in out


def test_corrupt_file_fails_its_load_then_loads_once_repaired(spark, landing, scratch):
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.put("trips_2023-01.parquet", trips(1, 25), "mixed_case")
    assert landing.loader(lake).refresh() == [(2023, 1)]

    # Made up for the test: bytes that are not a Parquet file, under a valid name.
    bad = os.path.join(landing.root, "drop_001", "trips_2023-04.parquet")
    with open(bad, "wb") as f:
        f.write(b"not a parquet file" * 10)
    loader = landing.loader(lake)
    with pytest.raises(StageFailed):
        loader.refresh()
    assert [(e[1], e[2]) for e in loader.log.events] == [("bronze", "START"), ("bronze", "ERROR")]
    latest = lake.ledger().where(F.col("file_path").endswith("trips_2023-04.parquet"))
    assert [r["status"] for r in latest.collect()] == ["ERROR"]
    assert lake.read("bronze").where("dataset_month = 4").count() == 0

    # Repaired: the file is pending as failed and loads on the next run.
    landing.put("trips_2023-04.parquet", trips(4, 20, 70), "no_fee")
    os.utime(bad, (2_000_000_000, 2_000_000_000))
    assert landing.loader(lake).refresh() == [(2023, 4)]
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "repaired")


def test_landed_files_give_the_same_bronze_as_the_trip_tables(spark, data_dir, scratch):
    """Unpack the trip tables into one file per source path and load those files."""
    import pyarrow.compute as pc

    from tests.compare import same_rows
    from triplake import jobs
    from triplake.functions.contract import BRONZE_COLUMNS
    from triplake.operators.bronze import bronze_rows
    from triplake.sources.listing import landed_files

    folder = os.path.join(data_dir, "sf0.001")
    root = os.path.join(scratch, "landing")
    prefix = "/lake/landing/yellow/"
    for name in ("yellow_trips", "yellow_trips_legacy"):
        table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        for source in sorted(set(table.column("source_file").to_pylist())):
            rows = table.filter(pc.equal(table["source_file"], source)).drop_columns(["source_file"])
            path = os.path.join(root, source[len(prefix):])
            os.makedirs(os.path.dirname(path), exist_ok=True)
            pq.write_table(rows, path)

    landing_root = qualified_path(spark, root)
    listing = list_landing(spark, landing_root)
    manifest = landed_files(listing, landing_root)
    paths = [r["file_path"] for r in manifest.select("file_path").collect()]
    got = bronze_rows(conform_layouts(read_trip_files(spark, paths)), manifest)
    want = jobs.bronze_rows(spark, folder)
    ok, msg = same_rows([tuple(r) for r in got.select(*BRONZE_COLUMNS).collect()],
                        [tuple(r) for r in want.select(*BRONZE_COLUMNS).collect()])
    assert ok, msg


@pytest.mark.parametrize("first", [("gold",), ("silver", "gold"), ("bronze",), ("bronze", "silver")])
def test_partial_run_leaves_files_for_the_next_refresh(spark, landing, scratch, first):
    """Whatever stages ran before, a full refresh afterwards fills every layer."""
    landing.put("trips_2023-01.parquet", trips(1, 25), "mixed_case")
    landing.put("trips_2023-02.parquet", trips(2, 25, 40), "no_fee")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    loader = landing.loader(lake)
    if first == ("bronze",):
        loader.full_rebuild(stages=first)
    else:
        loader.refresh(stages=first)
    landing.loader(lake).refresh()
    counts = {t: lake.read(t).count() for t in ("bronze", "silver", "rejects", "daily_fact")}
    assert counts["bronze"] == 50 == counts["silver"] + counts["rejects"] and counts["daily_fact"]
    assert landing.loader(lake).appended_ledger_rows().count() == 0


def test_mixed_tasks_write_few_files_per_partition(spark, landing, scratch):
    for month in (1, 2, 3):
        landing.put(f"trips_2023-{month:02d}.parquet", trips(month, 60, 60 * month), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    loader = landing.loader(lake)
    loader.conformed = loader.conformed.repartition(12)
    loader.full_rebuild(stages=("bronze", "silver"))
    assert len(lake.read("bronze").inputFiles()) == 3
    assert len(lake.read("silver").inputFiles()) == 3 == len(lake.read("rejects").inputFiles())


def test_refresh_reads_only_files_of_pending_periods(spark, landing, scratch, monkeypatch):
    from triplake import cli

    opened = []
    monkeypatch.setattr(cli, "read_trip_files", lambda spark, paths: opened.append(paths) or read_trip_files(spark, paths))
    args = ["load", "--landing", landing.root, "--lake", os.path.join(scratch, "lake"),
            "--database", "pending_" + os.path.basename(scratch).replace("-", "_").lower()]
    landing.put("trips_2023-01.parquet", trips(1, 20), "mixed_case")
    assert cli.main(args, spark) == 0 and len(opened) == 1
    assert cli.main(args, spark) == 0 and len(opened) == 1
    landing.put("trips_2023-02.parquet", trips(2, 20, 40), "no_fee")
    assert cli.main(args, spark) == 0
    assert [os.path.basename(p) for p in opened[1]] == ["trips_2023-02.parquet"]


def stored_files(lake: Lake, table: str, month: int) -> set:
    return {f for f in lake.read(table).inputFiles() if f"dataset_month={month}/" in f}


def test_a_stop_after_bronze_rebuilds_only_the_lagging_periods(spark, landing, scratch):
    landing.put("trips_2023-01.parquet", trips(1, 25), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).refresh()
    landing.put("trips_2023-02.parquet", trips(2, 25, 40), "no_fee")
    landing.loader(lake).full_rebuild(stages=("bronze",))  # leaves no file pending
    before = {t: stored_files(lake, t, 1) for t in ("silver", "rejects", "daily_fact")}
    lake.published["silver"] |= {(2023, 1): (lake.published["silver"][2023, 1][0], 10**6)}  # January is up to date
    lake.published["daily_fact"] |= {(2023, 1): (lake.published["daily_fact"][2023, 1][0], 10**6)}
    landing.loader(lake).refresh()
    assert {t: stored_files(lake, t, 1) for t in before} == before
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "lag")


def test_deleted_files_leave_every_layer(spark, landing, scratch):
    landing.put("trips_2023-01.parquet", trips(1, 25), "mixed_case")
    landing.put("trips_2023-01.parquet", trips(1, 10, 300), "no_fee", folder="drop_002")
    landing.put("trips_2023-02.parquet", trips(2, 25, 40), "no_fee")
    landing.put("trips_2023-03.parquet", trips(3, 25, 80), "no_fee")
    landing.put("trips.parquet", trips(1, 5), "no_fee")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).refresh()
    assert landing.loader(lake).withdraw_deleted() == []
    march = {t: stored_files(lake, t, 3) for t in LAYERS}
    for path in ("drop_002/trips_2023-01.parquet", "drop_001/trips_2023-02.parquet", "drop_001/trips.parquet"):
        os.remove(os.path.join(landing.root, path))
    assert landing.loader(lake).withdraw_deleted() == [(2023, 1), (2023, 2)]
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "less")
    assert all(lake.read(t).where("dataset_month = 2").count() == 0 for t in LAYERS)
    assert {t: stored_files(lake, t, 3) for t in LAYERS} == march
    assert landing.loader(lake).withdraw_deleted() == []  # done once
    # A file that comes back is loaded again.
    landing.put("trips_2023-02.parquet", trips(2, 25, 40), "no_fee")
    assert landing.loader(lake).refresh() == [(2023, 2)]
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "back")


def test_readers_keep_the_old_rows_until_a_write_is_whole(spark, landing, scratch):
    landing.put("trips_2023-01.parquet", trips(1, 25), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).refresh()
    before = {t: layer_rows(lake, t) for t in LAYERS}
    running = lake.read("bronze")
    for table in LAYERS:
        rows = lake.read(table)
        lake.write(of_layer(rows, table))  # stored whole, but the load stops before it is published
        with pytest.raises(Exception, match="stop here"):
            lake.replace([of_layer(rows.where(F.raise_error(F.lit("stop here")).isNull()), table)], [table])
    assert {t: layer_rows(lake, t) for t in LAYERS} == before
    again = Lake(spark, lake.root, database=lake.database + "_again").create()
    assert {t: layer_rows(again, t) for t in LAYERS} == before
    landing.put("trips_2023-02.parquet", trips(2, 25, 40), "no_fee")
    landing.loader(lake).refresh()
    assert running.count() == 25  # a reader that began before still sees its rows
    assert_equal_to_full_rebuild(spark, landing, lake, scratch, "whole")


def test_published_tables_have_their_own_folders_types_and_columns(spark, landing, scratch):
    landing.put("trips_2023-01.parquet", trips(1, 25), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    assert lake.column_profile().where("rows = 0 AND filled_rows = 0").count() == 104
    landing.loader(lake).refresh()
    folders = {t: {f.split("/dataset_year=")[0] for f in lake.read(t).inputFiles()} for t in LAYERS}
    assert len(set.union(*folders.values())) == 6 and all(len(f) == 1 for f in folders.values())
    profile = lake.column_profile().collect()
    assert len(profile) == 104
    for table in LAYERS:
        df = lake.read(table)
        listed = sorted((r for r in profile if r.table_name == table), key=lambda r: r.position)
        assert [(r.column_name, r.data_type) for r in listed] == df.dtypes
        assert [r.position for r in listed] == list(range(1, len(listed) + 1))
        assert all((r.rows, r.filled_rows) == (df.count(), df.where(F.col(r.column_name).isNotNull()).count()) for r in listed[:6])


@pytest.fixture()
def trips_stay(monkeypatch):
    """Fails a test that deals trips out to other tasks; small tables may be dealt."""
    def only_small(method):
        def checked(rows, *args):
            assert "tpep_pickup_datetime" not in rows.columns
            return method(rows, *args)
        return checked

    for name in ("hint", "repartition"):
        monkeypatch.setattr(DataFrame, name, only_small(getattr(DataFrame, name)))


def test_a_refresh_after_a_stop_shuffles_no_trips(spark, landing, scratch, trips_stay):
    landing.put("trips_2023-01.parquet", trips(1, 40), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).refresh(stages=("bronze",))
    landing.loader(lake).refresh()
    assert lake.read("bronze").count() == 40 == lake.read("silver").count() + lake.read("rejects").count()


def test_an_overwrite_of_trips_that_fails_shuffles_none_and_keeps_the_old(spark, landing, scratch, trips_stay):
    landing.put("trips_2023-01.parquet", trips(1, 40), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).full_rebuild(stages=("bronze",))
    before = layer_rows(lake, "bronze")
    fails = F.when(F.col("pulocationid") > 0, F.raise_error(F.lit("made up for the test"))).otherwise(F.lit(True)).cast("boolean")
    with pytest.raises(Exception, match="made up for the test"):
        lake.replace([of_layer(lake.read("bronze").where(fails), "bronze")], ["bronze"], trips=True)
    assert layer_rows(lake, "bronze") == before


def test_withdrawing_files_shuffles_no_trips(spark, landing, scratch, trips_stay):
    for name, number in (("trips_2023-01.parquet", 40), ("more_2023-01.parquet", 30)):
        landing.put(name, trips(1, number), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).full_rebuild()
    later = landing.loader(lake)
    later.manifest = later.manifest.where("file_name NOT LIKE 'more%'")
    assert later.withdraw_deleted() == [(2023, 1)] and lake.read("bronze").count() == 40


def test_a_rebuild_after_a_failed_overwrite_stores_trips_once(spark, landing, scratch, monkeypatch):
    monkeypatch.setattr("triplake.plans.lake.FILE_BYTES", 100_000)
    for name in ("trips_2023-01.parquet", "more_2023-01.parquet"):
        landing.put(name, trips(1, 200), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).full_rebuild(stages=("bronze",))
    fails = F.raise_error(F.lit("made up for the test")).cast("boolean")
    with pytest.raises(Exception, match="made up for the test"):
        lake.replace([of_layer(lake.read("bronze").where(fails), "bronze")], ["bronze"], trips=True)
    landing.loader(lake).full_rebuild(stages=("bronze",))
    assert lake.read("bronze").count() == 400 and len(lake.read("bronze").inputFiles()) == 2


def test_withdrawing_a_file_stores_the_other_trips_once(spark, landing, scratch, monkeypatch):
    monkeypatch.setattr("triplake.plans.lake.FILE_BYTES", 100_000)
    for name in ("trips_2023-01.parquet", "more_2023-01.parquet", "gone_2023-01.parquet"):
        landing.put(name, trips(1, 200), "mixed_case")
    lake = seed_lake(Lake(spark, os.path.join(scratch, "lake")))
    landing.loader(lake).full_rebuild()
    later = landing.loader(lake)
    later.manifest = later.manifest.where("file_name NOT LIKE 'gone%'")
    assert later.withdraw_deleted() == [(2023, 1)] and lake.read("bronze").count() == 400
    assert len(lake.read("bronze").inputFiles()) > 1
