"""New-file detection against the ingestion ledger, on a hand-built listing."""

import datetime as dt

import pytest

from triplake.operators import ledger as L
from triplake.sources.listing import invalid_file_names, landed_files

ROOT = "/lake/landing/yellow/"
T0 = dt.datetime(2023, 3, 1, 12, 0, 0)
LISTING_SCHEMA = "file_path string, file_name string, file_size bigint, file_mod_time timestamp"
LEDGER_SCHEMA = ("file_name string, file_path string, file_mod_time timestamp, file_size bigint, status string, "
                 "processed_at timestamp")


def p(folder, name):
    return f"{ROOT}{folder}/{name}"


@pytest.fixture(scope="module")
def frames(spark):
    listing = spark.createDataFrame([
        (p("drop_1", "t_2023-01.parquet"), "t_2023-01.parquet", 100, T0),      # new
        (p("drop_1", "t_2023-02.parquet"), "t_2023-02.parquet", 200, T0),      # loaded, unchanged
        (p("drop_1", "t_2023-03.parquet"), "t_2023-03.parquet", 300, T0),      # last attempt failed
        (p("drop_1", "t_2023-04.parquet"), "t_2023-04.parquet", 444, T0),      # replaced since load
        (p("drop_1", "t_2023-05.parquet"), "t_2023-05.parquet", 500, T0),      # tie: SUCCESS wins
        (p("drop_2", "t_2023-01.parquet"), "t_2023-01.parquet", 100, T0),      # same name, other drop
        (p("drop_1", "archive/t_2022-09.parquet"), "t_2022-09.parquet", 9, T0),  # sub-folder
        (p("drop_1", "_SUCCESS"), "_SUCCESS", 0, T0),
        (p("drop_1", "manifest.txt"), "manifest.txt", 10, T0),
        (p("drop_1", "t_final.parquet"), "t_final.parquet", 10, T0),            # no period
        (p("drop_1", "t_2023-13.parquet"), "t_2023-13.parquet", 10, T0),        # bad month
        (p("drop_1", "t_2023-06.PARQUET"), "t_2023-06.PARQUET", 10, T0),        # suffix case
        (p("other_1", "t_2023-07.parquet"), "t_2023-07.parquet", 10, T0),       # not a drop folder
    ], LISTING_SCHEMA)
    ledger = spark.createDataFrame([
        ("t_2023-02.parquet", p("drop_1", "t_2023-02.parquet"), T0, 200, "SUCCESS", T0 + dt.timedelta(days=1)),
        ("t_2023-02.parquet", p("drop_1", "t_2023-02.parquet"), T0, 200, "SUCCESS", T0 + dt.timedelta(days=1)),
        ("t_2023-03.parquet", p("drop_1", "t_2023-03.parquet"), T0, 300, "SUCCESS", T0 + dt.timedelta(days=1)),
        ("t_2023-03.parquet", p("drop_1", "t_2023-03.parquet"), T0, 300, "ERROR", T0 + dt.timedelta(days=2)),
        ("t_2023-04.parquet", p("drop_1", "t_2023-04.parquet"), T0 - dt.timedelta(days=9), 400, "SUCCESS", T0),
        ("t_2023-05.parquet", p("drop_1", "t_2023-05.parquet"), T0, 500, "ERROR", T0 + dt.timedelta(days=1)),
        ("t_2023-05.parquet", p("drop_1", "t_2023-05.parquet"), T0, 500, "SUCCESS", T0 + dt.timedelta(days=1)),
        ("t_2022-01.parquet", p("drop_0", "t_2022-01.parquet"), T0, 1, "SUCCESS", T0),   # no longer listed
        ("t_2022-01.parquet", p("drop_0", "t_2022-01.parquet"), T0, 1, "SUCCESS", T0 + dt.timedelta(hours=1)),
    ], LEDGER_SCHEMA)
    return listing, ledger, landed_files(listing, ROOT)


def test_manifest_keeps_only_landed_parquet(frames):
    _, _, manifest = frames
    names = sorted((r["file_path"].split("/")[-2], r["file_name"], r["file_year"], r["file_month"])
                   for r in manifest.collect())
    assert names == [
        ("drop_1", "t_2023-01.parquet", 2023, 1), ("drop_1", "t_2023-02.parquet", 2023, 2),
        ("drop_1", "t_2023-03.parquet", 2023, 3), ("drop_1", "t_2023-04.parquet", 2023, 4),
        ("drop_1", "t_2023-05.parquet", 2023, 5), ("drop_1", "t_2023-13.parquet", 2023, 13),
        ("drop_1", "t_final.parquet", None, None), ("drop_2", "t_2023-01.parquet", 2023, 1),
    ]


def test_invalid_names(frames):
    _, _, manifest = frames
    out = sorted((r["file_name"], r["problem"]) for r in invalid_file_names(manifest).collect())
    assert out == [("t_2023-13.parquet", "bad_month"), ("t_final.parquet", "no_period")]


def test_pending_reasons(frames):
    _, ledger, manifest = frames
    out = sorted((r["file_path"].split("/")[-2] + "/" + r["file_name"], r["reason"])
                 for r in L.pending_files(manifest, ledger).collect())
    assert out == [
        ("drop_1/t_2023-01.parquet", "new"), ("drop_1/t_2023-03.parquet", "failed"),
        ("drop_1/t_2023-04.parquet", "changed"), ("drop_1/t_2023-13.parquet", "new"),
        ("drop_1/t_final.parquet", "new"), ("drop_2/t_2023-01.parquet", "new"),
    ]


def test_unseen_names_ignore_status(frames):
    _, ledger, manifest = frames
    out = sorted(r["file_path"] for r in L.unseen_file_names(manifest, ledger).collect())
    assert out == sorted([p("drop_1", "t_2023-01.parquet"), p("drop_2", "t_2023-01.parquet"),
                          p("drop_1", "t_2023-13.parquet"), p("drop_1", "t_final.parquet")])


def test_replaced_and_orphans(frames):
    listing, ledger, manifest = frames
    replaced = [(r["file_path"], r["listed_size"], r["loaded_size"]) for r in L.replaced_files(manifest, ledger).collect()]
    assert replaced == [(p("drop_1", "t_2023-04.parquet"), 444, 400)]
    orphans = [(r["file_path"], r["last_success_at"]) for r in L.orphan_ledger_entries(ledger, listing).collect()]
    assert orphans == [(p("drop_0", "t_2022-01.parquet"), T0 + dt.timedelta(hours=1))]


def test_file_status_and_seen_names(frames):
    listing, ledger, _ = frames
    status = {r["file_path"].split("/")[-1]: (r["attempts"], r["successes"], r["errors"], r["latest_status"],
                                              r["listed"])
              for r in L.ledger_file_status(ledger, listing).collect()}
    assert status["t_2023-02.parquet"] == (2, 2, 0, "SUCCESS", True)
    assert status["t_2023-03.parquet"] == (2, 1, 1, "ERROR", True)
    assert status["t_2023-05.parquet"] == (2, 1, 1, "SUCCESS", True)
    assert status["t_2022-01.parquet"] == (2, 2, 0, "SUCCESS", False)
    seen = {r["file_name"]: r["attempts"] for r in L.ledger_seen_files(ledger).collect()}
    assert seen == {"t_2023-02.parquet": 2, "t_2023-03.parquet": 2, "t_2023-04.parquet": 1,
                    "t_2023-05.parquet": 2, "t_2022-01.parquet": 2}


def test_ledger_entries_follow_latest_rows(frames, spark):
    _, ledger, manifest = frames
    pending = L.pending_files(manifest, ledger)
    # An earlier row stamped in the far future (clock skew): the new row must still be later.
    future = dt.datetime(2100, 1, 1)
    skewed = ledger.unionByName(spark.createDataFrame(
        [("t_2023-03.parquet", p("drop_1", "t_2023-03.parquet"), T0, 300, "ERROR", future)], LEDGER_SCHEMA))
    rows = {r["file_name"] + r["file_path"][-20:]: r for r in L.ledger_entries(pending, skewed).collect()}
    statuses = sorted((r["file_name"], r["status"]) for r in rows.values())
    assert statuses == [("t_2023-01.parquet", "SUCCESS"), ("t_2023-01.parquet", "SUCCESS"),
                        ("t_2023-03.parquet", "SUCCESS"), ("t_2023-04.parquet", "SUCCESS"),
                        ("t_2023-13.parquet", "ERROR"), ("t_final.parquet", "ERROR")]
    march = [r for r in rows.values() if r["file_name"] == "t_2023-03.parquet"][0]
    assert march["processed_at"] > future


def _pending_by_hand(listed, ledger_rows):
    out = {}
    for path, size, mod in listed:
        rows = [r for r in ledger_rows if r[1] == path]
        if not rows:
            out[path] = "new"
            continue
        latest_at = max(r[5] for r in rows)
        latest = [r for r in rows if r[5] == latest_at]
        wins = [r for r in latest if r[4] == "SUCCESS"] or latest
        row = wins[0]
        if row[4] != "SUCCESS":
            out[path] = "failed"
        elif (row[3], row[2]) != (size, mod):
            out[path] = "changed"
    return out


def test_pending_files_match_the_rule_on_generated_ledgers(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    paths = [p(f"drop_{i % 2}", f"t_2023-0{i + 1}.parquet") for i in range(5)] + [p("drop_9", "t_2023-09.parquet")]
    times = [T0, T0 + dt.timedelta(hours=1)]
    processed = [T0 + dt.timedelta(days=d) for d in range(3)]
    ledger_row = st.tuples(st.sampled_from(paths), st.sampled_from(times), st.sampled_from([1, 2]),
                           st.sampled_from(["SUCCESS", "ERROR"]), st.sampled_from(processed))

    @settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
    @given(sizes=st.lists(st.sampled_from([1, 2]), min_size=5, max_size=5),
           mods=st.lists(st.sampled_from(times), min_size=5, max_size=5),
           raw=st.lists(ledger_row, max_size=14))
    def check(sizes, mods, raw):
        listed = [(paths[i], sizes[i], mods[i]) for i in range(5)]  # the drop_9 file is not listed
        rows = [(path.split("/")[-1], path, mod, size, status, at) for path, mod, size, status, at in raw]
        # Tied latest SUCCESS rows that disagree leave the rule open; keep such ledgers out.
        for path in paths:
            mine = [r for r in rows if r[1] == path]
            if mine:
                top = max(r[5] for r in mine)
                if len({(r[2], r[3]) for r in mine if r[5] == top and r[4] == "SUCCESS"}) > 1:
                    return
        listing = spark.createDataFrame(
            [(path, path.split("/")[-1], size, mod) for path, size, mod in listed], LISTING_SCHEMA)
        ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
        got = {r["file_path"]: r["reason"] for r in L.pending_files(landed_files(listing, ROOT), ledger).collect()}
        assert got == _pending_by_hand(listed, rows)

    check()
