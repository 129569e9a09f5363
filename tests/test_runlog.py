"""Load-health views on a hand-built run log."""

import datetime as dt

from triplake.operators import runlog

SCHEMA = "stage string, started_at timestamp, finished_at timestamp, status string, message string"
T = dt.datetime(2023, 5, 1, 10, 0, 0)


def test_run_log_views(spark):
    rows = [
        ("bronze", T, T, "START", ""),
        ("bronze", T, T + dt.timedelta(seconds=1, microseconds=500000), "SUCCESS", ""),
        ("silver", T, T + dt.timedelta(seconds=3), "START", ""),
        # Tied finish times: ERROR outranks SUCCESS.
        ("silver", T, T + dt.timedelta(seconds=3), "ERROR", "boom\nline two"),
        ("silver", T, T + dt.timedelta(seconds=3), "SUCCESS", ""),
        ("silver", T, T + dt.timedelta(days=1), "ERROR", "boom\nline two"),
        ("gold", T, T, "SKIPPED", "no pending files"),
    ]
    log = spark.createDataFrame(rows, SCHEMA)
    latest = {r["stage"]: (r["status"], r["message"]) for r in runlog.latest_stage_status(log).collect()}
    assert latest == {"bronze": ("SUCCESS", ""), "silver": ("ERROR", "boom\nline two"),
                      "gold": ("SKIPPED", "no pending files")}
    errors = [(r["stage"], r["errors"], r["first_at"], r["last_at"]) for r in runlog.stage_error_summary(log).collect()]
    assert errors == [("silver", 2, T + dt.timedelta(seconds=3), T + dt.timedelta(days=1))]
    durations = {(r["stage"], r["status"]): (r["events"], r["avg_seconds"], r["max_seconds"])
                 for r in runlog.stage_durations(log).collect()}
    assert durations[("bronze", "SUCCESS")] == (1, 1.5, 1.5)
    assert durations[("silver", "ERROR")] == (2, (3 + 86400) / 2, 86400.0)
    by_day = {(r["event_date"].day, r["stage"], r["status"]): r["events"]
              for r in runlog.stage_outcomes_by_day(log).collect()}
    assert by_day[(1, "silver", "ERROR")] == 1 and by_day[(2, "silver", "ERROR")] == 1
