"""Reference SQL for the jobs, written for DuckDB over the input tables.

Each ``<job>.sql`` file states in plain SQL what the job of the same name
returns, with the input tables registered as views under their own names.
Files whose first line is ``-- layers`` build on the shared expressions in
``layers.sql`` (manifest, conformed trips, bronze, silver, rejects, metrics
and the three facts).  Tests run both engines and compare the results.
"""

from __future__ import annotations

from importlib import resources

LAYERS_MARK = "-- layers"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def layers() -> str:
    return _read("layers.sql")


def statement(name: str) -> str:
    """The complete SQL statement for one job."""
    body = _read(f"{name}.sql")
    if not body.lstrip().startswith(LAYERS_MARK):
        return body
    rest = body.split("\n", 1)[1].lstrip()
    if rest[:5].upper() == "WITH ":
        # The job's own expressions continue the shared list.
        return "WITH " + layers().strip() + ",\n" + rest[5:]
    return "WITH " + layers().strip() + "\n" + rest


def reference_sql() -> dict[str, str]:
    """Every job's SQL, keyed by job name."""
    names = sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "layers.sql"
    )
    return {name: statement(name) for name in names}
