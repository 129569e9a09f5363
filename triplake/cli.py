"""Command-line entry point for loads and reports, meant for ``spark-submit``.

    spark-submit triplake/cli.py load --landing /lake/landing/yellow \
        --lake /lake/tables --database taxi [--stages bronze,silver] [--full | --all-periods]
    spark-submit triplake/cli.py report daily_trend --lake /lake/tables --database taxi \
        [--year 2023 --month-from 1 --month-to 4] [--rows 50]

``load`` lists the landing folder, groups the landed files by footer schema,
and runs the stages in bronze, silver, gold order: an incremental refresh of
the periods with pending files (the default, skipping bronze when none is
pending), a refresh of every landed period (``--all-periods``), or a full
rebuild (``--full``).  It prints the run-log events the run appended and the
row counts of what it wrote.
``report`` prints one of the three reports over the lake's stored facts,
whose period filters prune partitions.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from triplake.functions.contract import SOURCE_FILE, TRIP_CONTRACT, schema_of
from triplake.operators import reports
from triplake.operators.ledger import pending_files
from triplake.plans.lake import Lake
from triplake.plans.load import STAGES, Loader, StageFailed, seed_lake
from triplake.session import prepare
from triplake.sources.listing import landed_files, list_landing, qualified_path
from triplake.sources.raw import conform_layouts, read_trip_files

# Each report and the stored fact it reads.
REPORTS = {
    "daily_trend": (reports.daily_trend, "daily_fact"),
    "payment_mix": (reports.payment_mix, "payment_fact"),
    "hourly_profile": (reports.hourly_profile, "hourly_fact"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="triplake", description="Load taxi-trip files and report on them.")
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="load landed trip files into the lake")
    load.add_argument("--landing", required=True, help="folder holding the drop folders")
    load.add_argument("--lake", required=True, help="root folder of the lake tables")
    load.add_argument("--database", required=True, help="catalog database to publish the tables in")
    load.add_argument("--stages", default=",".join(STAGES), help="comma-separated subset of bronze,silver,gold")
    mode = load.add_mutually_exclusive_group()
    mode.add_argument("--full", action="store_true", help="rebuild every layer from all landed files")
    mode.add_argument("--all-periods", action="store_true",
                      help="rebuild every landed period, pending files or not")

    report = sub.add_parser("report", help="print a report over the lake's facts")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--lake", required=True)
    report.add_argument("--database", required=True)
    report.add_argument("--year", type=int, default=reports.DEFAULT_YEAR)
    report.add_argument("--month-from", type=int, default=reports.DEFAULT_MONTH_FROM)
    report.add_argument("--month-to", type=int, default=reports.DEFAULT_MONTH_TO)
    report.add_argument("--rows", type=int, default=50, help="rows to print")
    return parser


def _stages(text: str) -> tuple[str, ...]:
    chosen = tuple(s.strip() for s in text.split(",") if s.strip())
    unknown = sorted(set(chosen) - set(STAGES))
    if unknown:
        raise SystemExit(f"unknown stages: {', '.join(unknown)}")
    return chosen


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the chosen stages; 0 on success, 1 when a stage failed."""
    root = qualified_path(spark, args.landing)
    listing = list_landing(spark, root)
    lake = seed_lake(Lake(spark, args.lake, database=args.database))
    files = landed_files(listing, root)
    if not (args.full or args.all_periods):
        # A refresh opens only files of the periods that it rebuilds.
        period = ["file_year", "file_month"]
        files = files.join(pending_files(files, lake.ledger()).select(*period).distinct(), period, "left_semi")
    # One path per file to read: metadata, gathered to plan the scans.
    paths = [r["file_path"] for r in files.select("file_path").collect()]
    if paths:
        conformed = conform_layouts(read_trip_files(spark, paths))
    else:
        # Nothing to read: a full rebuild fails before any write, a refresh skips.
        conformed = spark.createDataFrame([], schema_of(TRIP_CONTRACT + ((SOURCE_FILE, "string"),)))
    loader = Loader(lake, conformed, listing, root)
    stages = _stages(args.stages)
    try:
        if args.full:
            loader.full_rebuild(stages=stages)
        else:
            loader.refresh(stages=stages, only_new=not args.all_periods)
    except StageFailed as exc:
        print(f"load stopped: {exc}", file=sys.stderr)
        return 1
    finally:
        loader.log.frame(spark).orderBy("seq").show(truncate=False)
        for layer, counts in loader.audits.items():
            print(f"rows of {layer} in the rebuilt periods:")
            counts.show(counts.count(), truncate=False)
    return 0


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    build, fact = REPORTS[args.name]
    lake = Lake(spark, args.lake, database=args.database).create()
    build(lake.read(fact), args.year, args.month_from, args.month_to).show(args.rows, truncate=False)
    return 0


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = prepare(spark or SparkSession.builder.getOrCreate())
    return load(spark, args) if args.command == "load" else report(spark, args)


if __name__ == "__main__":
    sys.exit(main())
