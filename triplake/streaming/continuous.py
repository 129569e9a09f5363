"""The whole load as one stream: listing rows and trip rows in, all six layers out.

A trip row belongs to the listed file whose path it carries, and either may arrive
first.  Both inputs are one stream, so each micro-batch has its share of both, and one
checkpoint says what has been read.  Trips whose file is not listed yet are parked;
the batch that first lists a file takes its parked trips along.  So every row enters
bronze exactly once, whatever the order of arrival.

A batch adds its own files to bronze, silver and rejects and its own sums to the stored
shares of the facts; no earlier trip is read again.  All tables are published together
at the end.  A batch that is run again after a stop first takes back what it had
published, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.contract import OUTCOME, SOURCE_FILE, TRIP_COLUMNS, VALID_OUTCOME
from triplake.functions.periods import has_valid_period, valid_name_period
from triplake.operators import cleanse, facts
from triplake.operators.bronze import to_bronze
from triplake.operators.joins import bounded_broadcast
from triplake.plans.lake import LAYER, LISTED_TABLE, PARKED_TABLE, PERIOD, SHARES_TABLE, Lake, of_layer, period_filter
from triplake.sources.listing import is_landed, landed_files, valid_files

LISTING_COLUMNS = ("file_path", "file_name", "file_size", "file_mod_time")


def arrivals(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Conformed trips (with ``source_file``) and listing rows as one stream."""
    trip = F.struct(*TRIP_COLUMNS, SOURCE_FILE)
    file = F.struct(*LISTING_COLUMNS)
    nothing = {"trip": F.lit(None).cast(trips.select(trip.alias("t")).schema["t"].dataType),
               "file": F.lit(None).cast(listing.select(file.alias("f")).schema["f"].dataType)}
    return trips.select(trip.alias("trip"), nothing["file"].alias("file")).unionByName(
        listing.select(nothing["trip"].alias("trip"), file.alias("file")))


class ContinuousLoad:
    """Keeps one lake current; its checkpoint lies in the lake, as both belong together."""

    def __init__(self, lake: Lake, landing_root: str):
        self.lake, self.landing_root = lake, landing_root
        self.checkpoint = f"{lake.root}/_checkpoints/continuous"

    def run(self, stream: DataFrame) -> None:
        """Process everything that has arrived, then stop; the next run goes on from there."""
        query = (
            stream.writeStream.foreachBatch(self.add_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def add_batch(self, batch: DataFrame, number: int) -> None:
        """Add one micro-batch of ``arrivals`` to the lake."""
        lake, label = self.lake, f"batch-{number}"
        lake.take_back(label)
        files = valid_files(landed_files(batch.where("file IS NOT NULL").select("file.*"), self.landing_root))
        files = files.select("file_path", *PERIOD).distinct().join(lake.read(LISTED_TABLE), ["file_path", *PERIOD], "left_anti")
        changes = {LISTED_TABLE: lake.write(of_layer(files, LISTED_TABLE), label)}
        new_files = lake.rows_of(LISTED_TABLE, changes[LISTED_TABLE])
        known = lake.read(LISTED_TABLE).unionByName(new_files)

        path = F.col(SOURCE_FILE)
        named = batch.where("trip IS NOT NULL").select("trip.*").withColumns(
            {"file_path": path, "file_name": F.substring_index(path, "/", -1)})
        # Rows of files that no listing could ever make valid are not kept.
        trips = named.where(is_landed(self.landing_root) & has_valid_period("file_name")).select(
            *TRIP_COLUMNS, SOURCE_FILE, *[part.alias(name) for name, part in zip(PERIOD, valid_name_period("file_name"))])

        def paths(files: DataFrame) -> DataFrame:
            return files.select(F.col("file_path").alias(SOURCE_FILE))

        months = [(r[0], r[1]) for r in new_files.select(*PERIOD).distinct().collect()]
        released = lake.read(PARKED_TABLE).where(period_filter(months)).join(bounded_broadcast(paths(new_files)), SOURCE_FILE, "left_semi")
        # One read of the batch deals its trips to bronze and to the parked ones; only the latter keep their path.
        listed = paths(known).distinct().withColumn("is_listed", F.lit(True))
        arrived = trips.join(bounded_broadcast(listed), SOURCE_FILE, "left").withColumn(
            SOURCE_FILE, F.when(F.col("is_listed").isNull(), path)).drop("is_listed")
        dealt = to_bronze(arrived.unionByName(released.withColumn(SOURCE_FILE, F.lit(None).cast("string"))), keep_source=True)
        waits = F.when(path.isNull(), F.lit("bronze")).otherwise(F.lit(PARKED_TABLE)).alias(LAYER)
        changes["bronze"] = changes[PARKED_TABLE] = lake.write_trips(dealt.select("*", waits), label)

        layer = F.when(F.col(OUTCOME) == VALID_OUTCOME, F.lit("silver")).otherwise(F.lit("rejects")).alias(LAYER)
        split = cleanse.split(lake.rows_of("bronze", changes["bronze"])).select("*", layer).drop(OUTCOME)
        changes["silver"] = changes["rejects"] = lake.write_trips(split, label)
        cube = facts.gold_cube(facts.trip_metrics(lake.rows_of("silver", changes["silver"])))
        shares = cube.withColumn(SOURCE_FILE, F.lit(None).cast("string"))
        changes[SHARES_TABLE] = lake.write(of_layer(shares, SHARES_TABLE), label)

        stored = {table: lake.stored_periods(load).get(table, set()) for table, load in changes.items()}
        published = {t: {p: (*lake.loads(t, p), changes[t]) for p in periods} for t, periods in stored.items()}
        touched = stored[SHARES_TABLE]
        if touched:
            whole = lake.read(SHARES_TABLE).where(period_filter(touched)).unionByName(lake.rows_of(SHARES_TABLE, changes[SHARES_TABLE]))
            for table, frame in facts.facts_from_cube(whole).items():
                load = lake.write(of_layer(frame, table), label)
                published[table] = {p: (load,) for p in touched}
        lake.publish(published, label)
