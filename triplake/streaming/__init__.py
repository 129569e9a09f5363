"""Structured Streaming versions of the bronze load, silver split, facts and monitors."""

from triplake.streaming.continuous import ContinuousLoad, arrivals
from triplake.streaming.ingest import (
    StreamSource,
    append_to_sink,
    bronze_stream,
    conformed_trip_stream,
    daily_fact_stream,
    hourly_fact_stream,
    ingest_bronze,
    latest_snapshot,
    maintain_snapshot,
    pending_file_stream,
    read_partitioned,
    read_split,
    reject_monitor_stream,
    silver_stream,
    split_silver,
)

__all__ = [
    "ContinuousLoad",
    "arrivals",
    "StreamSource",
    "append_to_sink",
    "bronze_stream",
    "conformed_trip_stream",
    "daily_fact_stream",
    "hourly_fact_stream",
    "ingest_bronze",
    "latest_snapshot",
    "maintain_snapshot",
    "pending_file_stream",
    "read_partitioned",
    "read_split",
    "reject_monitor_stream",
    "silver_stream",
    "split_silver",
]
