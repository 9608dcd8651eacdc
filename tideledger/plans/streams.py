"""Backfill the stateful streaming jobs from stored data, with a stop and restart, and return their results."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count

from tideledger.operators.history import is_live
from tideledger.operators.keyed import METADATA_COLUMNS
from tideledger.operators.messages import MESSAGE_ID
from tideledger.sources.datasets import MESSAGES, TRIP_LOG, TRIPS
from tideledger.sources.replay import replay
from tideledger.streaming.job import CLOCK_DAY, StreamJob
from tideledger.streaming.monitors import (
    HourlyCounts,
    LatestReports,
    ResendFilter,
    RouteMetrics,
)
from tideledger.streaming.replica import TripReplica
from tideledger.streaming.timelines import (
    HardwareChanges,
    HardwareOsPairs,
    HostSessions,
)
from tideledger.workspace import make_scratch_path

Job = TypeVar("Job", bound=StreamJob)


def stream_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-batch metrics into row counts, byte counts and arrival time ranges per route."""
    batch_metrics_df = _run_backfill(RouteMetrics, spark, data_dir).metrics.snapshot()
    return batch_metrics_df.groupBy("route").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("byte_count").alias("byte_count"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def stream_latest_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report per host and query; late arrivals never overwrite newer reports."""
    return (
        _run_backfill(LatestReports, spark, data_dir)
        .latest.snapshot()
        .drop(*METADATA_COLUMNS)
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, dropping redelivered and re-sent copies."""
    deduplicated_df = _run_backfill(
        ResendFilter, spark, data_dir
    ).first_copies.stored_versions()
    return deduplicated_df.drop(*METADATA_COLUMNS, CLOCK_DAY)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports, hosts and payload rows per query and hourly event-time window, using the host clock."""
    return (
        _run_backfill(HourlyCounts, spark, data_dir)
        .windows.snapshot()
        .drop(*METADATA_COLUMNS)
    )


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's activity sessions, including those still open."""
    sessions_df = _run_backfill(HostSessions, spark, data_dir).sessions.snapshot()
    return sessions_df.select(
        "host_id",
        "session_start",
        "session_end",
        "report_count",
        bit_count("queries").alias("query_count"),
    )


def stream_hardware_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change event for each hardware field that differs from the host's previous system report."""
    changes_df = _run_backfill(HardwareChanges, spark, data_dir).changes.snapshot()
    return changes_df.select(
        *MESSAGE_ID, "field", "host_id", "unix_time", "old_value", "new_value"
    )


def stream_join_hardware_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each system report to the same host's latest OS report within the preceding minute."""
    return (
        _run_backfill(HardwareOsPairs, spark, data_dir)
        .pairs.snapshot()
        .drop(*METADATA_COLUMNS, CLOCK_DAY)
    )


def stream_apply_trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a replica from the stored trips, apply the change log, and return the latest version per key."""
    job = TripReplica(spark, make_scratch_path(spark, "trip-replica"))
    job.replica.load(TRIPS.read(spark, data_dir))
    with replay(spark, TRIP_LOG, data_dir) as source:
        job.backfill(source)
    return job.replica.incremental(begin=None).select(
        "partitionpath",
        "uuid",
        "commit_time",
        "change_id",
        "ts",
        "rider",
        "driver",
        "fare",
        (~is_live()).alias("deleted"),
    )


def _run_backfill(job_type: type[Job], spark: SparkSession, data_dir: str) -> Job:
    job = job_type(spark, make_scratch_path(spark, job_type.__name__))
    with replay(spark, MESSAGES, data_dir) as source:
        job.backfill(source)
    return job
