"""Streaming jobs that maintain live summaries of the message stream.

These jobs never drop late reports and do not depend on micro-batch boundaries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, sha2, timestamp_seconds

from tideledger.functions.times import HOUR_SECONDS, floor_to
from tideledger.operators import messages as ops
from tideledger.operators.joins import lookup_join
from tideledger.operators.messages import HOST_CLOCK_ORDER, MESSAGE_ID
from tideledger.streaming.job import (
    CLOCK_DAY,
    StatefulJob,
    StreamJob,
    deduplicate_stream,
    get_latest_per_key,
    read_report_day_partitions,
    stream_table_spec,
    with_clock_day,
)
from tideledger.streaming.once import OffsetDeduplicator
from tideledger.tables import BatchId
from tideledger.tables.totals import increment_totals
from tideledger.workspace import cached

logger = logging.getLogger(__name__)


class RouteMetrics(StreamJob):
    """Records row counts, byte counts and arrival times per batch and route, including duplicates."""

    def __init__(
        self, spark: SparkSession, output: str, retain_commits: int | None = None
    ) -> None:
        super().__init__(spark, output, retain_commits)
        self.metrics = self.table(
            "route_metrics",
            stream_table_spec(["stream_id", "batch_id", "route"]),
            "stream_id string, batch_id bigint, route string, row_count bigint, byte_count bigint, "
            "first_arrival timestamp, last_arrival timestamp",
        )

    def write(self, df: DataFrame, batch: BatchId) -> None:
        per_route = (
            ops.with_route(df)
            .groupBy("route")
            .agg(
                count("*").alias("row_count"),
                F.sum(ops.byte_count()).alias("byte_count"),
                F.min("msg_timestamp").alias("first_arrival"),
                F.max("msg_timestamp").alias("last_arrival"),
            )
            .withColumns(
                {"stream_id": lit(batch.stream), "batch_id": lit(batch.number)}
            )
        )
        with cached(per_route.coalesce(1)) as metrics:
            self.metrics.commit(metrics, batch=batch)
            logger.info(
                "Batch %d: %s",
                batch.number,
                dict(metrics.select("route", "row_count").collect()),
            )


class LatestReports(StatefulJob):
    """Keeps the latest report per host and query in state, and commits the keys present in each batch."""

    def __init__(
        self, spark: SparkSession, output: str, retain_commits: int | None = None
    ) -> None:
        super().__init__(spark, output, retain_commits)
        self.latest = self.table(
            "latest_reports",
            stream_table_spec(["host_id", "query_name"]),
            "host_id string, query_name string, unix_time bigint, msg_partition int, "
            "msg_offset bigint, msg_timestamp timestamp, payload_rows int",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        keys = self.latest.spec.key
        reports = ops.reports(stream).select(
            *keys,
            *HOST_CLOCK_ORDER,
            "msg_timestamp",
            ops.row_count().alias("payload_rows"),
        )
        return get_latest_per_key(reports, keys, HOST_CLOCK_ORDER)

    def write(self, df: DataFrame, batch: BatchId) -> None:
        self.latest.commit(df, batch=batch)


class ResendFilter(StatefulJob):
    """Deduplicates reports by content hash and appends the first occurrence of each.

    A duplicate may arrive at any offset and at any time, so state is never evicted.
    """

    def __init__(
        self, spark: SparkSession, output: str, retain_commits: int | None = None
    ) -> None:
        super().__init__(spark, output, retain_commits)
        self.first_copies = self.table(
            "first_copies",
            stream_table_spec(["value_sha256"], partition_by=CLOCK_DAY),
            "value_sha256 string, query_name string, host_id string, unix_time bigint, "
            f"msg_partition int, msg_offset bigint, {CLOCK_DAY} string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        dedup_keys = ["value_sha256", "query_name", "host_id", "unix_time"]
        reports = ops.reports(stream).withColumn("value_sha256", sha2("msg_value", 256))
        return deduplicate_stream(reports.select(*dedup_keys, *MESSAGE_ID), dedup_keys)

    def write(self, df: DataFrame, batch: BatchId) -> None:
        self.first_copies.commit(with_clock_day(df), batch=batch)


class HourlyCounts(OffsetDeduplicator):
    """Counts reports, distinct hosts and payload rows per query and hourly event-time window.

    Stored totals are updated incrementally. A host is counted only the first time it appears in a window.
    """

    def __init__(
        self, spark: SparkSession, output: str, retain_commits: int | None = None
    ) -> None:
        super().__init__(spark, output, retain_commits)
        self.windows = self.table(
            "hourly_counts",
            stream_table_spec(["window_start", "query_name"]),
            "window_start timestamp, query_name string, report_count bigint, host_count bigint, "
            "payload_rows bigint",
        )
        self.hosts = self.table(
            "hourly_hosts",
            stream_table_spec(
                ["host_id", "unix_time", "query_name"], partition_by=CLOCK_DAY
            ),
            f"host_id string, unix_time bigint, query_name string, {CLOCK_DAY} string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        hour = floor_to("unix_time", HOUR_SECONDS)
        payload_rows = ops.row_count().alias("payload_rows")
        return ops.reports(stream).select(
            *MESSAGE_ID, "host_id", "query_name", hour.alias("unix_time"), payload_rows
        )

    def write_new(self, df: DataFrame, batch: BatchId) -> None:
        keys = self.hosts.spec.record_key
        per_host = df.groupBy(*keys).agg(
            count("*").alias("reports"), F.sum("payload_rows").alias("rows")
        )
        known_hosts = read_report_day_partitions(self.hosts, df).select(
            *keys, lit(True).alias("is_known")
        )
        with cached(lookup_join(per_host, known_hosts, keys, "left")) as host_counts:
            increments = host_counts.groupBy(
                timestamp_seconds("unix_time").alias("window_start"), "query_name"
            ).agg(
                F.sum("reports").alias("report_count"),
                count_if(isnull("is_known")).alias("host_count"),
                F.sum("rows").alias("payload_rows"),
            )
            self.windows.commit(increment_totals(self.windows, increments), batch=batch)
            self.hosts.commit(
                with_clock_day(host_counts.filter("is_known IS NULL").select(*keys)),
                batch=batch,
            )
