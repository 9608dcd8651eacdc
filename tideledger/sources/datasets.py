"""Schemas and readers for the stored input datasets.

A dataset called ``name`` is the Parquet file or directory at ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideledger.operators.joins import estimated_bytes

# Spark creates at most one scan task per this many compressed bytes, regardless of per-row cost.
_BYTES_PER_SCAN_TASK = 4 * 2**20
# Parsing this many compressed bytes of JSON already outweighs the task launch overhead.
_BYTES_PER_PARSE_TASK = 128 * 2**10

TRIP_COLUMNS = (
    "partitionpath string, uuid string, ts bigint, rider string, driver string, "
    "begin_lat double, begin_lon double, end_lat double, end_lon double, fare double"
)


@dataclass(frozen=True)
class Dataset:
    """A Parquet input dataset. For streamed datasets, ``arrival`` names the arrival order column."""

    name: str
    columns: str
    holds_json: bool = False
    arrival: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.columns).parquet(self.path(data_dir))

    def read_for_parsing(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like :meth:`read`, but repartition if needed to parallelize parsing across cores."""
        return spread(self.read(spark, data_dir))


def spread(
    df: DataFrame, size_bytes: int | None = None, scan_tasks: int | None = None
) -> DataFrame:
    """Repartition ``df`` if its scan has so few tasks that most cores would be idle."""
    size_bytes = estimated_bytes(df) if size_bytes is None else size_bytes
    scan_tasks = scan_tasks or size_bytes // _BYTES_PER_SCAN_TASK + 1
    parse_tasks = estimate_parse_tasks(df.sparkSession, size_bytes)
    return df if 2 * scan_tasks > parse_tasks else df.repartition(parse_tasks)


def estimate_parse_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count for parsing ``size_bytes`` of input, capped at the default parallelism."""
    return min(
        size_bytes // _BYTES_PER_PARSE_TASK + 1, spark.sparkContext.defaultParallelism
    )


# Raw messages from the Kafka topic, unordered. Rows with the same partition and offset are duplicates.
MESSAGES = Dataset(
    "messages",
    "msg_offset bigint, msg_partition int, topic string, msg_timestamp timestamp, "
    "msg_key binary, msg_value binary",
    holds_json=True,
    arrival="msg_timestamp",
)

# Hardware snapshot from before the topic's first message; one row per host.
DEVICES = Dataset(
    "devices",
    "host_id string, unix_time bigint, board_version string, computer_name string, "
    "cpu_brand string, cpu_logical_cores string, cpu_microcode string, hardware_serial string",
)

# Packages reported by hosts before the topic's first message. May contain duplicates.
PACKAGE_HISTORY = Dataset(
    "package_history",
    "host_id string, unix_time bigint, pkg_name string, pkg_version string, pkg_arch string, "
    "pkg_section string, pkg_size string",
)

# Base data for the trip table: one row per partition path and uuid, with its commit time.
TRIPS = Dataset("trips", f"{TRIP_COLUMNS}, commit_time string")

# Change log for the base data. ``op`` is U or D, and rows with the same ``change_id`` are duplicates.
TRIP_LOG = Dataset(
    "trip_log",
    f"change_id bigint, commit_time string, op string, {TRIP_COLUMNS}",
    arrival="change_id",
)

# One unvalidated batch of trips. ``update_id`` is unique and defines the arrival order.
TRIP_UPDATES = Dataset("trip_updates", f"update_id bigint, {TRIP_COLUMNS}")

# Raw JSON trips, in batches identified by commit instant. ``line_id`` is unique.
TRIP_FEED = Dataset(
    "trip_feed", "line_id bigint, batch_time string, json_text string", holds_json=True
)

# Requests to delete a trip, a rider or a host.
DELETE_REQUESTS = Dataset(
    "delete_requests",
    "request_id bigint, subject_kind string, subject_id string, partitionpath string, "
    "requested_at timestamp",
)
