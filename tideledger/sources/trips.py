"""Load the trip datasets as a version history, a keyed table or an incoming batch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tideledger.operators.history import History
from tideledger.operators.keyed import COMMIT_TIME, OP, UPSERT, split_keyless
from tideledger.sources.datasets import DELETE_REQUESTS, TRIP_LOG, TRIP_UPDATES, TRIPS
from tideledger.tables import MERGE_ON_READ, KeyedTable, TableSpec
from tideledger.workspace import make_scratch_path

TRIP_SPEC = TableSpec(record_key="uuid", precombine="ts", partition_by="partitionpath")
TRIP_KEY = tuple(TRIP_SPEC.key)
COORDINATES = ("begin_lat", "begin_lon", "end_lat", "end_lon")
TRIP_VALUES = ("ts", "rider", "driver", *COORDINATES, "fare")

# Ordering columns for rows with the same key, within a change log commit and within the incoming batch.
LOG_ORDER = ("ts", "change_id")
BATCH_ORDER = ("ts", "update_id")

_TRIP = ("partitionpath", "uuid", *TRIP_VALUES)
_STORED_ROWS = (*_TRIP, f"commit_time AS {COMMIT_TIME}", f"'{UPSERT}' AS {OP}")
_CHANGE_LOG_COLUMNS = (
    *_TRIP,
    f"commit_time AS {COMMIT_TIME}",
    f"op AS {OP}",
    "change_id",
)


def trip_history(spark: SparkSession, data_dir: str) -> History:
    """Return every version of every trip by combining the base data with the change log."""
    base_df = TRIPS.read(spark, data_dir).selectExpr(*_STORED_ROWS)
    log_df = TRIP_LOG.read(spark, data_dir).selectExpr(*_CHANGE_LOG_COLUMNS)
    return History(
        base_df.unionByName(log_df, allowMissingColumns=True), TRIP_KEY, LOG_ORDER
    )


def create_base_table(
    spark: SparkSession, data_dir: str, spec: TableSpec = TRIP_SPEC
) -> KeyedTable:
    """Create a table that uses the stored trips as its base files, without copying them."""
    table = KeyedTable(spark, make_scratch_path(spark, "trips"), spec)
    table.attach(TRIPS.path(data_dir), TRIPS.schema, _STORED_ROWS, as_log=False)
    return table


def create_history_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a merge-on-read table over the full :func:`trip_history`, without copying the files."""
    spec = replace(TRIP_SPEC, precombine=LOG_ORDER, table_type=MERGE_ON_READ)
    table = KeyedTable(spark, make_scratch_path(spark, "trip-history"), spec)
    table.attach(TRIPS.path(data_dir), TRIPS.schema, _STORED_ROWS, as_log=True)
    table.attach(
        TRIP_LOG.path(data_dir), TRIP_LOG.schema, _CHANGE_LOG_COLUMNS, as_log=True
    )
    return table


def read_incoming_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the incoming trips into valid rows with a record key and rejected rows with a ``reason``."""
    valid_df, rejected_df = split_keyless(
        TRIP_UPDATES.read(spark, data_dir), "uuid", "partitionpath"
    )
    return valid_df, rejected_df.withColumn("reason", lit("no_record_key"))


def read_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests to delete trips by ``uuid``. A null ``requested_path`` matches any partition."""
    return (
        DELETE_REQUESTS.read(spark, data_dir)
        .filter("subject_kind = 'trip'")
        .selectExpr(
            "request_id",
            "requested_at",
            "subject_id AS uuid",
            "nullif(partitionpath, '') AS requested_path",
        )
    )


def matches_requested_path() -> Column:
    """Return a join condition that is true if ``requested_path`` is null or equals the trip's partition path."""
    return expr("requested_path IS NULL OR requested_path = partitionpath")


def select_trip_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the trip columns, ``commit_time`` and ``extra_cols`` from table rows."""
    col_mapping = {"commit_time": COMMIT_TIME, "op": OP}
    return df.select(
        *_TRIP,
        *[
            col(col_mapping.get(name, name)).alias(name)
            for name in ("commit_time", *extra_cols)
        ],
    )
