"""Snapshot, time travel and incremental queries on the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tideledger.functions.columns import cents
from tideledger.functions.times import EARLIEST_INSTANT, instant_of
from tideledger.operators import history as ops
from tideledger.operators.keyed import (
    COMMIT_TIME,
    find_duplicate_keys,
    with_record_metadata,
)
from tideledger.operators.sketches import frequent_keys
from tideledger.sources.datasets import TRIP_LOG
from tideledger.sources.trips import (
    TRIP_SPEC,
    TRIP_VALUES,
    select_trip_columns,
    matches_requested_path,
    trip_history,
    read_delete_requests,
)

# Default instants for time travel and incremental queries.
PAST_INSTANT = "20211124091108"
LATER_INSTANT = "20211127094632"

SNAPSHOT_VIEW = "trips_snapshot"
INCREMENTAL_VIEW = "trips_incremental"

_KEY = ("partitionpath", "uuid")
_COMMIT = f"{COMMIT_TIME} AS commit_time"


def register_snapshot(spark: SparkSession, data_dir: str) -> None:
    """Register the current trips, with their metadata columns, as the temp view ``trips_snapshot``."""
    snapshot = trip_history(spark, data_dir).snapshot()
    snapshot_with_metadata = with_record_metadata(
        snapshot, TRIP_SPEC.record_key, TRIP_SPEC.partition_by
    )
    snapshot_with_metadata.createOrReplaceTempView(SNAPSHOT_VIEW)


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current trips, each with its partition path, record key and commit time.

    The latest version is selected by commit time, then event time, then change ID, so a later commit
    takes precedence even if its event time is older.
    """
    register_snapshot(spark, data_dir)
    return spark.table(SNAPSHOT_VIEW).selectExpr(
        "_partition_path AS partition_path",
        "_record_key AS record_key",
        _COMMIT,
        *TRIP_VALUES,
    )


def snapshot_sql_fare_filter(
    spark: SparkSession, data_dir: str, min_fare: float = 20.0
) -> DataFrame:
    """Query the snapshot view with SQL for trips with a fare above ``min_fare``.

    The filter applies after the merge, so superseded versions are never returned even if they match.
    """
    register_snapshot(spark, data_dir)
    return spark.sql(
        f"SELECT fare, begin_lon, begin_lat, ts FROM {SNAPSHOT_VIEW} WHERE fare > :min_fare",
        {"min_fare": min_fare},
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, instant: str = PAST_INSTANT
) -> DataFrame:
    """Return the trip snapshot as of ``instant`` (time travel)."""
    return select_trip_columns(trip_history(spark, data_dir).snapshot(instant))


def incremental_read(
    spark: SparkSession,
    data_dir: str,
    begin: str = PAST_INSTANT,
    end: str = LATER_INSTANT,
) -> DataFrame:
    """Return the latest version of each trip changed in ``(begin, end]``, including deletes.

    Applying these rows to the table as of ``begin`` gives the table as of ``end``.
    """
    return select_trip_columns(
        trip_history(spark, data_dir).incremental(begin, end), "op"
    )


def list_commits(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """List the oldest commits that still have rows in the snapshot."""
    commits = ops.list_commits(trip_history(spark, data_dir).snapshot(), limit)
    return commits.selectExpr(_COMMIT, "commit_no", "row_count AS live_rows")


def latest_commit_pull(
    spark: SparkSession, data_dir: str, min_fare: float = 20.0
) -> DataFrame:
    """Return trips changed after the snapshot's second-latest commit with a fare above ``min_fare``."""
    register_snapshot(spark, data_dir)
    commits = ops.get_latest_commits(spark.table(SNAPSHOT_VIEW), 2)
    # With a single commit, the read starts after that commit, so the result is empty.
    begin = commits[-1] if commits else EARLIEST_INSTANT
    changes = trip_history(spark, data_dir).incremental(begin).filter(ops.is_live())
    changes.createOrReplaceTempView(INCREMENTAL_VIEW)
    return spark.sql(
        f"""
        SELECT partitionpath, uuid, {_COMMIT}, fare, begin_lon, begin_lat, ts, :begin AS begin_time
        FROM {INCREMENTAL_VIEW}
        WHERE fare > :min_fare
        """,
        {"begin": begin, "min_fare": min_fare},
    )


def change_feed(
    spark: SparkSession,
    data_dir: str,
    begin: str = PAST_INSTANT,
    end: str = LATER_INSTANT,
) -> DataFrame:
    """Return net inserts, updates and deletes between two instants, with before and after images."""
    tracked_columns = ["ts", "driver", "fare"]
    image_exprs = [
        f"{image}.{name} AS {image}_{name}"
        for name in tracked_columns
        for image in ("before", "after")
    ]
    changes = trip_history(spark, data_dir).change_feed(begin, end, tracked_columns)
    return changes.selectExpr(*_KEY, "change_type", _COMMIT, *image_exprs)


def commit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert, update and delete counts per commit, and the table's row count after each.

    ``void_deletes`` counts no-op deletes, where the key was missing or already deleted.
    """
    statistics = trip_history(spark, data_dir).commit_statistics()
    return statistics.withColumnRenamed(COMMIT_TIME, "commit_time")


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip version that was ever visible, with its validity interval (SCD Type 2).

    ``valid_to`` is exclusive, and null for rows in the current snapshot.
    """
    intervals = trip_history(spark, data_dir).intervals()
    return intervals.select(
        *_KEY, "valid_from", "valid_to", "ended_by", "ts", "rider", "driver", "fare"
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version of each trip that was current when its deletion was requested."""
    requests = read_delete_requests(spark, data_dir).withColumn(
        "instant", instant_of("requested_at")
    )
    matches = (
        trip_history(spark, data_dir)
        .lookup(requests, ["uuid"], "instant")
        .filter(matches_requested_path())
    )
    return matches.selectExpr("request_id", *_KEY, _COMMIT, "rider", "driver", "fare")


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving records that overwrote newer data because commit order overrides event time."""
    overwrites = trip_history(spark, data_dir).stale_overwrites("ts")
    return overwrites.selectExpr(
        *_KEY,
        _COMMIT,
        "ts",
        f"previous.{COMMIT_TIME} AS previous_commit_time",
        "previous.ts AS previous_ts",
        "still_current",
    )


def duplicate_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record keys that are live in multiple partitions, with the partition of the latest record."""
    snapshot = trip_history(spark, data_dir).snapshot().select(*_KEY, COMMIT_TIME, "ts")
    order_columns = [COMMIT_TIME, "ts", "partitionpath"]
    return find_duplicate_keys(
        snapshot, ["uuid"], order_columns, "partition_count"
    ).selectExpr(
        "uuid",
        "partition_count",
        "partitionpath AS newest_partitionpath",
        f"{COMMIT_TIME} AS newest_commit_time",
    )


def daily_snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's row count and fare total at the end of every day that has a commit."""
    measures = {"live_rows": lit(1), "fare_cents": cents("fare")}
    totals = trip_history(spark, data_dir).daily_totals(["partitionpath"], measures)
    return totals.filter(col("live_rows") > 0)


def hot_record_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find hot keys, which account for at least ``share`` of all logged changes and skew merges."""
    hot_keys = frequent_keys(TRIP_LOG.read(spark, data_dir), _KEY, share)
    return hot_keys.withColumnRenamed("row_count", "approx_rows")
