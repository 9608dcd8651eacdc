"""Apply incoming batches and delete requests to the trip table.

Rejected rows are written to the table's ``set_aside`` directory with a ``reason`` column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tideledger.operators import keyed
from tideledger.operators.joins import lookup_join, prefilter_by_keys
from tideledger.operators.keyed import COMMIT_TIME, latest_per_key, tag_records
from tideledger.operators.sketches import KeyFilter
from tideledger.session import run_concurrently
from tideledger.sources.datasets import TRIP_COLUMNS, TRIPS
from tideledger.sources.trips import (
    BATCH_ORDER,
    TRIP_KEY,
    TRIP_SPEC,
    TRIP_VALUES,
    select_trip_columns,
    create_base_table,
    create_history_table,
    read_incoming_batch,
    matches_requested_path,
    read_delete_requests,
)
from tideledger.tables import MERGE_ON_READ, KeyedTable
from tideledger.tables.parquet import (
    SMALL_FILE_BYTES,
    read_plain_folder,
    write_plain_folder,
)
from tideledger.workspace import cached, materialize, make_scratch_path

BATCH_INSTANT = "20211115030000"
BATCH_SPEC = replace(TRIP_SPEC, precombine=BATCH_ORDER)


def precombine_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the incoming batch by key and count the candidate rows for each key.

    Keeps the row with the latest event time, breaking ties by latest arrival. Rows without a uuid are dropped.
    """
    batch_df, _ = read_incoming_batch(spark, data_dir)
    latest_df = keyed.latest_with_count(batch_df, TRIP_KEY, BATCH_ORDER, "candidates")
    return latest_df.select(
        "partitionpath", "uuid", *TRIP_VALUES, "update_id", "candidates"
    )


def tag_incoming_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each incoming row as update, insert or reject, and count rows with its uuid in other partitions."""
    batch_df, rejected_df = read_incoming_batch(spark, data_dir)
    stored_df = prefilter_by_keys(TRIPS.read(spark, data_dir), batch_df.select("uuid"))
    tagged_df = tag_records(batch_df, stored_df, TRIP_KEY, fetch=["commit_time"])
    joined_df = lookup_join(
        tagged_df, stored_df.groupBy("uuid").count(), ["uuid"], "left"
    ).select(
        "update_id",
        when(col("is_stored"), "update").otherwise("insert").alias("tag"),
        "stored_commit_time",
        (zeroifnull("count") - col("is_stored").cast("int")).alias("other_partitions"),
    )
    return joined_df.union(
        rejected_df.select("update_id", lit("reject"), lit(None), lit(0))
    )


def key_prefilter(
    spark: SparkSession, data_dir: str, filter_dir: str | None = None
) -> DataFrame:
    """Check incoming keys against a Bloom filter so keys that are definitely new can skip the lookup.

    ``maybe_stored`` has no false negatives and a low false positive rate. The filter is written to a new
    directory, ``filter_dir``, for reuse by later batches.
    """
    key_columns = ["partitionpath", "uuid"]
    stored_keys_df = TRIPS.read(spark, data_dir).select(*key_columns)
    bloom_filter = KeyFilter.build(
        stored_keys_df, filter_dir or make_scratch_path(spark, "key-filter")
    )
    batch_df, _ = read_incoming_batch(spark, data_dir)
    return bloom_filter.probe(
        batch_df.select(*key_columns).distinct(), key_columns, "maybe_stored"
    )


def upsert_copy_on_write(
    spark: SparkSession, data_dir: str, instant: str = BATCH_INSTANT
) -> DataFrame:
    """Load the trips into a partitioned table and upsert the batch, rewriting only affected partitions."""
    table = KeyedTable(spark, make_scratch_path(spark, "trips"), BATCH_SPEC)
    table.load(_read_stored_trips(spark, data_dir))
    batch_df, rejected_df = read_incoming_batch(spark, data_dir)
    _commit_and_write_rejects(
        table, lambda: table.upsert(batch_df, instant), set_aside=rejected_df
    )
    return select_trip_columns(table.snapshot())


def upsert_merge_on_read(
    spark: SparkSession, data_dir: str, instant: str = BATCH_INSTANT
) -> DataFrame:
    """Append the batch to the log and return the merged snapshot alongside the unchanged base values."""
    table = create_base_table(
        spark, data_dir, replace(BATCH_SPEC, table_type=MERGE_ON_READ)
    )
    batch_df, rejected_df = read_incoming_batch(spark, data_dir)
    _commit_and_write_rejects(
        table, lambda: table.upsert(batch_df, instant), set_aside=rejected_df
    )
    base_df = table.base().select(*TRIP_KEY, struct("fare").alias("base"))
    comparison_df = (
        table.snapshot()
        .join(base_df, list(TRIP_KEY), "left")
        .withColumns(
            {
                "from_log": isnotnull("update_id"),
                "in_base": isnotnull("base"),
                "base_fare": col("base.fare"),
            }
        )
    )
    return select_trip_columns(comparison_df, "from_log", "in_base", "base_fare")


def upsert_global_key(
    spark: SparkSession, data_dir: str, instant: str = BATCH_INSTANT
) -> DataFrame:
    """Upsert with uuid as a global key, so a trip that changes partition is moved rather than duplicated."""
    table = create_base_table(spark, data_dir)
    batch_df, rejected_df = read_incoming_batch(spark, data_dir)
    latest_df = latest_per_key(batch_df, ["uuid"], BATCH_ORDER).drop("update_id")
    changes_df = keyed.build_global_upsert_changes(
        latest_df, table.snapshot(), ["uuid"], "partitionpath", "moved"
    )
    with cached(changes_df):
        _commit_and_write_rejects(
            table, lambda: table.commit(changes_df, instant), set_aside=rejected_df
        )
    return select_trip_columns(table.snapshot().fillna(False, ["moved"]), "moved")


def upsert_newest_ts_wins(
    spark: SparkSession, data_dir: str, instant: str = BATCH_INSTANT
) -> DataFrame:
    """Upsert the batch, rejecting late-arriving rows whose ``ts`` is older than the stored row's."""
    table = create_base_table(spark, data_dir)
    batch_df, rejected_df = read_incoming_batch(spark, data_dir)
    latest_df = latest_per_key(batch_df, TRIP_KEY, BATCH_ORDER)
    is_stale = isnotnull("stored_ts") & (isnull("ts") | (col("ts") < col("stored_ts")))
    outcome = (
        when(~col("is_stored"), "inserted").when(is_stale, "stale").otherwise("updated")
    )
    tagged_df = tag_records(latest_df, table.snapshot(), TRIP_KEY, fetch=["ts"])
    classified_df = materialize(
        tagged_df.select(*latest_df.columns, outcome.alias("outcome"))
    )
    valid_df = classified_df.filter("outcome != 'stale'").drop("update_id", "outcome")
    stale_df = classified_df.filter("outcome = 'stale'").withColumnRenamed(
        "outcome", "reason"
    )
    _commit_and_write_rejects(
        table,
        lambda: table.commit(valid_df, instant),
        set_aside=rejected_df.unionByName(stale_df),
    )
    merged_df = table.snapshot().join(
        classified_df.select(*TRIP_KEY, "outcome"), list(TRIP_KEY), "left"
    )
    return select_trip_columns(merged_df.fillna("untouched", ["outcome"]), "outcome")


def insert_unique_keys(
    spark: SparkSession, data_dir: str, instant: str = BATCH_INSTANT
) -> DataFrame:
    """Insert rows with new keys and reject rows whose key already exists."""
    table = create_base_table(
        spark, data_dir, replace(TRIP_SPEC, table_type=MERGE_ON_READ)
    )
    batch_df, rejected_df = read_incoming_batch(spark, data_dir)
    validated_df = materialize(
        keyed.validate_inserts(
            batch_df, table.snapshot(), TRIP_KEY, BATCH_ORDER, "reason"
        )
    )
    valid_df = validated_df.filter("reason IS NULL").drop("update_id", "reason")
    all_rejected_df = rejected_df.unionByName(validated_df.filter("reason IS NOT NULL"))
    _commit_and_write_rejects(
        table, lambda: table.commit(valid_df, instant), set_aside=all_rejected_df
    )
    return select_trip_columns(table.snapshot())


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested trips. A request without a partition path deletes the uuid in every partition."""
    table = create_base_table(spark, data_dir)
    requests_df = (
        read_delete_requests(spark, data_dir)
        .filter("uuid != ''")
        .select("uuid", "requested_path")
        .distinct()
    )
    stored_keys_df = prefilter_by_keys(
        table.snapshot().select(*TRIP_KEY), requests_df.select("uuid")
    )
    with cached(
        lookup_join(
            stored_keys_df, requests_df, ["uuid"], "left_semi", matches_requested_path()
        )
    ) as matched_df:
        table.delete(matched_df)
    return select_trip_columns(table.snapshot())


def write_bounded_partition_folders(
    spark: SparkSession,
    data_dir: str,
    max_file_bytes: int = SMALL_FILE_BYTES,
    parallelism: int | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Write the trips as partitioned Parquet with a file size limit and return per-partition statistics.

    The output is read back from its root as plain Parquet, with partition paths taken from the
    directory names. Fails if the target already exists; removing it is the caller's responsibility.
    """
    spec = replace(
        TRIP_SPEC, max_file_bytes=max_file_bytes, write_parallelism=parallelism
    )
    target_dir = target_dir or make_scratch_path(spark, "trips-by-partition")
    write_plain_folder(TRIPS.read(spark, data_dir), target_dir, spec.base_layout)
    file_stats_df = (
        read_plain_folder(spark, target_dir, TRIPS.columns, spec.partition_by)
        .groupBy("_metadata.file_name", "_metadata.file_size", "partitionpath")
        .agg(
            count("*").alias("row_count"),
            F.min("uuid").alias("min_uuid"),
            F.max("uuid").alias("max_uuid"),
            F.sum("fare").alias("fare_sum"),
        )
    )
    return file_stats_df.groupBy("partitionpath").agg(
        F.sum("row_count").alias("row_count"),
        F.min("min_uuid").alias("min_uuid"),
        F.max("max_uuid").alias("max_uuid"),
        F.sum("fare_sum").alias("fare_sum"),
        count("*").alias("file_count"),
        F.max("file_size").alias("largest_file_bytes"),
    )


def publish_plain_snapshot(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the current trip snapshot to a new directory and read it back as plain Parquet."""
    target_dir = target_dir or make_scratch_path(spark, "published-trips")
    create_history_table(spark, data_dir).publish(target_dir)
    published_df = read_plain_folder(
        spark,
        target_dir,
        f"{TRIP_COLUMNS}, {COMMIT_TIME} string",
        TRIP_SPEC.partition_by,
    )
    partition_dir = expr(
        "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
    )
    return select_trip_columns(
        published_df.withColumn("folder", partition_dir), "folder"
    )


def _read_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return TRIPS.read(spark, data_dir).withColumnRenamed("commit_time", COMMIT_TIME)


def _commit_and_write_rejects(
    table: KeyedTable, commit: Callable[[], bool], set_aside: DataFrame
) -> None:
    run_concurrently(
        table.spark,
        [commit, lambda: set_aside.write.parquet(f"{table.path}/set_aside")],
    )
