"""Ingest batches of raw JSON lines into the trip table."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, translate

from tideledger.operators.inference import (
    ARRAY,
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    read_json_strings,
)
from tideledger.operators.keyed import COMMIT_TIME
from tideledger.operators.schemas import conform
from tideledger.plans.history import PAST_INSTANT
from tideledger.sources.datasets import TRIP_COLUMNS, TRIP_FEED
from tideledger.sources.trips import (
    COORDINATES,
    TRIP_SPEC,
    TRIP_VALUES,
    select_trip_columns,
)
from tideledger.tables import MERGE_ON_READ, KeyedTable, TableSpec
from tideledger.tables.json_loader import (
    load_json_files,
    load_json_lines,
    get_quarantine_table,
)
from tideledger.tables.parquet import list_partition_values
from tideledger.workspace import make_scratch_path

LOADED_VIEW = "trips_loaded"

# Allowed JSON types for the known trip fields. Values of any other type are stored as null.
TRIP_FIELDS = {
    **dict.fromkeys(("uuid", "partitionpath", "rider", "driver"), STRING),
    **dict.fromkeys((*COORDINATES, "fare", "tip"), NUMBER),
    "ts": INTEGER,
    "rating": NUMBER | STRING,
    "vehicle": {"kind": STRING, "seats": INTEGER},
    "shared": BOOLEAN,
    "stops": ARRAY,
}

_MERGE_ON_READ_SPEC = replace(TRIP_SPEC, table_type=MERGE_ON_READ)


def preview_feed_fares(
    spark: SparkSession, data_dir: str, min_fare: float = 21.0
) -> DataFrame:
    """Preview the feed before loading it: infer its schema and return the fares above ``min_fare``."""
    lines = TRIP_FEED.read_for_parsing(spark, data_dir)
    parsed = read_json_strings(lines, "json_text", keep=["line_id", "batch_time"])
    numeric_cols = [
        (col(name) if name in parsed.columns else lit(None))
        .try_cast("double")
        .alias(name)
        for name in ("fare", "begin_lon", "begin_lat")
    ]
    return parsed.select("line_id", "batch_time", *numeric_cols).filter(
        col("fare") > min_fare
    )


def trips_bootstrap_load(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Create or overwrite the trip table with the first batch, and return its snapshot."""
    first_batch = (
        TRIP_FEED.read(spark, data_dir)
        .select("batch_time")
        .distinct()
        .agg(F.min("batch_time"))
    )
    lines = TRIP_FEED.read_for_parsing(spark, data_dir)
    table = _trip_table(spark, table_dir, TRIP_SPEC)
    load_json_lines(
        lines.filter(col("batch_time") == first_batch.first()[0]),
        table,
        TRIP_FIELDS,
        replace=True,
    )
    return select_trip_columns(table.snapshot())


def trips_load_and_update(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    spec: TableSpec = TRIP_SPEC,
) -> DataFrame:
    """Upsert each batch as a separate commit, and query the result through a SQL view.

    ``spec`` defines the record key, the precombine field and the partition field. When rerun on the
    same ``table_dir``, the job resumes from the first uncommitted batch.
    """
    _load_trip_table(
        spark, data_dir, table_dir, spec
    ).snapshot().createOrReplaceTempView(LOADED_VIEW)
    return spark.sql(
        f"SELECT partitionpath, uuid, {', '.join(TRIP_VALUES)}, {COMMIT_TIME} AS commit_time "
        f"FROM {LOADED_VIEW}"
    )


def trips_write_then_read_history(
    spark: SparkSession, data_dir: str, instant: str = PAST_INSTANT
) -> DataFrame:
    """Load all batches, then read the stored table as of ``instant`` and incrementally after it."""
    table = _load_trip_table(spark, data_dir, None, _MERGE_ON_READ_SPEC)
    columns = ["partitionpath", "uuid", "commit_time", "ts", "rider", "driver", "fare"]
    as_of, incremental = (
        select_trip_columns(df).select(lit(read_kind).alias("read_kind"), *columns)
        for read_kind, df in (
            ("as_of", table.snapshot(instant)),
            ("incremental", table.incremental(instant)),
        )
    )
    return as_of.union(incremental)


def upsert_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches with evolving schemas, and read all commits using the final, widened schema."""
    snapshot = _load_trip_table(spark, data_dir, None, _MERGE_ON_READ_SPEC).snapshot()
    conformed = conform(
        snapshot,
        f"partitionpath string, uuid string, {COMMIT_TIME} string, fare double, tip double, "
        "rating string, vehicle struct<kind: string, seats: bigint>, shared boolean, stops array<string>",
    )
    return conformed.selectExpr(
        "partitionpath",
        "uuid",
        f"{COMMIT_TIME} AS commit_time",
        "fare",
        "tip",
        "rating",
        "vehicle.kind AS vehicle_kind",
        "vehicle.seats AS vehicle_seats",
        "shared",
        "array_size(stops) AS stop_count",
    )


def load_json_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each batch as text files, load the batches in order, and reconcile line counts per commit.

    Each line is rejected, superseded by another with the same key, or applied as an insert or update.
    """
    staging_dir = make_scratch_path(spark, "deliveries")
    table = _trip_table(spark, None, _MERGE_ON_READ_SPEC)
    line = translate(coalesce("json_text", lit("")), "\r\n", "  ")
    TRIP_FEED.read_for_parsing(spark, data_dir).select(
        line, "batch_time"
    ).write.partitionBy("batch_time").text(staging_dir)
    snapshots = [
        table.snapshot()
        .limit(0)
        .select(lit("").alias("batch_time"), COMMIT_TIME, "fare")
    ]
    for instant in list_partition_values(spark, staging_dir):
        load_json_files(
            [f"{staging_dir}/batch_time={instant}"], table, instant, TRIP_FIELDS
        )
        snapshots.append(table.snapshot().select(lit(instant), COMMIT_TIME, "fare"))

    staged_lines = spark.read.schema("value string, batch_time string").text(
        staging_dir
    )
    line_counts, rejected_counts = (
        df.groupBy("batch_time").agg(count("*").alias(name))
        for df, name in (
            (staged_lines, "line_count"),
            (get_quarantine_table(table).snapshot(), "rejected"),
        )
    )
    snapshot_stats = (
        reduce(DataFrame.union, snapshots)
        .groupBy("batch_time")
        .agg(
            count_if(col(COMMIT_TIME) == col("batch_time")).alias("winners"),
            count("*").alias("live_rows"),
            F.sum("fare").alias("fare_sum"),
        )
    )
    counts = line_counts.join(rejected_counts, "batch_time", "left").join(
        snapshot_stats, "batch_time", "left"
    )
    inserted = col("live_rows") - lag("live_rows", default=0).over(
        Window.orderBy("batch_time")
    )
    return (
        counts.fillna(0, ["rejected", "winners", "live_rows"])
        .withColumn("inserted", inserted)
        .selectExpr(
            "batch_time AS commit_time",
            "line_count",
            "rejected",
            "line_count - rejected - winners AS outranked",
            "inserted",
            "winners - inserted AS updated",
            "live_rows",
            "fare_sum",
        )
    )


def _trip_table(
    spark: SparkSession, table_dir: str | None, spec: TableSpec
) -> KeyedTable:
    return KeyedTable(
        spark, table_dir or make_scratch_path(spark, "trips"), spec, TRIP_COLUMNS
    )


def _load_trip_table(
    spark: SparkSession, data_dir: str, table_dir: str | None, spec: TableSpec
) -> KeyedTable:
    table = _trip_table(spark, table_dir, spec)
    load_json_lines(TRIP_FEED.read_for_parsing(spark, data_dir), table, TRIP_FIELDS)
    return table
