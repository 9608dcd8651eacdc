"""Run the streaming ingest jobs over the stored topic and query their output tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, isnull, lit, when

from tideledger.functions.columns import single_bit_mask
from tideledger.functions.times import from_utc_text
from tideledger.operators.messages import (
    CLOCK_QUERY,
    MESSAGE_ID,
    OS_QUERY,
    PACKAGES_QUERY,
    SYSTEM_QUERY,
    offset_block,
)
from tideledger.sources.broker import (
    DEFAULT_TOPIC,
    MAX_BATCH_MESSAGES,
    read_broker_stream,
)
from tideledger.sources.datasets import DEVICES, MESSAGES
from tideledger.sources.replay import DEFAULT_BATCHES, replay
from tideledger.streaming.ingest import (
    QUARANTINE,
    DeviceIngest,
    EventIngest,
    HostItemIngest,
    PayloadRowIngest,
    SnapshotIngest,
)
from tideledger.streaming.job import RETAIN_COMMITS, FailureInjectionJob, StreamJob
from tideledger.tables import COPY_ON_WRITE
from tideledger.workspace import make_scratch_path

# The payload field used as the row label for each query.
LABEL_FIELDS = {
    SYSTEM_QUERY: "computer_name",
    CLOCK_QUERY: "datetime",
    OS_QUERY: "name",
    PACKAGES_QUERY: "name",
}

_STORED_MESSAGE_ID = ("partition AS msg_partition", "offset AS msg_offset")


def ingest_event_stream(
    spark: SparkSession, data_dir: str, table_type: str = COPY_ON_WRITE
) -> DataFrame:
    """Upsert event payloads into one table keyed by timestamp, and return its main fields."""
    job = EventIngest(spark, make_scratch_path(spark, "event-ingest"), table_type)
    ingest_all(job, data_dir)
    events = job.events.snapshot()
    fields = [
        "unix_time",
        "datetime",
        "weekday",
        "local_timezone",
        "cpu_brand",
        "name",
        "version",
    ]
    return events.select(
        col("timestamp").alias("record_key"),
        *[job.payload.value(field, events.columns).alias(field) for field in fields],
    )


def ingest_snapshot_stream(
    spark: SparkSession, data_dir: str, table_type: str = COPY_ON_WRITE
) -> DataFrame:
    """Upsert messages with their first payload row into per-query tables, and return their union."""
    job = SnapshotIngest(spark, make_scratch_path(spark, "snapshot-ingest"), table_type)
    ingest_all(job, data_dir)
    fields = ["cpu_brand", "board_version", "unix_time", "name", "version", "build"]
    snapshots = [
        table.snapshot().select(
            lit(query).alias("query_name"),
            from_utc_text("timestamp").alias("msg_timestamp"),
            *map(expr, _STORED_MESSAGE_ID),
            col("key").alias("msg_key"),
            *[
                job.payload.value(field, table.schema.names).alias(field)
                for field in fields
            ],
        )
        for query, table in job.tables.items()
    ]
    return reduce(DataFrame.union, snapshots)


def ingest_all_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every payload row of every report to per-query tables, and return the stored rows."""
    job = PayloadRowIngest(spark, make_scratch_path(spark, "payload-ingest"))
    ingest_all(job, data_dir)
    snapshots = [
        table.snapshot().select(
            *map(expr, _STORED_MESSAGE_ID),
            "pos",
            col("name").alias("query_name"),
            col("hostIdentifier").alias("host_id"),
            col("unixTime").cast("bigint").alias("unix_time"),
            job.payload.value_count(table.schema.names).alias("field_count"),
            job.payload.value(LABEL_FIELDS[query], table.schema.names).alias("label"),
        )
        for query, table in job.tables.items()
    ]
    return reduce(DataFrame.union, snapshots)


def ingest_merge_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch as a commit, with periodic compaction and cleaning, and return the merged snapshot."""
    job = HostItemIngest(
        spark, make_scratch_path(spark, "host-item-ingest"), compact_every=2
    )
    ingest_all(job, data_dir, batches=RETAIN_COMMITS + 1)
    version = col("payload")["version"].alias("version")
    return job.items.snapshot().select(
        "query_name", "host_id", "item", *MESSAGE_ID, "unix_time", version
    )


def ingest_restart_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the lossless ingest, restart it from its checkpoint, and return stored message counts.

    The failure is injected after the second batch is written but before it is checkpointed, so that
    batch is replayed on restart.
    """
    output = make_scratch_path(spark, "restarted-ingest")
    with replay(spark, MESSAGES, data_dir) as source:
        FailureInjectionJob(PayloadRowIngest(spark, output), last_batch=1).run(
            source.stream()
        )
        restarted_job = PayloadRowIngest(spark, output)
        restarted_job.catch_up(source.stream())
    return stored_message_counts(restarted_job)


def ingest_replay_into_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream system reports into the device table, then replay them to simulate a lost checkpoint."""
    job = DeviceIngest(spark, make_scratch_path(spark, "device-ingest"))
    job.devices.load(DEVICES.read(spark, data_dir))
    with replay(spark, MESSAGES, data_dir) as source:
        job.catch_up(source.stream())
        job.catch_up(source.stream(), checkpoint=f"{job.output}/fresh-checkpoint")
    origin = when(isnull("msg_offset"), "stored").otherwise("stream")
    return job.devices.snapshot().select(*DEVICES.schema.names, origin.alias("origin"))


def ingest_from_live_broker(
    spark: SparkSession,
    data_dir: str,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    output: str | None = None,
    max_batch_messages: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Run the lossless ingest on a broker topic until stopped, then return stored message counts.

    Starts at the earliest offsets and skips any no longer available on the broker. ``output`` may be any
    URI that the session has credentials for. Without ``servers``, the same long-running job replays
    the stored topic in ``data_dir`` and is stopped once it has processed all available messages.
    """
    job = PayloadRowIngest(spark, output or make_scratch_path(spark, "live-ingest"))
    if servers:
        rate_limit = {"maxOffsetsPerTrigger": str(max_batch_messages)}
        job.start(
            read_broker_stream(spark, servers, topic, rate_limit)
        ).awaitTermination()
        return stored_message_counts(job)
    with replay(spark, MESSAGES, data_dir) as source:
        streaming_query = job.start(source.stream())
        try:
            streaming_query.processAllAvailable()
        finally:
            streaming_query.stop()
    return stored_message_counts(job)


def stored_message_counts(job: PayloadRowIngest) -> DataFrame:
    """Return the stored message count, row count and offset range per broker partition and table.

    Distinct messages are counted with offset bitmaps, so tasks don't need to keep an entry per message.
    """
    snapshots = [
        table.snapshot()
        .selectExpr(*_STORED_MESSAGE_ID)
        .withColumn("destination", lit(query))
        for query, table in job.tables.items()
    ]
    snapshots.append(job.quarantine.snapshot().select(*MESSAGE_ID, lit(QUARANTINE)))
    return (
        reduce(DataFrame.union, snapshots)
        .groupBy("msg_partition", "destination", offset_block())
        .agg(
            bit_or(single_bit_mask(col("msg_offset"))).alias("bits"),
            count("*").alias("rows"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
        )
        .groupBy("msg_partition", "destination")
        .agg(
            F.sum(bit_count("bits")).alias("message_count"),
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
        )
    )


def ingest_all(job: StreamJob, data_dir: str, batches: int = DEFAULT_BATCHES) -> None:
    with replay(job.spark, MESSAGES, data_dir, batches) as source:
        job.catch_up(source.stream())
