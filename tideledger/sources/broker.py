"""Kafka streaming source. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# A new checkpoint starts at the earliest offset, and offsets no longer on the broker are skipped. The
# rate limit drops no data: it splits a backlog into micro-batches that are small enough to cache.
MAX_BATCH_MESSAGES = 10_000_000
DEFAULT_OPTIONS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
}

# The topic that the agents publish to.
DEFAULT_TOPIC = "Orders1"


def build_broker_options(
    servers: str, topic: str = DEFAULT_TOPIC, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build the Kafka source options. Use ``options`` for overrides such as rate limits and credentials."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        **DEFAULT_OPTIONS,
        **(options or {}),
    }


def read_broker_stream(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the Kafka topic as an unbounded stream with the ``messages`` dataset schema."""
    reader = spark.readStream.format("kafka").options(
        **build_broker_options(servers, topic, options)
    )
    return from_broker_rows(reader.load())


def from_broker_rows(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the ``messages`` dataset schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        col("timestamp").alias("msg_timestamp"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
