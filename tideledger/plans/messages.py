"""Parse raw broker records into typed payload rows and run data quality checks on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from tideledger.functions.columns import parse_digits
from tideledger.functions.json import VARIANT_MAP_TYPE, string_schema
from tideledger.operators import inference
from tideledger.operators import messages as ops
from tideledger.operators.messages import (
    ARRIVAL_ORDER,
    CLOCK_QUERY,
    MESSAGE_ID,
    OS_QUERY,
    PACKAGES_QUERY,
    QUERY_NAMES,
    SYSTEM_QUERY,
)
from tideledger.operators.sequences import OrderedGroups, consecutive_pairs
from tideledger.sources.datasets import MESSAGES
from tideledger.workspace import make_scratch_path

_ROW_IDENTITY = (*MESSAGE_ID, "pos", "host_id", "unix_time")


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker record's key, value, topic, partition, offset and timestamp, with bytes as strings."""
    return ops.normalize(MESSAGES.read(spark, data_dir))


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-query message counts under loose text matching and exact name routing.

    ``misrouted_count`` counts messages that only mention the query and would wrongly reach its table.
    ``shared_count`` counts those that also mention another query and would reach multiple tables.
    """
    routed_df = ops.with_route(MESSAGES.read_for_parsing(spark, data_dir))
    matches_df = ops.deduplicate_messages(
        routed_df.select(
            *MESSAGE_ID, "route", ops.loosely_matched_names().alias("loose")
        )
    )
    agg_exprs = []
    for name in QUERY_NAMES:
        is_loose_match = array_contains("loose", name)
        is_exact_match = col("route") == name
        agg_exprs.append(
            struct(
                lit(name).alias("query_name"),
                count_if(is_loose_match).alias("loose_count"),
                count_if(is_exact_match).alias("exact_count"),
                count_if(is_loose_match & ~is_exact_match).alias("misrouted_count"),
                count_if(is_loose_match & (size("loose") > 1)).alias("shared_count"),
            )
        )
    return matches_df.agg(array(*agg_exprs).alias("per_query")).select(
        inline("per_query")
    )


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's eight declared envelope fields; all are null if it is not a JSON object."""
    parsed_df = ops.parse_envelopes(MESSAGES.read_for_parsing(spark, data_dir))
    return ops.deduplicate_messages(
        parsed_df.select(*MESSAGE_ID, *ops.ENVELOPE_COLUMNS.values())
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split messages into accepted and quarantine tables, and return the quarantined ones with reasons.

    Both tables are partitions of a single write, so each message is parsed once and no raw text is
    shuffled. Like the topic, they store messages as delivered, including duplicates.
    """
    messages_df = MESSAGES.read_for_parsing(spark, data_dir)
    validated_df = ops.validate(ops.parse_envelopes_with_payload(messages_df)).select(
        *messages_df.columns,
        "reason",
        when(col("reason").isNull(), "accepted").otherwise("quarantine").alias("table"),
    )
    output_path = target_dir or make_scratch_path(spark, "checked-messages")
    validated_df.write.partitionBy("table").parquet(output_path)
    quarantine_df = (
        spark.read.schema(validated_df.schema)
        .parquet(output_path)
        .filter("table = 'quarantine'")
    )
    return ops.deduplicate_messages(
        quarantine_df.select(
            *MESSAGE_ID, "reason", ops.byte_count().alias("byte_count")
        )
    )


def flatten_system_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten system reports into typed rows. Fields that collide with message columns get a ``payload_`` prefix."""
    string_fields = ["computer_name", "cpu_brand", "board_version", "cpu_microcode"]
    numeric_fields = ["cpu_logical_cores", "physical_memory"]
    colliding_fields = ["key", "value", "offset", "timestamp"]
    payload_df = _read_payload_rows(
        spark,
        data_dir,
        SYSTEM_QUERY,
        string_schema(*string_fields, *numeric_fields, *colliding_fields),
    )
    return payload_df.select(
        *MESSAGE_ID,
        "pos",
        "msg_timestamp",
        "host_id",
        "unix_time",
        *[f"row.{name}" for name in string_fields],
        *[parse_digits(col("row")[name], 18).alias(name) for name in numeric_fields],
        *[col("row")[name].alias(f"payload_{name}") for name in colliding_fields],
    )


def explode_package_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each package report into one typed row per installed package."""
    string_fields = ["name", "version", "arch", "section"]
    return _read_payload_rows(
        spark, data_dir, PACKAGES_QUERY, string_schema(*string_fields, "size")
    ).select(
        *_ROW_IDENTITY,
        *[col("row")[name].alias(f"pkg_{name}") for name in string_fields],
        parse_digits(col("row.size"), 18).alias("pkg_size"),
    )


def flatten_clock_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten clock reports into one column per payload field, inferring the schema from all rows.

    Nested values are returned as JSON strings.
    """
    payload_df = _read_payload_rows(spark, data_dir, CLOCK_QUERY, VARIANT_MAP_TYPE)
    field_types = inference.nested_as_text(inference.infer_types(payload_df, "row"))
    return inference.flatten(payload_df, "row", field_types, _ROW_IDENTITY)


def flatten_os_by_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten OS reports using the schema of the first row to arrive; any other fields are dropped."""
    payload_df = _read_payload_rows(spark, data_dir, OS_QUERY, VARIANT_MAP_TYPE)
    field_types = inference.infer_types(
        payload_df, "row", first_by=[*ARRIVAL_ORDER, "pos"]
    )
    return inference.flatten(
        payload_df, "row", inference.nested_as_text(field_types), _ROW_IDENTITY
    )


def number_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message a consecutive, deterministic row ID in arrival order."""
    arrivals_df = ops.deduplicate_messages(
        MESSAGES.read(spark, data_dir).select(*ARRIVAL_ORDER)
    )
    numbered_df = OrderedGroups(arrivals_df, [], ARRIVAL_ORDER).with_position("row_id")
    return numbered_df.select(*MESSAGE_ID, "row_id")


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each broker partition, which ingestion silently skips.

    The arrival times on either side of a gap indicate when the messages were lost.
    """
    offsets_df = MESSAGES.read(spark, data_dir).select(*ARRIVAL_ORDER)
    lower_offset = col("lower.msg_offset")
    upper_offset = col("upper.msg_offset")
    gaps_df = consecutive_pairs(offsets_df, ["msg_partition"], "msg_offset").filter(
        lower_offset + 1 < upper_offset
    )
    return gaps_df.select(
        "msg_partition",
        (lower_offset + 1).alias("first_missing"),
        (upper_offset - 1).alias("last_missing"),
        (upper_offset - 1 - lower_offset).alias("missing_count"),
        col("lower.msg_timestamp").alias("time_before"),
        col("upper.msg_timestamp").alias("time_after"),
    )


def _read_payload_rows(
    spark: SparkSession, data_dir: str, query_name: str, row_type: ops.RowType
) -> DataFrame:
    reports_df = ops.reports(
        MESSAGES.read_for_parsing(spark, data_dir), [query_name], row_type
    )
    projected_df = reports_df.select(*ARRIVAL_ORDER, "host_id", "unix_time", "payload")
    return ops.payload_rows(ops.deduplicate_messages(projected_df))
