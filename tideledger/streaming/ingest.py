"""Jobs that ingest the message stream into keyed tables.

Each job parses a micro-batch once, caches it, and writes its tables concurrently. Invalid messages
go to the ``quarantine`` table with a reason, so a bad message cannot fail a batch.
Tables that grow with the stream are partitioned by arrival time, so merges and compaction
rewrite only recent partitions.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    timestamp_seconds,
    transform_values,
    translate,
    when,
    xxhash64,
)

from tideledger.functions.columns import fill_empty, is_filled, parse_digits
from tideledger.functions.json import (
    STRING_MAP_TYPE,
    VARIANT_MAP_TYPE,
    parse_object,
    string_schema,
)
from tideledger.functions.times import day_partition, hour_partition
from tideledger.operators import messages as ops
from tideledger.operators.messages import (
    ARRIVAL_ORDER,
    ENVELOPE_COLUMNS,
    HOST_CLOCK_ORDER,
    MESSAGE_ID,
    PACKAGES_QUERY,
    QUERY_NAMES,
    SYSTEM_QUERY,
    UNROUTED,
)
from tideledger.operators.payloads import (
    UNQUOTED,
    PayloadColumns,
    RouteSummary,
    summarize_routes,
    unquoted_fields,
)
from tideledger.session import run_concurrently, temporary_settings
from tideledger.sources.datasets import DEVICES, MESSAGES
from tideledger.streaming.job import COMPACT_EVERY, StreamJob, stream_table_spec
from tideledger.tables import COPY_ON_WRITE, MERGE_ON_READ, BatchId
from tideledger.tables.parquet import SMALL_FILE_BYTES
from tideledger.workspace import cached

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"
REPAIRED = "_repaired"
VIEW_NAMES = dict(
    zip(
        QUERY_NAMES,
        ("system_rows", "clock_rows", "os_rows", "package_rows"),
        strict=True,
    )
)

_DAY = "arrival_day"
_HOUR = "arrival_hour"
_KEY_HOUR = "key_hour"
_FALLBACK_HASH_BUCKETS = 16
_MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
_TEXT_MESSAGE_SCHEMA = (
    "key string, topic string, partition int, offset bigint, timestamp string"
)
_ENVELOPE_METADATA_FIELDS = tuple(
    field for field in ENVELOPE_COLUMNS if field != "columns"
)

# Constraint propagation takes optimizer time quadratic in the column count and has no benefit here.
_WIDE_SCHEMA_CONF = {"spark.sql.constraintPropagation.enabled": "false"}


class RoutedIngest(StreamJob):
    """Base class for ingest jobs that write each row to a table based on its ``route`` column."""

    def __init__(
        self, spark: SparkSession, output: str, retain_commits: int | None = None
    ) -> None:
        super().__init__(spark, output, retain_commits)
        self.quarantine = self.table(
            QUARANTINE,
            stream_table_spec(MESSAGE_ID, partition_by=_DAY),
            f"{MESSAGES.columns}, reason string, {_DAY} string",
        )

    @abstractmethod
    def route(self, messages_df: DataFrame) -> DataFrame:
        """Add ``route``, ``reason`` and ``payload`` columns, as produced by :func:`_route_messages`."""

    @abstractmethod
    def store(
        self, route: str, df: DataFrame, summary: RouteSummary, batch: BatchId
    ) -> None:
        """Commit one route's payload rows. ``df`` has the message columns, ``pos`` and the ``row`` map."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.route(stream_df)

    def write(self, df: DataFrame, batch: BatchId | None) -> None:
        with cached(df) as messages_df:
            exploded_df = messages_df.select(
                "*", posexplode_outer("payload").alias("pos", "row")
            ).drop("payload")
            # Quarantined and unrouted messages have a null pos and are kept as a single row.
            routed_df = exploded_df.filter(isnull("pos") | isnotnull("row"))
            summaries = summarize_routes(routed_df)
            counts = {
                route: summary.row_count for route, summary in sorted(summaries.items())
            }
            logger.info(
                "Batch %s: %d rows %s",
                batch.number if batch else "of repairs",
                sum(counts.values()),
                counts,
            )
            summaries.pop(UNROUTED, None)
            writes = [
                partial(self._write_route, routed_df, batch, *item)
                for item in summaries.items()
            ]
            with temporary_settings(self.spark, _WIDE_SCHEMA_CONF):
                run_concurrently(self.spark, writes)

    def _settings(self, state_partitions: int | None) -> dict[str, str]:
        return super()._settings(state_partitions) | _WIDE_SCHEMA_CONF

    def _write_route(
        self, routed_df: DataFrame, batch: BatchId, route: str, summary: RouteSummary
    ) -> None:
        df = routed_df.filter(F.col("route") == route)
        if route == QUARANTINE:
            self.quarantine.commit(
                df.select(*MESSAGES.schema.names, "reason", _DAY), batch=batch
            )
        else:
            self.store(route, df, summary, batch)


class EventIngest(RoutedIngest):
    """Upserts the ``columns`` payloads of all queries into one table, keyed by payload timestamp.

    Any message containing a query name is routed. For duplicate keys, the latest arrival is kept.
    The partition is derived from the key, so a batch rewrites only its events' hourly partitions.
    """

    payload = PayloadColumns((*ARRIVAL_ORDER, _KEY_HOUR))

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table_type: str = COPY_ON_WRITE,
        max_file_bytes: int | None = SMALL_FILE_BYTES,
        retain_commits: int | None = None,
    ) -> None:
        super().__init__(spark, output, retain_commits)
        spec = stream_table_spec(
            ["timestamp"],
            precombine=ARRIVAL_ORDER,
            partition_by=_KEY_HOUR,
            latest_commit_wins=False,
            table_type=table_type,
            max_file_bytes=max_file_bytes,
        )
        self.events = self.table(
            "events", spec, f"timestamp string, {_KEY_HOUR} string"
        )

    def route(self, messages_df: DataFrame) -> DataFrame:
        tagged_df = messages_df.withColumn(
            "target", when(size(ops.loosely_matched_names()) > 0, "events")
        )
        envelope_schema = string_schema(*_ENVELOPE_METADATA_FIELDS).add(
            "columns", STRING_MAP_TYPE
        )
        parsed_df = parse_object(
            tagged_df, ops.message_text(), envelope_schema, "envelope"
        )
        payload_row = F.col("envelope.columns")
        reason = (
            when(isnull("target"), None)
            .when(isnull("envelope"), "not_object")
            .when(payload_row.isNull(), "no_columns")
            .when(~is_filled(payload_row["timestamp"]), "no_record_key")
        )
        return _route_messages(parsed_df, F.col("target"), reason, array(payload_row))

    def store(
        self, route: str, df: DataFrame, summary: RouteSummary, batch: BatchId
    ) -> None:
        payload_cols = self.payload.spread(summary, self.events.schema.names)
        partition_col = _derive_partition_from_key(F.col("row")["timestamp"]).alias(
            _KEY_HOUR
        )
        self.events.upsert(
            df.select(*ARRIVAL_ORDER, partition_col, *payload_cols), batch=batch
        )


class SnapshotIngest(RoutedIngest):
    """Upserts each message and its first payload row into one table per query, keyed by message timestamp.

    A message is routed to every query whose name it contains. Empty payload strings are replaced with
    ``temp``, and the payload's ``timestamp`` field is dropped.
    """

    payload = PayloadColumns((*_MESSAGE_COLUMNS, _HOUR), dropped=("timestamp",))
    empty_text = "temp"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table_type: str = COPY_ON_WRITE,
        max_file_bytes: int | None = SMALL_FILE_BYTES,
        retain_commits: int | None = None,
    ) -> None:
        super().__init__(spark, output, retain_commits)
        spec = stream_table_spec(
            ["timestamp"],
            precombine=("partition", "offset"),
            partition_by=_HOUR,
            latest_commit_wins=False,
            table_type=table_type,
            max_file_bytes=max_file_bytes,
        )
        schema = f"{_TEXT_MESSAGE_SCHEMA}, value string, {_HOUR} string"
        self.tables = {name: self.table(name, spec, schema) for name in QUERY_NAMES}

    def route(self, messages_df: DataFrame) -> DataFrame:
        parsed_df = ops.parse_envelopes_with_payload(
            messages_df, STRING_MAP_TYPE, members=()
        ).select(
            *messages_df.columns,
            isnotnull("envelope").alias("is_object"),
            ops.first_row().alias("first_row"),
        )
        exploded_df = parsed_df.withColumn(
            "query_name", explode_outer(ops.loosely_matched_names())
        )
        reason = (
            when(isnull("query_name"), None)
            .when(~F.col("is_object"), "not_object")
            .when(isnull("first_row"), "no_payload")
        )
        filled_row = transform_values(
            "first_row", lambda _, value: fill_empty(value, self.empty_text)
        )
        return _route_messages(
            exploded_df, F.col("query_name"), reason, array(filled_row), keep_value=True
        )

    def store(
        self, route: str, df: DataFrame, summary: RouteSummary, batch: BatchId
    ) -> None:
        table = self.tables[route]
        output_df = df.select(
            *[col.alias(name) for name, col in ops.text_columns().items()],
            hour_partition("msg_timestamp").alias(_HOUR),
            *self.payload.spread(summary, table.schema.names),
        )
        table.upsert(output_df, batch=batch)


class PayloadRowIngest(RoutedIngest):
    """Writes every payload row of every report to one table per query (lossless fan-out).

    Rows include the message and envelope columns but omit the raw text, which would be repeated on
    every row. Rows are never updated, so writes are append-only and need no shuffle; redelivered
    messages are deduplicated by the table's record key.
    """

    payload = PayloadColumns((*_MESSAGE_COLUMNS, _HOUR, "pos", *ENVELOPE_COLUMNS))

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table_type: str = MERGE_ON_READ,
        retain_commits: int | None = None,
        payload_columns: str | None = None,
    ) -> None:
        """``payload_columns`` is DDL that declares columns up front, so SQL can use them before data arrives."""
        super().__init__(spark, output, retain_commits)
        spec = stream_table_spec(
            ["offset", "partition", "pos"], partition_by=_HOUR, table_type=table_type
        )
        envelope_schema = ", ".join(
            f"{field} string" for field in _ENVELOPE_METADATA_FIELDS
        )
        schema = f"{_TEXT_MESSAGE_SCHEMA}, {_HOUR} string, pos int, {envelope_schema}, {REPAIRED} boolean"
        schema += f", {payload_columns}" if payload_columns else ""
        self.tables = {name: self.table(name, spec, schema) for name in QUERY_NAMES}
        self._has_views = False

    def route(self, messages_df: DataFrame, repair: bool = False) -> DataFrame:
        variant_df = ops.parse_envelopes_with_payload(
            messages_df, VARIANT_MAP_TYPE, members=()
        )
        tagged_df = variant_df.withColumn(
            UNQUOTED, F.transform("payload", unquoted_fields)
        ).drop("envelope", "payload")
        parsed_df = ops.parse_envelopes_with_payload(
            tagged_df, STRING_MAP_TYPE, _ENVELOPE_METADATA_FIELDS
        )
        envelope_cols = [
            F.col("envelope")[field].alias(field) for field in _ENVELOPE_METADATA_FIELDS
        ]
        message_cols = [
            col.alias(name)
            for name, col in ops.text_columns().items()
            if name != "value"
        ]
        metadata_cols = hour_partition("msg_timestamp").alias(_HOUR), lit(repair).alias(
            REPAIRED
        )
        validated_df = ops.validate(
            ops.repair_envelopes(parsed_df) if repair else parsed_df
        )
        validated_df = validated_df.withColumn(
            "header", struct(*message_cols, *metadata_cols, *envelope_cols)
        )
        return _route_messages(
            validated_df,
            F.col("query_name"),
            F.col("reason"),
            F.col("payload"),
            keep=["header", UNQUOTED],
        )

    def store(
        self, route: str, df: DataFrame, summary: RouteSummary, batch: BatchId | None
    ) -> None:
        table = self.tables[route]
        payload_cols = self.payload.spread(summary, table.schema.names)
        table.commit(
            df.select(
                "header.*", "pos", get(UNQUOTED, "pos").alias(UNQUOTED), *payload_cols
            ),
            batch=batch,
        )

    def write(self, df: DataFrame, batch: BatchId | None) -> None:
        super().write(df, batch)
        self._refresh_views()

    def typed_rows(self, query_name: str) -> DataFrame:
        """Return a query's stored rows, with payload columns cast to types inferred from the whole table."""
        return self.payload.typed(self.tables[query_name].snapshot())

    def register_views(self) -> None:
        """Register the tables as temp views, which are refreshed after each later write by this job."""
        self._has_views = True
        self._refresh_views()

    def reprocess_quarantine(self) -> None:
        """Move quarantined messages that are valid after repair into their tables, flagged as repaired.

        Rows are written by key before being deleted from quarantine, so this is idempotent and safe to interrupt.
        """
        routed_df = self.route(
            self.quarantine.snapshot().select(*MESSAGES.schema.names), repair=True
        )
        with cached(routed_df.filter(F.col("route") != QUARANTINE)) as repaired_df:
            if not repaired_df.isEmpty():
                self.write(repaired_df, batch=None)
                self.quarantine.delete(repaired_df)
                self._refresh_views()

    def _refresh_views(self) -> None:
        if self._has_views:
            self.quarantine.snapshot().createOrReplaceTempView(QUARANTINE)
            for query_name, view in VIEW_NAMES.items():
                self.tables[query_name].snapshot().createOrReplaceTempView(view)


class HostReportIngest(RoutedIngest):
    """Upserts each host's latest report for one query by arrival order, with its raw value and first payload row."""

    payload = PayloadColumns((*ARRIVAL_ORDER, "host_id", "unix_time", "value"))

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        query_name: str = SYSTEM_QUERY,
        table_type: str = MERGE_ON_READ,
        retain_commits: int | None = None,
    ) -> None:
        super().__init__(spark, output, retain_commits)
        self.query_name = query_name
        self.reports = self.table(
            "host_reports",
            stream_table_spec(
                ["host_id"],
                precombine=ARRIVAL_ORDER,
                latest_commit_wins=False,
                table_type=table_type,
            ),
            "host_id string, msg_timestamp timestamp, msg_partition int, msg_offset bigint, unix_time bigint, "
            "value string",
        )

    def route(self, messages_df: DataFrame) -> DataFrame:
        validated_df = ops.validate(
            ops.parse_envelopes_with_payload(messages_df, STRING_MAP_TYPE)
        )
        target = when(F.col("query_name") == self.query_name, "host_reports")
        payload = array(ops.first_row())
        return _route_messages(
            validated_df,
            target,
            F.col("reason"),
            payload,
            ["host_id", "unix_time"],
            keep_value=True,
        )

    def store(
        self, route: str, df: DataFrame, summary: RouteSummary, batch: BatchId
    ) -> None:
        payload_cols = self.payload.spread(summary, self.reports.schema.names)
        raw_value = ops.text_columns()["value"].alias("value")
        self.reports.upsert(
            df.select("host_id", *ARRIVAL_ORDER, "unix_time", raw_value, *payload_cols),
            batch=batch,
        )


class HostItemIngest(RoutedIngest):
    """Upserts the latest payload row per query, host and item by arrival order, storing the payload as a map.

    The item key is ``name:arch`` for packages and an empty string for host-level queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table_type: str = MERGE_ON_READ,
        compact_every: int = COMPACT_EVERY,
        retain_commits: int | None = None,
    ) -> None:
        super().__init__(spark, output, retain_commits)
        spec = stream_table_spec(
            ["host_id", "item"],
            precombine=(*ARRIVAL_ORDER, "pos"),
            partition_by="query_name",
            latest_commit_wins=False,
            table_type=table_type,
            compact_every=compact_every,
        )
        self.items = self.table(
            "host_items",
            spec,
            "query_name string, host_id string, item string, msg_timestamp timestamp, "
            "msg_partition int, msg_offset bigint, pos int, unix_time bigint, payload map<string,string>",
        )

    def route(self, messages_df: DataFrame) -> DataFrame:
        validated_df = ops.validate(
            ops.parse_envelopes_with_payload(messages_df, STRING_MAP_TYPE)
        )
        extra_cols = ["query_name", "host_id", "unix_time"]
        return _route_messages(
            validated_df,
            lit("host_items"),
            F.col("reason"),
            F.col("payload"),
            extra_cols,
        )

    def store(
        self, route: str, df: DataFrame, summary: RouteSummary, batch: BatchId
    ) -> None:
        package_key = array_join(
            array(F.col("row")["name"], F.col("row")["arch"]), ":", ""
        )
        item_key = when(F.col("query_name") == PACKAGES_QUERY, package_key).otherwise(
            ""
        )
        items_df = df.withColumns({"item": item_key, "payload": F.col("row")})
        self.items.upsert(
            items_df.select(
                "query_name",
                "host_id",
                "item",
                *ARRIVAL_ORDER,
                "pos",
                "unix_time",
                "payload",
            ),
            batch=batch,
        )


class DeviceIngest(StreamJob):
    """Upserts each host's hardware details from its latest system report, by host-reported event time.

    An older report never overwrites a newer row, so replaying the topic is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table_type: str = MERGE_ON_READ,
        retain_commits: int | None = None,
    ) -> None:
        super().__init__(spark, output, retain_commits)
        spec = stream_table_spec(
            ["host_id"],
            precombine=HOST_CLOCK_ORDER,
            latest_commit_wins=False,
            table_type=table_type,
        )
        schema = f"{DEVICES.columns}, msg_partition int, msg_offset bigint"
        self.devices = self.table("devices", spec, schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hardware_fields = [
            name
            for name in DEVICES.schema.names
            if name not in ("host_id", "unix_time")
        ]
        return ops.first_row_fields(stream_df, [SYSTEM_QUERY], hardware_fields).drop(
            "query_name", "msg_timestamp"
        )

    def write(self, df: DataFrame, batch: BatchId) -> None:
        with cached(df):
            self.devices.upsert(df, batch=batch)


def _derive_partition_from_key(key: Column) -> Column:
    """Return the hourly partition for a datetime or epoch-seconds key, falling back to a hash bucket."""
    is_datetime = key.rlike(r"\A[\w ,-]{6,24}\d:\d\d:\d\d[\w .:+-]{0,24}\z")
    hour = translate(regexp_replace(key, r":\d\d:\d\d(\.\d+)?", ""), " ", "_")
    bucket = concat(
        lit("other_"), pmod(xxhash64(key), lit(_FALLBACK_HASH_BUCKETS)).cast("string")
    )
    return coalesce(
        when(is_datetime, hour),
        hour_partition(timestamp_seconds(parse_digits(key, 10))),
        bucket,
    )


def _route_messages(
    messages_df: DataFrame,
    target: Column,
    reason: Column,
    payload: Column,
    keep: Sequence[str] = (),
    keep_value: bool = False,
) -> DataFrame:
    """Route messages with a rejection ``reason`` to quarantine and the rest to ``target``, if not null.

    The result is cached, so to limit its size ``payload`` is retained only for valid messages with a
    target, and the raw value only for quarantined messages unless ``keep_value`` is set.
    """
    is_rejected = reason.isNotNull()
    routed_df = messages_df.select(
        *MESSAGES.schema.names,
        *keep,
        day_partition("msg_timestamp").alias(_DAY),
        when(is_rejected, QUARANTINE)
        .otherwise(coalesce(target, lit(UNROUTED)))
        .alias("route"),
        reason.alias("reason"),
        when(~is_rejected & target.isNotNull(), payload).alias("payload"),
    )
    if keep_value:
        return routed_df
    return routed_df.withColumn(
        "msg_value", when(isnotnull("reason"), F.col("msg_value"))
    )
