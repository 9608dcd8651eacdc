"""Deduplication, routing, envelope parsing and validation for broker messages.

Agents on the hosts run scheduled queries and publish each result as a JSON *envelope*. Its *payload
rows* are the ``columns`` object if present, otherwise the objects in the ``snapshot`` array. A *report*
is a message with a known query name, a host, a timestamp and at least one payload row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    shiftright,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tideledger.functions.columns import is_filled, parse_digits, single_bit_mask
from tideledger.functions.json import parse_object, string_schema
from tideledger.functions.times import utc_text
from tideledger.operators.keyed import drop_exact_duplicates

# The four query names published by the agents, and their schedule intervals in seconds.
SYSTEM_QUERY = "pack_system-snapshot_some_query1"
CLOCK_QUERY = "pack_system-snapshot_some_query2"
OS_QUERY = "pack_system-snapshot_some_query3"
PACKAGES_QUERY = "pack_system-snapshot_some_query4"
SCHEDULE_SECONDS = {
    SYSTEM_QUERY: 50,
    CLOCK_QUERY: 20,
    OS_QUERY: 30,
    PACKAGES_QUERY: 100,
}
QUERY_NAMES = tuple(SCHEDULE_SECONDS)

# Maps each declared envelope field to its output column.
ENVELOPE_COLUMNS = {
    "name": "name",
    "hostIdentifier": "host_identifier",
    "calendarTime": "calendar_time",
    "unixTime": "unix_time",
    "epoch": "epoch",
    "counter": "counter",
    "columns": "columns_json",
    "action": "action",
}

MESSAGE_ID = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_timestamp", *MESSAGE_ID)
HOST_CLOCK_ORDER = ("unix_time", *MESSAGE_ID)
UNROUTED = "unrouted"

RowType = StructType | MapType
NO_FIELDS = StructType()


def message_text() -> Column:
    return col("msg_value").cast("string")


def byte_count() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return zeroifnull(octet_length("msg_value")).cast("bigint")


def text_columns() -> dict[str, Column]:
    """Return the six message columns with key, value and timestamp as strings. Invalid UTF-8 becomes U+FFFD."""
    return {
        "key": make_valid_utf8(col("msg_key").cast("string")),
        "value": make_valid_utf8(message_text()),
        "topic": col("topic"),
        "partition": col("msg_partition"),
        "offset": col("msg_offset"),
        "timestamp": utc_text("msg_timestamp"),
    }


def normalize(messages_df: DataFrame) -> DataFrame:
    """Project raw broker rows to the columns defined by :func:`text_columns`."""
    return messages_df.select(
        *[value.alias(name) for name, value in text_columns().items()]
    )


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate by partition and offset, assuming each row is derived only from its message.

    This triggers a shuffle, so select only the required columns first.
    """
    return drop_exact_duplicates(df, ["msg_offset", "msg_partition"])


def offset_block() -> Column:
    """Return the offset's bitmap word index. Each word covers 64 consecutive offsets."""
    return shiftright("msg_offset", 6)


def count_messages(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``count`` of distinct messages for each ``by`` group.

    Duplicates of a message set the same bit in a bitmap, which is partially aggregated before the shuffle.
    """
    bitmap = bit_or(single_bit_mask(col("msg_offset"))).alias("bits")
    bitmaps_df = df.groupBy(*by, "msg_partition", offset_block().alias("block")).agg(
        bitmap
    )
    return bitmaps_df.groupBy(*by).agg(F.sum(bit_count("bits")).alias("count"))


def may_contain_string(*strings: str) -> Column:
    """Build a cheap prefilter to run before parsing: JSON must contain a string literally or use an escape."""
    return reduce(or_, [message_text().contains(text) for text in (*strings, "\\")])


def matches_name_loosely(name: str) -> Column:
    """Return whether the message matches ``LIKE '%name%'``, where ``_`` matches any single character.

    Used for loose routing: the name can appear in any field or within a longer name. A regex with a
    literal prefix lets the search skip ahead, which makes it much cheaper than ``LIKE``.
    """
    return coalesce(message_text().rlike(_loose_match_regex(name)), lit(False))


def _loose_match_regex(name: str) -> str:
    return "(?s)" + ".".join(rf"\Q{part}\E" for part in name.split("_"))


def loosely_matched_names(query_names: Sequence[str] = QUERY_NAMES) -> Column:
    """Return an array of the ``query_names`` for which :func:`matches_name_loosely` is true."""
    return array_compact(
        array(*[when(matches_name_loosely(name), name) for name in query_names])
    )


def with_route(
    messages_df: DataFrame, query_names: Sequence[str] = QUERY_NAMES
) -> DataFrame:
    """Add ``route``: the envelope name if it exactly matches one of ``query_names``, otherwise ``unrouted``."""
    name = col("_envelope.name")
    parsed_df = parse_object(
        messages_df, message_text(), string_schema("name"), "_envelope"
    )
    route = when(name.isin(*query_names), name).otherwise(UNROUTED)
    return parsed_df.withColumn("route", route).drop("_envelope")


def parse_envelopes(messages_df: DataFrame) -> DataFrame:
    """Add the eight declared envelope fields as string columns, leaving the ``columns`` payload as JSON."""
    parsed_df = parse_object(
        messages_df, message_text(), string_schema(*ENVELOPE_COLUMNS), "_envelope"
    )
    columns = {
        name: col("_envelope")[field] for field, name in ENVELOPE_COLUMNS.items()
    }
    return parsed_df.withColumns(columns).drop("_envelope")


def parse_envelopes_with_payload(
    messages_df: DataFrame,
    row_type: RowType = NO_FIELDS,
    members: Sequence[str] = ("name", "hostIdentifier", "unixTime"),
) -> DataFrame:
    """Parse the envelope and payload in one pass, keeping each payload in the same row as its message.

    Adds ``envelope``, which is null unless the message is a JSON object, and ``payload``, an array of
    ``row_type`` values in which non-object snapshot elements are null. With a struct ``row_type``,
    the parser skips fields outside the schema.
    """
    schema = string_schema(*[member for member in members if member != "columns"])
    schema = schema.add("columns", row_type).add("snapshot", ArrayType(row_type))
    single_row = col("envelope.columns")
    payload = when(single_row.isNotNull(), array(single_row)).otherwise(
        col("envelope.snapshot")
    )
    return parse_object(messages_df, message_text(), schema, "envelope").withColumn(
        "payload", payload
    )


def first_row() -> Column:
    """Return the first payload row of a parsed message, or null if it has none."""
    return get(array_compact("payload"), 0)


def row_count() -> Column:
    """Return the number of payload rows in a parsed message."""
    return zeroifnull(array_size(array_compact("payload")))


def validate(
    parsed_df: DataFrame, query_names: Sequence[str] = QUERY_NAMES
) -> DataFrame:
    """Add ``query_name``, ``host_id``, ``unix_time`` and a rejection ``reason`` (null for valid reports)."""
    envelope = col("envelope")
    unix_time = parse_digits(envelope["unixTime"], 10)
    reason = (
        when(
            envelope.isNull(), when(byte_count() == 0, "empty").otherwise("not_object")
        )
        .when(
            envelope["name"].isNull() | ~envelope["name"].isin(*query_names),
            "unknown_name",
        )
        .when(~is_filled(envelope["hostIdentifier"]), "no_host")
        .when(unix_time.isNull(), "bad_time")
        .when(row_count() == 0, "no_payload")
    )
    return parsed_df.withColumns(
        {
            "query_name": envelope["name"],
            "host_id": envelope["hostIdentifier"],
            "unix_time": unix_time,
            "reason": reason,
        }
    )


def repair_envelopes(parsed_df: DataFrame) -> DataFrame:
    """Normalize loosely matching query names and fill in missing hosts and invalid times.

    The host falls back to the message key, and the time to the arrival timestamp.
    """
    envelope = col("envelope")
    name, host, event_time = (
        envelope[field] for field in ("name", "hostIdentifier", "unixTime")
    )
    name_matches = [
        when(name.rlike(rf"\A{_loose_match_regex(query)}\z"), query)
        for query in QUERY_NAMES
    ]
    arrival_time = unix_seconds("msg_timestamp").cast("string")
    repaired_envelope = (
        envelope.withField("name", coalesce(*name_matches, name))
        .withField(
            "hostIdentifier",
            when(is_filled(host), host).otherwise(text_columns()["key"]),
        )
        .withField(
            "unixTime",
            when(parse_digits(event_time, 10).isNull(), arrival_time).otherwise(
                event_time
            ),
        )
    )
    return parsed_df.withColumn("envelope", repaired_envelope)


def reports(
    messages_df: DataFrame,
    query_names: Sequence[str] = QUERY_NAMES,
    row_type: RowType = NO_FIELDS,
) -> DataFrame:
    """Return the parsed, valid reports for ``query_names``. Duplicates are retained."""
    if set(query_names) < set(QUERY_NAMES):
        messages_df = messages_df.filter(may_contain_string(*query_names))
    validated_df = validate(
        parse_envelopes_with_payload(messages_df, row_type), query_names
    )
    return validated_df.filter(col("reason").isNull()).drop("reason")


def first_row_fields(
    messages_df: DataFrame, query_names: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per report, with its identifying columns and ``fields`` from its first payload row."""
    reports_df = reports(messages_df, query_names, string_schema(*fields)).withColumn(
        "row", first_row()
    )
    return reports_df.select(
        *ARRIVAL_ORDER, "query_name", "host_id", "unix_time", "row.*"
    )


def payload_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode ``payload`` into a ``row`` column and its position ``pos``, dropping null elements."""
    exploded_df = parsed_df.select("*", posexplode_outer("payload").alias("pos", "row"))
    return exploded_df.filter(col("row").isNotNull()).drop("payload")
