"""Routing, validating and flattening messages. All test messages are synthetic."""

import json
from collections import Counter
from unittest.mock import MagicMock

from pyspark.sql.functions import col

from tests.awkward_data import BOUNDARY_TIME, make_message, make_snapshot_envelope
from tests.support import create_df, collect_rows
from tideledger.functions.json import STRING_MAP_TYPE
from tideledger.operators import messages as ops
from tideledger.operators.messages import CLOCK_QUERY, OS_QUERY, SYSTEM_QUERY, UNROUTED
from tideledger.operators.payloads import PayloadColumns, summarize_routes
from tideledger.sources import broker
from tideledger.sources.datasets import MESSAGES


def topic(spark, *values):
    return create_df(
        spark,
        MESSAGES.columns,
        [make_message(*entry).values() for entry in enumerate(values)],
    )


def collect_by_offset(df, column):
    return [row[1] for row in sorted(df.select("msg_offset", column).collect())]


def test_normalize_preserves_64_bit_offsets_and_replaces_invalid_utf8(spark):
    df = create_df(spark, MESSAGES.columns, [make_message(2**31, b" a\xff ").values()])
    assert ops.normalize(df).first() == (
        None,
        f" a{chr(0xFFFD)} ",
        "t",
        0,
        2**31,
        "2021-11-24 09:11:08",
    )


def test_loose_routing_matches_more_messages_than_exact_routing(spark):
    messages_df = topic(
        spark,
        {"name": SYSTEM_QUERY},
        {"name": SYSTEM_QUERY + "0"},
        {"name": SYSTEM_QUERY.replace("_", "X")},
        {"name": OS_QUERY, "note": CLOCK_QUERY},
        f"status of {OS_QUERY}",
        {"name": SYSTEM_QUERY.upper()},
        None,
    )
    expected_loose = [[SYSTEM_QUERY]] * 3 + [
        [CLOCK_QUERY, OS_QUERY],
        [OS_QUERY],
        [],
        [],
    ]
    assert collect_by_offset(messages_df, ops.loosely_matched_names()) == expected_loose
    expected_exact = [
        SYSTEM_QUERY,
        UNROUTED,
        UNROUTED,
        OS_QUERY,
        UNROUTED,
        UNROUTED,
        UNROUTED,
    ]
    assert collect_by_offset(ops.with_route(messages_df), "route") == expected_exact


def test_validate_reports_first_failure_reason(spark):
    valid_envelope = make_snapshot_envelope(SYSTEM_QUERY, "host", 5)
    cases = [
        (valid_envelope, None),
        (
            {
                **valid_envelope,
                "unixTime": "0000000005",
                "snapshot": None,
                "columns": {},
            },
            None,
        ),
        (None, "empty"),
        ("", "empty"),
        (" ", "not_object"),
        (json.dumps(valid_envelope)[:-1], "not_object"),
        ({}, "unknown_name"),
        ({**valid_envelope, "hostIdentifier": "", "unixTime": None}, "no_host"),
        ({**valid_envelope, "unixTime": 5.0, "snapshot": []}, "bad_time"),
        ({**valid_envelope, "snapshot": [1, None], "columns": "{}"}, "no_payload"),
    ]
    validated_df = ops.validate(
        ops.parse_envelopes_with_payload(topic(spark, *[value for value, _ in cases]))
    )
    assert collect_by_offset(validated_df, "reason") == [reason for _, reason in cases]


def test_payload_rows_preserve_message_metadata_and_position(spark):
    messages_df = topic(
        spark,
        make_snapshot_envelope(
            OS_QUERY, "a", 1, 7, {"v": "first"}, None, {"v": "second"}
        ),
        {
            **make_snapshot_envelope(OS_QUERY, "b", 2, {"v": "ignored"}),
            "columns": {"v": "event"},
        },
    ).repartition(2)
    payload_df = ops.payload_rows(ops.reports(messages_df, row_type=STRING_MAP_TYPE))
    expected = [(0, "a", 1, "first"), (0, "a", 3, "second"), (1, "b", 0, "event")]
    assert collect_rows(
        payload_df, "msg_offset", "host_id", "pos", col("row")["v"]
    ) == Counter(expected)
    assert collect_by_offset(
        ops.first_row_fields(messages_df, [OS_QUERY], ["v"]), "v"
    ) == ["first", "event"]


def test_unicode_escaped_name_passes_text_prefilter(spark):
    text = json.dumps(make_snapshot_envelope(SYSTEM_QUERY, "a", 1)).replace(
        "query", "\\u00" + "71uery"
    )
    assert ops.reports(topic(spark, text), [SYSTEM_QUERY]).count() == 1


def spread(spark, payload, records, existing_columns=()):
    routed_df = create_df(
        spark,
        "route string, row map<string,string>",
        [("r", record) for record in records],
    )
    return routed_df.select(
        *payload.spread(summarize_routes(routed_df)["r"], existing_columns)
    )


def test_colliding_payload_fields_get_unique_column_names(spark):
    record = {
        name: f"of {name}"
        for name in ("key", "KEY", "payload_key", "name", "Name", "a.b", "_op", "")
    }
    payload = PayloadColumns(reserved=["key"])
    flattened_df = spread(spark, payload, [record])
    assert len({name.lower() for name in flattened_df.columns} - {"key", "_op"}) == len(
        record
    )
    value_columns = [payload.value(name, flattened_df.columns) for name in record]
    assert flattened_df.select(*value_columns).first() == tuple(record.values())
    assert sorted(payload.fields(flattened_df.columns).values()) == sorted(record)


def test_broker_stream_is_rate_limited_by_default():
    assert (
        broker.build_broker_options("broker.invalid:9092")["maxOffsetsPerTrigger"]
        == "10000000"
    )


def test_broker_stream_starts_at_earliest_offsets_and_tolerates_data_loss(spark):
    kafka_df = create_df(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
        [(b"k", b"v", "t", 3, 2**40, BOUNDARY_TIME)],
    )
    mock_spark = MagicMock()
    reader = mock_spark.readStream.format.return_value
    reader.options.return_value.load.return_value = kafka_df
    stream_df = broker.read_broker_stream(
        mock_spark, "broker.invalid:9092", "hosts", {"maxOffsetsPerTrigger": "10"}
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "hosts",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10",
    }
    assert stream_df.schema == MESSAGES.schema
    assert collect_rows(stream_df, "msg_partition", "msg_offset", "msg_value") == {
        (3, 2**40, b"v"): 1
    }
