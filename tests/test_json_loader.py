"""Test loading batches of JSON lines into a table. The invalid lines are synthetic."""

import json
from collections import Counter

from tests.support import create_df, collect_rows
from tideledger.operators.keyed import COMMIT_TIME
from tideledger.sources.datasets import TRIP_FEED
from tideledger.tables import MERGE_ON_READ, KeyedTable, TableSpec
from tideledger.tables.json_loader import load_json_lines, get_quarantine_table

FIRST, SECOND = "20211123000000", "20211124000000"
SPEC = TableSpec(
    "sku", precombine="seen", partition_by="shop", table_type=MERGE_ON_READ
)
LINES = [
    (FIRST, json.dumps({"sku": "a", "shop": "north", "seen": 9, "stock": 4})),
    (FIRST, json.dumps({"sku": "a", "shop": "north", "seen": 8, "stock": 0})),
    (FIRST, json.dumps({"sku": "b", "seen": 1, "stock": 1})),
    (FIRST, '{"sku": "cut off'),
    (
        SECOND,
        json.dumps({"sku": "b", "shop": "", "seen": 0, "stock": "none", "note": True}),
    ),
    (SECOND, json.dumps({"sku": "", "seen": 1})),
]


def lines(spark, limit=None):
    return create_df(
        spark,
        TRIP_FEED.columns,
        [(line_id, *line) for line_id, line in enumerate(LINES[:limit])],
    )


def test_load_is_resumable_and_idempotent(spark, tmp_path):
    for limit in (4, None, None):
        table = KeyedTable(spark, str(tmp_path), SPEC)
        load_json_lines(lines(spark, limit), table)
    assert [version.instant for version in table.versions()] == [FIRST, SECOND]
    expected = [
        ("a", "north", "4", None, FIRST),
        ("b", "default", "none", True, SECOND),
    ]
    assert collect_rows(
        table.snapshot(), "sku", "shop", "stock", "note", COMMIT_TIME
    ) == Counter(expected)
    rejected = collect_rows(
        get_quarantine_table(table).stored_versions(), "line_id", "reason"
    )
    assert rejected == Counter([(3, "not_object"), (5, "no_record_key")])


def test_replace_overwrites_data_schema_and_quarantine(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SPEC)
    load_json_lines(lines(spark), table)
    load_json_lines(lines(spark, 2), table, replace=True)
    assert collect_rows(table.snapshot(), "sku", "stock") == {("a", 4): 1}
    assert (
        "note" not in table.schema.names
        and get_quarantine_table(table).snapshot().isEmpty()
    )
    load_json_lines(lines(spark, 0), table, replace=True)
    assert table.snapshot().isEmpty()
