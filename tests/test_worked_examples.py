"""Test queries against hand-computed results, using small synthetic inputs with ties and boundary values."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.awkward_data import (
    BOUNDARY_TIME,
    make_message,
    make_snapshot_envelope,
    write_data_sets,
)
from tests.support import collect_rows
from tideledger.operators.messages import (
    CLOCK_QUERY,
    OS_QUERY,
    PACKAGES_QUERY,
    SYSTEM_QUERY,
)
from tideledger.plans import delivery, feed, fleet, history, messages, writes

BASE = "20211101000000"
FIRST = "20211124091107"
SECOND = "20211124091108"
THIRD = "20211124091109"


def trip(uuid, ts, rider=None, path="p"):
    return {
        "partitionpath": path,
        "uuid": uuid,
        "ts": ts,
        "rider": rider,
        "commit_time": BASE,
    }


def make_change(change_id, commit_time, op, uuid, ts, rider=None):
    return {
        **trip(uuid, ts, rider),
        "change_id": change_id,
        "commit_time": commit_time,
        "op": op,
    }


def with_row_numbers(column, rows):
    return [{**row, column: i} for i, row in enumerate(rows)]


def to_messages(*reports):
    return [make_message(offset, value) for offset, value in enumerate(reports)]


def lines(*json_lines):
    return with_row_numbers(
        "line_id", [{"batch_time": FIRST, "json_text": line} for line in json_lines]
    )


VERSIONS = {
    "trips": [
        trip("a", 5, "base"),
        trip("b", 5, "base"),
        trip("a", 5, "elsewhere", path="q"),
    ],
    "trip_log": [
        make_change(1, FIRST, "U", "a", 4, "loses by id"),
        make_change(2, FIRST, "U", "a", 4, "wins"),
        make_change(2, FIRST, "U", "a", 4, "wins"),
        make_change(3, FIRST, "D", "a", None),
        make_change(4, FIRST, "D", "never", 1),
        make_change(5, SECOND, "U", "a", 4, "equal ts"),
        make_change(6, SECOND, "D", "b", 1),
        make_change(7, SECOND, "U", "c", 9, "new"),
        make_change(8, THIRD, "U", "c", 8, "stale"),
    ],
}


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_rows(query, columns, expected, **tables):
        assert collect_rows(
            query(spark, write_data_sets(tmp_path, **tables)), *columns.split()
        ) == Counter(expected)

    return assert_query_rows


def test_commit_statistics(check):
    expected = [(BASE, 3, 3, 0, 0, 0, 3), (FIRST, 4, 0, 1, 0, 1, 3)]
    expected += [(SECOND, 3, 1, 1, 1, 0, 3), (THIRD, 1, 0, 1, 0, 0, 3)]
    check(history.commit_statistics, "*", expected, **VERSIONS)


def test_version_intervals(check):
    expected = [
        ("a", "base", BASE, FIRST, "update"),
        ("a", "wins", FIRST, SECOND, "update"),
        ("a", "equal ts", SECOND, None, None),
        ("a", "elsewhere", BASE, None, None),
        ("b", "base", BASE, SECOND, "delete"),
        ("c", "new", SECOND, THIRD, "update"),
        ("c", "stale", THIRD, None, None),
    ]
    check(
        history.version_intervals,
        "uuid rider valid_from valid_to ended_by",
        expected,
        **VERSIONS,
    )


def test_point_in_time_lookup(check):
    lookups = [
        ("a", "p", 0.999),
        ("a", "", -0.001),
        ("b", None, 0),
        ("c", "p", -1),
        ("c", "q", 9),
        ("A", "p", 0),
    ]
    requests = [
        {
            "subject_kind": "trip",
            "subject_id": uuid,
            "partitionpath": path,
            "requested_at": BOUNDARY_TIME + timedelta(0, seconds),
        }
        for uuid, path, seconds in lookups
    ]
    expected = [(0, "equal ts"), (1, "wins"), (1, "elsewhere")]
    tables = {**VERSIONS, "delete_requests": with_row_numbers("request_id", requests)}
    check(history.point_in_time_lookup, "request_id rider", expected, **tables)


def test_stale_overwrite_audit(check):
    expected = [
        ("p", "a", FIRST, 4, BASE, 5, False),
        ("p", "c", THIRD, 8, SECOND, 9, True),
    ]
    check(history.stale_overwrite_audit, "*", expected, **VERSIONS)


def test_upsert_global_key(check):
    updates = [
        trip("a", 1, "early"),
        trip("a", 1, "moves", ""),
        trip("a", None),
        trip("b", 0, "stays"),
        trip("", 9),
    ]
    existing_trips = [
        *VERSIONS["trips"],
        trip("c", 1, "one"),
        trip("c", 1, "other", "q"),
    ]
    expected = [("default", "a", "moves", True), ("p", "b", "stays", False)]
    expected += [("p", "c", "one", False), ("q", "c", "other", False)]
    tables = {
        "trips": existing_trips,
        "trip_updates": with_row_numbers("update_id", updates),
    }
    check(
        writes.upsert_global_key, "partitionpath uuid rider moved", expected, **tables
    )


def test_upsert_newest_ts_wins(check):
    existing_times = [
        ("tie", 5),
        ("late", 5),
        ("nulls", None),
        ("null", 0),
        ("idle", 1),
    ]
    existing_trips = [trip(uuid, ts, "old") for uuid, ts in existing_times]
    incoming_times = [
        ("tie", 5),
        ("late", 4),
        ("nulls", None),
        ("null", None),
        ("fresh", None),
    ]
    updates = [
        trip("tie", 5, "outranked"),
        *[trip(uuid, ts, "new") for uuid, ts in incoming_times],
    ]
    expected = [
        ("tie", "new", "updated"),
        ("late", "old", "stale"),
        ("nulls", "new", "updated"),
    ]
    expected += [
        ("null", "old", "stale"),
        ("idle", "old", "untouched"),
        ("fresh", "new", "inserted"),
    ]
    tables = {
        "trips": existing_trips,
        "trip_updates": with_row_numbers("update_id", updates),
    }
    check(writes.upsert_newest_ts_wins, "uuid rider outcome", expected, **tables)


def test_os_daily_census(check):
    arrivals = [
        (0, "a", 5, "lost"),
        (0, "a", 5, "1"),
        (2, "a", 4, "late"),
        (2, "b", 1, ""),
        (3, "a", 6, "2"),
    ]
    input_messages = [
        make_message(
            offset,
            make_snapshot_envelope(OS_QUERY, host, unix_time, {"version": version}),
            arrival=BOUNDARY_TIME + timedelta(days),
        )
        for offset, (days, host, unix_time, version) in enumerate(arrivals)
    ]
    daily_versions = [
        (24, "1"),
        (26, "1"),
        (26, "(unknown)"),
        (27, "2"),
        (27, "(unknown)"),
    ]
    expected = [
        (date(2021, 11, day), "(unknown)", version, 1)
        for day, version in daily_versions
    ]
    check(fleet.os_daily_census, "*", expected, messages=input_messages)


def test_schedule_gaps(check):
    runs = [
        make_snapshot_envelope(CLOCK_QUERY, "a", unix_time)
        for unix_time in (158, 0, 29, 29, 59, 108)
    ]
    input_messages = to_messages(
        *runs,
        make_snapshot_envelope(OS_QUERY, "a", 40),
        make_snapshot_envelope(CLOCK_QUERY, "b", 45),
    )
    expected = [(29, 59, 1), (59, 108, 1), (108, 158, 2)]
    check(
        delivery.schedule_gaps,
        "gap_start gap_end missed_runs",
        expected,
        messages=input_messages,
    )


def test_silent_hosts(check):
    at_cutoff = make_message(
        1,
        make_snapshot_envelope(OS_QUERY, "a", 1),
        arrival=BOUNDARY_TIME - timedelta(hours=24),
    )
    before_cutoff = make_message(
        2,
        make_snapshot_envelope(OS_QUERY, "b", 1),
        arrival=BOUNDARY_TIME - timedelta(hours=24, milliseconds=1),
    )
    tables = {
        "messages": [make_message(0, "no report"), at_cutoff, at_cutoff, before_cutoff],
        "devices": [{"host_id": host, "unix_time": 1} for host in "aA"],
    }
    expected = [
        ("a", True, 1, "active"),
        ("b", False, 1, "silent"),
        ("A", True, 0, "never_heard"),
    ]
    check(
        fleet.silent_hosts, "host_id in_devices report_count status", expected, **tables
    )


def test_cloned_host_ids(check):
    host_serials = [
        ("tie", "b"),
        ("tie", "B"),
        ("tie", ""),
        ("tie", ""),
        ("one", "x"),
        ("one", ""),
        *zip(["most"] * 3, "azz"),
    ]
    input_messages = to_messages(
        *[
            make_snapshot_envelope(
                SYSTEM_QUERY, host, 1, {"hardware_serial": serial, "computer_name": "n"}
            )
            for host, serial in host_serials
        ]
    )
    check(
        fleet.cloned_host_ids,
        "*",
        [("tie", 2, 1, 4, "B"), ("most", 2, 1, 3, "z")],
        messages=[input_messages[0], *input_messages],
    )


def test_current_host_inventory(check):
    input_messages = to_messages(
        make_snapshot_envelope(
            SYSTEM_QUERY,
            "a",
            7,
            {"cpu_brand": "outranked", "computer_name": "not filled in"},
        ),
        make_snapshot_envelope(
            SYSTEM_QUERY,
            "a",
            7,
            {"cpu_brand": "first row"},
            {"cpu_brand": "second row"},
        ),
        make_snapshot_envelope(SYSTEM_QUERY, "a", 6, {"cpu_brand": "late"}),
        make_snapshot_envelope(
            PACKAGES_QUERY, "a", 5, {"name": "x"}, {"name": "y"}, {"name": ""}
        ),
        make_snapshot_envelope(PACKAGES_QUERY, "a", 5, {"name": "x"}, {"name": "z"}),
        make_snapshot_envelope(PACKAGES_QUERY, "a", 4, {"name": "removed"}, {}),
        make_snapshot_envelope(PACKAGES_QUERY, "b", 1, {"name": "removed"}),
        make_snapshot_envelope(PACKAGES_QUERY, "b", 2, {"name": ""}),
        make_snapshot_envelope(OS_QUERY, "c", 3, {"name": "os"}),
    )
    expected = [
        ("a", 7, None, "first row", None, 3),
        ("b", 2, None, None, None, 0),
        ("c", 3, None, None, "os", None),
    ]
    columns = "host_id last_seen computer_name cpu_brand os_name package_count"
    check(fleet.current_host_inventory, columns, expected, messages=input_messages)


def test_preview_feed_fares(check):
    feed_rows = lines(
        '{"fare": 21}',
        '{"fare": 21.01, "begin_lon": 3}',
        '{"fare": 22}',
        '{"fare": 99',
        '{"fare": null}',
    )
    check(
        feed.preview_feed_fares,
        "line_id fare begin_lon",
        [(1, 21.01, 3.0), (2, 22.0, None)],
        trip_feed=feed_rows,
    )


@pytest.mark.parametrize(
    "query", [feed.trips_bootstrap_load, feed.trips_write_then_read_history]
)
def test_handles_json_fields_that_collide_with_output_columns(check, query):
    check(
        query,
        "uuid commit_time",
        [("a", FIRST)],
        trip_feed=lines('{"uuid": "a", "commit_time": 1, "op": 2}'),
    )


def test_ratings_preserve_original_number_format(check):
    ratings = ["4.50", "1e1", "4"]
    feed_rows = lines(
        *[f'{{"uuid": "{rating}", "rating": {rating}}}' for rating in ratings]
    )
    check(feed.upsert_with_new_columns, "rating", zip(ratings), trip_feed=feed_rows)


@pytest.mark.parametrize(
    ("query", "name", "types"),
    [
        (
            messages.flatten_clock_inferred,
            CLOCK_QUERY,
            {"n": "double", "on": "boolean", "s": "string", "z": "bigint"},
        ),
        (
            messages.flatten_os_by_first_row,
            OS_QUERY,
            {"n": "bigint", "on": "boolean", "s": "string"},
        ),
    ],
)
def test_inferred_types(spark, tmp_path, query, name, types):
    input_messages = to_messages(
        make_snapshot_envelope(name, "a", 1, {"n": 1, "on": True, "s": "1"}),
        make_snapshot_envelope(name, "a", 2, {"n": 1.5, "s": 2, "z": 3}),
    )
    assert (
        dict(
            query(spark, write_data_sets(tmp_path, messages=input_messages)).dtypes[5:]
        )
        == types
    )
