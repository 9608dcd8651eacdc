"""Test streaming jobs with restarts, redelivery and late data. All messages are synthetic."""

import json
import logging
import random
from collections import Counter
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.awkward_data import (
    BOUNDARY_TIME,
    make_message,
    make_snapshot_envelope,
    write_rows,
)
from tests.support import get_physical_plan, collect_rows
from tideledger.functions.times import DAY_SECONDS, current_instant
from tideledger.operators.messages import CLOCK_QUERY, OS_QUERY, SYSTEM_QUERY
from tideledger.plans.ingest import stored_message_counts
from tideledger.sources.datasets import MESSAGES, TRIP_LOG
from tideledger.sources.replay import read_folder_stream, replay
from tideledger.streaming.ingest import (
    EventIngest,
    HostItemIngest,
    PayloadRowIngest,
    SnapshotIngest,
)
from tideledger.streaming.job import FailureInjectionJob, build_day_range_filter
from tideledger.streaming.monitors import (
    HourlyCounts,
    LatestReports,
    ResendFilter,
    RouteMetrics,
)
from tideledger.streaming.replica import TripReplica
from tideledger.streaming.timelines import (
    HardwareChanges,
    HardwareOsPairs,
    HostSessions,
)
from tideledger.tables import TABLE_TYPES, KeyedTable


class StreamFeeder:
    """Deliver batches to a streaming job, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, folder, job_type, dataset=MESSAGES, **job_options):
        self.inbox = folder / "inbox"
        self.new_job = lambda: job_type(spark, str(folder / "output"), **job_options)
        self.stream = lambda: read_folder_stream(spark, dataset, str(self.inbox))
        self.dataset = dataset
        self.numbers = count()

    def deliver(self, *rows, interrupted=False):
        """Process a batch. If ``interrupted``, first inject a failure between the write and the checkpoint."""
        write_rows(
            self.dataset, list(rows), self.inbox / f"{next(self.numbers)}.parquet"
        )
        if interrupted:
            assert FailureInjectionJob(self.new_job(), last_batch=0).run(self.stream())
        job = self.new_job()
        job.catch_up(self.stream())
        return job


def event(query, **columns):
    return {"name": query, "hostIdentifier": "h", "unixTime": 1, "columns": columns}


@pytest.mark.parametrize("table_type", TABLE_TYPES)
def test_event_ingest_keeps_latest_arrival_across_batches(
    spark, tmp_path, caplog, table_type
):
    caplog.set_level(logging.INFO, "tideledger")
    feeder = StreamFeeder(spark, tmp_path, EventIngest, table_type=table_type)
    feeder.deliver(
        make_message(5, event(CLOCK_QUERY, timestamp="t1", weekday="kept")),
        make_message(6, "unrouted"),
    )
    job = feeder.deliver(
        make_message(1, event(CLOCK_QUERY, timestamp="t1", weekday="earlier")),
        make_message(7, event(OS_QUERY, timestamp="t2", version="")),
        make_message(8, event(OS_QUERY, version="keyless")),
    )
    stored_rows = collect_rows(job.events.snapshot(), "timestamp", "weekday", "version")
    assert stored_rows == Counter([("t1", "kept", None), ("t2", None, "")])
    assert collect_rows(job.quarantine.snapshot(), "msg_offset", "reason") == {
        (8, "no_record_key"): 1
    }
    assert "Batch 0: 2 rows" in caplog.text and "Batch 1: 3 rows" in caplog.text


def test_snapshot_ingest_stores_message_and_first_row_with_blanks_filled(
    spark, tmp_path
):
    first_row = {
        "build": "",
        "quote": 'ends in "',
        "timestamp": "dropped",
        "key": "own",
    }
    message = make_message(
        1,
        make_snapshot_envelope(OS_QUERY, "h", 1, first_row, {"build": "second"}),
        key="h",
    )
    job = StreamFeeder(spark, tmp_path, SnapshotIngest).deliver(
        message, make_message(2, f"status of {CLOCK_QUERY}")
    )
    (row,) = job.tables[OS_QUERY].snapshot().collect()
    assert (row.key, row.value, row.timestamp) == (
        "h",
        message["msg_value"].decode(),
        "2021-11-24 09:11:08",
    )
    assert (row.build, row.quote, row.payload_key) == ("temp", 'ends in "', "own")
    assert "dropped" not in tuple(row)
    assert [query for query, table in job.tables.items() if table.exists] == [OS_QUERY]
    assert collect_rows(job.quarantine.snapshot(), "msg_offset", "reason") == {
        (2, "not_object"): 1
    }


def test_ingest_respects_max_file_size(spark, sample_dir, tmp_path):
    job = SnapshotIngest(spark, str(tmp_path), max_file_bytes=64_000)
    job.catch_up(
        read_folder_stream(
            spark, MESSAGES, sample_dir, pathGlobFilter="messages.parquet"
        )
    )
    file_sizes = [
        path.stat().st_size
        for query in job.tables
        for path in (tmp_path / query).rglob("*.parquet")
    ]
    assert len(file_sizes) > 12 and max(file_sizes) <= 64_000


def test_payload_ingest_is_idempotent_and_supports_schema_evolution(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, PayloadRowIngest)
    first_message = make_message(
        1, make_snapshot_envelope(OS_QUERY, "h", 1, {"a": "1"}, {"a": "2"})
    )
    feeder.deliver(first_message, make_message(2, None), interrupted=True)
    job = feeder.deliver(make_message(3, event(OS_QUERY, name="clashes")))
    stored_rows = collect_rows(
        job.tables[OS_QUERY].stored_versions(),
        "offset",
        "pos",
        "a",
        "payload_name",
        "name",
    )
    expected = [(1, 0, "1", None), (1, 1, "2", None), (3, 0, None, "clashes")]
    assert stored_rows == Counter((*row, OS_QUERY) for row in expected)
    assert collect_rows(job.quarantine.stored_versions(), "reason") == {("empty",): 1}
    assert (
        feeder.deliver(first_message, first_message).tables[OS_QUERY].snapshot().count()
        == 3
    )


def test_stored_message_counts_avoids_count_distinct(spark, tmp_path):
    messages = [
        make_message(
            offset, make_snapshot_envelope(OS_QUERY, "h", 1, {"a": "1"}, {"a": "2"})
        )
        for offset in (0, 63, 64, 63, 200)
    ]
    counts_df = stored_message_counts(
        StreamFeeder(spark, tmp_path, PayloadRowIngest).deliver(
            *messages, make_message(1, None)
        )
    )
    actual = collect_rows(
        counts_df,
        "destination",
        "message_count",
        "row_count",
        "first_offset",
        "last_offset",
    )
    assert actual == Counter([(OS_QUERY, 4, 8, 0, 200), ("quarantine", 1, 1, 1, 1)])
    assert "count(distinct" not in get_physical_plan(counts_df)


@pytest.mark.parametrize(
    "job_type", [EventIngest, SnapshotIngest, PayloadRowIngest, HostItemIngest]
)
def test_adversarial_payloads_cause_no_batch_failure_or_data_loss(
    spark, tmp_path, job_type
):
    # Deliberately adversarial JSON fields. The last is nested too deeply to be accepted as JSON.
    json_fragments = [
        b'"twice": 1, "twice": 2',
        '"*": 1, "tımestamp": 1, "id": 1, "İD": 1, "_metadata": 1, "_salt": 1, "a,;(){}=\\n": 1'.encode(),
        b'"huge": 1e999, "long": ' + b"9" * 900,
        b'"bytes": "\xff\xfe"',
        ", ".join(f'"field{i}": 1.50' for i in range(2_500)).encode(),
        b'"deep": ' + b"[" * 5_000 + b"]" * 5_000,
    ]
    messages = []
    for i, fragment in enumerate(json_fragments):
        envelope = {
            **event(OS_QUERY, timestamp=i, rest=None),
            "hostIdentifier": f"host{i}",
        }
        value = json.dumps(envelope).encode().replace(b'"rest": null', fragment)
        messages.append(
            make_message(i, value, arrival=BOUNDARY_TIME + timedelta(seconds=i))
        )
    job = StreamFeeder(spark, tmp_path, job_type).deliver(*messages)
    tables = [
        KeyedTable(spark, str(versions_dir.parent))
        for versions_dir in tmp_path.glob("output/*/versions")
    ]
    assert sum(len(table.snapshot().collect()) for table in tables) == len(messages)
    assert collect_rows(job.quarantine.snapshot(), "msg_offset") == {
        (len(messages) - 1,): 1
    }


def test_merge_on_read_table_is_compacted_and_cleaned_during_ingest(spark, tmp_path):
    messages = [
        make_message(offset, event(OS_QUERY, version=str(offset)))
        for offset in range(6)
    ]
    write_rows(MESSAGES, messages, MESSAGES.path(str(tmp_path)))
    job = HostItemIngest(spark, str(tmp_path / "output"), compact_every=2)
    with replay(spark, MESSAGES, str(tmp_path), batches=6) as source:
        job.catch_up(source.stream())
    versions = job.items.versions()
    assert {version.operation for version in versions} == {"append", "compact", "clean"}
    assert (
        len({version.instant for version in versions}) == 4
        and job.items.unused_folders() == []
    )
    assert collect_rows(job.items.snapshot(), "payload.version") == {("5",): 1}


def test_multi_file_dataset_is_replayed_in_place(spark, tmp_path):
    for offset, name in enumerate(["a[1], b", "c", "d", "e"]):
        write_rows(
            MESSAGES,
            [make_message(offset, "x")],
            f"{MESSAGES.path(str(tmp_path))}/{name}.parquet",
        )
    job = RouteMetrics(spark, str(tmp_path / "output"))
    with replay(spark, MESSAGES, str(tmp_path)) as source:
        assert source.folder == MESSAGES.path(str(tmp_path))
        job.backfill(source)
    assert collect_rows(job.metrics.snapshot(), "batch_id", "row_count") == {
        (batch_id, 1): 1 for batch_id in range(4)
    }


def test_late_report_does_not_overwrite_newer_report(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LatestReports)
    feeder.deliver(
        make_message(1, make_snapshot_envelope(OS_QUERY, "a", 10**9)),
        make_message(2, make_snapshot_envelope(OS_QUERY, "b", 1)),
    )
    job = feeder.deliver(
        make_message(3, make_snapshot_envelope(OS_QUERY, "a", 0)),
        make_message(4, make_snapshot_envelope(OS_QUERY, "b", 2)),
    )
    assert collect_rows(job.latest.snapshot(), "host_id", "msg_offset") == Counter(
        [("a", 1), ("b", 4)]
    )


def test_duplicate_report_is_dropped_regardless_of_delay(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, ResendFilter)
    feeder.deliver(make_message(1, make_snapshot_envelope(OS_QUERY, "a", 1)))
    duplicate = make_message(
        2,
        make_snapshot_envelope(OS_QUERY, "a", 1),
        arrival=BOUNDARY_TIME + timedelta(days=400),
    )
    job = feeder.deliver(
        duplicate,
        make_message(3, make_snapshot_envelope(OS_QUERY, "a", 2)),
        interrupted=True,
    )
    assert collect_rows(job.first_copies.stored_versions(), "msg_offset") == {
        (1,): 1,
        (3,): 1,
    }


def test_late_report_updates_past_window_exactly_once(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, HourlyCounts)
    first_message = make_message(1, make_snapshot_envelope(OS_QUERY, "a", 0))
    feeder.deliver(
        first_message, make_message(2, make_snapshot_envelope(OS_QUERY, "a", 10**9))
    )
    late_messages = [
        make_message(3, make_snapshot_envelope(OS_QUERY, "a", 3_599, {}, {})),
        make_message(4, make_snapshot_envelope(OS_QUERY, "b", 1)),
    ]
    job = feeder.deliver(first_message, *late_messages, interrupted=True)
    counts = collect_rows(
        job.windows.snapshot(), "report_count", "host_count", "payload_rows"
    )
    assert counts == Counter([(3, 2, 4), (1, 1, 1)])


@pytest.mark.parametrize(
    ("job_type", "table"), [(HostSessions, "sessions"), (HourlyCounts, "windows")]
)
def test_state_scales_with_offset_blocks_and_out_of_order_duplicates_count_once(
    spark, tmp_path, job_type, table
):
    messages = [
        make_message(
            offset, make_snapshot_envelope(OS_QUERY, f"host{offset % 3}", 10 * offset)
        )
        for offset in range(640)
    ] * 2
    random.Random(0).shuffle(messages)
    feeder = StreamFeeder(spark, tmp_path, job_type)
    feeder.deliver(*messages[:600])
    job = feeder.deliver(*messages[600:])
    assert job.seen.snapshot().count() == 10
    expected_counts = [360, 280] if table == "windows" else [214, 213, 213]
    assert collect_rows(getattr(job, table).snapshot(), "report_count") == Counter(
        zip(expected_counts)
    )


def test_day_range_filter_covers_sparse_days_with_bounded_range_count(spark):
    times_df = spark.range(300).select(
        (col("id") * col("id") * DAY_SECONDS + 5).alias("unix_time")
    )
    ranges = []
    predicate = build_day_range_filter(
        times_df,
        lambda *bounds: ranges.append(bounds) or col("unix_time").between(*bounds),
    )
    assert len(ranges) == 16 and times_df.filter(predicate).count() == 300


def test_single_wide_event_retains_all_fields(spark, tmp_path):
    fields = {f"a{i}": str(i) for i in range(2_100)}
    job = StreamFeeder(spark, tmp_path, EventIngest).deliver(
        make_message(1, event(OS_QUERY, **fields, timestamp="t"))
    )
    assert (
        job.events.snapshot().first().asDict().items()
        >= {**fields, "timestamp": "t"}.items()
    )


@pytest.mark.parametrize(
    ("job_type", "table"), [(EventIngest, "events"), (SnapshotIngest, CLOCK_QUERY)]
)
def test_write_amplification_stays_bounded_as_table_grows(
    spark, tmp_path, job_type, table
):
    times = [BOUNDARY_TIME + timedelta(minutes=6 * i) for i in range(120)]
    messages = [
        make_message(n, event(CLOCK_QUERY, timestamp=f"{time:%c} UTC"), arrival=time)
        for n, time in enumerate(times)
    ]
    write_rows(
        MESSAGES,
        random.Random(0).sample(messages, len(messages)),
        MESSAGES.path(str(tmp_path)),
    )
    with replay(spark, MESSAGES, str(tmp_path), batches=12) as source:
        job_type(spark, str(tmp_path), retain_commits=0).catch_up(source.stream())
    commit_dirs = (tmp_path / table / "data").iterdir()
    rows_per_commit = [
        sum(pq.read_metadata(path).num_rows for path in commit_dir.rglob("*.parquet"))
        for commit_dir in commit_dirs
    ]
    assert len(rows_per_commit) == 12 and max(rows_per_commit) <= 20
    output_table = KeyedTable(spark, str(tmp_path / table))
    assert (
        len(output_table.versions()) == 12
        and output_table.snapshot(current_instant()).count() == 120
    )


def test_typed_rows_merges_inferred_types_across_batches(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, PayloadRowIngest)
    feeder.deliver(
        make_message(
            1, event(OS_QUERY, cores=4, load=1, mixed=1.5, quoted="4", gpu={"n": 1})
        )
    )
    job = feeder.deliver(
        make_message(
            2,
            event(OS_QUERY, load=0.5, mixed="x", gpu={"on": True}, disks=[1], none={}),
        )
    )
    result_df = (
        job.typed_rows(OS_QUERY)
        .orderBy("offset")
        .select("cores", "load", "mixed", "quoted", "gpu", "disks", "none")
    )
    expected_types = [
        "bigint",
        "double",
        "string",
        "string",
        "struct<n:bigint,on:boolean>",
        "array<bigint>",
        "struct<>",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == expected_types
    first_row, second_row = result_df.collect()
    assert first_row == (4, 1.0, "1.5", "4", (1, None), None, None)
    assert second_row == (None, 0.5, "x", None, (None, True), [1], ())


def test_typed_rows_parses_only_non_string_columns(spark, tmp_path):
    first_message = make_message(
        1, event(OS_QUERY, fits=-1, overflows=1, text='"1"', unset=None)
    )
    second_message = make_message(
        2, event(OS_QUERY, fits=2**63 - 1, overflows=2**63, text="true")
    )
    typed_df = (
        StreamFeeder(spark, tmp_path, PayloadRowIngest)
        .deliver(first_message, second_message)
        .typed_rows(OS_QUERY)
    )
    result_df = typed_df.select("fits", "overflows", "text", "unset")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_rows(result_df) == Counter(
        [(-1, 1.0, '"1"', None), (2**63 - 1, 2.0**63, "true", None)]
    )
    plan_above_scan, _ = get_physical_plan(typed_df.select("text")).split("FileScan")
    assert "json" not in plan_above_scan.lower()


def test_registered_views_reflect_new_batches(spark, tmp_path):
    job = PayloadRowIngest(spark, str(tmp_path / "output"))
    first_message = make_message(1, event(OS_QUERY, a="1"))
    job.register_views()
    assert spark.table("os_rows").isEmpty()
    for i, batch in enumerate(
        [[first_message], [first_message, make_message(2, event(OS_QUERY, b="2"))]]
    ):
        write_rows(MESSAGES, batch, tmp_path / "inbox" / f"{i}.parquet")
        job.catch_up(read_folder_stream(spark, MESSAGES, str(tmp_path / "inbox")))
    assert collect_rows(spark.sql("SELECT a, b FROM os_rows")) == Counter(
        [("1", None), (None, "2")]
    )


def test_interrupted_quarantine_reprocessing_causes_no_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    repairable_event = {"name": OS_QUERY.replace("_", "."), "columns": {"a": "1"}}
    job = StreamFeeder(spark, tmp_path, PayloadRowIngest).deliver(
        make_message(1, repairable_event, key="h"), make_message(2, "{")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job.quarantine, "delete", lambda keys: 1 / 0)
        job.reprocess_quarantine()
    assert job.quarantine.snapshot().count() == 2
    job.reprocess_quarantine()
    stored_rows = collect_rows(
        job.tables[OS_QUERY].snapshot(), "hostIdentifier", "unixTime", "a", "_repaired"
    )
    assert stored_rows == {("h", "1637745068", "1", True): 1}
    assert collect_rows(job.quarantine.snapshot(), "msg_offset") == {(2,): 1}


def test_late_report_merges_adjacent_sessions(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, HostSessions)
    messages = [
        make_message(unix_time, make_snapshot_envelope(OS_QUERY, "a", unix_time))
        for unix_time in (0, 600, 901)
    ]
    assert feeder.deliver(*messages).sessions.snapshot().count() == 3
    job = feeder.deliver(
        make_message(300, make_snapshot_envelope(CLOCK_QUERY, "a", 300)),
        messages[0],
        interrupted=True,
    )
    sessions = collect_rows(
        job.sessions.snapshot(), "session_start", "session_end", "report_count"
    )
    assert sessions == Counter([(0, 600, 3), (901, 901, 1)])


def test_late_report_backdates_hardware_change_across_days(spark, tmp_path):
    def make_cpu_report(day, second, brand):
        unix_time = day * DAY_SECONDS + second
        return make_message(
            10 * day + second,
            make_snapshot_envelope(SYSTEM_QUERY, "a", unix_time, {"cpu_brand": brand}),
        )

    feeder = StreamFeeder(spark, tmp_path, HardwareChanges)
    feeder.deliver(
        make_cpu_report(1, 0, "first"),
        make_cpu_report(1, 1, "old"),
        make_cpu_report(9, 0, "new"),
        make_cpu_report(9, 1, "last"),
    )
    job = feeder.deliver(make_cpu_report(5, 0, "new"), interrupted=True)
    expected = [(11, "first", "old"), (50, "old", "new"), (91, "new", "last")]
    assert collect_rows(
        job.changes.snapshot(), "msg_offset", "old_value", "new_value"
    ) == Counter(expected)


def test_late_os_report_is_joined_across_midnight(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, HardwareOsPairs)
    feeder.deliver(
        *[
            make_message(
                seconds,
                make_snapshot_envelope(SYSTEM_QUERY, "a", DAY_SECONDS + seconds),
            )
            for seconds in (59, 60)
        ]
    )
    feeder.deliver(
        make_message(
            1, make_snapshot_envelope(OS_QUERY, "a", DAY_SECONDS - 1, {"name": "os"})
        ),
        interrupted=True,
    )
    job = feeder.deliver(
        make_message(0, make_snapshot_envelope(SYSTEM_QUERY, "a", DAY_SECONDS))
    )
    pairs = collect_rows(job.pairs.snapshot(), "msg_offset", "os_name")
    assert pairs == Counter([(0, "os"), (59, "os"), (60, None)])


def test_late_change_does_not_restore_deleted_trip(spark, tmp_path):
    def make_change(change_id, op):
        commit_time = f"2021111500000{change_id}"
        return {
            "change_id": change_id,
            "commit_time": commit_time,
            "op": op,
            "uuid": "u",
            "partitionpath": "p",
        }

    feeder = StreamFeeder(spark, tmp_path, TripReplica, TRIP_LOG)
    feeder.deliver(make_change(2, "D"))
    assert feeder.deliver(make_change(1, "U")).replica.snapshot().isEmpty()
    assert collect_rows(
        feeder.deliver(make_change(3, "U"), make_change(2, "D")).replica.snapshot(),
        "change_id",
    ) == {(3,): 1}
