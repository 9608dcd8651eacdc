"""Test the files and tables that the built-in jobs write to storage."""

from collections import Counter

import pytest

from tests import awkward_data
from tests.awkward_data import make_message, make_snapshot_envelope, write_data_sets
from tests.support import assert_matches_sql, collect_rows
from tideledger.operators.messages import OS_QUERY
from tideledger.plans import delivery, erasure, messages, writes, writes_sql
from tideledger.plans.history import PAST_INSTANT
from tideledger.session import temporary_settings
from tideledger.sources.datasets import (
    DEVICES,
    MESSAGES,
    PACKAGE_HISTORY,
    TRIP_UPDATES,
    TRIPS,
)
from tideledger.sources.trips import select_trip_columns, trip_history
from tideledger.tables import KeyedTable


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return awkward_data.write_random_data_sets(
        tmp_path_factory.mktemp("inputs"), seed=11
    )


@pytest.fixture
def written_table(spark, tmp_path):
    """Set a per-test checkpoint directory and yield a function that opens the only table written there."""

    def open_table():
        (versions_dir,) = tmp_path.glob("*/versions")
        return KeyedTable(spark, str(versions_dir.parent))

    # By default, Spark rejects changes to the checkpoint directory of a running session.
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            yield open_table


def test_union_of_accepted_and_quarantined_messages_matches_input(
    spark, inputs, tmp_path
):
    messages.quarantine_messages(spark, inputs, str(tmp_path / "checked"))
    stored_df = spark.read.parquet(str(tmp_path / "checked"))
    assert collect_rows(stored_df, *MESSAGES.schema.names) == collect_rows(
        MESSAGES.read(spark, inputs)
    )
    assert stored_df.filter("(table = 'accepted') != (reason IS NULL)").isEmpty()


def test_merges_sketches_from_separate_runs(spark, tmp_path):
    for run, hosts in enumerate(["ab", "bc"]):
        input_messages = [
            make_message(offset, make_snapshot_envelope(OS_QUERY, host, 1))
            for offset, host in enumerate(hosts)
        ]
        data_dir = write_data_sets(tmp_path / f"input{run}", messages=input_messages)
        delivery.approx_active_hosts(spark, data_dir, str(tmp_path / f"sketches{run}"))
    merged_df = delivery.active_hosts(
        spark.read.parquet(*map(str, tmp_path.glob("sketches*")))
    )
    assert collect_rows(
        merged_df.filter("period = 'all'"), "report_count", "approx_hosts"
    ) == {(4, 3): 1}


def test_previous_version_is_readable_after_upsert(spark, sample_dir, written_table):
    writes.upsert_copy_on_write(spark, sample_dir)
    table = written_table()
    assert collect_rows(
        select_trip_columns(table.snapshot("20211115000000"))
    ) == collect_rows(TRIPS.read(spark, sample_dir))
    initial_version, upsert_version = table.versions()
    assert initial_version.parts & upsert_version.parts


def test_partitions_are_plain_parquet_within_file_size_limit(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "target")
    rows = writes.write_bounded_partition_folders(
        spark, sample_dir, 20_000, 3, output_dir
    ).collect()
    assert (
        max(row.file_count for row in rows) > 3
        and max(row.largest_file_bytes for row in rows) <= 20_000
    )
    assert collect_rows(
        spark.read.parquet(output_dir), *TRIPS.schema.names
    ) == collect_rows(TRIPS.read(spark, sample_dir))


def test_published_snapshot_has_each_live_row_once_in_its_partition(
    spark, inputs, tmp_path
):
    output_dir = tmp_path / "target"
    published_df = writes.publish_plain_snapshot(spark, inputs, str(output_dir))
    with pytest.raises(FileExistsError):
        writes.publish_plain_snapshot(spark, inputs, str(output_dir))
    assert_matches_sql(published_df.drop("folder"), writes_sql.LIVE_TRIPS, inputs)
    partition_dirs = dict(collect_rows(published_df, "partitionpath", "folder").keys())
    assert sorted(partition_dirs.values()) == sorted(
        path.name for path in output_dir.glob("partitionpath=*")
    )
    assert {"", "__x", "0042"} <= set(partition_dirs)


def test_insert_only_write_inserts_or_rejects_every_row(spark, inputs, written_table):
    inserted_count = (
        writes.insert_unique_keys(spark, inputs).count()
        - TRIPS.read(spark, inputs).count()
    )
    reject_reasons = collect_rows(
        spark.read.parquet(f"{written_table().path}/set_aside"), "reason"
    )
    assert set(reject_reasons) == {("no_record_key",), ("outranked",), ("key_exists",)}
    assert (
        inserted_count + reject_reasons.total()
        == TRIP_UPDATES.read(spark, inputs).count()
    )


def test_time_travel_excludes_erased_rider_and_superseded_versions(
    spark, inputs, tmp_path
):
    erasure.erase_riders_from_history(spark, inputs, str(tmp_path))
    for instant in (PAST_INSTANT, None):
        before_df, after_df = (
            select_trip_columns(trip_history(spark, d).snapshot(instant))
            for d in (inputs, str(tmp_path))
        )
        assert not before_df.filter("rider = 'r1'").isEmpty()
        assert collect_rows(after_df) == collect_rows(
            before_df.filter("rider IS DISTINCT FROM 'r1'")
        )


def test_erase_hosts_reports_actual_deleted_row_counts(spark, inputs, tmp_path):
    reported_counts = Counter()
    for _, table_name, rows_removed in erasure.erase_hosts(
        spark, inputs, str(tmp_path)
    ).collect():
        reported_counts[table_name] += rows_removed
    for dataset in (MESSAGES, DEVICES, PACKAGE_HISTORY):
        deleted_count = (
            dataset.read(spark, inputs).count()
            - dataset.read(spark, str(tmp_path)).count()
        )
        assert deleted_count == reported_counts[dataset.name] > 0
