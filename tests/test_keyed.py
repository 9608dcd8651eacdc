"""Test record-level operators and invariants across snapshots, time travel and change data capture."""

from collections import Counter
from dataclasses import replace

import pytest

from tests import awkward_data
from tests.support import create_df, collect_rows
from tideledger.operators import keyed
from tideledger.operators.history import is_live, get_latest_commits, list_commits
from tideledger.operators.keyed import COMMIT_TIME, OP
from tideledger.plans.history import LATER_INSTANT, PAST_INSTANT
from tideledger.sources.trips import TRIP_KEY, TRIP_VALUES, trip_history

ROW_SCHEMA = "id string, ts int, value string"
TRIP_COLUMNS = (*TRIP_KEY, *TRIP_VALUES)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    return trip_history(
        spark,
        awkward_data.write_random_data_sets(tmp_path_factory.mktemp("history"), seed=7),
    )


def test_deduplication_keeps_entire_latest_row_and_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        ROW_SCHEMA,
        [("a", None, "x"), ("a", -1, None), ("b", None, "y"), (None, 1, "z")],
    )
    expected = [("a", -1, None), ("b", None, "y"), (None, 1, "z")]
    assert collect_rows(keyed.latest_per_key(df, ["id"], ["ts"])) == Counter(expected)
    assert collect_rows(keyed.find_duplicate_keys(df, ["id"], ["ts"], "copies")) == {
        ("a", -1, None, 2): 1
    }


@pytest.mark.parametrize("incoming_wins", [True, False])
def test_upsert_updates_inserts_and_preserves_unmatched_rows(
    spark, any_size, incoming_wins
):
    stored_df = create_df(
        spark,
        ROW_SCHEMA,
        [(key, 5, "stored") for key in ("kept", "late", "tied", "newer")],
    )
    latest_rows = [
        ("late", 4, "in"),
        ("tied", 5, "in"),
        ("newer", 7, "in"),
        ("new", 0, "in"),
    ]
    incoming_df = create_df(
        spark, ROW_SCHEMA, [*latest_rows, ("newer", 6, "outranked")]
    )
    merged_df = keyed.upsert(stored_df, incoming_df, ["id"], ["ts"], incoming_wins).rows
    resolved_value = "in" if incoming_wins else "stored"
    expected = {
        "kept": "stored",
        "late": resolved_value,
        "tied": resolved_value,
        "newer": "in",
        "new": "in",
    }
    assert collect_rows(merged_df, "id", "value") == Counter(expected.items())


def test_lookups_do_not_drop_or_duplicate_rows(spark, any_size):
    stored_df = create_df(spark, ROW_SCHEMA, [("a", 1, None), ("b", 1, "y")])
    incoming_df = create_df(
        spark, ROW_SCHEMA, [("a", 2, ""), ("a", 3, ""), ("A", 2, ""), ("A", 3, "")]
    )
    tagged_df = keyed.tag_records(incoming_df, stored_df, ["id"], fetch=["ts"])
    assert collect_rows(tagged_df, "id", "is_stored", "stored_ts") == {
        ("a", True, 1): 2,
        ("A", False, None): 2,
    }
    validated_df = keyed.validate_inserts(
        incoming_df, stored_df, ["id"], ["ts"], "reason"
    )
    expected = [
        ("a", 2, "outranked"),
        ("a", 3, "key_exists"),
        ("A", 2, "outranked"),
        ("A", 3, None),
    ]
    assert collect_rows(validated_df, "id", "ts", "reason") == Counter(expected)


def test_composite_record_key_includes_column_names(spark):
    metadata_df = keyed.with_record_metadata(
        create_df(spark, ROW_SCHEMA, [("a", 1, "x")]), ["id", "ts"], None
    )
    assert collect_rows(metadata_df, keyed.RECORD_KEY, keyed.PARTITION_PATH) == {
        ("id:a,ts:1", "default"): 1
    }


def test_snapshot_is_unaffected_by_partitioning_and_duplicates(history):
    duplicated_history = replace(
        history, versions=history.versions.union(history.versions).repartition(7)
    )
    assert collect_rows(duplicated_history.snapshot()) == collect_rows(
        history.snapshot()
    )


def test_time_travel_to_latest_commit_matches_current_snapshot(history):
    (latest_commit,) = get_latest_commits(history.versions, 1)
    assert collect_rows(history.snapshot(latest_commit)) == collect_rows(
        history.snapshot()
    )


def test_applying_incremental_changes_reproduces_later_snapshot(history):
    changes_df = history.incremental(PAST_INSTANT, LATER_INSTANT)
    merged_df = keyed.upsert(history.snapshot(PAST_INSTANT), changes_df, TRIP_KEY).rows
    assert collect_rows(merged_df.filter(is_live())) == collect_rows(
        history.snapshot(LATER_INSTANT)
    )


def test_undo_since_matches_snapshot_diff(history, any_size):
    past_df = history.snapshot(PAST_INSTANT).select(*TRIP_COLUMNS)
    expected = collect_rows(keyed.diff(history.snapshot(), past_df, TRIP_KEY))
    assert (
        expected
        and collect_rows(history.undo_since(PAST_INSTANT, TRIP_VALUES)) == expected
    )


def test_retention_preserves_snapshots_at_retained_instants(history):
    pruned_history = replace(history, versions=history.retained_from(PAST_INSTANT))
    assert pruned_history.versions.count() < history.versions.distinct().count()
    for instant in (PAST_INSTANT, LATER_INSTANT, None):
        assert collect_rows(pruned_history.snapshot(instant)) == collect_rows(
            history.snapshot(instant)
        )


@pytest.mark.parametrize("count", [0, 1, 51])
def test_lists_latest_and_oldest_commits(spark, count):
    commits = [f"202111240911{second:02d}" for second in range(count)]
    versions_df = create_df(
        spark,
        f"{COMMIT_TIME} string, {OP} string",
        [(commit, "U") for commit in commits * 2],
    )
    assert get_latest_commits(versions_df, 2) == commits[::-1][:2]
    oldest_commits = [
        (commit, 2, commit_no) for commit_no, commit in enumerate(commits[:50], 1)
    ]
    assert sorted(list_commits(versions_df, 50).collect()) == oldest_commits
