"""Keyed tables: both table types against a reference dict, table maintenance, and write atomicity."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import create_df, collect_rows
from tideledger.operators.keyed import COMMIT_TIME, OP, PARTITION_PATH, RECORD_KEY
from tideledger.tables import (
    MERGE_ON_READ,
    TABLE_TYPES,
    BatchId,
    HistoryExpired,
    KeyedTable,
    TableSpec,
)

ROW_SCHEMA = "part string, id string, ts int"
COLUMNS = ("part", "id", "ts")
SPEC = TableSpec("id", precombine="ts", partition_by="part")
MERGE_ON_READ_SPEC = replace(SPEC, table_type=MERGE_ON_READ)

parametrize_table_types = pytest.mark.parametrize("table_type", TABLE_TYPES)


def day(day_of_month):
    return f"202111{day_of_month:02d}000000"


def create_table(spark, folder, spec, *commits):
    table = KeyedTable(spark, str(folder), spec)
    for commit_number, rows in enumerate(commits, 1):
        table.upsert(create_df(spark, ROW_SCHEMA, rows), day(commit_number))
    return table


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


@parametrize_table_types
def test_table_matches_reference_dict_at_every_instant(
    spark, tmp_path, any_size, table_type
):
    rng = random.Random(1)
    partitions = ["n/a", "N/A", "0042", "k=v %41", "", None]
    spec = replace(SPEC, table_type=table_type, compact_every=2)
    state, rows_by_instant = {}, {}
    for commit_number in range(1, 4):
        target_partitions = rng.sample(partitions, 4)
        rows = [
            (rng.choice(target_partitions), rng.choice("abc"), ts, rng.choice("UUD"))
            for ts in range(20)
        ]
        KeyedTable(spark, str(tmp_path), spec).upsert(
            create_df(spark, f"{ROW_SCHEMA}, {OP} string", rows), day(commit_number)
        )
        state |= {row[:2]: (*row, day(commit_number)) for row in rows}
        rows_by_instant[day(commit_number)] = list(state.values())

    table = KeyedTable(spark, str(tmp_path))
    assert table.snapshot("20211031000000").isEmpty()
    for instant, rows in rows_by_instant.items():
        assert collect_rows(table.snapshot(instant), *COLUMNS) == Counter(
            row[:3] for row in rows if row[3] == "U"
        )
    expected_changes = Counter(row for row in state.values() if row[4] > day(1))
    assert (
        collect_rows(table.incremental(day(1)), *COLUMNS, OP, COMMIT_TIME)
        == expected_changes
    )


@parametrize_table_types
def test_precombine_can_take_precedence_over_commit_order(spark, tmp_path, table_type):
    spec = replace(SPEC, table_type=table_type, latest_commit_wins=False)
    initial_rows = [("p", key, 5) for key in ("late", "again", "newer")]
    table = create_table(
        spark,
        tmp_path,
        spec,
        initial_rows,
        [("p", "late", 4), ("p", "again", 5), ("p", "newer", 6)],
    )
    assert collect_rows(table.snapshot(), "id", "ts") == Counter(
        [("late", 5), ("again", 5), ("newer", 6)]
    )
    assert collect_rows(table.incremental(day(1)), "id") == {("newer",): 1}
    table.delete(create_df(spark, ROW_SCHEMA, [("p", "late", 4), ("p", "again", 5)]))
    assert collect_rows(table.snapshot(), "id") == {("late",): 1, ("newer",): 1}


def test_stored_rows_include_metadata_columns(spark, tmp_path):
    table = create_table(spark, tmp_path, SPEC, [("p", "a", 1)])
    stored_df = spark.read.parquet(*map(str, list_data_files(table)))
    assert collect_rows(stored_df, COMMIT_TIME, RECORD_KEY, PARTITION_PATH) == {
        (day(1), "a", "p"): 1
    }


@parametrize_table_types
def test_untouched_partitions_are_not_rewritten(spark, tmp_path, table_type):
    table = create_table(
        spark,
        tmp_path,
        replace(SPEC, table_type=table_type),
        [("p", "a", 1), ("q", "a", 1)],
    )
    table.compact()
    files_before = list_data_files(table)
    table.upsert(create_df(spark, ROW_SCHEMA, [("p", "b", 2)]), day(2))
    table.compact()
    assert "part=q" not in {
        path.parent.name for path in list_data_files(table) - files_before
    }
    assert collect_rows(table.base(), *COLUMNS) == Counter(
        [("p", "a", 1), ("q", "a", 1), ("p", "b", 2)]
    )


def test_base_is_stale_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), MERGE_ON_READ_SPEC)
    table.overwrite(
        create_df(spark, ROW_SCHEMA, [("p", "a", 1), ("p", "b", 1)]), day(1)
    )
    table.delete(
        create_df(spark, "part string, id string", [("p", "a"), ("p", "unknown")]),
        day(2),
    )
    table.insert(create_df(spark, ROW_SCHEMA, [("p", "b", 2), ("p", "c", 2)]), day(3))
    assert collect_rows(table.base(), "id", "ts") == Counter([("a", 1), ("b", 1)])
    table.compact(drop_deletes=True)
    assert collect_rows(table.stored_versions(), "id", "ts") == Counter(
        [("b", 1), ("c", 2)]
    )


def test_commits_are_idempotent(spark, tmp_path):
    table = create_table(spark, tmp_path, MERGE_ON_READ_SPEC, [("p", "a", 1)])
    incoming_df = create_df(spark, ROW_SCHEMA, [("p", "b", 1)])
    assert not table.upsert(incoming_df, day(1))
    assert table.upsert(incoming_df, batch=BatchId("stream", 0))
    reopened = KeyedTable(spark, table.path)
    assert not reopened.upsert(incoming_df, batch=BatchId("stream", 0))
    assert reopened.stored_versions().count() == 2
    with pytest.raises(ValueError, match="older than the last commit"):
        reopened.upsert(incoming_df, day(2))


@parametrize_table_types
def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path, table_type):
    table = create_table(
        spark, tmp_path, replace(SPEC, table_type=table_type), [("p", "a", 1)]
    )
    df = create_df(spark, ROW_SCHEMA, [("p", "a", 2), ("p", "b", 3)]).repartition(2)
    failing_df = df.withColumn(
        "ts", when(col("id") == "b", raise_error("lost")).otherwise(col("ts"))
    )
    with pytest.raises(PySparkException, match="lost"):
        table.commit(failing_df, day(2))
    assert collect_rows(KeyedTable(spark, table.path).snapshot(), "ts") == {(1,): 1}
    assert table.commit(df, day(2))
    assert collect_rows(table.snapshot(), "ts") == {(2,): 1, (3,): 1}


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    stale_writer = KeyedTable(spark, str(tmp_path), MERGE_ON_READ_SPEC)
    create_table(spark, tmp_path, MERGE_ON_READ_SPEC, [("p", "a", 1)])
    with pytest.raises(FileExistsError):
        stale_writer.upsert(create_df(spark, ROW_SCHEMA, [("p", "b", 1)]), day(2))
    stale_writer.refresh()
    assert collect_rows(stale_writer.snapshot(), "id") == {("a",): 1}
    assert len(stale_writer.unused_folders()) == 1


def test_cleaning_deletes_expired_versions_and_rejects_reads_of_them(spark, tmp_path):
    commits = [[("p", "a", ts)] for ts in (1, 2, 3)]
    table = create_table(spark, tmp_path, replace(SPEC, retain_commits=2), *commits)
    assert len(list_data_files(table)) == 2
    assert collect_rows(table.snapshot(day(2)), "ts") == {(2,): 1}
    with pytest.raises(HistoryExpired):
        KeyedTable(spark, table.path).snapshot(day(1))


def test_unused_files_from_previous_run_are_listed_but_not_deleted(spark, tmp_path):
    previous_files = list_data_files(
        create_table(spark, tmp_path, SPEC, [("p", "a", 1)])
    )
    table = KeyedTable(spark, str(tmp_path))
    table.overwrite(create_df(spark, ROW_SCHEMA, [("q", "b", 2)]), day(2))
    assert (
        collect_rows(table.snapshot(), "id") == {("b",): 1}
        and table.snapshot(day(1)).isEmpty()
    )
    assert previous_files < list_data_files(table)
    assert table.unused_folders() == [str(path.parents[1]) for path in previous_files]


def test_trim_log_keeps_only_versions_needed_by_retained_commits(spark, tmp_path):
    commits = [[("p", "a", 1), ("p", "b", 1)], [("p", "a", 2)], [("p", "a", 3)]]
    table = create_table(spark, tmp_path, MERGE_ON_READ_SPEC, *commits)
    table.trim_log(1)
    assert collect_rows(table.stored_versions(), "id", "ts") == Counter(
        [("b", 1), ("a", 2), ("a", 3)]
    )
    with pytest.raises(HistoryExpired):
        table.snapshot(day(2))


@parametrize_table_types
def test_restore_creates_new_commit(spark, tmp_path, table_type):
    first_batch = [("p", "a", 1), ("p", "b", 1)]
    second_batch = [("p", "a", 2), ("q", "c", 2)]
    table = create_table(
        spark, tmp_path, replace(SPEC, table_type=table_type), first_batch, second_batch
    )
    table.restore(day(1))
    assert collect_rows(table.snapshot(), *COLUMNS) == Counter(first_batch)
    assert collect_rows(table.incremental(day(2)), "id", OP) == Counter(
        [("a", "U"), ("c", "D")]
    )
    assert table.snapshot(day(2)).count() == 3


@parametrize_table_types
def test_schema_evolution_adds_columns_and_widens_types(spark, tmp_path, table_type):
    table = create_table(
        spark, tmp_path, replace(SPEC, table_type=table_type), [("p", "a", 4)]
    )
    table.upsert(
        create_df(
            spark,
            "part string, id string, ts double, tip string",
            [("q", "b", 0.5, "x")],
        )
    )
    assert collect_rows(table.snapshot(), "ts", "tip") == Counter(
        [(4.0, None), (0.5, "x")]
    )
    assert dict(table.snapshot().dtypes)["ts"] == "double"
    table.upsert(
        create_df(spark, "part string, id string, ts string", [("r", "c", "late")])
    )
    assert collect_rows(KeyedTable(spark, table.path).snapshot(), "ts") == Counter(
        [("4",), ("0.5",), ("late",)]
    )


@pytest.mark.parametrize(("kind", "value"), [("date", date(2021, 11, 24)), ("int", -7)])
def test_supports_non_string_partition_columns(spark, tmp_path, kind, value):
    table = KeyedTable(spark, str(tmp_path), SPEC)
    schema = f"part {kind}, id string, ts int"
    table.upsert(create_df(spark, schema, [(value, "a", 1), (None, "a", 1)]))
    table.upsert(create_df(spark, schema, [(value, "a", 2)]))
    assert collect_rows(table.snapshot(), *COLUMNS) == Counter(
        [(value, "a", 2), (None, "a", 1)]
    )


def test_table_can_be_moved(spark, tmp_path):
    create_table(spark, tmp_path / "here", SPEC, [("p", "a", 1)])
    new_path = (tmp_path / "here").rename(tmp_path / "over there")
    assert collect_rows(KeyedTable(spark, str(new_path)).snapshot(), *COLUMNS) == {
        ("p", "a", 1): 1
    }


def test_invalid_usage_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="table_type"):
        TableSpec("id", table_type="other")
    create_table(spark, tmp_path, MERGE_ON_READ_SPEC, [("p", "a", 1)])
    with pytest.raises(ValueError, match="is keyed by"):
        KeyedTable(spark, str(tmp_path), TableSpec("ts")).upsert(
            create_df(spark, ROW_SCHEMA, [])
        )
    with pytest.raises(ValueError, match="is keyed by"):
        KeyedTable(spark, str(tmp_path)).commit(
            create_df(spark, "id string", [("no partition",)])
        )
    with pytest.raises(ValueError, match="at least one commit"):
        KeyedTable(spark, str(tmp_path)).clean(0)


@parametrize_table_types
def test_integers_keep_precision_when_widened_to_double_then_string(
    spark, tmp_path, table_type
):
    table = KeyedTable(spark, str(tmp_path), TableSpec("id", table_type=table_type))
    commits = [
        ("bigint", [4, 2**53 + 1]),
        ("double", [4.5]),
        ("int", [7]),
        ("string", ["good"]),
    ]
    for commit_number, (dtype, values) in enumerate(commits, 1):
        table.upsert(
            create_df(
                spark,
                f"id string, rating {dtype}",
                [(str(value), value) for value in values],
            ),
            day(commit_number),
        )
        if commit_number == 3:
            table.compact()
    assert table.schema.names == [COMMIT_TIME, OP, "id", "rating"]
    assert collect_rows(table.snapshot(), "rating") == Counter(
        zip(["4", "9007199254740993", "4.5", "7", "good"])
    )
