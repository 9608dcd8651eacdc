"""End-to-end CLI tests, from raw data ingestion to table maintenance."""

import json

import pytest

from tests.awkward_data import make_message, make_snapshot_envelope, write_rows
from tests.support import create_df, collect_rows
from tideledger.cli import main
from tideledger.operators.messages import OS_QUERY
from tideledger.sources.datasets import MESSAGES, TRIP_FEED
from tideledger.tables import KeyedTable

FIRST = "20211123000000"
SECOND = "20211124000000"
THIRD = "20211125000000"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_table_load_update_restore_and_clean(spark, run, tmp_path):
    table_path, feed_path, updates_path = (
        tmp_path / name for name in ("table", "lines.parquet", "rows")
    )
    text = json.dumps({"id": "a", "v": "old"})
    write_rows(
        TRIP_FEED, [{"line_id": 1, "batch_time": FIRST, "json_text": text}], feed_path
    )
    create_df(spark, "id string, v string", [("a", "new")]).write.parquet(
        str(updates_path)
    )

    run(
        "load",
        table_path,
        feed_path,
        "--record-key",
        "id",
        "--table-type",
        "merge_on_read",
    )
    run("upsert", table_path, updates_path, "--instant", SECOND)
    assert "|NEW" in run("read", table_path, "--sql", "SELECT upper(v) FROM records")
    assert "|old" in run("read", table_path, "--as-of", FIRST)
    run("delete", table_path, updates_path, "--instant", THIRD)
    assert "|D " in run("read", table_path, "--since", SECOND)
    run("restore", table_path, FIRST)
    run("compact", table_path)
    assert len(run("clean", table_path, "--retain", 1).splitlines()) == 4
    assert [line.split()[-1] for line in run("versions", table_path).splitlines()] == [
        "compact",
        "clean",
    ]
    assert "|old" in run("read", table_path)


def test_stream_catch_up_processes_existing_files(run, tmp_path):
    write_rows(
        MESSAGES,
        [make_message(1, make_snapshot_envelope(OS_QUERY, "lonely", 1))],
        tmp_path / "inbox" / "1.parquet",
    )
    run(
        "stream",
        "host-items",
        tmp_path / "output",
        "--folder",
        tmp_path / "inbox",
        "--catch-up",
    )
    assert "|lonely" in run("read", tmp_path / "output" / "host_items")


def test_stream_rejects_unsupported_job_setting(run, tmp_path):
    with pytest.raises(SystemExit, match="no setting max_file_bytes"):
        run(
            "stream",
            "sessions",
            tmp_path,
            "--folder",
            tmp_path,
            "--set",
            "max_file_bytes=1",
        )


def test_runs_named_query_with_parameters(spark, run, sample_dir, tmp_path):
    run(
        "query",
        "list_commits",
        sample_dir,
        "--set",
        "limit=7",
        "--save",
        tmp_path / "result",
    )
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_rows(saved_df, "commit_no") == {
        (commit_no,): 1 for commit_no in range(1, 8)
    }


def test_json_lines_load_upsert_and_publish_with_numeric_precombine(
    spark, run, tmp_path
):
    # The last two lines are deliberately invalid.
    lines = [
        '{"id":"a","ts":9}',
        '{"id":"a","ts":10}',
        '{"id":"b","ts":"soon"}',
        '{"ts":1}',
        "",
    ]
    (tmp_path / "first").write_text("".join(f"{line}\n" for line in lines))
    (tmp_path / "second").write_text('{"id":"c","ts":"later","town":"x"}\n{"ts":2}\n')
    table_path = tmp_path / "table"
    spec_args = ["--record-key", "id", "--precombine", "ts", "--partition-by", "town"]
    run(
        "load",
        table_path,
        tmp_path / "first",
        "--format",
        "text",
        "--instant",
        FIRST,
        "--kind",
        "id=string",
        *spec_args,
    )
    run(
        "upsert",
        table_path,
        tmp_path / "second",
        "--format",
        "json",
        "--instant",
        SECOND,
    )
    run("publish", table_path, tmp_path / "plain")
    published = collect_rows(
        spark.read.parquet(str(tmp_path / "plain")), "id", "ts", "town"
    )
    assert sorted(published.elements()) == [
        ("a", 10, "default"),
        ("b", None, "default"),
        ("c", None, "x"),
    ]
    assert collect_rows(
        KeyedTable(spark, f"{table_path}/quarantine").snapshot(), "batch_time"
    ) == {(FIRST,): 2, (SECOND,): 1}


def test_ingested_tables_support_reprocessing_sql_and_typed_reads(run, tmp_path):
    messages = [
        make_message(
            n, make_snapshot_envelope(OS_QUERY, host, 1, {"cores": 4}), key="b"
        )
        for n, host in enumerate(["a", ""])
    ]
    write_rows(MESSAGES, messages, tmp_path / "inbox" / "1.parquet")
    run(
        "stream",
        "payload-rows",
        tmp_path,
        "--folder",
        tmp_path / "inbox",
        "--catch-up",
        "--set",
        "retain_commits=0",
    )
    run("reprocess", tmp_path)
    assert "|2 " in run("sql", tmp_path, "SELECT count(*) FROM os_rows")
    assert "|bigint" in run(
        "read",
        tmp_path / OS_QUERY,
        "--typed",
        "--sql",
        "SELECT typeof(cores) FROM records",
    )
