"""Predicate pushdown and read parallelism when committing to a large copy-on-write table."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import create_df, get_physical_plan, collect_rows
from tideledger.operators import joins, keyed
from tideledger.tables.parquet import Layout, write_folder
from tideledger.workspace import materialize

ROW_SCHEMA = "id string, ts int, origin string"


@pytest.mark.parametrize("oldest", [5, None])
def test_conflict_resolution_pushes_down_min_precombine_filter(
    spark, monkeypatch, oldest
):
    monkeypatch.setattr(joins, "estimated_bytes", lambda df: 2**50)
    ts_by_key = {
        "older": (1, 6),
        "unset": (None, 6),
        "tie": (oldest, oldest),
        "newer": (9, 6),
    }
    stored_df = materialize(
        create_df(
            spark,
            ROW_SCHEMA,
            [(key, ts, "stored") for key, (ts, _) in ts_by_key.items()],
        )
    )
    incoming_df = create_df(
        spark, ROW_SCHEMA, [(key, ts, "incoming") for key, (_, ts) in ts_by_key.items()]
    )
    result = keyed.upsert(stored_df, incoming_df, ["id"], ["ts"], incoming_wins=False)
    assert ("GreaterThanOrEqual(ts,5)" in get_physical_plan(result.merged)) == (
        oldest is not None
    )
    expected_origins = {
        "older": "incoming",
        "unset": "incoming",
        "tie": "stored",
        "newer": "stored",
    }
    assert collect_rows(result.rows, "id", "origin") == Counter(
        expected_origins.items()
    )


def test_large_file_has_multiple_row_groups_for_parallel_reads(spark, tmp_path):
    df = spark.range(0, 600_000, 1, 1).selectExpr("sha2(string(id), 256) AS id")
    write_folder(df, str(tmp_path / "t"), Layout(sort_by=["id"]))
    (path,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(path).num_row_groups >= 3
