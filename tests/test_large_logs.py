"""Reading a merge-on-read table whose log is too large for one task."""

from tests.support import get_physical_plan, collect_rows
from tideledger.tables import MERGE_ON_READ, KeyedTable, TableSpec, keyed_table


def test_large_log_is_repartitioned_by_size_before_sorting(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), TableSpec("id", table_type=MERGE_ON_READ))
    for commit_number, row_count in enumerate([100_000, 30_000]):
        table.commit(
            spark.range(row_count).selectExpr(
                "sha2(string(id), 256) AS id", f"{commit_number} AS number"
            )
        )
    _, before_shuffle = get_physical_plan(table.snapshot()).split("Exchange")
    assert "Sort" not in before_shuffle
    assert collect_rows(table.snapshot().groupBy("number").count()) == {
        (0, 70_000): 1,
        (1, 30_000): 1,
    }

    num_tasks = 3 * spark.sparkContext.defaultParallelism
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    monkeypatch.setattr(
        keyed_table, "_STORED_BYTES_PER_MERGE_TASK", stored_bytes // num_tasks
    )
    assert table.snapshot().rdd.getNumPartitions() == num_tasks
