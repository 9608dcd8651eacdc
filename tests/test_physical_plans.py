"""Physical plan properties that only matter at scale and that result checks on small data would not cover."""

import re
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import create_df, get_physical_plan, execute_and_get_plan
from tideledger.operators import joins, keyed
from tideledger.plans import fleet, history, messages
from tideledger.session import temporary_settings
from tideledger.tables import KeyedTable, TableSpec
from tideledger.workspace import materialize, shared_folder


def test_incremental_read_pushes_down_filter_and_deduplicates_before_single_shuffle(
    spark, sample_dir
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = execute_and_get_plan(history.incremental_read(spark, sample_dir))
    assert plan.count(f"GreaterThan(commit_time,{history.PAST_INSTANT})") == 2
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_snapshot_read_prunes_unused_columns(spark, sample_dir):
    plan = execute_and_get_plan(history.snapshot_sql_fare_filter(spark, sample_dir))
    assert "rider" not in plan and "end_lat" not in plan


def test_messages_are_parsed_once_without_python_udfs(spark, sample_dir):
    plan = execute_and_get_plan(messages.explode_package_snapshots(spark, sample_dir))
    assert (
        plan.count("from_json(StructField(failed") == 1 and plan.count("FileScan") == 1
    )
    assert "Python" not in plan


def test_inventory_scans_and_parses_topic_once(spark, sample_dir):
    plan = get_physical_plan(fleet.current_host_inventory(spark, sample_dir))
    assert (
        plan.count("FileScan") == 1 and plan.count("from_json(StructField(failed") == 1
    )


def shuffled_columns(node):
    """Return the names of all columns that pass through a key-based shuffle."""
    is_keyed_shuffle = (
        node.nodeName() == "Exchange"
        and "RoundRobin" not in node.outputPartitioning().toString()
    )
    node_columns = set(node.schema().fieldNames()) if is_keyed_shuffle else set()
    children = node.children()
    return node_columns.union(
        *[shuffled_columns(children.apply(index)) for index in range(children.size())]
    )


def test_small_upsert_avoids_shuffling_stored_rows_and_large_upsert_avoids_broadcast(
    spark,
):
    stored_df = spark.range(10**12)
    with temporary_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "1000"}):
        small_upsert = keyed.upsert(stored_df, spark.range(-5, 5), ["id"])
        large_upsert = keyed.upsert(stored_df, spark.range(1_000), ["id"])
    streamed_side = get_physical_plan(small_upsert.untouched).split(
        "BroadcastExchange"
    )[0]
    assert f"Range (0, {10**12}" in streamed_side and "Exchange" not in streamed_side
    assert large_upsert.untouched is None and "Broadcast" not in get_physical_plan(
        large_upsert.rows
    )


def test_skew_join_optimization_applies_when_joining_to_own_aggregate(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    low_threshold_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    }
    with temporary_settings(spark, low_threshold_settings):
        joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in execute_and_get_plan(
            joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        )


def test_multiple_commits_are_read_in_one_scan_with_partition_pruning(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TableSpec("id", partition_by="day"))
    for day in "123":
        table.upsert(create_df(spark, "id int, day string", [(1, day)]))
    plan = execute_and_get_plan(table.snapshot().filter("day = '2'"))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert re.search(r"PartitionFilters: \[[^]]*day", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
