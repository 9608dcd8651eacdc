"""Parquet partition folders and file size limits."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    repeat,
    sequence,
    sha2,
    transform,
    when,
)

from tests.support import create_df, collect_rows
from tideledger.tables import KeyedTable, TableSpec
from tideledger.tables.parquet import (
    Layout,
    parse_partition_value,
    read_folder,
    write_folder,
    write_plain_folder,
)
from tideledger.workspace import cached

LIMIT = 40_000


def incompressible_text(length):
    """Return a string column that compresses poorly and is unique per ``id``."""
    hash_indices = sequence(lit(1), (length / 64).cast("int"))
    return array_join(
        transform(hash_indices, lambda n: sha2(concat_ws("-", "id", n), 256)), ""
    )


def test_partition_values_round_trip_through_folder_names(spark, tmp_path):
    values = [
        "a/b",
        "A/B",
        "0042",
        "k=v",
        "50%25",
        " a b ",
        "青",
        "x}{*",
        "..",
        "_x",
        "__x",
        "",
        None,
    ]
    values.append("__HIVE_DEFAULT_PARTITION__")
    df = create_df(spark, "id int, part string", enumerate(values))
    write_folder(df, str(tmp_path / "t"), Layout("part"))
    assert collect_rows(
        read_folder(spark, str(tmp_path / "t"), df.schema, "part")
    ) == collect_rows(df)
    assert {
        parse_partition_value(path.name) for path in tmp_path.glob("t/part=*")
    } == set(values)
    write_plain_folder(df, str(tmp_path / "plain"), Layout("part"))
    actual_df = spark.read.schema(df.schema).parquet(str(tmp_path / "plain"))
    assert sorted(actual_df.collect()) == [
        (row_id, value or None) for row_id, value in enumerate(values)
    ]


@pytest.mark.parametrize("parallelism", [None, 3])
def test_files_respect_size_limit_with_skewed_row_sizes(spark, tmp_path, parallelism):
    length = when(col("id") == 0, 3 * LIMIT).when(col("id") < 40, 6_400).otherwise(64)
    partition_col = when(col("id") < 2_900, "hot 100%/x").otherwise("cold")
    df = spark.range(3_000).select(
        "id", incompressible_text(length).alias("text"), partition_col.alias("part")
    )
    write_folder(df, str(tmp_path / "t"), Layout("part", ["id"], LIMIT, parallelism))
    for path in tmp_path.rglob("*.parquet"):
        row_count = pq.read_metadata(path).num_rows
        assert row_count == 1 or (row_count > 1 and path.stat().st_size <= LIMIT)
    assert collect_rows(
        read_folder(spark, str(tmp_path / "t"), df.schema, "part")
    ) == collect_rows(df)


def test_existing_folder_is_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "t")
    write_folder(spark.range(2), path, Layout())
    with pytest.raises(AnalysisException, match="already exists"):
        write_folder(spark.range(1), path, Layout(max_file_bytes=1))
    assert spark.read.parquet(path).count() == 2


def test_only_oversized_files_are_rewritten(spark, tmp_path):
    length = when(col("id") < 100, 640).otherwise(64)
    df = spark.range(0, 1_000, 1, 1).select(
        "id", incompressible_text(length).alias("text"), lit("_ a}{*").alias("part")
    )
    write_folder(
        df, str(tmp_path / "t"), Layout("part", ["id"], LIMIT), rows_per_file=100
    )
    row_count_by_file = {
        path: pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    }
    assert (
        list(row_count_by_file.values()).count(100) == 9
        and len(row_count_by_file) == 12
    )
    assert max(path.stat().st_size for path in row_count_by_file) <= LIMIT
    assert collect_rows(
        read_folder(spark, str(tmp_path / "t"), df.schema, "part")
    ) == collect_rows(df)


def test_large_initial_commit_splits_files_by_compressed_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TableSpec("id", max_file_bytes=LIMIT))
    with cached(
        spark.range(10_000).select("id", repeat(lit("x"), 2_000).alias("text"))
    ) as df:
        assert df.count() == 10_000 and table.upsert(df)
    file_sizes = [path.stat().st_size for path in tmp_path.rglob("*.parquet")]
    assert len(file_sizes) < 100 and max(file_sizes) <= LIMIT
    assert table.snapshot().count() == 10_000 and not list(tmp_path.glob("*.draft"))
