"""Read and write Parquet folders with Hive-style ``key=value`` partitions and a maximum file size."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    nullif,
    struct,
    substr,
    when,
)
from pyspark.sql.types import StringType, StructType

from tideledger.filesystem import FileSystem
from tideledger.functions.columns import column
from tideledger.operators.joins import row_bytes

# Default maximum file size for the ingest jobs.
SMALL_FILE_BYTES = 524_288

# Spark writes null, the empty string and this literal value to the same partition folder. An
# escape prefix disambiguates the latter two.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PREFIX = "__"

# Spark's defaults assume a 4 MB open cost per file, so a table's few large files go to only a few tasks.
BALANCED_SCAN_CONF = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "32m",
}

# A row group is the smallest unit a task can read, so small ones let large files be scanned in parallel.
_ROW_GROUP_BYTES = 16 * 2**20

_BYTES_PER_VALUE = 8
_SIZE_ESTIMATE_ROWS = 256
_TARGET_FILL_RATIO = 0.7
_TRIAL_FILES = 8
_TRIAL_ROWS = 50_000
_TRIAL_FILL_RATIO = 0.5


@dataclass(frozen=True)
class Layout:
    """The physical layout of a Parquet folder.

    ``partition_by`` is a string, integer or date column written as ``name=value`` subfolders.
    ``sort_by`` sorts each file so that lookups can skip row groups by key range. ``parallelism``
    sets the number of write tasks; by default Spark sizes them and splits large partitions.
    """

    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    max_file_bytes: int | None = None
    parallelism: int | None = None


def write_folder(
    df: DataFrame,
    path: str,
    layout: Layout,
    rows_per_file: int | None = None,
    is_distributed: bool = False,
) -> int | None:
    """Write ``df`` to the new folder ``path``. Fails if the folder already exists.

    Applies :func:`repartition_for_write` first, unless ``is_distributed`` is set.

    Spark limits files by row count, not size. With ``max_file_bytes``, ``rows_per_file`` defaults to an
    estimate based on the uncompressed size of the first rows, and oversized files are split after the
    write. Returns the recommended rows per file for future writes of similar data.
    """
    max_bytes = layout.max_file_bytes
    rows_per_file = rows_per_file or estimate_rows_per_file(df, layout)
    if not is_distributed:
        df = repartition_for_write(df, layout)
    if layout.partition_by and _is_string_column(df.schema, layout.partition_by):
        df = df.withColumn(
            layout.partition_by, _escape_partition_value(column(layout.partition_by))
        )
    _write(df, path, layout, rows_per_file if max_bytes else 0, "errorifexists")
    return (
        (
            _rewrite_oversized_files(df.sparkSession, path, df.schema, layout)
            or rows_per_file
        )
        if max_bytes
        else None
    )


def estimate_rows_per_file(df: DataFrame, layout: Layout) -> int | None:
    """Estimate uncompressed rows per file from the first rows of ``df``; None if it is empty or no limit is set."""
    if not layout.max_file_bytes:
        return None
    row_sizes = [
        row[0]
        for row in df.select(row_bytes(df.schema, _BYTES_PER_VALUE)).take(
            _SIZE_ESTIMATE_ROWS
        )
    ]
    return (
        max(layout.max_file_bytes * len(row_sizes) // sum(row_sizes), 1)
        if row_sizes
        else None
    )


def estimate_compressed_rows_per_file(
    df: DataFrame, layout: Layout, sibling_path: str
) -> int | None:
    """Adjust :func:`estimate_rows_per_file` for compression by writing a sample next to ``sibling_path``.

    Text can compress 20x, so a large write would otherwise produce up to 20 times as many files as needed.
    """
    uncompressed_estimate = estimate_rows_per_file(df, layout)
    if not uncompressed_estimate:
        return None
    spark = df.sparkSession
    sample_path = _make_staging_path(sibling_path)
    try:
        df.limit(min(_TRIAL_FILES * uncompressed_estimate, _TRIAL_ROWS)).write.parquet(
            sample_path
        )
        num_rows, num_bytes = (
            _read_file_stats(spark, sample_path, df.schema)
            .agg(F.sum("rows"), F.sum("file_size"))
            .first()
        )
    finally:
        FileSystem(spark, sample_path).discard(sample_path)
    return max(
        int(_TRIAL_FILL_RATIO * layout.max_file_bytes * num_rows / num_bytes),
        uncompressed_estimate,
    )


def write_plain_folder(df: DataFrame, path: str, layout: Layout) -> None:
    """Like :func:`write_folder`, but for external readers, which see empty partition values as null.

    Data is written to a staging folder and then renamed, so readers never see partial output.
    """
    fs = FileSystem(df.sparkSession, path)
    partition_by = layout.partition_by
    staging_path = _make_staging_path(path)
    if fs.exists(path):
        raise FileExistsError(f"{path} exists already")
    if partition_by and _is_string_column(df.schema, partition_by):
        df = df.withColumn(partition_by, nullif(column(partition_by), lit("")))
    write_folder(df, staging_path, layout)
    for subfolder in fs.names(staging_path):
        key, _, value = subfolder.partition("=")
        if value.startswith(2 * _ESCAPE_PREFIX):
            fs.move(
                f"{staging_path}/{subfolder}",
                f"{staging_path}/{key}=%5F{value[len(_ESCAPE_PREFIX) + 1 :]}",
            )
    fs.move(staging_path, path)


def read_plain_folder(
    spark: SparkSession, path: str, schema: StructType | str, partition_by: str
) -> DataFrame:
    """Read a folder using standard partition discovery, replacing null partition values with empty strings."""
    return spark.read.schema(schema).parquet(path).fillna("", partition_by)


def repartition_for_write(df: DataFrame, layout: Layout) -> DataFrame:
    """Distribute rows across write tasks, splitting large partitions over several tasks."""
    if layout.parallelism and layout.sort_by:
        return df.repartitionByRange(layout.parallelism, *_get_sort_columns(layout))
    if layout.parallelism:
        return df.repartition(layout.parallelism)
    if not layout.partition_by:
        return df
    return df.hint("rebalance", column(layout.partition_by))


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: str,
    selected_paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read a folder, or only ``selected_paths`` within it, deriving ``partition_by`` from folder names.

    The explicit schema prevents a partition value such as ``0042`` from being inferred as a number.
    """
    paths = [path] if selected_paths is None else selected_paths
    df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    if not _is_string_column(schema, partition_by):
        return df
    value = column(partition_by)
    unescaped = when(
        value.startswith(_ESCAPE_PREFIX), substr(value, lit(len(_ESCAPE_PREFIX) + 1))
    )
    return df.withColumn(partition_by, unescaped.otherwise(value))


def parse_partition_value(subfolder: str) -> str | None:
    """Return the partition value of a ``name=value`` subfolder as a string, or None if it is null."""
    value = unquote(subfolder.partition("=")[2])
    return (
        None if value == _NULL_PARTITION_VALUE else value.removeprefix(_ESCAPE_PREFIX)
    )


def list_partition_values(spark: SparkSession, path: str) -> list[str | None]:
    """Return the partition values under ``path``, ordered by subfolder name."""
    return [
        parse_partition_value(name)
        for name in FileSystem(spark, path).names(path)
        if "=" in name
    ]


def _make_staging_path(path: str) -> str:
    return f"{path.rstrip('/')}.{uuid.uuid4().hex}.draft"


def _is_string_column(schema: StructType, name: str) -> bool:
    return isinstance(schema[name].dataType, StringType)


def _escape_partition_value(value: Column) -> Column:
    needs_escape = (value == "") | value.startswith(_ESCAPE_PREFIX)
    return when(needs_escape, concat(lit(_ESCAPE_PREFIX), value)).otherwise(value)


def _get_sort_columns(layout: Layout) -> list[Column]:
    return [column(name) for name in (layout.partition_by, *layout.sort_by) if name]


def _write(
    df: DataFrame, path: str, layout: Layout, rows_per_file: int | None, mode: str
) -> None:
    sort_columns = _get_sort_columns(layout)
    writer = (df.sortWithinPartitions(*sort_columns) if sort_columns else df).write
    if layout.sort_by and not layout.max_file_bytes:
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.option("maxRecordsPerFile", rows_per_file or 0).parquet(
        path, mode, layout.partition_by
    )


def _rewrite_oversized_files(
    spark: SparkSession, path: str, schema: StructType, layout: Layout
) -> int | None:
    """Split oversized files in a newly written folder and return the recommended rows per file.

    Collecting file statistics reads only the Parquet footers, and only oversized files are rewritten.
    """
    fs = FileSystem(spark, path)
    max_bytes = layout.max_file_bytes
    if fs.size(path) <= max_bytes:
        return None
    file_schema = StructType(
        [field for field in schema if field.name != layout.partition_by]
    )
    is_oversized = (col("file_size") > max_bytes) & (col("rows") > 1)
    oversized_agg = collect_list(
        when(is_oversized, struct("file_path", "file_size", "rows"))
    )
    num_rows, num_bytes, oversized = (
        _read_file_stats(spark, path, file_schema)
        .agg(F.sum("rows"), F.sum("file_size"), oversized_agg)
        .first()
    )
    while oversized:
        _write(
            _split_files(spark, path, schema, oversized, max_bytes),
            path,
            layout,
            None,
            "append",
        )
        for file in oversized:
            fs.discard(unquote(file.file_path))
        oversized = (
            _read_file_stats(spark, path, file_schema).filter(is_oversized).collect()
        )
    return (
        max(int(_TARGET_FILL_RATIO * max_bytes * num_rows / num_bytes), 1)
        if num_rows
        else None
    )


def _read_file_stats(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return ``file_path``, ``file_size`` and the row count (``rows``) for each file under ``path``."""
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    return df.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        count("*").alias("rows")
    )


def _split_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_stats: Sequence[Row],
    max_bytes: int,
) -> DataFrame:
    """Repartition each file's rows into similarly sized splits expected to fit ``max_bytes``, one per task."""
    paths = [file.file_path for file in file_stats]
    split_counts = [
        min(math.ceil(file.file_size / (_TARGET_FILL_RATIO * max_bytes)), file.rows)
        for file in file_stats
    ]
    *task_offsets, num_tasks = accumulate(split_counts, initial=0)
    splits_df = spark.createDataFrame(
        pa.table({"_file": paths, "_pieces": split_counts, "_first_task": task_offsets})
    )
    df = (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*map(unquote, paths))
        .select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.row_index").alias("_place"),
            row_bytes(schema, _BYTES_PER_VALUE).alias("_width"),
        )
    )
    file_window = Window.partitionBy("_file")
    midpoint_offset = (
        F.sum("_width").over(file_window.orderBy("_place")) - col("_width") / 2
    )
    task_id = col("_first_task") + floor(
        col("_pieces") * midpoint_offset / F.sum("_width").over(file_window)
    )
    assigned_df = df.join(broadcast(splits_df), "_file", "left").withColumn(
        "_task", task_id.cast("int")
    )
    return assigned_df.repartitionById(num_tasks, "_task").select(
        *map(column, schema.names)
    )
