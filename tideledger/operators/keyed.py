"""Deduplication, upserts and diffs for DataFrames whose rows are identified by key columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tideledger.functions.columns import column, fill_null_or_empty, is_filled, quoted
from tideledger.operators.joins import should_broadcast, lookup_join, prefilter_by_keys

COMMIT_TIME = "_commit_time"
OP = "_op"
RECORD_KEY = "_record_key"
PARTITION_PATH = "_partition_path"
SEQUENCE = "_sequence"
METADATA_COLUMNS = (COMMIT_TIME, OP, RECORD_KEY, PARTITION_PATH, SEQUENCE)

UPSERT = "U"
DELETE = "D"
DEFAULT_PARTITION = "default"

Order = Sequence[str | Column]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Nulls rank lowest; ties break arbitrarily.

    Spark applies a window group limit before the shuffle, so each task emits at most one row per
    key regardless of skew. Unlike ``max_by`` over a struct, this allows column pruning.
    """
    sort_columns = [column(term).desc_nulls_last() for term in order_by or keys[:1]]
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*sort_columns)
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def latest_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Order, count_col: str
) -> DataFrame:
    """Return the latest row per key, like :func:`latest_per_key`, with the key's row count in ``count_col``."""
    values = struct(*[column(name) for name in df.columns if name not in keys])
    latest_values = max_by(values, struct(*map(column, order_by)))
    return (
        df.groupBy(*map(quoted, keys))
        .agg(latest_values.alias("_winner"), count("*").alias(count_col))
        .select(*map(quoted, keys), "_winner.*", count_col)
    )


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, assuming that rows with the same key are identical.

    Comparing whole rows uses a hash aggregation, which is faster than sort-based deduplication.
    Schemas with binary or non-comparable types fall back to comparing the keys.
    """
    if re.search(r"\b(map|variant|binary)\b", df.schema.simpleString()):
        return df.dropDuplicates(list(keys))
    return df.distinct()


def split_keyless(
    batch: DataFrame, record_key: str, partition_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows with and without a record key, defaulting missing partitions in the former."""
    keyed_df = batch.filter(is_filled(record_key))
    return (
        keyed_df.withColumn(
            partition_by, fill_null_or_empty(partition_by, DEFAULT_PARTITION)
        ),
        batch.filter(~is_filled(record_key)),
    )


class MergeResult(NamedTuple):
    """An upsert result in two parts: stored rows that bypass the shuffle, and all remaining rows."""

    untouched: DataFrame | None
    merged: DataFrame

    @property
    def rows(self) -> DataFrame:
        if self.untouched is None:
            return self.merged
        return self.untouched.unionByName(self.merged, allowMissingColumns=True)


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Order = (),
    incoming_wins: bool = True,
    num_partitions: int | None = None,
) -> MergeResult:
    """Merge ``incoming_df`` into ``stored_df``, which must have one row per key.

    Incoming rows are deduplicated by ``order_by``, and the latest replaces the stored row. If
    ``incoming_wins`` is false, it must also rank higher than the stored row. When the incoming keys
    are broadcast, based on their measured size, unmatched stored rows are never shuffled.

    If ``num_partitions`` is set, rows are repartitioned by key before sorting. This bounds per-task
    memory regardless of input partitioning, and suits changes without key skew.
    """
    incoming_keys_df = incoming_df.select(*map(quoted, keys))
    if not should_broadcast(incoming_keys_df, stored_df):
        return MergeResult(
            None,
            _resolve_conflicts(
                stored_df, incoming_df, keys, order_by, incoming_wins, num_partitions
            ),
        )
    broadcast_keys_df = broadcast(incoming_keys_df.distinct())
    if incoming_wins:
        merged_df = latest_per_key(
            _repartition_by_keys(incoming_df, keys, num_partitions), keys, order_by
        )
    else:
        matched_df = lookup_join(
            _drop_superseded(stored_df, incoming_df, order_by),
            broadcast_keys_df,
            keys,
            "left_semi",
        )
        merged_df = _resolve_conflicts(
            matched_df, incoming_df, keys, order_by, incoming_wins, num_partitions
        )
    return MergeResult(
        lookup_join(stored_df, broadcast_keys_df, keys, "left_anti"), merged_df
    )


def _drop_superseded(
    stored_df: DataFrame, incoming_df: DataFrame, order_by: Order
) -> DataFrame:
    """Drop stored rows that rank below every incoming row on the first ``order_by`` column.

    Changes are usually newer than all stored rows, in which case Parquet statistics skip the whole scan.
    """
    order_col = order_by[0] if order_by else None
    if not (
        isinstance(order_col, str)
        and order_col in stored_df.columns
        and order_col in incoming_df.columns
    ):
        return stored_df
    dtype = incoming_df.schema[order_col].dataType
    if dtype != stored_df.schema[order_col].dataType or not isinstance(
        dtype, (IntegralType, StringType)
    ):
        return stored_df
    min_row = (
        incoming_df.select(column(order_col))
        .orderBy(column(order_col).asc_nulls_first())
        .first()
    )
    return (
        stored_df
        if min_row is None or min_row[0] is None
        else stored_df.filter(column(order_col) >= min_row[0])
    )


def _resolve_conflicts(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    incoming_wins: bool,
    num_partitions: int | None,
) -> DataFrame:
    combined_df = stored_df.withColumn("_incoming", lit(False)).unionByName(
        incoming_df.withColumn("_incoming", lit(True)), allowMissingColumns=True
    )
    sort_columns = (
        ["_incoming", *order_by] if incoming_wins else [*order_by, ~col("_incoming")]
    )
    return latest_per_key(
        _repartition_by_keys(combined_df, keys, num_partitions), keys, sort_columns
    ).drop("_incoming")


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    return df.repartition(num_partitions, *map(column, keys)) if num_partitions else df


def tag_records(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    fetch: Sequence[str] = (),
) -> DataFrame:
    """Look up incoming rows by key, adding ``is_stored`` and ``stored_<name>`` for each ``fetch`` column.

    Only the key and ``fetch`` columns are read from the stored table.
    """
    index_df = prefilter_by_keys(
        stored_df, incoming_df.select(*map(quoted, keys))
    ).select(
        *map(quoted, keys),
        *[column(name).alias(f"stored_{name}") for name in fetch],
        lit(True).alias("is_stored"),
    )
    tagged_df = lookup_join(incoming_df, index_df, keys, "left")
    return tagged_df.withColumn("is_stored", col("is_stored").isNotNull())


def validate_inserts(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reason_col: str,
) -> DataFrame:
    """Add a rejection reason in ``reason_col``: ``outranked``, ``key_exists``, or null for a valid insert.

    ``order_by`` must be unique among incoming rows with the same key.
    """
    sort_key = struct(*map(column, order_by))
    latest_df = incoming_df.groupBy(*map(quoted, keys)).agg(
        F.max(sort_key).alias("_best")
    )
    reason = when(sort_key != col("_best"), "outranked").when(
        col("is_stored"), "key_exists"
    )
    tagged_df = lookup_join(incoming_df, tag_records(latest_df, stored_df, keys), keys)
    return tagged_df.withColumn(reason_col, reason).drop("_best", "is_stored")


def build_global_upsert_changes(
    latest_df: DataFrame,
    stored_df: DataFrame,
    record_key: Sequence[str],
    partition_by: str,
    moved_col: str,
) -> DataFrame:
    """Build the change set for an upsert whose record keys are unique across partitions.

    Emits an upsert for each row of ``latest_df`` (one per record key) and a delete for each stored row
    with the same key in a different partition. ``moved_col`` flags the upserts that caused a delete.
    """
    locations_df = prefilter_by_keys(
        stored_df.select(*record_key, partition_by), latest_df.select(*record_key)
    )
    targets_df = latest_df.select(*record_key, column(partition_by).alias("_target"))
    partition_changed = ~column(partition_by).eqNullSafe(col("_target"))
    stale_df = lookup_join(
        locations_df, targets_df, record_key, "left_semi", partition_changed
    )
    moved_keys_df = stale_df.select(*record_key, lit(True).alias(moved_col)).distinct()
    upserts_df = lookup_join(latest_df, moved_keys_df, record_key, "left").fillna(
        False, [moved_col]
    )
    return upserts_df.withColumn(OP, lit(UPSERT)).unionByName(
        stale_df.withColumn(OP, lit(DELETE)), allowMissingColumns=True
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: Order, count_col: str
) -> DataFrame:
    """Return the latest row and the row count for each key that occurs more than once."""
    return latest_with_count(df, keys, order_by, count_col).filter(col(count_col) > 1)


def diff(current_df: DataFrame, target_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the upserts and deletes that turn ``current_df`` into ``target_df``. Both must have unique keys."""
    values = struct(*[column(name) for name in target_df.columns if name not in keys])
    joined_df = current_df.select(*keys, values.alias("current")).join(
        target_df.select(*keys, values.alias("target")), list(keys), "full"
    )
    return changes_between(joined_df, keys, "current", "target")


def changes_between(
    joined_df: DataFrame, keys: Sequence[str], current_col: str, target_col: str
) -> DataFrame:
    """Compute :func:`diff` from current and target struct columns, where null means the row is absent."""
    op = when(col(target_col).isNull(), DELETE).otherwise(UPSERT)
    changed_df = joined_df.filter(~col(current_col).eqNullSafe(col(target_col)))
    return changed_df.select(*keys, op.alias(OP), f"{target_col}.*")


def with_record_metadata(
    df: DataFrame, record_key: Sequence[str], partition_by: str | None
) -> DataFrame:
    """Add the record key and partition path as strings. Composite keys use the format ``first:1,second:2``."""
    key_parts = [column(name).cast("string") for name in record_key]
    if len(key_parts) > 1:
        key_parts = [
            concat_ws(":", lit(name), part) for name, part in zip(record_key, key_parts)
        ]
    partition_path = (
        column(partition_by).cast("string") if partition_by else lit(DEFAULT_PARTITION)
    )
    return df.withColumns(
        {RECORD_KEY: concat_ws(",", *key_parts), PARTITION_PATH: partition_path}
    )
