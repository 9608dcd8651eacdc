"""Skew-resistant ordered scans within groups.

A window partitioned by host sorts all rows of a hot host in a single task. These operators split
each group into consecutive chunks, scan the chunks in parallel, and propagate one summary row per
chunk across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    element_at,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tideledger.operators.joins import lookup_join
from tideledger.workspace import materialize

_CHUNK = "_chunk"
_ROW_ID = "_row_id"

# Integers are chunked by their high bits, which limits a chunk to 65,536 distinct values.
_CHUNK_BITS = 16


class OrderedGroups:
    """Rows of ``df`` grouped by ``keys`` and sorted ascending by ``order``, which must have no ties.

    Chunks are range partitions, so they stay balanced regardless of skew. Range boundaries are
    sampled, so the chunked rows are materialized once to keep them stable across reads and retries.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        scratch: str | None = None,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        partitioned = df.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        # Row IDs are consecutive within a chunk.
        id_cols = {_CHUNK: spark_partition_id(), _ROW_ID: monotonically_increasing_id()}
        self._rows = materialize(partitioned.withColumns(id_cols), scratch)

    @property
    def rows(self) -> DataFrame:
        """The input rows, read from the materialized copy."""
        return self._rows.drop(_CHUNK, _ROW_ID)

    def with_position(self, output_col: str) -> DataFrame:
        """Add a consecutive, zero-based row number within each group."""
        chunk_keys = [*self._keys, _CHUNK]
        sizes = self._rows.groupBy(*chunk_keys).agg(
            count("*").alias("_size"), F.min(_ROW_ID).alias("_first")
        )
        preceding_count = zeroifnull(
            F.sum("_size").over(_preceding_rows_window(self._keys, [_CHUNK]))
        )
        offsets = sizes.select(
            *chunk_keys, (preceding_count - col("_first")).alias("_shift")
        )
        numbered = lookup_join(self._rows, offsets, chunk_keys).withColumn(
            output_col, col(_ROW_ID) + col("_shift")
        )
        return numbered.drop(_CHUNK, _ROW_ID, "_shift")

    def with_earlier_max(self, value: Column, output_col: str) -> DataFrame:
        """Add the maximum ``value`` over the group's preceding rows; null for the first row."""
        chunk_keys = [*self._keys, _CHUNK]
        df = self._rows.withColumn("_value", value)
        chunk_max = df.groupBy(*chunk_keys).agg(F.max("_value").alias("_value"))
        preceding_max = chunk_max.withColumn(
            "_value", F.max("_value").over(_preceding_rows_window(self._keys, [_CHUNK]))
        )
        # Seed each chunk with the maximum of the preceding chunks, as an extra row that sorts first.
        return (
            df.unionByName(preceding_max, allowMissingColumns=True)
            .withColumn(
                output_col,
                F.max("_value").over(_preceding_rows_window(chunk_keys, [_ROW_ID])),
            )
            .filter(isnotnull(_ROW_ID))
            .drop(_CHUNK, _ROW_ID, "_value")
        )

    def with_previous(self, columns: Sequence[str], output_col: str) -> DataFrame:
        """Add a struct of the previous row's sort keys and ``columns``; null for a group's first row."""
        return self.with_earlier_max(struct(*self._order, *columns), output_col)


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Pair adjacent distinct values of the integer column ``position_col`` within each group.

    Returns the keys and two structs, ``lower`` and ``upper``, containing all non-key columns. Rows
    of a group with the same position must have identical values in those columns.
    """
    value_cols = [name for name in df.columns if name not in (*keys, position_col)]
    chunks = df.groupBy(*keys, shiftright(position_col, _CHUNK_BITS).alias(_CHUNK)).agg(
        sort_array(collect_set(struct(position_col, *value_cols))).alias("items")
    )
    pair_count = size("items") - 1
    adjacent_pairs = arrays_zip(
        F.slice("items", 1, pair_count).alias("lower"),
        F.slice("items", 2, pair_count).alias("upper"),
    )
    cross_chunk_pairs = chunks.select(
        *keys,
        lag(element_at("items", -1))
        .over(Window.partitionBy(*keys).orderBy(_CHUNK))
        .alias("lower"),
        element_at("items", 1).alias("upper"),
    )
    within_chunk_pairs = chunks.select(*keys, inline(adjacent_pairs))
    return within_chunk_pairs.unionByName(
        cross_chunk_pairs.filter(col("lower").isNotNull())
    )


def snapshot_changes(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    item_keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Diff each group's consecutive full snapshots, identified by the integer column ``time_col``.

    Returns one row per snapshot and changed item, with ``previous_time``, ``old_value`` and
    ``new_value``. An absent item has a null value, and duplicates resolve to the maximum value.
    An input row with a null value only records that its snapshot was taken.
    """
    snapshot_pairs = consecutive_pairs(
        df.select(*keys, time_col), keys, time_col
    ).select(
        *keys,
        col("lower")[time_col].alias("previous_time"),
        col("upper")[time_col].alias("_next_time"),
    )
    pair_endpoints = snapshot_pairs.withColumn(
        time_col, explode(array("previous_time", "_next_time"))
    )
    is_new = col(time_col) == col("_next_time")
    return (
        lookup_join(df, pair_endpoints, [*keys, time_col])
        .groupBy(*item_keys, *keys, "previous_time", "_next_time")
        .agg(
            F.max(when(~is_new, col(value_col))).alias("old_value"),
            F.max(when(is_new, col(value_col))).alias("new_value"),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .withColumnRenamed("_next_time", time_col)
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of an integer column per group, using the lower median for even counts.

    A coarse histogram locates the chunk containing the median, and only that chunk is scanned.
    """
    histogram = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn(_CHUNK, shiftright(value_col, _CHUNK_BITS))
    )
    group_window = Window.partitionBy(*keys)
    median_rank = shiftright(F.sum("count").over(group_window) + 1, 1)
    preceding_count = F.sum("count").over(group_window.orderBy(_CHUNK)) - col("count")
    median_chunks = (
        histogram.groupBy(*keys, _CHUNK)
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", median_rank - preceding_count)
        .filter(col("rank").between(1, col("count")))
        .drop("count")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, _CHUNK).orderBy(value_col)
    )
    return (
        lookup_join(histogram, median_chunks, [*keys, _CHUNK])
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("rank"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )


def daily_running_totals(
    deltas: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Compute daily running totals per group for all columns other than ``keys`` and ``date_col``.

    From its first delta onward, a group's totals are forward-filled to every date present in any group.
    """
    measures = [name for name in deltas.columns if name not in (*keys, date_col)]
    daily = materialize(
        deltas.groupBy(*keys, date_col).agg(*[F.sum(m).alias(m) for m in measures])
    )
    running_window = Window.partitionBy(*keys).orderBy(date_col)
    max_date = daily.agg(F.max(date_col)).scalar()
    date_ranges = daily.select(
        *keys,
        col(date_col).alias("_from"),
        lead(date_col).over(running_window).alias("_next"),
        *[F.sum(name).over(running_window).alias(name) for name in measures],
    ).withColumn("_until", coalesce(date_sub("_next", 1), max_date))
    filled = date_ranges.select(
        *keys, explode(sequence("_from", "_until")).alias(date_col), *measures
    )
    return filled.join(daily.select(date_col).distinct(), date_col, "left_semi")
