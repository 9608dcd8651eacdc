"""Skew-tolerant joins and broadcast size checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tideledger.functions.columns import column, quoted

BROADCAST_LIMIT_SETTING = "spark.tideledger.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_CHEAP_SHUFFLE_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 48
_FIELD_OVERHEAD_BYTES = 16


def broadcast_limit(df: DataFrame) -> int:
    """Return the library's broadcast size limit, in bytes, for this DataFrame's session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It needs no job, but is too rough to justify a broadcast."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def row_bytes(schema: StructType, field_overhead: int) -> Column:
    """Estimate uncompressed row size: string, binary and nested value lengths plus per-field overhead."""
    size_exprs = [str(field_overhead * len(schema))]
    for field in schema:
        if not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"octet_length(to_json(array({quoted(field.name)})))")
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"octet_length({quoted(field.name)})")
    # Sum over an array: chained additions would deepen the expression tree with every column.
    return expr(
        f"aggregate(array({', '.join(size_exprs)}), 0L, (total, width) -> total + ifnull(width, 0))"
    )


def measure_broadcast_bytes(df: DataFrame) -> int:
    """Measure the in-memory broadcast size of ``df`` with a single aggregation."""
    return (
        df.agg(
            F.sum(row_bytes(df.schema, _FIELD_OVERHEAD_BYTES) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    return measure_broadcast_bytes(df) <= broadcast_limit(df)


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to justify an extra job to avoid shuffling it."""
    return estimated_bytes(df) > _CHEAP_SHUFFLE_BYTES


def should_broadcast(small_df: DataFrame, large_df: DataFrame) -> bool:
    """Return whether broadcasting ``small_df`` fits the limit and is cheaper than shuffling ``large_df``."""
    return is_large(large_df) and measure_broadcast_bytes(small_df) <= min(
        broadcast_limit(small_df), estimated_bytes(large_df)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate on
    the same keys meets neither condition. Null-safe key comparison gives the join its own
    partitioning, so AQE can always split it, or switch to a broadcast join if the lookup is small.
    Null keys match each other, as they do in ``groupBy``.
    """
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(join_keys)}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined_df.drop(*key_aliases.values())


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` with a broadcast semi join, when worthwhile.

    This is only an optimization ahead of an exact join or aggregation: ``df`` is returned unfiltered
    if it is too small to benefit or ``keys_df`` is too large to broadcast.
    """
    if not should_broadcast(keys_df, df):
        return df
    return lookup_join(df, broadcast(keys_df.distinct()), keys_df.columns, "left_semi")


def size_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join`, broadcasting a stored ``lookup_df`` if it fits, to avoid shuffling wide rows."""
    return lookup_join(
        df,
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
        join_keys,
        how,
    )
