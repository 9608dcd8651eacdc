"""Maintain running totals in a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from tideledger.operators.keyed import tag_records
from tideledger.tables.keyed_table import KeyedTable


def increment_totals(totals_table: KeyedTable, increments_df: DataFrame) -> DataFrame:
    """Return updated totals for the keys in ``increments_df``, adding each non-key column to its stored value."""
    if not totals_table.exists:
        return increments_df
    key_columns = totals_table.spec.key
    measure_columns = [
        name for name in increments_df.columns if name not in key_columns
    ]
    return tag_records(
        increments_df, totals_table.snapshot(), key_columns, fetch=measure_columns
    ).select(
        *key_columns,
        *[
            (col(name) + zeroifnull(f"stored_{name}")).alias(name)
            for name in measure_columns
        ],
    )
