"""Keyed, versioned tables stored as plain Parquet folders."""

from tideledger.tables.keyed_table import HistoryExpired, KeyedTable
from tideledger.tables.spec import COPY_ON_WRITE, MERGE_ON_READ, TABLE_TYPES, TableSpec
from tideledger.tables.versions import BatchId

__all__ = [
    "COPY_ON_WRITE",
    "MERGE_ON_READ",
    "TABLE_TYPES",
    "BatchId",
    "HistoryExpired",
    "KeyedTable",
    "TableSpec",
]
