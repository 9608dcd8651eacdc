"""Configuration for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from tideledger.tables.parquet import Layout

COPY_ON_WRITE = "copy_on_write"
MERGE_ON_READ = "merge_on_read"
TABLE_TYPES = (COPY_ON_WRITE, MERGE_ON_READ)


@dataclass(frozen=True)
class TableSpec:
    """The key, merge and storage settings of a table.

    A record is identified by ``record_key`` within its partition. Duplicates within a commit resolve
    to the row with the highest ``precombine`` value. Across commits the latest wins, unless
    ``latest_commit_wins`` is False: then ``precombine`` applies there too, so late-arriving data is safe.

    A copy-on-write table merges at write time, rewriting the partitions affected by each commit. A
    merge-on-read table only appends, and merges during reads or compaction. ``compact_every`` and
    ``retain_commits`` enable automatic compaction and cleanup after commits.
    """

    record_key: Sequence[str]
    precombine: Sequence[str] = ()
    partition_by: str | None = None
    table_type: str = COPY_ON_WRITE
    latest_commit_wins: bool = True
    max_file_bytes: int | None = None
    write_parallelism: int | None = None
    compact_every: int | None = None
    retain_commits: int | None = None

    def __post_init__(self) -> None:
        for name in ("record_key", "precombine"):
            columns = getattr(self, name)
            object.__setattr__(
                self, name, (columns,) if isinstance(columns, str) else tuple(columns)
            )
        if not self.record_key:
            raise ValueError("a table needs a record key")
        if self.table_type not in TABLE_TYPES:
            raise ValueError(
                f"table_type must be one of {TABLE_TYPES}; got {self.table_type!r}"
            )

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a record, most selective first to speed up sorting."""
        return list(dict.fromkeys(filter(None, (*self.record_key, self.partition_by))))

    @property
    def base_layout(self) -> Layout:
        return Layout(
            self.partition_by,
            self.record_key,
            self.max_file_bytes,
            self.write_parallelism,
        )

    @property
    def log_layout(self) -> Layout:
        """The log layout: unpartitioned and unsorted, since logs are short-lived and must be cheap to write."""
        return replace(self.base_layout, partition_by=None, sort_by=())
