"""A keyed, versioned table backed by plain Parquet.

::

    <table>/data/_write=<instant>-<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/<number>.json

Each write is a regular Spark job that writes to a new folder. A small JSON manifest, written last,
lists the folders of the new version. As a result, commits are atomic, failed writes are safe to
retry, and older versions remain readable. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tideledger.functions.columns import column, quoted
from tideledger.functions.times import EARLIEST_INSTANT, validate_instant, next_instant
from tideledger.operators import keyed
from tideledger.operators.history import (
    History,
    committed_between,
    is_live,
    get_latest_commits,
)
from tideledger.operators.joins import estimated_bytes
from tideledger.operators.keyed import (
    COMMIT_TIME,
    DELETE,
    OP,
    PARTITION_PATH,
    RECORD_KEY,
    SEQUENCE,
    UPSERT,
)
from tideledger.operators.schemas import (
    as_struct,
    conform,
    conform_losslessly,
    get_integer_shadow_columns,
)
from tideledger.tables.folders import DataFolderStore, Folder, split_by_partition
from tideledger.tables.parquet import repartition_for_write, write_plain_folder
from tideledger.tables.spec import MERGE_ON_READ, TableSpec
from tideledger.tables.versions import BatchId, Version, VersionStore

logger = logging.getLogger(__name__)

_PARTITIONS_PER_TASK = 8
# Merges sort rows in memory, where they can take up 50 times their on-disk size.
_STORED_BYTES_PER_MERGE_TASK = 4 * 2**20


class HistoryExpired(ValueError):
    """Raised when a read requests an instant older than the retained history."""


class KeyedTable:
    """A handle to the table at ``path``. The table is created on its first commit.

    ``spec`` is optional for an existing table. ``columns`` declares the initial schema of a new
    table; commits evolve the schema by adding columns and widening types.

    A commit is identified by an ``instant``, which defaults to the current time. Commits are
    idempotent: replaying the same instant or streaming ``batch`` is a no-op and returns False.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec | None = None,
        columns: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = VersionStore(spark, self.path)
        latest_version = self._versions.latest()
        if latest_version is None and spec is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        self.spec = spec or latest_version.spec
        self._declared = as_struct(columns) if columns else StructType()
        self._folders = DataFolderStore(spark, self.path, self.spec.partition_by)
        self._head = latest_version or self._blank_version()

    @property
    def exists(self) -> bool:
        return self._head.number >= 0

    @property
    def schema(self) -> StructType:
        stored_schema = self._head.schema
        shadow_columns = get_integer_shadow_columns(stored_schema)
        return StructType(
            [field for field in stored_schema if field.name not in shadow_columns]
        )

    @property
    def last_instant(self) -> str:
        return self._head.instant

    @property
    def earliest_instant(self) -> str:
        """The earliest instant available for time travel."""
        return self._head.earliest

    def refresh(self) -> None:
        """Reload the latest version to pick up commits made through other handles."""
        self._head = self._versions.latest() or self._head

    def versions(self) -> list[Version]:
        """Return the retained versions, oldest first."""
        return list(self._readable_versions())[::-1]

    def has_committed(self, instant: str | None, batch: BatchId | None = None) -> bool:
        """Return whether this commit was already applied. Raises ValueError if it is out of order."""
        if batch is not None and batch.number <= self._head.last_batches.get(
            batch.stream, -1
        ):
            return True
        if instant is None or validate_instant(instant) > self.last_instant:
            return False
        if any(version.instant == instant for version in self._readable_versions()):
            logger.warning("%s: skipping commit %s, which exists", self.path, instant)
            return True
        raise ValueError(
            f"commit {instant} is older than the last commit, {self.last_instant}"
        )

    # Reading

    def snapshot(self, as_of: str | None = None) -> DataFrame:
        """Return the current live rows, or those as of the last commit at or before ``as_of``."""
        return self.incremental(None, as_of).filter(is_live()).drop(OP)

    def incremental(self, begin: str | None, end: str | None = None) -> DataFrame:
        """Return the records changed after ``begin``, as of ``end``. ``_op`` marks deletes."""
        return self._with_metadata(
            _drop_internal_columns(self._state(self._version_as_of(end), begin, end))
        )

    def base(self) -> DataFrame:
        """Return the live rows without merging the log: as cheap as a Parquet scan, but possibly stale."""
        base_df = _drop_internal_columns(
            self._folders.read(self._head.base, self._head.schema)
        )
        return self._with_metadata(base_df.filter(is_live()).drop(OP))

    def publish(self, target: str, as_of: str | None = None) -> None:
        """Export a snapshot to the new folder ``target`` as plain Parquet for external readers."""
        write_plain_folder(self.snapshot(as_of), target, self.spec.base_layout)

    def stored_versions(self) -> DataFrame:
        """Return every row version in the current base and log, without merging."""
        return _drop_internal_columns(
            self._folders.read([*self._head.base, *self._head.log], self._head.schema)
        )

    def history(self) -> History:
        """Return :meth:`stored_versions` as a ``History``, for change data capture and auditing."""
        return self._history(self.stored_versions())

    # Writing

    def overwrite(self, df: DataFrame, instant: str | None = None) -> None:
        """Replace the table's contents with ``df``. Earlier versions are no longer readable."""
        instant = validate_instant(instant or next_instant(EARLIEST_INSTANT))
        self._restart(
            "overwrite", instant, _with_commit_metadata(self._precombined(df), instant)
        )

    def load(self, df: DataFrame) -> None:
        """Reinitialize the table from ``df``, preserving any ``_commit_time``. Keys must be unique."""
        if COMMIT_TIME not in df.columns:
            df = df.withColumn(COMMIT_TIME, lit(EARLIEST_INSTANT))
        self._restart("load", EARLIEST_INSTANT, df.withColumn(OP, lit(UPSERT)))

    def attach(
        self, path: str, source_schema: StructType, columns: Sequence[str], as_log: bool
    ) -> None:
        """Register an existing Parquet dataset with the table in place, without copying it.

        ``columns`` are SQL expressions that must also produce ``_commit_time`` and ``_op``. A base must
        have unique keys; a log may contain any row versions. The files are never modified or deleted.
        """
        folder, attached_df = self._folders.attached(path, source_schema, columns)
        version = self._head.widened_for(attached_df.schema)
        if as_log:
            instant = max([version.instant, *get_latest_commits(attached_df, 1)])
            self._publish(
                "attach", replace(version, log=[*version.log, folder], instant=instant)
            )
        else:
            self._publish("attach", replace(version, base=[*version.base, folder]))

    def upsert(
        self, df: DataFrame, instant: str | None = None, batch: BatchId | None = None
    ) -> bool:
        """Upsert the highest-ranked row for each key.

        Rows whose ``_op`` is ``D`` delete their key. An optional ``_sequence`` column breaks precombine
        ties. A copy-on-write table evaluates ``df`` more than once: cache it if it is expensive, and
        checkpoint it if it is nondeterministic.
        """
        is_merge_on_read = self.spec.table_type == MERGE_ON_READ
        return self.commit(
            self._precombined(df) if is_merge_on_read else df, instant, batch
        )

    def insert(self, df: DataFrame, instant: str | None = None) -> bool:
        """Deduplicate ``df`` and insert the keys with no live record. Existing records are unchanged."""
        df = self._precombined(df)
        if self.exists:
            tagged_df = keyed.tag_records(df, self.snapshot(), self.spec.key)
            df = tagged_df.filter(~col("is_stored")).drop("is_stored")
        return self.commit(df, instant)

    def delete(self, keys_df: DataFrame, instant: str | None = None) -> bool:
        """Delete the records with the given keys, leaving tombstones for incremental readers.

        If precombine applies across commits, ``keys_df`` also needs those columns to supersede a row.
        """
        tombstone_columns = dict.fromkeys([*self.spec.key, *self._ranking(keys_df)])
        return self.upsert(
            keys_df.select(*map(quoted, tombstone_columns), lit(DELETE).alias(OP)),
            instant,
        )

    def commit(
        self,
        changes_df: DataFrame,
        instant: str | None = None,
        batch: BatchId | None = None,
    ) -> bool:
        """Like :meth:`upsert`, for changes with few duplicate keys. Log appends skip the deduplication shuffle."""
        if self.has_committed(instant, batch):
            return False
        version, changes_df = self._next_version(changes_df, instant, batch)
        if self.spec.table_type == MERGE_ON_READ:
            folder = self._folders.write(
                changes_df, self.spec.log_layout, version.instant
            )
            self._publish("append", replace(version, log=[*version.log, folder]))
        else:
            self._publish("merge", self._merge_into_base(version, changes_df))
        if self.spec.compact_every and len(self._head.log) >= self.spec.compact_every:
            self.compact()
        if self.spec.retain_commits:
            self.clean(self.spec.retain_commits)
        return True

    def restore(self, instant: str, columns: Sequence[str] | None = None) -> None:
        """Revert the changes made after ``instant`` in a single new commit, preserving history.

        ``columns`` limits which columns are compared and restored, for example to exclude lineage.
        """
        key_columns = self.spec.key
        columns = columns or [
            name
            for name in self.schema.names
            if name not in (*key_columns, COMMIT_TIME, OP)
        ]
        history = self.history()
        target_version = self._version_as_of(instant)
        if target_version is self._head and not target_version.base:
            self.commit(history.undo_since(instant, columns))
        else:
            target_df = conform(self.snapshot(instant), self.schema).select(
                *map(quoted, [*key_columns, *columns])
            )
            self.commit(keyed.diff(self.snapshot(), target_df, key_columns))

    # Maintenance

    def compact(
        self, drop_deletes: bool = False, count_column: str | None = None
    ) -> None:
        """Merge the base and log into a new base without changing the snapshot.

        Only the partitions affected by the log are rewritten, unless either option is set.
        ``drop_deletes`` purges tombstones, so incremental readers that have not yet consumed those
        deletes will miss them. ``count_column`` adds a column with each record's version count.
        """
        if drop_deletes or count_column:
            df = (
                self._history().fold(count_column)
                if count_column
                else self._state(self._head)
            )
            version, df = _evolve_schema(
                self._head, df.filter(is_live()) if drop_deletes else df
            )
            self._publish(
                "compact", version.merged_into([self._write_base(df, version)])
            )
        elif self._head.log:
            self._publish("compact", self._merge_into_base(self._head))

    def clean(self, retain_commits: int) -> None:
        """Expire all but the latest ``retain_commits`` commits and delete unreferenced folders.

        A handle only deletes folders it wrote itself. :meth:`unused_folders` lists the rest.
        """
        version_by_instant = {
            version.instant: version.number for version in self.versions()
        }
        if len(version_by_instant) > _validate_retention(retain_commits):
            cutoff = sorted(version_by_instant)[-retain_commits]
            self._publish(
                "clean",
                replace(self._head, earliest=cutoff, oldest=version_by_instant[cutoff]),
            )

    def trim_log(self, retain_commits: int) -> None:
        """Rewrite the table with only the row versions needed by the latest ``retain_commits`` commits.

        The equivalent of :meth:`clean` for log folders that span many commits, such as attached ones.
        Older tombstones are purged, so incremental readers must be within the retention window.
        """
        head, history = self._head, self._history()
        cutoff = min(
            get_latest_commits(history.versions, _validate_retention(retain_commits)),
            default=EARLIEST_INSTANT,
        )
        cutoff = max(cutoff, head.merged_through, head.earliest)
        folder = self._folders.write(
            history.retained_from(cutoff), self.spec.log_layout, head.instant
        )
        trimmed_version = replace(
            head, base=[], log=[folder], merged_through=cutoff, earliest=cutoff
        )
        self._publish("trim", replace(trimmed_version, oldest=head.number + 1))

    def unused_folders(self) -> list[str]:
        """List folders that no retained version references: expired, or left by incomplete writes."""
        return self._folders.unused(self._needed_parts())

    # Merging

    def _history(self, versions: DataFrame | None = None) -> History:
        """Build a ``History`` from ``versions``, defaulting to all stored rows including internal columns."""
        if not self.spec.latest_commit_wins:
            raise ValueError("this needs a table in which the latest commit wins")
        if versions is None:
            versions = self._folders.read(
                [*self._head.base, *self._head.log], self._head.schema
            )
        return History(versions, self.spec.key, self._ranking(versions))

    def _state(
        self, version: Version, begin: str | None = None, end: str | None = None
    ) -> DataFrame:
        """Return one row per record changed in (begin, end], including tombstones."""
        schema = version.schema
        if not set(self.spec.key) <= set(schema.names):
            raise FileNotFoundError(
                f"{self.path} has neither commits nor declared columns"
            )
        in_range = committed_between(begin, end)
        base_df = self._folders.read(version.base, schema)
        if not version.log:
            return base_df.filter(in_range)
        # If an older commit can take precedence, its rows must be merged before they are filtered out.
        prefilter = (
            in_range if self.spec.latest_commit_wins else committed_between(None, end)
        )
        log_df = self._folders.read(version.log, schema).filter(prefilter)
        if not (version.base and self.spec.partition_by):
            return self._merged_on_read(
                version, base_df.filter(prefilter), log_df
            ).filter(in_range)
        folder_groups = split_by_partition(version.base, self._partitions(log_df))
        unaffected_df, affected_df = (
            self._folders.read(folders, schema) for folders in folder_groups
        )
        return unaffected_df.unionByName(
            self._merged_on_read(version, affected_df.filter(prefilter), log_df)
        ).filter(in_range)

    def _merged_on_read(
        self, version: Version, base: DataFrame, log: DataFrame
    ) -> DataFrame:
        """Merge using fixed-size tasks. Attached logs may have hot keys, so they are reduced map-side instead."""
        num_tasks = (
            estimated_bytes(base) + estimated_bytes(log)
        ) // _STORED_BYTES_PER_MERGE_TASK
        if not num_tasks or any(folder.is_attached for folder in version.log):
            return self._merged(base, log).rows
        return self._merged(
            base, log, max(num_tasks, self.spark.sparkContext.defaultParallelism)
        ).rows

    def _merge_into_base(
        self, version: Version, changes_df: DataFrame | None = None
    ) -> Version:
        """Rewrite the partitions affected by the log or ``changes_df``, leaving the others in place."""
        schema = version.schema
        layout = self.spec.base_layout
        if version.log:
            log_df = self._folders.read(version.log, schema)
            changes_df = log_df if changes_df is None else log_df.union(changes_df)
        partitions = self._partitions(changes_df)
        self._folders.size_files_for(changes_df, layout)
        unaffected_folders, affected_folders = split_by_partition(
            version.base, partitions
        )
        merge_result = self._merged(
            self._folders.read(affected_folders, schema), changes_df
        )
        # Merged rows are evenly distributed by key, and untouched rows keep their existing layout. That
        # is sufficient unless each task would end up writing small files to many partitions.
        if layout.parallelism or any(folder.is_attached for folder in affected_folders):
            output_df = repartition_for_write(merge_result.rows, layout)
        elif len(partitions) > _PARTITIONS_PER_TASK:
            output_df = keyed.MergeResult(
                merge_result.untouched,
                repartition_for_write(merge_result.merged, layout),
            ).rows
        else:
            output_df = merge_result.rows
        return version.merged_into(
            [
                *unaffected_folders,
                self._write_base(output_df, version, is_distributed=True),
            ]
        )

    def _merged(
        self,
        existing_df: DataFrame,
        changes_df: DataFrame,
        num_tasks: int | None = None,
    ) -> keyed.MergeResult:
        if self.spec.latest_commit_wins:
            order_by = [COMMIT_TIME, *self._ranking(changes_df)]
        else:
            # Break ties by preferring deletes, then the earliest commit, so that redelivery is a no-op.
            order_by = [
                *self._ranking(changes_df),
                ~is_live(),
                -col(COMMIT_TIME).cast("bigint"),
            ]
        return keyed.upsert(
            existing_df,
            changes_df,
            self.spec.key,
            order_by,
            self.spec.latest_commit_wins,
            num_tasks,
        )

    def _precombined(self, df: DataFrame) -> DataFrame:
        return keyed.latest_per_key(df, self.spec.key, self._ranking(df))

    def _ranking(self, df: DataFrame) -> list[str]:
        available_columns = df.columns
        return [
            name
            for name in (*self.spec.precombine, SEQUENCE)
            if name in available_columns
        ]

    def _partitions(self, changes_df: DataFrame) -> set[str | None]:
        if not self.spec.partition_by:
            return set()
        partitions_df = changes_df.select(
            column(self.spec.partition_by).cast("string")
        ).distinct()
        return {row[0] for row in partitions_df.collect()}

    def _with_metadata(self, df: DataFrame) -> DataFrame:
        return keyed.with_record_metadata(
            df, self.spec.record_key, self.spec.partition_by
        )

    def _write_base(
        self, df: DataFrame, version: Version, is_distributed: bool = False
    ) -> Folder:
        output_df = self._with_metadata(df)
        return self._folders.write(
            output_df, self.spec.base_layout, version.instant, is_distributed
        )

    # Versioning

    def _blank_version(self) -> Version:
        metadata_schema = StructType().add(COMMIT_TIME, "string").add(OP, "string")
        return Version(self.spec, metadata_schema.jsonValue()).widened_for(
            self._declared
        )

    def _next_version(
        self, changes_df: DataFrame, instant: str | None, batch: BatchId | None
    ) -> tuple[Version, DataFrame]:
        """Return the next version, without the changes applied, and the changes conformed to its schema."""
        head = self._head
        key_columns = self._head.spec.key
        if key_columns != self.spec.key or not set(key_columns) <= set(
            changes_df.columns
        ):
            raise ValueError(
                f"{self.path} is keyed by {key_columns}; the spec and the rows have to match that"
            )
        instant = instant or next_instant(head.instant)
        batches = (
            {**head.last_batches, batch.stream: batch.number}
            if batch
            else head.last_batches
        )
        return _evolve_schema(
            replace(head, instant=instant, last_batches=batches),
            _with_commit_metadata(changes_df, instant),
        )

    def _restart(self, operation: str, instant: str, df: DataFrame) -> None:
        empty_version = replace(
            self._blank_version(), instant=instant, oldest=self._head.number + 1
        )
        version, df = _evolve_schema(empty_version, df)
        self._publish(operation, version.merged_into([self._write_base(df, version)]))

    def _publish(self, operation: str, version: Version) -> None:
        previous = self._head
        version = replace(
            version, number=previous.number + 1, operation=operation, spec=self.spec
        )
        self._versions.add(version)
        self._head = version
        logger.info("%s: %s at %s", self.path, operation, version.instant)
        if version.oldest > previous.oldest:
            self._folders.free_own(self._needed_parts())

    def _version_as_of(self, instant: str | None) -> Version:
        if instant is None:
            return self._head
        if validate_instant(instant) < self.earliest_instant:
            raise HistoryExpired(
                f"{self.path} reaches back to {self.earliest_instant}, not {instant}"
            )
        candidates = (
            version
            for version in self._readable_versions()
            if version.merged_through <= instant
        )
        return next(candidates, replace(self._head, base=[], log=[]))

    def _readable_versions(self) -> Iterator[Version]:
        return self._versions.backwards_from(self._head)

    def _needed_parts(self) -> set[str]:
        return {part for version in self._readable_versions() for part in version.parts}


def _with_commit_metadata(df: DataFrame, instant: str) -> DataFrame:
    op = coalesce(OP, lit(UPSERT)) if OP in df.columns else lit(UPSERT)
    return df.withColumns({COMMIT_TIME: lit(instant), OP: op})


def _evolve_schema(version: Version, df: DataFrame) -> tuple[Version, DataFrame]:
    """Return ``version`` with its schema widened for ``df``, and ``df`` conformed to that schema."""
    df = df.drop(RECORD_KEY, PARTITION_PATH)
    evolved_version = version.widened_for(df.schema)
    return evolved_version, conform_losslessly(df, evolved_version.schema)


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    shadow_columns = get_integer_shadow_columns(df.schema)
    return df.drop(*shadow_columns) if shadow_columns else df


def _validate_retention(retain_commits: int) -> int:
    if retain_commits < 1:
        raise ValueError(
            f"at least one commit has to be retained; got {retain_commits}"
        )
    return retain_commits
