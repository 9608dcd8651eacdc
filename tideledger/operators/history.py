"""Snapshots, time travel and change data capture (CDC) over a log of record versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    substring,
    to_date,
    when,
)

from tideledger.functions.columns import quoted
from tideledger.functions.times import validate_instant
from tideledger.operators.joins import lookup_join, prefilter_by_keys
from tideledger.operators.keyed import (
    COMMIT_TIME,
    DELETE,
    OP,
    changes_between,
    drop_exact_duplicates,
    latest_per_key,
    latest_with_count,
)
from tideledger.operators.sequences import daily_running_totals


def is_live() -> Column:
    """Return a predicate matching versions that are not deletes."""
    return col(OP) != DELETE


def committed_between(begin: str | None, end: str | None) -> Column:
    """Return a predicate for commit times in (``begin``, ``end``]. None leaves that side unbounded."""
    condition = lit(True)
    if begin is not None:
        condition &= col(COMMIT_TIME) > validate_instant(begin)
    if end is not None:
        condition &= col(COMMIT_TIME) <= validate_instant(end)
    return condition


def get_latest_commits(df: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` distinct commit times from ``df``, newest first."""
    commits = df.select(COMMIT_TIME).distinct().orderBy(desc(COMMIT_TIME))
    return [row[0] for row in commits.take(limit)]


def list_commits(df: DataFrame, limit: int) -> DataFrame:
    """Return the oldest ``limit`` commits in ``df``, each with a 1-based ``commit_no`` and a ``row_count``."""
    commits = (
        df.groupBy(COMMIT_TIME).agg(count("*").alias("row_count")).orderBy(COMMIT_TIME)
    )
    return commits.limit(limit).withColumn(
        "commit_no", row_number().over(Window.orderBy(COMMIT_TIME))
    )


@dataclass(frozen=True)
class History:
    """The full version history of a table's records, whether or not it is persisted.

    ``versions`` has the columns ``_commit_time`` and ``_op``. A later commit always supersedes an
    earlier one, and ``order`` breaks ties between a key's versions within a commit. Rows with the
    same key, commit and ``order`` values are duplicates of one version.

    Versions are deduplicated to one per key and commit before window functions are applied, so a
    hot key's window partition has at most one row per commit.
    """

    versions: DataFrame
    keys: Sequence[str]
    order: Sequence[str] = ()

    def snapshot(self, as_of: str | None = None) -> DataFrame:
        """Return the live rows as of the last commit at or before ``as_of``, or the latest commit by default."""
        return self.incremental(None, as_of).filter(is_live())

    def incremental(self, begin: str | None, end: str | None = None) -> DataFrame:
        """Return each key's latest version committed in (``begin``, ``end``], including deletes."""
        changed = self.versions.filter(committed_between(begin, end))
        return latest_per_key(changed, self.keys, self._ranking)

    def change_feed(
        self, begin: str, end: str | None, columns: Sequence[str]
    ) -> DataFrame:
        """Return the net change for each key between two instants.

        ``before`` and ``after`` are structs of ``columns``, null where the key has no row, and
        ``change_type`` is insert, update or delete. Keys inserted and then deleted in the range are omitted.
        """
        changed = self.versions.filter(committed_between(begin, end))
        prior_versions = self.versions.filter(committed_between(None, begin))
        relevant_versions = changed.unionByName(
            prefilter_by_keys(prior_versions, changed.select(*self.keys))
        )
        row_image = when(is_live(), struct(*map(quoted, columns)))
        sort_key = struct(*self._ranking)
        before_after = relevant_versions.groupBy(*self.keys).agg(
            max_by(row_image, when(col(COMMIT_TIME) <= begin, sort_key)).alias(
                "before"
            ),
            max_by(row_image, sort_key).alias("after"),
            F.max(COMMIT_TIME).alias(COMMIT_TIME),
        )
        has_before = col("before").isNotNull()
        has_after = col("after").isNotNull()
        change_type = (
            when(~has_before, "insert").when(~has_after, "delete").otherwise("update")
        )
        net_changes = before_after.filter(
            (col(COMMIT_TIME) > begin) & (has_before | has_after)
        )
        return net_changes.withColumn("change_type", change_type)

    def undo_since(self, instant: str, columns: Sequence[str]) -> DataFrame:
        """Return the upserts and deletes that restore ``columns`` to their state at ``instant``."""
        return changes_between(
            self.change_feed(instant, None, columns), self.keys, "after", "before"
        )

    def fold(self, count_col: str) -> DataFrame:
        """Return each key's latest version, including deletes, with its distinct version count in ``count_col``."""
        return latest_with_count(
            self._distinct_versions, self.keys, self._ranking, count_col
        )

    def retained_from(self, cutoff: str) -> DataFrame:
        """Return the versions needed for time travel to ``cutoff`` or later.

        These are all versions committed at or after ``cutoff``, plus each key's live row just before it.
        """
        is_recent = col(COMMIT_TIME) >= validate_instant(cutoff)
        base_snapshot = replace(
            self, versions=self.versions.filter(~is_recent)
        ).snapshot()
        recent_history = replace(self, versions=self.versions.filter(is_recent))
        return base_snapshot.unionByName(recent_history._distinct_versions)

    def intervals(self) -> DataFrame:
        """Return every row that was ever visible, with ``valid_from``, ``valid_to`` and ``ended_by`` (SCD Type 2)."""
        next_is_live = lead(is_live()).over(self._timeline)
        with_validity = self._effective_versions.withColumns(
            {
                "valid_from": col(COMMIT_TIME),
                "valid_to": lead(COMMIT_TIME).over(self._timeline),
                "ended_by": when(next_is_live, "update").when(~next_is_live, "delete"),
            }
        )
        return with_validity.filter(is_live())

    def lookup(
        self, requests: DataFrame, join_keys: Sequence[str], as_of_col: str
    ) -> DataFrame:
        """Point-in-time join each request on ``join_keys`` to the rows valid at its ``as_of_col`` instant."""
        filtered_history = replace(
            self, versions=prefilter_by_keys(self.versions, requests.select(*join_keys))
        )
        was_valid = (col("valid_from") <= col(as_of_col)) & (
            col("valid_to").isNull() | (col(as_of_col) < col("valid_to"))
        )
        return lookup_join(
            requests, filtered_history.intervals(), join_keys, where=was_valid
        )

    def stale_overwrites(self, event_time_col: str) -> DataFrame:
        """Return the out-of-order rows that overwrote a row with a later ``event_time_col``.

        ``previous`` holds the commit and event time of the overwritten row, and ``still_current``
        indicates whether the stale row is in the current snapshot.
        """
        version_times = when(is_live(), struct(COMMIT_TIME, event_time_col))
        with_previous = self._effective_versions.withColumns(
            {
                "previous": lag(version_times).over(self._timeline),
                "still_current": lead(COMMIT_TIME).over(self._timeline).isNull(),
            }
        )
        return with_previous.filter(
            is_live() & (col(event_time_col) < col("previous")[event_time_col])
        )

    def commit_statistics(self) -> DataFrame:
        """Return each commit's insert, update and delete counts, and the resulting table row count."""
        version_metadata = self.versions.select(
            *self.keys, *self._ranking, OP
        ).distinct()
        key_changes = latest_with_count(
            version_metadata, [*self.keys, COMMIT_TIME], self._ranking, "versions"
        )
        was_live = col("was_live")
        per_commit = (
            key_changes.withColumn(
                "was_live", lag(is_live(), default=False).over(self._timeline)
            )
            .groupBy(COMMIT_TIME)
            .agg(
                F.sum("versions").alias("version_count"),
                count_if(is_live() & ~was_live).alias("inserts"),
                count_if(is_live() & was_live).alias("updates"),
                count_if(~is_live() & was_live).alias("deletes"),
                count_if(~is_live() & ~was_live).alias("void_deletes"),
            )
        )
        row_delta = col("inserts") - col("deletes")
        return per_commit.withColumn(
            "live_rows", F.sum(row_delta).over(Window.orderBy(COMMIT_TIME))
        )

    def daily_totals(
        self, group_cols: Sequence[str], measures: Mapping[str, Column]
    ) -> DataFrame:
        """Sum ``measures`` over the snapshot at the end of each ``commit_day``, by key columns ``group_cols``.

        To avoid exploding rows across every day they are live, each version contributes its delta from
        the key's previous version, and the daily sums of those deltas feed a running total.
        """
        day = to_date(substring(COMMIT_TIME, 1, 8), "yyyyMMdd")
        end_of_day = latest_per_key(
            self.versions.withColumn("commit_day", day),
            [*self.keys, "commit_day"],
            self._ranking,
        )
        amounts = {
            name: when(is_live(), value).otherwise(0)
            for name, value in measures.items()
        }
        deltas = [
            (amount - lag(amount, default=0).over(self._timeline)).alias(name)
            for name, amount in amounts.items()
        ]
        return daily_running_totals(
            end_of_day.select(*group_cols, "commit_day", *deltas),
            group_cols,
            "commit_day",
        )

    @property
    def _ranking(self) -> list[str]:
        return [COMMIT_TIME, *self.order]

    @property
    def _timeline(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(COMMIT_TIME)

    @property
    def _distinct_versions(self) -> DataFrame:
        return drop_exact_duplicates(self.versions, [*self.keys, *self._ranking])

    @property
    def _effective_versions(self) -> DataFrame:
        return latest_per_key(self.versions, [*self.keys, COMMIT_TIME], self.order)
