"""Streaming jobs that correlate each report with the same host's adjacent reports in event time.

A report may arrive arbitrarily late and fall between any two others, so no watermark can bound the
state. State lives in tables because a cloned host ID would make a per-host state entry too large.
Each batch recomputes only the affected time range and commits the corrections.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from tideledger.functions.times import DAY_SECONDS, day_partition, floor_to
from tideledger.operators import messages as ops
from tideledger.operators.joins import lookup_join
from tideledger.operators.keyed import DELETE, OP, UPSERT, latest_per_key
from tideledger.operators.messages import (
    HOST_CLOCK_ORDER,
    MESSAGE_ID,
    OS_QUERY,
    QUERY_NAMES,
    SCHEDULE_SECONDS,
    SYSTEM_QUERY,
)
from tideledger.operators.sequences import OrderedGroups
from tideledger.session import run_concurrently
from tideledger.streaming.job import (
    CLOCK_DAY,
    StreamJob,
    build_day_range_filter,
    read_report_day_partitions,
    stream_table_spec,
    with_clock_day,
)
from tideledger.streaming.once import OffsetDeduplicator
from tideledger.tables import BatchId
from tideledger.workspace import cached, scratch_folder

TRACKED_HARDWARE_FIELDS = (
    "board_version",
    "computer_name",
    "cpu_brand",
    "cpu_logical_cores",
    "cpu_microcode",
)
SESSION_GAP_SECONDS = 3 * max(SCHEDULE_SECONDS.values())

_REPORT_SCHEMA = f"msg_partition int, msg_offset bigint, host_id string, unix_time bigint, {CLOCK_DAY} string"
_daily_spec = partial(stream_table_spec, partition_by=CLOCK_DAY)


class HostSessions(OffsetDeduplicator):
    """Sessionizes each host's reports, starting a new session after more than ``gap`` seconds of inactivity.

    ``queries`` is a bitmask with one bit per query name. A late report may merge two stored sessions.
    Sessions are partitioned by start day, and each batch reads only those that overlap its days.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap: int = SESSION_GAP_SECONDS,
        retain_commits: int | None = None,
    ) -> None:
        super().__init__(spark, output, retain_commits)
        self.gap = gap
        self.sessions = self.table(
            "sessions",
            _daily_spec(["host_id", "session_start"]),
            "host_id string, session_start bigint, session_end bigint, report_count bigint, queries int, "
            f"{CLOCK_DAY} string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return ops.reports(stream).select("host_id", "query_name", *HOST_CLOCK_ORDER)

    def write_new(self, df: DataFrame, batch: BatchId) -> None:
        # Reports in the same ``gap``-second time bucket always share a session, so pre-aggregating
        # reduces even a hot host to at most one partial session per bucket.
        query_bit = coalesce(
            *[
                when(col("query_name") == name, 1 << index)
                for index, name in enumerate(QUERY_NAMES)
            ]
        )
        partial_sessions = (
            df.groupBy("host_id", floor_to("unix_time", self.gap).alias("slot"))
            .agg(
                F.min("unix_time").alias("session_start"),
                F.max("unix_time").alias("session_end"),
                count("*").alias("report_count"),
                bit_or(query_bit).alias("queries"),
            )
            .drop("slot")
        )
        lower_bounds = df.groupBy("host_id").agg(
            (F.min("unix_time") - self.gap).alias("reach")
        )
        overlap_filter = build_day_range_filter(
            df,
            lambda start, end: expr(
                f"session_end >= {start - self.gap} AND session_start <= {end + self.gap}"
            ),
        )
        stored_sessions = lookup_join(
            self.sessions.snapshot()
            .filter(overlap_filter)
            .select(*partial_sessions.columns),
            lower_bounds,
            ["host_id"],
            "left_semi",
            where=col("session_end") >= col("reach"),
        )
        all_sessions = partial_sessions.unionByName(
            stored_sessions.withColumn("stored_start", col("session_start")),
            allowMissingColumns=True,
        )
        start_day = day_partition(timestamp_seconds("session_start"))
        self.sessions.commit(
            self._corrections(all_sessions).withColumn(CLOCK_DAY, start_day),
            batch=batch,
        )

    def _corrections(self, sessions: DataFrame) -> DataFrame:
        """Return an upsert for each session with new reports and a delete for each stored one merged into it."""
        host_window = Window.partitionBy("host_id").orderBy(
            "session_start", "stored_start"
        )
        max_previous_end = F.max("session_end").over(
            host_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged = (
            sessions.withColumn(
                "opens", col("session_start") - max_previous_end > self.gap
            )
            .withColumn("session", count_if("opens").over(host_window))
            .groupBy("host_id", "session")
            .agg(
                F.min("session_start").alias("start"),
                F.max("session_end").alias("session_end"),
                F.sum("report_count").alias("report_count"),
                bit_or("queries").alias("queries"),
                collect_list("stored_start").alias("absorbed"),
                bool_or(isnull("stored_start")).alias("has_grown"),
            )
            .filter("has_grown")
        )
        return (
            merged.withColumn(
                "session_start", explode(array_union("absorbed", array("start")))
            )
            .withColumn(
                OP, when(col("session_start") == col("start"), UPSERT).otherwise(DELETE)
            )
            .select(
                "host_id", "session_start", "session_end", "report_count", "queries", OP
            )
        )


class HardwareChanges(StreamJob):
    """Records a row for each tracked field that changed between a host's consecutive system reports.

    A report adjacent to a new one is either on the same day, or the first or last of another day. Each batch
    therefore reads stored reports for its own days only, and uses the small ``day_ends`` table for the rest.
    """

    def __init__(
        self, spark: SparkSession, output: str, retain_commits: int | None = None
    ) -> None:
        super().__init__(spark, output, retain_commits)
        report_schema = ", ".join(
            [_REPORT_SCHEMA, *(f"{name} string" for name in TRACKED_HARDWARE_FIELDS)]
        )
        self.reports = self.table(
            "reports", _daily_spec(HOST_CLOCK_ORDER), report_schema
        )
        self.day_ends = self.table(
            "day_ends",
            stream_table_spec(
                ["host_id", CLOCK_DAY, "side"],
                precombine="reach",
                latest_commit_wins=False,
            ),
            f"{report_schema}, side int",
        )
        self.changes = self.table(
            "changes",
            _daily_spec(["msg_offset", "msg_partition", "field"]),
            f"{_REPORT_SCHEMA}, field string, old_value string, new_value string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        reports = ops.first_row_fields(stream, [SYSTEM_QUERY], TRACKED_HARDWARE_FIELDS)
        return with_clock_day(
            reports.select(
                *MESSAGE_ID, "host_id", "unix_time", *TRACKED_HARDWARE_FIELDS
            )
        )

    def write(self, df: DataFrame, batch: BatchId) -> None:
        with cached(ops.deduplicate_messages(df)) as incoming, scratch_folder(
            self.spark, "order"
        ) as staging_dir:
            context = self._context(incoming)

            def commit_corrections() -> None:
                ordered = OrderedGroups(
                    context, ["host_id"], HOST_CLOCK_ORDER, staging_dir
                )
                lagged_reports = ordered.with_previous(
                    [*TRACKED_HARDWARE_FIELDS, "is_new"], "previous"
                )
                self.changes.commit(
                    with_clock_day(self._corrections(lagged_reports)), batch=batch
                )

            # Side -1 negates the sort key, so precombine keeps the day's first report instead of its last.
            sort_key = struct(
                *[(col(name) * col("side")).alias(name) for name in HOST_CLOCK_ORDER]
            )
            boundary_candidates = incoming.withColumn(
                "side", explode(lit([-1, 1]))
            ).withColumn("reach", sort_key)
            run_concurrently(
                self.spark,
                [
                    commit_corrections,
                    partial(self.reports.commit, incoming, batch=batch),
                    partial(self.day_ends.upsert, boundary_candidates, batch=batch),
                ],
            )

    def _context(self, incoming: DataFrame) -> DataFrame:
        """Return the reports to compare per host, from its earliest new report onward, plus the preceding one."""
        lower_bounds = incoming.groupBy("host_id").agg(
            F.min("unix_time").alias("since")
        )
        same_day_reports = read_report_day_partitions(self.reports, incoming).select(
            *incoming.columns
        )
        boundary_reports = self.day_ends.stored_versions().select(*incoming.columns)
        stored = lookup_join(
            same_day_reports.union(boundary_reports), lower_bounds, ["host_id"]
        )
        preceding = latest_per_key(
            stored.filter("unix_time < since"), ["host_id"], HOST_CLOCK_ORDER
        )
        history = preceding.union(stored.filter("unix_time >= since")).select(
            *incoming.columns
        )
        return (
            incoming.withColumn("is_new", lit(True))
            .union(history.withColumn("is_new", lit(False)))
            .groupBy(*incoming.columns)
            .agg(
                F.max("is_new").alias("is_new"), (~F.min("is_new")).alias("was_stored")
            )
        )

    @staticmethod
    def _corrections(lagged_reports: DataFrame) -> DataFrame:
        """Diff new reports and their successors against the previous report, deleting stale change rows."""
        comparisons = [
            struct(
                lit(name).alias("field"),
                col("previous")[name].alias("old_value"),
                col(name).alias("new_value"),
            )
            for name in TRACKED_HARDWARE_FIELDS
        ]
        has_changed = ~col("old_value").eqNullSafe(col("new_value"))
        return (
            lagged_reports.filter(
                "previous IS NOT NULL AND (is_new OR previous.is_new)"
            )
            .select(
                *MESSAGE_ID,
                "host_id",
                "unix_time",
                "was_stored",
                inline(array(*comparisons)),
            )
            .filter(has_changed | col("was_stored"))
            .withColumn(OP, when(has_changed, UPSERT).otherwise(DELETE))
            .drop("was_stored")
        )


class HardwareOsPairs(StreamJob):
    """As-of joins each system report to the host's latest OS report at most ``within`` seconds earlier.

    Event time is split into buckets of that width. An OS report is a candidate in its own bucket and the
    next, and only the last one in each second can match, which keeps the candidate list short and bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        within: int = 60,
        retain_commits: int | None = None,
    ) -> None:
        super().__init__(spark, output, retain_commits)
        self.within = within
        self.reports = self.table(
            "reports",
            _daily_spec(HOST_CLOCK_ORDER),
            f"{_REPORT_SCHEMA}, query_name string, cpu_brand string, name string, version string",
        )
        self.pairs = self.table(
            "pairs",
            _daily_spec(["msg_offset", "msg_partition"]),
            f"{_REPORT_SCHEMA}, cpu_brand string, os_time bigint, os_name string, os_version string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        fields = ["cpu_brand", "name", "version"]
        reports = ops.first_row_fields(stream, [SYSTEM_QUERY, OS_QUERY], fields)
        return with_clock_day(reports.drop("msg_timestamp"))

    def write(self, df: DataFrame, batch: BatchId) -> None:
        with cached(ops.deduplicate_messages(df)) as incoming:
            bucketed = self._in_slots(incoming)
            affected_buckets = bucketed.select("host_id", "slot").distinct()
            stored = read_report_day_partitions(
                self.reports, self._days_around(bucketed)
            )
            affected_reports = lookup_join(
                self._in_slots(stored.select(*incoming.columns)),
                affected_buckets,
                affected_buckets.columns,
                "left_semi",
            )
            pairs = with_clock_day(self._paired(bucketed.union(affected_reports)))
            run_concurrently(
                self.spark,
                [
                    partial(self.pairs.upsert, pairs, batch=batch),
                    partial(self.reports.commit, incoming, batch=batch),
                ],
            )

    def _in_slots(self, reports: DataFrame) -> DataFrame:
        first_bucket = floor(col("unix_time") / self.within)
        last_bucket = first_bucket + (col("query_name") == OS_QUERY).cast("int")
        return reports.withColumn("slot", explode(sequence(first_bucket, last_bucket)))

    def _days_around(self, bucketed: DataFrame) -> DataFrame:
        """Return the days spanned by each bucket and the previous one, whose OS reports can also match."""
        first_day = floor_to((col("slot") - 1) * self.within, DAY_SECONDS)
        days = sequence(first_day, (col("slot") + 1) * self.within, lit(DAY_SECONDS))
        return with_clock_day(bucketed.select(explode(days).alias("unix_time")))

    def _paired(self, bucketed: DataFrame) -> DataFrame:
        join_keys = ["host_id", "slot"]
        is_os = col("query_name") == OS_QUERY
        os_struct = struct(
            col("unix_time").alias("os_time"),
            col("name").alias("os_name"),
            col("version").alias("os_version"),
        )
        candidates = (
            latest_per_key(
                bucketed.filter(is_os), ["unix_time", *join_keys], MESSAGE_ID
            )
            .groupBy(*join_keys)
            .agg(collect_list(os_struct).alias("candidates"))
        )
        candidates_in_range = F.filter(
            "candidates",
            lambda candidate: (col("unix_time") - candidate["os_time"]).between(
                0, self.within
            ),
        )
        return (
            lookup_join(bucketed.filter(~is_os), candidates, join_keys, "left")
            .withColumn("match", array_max(candidates_in_range))
            .select(*MESSAGE_ID, "host_id", "unix_time", "cpu_brand", "match.*")
        )
