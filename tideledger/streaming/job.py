"""Base classes and helpers for defining and running streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import replace
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    first,
    lit,
    struct,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tideledger.functions.times import DAY_SECONDS, day_partition, floor_to
from tideledger.session import temporary_settings
from tideledger.sources.replay import Replay
from tideledger.tables import MERGE_ON_READ, BatchId, KeyedTable, TableSpec
from tideledger.workspace import scratch_folder

# Compaction and retention defaults for output tables, to keep reads cheap on long-running streams.
COMPACT_EVERY = 16
RETAIN_COMMITS = 4

# Partition column for tables that grow with report volume: the UTC event date from the host's clock.
CLOCK_DAY = "clock_day"

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_INPUT_BYTES_PER_STATE_PARTITION = 2 * 2**30
_MAX_DAY_RANGES = 16


class StreamJob(ABC):
    """Base class for jobs that write each micro-batch to keyed tables under the ``output`` folder.

    Spark replays the last batch after a failure. Each table tracks its committed batches, which
    gives exactly-once writes. The latest ``retain_commits`` commits stay readable; 0 retains all
    commits.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, output: str, retain_commits: int | None = None
    ) -> None:
        self.spark = spark
        self.output = output.rstrip("/")
        self.retain_commits = (
            RETAIN_COMMITS if retain_commits is None else retain_commits
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may keep state in the checkpoint."""
        return stream

    @abstractmethod
    def write(self, df: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch of the transformed stream."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str | None = None,
        trigger: Mapping[str, object] | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query. Without a ``trigger``, batches run back to back until stopped.

        ``checkpoint`` defaults to ``<output>/checkpoint``. ``state_partitions`` only takes effect the
        first time a checkpoint is used.
        """
        stream_id: Future[str] = Future()
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint or f"{self.output}/checkpoint")
            .foreachBatch(
                lambda df, batch_number: self._on_batch(
                    df, BatchId(stream_id.result(), batch_number)
                )
            )
        )
        with temporary_settings(self.spark, self._settings(state_partitions)):
            query = (writer.trigger(**trigger) if trigger else writer).start()
        stream_id.set_result(query.id)
        return query

    def catch_up(
        self,
        stream: DataFrame,
        checkpoint: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Process all data available since the last checkpoint, then stop."""
        query = self.start(stream, checkpoint, {"availableNow": True}, state_partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def backfill(self, source: Replay, checkpoint: str | None = None) -> None:
        """Process a stored dataset in two runs that share a checkpoint: the first file, then the rest.

        The short first run makes the job fail fast if it cannot write or resume.
        """
        required_partitions = math.ceil(
            source.stored_bytes / _INPUT_BYTES_PER_STATE_PARTITION
        )
        state_partitions = max(
            required_partitions, self.spark.sparkContext.defaultParallelism
        )
        for stream in (source.beginning(), source.stream()):
            self.catch_up(stream, checkpoint, state_partitions)

    def table(self, name: str, spec: TableSpec, schema: str) -> KeyedTable:
        spec = replace(spec, retain_commits=self.retain_commits or None)
        return KeyedTable(self.spark, f"{self.output}/{name}", spec, schema)

    def _on_batch(self, df: DataFrame, batch: BatchId) -> None:
        self.write(df, batch)

    def _settings(self, state_partitions: int | None) -> dict[str, str]:
        """Return the Spark config overrides for the streaming query's session."""
        # Without this, a cached batch keeps all its shuffle partitions and writes a small file for each.
        return {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


class StatefulJob(StreamJob):
    """Base class for jobs that aggregate in :meth:`transform` and write the updated rows.

    State grows with key cardinality, so it uses RocksDB unless the session sets a state store provider.
    """

    output_mode = "update"

    def _on_batch(self, df: DataFrame, batch: BatchId) -> None:
        # Each evaluation of ``df`` updates the state. Materializing it evaluates it exactly once, whether
        # the job then reads it twice or skips a replayed batch. It also moves the job's joins out of
        # the streaming session, where Spark disables adaptive query execution.
        with scratch_folder(self.spark, "changed-rows") as staging_dir:
            df.write.parquet(staging_dir)
            self.write(self.spark.read.schema(df.schema).parquet(staging_dir), batch)

    def _settings(self, state_partitions: int | None) -> dict[str, str]:
        settings = super()._settings(state_partitions)
        if not self.spark.conf.get(_STATE_PROVIDER, None):
            settings |= _ROCKSDB_STATE_CONF
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        return settings


class FailureInjectionJob(StreamJob):
    """Wraps a job and injects a failure after a batch is written but before it is checkpointed."""

    def __init__(self, job: StreamJob, last_batch: int) -> None:
        super().__init__(job.spark, job.output)
        self.output_mode = job.output_mode
        self._job = job
        self._last_batch = last_batch
        self._stopped = False

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._job.transform(stream)

    def write(self, df: DataFrame, batch: BatchId) -> None:
        self._job._on_batch(df, batch)
        if batch.number >= self._last_batch:
            self._stopped = True
            raise InterruptedError(
                f"restart drill: stopping after batch {batch.number}"
            )

    def run(self, stream: DataFrame) -> bool:
        """Run the job and return whether the stream had enough batches to trigger the failure."""
        try:
            self.catch_up(stream)
        except StreamingQueryException:
            if not self._stopped:
                raise
        return self._stopped

    def _settings(self, state_partitions: int | None) -> dict[str, str]:
        return self._job._settings(state_partitions)


def stream_table_spec(record_key: Sequence[str], **settings: object) -> TableSpec:
    """Build the spec for a streaming output table, defaulting to merge-on-read with periodic compaction."""
    defaults = {"table_type": MERGE_ON_READ, "compact_every": COMPACT_EVERY}
    return TableSpec(record_key, **{**defaults, **settings})


def with_clock_day(reports: DataFrame) -> DataFrame:
    """Add the ``clock_day`` partition column, derived from ``unix_time``."""
    return reports.withColumn(CLOCK_DAY, day_partition(timestamp_seconds("unix_time")))


def build_day_range_filter(
    reports: DataFrame, overlaps: Callable[[int, int], Column]
) -> Column:
    """Build a filter that ORs ``overlaps(start, end)`` over day ranges covering ``reports``.

    Bounds are inclusive epoch seconds. Incorrect host clocks can produce thousands of distinct days,
    so days are merged across the smallest gaps to limit the number of ranges.
    """
    days = sorted(
        row[0]
        for row in reports.select(floor_to("unix_time", DAY_SECONDS))
        .distinct()
        .collect()
    )
    gaps = sorted(
        (gap for gap in pairwise(days) if gap[1] - gap[0] > DAY_SECONDS),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *days[:1],
            *days[-1:],
            *(day for gap in gaps[: _MAX_DAY_RANGES - 1] for day in gap),
        ]
    )
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return reduce(
        or_,
        [overlaps(start, end + DAY_SECONDS - 1) for start, end in ranges],
        lit(False),
    )


def read_report_day_partitions(table: KeyedTable, reports: DataFrame) -> DataFrame:
    """Read the table's ``clock_day`` partitions that match ``reports``. May include partitions in between."""

    def to_clock_day(unix_time: int) -> Column:
        return day_partition(timestamp_seconds(lit(unix_time)))

    day_filter = build_day_range_filter(
        reports,
        lambda start, end: col(CLOCK_DAY).between(
            to_clock_day(start), to_clock_day(end)
        ),
    )
    return table.stored_versions().filter(day_filter)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a hot key to one task, whereas an aggregation
    combines them map-side. Rows may arrive in any order, so state is never evicted.
    """
    value_aggs = [
        first(name).alias(name) for name in stream.columns if name not in keys
    ]
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min("_batch_time").alias("_first_seen"),
            F.max("_batch_time").alias("_last_seen"),
            *value_aggs,
        )
        .filter("_first_seen = _last_seen")
        .select(*stream.columns)
    )


def get_latest_per_key(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit the latest row so far, by ``order_by``, for each key in a micro-batch. Requires update mode."""
    value_cols = [name for name in stream.columns if name not in (*keys, *order_by)]
    latest = stream.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")
