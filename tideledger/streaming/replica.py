"""Replication of the trip table from its change data capture (CDC) stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideledger.operators.keyed import OP
from tideledger.sources.datasets import TRIPS
from tideledger.sources.trips import LOG_ORDER, TRIP_SPEC
from tideledger.streaming.job import StreamJob, stream_table_spec
from tideledger.tables import MERGE_ON_READ, BatchId


class TripReplica(StreamJob):
    """Merges CDC upserts and deletes that may be duplicated or out of order.

    Changes are ranked by source commit order rather than arrival order, and deletes are retained as
    tombstones. A late change therefore cannot overwrite a newer one or restore a deleted trip.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table_type: str = MERGE_ON_READ,
        retain_commits: int | None = None,
    ) -> None:
        super().__init__(spark, output, retain_commits)
        spec = stream_table_spec(
            TRIP_SPEC.record_key,
            precombine=("commit_time", *LOG_ORDER),
            partition_by=TRIP_SPEC.partition_by,
            latest_commit_wins=False,
            table_type=table_type,
        )
        self.replica = self.table("replica", spec, f"{TRIPS.columns}, change_id bigint")

    def write(self, df: DataFrame, batch: BatchId) -> None:
        self.replica.upsert(df.withColumnRenamed("op", OP), batch=batch)
