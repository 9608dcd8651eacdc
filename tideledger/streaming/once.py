"""Exactly-once message processing for streams with duplicate or out-of-order delivery."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, shiftright, zeroifnull

from tideledger.functions.columns import single_bit_mask
from tideledger.operators.joins import lookup_join
from tideledger.operators.messages import deduplicate_messages, offset_block
from tideledger.streaming.job import StreamJob, stream_table_spec
from tideledger.tables import BatchId
from tideledger.workspace import cached

# Number of low-order bits of the block number that vary within one table partition.
_OFFSET_RANGE_BITS = 20
_BLOCK_COLUMNS = ("msg_partition", "block", "stretch")


class OffsetDeduplicator(StreamJob):
    """Tracks processed offsets in the ``seen`` table, using one bitmap per block of 64 offsets.

    Each batch reads only the offset ranges (``stretch`` partitions) that contain its messages. Bitmaps are
    committed after the job's output tables, so a replayed batch identifies the same messages as new.
    """

    def __init__(
        self, spark: SparkSession, output: str, retain_commits: int | None = None
    ) -> None:
        super().__init__(spark, output, retain_commits)
        spec = stream_table_spec(["block", "msg_partition"], partition_by="stretch")
        self.seen = self.table(
            "seen", spec, "msg_partition int, block bigint, stretch bigint, bits bigint"
        )

    @abstractmethod
    def write_new(self, df: DataFrame, batch: BatchId) -> None:
        """Write the messages not seen in any earlier batch. ``df`` has one row per message."""

    def write(self, df: DataFrame, batch: BatchId) -> None:
        block_exprs = {
            "block": offset_block(),
            "stretch": shiftright(offset_block(), _OFFSET_RANGE_BITS),
        }
        mask = single_bit_mask(col("msg_offset"))
        seen_bits = zeroifnull("bits")
        with cached(deduplicate_messages(df).withColumns(block_exprs)) as incoming:
            offset_ranges = [
                row[0] for row in incoming.select("stretch").distinct().collect()
            ]
            stored = self.seen.stored_versions().filter(
                col("stretch").isin(offset_ranges)
            )
            bitmaps = stored.groupBy(*_BLOCK_COLUMNS).agg(bit_or("bits").alias("bits"))
            with cached(
                lookup_join(incoming, bitmaps, _BLOCK_COLUMNS, "left").filter(
                    seen_bits.bitwiseAND(mask) == 0
                )
            ) as unseen:
                self.write_new(unseen.select(*df.columns), batch)
                self.seen.commit(
                    unseen.groupBy(*_BLOCK_COLUMNS).agg(
                        bit_or(seen_bits.bitwiseOR(mask)).alias("bits")
                    ),
                    batch=batch,
                )
