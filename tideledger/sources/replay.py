"""Replay stored datasets as streams, for backfills and for running streaming jobs without Kafka."""

from __future__ import annotations

import math
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideledger.filesystem import FileSystem
from tideledger.sources.datasets import Dataset, spread, estimate_parse_tasks
from tideledger.workspace import scratch_folder

DEFAULT_BATCHES = 3

# Target batch size per core. Jobs cache each batch, so large datasets are split into more batches.
_BATCH_BYTES_PER_CORE = 64 * 2**20
_MAX_INITIAL_FILES = 64


def read_folder_stream(
    spark: SparkSession, dataset: Dataset, folder: str, **options: str | int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``folder``, oldest first."""
    return spark.readStream.schema(dataset.columns).options(**options).parquet(folder)


@dataclass(frozen=True)
class Replay:
    """A file source that replays a directory in at least ``batches`` micro-batches."""

    spark: SparkSession
    dataset: Dataset
    folder: str
    files: list[str]
    stored_bytes: int
    batches: int
    only: Column | None = None

    @property
    def files_per_batch(self) -> int:
        batch_size = math.ceil(len(self.files) / self.batches)
        has_enough_batches = batch_size * (self.batches - 1) < len(self.files)
        return batch_size if has_enough_batches else max(batch_size - 1, 1)

    def stream(self, **options: str) -> DataFrame:
        """Stream all files, applying the ``only`` filter if set."""
        stream_df = read_folder_stream(
            self.spark,
            self.dataset,
            self.folder,
            maxFilesPerTrigger=self.files_per_batch,
            **options,
        )
        if self.only is not None:
            stream_df = stream_df.filter(self.only)
        if not self.dataset.holds_json:
            return stream_df
        return spread(
            stream_df, self.stored_bytes // self.batches, self.files_per_batch
        )

    def beginning(self) -> DataFrame:
        """Stream only the first few files, as if the rest had not arrived yet."""
        initial_files = sorted(self.files)[
            : min(self.files_per_batch, _MAX_INITIAL_FILES)
        ]
        patterns = [
            re.sub(r"[][{}*?,\\]", r"\\\g<0>", unquote(path.rpartition("/")[2]))
            for path in initial_files
        ]
        return self.stream(pathGlobFilter="{" + ",".join(patterns) + "}")


@contextmanager
def replay(
    spark: SparkSession,
    dataset: Dataset,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    only: Column | None = None,
) -> Iterator[Replay]:
    """Yield a :class:`Replay` of a dataset, optionally filtered by ``only``, valid until the context exits.

    A dataset with enough files is streamed in place. The file source never splits a file across batches,
    so a dataset with too few files is first copied into more files, in arrival order.
    """
    df = dataset.read(spark, data_dir)
    folder = dataset.path(data_dir)
    files = df.inputFiles()
    size_bytes = FileSystem(spark, folder).size(folder)
    has_enough_files = len(files) >= max(batches, 2)
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batches = max(batches, math.ceil(size_bytes / max_batch_bytes))
    if has_enough_files:
        yield Replay(spark, dataset, folder, files, size_bytes, batches, only)
        return
    with scratch_folder(spark, "replay") as scratch_dir:
        file_count = batches * estimate_parse_tasks(spark, size_bytes // batches)
        files = _copy_in_order(
            df if only is None else df.filter(only), dataset, scratch_dir, file_count
        )
        yield Replay(
            spark, dataset, dataset.path(scratch_dir), files, size_bytes, batches
        )


def _copy_in_order(
    df: DataFrame, dataset: Dataset, data_dir: str, file_count: int
) -> list[str]:
    """Write files range-partitioned by arrival, with increasing modification times so they stream in order."""
    spark = df.sparkSession
    df.repartitionByRange(
        file_count, dataset.arrival, F.hash(*df.columns)
    ).write.parquet(dataset.path(data_dir))
    files = sorted(dataset.read(spark, data_dir).inputFiles())
    fs = FileSystem(spark, data_dir)
    for mtime_ms, path in enumerate(files, int(1000 * time.time()) - len(files)):
        fs.set_modified(unquote(path), mtime_ms)
    return files
