"""Scratch folders on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir`` so that they survive
executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tideledger.filesystem import FileSystem


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tideledger-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    path = make_scratch_path(spark, label)
    try:
        yield path
    finally:
        FileSystem(spark, path).discard(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet dataset and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` under ``scratch_dir`` (default: the checkpoint directory) to truncate its lineage."""
    parent_dir = scratch_dir or shared_folder(df.sparkSession)
    return write_and_read(df, f"{parent_dir}/step-{uuid.uuid4().hex}")


class IterationState:
    """Stores the latest iteration's result under ``scratch_dir`` (default: the checkpoint directory)."""

    def __init__(self, scratch_dir: str | None = None) -> None:
        self._scratch = scratch_dir
        self._written: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous iteration's output."""
        spark = df.sparkSession
        path = f"{self._scratch or shared_folder(spark)}/pass-{uuid.uuid4().hex}"
        materialized_df = write_and_read(df, path)
        if self._written:
            FileSystem(spark, path).discard(self._written)
        self._written = path
        return materialized_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it on exit, unless it was already cached."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
