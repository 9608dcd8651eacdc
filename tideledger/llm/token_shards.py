"""Read and write token ids in document order as binary shards that a training job can memory-map.

A folder contains ``shard-<task>-<number>.s8b`` files, whose names sort in document order,
and a Parquet table ``manifest`` with each file's ``file`` name, ``n_documents``, ``n_tokens`` and
``start``, the total token count of all preceding files. The manifest is written last, so a folder without
one is incomplete. Shards use the following little-endian layout:

==================  ======================  ====================================================
header              8 bytes, 5 x uint64     ``S8BTOK01``; document, block, word and exception
                                            counts; escape code
document ids        int64 per document
document offsets    int64 per document + 1  start offset of each document's token ids
word offsets        int64 per block + 1     start offset of each block's words
exception offsets   int64 per block + 1     start offset of each block's exceptions
words               uint64                  see :mod:`tideledger.llm.simple8b`
exceptions          uint32
doc id null mask    1 byte per document
==================  ======================  ====================================================
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tideledger.filesystem import FileSystem
from tideledger.llm.batches import binary_array, flatten_lists, lengths_to_offsets
from tideledger.llm.simple8b import PackedIds, pack, unpack
from tideledger.session import temporary_settings
from tideledger.workspace import materialize, scratch_folder

_MAGIC = b"S8BTOK01"
_HEADER = "<8s5Q"
_WRITE_RESULT_SCHEMA = (
    "task int, file string, n_documents long, n_tokens long, start_in_task long"
)
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, start long"
_SHARDS_PER_READ_TASK = 8
# Keep batches small: each task runs two Python workers (tokenizing and packing), each with batches in flight.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class Shard(NamedTuple):
    """The contents of one shard file."""

    doc_ids: pa.Array
    offsets: np.ndarray
    packed: PackedIds

    def ids(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` without decoding the whole shard."""
        return unpack(self.packed, self.offsets[index], self.offsets[index + 1])

    def to_bytes(self) -> bytes:
        escape, words, word_offsets, exceptions, exception_offsets = self.packed
        counts = len(self.doc_ids), len(word_offsets) - 1, len(words), len(exceptions)
        arrays = (
            self.doc_ids.fill_null(0),
            self.offsets,
            word_offsets,
            exception_offsets,
            words,
            exceptions,
            self.doc_ids.is_null(),
        )
        sections = zip(arrays, _layout(*counts), strict=True)
        body = b"".join(
            np.asarray(values).astype(dtype).tobytes()
            for values, (dtype, _) in sections
        )
        return struct.pack(_HEADER, _MAGIC, *counts, escape) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        """Deserialize a shard as a view over ``data``, which may be memory-mapped."""
        magic, *counts, escape = struct.unpack_from(_HEADER, data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        arrays, position = [], struct.calcsize(_HEADER)
        for dtype, length in _layout(*counts):
            arrays.append(np.frombuffer(data, dtype, length, position))
            position += arrays[-1].nbytes
        (
            doc_ids,
            offsets,
            word_offsets,
            exception_offsets,
            words,
            exceptions,
            is_null,
        ) = arrays
        packed = PackedIds(escape, words, word_offsets, exceptions, exception_offsets)
        return cls(pa.array(doc_ids, mask=is_null), offsets, packed)


def write_shards(
    docs: DataFrame,
    token_ids: Column,
    folder: str,
    end_id: int | None = None,
    shard_ids: int = 2**21,
) -> None:
    """Write each document's ``token_ids``, followed by ``end_id`` if set, to a new folder in ``doc_id`` order.

    ``token_ids`` is evaluated after the single shuffle, so the tokenizer runs only once. A shard is closed
    once it reaches ``shard_ids`` tokens; documents are never split across shards. Null arrays are treated as
    empty, and ids outside 0 to 2^32 - 1 raise an error. Every row is written: null ``doc_id`` values sort first,
    and ties are broken by text hash. Task retries are idempotent, overwriting files with identical contents.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    sort_keys = col("doc_id"), xxhash64("text")
    sorted_df = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tokens_df = sorted_df.select(col("doc_id").cast("long"), token_ids.alias("ids"))
    write_partition = partial(
        _write_task,
        folder=filesystem.qualified(folder),
        end_id=end_id,
        shard_ids=shard_ids,
    )

    with scratch_folder(spark, "token-shards") as scratch, temporary_settings(
        spark, _SMALL_BATCH_CONF
    ):
        files_df = materialize(
            tokens_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA), scratch
        )
        task_totals_df = files_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
        manifest_df = files_df.join(
            task_totals_df.select("task", task_offset.alias("before")), "task"
        )
        start = (col("before") + col("start_in_task")).alias("start")
        manifest_df.select("file", "n_documents", "n_tokens", start).write.parquet(
            f"{folder}/manifest"
        )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    n_shards = manifest_df.count()
    n_partitions = max(
        min(n_shards, spark.sparkContext.defaultParallelism),
        n_shards // _SHARDS_PER_READ_TASK,
        1,
    )
    read_partition = partial(
        _read_task, folder=FileSystem(spark, folder).qualified(folder)
    )
    return manifest_df.repartition(n_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _layout(
    n_documents: int, n_blocks: int, n_words: int, n_exceptions: int
) -> list[tuple[str, int]]:
    index_sections = [
        ("<i8", n_documents),
        ("<i8", n_documents + 1),
        ("<i8", n_blocks + 1),
        ("<i8", n_blocks + 1),
    ]
    return [
        *index_sections,
        ("<u8", n_words),
        ("<u4", n_exceptions),
        ("?", n_documents),
    ]


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, rest = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _shard_tables(
    batches: Iterable[pa.RecordBatch], shard_ids: int
) -> Iterator[pa.Table]:
    """Yield one table per shard. Shard boundaries are independent of input batch boundaries."""
    pending, remaining = [], shard_ids
    for batch in batches:
        while batch.num_rows:
            cumulative_sizes = np.cumsum(np.diff(flatten_lists(batch["ids"])[1]) + 1)
            n_rows = min(
                int(cumulative_sizes.searchsorted(remaining)) + 1, batch.num_rows
            )
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - cumulative_sizes[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], shard_ids
    if pending:
        yield pa.Table.from_batches(pending)


def _build_shard(table: pa.Table, end_id: int | None) -> Shard:
    ids, offsets = flatten_lists(table["ids"].combine_chunks())
    ids = ids.fill_null(-1).to_numpy()
    if end_id is not None:
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = lengths_to_offsets(np.diff(offsets) + 1)
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**32:
        raise ValueError("token ids must be unsigned 32-bit integers")
    return Shard(table["doc_id"].combine_chunks(), offsets, pack(ids.astype(np.uint32)))


def _write_task(
    batches, folder: str, end_id: int | None, shard_ids: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    start = 0
    for shard_index, table in enumerate(_shard_tables(batches, shard_ids)):
        shard = _build_shard(table, end_id)
        filename = f"shard-{partition_id:07d}-{shard_index:05d}.s8b"
        temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(shard.to_bytes())
        filesystem.move(temp_path, f"{path}/{filename}")
        n_tokens = int(shard.offsets[-1])
        entry = {
            "file": [filename],
            "n_documents": [len(table)],
            "n_tokens": [n_tokens],
            "start_in_task": [start],
        }
        yield pa.record_batch({"task": pa.array([partition_id], pa.int32()), **entry})
        start += n_tokens


def _read_task(batches, folder: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_stream(f"{path}/{entry['file']}") as stream:
            doc_ids, offsets, packed = Shard.from_bytes(stream.read())
        if (len(doc_ids), offsets[-1]) != (entry["n_documents"], entry["n_tokens"]):
            raise ValueError(f"{entry['file']} doesn't match the manifest")
        ids = unpack(packed, 0, offsets[-1]).astype("<u4", copy=False).view(np.uint8)
        index_columns = {
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(
            {"doc_id": doc_ids, **index_columns, "ids": binary_array(ids, 4 * offsets)}
        )
