"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures, represented as sorted labels.

Each tree labels a document with a different slice of its signature. Sorting by label makes the documents
under any prefix tree node contiguous, so a document's nearest neighbours are the nearby rows with the
longest common prefix. The required prefix depth adapts to each bucket: it is the smallest depth at which
the remaining documents fit in a leaf. Range partitioning splits oversized buckets like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    lpad,
    sequence,
    substring,
    unhex,
)

from tideledger.llm.batches import flatten_bytes
from tideledger.llm.minhash import SYMBOL_BYTES
from tideledger.llm.text import mix64


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that generates candidate pairs of similar documents.

    Two sets with similarity s share no bucket with probability ``(1 - s ** min_depth) ** trees``.
    With the defaults, that is about 3e-6 at s = 0.8.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 12
    leaf_size: int = 8

    @property
    def hashes(self) -> int:
        return (self.trees - 1) * self.min_depth + self.max_depth

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return each tree's candidate ``doc_id`` pairs (``a`` < ``b``) with their common prefix ``depth``.

        A bucket at ``min_depth`` with more than ``leaf_size`` documents is *oversized*. It only yields pairs
        that share a deeper leaf or are adjacent in sort order, with the bucket's hash in ``crowd``.
        """
        start = col("tree") * self.min_depth * SYMBOL_BYTES + 1
        length = self.max_depth * SYMBOL_BYTES
        label = concat(
            unhex(lpad(F.hex("tree"), 4, "0")), substring("signature", start, length)
        )
        per_tree = signatures.withColumn(
            "tree", explode(sequence(lit(0), lit(self.trees - 1)))
        )
        sort_keys = ["label", "doc_id"]
        partitioned = per_tree.select(
            label.alias("label"), "doc_id"
        ).repartitionByRange(*sort_keys)
        return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            self._scan, "a long, b long, depth int, crowd long"
        )

    def _scan(self, batches) -> Iterator[pa.RecordBatch]:
        labels = np.empty((0, self.max_depth + 1), np.uint16)
        doc_ids = np.empty(0, np.int64)
        for batch in batches:
            new_labels = (
                flatten_bytes(batch["label"])[0]
                .view(np.uint16)
                .reshape(-1, self.max_depth + 1)
            )
            labels = np.concatenate([labels[-self.leaf_size :], new_labels])
            doc_ids = np.concatenate(
                [doc_ids[-self.leaf_size :], batch["doc_id"].to_numpy()]
            )
            yield self._pairs(labels, doc_ids)

    def _pairs(self, labels: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        # lcp[n][i] is the longest common prefix length of rows i and i + n + 1, or -1 across trees.
        lcp = [
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
                axis=1, dtype=np.int32
            )
            - 1
        ]
        for distance in range(1, self.leaf_size):
            lcp.append(np.minimum(lcp[-1][:-1], lcp[0][distance:]))
        leaf_depth = np.full(len(labels), self.min_depth)
        for offset in range(self.leaf_size + 1):
            depth_slice = leaf_depth[offset : offset + len(lcp[-1])]
            np.maximum(depth_slice, lcp[-1] + 1, out=depth_slice)

        pairs = []
        for distance, depths in enumerate(lcp, 1):
            rows = np.flatnonzero(
                depths
                >= (leaf_depth[: len(depths)] if distance > 1 else self.min_depth)
            )
            pairs.append(np.stack([rows, rows + distance, depths[rows]]))
        rows, neighbour_rows, depths = np.concatenate(pairs, axis=1)
        bucket_hash = np.zeros(len(rows), np.uint64)
        for symbols in labels[rows, : self.min_depth + 1].T:
            bucket_hash = mix64(bucket_hash + symbols)
        return pa.record_batch(
            {
                "a": np.minimum(doc_ids[rows], doc_ids[neighbour_rows]),
                "b": np.maximum(doc_ids[rows], doc_ids[neighbour_rows]),
                "depth": depths.astype(np.int32),
                "crowd": pa.array(
                    bucket_hash.view(np.int64), mask=leaf_depth[rows] == self.min_depth
                ),
            }
        )
