"""Benchmark contamination detection by fuzzy matching of benchmark items against documents.

A document *leaks* an item if the edit distance between the item and a substring of the document is at most
a given fraction of the item's length, ignoring case and punctuation. Candidates are generated by the CGK
embedding with bit-sampling LSH, then verified by exact edit distance against the surrounding item-sized window.

The embedding's distortion is quadratic in the number of edits, so a single random walk over a whole item
would miss matches after only a few edits. The walk therefore restarts at every word of the item and of the
document, and a collision at any word identifies the window aligned with it. Walks are added until the index
reaches the target recall on copies with the maximum allowed edits; exact copies are always found.

The index is shipped to the executors, so the search itself does not shuffle the documents.
"""

from __future__ import annotations

import itertools
import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    octet_length,
    pmod,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from tideledger.llm.batches import (
    apply_batched_udf,
    binary_array,
    flatten_bytes,
    list_array,
    concat_ranges,
    run_starts,
    struct_array,
    sanitized_text,
)
from tideledger.llm.cgk import CGKEmbedding
from tideledger.llm.edit_distance import (
    closest_substring_distance,
    distance_lower_bounds,
)
from tideledger.llm.lookups import with_lookup
from tideledger.llm.text import SPACE, fold
from tideledger.workspace import materialize, scratch_folder

# Walk lengths in bytes. Each item uses the longest span that fits within it.
_SPANS = (20, 12, 6, 2)
_VERIFY_BATCH_SIZE = 1_024
_PROBE_BYTES = 2**18
_LEAKS_TYPE = "array<struct<item_id long, distance int>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold and LSH parameters for the leak search. Each walk is sampled ``samples`` times."""

    max_edit_share: float = 0.2
    target_recall: float = 0.97
    samples: int = 4
    sample_size: int = 20
    max_walks: int = 32
    seed: int = 0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    block_bytes: int = 2**20,
) -> DataFrame:
    """Add or replace ``leaks``: the ``item_id`` and minimum edit ``distance`` of each item found in ``text``.

    Distances are measured in bytes of normalized text. Null and empty texts have no leaks, and items without
    a letter or digit never match. Rows are searched independently, so duplicate rows give duplicate results;
    benchmark items are deduplicated. A benchmark larger than ``block_bytes`` is indexed in blocks of about
    that size, with one pass over the documents per block, so no process holds more than one block in memory.
    Each extra pass persists only the leaks it finds, keyed by a hash of the text.
    """
    items = benchmark.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1

    def build_leaks_column(block_id: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        index = LeakIndex(
            block_items.sort_by([("text", "ascending"), ("item_id", "ascending")]),
            config,
        )
        return apply_batched_udf(sanitized_text(), _LEAKS_TYPE, lambda: index.leaks)

    docs_with_leaks = docs.withColumn("leaks", array().cast(_LEAKS_TYPE))
    if num_blocks > 1:
        docs_with_leaks = _find_leaks_in_passes(
            docs, map(build_leaks_column, range(1, num_blocks))
        )
    return docs_with_leaks.withColumn(
        "leaks", sort_array(concat("leaks", build_leaks_column(0)))
    )


def _find_leaks_in_passes(docs: DataFrame, leak_cols: Iterable[Column]) -> DataFrame:
    """Evaluate each leak column in a separate pass and join the combined ``leaks`` back on the text hash."""
    spark = docs.sparkSession
    text_key = unhex(sha2(sanitized_text(), 256))
    with scratch_folder(spark, "leaks") as scratch_dir:
        for leak_col in leak_cols:
            matches = docs.select("text", leak_col.alias("leaks")).select(
                "text", explode("leaks").alias("leak")
            )
            matches = matches.select(text_key.alias("text_key"), "leak").distinct()
            matches.write.parquet(scratch_dir, mode="append")
        matches_by_text = (
            spark.read.schema(matches.schema).parquet(scratch_dir).groupBy("text_key")
        )
        leak_lookup = materialize(
            matches_by_text.agg(collect_list("leak").alias("leaks"))
        )
    return with_lookup(docs, {"text_key": text_key}, leak_lookup, {"leaks": array()})


class LeakIndex:
    """LSH index over one block of benchmark items. ``recall`` is the lowest recall measured for any span."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        data, offsets = fold(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks()
        self._texts = binary_array(data, offsets).to_pylist()
        self._lengths = np.diff(offsets)
        self._edits = (config.max_edit_share * (self._lengths - 1)).astype(np.int64)
        self._tables: list[_HashTable] = []
        self.recall = 1.0
        spans = np.select([self._lengths >= span for span in _SPANS], _SPANS)
        for span in np.intersect1d(spans, _SPANS).tolist():
            self.recall = min(
                self.recall, self._index(np.flatnonzero(spans == span), span, config)
            )
        if self.recall < config.target_recall:
            warnings.warn(
                f"the most heavily edited copies are found with recall {self.recall:.2f}",
                stacklevel=2,
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        data, offsets = fold(texts)
        min_distances: dict[tuple[int, int], int] = {}
        for batch in itertools.batched(
            self._candidates(data, offsets), _VERIFY_BATCH_SIZE
        ):
            patterns = [self._texts[item] for _, item, _, _ in batch]
            windows = [data[begin:end].tobytes() for _, _, begin, end in batch]
            for (row, item, *_), window, lower_bound in zip(
                batch, windows, distance_lower_bounds(patterns, windows), strict=True
            ):
                best = min_distances.get((row, item), self._edits[item] + 1)
                if (
                    lower_bound < best
                    and (
                        distance := closest_substring_distance(
                            self._texts[item], window
                        )
                    )
                    < best
                ):
                    min_distances[row, item] = distance
        rows, items = np.array(list(min_distances), np.int64).reshape(-1, 2).T
        matches = struct_array(
            item_id=self._item_ids.take(items),
            distance=np.int32(list(min_distances.values())),
        )
        return list_array(matches, rows.searchsorted(np.arange(len(offsets))))

    def _index(self, items: np.ndarray, span: int, config: LeakSearchConfig) -> float:
        """Add up to ``max_walks`` tables, stopping at the target recall on edited copies; return the recall."""
        rng = np.random.default_rng([config.seed, span])
        data, offsets = _concat_texts([self._texts[item] for item in items])
        starts, rows = _word_starts(data, offsets)
        in_bounds = starts + span <= offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]

        probe_items = rng.choice(
            items, int(np.clip(_PROBE_BYTES // self._lengths[items].mean(), 1, 2000))
        )
        probes, probe_offsets = _concat_texts(
            [
                _apply_random_edits(self._texts[i], self._edits[i], rng)
                for i in probe_items
            ]
        )
        probe_starts, probe_rows = _word_starts(probes, probe_offsets)
        is_found = np.zeros(len(probe_items), bool)
        for _ in range(config.max_walks):
            walk = CGKEmbedding.draw(rng, span, config.samples, config.sample_size)
            self._tables.append(
                _HashTable(
                    walk, walk.keys(data, starts), items[rows], starts - offsets[rows]
                )
            )
            is_found[
                probe_rows[
                    self._tables[-1].holds(
                        probes, probe_starts, probe_items[probe_rows]
                    )
                ]
            ] = True
            if is_found.mean() >= config.target_recall:
                break
        return float(is_found.mean())

    def _candidates(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        """Yield sorted ``[row, item, begin, end]`` candidate windows, with overlapping windows merged."""
        starts, word_rows = _word_starts(data, offsets)
        windows = [np.empty((4, 0), np.int64)]
        for table in self._tables:
            hits, items, min_offsets, max_offsets = table.collisions(data, starts)
            rows = word_rows[hits]
            padding = self._edits[items] + table.walk.span
            begins = np.maximum(starts[hits] - max_offsets - padding, offsets[rows])
            ends = np.minimum(
                starts[hits] - min_offsets + self._lengths[items] + padding,
                offsets[rows + 1],
            )
            windows.append(
                _merge_overlapping_windows(np.stack([rows, items, begins, ends]))
            )
        yield from _merge_overlapping_windows(
            np.concatenate(windows, axis=1)
        ).T.tolist()


class _HashTable:
    """LSH table for one walk. Maps each (key, item) pair to its minimum and maximum word offset in the item."""

    def __init__(
        self,
        walk: CGKEmbedding,
        keys: np.ndarray,
        items: np.ndarray,
        word_offsets: np.ndarray,
    ) -> None:
        entries = self._entries_of(keys, items).ravel()
        order = entries.argsort()
        group_starts, word_offsets = (
            run_starts(entries[order]),
            np.tile(word_offsets.astype(np.int32), len(keys))[order],
        )
        self.walk = walk
        self._entries = entries[order][group_starts]
        self._least, self._greatest = (
            ufunc.reduceat(word_offsets, group_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        # A sparse bitmap of key prefixes lets most windows skip the binary search.
        self._dropped_bits = max(25 - len(group_starts).bit_length(), 8)
        self._may_hold = np.zeros(2**32 >> self._dropped_bits, bool)
        self._may_hold[keys >> self._dropped_bits] = True

    def collisions(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each collision's index into ``starts``, item, and minimum and maximum offset in the item."""
        keys = self.walk.keys(data, starts).ravel()
        candidates = np.flatnonzero(self._may_hold.take(keys >> self._dropped_bits))
        lo, hi = (
            self._entries.searchsorted(self._entries_of(keys[candidates], item))
            for item in (0, 2**31 - 1)
        )
        entry_indices = concat_ranges(lo, hi - lo)
        hits = candidates.repeat(hi - lo) % max(len(starts), 1)
        return (
            hits,
            self._entries[entry_indices] % 2**31,
            self._least[entry_indices],
            self._greatest[entry_indices],
        )

    def holds(
        self, data: np.ndarray, starts: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return whether the window at each start offset collides with the corresponding item."""
        return np.isin(
            self._entries_of(self.walk.keys(data, starts), items), self._entries
        ).any(axis=0)

    @staticmethod
    def _entries_of(keys: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return keys.astype(np.int64) << 31 | items


def _merge_overlapping_windows(windows: np.ndarray) -> np.ndarray:
    """Sort windows and merge overlaps per (row, item) pair. Each array column is ``(row, item, begin, end)``."""
    rows, items, begins, ends = windows[:, np.lexsort(windows[2::-1])]
    group_keys = np.cumsum(np.diff(rows << 31 | items, prepend=-1) != 0) << 32
    max_ends = np.maximum.accumulate(group_keys | ends)
    is_start = (group_keys | begins) > np.append(-1, max_ends)[:-1]
    return np.stack(
        [
            rows[is_start],
            items[is_start],
            begins[is_start],
            max_ends[np.roll(is_start, -1)] % 2**32,
        ]
    )


def _word_starts(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and row of each word in normalized texts. Any 3- or 4-byte character starts a word."""
    starts = np.flatnonzero(np.roll(data == SPACE, 1) | (data >= 0xE0))
    return starts, np.repeat(
        np.arange(len(offsets) - 1), np.diff(starts.searchsorted(offsets))
    )


def _concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pa.array(texts, pa.large_binary()))


def _apply_random_edits(text: bytes, num_edits: int, rng: np.random.Generator) -> bytes:
    """Apply random substitutions, insertions and deletions to a normalized text, keeping its trailing space."""
    edited = bytearray(text)
    for position, edit_type, source_pos in rng.integers(
        [len(text) - 1, 3, len(text)], size=(num_edits, 3)
    ).tolist():
        position %= len(edited) - 1
        edited[position : position + (edit_type != 1)] = text[
            source_pos : source_pos + (edit_type != 2)
        ]
    return bytes(edited)
