"""Exact substring deduplication across documents using sharded suffix arrays.

A *window* is a substring of the minimum match length. A corpus-wide suffix array would make identical
windows adjacent but won't fit on one machine, so the text is sharded to co-locate identical windows:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings. Consecutive windows with the
   same anchor form a *segment*. Segments whose anchor occurs in no other document are filtered out.
2. The remaining segments are partitioned by anchor. Chance matches on a short anchor increase with corpus
   size, so each shard first prunes segments that don't also share a longer anchor.
3. A suffix array and LCP array over the remaining candidates give the earliest document for each window.
   Anchors only route candidates; removal requires an exact byte match.

Frequent passages don't cause shard skew. Whole-document duplicates are detected by SHA-256, duplicate
segments are resolved within each input slice before the shuffle, and windows with a frequent anchor
are partitioned individually by a hash of their full content.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    substring,
    transform,
    unhex,
    when,
)

from tideledger.llm.arrays import let
from tideledger.llm.batches import (
    apply_batched_udf,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
    slice_batches,
    struct_array,
)
from tideledger.llm.induced_sorting import permuted_lcp, suffix_array
from tideledger.llm.lookups import with_lookup
from tideledger.llm.text import eight_byte_words, mix64
from tideledger.operators.joins import lookup_join, size_aware_lookup_join
from tideledger.session import temporary_settings
from tideledger.workspace import materialize, scratch_folder

_SPANS_TYPE = "array<struct<start int, end int>>"
_LOCATION_SCHEMA = "doc_id long, text_hash int, start int, end int"
_NO_DOCUMENT = np.iinfo(np.int64).max
_MAX_FREQUENT_ANCHORS = 2**22
_HASH_BLOCK_SIZE = 2**14
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _Segments(NamedTuple):
    """Parallel arrays of each segment's source row, byte offset within that text, window count and anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray) -> _Segments:
        return _Segments(*(field[indexer] for field in self))

    def cut(self, max_windows: int) -> _Segments:
        """Split the segments so that each has at most ``max_windows`` windows."""
        counts = -(-self.windows // max_windows)
        parents = self.take(offsets_to_parent_indices(lengths_to_offsets(counts)))
        offsets = max_windows * concat_ranges(np.zeros_like(counts), counts)
        return parents._replace(
            start=parents.start + offsets,
            windows=np.minimum(parents.windows - offsets, max_windows),
        )


def remove_repeats(
    docs: DataFrame, length: int = 50, shard_bytes: int = 2 * 2**20
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Adds or replaces two columns: ``removed``, the merged removed spans as ``start`` and ``end`` byte offsets,
    and ``kept``, the remaining bytes. A span boundary may split a multi-byte character. Matches are computed
    on the original text and never cross document boundaries. Null text is treated as empty. Rows sharing a
    ``doc_id``, including duplicate rows, are not deduplicated against each other, and rows with a null
    ``doc_id`` are excluded from matching.
    ``shard_bytes`` controls task memory (about 60 times this value) and doesn't affect the result.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    spark = docs.sparkSession
    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    join_keys = {"doc_id": col("doc_id").cast("long"), "text_hash": F.hash(text_bytes)}
    texts = (
        docs.withColumns({**join_keys, "text": text_bytes})
        .select(*join_keys, "text")
        .dropna(subset="doc_id")
    )

    with scratch_folder(spark, "repeats") as scratch, temporary_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        segments_per_shard = max(shard_bytes // (length + length // 4), 1)
        digest = unhex(sha2("text", 256)).alias("digest")
        digests_df = materialize(
            texts.select(*join_keys, F.length("text").alias("end"), digest), scratch
        )
        duplicates_df = materialize(
            _exact_duplicate_spans(digests_df.filter(col("end") >= length)), scratch
        )
        deduped_df = size_aware_lookup_join(
            texts, duplicates_df.select(*join_keys), list(join_keys), "left_anti"
        )
        total_bytes = digests_df.agg(F.sum("end")).first()[0] or 0
        skew_threshold = (
            max(segments_per_shard // 4, total_bytes // _MAX_FREQUENT_ANCHORS) + 1
        )
        shared_df = materialize(
            _shared_segments(deduped_df, length, skew_threshold), scratch
        )
        frequent = (
            shared_df.select(explode("frequent")).distinct().toArrow()[0].to_numpy()
        )
        n_shards = (shared_df.agg(F.sum("load")).first()[0] or 0) // segments_per_shard
        n_shards = max(n_shards, spark.sparkContext.defaultParallelism)

        assign_shards = partial(
            _shard_segments, length=length, frequent=frequent, shards=n_shards
        )
        sharded_df = lookup_join(
            texts, shared_df.select("doc_id", "starts"), ["doc_id"]
        ).mapInArrow(assign_shards, f"shard int, segment binary, {_LOCATION_SCHEMA}")
        matches_df = sharded_df.groupBy("shard").applyInArrow(
            lambda shard: _search_shard(shard, length), _LOCATION_SCHEMA
        )
        packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
        spans_df = (
            matches_df.unionByName(duplicates_df)
            .groupBy(*join_keys)
            .agg(sort_array(collect_set(packed_span)).alias("spans"))
        )
        merged_spans = apply_batched_udf(
            col("spans"), _SPANS_TYPE, lambda: _merge_spans
        )
        removals_df = materialize(
            spans_df.select(*join_keys, merged_spans.alias("removed"))
        )

    annotated_df = with_lookup(docs, join_keys, removals_df, {"removed": array()})
    return annotated_df.withColumn(
        "kept", let(text_bytes, lambda data: _remove_spans(data, col("removed")))
    )


def _exact_duplicate_spans(digests_df: DataFrame) -> DataFrame:
    """Return a full-text span for each exact duplicate of an earlier document."""
    id_bounds_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates_df = lookup_join(
        digests_df,
        id_bounds_df.filter("first < last"),
        ["digest"],
        where=expr("doc_id > first"),
    )
    return duplicates_df.select(
        "doc_id", "text_hash", lit(0).alias("start"), "end"
    ).distinct()


def _shared_segments(texts: DataFrame, length: int, skew_threshold: int) -> DataFrame:
    """Return each document's ``frequent`` anchors and the ``starts`` of its segments with a shared anchor.

    ``load`` estimates the number of rows the document will contribute to the shuffle.
    """
    schema = "anchor long, weight int, holders byte, doc_id long, start int"
    anchors_df = texts.drop("text_hash").mapInArrow(
        partial(_count_anchors, length=length), schema
    )
    by_anchor = Window.partitionBy("anchor")
    sums = {
        "total": F.sum("weight").over(by_anchor),
        "holders": F.sum("holders").over(by_anchor),
    }
    counts_df = anchors_df.withColumns(sums)
    is_frequent = (col("total") >= skew_threshold) & (col("weight") > 0)
    return (
        counts_df.filter("holders > 1")
        .groupBy("doc_id")
        .agg(
            collect_set("start").alias("starts"),
            collect_set(when(is_frequent, col("anchor"))).alias("frequent"),
            F.sum(when(is_frequent, length // 4).otherwise(1)).alias("load"),
        )
    )


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int | None = None
) -> _Segments:
    anchor_bytes = anchor_bytes or max(length // 16, 1) * 8
    anchors = _compute_anchors(data, length, anchor_bytes)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.append(True, anchors[1:] != anchors[:-1])
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    rows = offsets_to_parent_indices(boundaries.searchsorted(offsets))
    segments = _Segments(
        rows,
        starts - offsets[rows],
        np.diff(boundaries),
        mix64(anchors[starts]).view(np.int64),
    )
    return segments.take(starts < window_ends[rows]).cut(length - anchor_bytes + 1)


def _compute_anchors(data: np.ndarray, length: int, anchor_bytes: int) -> np.ndarray:
    """Compute the window anchor at every offset, including ``len(data)``, in blocks that fit the CPU cache."""
    words = eight_byte_words(np.pad(data, (0, length)))
    hashes_per_window = length - anchor_bytes + 1
    anchors = np.empty(len(data) + 1, np.uint64)
    for start in range(0, len(anchors), _HASH_BLOCK_SIZE):
        block = words[start : start + _HASH_BLOCK_SIZE + length].copy()
        min_hashes = _substring_hashes(
            block, slice(len(block) - anchor_bytes), anchor_bytes
        )
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[start : start + _HASH_BLOCK_SIZE] = min_hashes
    return anchors


def _substring_hashes(
    words: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash ``length`` bytes (at least 8) at each offset in ``starts``, given the text's eight-byte words."""
    hashes = np.uint64(0)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset:][starts]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _count_anchors(batches, length: int) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment. An anchor is shared if ``holders`` sums to more than 1 over its rows.

    One row per anchor holds its pre-aggregated count for the slice. If the anchor is already shared within
    the slice, its other rows don't need to be co-located and get synthetic keys to avoid skew.
    """
    for batch in slice_batches(batches, "text"):
        segments = _split_segments(*flatten_bytes(batch["text"]), length)
        order = segments.anchor.argsort()
        group_starts = run_starts(segments.anchor[order])
        rows = segments.row[order]
        counts = np.diff(group_starts, append=len(order))
        weights = np.zeros(len(order), np.int32)
        is_shared = np.empty(len(order), bool)
        weights[order[group_starts]] = counts
        is_shared[order] = (
            np.minimum.reduceat(rows, group_starts)
            < np.maximum.reduceat(rows, group_starts)
        ).repeat(counts)
        doc_ids = batch["doc_id"].to_numpy()[segments.row]
        yield pa.record_batch(
            {
                "anchor": np.where(
                    is_shared & (weights == 0),
                    doc_ids + (segments.row << 40),
                    segments.anchor,
                ),
                "weight": weights,
                "holders": np.where(is_shared, 2, weights > 0).astype(np.int8),
                "doc_id": doc_ids,
                "start": segments.start.astype(np.int32),
            }
        )


def _shard_segments(
    batches, length: int, frequent: np.ndarray, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        yield from _shard_slice(batch, length, frequent, shards)


def _shard_slice(batch: pa.RecordBatch, length: int, frequent: np.ndarray, shards: int):
    """Assign shared segments to shards. Duplicates of an earlier document's segment get null content."""
    data, offsets = flatten_bytes(batch["text"])
    padded = np.pad(data, (0, 2 * length))
    doc_ids = batch["doc_id"].to_numpy()

    def extract_bytes(segments: _Segments) -> pa.Array:
        sizes = segments.windows + length - 1
        width = sizes.max(initial=length)
        rows = sliding_window_view(padded, width)[
            offsets[segments.row] + segments.start
        ]
        boundaries = (width * np.arange(len(sizes) + 1)).repeat(2)[:-1]
        boundaries[1::2] += sizes
        return binary_array(rows.ravel(), boundaries).take(2 * np.arange(len(sizes)))

    def build_batch(
        segments: _Segments, shard_keys: np.ndarray, contents: pa.Array
    ) -> pa.RecordBatch:
        ends = segments.start + segments.windows + length - 1
        return pa.record_batch(
            {
                "shard": (shard_keys % shards).astype(np.int32),
                "segment": contents,
                "doc_id": doc_ids[segments.row],
                "text_hash": batch["text_hash"].take(segments.row),
                "start": segments.start.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )

    candidates = _split_segments(data, offsets, length)
    starts, start_offsets = flatten_lists(batch["starts"])
    shared_keys = np.append(
        np.sort(offsets_to_parent_indices(start_offsets) << 32 | starts.to_numpy()),
        _NO_DOCUMENT,
    )
    segment_keys = candidates.row << 32 | candidates.start
    candidates = candidates.take(
        shared_keys[shared_keys.searchsorted(segment_keys)] == segment_keys
    )

    contents = extract_bytes(candidates)
    codes = contents.dictionary_encode().indices.to_numpy()
    segment_doc_ids = doc_ids[candidates.row]
    min_doc_ids = np.full(len(codes), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, codes, segment_doc_ids)
    is_duplicate = segment_doc_ids > min_doc_ids[codes]
    is_frequent = np.isin(candidates.anchor, frequent)
    route_by_anchor = ~is_duplicate & ~is_frequent
    yield build_batch(
        candidates.take(is_duplicate),
        segment_doc_ids[is_duplicate] + candidates.row[is_duplicate],
        pa.nulls(is_duplicate.sum(), pa.binary()),
    )
    yield build_batch(
        candidates.take(route_by_anchor),
        candidates.anchor[route_by_anchor],
        contents.filter(route_by_anchor),
    )
    if is_frequent.any():
        windows = candidates.take(~is_duplicate & is_frequent).cut(1)
        hashes = mix64(
            _substring_hashes(
                eight_byte_words(padded), offsets[windows.row] + windows.start, length
            )
        )
        yield build_batch(windows, hashes, extract_bytes(windows))


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the spans of a shard's segments covered by windows that occur in an earlier document."""
    has_content = shard["segment"].is_valid()
    known_duplicates = shard.filter(shard["segment"].is_null()).drop_columns(
        ["shard", "segment"]
    )
    locations = shard.filter(has_content).drop_columns(["shard", "segment"])
    encoded = shard["segment"].filter(has_content).combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_ids = locations["doc_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, codes, doc_ids)

    is_duplicate = doc_ids > min_doc_ids[codes]
    is_candidate = _may_overlap(encoded.dictionary, length)
    needs_search = ~is_duplicate & is_candidate[codes]
    candidates = encoded.dictionary.filter(is_candidate)
    candidate_codes = lengths_to_offsets(is_candidate)[codes[needs_search]]
    repeats = _find_repeated_spans(
        candidates,
        min_doc_ids[is_candidate],
        locations.filter(needs_search),
        candidate_codes,
        length,
    )
    return pa.concat_tables(
        [known_duplicates, locations.filter(is_duplicate), repeats],
        promote_options="default",
    )


def _may_overlap(segments: pa.Array, length: int) -> np.ndarray:
    """Flag segments that share a long anchor with another segment, a necessary condition for sharing a window."""
    subsegments = _split_segments(
        *flatten_bytes(segments), length, max(length - length // 8, 8)
    )
    order = subsegments.anchor.argsort()
    anchors = subsegments.anchor[order]
    rows = subsegments.row[order]
    shares_anchor = (anchors[1:] == anchors[:-1]) & (rows[1:] != rows[:-1])
    may_overlap = np.zeros(len(segments), bool)
    may_overlap[rows[1:][shares_anchor]] = may_overlap[rows[:-1][shares_anchor]] = True
    return may_overlap


def _find_repeated_spans(
    segments: pa.Array,
    min_doc_ids: np.ndarray,
    locations: pa.Table,
    codes: np.ndarray,
    length: int,
) -> pa.Table:
    """Find spans seen in earlier documents. ``codes`` maps each location to one of the distinct ``segments``."""
    (data, offsets), doc_ids = flatten_bytes(segments), locations["doc_id"].to_numpy()
    n_windows = np.diff(offsets) - length + 1
    window_doc_ids = np.full(len(data), _NO_DOCUMENT)
    window_doc_ids[concat_ranges(offsets[:-1], n_windows)] = min_doc_ids.repeat(
        n_windows
    )
    earliest_doc_ids = _earliest_doc_ids(data, window_doc_ids, length)

    rows = offsets_to_parent_indices(lengths_to_offsets(n_windows[codes]))
    positions = concat_ranges(offsets[codes], n_windows[codes])
    is_repeat = earliest_doc_ids[positions] < doc_ids[rows]
    rows = rows[is_repeat]
    starts = (
        positions[is_repeat] + (locations["start"].to_numpy() - offsets[codes])[rows]
    )
    rows, starts, ends = _maximal_runs(rows, starts, starts + length)
    return (
        locations.take(rows)
        .set_column(2, "start", [starts])
        .set_column(3, "end", [ends])
    )


def _earliest_doc_ids(data: np.ndarray, doc_ids: np.ndarray, length: int) -> np.ndarray:
    """For each position, return the minimum doc id over all positions starting with the same ``length`` bytes."""
    if not len(data):
        return doc_ids
    order = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp(data, order)[order] < length)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.minimum.reduceat(doc_ids[order], group_starts).repeat(
        np.diff(group_starts, append=len(data))
    )
    return min_doc_ids


def _maximal_runs(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Merge overlapping or adjacent spans within each row. The input must be sorted by row and start."""
    max_ends = np.maximum.accumulate(rows << 32 | ends)
    is_run_start = np.ones(len(rows), bool)
    is_run_start[1:] = (rows << 32 | starts)[1:] > max_ends[:-1]
    return (
        rows[is_run_start],
        starts[is_run_start].astype(np.int32),
        max_ends[np.roll(is_run_start, -1)].astype(np.int32),
    )


def _merge_spans(span_lists: pa.Array) -> pa.Array:
    spans, offsets = flatten_lists(span_lists)
    rows, starts, ends = _maximal_runs(
        offsets_to_parent_indices(offsets), *np.divmod(spans.to_numpy(), 2**32)
    )
    return list_array(
        struct_array(start=starts, end=ends), rows.searchsorted(np.arange(len(offsets)))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``data`` that fall outside the sorted ``spans``."""

    def extract_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], F.length(data))
        return substring(data, start + 1, end - start).cast("string")

    return array_join(transform(sequence(lit(0), size(spans)), extract_gap), "").cast(
        "binary"
    )
