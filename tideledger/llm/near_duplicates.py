"""Near-duplicate document detection using MinHash and an LSH forest.

Two documents share an edge if the Jaccard similarity of their shingle sets meets a threshold, and each
connected component is a group. Every edge is verified against the full sets. To keep large groups cheap:

* Documents with identical shingle sets are deduplicated before the forest is built.
* Each document is first compared with its nearest neighbours, which connects most of any group. Remaining
  candidates are verified only if they would merge two components.
* The forest doesn't enumerate all pairs in an oversized bucket. If such a bucket still spans multiple
  components, an exact prefix filter generates the remaining candidates, so bucket skew loses no edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    row_number,
    size,
)

from tideledger.llm.batches import with_struct_fields
from tideledger.llm.lsh_forest import LSHForest
from tideledger.llm.minhash import shingle_set, sketch
from tideledger.llm.prefix_filter import build_prefix_entries, pairs_across_components
from tideledger.operators.components import connected_components
from tideledger.operators.joins import lookup_join, size_aware_lookup_join
from tideledger.workspace import materialize, scratch_folder

_INITIAL_CANDIDATES = 3
_LINKS_PER_TASK = 2**20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the group, and that document is kept. Null, empty or blank texts
    have no shingles and never match. Rows sharing a ``doc_id`` count as one document, which can match on
    any of its texts. A row with a null ``doc_id`` is kept and gets a null ``component_id``. Other columns
    are ignored. For thresholds below 0.8, pass a forest with a lower ``min_depth`` or more trees.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(col("doc_id").cast("long"), "text")
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch:
        sketches = materialize(
            with_struct_fields(texts, sketch(shingle_words, forest.hashes)).drop(
                "text"
            ),
            scratch,
        )
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        deduped = eligible.groupBy("digest", "signature").agg(
            F.min("doc_id").alias("a"), F.max("doc_id").alias("last")
        )
        deduped = materialize(deduped, scratch)
        exact_duplicates = lookup_join(
            eligible, deduped.filter("a < last").select("digest", "a"), ["digest"]
        )

        neighbours = materialize(
            forest.neighbours(deduped.select(col("a").alias("doc_id"), "signature")),
            scratch,
        )
        candidate_ids = materialize(
            neighbours.select(explode(array("a", "b")).alias("doc_id")).distinct(),
            scratch,
        )
        sets = size_aware_lookup_join(texts, candidate_ids, ["doc_id"]).select(
            "doc_id", shingle_set(shingle_words).alias("shingles")
        )
        groups = _DuplicateGroups(
            materialize(sets.distinct(), scratch),
            Fraction(threshold).limit_denominator(10**4),
            scratch,
        )
        groups.link(
            _top_candidate_pairs(neighbours),
            certain=exact_duplicates.select("a", col("doc_id").alias("b")),
        )
        _link_remaining_candidates(groups, neighbours, scratch)

        result = groups.with_component(
            sketches.select("doc_id", "n_shingles"), "doc_id", "component_id"
        )
        return materialize(
            result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


class _DuplicateGroups:
    """Connected components of the edges verified so far, among documents with materialized ``shingles``."""

    def __init__(self, sets: DataFrame, threshold: Fraction, scratch: str) -> None:
        self.sets = sets
        self.threshold = threshold
        self._scratch = scratch
        self._roots = sets.sparkSession.range(0).selectExpr("id AS node", "id AS root")

    def with_component(self, df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        joined = lookup_join(df, self._roots.toDF(id_col, output_col), [id_col], "left")
        return joined.withColumn(output_col, coalesce(output_col, id_col))

    def link(self, candidates: DataFrame, certain: DataFrame | None = None) -> None:
        """Add candidate edges (``a``, ``b``) that meet the Jaccard threshold. ``certain`` edges are added as is."""
        pairs = candidates.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        for side in "ab":
            pairs = self.with_component(pairs, side, f"component_{side}")
        pairs = pairs.filter("component_a != component_b").select("a", "b")
        for side in "ab":
            pairs = lookup_join(pairs, self.sets.toDF(side, f"set_{side}"), [side])
        overlap = size(array_intersect("set_a", "set_b")).cast("long")
        total_size = size("set_a").cast("long") + size("set_b")
        numer, denom = self.threshold.as_integer_ratio()
        edges = pairs.filter(
            (total_size > 0) & (overlap * (numer + denom) >= total_size * numer)
        ).select("a", "b")

        edges = materialize(
            edges if certain is None else edges.union(certain), self._scratch
        )
        if not edges.isEmpty():
            self._roots = _compute_components(edges.union(self._roots), self._scratch)


def _top_candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Return each document's top candidate pairs, ranked by common prefix depth summed over all trees."""
    pair_scores = neighbours.groupBy("a", "b").agg(F.sum("depth").alias("closeness"))
    directed = pair_scores.withColumn("own", explode(array("a", "b")))
    rank = row_number().over(
        Window.partitionBy("own").orderBy(desc("closeness"), "a", "b")
    )
    return directed.withColumn("place", rank).filter(
        col("place") <= _INITIAL_CANDIDATES
    )


def _link_remaining_candidates(
    groups: _DuplicateGroups, neighbours: DataFrame, scratch: str
) -> None:
    """Verify and link the remaining pairs from regular buckets and prefix-filter candidates from oversized ones."""
    oversized = neighbours.dropna(subset="crowd").select(
        "crowd", explode(array("a", "b")).alias("doc_id")
    )
    oversized = groups.with_component(oversized, "doc_id", "component")
    buckets = oversized.groupBy("crowd").agg(
        (F.min("component") < F.max("component")).alias("is_divided")
    )
    unresolved_ids = (
        lookup_join(oversized, buckets.filter("is_divided"), ["crowd"])
        .select("doc_id")
        .distinct()
    )
    unresolved_sets = materialize(groups.sets.join(unresolved_ids, "doc_id"), scratch)

    regular_pairs = neighbours.filter("crowd IS NULL").select("a", "b")
    if unresolved_sets.isEmpty():
        groups.link(regular_pairs)
        return
    entries = build_prefix_entries(unresolved_sets, groups.threshold, scratch)
    groups.link(regular_pairs.union(entries.select("doc_id", "hub")))
    groups.link(
        pairs_across_components(
            groups.with_component(entries, "doc_id", "component"), scratch
        )
    )


def _compute_components(edges: DataFrame, scratch: str) -> DataFrame:
    """Map each ``node`` to its ``root``. Bounded partitions are contracted locally first to save iterations."""
    num_partitions = edges.count() // _LINKS_PER_TASK + 1
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(_contract_edges, "a long, b long"),
        scratch,
    )


def _contract_edges(batches) -> Iterator[pa.RecordBatch]:
    """Contract each connected component in a partition into a star centred on its smallest node."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, edges = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges[:, roots[edges[0]] != roots[edges[1]]]]
    yield pa.record_batch({"a": nodes, "b": nodes[roots]})
