"""Prefix filtering for set similarity joins, with no false negatives (Xiao et al., "PPJoin", 2008).

When every set is sorted by ascending shingle frequency, similar sets must share a shingle in their prefixes.
The position of the first shared shingle also bounds the overlap, and therefore the size of the other set.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from tideledger.operators.joins import lookup_join
from tideledger.workspace import materialize


def build_prefix_entries(
    sets: DataFrame, threshold: Fraction, scratch: str
) -> DataFrame:
    """Build a prefix index from ``doc_id`` and ``shingles``.

    Returns one row per ``shingle`` that could be the first one shared by a similar pair. ``size`` is the set
    size, ``reach`` is the maximum size of a matching set, and ``hub`` is the document with the largest
    ``reach - size`` among those indexed under that shingle.
    """
    postings = sets.select(
        "doc_id",
        size("shingles").alias("size"),
        F.hash("shingles").alias("set"),
        "shingles",
    )
    postings = postings.withColumn("shingle", explode("shingles")).drop("shingles")
    shared = lookup_join(
        postings, postings.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shared")

    # Shingles unique to a set have the lowest frequency, so its shared shingles sort last.
    numer, denom = threshold.as_integer_ratio()
    min_overlap = ceil(col("size").cast("long") * numer / denom)
    prefix = F.slice(
        "shared", 1, greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")
    )
    prefixes = shared.groupBy("doc_id", "size", "set").agg(sorted_shingles)
    prefixes = prefixes.select(
        "doc_id", "size", size("shared").alias("overlap"), posexplode(prefix)
    )
    max_match_size = floor(
        (col("overlap") - col("pos")).cast("long") * (numer + denom) / numer
    ) - col("size")
    entries = materialize(
        prefixes.select(
            "doc_id", "size", col("col").alias("shingle"), max_match_size.alias("reach")
        ),
        scratch,
    )

    shingle_bounds = entries.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
        max_by("doc_id", col("reach") - col("size")).alias("hub"),
    )
    within_bounds = expr("reach >= least_size AND size <= greatest_reach")
    candidates = lookup_join(entries, shingle_bounds, ["shingle"], where=within_bounds)
    return materialize(candidates.select(*entries.columns, "hub"), scratch)


def pairs_across_components(entries: DataFrame, scratch: str) -> DataFrame:
    """Return all candidate pairs (``a``, ``b``) between entries with different ``component`` values.

    Entries in a shingle's largest component are never used as probes, so they are not joined to each other.
    """
    sizes = entries.groupBy("shingle", "component").count()
    largest = sizes.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    probe_entries = lookup_join(
        entries, largest, ["shingle"], where=col("component") != col("largest")
    )
    probes = probe_entries.select(
        "shingle", struct("doc_id", "size", "reach", "component").alias("probe")
    )
    is_candidate = expr(
        "component != probe.component AND size <= probe.reach AND probe.size <= reach"
    )
    pairs = lookup_join(
        entries, materialize(probes, scratch), ["shingle"], where=is_candidate
    )
    return pairs.select(col("doc_id").alias("a"), col("probe.doc_id").alias("b"))
