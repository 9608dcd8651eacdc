"""Exact set similarity join.

Identical sets are deduplicated before comparison. Candidate pairs come from prefix and positional
filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): with items
sorted by ascending frequency, similar sets must share an item in their prefixes. Very frequent items
sort last, so they generate no candidates. A short bitmap signature then prunes most candidates
inside the join (Sandes et al., "Bitmap Filter", 2017). None of the filters produces false negatives.

No step collects an entire set, or all sets containing an item, into a single row or task.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tideledger.functions.columns import single_bit_mask
from tideledger.operators.joins import lookup_join
from tideledger.operators.sequences import OrderedGroups
from tideledger.workspace import materialize

# Skewed join keys are salted: both sides are split into blocks of about this many rows, and each
# pair of blocks gets its own join key.
_BLOCK_ROWS = 1_000
_SIGNATURE_WORDS = [f"signature_{i}" for i in range(4)]


def with_set_ids(members: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Return each owner's ``set_size`` and a ``set_id`` shared by identical sets.

    ``members`` must be deduplicated. The ID is an order-independent 128-bit fingerprint, so the items
    don't have to be collected into a list.
    """
    hash_parts = [F.hex(bit_xor(xxhash64(lit(seed), item_col))) for seed in (1, 2)]
    return members.groupBy(owner_col).agg(
        concat_ws("-", *hash_parts).alias("set_id"), count("*").alias("set_size")
    )


def distinct_sets(members: DataFrame, owners: DataFrame, owner_col: str) -> DataFrame:
    """Keep the ``members`` rows of one owner per set, adding ``set_id``, ``set_size`` and ``owner_count``."""
    representatives = owners.groupBy("set_id", "set_size").agg(
        F.min(owner_col).alias(owner_col), count("*").alias("owner_count")
    )
    return lookup_join(members, representatives, [owner_col]).drop(owner_col)


def similar_pairs(
    members: DataFrame,
    owner_col: str,
    item_col: str,
    threshold: Fraction,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Find pairs of owners whose item sets have a Jaccard similarity of at least ``threshold``.

    Returns ``owner_a`` < ``owner_b``, the number of ``shared`` items and the ``similarity``.
    """
    members = materialize(
        members.select(owner_col, item_col).toDF("owner", "item").distinct()
    )
    owners = materialize(with_set_ids(members, "owner", "item"))
    set_items = distinct_sets(members, owners, "owner")
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    ordered = OrderedGroups(
        lookup_join(set_items, frequencies, ["item"]), ["set_id"], ["frequency", "item"]
    )

    candidates = _candidates(
        materialize(_build_prefixes(ordered, threshold)), threshold, block_rows
    )
    verified_pairs = _with_intersection_size(
        candidates, ordered.rows, block_rows
    ).filter(_meets_jaccard_threshold(col("shared"), threshold))
    sets = owners.groupBy("set_id", "set_size").agg(count("*").alias("owner_count"))
    identical_pairs = sets.filter("owner_count > 1").select(
        _set_summary(), _set_summary(), "set_size"
    )
    salted_owners = lookup_join(owners.drop("set_size"), sets, ["set_id"]).select(
        "set_id", _block_id("owner", "owner_count", block_rows), "owner"
    )
    return _expand_to_owner_pairs(
        verified_pairs.union(identical_pairs), salted_owners, block_rows
    )


def _set_summary(qualifier: str = "") -> Column:
    return struct(
        *[f"{qualifier}{name}" for name in ("set_size", "set_id", "owner_count")]
    )


def _union_size(overlap: Column) -> Column:
    return col("a.set_size") + col("b.set_size") - overlap


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= _union_size(overlap) * threshold.numerator


def _has_min_suffix_fraction(min_fraction: Fraction) -> Column:
    """Check whether the suffix starting at an item covers at least ``min_fraction`` of its set."""
    return (
        col("remaining") * min_fraction.denominator
        >= col("set_size") * min_fraction.numerator
    )


def _build_prefixes(ordered: OrderedGroups, threshold: Fraction) -> DataFrame:
    """Return each set's prefix items with its bitmap signature, in which every item flips one bit."""
    item_hash = xxhash64("item")
    word_index = pmod(shiftright(item_hash, 6), lit(len(_SIGNATURE_WORDS)))
    signatures = ordered.rows.groupBy("set_id").agg(
        *[
            bit_xor(
                when(word_index == i, single_bit_mask(item_hash)).otherwise(0)
            ).alias(name)
            for i, name in enumerate(_SIGNATURE_WORDS)
        ]
    )
    ranked = ordered.with_position("place").withColumn(
        "remaining", col("set_size") - col("place")
    )
    return lookup_join(
        ranked.filter(_has_min_suffix_fraction(threshold)), signatures, ["set_id"]
    )


def _candidates(prefixes: DataFrame, threshold: Fraction, block_rows: int) -> DataFrame:
    """Return the set pairs ``a`` and ``b`` that pass all filters, where ``a`` is no larger than ``b``."""
    # The smaller set of a pair must share a larger fraction of its items, so a shorter prefix suffices.
    in_short_prefix = _has_min_suffix_fraction(2 * threshold / (1 + threshold))
    item_counts = prefixes.groupBy("item").agg(
        count_if(in_short_prefix).alias("count_a"), count("*").alias("count_b")
    )
    shared_items = lookup_join(
        prefixes, item_counts.filter("count_a > 0 AND count_b > 1"), ["item"]
    )
    join_keys = ["item", "block_a", "block_b"]

    def salt_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.select(
            "item",
            struct(
                "set_size", "set_id", "owner_count", "remaining", *_SIGNATURE_WORDS
            ).alias(side),
            _block_id("set_id", f"count_{side}", block_rows).alias(f"block_{side}"),
            explode(_all_block_ids(f"count_{other_side}", block_rows)).alias(
                f"block_{other_side}"
            ),
        )
        return _repartition_for_join(salted, join_keys)

    # Each differing signature bit implies at least one item that belongs to only one of the sets.
    hamming_distance = reduce(
        add, [bit_count(expr(f"a.{word} ^ b.{word}")) for word in _SIGNATURE_WORDS]
    )
    max_overlap = least(
        "a.remaining", "b.remaining", shiftright(_union_size(hamming_distance), 1)
    )
    return (
        salt_join_side(shared_items.filter(in_short_prefix), "a", "b")
        .join(salt_join_side(shared_items, "b", "a"), join_keys)
        .filter(_meets_jaccard_threshold(max_overlap, threshold))
        .select(_set_summary("a.").alias("a"), _set_summary("b.").alias("b"))
        .filter("a < b")
        .distinct()
    )


def _with_intersection_size(
    candidates: DataFrame, set_items: DataFrame, block_rows: int
) -> DataFrame:
    """Compute the intersection size of each candidate pair.

    Large sets are hash-partitioned into shards. Shard counts are powers of two, so each shard of the
    set with more shards can overlap only one shard of the other.
    """

    def shard_count(size_col: str) -> Column:
        return F.pow(2, ceil(log2(ceil(col(size_col) / block_rows)))).cast("bigint")

    shard_id = pmod(xxhash64("item"), shard_count("set_size"))
    shards = set_items.groupBy("set_id", shard_id).agg(collect_list("item"))
    shard_pairs = candidates.withColumn(
        "shard_b", explode(sequence(lit(0), shard_count("b.set_size") - 1))
    )
    shard_pairs = shard_pairs.withColumn(
        "shard_a", col("shard_b") % shard_count("a.set_size")
    )
    for side in "ab":
        join_keys = [f"set_{side}", f"shard_{side}"]
        shard_pairs = shard_pairs.withColumn(join_keys[0], col(f"{side}.set_id"))
        shard_pairs = lookup_join(
            shard_pairs, shards.toDF(*join_keys, f"items_{side}"), join_keys
        )
    overlap = size(array_intersect("items_a", "items_b"))
    return shard_pairs.groupBy("a", "b").agg(F.sum(overlap).alias("shared"))


def _expand_to_owner_pairs(
    set_pairs: DataFrame, salted_owners: DataFrame, block_rows: int
) -> DataFrame:
    """Expand set pairs to owner pairs, salting the joins to spread sets with many owners across tasks."""
    pairs = set_pairs
    for side in "ab":
        pairs = pairs.select(
            "*",
            col(f"{side}.set_id").alias(f"set_{side}"),
            explode(_all_block_ids(f"{side}.owner_count", block_rows)).alias(
                f"block_{side}"
            ),
        )
    for side in "ab":
        join_keys = [f"set_{side}", f"block_{side}"]
        pairs = _repartition_for_join(pairs, join_keys).join(
            salted_owners.toDF(*join_keys, f"owner_{side}"), join_keys
        )
    return pairs.filter("set_a != set_b OR owner_a < owner_b").select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        (col("shared") / _union_size(col("shared"))).alias("similarity"),
    )


def _block_id(id_col: str, count_col: str, block_rows: int) -> Column:
    return pmod(xxhash64(id_col), ceil(col(count_col) / block_rows))


def _all_block_ids(count_col: str, block_rows: int) -> Column:
    return sequence(lit(0), ceil(col(count_col) / block_rows) - 1)


def _repartition_for_join(df: DataFrame, keys: list[str]) -> DataFrame:
    """Use a fixed partition count, since AQE sizes partitions by the join's small input, not its output."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
