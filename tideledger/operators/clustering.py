"""k-means clustering of sets, each represented as an L2-normalized binary vector of its items.

The item vocabulary grows with the data, so centroids are kept in a DataFrame and joined on item.
Sums use fixed-point arithmetic, which makes the clusters independent of row order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from tideledger.operators.joins import lookup_join
from tideledger.operators.similarity import distinct_sets, with_set_ids
from tideledger.workspace import IterationState, materialize

_FIXED_POINT = "decimal(28,15)"


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def cluster_sets(
    members: DataFrame,
    owner_col: str,
    item_col: str,
    num_clusters: int,
    tolerance: float = 0.02,
    max_passes: int = 50,
) -> DataFrame:
    """Cluster owners by item set, returning ``set_size``, ``cluster_id`` and squared centroid ``distance``.

    Iterates until the fraction of owners closer to another centroid is at most ``tolerance``.
    Identical sets are deduplicated and weighted by their owner count. Raises ``ConvergenceError`` if the
    clusters have not converged after ``max_passes`` iterations.
    """
    members = materialize(
        members.select(owner_col, col(item_col).alias("item")).distinct()
    )
    owners = materialize(with_set_ids(members, owner_col, "item"))
    entries = materialize(distinct_sets(members, owners, owner_col)).withColumn(
        "entry", 1 / sqrt("set_size")
    )
    assignments, sizes = _seed_clusters(entries, num_clusters)
    centroid_state = IterationState()
    score_state = IterationState()
    for _ in range(max_passes):
        scored = score_state.replace(
            _compute_centroid_distances(entries, assignments, sizes, centroid_state)
        )
        transitions = (
            scored.groupBy("cluster_id", "nearest").sum("owner_count").collect()
        )
        num_reassigned = sum(
            count for current, nearest, count in transitions if current != nearest
        )
        all_assigned = all(current is not None for current, _, _ in transitions)
        if all_assigned and num_reassigned <= tolerance * sum(sizes):
            break
        assignments, sizes = _reassign_clusters(scored, transitions, len(sizes))
    else:
        raise ConvergenceError(
            f"the clusters haven't settled after {max_passes} passes"
        )
    distance = greatest(col("distances")[col("cluster_id")], lit(0.0))
    clustered_sets = scored.select("set_id", "cluster_id", distance.alias("distance"))
    return lookup_join(owners, clustered_sets, ["set_id"]).drop("set_id")


def _exact_sum(value: Column) -> Column:
    return zeroifnull(F.sum(value.cast(_FIXED_POINT))).cast("double")


def _compute_centroid_distances(
    entries: DataFrame, assignments: DataFrame, sizes: list[int], state: IterationState
) -> DataFrame:
    """Compute each set's squared distance to every centroid, given cluster ``assignments`` and ``sizes``."""
    cluster_ids = range(len(sizes))
    weighted = col("entry") * col("owner_count")
    totals = (
        lookup_join(entries, assignments, ["set_id"])
        .groupBy("item", "cluster_id")
        .agg(_exact_sum(weighted).alias("total"))
    )
    coordinates = [
        zeroifnull(F.max(when(col("cluster_id") == i, col("total")))) / max(sizes[i], 1)
        for i in cluster_ids
    ]
    centroids = state.replace(
        totals.groupBy("item").agg(array(*coordinates).alias("mean"))
    )
    squared_norms = centroids.agg(
        *[_exact_sum(col("mean")[i] ** 2) for i in cluster_ids]
    ).first()

    # The dot product of a set and a centroid is at most 1, so 60 fractional bits fit in a bigint.
    scale = float(2**60)
    dot_products = [
        F.sum((col("mean")[i] * col("entry") * scale).cast("bigint"))
        for i in cluster_ids
    ]
    distances = [
        (
            1 + squared_norms[i] - 2 * zeroifnull(dot_products[i]) / scale
            if sizes[i]
            else lit(float("inf"))
        )
        for i in cluster_ids
    ]
    nearest = array_position("distances", array_min("distances")) - 1
    return (
        lookup_join(entries, centroids, ["item"], "left")
        .groupBy("set_id")
        .agg(
            F.max("owner_count").alias("owner_count"),
            array(*distances).alias("distances"),
        )
        .withColumn("nearest", nearest.cast("int"))
        .join(assignments, "set_id", "left")
    )


def _reassign_clusters(
    scored: DataFrame, transitions: list, num_clusters: int
) -> tuple[DataFrame, list[int]]:
    """Assign each set to its nearest centroid, reseeding empty clusters with the most distant sets."""
    sizes = [
        sum(count for _, nearest, count in transitions if nearest == i)
        for i in range(num_clusters)
    ]
    empty_clusters = [i for i in range(num_clusters) if not sizes[i]]
    new_cluster_id = col("nearest")
    if empty_clusters:
        outliers = scored.orderBy(array_min("distances").desc(), "set_id").take(
            len(empty_clusters)
        )
        for cluster_id, outlier in zip(empty_clusters, outliers):
            new_cluster_id = when(
                col("set_id") == outlier.set_id, cluster_id
            ).otherwise(new_cluster_id)
            sizes[cluster_id] += outlier.owner_count
            sizes[outlier.nearest] -= outlier.owner_count
    return scored.select("set_id", new_cluster_id.alias("cluster_id")), sizes


def _seed_clusters(
    entries: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[int]]:
    """Select seeds with k-means++, weighting each set by owner count times squared distance to the nearest seed.

    Weighted sampling uses hash-derived exponential keys, so each draw is a single deterministic aggregation.
    """
    seeds, state = [], IterationState()
    candidates = entries.select(
        "set_id", "owner_count", lit(2.0).alias("distance")
    ).distinct()
    for seed_index in range(num_clusters):
        if seeds:
            seed_items = entries.filter(col("set_id") == seeds[-1].set_id).select(
                "item", col("entry").alias("other")
            )
            dot_products = lookup_join(entries, seed_items, ["item"]).groupBy("set_id")
            dot_products = dot_products.agg(
                _exact_sum(col("entry") * col("other")).alias("product")
            )
            min_distance = least("distance", F.round(2 - 2 * col("product"), 9))
            candidates = state.replace(
                candidates.join(dot_products, "set_id", "left")
                .withColumn("distance", min_distance)
                .drop("product")
            )
        uniform = (
            shiftrightunsigned(xxhash64("set_id", lit(seed_index)), 12) + 1
        ) / float(2**52)
        sampling_key = -log(uniform) / (col("owner_count") * col("distance"))
        if not (
            next_seed := candidates.filter("distance > 0")
            .orderBy(sampling_key, "set_id")
            .first()
        ):
            break
        seeds.append(next_seed)
    assignments = entries.sparkSession.createDataFrame(
        pa.table(
            {"set_id": [seed.set_id for seed in seeds], "cluster_id": range(len(seeds))}
        ),
        "set_id string, cluster_id int",
    )
    return assignments, [seed.owner_count for seed in seeds] or [0]
