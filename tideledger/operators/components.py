"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration
count grows with the logarithm of a component's size rather than with its diameter, and the edge set
never grows. Neighborhoods are aggregated, so a high-degree node's edges are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tideledger.operators.joins import lookup_join
from tideledger.workspace import IterationState


def build_shared_value_edges(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) linking nodes that share ``value_cols``, as a star rather than all pairs."""
    hubs = df.groupBy(*value_cols).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_greatest")
    )
    shared_values = hubs.filter(col("b") < col("_greatest"))
    return lookup_join(df, shared_values, value_cols).select(
        col(node_col).alias("a"), "b"
    )


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. The result is materialized in ``folder``, which defaults to
    the shared folder. Each iteration's table is released once the next is written.
    """
    pointers = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    state = IterationState(folder)
    pointers = state.replace(pointers.filter(col("node") > col("root")).distinct())
    while not _is_star_forest(pointers):
        pointers = state.replace(_small_star(_large_star(pointers)))
    return pointers


def _large_star(pointers: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = pointers.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(pointers, min_neighbors, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(pointers: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = pointers.groupBy("node").agg(F.min("root").alias("least"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(pointers, min_neighbors, ["node"])
    return joined.select(source.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = pointers.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter("end = 0 AND degree > 1").isEmpty()
