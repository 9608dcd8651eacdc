"""Join an operator's results back to its input rows, regardless of the input schema."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from tideledger.operators.joins import size_aware_lookup_join


def with_lookup(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup: DataFrame,
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Add or replace the columns named in ``defaults`` from a materialized lookup table with one row per key.

    ``keys`` maps each join key column of ``lookup`` to the expression that computes it from ``df``.
    """
    aliases = {name: f"{name}_{uuid.uuid4().hex}" for name in lookup.columns}
    keyed = df.withColumns({aliases[name]: key for name, key in keys.items()})
    joined = size_aware_lookup_join(
        keyed, lookup.toDF(*aliases.values()), [aliases[name] for name in keys], "left"
    )
    output_columns = {
        name: coalesce(aliases[name], default) for name, default in defaults.items()
    }
    return joined.withColumns(output_columns).drop(*aliases.values())
