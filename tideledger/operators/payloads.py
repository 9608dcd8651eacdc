"""Flatten schemaless payload rows into one string column per field.

Strings preserve each value exactly as it was sent, regardless of its JSON kind. There is no limit on
the number of columns. Tables that also record each row's unquoted fields can be read back with
inferred types.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_filter,
    map_keys,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StringType

from tideledger.functions.columns import column
from tideledger.functions.json import kind_of, parse_value
from tideledger.operators.inference import (
    infer_types,
    build_typed_columns,
    escape_reserved_name,
    expect_objects_as_structs,
)
from tideledger.operators.schemas import column_names, to_field_name

UNQUOTED = "_unquoted"


@dataclass
class RouteSummary:
    """The row count and payload field names for one route in a batch."""

    row_count: int = 0
    fields: list[str] = field(default_factory=list)


def summarize_routes(routed_df: DataFrame) -> dict[str, RouteSummary]:
    """Count the rows per ``route`` and collect the keys of their ``row`` maps in a single job."""
    keys = array_append(coalesce(map_keys("row"), array()), lit(None).cast("string"))
    summaries: dict[str, RouteSummary] = {}
    for route, name, count in (
        routed_df.select("route", explode(keys))
        .groupBy("route", "col")
        .count()
        .collect()
    ):
        summary = summaries.setdefault(route, RouteSummary())
        if name is None:
            summary.row_count = count
        else:
            summary.fields.append(name)
    for summary in summaries.values():
        summary.fields.sort(key=lambda name: (name != name.lower(), name))
    return summaries


def unquoted_fields(row: Column) -> Column:
    """Return the map keys whose JSON values are numbers, booleans, objects or arrays."""
    return map_keys(
        map_filter(row, lambda _, value: ~kind_of(value).isin("string", "null"))
    )


@dataclass(frozen=True)
class PayloadColumns:
    """Maps payload fields to table columns, avoiding ``reserved`` names and excluding ``dropped`` fields."""

    reserved: Sequence[str]
    dropped: Sequence[str] = ()

    def spread(
        self, summary: RouteSummary, existing_columns: Sequence[str]
    ) -> list[Column]:
        """Flatten the ``row`` map into columns, resolving names against the table's ``existing_columns``."""
        names = self._names(
            [key for key in summary.fields if key not in self.dropped], existing_columns
        )
        row = col("row")
        return [row[key].alias(name) for key, name in names.items()]

    def fields(self, existing_columns: Sequence[str]) -> dict[str, str]:
        """Map each payload column in ``existing_columns`` to its source field name."""
        escaped = {
            name: to_field_name(name)
            for name in existing_columns
            if name not in self.reserved and not _is_internal(name)
        }
        unescaped = {
            name: key.removeprefix("payload_") for name, key in escaped.items()
        }
        return {
            name: (
                unescaped[name]
                if escape_reserved_name(unescaped[name], self.reserved) == key
                else key
            )
            for name, key in escaped.items()
        }

    def value(self, key: str, existing_columns: Sequence[str]) -> Column:
        """Return the stored column for payload field ``key``, or null if it is not in ``existing_columns``."""
        name = self._names([key], existing_columns)[key]
        return column(name) if name in existing_columns else lit(None).cast("string")

    def value_count(self, existing_columns: Sequence[str]) -> Column:
        """Count the non-null payload fields in each stored row."""
        return size(array_compact(array(*map(column, self.fields(existing_columns)))))

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast each payload column to the common type of its values. Mixed-type columns remain strings."""
        spark = df.sparkSession
        fields = self.fields(df.columns)
        raw_columns = {name: column(name) for name in fields}
        samples = [
            _representative_json(raw_columns[name], array_contains(UNQUOTED, key))
            for name, key in fields.items()
        ]
        samples_df = df.select(
            posexplode(array(*samples).cast("array<string>")).alias("place", "example")
        )
        column_name = lit(list(fields)).cast("array<string>")[col("place")]
        sample_map = create_map(column_name, parse_value(spark, col("example")))
        types = infer_types(
            samples_df.dropna().distinct().select(sample_map.alias("member")), "member"
        )
        # Columns with any quoted value remain strings, so those that are converted contain only valid JSON.
        types = {
            name: dtype
            for name, dtype in types.items()
            if not isinstance(dtype, StringType)
        }
        parsed_values = {name: parse_value(spark, raw_columns[name]) for name in types}
        typed_columns = build_typed_columns(
            parsed_values, types, expect_objects_as_structs(types), texts=raw_columns
        )
        return df.select(
            *[typed_columns.get(name, column(name)).alias(name) for name in df.columns]
        ).drop(UNQUOTED)

    def _names(
        self, keys: Sequence[str], existing_columns: Sequence[str]
    ) -> dict[str, str]:
        escaped_keys = [escape_reserved_name(key, self.reserved) for key in keys]
        return dict(zip(keys, column_names(escaped_keys, existing_columns).values()))


def _is_internal(name: str) -> bool:
    return to_field_name(name).startswith("_")


def _representative_json(raw_text: Column, is_unquoted: Column) -> Column:
    """Return JSON of the same type as a stored value, using one placeholder each for strings and short integers."""
    unquoted_json = when(raw_text.rlike(r"\A-?[0-9]{1,18}\z"), "0").otherwise(raw_text)
    return when(raw_text.isNotNull(), when(is_unquoted, unquoted_json).otherwise('""'))
